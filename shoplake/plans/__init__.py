"""Named jobs and reports over a folder of shop tables.

Each job function takes ``(spark, tables_dir)`` plus keyword parameters whose
defaults pin the standard run: the shop extract of 2026-12-31 processed at
2027-01-01 02:00 UTC.  The functions read the tables with declared types and
compose the operators; they return lazy DataFrames unless the job writes.
"""
