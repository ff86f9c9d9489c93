"""Operators that turn a corpus of documents into training data.

Each module holds one operator with its own general interface, and one job of
``(spark, tables_dir)`` that applies it to a whole table.
"""
