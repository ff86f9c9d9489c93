"""Upkeep of the exported lake: audit and repair, erasure of customers, and
merging of small files.

Each job can be stopped at any point and run again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.functions.dates import month_from_index, order_month
from shoplake.functions.keys import month_key
from shoplake.plans import presets
from shoplake.plans.export import lake_rows, prepared_schema
from shoplake.schema import EXTRACT_COLUMNS, PREPARED_COLUMNS
from shoplake.sinks.parquet import PARTITION_COLUMNS, clear_months, commit_monthly_snapshots, dataset_path, snapshot_rows
from shoplake.sinks.partitions import finish_replacements, replace_partitions
from shoplake.workspace import materialize


def stored_schema(spark: SparkSession, by: Sequence[str] = PARTITION_COLUMNS) -> T.StructType:
    """Exported rows as files hold them, with folder names as text."""
    fields = [field for field in prepared_schema(spark).fields if field.name not in by]
    return T.StructType(fields + [T.StructField(name, T.StringType()) for name in by])


def _finish_stopped(spark: SparkSession, lake_root: str) -> None:
    finish_replacements(spark, dataset_path(lake_root, presets.PREFIX, presets.ENTITY), stored_schema(spark), PARTITION_COLUMNS)


def _fingerprint(rows: DataFrame, name: str) -> DataFrame:
    """Rows of each month and two sums over their hashes.  A hash skips NULLs,
    so which columns are NULL is hashed too."""
    compared = [F.col(column) for column in EXTRACT_COLUMNS]
    row = F.xxhash64(*compared, *[column.isNull() for column in compared])
    return rows.groupBy(order_month().alias("month")).agg(
        F.count("*").alias(f"{name}_rows"), F.struct(F.sum(row.cast("decimal(20,0)")), F.bit_xor(row)).alias(f"{name}_print")
    )


def audit_lake(lake: DataFrame, source: DataFrame) -> DataFrame:
    """``month`` (since year 0), ``source_rows``, ``lake_rows``, ``missing_rows``
    and ``surplus_rows`` of each month that either side holds.

    Rows are compared by the extract columns, NULL equal to NULL, and repeated
    rows count separately.  Hash sums tell which months agree without moving a
    row; only the others are compared row by row."""
    months = materialize(_fingerprint(source, "source").join(_fingerprint(lake, "lake"), "month", "full"))
    deviating = [row["month"] for row in months.filter(~F.col("source_print").eqNullSafe(F.col("lake_print"))).select("month").collect()]
    side = lambda rows, sign: rows.filter(order_month().isin(deviating)).select(*EXTRACT_COLUMNS, F.lit(sign).alias("side"))
    different = (
        side(source, 1).unionByName(side(lake, -1))
        .groupBy(*EXTRACT_COLUMNS).agg(F.sum("side").alias("more"))
        .groupBy(order_month().alias("month"))
        .agg(F.sum(F.greatest("more", F.lit(0))).alias("missing_rows"), F.sum(F.greatest(-F.col("more"), F.lit(0))).alias("surplus_rows"))
    )
    count = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return months.join(different, "month", "left").select("month", *map(count, ("source_rows", "lake_rows", "missing_rows", "surplus_rows")))


def repair_lake(spark: SparkSession, lake_root: str, source: DataFrame) -> DataFrame:
    """Rewrite the months of the lake that deviate from ``source``, prepared
    rows with the export columns; others keep their files.

    Returns the audit made before, with each month's ``partition_key`` and its
    ``repaired_rows`` read back.  A stopped repair has replaced some months whole
    and left the others; the next one finds these."""
    _finish_stopped(spark, lake_root)
    found = materialize(audit_lake(lake_rows(spark, lake_root), source))
    wrong = found.filter("missing_rows + surplus_rows > 0").collect()
    refilled = [row["month"] for row in wrong if row["source_rows"]]
    if refilled:
        commit_monthly_snapshots(source.filter(order_month().isin(refilled)).select(*PREPARED_COLUMNS), lake_root, presets.ENTITY, "ordered_at", presets.PREFIX)
    clear_months(spark, lake_root, prepared_schema(spark), [row["month"] for row in wrong if not row["source_rows"]])
    after = lake_rows(spark, lake_root).groupBy(order_month().alias("month")).agg(F.count("*").alias("repaired_rows"))
    return found.join(after, "month", "left").select(
        month_key(month_from_index(F.col("month"))).alias("partition_key"),
        "source_rows", "lake_rows", "missing_rows", "surplus_rows", F.coalesce("repaired_rows", F.lit(0)).alias("repaired_rows"),
    )


def erase_customers(spark: SparkSession, lake_root: str, requests: DataFrame) -> list[tuple[int, int]]:
    """Blank ``customer_id`` and ``full_name`` in all rows of the customers in
    ``requests (customer_id)``; everything else stays.

    Only months with such rows are rewritten; returns them as (year, month).
    The staging folder of a stopped run holds erased rows alone."""
    _finish_stopped(spark, lake_root)
    rows = lake_rows(spark, lake_root)
    asked = requests.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()
    months = sorted(tuple(row) for row in rows.join(asked, "customer_id", "left_semi").select("year", "month").distinct().collect())
    if months:
        affected = rows.filter(F.struct("year", "month").isin([F.struct(F.lit(year), F.lit(month)) for year, month in months]))
        erased = affected.join(asked.withColumn("erased", F.lit(True)), "customer_id", "left")
        blank = lambda name: F.when(F.col("erased").isNull(), F.col(name)).alias(name)
        kept = [blank(name) if name in ("customer_id", "full_name") else name for name in PREPARED_COLUMNS]
        replace_partitions(snapshot_rows(erased.select(*kept)), dataset_path(lake_root, presets.PREFIX, presets.ENTITY), PARTITION_COLUMNS)
    return months


def partition_files(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Rows, files and bytes of each partition of a table read from Parquet."""
    files = rows.groupBy(*by, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size")).agg(F.count("*").alias("rows"))
    return files.groupBy(*by).agg(F.sum("rows").alias("rows"), F.count("*").alias("files"), F.sum("size").alias("bytes"))


def compact_partitions(
    spark: SparkSession, path: str, schema: T.StructType, by: Sequence[str] = ("year", "month"), file_bytes: int = 1 << 30
) -> DataFrame:
    """Merge the small files of each partition of the dataset at ``path``.

    A partition of up to ``file_bytes`` ends as one file, a larger one with at
    most one for every started ``file_bytes``; partitions that already comply
    keep their files.  ``schema`` has the partition columns as text.  Returns
    ``by``, ``rows``, ``files_before`` and ``files_after``, read back."""
    finish_replacements(spark, path, schema, by)
    read = lambda: spark.read.schema(schema).parquet(path)
    before = materialize(partition_files(read(), by))
    scattered = before.filter(F.col("files") > F.ceil(F.col("bytes") / file_bytes))
    # Half of the files allowed, as merged files compress better and the limit
    # follows their size.
    planned = materialize(scattered.select(*by, F.greatest(F.floor(F.col("bytes") / (2 * file_bytes)), F.lit(1)).alias("_files")))
    files = planned.agg(F.sum("_files")).first()[0]
    if files:

        def dealt(rows: DataFrame) -> DataFrame:
            """All rows of one file in one task."""
            number = F.pmod(F.xxhash64(*[name for name in rows.columns if name not in by]), "_files")
            return rows.join(F.broadcast(planned), list(by)).withColumn("_file", number).repartition(files, *by, "_file").drop("_file", "_files")

        replace_partitions(read().join(F.broadcast(planned), list(by), "left_semi"), path, by, dealt)
    after = partition_files(read(), by)
    return after.alias("a").join(before.alias("b"), list(by)).select(*by, "a.rows", F.col("b.files").alias("files_before"), F.col("a.files").alias("files_after"))
