"""Replaces whole partitions of a Parquet dataset, also by rows read from them.

The new rows are first written completely to a staging folder beside the
dataset, then swapped in by Spark's dynamic partition overwrite.  The swap
removes a partition's old files before it moves in the new ones.  If a job is
stopped between the two, the staging folder holds what is missing, and
:func:`finish_replacements` swaps it in again.  A job calls that before it reads.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shoplake.sinks.fs import mark_folder, remove_own_folder, unmarked_folders

DONE_MARK = "_SWAPPED_IN"


def _swap_in(staged: DataFrame, path: str, by: Sequence[str], arrange: Callable[[DataFrame], DataFrame] | None = None) -> None:
    if not staged.isEmpty():
        arranged = arrange(staged) if arrange else staged.hint("rebalance", *by)
        arranged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)


def replace_partitions(rows: DataFrame, path: str, by: Sequence[str], arrange: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Replace each partition of the dataset at ``path`` that ``rows`` fall in.

    ``by`` names the partition columns.  ``arrange`` may deal the rows to tasks,
    and so to files; by default large partitions are split."""
    spark, staging = rows.sparkSession, f"{path}.staging-{uuid.uuid4().hex}"
    rows.write.partitionBy(*by).parquet(staging)
    _swap_in(spark.read.schema(rows.schema).parquet(staging), path, by, arrange)
    remove_own_folder(spark, staging)


def finish_replacements(spark: SparkSession, path: str, schema: T.StructType, by: Sequence[str]) -> None:
    """Swap in what stopped jobs had staged completely.  Their folders were made
    by other runs, so they are kept and marked as done."""
    for staging in unmarked_folders(spark, f"{path}.staging-*", DONE_MARK):
        _swap_in(spark.read.schema(schema).parquet(staging), path, by)
        mark_folder(spark, staging, DONE_MARK)


def discard_replacements(spark: SparkSession, path: str) -> None:
    """Mark what stopped jobs had staged as done without using it, because the
    whole dataset is being replaced."""
    for staging in unmarked_folders(spark, f"{path}.staging-*", DONE_MARK):
        mark_folder(spark, staging, DONE_MARK)
