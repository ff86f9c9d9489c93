"""A keyed current-state table on Parquet, maintained by upserts.

The table keeps one row per key: the version with the greatest version
column (NULL oldest).  It is stored partitioned by key range
(``key div bucket_width``), because order ids rise with load time: a batch of
changes mostly touches the newest ranges, and only the ranges a batch touches
are read and rewritten (dynamic partition overwrite).

A merge is idempotent: newer wins, equal versions are equal rows, so
repeating a batch (a replay after a restart) leaves the table unchanged.
A merge reads and replaces the same ranges, so it stages the merged ones first;
if it is stopped while it swaps them in, the next merge finishes that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.operators.versions import latest_versions
from shoplake.sinks.fs import path_exists
from shoplake.sinks.partitions import discard_replacements, finish_replacements, replace_partitions

BUCKET = "key_range"


class KeyedStateTable:
    """Current state per key at ``path``, upserted batch by batch.

    ``bucket_width`` sets the key range per partition: a merge rewrites every
    range it touches, so narrower ranges rewrite less per late update but
    make more partitions.  About 10 million ids per range keeps partitions
    near a gigabyte for order records."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: T.StructType,
        key: str,
        version: str,
        bucket_width: int = 10_000_000,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.key = key
        self.version = version
        self.bucket_width = bucket_width

    def _bucket(self) -> F.Column:
        return F.floor(F.col(self.key) / F.lit(self.bucket_width)).cast("long")

    def _stored_schema(self) -> T.StructType:
        return T.StructType(list(self.schema.fields) + [T.StructField(BUCKET, T.LongType())])

    def _latest(self, rows: DataFrame) -> DataFrame:
        """The latest version of each key, dealt to tasks by ranges of the key.
        Rows are moved once: a task's result falls in one partition, or in few
        adjoining ones, and is written as it lies."""
        return latest_versions(rows.select(*self.schema.fieldNames()).repartitionByRange(self.key), self.key)

    def exists(self) -> bool:
        return path_exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """The current rows, one per key (empty before the first write)."""
        if not self.exists():
            return self.spark.createDataFrame([], self.schema)
        stored = self.spark.read.schema(self._stored_schema()).parquet(self.path)
        return stored.select(*self.schema.fieldNames())

    def initialise(self, rows: DataFrame) -> None:
        """Replace the whole table with the latest version of each key in ``rows``."""
        discard_replacements(self.spark, self.path)
        (
            self._latest(rows).withColumn(BUCKET, self._bucket())
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .partitionBy(BUCKET)
            .parquet(self.path)
        )

    def merge(self, batch: DataFrame) -> None:
        """Upsert ``batch``: new keys are inserted, a stored key is replaced
        only by a strictly newer version, other rows stay."""
        incoming = batch.select(*self.schema.fieldNames())
        finish_replacements(self.spark, self.path, self._stored_schema(), [BUCKET])
        if not self.exists():
            if not incoming.isEmpty():
                self.initialise(incoming)
            return
        # The touched key ranges: at most one per range of the table, a
        # bounded list.  Filtering on them prunes the stored partitions, so
        # a merge reads and rewrites only the ranges the batch touches.
        touched = [r[0] for r in incoming.select(self._bucket().alias(BUCKET)).distinct().collect()]
        if not touched:
            return
        stored = self.spark.read.schema(self._stored_schema()).parquet(self.path)
        current = stored.filter(F.col(BUCKET).isin(touched)).select(*self.schema.fieldNames())
        merged = self._latest(current.unionByName(incoming)).withColumn(BUCKET, self._bucket())
        replace_partitions(merged, self.path, [BUCKET], arrange=lambda staged: staged)
