"""Spark settings the jobs are designed for.

The jobs rely on adaptive query execution: it re-plans joins from measured
shuffle sizes (broadcasting a side only when it is measured small), splits
skewed join partitions such as a guest account's orders, coalesces small
shuffle partitions and splits large rebalanced ones before a write.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Target bytes per shuffle partition and per file-scan split.
PARTITION_BYTES = 128 * 1024 * 1024
# Beyond this many, the bookkeeping of map outputs burdens the driver more than
# smaller partitions help; filters and partial aggregates leave far less than
# the input to shuffle.
MAX_SHUFFLE_PARTITIONS = 20_000


def recommended_settings(input_bytes: int | None = None) -> dict[str, str]:
    """Session settings for the jobs.  With ``input_bytes`` (the size of the
    order table), the initial shuffle partition count is sized so that each
    partition starts near 128 MB, up to ``MAX_SHUFFLE_PARTITIONS``; AQE
    coalesces from there."""
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES),
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.files.maxPartitionBytes": str(PARTITION_BYTES),
        "spark.sql.optimizer.dynamicPartitionPruning.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if input_bytes:
        settings["spark.sql.shuffle.partitions"] = str(min(MAX_SHUFFLE_PARTITIONS, max(8, -(-input_bytes // PARTITION_BYTES))))
    return settings


def configure(builder: SparkSession.Builder, input_bytes: int | None = None) -> SparkSession.Builder:
    """Apply :func:`recommended_settings` to a session builder."""
    for key, value in recommended_settings(input_bytes).items():
        builder = builder.config(key, value)
    return builder
