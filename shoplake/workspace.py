"""Where jobs keep the folders they write: lakes, state tables, checkpoints.

Everything lives below the cluster's shared checkpoint folder, read from the
session setting ``spark.checkpoint.dir``.  Only a local-mode session without
that setting gets a private temporary folder, so a cluster never writes to a
machine-local path.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shoplake.sinks.fs import remove_own_folder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
COPY_FILE_ROWS = 200_000


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for job output, from ``spark.checkpoint.dir``.

    On a local-mode session where the setting is absent, a temporary folder
    is created and recorded as the session's checkpoint folder.  On any other
    master the setting is required.
    """
    root = spark.conf.get(CHECKPOINT_DIR_SETTING, None)
    if not root:
        root = spark.sparkContext.getConf().get(CHECKPOINT_DIR_SETTING, None)
    if root:
        if not spark.sparkContext.getCheckpointDir():
            # Reliable checkpoints of this session go to the same shared folder.
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_DIR_SETTING} must name a shared folder on a cluster"
        )
    existing = spark.sparkContext.getCheckpointDir()
    if existing:
        return existing.rstrip("/")
    root = tempfile.mkdtemp(prefix="shoplake-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder name under the work root for one run."""
    return f"{work_root(spark)}/shoplake/{purpose}/{uuid.uuid4().hex}"


def materialize(df):
    """Write ``df`` once as a reliable checkpoint in the shared folder and
    return the checkpointed DataFrame.

    Used for small derived tables (one row per customer) that several jobs
    of one report read: they are then computed once instead of once per
    reader, and survive the loss of executors."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def evaluated_once(df: DataFrame, *by: str) -> Iterator[DataFrame]:
    """``df`` read back from a Parquet copy that exists as long as the block.
    The copy is partitioned by its last columns ``by``: a filter on them reads
    only the folders it needs, and as a file holds at most ``COPY_FILE_ROWS``
    rows, many tasks can share a large one.

    For jobs that first count and then write the same large rows: joins before
    this point run once, both steps see the same rows, and the lost work of an
    executor is read again instead of joined again."""
    spark = df.sparkSession
    folder = new_run_dir(spark, "copy")
    try:
        df.write.option("maxRecordsPerFile", COPY_FILE_ROWS if by else 0).partitionBy(*by).parquet(folder)
        yield spark.read.schema(df.schema).parquet(folder)
    finally:
        remove_own_folder(spark, folder)
