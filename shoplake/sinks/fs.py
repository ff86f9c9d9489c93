"""Small file-system helpers over Hadoop's FileSystem API (any URI scheme)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created in the same run (staging data)."""
    fs, hpath = _fs(spark, path)
    fs.delete(hpath, True)


def unmarked_folders(spark: SparkSession, pattern: str, mark: str) -> list[str]:
    """Completely written folders that match ``pattern`` and lack ``mark``."""
    fs, hpath = _fs(spark, pattern)
    found = [str(status.getPath()) for status in fs.globStatus(hpath) or []]
    return sorted(f for f in found if path_exists(spark, f"{f}/_SUCCESS") and not path_exists(spark, f"{f}/{mark}"))


def mark_folder(spark: SparkSession, path: str, mark: str) -> None:
    fs, hpath = _fs(spark, f"{path}/{mark}")
    fs.create(hpath).close()
