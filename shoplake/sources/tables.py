"""Parquet table readers with declared column types.

A tables folder holds one Parquet dataset per table, named
``<folder>/<table>.parquet``.  Reading with the declared schema keeps the
types stable whatever the writer inferred, and lets Catalyst prune columns
and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.schema import CUSTOMERS_SCHEMA, EXPORT_RUNS_SCHEMA, ORDERS_SCHEMA, SHIPPING_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def read_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``shop_orders``: order records as extracted from the shop database."""
    return read_table(spark, tables_dir, "shop_orders", ORDERS_SCHEMA)


def read_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``shop_customers``: customer master data, unique on ``customer_id``."""
    return read_table(spark, tables_dir, "shop_customers", CUSTOMERS_SCHEMA)


def read_shipping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``order_shipping``: where each order was sent, unique on ``order_id``."""
    return read_table(spark, tables_dir, "order_shipping", SHIPPING_SCHEMA)


def read_export_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``export_runs``: the arguments of scheduled export job runs."""
    return read_table(spark, tables_dir, "export_runs", EXPORT_RUNS_SCHEMA)


def stream_orders(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = 1000) -> DataFrame:
    """``shop_orders`` as a file stream, whether the table is one file or a
    folder of part files: each file becomes input once, tracked by the query's
    checkpoint, and a batch takes at most ``max_files_per_trigger`` of them.

    File streams take a single file only through a pattern, hence the one
    that matches just the table's name."""
    return stream_orders_folder(spark, table_path(tables_dir, "shop_orders")[:-1] + "[t]", max_files_per_trigger)


def stream_orders_folder(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Order records arriving as Parquet files in ``folder``."""
    reader = spark.readStream.schema(ORDERS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
