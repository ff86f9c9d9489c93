"""Current-state tables of orders: the latest version of each order id, and
a keyed state table maintained by upserting batches of changed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators.versions import latest_versions
from shoplake.sources.tables import read_orders
from shoplake.schema import ORDERS_SCHEMA
from shoplake.sinks.state import KeyedStateTable


def latest_order_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per order id: its most recently written version."""
    return latest_versions(read_orders(spark, tables_dir))


def order_state_table(spark: SparkSession, path: str) -> KeyedStateTable:
    """The keyed current-state table of orders stored at ``path``."""
    return KeyedStateTable(spark, path, ORDERS_SCHEMA, key="order_id", version="updated_at")


LATEST_ORDER_VERSIONS_SQL = """
SELECT order_id, customer_id, ordered_at, status, total_amount, updated_at FROM shop_orders
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST) = 1
"""
