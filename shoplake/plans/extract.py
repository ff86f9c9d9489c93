"""Extract jobs: recent orders, all orders with customers, the JDBC extract."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators.filters import lookback_filter
from shoplake.operators.joins import (
    customers_with_completed_orders as pair_customers_with_completed,
    orders_with_customers as join_customers,
    orphan_orders as find_orphans,
)
from shoplake.plans import presets
from shoplake.sources.tables import read_customers, read_orders

log = logging.getLogger(__name__)


def extract_orders(
    orders: DataFrame,
    customers: DataFrame,
    as_of: dt.date,
    days_back: int,
    whole_months: bool = False,
) -> DataFrame:
    """Orders of the lookback with customer name and country, unsorted.

    The lookback filter is applied to the orders before the join, so the
    cutoff is pushed into the orders scan.
    """
    return join_customers(lookback_filter(orders, as_of, days_back, whole_months), customers)


def warn_if_empty(df: DataFrame, what: str) -> DataFrame:
    if df.isEmpty():
        log.warning("%s: no rows", what)
    return df


def recent_orders(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date = presets.AS_OF,
    days_back: int = presets.DAYS_BACK,
) -> DataFrame:
    """Orders of the last ``days_back`` days with customer data, newest first.

    Cutoff: midnight of ``as_of`` minus ``days_back`` days, inclusive, no upper
    bound.  ``days_back`` of 0 or less raises; an empty result only warns.
    """
    recent = warn_if_empty(lookback_filter(read_orders(spark, tables_dir), as_of, days_back), "recent_orders")
    return join_customers(recent, read_customers(spark, tables_dir)).orderBy(F.col("ordered_at").desc(), F.col("order_id"))


def orders_with_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All orders, all history, with customer name and country (left join)."""
    return join_customers(read_orders(spark, tables_dir), read_customers(spark, tables_dir))


def customers_with_completed_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known customers paired with each of their completed orders."""
    return pair_customers_with_completed(read_orders(spark, tables_dir), read_customers(spark, tables_dir))


def orphan_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order rows naming a customer id missing from the customer table."""
    orphans = find_orphans(read_orders(spark, tables_dir), read_customers(spark, tables_dir))
    return orphans.select("order_id", "customer_id", "ordered_at", "status", "total_amount")


# Reference SQL (DuckDB) of the extract jobs, over views named after the tables.

ORDERS_WITH_CUSTOMERS_SQL = """
SELECT o.order_id, o.customer_id, c.full_name, c.country, o.ordered_at, o.status, o.total_amount
FROM shop_orders o LEFT JOIN shop_customers c ON o.customer_id = c.customer_id
"""

RECENT_ORDERS_SQL = f"""
SELECT * FROM ({ORDERS_WITH_CUSTOMERS_SQL}) j
WHERE ordered_at >= TIMESTAMP '2026-12-01 00:00:00'
ORDER BY ordered_at DESC, order_id
"""

CUSTOMERS_WITH_COMPLETED_ORDERS_SQL = """
SELECT c.customer_id, c.full_name, c.country, o.order_id, o.ordered_at, o.total_amount
FROM shop_customers c JOIN shop_orders o ON o.customer_id = c.customer_id
WHERE o.status = 'completed'
"""

ORPHAN_ORDERS_SQL = """
SELECT order_id, customer_id, ordered_at, status, total_amount FROM shop_orders o
WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = o.customer_id)
"""
