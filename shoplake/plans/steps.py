"""Single steps of the pipeline applied to the whole tables, one job each.

These expose each operator on its own, over every order row, so a step can
be inspected or reused without running the rest of the chain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.dates import month_text
from shoplake.operators import aggregates
from shoplake.operators.filters import completed_filter as keep_completed
from shoplake.operators.filters import country_filter as keep_countries
from shoplake.operators.filters import lookback_filter as keep_recent
from shoplake.operators.joins import orders_with_customers
from shoplake.operators.quality import (
    add_order_size_label,
    clean_amounts as clean,
    enrich_orders as enrich,
    require_columns as check_columns,
    valid_completed_filter as keep_valid_completed,
    validate_orders as validate,
)
from shoplake.plans import presets
from shoplake.sources.tables import read_customers, read_orders


def _joined(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders_with_customers(read_orders(spark, tables_dir), read_customers(spark, tables_dir))


def require_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All joined orders after the required-column check (extra columns kept)."""
    joined = read_orders(spark, tables_dir).join(
        read_customers(spark, tables_dir).select("customer_id", "full_name", "country"), "customer_id", "left"
    )
    return check_columns(joined).select(
        "order_id", "customer_id", "full_name", "country", "ordered_at", "status", "total_amount", "updated_at"
    )


def lookback_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order rows at or after the standard cutoff (2026-12-01), no upper bound."""
    return keep_recent(read_orders(spark, tables_dir), presets.AS_OF, presets.DAYS_BACK)


def country_filter(spark: SparkSession, tables_dir: str, countries=("PL", "DE")) -> DataFrame:
    """Joined orders of exactly matching customer countries."""
    return keep_countries(_joined(spark, tables_dir), list(countries))


def completed_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order rows whose status is exactly ``completed``."""
    return keep_completed(read_orders(spark, tables_dir))


def validate_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every joined order with its ``validation_status``."""
    return validate(_joined(spark, tables_dir))


def clean_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every joined order with missing or negative amounts set to 0."""
    return clean(_joined(spark, tables_dir))


def order_size_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every joined order labelled by its stored amount (missing is S)."""
    return add_order_size_label(_joined(spark, tables_dir))


def enrich_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every joined order with year, month, is_high_value and processed_at."""
    return enrich(_joined(spark, tables_dir), presets.PROCESSED_AT)


def valid_completed_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated joined orders that are OK and completed (amounts as stored)."""
    return keep_valid_completed(validate(_joined(spark, tables_dir)))


def monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed revenue and order count per month, before the growth window."""
    monthly = aggregates.monthly_revenue(read_orders(spark, tables_dir))
    return monthly.select(month_text(F.col("month")).alias("month"), F.col("revenue").cast("decimal(22,2)").alias("revenue"), "orders")


def vip_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer values passing the VIP rule, unranked."""
    return aggregates.vip_filter(aggregates.customer_value(read_orders(spark, tables_dir), read_customers(spark, tables_dir)))


# Reference SQL (DuckDB), over views named after the tables.

_JOINED = """
SELECT o.order_id, o.customer_id, c.full_name, c.country, o.ordered_at, o.status, o.total_amount
FROM shop_orders o LEFT JOIN shop_customers c ON o.customer_id = c.customer_id
"""

_OK = """coalesce(customer_id IS NOT NULL AND full_name IS NOT NULL AND full_name <> ''
         AND status IN ('completed', 'pending', 'cancelled', 'refunded')
         AND total_amount IS NOT NULL AND total_amount >= 0, false)"""

REQUIRE_COLUMNS_SQL = """
SELECT o.order_id, o.customer_id, c.full_name, c.country, o.ordered_at, o.status, o.total_amount, o.updated_at
FROM shop_orders o LEFT JOIN shop_customers c ON o.customer_id = c.customer_id
"""

LOOKBACK_FILTER_SQL = "SELECT * FROM shop_orders WHERE ordered_at >= TIMESTAMP '2026-12-01 00:00:00'"

COUNTRY_FILTER_SQL = f"SELECT * FROM ({_JOINED}) j WHERE country IN ('PL', 'DE')"

COMPLETED_FILTER_SQL = "SELECT * FROM shop_orders WHERE status = 'completed'"

VALIDATE_ORDERS_SQL = f"SELECT *, CASE WHEN {_OK} THEN 'OK' ELSE 'INVALID' END AS validation_status FROM ({_JOINED}) j"

CLEAN_AMOUNTS_SQL = f"""
SELECT order_id, customer_id, full_name, country, ordered_at, status,
       CASE WHEN total_amount IS NULL OR total_amount < 0 THEN CAST(0 AS DECIMAL(12,2)) ELSE total_amount END AS total_amount
FROM ({_JOINED}) j
"""

ORDER_SIZE_LABEL_SQL = f"""
SELECT *, CASE WHEN total_amount >= 1000 THEN 'XL' WHEN total_amount >= 500 THEN 'L'
               WHEN total_amount >= 100 THEN 'M' ELSE 'S' END AS order_size_label
FROM ({_JOINED}) j
"""

ENRICH_ORDERS_SQL = f"""
SELECT *, CAST(year(ordered_at) AS INTEGER) AS year, CAST(month(ordered_at) AS INTEGER) AS month,
       coalesce(total_amount > 500, false) AS is_high_value, TIMESTAMPTZ '2027-01-01 02:00:00+00' AS processed_at
FROM ({_JOINED}) j
"""

VALID_COMPLETED_FILTER_SQL = f"SELECT *, 'OK' AS validation_status FROM ({_JOINED}) j WHERE {_OK} AND status = 'completed'"

MONTHLY_REVENUE_SQL = """
SELECT strftime(ordered_at, '%Y-%m') AS month, CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue, count(*) AS orders
FROM shop_orders WHERE status = 'completed' GROUP BY 1
"""

VIP_FILTER_SQL = """
WITH p AS (
  SELECT customer_id, count(*) AS order_count, sum(total_amount) AS total_value, count(total_amount) AS priced
  FROM shop_orders WHERE status = 'completed' GROUP BY customer_id
), v AS (
  SELECT c.customer_id, c.full_name, c.country, p.order_count,
         CASE WHEN p.priced = 0 THEN NULL ELSE CAST(CAST(
           sign(p.total_value) * ((2 * abs(CAST(p.total_value * 100 AS HUGEINT)) + p.priced) // (2 * p.priced))
           AS DECIMAL(20,0)) * 0.01 AS DECIMAL(22,2)) END AS avg_order_value,
         CAST(p.total_value AS DECIMAL(22,2)) AS total_value
  FROM shop_customers c JOIN p ON c.customer_id = p.customer_id
)
SELECT * FROM v WHERE order_count > 2 AND avg_order_value > 500
"""
