"""Jobs around the transform chain: tagged and prepared orders, the export
run's summary and counters, storage keys and the quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.keys import partition_key
from shoplake.operators import aggregates
from shoplake.operators.joins import orders_with_customers
from shoplake.operators.quality import prepare_orders as prepare, quarantine, tag_orders
from shoplake.plans import presets
from shoplake.plans.extract import extract_orders
from shoplake.schema import PREPARED_COLUMNS
from shoplake.sources.tables import read_customers, read_orders
from shoplake.workspace import new_run_dir


def _all_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders_with_customers(read_orders(spark, tables_dir), read_customers(spark, tables_dir))


def _standard_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract_orders(
        read_orders(spark, tables_dir), read_customers(spark, tables_dir), presets.AS_OF, presets.DAYS_BACK
    )


def tagged_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order, all history, validated, cleaned, labelled and enriched,
    before the valid-and-completed filter."""
    return tag_orders(_all_orders(spark, tables_dir), presets.PROCESSED_AT).select(*PREPARED_COLUMNS)


def prepare_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transform chain over all order history, keeping valid completed rows."""
    return prepare(_all_orders(spark, tables_dir), presets.PROCESSED_AT).select(*PREPARED_COLUMNS)


def country_filtered_orders(spark: SparkSession, tables_dir: str, countries=("PL", "DE")) -> DataFrame:
    """The transform chain restricted to exactly matching customer countries."""
    return prepare(_all_orders(spark, tables_dir), presets.PROCESSED_AT, list(countries)).select(*PREPARED_COLUMNS)


def order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row summary of the standard export's extracted rows."""
    tagged = tag_orders(_standard_extract(spark, tables_dir), presets.PROCESSED_AT)
    return aggregates.order_summary(tagged)


def size_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extracted orders per size label of the cleaned amount."""
    return aggregates.size_label_counts(_standard_extract(spark, tables_dir))


def quality_counters(spark: SparkSession, tables_dir: str, countries=None) -> DataFrame:
    """One-row data-quality counters of the standard export run."""
    return aggregates.quality_counters(_standard_extract(spark, tables_dir), countries)


def partition_keys(spark: SparkSession, tables_dir: str, prefix: str = "/raw/", entity: str = "/orders/") -> DataFrame:
    """The Hive-style storage key of each order's date."""
    orders = read_orders(spark, tables_dir)
    return orders.select("order_id", "ordered_at", partition_key(F.col("ordered_at"), prefix, entity).alias("partition_key"))


def invalid_orders_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order row failing validation, with the first rule it breaks, as
    written to a fresh quarantine table and read back from it."""
    table = new_run_dir(spark, "invalid_orders_quarantine")
    return write_quarantine(_all_orders(spark, tables_dir), table)


def write_quarantine(joined: DataFrame, uri: str) -> DataFrame:
    """Replace the quarantine table at ``uri`` with the rows of ``joined`` that
    fail validation, and return the table.  Without such rows it is empty."""
    failing = quarantine(joined).select("order_id", "customer_id", "ordered_at", "status", "total_amount", "reason")
    failing.write.mode("overwrite").parquet(uri)
    return joined.sparkSession.read.schema(failing.schema).parquet(uri)


# Reference SQL (DuckDB) of the chain jobs, over views named after the tables.

_JOINED_SQL = """
SELECT o.order_id, o.customer_id, c.full_name, c.country, o.ordered_at, o.status, o.total_amount
FROM shop_orders o LEFT JOIN shop_customers c ON o.customer_id = c.customer_id
"""

_TAGGED_SQL = f"""
SELECT order_id, customer_id, full_name, country, ordered_at, status,
       CASE WHEN total_amount IS NULL OR total_amount < 0 THEN CAST(0 AS DECIMAL(12,2)) ELSE total_amount END AS total_amount,
       CASE WHEN customer_id IS NOT NULL AND full_name IS NOT NULL AND full_name <> ''
                 AND status IN ('completed', 'pending', 'cancelled', 'refunded')
                 AND total_amount IS NOT NULL AND total_amount >= 0 THEN 'OK' ELSE 'INVALID' END AS validation_status,
       CASE WHEN coalesce(total_amount, 0) >= 1000 THEN 'XL'
            WHEN coalesce(total_amount, 0) >= 500 THEN 'L'
            WHEN coalesce(total_amount, 0) >= 100 THEN 'M' ELSE 'S' END AS order_size_label,
       CAST(year(ordered_at) AS INTEGER) AS year, CAST(month(ordered_at) AS INTEGER) AS month,
       coalesce(total_amount > 500, false) AS is_high_value,
       TIMESTAMPTZ '2027-01-01 02:00:00+00' AS processed_at
FROM ({_JOINED_SQL}) j
"""

TAGGED_ORDERS_SQL = _TAGGED_SQL

PREPARE_ORDERS_SQL = f"""
SELECT * FROM ({_TAGGED_SQL}) t WHERE validation_status = 'OK' AND status = 'completed'
"""

COUNTRY_FILTERED_ORDERS_SQL = f"""
SELECT * FROM ({_TAGGED_SQL}) t
WHERE validation_status = 'OK' AND status = 'completed' AND country IN ('PL', 'DE')
"""

_EXTRACT_SQL = f"""
SELECT * FROM ({_JOINED_SQL}) j WHERE ordered_at >= TIMESTAMP '2026-12-01 00:00:00'
"""

ORDER_SUMMARY_SQL = f"""
SELECT count(*) AS total_rows,
       CAST(coalesce(sum(CASE WHEN total_amount IS NULL OR total_amount < 0 THEN 0 ELSE total_amount END), 0)
            AS DECIMAL(22,2)) AS total_revenue,
       count(*) FILTER (WHERE customer_id IS NOT NULL AND full_name IS NOT NULL AND full_name <> ''
             AND status IN ('completed', 'pending', 'cancelled', 'refunded')
             AND total_amount IS NOT NULL AND total_amount >= 0) AS valid_rows,
       count(*) FILTER (WHERE NOT coalesce(customer_id IS NOT NULL AND full_name IS NOT NULL AND full_name <> ''
             AND status IN ('completed', 'pending', 'cancelled', 'refunded')
             AND total_amount IS NOT NULL AND total_amount >= 0, false)) AS invalid_rows,
       coalesce(list_sort(list_distinct(list(country) FILTER (WHERE country IS NOT NULL))), []) AS countries,
       min(ordered_at) AS first_ordered_at, max(ordered_at) AS last_ordered_at
FROM ({_EXTRACT_SQL}) e
"""

SIZE_LABEL_COUNTS_SQL = f"""
SELECT CASE WHEN a >= 1000 THEN 'XL' WHEN a >= 500 THEN 'L' WHEN a >= 100 THEN 'M' ELSE 'S' END AS order_size_label,
       count(*) AS orders
FROM (SELECT CASE WHEN total_amount IS NULL OR total_amount < 0 THEN 0 ELSE total_amount END AS a
      FROM ({_EXTRACT_SQL}) e) x
GROUP BY 1
"""

QUALITY_COUNTERS_SQL = f"""
SELECT count(*) AS rows_extracted, count(*) AS rows_after_country_filter,
       count(*) FILTER (WHERE NOT coalesce(customer_id IS NOT NULL AND full_name IS NOT NULL AND full_name <> ''
             AND status IN ('completed', 'pending', 'cancelled', 'refunded')
             AND total_amount IS NOT NULL AND total_amount >= 0, false)) AS invalid_rows,
       count(*) FILTER (WHERE total_amount IS NULL) AS amounts_filled,
       count(*) FILTER (WHERE customer_id IS NOT NULL AND full_name IS NOT NULL AND full_name <> ''
             AND status = 'completed' AND total_amount IS NOT NULL AND total_amount >= 0) AS rows_passing
FROM ({_EXTRACT_SQL}) e
"""

PARTITION_KEYS_SQL = """
SELECT order_id, ordered_at,
       CASE WHEN ordered_at IS NULL THEN NULL
            ELSE 'raw/orders/year=' || lpad(CAST(year(ordered_at) AS VARCHAR), 4, '0')
                 || '/month=' || lpad(CAST(month(ordered_at) AS VARCHAR), 2, '0')
                 || '/day=' || lpad(CAST(day(ordered_at) AS VARCHAR), 2, '0') || '/data.parquet' END AS partition_key
FROM shop_orders
"""

INVALID_ORDERS_QUARANTINE_SQL = f"""
SELECT order_id, customer_id, ordered_at, status, total_amount,
       CASE WHEN customer_id IS NULL OR full_name IS NULL OR full_name = '' THEN 'missing_customer'
            WHEN status IS NULL OR status NOT IN ('completed', 'pending', 'cancelled', 'refunded') THEN 'unknown_status'
            ELSE 'bad_amount' END AS reason
FROM ({_JOINED_SQL}) j
WHERE NOT coalesce(customer_id IS NOT NULL AND full_name IS NOT NULL AND full_name <> ''
      AND status IN ('completed', 'pending', 'cancelled', 'refunded')
      AND total_amount IS NOT NULL AND total_amount >= 0, false)
"""
