"""The revenue and customer-value reports of the order database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators import aggregates
from shoplake.plans import presets
from shoplake.sources.tables import read_customers, read_orders


def monthly_revenue_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, order count and month-over-month growth per calendar month
    over all completed orders, the NULL month last."""
    return aggregates.monthly_revenue_report(read_orders(spark, tables_dir))


def customer_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed-order count, exact rounded average and total per known customer."""
    return aggregates.customer_value(read_orders(spark, tables_dir), read_customers(spark, tables_dir))


def vip_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All customers passing the VIP rule, ranked by total value with ties."""
    return aggregates.vip_customers(read_orders(spark, tables_dir), read_customers(spark, tables_dir))


def top_customers(spark: SparkSession, tables_dir: str, limit: int = presets.TOP_LIMIT) -> DataFrame:
    """VIP customers with rank at most ``limit``, ties kept, ordered by rank."""
    return aggregates.top_customers(read_orders(spark, tables_dir), read_customers(spark, tables_dir), limit)


# Reference SQL (DuckDB) of the reports, over views named after the tables.
# Averages and growth use whole-cent integer arithmetic so that the rounding
# is exact, half away from zero.

MONTHLY_REVENUE_REPORT_SQL = """
WITH m AS (
  SELECT strftime(ordered_at, '%Y-%m') AS month,
         sum(total_amount) AS revenue,
         count(*) AS orders
  FROM shop_orders WHERE status = 'completed' GROUP BY 1
), g AS (
  SELECT *, lag(revenue) OVER (ORDER BY month ASC NULLS LAST) AS prev FROM m
), c AS (
  SELECT *, CAST((revenue - prev) * 100 AS HUGEINT) * 1000 AS n, CAST(prev * 100 AS HUGEINT) AS d FROM g
)
SELECT month, CAST(revenue AS DECIMAL(22,2)) AS revenue, orders,
       CASE WHEN d IS NULL OR d = 0 OR revenue IS NULL THEN NULL
            ELSE CAST(sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // (2 * abs(d))) AS DOUBLE) / 10 END AS mom_growth_pct
FROM c ORDER BY month ASC NULLS LAST
"""

CUSTOMER_VALUE_SQL = """
WITH p AS (
  SELECT customer_id, count(*) AS order_count, sum(total_amount) AS total_value,
         count(total_amount) AS priced
  FROM shop_orders WHERE status = 'completed' GROUP BY customer_id
)
SELECT c.customer_id, c.full_name, c.country, p.order_count,
       CASE WHEN p.priced = 0 THEN NULL ELSE CAST(CAST(
         sign(p.total_value) * ((2 * abs(CAST(p.total_value * 100 AS HUGEINT)) + p.priced) // (2 * p.priced))
         AS DECIMAL(20,0)) * 0.01 AS DECIMAL(22,2)) END AS avg_order_value,
       CAST(p.total_value AS DECIMAL(22,2)) AS total_value
FROM shop_customers c JOIN p ON c.customer_id = p.customer_id
"""

VIP_CUSTOMERS_SQL = f"""
WITH v AS ({CUSTOMER_VALUE_SQL})
SELECT customer_id, full_name, country, order_count, avg_order_value, total_value,
       CAST(rank() OVER (ORDER BY total_value DESC) AS INTEGER) AS customer_rank
FROM v WHERE order_count > 2 AND avg_order_value > 500
"""

TOP_CUSTOMERS_SQL = f"""
SELECT * FROM ({VIP_CUSTOMERS_SQL}) WHERE customer_rank <= {presets.TOP_LIMIT}
ORDER BY customer_rank, customer_id
"""
