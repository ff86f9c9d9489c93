"""Reports on single customers' habits: unusual amounts, moves to another
country, and who will buy again."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.functions.dates import month_index, ntz_literal
from shoplake.operators.filters import completed_filter
from shoplake.operators.medians import exact_medians
from shoplake.operators.versions import latest_versions
from shoplake.sources.tables import read_customers, read_orders, read_shipping
from shoplake.workspace import materialize


def outlier_order_amounts(spark: SparkSession, tables_dir: str, factor: int = 20, min_orders: int = 5) -> DataFrame:
    """Completed orders of more than ``factor`` times their customer's median
    amount, for customers with at least ``min_orders``: likely typing errors."""
    current = latest_versions(read_orders(spark, tables_dir))
    used = materialize(
        completed_filter(current).filter(F.col("customer_id").isNotNull() & (F.col("total_amount") > 0))
        .select("order_id", "customer_id", "ordered_at", "total_amount")
    )
    usual = exact_medians(used, "customer_id", "total_amount").filter(F.col("n") >= min_orders)
    return used.join(usual, "customer_id").filter(F.col("total_amount") > factor * F.col("median")).select(
        "order_id", "customer_id", "ordered_at", "total_amount",
        F.col("median").cast("decimal(13,3)").alias("median_amount"), F.col("n").alias("customer_orders"),
    )


def country_code(value: Column) -> Column:
    """The upper-case code of a value that is two ASCII letters but for white
    space around them, else NULL."""
    trimmed = F.btrim(value, F.lit(" \t\n\r"))
    return F.when(trimmed.rlike(r"\A[A-Za-z]{2}\z"), F.upper(trimmed))


def customer_country_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer and destination other than the country on file: how many
    orders went there, since when, and how many the customer has in all."""
    placed = latest_versions(read_orders(spark, tables_dir).select("order_id", "customer_id", "ordered_at", "updated_at"))
    shipped = read_shipping(spark, tables_dir).select("order_id", country_code(F.col("ship_country")).alias("ship_country"))
    on_file = read_customers(spark, tables_dir).select("customer_id", country_code(F.col("country")).alias("customer_country"))
    # Destinations are counted before the join with the customers, so it meets
    # one row for each of a customer's destinations.
    counted = (
        placed.filter(F.col("customer_id").isNotNull()).join(shipped.filter(F.col("ship_country").isNotNull()), "order_id")
        .groupBy("customer_id", "ship_country")
        .agg(F.count("*").alias("orders"), F.min("ordered_at").alias("first_ordered_at"), F.max("ordered_at").alias("last_ordered_at"))
        .withColumn("customer_orders", F.sum("orders").over(Window.partitionBy("customer_id")))
    )
    return counted.join(on_file, "customer_id").filter(F.col("ship_country") != F.col("customer_country")).select(
        "customer_id", "ship_country", "customer_country", "orders", "customer_orders", "first_ordered_at", "last_ordered_at"
    )


# Purchase counts are told apart to this many steps for each doubling.
COUNT_STEPS = 8


def _habits(purchases: DataFrame, before: dt.datetime) -> DataFrame:
    """``customer_id, frequency, idle`` of everyone who bought ``before`` a
    moment: purchases on a logarithmic scale, and months since the last one."""
    return purchases.filter(F.col("ordered_at") < ntz_literal(before)).groupBy("customer_id").agg(
        F.round(F.log2(F.count("*")) * COUNT_STEPS).cast("int").alias("frequency"),
        F.least(F.lit(before.year * 12 + before.month - 1) - F.max(month_index(F.col("ordered_at"))), F.lit(60)).cast("int").alias("idle"),
    )


def _inputs(frequency: np.ndarray, idle: np.ndarray) -> np.ndarray:
    return np.stack([np.ones(len(frequency)), frequency / COUNT_STEPS, np.log1p(idle)], axis=1)


def fit_return_model(cells: list[tuple[int, int, int, int]], ridge: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression, from the number of customers and of
    returning ones for each ``frequency`` and ``idle``, by Newton's method."""
    frequency, idle, customers, returned = np.array(sorted(cells), float).reshape(-1, 4).T
    inputs, weights = _inputs(frequency, idle), np.zeros(3)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (returned - customers * chance) - ridge * weights
        curve = (inputs * (customers * chance * (1 - chance))[:, None]).T @ inputs + ridge * np.eye(3)
        step = np.linalg.solve(curve, slope)
        weights = weights + step
        if np.abs(step).max() < 1e-10:
            break
    return weights


def next_quarter_buyers(spark: SparkSession, tables_dir: str, start: dt.datetime = dt.datetime(2026, 10, 1)) -> DataFrame:
    """The chance that each buyer buys again in the quarter from ``start`` on,
    and whether they did.

    Learned from the quarter before: who had bought earlier, and who of them
    bought in it.  Spark counts customers by habit, so the fit sees a table of a
    few thousand cells at most, whatever the number of customers."""
    quarter = lambda shift: dt.datetime(start.year + (start.month - 1 + shift) // 12, (start.month - 1 + shift) % 12 + 1, 1)
    purchases = completed_filter(read_orders(spark, tables_dir)).filter(F.col("customer_id").isNotNull() & F.col("ordered_at").isNotNull())

    def with_outcome(begin: dt.datetime, end: dt.datetime) -> DataFrame:
        within = (F.col("ordered_at") >= ntz_literal(begin)) & (F.col("ordered_at") < ntz_literal(end))
        buyers = purchases.filter(within).select("customer_id", F.lit(True).alias("bought")).distinct()
        return _habits(purchases, begin).join(buyers, "customer_id", "left").withColumn("bought", F.coalesce("bought", F.lit(False)))

    cells = with_outcome(quarter(-3), start).groupBy("frequency", "idle").agg(F.count("*"), F.count_if("bought")).collect()
    constant, by_frequency, by_idle = map(float, fit_return_model([tuple(cell) for cell in cells]))
    logit = constant + by_frequency * F.col("frequency") / COUNT_STEPS + by_idle * F.log1p("idle")
    return with_outcome(start, quarter(3)).select("customer_id", (1 / (1 + F.exp(-logit))).alias("probability"), "bought")


OUTLIER_ORDER_AMOUNTS_SQL = """
WITH used AS (
    SELECT * FROM (
        SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST) = 1
    ) WHERE status = 'completed' AND customer_id IS NOT NULL AND total_amount > 0
), usual AS (
    SELECT customer_id, count(*) AS customer_orders,
           CAST(quantile_disc(total_amount, 0.5) AS DECIMAL(13,3)) AS low,
           CAST(-quantile_disc(-total_amount, 0.5) AS DECIMAL(13,3)) AS high
    FROM used GROUP BY customer_id HAVING count(*) >= 5
)
SELECT order_id, customer_id, ordered_at, total_amount, CAST((low + high) * 0.5 AS DECIMAL(13,3)) AS median_amount, customer_orders
FROM used JOIN usual USING (customer_id) WHERE total_amount > 10 * (low + high)
"""

CUSTOMER_COUNTRY_MIGRATION_SQL = r"""
WITH used AS (
    SELECT customer_id, ordered_at, upper(trim(ship_country, E' \t\n\r')) AS ship_country,
           upper(trim(country, E' \t\n\r')) AS customer_country
    FROM (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST) = 1)
    JOIN order_shipping USING (order_id) JOIN shop_customers USING (customer_id)
), known AS (
    SELECT *, count(*) OVER (PARTITION BY customer_id) AS customer_orders FROM used
    WHERE regexp_full_match(ship_country, '[A-Z]{2}') AND regexp_full_match(customer_country, '[A-Z]{2}')
)
SELECT customer_id, ship_country, customer_country, count(*) AS orders, customer_orders,
       min(ordered_at) AS first_ordered_at, max(ordered_at) AS last_ordered_at
FROM known WHERE ship_country <> customer_country GROUP BY ALL
"""
