"""Customer analytics over completed orders: activity, cohorts, spans, gaps,
value deciles, RFM scores, segments and per-country leaders."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.functions.dates import micros_between, month_index, month_text
from shoplake.operators import aggregates
from shoplake.operators.filters import completed_filter
from shoplake.operators.ranking import better_than, rank_key, rank_plan
from shoplake.plans import presets
from shoplake.sources.tables import read_customers, read_orders
from shoplake.workspace import materialize

log = logging.getLogger(__name__)

MONEY = "decimal(22,2)"
MICROS_PER_DAY = 86_400_000_000


def buyer_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed orders with a date and a customer id (unknown ids count)."""
    orders = completed_filter(read_orders(spark, tables_dir))
    return orders.filter(F.col("ordered_at").isNotNull() & F.col("customer_id").isNotNull())


def _buyer_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (customer, month index) pairs: the activity of each buyer.

    The reports read these pairs twice (for first months and for activity),
    so they are checkpointed once: one scan of the orders instead of two."""
    orders = buyer_orders(spark, tables_dir)
    return materialize(orders.select("customer_id", month_index(F.col("ordered_at")).alias("m")).distinct())


def _index_to_text(col) -> F.Column:
    return month_text(F.make_date(F.floor(col / 12).cast("int"), (col % 12 + 1).cast("int"), F.lit(1)))


def monthly_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct buying customers per month (exact)."""
    orders = buyer_orders(spark, tables_dir)
    return orders.groupBy(month_text(F.col("ordered_at")).alias("month")).agg(
        F.count_distinct("customer_id").alias("active_customers")
    )


def new_buyers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose first completed order falls in each month."""
    firsts = buyer_orders(spark, tables_dir).groupBy("customer_id").agg(F.min("ordered_at").alias("first"))
    return firsts.groupBy(month_text(F.col("first")).alias("month")).agg(F.count(F.lit(1)).alias("new_buyers"))


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buyers grouped by the month of their first order, with how many of
    them buy in each later month.  Works on distinct (buyer, month) pairs, so
    a buyer with many orders weighs one per month."""
    active = _buyer_months(spark, tables_dir)
    cohort = active.groupBy("customer_id").agg(F.min("m").alias("c"))
    pairs = active.join(cohort, on="customer_id")
    counts = pairs.groupBy("c", (F.col("m") - F.col("c")).alias("since")).agg(F.count(F.lit(1)).alias("customers"))
    sizes = cohort.groupBy("c").agg(F.count(F.lit(1)).alias("cohort_size"))
    return counts.join(sizes, on="c").select(
        _index_to_text(F.col("c")).alias("cohort_month"),
        F.col("since").cast("int").alias("months_since"),
        "customers",
        "cohort_size",
    )


def repeat_buyer_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, buyers and those of them who bought in an earlier month."""
    active = _buyer_months(spark, tables_dir)
    first = active.groupBy("customer_id").agg(F.min("m").alias("first_m"))
    monthly = active.join(first, on="customer_id").groupBy("m").agg(
        F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("m") > F.col("first_m")).alias("repeat_buyers")
    )
    return monthly.select(
        _index_to_text(F.col("m")).alias("month"),
        "buyers",
        "repeat_buyers",
        (F.col("repeat_buyers").cast("double") / F.col("buyers").cast("double")).alias("repeat_share"),
    )


def customer_order_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per buyer: first and last order time, order count, days between."""
    spans = buyer_orders(spark, tables_dir).groupBy("customer_id").agg(
        F.min("ordered_at").alias("first_order_at"),
        F.max("ordered_at").alias("last_order_at"),
        F.count(F.lit(1)).alias("completed_orders"),
    )
    return spans.withColumn("active_days", F.datediff(F.to_date("last_order_at"), F.to_date("first_order_at")))


def inter_order_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average days between consecutive orders of each repeat buyer.

    The mean of consecutive gaps telescopes to (last - first) / (n - 1), so a
    plain aggregate gives it without sorting any buyer's orders.
    """
    spans = buyer_orders(spark, tables_dir).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.min("ordered_at").alias("lo"), F.max("ordered_at").alias("hi")
    )
    micros = micros_between(F.col("lo"), F.col("hi"))
    return spans.filter(F.col("orders") >= 2).select(
        "customer_id",
        "orders",
        (micros.cast("double") / F.lit(float(MICROS_PER_DAY)) / (F.col("orders") - 1).cast("double")).alias("avg_gap_days"),
    )


def customers_without_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers that appear in no order of any status.

    The ids are reduced before the join, so an account with very many orders
    is one row of it."""
    customers = read_customers(spark, tables_dir)
    ids = read_orders(spark, tables_dir).select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()
    return customers.join(ids, on="customer_id", how="left_anti")


def top_customers_by_country(spark: SparkSession, tables_dir: str, per_country: int = 3) -> DataFrame:
    """The highest-value VIP customers within each customer country, ties kept.

    A rank window partitioned by country with a ``rank <= k`` filter lets
    Spark trim each partition to its top rows before the shuffle
    (``WindowGroupLimit``), so a large country is never sent whole to a task.
    """
    vips = aggregates.vip_filter(aggregates.customer_value(read_orders(spark, tables_dir), read_customers(spark, tables_dir)))
    by_country = Window.partitionBy("country").orderBy(F.col("total_value").desc())
    ranked = vips.withColumn("country_rank", F.rank().over(by_country))
    return ranked.filter(F.col("country_rank") <= per_country).select(
        "country", "customer_id", "full_name", "total_value", "country_rank"
    )


def customer_value_deciles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every known customer with completed orders placed in a value decile:
    1 + floor(10 * G / N), G the customers with a strictly larger total."""
    values = aggregates.customer_value(read_orders(spark, tables_dir), read_customers(spark, tables_dir))
    values = materialize(values.filter(F.col("total_value").isNotNull()).select("customer_id", "total_value"))
    cuts, extra = rank_plan(values, {"total_value": rank_key("total_value")}, {"n": F.count(F.lit(1))})
    n = extra["n"]
    ranked = better_than(values, "total_value", "_g", descending=True, cuts=cuts["total_value"])
    return ranked.select(
        "customer_id", "total_value", (F.floor(F.col("_g") * 10 / F.lit(max(n, 1))) + 1).cast("int").alias("value_decile")
    )


def rfm_table(spark: SparkSession, tables_dir: str, as_of: dt.date) -> DataFrame:
    """Recency (days from the last order date to ``as_of``), frequency (rows)
    and monetary value (sum of amounts, 0 when none) per buyer."""
    per = buyer_orders(spark, tables_dir).groupBy("customer_id").agg(
        F.max("ordered_at").alias("_last"), F.count(F.lit(1)).alias("frequency"), F.sum("total_amount").alias("_m")
    )
    return per.select(
        "customer_id",
        F.datediff(F.lit(as_of.isoformat()).cast("date"), F.to_date("_last")).alias("recency_days"),
        "frequency",
        F.coalesce(F.col("_m"), F.lit(0)).cast(MONEY).alias("monetary"),
    )


def rfm_scores(spark: SparkSession, tables_dir: str, as_of: dt.date = presets.AS_OF) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 per buyer: 5 - floor(5B/N),
    B the buyers strictly better on that measure; equal values, equal scores."""
    table = materialize(rfm_table(spark, tables_dir, as_of))
    keys = {
        "recency_days": rank_key("recency_days", descending=False),
        "frequency": rank_key("frequency"),
        "monetary": rank_key("monetary"),
    }
    cuts, extra = rank_plan(table, keys, {"n": F.count(F.lit(1))})
    n = max(extra["n"], 1)
    scored = better_than(table, "recency_days", "_br", descending=False, cuts=cuts["recency_days"])
    scored = better_than(scored, "frequency", "_bf", descending=True, cuts=cuts["frequency"])
    scored = better_than(scored, "monetary", "_bm", descending=True, cuts=cuts["monetary"])

    def score(b):
        return (F.lit(5) - F.floor(F.col(b) * 5 / F.lit(n))).cast("int")

    return scored.select(
        "customer_id",
        F.col("recency_days").cast("int").alias("recency_days"),
        "frequency",
        "monetary",
        score("_br").alias("r_score"),
        score("_bf").alias("f_score"),
        score("_bm").alias("m_score"),
    )


def customer_segments(
    spark: SparkSession,
    tables_dir: str,
    k: int = 4,
    seed: int = 7,
    as_of: dt.date = presets.AS_OF,
    max_iterations: int = 1000,
) -> DataFrame:
    """Buyers grouped into ``k`` segments by recency, frequency and spend.

    Features are log-scaled and standardised, then Spark ML's k-means moves
    the segment centres until they settle (distributed Lloyd iterations with
    k-means|| initialisation).  Centres that still move after
    ``max_iterations`` are reported by a warning.  Output: each buyer's
    segment and features.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    table = rfm_table(spark, tables_dir, as_of)
    feats = table.select(
        "*",
        F.log1p(F.greatest(F.col("recency_days"), F.lit(0)).cast("double")).alias("_r"),
        F.log1p(F.col("frequency").cast("double")).alias("_f"),
        F.log1p(F.greatest(F.col("monetary"), F.lit(0)).cast("double")).alias("_m"),
    )
    vec = VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw").transform(feats)
    scaled = StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True).fit(vec).transform(vec)
    model = KMeans(k=k, seed=seed, featuresCol="_x", predictionCol="segment", maxIter=max_iterations, tol=1e-6).fit(scaled)
    if model.summary.numIter >= max_iterations:
        log.warning("customer_segments: the centres had not settled after %d iterations", max_iterations)
    return model.transform(scaled).select(
        "customer_id", F.col("segment").cast("int").alias("segment"), "recency_days", "frequency", "monetary"
    )


# Reference SQL (DuckDB), over views named after the tables.

_BUYER = """SELECT * FROM shop_orders WHERE status = 'completed' AND ordered_at IS NOT NULL AND customer_id IS NOT NULL"""

MONTHLY_ACTIVE_CUSTOMERS_SQL = f"""
SELECT strftime(ordered_at, '%Y-%m') AS month, count(DISTINCT customer_id) AS active_customers
FROM ({_BUYER}) o GROUP BY 1
"""

NEW_BUYERS_BY_MONTH_SQL = f"""
SELECT strftime(f, '%Y-%m') AS month, count(*) AS new_buyers
FROM (SELECT customer_id, min(ordered_at) AS f FROM ({_BUYER}) o GROUP BY 1) x GROUP BY 1
"""

_ACTIVE = f"""SELECT DISTINCT customer_id, year(ordered_at) * 12 + month(ordered_at) - 1 AS m FROM ({_BUYER}) o"""

COHORT_RETENTION_SQL = f"""
WITH a AS ({_ACTIVE}), c AS (SELECT customer_id, min(m) AS c FROM a GROUP BY 1),
s AS (SELECT c, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT strftime(make_date(CAST(floor(c.c / 12) AS INTEGER), CAST(c.c % 12 + 1 AS INTEGER), 1), '%Y-%m') AS cohort_month,
       CAST(a.m - c.c AS INTEGER) AS months_since, count(*) AS customers, s.cohort_size
FROM a JOIN c USING (customer_id) JOIN s ON s.c = c.c
GROUP BY c.c, a.m - c.c, s.cohort_size
"""

REPEAT_BUYER_SHARE_SQL = f"""
WITH a AS ({_ACTIVE}), f AS (SELECT customer_id, min(m) AS f FROM a GROUP BY 1)
SELECT strftime(make_date(CAST(floor(a.m / 12) AS INTEGER), CAST(a.m % 12 + 1 AS INTEGER), 1), '%Y-%m') AS month,
       count(*) AS buyers, count(*) FILTER (WHERE a.m > f.f) AS repeat_buyers,
       CAST(count(*) FILTER (WHERE a.m > f.f) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS repeat_share
FROM a JOIN f USING (customer_id) GROUP BY a.m
"""

CUSTOMER_ORDER_SPAN_SQL = f"""
SELECT customer_id, min(ordered_at) AS first_order_at, max(ordered_at) AS last_order_at,
       count(*) AS completed_orders,
       CAST(date_diff('day', CAST(min(ordered_at) AS DATE), CAST(max(ordered_at) AS DATE)) AS INTEGER) AS active_days
FROM ({_BUYER}) o GROUP BY 1
"""

INTER_ORDER_GAPS_SQL = f"""
SELECT customer_id, count(*) AS orders,
       CAST(date_diff('microsecond', min(ordered_at), max(ordered_at)) AS DOUBLE) / 86400000000.0
         / CAST(count(*) - 1 AS DOUBLE) AS avg_gap_days
FROM ({_BUYER}) o GROUP BY 1 HAVING count(*) >= 2
"""

CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT * FROM shop_customers c
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.customer_id = c.customer_id)
"""

_VALUE_SQL = """
WITH p AS (
  SELECT customer_id, count(*) AS order_count, sum(total_amount) AS total_value, count(total_amount) AS priced
  FROM shop_orders WHERE status = 'completed' GROUP BY customer_id
)
SELECT c.customer_id, c.full_name, c.country, p.order_count, p.total_value,
       CASE WHEN p.priced = 0 THEN NULL ELSE
         sign(p.total_value) * ((2 * abs(CAST(p.total_value * 100 AS HUGEINT)) + p.priced) // (2 * p.priced)) END AS avg_cents
FROM shop_customers c JOIN p ON c.customer_id = p.customer_id
"""

TOP_CUSTOMERS_BY_COUNTRY_SQL = f"""
SELECT country, customer_id, full_name, CAST(total_value AS DECIMAL(22,2)) AS total_value,
       CAST(rank() OVER (PARTITION BY country ORDER BY total_value DESC) AS INTEGER) AS country_rank
FROM ({_VALUE_SQL}) v WHERE order_count > 2 AND avg_cents > 50000
QUALIFY country_rank <= 3
"""

CUSTOMER_VALUE_DECILES_SQL = f"""
WITH v AS (SELECT customer_id, total_value FROM ({_VALUE_SQL}) x WHERE total_value IS NOT NULL)
SELECT customer_id, CAST(total_value AS DECIMAL(22,2)) AS total_value,
       CAST(1 + floor(10 * (rank() OVER (ORDER BY total_value DESC) - 1) / (SELECT count(*) FROM v)) AS INTEGER)
         AS value_decile
FROM v
"""

RFM_SCORES_SQL = f"""
WITH t AS (
  SELECT customer_id, CAST(date_diff('day', CAST(max(ordered_at) AS DATE), DATE '2026-12-31') AS INTEGER) AS recency_days,
         count(*) AS frequency, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(22,2)) AS monetary
  FROM ({_BUYER}) o GROUP BY 1
), n AS (SELECT count(*) AS n FROM t)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(5 - floor(5 * (rank() OVER (ORDER BY recency_days ASC) - 1) / n) AS INTEGER) AS r_score,
       CAST(5 - floor(5 * (rank() OVER (ORDER BY frequency DESC) - 1) / n) AS INTEGER) AS f_score,
       CAST(5 - floor(5 * (rank() OVER (ORDER BY monetary DESC) - 1) / n) AS INTEGER) AS m_score
FROM t, n
"""


def first_order_value_by_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cohort month (month of a buyer's first completed order): buyers,
    buyers whose first order carries an amount, and the exact average of
    those first amounts rounded half away from zero to 2 places.

    A buyer's first order is its least (ordered_at, order_id); picking it is a
    ``min`` over a struct, a partial aggregate with no per-buyer sort."""
    from shoplake.functions import money

    first = buyer_orders(spark, tables_dir).groupBy("customer_id").agg(
        F.min(F.struct("ordered_at", "order_id", "total_amount")).alias("f")
    )
    cohorts = first.groupBy(month_text(F.col("f.ordered_at")).alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count("f.total_amount").alias("priced_buyers"),
        F.sum("f.total_amount").alias("_sum"),
    )
    return cohorts.select(
        "cohort_month", "buyers", "priced_buyers",
        money.exact_average(F.col("_sum"), F.col("priced_buyers")).alias("avg_first_order_value"),
    )


FIRST_ORDER_VALUE_BY_COHORT_SQL = f"""
WITH f AS (
  SELECT customer_id, ordered_at, total_amount FROM ({_BUYER}) o
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY ordered_at, order_id,
                             total_amount NULLS FIRST) = 1
)
SELECT strftime(ordered_at, '%Y-%m') AS cohort_month, count(*) AS buyers, count(total_amount) AS priced_buyers,
       CASE WHEN count(total_amount) = 0 THEN NULL ELSE CAST(CAST(
         sign(sum(total_amount)) * ((2 * abs(CAST(sum(total_amount) * 100 AS HUGEINT)) + count(total_amount))
                                     // (2 * count(total_amount))) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(22,2)) END
         AS avg_first_order_value
FROM f GROUP BY 1
"""
