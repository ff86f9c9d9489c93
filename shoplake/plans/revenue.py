"""Revenue analytics over completed orders: by month, day, country and band,
with growth, running and rolling totals, concentration and a trend forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.functions import money
from shoplake.functions.dates import month_start, month_text
from shoplake.operators import aggregates, timeseries
from shoplake.operators.filters import completed_filter
from shoplake.operators.ranking import better_counts, rank_key, rank_plan
from shoplake.sources.tables import read_customers, read_orders
from shoplake.workspace import materialize

MONEY = "decimal(22,2)"


def _completed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return completed_filter(read_orders(spark, tables_dir))


def _dated_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders = _completed(spark, tables_dir).filter(F.col("ordered_at").isNotNull())
    return orders.groupBy(month_start(F.col("ordered_at")).alias("month")).agg(
        F.sum("total_amount").alias("revenue"), F.count(F.lit(1)).alias("orders")
    )


def monthly_revenue_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed revenue and count per calendar month and customer country."""
    orders = _completed(spark, tables_dir).withColumn("month", month_text(F.col("ordered_at")))
    per_customer = orders.groupBy("month", "customer_id").agg(
        F.sum("total_amount").alias("_rev"), F.count(F.lit(1)).alias("_n")
    )
    attrs = read_customers(spark, tables_dir).select("customer_id", "country")
    return (
        per_customer.join(attrs, on="customer_id", how="left")
        .groupBy("month", "country")
        .agg(F.sum("_rev").cast(MONEY).alias("revenue"), F.sum("_n").alias("orders"))
    )


def country_revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer country's share of all completed revenue (percent)."""
    orders = _completed(spark, tables_dir)
    per_customer = orders.groupBy("customer_id").agg(F.sum("total_amount").alias("_rev"), F.count(F.lit(1)).alias("_n"))
    attrs = read_customers(spark, tables_dir).select("customer_id", "country")
    by_country = (
        per_customer.join(attrs, on="customer_id", how="left")
        .groupBy("country")
        .agg(F.sum("_rev").cast(MONEY).alias("revenue"), F.sum("_n").alias("orders"))
    )
    # One row per country: the total over all of them is a bounded window.
    total = F.sum("revenue").over(Window.partitionBy())
    share = F.col("revenue").cast("double") * F.lit(100.0) / total.cast("double")
    return by_country.withColumn("share_pct", F.when(total == 0, F.lit(None)).otherwise(share))


def monthly_revenue_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly completed revenue over a gap-free calendar, empty months 0,
    with growth against the previous calendar month."""
    filled = timeseries.fill_months(_dated_monthly(spark, tables_dir)).withColumns(
        {
            "revenue": F.coalesce(F.col("revenue"), F.lit(0)).cast(MONEY),
            "orders": F.coalesce(F.col("orders"), F.lit(0)).cast("long"),
        }
    )
    grown = timeseries.growth_over_previous_month(filled)
    return timeseries.as_month_text(grown).select("month", "revenue", "orders", "mom_growth_pct")


def yoy_monthly_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed revenue per month against the same month a year earlier."""
    monthly = _dated_monthly(spark, tables_dir).drop("orders")
    joined = timeseries.year_over_year(monthly)
    growth = money.growth_pct(F.col("revenue"), F.col("prior_year_revenue"))
    return timeseries.as_month_text(joined).select(
        "month",
        F.col("revenue").cast(MONEY).alias("revenue"),
        F.col("prior_year_revenue").cast(MONEY).alias("prior_year_revenue"),
        growth.alias("yoy_growth_pct"),
    )


def revenue_running_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative completed revenue by month from the first month of history."""
    monthly = timeseries.running_total(_dated_monthly(spark, tables_dir))
    return timeseries.as_month_text(monthly).select(
        "month", F.col("revenue").cast(MONEY).alias("revenue"), F.col("cumulative_revenue").cast(MONEY).alias("cumulative_revenue")
    )


def _daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders = _completed(spark, tables_dir).filter(F.col("ordered_at").isNotNull())
    return orders.groupBy(F.to_date("ordered_at").alias("day")).agg(
        F.sum("total_amount").cast(MONEY).alias("revenue"), F.count(F.lit(1)).alias("orders")
    )


def daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed revenue and order count per calendar day that has orders."""
    return _daily(spark, tables_dir)


def rolling_30_day_revenue(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Each day's completed revenue and the trailing ``days``-day total."""
    rolled = timeseries.trailing_days(_daily(spark, tables_dir), days, out="rolling_30d_revenue")
    return rolled.select("day", "revenue", F.col("rolling_30d_revenue").cast(MONEY).alias("rolling_30d_revenue"))


def average_order_value_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact rounded average completed-order value per month (NULL month too)."""
    orders = _completed(spark, tables_dir)
    monthly = orders.groupBy(month_text(F.col("ordered_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("total_amount").alias("priced_orders"),
        F.sum("total_amount").alias("_sum"),
    )
    return monthly.select(
        "month", "orders", "priced_orders", money.exact_average(F.col("_sum"), F.col("priced_orders")).alias("avg_order_value")
    )


def cancellation_refund_rates_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of orders cancelled or refunded (exact status) per order month."""
    orders = read_orders(spark, tables_dir).filter(F.col("ordered_at").isNotNull())
    monthly = orders.groupBy(month_text(F.col("ordered_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("status") == "cancelled").alias("cancelled"),
        F.count_if(F.col("status") == "refunded").alias("refunded"),
    )
    return monthly.withColumns(
        {
            "cancel_rate": F.col("cancelled").cast("double") / F.col("orders").cast("double"),
            "refund_rate": F.col("refunded").cast("double") / F.col("orders").cast("double"),
        }
    )


# Order-value bands as (label, lower bound inclusive, upper bound exclusive);
# missing, negative and zero amounts have bands of their own.
AMOUNT_BANDS = (("0-10", 0, 10), ("10-100", 10, 100), ("100-1000", 100, 1000), ("1000-10000", 1000, 10000))
TOP_BAND = ("10000+", 10000)


def amount_band(amount):
    expr = F.when(amount.isNull(), "missing").when(amount < 0, "negative").when(amount == 0, "zero")
    for label, lo, hi in AMOUNT_BANDS:
        expr = expr.when((amount > lo if lo == 0 else amount >= lo) & (amount < hi), label)
    return expr.otherwise(TOP_BAND[0])


def order_amount_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed orders and revenue by order-value band."""
    orders = _completed(spark, tables_dir)
    return orders.groupBy(amount_band(F.col("total_amount")).alias("band")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").cast(MONEY).alias("revenue")
    )


def revenue_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of completed revenue from the top 10%, 20%, ... 100% of buyers.

    Buyer totals are ranked with :func:`better_counts` (no single-partition
    sort).  For each distinct total, the deciles whose cut falls inside its
    block of equal totals are found arithmetically, so each decile is
    produced exactly once without any join against the buyers.
    """
    orders = _completed(spark, tables_dir).filter(F.col("customer_id").isNotNull() & F.col("total_amount").isNotNull())
    totals = materialize(orders.groupBy("customer_id").agg(F.sum("total_amount").alias("total")))
    cuts, extra = rank_plan(totals, {"total": rank_key("total")}, {"n": F.count(F.lit(1)), "t": F.sum("total")})
    n, t = extra["n"] or 0, extra["t"]
    blocks = better_counts(totals, "total", descending=True, sums=("total",), cuts=cuts["total"])
    if n == 0:
        return spark.createDataFrame([], "decile INT, customers BIGINT, revenue_share DOUBLE")
    # Decile d cuts at k = ceil(d*n/10); the block with better < k <= better + here holds it.
    lo = F.floor(F.col("better") * 10 / F.lit(n)) + 1
    hi = F.least(F.lit(10), F.floor((F.col("better") + F.col("here")) * 10 / F.lit(n)))
    cut = blocks.filter(hi >= lo).select("*", F.explode(F.sequence(lo.cast("int"), hi.cast("int"))).alias("decile"))
    k = F.ceil(F.col("decile") * F.lit(n) / 10).cast("long")
    top_sum = F.col("total_better") + (k - F.col("better")) * F.col("total")
    share = F.lit(None).cast("double") if not t else top_sum.cast("double") / F.lit(t).cast("double")
    return cut.select(F.col("decile").cast("int").alias("decile"), k.alias("customers"), share.alias("revenue_share"))


def revenue_trend_forecast(
    spark: SparkSession, tables_dir: str, first_month: str = "2024-01", last_month: str = "2026-12", horizon: int = 6
) -> DataFrame:
    """Straight-line trend of monthly completed revenue, forecast ahead.

    Months ``first_month``..``last_month`` with non-NULL revenue are the
    training points, ``t`` counting months from ``first_month``; ordinary
    least squares with intercept, from Spark's regression aggregates.
    """
    y0, m0 = (int(x) for x in first_month.split("-"))
    y1, m1 = (int(x) for x in last_month.split("-"))
    start, end = y0 * 12 + m0 - 1, y1 * 12 + m1 - 1
    monthly = aggregates.monthly_revenue(read_orders(spark, tables_dir))
    idx = F.year("month") * 12 + F.month("month") - 1
    train = monthly.filter(F.col("revenue").isNotNull() & (idx >= start) & (idx <= end)).select(
        (idx - start).cast("double").alias("t"), F.col("revenue").cast("double").alias("y")
    )
    fit = train.agg(F.regr_intercept("y", "t").alias("a"), F.regr_slope("y", "t").alias("b"))
    future = F.explode(F.sequence(F.lit(end - start + 1), F.lit(end - start + horizon))).alias("t")
    ahead = fit.select("a", "b", future)
    month = F.make_date(
        F.floor((F.col("t") + start) / 12).cast("int"), ((F.col("t") + start) % 12 + 1).cast("int"), F.lit(1)
    )
    return ahead.select(
        month_text(month).alias("month"),
        F.col("t").cast("int").alias("t"),
        (F.col("a") + F.col("b") * F.col("t")).alias("predicted_revenue"),
    )


# Reference SQL (DuckDB), over views named after the tables.

_COMPLETED = "SELECT * FROM shop_orders WHERE status = 'completed'"

MONTHLY_REVENUE_BY_COUNTRY_SQL = f"""
SELECT strftime(o.ordered_at, '%Y-%m') AS month, c.country,
       CAST(sum(o.total_amount) AS DECIMAL(22,2)) AS revenue, count(*) AS orders
FROM ({_COMPLETED}) o LEFT JOIN shop_customers c ON o.customer_id = c.customer_id
GROUP BY 1, 2
"""

COUNTRY_REVENUE_SHARE_SQL = f"""
WITH g AS (
  SELECT c.country, sum(o.total_amount) AS revenue, count(*) AS orders
  FROM ({_COMPLETED}) o LEFT JOIN shop_customers c ON o.customer_id = c.customer_id GROUP BY 1
)
SELECT country, CAST(revenue AS DECIMAL(22,2)) AS revenue, orders,
       CASE WHEN sum(revenue) OVER () = 0 THEN NULL
            ELSE CAST(revenue AS DOUBLE) * 100 / CAST(sum(revenue) OVER () AS DOUBLE) END AS share_pct
FROM g
"""

_DATED_MONTHLY = f"""
SELECT date_trunc('month', ordered_at)::DATE AS m, sum(total_amount) AS revenue, count(*) AS orders
FROM ({_COMPLETED}) o WHERE ordered_at IS NOT NULL GROUP BY 1
"""

MONTHLY_REVENUE_FILLED_SQL = f"""
WITH m AS ({_DATED_MONTHLY}),
cal AS (SELECT unnest(generate_series((SELECT min(m) FROM m), (SELECT max(m) FROM m), INTERVAL 1 MONTH))::DATE AS m),
f AS (SELECT cal.m, coalesce(m.revenue, 0) AS revenue, coalesce(m.orders, 0) AS orders FROM cal LEFT JOIN m ON cal.m = m.m),
g AS (SELECT *, lag(revenue) OVER (ORDER BY m) AS prev FROM f),
c AS (SELECT *, CAST((revenue - prev) * 100 AS HUGEINT) * 1000 AS n, CAST(prev * 100 AS HUGEINT) AS d FROM g)
SELECT strftime(m, '%Y-%m') AS month, CAST(revenue AS DECIMAL(22,2)) AS revenue, CAST(orders AS BIGINT) AS orders,
       CASE WHEN d IS NULL OR d = 0 THEN NULL
            ELSE CAST(sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // (2 * abs(d))) AS DOUBLE) / 10 END AS mom_growth_pct
FROM c
"""

YOY_MONTHLY_GROWTH_SQL = f"""
WITH m AS ({_DATED_MONTHLY}),
j AS (SELECT a.m, a.revenue, b.revenue AS prior FROM m a LEFT JOIN m b ON b.m = a.m - INTERVAL 12 MONTH),
c AS (SELECT *, CAST((revenue - prior) * 100 AS HUGEINT) * 1000 AS n, CAST(prior * 100 AS HUGEINT) AS d FROM j)
SELECT strftime(m, '%Y-%m') AS month, CAST(revenue AS DECIMAL(22,2)) AS revenue,
       CAST(prior AS DECIMAL(22,2)) AS prior_year_revenue,
       CASE WHEN d IS NULL OR d = 0 OR revenue IS NULL THEN NULL
            ELSE CAST(sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // (2 * abs(d))) AS DOUBLE) / 10 END AS yoy_growth_pct
FROM c
"""

REVENUE_RUNNING_TOTAL_SQL = f"""
WITH m AS ({_DATED_MONTHLY})
SELECT strftime(m, '%Y-%m') AS month, CAST(revenue AS DECIMAL(22,2)) AS revenue,
       CAST(sum(coalesce(revenue, 0)) OVER (ORDER BY m ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(22,2)) AS cumulative_revenue
FROM m
"""

DAILY_REVENUE_SQL = f"""
SELECT CAST(ordered_at AS DATE) AS day, CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue, count(*) AS orders
FROM ({_COMPLETED}) o WHERE ordered_at IS NOT NULL GROUP BY 1
"""

ROLLING_30_DAY_REVENUE_SQL = f"""
WITH d AS ({DAILY_REVENUE_SQL})
SELECT day, revenue,
       CAST(sum(revenue) OVER (ORDER BY day RANGE BETWEEN INTERVAL 29 DAY PRECEDING AND CURRENT ROW)
            AS DECIMAL(22,2)) AS rolling_30d_revenue
FROM d
"""

AVERAGE_ORDER_VALUE_BY_MONTH_SQL = f"""
SELECT strftime(ordered_at, '%Y-%m') AS month, count(*) AS orders, count(total_amount) AS priced_orders,
       CASE WHEN count(total_amount) = 0 THEN NULL ELSE CAST(CAST(
         sign(sum(total_amount)) * ((2 * abs(CAST(sum(total_amount) * 100 AS HUGEINT)) + count(total_amount))
                                     // (2 * count(total_amount))) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(22,2)) END
         AS avg_order_value
FROM ({_COMPLETED}) o GROUP BY 1
"""

CANCELLATION_REFUND_RATES_BY_MONTH_SQL = """
SELECT strftime(ordered_at, '%Y-%m') AS month, count(*) AS orders,
       count(*) FILTER (WHERE status = 'cancelled') AS cancelled,
       count(*) FILTER (WHERE status = 'refunded') AS refunded,
       CAST(count(*) FILTER (WHERE status = 'cancelled') AS DOUBLE) / CAST(count(*) AS DOUBLE) AS cancel_rate,
       CAST(count(*) FILTER (WHERE status = 'refunded') AS DOUBLE) / CAST(count(*) AS DOUBLE) AS refund_rate
FROM shop_orders WHERE ordered_at IS NOT NULL GROUP BY 1
"""

ORDER_AMOUNT_HISTOGRAM_SQL = f"""
SELECT CASE WHEN total_amount IS NULL THEN 'missing' WHEN total_amount < 0 THEN 'negative'
            WHEN total_amount = 0 THEN 'zero' WHEN total_amount < 10 THEN '0-10'
            WHEN total_amount < 100 THEN '10-100' WHEN total_amount < 1000 THEN '100-1000'
            WHEN total_amount < 10000 THEN '1000-10000' ELSE '10000+' END AS band,
       count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue
FROM ({_COMPLETED}) o GROUP BY 1
"""

REVENUE_CONCENTRATION_SQL = f"""
WITH b AS (
  SELECT customer_id, sum(total_amount) AS total FROM ({_COMPLETED}) o
  WHERE customer_id IS NOT NULL AND total_amount IS NOT NULL GROUP BY 1
), r AS (SELECT total, row_number() OVER (ORDER BY total DESC) AS pos FROM b),
n AS (SELECT count(*) AS n, sum(total) AS t FROM b),
d AS (SELECT unnest(range(1, 11)) AS decile)
SELECT CAST(d.decile AS INTEGER) AS decile, CAST(ceil(d.decile * n.n / 10.0) AS BIGINT) AS customers,
       CASE WHEN n.t = 0 THEN NULL ELSE
         CAST((SELECT sum(total) FROM r WHERE pos <= ceil(d.decile * n.n / 10.0)) AS DOUBLE) / CAST(n.t AS DOUBLE) END
         AS revenue_share
FROM d, n
"""

REVENUE_TREND_FORECAST_SQL = f"""
WITH m AS (
  SELECT (year(ordered_at) * 12 + month(ordered_at) - 1) - (2024 * 12) AS t, sum(total_amount) AS revenue
  FROM ({_COMPLETED}) o WHERE ordered_at IS NOT NULL GROUP BY 1
), f AS (
  SELECT regr_intercept(CAST(revenue AS DOUBLE), t) AS a, regr_slope(CAST(revenue AS DOUBLE), t) AS b
  FROM m WHERE revenue IS NOT NULL AND t BETWEEN 0 AND 35
)
SELECT strftime(make_date(2024 + CAST(floor(s / 12) AS INTEGER), CAST(s % 12 + 1 AS INTEGER), 1), '%Y-%m') AS month,
       CAST(s AS INTEGER) AS t, a + b * s AS predicted_revenue
FROM f, (SELECT unnest(range(36, 42)) AS s)
"""


def monthly_revenue_by_size_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed revenue and orders per month and size label of the cleaned
    amount (missing or negative amounts count as 0, label S): the mix of
    order sizes behind a month's revenue.  Undated rows form a NULL month."""
    from shoplake.functions.labels import size_label

    orders = _completed(spark, tables_dir)
    label = size_label(money.clean(orders, "total_amount"))
    return orders.groupBy(month_text(F.col("ordered_at")).alias("month"), label.alias("order_size_label")).agg(
        F.sum("total_amount").cast(MONEY).alias("revenue"), F.count(F.lit(1)).alias("orders")
    )


MONTHLY_REVENUE_BY_SIZE_LABEL_SQL = f"""
SELECT strftime(ordered_at, '%Y-%m') AS month,
       CASE WHEN coalesce(greatest(total_amount, 0), 0) >= 1000 THEN 'XL'
            WHEN coalesce(greatest(total_amount, 0), 0) >= 500 THEN 'L'
            WHEN coalesce(greatest(total_amount, 0), 0) >= 100 THEN 'M' ELSE 'S' END AS order_size_label,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue, count(*) AS orders
FROM ({_COMPLETED}) o GROUP BY 1, 2
"""
