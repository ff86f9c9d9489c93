"""Approximate reports that stay cheap over the full history at scale.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``) and
quantiles use Greenwald-Khanna summaries (``percentile_approx``); both are
mergeable aggregate buffers of fixed size, combined map-side like any other
partial aggregate, so no group is ever materialised in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.dates import month_text
from shoplake.operators import aggregates
from shoplake.operators.filters import completed_filter
from shoplake.sources.tables import read_customers, read_orders

# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summaries: rank error at most n / ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_monthly_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct buying customers per month."""
    orders = completed_filter(read_orders(spark, tables_dir))
    orders = orders.filter(F.col("ordered_at").isNotNull() & F.col("customer_id").isNotNull())
    return orders.groupBy(month_text(F.col("ordered_at")).alias("month")).agg(
        F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("long").alias("est_active_customers")
    )


def approx_order_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of completed amounts per month."""
    orders = completed_filter(read_orders(spark, tables_dir))
    orders = orders.filter(F.col("ordered_at").isNotNull() & F.col("total_amount").isNotNull())
    q = F.percentile_approx("total_amount", F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99)), QUANTILE_ACCURACY)
    monthly = orders.groupBy(month_text(F.col("ordered_at")).alias("month")).agg(q.alias("q"))
    return monthly.select(
        "month",
        F.col("q")[0].cast("decimal(12,2)").alias("p50"),
        F.col("q")[1].cast("decimal(12,2)").alias("p90"),
        F.col("q")[2].cast("decimal(12,2)").alias("p99"),
    )


def approx_distinct_customers_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct buying customers per customer country.

    Known customers only; each order carries its customer's country.  The
    orders are reduced to distinct buyer ids before they meet the customer
    table, so the join handles one row per buyer.
    """
    orders = completed_filter(read_orders(spark, tables_dir))
    buyers = orders.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()
    attrs = read_customers(spark, tables_dir).select("customer_id", "country")
    return buyers.join(attrs, on="customer_id").groupBy("country").agg(
        F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("long").alias("est_customers")
    )


# Ids holding at least this share of completed orders are reported.
HEAVY_SHARE = 0.00075


def approx_heavy_buyers(spark: SparkSession, tables_dir: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Customer ids placing an outsized share of completed orders.

    Per-id counts come from a partially aggregated ``groupBy`` (a hot id is
    summed inside each input partition before the shuffle), so the counts
    are exact; ids at or above ``share`` of all counted rows are reported.
    The cut lies between the must-report share (0.001) and the must-not share
    (0.0005), so exact counts satisfy both.
    """
    orders = completed_filter(read_orders(spark, tables_dir)).filter(F.col("customer_id").isNotNull())
    counts = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("est_orders"))
    total = counts.agg(F.sum("est_orders")).first()[0] or 0
    return counts.filter(F.col("est_orders") >= F.lit(share * total))


def approx_customer_value_median_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median lifetime completed value of customers per country."""
    values = aggregates.customer_value(read_orders(spark, tables_dir), read_customers(spark, tables_dir))
    values = values.filter(F.col("total_value").isNotNull())
    return values.groupBy("country").agg(
        F.count(F.lit(1)).alias("customers"),
        F.percentile_approx("total_value", 0.5, QUANTILE_ACCURACY).cast("decimal(22,2)").alias("median_value"),
    )
