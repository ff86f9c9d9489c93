"""Aggregations of the order reports.

Every aggregate is a hash aggregate with a partial (map-side) step, so a guest
account holding a large share of the rows is reduced inside each input
partition before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions import money
from shoplake.functions.dates import month_start, month_text
from shoplake.functions.labels import size_label
from shoplake.operators.filters import completed_filter, country_match
from shoplake.operators.quality import is_valid
from shoplake.operators.ranking import global_rank
from shoplake.schema import COMPLETED, INVALID, VALID, VIP_MIN_AVG_VALUE, VIP_MIN_ORDERS
from shoplake.workspace import materialize


def monthly_revenue(orders: DataFrame) -> DataFrame:
    """Completed revenue and order count per calendar month (DATE ``month``).

    Rows with a NULL date form one group with a NULL month.  Revenue sums the
    amounts as stored (negatives count, NULLs skip), NULL when all are NULL.
    """
    return (
        completed_filter(orders)
        .groupBy(month_start(F.col("ordered_at")).alias("month"))
        .agg(
            F.sum(money.present(orders, "total_amount")).alias("revenue"),
            F.count(F.lit(1)).alias("orders"),
        )
    )


def with_growth(monthly: DataFrame) -> DataFrame:
    """Add ``mom_growth_pct`` against the preceding row in month order.

    The preceding row is the previous month that has data (gaps are not
    filled) and the NULL month sorts last.  The window sees one row per month,
    so its single partition is bounded by the calendar, not by the data.
    """
    by_month = Window.orderBy(F.col("month").asc_nulls_last())
    previous = F.lag("revenue").over(by_month)
    return monthly.withColumn("mom_growth_pct", money.growth_pct(F.col("revenue"), previous))


def monthly_revenue_report(orders: DataFrame) -> DataFrame:
    """``month`` (yyyy-MM), ``revenue``, ``orders``, ``mom_growth_pct``,
    ascending with the NULL month last."""
    report = with_growth(monthly_revenue(orders))
    return report.orderBy(F.col("month").asc_nulls_last()).select(
        month_text(F.col("month")).alias("month"),
        F.col("revenue").cast("decimal(22,2)").alias("revenue"),
        "orders",
        "mom_growth_pct",
    )


def customer_value(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per known customer with completed orders: ``order_count`` (rows, NULL
    amounts included), ``total_value`` (sum, NULLs skipped) and
    ``avg_order_value`` (exact average of the non-NULL amounts, rounded half
    away from zero to 2 places).

    Orders are aggregated per customer before the join, which is valid because
    ``customer_id`` is unique in the customer table; the join then pairs
    distinct keys and no hot key can skew it.
    """
    amount = money.present(orders, "total_amount")
    per_customer = (
        completed_filter(orders)
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.sum(amount).alias("total_value"),
            F.count(amount).alias("_priced"),
        )
    )
    attrs = customers.select("customer_id", "full_name", "country")
    return attrs.join(per_customer, on="customer_id", how="inner").select(
        "customer_id",
        "full_name",
        "country",
        "order_count",
        money.exact_average(F.col("total_value"), F.col("_priced")).alias("avg_order_value"),
        F.col("total_value").cast("decimal(22,2)").alias("total_value"),
    )


def vip_filter(values: DataFrame, min_orders: int = VIP_MIN_ORDERS, min_avg: int = VIP_MIN_AVG_VALUE) -> DataFrame:
    """More than ``min_orders`` orders and a *rounded* average strictly above
    ``min_avg``: 500.004 fails, 500.005 passes."""
    return values.filter((F.col("order_count") > min_orders) & (F.col("avg_order_value") > F.lit(min_avg)))


def vip_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Every VIP customer with ``customer_rank`` by total value, ties sharing
    a rank and leaving gaps."""
    # One row per VIP customer, read by the rank's planning pass and the
    # rank itself: computed once.
    vips = materialize(vip_filter(customer_value(orders, customers)))
    return global_rank(vips, "total_value", "customer_rank").select(
        "customer_id", "full_name", "country", "order_count", "avg_order_value", "total_value", "customer_rank"
    )


def top_customers(orders: DataFrame, customers: DataFrame, limit: int = 100) -> DataFrame:
    """VIP customers with ``customer_rank <= limit``; ties can return more
    than ``limit`` rows.  ``limit`` of 0 or less is refused."""
    if isinstance(limit, bool) or not isinstance(limit, int):
        raise TypeError("limit must be an integer")
    if limit <= 0:
        raise ValueError(f"limit must be positive, got {limit}")
    return (
        vip_customers(orders, customers)
        .filter(F.col("customer_rank") <= limit)
        .orderBy("customer_rank", "customer_id")
    )


def order_summary(tagged: DataFrame) -> DataFrame:
    """One row over all rows of the chain, whatever their status or validity:
    ``total_rows``, ``total_revenue`` (cleaned amounts, 2 places, 0 when
    empty), ``valid_rows``, ``invalid_rows``, ``countries`` (distinct,
    ascending by code point) and the first and last order time.

    ``tagged`` must carry cleaned amounts and ``validation_status``.
    """
    return tagged.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.coalesce(F.sum(money.clean(tagged, "total_amount")), F.lit(0)).cast("decimal(22,2)").alias("total_revenue"),
        F.count_if(F.col("validation_status") == VALID).alias("valid_rows"),
        F.count_if(F.col("validation_status") == INVALID).alias("invalid_rows"),
        F.sort_array(F.collect_set("country")).alias("countries"),
        F.min("ordered_at").alias("first_ordered_at"),
        F.max("ordered_at").alias("last_ordered_at"),
    )


def size_label_counts(extract: DataFrame) -> DataFrame:
    """Rows per size label of the cleaned amount; absent labels have no row."""
    label = size_label(money.clean(extract, "total_amount"))
    return extract.groupBy(label.alias("order_size_label")).agg(F.count(F.lit(1)).alias("orders"))


def quality_counters(extract: DataFrame, countries=None) -> DataFrame:
    """One row of data-quality counters: rows in, rows after the country
    filter, invalid rows, amounts filled (missing only; negatives are cleaned
    but not counted) and rows passing the valid-and-completed filter.

    All five counters come from one aggregate over one scan: the country
    filter is evaluated as a flag instead of a second pass.
    """
    keep = country_match(countries)
    valid = is_valid(extract)
    return extract.agg(
        F.count(F.lit(1)).alias("rows_extracted"),
        F.count_if(keep).alias("rows_after_country_filter"),
        F.count_if(keep & ~valid).alias("invalid_rows"),
        F.count_if(keep & money.is_missing(extract, "total_amount")).alias("amounts_filled"),
        F.count_if(keep & valid & (F.col("status") == COMPLETED)).alias("rows_passing"),
    )


def run_statistics(extract: DataFrame, countries=None, prefix: str = "raw", entity: str = "orders") -> DataFrame:
    """Counters, summary and snapshot row counts of an export run in one pass.

    One row per calendar month of the extract (NULL for undated rows) with
    the partial counters of that month; :func:`combine_run_statistics` merges
    the rows on the driver.  The result has one row per month, so collecting
    it is bounded by the calendar, not by the data.
    """
    from shoplake.functions.dates import month_start
    from shoplake.functions.keys import month_key

    keep = country_match(countries)
    valid = is_valid(extract)
    passing = keep & valid & (F.col("status") == COMPLETED)
    cleaned = money.clean(extract, "total_amount")
    grouped = extract.groupBy(month_start(F.col("ordered_at")).alias("_month")).agg(
        F.count(F.lit(1)).alias("rows_extracted"),
        F.count_if(keep).alias("rows_after_country_filter"),
        F.count_if(keep & ~valid).alias("invalid_rows"),
        F.count_if(keep & money.is_missing(extract, "total_amount")).alias("amounts_filled"),
        F.count_if(passing).alias("rows_passing"),
        F.sum(F.when(keep, cleaned)).alias("revenue"),
        F.count_if(keep & valid).alias("valid_rows"),
        F.collect_set(F.when(keep, F.col("country"))).alias("countries"),
        F.min(F.when(keep, F.col("ordered_at"))).alias("first_ordered_at"),
        F.max(F.when(keep, F.col("ordered_at"))).alias("last_ordered_at"),
    )
    # The key text is formatted once per month, after the aggregation.
    return grouped.withColumn("partition_key", month_key(F.col("_month"), prefix, entity)).drop("_month")


def combine_run_statistics(rows) -> tuple[dict, dict, list[tuple[str, int]]]:
    """Merge the per-month rows of :func:`run_statistics` into the run's
    counters, its summary and its snapshot keys with rows (ascending)."""
    import decimal

    counters = {k: 0 for k in ("rows_extracted", "rows_after_country_filter", "invalid_rows", "amounts_filled", "rows_passing")}
    revenue = decimal.Decimal(0)
    valid = 0
    countries: set[str] = set()
    firsts, lasts, keys = [], [], []
    for r in rows:
        for k in counters:
            counters[k] += r[k]
        revenue += r["revenue"] or 0
        valid += r["valid_rows"]
        countries.update(r["countries"])
        if r["first_ordered_at"] is not None:
            firsts.append(r["first_ordered_at"])
            lasts.append(r["last_ordered_at"])
        if r["partition_key"] is not None and r["rows_passing"]:
            keys.append((r["partition_key"], r["rows_passing"]))
    summary = {
        "total_rows": counters["rows_after_country_filter"],
        "total_revenue": revenue.quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP),
        "valid_rows": valid,
        "invalid_rows": counters["invalid_rows"],
        "countries": sorted(countries, key=lambda c: c.encode("utf-8")),
        "first_ordered_at": min(firsts) if firsts else None,
        "last_ordered_at": max(lasts) if lasts else None,
    }
    return counters, summary, sorted(keys)
