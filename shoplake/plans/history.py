"""Reports on how the order records changed over time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.dates import lookback_cutoff, month_start, month_text, ntz_literal
from shoplake.operators.quality import has_customer, has_good_amount
from shoplake.operators.versions import version_periods
from shoplake.schema import COMPLETED
from shoplake.sources.tables import read_customers, read_export_runs, read_orders


def order_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each order with the period in which it was current, the
    base for a report as of any past moment."""
    return version_periods(read_orders(spark, tables_dir))


def current_at(moment: Column) -> Column:
    """Whether a row of :func:`order_version_history` held just before
    ``moment``, when all that was written earlier counts."""
    return (F.col("valid_from").isNull() | (F.col("valid_from") < moment)) & (
        F.col("valid_to").isNull() | (F.col("valid_to") >= moment)
    )


def revenue_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's completed orders and revenue as known when the month closed,
    beside today's figures.

    A version counts for its own month alone, so its period is compared with
    that month's close and no version meets other months."""
    close = F.add_months(month_start("ordered_at"), 1).cast("timestamp_ntz")
    completed = version_periods(read_orders(spark, tables_dir)).filter((F.col("status") == COMPLETED) & F.col("ordered_at").isNotNull())
    then, now = current_at(close), F.col("is_current")
    revenue = lambda counted: F.coalesce(F.sum(F.when(counted, F.col("total_amount"))), F.lit(0)).cast("decimal(22,2)")
    return (
        completed.filter(then | now)
        .groupBy(month_start("ordered_at").alias("first"))
        .agg(
            F.count_if(then).alias("orders_at_close"), revenue(then).alias("revenue_at_close"),
            F.count_if(now).alias("orders_now"), revenue(now).alias("revenue_now"),
        )
        .select(month_text("first").alias("month"), "orders_at_close", "revenue_at_close", "orders_now", "revenue_now")
    )


def _passed(points: list[dt.datetime], at: Column, strictly: bool) -> Column:
    """How many of the sorted ``points`` lie before ``at``, or at it unless
    ``strictly``.  Rows beyond either end are told by one comparison."""
    if not points:
        return F.lit(0)
    behind = lambda point: at > point if strictly else at >= point
    inner = F.size(F.filter(F.array(*map(ntz_literal, points)), behind))
    return F.when(at.isNull() | ~behind(ntz_literal(points[0])), 0).when(behind(ntz_literal(points[-1])), len(points)).otherwise(inner)


def late_load_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export run that writes, the rows of its months that arrived later.

    What a row means to a run depends on which of the runs' moments it follows.
    So the orders are first reduced to counts per month, country and position
    between those moments.  All runs are then read from this small table; the
    runs are job arguments, a short list."""
    runs = [
        (row["run_id"], row["countries"], lookback_cutoff(row["as_of"], row["days_back"]), row["processed_at"].astimezone(dt.timezone.utc).replace(tzinfo=None))
        for row in read_export_runs(spark, tables_dir).filter(~F.col("dry_run") & (F.col("days_back") > 0)).collect()
    ]
    cutoffs, ends = sorted({run[2] for run in runs}), sorted({run[3] for run in runs})
    named = read_customers(spark, tables_dir).select("customer_id", "full_name", "country")
    joined = read_orders(spark, tables_dir).join(named, "customer_id")
    cube = (
        joined.filter(F.col("ordered_at").isNotNull() & has_customer(joined) & (F.col("status") == COMPLETED) & has_good_amount(joined))
        .groupBy(
            month_start("ordered_at").alias("first"), "country",
            _passed(cutoffs, F.col("ordered_at"), False).alias("cutoffs"),
            _passed(ends, F.col("ordered_at"), False).alias("ends"),
            _passed(ends, F.col("updated_at"), True).alias("arrived_behind"),
        )
        .agg(F.count("*").alias("n"), F.sum("total_amount").alias("amount"))
    )
    arguments = spark.createDataFrame(
        [(run_id, countries or None, cutoffs.index(cutoff), ends.index(end)) for run_id, countries, cutoff, end in runs],
        "run_id long, countries_kept array<string>, cutoff int, end int",
    )
    kept = F.col("countries_kept").isNull() | F.coalesce(F.array_contains("countries_kept", F.col("country")), F.lit(False))
    recent, arrived, late = F.col("cutoffs") > F.col("cutoff"), F.col("arrived_behind") > F.col("end"), F.col("ends") <= F.col("end")
    total = lambda what, column="n": F.coalesce(F.sum(F.when(what, F.col(column))), F.lit(0))
    months = (
        cube.join(F.broadcast(arguments), kept)
        .groupBy("run_id", "first")
        .agg(
            total(arrived).alias("arrived_rows"), total(arrived & late).alias("late_rows"),
            total(arrived & late & ~recent).alias("late_rows_before_cutoff"), total(arrived & late, "amount").alias("late_revenue"),
            F.max(recent & ~arrived).alias("written"),
        )
        .filter("written")
    )
    sums = ["arrived_rows", "late_rows", "late_rows_before_cutoff", "late_revenue"]
    found = months.groupBy("run_id").agg(F.count("*").alias("months_written"), *[F.sum(name).alias(name) for name in sums])
    return arguments.select("run_id").join(found, "run_id", "left").select(
        "run_id",
        *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("months_written", *sums[:-1])],
        F.coalesce("late_revenue", F.lit(0)).cast("decimal(22,2)").alias("late_revenue"),
    )


ORDER_VERSION_HISTORY_SQL = """
SELECT order_id, updated_at AS valid_from,
       lead(updated_at) OVER versions AS valid_to,
       row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST) = 1 AS is_current,
       customer_id, ordered_at, status, total_amount
FROM (SELECT DISTINCT * FROM shop_orders)
WINDOW versions AS (PARTITION BY order_id ORDER BY updated_at NULLS FIRST)
"""

REVENUE_RESTATEMENT_SQL = """
WITH months AS (
    SELECT DISTINCT date_trunc('month', ordered_at) AS first FROM shop_orders WHERE ordered_at IS NOT NULL
), seen AS (
    SELECT first, o.*, updated_at IS NULL OR updated_at < first + INTERVAL 1 MONTH AS closed
    FROM months CROSS JOIN (SELECT DISTINCT * FROM shop_orders) o
    WHERE order_id IN (SELECT order_id FROM shop_orders s WHERE date_trunc('month', s.ordered_at) = first)
), at_close AS (
    SELECT * FROM seen WHERE closed
    QUALIFY row_number() OVER (PARTITION BY first, order_id ORDER BY updated_at DESC NULLS LAST) = 1
), now AS (
    SELECT * FROM seen QUALIFY row_number() OVER (PARTITION BY first, order_id ORDER BY updated_at DESC NULLS LAST) = 1
), counted AS (
    SELECT first, 1 AS a, total_amount AS ra, 0 AS n, NULL AS rn FROM at_close
    WHERE status = 'completed' AND date_trunc('month', ordered_at) = first
    UNION ALL
    SELECT first, 0, NULL, 1, total_amount FROM now WHERE status = 'completed' AND date_trunc('month', ordered_at) = first
)
SELECT strftime(first, '%Y-%m') AS month, CAST(sum(a) AS BIGINT) AS orders_at_close,
       CAST(coalesce(sum(ra), 0) AS DECIMAL(22,2)) AS revenue_at_close,
       CAST(sum(n) AS BIGINT) AS orders_now, CAST(coalesce(sum(rn), 0) AS DECIMAL(22,2)) AS revenue_now
FROM counted GROUP BY first
"""

LATE_LOAD_IMPACT_SQL = """
WITH runs AS (
    SELECT run_id, countries, CAST(as_of AS TIMESTAMP) - to_days(days_back) AS cutoff, processed_at AT TIME ZONE 'UTC' AS ended
    FROM export_runs WHERE NOT dry_run AND days_back > 0
), pairs AS (
    SELECT run_id, cutoff, ended, date_trunc('month', ordered_at) AS first, ordered_at, total_amount,
           coalesce(updated_at > ended, false) AS arrived
    FROM runs JOIN shop_orders o ON ordered_at IS NOT NULL
    JOIN shop_customers c ON o.customer_id = c.customer_id AND c.full_name <> ''
    WHERE status = 'completed' AND total_amount >= 0
      AND (countries IS NULL OR len(countries) = 0 OR coalesce(list_contains(countries, country), false))
), written AS (
    SELECT *, bool_or(ordered_at >= cutoff AND NOT arrived) OVER (PARTITION BY run_id, first) AS written FROM pairs
)
SELECT run_id, count(DISTINCT first) AS months_written, count(first) FILTER (WHERE arrived) AS arrived_rows,
       count(first) FILTER (WHERE arrived AND ordered_at < w.ended) AS late_rows,
       count(first) FILTER (WHERE arrived AND ordered_at < w.ended AND ordered_at < w.cutoff) AS late_rows_before_cutoff,
       CAST(coalesce(sum(total_amount) FILTER (WHERE arrived AND ordered_at < w.ended), 0) AS DECIMAL(22,2)) AS late_revenue
FROM runs LEFT JOIN (SELECT * FROM written WHERE written) w USING (run_id)
GROUP BY run_id
"""
