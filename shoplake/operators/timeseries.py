"""Calendar-based operators: gap-free months, year-over-year, running and
rolling totals.

Every window here runs over a table that holds one row per calendar month or
day, already aggregated from the orders.  Such tables grow with the span of
the calendar, not with the number of orders, so an unpartitioned window over
them stays small at any data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions import money
from shoplake.functions.dates import month_from_index, month_index, month_text


def fill_months(monthly: DataFrame, month_col: str = "month") -> DataFrame:
    """Every calendar month from the earliest to the latest of ``monthly``
    (DATE months, NULL month ignored), joined with its row or NULLs."""
    dated = monthly.filter(F.col(month_col).isNotNull())
    bounds = dated.agg(F.min(month_index(F.col(month_col))).alias("lo"), F.max(month_index(F.col(month_col))).alias("hi"))
    indexes = bounds.filter(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("_i"))
    calendar = indexes.select(month_from_index(F.col("_i")).alias(month_col))
    return calendar.join(dated, on=month_col, how="left")


def growth_over_previous_month(filled: DataFrame, value: str = "revenue") -> DataFrame:
    """Growth against the previous calendar month of a gap-free table."""
    by_month = Window.orderBy("month")
    return filled.withColumn("mom_growth_pct", money.growth_pct(F.col(value), F.lag(value).over(by_month)))


def year_over_year(monthly: DataFrame) -> DataFrame:
    """Join each month with the same month one year earlier."""
    current = monthly.withColumn("_idx", month_index(F.col("month")))
    prior = monthly.select(
        (month_index(F.col("month")) + 12).alias("_idx"), F.col("revenue").alias("prior_year_revenue")
    )
    return current.join(prior, on="_idx", how="left").drop("_idx")


def running_total(monthly: DataFrame, value: str = "revenue", out: str = "cumulative_revenue") -> DataFrame:
    """Cumulative sum in month order, NULL values counting as 0."""
    upto = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn(out, F.sum(F.coalesce(F.col(value), F.lit(0))).over(upto))


def trailing_days(daily: DataFrame, days: int, value: str = "revenue", out: str = "rolling_revenue") -> DataFrame:
    """Sum of ``value`` over the ``days`` calendar days ending at each day,
    whether or not the days between hold rows (a range frame on day numbers)."""
    day_number = F.datediff(F.col("day"), F.lit("1970-01-01").cast("date"))
    frame = Window.orderBy(day_number).rangeBetween(-(days - 1), 0)
    return daily.withColumn(out, F.sum(value).over(frame))


def as_month_text(df: DataFrame, month_col: str = "month") -> DataFrame:
    return df.withColumn(month_col, month_text(F.col(month_col)))
