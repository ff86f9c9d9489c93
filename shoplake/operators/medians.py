"""Exact medians of amounts per key, whatever share of the rows one key has."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.workspace import materialize

# Width of the ranges in which amounts are first counted.
RANGE_WIDTH = 100


def exact_medians(rows: DataFrame, key: str, amount: str) -> DataFrame:
    """``key, n, median`` of the non-NULL decimal amounts of each key; for an
    even number, the mean of the two middle ones, unrounded.

    Rows are counted by amount before the shuffle.  Counts per range of amounts
    then tell in which range the middle lies, and only that range is looked
    through.  So a task meets a key's ranges, or the amounts of one range, and
    never all amounts of a guest account."""
    counts = materialize(
        rows.filter(F.col(amount).isNotNull())
        .groupBy(key, F.col(amount).alias("_amount")).agg(F.count("*").alias("_n"))
        .withColumn("_range", F.floor(F.col("_amount") / RANGE_WIDTH))
    )
    up_to = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)
    low, high = F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1
    middle = (
        counts.groupBy(key, "_range").agg(F.sum("_n").alias("_in_range"))
        .withColumn("_before", F.sum("_in_range").over(up_to) - F.col("_in_range"))
        .withColumn("n", F.sum("_in_range").over(Window.partitionBy(key)))
        .filter((F.col("_before") < high) & (F.col("_before") + F.col("_in_range") >= low))
    )
    inside = Window.partitionBy(key, "_range").orderBy("_amount").rowsBetween(Window.unboundedPreceding, 0)
    seen = counts.join(middle, [key, "_range"]).withColumn("_seen", F.col("_before") + F.sum("_n").over(inside))
    holds = lambda place: F.max(F.when((F.col("_seen") >= place) & (F.col("_seen") - F.col("_n") < place), F.col("_amount")))
    return seen.groupBy(key, "n").agg(holds(low).alias("_low"), holds(high).alias("_high")).select(
        key, "n", ((F.col("_low") + F.col("_high")) / 2).alias("median")
    )
