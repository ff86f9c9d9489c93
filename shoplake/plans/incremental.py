"""Exports only what changed since the last export.

A late, corrected or refunded order belongs to a month that was written long
ago.  So each run finds the months that its changes touch, in the orders' state
before and after, and rewrites these whole.  How far the changes are exported is
recorded last: a stopped run finds the same changes again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.dates import month_from_index, ntz_literal, order_month
from shoplake.functions.keys import month_key
from shoplake.operators.joins import orders_with_customers
from shoplake.operators.quality import prepare_orders
from shoplake.operators.versions import latest_versions
from shoplake.plans import presets
from shoplake.plans.export import lake_rows, prepared_schema
from shoplake.schema import PREPARED_COLUMNS
from shoplake.sinks.fs import path_exists
from shoplake.sinks.parquet import clear_months, commit_monthly_snapshots
from shoplake.workspace import materialize


def _mark_path(lake_root: str) -> str:
    return f"{lake_root.rstrip('/')}/export_marks/{presets.ENTITY}"


def exported_before(spark: SparkSession, lake_root: str) -> dt.datetime | None:
    """Records written before this moment are in the lake; None without one."""
    path = _mark_path(lake_root)
    return spark.read.parquet(path).first()["written_before"] if path_exists(spark, path) else None


def touched_months(orders: DataFrame, since: dt.datetime | None) -> list[int]:
    """Months, counted since year 0, that hold an order changed ``since`` then,
    where it was before or where it is now."""
    known = F.col("updated_at").isNull() | (F.col("updated_at") < ntz_literal(since)) if since else F.lit(False)
    changed = orders.filter(~known).select("order_id").distinct() if since else orders.select("order_id").distinct()
    versions = orders.select("order_id", "ordered_at", "updated_at").join(changed, "order_id", "left_semi")
    states = latest_versions(versions).unionByName(latest_versions(versions.filter(known)))
    return sorted(row["month"] for row in states.select(order_month().alias("month")).distinct().collect() if row["month"] is not None)


def export_changes(
    spark: SparkSession, orders: DataFrame, customers: DataFrame, lake_root: str, processed_at: dt.datetime, until: dt.datetime | None = None
) -> DataFrame:
    """Bring the lake up to the current state of ``orders``, as far as written
    before ``until``; the first run exports all months.

    Each order counts with its latest record, and is exported if it passes the
    export's checks.  Returns one row per month rewritten: ``partition_key``,
    ``rows_before`` and ``rows_after``, 0 where the lake holds none.  Records
    without a time of writing belong to the first run."""
    if until:
        orders = orders.filter(F.col("updated_at").isNull() | (F.col("updated_at") < ntz_literal(until)))
    months = touched_months(orders, exported_before(spark, lake_root))
    held = lambda name: (
        lake_rows(spark, lake_root).filter((F.col("year") * 12 + F.col("month") - 1).isin(months)).groupBy(order_month().alias("number")).agg(F.count("*").alias(name))
    )
    before = materialize(held("rows_before"))
    if months:
        current = latest_versions(orders).filter(order_month().isin(months))
        rows = prepare_orders(orders_with_customers(current, customers), processed_at).select(*PREPARED_COLUMNS)
        # A month whose last order moved or was refunded gets no rows, so the
        # write leaves it as it was.
        written = Observation()
        rows = rows.observe(written, *[F.count_if(order_month() == month).alias(str(month)) for month in months])
        commit_monthly_snapshots(rows, lake_root, presets.ENTITY, "ordered_at", presets.PREFIX)
        held_before = {row["number"] for row in before.collect()}
        clear_months(spark, lake_root, prepared_schema(spark), [month for month in months if month in held_before and not written.get[str(month)]])
        end = orders.agg(F.max("updated_at") + F.expr("INTERVAL 1 MICROSECOND")) if not until else spark.range(1).select(ntz_literal(until))
        end.toDF("written_before").write.mode("overwrite").parquet(_mark_path(lake_root))
    count = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return (
        spark.createDataFrame([(month,) for month in months], "number int")
        .join(before, "number", "left").join(held("rows_after"), "number", "left")
        .select(month_key(month_from_index(F.col("number"))).alias("partition_key"), count("rows_before"), count("rows_after"))
    )
