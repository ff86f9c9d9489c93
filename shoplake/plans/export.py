"""The daily export job and its variants.

One run: read orders of the lookback with their customers, validate, clean,
label and enrich them, summarise every extracted row, then write the valid
completed orders as monthly Parquet snapshots, replacing each month present
and leaving the others untouched.

**Whole months.**  A rolling lookback usually starts mid-month, yet the
month it starts in is replaced whole, so rows of that month before the cutoff
vanish from the lake.  The job warns when the cutoff is not the 1st;
``whole_months=True`` moves the cutoff back to the 1st and is the safe choice
for scheduled runs.

**Restarts.**  Months are committed by Spark's dynamic partition overwrite:
a stopped attempt leaves only whole months it had committed plus staging
files that readers ignore, and rerunning with the same arguments replaces
every month of the run again, so the lake ends as one clean run leaves it.
"""

from __future__ import annotations

import datetime as dt
import logging
from contextlib import nullcontext
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.functions.dates import lookback_cutoff, month_start, ntz_literal, order_month
from shoplake.functions.keys import month_key
from shoplake.operators import aggregates
from shoplake.operators.filters import lookback_filter
from shoplake.operators.joins import orders_with_customers
from shoplake.operators.quality import prepare_orders, require_columns
from shoplake.plans import presets
from shoplake.schema import PREPARED_COLUMNS
from shoplake.sinks.fs import path_exists
from shoplake.sinks.parquet import (
    commit_monthly_snapshots,
    dataset_path,
    manifest_frame,
    read_manifest,
    read_snapshots,
)
from shoplake.sources.tables import read_customers, read_export_runs, read_orders
from shoplake.workspace import evaluated_once, new_run_dir

log = logging.getLogger(__name__)


@dataclass
class ExportResult:
    """Outcome of one export run."""

    lake_root: str
    cutoff: dt.datetime
    counters: dict = field(default_factory=dict)
    summary: dict = field(default_factory=dict)
    keys: list[tuple[str, int]] = field(default_factory=list)
    written: bool = False
    dry_run: bool = False


def prepared_schema(spark: SparkSession) -> T.StructType:
    """Schema of prepared order rows (the 13 export columns)."""
    fields = {
        "order_id": T.LongType(),
        "customer_id": T.LongType(),
        "full_name": T.StringType(),
        "country": T.StringType(),
        "ordered_at": T.TimestampNTZType(),
        "status": T.StringType(),
        "total_amount": T.DecimalType(12, 2),
        "validation_status": T.StringType(),
        "order_size_label": T.StringType(),
        "year": T.IntegerType(),
        "month": T.IntegerType(),
        "is_high_value": T.BooleanType(),
        "processed_at": T.TimestampType(),
    }
    return T.StructType([T.StructField(n, fields[n]) for n in PREPARED_COLUMNS])


def run_export(
    joined: DataFrame,
    lake_root: str,
    as_of: dt.date,
    days_back: int,
    processed_at: dt.datetime,
    countries=None,
    dry_run: bool = False,
    whole_months: bool = False,
    prefix: str = presets.PREFIX,
    entity: str = presets.ENTITY,
    already_stored: bool = False,
) -> ExportResult:
    """Run the export over ``joined``: orders already left-joined to their
    customers (the seven extract columns), for example
    :func:`shoplake.operators.joins.orders_with_customers`.

    The lookback filter is applied here and pushed by Catalyst through the
    join into the orders scan.  ``days_back`` of 0 or less raises before any
    data is read.  The joined rows of the lookback are stored once; the
    counters, the summary and the month counts come from one aggregate over
    them, and the write reads them again.  A dry run only aggregates and stores
    nothing.  Set ``already_stored`` when ``joined`` is read from storage and
    has no join left to run.
    """
    cutoff = lookback_cutoff(as_of, days_back, whole_months)
    plain = lookback_cutoff(as_of, days_back)
    if plain.day != 1 and whole_months:
        log.warning("cutoff %s is not the first of a month; moved back to %s", plain.date(), cutoff.date())
    elif plain.day != 1:
        log.warning(
            "cutoff %s is not the first of a month: the month it starts in is replaced "
            "with only the rows from the cutoff on; use whole_months=True to keep it complete",
            plain.date(),
        )
    result = ExportResult(lake_root=lake_root, cutoff=cutoff, dry_run=dry_run)
    extract = require_columns(lookback_filter(joined, as_of, days_back, whole_months))
    with nullcontext(extract) if dry_run or already_stored else evaluated_once(extract) as extract:
        stats = aggregates.run_statistics(extract, countries, prefix, entity).collect()
        result.counters, result.summary, result.keys = aggregates.combine_run_statistics(stats)
        if result.counters["rows_extracted"] == 0:
            log.warning("export: the extract is empty, nothing to do")
            return result
        log.info("export summary: %s", result.summary)
        if not result.keys:
            log.warning("export: no valid completed rows, nothing written")
            return result
        if dry_run:
            return result
        prepared = prepare_orders(extract, processed_at, countries).select(*PREPARED_COLUMNS)
        commit_monthly_snapshots(prepared, lake_root, entity, "ordered_at", prefix)
        result.written = True
        return result


def export_job(
    spark: SparkSession,
    tables_dir: str,
    lake_root: str,
    as_of: dt.date = presets.AS_OF,
    days_back: int = presets.DAYS_BACK,
    processed_at: dt.datetime = presets.PROCESSED_AT,
    countries=None,
    dry_run: bool = False,
    whole_months: bool = False,
) -> ExportResult:
    """The export job from a tables folder into ``lake_root``."""
    lookback_cutoff(as_of, days_back, whole_months)
    joined = orders_with_customers(read_orders(spark, tables_dir), read_customers(spark, tables_dir))
    return run_export(joined, lake_root, as_of, days_back, processed_at, countries, dry_run, whole_months)


def lake_rows(spark: SparkSession, lake_root: str) -> DataFrame:
    """Every exported row stored in a lake, with the 13 export columns."""
    if not path_exists(spark, dataset_path(lake_root, presets.PREFIX, presets.ENTITY)):
        return spark.createDataFrame([], prepared_schema(spark))
    return read_snapshots(spark, lake_root, prepared_schema(spark)).select(*PREPARED_COLUMNS)


def lake_manifest(spark: SparkSession, lake_root: str) -> DataFrame:
    """One row per monthly key stored in a lake with its rows, ascending."""
    if not path_exists(spark, dataset_path(lake_root, presets.PREFIX, presets.ENTITY)):
        return manifest_frame(spark, [])
    return read_manifest(spark, lake_root, prepared_schema(spark)).orderBy("partition_key")


def export_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The standard daily export into a fresh lake; returns the rows the lake
    holds afterwards (the valid completed orders of the lookback)."""
    lake = new_run_dir(spark, "export_orders")
    export_job(spark, tables_dir, lake)
    return lake_rows(spark, lake)


def export_dry_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The standard export as a dry run: the keys and row counts it would
    write.  The summary is still computed; nothing is written."""
    lake = new_run_dir(spark, "export_dry_run")
    result = export_job(spark, tables_dir, lake, dry_run=True)
    return manifest_frame(spark, result.keys)


def export_whole_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A mid-month run (as of 2026-12-15, 30 days) with the cutoff moved to the
    first of its month; returns the manifest of the lake it wrote."""
    lake = new_run_dir(spark, "export_whole_months")
    export_job(
        spark,
        tables_dir,
        lake,
        as_of=dt.date(2026, 12, 15),
        days_back=30,
        processed_at=dt.datetime(2026, 12, 16, 2, 0, tzinfo=dt.timezone.utc),
        whole_months=True,
    )
    return lake_manifest(spark, lake)


def full_history_export(spark: SparkSession, tables_dir: str, days_back: int = 1200) -> DataFrame:
    """First load: a lookback covering all regular history; returns the
    manifest of every month written, ascending."""
    lake = new_run_dir(spark, "full_history_export")
    export_job(spark, tables_dir, lake, days_back=days_back)
    return lake_manifest(spark, lake)


RUN_SERIES_SCHEMA = T.StructType(
    [
        T.StructField("env", T.StringType()),
        T.StructField("partition_key", T.StringType()),
        T.StructField("processed_at", T.TimestampType()),
        T.StructField("rows", T.LongType()),
    ]
)


RUN_ARGS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("cutoff_day", T.DateType()),
        T.StructField("run_countries", T.ArrayType(T.StringType())),
    ]
)


def series_statistics(spark: SparkSession, source: DataFrame, runs: list) -> dict[int, list]:
    """Per-month statistics rows of every run, from one aggregate job.

    The source rows are first reduced per calendar day and country (a table
    bounded by the calendar and the country values), then paired with the
    run arguments whose cutoff day they reach: a broadcast of the run table,
    which holds job arguments and has a fixed, small size.  Cutoffs fall on
    midnights, so day granularity is exact.  The result has one row per run
    and month; :func:`aggregates.combine_run_statistics` merges a run's rows.
    """
    from shoplake.functions.dates import month_start as month_of
    from shoplake.functions.keys import month_key
    from shoplake.functions import money
    from shoplake.operators.quality import is_valid

    args = spark.createDataFrame(
        [(r["run_id"], lookback_cutoff(r["as_of"], r["days_back"]).date(), r["countries"]) for r in runs],
        RUN_ARGS_SCHEMA,
    )
    valid = is_valid(source)
    daily = source.groupBy(F.to_date("ordered_at").alias("day"), "country").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(~valid).alias("invalid"),
        F.count_if(money.is_missing(source, "total_amount")).alias("filled"),
        F.count_if(valid & (F.col("status") == "completed")).alias("passing"),
        F.count_if(valid).alias("valid"),
        F.sum(money.clean(source, "total_amount")).alias("revenue"),
        F.min("ordered_at").alias("first"),
        F.max("ordered_at").alias("last"),
    )
    paired = daily.join(F.broadcast(args), F.col("day") >= F.col("cutoff_day"))
    listed = F.filter(F.coalesce(F.col("run_countries"), F.array()), lambda c: c.isNotNull())
    no_filter = F.col("run_countries").isNull() | (F.size("run_countries") == 0)
    keep = no_filter | F.coalesce(F.array_contains(listed, F.col("country")), F.lit(False))
    stats = paired.groupBy("run_id", month_key(month_of(F.col("day"))).alias("partition_key")).agg(
        F.sum("n").alias("rows_extracted"),
        F.sum(F.when(keep, F.col("n")).otherwise(0)).alias("rows_after_country_filter"),
        F.sum(F.when(keep, F.col("invalid")).otherwise(0)).alias("invalid_rows"),
        F.sum(F.when(keep, F.col("filled")).otherwise(0)).alias("amounts_filled"),
        F.sum(F.when(keep, F.col("passing")).otherwise(0)).alias("rows_passing"),
        F.sum(F.when(keep, F.col("revenue"))).alias("revenue"),
        F.sum(F.when(keep, F.col("valid")).otherwise(0)).alias("valid_rows"),
        F.collect_set(F.when(keep, F.col("country"))).alias("countries"),
        F.min(F.when(keep, F.col("first"))).alias("first_ordered_at"),
        F.max(F.when(keep, F.col("last"))).alias("last_ordered_at"),
    )
    by_run: dict[int, list] = {r["run_id"]: [] for r in runs}
    for row in stats.collect():
        by_run[row["run_id"]].append(row)
    return by_run


def replay_runs(
    spark: SparkSession, tables_dir: str, lakes_root: str
) -> list[tuple[int, str, str]]:
    """Apply every scheduled run of ``export_runs`` in ``run_id`` order, each
    against the lake of its environment under ``lakes_root``.

    The run table holds job arguments (a fixed, small table), so it is read
    to the driver.  Orders and customers are joined once, into a copy
    partitioned by month.  The counters, summaries and month counts of all runs
    come from one batched job over it (:func:`series_statistics`); then each run
    that has rows to write replaces its months, in order, and reads only the
    months from its cutoff on.

    Returns ``(run_id, env, outcome)``.
    """
    runs = read_export_runs(spark, tables_dir).orderBy("run_id").collect()
    valid = [r for r in runs if r["days_back"] > 0]
    outcomes: list[tuple[int, str, str]] = []
    if not valid:
        return [(r["run_id"], r["env"], "rejected") for r in runs]
    earliest = min(lookback_cutoff(r["as_of"], r["days_back"]) for r in valid)
    joined = orders_with_customers(read_orders(spark, tables_dir), read_customers(spark, tables_dir))
    needed = joined.filter(F.col("ordered_at") >= ntz_literal(earliest)).withColumn("_month", order_month())
    with evaluated_once(needed.hint("rebalance", "_month"), "_month") as source:
        stats = series_statistics(spark, source, valid)
        for r in runs:
            if r["days_back"] <= 0:
                outcomes.append((r["run_id"], r["env"], "rejected"))
                log.error("run %s: days_back %s refused", r["run_id"], r["days_back"])
                continue
            counters, summary, keys = aggregates.combine_run_statistics(stats[r["run_id"]])
            log.info("run %s summary: %s", r["run_id"], summary)
            if r["dry_run"] or not keys:
                outcomes.append((r["run_id"], r["env"], "dry run" if r["dry_run"] else "nothing written"))
                continue
            cutoff = lookback_cutoff(r["as_of"], r["days_back"])
            months = source.filter(F.col("_month") >= cutoff.year * 12 + cutoff.month - 1)
            extract = lookback_filter(months, r["as_of"], r["days_back"])
            prepared = prepare_orders(extract, r["processed_at"].astimezone(dt.timezone.utc), r["countries"])
            commit_monthly_snapshots(prepared.select(*PREPARED_COLUMNS), f"{lakes_root}/{r['env']}", stored_by_month=True)
            outcomes.append((r["run_id"], r["env"], "written"))
    return outcomes


def export_run_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the scheduled runs against one lake per env; report, per env
    and monthly key, the processing time of the run that last wrote it and
    the rows it holds."""
    lakes = new_run_dir(spark, "export_run_series")
    envs = [r["env"] for r in read_export_runs(spark, tables_dir).select("env").distinct().collect()]
    replay_runs(spark, tables_dir, lakes)
    frames = []
    for env in sorted(envs):
        rows = lake_rows(spark, f"{lakes}/{env}")
        frames.append(
            rows.groupBy(
                F.format_string("raw/orders/year=%04d/month=%02d/day=01/data.parquet", "year", "month").alias(
                    "partition_key"
                )
            ).agg(F.max("processed_at").alias("processed_at"), F.count(F.lit(1)).alias("rows"))
            .select(F.lit(env).alias("env"), "partition_key", "processed_at", "rows")
        )
    out = spark.createDataFrame([], RUN_SERIES_SCHEMA)
    for f in frames:
        out = out.unionByName(f)
    return out


# Reference SQL (DuckDB) of the export manifests, over views named after the tables.

def _manifest_sql(cutoff: str) -> str:
    return f"""
SELECT 'raw/orders/year=' || lpad(CAST(year(o.ordered_at) AS VARCHAR), 4, '0')
       || '/month=' || lpad(CAST(month(o.ordered_at) AS VARCHAR), 2, '0') || '/day=01/data.parquet' AS partition_key,
       count(*) AS rows
FROM shop_orders o LEFT JOIN shop_customers c ON o.customer_id = c.customer_id
WHERE o.ordered_at >= TIMESTAMP '{cutoff}'
  AND o.customer_id IS NOT NULL AND c.full_name IS NOT NULL AND c.full_name <> ''
  AND o.status = 'completed' AND o.total_amount IS NOT NULL AND o.total_amount >= 0
GROUP BY 1 ORDER BY 1
"""


EXPORT_DRY_RUN_SQL = _manifest_sql("2026-12-01 00:00:00")
EXPORT_WHOLE_MONTHS_SQL = _manifest_sql("2026-11-01 00:00:00")
FULL_HISTORY_EXPORT_SQL = _manifest_sql("2023-09-18 00:00:00")

EXPORT_ORDERS_SQL = """
SELECT o.order_id, o.customer_id, c.full_name, c.country, o.ordered_at, o.status, o.total_amount,
       'OK' AS validation_status,
       CASE WHEN o.total_amount >= 1000 THEN 'XL' WHEN o.total_amount >= 500 THEN 'L'
            WHEN o.total_amount >= 100 THEN 'M' ELSE 'S' END AS order_size_label,
       CAST(year(o.ordered_at) AS INTEGER) AS year, CAST(month(o.ordered_at) AS INTEGER) AS month,
       o.total_amount > 500 AS is_high_value,
       TIMESTAMPTZ '2027-01-01 02:00:00+00' AS processed_at
FROM shop_orders o LEFT JOIN shop_customers c ON o.customer_id = c.customer_id
WHERE o.ordered_at >= TIMESTAMP '2026-12-01 00:00:00'
  AND o.customer_id IS NOT NULL AND c.full_name IS NOT NULL AND c.full_name <> ''
  AND o.status = 'completed' AND o.total_amount IS NOT NULL AND o.total_amount >= 0
"""


def monthly_snapshot_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All prepared orders (all history) split by calendar month into a fresh
    lake; returns the manifest of what the lake now holds.  Undated rows are
    dropped and counted."""
    from shoplake.plans.chain import prepare_orders as prepared_rows
    from shoplake.sinks.parquet import write_monthly_snapshots

    lake = new_run_dir(spark, "monthly_snapshot_sink")
    with evaluated_once(prepared_rows(spark, tables_dir)) as rows:
        result = write_monthly_snapshots(rows, lake, presets.ENTITY, "ordered_at", presets.PREFIX)
    log.info("monthly snapshots: %d keys, %d undated rows dropped", len(result.keys), result.dropped_undated)
    return lake_manifest(spark, lake)


MONTHLY_SNAPSHOT_SINK_SQL = """
SELECT 'raw/orders/year=' || lpad(CAST(year(o.ordered_at) AS VARCHAR), 4, '0')
       || '/month=' || lpad(CAST(month(o.ordered_at) AS VARCHAR), 2, '0') || '/day=01/data.parquet' AS partition_key,
       count(*) AS rows
FROM shop_orders o LEFT JOIN shop_customers c ON o.customer_id = c.customer_id
WHERE o.ordered_at IS NOT NULL
  AND o.customer_id IS NOT NULL AND c.full_name IS NOT NULL AND c.full_name <> ''
  AND o.status = 'completed' AND o.total_amount IS NOT NULL AND o.total_amount >= 0
GROUP BY 1 ORDER BY 1
"""

EXPORT_RUN_SERIES_SQL = """
WITH runs AS (
  SELECT run_id, env, processed_at, countries,
         CAST(as_of AS TIMESTAMP) - to_days(days_back) AS cutoff
  FROM export_runs WHERE days_back > 0 AND NOT dry_run
), j AS (
  SELECT o.ordered_at, c.country FROM shop_orders o LEFT JOIN shop_customers c ON o.customer_id = c.customer_id
  WHERE o.customer_id IS NOT NULL AND c.full_name IS NOT NULL AND c.full_name <> ''
    AND o.status = 'completed' AND o.total_amount IS NOT NULL AND o.total_amount >= 0
), k AS (
  SELECT r.run_id, r.env, r.processed_at, strftime(j.ordered_at, '%Y-%m') AS m, count(*) AS rows
  FROM j JOIN runs r ON j.ordered_at >= r.cutoff
   AND (r.countries IS NULL OR len(r.countries) = 0 OR coalesce(list_contains(r.countries, j.country), false))
  GROUP BY ALL
)
SELECT env, 'raw/orders/year=' || substr(m, 1, 4) || '/month=' || substr(m, 6, 2) || '/day=01/data.parquet' AS partition_key,
       processed_at, rows
FROM k QUALIFY row_number() OVER (PARTITION BY env, m ORDER BY run_id DESC) = 1
"""


RUN_AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("env", T.StringType()),
        T.StructField("as_of", T.DateType()),
        T.StructField("days_back", T.IntegerType()),
        T.StructField("dry_run", T.BooleanType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("rows_extracted", T.LongType()),
        T.StructField("rows_after_country_filter", T.LongType()),
        T.StructField("invalid_rows", T.LongType()),
        T.StructField("amounts_filled", T.LongType()),
        T.StructField("rows_passing", T.LongType()),
        T.StructField("total_revenue", T.DecimalType(22, 2)),
        T.StructField("months", T.IntegerType()),
    ]
)


def export_run_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every scheduled run does with the current tables, without writing:
    its outcome (rejected, dry run, nothing to write, writes), counters,
    cleaned revenue and number of months it would replace.

    All runs are evaluated by one batched aggregate job; the result has one
    row per run of the fixed-size run table."""
    runs = read_export_runs(spark, tables_dir).orderBy("run_id").collect()
    valid = [r for r in runs if r["days_back"] > 0]
    stats: dict = {}
    if valid:
        earliest = min(lookback_cutoff(r["as_of"], r["days_back"]) for r in valid)
        joined = orders_with_customers(read_orders(spark, tables_dir), read_customers(spark, tables_dir))
        stats = series_statistics(spark, joined.filter(F.col("ordered_at") >= ntz_literal(earliest)), valid)
    rows = []
    for r in runs:
        if r["days_back"] <= 0:
            rows.append((r["run_id"], r["env"], r["as_of"], r["days_back"], r["dry_run"], "rejected") + (None,) * 7)
            continue
        counters, summary, keys = aggregates.combine_run_statistics(stats[r["run_id"]])
        outcome = "dry run" if r["dry_run"] else ("writes" if keys else "nothing to write")
        rows.append(
            (r["run_id"], r["env"], r["as_of"], r["days_back"], r["dry_run"], outcome,
             counters["rows_extracted"], counters["rows_after_country_filter"], counters["invalid_rows"],
             counters["amounts_filled"], counters["rows_passing"], summary["total_revenue"], len(keys))
        )
    return spark.createDataFrame(rows, RUN_AUDIT_SCHEMA)


EXPORT_RUN_AUDIT_SQL = """
WITH r AS (
  SELECT *, CAST(as_of AS TIMESTAMP) - to_days(greatest(days_back, 0)) AS cutoff FROM export_runs
), j AS (
  SELECT o.*, c.full_name, c.country,
         coalesce(o.customer_id IS NOT NULL AND c.full_name IS NOT NULL AND c.full_name <> ''
                  AND o.status IN ('completed', 'pending', 'cancelled', 'refunded')
                  AND o.total_amount IS NOT NULL AND o.total_amount >= 0, false) AS ok
  FROM shop_orders o LEFT JOIN shop_customers c ON o.customer_id = c.customer_id
), k AS (
  SELECT r.run_id, j.*,
         (r.countries IS NULL OR len(r.countries) = 0 OR coalesce(list_contains(r.countries, j.country), false)) AS keep
  FROM r JOIN j ON j.ordered_at >= r.cutoff WHERE r.days_back > 0
), s AS (
  SELECT run_id, count(*) AS rows_extracted, count(*) FILTER (WHERE keep) AS rows_after_country_filter,
         count(*) FILTER (WHERE keep AND NOT ok) AS invalid_rows,
         count(*) FILTER (WHERE keep AND total_amount IS NULL) AS amounts_filled,
         count(*) FILTER (WHERE keep AND ok AND status = 'completed') AS rows_passing,
         CAST(coalesce(sum(CASE WHEN keep THEN greatest(coalesce(total_amount, 0), 0) END), 0) AS DECIMAL(22,2)) AS total_revenue,
         CAST(count(DISTINCT CASE WHEN keep AND ok AND status = 'completed' THEN strftime(ordered_at, '%Y-%m') END) AS INTEGER) AS months
  FROM k GROUP BY run_id
)
SELECT r.run_id, r.env, r.as_of, r.days_back, r.dry_run,
       CASE WHEN r.days_back <= 0 THEN 'rejected' WHEN r.dry_run THEN 'dry run'
            WHEN coalesce(s.months, 0) > 0 THEN 'writes' ELSE 'nothing to write' END AS outcome,
       CASE WHEN r.days_back > 0 THEN coalesce(s.rows_extracted, 0) END AS rows_extracted,
       CASE WHEN r.days_back > 0 THEN coalesce(s.rows_after_country_filter, 0) END AS rows_after_country_filter,
       CASE WHEN r.days_back > 0 THEN coalesce(s.invalid_rows, 0) END AS invalid_rows,
       CASE WHEN r.days_back > 0 THEN coalesce(s.amounts_filled, 0) END AS amounts_filled,
       CASE WHEN r.days_back > 0 THEN coalesce(s.rows_passing, 0) END AS rows_passing,
       CASE WHEN r.days_back > 0 THEN coalesce(s.total_revenue, 0) END AS total_revenue,
       CASE WHEN r.days_back > 0 THEN coalesce(s.months, 0) END AS months
FROM r LEFT JOIN s ON r.run_id = s.run_id
"""
