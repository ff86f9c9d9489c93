"""The export job end to end on small hand-made tables written to a scratch
folder: dry runs, empty runs, refused lookbacks, reruns, whole months and
the replay of scheduled runs."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from shoplake.plans import export
from shoplake.schema import EXPORT_RUNS_SCHEMA
from tests.rows import d, write_tables

UTC = dt.timezone.utc
# Names, ids and amounts below are made up for the tests.
T0 = dt.datetime(2026, 1, 1)


def small_tables(spark, folder):
    orders = [
        (1, 10, dt.datetime(2026, 11, 20, 9), "completed", d(120), None),
        (2, 10, dt.datetime(2026, 12, 2, 9), "completed", d(700), None),
        (2, 10, dt.datetime(2026, 12, 2, 9), "completed", d(700), None),
        (3, 11, dt.datetime(2026, 12, 5, 0), "pending", d(80), None),
        (4, 12, dt.datetime(2026, 12, 9, 18), "completed", d(-5), None),
        (5, 99, dt.datetime(2026, 12, 10, 8), "completed", d(40), None),
        (6, 11, dt.datetime(2027, 3, 1, 8), "completed", d(1500), None),
        (7, 10, None, "completed", d(50), None),
        (8, 13, dt.datetime(2026, 12, 11, 8), "completed", d(60), None),
    ]
    customers = [(10, "Ola O", "PL", T0), (11, "Jan J", "DE", T0), (12, "Kim K", "PL", T0), (13, "", "PL", T0)]
    return write_tables(spark, folder, orders, customers)


def test_export_writes_valid_completed_months(spark, scratch_dir):
    tables = small_tables(spark, os.path.join(scratch_dir, "tables"))
    lake = os.path.join(scratch_dir, "lake")
    res = export.export_job(spark, tables, lake)
    assert res.written and res.counters["rows_extracted"] == 7
    assert res.counters["rows_passing"] == 3
    assert res.summary["total_rows"] == 7 and res.summary["valid_rows"] == 4
    assert res.keys == [
        ("raw/orders/year=2026/month=12/day=01/data.parquet", 2),
        ("raw/orders/year=2027/month=03/day=01/data.parquet", 1),
    ]
    rows = sorted((r["order_id"], r["order_size_label"], r["month"]) for r in export.lake_rows(spark, lake).collect())
    assert rows == [(2, "L", 12), (2, "L", 12), (6, "XL", 3)]


def test_dry_run_and_refused_lookbacks_write_nothing(spark, scratch_dir):
    tables = small_tables(spark, os.path.join(scratch_dir, "tables"))
    lake = os.path.join(scratch_dir, "lake")
    res = export.export_job(spark, tables, lake, dry_run=True)
    assert res.keys and not res.written and not os.path.exists(lake)
    assert res.summary["total_rows"] == 7
    for bad in (0, -5):
        with pytest.raises(ValueError):
            export.export_job(spark, tables, lake, days_back=bad)
    assert not os.path.exists(lake)


def test_empty_extract_and_nothing_passing_write_nothing(spark, scratch_dir):
    tables = small_tables(spark, os.path.join(scratch_dir, "tables"))
    lake = os.path.join(scratch_dir, "lake")
    res = export.export_job(spark, tables, lake, as_of=dt.date(2030, 1, 1), days_back=1)
    assert res.counters["rows_extracted"] == 0 and not res.written
    res = export.export_job(spark, tables, lake, countries=["FR"])
    assert res.counters["rows_after_country_filter"] == 0 and not res.written
    assert not os.path.exists(lake)


def test_rerun_is_idempotent_and_other_months_stay(spark, scratch_dir):
    tables = small_tables(spark, os.path.join(scratch_dir, "tables"))
    lake = os.path.join(scratch_dir, "lake")
    export.export_job(spark, tables, lake, as_of=dt.date(2026, 11, 30), days_back=30,
                      processed_at=dt.datetime(2026, 12, 1, 2, tzinfo=UTC))
    first = sorted(tuple(r) for r in export.lake_manifest(spark, lake).collect())
    export.export_job(spark, tables, lake)
    export.export_job(spark, tables, lake)
    after = {r["partition_key"]: r["rows"] for r in export.lake_manifest(spark, lake).collect()}
    assert after["raw/orders/year=2026/month=11/day=01/data.parquet"] == 1
    assert after["raw/orders/year=2026/month=12/day=01/data.parquet"] == 2
    assert ("raw/orders/year=2026/month=11/day=01/data.parquet", 1) in first
    stamps = {
        (r["month"], r["processed_at"].astimezone(UTC) if r["processed_at"].tzinfo else r["processed_at"])
        for r in export.lake_rows(spark, lake).select("month", "processed_at").collect()
    }
    assert len({m for m, _ in stamps}) == 3


def test_the_extract_is_evaluated_once(spark, scratch_dir):
    from pyspark.sql import functions as F

    from shoplake.functions.dates import ntz_literal

    # A source that gives other rows each time it is read.
    day, lake = ntz_literal(dt.datetime(2026, 12, 5)), os.path.join(scratch_dir, "lake")
    joined = spark.range(2000).filter(F.rand() < 0.5).select(
        F.col("id").alias("order_id"), F.lit(1).cast("long").alias("customer_id"), F.lit("Ola O").alias("full_name"), F.lit("PL").alias("country"),
        day.alias("ordered_at"), F.lit("completed").alias("status"), F.lit(d(5)).cast("decimal(12,2)").alias("total_amount"),
    )
    joined = joined.filter(F.rand() < 0.5)
    res = export.run_export(joined, lake, dt.date(2026, 12, 31), 30, dt.datetime(2027, 1, 1, tzinfo=UTC))
    assert 0 < res.counters["rows_passing"] == export.lake_rows(spark, lake).count()
    from shoplake.workspace import work_root

    copies = os.path.join(work_root(spark).removeprefix("file:"), "shoplake", "copy")
    assert os.listdir(copies) == []


def test_whole_months_moves_the_cutoff(spark, scratch_dir):
    tables = small_tables(spark, os.path.join(scratch_dir, "tables"))
    lake = os.path.join(scratch_dir, "lake")
    res = export.export_job(spark, tables, lake, as_of=dt.date(2026, 12, 15), days_back=30, whole_months=True)
    assert res.cutoff == dt.datetime(2026, 11, 1)
    assert ("raw/orders/year=2026/month=11/day=01/data.parquet", 1) in res.keys


def test_replay_of_scheduled_runs(spark, scratch_dir):
    tables = small_tables(spark, os.path.join(scratch_dir, "tables"))
    runs = [
        (1, dt.date(2026, 11, 30), 30, None, False, "prod", dt.datetime(2026, 11, 30, 3, tzinfo=UTC)),
        (2, dt.date(2026, 12, 31), 30, None, False, "prod", dt.datetime(2026, 12, 31, 3, tzinfo=UTC)),
        (3, dt.date(2026, 12, 31), 0, None, False, "dev", dt.datetime(2026, 12, 31, 4, tzinfo=UTC)),
        (4, dt.date(2026, 12, 31), 30, ["DE"], False, "dev", dt.datetime(2026, 12, 31, 5, tzinfo=UTC)),
        (5, dt.date(2026, 12, 31), 30, None, True, "dev", dt.datetime(2026, 12, 31, 6, tzinfo=UTC)),
    ]
    spark.createDataFrame(runs, EXPORT_RUNS_SCHEMA).write.parquet(os.path.join(tables, "export_runs.parquet"))
    got = sorted(
        (r["env"], r["partition_key"][16:23], r["rows"]) for r in export.export_run_series(spark, tables).collect()
    )
    assert got == [("dev", "2027/mo", 1), ("prod", "2026/mo", 1), ("prod", "2026/mo", 2), ("prod", "2027/mo", 1)]


def test_replayed_runs_read_only_their_months(spark, scratch_dir, monkeypatch):
    tables = small_tables(spark, os.path.join(scratch_dir, "tables"))
    at = dt.datetime(2026, 12, 31, 3, tzinfo=UTC)
    runs = [(n, dt.date(2026, 12, 31), days, None, False, "prod", at) for n, days in enumerate((60, 30))]
    spark.createDataFrame(runs, EXPORT_RUNS_SCHEMA).write.parquet(os.path.join(tables, "export_runs.parquet"))
    plans = []
    commit = export.commit_monthly_snapshots

    def keep_plan(rows, *args, **more):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        commit(rows, *args, **more)

    monkeypatch.setattr(export, "commit_monthly_snapshots", keep_plan)
    export.replay_runs(spark, tables, os.path.join(scratch_dir, "lakes"))
    assert [f"(_month#" in plan and f">= {2026 * 12 + month - 1})]" in plan for plan, month in zip(plans, (11, 12), strict=True)] == [True, True]


def test_stored_copy_is_read_by_partition(spark):
    from shoplake.workspace import evaluated_once

    with evaluated_once(spark.range(10).selectExpr("id", "CAST(id % 2 AS INT) AS part"), "part") as copy:
        odd = copy.filter("part = 1")
        assert "PartitionFilters: [isnotnull(part" in odd._jdf.queryExecution().executedPlan().toString()
        assert sorted(row["id"] for row in odd.collect()) == [1, 3, 5, 7, 9]


def test_command_line_dry_run(spark, scratch_dir, capsys, monkeypatch):
    import shoplake.__main__ as cli
    from shoplake.__main__ import main

    # Keep the shared test session's settings as they are.
    monkeypatch.setattr(cli, "configure", lambda builder, *args, **kwargs: builder)

    tables = small_tables(spark, os.path.join(scratch_dir, "tables"))
    lake = os.path.join(scratch_dir, "lake")
    code = main(["--tables", tables, "--lake", lake, "--as-of", "2026-12-31", "--dry-run"])
    assert code == 0 and not os.path.exists(lake)
    assert '"rows_passing": 3' in capsys.readouterr().out
    assert main(["--tables", tables, "--lake", lake, "--days", "0"]) == 1


def test_mid_month_cutoff_warns(spark, scratch_dir, caplog):
    import logging

    tables = small_tables(spark, os.path.join(scratch_dir, "tables"))
    with caplog.at_level(logging.WARNING, logger="shoplake.plans.export"):
        export.export_job(spark, tables, os.path.join(scratch_dir, "l1"), as_of=dt.date(2026, 12, 15), dry_run=True)
    assert "not the first of a month" in caplog.text
    caplog.clear()
    with caplog.at_level(logging.WARNING, logger="shoplake.plans.export"):
        export.export_job(spark, tables, os.path.join(scratch_dir, "l2"), as_of=dt.date(2026, 12, 31), dry_run=True)
    assert "not the first of a month" not in caplog.text
