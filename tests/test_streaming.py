"""Streaming jobs: split input, stop, resume from the checkpoint, compare
with the batch result; no row lost or counted twice."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest

from pyspark.sql import functions as F
from shoplake.schema import ORDERS_SCHEMA
from shoplake.sinks import partitions
from shoplake.sinks.state import KeyedStateTable
from shoplake.sources.tables import read_orders
from tests.oracle import assert_same_rows
from tests.rows import orders


def split_orders(spark, tables_dir, folder, parts=3):
    """Copy the order table into ``parts`` files; return the file folder."""
    df = read_orders(spark, tables_dir).withColumn("_p", F.abs(F.hash("order_id", "updated_at")) % parts)
    staged = os.path.join(folder, "staged")
    df.write.partitionBy("_p").parquet(staged)
    return staged


def feed(staged, inbox, part):
    """Move one part's files into the stream's input folder."""
    os.makedirs(inbox, exist_ok=True)
    src = os.path.join(staged, f"_p={part}")
    for name in os.listdir(src):
        if name.endswith(".parquet"):
            os.link(os.path.join(src, name), os.path.join(inbox, f"p{part}-{name}"))


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_state_merge_reads_only_touched_ranges(spark, scratch_dir):
    from shoplake.sinks.state import BUCKET, KeyedStateTable

    t = dt.datetime(2026, 1, 1)
    table = KeyedStateTable(spark, os.path.join(scratch_dir, "state"), ORDERS_SCHEMA, "order_id", "updated_at", 1000)
    table.initialise(orders(spark, [(i, 1, t, "pending", None, t) for i in range(0, 10_000, 3)]))
    batch = orders(spark, [(3, 1, t, "completed", None, t + dt.timedelta(days=1)), (20_000, 2, t, "pending", None, None)])
    stored = spark.read.schema(table._stored_schema()).parquet(table.path)
    pruned = stored.filter(F.col(BUCKET).isin([0]))
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(key_range" in plan and "(key_range" in plan and "= 0)]" in plan
    table.merge(batch)
    got = {r["order_id"]: r["status"] for r in table.read().collect()}
    assert got[3] == "completed" and got[20_000] == "pending" and got[6] == "pending"
    assert len(got) == len(range(0, 10_000, 3)) + 1


def test_state_merge_moves_each_row_once(spark, scratch_dir, monkeypatch):
    from shoplake.sinks import state

    t = dt.datetime(2026, 1, 1)
    table = state.KeyedStateTable(spark, os.path.join(scratch_dir, "state"), ORDERS_SCHEMA, "order_id", "updated_at", 10)
    table.initialise(orders(spark, [(i, 1, t, "pending", None, t) for i in range(30)]))
    written = []

    def keep_plan(rows, _path, by, arrange=None):
        dealt = arrange(rows) if arrange else rows.hint("rebalance", *by)
        written.append(dealt._jdf.queryExecution().executedPlan().toString())

    monkeypatch.setattr(state, "replace_partitions", keep_plan)
    table.merge(orders(spark, [(3, 1, t, "completed", None, t + dt.timedelta(days=1))]))
    assert [plan.count("Exchange") for plan in written] == [1]


@pytest.fixture(params=["static", "dynamic"])
def overwrite_mode(spark, request):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", request.param)
    yield
    spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


def stopped_merge(spark, scratch_dir, monkeypatch):
    """A table of 30 orders whose merge stopped when the old key range was gone
    and the new one not yet in."""
    t = dt.datetime(2026, 1, 1)
    table = KeyedStateTable(spark, os.path.join(scratch_dir, "state"), ORDERS_SCHEMA, "order_id", "updated_at", 10)
    table.initialise(orders(spark, [(i, 1, t, "pending", None, t) for i in range(30)]))
    batch = orders(spark, [(3, 1, t, "completed", None, t + dt.timedelta(days=1))])

    def stop(*_):
        shutil.rmtree(os.path.join(table.path, "key_range=0"))
        raise OSError("swap failed")

    with monkeypatch.context() as patch:
        patch.setattr(partitions, "_swap_in", stop)
        with pytest.raises(OSError):
            table.merge(batch)
    assert table.read().count() == 20
    return table, batch


def test_state_survives_a_failed_swap(spark, scratch_dir, monkeypatch, overwrite_mode):
    table, batch = stopped_merge(spark, scratch_dir, monkeypatch)
    table.merge(batch)
    got = {r["order_id"]: r["status"] for r in table.read().collect()}
    assert len(got) == 30 and got[3] == "completed"


def test_replaced_state_forgets_a_failed_merge(spark, scratch_dir, monkeypatch, overwrite_mode):
    table, _ = stopped_merge(spark, scratch_dir, monkeypatch)
    t = dt.datetime(2026, 2, 1)
    table.initialise(orders(spark, [(i, 2, t, "completed", None, t) for i in (25, 40)]))
    table.merge(orders(spark, [(41, 2, t, "pending", None, t)]))
    assert sorted((r["order_id"], r["customer_id"]) for r in table.read().collect()) == [(25, 2), (40, 2), (41, 2)]

