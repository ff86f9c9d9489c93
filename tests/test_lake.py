"""Upkeep of the lake on hand-made rows: each job is stopped part-way and
completes on the next run, and months it need not touch keep their files."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil
from collections import Counter

import pytest

from shoplake.operators.quality import prepare_orders
from shoplake.plans.export import lake_rows
from shoplake.plans.incremental import export_changes, exported_before
from shoplake.plans.lake import compact_partitions, stored_schema
from shoplake.schema import PREPARED_COLUMNS
from shoplake.sinks import partitions
from tests.rows import PROCESSED_AT, customers, d, joined, orders

ROWS = [
    (i, i % 7, f"Name {i % 7}", None if i % 5 == 0 else "SE", dt.datetime(2026, 1 + i % 3, 1 + i % 28), "completed", d(i)) for i in range(60)
]


def prepared(spark, rows):
    return prepare_orders(joined(spark, rows), PROCESSED_AT).select(*PREPARED_COLUMNS)


def files(lake):
    """Data files by month folder."""
    found = {}
    for path in glob.glob(f"{lake}/**/month=*/**/*.parquet", recursive=True):
        if ".staging-" not in path:
            found.setdefault(path.split("month=")[1].split("/")[0], set()).add(os.path.basename(path))
    return found


def month_of(row):
    return row["partition_key"].removeprefix("raw/orders/year=2026/month=").removesuffix("/day=01/data.parquet")


def content(rows):
    return Counter(tuple(row) for row in rows.select(*PREPARED_COLUMNS).collect())


def stop_in_swap(pattern):
    """The next replacement stops when a month's old files are gone."""

    def stop(*_):
        for folder in glob.glob(pattern):
            shutil.rmtree(folder)
        raise OSError("stopped")

    patch = pytest.MonkeyPatch()
    patch.setattr(partitions, "_swap_in", stop)
    return patch


def test_compaction_survives_a_stop(spark, scratch_dir):
    path = os.path.join(scratch_dir, "orders")
    for part in range(4):
        prepared(spark, ROWS[part::4] + ROWS[:2]).coalesce(1).write.mode("append").partitionBy("year", "month").parquet(path)
    prepared(spark, [(7, 1, "A", "SE", dt.datetime(2026, 9, 1), "completed", d(1))]).write.mode("append").partitionBy("year", "month").parquet(path)
    schema = stored_schema(spark, ("year", "month"))
    before, compact = files(path), content(spark.read.schema(schema).parquet(path))
    patch = stop_in_swap(f"{path}/year=2026/month=3")
    with pytest.raises(OSError):
        compact_partitions(spark, path, schema)
    patch.undo()
    compact_partitions(spark, path, schema)
    assert content(spark.read.schema(schema).parquet(path)) == compact
    after = files(path)
    assert {month: len(names) for month, names in after.items()} == {"1": 1, "2": 1, "3": 1, "9": 1} and after["9"] == before["9"]
    rows = compact_partitions(spark, path, schema).collect()
    assert files(path) == after and all(row["files_before"] == row["files_after"] == 1 for row in rows)


def test_changes_rewrite_the_months_they_touch(spark, scratch_dir):
    lake, day = os.path.join(scratch_dir, "lake"), lambda month, of=5: dt.datetime(2026, month, of)
    people = customers(spark, [(1, "Ida Moss", "SE", None)])
    first = [
        (1, 1, day(1), "completed", d(10), day(1)), (2, 1, day(2), "completed", d(20), None),
        (3, 1, day(3), "completed", d(30), day(3)), (4, 1, day(4), "pending", d(40), day(4)), (5, 1, day(5), "completed", d(50), day(5)),
    ]
    later = [
        (1, 1, day(1), "refunded", d(10), day(8)),  # January is left without rows
        (3, 1, day(2, 9), "completed", d(30), day(8)),  # moves from March to February
        (3, 1, day(2, 9), "completed", d(30), day(8)),
        (4, 1, day(4), "cancelled", d(40), day(8)),  # April never had a row
        (6, 1, None, "completed", d(1), day(8)),
    ]
    run = lambda rows, **more: {
        month_of(r): (r["rows_before"], r["rows_after"])
        for r in export_changes(spark, orders(spark, rows), people, lake, PROCESSED_AT, **more).collect()
    }
    assert run(first + later, until=day(7)) == {f"0{m}": (0, int(m != 4)) for m in range(1, 6)}
    assert exported_before(spark, lake) == day(7)
    may = files(lake)["05"]
    assert run(first + later) == {"01": (1, 0), "02": (1, 2), "03": (1, 0), "04": (0, 0)}
    assert sorted(r["order_id"] for r in lake_rows(spark, lake).collect()) == [2, 3, 5]
    assert files(lake)["05"] == may and run(first + later) == {}
