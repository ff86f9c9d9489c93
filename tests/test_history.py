"""Reports on versions and habits against DuckDB reference SQL and small
hand-made rows."""

from __future__ import annotations

import datetime as dt
import os
from statistics import median

import pytest
from pyspark.sql import functions as F

from shoplake.operators.medians import exact_medians
from shoplake.plans import behaviour, history
from shoplake.plans.state import latest_order_versions
from shoplake.sources.tables import read_orders
from tests.oracle import assert_same_rows
from tests.rows import d, write_tables

CASES = {
    "order_version_history": (history.order_version_history, history.ORDER_VERSION_HISTORY_SQL),
    "revenue_restatement": (history.revenue_restatement, history.REVENUE_RESTATEMENT_SQL),
    "late_load_impact": (history.late_load_impact, history.LATE_LOAD_IMPACT_SQL),
    "outlier_order_amounts": (behaviour.outlier_order_amounts, behaviour.OUTLIER_ORDER_AMOUNTS_SQL),
    "customer_country_migration": (behaviour.customer_country_migration, behaviour.CUSTOMER_COUNTRY_MIGRATION_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_report_matches_reference_sql(spark, request, name, tables):
    report, sql = CASES[name]
    folder = request.getfixturevalue(tables)
    assert assert_same_rows(report(spark, folder), folder, sql) > 0


def test_current_versions_are_the_latest(spark, sf001):
    current = history.order_version_history(spark, sf001).filter("is_current").select("order_id", "valid_from", "status", "total_amount")
    latest = latest_order_versions(spark, sf001).select("order_id", "updated_at", "status", "total_amount")
    assert current.exceptAll(latest).isEmpty() and latest.exceptAll(current).isEmpty()


def test_a_month_counts_what_was_known_at_its_close(spark, scratch_dir):
    may, june = dt.datetime(2026, 5, 30), dt.datetime(2026, 6, 1)
    rows = [
        (1, 1, may, "pending", d(10), None),
        (1, 1, may, "completed", d(10), june - dt.timedelta(microseconds=1)),
        (1, 1, may, "refunded", d(10), june),
        (2, 1, may, "completed", d(-3), june),  # written at the close: not yet known
        (2, 1, may, "completed", d(-3), june),
        (3, 1, may, "completed", None, dt.datetime(2026, 5, 31)),
        (4, 1, dt.datetime(2026, 4, 2), "completed", d(5), dt.datetime(2026, 4, 3)),
        (4, 1, may, "completed", d(5), dt.datetime(2026, 5, 31)),  # moved to another month
        (5, 1, None, "completed", d(9), None),
    ]
    found = history.revenue_restatement(spark, write_tables(spark, scratch_dir, rows, []))
    assert sorted(tuple(r) for r in found.collect()) == [("2026-04", 1, d(5), 0, d(0)), ("2026-05", 3, d(15), 3, d(2))]


def test_medians_of_a_key_with_most_rows(spark):
    values = {1: [i * 37 % 100_003 for i in range(5000)], 2: [5, 5, 700_000], 3: [1, 2], 4: [99, 100_001], 5: [0]}
    rows = spark.createDataFrame([(k, d(v / 100)) for k, vs in values.items() for v in vs] + [(6, None)], "k long, v decimal(12,2)")
    found = {r["k"]: (r["n"], float(r["median"])) for r in exact_medians(rows, "k", "v").collect()}
    assert found == {k: (len(v), pytest.approx(median(v) / 100)) for k, v in values.items()}


def area_under_curve(scored):
    """Chance that a buyer scores above another customer, ties counting half."""
    wins = [(a > b) + (a == b) / 2 for a, yes in scored if yes for b, no in scored if not no]
    return sum(wins) / len(wins)


def test_return_chances_rest_on_earlier_purchases(spark, sf001, scratch_dir):
    start = F.lit("2026-10-01").cast("timestamp_ntz")
    purchases = read_orders(spark, sf001).filter("status = 'completed' AND customer_id IS NOT NULL")
    counts = {r[0]: r[1] for r in purchases.filter(F.col("ordered_at") < start).groupBy("customer_id").count().collect()}
    rows = {r["customer_id"]: r for r in behaviour.next_quarter_buyers(spark, sf001).collect()}
    assert set(rows) == set(counts)
    bought = {c: r["bought"] for c, r in rows.items()}
    model = area_under_curve([(r["probability"], bought[c]) for c, r in rows.items()])
    assert model >= area_under_curve([(n, bought[c]) for c, n in counts.items()]) - 0.03
    assert abs(sum(r["probability"] for r in rows.values()) / len(rows) - sum(bought.values()) / len(rows)) < 0.15
    folder = os.path.join(scratch_dir, "earlier")
    read_orders(spark, sf001).filter(F.col("ordered_at") < start).write.parquet(f"{folder}/shop_orders.parquet")
    earlier = {r["customer_id"]: r["probability"] for r in behaviour.next_quarter_buyers(spark, folder).collect()}
    assert earlier == {c: r["probability"] for c, r in rows.items()}
