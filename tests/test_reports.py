"""Reports on hand-made rows: growth, exact averages, the VIP rule and ranks."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoplake.functions import money
from shoplake.operators import aggregates
from tests.rows import customers, d, orders


def order_rows(specs):
    """(order_id, customer_id, date, status, amount) -> order rows."""
    return [(i, c, t, s, d(a), t) for i, c, t, s, a in specs]


def test_monthly_report_counts_completed_orders_only(spark):
    specs = [
        (1, 7, dt.datetime(2025, 9, 3), "completed", 80),
        (2, 8, dt.datetime(2025, 9, 21), "refunded", 999),
        (3, 7, dt.datetime(2025, 11, 11), "completed", 100),
        (4, 9, dt.datetime(2025, 12, 1), "completed", None),
    ]
    rows = aggregates.monthly_revenue_report(orders(spark, order_rows(specs))).collect()
    assert [tuple(r) for r in rows] == [
        ("2025-09", Decimal("80.00"), 1, None), ("2025-11", Decimal("100.00"), 1, 25.0), ("2025-12", None, 1, None)
    ]


def test_growth_spans_gaps_and_null_month_last(spark):
    specs = [
        (1, 1, dt.datetime(2026, 1, 5), "completed", 100),
        (2, 1, dt.datetime(2026, 3, 5), "completed", 0),
        (3, 1, dt.datetime(2026, 4, 5), "completed", 50),
        (4, 1, None, "completed", 75),
    ]
    rows = aggregates.monthly_revenue_report(orders(spark, order_rows(specs))).collect()
    assert [(r["month"], r["mom_growth_pct"]) for r in rows] == [
        ("2026-01", None), ("2026-03", -100.0), ("2026-04", None), (None, 50.0)
    ]


def test_vip_rule_counts_null_amounts_and_rounds_exactly(spark):
    t = dt.datetime(2026, 1, 1)
    specs = [(1, 1, t, "completed", 600), (2, 1, t, "completed", 600), (3, 1, t, "completed", None)]
    specs += [(10 + i, 2, t, "completed", 500.01) for i in range(10_000)]
    specs += [(20_000 + i, 2, t, "completed", 500.00) for i in range(10_001)]
    cust = customers(spark, [(1, "A", "PL", t), (2, "B", "DE", t)])
    values = {r["customer_id"]: r for r in aggregates.customer_value(orders(spark, order_rows(specs)), cust).collect()}
    assert values[1]["order_count"] == 3 and values[1]["avg_order_value"] == Decimal("600.00")
    assert values[2]["avg_order_value"] == Decimal("500.00")
    vips = aggregates.vip_customers(orders(spark, order_rows(specs)), cust).collect()
    assert [r["customer_id"] for r in vips] == [1]


def test_top_customers_keeps_ties(spark):
    t = dt.datetime(2026, 1, 1)
    totals = {1: 3000, 2: 2000, 3: 2000, 4: 1800}
    specs, n = [], 0
    for cid, total in totals.items():
        for _ in range(3):
            n += 1
            specs.append((n, cid, t, "completed", total / 3))
    cust = customers(spark, [(c, f"N{c}", "PL", t) for c in totals])
    top = aggregates.top_customers(orders(spark, order_rows(specs)), cust, limit=2).collect()
    assert [(r["customer_id"], r["customer_rank"]) for r in top] == [(1, 1), (2, 2), (3, 2)]
    for bad in (0, -1):
        with pytest.raises(ValueError):
            aggregates.top_customers(orders(spark, order_rows(specs)), cust, limit=bad)


def test_round_ratio_matches_decimal_half_up(spark):
    rnd = random.Random(5)
    pairs = [(rnd.randint(-10**9, 10**9), rnd.randint(1, 10**5)) for _ in range(300)]
    pairs += [(1, 8), (-1, 8), (5, 2), (-5, 2), (2500049999, 5000000), (0, 7)]
    df = spark.createDataFrame(pairs, "n BIGINT, k BIGINT")
    got = df.select("n", "k", money.round_ratio(F.col("n"), F.col("k"), 2).alias("r")).collect()
    for r in got:
        # n / k to 2 places, half away from zero, in integer arithmetic.
        q = (abs(r["n"]) * 100 * 2 + r["k"]) // (2 * r["k"])
        assert r["r"] == (q if r["n"] >= 0 else -q), r
        if r["n"] % r["k"] == 0:
            assert Decimal(r["r"]) / 100 == Decimal(r["n"]) / Decimal(r["k"])
