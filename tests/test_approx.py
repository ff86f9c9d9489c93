"""Approximate reports within their stated error against exact answers."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from shoplake.operators import aggregates
from shoplake.plans import approx, customers
from shoplake.sources.tables import read_customers, read_orders


def _within(est, exact, rel=0.05, absolute=2):
    return abs(est - exact) <= max(rel * exact, absolute)


def test_monthly_active_estimates(spark, odd):
    exact = {r["month"]: r["active_customers"] for r in customers.monthly_active_customers(spark, odd).collect()}
    est = {r["month"]: r["est_active_customers"] for r in approx.approx_monthly_active_customers(spark, odd).collect()}
    assert set(est) == set(exact)
    assert all(_within(est[m], exact[m]) for m in exact)


def test_distinct_customers_by_country(spark, odd):
    orders = read_orders(spark, odd).filter(F.col("status") == "completed")
    known = orders.join(read_customers(spark, odd), "customer_id")
    exact = {r["country"]: r["n"] for r in known.groupBy("country").agg(F.count_distinct("customer_id").alias("n")).collect()}
    est = {r["country"]: r["est_customers"] for r in approx.approx_distinct_customers_by_country(spark, odd).collect()}
    assert set(est) == set(exact)
    assert all(_within(est[c], exact[c]) for c in exact)


def test_amount_quantiles_rank_error(spark, odd):
    orders = read_orders(spark, odd).filter(
        (F.col("status") == "completed") & F.col("ordered_at").isNotNull() & F.col("total_amount").isNotNull()
    )
    by_month = defaultdict(list)
    for r in orders.select(F.date_format("ordered_at", "yyyy-MM").alias("m"), "total_amount").collect():
        by_month[r["m"]].append(r["total_amount"])
    est = {r["month"]: r for r in approx.approx_order_amount_quantiles(spark, odd).collect()}
    assert set(est) == set(by_month)
    for m, values in by_month.items():
        n = len(values)
        row = est[m]
        assert row["p50"] <= row["p90"] <= row["p99"]
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = row[col]
            assert sum(1 for x in values if x < v) <= q * n + 0.01 * n
            assert sum(1 for x in values if x <= v) >= q * n - 0.01 * n


def test_heavy_buyers_bounds(spark, odd):
    orders = read_orders(spark, odd).filter((F.col("status") == "completed") & F.col("customer_id").isNotNull())
    counts = Counter(r["customer_id"] for r in orders.select("customer_id").collect())
    m = sum(counts.values())
    got = {r["customer_id"]: r["est_orders"] for r in approx.approx_heavy_buyers(spark, odd).collect()}
    for cid, n in counts.items():
        if n >= 0.001 * m:
            assert cid in got
        if n < 0.0005 * m:
            assert cid not in got
    assert all(abs(got[c] - counts[c]) <= 0.0005 * m for c in got)


def test_customer_value_median_rank_error(spark, odd):
    values = aggregates.customer_value(read_orders(spark, odd), read_customers(spark, odd))
    groups = defaultdict(list)
    for r in values.filter(F.col("total_value").isNotNull()).collect():
        groups[r["country"]].append(r["total_value"])
    est = {r["country"]: r for r in approx.approx_customer_value_median_by_country(spark, odd).collect()}
    assert set(est) == set(groups)
    for c, totals in groups.items():
        n = len(totals)
        v = est[c]["median_value"]
        assert est[c]["customers"] == n
        assert sum(1 for x in totals if x < v) <= 0.51 * n
        assert sum(1 for x in totals if x <= v) >= 0.49 * n
