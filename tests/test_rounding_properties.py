"""Exact averages and growth rates against Python's Decimal arithmetic."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal, localcontext

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoplake.functions import money

cents = st.integers(min_value=-10**11, max_value=10**11)


def exact_half_up(num: Decimal, den: Decimal, places: str) -> Decimal:
    with localcontext() as ctx:
        ctx.prec = 80
        return (num / den).quantize(Decimal(places), rounding=ROUND_HALF_UP)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(cents, min_size=1, max_size=6), min_size=1, max_size=8))
def test_exact_average_matches_decimal(spark, groups):
    rows = [(g, Decimal(c) / 100) for g, values in enumerate(groups) for c in values]
    df = spark.createDataFrame(rows, "g INT, amount DECIMAL(12,2)")
    got = df.groupBy("g").agg(
        money.exact_average(F.sum("amount"), F.count("amount")).alias("avg")
    ).collect()
    for r in got:
        values = [Decimal(c) / 100 for c in groups[r["g"]]]
        assert r["avg"] == exact_half_up(sum(values), Decimal(len(values)), "0.01")


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(cents, cents), min_size=1, max_size=20))
def test_growth_matches_decimal(spark, pairs):
    rows = [(Decimal(a) / 100, Decimal(b) / 100) for a, b in pairs]
    df = spark.createDataFrame(rows, "cur DECIMAL(22,2), prev DECIMAL(22,2)")
    got = df.select("cur", "prev", money.growth_pct(F.col("cur"), F.col("prev")).alias("g")).collect()
    for r in got:
        if r["prev"] == 0:
            assert r["g"] is None
        else:
            expect = exact_half_up((r["cur"] - r["prev"]) * 100, r["prev"], "0.1")
            assert r["g"] == float(expect)
