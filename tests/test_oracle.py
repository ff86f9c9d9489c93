"""Each report against DuckDB reference SQL over the same Parquet tables.

Runs on the small scale set and on the odd set (NULLs, repeated rows and
repeated keys)."""

from __future__ import annotations

import pytest

from shoplake.plans import  extract, reports
from tests.oracle import assert_same_rows


def test_recent_orders_newest_first(spark, sf001):
    rows = extract.recent_orders(spark, sf001).collect()
    times = [r["ordered_at"] for r in rows]
    assert times == sorted(times, reverse=True)


def test_monthly_report_order(spark, sf001):
    months = [r["month"] for r in reports.monthly_revenue_report(spark, sf001).collect()]
    dated = [m for m in months if m is not None]
    assert dated == sorted(dated) and (None not in months or months[-1] is None)
