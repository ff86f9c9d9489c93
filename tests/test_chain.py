"""The transform chain on small hand-made rows, one case per rule."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.operators import aggregates
from shoplake.operators.filters import country_filter, lookback_filter
from shoplake.operators.quality import (
    add_order_size_label,
    clean_amounts,
    enrich_orders,
    prepare_orders,
    quarantine,
    require_columns,
    tag_orders,
    valid_completed_filter,
    validate_orders,
)
from tests.rows import JOINED_SCHEMA, PROCESSED_AT, d, joined, sample_rows


def by_id(df, *cols):
    return {r["order_id"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_sample_in_job_order(spark):
    tagged = tag_orders(joined(spark), PROCESSED_AT)
    got = by_id(tagged, "validation_status", "total_amount", "order_size_label", "is_high_value")
    assert got == {
        21: ("OK", d(640), "L", True),
        22: ("OK", d(99.5), "S", False),
        23: ("OK", d(1000), "XL", True),
        24: ("INVALID", d(210), "M", False),
        25: ("INVALID", d(0), "S", False),
        26: ("INVALID", d(450), "M", False),
    }
    assert sorted(by_id(prepare_orders(joined(spark), PROCESSED_AT), "order_id")) == [21, 22]


def test_cleaning_before_validation_keeps_bad_amounts_as_zero(spark):
    chained = valid_completed_filter(validate_orders(clean_amounts(joined(spark))))
    assert sorted(by_id(chained, "order_id")) == [21, 22, 25]


def test_summary_covers_every_row(spark):
    tagged = tag_orders(joined(spark), PROCESSED_AT)
    row = aggregates.order_summary(tagged).first()
    assert row["total_rows"] == 6
    assert row["total_revenue"] == Decimal("2399.50")
    assert (row["valid_rows"], row["invalid_rows"]) == (3, 3)
    assert row["countries"] == ["AT", "NO", "SE"]
    assert row["first_ordered_at"] == dt.datetime(2025, 2, 3, 8, 15)
    assert row["last_ordered_at"] == dt.datetime(2025, 4, 23)


def test_summary_of_empty_input(spark):
    empty = tag_orders(spark.createDataFrame([], JOINED_SCHEMA), PROCESSED_AT)
    row = aggregates.order_summary(empty).first()
    assert (row["total_rows"], row["total_revenue"], row["countries"]) == (0, Decimal("0.00"), [])
    assert row["first_ordered_at"] is None


def test_required_columns_named_and_extras_kept(spark):
    two = spark.createDataFrame([(1, 5.0)], "order_id BIGINT, total_amount DOUBLE")
    with pytest.raises(ValueError) as err:
        require_columns(two)
    assert "country" in str(err.value) and "status" in str(err.value)
    extra = joined(spark).withColumn("channel", F.lit("web"))
    assert "channel" in tag_orders(extra, PROCESSED_AT).columns


def test_country_filter_exact_and_empty_lists(spark):
    rows = sample_rows() + [(31, 507, "Olu Ade", "se", None, "completed", d(3)),
                            (32, 508, "Pia Roth", None, None, "completed", d(3))]
    df = joined(spark, rows)
    assert country_filter(df, ["SE"]).count() == 2
    assert country_filter(df, []).count() == 8
    assert country_filter(df, None).count() == 8
    assert country_filter(df, [None]).count() == 0


def test_validation_rules(spark):
    t = dt.datetime(2026, 5, 1)
    rows = [
        (1, 1, "A", "PL", t, None, d(10)),
        (2, 1, "A", "PL", t, "Completed", d(10)),
        (3, 1, None, "PL", t, "completed", d(10)),
        (4, 1, "", "PL", t, "completed", d(10)),
        (5, 1, " ", "PL", t, "completed", d(0)),
        (6, None, "A", "PL", t, "completed", d(10)),
        (7, 1, "A", "PL", t, " completed", d(10)),
        (8, 1, "A", "PL", t, "refunded", d(-0.01)),
    ]
    got = by_id(validate_orders(joined(spark, rows)), "validation_status")
    assert {k: v[0] for k, v in got.items()} == {
        1: "INVALID", 2: "INVALID", 3: "INVALID", 4: "INVALID", 5: "OK", 6: "INVALID", 7: "INVALID", 8: "INVALID"
    }
    reasons = by_id(quarantine(joined(spark, rows)), "reason")
    assert {k: v[0] for k, v in reasons.items()} == {
        1: "unknown_status", 2: "unknown_status", 3: "missing_customer", 4: "missing_customer",
        6: "missing_customer", 7: "unknown_status", 8: "bad_amount",
    }


def test_nan_amount_counts_as_missing(spark):
    schema = T.StructType([f if f.name != "total_amount" else T.StructField("total_amount", T.DoubleType()) for f in JOINED_SCHEMA])
    rows = [(1, 1, "A", "PL", dt.datetime(2026, 5, 1), "completed", float("nan")),
            (2, 1, "A", "PL", dt.datetime(2026, 5, 1), "completed", 700.0)]
    df = spark.createDataFrame(rows, schema)
    tagged = tag_orders(df, PROCESSED_AT)
    got = by_id(tagged, "validation_status", "total_amount", "order_size_label", "is_high_value")
    assert got == {1: ("INVALID", 0.0, "S", False), 2: ("OK", 700.0, "L", True)}
    labelled = by_id(enrich_orders(add_order_size_label(df), PROCESSED_AT), "order_size_label", "is_high_value")
    assert labelled[1] == ("S", False)


def test_size_and_high_value_thresholds(spark):
    amounts = [99.99, 100, 499.99, 500, 500.01, 999.99, 1000]
    rows = [(i, 1, "A", "PL", dt.datetime(2026, 5, 1), "completed", d(a)) for i, a in enumerate(amounts)]
    got = by_id(tag_orders(joined(spark, rows), PROCESSED_AT), "order_size_label", "is_high_value")
    assert [got[i] for i in range(len(amounts))] == [
        ("S", False), ("M", False), ("M", False), ("L", False), ("L", True), ("L", True), ("XL", True)
    ]


def test_enrich_keeps_null_dates_and_one_instant(spark):
    rows = [(1, 1, "A", "PL", None, "completed", d(5)), (2, 1, "A", "PL", dt.datetime(2025, 1, 5), "completed", d(5))]
    got = by_id(enrich_orders(joined(spark, rows), PROCESSED_AT), "year", "month", "processed_at")
    assert got[1][:2] == (None, None) and got[2][:2] == (2025, 1)
    assert got[1][2] == got[2][2]
    with pytest.raises(ValueError):
        enrich_orders(joined(spark, rows), dt.datetime(2027, 1, 1))


def test_filter_requires_validation(spark):
    with pytest.raises(ValueError):
        valid_completed_filter(joined(spark))


def test_lookback_boundaries(spark):
    cutoff = dt.datetime(2026, 12, 1)
    rows = [
        (1, 1, "A", "PL", cutoff, "completed", d(1)),
        (2, 1, "A", "PL", cutoff - dt.timedelta(microseconds=1), "completed", d(1)),
        (3, 1, "A", "PL", dt.datetime(2030, 1, 1), "completed", d(1)),
        (4, 1, "A", "PL", None, "completed", d(1)),
    ]
    kept = lookback_filter(joined(spark, rows), dt.date(2026, 12, 31), 30)
    assert sorted(r["order_id"] for r in kept.collect()) == [1, 3]
    for bad in (0, -5):
        with pytest.raises(ValueError):
            lookback_filter(joined(spark, rows), dt.date(2026, 12, 31), bad)
    whole = lookback_filter(joined(spark, rows), dt.date(2026, 12, 15), 30, whole_months=True)
    assert sorted(r["order_id"] for r in whole.collect()) == [1, 2, 3]


def test_chain_leaves_its_input_unchanged(spark):
    df = joined(spark)
    before = (df.columns, sorted(tuple(r) for r in df.collect()))
    tag_orders(df, PROCESSED_AT).collect()
    assert (df.columns, sorted(tuple(r) for r in df.collect())) == before


def test_quarantine_table_holds_the_failing_rows_alone(spark, tmp_path):
    from shoplake.plans.chain import write_quarantine

    table = str(tmp_path / "quarantine")
    returned = write_quarantine(joined(spark), table)
    stored = {r["order_id"]: r["reason"] for r in spark.read.parquet(table).collect()}
    assert stored == {24: "missing_customer", 25: "bad_amount", 26: "unknown_status"}
    assert returned.count() == 3
    # Without failing rows the table is emptied, not left as it was.
    assert write_quarantine(joined(spark, []), table).count() == 0
