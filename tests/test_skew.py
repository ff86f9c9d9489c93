"""A guest account holding a third of all orders: results stay exact, the
customer join splits the hot partition, and aggregates reduce it map-side."""

from __future__ import annotations

import datetime as dt
from contextlib import contextmanager

from pyspark.sql import functions as F

from shoplake.operators import aggregates
from shoplake.operators.joins import orders_with_customers
from tests.rows import customers, d, orders

GUEST = 1


@contextmanager
def settings(spark, **conf):
    old = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def skewed_tables(spark, n=30_000):
    # Made-up orders: every third one belongs to the guest account.
    t = dt.datetime(2026, 5, 1)
    rows = [
        (i, GUEST if i % 3 == 0 else 2 + i % 997, t + dt.timedelta(minutes=i), "completed", d(10 + i % 50), None)
        for i in range(n)
    ]
    cust = [(c, f"name {c}", "PL" if c % 2 else "DE", t) for c in range(1, 1000)]
    return orders(spark, rows), customers(spark, cust)


def test_hot_key_join_is_split_and_exact(spark):
    o, c = skewed_tables(spark)
    with settings(
        spark,
        **{
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "true",
            "spark.sql.adaptive.skewJoin.enabled": "true",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4KB",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        joined = orders_with_customers(o.repartition(8), c)
        collected = joined.collect()
        final = joined._jdf.queryExecution().executedPlan().toString()
    guest = [r for r in collected if r["customer_id"] == GUEST]
    assert len(collected) == 30_000 and len(guest) == 10_000
    assert {r["full_name"] for r in guest} == {"name 1"}
    # The hot key's shuffle partition was split across several tasks.
    assert "SortMergeJoin(skew=true)" in final and "AQEShuffleRead skewed" in final


def test_hot_key_aggregate_is_partial(spark):
    o, c = skewed_tables(spark)
    values = aggregates.customer_value(o, c)
    plan = values._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan and "partial_sum" in plan
    guest = values.filter(F.col("customer_id") == GUEST).first()
    assert guest["order_count"] == 10_000
