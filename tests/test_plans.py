"""Physical plans: filters reach the scan, columns are pruned, no Python in
the hot path, per-country top-k trims before the shuffle."""

from __future__ import annotations

from shoplake.plans import chain, customers, extract, reports


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    """The plan with each scan's filters in full."""
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_lookback_pushed_into_orders_scan(spark, sf001):
    plan = plan_text(extract.recent_orders(spark, sf001))
    assert "PushedFilters: [IsNotNull(ordered_at), GreaterThanOrEqual(ordered_at,2026-12-01T00:00)" in plan


def test_columns_pruned(spark, sf001):
    plan = plan_text(reports.monthly_revenue_report(spark, sf001))
    assert "ReadSchema: struct<ordered_at:timestamp_ntz,status:string,total_amount:decimal(12,2)>" in plan
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,completed)]" in plan


def test_no_python_evaluation_in_reports(spark, sf001):
    for df in (
        reports.top_customers(spark, sf001),
        chain.prepare_orders(spark, sf001),
        reports.monthly_revenue_report(spark, sf001),
    ):
        plan = plan_text(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_k_per_country_uses_group_limit(spark, sf001):
    df = customers.top_customers_by_country(spark, sf001)
    df.collect()
    assert "WindowGroupLimit" in plan_text(df)


def test_recommended_settings_size_shuffles():
    from shoplake.session import recommended_settings

    settings = recommended_settings(input_bytes=100 * 2**40)
    assert settings["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert settings["spark.sql.shuffle.partitions"] == "20000"
    assert recommended_settings(input_bytes=2**40)["spark.sql.shuffle.partitions"] == str(2**40 // 2**27)


def test_checked_broadcast_follows_the_size_estimate(spark, sf001):
    from shoplake.operators.joins import checked_broadcast, estimated_bytes
    from shoplake.sources.tables import read_customers

    customers = read_customers(spark, sf001)
    assert estimated_bytes(customers) > 0
    small = checked_broadcast(customers)
    large = checked_broadcast(customers, max_bytes=1)
    joined_small = spark.range(5).withColumnRenamed("id", "customer_id").join(small, "customer_id")
    assert "ResolvedHint (strategy=broadcast)" in joined_small._jdf.queryExecution().optimizedPlan().toString() or \
        "BroadcastHashJoin" in joined_small._jdf.queryExecution().executedPlan().toString()
    assert large is customers


def test_validity_reaches_the_scan_and_the_join(spark, sf001):
    df = chain.prepare_orders(spark, sf001)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "Join Inner" in plan and "Join LeftOuter" not in plan
    pushed = next(line for line in formatted(df).splitlines() if "PushedFilters" in line and "total_amount" in line)
    assert "IsNotNull(customer_id)" in pushed and "GreaterThanOrEqual(total_amount,0" in pushed
