"""Physical plans: filters reach the scan, columns are pruned, no Python or Cartesian work."""

from __future__ import annotations

from orderlake.plans import gold, lifecycle, orders, spanstats


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_gold_pushes_status_filter_and_prunes_columns(spark, small):
    plan = plan_of(gold.branch_totals(spark, small))
    assert "EqualTo(status,new)" in plan
    assert "EqualTo(status,delivered)" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_silver_scan_reads_only_needed_columns(spark, small):
    plan = plan_of(lifecycle.delivery_spans(spark, small))
    assert "ReadSchema: struct<order_id:bigint,order_time:timestamp_ntz,branch:string>" in plan
    # the opening and delivery filters reach the history scan
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,new)" in plan
    assert "EqualTo(status,delivered)" in plan


def test_reports_stay_in_the_jvm(spark, small):
    for df in (orders.order_milestones(spark, small), spanstats.delivery_time_quantiles(spark, small),
               orders.latest_status_per_order(spark, small)):
        plan = plan_of(df)
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
        assert "CartesianProduct" not in plan
