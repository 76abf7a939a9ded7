"""Physical plans of the hot paths: what is read, how often messages are parsed, and what is shuffled."""

from spantally.plans import rollups, topic


def _final_plan(df) -> str:
    """The physical plan as executed (after adaptive re-planning), without the initial plan."""
    plan = df._jdf.queryExecution().executedPlan()
    if plan.getClass().getSimpleName() == "AdaptiveSparkPlanExec":
        plan = plan.executedPlan()
    return plan.toString()


def test_flagship_plan(spark, data_root):
    df = topic.latency_stats_batch(spark, f"{data_root}/sf0.01")
    physical = df._jdf.queryExecution().executedPlan().toString()
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.count("parseJson") == 1
    assert "Python" not in physical and "ArrowEval" not in physical
    df.collect()
    assert _final_plan(df).count("hashpartitioning") == 1
    assert "ReadSchema: struct<value:string>" in df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def test_hot_group_rankings_limit_before_shuffle(spark, data_root):
    df = rollups.top_slow_requests(spark, f"{data_root}/sf0.01")
    df.collect()
    assert _final_plan(df).count("WindowGroupLimit") >= 2


def test_summaries_aggregate_partially(spark, data_root):
    df = rollups.latency_by_minute(spark, f"{data_root}/sf0.01")
    df.collect()
    physical = _final_plan(df)
    assert "partial_min" in physical and "partial_try_sum" in physical
