"""Physical plans: filters and columns reach the Parquet scan, gold needs
one shuffle, and no Python runs in the layer queries."""

from strata.operators import medallion as med
from strata.sources.feed import read_bronze


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_pushes_filters_into_the_scan(spark, sf001):
    plan = _plan(med.clean_events(read_bronze(spark, sf001)))
    pushed = plan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    for f in ("IsNotNull(amount)", "IsNotNull(event_type)", "GreaterThan(amount,0.0)"):
        assert f in pushed
    assert "ReadSchema: struct<id:bigint,event_type:string,amount:double,event_ts:timestamp>" in plan


def test_gold_reads_two_columns_with_one_exchange(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(med.events_summary(med.clean_events(read_bronze(spark, sf001))))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "ReadSchema: struct<event_type:string,amount:double>" in plan
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_sum" in plan and "partial_count" in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
