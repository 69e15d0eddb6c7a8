"""Physical plans: JVM-only hot paths, partitioned windows, pruned and filtered scans."""

import re

from marketlens.plans import analyses
from marketlens.plans.fact import build_fact_stages, load_fact
from marketlens.sources.raw import read_raw_tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan_stays_in_the_jvm_without_global_windows(spark, sf001):
    stages = build_fact_stages(read_raw_tables(spark, sf001), checkpoint=False)
    plan = _plan(stages.fact)
    assert not any(node in plan for node in PYTHON_NODES)
    windows = re.findall(r"Window \[.*?\], \[(.*?)\]", plan)
    assert all(w.strip() for w in windows)
    assert "SortMergeJoin" in plan or "BroadcastHashJoin" in plan


def test_analyses_read_only_needed_columns(spark, sf001):
    load_fact(spark, sf001)
    plan = _plan(analyses.monthly_order_trend(spark, sf001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas
    for s in schemas:
        assert "review_comment_message" not in s and "geolocation_lat" not in s


def test_filters_reach_the_scan(spark, sf001):
    load_fact(spark, sf001)
    plan = _plan(analyses.late_rate_by_state(spark, sf001))
    assert "IsNotNull(customer_state)" in plan
    assert not any(node in plan for node in PYTHON_NODES)
