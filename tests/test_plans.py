"""Physical-plan shape: one exchange for the features, filters in the scan, one parse per body."""

from __future__ import annotations

from quarterlens.plans import features as pf
from quarterlens.plans import ingest as pi
from quarterlens.plans import modelling as pm

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def _exchanges(plan: str) -> list[str]:
    return [line.strip() for line in plan.splitlines() if "Exchange" in line]


def test_features_use_one_exchange_and_no_python(spark, sf001):
    plan = _plan(pf.feature_views(spark, sf001))
    exchanges = _exchanges(plan)
    assert len(exchanges) == 1 and "hashpartitioning(symbol" in exchanges[0]
    assert not any(node in plan for node in PYTHON_NODES)
    assert "EqualTo(period_type,quarterly)" in plan


def test_symbol_filter_reaches_the_scan(spark, sf001):
    plan = _plan(pf.symbol_history(spark, sf001))
    assert "EqualTo(symbol,ZQVTK)" in plan


def test_each_body_is_parsed_once(spark, sf001):
    for query in (pi.batch_facts, pi.payload_facts, pi.metric_points, pi.period_spine,
                  pi.decoded_profiles, pi.metric_names, pi.payload_quarantine, pi.company_rows):
        plan = _plan(query(spark, sf001))
        assert plan.count("parseJson") == 1, query.__name__
        assert not any(node in plan for node in PYTHON_NODES), query.__name__


def test_evaluation_computes_features_once(spark, sf001):
    plan = _plan(pm.forecast_evaluation(spark, sf001))
    assert plan.count("FileScan parquet") == 1
    assert plan.count("FlatMapGroupsInPandas") == 1
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_preview_is_a_bounded_top_k(spark, sf001):
    plan = _plan(pf.feature_preview(spark, sf001))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan
