"""Diagnostic reports: restated values and period gaps, against SQL and hand-built cases."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from quarterlens.operators import payloads as pl
from quarterlens.plans import diagnostics as dg
from quarterlens.sources import schemas
from tests.conftest import assert_same_rows, duck


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql,keys", [
    (dg.restated_values, dg.RESTATED_VALUES_SQL, ["symbol", "period", "metric"]),
    (dg.period_gaps, dg.PERIOD_GAPS_SQL, ["symbol", "period_after"]),
    (dg.metric_coverage, dg.METRIC_COVERAGE_SQL, ["symbol", "metric"]),
], ids=["restated_values", "period_gaps", "metric_coverage"])
def test_matches_sql(spark, data_root, tables, query, sql, keys):
    d = f"{data_root}/{tables}"
    got = query(spark, d).toPandas()
    want = duck(d, sql)
    for c in ("gap_days", "missing_quarters", "latest_response_id", "response_id", "n_points",
              "n_numeric", "n_on_spine"):
        if c in got:
            got[c] = got[c].astype("int64")
            want[c] = want[c].astype("int64")
    assert_same_rows(got, want, keys)


def test_restatement_against_latest_fetch(spark):
    t0 = dt.datetime(2025, 1, 6)
    # Made-up payloads for the test: the later fetch restates 2023-03-31 eps.
    first = {"series": {"quarterly": {"eps": [{"period": "2023-03-31", "v": 1.0}]}}}
    later = {"series": {"quarterly": {"eps": [{"period": "2023-03-31", "v": 5.0}]}}}
    responses = spark.createDataFrame(
        [(1, "AAA", "metric", 200, json.dumps(first), t0),
         (2, "AAA", "metric", 200, json.dumps(later), t0 + dt.timedelta(days=30))],
        schemas.RESPONSES)
    stored = spark.createDataFrame(
        [(1, "AAA", dt.date(2023, 3, 31), "quarterly", None, 1.0, None, None)],
        schemas.FINANCIAL_METRICS)
    latest = dg.latest_payload_facts(pl.metric_sections(responses))
    rows = dg.restatements(stored, latest).collect()
    assert [(r.metric, r.stored_value, r.latest_value, r.latest_response_id) for r in rows] == \
        [("eps", 1.0, 5.0, 2)]


def test_gap_estimates(spark):
    periods = ["2020-03-31", "2020-06-30", "2020-12-31", "2021-12-31"]
    stored = spark.createDataFrame(
        [(i, "AAA", dt.date.fromisoformat(p), "quarterly", 1.0, 1.0, 1.0, 1.0)
         for i, p in enumerate(periods)], schemas.FINANCIAL_METRICS)
    got = [(r.period_after.isoformat(), r.gap_days, r.missing_quarters)
           for r in dg.gaps(stored).orderBy("period_after").collect()]
    assert got == [("2020-12-31", 184, 1), ("2021-12-31", 365, 3)]


def test_bad_dates_outside_eps_never_fail_a_join(spark):
    t0 = dt.datetime(2025, 1, 6)
    # Made-up payload for the test: an impossible date only in another metric.
    body = {"series": {"quarterly": {
        "eps": [{"period": "2023-03-31", "v": 2.0}],
        "salesPerShare": [{"period": "2025-02-30", "v": 1.0}, {"period": "2023-03-31", "v": 3.0}]}}}
    responses = spark.createDataFrame([(1, "AAA", "metric", 200, json.dumps(body), t0)],
                                      schemas.RESPONSES)
    stored = spark.createDataFrame(
        [(1, "AAA", dt.date(2023, 3, 31), "quarterly", 3.0, 1.0, None, None)],
        schemas.FINANCIAL_METRICS)
    latest = dg.latest_payload_facts(pl.metric_sections(responses))
    rows = dg.restatements(stored, latest).collect()
    assert [(r.metric, r.stored_value, r.latest_value) for r in rows] == [("eps", 1.0, 2.0)]


def test_coverage_lists_empty_series_of_the_latest_fetch(spark):
    t0 = dt.datetime(2025, 1, 6)
    # Made-up payloads for the test: the later fetch lists its series without points.
    bodies = [{"series": {"quarterly": {"eps": [{"period": "2023-03-31", "v": 1.0}]}}},
              {"series": {"quarterly": {"eps": [], "netMargin": []}}}]
    responses = spark.createDataFrame(
        [(i, "AAA", "metric", 200, json.dumps(b), t0 + dt.timedelta(days=i)) for i, b in enumerate(bodies)],
        schemas.RESPONSES)
    rows = dg.coverage(pl.metric_sections(responses)).collect()
    assert sorted(map(tuple, rows)) == [("AAA", 1, "eps", 0, 0, 0), ("AAA", 1, "netMargin", 0, 0, 0)]
