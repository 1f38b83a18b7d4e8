"""The load job: insert-if-absent, reruns, restatements, bad dates and the report."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from quarterlens.plans.load import load, plan_load
from quarterlens.sources import schemas
from quarterlens.sources.tables import append, open_tables, read_table

T0 = dt.datetime(2025, 1, 6, 12, 0, 0)

# Made-up payloads for the test.
FIRST = {"series": {"quarterly": {
    "eps": [{"period": "2023-06-30", "v": 2.0}, {"period": "2023-03-31", "v": 1.0},
            {"period": "2023-03-31", "v": 7.0}, {"period": "2023-09-30", "v": None}],
    "salesPerShare": [{"period": "2023-03-31", "v": 10.0}]}}}
RESTATED = {"series": {"quarterly": {
    "eps": [{"period": "2023-12-31", "v": 4.0}, {"period": "2023-03-31", "v": 5.0}]}}}
PROFILE = {"name": "Alder", "industry": "Tools", "marketCapitalization": 1.5}


def _batch(spark, rows, start=0):
    full = [(start + i + 1, s, e, st, b, T0 + dt.timedelta(minutes=start + i))
            for i, (s, e, st, b) in enumerate(rows)]
    return spark.createDataFrame(full, schemas.RESPONSES)


def _facts(spark, root):
    return {(r.symbol, r.period.isoformat()): r for r in
            read_table(spark, root, "financial_metrics").collect()}


def test_load_twice_adds_once(spark, store):
    batch = _batch(spark, [("AAA", "profile", 200, json.dumps(PROFILE)),
                           ("AAA", "metric", 200, json.dumps(FIRST)),
                           ("BBB", "profile", 200, "{}"),
                           ("CCC", "metric", 429, None)])
    report = {r.symbol: r for r in load(spark, batch, store).collect()}
    assert (report["AAA"].company_status, report["AAA"].series_status,
            report["AAA"].n_periods, report["AAA"].n_new) == ("added", "present", 3, 3)
    assert (report["BBB"].company_status, report["BBB"].series_status) == ("invalid", "absent")
    assert report["CCC"].n_new == 0
    facts = _facts(spark, store)
    assert sorted(r.id for r in facts.values()) == [1, 2, 3]
    assert facts[("AAA", "2023-03-31")].eps == 1.0
    again = {r.symbol: r for r in load(spark, batch, store).collect()}
    assert again["AAA"].company_status == "existing" and again["AAA"].n_new == 0
    assert len(_facts(spark, store)) == 3
    assert read_table(spark, store, "companies").count() == 1


def test_a_planned_load_parses_no_body_again(spark, store, capsys):
    batch = _batch(spark, [("AAA", "profile", 200, json.dumps(PROFILE)), ("AAA", "metric", 200, json.dumps(FIRST))])
    tables = open_tables(spark, store)
    planned = plan_load(batch, tables["companies"], tables["financial_metrics"])
    capsys.readouterr()
    for rows in (planned.new_companies, planned.new_facts, planned.report, planned.quarantine):
        rows.explain()
    assert "parse_json" not in capsys.readouterr().out.lower().replace("parsejson", "parse_json")
    assert [(r.n_periods, r.n_new) for r in planned.report.collect()] == [(3, 3)]


def test_restated_values_are_ignored(spark, store):
    load(spark, _batch(spark, [("AAA", "metric", 200, json.dumps(FIRST))]), store)
    load(spark, _batch(spark, [("AAA", "metric", 200, json.dumps(RESTATED))], start=10), store)
    facts = _facts(spark, store)
    assert facts[("AAA", "2023-03-31")].eps == 1.0
    assert facts[("AAA", "2023-12-31")].id == 4


def test_one_batch_equals_two(spark, store):
    both = _batch(spark, [("AAA", "metric", 200, json.dumps(FIRST)),
                          ("AAA", "metric", 200, json.dumps(RESTATED))])
    load(spark, both, store)
    facts = _facts(spark, store)
    assert facts[("AAA", "2023-03-31")].eps == 1.0
    assert facts[("AAA", "2023-12-31")].id == 4 and len(facts) == 4


def test_bad_eps_date_fails_the_fact_append(spark, store):
    bad = {"series": {"quarterly": {"eps": [{"period": "2023-02-30", "v": 1.0}],
                                    "netMargin": [{"period": "2024-02-30", "v": 1.0}]}}}
    batch = _batch(spark, [("AAA", "metric", 200, json.dumps(FIRST)),
                           ("BBB", "metric", 200, json.dumps(bad))])
    with pytest.raises(Exception, match="not a date"):
        load(spark, batch, store)
    assert read_table(spark, store, "financial_metrics").count() == 0
    # A bad date outside eps is never parsed.
    ok = {"series": {"quarterly": {"eps": [{"period": "2023-3-1", "v": 1.0}],
                                   "netMargin": [{"period": "2024-02-30", "v": 1.0}]}}}
    load(spark, _batch(spark, [("BBB", "metric", 200, json.dumps(ok))]), store)
    assert list(_facts(spark, store)) == [("BBB", "2023-03-01")]


def test_open_tables_creates_then_keeps(spark, store):
    tables = open_tables(spark, store)
    assert [f.name for f in tables["financial_metrics"].schema] == \
        [f.name for f in schemas.FINANCIAL_METRICS]
    append(spark.createDataFrame([("AAA", "A", None, None, 1.0)], schemas.COMPANIES), store,
           "companies")
    assert open_tables(spark, store)["companies"].count() == 1


def test_resume_after_partial_write(spark, sf001, store):
    for name in ("companies", "financial_metrics"):
        read_table(spark, sf001, name).write.parquet(f"{store}/{name}.parquet")
    batch = read_table(spark, sf001, "responses")
    tables = open_tables(spark, store)
    planned = plan_load(batch, tables["companies"], tables["financial_metrics"])
    expected = planned.new_facts.drop("id").toPandas()
    n_stored = tables["financial_metrics"].count()
    append(planned.new_facts.where(F.col("symbol") < "M"), store, "financial_metrics")
    load(spark, batch, store)
    third = {r.symbol: r.n_new for r in load(spark, batch, store).collect()}
    assert sum(third.values()) == 0
    final = read_table(spark, store, "financial_metrics")
    assert final.count() == n_stored + len(expected)
    assert final.select("id").distinct().count() == final.count()
    assert final.groupBy("symbol", "period", "period_type").count().where("count > 1").count() == 0
    new_rows = final.join(tables["financial_metrics"].select("id"), "id", "left_anti")
    got = new_rows.drop("id").toPandas().sort_values(["symbol", "period"]).reset_index(drop=True)
    want = expected.sort_values(["symbol", "period"]).reset_index(drop=True)
    assert got.equals(want[got.columns])


def test_two_time_ordered_batches_equal_one(spark, sf001):
    from quarterlens.sources.tables import new_folder, read_responses
    responses = read_responses(spark, sf001)
    times = sorted(r.fetched_at for r in responses.select("fetched_at").collect())
    middle = times[len(times) // 2]
    stores = []
    for batches in ([responses], [responses.where(F.col("fetched_at") < middle),
                                  responses.where(F.col("fetched_at") >= middle)]):
        store = new_folder(spark, "test-store")
        for name in ("companies", "financial_metrics"):
            read_table(spark, sf001, name).write.parquet(f"{store}/{name}.parquet")
        for batch in batches:
            load(spark, batch, store)
        stores.append(store)
    one, two = (read_table(spark, s, "financial_metrics").drop("id").toPandas()
                .sort_values(["symbol", "period", "period_type"]).reset_index(drop=True)
                for s in stores)
    assert one.equals(two)
    one, two = (read_table(spark, s, "companies").toPandas().sort_values("symbol")
                .reset_index(drop=True) for s in stores)
    assert one.equals(two)
