"""Publishing streamed rows, monthly backfills and schema checks: stops, reruns and mismatches."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarterlens.plans import backfill as bf
from quarterlens.plans import ingest
from quarterlens.plans.load import load
from quarterlens.sources import schemas
from quarterlens.sources.checks import stored_schema_check
from quarterlens.sources.tables import append, open_tables, read_responses, read_table, table_path
from quarterlens.sources.versions import read_current
from quarterlens.streaming import loads as sl
from tests.conftest import assert_same_rows


def _seed(spark, tables, store):
    for name in schemas.STORED_TABLES:
        read_table(spark, tables, name).write.parquet(table_path(store, name))


def _holds_one_load(spark, tables, store):
    """The stored tables hold the given rows unchanged and exactly what one load of the batch adds."""
    facts, given = read_table(spark, store, "financial_metrics"), read_table(spark, tables, "financial_metrics")
    assert given.exceptAll(facts).count() == 0
    assert facts.select("id").distinct().count() == facts.count()
    added = facts.join(given.select("id"), "id", "left_anti").drop("id")
    assert_same_rows(added.toPandas(), ingest.new_facts(spark, tables).drop("id").toPandas(), ["symbol", "period"])
    companies, known = read_table(spark, store, "companies"), read_table(spark, tables, "companies")
    assert known.exceptAll(companies).count() == 0
    assert_same_rows(companies.join(known.select("symbol"), "symbol", "left_anti").toPandas(),
                     ingest.new_companies(spark, tables).toPandas(), ["symbol"])


def _stop_after(monkeypatch, module, name, calls):
    """Let ``module.name`` run ``calls`` times and then fail as a stopped job would."""
    real, left = getattr(module, name), [calls]

    def run(*args, **kwargs):
        if not left[0]:
            raise RuntimeError("stopped")
        left[0] -= 1
        return real(*args, **kwargs)

    monkeypatch.setattr(module, name, run)


def test_stops_in_a_micro_batch_and_while_publishing_lose_nothing(spark, sf001, store, monkeypatch):
    _seed(spark, sf001, store)
    responses = read_responses(spark, sf001)
    late = responses.orderBy(F.desc("fetched_at")).limit(200)
    early = responses.join(late.select("response_id").distinct(), "response_id", "left_anti")
    sl.write_response_batch(late, 0, store)
    with monkeypatch.context() as patch:  # the companies of micro-batch 1 are written, its facts aren't
        _stop_after(patch, sl, "_keep_facts", 0)
        with pytest.raises(RuntimeError):
            sl.write_response_batch(early, 1, store)
    sl.write_response_batch(early, 1, store)
    # Nothing is final before the first response.
    sl.publish(spark, store, responses.agg(F.min("fetched_at")).first()[0])
    assert read_table(spark, store, "financial_metrics").count() == read_table(spark, sf001, "financial_metrics").count()
    with monkeypatch.context() as patch:
        _stop_after(patch, sl, "append", 1)
        with pytest.raises(RuntimeError):
            sl.publish(spark, store)
    # Another run stopped when only some files of its facts were in place.
    waiting = read_current(spark, table_path(store, sl.STREAMED_FACTS), sl.FACT_KEY)
    part = waiting.where("symbol < 'M'").withColumn("id", F.lit(10**9) + F.monotonically_increasing_id())
    append(part, store, "financial_metrics")
    sl.publish(spark, store)
    sl.publish(spark, store)
    _holds_one_load(spark, sf001, store)
    assert sum(r.n_new for r in load(spark, responses, store).collect()) == 0


def test_backfill_is_one_load_by_month_and_restarts(spark, sf001, store, monkeypatch):
    _seed(spark, sf001, store)
    responses = read_responses(spark, sf001)
    with monkeypatch.context() as patch:
        _stop_after(patch, bf, "append", 5)
        with pytest.raises(RuntimeError):
            bf.backfill(spark, responses, store)
    found = sorted(bf.backfill(spark, responses, store).collect())
    assert sorted(bf.backfill(spark, responses, store).collect()) == found
    _holds_one_load(spark, sf001, store)
    facts = read_table(spark, store, "financial_metrics")
    assert found[-1].n_facts_total == facts.count()
    rows = responses.select("response_id", "status", "fetched_at").distinct().collect()
    for r in found:
        statuses = [x.status for x in rows if x.fetched_at.date().replace(day=1) == r.month]
        assert (r.n_responses, r.n_ok, r.n_retry) == (len(statuses), statuses.count(200), statuses.count(429))
    # The first months, loaded one after the other, add what the report says.
    other = store + "-months"
    _seed(spark, sf001, other)
    for r in found[:2]:
        new = load(spark, responses.where(F.trunc("fetched_at", "month") == F.lit(r.month)), other)
        assert new.agg(F.sum("n_new")).first()[0] == r.n_new_facts
        assert new.where("company_status = 'added'").count() == r.n_new_companies


def test_schema_check_reads_every_file(spark, store):
    def found():
        return {(r.table_name, r.column_name, r.stored_type): r.verdict for r in stored_schema_check(spark, store).collect()}

    assert set(found().values()) == {"absent"} and len(found()) == 13
    open_tables(spark, store)
    assert set(found().values()) == {"match"}
    path = table_path(store, "companies")
    # Made-up rows with another type, another case, an additional column and two columns fewer.
    spark.createDataFrame([("AAA", "A", 5, 1)], "SYMBOL string, name string, market_cap long, note int").write.mode("append").parquet(path)
    got = {k[1:]: v for k, v in found().items() if k[0] == "companies" and v != "match"}
    assert got == {("market_cap", "bigint"): "type_differs", ("note", "int"): "extra", ("sector", None): "missing",
                   ("industry", None): "missing"}
    with pytest.raises(ValueError, match="market_cap"):
        load(spark, spark.createDataFrame([], schemas.RESPONSES), store)
    assert read_table(spark, store, "financial_metrics").count() == 0
