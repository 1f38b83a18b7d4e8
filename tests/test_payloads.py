"""Response decoding: hand-built payloads with known answers, and a plain-Python cross-check."""

from __future__ import annotations

import datetime as dt
import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarterlens.operators import keys
from quarterlens.operators import payloads as pl
from quarterlens.sources import schemas
from quarterlens.sources.tables import read_table
from tests import brute_force as bf
from quarterlens.plans import ingest as pi
from tests.conftest import assert_same_rows, duck

T0 = dt.datetime(2025, 1, 6, 12, 0, 0)

# Made-up payloads for the test: repeated periods, a null first match, a null
# eps value, a period found only outside eps, and an empty metric list.
METRIC_BODY = {"series": {
    "annual": {"eps": [{"period": "2022-12-31", "v": 9.0}]},
    "quarterly": {
        "eps": [{"period": "2023-06-30", "v": 2.0}, {"period": "2023-03-31", "v": 1.0},
                {"period": "2023-03-31", "v": 7.0}, {"period": "2023-09-30", "v": None}],
        "salesPerShare": [{"period": "2023-03-31", "v": 10.0}, {"period": "2022-12-31", "v": 8.0}],
        "netMargin": [{"period": "2023-06-30", "v": None}, {"period": "2023-06-30", "v": 0.4},
                      {"period": "2023-09-30", "v": 0.3}],
        "otherRatio": []}}}


def _responses(spark, rows):
    full = [(i + 1, s, e, st, b, T0 + dt.timedelta(minutes=i)) for i, (s, e, st, b) in enumerate(rows)]
    return spark.createDataFrame(full, schemas.RESPONSES)


def test_profiles_key_not_value(spark):
    rows = [("AAA", "profile", 200, json.dumps({"name": "Alder", "industry": "Tools",
                                                  "marketCapitalization": 120.5})),
            ("BBB", "profile", 200, '{"name": null}'),
            ("CCC", "profile", 200, "{}"),
            ("DDD", "profile", 429, None),
            ("EEE", "profile", 403, '{"error": "no"}'),
            ("FFF", "profile", 200, '{"name": "Fir", "industry": 7, "marketCapitalization": "9"}'),
            ("GGG", "profile", 200, '{"name": "Gum"')]
    r = _responses(spark, rows)
    outcomes = {x.symbol: x.outcome for x in pl.triage(r).collect()}
    assert outcomes == {"AAA": "ok", "BBB": "ok", "CCC": "ok", "DDD": "retry", "EEE": "error",
                        "FFF": "ok", "GGG": "ok"}
    companies = {c.symbol: c for c in pl.company_rows(pl.decode_profiles(r)).collect()}
    assert set(companies) == {"AAA", "BBB", "FFF"}
    assert companies["AAA"].sector == companies["AAA"].industry == "Tools"
    assert companies["AAA"].market_cap == 120.5
    assert companies["BBB"].name is None and companies["BBB"].market_cap is None
    assert companies["FFF"].industry is None and companies["FFF"].market_cap is None
    reasons = {q.symbol: q.reason for q in pl.quarantine(r).collect()}
    assert reasons == {"CCC": "no_name", "GGG": "not_json"}


def test_metric_payload_pivot(spark):
    r = _responses(spark, [("AAA", "metric", 200, json.dumps(METRIC_BODY))])
    sections = pl.metric_sections(r)
    facts = pl.payload_facts(sections).orderBy("period").collect()
    got = [(f.period.isoformat(), f.sales_per_share, f.eps, f.net_margin, f.total_debt_to_equity)
           for f in facts]
    assert got == [("2023-03-31", 10.0, 1.0, None, None),
                   ("2023-06-30", None, 2.0, None, None),
                   ("2023-09-30", None, None, 0.3, None)]
    names = sorted(x.metric for x in pl.metric_names(sections).collect())
    assert names == ["eps", "netMargin", "otherRatio", "salesPerShare"]


@pytest.mark.parametrize("body", ['{"series": {}}', '{"metric": {}}',
                                  '{"series": {"quarterly": {"salesPerShare": []}}}'])
def test_no_eps_gives_no_facts(spark, body):
    r = _responses(spark, [("AAA", "metric", 200, body)])
    assert pl.payload_facts(pl.metric_sections(r)).count() == 0


def test_period_texts(spark):
    body = {"series": {"quarterly": {
        "eps": [{"period": "2023-3-1", "v": 1.0}, {"period": "2023-03-01", "v": 2.0}],
        "netMargin": [{"period": "2024-02-30", "v": 1.0}]}}}
    r = _responses(spark, [("AAA", "metric", 200, json.dumps(body))])
    sections = pl.metric_sections(r)
    facts = pl.payload_facts(sections).collect()
    # Two texts of one date: the first in text order ('2023-03-01') wins.
    assert [(f.period, f.eps) for f in facts] == [(dt.date(2023, 3, 1), 2.0)]
    assert pl.unparseable_periods(pl.period_spine(sections)).count() == 0
    for bad in ["2023-02-30", "2023-03-31 00:00:00"]:
        body = {"series": {"quarterly": {"eps": [{"period": bad, "v": 1.0}]}}}
        s = pl.metric_sections(_responses(spark, [("AAA", "metric", 200, json.dumps(body))]))
        assert [u.period_text for u in pl.unparseable_periods(pl.period_spine(s)).collect()] == [bad]
        with pytest.raises(Exception, match="not a date"):
            pl.payload_facts(s).collect()


def test_batch_keeps_earliest_whole_row(spark):
    later = {"series": {"quarterly": {
        "eps": [{"period": "2023-12-31", "v": 3.0}, {"period": "2023-03-31", "v": 5.0}],
        "netMargin": [{"period": "2023-03-31", "v": 0.9}]}}}
    r = _responses(spark, [("AAA", "metric", 200, json.dumps(METRIC_BODY)),
                           ("AAA", "metric", 200, json.dumps(later))])
    batch = {f.period.isoformat(): f for f in
             keys.batch_facts(pl.payload_fact_rows(pl.metric_sections(r))).collect()}
    assert batch["2023-03-31"].eps == 1.0 and batch["2023-03-31"].net_margin is None
    assert batch["2023-03-31"].response_id == 1
    assert batch["2023-12-31"].response_id == 2


def _pd(spark_df, columns):
    return spark_df.toPandas()[columns]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def landed(request, spark, data_root):
    d = f"{data_root}/{request.param}"
    responses = read_table(spark, d, "responses")
    return d, responses, responses.toPandas()


def test_profiles_match_python(spark, landed):
    _, r, raw = landed
    got = pl.decode_profiles(r).toPandas()
    want = pd.DataFrame(bf.profiles(raw), columns=got.columns)
    assert_same_rows(got, want, ["response_id"])


def test_points_match_python(spark, landed):
    _, r, raw = landed
    got = pl.metric_points(pl.metric_sections(r)).toPandas()
    want = pd.DataFrame(bf.metric_points(raw), columns=got.columns)
    got["pos"] = got["pos"].astype("int64")
    assert_same_rows(got, want, ["response_id", "metric", "pos"])


def test_points_of_single_responses_are_not_shuffled(spark):
    """Made-up responses: one landed twice, one lists a period twice."""
    body = '{"series": {"quarterly": {"eps": [{"period": "2020-03-31", "v": 1.5}, {"period": "%s", "v": 2}]}}}'
    rows = [(1, "A", "metric", 200, body % "2020-06-30"), (1, "A", "metric", 200, body % "2020-06-30"),
            (2, "B", "metric", 200, body % "2020-03-31"), (3, "C", "metric", 500, body % "2020-03-31")]
    landed = (spark.createDataFrame(rows, "response_id long, symbol string, endpoint string, status int, body string")
              .selectExpr("response_id", "symbol", "endpoint", "status", "body", "timestamp'2024-01-01' as fetched_at"))
    points = pl.response_points(landed)
    assert sorted((r.response_id, r.pos, r.value) for r in points.collect()) == [
        (1, 0, 1.5), (1, 1, 2.0), (2, 0, 1.5), (2, 1, 2.0)]
    plan = points._jdf.queryExecution().optimizedPlan().toString()
    assert not any("Aggregate" in line and "period_text" in line for line in plan.splitlines())
    assert [tuple(r) for r in pl.response_duplicates(landed).collect()] == [(2, "B", "eps", "2020-03-31", 2, 0, 1.5)]


def test_points_read_each_element_once(spark):
    """The filter on period texts only asks whether they are there; it doesn't read the elements again."""
    body = json.dumps({"series": {"quarterly": {"eps": [{"period": "2020-03-31", "v": 1.5}, {"v": 2}], "it's": []}}})
    points = pl.list_points(pl.metric_sections(_responses(spark, [("A", "metric", 200, body)]), ["eps", "netMargin"]))
    plan = points._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if "Filter " in line]
    assert filters and not any("variant" in line.lower() for line in filters)
    assert [(r.metric, r.pos, r.period_text, r.value) for r in points.collect()] == [("eps", 0, "2020-03-31", 1.5)]


def test_payload_facts_match_python(spark, landed):
    _, r, raw = landed
    got = pl.payload_facts(pl.metric_sections(r)).toPandas()
    want = pd.DataFrame(bf.payload_facts(raw), columns=got.columns)
    assert_same_rows(got, want, ["response_id", "period"])


def test_batch_facts_match_python(spark, landed):
    _, r, raw = landed
    got = keys.batch_facts(pl.payload_fact_rows(pl.metric_sections(r))).toPandas()
    want = pd.DataFrame(bf.batch_facts(raw), columns=got.columns)
    assert_same_rows(got, want, ["symbol", "period"])


def test_quarantine_matches_python(spark, landed):
    _, r, raw = landed
    got = pl.quarantine(r).toPandas()
    want = pd.DataFrame(bf.quarantine(raw), columns=got.columns)
    assert_same_rows(got, want, ["response_id"])


def test_new_facts_numbering(spark, landed):
    d, r, _ = landed
    stored = read_table(spark, d, "financial_metrics")
    batch = keys.batch_facts(pl.payload_fact_rows(pl.metric_sections(r)))
    new = keys.new_facts(batch, stored).toPandas()
    top = stored.agg(F.max("id")).first()[0]
    ordered = new.sort_values(["symbol", "period"],
                              key=lambda s: s.map(lambda x: x.encode() if isinstance(x, str) else x))
    assert list(ordered.id) == list(range(top + 1, top + 1 + len(new)))
    stored_keys = {(x.symbol, x.period) for x in
                   stored.where("period_type = 'quarterly'").select("symbol", "period").collect()}
    assert not {(x.symbol, x.period) for x in new.itertuples()} & stored_keys


def test_retry_queue_and_watchlist(spark, landed):
    d, r, raw = landed
    dedup = raw.drop_duplicates("response_id")
    want = []
    for (symbol, endpoint), g in dedup.groupby(["symbol", "endpoint"]):
        last = g.sort_values(["fetched_at", "response_id"]).iloc[-1]
        if last.status == 429:
            want.append((symbol, endpoint, int((g.status == 429).sum())))
    got = [(x.symbol, x.endpoint, x.attempts) for x in pl.retry_queue(r).collect()]
    assert sorted(got) == sorted(want)
    lists = read_table(spark, d, "watchlists").toPandas()
    core = set(lists[lists.list_name == "core"].symbol)
    from quarterlens.plans.ingest import watchlist_responses
    got_ids = sorted(x.response_id for x in watchlist_responses(spark, d).collect())
    assert got_ids == sorted(dedup[dedup.symbol.isin(core)].response_id)


SQL_CASES = [
    (pi.response_triage, pi.RESPONSE_TRIAGE_SQL, ["response_id"]),
    (pi.retry_queue, pi.RETRY_QUEUE_SQL, ["symbol", "endpoint"]),
    (pi.watchlist_responses, pi.WATCHLIST_RESPONSES_SQL, ["response_id"]),
    (pi.decoded_profiles, pi.DECODED_PROFILES_SQL, ["response_id"]),
    (pi.company_rows, pi.COMPANY_ROWS_SQL, ["symbol"]),
    (pi.new_companies, pi.NEW_COMPANIES_SQL, ["symbol"]),
    (pi.payload_quarantine, pi.PAYLOAD_QUARANTINE_SQL, ["response_id"]),
    (pi.metric_names, pi.METRIC_NAMES_SQL, ["symbol", "metric"]),
    (pi.metric_points, pi.METRIC_POINTS_SQL, ["response_id", "metric", "pos"]),
    (pi.period_spine, pi.PERIOD_SPINE_SQL, ["response_id", "period_text"]),
    (pi.unparseable_periods, pi.UNPARSEABLE_PERIODS_SQL, ["response_id", "period_text"]),
    (pi.duplicate_period_points, pi.DUPLICATE_PERIOD_POINTS_SQL,
     ["response_id", "metric", "period_text"]),
    (pi.payload_facts, pi.PAYLOAD_FACTS_SQL, ["response_id", "period"]),
    (pi.batch_facts, pi.BATCH_FACTS_SQL, ["symbol", "period"]),
    (pi.new_facts, pi.NEW_FACTS_SQL, ["symbol", "period"]),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql,keys", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_sql(spark, data_root, tables, query, sql, keys):
    d = f"{data_root}/{tables}"
    got = query(spark, d).toPandas()
    want = duck(d, sql)
    for c in got.columns:
        if c in want and str(got[c].dtype).startswith(("int", "Int")):
            got[c] = got[c].astype("int64")
            want[c] = want[c].astype("int64")
    assert_same_rows(got, want, keys)


def test_order_and_partitioning_do_not_matter(spark, sf001):
    responses = read_table(spark, sf001, "responses")
    shuffled = responses.repartition(5, F.rand(seed=7))
    for build in (lambda r: keys.batch_facts(pl.payload_fact_rows(pl.metric_sections(r))),
                  lambda r: pl.company_rows(pl.decode_profiles(r))):
        a = build(responses).toPandas()
        b = build(shuffled).toPandas()
        assert_same_rows(b, a, [c for c in ("symbol", "period") if c in a.columns])


def test_retry_queue_where_it_is_not_empty(spark, data_root):
    d = f"{data_root}/sf0.1"
    got = pi.retry_queue(spark, d).toPandas()
    want = duck(d, pi.RETRY_QUEUE_SQL)
    assert len(want) > 0
    got["attempts"] = got["attempts"].astype("int64")
    want["attempts"] = want["attempts"].astype("int64")
    assert_same_rows(got, want, ["symbol", "endpoint"])


def test_retry_queue_ties_go_to_the_larger_id(spark):
    t0 = dt.datetime(2025, 1, 6)
    rows = [(1, "AAA", "metric", 429, None, t0), (2, "AAA", "metric", 200, "{}", t0),
            (3, "BBB", "metric", 200, "{}", t0), (4, "BBB", "metric", 429, None, t0),
            (5, "BBB", "metric", 429, None, t0 - dt.timedelta(minutes=1))]
    got = pl.retry_queue(spark.createDataFrame(rows, schemas.RESPONSES)).collect()
    assert [(r.symbol, r.endpoint, r.attempts) for r in got] == [("BBB", "metric", 2)]
