"""Fact versions, calls and the fetch queue against plain loops."""

from __future__ import annotations

import datetime as dt
from itertools import groupby

import pytest

from quarterlens.operators.history import fact_versions, fetch_calls
from quarterlens.plans import ingest
from quarterlens.plans.fetching import keep_fetch_queue, pending_calls
from quarterlens.sources import schemas
from quarterlens.sources.tables import read_table
from tests import brute_force

MEASURES = schemas.MEASURES
T0 = dt.datetime(2025, 1, 6, 23, 0, 0)


def plain_versions(facts):
    out = []
    key = lambda r: (r["symbol"], r["period"])
    for (symbol, period), rows in groupby(sorted(facts, key=lambda r: (*key(r), r["fetched_at"], r["response_id"])), key):
        runs = [list(run) for _, run in groupby(rows, lambda r: tuple(r[m] for m in MEASURES))]
        for i, run in enumerate(runs):
            until = runs[i + 1][0]["fetched_at"] if i + 1 < len(runs) else None
            out.append((symbol, period, i + 1, *[run[0][m] for m in MEASURES], run[0]["fetched_at"], until, len(run)))
    return out


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_versions_equal_plain_runs(spark, data_root, tables):
    rows = [r.asDict() for r in read_table(spark, f"{data_root}/{tables}", "responses").collect()]
    import pandas as pd
    found = ingest.fact_versions(spark, f"{data_root}/{tables}").collect()
    assert sorted(map(tuple, found), key=repr) == sorted(plain_versions(brute_force.payload_facts(pd.DataFrame(rows).astype(object).where(lambda d: d.notna(), None))), key=repr)


def test_a_value_that_returns_is_a_new_version(spark):
    values = [1.0, 1.0, None, None, 1.0, 2.0, 2.0]
    rows = [(i, T0 + dt.timedelta(minutes=20 * i), "AAA", dt.date(2024, 12, 31), v, None, 0.5, None) for i, v in enumerate(values)]
    facts = spark.createDataFrame(rows, "response_id long, fetched_at timestamp, symbol string, period date, "
                                        + ", ".join(f"{m} double" for m in MEASURES))
    found = sorted(fact_versions(facts).collect(), key=lambda r: r.version)
    assert [(r.version, r[MEASURES[0]], r.n_responses) for r in found] == [(1, 1.0, 2), (2, None, 2), (3, 1.0, 1), (4, 2.0, 2)]
    assert [r.valid_to for r in found] == [r.valid_from for r in found[1:]] + [None]
    assert fact_versions(facts.limit(0)).count() == 0


def plain_calls(rows):
    out = []
    key = lambda r: (r[1], r[2])
    for (symbol, endpoint), group in groupby(sorted(set(rows), key=lambda r: (*key(r), r[4], r[0])), key):
        number, tries = 1, []
        for r in group:
            tries.append(r)
            if r[3] != 429:
                out.append((symbol, endpoint, number, tries[0][4], len(tries) - 1, "ok" if r[3] == 200 else "error", r[0], r[4]))
                number, tries = number + 1, []
        if tries:
            out.append((symbol, endpoint, number, tries[0][4], len(tries), "pending", None, None))
    return sorted(out, key=repr)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_calls_equal_a_plain_walk(spark, data_root, tables):
    responses = read_table(spark, f"{data_root}/{tables}", "responses")
    rows = [tuple(r) for r in responses.select("response_id", "symbol", "endpoint", "status", "fetched_at").collect()]
    assert sorted(map(tuple, fetch_calls(responses).collect()), key=repr) == plain_calls(rows)


def test_queue_follows_calls_over_batches(spark, store):
    def batch(start, *statuses):
        return spark.createDataFrame(
            [(start + i, s, "metric", status, None, T0 + dt.timedelta(hours=start + i)) for i, (s, status) in enumerate(statuses)],
            schemas.RESPONSES)

    def queue():
        return {r.symbol: (r.first_tried_at, r.last_tried_at, r.n_rate_limited) for r in pending_calls(spark, store).collect()}

    first = batch(0, ("AAA", 429), ("BBB", 200), ("AAA", 429), ("CCC", 429))
    for _ in range(2):  # a repeated load counts nothing twice
        keep_fetch_queue(spark, first, store)
        assert queue() == {"AAA": (T0, T0 + dt.timedelta(hours=2), 2), "CCC": (T0 + dt.timedelta(hours=3),) * 2 + (1,)}
    keep_fetch_queue(spark, batch(10, ("AAA", 429), ("CCC", 500), ("BBB", 503), ("BBB", 429)), store)
    assert queue() == {"AAA": (T0, T0 + dt.timedelta(hours=10), 3), "BBB": (T0 + dt.timedelta(hours=13),) * 2 + (1,)}
