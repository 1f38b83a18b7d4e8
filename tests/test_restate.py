"""Replacing stored values by a newer batch, and the record of monthly forecasts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from quarterlens.operators import modelling as md
from quarterlens.operators.features import feature_table
from quarterlens.plans import restate
from quarterlens.plans.load import load, stored_facts
from quarterlens.plans.modelling import evaluate
from quarterlens.plans.refresh import build_feature_table, read_feature_table
from quarterlens.plans.track_record import track_record
from quarterlens.sources import schemas, tables
from quarterlens.sources.schemas import MEASURES
from quarterlens.sources.tables import read_responses, read_table, table_path
from tests import brute_force
from tests.conftest import assert_same_rows


def _seed(spark, given, store):
    for name in schemas.STORED_TABLES:
        read_table(spark, given, name).write.parquet(table_path(store, name))


def _latest(rows):
    """The last of the brute-force rows of each key."""
    best = {}
    for row in sorted(rows, key=lambda r: (r["fetched_at"], r["response_id"])):
        best[row["symbol"], row.get("period")] = row
    return best


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_latest_statements_replace_stored_ones(spark, data_root, store, name):
    given = os.path.join(data_root, name)
    _seed(spark, given, store)
    batch = read_responses(spark, given)
    before = {r.id: r for r in read_table(spark, given, "financial_metrics").collect()}
    found = restate.refresh_store(spark, batch, store).collect()
    latest = _latest(brute_force.payload_facts(batch.toPandas()))
    after = {(r.symbol, r.period, r.period_type): r for r in read_table(spark, store, "financial_metrics").collect()}
    stored = {(r.symbol, r.period, r.period_type): r for r in before.values()}
    assert set(after) == set(stored) | {(*key, "quarterly") for key in latest} and len(found) == len(after)
    assert len({r.id for r in after.values()}) == len(after)
    for r in found:
        key = r.symbol, r.period, r.period_type
        old, new = stored.get(key), latest.get(key[:2]) if r.period_type == "quarterly" else None
        want = [(new or old)[m] for m in MEASURES]
        change = "added" if old is None else "unchanged" if want == [old[m] for m in MEASURES] else "updated"
        assert [r[m] for m in MEASURES] == [after[key][m] for m in MEASURES] == want and r.change == change
        assert old is None or after[key].id == old.id
    profiles = _latest([p for p in brute_force.profiles(batch.toPandas()) if p["valid"]])
    companies = {r.symbol: r for r in read_table(spark, store, "companies").collect()}
    for symbol, _ in profiles:
        row = profiles[symbol, None]
        assert companies[symbol][1:] == (row["name"], row["industry"], row["industry"], row["market_cap"])
    others = [r for r in read_table(spark, given, "companies").collect() if (r.symbol, None) not in profiles]
    assert len(companies) == len(others) + len(profiles) and all(companies[r.symbol] == r for r in others)
    again = restate.refresh_store(spark, batch.unionByName(batch), store)
    assert {r.change for r in again.collect()} == {"unchanged"}


def test_a_stopped_refresh_changes_nothing(spark, data_root, store, monkeypatch):
    given = os.path.join(data_root, "sf0.001")
    _seed(spark, given, store)
    build_feature_table(spark, store)
    batch = read_responses(spark, given)
    with monkeypatch.context() as patch:  # both tables are written, but the marker isn't
        patch.setattr(tables, "COMPLETE", "no/such\0name")
        with pytest.raises(Exception):
            restate.refresh_store(spark, batch, store)
    for name in schemas.STORED_TABLES:
        assert read_table(spark, store, name).exceptAll(read_table(spark, given, name)).count() == 0
    restate.refresh_store(spark, batch, store)
    assert_same_rows(read_feature_table(spark, store).toPandas(), feature_table(stored_facts(spark, store)).toPandas(),
                     ["symbol", "period"])
    # A plain load goes on with the replaced tables and finds nothing new in the same batch.
    assert load(spark, batch, store).agg(F.sum("n_new")).first()[0] == 0


def test_monthly_forecasts_equal_those_of_single_loads(spark, sf001, store):
    _seed(spark, sf001, store)
    responses = read_responses(spark, sf001)
    record = track_record(spark, responses, store).toPandas()
    months = sorted(record["month"].unique())
    final = stored_facts(spark, store).where("period_type = 'quarterly'").toPandas().sort_values("period")
    history = {symbol: list(zip(rows["period"], rows["eps"])) for symbol, rows in final.groupby("symbol")}
    for place in (0, len(months) // 2):
        other = f"{store}-{place}"
        _seed(spark, sf001, other)
        load(spark, responses.where(F.trunc("fetched_at", "month") <= F.lit(months[place])), other)
        features = feature_table(stored_facts(spark, other))
        want = md.forecast_latest(features, evaluate(features).fits).toPandas().drop(columns="pred_growth")
        got = record[record["month"] == months[place]]
        assert_same_rows(got[list(want.columns)], want, ["symbol"], rtol=1e-6)
    for r in record.itertuples():
        later = [eps for period, eps in history[r.symbol] if period > r.period]
        want = later[0] if later else float("nan")
        assert want == r.actual_eps or (want != want and r.actual_eps != r.actual_eps)
        if r.beats_baseline is not None and r.actual_eps == r.actual_eps:
            assert r.beats_baseline == (abs(r.pred_eps - r.actual_eps) < abs(r.current_eps - r.actual_eps))


def test_no_responses_give_no_forecasts(spark, store):
    assert track_record(spark, spark.createDataFrame([], schemas.RESPONSES), store).count() == 0
