"""Feature selection and sector models against plain NumPy calculations."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd

from quarterlens.operators import peers
from quarterlens.operators.features import MODEL_FEATURES
from quarterlens.plans import features as pf
from quarterlens.plans import modelling as pm
from quarterlens.sources.tables import read_table


def plain_fit(rows, names):
    """(intercept, slopes) by the pseudo-inverse of the centred features."""
    x, y = rows[names].to_numpy(float), rows["target_eps_growth"].to_numpy(float)
    slopes = np.linalg.pinv(x - x.mean(axis=0), rcond=1e-12) @ (y - y.mean()) if names else np.zeros(0)
    return y.mean() - x.mean(axis=0) @ slopes, slopes


def plain_error(known, asked, names):
    intercept, slopes = plain_fit(known, names)
    miss = asked["target_eps_growth"] - intercept - asked[names].to_numpy(float) @ slopes
    return float(np.sqrt(((asked["current_eps"] * miss) ** 2).mean()))


def test_selection_equals_trying_all_sets(spark, sf001):
    found = pm.feature_selection(spark, sf001).toPandas().set_index("symbol")
    split = pm.time_split(spark, sf001).toPandas().sort_values(["symbol", "period"])
    assert set(found.index) == set(split["symbol"])
    for symbol, rows in split.groupby("symbol"):
        train, test = rows[rows["split"] == "train"], rows[rows["split"] == "test"]
        n = int(0.8 * len(train))
        errors = {names: plain_error(train[:n], train[n:], list(names))
                  for size in range(5) for names in combinations(MODEL_FEATURES, size)}
        got = found.loc[symbol]
        assert errors[tuple(got.features)] <= min(errors.values()) + 2e-9 * max(errors.values())
        assert np.isclose(got.validation_rmse, min(errors.values()), rtol=1e-6)
        assert np.isclose(got.rmse_selected, plain_error(train, test, list(got.features)), rtol=1e-6)
        naive = np.sqrt(((test["current_eps"] * test["target_eps_growth"]) ** 2).mean())
        assert np.isclose(got.rmse_naive, naive) and got.beats_baseline == (got.rmse_selected < got.rmse_naive)


def test_constant_growth_needs_no_feature(spark):
    import datetime as dt
    rows = [("AAA", dt.date(2000 + i, 3, 31), 1.0 + i, 0.1, i * 0.5, float(i % 3), 0.2, 7.0, "train" if i < 10 else "test")
            for i in range(13)]
    split = spark.createDataFrame(rows, "symbol string, period date, current_eps double, target_eps_growth double, " +
                                  ", ".join(f"{c} double" for c in MODEL_FEATURES) + ", split string")
    got = pm.select_features(split).first()
    assert got.features == [] and got.rmse_selected < 1e-12 < got.rmse_naive and got.beats_baseline


def test_short_histories_use_all_rows_of_their_sector(spark, sf001):
    features, companies = pf.feature_views(spark, sf001), read_table(spark, sf001, "companies")
    # The gate is raised, so that many symbols count as short.
    found = peers.forecast_by_sector(features, companies, 40).toPandas().set_index("symbol")
    rows = features.toPandas().sort_values(["symbol", "period"])
    sectors = {r.symbol: (r.sector or "").strip().lower() for r in companies.collect()}
    rows["sector"] = [sectors.get(s, "") for s in rows["symbol"]]
    clean = rows.dropna()
    sizes = clean.groupby("symbol").size()
    latest = rows.drop_duplicates("symbol", keep="last").set_index("symbol")
    assert set(found.index) == {s for s in latest.index if sizes.get(s, 0) < 40} and len(found) > 5
    for symbol, got in found.iterrows():
        row = latest.loc[symbol]
        same = clean[clean["sector"] == row.sector]
        assert (got.sector, got.n_train, got.period) == (row.sector, len(same), row.period)
        intercept, slopes = plain_fit(same, MODEL_FEATURES) if len(same) else (np.nan, np.zeros(4))
        want = intercept + row[MODEL_FEATURES].to_numpy(float) @ slopes
        assert np.isclose(got.pred_growth, want, rtol=1e-6, atol=1e-9, equal_nan=True)
        assert np.isclose(got.pred_eps, row.current_eps * (1 + want), rtol=1e-6, atol=1e-9, equal_nan=True)


def test_sector_models_keep_the_minimum_norm_rule(spark):
    """Made-up sectors: one with a constant and two equal features, one of a single row."""
    rng = np.random.default_rng(2)
    a, b = rng.normal(size=(2, 50))
    rows = pd.DataFrame({"sector": "x", "sales_growth_yoy": a, "eps_momentum_qoq": a, "net_margin": 0.1,
                         "total_debt_to_equity": b, "target_eps_growth": 2 * a + b + 3})
    rows = pd.concat([rows, rows[:1].assign(sector="y")])
    found = {r.sector: r for r in peers.fit_sectors(spark.createDataFrame(rows).repartition(7)).collect()}
    assert np.allclose([*found["x"]][1:], [50, 3, 1, 1, 0, 1])
    assert np.allclose([*found["y"]][1:], [1, rows["target_eps_growth"].iloc[0], 0, 0, 0, 0])
