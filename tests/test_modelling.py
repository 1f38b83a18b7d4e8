"""Gate, split, least-squares fits and error measures."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarterlens.functions.errors import mape, rmse
from quarterlens.operators import evaluation as ev
from quarterlens.operators import features as fx
from quarterlens.operators import modelling as md
from quarterlens.plans import features as pf
from quarterlens.plans import modelling as pm
from quarterlens.sources import schemas
from tests.conftest import assert_same_rows, duck


def _clean_rows(spark, symbol_rows):
    """Complete feature rows from {symbol: [(x1, x2, x3, x4, eps, target), ...]}."""
    rows = []
    for symbol, values in symbol_rows.items():
        for i, (x1, x2, x3, x4, eps, target) in enumerate(values):
            period = dt.date(1990, 3, 31) + dt.timedelta(days=91 * i)
            rows.append((symbol, period, eps, target, x1, x2, x3, x4))
    return spark.createDataFrame(rows, schemas.FEATURES)


def _exact(i, collinear=False, constant=False):
    x1, x2, x3, x4 = (i % 3) / 10, (i * i % 5) / 10, (i % 4) / 10, (i * i % 7) / 10
    if collinear:
        x4 = 2 * x3
    if constant:
        x4 = 0.3
    target = 0.05 + 0.5 * x1 - 0.25 * x2 + 0.1 * x3 - 0.02 * x4
    return (x1, x2, x3, x4, 1 + i / 10, target)


@pytest.mark.parametrize("n,n_train", [(9, None), (10, 8), (11, 8), (12, 9), (14, 11)])
def test_gate_and_split(spark, n, n_train):
    clean = _clean_rows(spark, {"S": [_exact(i) for i in range(n)]})
    split = md.time_split(clean).toPandas()
    if n_train is None:
        assert split.empty
        return
    assert (split.split == "train").sum() == n_train
    assert list(split.sort_values("period").split) == ["train"] * n_train + ["test"] * (n - n_train)
    assert sorted(split.row_number) == list(range(1, n + 1))


def test_exact_fit_and_scores(spark):
    clean = _clean_rows(spark, {"S": [_exact(i) for i in range(12)]})
    split = md.time_split(clean)
    fits = md.fit_ols(split).first()
    assert fits.n_train == 9 and fits.rank == 4
    assert fits.intercept == pytest.approx(0.05, abs=1e-9)
    want = [0.5, -0.25, 0.1, -0.02]
    got = [getattr(fits, c) for c in md.COEF_COLUMNS]
    assert got == pytest.approx(want, abs=1e-9)
    forecasts = md.forecast(md.predict(split)).orderBy("period").toPandas()
    assert list(forecasts.actual_eps) == pytest.approx([1.9513, 2.232, 2.4171], abs=1e-9)
    score = ev.scorecard(md.forecast(md.predict(split))).first()
    assert score.rmse_lr == pytest.approx(0, abs=1e-9)
    assert score.rmse_naive == pytest.approx(0.228771, abs=1e-6)
    assert score.mape_naive == pytest.approx(8.714103, abs=1e-6)
    assert score.beats_baseline is True


@pytest.mark.parametrize("kind,want", [("collinear", (0.012, 0.024)), ("constant", (None, 0.0))])
def test_singular_fits_take_minimum_norm(spark, kind, want):
    rows = [_exact(i, collinear=kind == "collinear", constant=kind == "constant")
            for i in range(12)]
    split = md.time_split(_clean_rows(spark, {"S": rows}))
    fit = md.fit_ols(split).first()
    assert fit.rank == 3
    if want[0] is not None:
        assert fit.coef_net_margin == pytest.approx(want[0], abs=1e-9)
    assert fit.coef_total_debt_to_equity == pytest.approx(want[1], abs=1e-9)


def test_error_measures(spark):
    df = spark.createDataFrame([(2.0, 1.0), (0.0, 1.0), (-4.0, -5.0)], "a double, p double")
    row = df.agg(rmse("a", "p").alias("r"), mape("a", "p").alias("m"),
                 mape("a", "p", mask_zero=False).alias("u")).first()
    assert row.r == pytest.approx(1.0)
    assert row.m == pytest.approx(37.5)
    assert row.u == math.inf
    zeros = spark.createDataFrame([(0.0, 0.0), (0.0, 0.0)], "a double, p double")
    row = zeros.agg(mape("a", "p").alias("m"), mape("a", "p", mask_zero=False).alias("u")).first()
    assert row.m is None and row.u is None


def test_equal_errors_do_not_win(spark):
    f = spark.createDataFrame([("S", dt.date(2020, 1, 1), 1.0, 2.0, 2.0)],
                              "symbol string, period date, actual_eps double, pred_eps double, "
                              "naive_eps double")
    assert ev.scorecard(f).first().beats_baseline is False


def _numpy_fits(split: pd.DataFrame) -> pd.DataFrame:
    """An independent fit per symbol: NumPy's SVD-based pseudo-inverse on centred data."""
    out = []
    for symbol, g in split[split.split == "train"].groupby("symbol"):
        x = g[md.MODEL_FEATURES].to_numpy(float)
        y = g["target_eps_growth"].to_numpy(float)
        coef = np.linalg.pinv(x - x.mean(0), rcond=1e-12) @ (y - y.mean())
        out.append({"symbol": symbol, "n_train": len(g), "intercept": y.mean() - coef @ x.mean(0),
                    **dict(zip(md.COEF_COLUMNS, coef))})
    return pd.DataFrame(out)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_fits_match_independent_solver(spark, data_root, tables):
    d = f"{data_root}/{tables}"
    got = pm.ols_coefficients(spark, d).toPandas()
    want = _numpy_fits(pm.time_split(spark, d).toPandas())
    got["n_train"] = got["n_train"].astype("int64")
    assert_same_rows(got, want, ["symbol"], rtol=1e-6, atol=1e-8)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_scores_match_pandas(spark, data_root, tables):
    d = f"{data_root}/{tables}"
    preds = pm.test_predictions(spark, d).toPandas()
    preds["a"] = preds.current_eps * (1 + preds.target_eps_growth)
    preds["p"] = preds.current_eps * (1 + preds.pred_growth)
    rows = []
    for symbol, g in preds.groupby("symbol"):
        nz = g[g.a != 0]
        rows.append({"symbol": symbol, "n_test": len(g),
                     "rmse_lr": np.sqrt(np.mean((g.a - g.p) ** 2)),
                     "rmse_naive": np.sqrt(np.mean((g.a - g.current_eps) ** 2)),
                     "mape_lr": 100 * np.mean(np.abs((nz.a - nz.p) / nz.a)) if len(nz) else np.nan,
                     "mape_naive": (100 * np.mean(np.abs((nz.a - nz.current_eps) / nz.a))
                                    if len(nz) else np.nan)})
    want = pd.DataFrame(rows)
    want["beats_baseline"] = want.rmse_lr < want.rmse_naive
    got = pm.forecast_evaluation(spark, d).toPandas()
    got["n_test"] = got["n_test"].astype("int64")
    assert_same_rows(got, want, ["symbol"], rtol=1e-9)


def test_notebook_variant_has_no_gate(spark, sf001):
    nb = pm.notebook_evaluation(spark, sf001).toPandas()
    sizes = pm.sample_sizes(spark, sf001).toPandas()[["symbol", "n_clean"]]
    assert set(nb.symbol) == set(sizes[sizes.n_clean >= 2].symbol)
    both = nb.merge(sizes, on="symbol")
    assert ((both.n_train == np.floor(0.8 * both.n_clean)) & (
        both.n_train + both.n_test == both.n_clean)).all()


def test_verdict_summary_counts(spark, sf001):
    summary = pm.verdict_summary(spark, sf001).first()
    scores = pm.forecast_evaluation(spark, sf001).toPandas()
    assert summary.n_modelled == len(scores)
    assert summary.n_beats == int(scores.beats_baseline.sum())
    assert summary.n_test_rows == int(scores.n_test.sum())
    assert summary.n_symbols == pm.sample_sizes(spark, sf001).count()


SQL_CASES = [
    (pm.sample_sizes, pm.SAMPLE_SIZES_SQL, ["symbol"]),
    (pm.history_gate, pm.HISTORY_GATE_SQL, ["symbol"]),
    (pm.time_split, pm.TIME_SPLIT_SQL, ["symbol", "period"]),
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


def test_predictions_use_the_fitted_coefficients(spark, sf001):
    split = pm.time_split(spark, sf001)
    fits = md.fit_ols(split).toPandas().set_index("symbol")
    preds = md.predict(split).toPandas()
    test = split.where("split = 'test'").toPandas()
    both = preds.merge(test, on=["symbol", "period"])
    expected = [fits.loc[r.symbol, "intercept"] + sum(
        fits.loc[r.symbol, f"coef_{c}"] * getattr(r, c) for c in md.MODEL_FEATURES)
        for r in both.itertuples()]
    assert list(both.pred_growth) == pytest.approx(expected, rel=1e-9, abs=1e-12)
    assert (both.n_train == [fits.loc[s, "n_train"] for s in both.symbol]).all()


def test_full_rank_fit_matches_mllib(spark, sf001):
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    fits = pm.rank_deficient_fits(spark, sf001).where("NOT deficient").orderBy("symbol")
    symbol = fits.first().symbol
    train = pm.time_split(spark, sf001).where(
        (F.col("symbol") == symbol) & (F.col("split") == "train"))
    data = VectorAssembler(inputCols=md.MODEL_FEATURES, outputCol="x").transform(train)
    model = LinearRegression(featuresCol="x", labelCol="target_eps_growth", regParam=0.0,
                             standardization=False, fitIntercept=True, solver="normal").fit(data)
    ours = pm.ols_coefficients(spark, sf001).where(F.col("symbol") == symbol).first()
    assert ours.intercept == pytest.approx(model.intercept, rel=1e-6, abs=1e-9)
    assert [getattr(ours, c) for c in md.COEF_COLUMNS] == pytest.approx(
        list(model.coefficients), rel=1e-6, abs=1e-9)


def test_naive_forecast_matches_sql(spark, sf001):
    got = pm.naive_forecast(spark, sf001).toPandas()
    assert_same_rows(got, duck(sf001, pm.NAIVE_FORECAST_SQL), ["symbol", "period"])


def test_ranks_match_numpy(spark, sf001):
    split = pm.time_split(spark, sf001).toPandas()
    want = []
    for symbol, g in split[split.split == "train"].groupby("symbol"):
        x = g[md.MODEL_FEATURES].to_numpy(float)
        x = x - x.mean(0)
        sv = np.linalg.svd(x, compute_uv=False)
        rank = int((sv > 1e-12 * sv.max()).sum()) if sv.max() > 0 else 0
        want.append({"symbol": symbol, "n_train": len(g), "rank": rank, "deficient": rank < 4})
    got = pm.rank_deficient_fits(spark, sf001).toPandas()
    got["n_train"] = got["n_train"].astype("int64")
    got["rank"] = got["rank"].astype("int64")
    assert_same_rows(got, pd.DataFrame(want), ["symbol"])


def test_notebook_mape_matches_pandas(spark, odd):
    split = md.time_split(fx.complete_rows(pf.features(spark, odd)), min_rows=2)
    preds = md.predict(split).toPandas()
    rows = []
    for symbol, g in preds.groupby("symbol"):
        a = g.current_eps * (1 + g.target_eps_growth)
        out = {"symbol": symbol, "n_train": int(g.n_train.iloc[0]), "n_test": len(g)}
        for name, p in (("mape_lr", g.current_eps * (1 + g.pred_growth)),
                        ("mape_naive", g.current_eps)):
            with np.errstate(divide="ignore", invalid="ignore"):
                terms = np.abs((a - p) / a)
            kept = terms[~np.isnan(terms)]
            out[name] = 100 * kept.mean() if len(kept) else np.nan
        rows.append(out)
    got = pm.notebook_evaluation(spark, odd).toPandas()
    for c in ("n_train", "n_test"):
        got[c] = got[c].astype("int64")
    assert_same_rows(got, pd.DataFrame(rows), ["symbol"], rtol=1e-9)


def test_forecast_levels_and_residuals(spark, sf001):
    preds = pm.test_predictions(spark, sf001).toPandas()
    comp = pm.forecast_comparison(spark, sf001).toPandas()
    both = preds.merge(comp, on=["symbol", "period"])
    assert len(both) == len(preds) == len(comp)
    assert np.allclose(both.actual_eps, both.current_eps * (1 + both.target_eps_growth))
    assert np.allclose(both.pred_eps, both.current_eps * (1 + both.pred_growth))
    assert np.allclose(both.naive_eps, both.current_eps)
    res = pm.residuals(spark, sf001).toPandas().merge(comp, on=["symbol", "period"])
    assert np.allclose(res.residual, res.actual_eps - res.pred_eps)


def _complete(spark, sf001):
    rows = pm.time_split(spark, sf001).toPandas().sort_values(["symbol", "period"])
    return {symbol: group.reset_index(drop=True) for symbol, group in rows.groupby("symbol")}


def _minimum_norm(train):
    """Intercept and slopes by the pseudo-inverse of the centred features."""
    x, y = train[md.MODEL_FEATURES].to_numpy(float), train["target_eps_growth"].to_numpy(float)
    slopes = np.linalg.pinv(x - x.mean(axis=0), rcond=1e-12) @ (y - y.mean())
    return y.mean() - x.mean(axis=0) @ slopes, slopes


def test_backtest_knows_only_the_past(spark, sf001):
    found = pm.walk_forward_backtest(spark, sf001).toPandas().set_index(["symbol", "period"])
    groups, seen = _complete(spark, sf001), 0
    for symbol, rows in groups.items():
        for k in np.flatnonzero(rows["split"] == "test"):
            row, got = rows.iloc[k], found.loc[(symbol, rows["period"][k])]
            intercept, slopes = _minimum_norm(rows.iloc[:k])
            want = intercept + row[md.MODEL_FEATURES].to_numpy(float) @ slopes
            assert got.n_train == k and np.isclose(got.pred_growth, want, rtol=1e-6, atol=1e-9)
            assert np.isclose(got.actual_eps, row.current_eps * (1 + row.target_eps_growth))
            seen += 1
    assert seen == len(found)
    first = found.reset_index().sort_values("period").drop_duplicates("symbol").set_index(["symbol", "period"])
    fixed = pm.test_predictions(spark, sf001).toPandas().set_index(["symbol", "period"]).loc[first.index]
    assert np.allclose(first.pred_growth, fixed.pred_growth, rtol=1e-9)


def test_assumption_statistics_equal_plain_regressions(spark, sf001):
    found = pm.model_assumptions(spark, sf001).toPandas().set_index("symbol")
    groups = _complete(spark, sf001)
    assert set(found.index) == set(groups)
    for symbol, rows in groups.items():
        y = rows["target_eps_growth"].to_numpy(float)
        design = np.column_stack([np.ones(len(y) - 1), y[:-1]])
        beta = np.linalg.solve(design.T @ design, design.T @ np.diff(y))
        errors = np.diff(y) - design @ beta
        error = np.sqrt(errors @ errors / (len(y) - 3) * np.linalg.inv(design.T @ design)[1, 1])
        test = rows[rows["split"] == "test"]
        intercept, slopes = _minimum_norm(rows[rows["split"] == "train"])
        squares = (test["current_eps"] * (test["target_eps_growth"] - intercept - test[md.MODEL_FEATURES].to_numpy(float) @ slopes)) ** 2
        days = pd.to_datetime(test["period"]).map(pd.Timestamp.toordinal)
        got = found.loc[symbol]
        assert (got.n_rows, got.n_test) == (len(rows), len(test))
        assert np.isclose(got.dickey_fuller, beta[1] / error, rtol=1e-6)
        assert np.isclose(got.breusch_pagan, len(test) * np.corrcoef(days, squares)[0, 1] ** 2, rtol=1e-5, atol=1e-7)


def test_constant_series_have_no_statistic():
    import datetime as dt
    n = 12
    rows = pd.DataFrame({"symbol": "AAA", "period": [dt.date(2000 + i, 3, 31) for i in range(n)], "current_eps": 1.0,
                         "target_eps_growth": 0.1, "split": ["train"] * 9 + ["test"] * 3} | {c: 0.3 for c in md.MODEL_FEATURES})
    got = md._assumptions(rows).iloc[0]
    assert got.dickey_fuller is None and got.breusch_pagan is None


def test_next_quarter_uses_the_latest_row_whatever_it_lacks(spark, sf001):
    features = pf.feature_views(spark, sf001)
    found = md.forecast_latest(features, pm.evaluate(features).fits).toPandas().set_index("symbol")
    latest = features.toPandas().sort_values("period").drop_duplicates("symbol", keep="last").set_index("symbol")
    groups = _complete(spark, sf001)
    assert set(found.index) == set(groups)
    missing = 0
    for symbol, rows in groups.items():
        row, got = latest.loc[symbol], found.loc[symbol]
        intercept, slopes = _minimum_norm(rows[rows["split"] == "train"])
        want = intercept + row[md.MODEL_FEATURES].to_numpy(float) @ slopes
        missing += bool(np.isnan(want))
        assert got.period == row.period
        assert np.isclose(got.pred_growth, want, rtol=1e-6, atol=1e-9, equal_nan=True)
        assert np.isclose(got.pred_eps, row.current_eps * (1 + want), rtol=1e-6, atol=1e-9, equal_nan=True)
    assert 0 < missing < len(groups)
