"""Per-symbol linear models of next-quarter EPS growth.

Gating, splitting, prediction and scoring are DataFrame operations keyed by
``symbol``. Only the least-squares solve runs in Python: ``applyInPandas``
hands each symbol's training rows (one per quarter, so a few hundred at most)
to NumPy as one Arrow batch. Solving on the centred design matrix itself,
not on its moment matrix, is what makes the rank decision of the minimum-norm
rule exact: squaring the matrix into moments would push the 1e-12 singular
value cut-off below double precision.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterlens.functions.columns import all_present
from quarterlens.operators.features import (ANALYSIS_COLUMNS, FEATURE_COLUMNS, KEY, LABEL,
                                            MODEL_FEATURES, TIME, by_symbol)

# Ship the per-group solver to Python workers by value, so executors need
# only NumPy and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Singular values below this fraction of the largest count as zero.
RCOND = 1e-12
MIN_ROWS = 10

COEF_COLUMNS = [f"coef_{c}" for c in MODEL_FEATURES]
FIT_SCHEMA = ("symbol string, n_train bigint, intercept double, "
              + ", ".join(f"{c} double" for c in COEF_COLUMNS) + ", rank int")


def clean_counts(features: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """Per symbol with a quarterly fact: feature rows, complete rows, test rows, and the gate."""
    n_clean = F.count_if(all_present(ANALYSIS_COLUMNS))
    out = features.groupBy(KEY).agg(F.count(F.lit(1)).alias("n_total"),
                                     n_clean.alias("n_clean"))
    modelled = F.col("n_clean") >= min_rows
    n_test = F.when(modelled, F.col("n_clean") - F.floor(F.col("n_clean") * 4 / 5))
    return out.select(
        KEY, F.col("n_total").cast("bigint"), F.col("n_clean").cast("bigint"),
        F.coalesce(n_test, F.lit(0)).cast("bigint").alias("n_test"),
        modelled.alias("modelled"))


def time_split(clean: DataFrame, min_rows: int = MIN_ROWS,
               train_fraction_num: int = 4, train_fraction_den: int = 5) -> DataFrame:
    """Label each complete row train or test: the earliest floor(n * 4/5) rows train.

    Integer arithmetic gives exactly floor(0.8 * n); there is no shuffle of
    rows and no gap between train and test. Symbols with fewer than
    ``min_rows`` complete rows are dropped (pass ``min_rows=2`` for no gate).
    """
    n = F.count(F.lit(1)).over(Window.partitionBy(KEY))
    rn = F.row_number().over(by_symbol())
    staged = clean.select(*FEATURE_COLUMNS, n.alias("_n"), rn.alias("row_number"))
    n_train = F.floor(F.col("_n") * train_fraction_num / train_fraction_den)
    return (staged.where(F.col("_n") >= min_rows)
            .select(*FEATURE_COLUMNS,
                    F.when(F.col("row_number") <= n_train, "train")
                    .otherwise("test").alias("split"),
                    F.col("row_number").cast("int")))


def least_squares(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float, int]:
    """Minimum-norm least squares on centred features: (slopes, intercept, rank)."""
    if not x.shape[1]:
        return np.zeros(0), float(y.mean()), 0
    x_mean = x.mean(axis=0)
    y_mean = y.mean()
    # The mean of equal numbers can be rounded, and the rest would look like a signal.
    centred = np.where(x.min(axis=0) == x.max(axis=0), 0.0, x - x_mean)
    coef, _, rank, _ = np.linalg.lstsq(centred, y - y_mean, rcond=RCOND)
    return coef, float(y_mean - coef @ x_mean), int(rank)


def _fit(train: pd.DataFrame) -> tuple[np.ndarray, float, int]:
    return least_squares(train[MODEL_FEATURES].to_numpy(dtype=float), train[LABEL].to_numpy(dtype=float))


def _solve(pdf: pd.DataFrame) -> pd.DataFrame:
    train = pdf.sort_values(TIME)
    coef, intercept, rank = _fit(train)
    row = {"symbol": train[KEY].iloc[0], "n_train": len(train), "intercept": intercept,
           "rank": rank}
    row.update({name: float(v) for name, v in zip(COEF_COLUMNS, coef)})
    return pd.DataFrame([row])


PREDICTION_SCHEMA = ("symbol string, period date, current_eps double, target_eps_growth double, "
                     "pred_growth double, n_train bigint")


def _fit_and_predict(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values(TIME)
    train = pdf[pdf["split"] == "train"]
    test = pdf[pdf["split"] == "test"]
    if train.empty or test.empty:
        return pd.DataFrame(columns=PREDICTION_COLUMNS)
    coef, intercept, _ = _fit(train)
    pred = intercept + test[MODEL_FEATURES].to_numpy(dtype=float) @ coef
    return pd.DataFrame({"symbol": test[KEY].to_numpy(), "period": test[TIME].to_numpy(),
                         "current_eps": test["current_eps"].to_numpy(dtype=float),
                         LABEL: test[LABEL].to_numpy(dtype=float), "pred_growth": pred,
                         "n_train": len(train)})


PREDICTION_COLUMNS = [c.split()[0] for c in PREDICTION_SCHEMA.split(", ")]


def fit_ols(split: DataFrame) -> DataFrame:
    """One least-squares fit per symbol on its train rows: intercept, four slopes, rank.

    No penalty and no scaling. When the centred features are constant or
    collinear the minimum-norm slopes are returned; the intercept is
    mean(label) - sum(slope * mean(feature)).
    """
    train = split.where(F.col("split") == "train").select(KEY, TIME, LABEL, *MODEL_FEATURES)
    return train.groupBy(KEY).applyInPandas(_solve, FIT_SCHEMA)


def rank_report(fits: DataFrame, n_features: int = len(MODEL_FEATURES)) -> DataFrame:
    return fits.select(KEY, "n_train", "rank", (F.col("rank") < n_features).alias("deficient"))


def predict(split: DataFrame) -> DataFrame:
    """Score each test row with its symbol's model, fitted once on the train rows only.

    Fit and prediction happen in the same per-symbol group, so the test rows
    need no join back to a coefficient table, and the group reuses the
    feature windows' partitioning by symbol (no extra exchange). The slopes
    are the same as ``fit_ols``. Adds ``n_train``.
    """
    rows = split.select(KEY, TIME, "current_eps", LABEL, *MODEL_FEATURES, "split")
    return rows.groupBy(KEY).applyInPandas(_fit_and_predict, PREDICTION_SCHEMA)


def forecast_latest(features: DataFrame, fits: DataFrame) -> DataFrame:
    """The quarter after each modelled symbol's latest one, by its fitted model.

    The latest quarter counts even if some of its values are missing; the
    forecast is then NULL. ``current_eps`` is also the no-change forecast.
    """
    newest = F.max(F.struct(TIME, "current_eps", *MODEL_FEATURES)).alias("r")
    latest = features.groupBy(KEY).agg(newest).select(KEY, "r.*")
    growth = F.col("intercept")
    for coefficient, feature in zip(COEF_COLUMNS, MODEL_FEATURES):
        growth = growth + F.col(coefficient) * F.col(feature)
    return (latest.join(fits.select(KEY, "intercept", *COEF_COLUMNS), KEY).withColumn("pred_growth", growth)
            .select(KEY, TIME, "current_eps", "pred_growth", to_level("current_eps", "pred_growth").alias("pred_eps")))


BACKTEST_SCHEMA = ("symbol string, period date, n_train bigint, current_eps double, target_eps_growth double, "
                   "pred_growth double")


def _refit_each_quarter(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values(TIME).reset_index(drop=True)
    asked = np.flatnonzero(pdf["split"] == "test")
    x, found = pdf[MODEL_FEATURES].to_numpy(dtype=float), []
    for k in asked:
        coef, intercept, _ = _fit(pdf.iloc[:k])
        found.append(intercept + x[k] @ coef)
    rows = pdf.iloc[asked]
    return pd.DataFrame({"symbol": rows[KEY], "period": rows[TIME], "n_train": asked, "current_eps": rows["current_eps"],
                         LABEL: rows[LABEL], "pred_growth": np.array(found, float)})


def walk_forward(split: DataFrame) -> DataFrame:
    """Score each test row with a model fitted on all complete rows of its symbol before it.

    A row's own target is not among them, nor is any later one, so what
    follows a quarter never changes its forecast. A symbol has one row for each quarter, so refitting stays small.
    """
    rows = split.select(KEY, TIME, "current_eps", LABEL, *MODEL_FEATURES, "split")
    scored = rows.groupBy(KEY).applyInPandas(_refit_each_quarter, BACKTEST_SCHEMA)
    return scored.select(KEY, TIME, "n_train", "current_eps", "pred_growth",
                         to_level("current_eps", "pred_growth").alias("pred_eps"),
                         to_level("current_eps", LABEL).alias("actual_eps"))


def _line(x: np.ndarray, y: np.ndarray) -> tuple[float, float, float, float] | None:
    """Least-squares line of y on x: (slope, sum of squares of x, of y, of the errors); None if x is constant.

    Errors too small to tell from rounding count as none.
    """
    if len(x) == 0 or x.min() == x.max():
        return None
    dx, dy = x - x.mean(), np.zeros(len(y)) if y.min() == y.max() else y - y.mean()
    slope = (dx @ dy) / (dx @ dx)
    errors = dy - slope * dx
    errors = errors if np.abs(errors).max() > RCOND * np.abs(y).max() else np.zeros(len(y))
    return float(slope), float(dx @ dx), float(dy @ dy), float(errors @ errors)


def _assumptions(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values(TIME)
    y = pdf[LABEL].to_numpy(dtype=float)
    fuller = pagan = None
    line = _line(y[:-1], np.diff(y))
    if line and line[3] > 0:
        fuller = line[0] / np.sqrt(line[3] / (len(y) - 3) / line[1])
    test = pdf[pdf["split"] == "test"]
    coef, intercept, _ = _fit(pdf[pdf["split"] == "train"])
    miss = test[LABEL].to_numpy(dtype=float) - intercept - test[MODEL_FEATURES].to_numpy(dtype=float) @ coef
    squares = (test["current_eps"].to_numpy(dtype=float) * miss) ** 2
    days = pd.to_datetime(test[TIME]).to_numpy().astype("datetime64[D]").astype(float)
    line = _line(days, squares)
    if line and line[2] > 0:
        pagan = len(test) * min(1.0, max(0.0, 1 - line[3] / line[2]))
    return pd.DataFrame({"symbol": [pdf[KEY].iloc[0]], "n_rows": [len(pdf)], "n_test": [len(test)],
                         "dickey_fuller": [fuller], "breusch_pagan": [pagan]})


def assumptions(split: DataFrame) -> DataFrame:
    """Per symbol, a statistic for stationary growth and one for evenly spread residuals.

    ``dickey_fuller`` is the slope of the growth target's change on its value
    before, divided by the slope's standard error. ``breusch_pagan`` is the
    number of test rows times the R squared of their squared residuals on the
    date. Either is NULL where it would divide by zero.
    """
    rows = split.select(KEY, TIME, "current_eps", LABEL, *MODEL_FEATURES, "split")
    return rows.groupBy(KEY).applyInPandas(
        _assumptions, "symbol string, n_rows bigint, n_test bigint, dickey_fuller double, breusch_pagan double")


def to_level(base: str, growth_col) -> F.Column:
    """Rebuild a level from a base and a growth rate: base * (1 + growth)."""
    g = F.col(growth_col) if isinstance(growth_col, str) else growth_col
    return F.col(base) * (F.lit(1.0) + g)


def naive_forecast(split: DataFrame) -> DataFrame:
    """Persistence baseline per test row: zero growth, so next EPS equals current EPS."""
    test = split.where(F.col("split") == "test")
    return test.select(KEY, TIME, "current_eps",
                       to_level("current_eps", LABEL).alias("actual_eps"),
                       F.lit(0.0).alias("naive_growth"),
                       to_level("current_eps", F.lit(0.0)).alias("naive_eps"))


def forecast(predictions: DataFrame) -> DataFrame:
    """Actual, model and baseline next-quarter EPS per test row, dated by the origin quarter."""
    return predictions.select(KEY, TIME,
                              to_level("current_eps", LABEL).alias("actual_eps"),
                              to_level("current_eps", "pred_growth").alias("pred_eps"),
                              F.col("current_eps").alias("naive_eps"))


def residuals(forecasts: DataFrame) -> DataFrame:
    return forecasts.select(KEY, TIME, (F.col("actual_eps") - F.col("pred_eps")).alias("residual"))
