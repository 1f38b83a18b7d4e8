"""Modelling and evaluation queries: gate, split, fit, predict, score.

``evaluate`` is the whole evaluation job over a feature table; the named
queries expose its stages. Nothing is collected to the driver: every result
is a DataFrame keyed by ``symbol`` (and ``period`` for row-level results).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quarterlens.operators import evaluation as ev
from quarterlens.operators import features as fx
from quarterlens.operators import modelling as md
from quarterlens.operators.selection import select_features
from quarterlens.plans.features import COMPLETE_ROWS_SQL, FEATURES_SQL
from quarterlens.plans.features import features as read_features
from quarterlens.sources.tables import read_table


@dataclass
class Evaluation:
    split: DataFrame
    fits: DataFrame
    predictions: DataFrame
    forecasts: DataFrame
    scores: DataFrame


def evaluate(features: DataFrame, min_rows: int = md.MIN_ROWS) -> Evaluation:
    """Complete rows -> gate -> chronological split -> one fit per symbol -> scores.

    ``fits`` is the coefficient table (one row per symbol). ``predictions``
    fits and scores inside one per-symbol group with the same solver, so the
    scorecards never join test rows back to coefficients; each DataFrame is
    computed only when used.
    """
    split = md.time_split(fx.complete_rows(features), min_rows=min_rows)
    fits = md.fit_ols(split)
    predictions = md.predict(split)
    forecasts = md.forecast(predictions)
    return Evaluation(split, fits, predictions, forecasts, ev.scorecard(forecasts))


def history_gate(spark: SparkSession, tables_dir: str, min_rows: int = md.MIN_ROWS) -> DataFrame:
    """Which symbols have at least ``min_rows`` complete rows to be modelled."""
    counts = md.clean_counts(read_features(spark, tables_dir), min_rows)
    return counts.select("symbol", "n_clean", "modelled")


def sample_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol: feature rows, complete rows and test rows used in evaluation."""
    counts = md.clean_counts(read_features(spark, tables_dir))
    return counts.select("symbol", "n_total", "n_clean", "n_test")


def time_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete rows of modelled symbols labelled train (earliest 80%, rounded down) or test."""
    return md.time_split(fx.complete_rows(read_features(spark, tables_dir)))


def ols_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One least-squares model of next-quarter EPS growth per modelled symbol."""
    fits = evaluate(read_features(spark, tables_dir)).fits
    return fits.select("symbol", "n_train", "intercept", *md.COEF_COLUMNS)


def rank_deficient_fits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank of each modelled symbol's centred training features; deficient when below four."""
    return md.rank_report(evaluate(read_features(spark, tables_dir)).fits)


def test_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each test row scored with its symbol's fitted model."""
    predictions = evaluate(read_features(spark, tables_dir)).predictions
    return predictions.select("symbol", "period", "current_eps", "target_eps_growth",
                              "pred_growth")


def naive_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The persistence baseline for every test row."""
    return md.naive_forecast(evaluate(read_features(spark, tables_dir)).split)


def forecast_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual, model and baseline next-quarter EPS per test row."""
    return evaluate(read_features(spark, tables_dir)).forecasts


def residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual minus predicted next-quarter EPS per test row (the residual chart's data)."""
    return md.residuals(evaluate(read_features(spark, tables_dir)).forecasts)


def forecast_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model against the no-change baseline per modelled symbol: RMSE, masked MAPE, verdict."""
    return evaluate(read_features(spark, tables_dir)).scores


def notebook_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unmasked MAPE of model and baseline per symbol, with no minimum-history gate."""
    result = evaluate(read_features(spark, tables_dir), min_rows=2)
    return ev.unmasked_scorecard(result.predictions)


def verdict_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: symbols, modelled symbols, wins over the baseline, pooled RMSE."""
    result = evaluate(read_features(spark, tables_dir))
    symbols = fx.quarterly_only(read_table(spark, tables_dir, "financial_metrics")).select("symbol")
    return ev.verdict_summary(symbols, result.forecasts, result.scores)


def walk_forward_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each test quarter forecast by a model of all outcomes known by then."""
    return md.walk_forward(md.time_split(fx.complete_rows(read_features(spark, tables_dir))))


def model_assumptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each modelled symbol's growth is stationary and its residuals evenly spread, in numbers."""
    return md.assumptions(md.time_split(fx.complete_rows(read_features(spark, tables_dir))))


def feature_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which features forecast each modelled symbol best, and whether they beat the no-change baseline."""
    return select_features(md.time_split(fx.complete_rows(read_features(spark, tables_dir))))


# --- The same results in SQL (DuckDB dialect), where SQL can state them ------------------

SAMPLE_SIZES_SQL = f"""
WITH f AS ({FEATURES_SQL}),
c AS (
  SELECT symbol, COUNT(*) AS n_total,
    COUNT(*) FILTER (WHERE current_eps IS NOT NULL AND target_eps_growth IS NOT NULL
      AND sales_growth_yoy IS NOT NULL AND eps_momentum_qoq IS NOT NULL
      AND net_margin IS NOT NULL AND total_debt_to_equity IS NOT NULL) AS n_clean
  FROM f GROUP BY symbol)
SELECT symbol, n_total, n_clean,
  CASE WHEN n_clean >= 10 THEN n_clean - CAST(FLOOR(0.8 * n_clean) AS BIGINT) ELSE 0 END AS n_test
FROM c
"""

HISTORY_GATE_SQL = f"SELECT symbol, n_clean, n_clean >= 10 AS modelled FROM ({SAMPLE_SIZES_SQL})"

TIME_SPLIT_SQL = f"""
WITH n AS (SELECT *, COUNT(*) OVER (PARTITION BY symbol) AS n,
             ROW_NUMBER() OVER (PARTITION BY symbol ORDER BY period) AS rn
           FROM ({COMPLETE_ROWS_SQL}))
SELECT symbol, period, current_eps, target_eps_growth, sales_growth_yoy, eps_momentum_qoq,
  net_margin, total_debt_to_equity,
  CASE WHEN rn <= FLOOR(0.8 * n) THEN 'train' ELSE 'test' END AS split,
  CAST(rn AS INTEGER) AS row_number
FROM n WHERE n >= 10
"""

NAIVE_FORECAST_SQL = f"""
SELECT symbol, period, current_eps, current_eps * (1 + target_eps_growth) AS actual_eps,
       0.0 AS naive_growth, current_eps * (1 + 0.0) AS naive_eps
FROM ({TIME_SPLIT_SQL}) WHERE split = 'test'
"""
