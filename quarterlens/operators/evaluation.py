"""Scorecards: model against the no-change baseline on rebuilt next-quarter EPS."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlens.functions.errors import mape, rmse, squared_error
from quarterlens.operators.features import KEY


def scorecard(forecasts: DataFrame) -> DataFrame:
    """Per symbol: test rows, RMSE and masked MAPE of model and baseline, and the verdict.

    One partial-plus-final aggregate keyed by ``symbol``. The model wins only
    when its RMSE is strictly lower.
    """
    out = forecasts.groupBy(KEY).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_test"),
        rmse("actual_eps", "pred_eps").alias("rmse_lr"),
        rmse("actual_eps", "naive_eps").alias("rmse_naive"),
        mape("actual_eps", "pred_eps").alias("mape_lr"),
        mape("actual_eps", "naive_eps").alias("mape_naive"),
    )
    beats = F.coalesce(F.col("rmse_lr") < F.col("rmse_naive"), F.lit(False))
    return out.withColumn("beats_baseline", beats)


def unmasked_scorecard(predictions: DataFrame) -> DataFrame:
    """The notebook's variant: unmasked MAPE of model and baseline, with train and test counts."""
    actual = F.col("current_eps") * (1 + F.col("target_eps_growth"))
    predicted = F.col("current_eps") * (1 + F.col("pred_growth"))
    return predictions.groupBy(KEY).agg(
        F.max("n_train").cast("bigint").alias("n_train"),
        F.count(F.lit(1)).cast("bigint").alias("n_test"),
        mape(actual, predicted, mask_zero=False).alias("mape_lr"),
        mape(actual, "current_eps", mask_zero=False).alias("mape_naive"),
    )


def verdict_summary(symbols: DataFrame, forecasts: DataFrame, scores: DataFrame) -> DataFrame:
    """One row over all symbols: how many were modelled, how many beat the baseline, pooled RMSE.

    Per-symbol partial sums are joined to the symbol list (a keyed left join),
    then reduced by one global aggregate.
    """
    sse = forecasts.groupBy(KEY).agg(
        F.sum(squared_error("actual_eps", "pred_eps")).alias("sse_lr"),
        F.sum(squared_error("actual_eps", "naive_eps")).alias("sse_naive"))
    per_symbol = (symbols.select(KEY).distinct()
                  .join(scores.select(KEY, "n_test", "beats_baseline"), KEY, "left")
                  .join(sse, KEY, "left"))
    n_rows = F.sum("n_test")
    return per_symbol.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_symbols"),
        F.count("n_test").cast("bigint").alias("n_modelled"),
        F.count_if(F.col("beats_baseline")).cast("bigint").alias("n_beats"),
        F.coalesce(n_rows, F.lit(0)).cast("bigint").alias("n_test_rows"),
        F.sqrt(F.sum("sse_lr") / n_rows).alias("pooled_rmse_lr"),
        F.sqrt(F.sum("sse_naive") / n_rows).alias("pooled_rmse_naive"),
    )
