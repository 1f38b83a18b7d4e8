"""Quarterly growth features over stored facts, one window pass per symbol.

Every window shares ``PARTITION BY symbol ORDER BY period``; Catalyst plans
the imputation, the lead and all lags as one hash exchange on ``symbol``, one
sort and one window node. A symbol holds at most one quarterly row per period,
so a window partition is bounded by the length of a company's history (a few
hundred rows), however many symbols or responses there are.

Only the period-type filter may precede the windows: filtering dates or NULLs
first would change which row is "previous", "next" or "four back".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterlens.functions.columns import all_present, growth, within_days
from quarterlens.sources.schemas import QUARTERLY

KEY = "symbol"
TIME = "period"
FEATURE_COLUMNS = ["symbol", "period", "current_eps", "target_eps_growth",
                   "sales_growth_yoy", "eps_momentum_qoq", "net_margin",
                   "total_debt_to_equity"]
MODEL_FEATURES = ["sales_growth_yoy", "eps_momentum_qoq", "net_margin",
                  "total_debt_to_equity"]
LABEL = "target_eps_growth"
ANALYSIS_COLUMNS = ["current_eps", LABEL] + MODEL_FEATURES


def by_symbol(key: str = KEY, time: str = TIME):
    return Window.partitionBy(key).orderBy(time)


def quarterly_only(facts: DataFrame) -> DataFrame:
    """Keep quarterly rows (exact text); pushed down to the Parquet scan."""
    return facts.where(F.col("period_type") == QUARTERLY)


def trailing_mean_fill(c: str, lookback: int = 4) -> Column:
    """The stored value, else the mean of the non-NULL stored values of this row and the
    ``lookback`` rows before it.

    The frame counts rows, not dates, and reads raw values, so filled values
    are never reused and the fifth NULL in a run stays NULL.
    """
    frame = by_symbol().rowsBetween(-lookback, Window.currentRow)
    return F.coalesce(F.col(c), F.avg(c).over(frame))


def forward_growth(c: str = "eps", steps: int = 1) -> Column:
    """(next - this) / this, where next is the following row however many days later."""
    return growth(F.lead(c, steps).over(by_symbol()), F.col(c))


def lagged_growth(c: str, steps: int, lo_days: int, hi_days: int) -> Column:
    """Growth against the row ``steps`` back, only when that row is lo..hi days older.

    Rows are counted first and days checked after, so one missing quarter
    blanks the values that would reach across it.
    """
    w = by_symbol()
    prev_time = F.lag(TIME, steps).over(w)
    prev = F.lag(c, steps).over(w)
    return F.when(within_days(F.col(TIME), prev_time, lo_days, hi_days), growth(F.col(c), prev))


def preprocess(facts: DataFrame, lookback: int = 4) -> DataFrame:
    """Quarterly facts with net margin and debt ratio filled by the trailing mean."""
    q = quarterly_only(facts)
    return q.select(
        "symbol", "period",
        trailing_mean_fill("net_margin", lookback).alias("net_margin"),
        trailing_mean_fill("total_debt_to_equity", lookback).alias("total_debt_to_equity"),
        "sales_per_share", "eps",
    )


def feature_table(facts: DataFrame, lookback: int = 4) -> DataFrame:
    """The modelling feature table: label, yearly growth, quarterly momentum, filled ratios."""
    pre = preprocess(facts, lookback)
    return pre.select(
        "symbol", "period",
        F.col("eps").alias("current_eps"),
        forward_growth("eps").alias("target_eps_growth"),
        lagged_growth("sales_per_share", 4, 350, 380).alias("sales_growth_yoy"),
        lagged_growth("eps", 1, 80, 100).alias("eps_momentum_qoq"),
        "net_margin", "total_debt_to_equity",
    )


def eps_target(facts: DataFrame) -> DataFrame:
    q = quarterly_only(facts)
    return q.select("symbol", "period", F.col("eps").alias("current_eps"),
                    forward_growth("eps").alias("target_eps_growth"))


def sales_yoy(facts: DataFrame) -> DataFrame:
    q = quarterly_only(facts)
    return q.select("symbol", "period",
                    lagged_growth("sales_per_share", 4, 350, 380).alias("sales_growth_yoy"))


def eps_qoq(facts: DataFrame) -> DataFrame:
    q = quarterly_only(facts)
    return q.select("symbol", "period",
                    lagged_growth("eps", 1, 80, 100).alias("eps_momentum_qoq"))


def register_views(facts: DataFrame, lookback: int = 4) -> DataFrame:
    """Publish ``v_preprocessed_data`` and ``v_model_features`` for SQL users.

    Older definitions of both views are replaced.
    """
    preprocess(facts, lookback).createOrReplaceTempView("v_preprocessed_data")
    features = feature_table(facts, lookback)
    features.createOrReplaceTempView("v_model_features")
    return features


def model_ready(features: DataFrame) -> DataFrame:
    """Rows whose target, yearly growth and momentum are present; oldest first, ties by symbol."""
    keep = all_present(["target_eps_growth", "sales_growth_yoy", "eps_momentum_qoq"])
    return features.where(keep).orderBy("period", "symbol")


def latest_features(features: DataFrame, k: int = 5) -> DataFrame:
    """The k newest rows with a yearly sales growth value across all symbols (a top-k report)."""
    return (features.where(F.col("sales_growth_yoy").isNotNull())
            .orderBy(F.desc("period"), F.asc("symbol")).limit(k)
            .select("symbol", "period", "target_eps_growth", "sales_growth_yoy",
                    "eps_momentum_qoq"))


def symbol_history(features: DataFrame, symbol: str) -> DataFrame:
    """One symbol's seven analysis columns, oldest first.

    The symbol filter sits above the windows; Catalyst pushes it below them
    (it is the partition key) and into the scan, so only that symbol is read.
    """
    return (features.where(F.col("symbol") == F.lit(symbol))
            .orderBy("period")
            .select("period", *ANALYSIS_COLUMNS))


def complete_rows(features: DataFrame) -> DataFrame:
    """Feature rows with all six analysis columns non-NULL (stricter than model_ready)."""
    return features.where(all_present(ANALYSIS_COLUMNS))


def design_matrix(features: DataFrame) -> DataFrame:
    """Complete rows as label plus the four model features, keeping current EPS for levels."""
    return complete_rows(features).select(
        "symbol", "period", "current_eps", F.col(LABEL).alias("label"), *MODEL_FEATURES)


def tail_per_symbol(clean: DataFrame, k: int = 5) -> DataFrame:
    """The k latest complete rows of every symbol, ranked 1 for the newest."""
    w = Window.partitionBy(KEY).orderBy(F.desc(TIME))
    return (clean.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select(*FEATURE_COLUMNS, F.col("rank").cast("int")))


def target_series(clean: DataFrame) -> DataFrame:
    """Growth target of every complete row with a midnight timestamp axis."""
    return clean.select("symbol", "period",
                        F.col("period").cast("timestamp_ntz").alias("period_start"),
                        "target_eps_growth")
