"""The whole chain: load a batch, rebuild the features, fit one model per symbol, then score it or forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarterlens.operators import features as fx
from quarterlens.operators import modelling as md
from quarterlens.operators.peers import forecast_by_sector
from quarterlens.plans.load import load, stored_facts
from quarterlens.plans.modelling import evaluate
from quarterlens.sources.tables import read_table


def run_end_to_end(spark: SparkSession, batch: DataFrame, store_root: str) -> DataFrame:
    """Append the batch's new companies and facts, publish both feature views, then score.

    Returns the per-symbol scorecard of every symbol with enough complete rows.
    """
    load(spark, batch, store_root)
    features = fx.register_views(stored_facts(spark, store_root))
    return evaluate(features).scores


def forecast_next_quarter(spark: SparkSession, batch: DataFrame, store_root: str) -> DataFrame:
    """Load a batch, publish both feature views, and forecast each modelled symbol's next, unreported quarter.

    One row per symbol with enough complete rows: its name (NULL without a
    company), latest period and EPS, and the growth and EPS that its model expects next.
    """
    load(spark, batch, store_root)
    features = fx.register_views(stored_facts(spark, store_root))
    names = read_table(spark, store_root, "companies").select("symbol", "name")
    forecasts = md.forecast_latest(features, evaluate(features).fits)
    return forecasts.join(names, "symbol", "left").select(
        "symbol", "name", "period", "current_eps", "pred_growth", "pred_eps")


def forecast_peers(spark: SparkSession, batch: DataFrame, store_root: str) -> DataFrame:
    """Load a batch and forecast the next quarter of symbols too short of history for a model of their own.

    Each uses the model of its whole sector (see ``forecast_by_sector``).
    """
    load(spark, batch, store_root)
    return forecast_by_sector(fx.feature_table(stored_facts(spark, store_root)), read_table(spark, store_root, "companies"))
