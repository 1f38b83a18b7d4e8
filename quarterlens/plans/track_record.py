"""How good the forecasts would have been: each month's forecasts from what was stored then, against later reports.

A symbol's forecast depends on its own facts alone, so it changes only in months that add
some. Each such state of a symbol is treated as a series of its own: one pass fits the
models of all months, and a forecast holds until the symbol's next state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarterlens.operators import features as fx
from quarterlens.operators import modelling as md
from quarterlens.plans.backfill import backfill, plan_folder
from quarterlens.plans.load import stored_facts
from quarterlens.sources.tables import path_exists


def monthly_forecasts(facts: DataFrame, months: list) -> DataFrame:
    """(month, symbol, period, current_eps, pred_eps) of every symbol that could be modelled in each of ``months``.

    ``facts`` are quarterly and have the ``month`` that added them, NULL if they were there before.
    """
    runs = F.array(*map(F.lit, months)).cast("array<date>")
    known = facts.withColumn("month", F.coalesce("month", F.array_min(runs)))
    following = F.lead("month").over(Window.partitionBy("symbol").orderBy("month"))
    states = known.select("symbol", "month").distinct().withColumn("until", following)
    as_of = states.select("symbol", F.col("month").alias("as_of"))
    # A date has ten characters, so a series can be taken apart again whatever the symbol is.
    series = F.concat(F.col("as_of").cast("string"), "symbol")
    histories = known.join(as_of, "symbol").where(F.col("month") <= F.col("as_of")).withColumn("symbol", series)
    features = fx.feature_table(histories)
    fits = md.fit_ols(md.time_split(fx.complete_rows(features)))
    made = md.forecast_latest(features, fits).select(
        F.expr("substring(symbol, 11)").alias("symbol"), F.expr("date(substring(symbol, 1, 10))").alias("month"),
        "period", "current_eps", "pred_eps")
    valid = F.filter(runs, lambda m: (m >= F.col("month")) & (F.col("until").isNull() | (m < F.col("until"))))
    return made.join(states, ["symbol", "month"]).select(
        F.explode(valid).alias("made_in"), "symbol", "period", "current_eps", "pred_eps").withColumnRenamed("made_in", "month")


def compare(forecasts: DataFrame, facts: DataFrame) -> DataFrame:
    """Forecasts beside the EPS of the next quarter in ``facts``, and whether they beat expecting no change."""
    reported = fx.quarterly_only(facts).select(
        "symbol", "period", F.lead("eps").over(fx.by_symbol()).alias("actual_eps"))
    closer = F.abs(F.col("pred_eps") - F.col("actual_eps")) < F.abs(F.col("current_eps") - F.col("actual_eps"))
    return forecasts.join(reported, ["symbol", "period"], "left").select(
        "month", "symbol", "period", "current_eps", "pred_eps", "actual_eps", closer.alias("beats_baseline"))


def track_record(spark: SparkSession, responses: DataFrame, store_root: str, name: str = "history") -> DataFrame:
    """Load ``responses`` month by month and report every month's forecasts with what was reported later.

    The forecasts are kept with the plan of the backfill ``name``, so a run
    that is started again never makes them anew. See ``backfill`` for restarts.
    """
    months = [r.month for r in backfill(spark, responses, store_root, name).select("month").sort("month").collect()]
    plan, stored = plan_folder(store_root, name), stored_facts(spark, store_root)
    path = f"{plan}/forecasts"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        added = spark.read.parquet(f"{plan}/facts").select("symbol", "period", "month")
        facts = fx.quarterly_only(stored).join(added, ["symbol", "period"], "left")
        monthly_forecasts(facts, months).write.mode("overwrite").parquet(path)
    return compare(spark.read.parquet(path), stored)
