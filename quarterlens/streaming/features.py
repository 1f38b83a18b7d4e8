"""Continuous feature refresh while fact rows keep arriving, late older quarters included.

Each micro-batch of appended fact rows is kept (as a version of a
facts-seen table), and every symbol it touches is recomputed from that
symbol's whole history: a late older quarter changes the previous row's
target, the next row's momentum and the next four rows' yearly growth and
filled ratios, so only a whole-symbol recompute is exact. The recomputed
rows are written as a version of the feature table; readers take, per
symbol, its latest version. Versions are micro-batch ids, so a replayed
micro-batch overwrites its own output and a restart loses no update.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quarterlens.operators import features as fx
from quarterlens.sources import versions as vs
from quarterlens.sources.schemas import FINANCIAL_METRICS
from quarterlens.sources.tables import table_path

FACTS_SEEN = "facts_seen"
STREAMED_FEATURES = "features_streamed"
# A stored fact row is identified by its natural key; a redelivered row replaces itself.
SEEN_KEY = ["symbol", "period", "period_type"]


def write_feature_batch(batch: DataFrame, batch_id: int, store_root: str) -> None:
    spark = batch.sparkSession
    seen_path = table_path(store_root, FACTS_SEEN)
    features_path = table_path(store_root, STREAMED_FEATURES)
    vs.write_version(batch.select(*FINANCIAL_METRICS.fieldNames()), seen_path, batch_id)
    vs.maybe_snapshot(spark, seen_path, batch_id, SEEN_KEY)
    seen = vs.read_current(spark, seen_path, SEEN_KEY, before=batch_id + 1).drop(vs.VERSION)
    touched = batch.select("symbol").distinct()
    history = seen.join(touched, "symbol", "left_semi")
    vs.write_version(fx.feature_table(history), features_path, batch_id)
    vs.maybe_snapshot(spark, features_path, batch_id, group="symbol")


def start_feature_refresh(facts: DataFrame, store_root: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Start maintaining the feature table from a stream of appended fact rows."""
    writer = (facts.writeStream
              .foreachBatch(lambda df, i: write_feature_batch(df, i, store_root))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def streamed_features(spark: SparkSession, store_root: str) -> DataFrame:
    """The current feature table: each symbol's rows from the latest version that touched it."""
    rows = vs.read_current(spark, table_path(store_root, STREAMED_FEATURES), group="symbol")
    return rows.select(*fx.FEATURE_COLUMNS)
