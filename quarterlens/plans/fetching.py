"""The stored queue of calls that were rate limited and still wait for an answer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlens.operators.history import CALL, fetch_calls
from quarterlens.sources import versions as vs
from quarterlens.sources.tables import table_path

FETCH_QUEUE = "fetch_queue"
LAST = ["last_fetched_at", "last_response_id"]


def keep_fetch_queue(spark: SparkSession, responses: DataFrame, store_root: str) -> None:
    """Bring the queue of ``store_root`` up to date with newly landed responses.

    The table keeps one state for each symbol and endpoint: the last response
    seen, and whether a call is pending after it. Responses up to that one are
    passed over, so a repeated load counts nothing twice; later tries go on with the pending call.
    """
    path = table_path(store_root, FETCH_QUEUE)
    known = vs.read_current(spark, path, CALL)
    order = F.struct("fetched_at", "response_id")
    if known is not None:
        seen = known.select(*CALL, F.struct(*LAST).alias("_seen"))
        responses = responses.join(seen, CALL, "left").where(F.col("_seen").isNull() | (order > F.col("_seen")))
    last = responses.groupBy(*CALL).agg(F.max(order).alias("last"))
    call = F.max(F.struct("call_number", "first_tried_at", "n_rate_limited", "outcome")).alias("call")
    state = fetch_calls(responses).groupBy(*CALL).agg(call).join(last, CALL).select(
        *CALL, "call.*", F.col("last.fetched_at").alias(LAST[0]), F.col("last.response_id").alias(LAST[1]))
    state = state.withColumn("pending", F.col("outcome") == "pending")
    if known is not None:
        before = known.where("pending").select(*CALL, F.col("first_tried_at").alias("_first"),
                                               F.col("n_rate_limited").alias("_tries"))
        goes_on = F.col("pending") & (F.col("call_number") == 1)
        state = (state.join(before, CALL, "left")
                 .withColumn("first_tried_at", F.when(goes_on, F.coalesce("_first", "first_tried_at")).otherwise(F.col("first_tried_at")))
                 .withColumn("n_rate_limited", F.col("n_rate_limited") + F.when(goes_on, F.coalesce("_tries", F.lit(0))).otherwise(0)))
    version = vs.next_version(spark, path)
    vs.write_version(state.select(*CALL, "first_tried_at", "n_rate_limited", "pending", *LAST), path, version)
    vs.maybe_snapshot(spark, path, version, CALL)


def pending_calls(spark: SparkSession, store_root: str) -> DataFrame:
    """Calls to fetch again: symbol, endpoint, first and last try, and number of tries so far."""
    states = vs.read_current(spark, table_path(store_root, FETCH_QUEUE), CALL)
    return states.where("pending").select(*CALL, "first_tried_at", F.col(LAST[0]).alias("last_tried_at"), "n_rate_limited")
