"""Continuous loads: facts and companies inserted as responses land, in any order.

A response stream (any file source of landed responses, read with the
declared schema) feeds ``foreachBatch``. Each micro-batch is decoded and
pivoted with the same operators as the batch load, reduced to one candidate
per key, and compared with what earlier micro-batches already added: only a
candidate from an earlier-fetched response (or a new key) is written. Writes
go to a versioned table whose version is the micro-batch id, so a replayed
micro-batch overwrites its own version and a restart neither loses nor
repeats rows. Keys stored before the stream started are never touched.

The rows wait there until they are final. Stored rows never change, so
``publish`` appends a row to the stored tables only when no response fetched
before its own can still land. It appends what the stored tables lack, by key, so
a run that stopped anywhere is simply started again.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarterlens.operators import keys
from quarterlens.operators import payloads as pl
from quarterlens.sources import versions as vs
from quarterlens.sources.checks import require_declared_schema
from quarterlens.sources.schemas import MEASURES, METRIC_COLUMNS
from quarterlens.sources.tables import (append, materialize, new_folder, read_table, remove_folder,
                                        table_path)

STREAMED_FACTS = "financial_metrics_streamed"
STREAMED_COMPANIES = "companies_streamed"
ORDER = ["fetched_at", "response_id"]
FACT_KEY = ["symbol", "period"]
COMPANY_KEY = ["symbol"]


def _improvements(candidates: DataFrame, earlier: DataFrame | None, key: list[str]) -> DataFrame:
    """Candidates for new keys, or from a response fetched before the one already added.

    ``earlier`` holds the current row per key (the earliest response so far).
    """
    if earlier is None:
        return candidates
    best = earlier.select(*key, F.struct(*ORDER).alias("_best"))
    joined = candidates.join(best, key, "left")
    better = F.col("_best").isNull() | (F.struct(*ORDER) < F.col("_best"))
    return joined.where(better).drop("_best")


def write_fact_batch(batch: DataFrame, batch_id: int, store_root: str) -> None:
    """One micro-batch of the fact stream: add or improve waiting fact rows."""
    _keep_facts(pl.decode_batch(batch, list(METRIC_COLUMNS)), batch_id, store_root)


def _keep_facts(decoded: DataFrame, batch_id: int, store_root: str) -> None:
    spark = decoded.sparkSession
    path = table_path(store_root, STREAMED_FACTS)
    rows = pl.payload_fact_rows(pl.sections_of(decoded))
    candidates = keys.unstored_facts(keys.earliest_facts(rows), read_table(spark, store_root, "financial_metrics"))
    earlier = vs.read_current(spark, path, FACT_KEY, before=batch_id)
    vs.write_version(_improvements(candidates, earlier, FACT_KEY), path, batch_id)
    vs.maybe_snapshot(spark, path, batch_id, FACT_KEY)


def write_company_batch(batch: DataFrame, batch_id: int, store_root: str) -> None:
    """One micro-batch of the company stream: add or improve waiting company rows."""
    _keep_companies(pl.decode_batch(batch), batch_id, store_root)


def _keep_companies(decoded: DataFrame, batch_id: int, store_root: str) -> None:
    spark = decoded.sparkSession
    path = table_path(store_root, STREAMED_COMPANIES)
    stored = read_table(spark, store_root, "companies")
    candidates = keys.unstored_companies(pl.earliest_profiles(pl.profiles_of(decoded)), stored)
    earlier = vs.read_current(spark, path, COMPANY_KEY, before=batch_id)
    rows = _improvements(candidates, earlier, COMPANY_KEY)
    vs.write_version(rows.select("symbol", "name", F.col("industry").alias("sector"), "industry",
                                 "market_cap", *ORDER), path, batch_id)
    vs.maybe_snapshot(spark, path, batch_id, COMPANY_KEY)


def write_response_batch(batch: DataFrame, batch_id: int, store_root: str) -> None:
    """One micro-batch of responses for both tables, decoded once."""
    spark = batch.sparkSession
    scratch = new_folder(spark, "response-stream")
    try:
        decoded = materialize(pl.decode_batch(batch, list(METRIC_COLUMNS)), scratch, "decoded")
        _keep_companies(decoded, batch_id, store_root)
        _keep_facts(decoded, batch_id, store_root)
    finally:
        remove_folder(spark, scratch)


def _start(responses: DataFrame, write, store_root: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = (responses.writeStream.foreachBatch(lambda df, i: write(df, i, store_root))
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_store_stream(responses: DataFrame, store_root: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Start loading companies and facts from a stream of landed responses."""
    return _start(responses, write_response_batch, store_root, checkpoint, available_now)


def start_fact_stream(responses: DataFrame, store_root: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Start loading facts from a stream of landed responses."""
    return _start(responses, write_fact_batch, store_root, checkpoint, available_now)


def start_company_stream(responses: DataFrame, store_root: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Start inserting companies from a stream of landed profile responses."""
    profiles = responses.where(F.col("endpoint") == pl.PROFILE)
    return _start(profiles, write_company_batch, store_root, checkpoint, available_now)


def _final(rows: DataFrame, landed_before: datetime | None) -> DataFrame:
    return rows if landed_before is None else rows.where(F.col("fetched_at") < F.lit(landed_before))


def publish(spark: SparkSession, store_root: str, landed_before: datetime | None = None) -> None:
    """Append the waiting rows that are final to the stored company and fact tables.

    ``landed_before`` is the time up to which every response has landed: rows
    of responses fetched earlier can't be replaced any more. Without it, all
    responses have landed and all rows are final. Rows already stored are
    left out, and new ids lie above every stored one, so a publication that
    stopped after some files or between the tables is completed by the next.
    """
    require_declared_schema(spark, store_root)
    scratch = new_folder(spark, "publish")
    try:
        waiting = vs.read_current(spark, table_path(store_root, STREAMED_COMPANIES), COMPANY_KEY)
        if waiting is not None:
            stored = read_table(spark, store_root, "companies")
            rows = keys.unstored_companies(_final(waiting, landed_before), stored)
            append(materialize(rows, scratch, "companies"), store_root, "companies")
        waiting = vs.read_current(spark, table_path(store_root, STREAMED_FACTS), FACT_KEY)
        if waiting is not None:
            stored = read_table(spark, store_root, "financial_metrics")
            rows = keys.unstored_facts(_final(waiting, landed_before), stored)
            append(materialize(keys.numbered(rows, keys.max_id(stored), scratch), scratch, "facts"), store_root,
                   "financial_metrics")
    finally:
        remove_folder(spark, scratch)
