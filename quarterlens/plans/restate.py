"""Bringing the stored tables up to date: restated facts and changed profiles replace what is stored.

A plain load keeps the first value of every key. This job instead takes the latest statement of a batch that is newer than the store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlens.operators import keys
from quarterlens.operators import payloads as pl
from quarterlens.plans.fetching import keep_fetch_queue
from quarterlens.plans.load import keep_quarantine
from quarterlens.plans.refresh import feature_table_path, merge_features
from quarterlens.sources import versions as vs
from quarterlens.sources.checks import require_declared_schema
from quarterlens.sources.schemas import FACT_KEY, MEASURES, METRIC_COLUMNS, QUARTERLY
from quarterlens.sources.tables import materialize, new_folder, open_tables, remove_folder, replace_tables


def latest_facts(facts: DataFrame) -> DataFrame:
    """Per symbol and period, the whole row of the latest response; ties go to the larger response_id."""
    last = F.max(F.struct("fetched_at", "response_id", *MEASURES)).alias("r")
    return facts.groupBy("symbol", "period").agg(last).select(
        "symbol", "period", F.lit(QUARTERLY).alias("period_type"), *[f"r.{m}" for m in MEASURES])


def latest_companies(profiles: DataFrame) -> DataFrame:
    """Each symbol's latest valid profile as a company row; ties go to the larger response_id."""
    last = F.max(F.struct("fetched_at", "response_id", "name", "industry", "market_cap")).alias("p")
    return profiles.where("valid").groupBy("symbol").agg(last).select(
        "symbol", "p.name", F.col("p.industry").alias("sector"), "p.industry", "p.market_cap")


def merge_facts(latest: DataFrame, stored: DataFrame, folder: str) -> DataFrame:
    """All stored and new facts with their ids, and whether each was added, updated or left unchanged.

    Stored rows keep their ids; new ones follow the largest. NULL counts as
    equal to NULL. Scratch tables go under ``folder``.
    """
    stated = latest.select(*FACT_KEY, F.struct(*MEASURES).alias("stated"))
    same = F.col("stated").isNull() | F.col("stated").eqNullSafe(F.struct(*MEASURES))
    kept = stored.join(stated, FACT_KEY, "left").select(
        "id", *FACT_KEY, *[F.when(same, F.col(m)).otherwise(F.col(f"stated.{m}")).alias(m) for m in MEASURES],
        F.when(same, "unchanged").otherwise("updated").alias("change"))
    new = keys.numbered(keys.unstored_facts(latest, stored), keys.max_id(stored), folder)
    return kept.unionByName(new.withColumn("change", F.lit("added")))


def refresh_store(spark: SparkSession, batch: DataFrame, store_root: str) -> DataFrame:
    """Let ``batch`` replace stored values and add new ones; return every stored fact and what happened to it.

    Both tables change together or, if the run stops before its end, not at
    all; see ``replace_tables``. Running the same batch again changes
    nothing. A feature table is kept current too. An eps period that is not a date fails the job before any write.
    """
    require_declared_schema(spark, store_root)
    tables = open_tables(spark, store_root)
    run = new_folder(spark, "restate")
    try:
        decoded = materialize(pl.decode_batch(batch, list(METRIC_COLUMNS)), run, "decoded")
        latest = materialize(latest_facts(pl.payload_facts(pl.sections_of(decoded))), run, "latest")
        facts = materialize(merge_facts(latest, tables["financial_metrics"], run), new_folder(spark, "restate-report"), "facts")
        profiles = latest_companies(pl.profiles_of(decoded))
        companies = keys.unstored_companies(tables["companies"], profiles).unionByName(profiles)
        keep_quarantine(spark, pl.quarantine_of(decoded), store_root)
        keep_fetch_queue(spark, decoded, store_root)
        replace_tables(spark, store_root, {"companies": companies, "financial_metrics": facts})
        if vs.versions(spark, feature_table_path(store_root)):
            # Of all symbols in the batch: an earlier run may have stopped just before this step.
            merge_features(spark, store_root, latest)
    finally:
        remove_folder(spark, run)
    return facts.select(*FACT_KEY, *MEASURES, "change")
