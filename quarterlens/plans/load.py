"""The load job: one batch of landed responses into the stored tables, insert-if-absent.

``plan_load`` states every result over the batch, which it decodes once into a
scratch folder; ``load`` materialises the new rows
and the per-symbol report (Parquet written under the shared checkpoint
folder) *before* anything is written to the store, then appends. Because the new rows are an anti
join against what is stored, a load is idempotent and restartable: a run that
stopped after some appends, started again on the same batch, appends only
what is missing, with ids above everything already stored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlens.operators import keys
from quarterlens.operators import payloads as pl
from quarterlens.plans.fetching import keep_fetch_queue
from quarterlens.sources.checks import require_declared_schema
from quarterlens.sources.schemas import METRIC_COLUMNS
from quarterlens.sources.tables import (append, materialize, new_folder, open_tables, path_exists,
                                       read_table, remove_folder, table_path)

QUARANTINE = "quarantine"


@dataclass
class LoadPlan:
    new_companies: DataFrame
    new_facts: DataFrame
    report: DataFrame
    quarantine: DataFrame


def batch_summary(decoded: DataFrame, merged: DataFrame) -> DataFrame:
    """Per symbol in a decoded batch: has a valid profile, has a usable metric body, eps dates.

    ``merged`` are the facts of the batch, one row per symbol and eps date, so
    the dates are counted there and the series aren't flattened again. Both
    reduce per symbol with partial aggregation, so a heavily refreshed symbol
    never gathers in one task.
    """
    flags = decoded.groupBy("symbol").agg(
        F.max(F.coalesce("valid", F.lit(False))).alias("valid_profile"),
        F.max(F.col("quarterly").isNotNull()).alias("usable_metric"))
    dates = merged.groupBy("symbol").agg(F.count(F.lit(1)).alias("n_periods"))
    return flags.join(dates, "symbol", "left").select(
        "symbol", "valid_profile", "usable_metric",
        F.coalesce("n_periods", F.lit(0)).cast("bigint").alias("n_periods"))


def load_report(summary: DataFrame, stored_companies: DataFrame, new_facts: DataFrame) -> DataFrame:
    """company_status (invalid / existing / added), series_status, n_periods, n_new per symbol."""
    stored = stored_companies.select("symbol", F.lit(True).alias("stored"))
    n_new = new_facts.groupBy("symbol").agg(F.count(F.lit(1)).alias("n_new"))
    joined = summary.join(stored, "symbol", "left").join(n_new, "symbol", "left")
    company = (F.when(~F.col("valid_profile"), "invalid")
               .when(F.col("stored").isNotNull(), "existing").otherwise("added"))
    series = F.when(F.col("usable_metric"), "present").otherwise("absent")
    return joined.select("symbol", company.alias("company_status"), series.alias("series_status"),
                         "n_periods", F.coalesce("n_new", F.lit(0)).cast("bigint").alias("n_new"))


def plan_load(batch: DataFrame, companies: DataFrame, facts: DataFrame,
              base_id: int | None = None) -> LoadPlan:
    """Everything a load would write and report, without writing to the store.

    Decoding the batch and numbering the new facts run at once. Both leave a
    folder in the shared scratch space, which the returned DataFrames read, so
    that using several of them parses no body again.
    """
    decoded = materialize(pl.decode_batch(batch, list(METRIC_COLUMNS)), new_folder(batch.sparkSession, "plan"), "decoded")
    return _plan(decoded, companies, facts, base_id)


def _plan(decoded: DataFrame, companies: DataFrame, facts: DataFrame,
          base_id: int | None = None) -> LoadPlan:
    profiles = pl.profiles_of(decoded)
    new_companies = keys.unstored_companies(pl.company_rows(profiles), companies)
    merged = keys.batch_facts(pl.payload_fact_rows(pl.sections_of(decoded)))
    new_facts = keys.new_facts(merged, facts, base_id)
    report = load_report(batch_summary(decoded, merged), companies, new_facts)
    return LoadPlan(new_companies, new_facts, report, pl.quarantine_of(decoded))


def load(spark: SparkSession, batch: DataFrame, store_root: str) -> DataFrame:
    """Load ``batch`` into the tables under ``store_root`` and return the per-symbol report.

    The load stops before it writes if a stored table lacks a declared column
    or holds another type. The batch is decoded once and written to a scratch
    table (the only pass over raw bodies), which is removed at the end, also when the load fails.
    """
    require_declared_schema(spark, store_root)
    run = new_folder(spark, "load")
    try:
        return load_decoded(spark, materialize(pl.decode_batch(batch, list(METRIC_COLUMNS)), run, "decoded"), store_root)
    finally:
        remove_folder(spark, run)


def load_decoded(spark: SparkSession, decoded: DataFrame, store_root: str) -> DataFrame:
    """Load responses that are decoded and stored already.

    The facts of the batch are materialised first (an eps period that is not a date
    fails the job here, before any write to the store), then the new ones and the report; only then
    are the stored tables appended. Quarantined responses are kept apart in
    their own table, and so are the calls that were rate limited and have no answer yet.
    """
    tables = open_tables(spark, store_root)
    run = new_folder(spark, "load")
    try:
        companies = materialize(new_company_rows(decoded, tables["companies"]), run, "new_companies")
        merged = materialize(keys.batch_facts(pl.payload_fact_rows(pl.sections_of(decoded))), run, "merged")
        new_facts = materialize(new_fact_rows(merged, tables["financial_metrics"], run), run, "new_facts")
        report = materialize(load_report(batch_summary(decoded, merged), tables["companies"], new_facts),
                             new_folder(spark, "load-report"), "report")
        keep_quarantine(spark, pl.quarantine_of(decoded), store_root)
        keep_fetch_queue(spark, decoded, store_root)
        append(companies, store_root, "companies")
        append(new_facts, store_root, "financial_metrics")
    finally:
        remove_folder(spark, run)
    return report


def new_company_rows(decoded: DataFrame, stored: DataFrame) -> DataFrame:
    """Company rows of a decoded batch whose symbol is not stored yet."""
    return keys.unstored_companies(pl.company_rows(pl.profiles_of(decoded)), stored)


def new_fact_rows(merged: DataFrame, stored: DataFrame, folder: str) -> DataFrame:
    """Numbered facts of a batch whose key is not stored yet; ranges are written under ``folder``."""
    return keys.numbered(keys.unstored_facts(merged, stored), keys.max_id(stored), folder)


def keep_quarantine(spark: SparkSession, rows: DataFrame, store_root: str) -> None:
    """Append quarantined responses not already kept (by response_id)."""
    path = table_path(store_root, QUARANTINE)
    if path_exists(spark, path):
        kept = spark.read.parquet(path).select("response_id")
        rows = rows.join(kept, "response_id", "left_anti")
        if rows.isEmpty():
            return
    rows.write.mode("append").parquet(path)


def stored_facts(spark: SparkSession, store_root: str) -> DataFrame:
    return read_table(spark, store_root, "financial_metrics")
