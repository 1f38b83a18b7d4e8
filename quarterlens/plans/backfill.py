"""Replaying landed history as one load per calendar month, restartable at any point.

Stored rows are never replaced and responses run in time order, so a key is added by the month of
the earliest response that states it. One pass over the history therefore finds what every month
adds. This plan is written first; the months are then appended from it one after the other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarterlens.operators import keys
from quarterlens.operators import payloads as pl
from quarterlens.plans.fetching import keep_fetch_queue
from quarterlens.plans.load import keep_quarantine
from quarterlens.sources.checks import require_declared_schema
from quarterlens.sources.schemas import COMPANIES, FINANCIAL_METRICS, METRIC_COLUMNS
from quarterlens.sources.tables import (append, materialize, new_folder, open_tables, path_exists, read_table,
                                        remove_folder)

COUNTS = ["n_responses", "n_ok", "n_retry", "n_error"]


def _month(time: str = "fetched_at") -> Column:
    return F.trunc(time, "month").alias("month")


def month_counts(responses: DataFrame) -> DataFrame:
    """Distinct responses of each month, in all and by outcome."""
    outcome = F.col("outcome")
    return pl.triage(responses).groupBy(_month()).agg(
        F.count(F.lit(1)).alias("n_responses"),
        *[F.count_if(outcome == o).alias(f"n_{o}") for o in (pl.OK, pl.RETRY, pl.ERROR)])


def _write_plan(spark: SparkSession, responses: DataFrame, store_root: str, plan: str) -> None:
    """Write what each month adds, and last of all the report, whose presence marks the plan as complete."""
    tables = open_tables(spark, store_root)
    run = new_folder(spark, "backfill")
    try:
        decoded = materialize(pl.decode_batch(responses, list(METRIC_COLUMNS)), run, "decoded")
        earliest = pl.earliest_profiles(pl.profiles_of(decoded)).withColumn("sector", F.col("industry"))
        companies = keys.unstored_companies(earliest, tables["companies"]).select(_month(), *COMPANIES.fieldNames())
        companies.write.mode("overwrite").parquet(f"{plan}/companies")
        stored = tables["financial_metrics"]
        rows = keys.unstored_facts(keys.earliest_facts(pl.payload_fact_rows(pl.sections_of(decoded))), stored)
        facts = keys.assign_ids(rows.select("*", _month()), keys.max_id(stored), run, ("month", "symbol", "period"))
        facts.select("month", *FINANCIAL_METRICS.fieldNames()).write.mode("overwrite").parquet(f"{plan}/facts")
        keep_quarantine(spark, pl.quarantine_of(decoded), store_root)
        keep_fetch_queue(spark, decoded, store_root)

        def added(name: str) -> DataFrame:
            return spark.read.parquet(f"{plan}/{name}").groupBy("month").agg(F.count(F.lit(1)).alias(f"n_{name}"))

        so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)  # one row a month
        report = month_counts(decoded).join(added("companies"), "month", "left").join(added("facts"), "month", "left").select(
            "month", *COUNTS, F.coalesce("n_companies", F.lit(0)).alias("n_new_companies"),
            F.coalesce("n_facts", F.lit(0)).alias("n_new_facts"),
            (F.lit(stored.count()) + F.coalesce(F.sum("n_facts").over(so_far), F.lit(0))).alias("n_facts_total"))
        report.write.mode("overwrite").parquet(f"{plan}/report")
    finally:
        remove_folder(spark, run)


def plan_folder(store_root: str, name: str) -> str:
    return f"{store_root.rstrip('/')}/backfills/{name}"


def backfill(spark: SparkSession, responses: DataFrame, store_root: str, name: str = "history") -> DataFrame:
    """Load ``responses`` month by month into the tables under ``store_root``; report what each month adds.

    The plan is kept under ``name`` beside the tables. Started again under the
    same name, the job appends what is missing of it, and the report stays the
    same; use another name for other responses. An eps period that is not a date fails the job before anything is appended.
    The tables must have no other writer meanwhile.
    """
    require_declared_schema(spark, store_root)
    plan = plan_folder(store_root, name)
    if not path_exists(spark, f"{plan}/report/_SUCCESS"):
        _write_plan(spark, responses, store_root, plan)
    report = spark.read.parquet(f"{plan}/report")
    run = new_folder(spark, "backfill")
    try:
        waiting = {
            "companies": keys.unstored_companies(spark.read.parquet(f"{plan}/companies"),
                                                 read_table(spark, store_root, "companies")),
            "financial_metrics": keys.unstored_facts(spark.read.parquet(f"{plan}/facts"),
                                                     read_table(spark, store_root, "financial_metrics"))}
        waiting = {table: materialize(rows, run, table) for table, rows in waiting.items()}
        for month in [r.month for r in report.select("month").sort("month").collect()]:
            for table, rows in waiting.items():
                append(rows.where(F.col("month") == F.lit(month)), store_root, table)
    finally:
        remove_folder(spark, run)
    return report
