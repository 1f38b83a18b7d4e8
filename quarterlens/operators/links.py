"""The company <-> facts link, which the stored tables declare but do not enforce."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlens.operators.features import MODEL_FEATURES
from quarterlens.operators.medians import exact_medians
from quarterlens.operators.peers import sector_name
from quarterlens.sources.schemas import MEASURES

HISTORY_FIELDS = ["period", "period_type", *MEASURES]


def with_company(facts: DataFrame, companies: DataFrame) -> DataFrame:
    """Every fact row with its company's attributes; NULL attributes when there is none."""
    attrs = companies.select("symbol", "name", "sector", "industry", "market_cap")
    return facts.join(attrs, "symbol", "left").select(
        "id", "symbol", "period", "period_type", *MEASURES,
        "name", "sector", "industry", "market_cap")


def company_history(companies: DataFrame, facts: DataFrame) -> DataFrame:
    """Each company with its whole fact history as one list ordered by period, then type.

    Facts are grouped per symbol first (a symbol has one row per period and
    type, so a list is bounded by the length of its history), then joined to
    the companies; a company without facts gets an empty list.
    """
    history = facts.groupBy("symbol").agg(
        F.sort_array(F.collect_list(F.struct(*HISTORY_FIELDS))).alias("history"))
    empty = F.array().cast(history.schema["history"].dataType)
    return (companies.select("symbol", "name")
            .join(history, "symbol", "left")
            .select("symbol", "name", F.coalesce("history", empty).alias("history")))


def orphan_facts(facts: DataFrame, companies: DataFrame) -> DataFrame:
    """Fact symbols without a company row, with row counts and period range."""
    orphans = facts.join(companies.select("symbol"), "symbol", "left_anti")
    return orphans.groupBy("symbol").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"))


def sector_trends(features: DataFrame, companies: DataFrame, folder: str) -> DataFrame:
    """Number of facts and symbols, and the median of each model feature, by sector and calendar quarter.

    Sectors are compared without case and surrounding white space; facts
    without a company or a sector belong to the sector ``""``. Scratch tables go under ``folder``.
    """
    group = ["sector", "quarter_start"]
    rows = features.join(companies.select("symbol", "sector"), "symbol", "left").select(
        sector_name(F.col("sector")).alias("sector"), F.trunc("period", "quarter").alias("quarter_start"), "symbol", *MODEL_FEATURES)
    sizes = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("n_facts"), F.count_distinct("symbol").alias("n_symbols"))
    values = rows.select(*group, F.explode(F.array(*[
        F.struct(F.lit(c).alias("measure"), F.col(c).alias("value")) for c in MODEL_FEATURES])).alias("m")).select(*group, "m.*")
    medians = exact_medians(values, [*group, "measure"], "value", folder).groupBy(*group).agg(
        *[F.max(F.when(F.col("measure") == c, F.col("median"))).alias(f"median_{c}") for c in MODEL_FEATURES])
    return sizes.join(medians, group, "left")
