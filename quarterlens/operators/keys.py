"""Insert-if-absent: batch merging, anti-joins against stored keys, surrogate ids.

A load never updates or deletes: the first write of a key wins. Within a
batch the earliest response (by fetched_at, then response_id) supplies the
whole row; values are never mixed across responses. Against stored tables
the choice is a left anti join on the natural key, so rerunning a load adds
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterlens.sources.schemas import MEASURES, QUARTERLY
from quarterlens.sources.tables import materialize, new_folder


def earliest_facts(rows: DataFrame) -> DataFrame:
    """One fact row per (symbol, period), the earliest response's whole row, with when it was fetched.

    Ties on fetched_at go to the smaller response_id; within one response, of
    two period texts naming the same date the first in text order wins. The
    minimum of a struct led by (fetched_at, response_id) is a partial
    aggregate, so a symbol refreshed thousands of times collapses map-side to
    one candidate per period before the shuffle; exact copies of a response
    collapse the same way.
    """
    first = F.min(F.struct("fetched_at", "response_id", "period_text", "period_type", *MEASURES))
    merged = rows.groupBy("symbol", "period").agg(first.alias("r"))
    return merged.select("r.response_id", "symbol", "period", "r.period_type", *[f"r.{m}" for m in MEASURES],
                         "r.fetched_at")


def batch_facts(rows: DataFrame) -> DataFrame:
    """One fact row per (symbol, period) of a batch: the earliest response's whole row."""
    return earliest_facts(rows).drop("fetched_at")


def unstored_facts(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Batch facts whose (symbol, period, 'quarterly') key is not stored; stored rows win."""
    stored_keys = stored.where(F.col("period_type") == QUARTERLY).select("symbol", "period")
    return batch.join(stored_keys, ["symbol", "period"], "left_anti")


def unstored_companies(companies: DataFrame, stored: DataFrame) -> DataFrame:
    """Company rows whose symbol (exact text) is not stored yet."""
    return companies.join(stored.select("symbol"), "symbol", "left_anti")


def max_id(stored: DataFrame) -> int:
    """The largest stored id, 0 for an empty table (a single scalar reaches the driver)."""
    value = stored.agg(F.max("id")).first()[0]
    return int(value) if value is not None else 0


def assign_ids(new: DataFrame, base_id: int, folder: str | None = None,
               order: tuple[str, ...] = ("symbol", "period")) -> DataFrame:
    """Number new rows base_id + 1, 2, ... by ``order``; texts by their UTF-8 bytes.

    Rows are dealt by ranges of ``order`` and written once under
    ``folder`` (a new one by default), which fixes the ranges. A row's id is
    the number of rows in the ranges before, one total for each, plus its place in its own.
    """
    spark = new.sparkSession
    ranged = materialize(new.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()),
                         folder or new_folder(spark, "ids"), "ranged")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("n")).select(
        "_range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_offset"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return ranged.join(offsets, "_range").withColumn(
        "id", (F.lit(base_id) + F.col("_offset") + place).cast("bigint")).drop("_range", "_offset")


def numbered(fresh: DataFrame, base_id: int, folder: str | None = None) -> DataFrame:
    """New fact rows with ids, in the stored column order."""
    return assign_ids(fresh, base_id, folder).select("id", "symbol", "period", "period_type", *MEASURES)


def new_facts(batch: DataFrame, stored: DataFrame, base_id: int | None = None) -> DataFrame:
    """Batch facts not yet stored, numbered after the largest stored id."""
    base = max_id(stored) if base_id is None else base_id
    return numbered(unstored_facts(batch, stored), base)
