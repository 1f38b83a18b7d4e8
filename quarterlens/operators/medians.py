"""Exact medians of groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterlens.sources.tables import materialize


def exact_medians(values: DataFrame, keys: list[str], value: str, folder: str) -> DataFrame:
    """(keys, median) over the non-NULL values of each group; a group without any has no row.

    Equal values are counted first. The counts are then dealt by ranges of
    (keys, value), so a large group is spread over many tasks, and written
    under ``folder``, which fixes the ranges. A value's places in its group
    follow from the totals of the ranges before and the counts before it in its own range.
    """
    counts = values.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("_value")).agg(
        F.count(F.lit(1)).alias("_n"))
    ranged = materialize(counts.repartitionByRange(*keys, "_value").withColumn("_range", F.spark_partition_id()),
                         folder, "median-ranges")
    group = Window.partitionBy(*keys)
    before = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy(*keys, "_range").agg(F.sum("_n").alias("_in_range")).select(
        *keys, "_range", F.coalesce(F.sum("_in_range").over(before), F.lit(0)).alias("_before"),
        F.sum("_in_range").over(group).alias("_all"))
    so_far = Window.partitionBy(*keys, "_range").orderBy("_value").rowsBetween(Window.unboundedPreceding, 0)
    placed = ranged.withColumn("_upto", F.sum("_n").over(so_far)).join(totals, [*keys, "_range"])
    last = F.col("_before") + F.col("_upto")
    lower, upper = F.floor((F.col("_all") + 1) / 2), F.floor(F.col("_all") / 2) + 1

    def holds(place):
        return (place > last - F.col("_n")) & (place <= last)

    middle = placed.where(holds(lower) | holds(upper))
    return middle.groupBy(*keys).agg(F.avg("_value").alias("median"))
