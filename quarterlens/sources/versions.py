"""Versioned Parquet tables for upserts: each write is a new ``version=N`` partition.

Parquet files cannot be updated in place, so a keyed table that must take
replacements (a feature row recomputed after a late quarter, a fact row
superseded by an earlier-fetched response) is kept as immutable versions.
Writing version N overwrites only that partition, so repeating a write (after
a failure or a replayed micro-batch) is idempotent. Readers take, per key,
the row of the latest version that holds it.

Every so often a writer also stores a snapshot: the current rows up to some
version, under ``{table}_snapshot/upto=N``. Readers start from the newest
snapshot and read only the versions after it (partition pruning), so the
cost of a read follows the size of the table, not the number of versions
ever written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarterlens.sources.tables import folder_numbers as _numbers

VERSION = "version"
UPTO = "upto"
SNAPSHOT_EVERY = 16


def write_version(df: DataFrame, path: str, version: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/{VERSION}={version}")


def versions(spark: SparkSession, path: str) -> list[int]:
    """Version numbers present under ``path`` (a folder listing, no data read)."""
    return _numbers(spark, path, VERSION)


def read_versions(spark: SparkSession, path: str) -> DataFrame:
    """Every version's rows, with the ``version`` partition column (prunable by filters)."""
    return spark.read.parquet(path)


def next_version(spark: SparkSession, path: str) -> int:
    present = versions(spark, path)
    return present[-1] + 1 if present else 0


def snapshot_path(path: str) -> str:
    return path.rstrip("/") + "_snapshot"


def latest_by_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row of the highest version (one shuffle on the key)."""
    w = Window.partitionBy(*keys).orderBy(F.desc(VERSION))
    return rows.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def latest_by_group(rows: DataFrame, group: str) -> DataFrame:
    """Rows of each group's highest version: a group (e.g. a symbol) is replaced whole."""
    w = Window.partitionBy(group)
    return (rows.withColumn("_top", F.max(VERSION).over(w))
            .where(F.col(VERSION) == F.col("_top")).drop("_top"))


def _rows(spark: SparkSession, path: str, before: int | None) -> DataFrame | None:
    """The newest usable snapshot (as its version) plus the versions after it."""
    present = [v for v in versions(spark, path) if before is None or v < before]
    snaps = [s for s in _numbers(spark, snapshot_path(path), UPTO)
             if before is None or s < before]
    start = snaps[-1] if snaps else None
    parts = []
    if start is not None:
        snap = spark.read.parquet(f"{snapshot_path(path)}/{UPTO}={start}")
        parts.append(snap.withColumn(VERSION, F.lit(start)))
    if any(v > (start if start is not None else -1) for v in present):
        deltas = spark.read.parquet(path)
        low = start if start is not None else -1
        deltas = deltas.where(F.col(VERSION) > low)
        if before is not None:
            deltas = deltas.where(F.col(VERSION) < before)
        parts.append(deltas)
    if not parts:
        return None
    out = parts[0]
    for more in parts[1:]:
        out = out.unionByName(more.select(*out.columns))
    return out


def read_current(spark: SparkSession, path: str, keys: list[str] | None = None,
                 group: str | None = None, before: int | None = None) -> DataFrame | None:
    """Current rows (per key, or per whole group) from versions below ``before``.

    Returns None when nothing has been written yet. The ``version`` column is
    kept: a snapshot's rows carry the version they were taken at.
    """
    rows = _rows(spark, path, before)
    if rows is None:
        return None
    return latest_by_key(rows, keys) if keys is not None else latest_by_group(rows, group)


def maybe_snapshot(spark: SparkSession, path: str, version: int, keys: list[str] | None = None,
                   group: str | None = None, every: int | None = None) -> None:
    """After writing ``version``, store the current rows as a snapshot every ``every`` versions
    (``SNAPSHOT_EVERY`` by default).

    Rewriting the same snapshot (a replayed write) overwrites it with the same rows.
    """
    every = every or SNAPSHOT_EVERY
    if (version + 1) % every:
        return
    current = read_current(spark, path, keys, group, before=version + 1)
    if current is not None:
        current.drop(VERSION).write.mode("overwrite").parquet(
            f"{snapshot_path(path)}/{UPTO}={version}")
