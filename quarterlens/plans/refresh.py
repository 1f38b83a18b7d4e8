"""Keeping a stored feature table current without rebuilding every symbol.

After a load appends facts, only the symbols that gained rows can change:
their features are recomputed from their full quarterly history (the
windows need it), compared with the stored rows, and only changed or new
rows are written as a new version of the feature table. Facts are never
deleted, so a merge only replaces or inserts rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarterlens.operators import features as fx
from quarterlens.plans.load import load, stored_facts
from quarterlens.sources import versions as vs

from quarterlens.sources.tables import read_table, table_path

FEATURE_TABLE = "features"
FEATURE_KEY = ["symbol", "period"]


def feature_table_path(store_root: str) -> str:
    return table_path(store_root, FEATURE_TABLE)


def read_feature_table(spark: SparkSession, store_root: str) -> DataFrame:
    """The current feature table: per (symbol, period), the row of its latest version."""
    rows = vs.read_current(spark, feature_table_path(store_root), FEATURE_KEY)
    return rows.select(*fx.FEATURE_COLUMNS)


def build_feature_table(spark: SparkSession, store_root: str) -> None:
    """Write the features of all stored facts as the newest version of the feature table."""
    path = feature_table_path(store_root)
    version = vs.next_version(spark, path)
    vs.write_version(fx.feature_table(stored_facts(spark, store_root)), path, version)
    vs.maybe_snapshot(spark, path, version, FEATURE_KEY)


def changed_rows(recomputed: DataFrame, current: DataFrame) -> DataFrame:
    """Recomputed rows that are new or differ from the stored row in any column (NULL-safe)."""
    cond = [recomputed[c].eqNullSafe(current[c]) for c in fx.FEATURE_COLUMNS]
    return recomputed.join(current, cond, "left_anti")


def merge_features(spark: SparkSession, store_root: str, symbols: DataFrame) -> int:
    """Recompute the features of ``symbols`` and write only the rows that changed.

    Returns the version written. The recompute reads each affected symbol's
    whole history (a semi join on symbol pushes into the windows' input).
    """
    path = feature_table_path(store_root)
    affected = symbols.select("symbol").distinct()
    facts = stored_facts(spark, store_root).join(affected, "symbol", "left_semi")
    recomputed = fx.feature_table(facts)
    current = read_feature_table(spark, store_root).join(affected, "symbol", "left_semi")
    version = vs.next_version(spark, path)
    vs.write_version(changed_rows(recomputed, current), path, version)
    vs.maybe_snapshot(spark, path, version, FEATURE_KEY)
    return version


def refresh_features(spark: SparkSession, store_root: str) -> None:
    """Merge the feature rows of every symbol with a stored fact that lacks one; build an absent table.

    These are the symbols that gained facts since the last refresh, also in a run that stopped before its own.
    """
    if not vs.versions(spark, feature_table_path(store_root)):
        build_feature_table(spark, store_root)
        return
    facts = fx.quarterly_only(stored_facts(spark, store_root)).select(*FEATURE_KEY)
    missing = facts.join(read_feature_table(spark, store_root), FEATURE_KEY, "left_anti")
    merge_features(spark, store_root, missing)


def load_and_refresh(spark: SparkSession, batch: DataFrame, store_root: str) -> DataFrame:
    """Load a batch, bring the feature table up to date and return it."""
    load(spark, batch, store_root)
    refresh_features(spark, store_root)
    return read_feature_table(spark, store_root)


def company_features(spark: SparkSession, store_root: str) -> DataFrame:
    """The current feature table with each company's name and sector, NULL where there is no company."""
    companies = read_table(spark, store_root, "companies").select("symbol", "name", "sector")
    return read_feature_table(spark, store_root).join(companies, "symbol", "left").select(
        "symbol", "name", "sector", *fx.FEATURE_COLUMNS[1:])
