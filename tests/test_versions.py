"""Versioned tables: the current rows equal the brute-force latest row per key or group."""

from __future__ import annotations

import pandas as pd

from quarterlens.sources import versions as vs
from quarterlens.sources.tables import new_folder
from tests.conftest import assert_same_rows

# Per version: (key, group, value). Key k3 disappears from later writes on purpose.
WRITES = [
    [("k1", "a", 1.0), ("k2", "a", 2.0), ("k3", "b", 3.0)],
    [("k1", "a", 10.0)],
    [("k2", "a", 20.0), ("k4", "c", 4.0)],
    [],
    [("k1", "a", 100.0), ("k5", "b", 5.0)],
    [("k4", "c", 40.0)],
]


def _write_all(spark, path, every, keys=None, group=None):
    for version, rows in enumerate(WRITES):
        df = spark.createDataFrame(rows, "key string, grp string, value double")
        vs.write_version(df, path, version)
        vs.maybe_snapshot(spark, path, version, keys, group, every=every)


def _brute(upto, by):
    seen = {}
    for version, rows in enumerate(WRITES[:upto + 1]):
        if by == "group":
            for g in {r[1] for r in rows}:
                seen = {k: v for k, v in seen.items() if v[1] != g}
        for key, grp, value in rows:
            seen[key] = (key, grp, value, version)
    return pd.DataFrame(list(seen.values()), columns=["key", "grp", "value", "version"])


def test_latest_by_key_with_snapshots(spark):
    path = new_folder(spark, "versions")
    _write_all(spark, path, every=2, keys=["key"])
    assert vs._numbers(spark, vs.snapshot_path(path), vs.UPTO) == [1, 3, 5]
    got = vs.read_current(spark, path, ["key"]).toPandas()[["key", "grp", "value"]]
    want = _brute(5, "key")[["key", "grp", "value"]]
    assert_same_rows(got, want, ["key"])
    early = vs.read_current(spark, path, ["key"], before=3).toPandas()[["key", "grp", "value"]]
    assert_same_rows(early, _brute(2, "key")[["key", "grp", "value"]], ["key"])


def test_latest_by_group_with_snapshots(spark):
    path = new_folder(spark, "versions")
    _write_all(spark, path, every=3, group="grp")
    got = vs.read_current(spark, path, group="grp").toPandas()[["key", "grp", "value"]]
    want = _brute(5, "group")[["key", "grp", "value"]]
    assert_same_rows(got, want, ["key"])
