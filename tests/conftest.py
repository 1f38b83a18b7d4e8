"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import datetime
import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (SparkSession.builder.master("local[*]")
               .appName("quarterlens-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.driver.memory", "8g")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", scratch)
               .config("spark.sql.variant.allowDuplicateKeys", "true")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(scratch)
    yield session


@pytest.fixture
def store(spark):
    """A fresh, empty store folder under the session's checkpoint folder."""
    from quarterlens.sources.tables import new_folder
    return new_folder(spark, "test-store")


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    """Run SQL in DuckDB over the Parquet tables of ``tables_dir`` registered by name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("responses", "companies", "financial_metrics", "watchlists"):
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def to_pandas(df) -> pd.DataFrame:
    return df.toPandas()


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str],
                     rtol: float = 1e-9, atol: float = 1e-12, ordered: bool = False) -> None:
    """Equal as sets of rows (or in order), doubles within tolerance, NULLs equal NULLs."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns),
                                                            list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    if not ordered:
        actual = actual.sort_values(keys).reset_index(drop=True)
        expected = expected.sort_values(keys).reset_index(drop=True)
    else:
        actual = actual.reset_index(drop=True)
        expected = expected.reset_index(drop=True)
    for col in actual.columns:
        a, e = actual[col], expected[col]
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(e):
            a = pd.to_numeric(a, errors="coerce").astype(float)
            e = pd.to_numeric(e, errors="coerce").astype(float)
            pd.testing.assert_series_equal(a, e, check_names=False, rtol=rtol, atol=atol)
        else:
            a = a.astype(object).where(a.notna(), None)
            e = e.astype(object).where(e.notna(), None)
            a = a.map(_norm)
            e = e.map(_norm)
            mismatched = [(i, x, y) for i, (x, y) in enumerate(zip(a, e)) if x != y]
            assert not mismatched, (col, mismatched[:5])


def _norm(v):
    """Compare dates, timestamps and NumPy scalars by value, whatever library produced them."""
    if v is None:
        return None
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.date().isoformat() if ts == ts.normalize() else ts.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, np.generic):
        return v.item()
    if isinstance(v, np.ndarray):
        return [_norm(x) for x in v.tolist()]
    return v
