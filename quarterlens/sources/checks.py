"""Comparing the schemas that stored files hold with the declared ones."""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quarterlens.sources.schemas import STORED_TABLES
from quarterlens.sources.tables import path_exists, stored_path

MATCH, DIFFERS, EXTRA, MISSING, ABSENT = "match", "type_differs", "extra", "missing", "absent"
READERS = 16


def file_schemas(spark: SparkSession, path: str, declared: T.StructType) -> list[dict[str, str]]:
    """Column types, by name in lower case, of each data file under ``path``; only footers are read."""
    if not path_exists(spark, path):
        return []
    files = spark.read.schema(declared).parquet(path).inputFiles()

    def types(file: str) -> dict[str, str]:
        return {f.name.lower(): f.dataType.simpleString() for f in spark.read.parquet(file).schema}

    with ThreadPool(READERS) as pool:
        return pool.map(types, files)


def compare_schema(name: str, declared: T.StructType, files: list[dict[str, str]]) -> list[tuple]:
    """(table, column, declared type, stored type, verdict) of each column and type that the files hold.

    A declared column that some file lacks has a row with no stored type. The
    order of columns, the case of their names and whether they may be NULL don't matter.
    """
    wanted = {f.name.lower(): f.dataType.simpleString() for f in declared}
    if not files:
        return [(name, column, kind, None, ABSENT) for column, kind in wanted.items()]
    rows = [(name, column, wanted.get(column), kind,
             EXTRA if column not in wanted else MATCH if wanted[column] == kind else DIFFERS)
            for column, kind in sorted({pair for types in files for pair in types.items()})]
    return rows + [(name, column, kind, None, MISSING) for column, kind in wanted.items()
                   if any(column not in types for types in files)]


def _compare_tables(spark: SparkSession, root: str) -> list[tuple]:
    return [row for name, declared in STORED_TABLES.items()
            for row in compare_schema(name, declared, file_schemas(spark, stored_path(spark, root, name), declared))]


def stored_schema_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every column of the stored company and fact tables, as their files hold it and as declared."""
    return spark.createDataFrame(
        _compare_tables(spark, tables_dir),
        "table_name string, column_name string, declared_type string, stored_type string, verdict string")


def require_declared_schema(spark: SparkSession, root: str) -> None:
    """Raise unless every stored file has all declared columns with their declared types."""
    wrong = [f"{table}.{column}: {verdict}, stored {stored}, declared {declared}"
             for table, column, declared, stored, verdict in _compare_tables(spark, root)
             if verdict in (MISSING, DIFFERS)]
    if wrong:
        raise ValueError("stored tables don't have the declared schema: " + "; ".join(wrong))
