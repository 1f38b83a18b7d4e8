"""Stored tables: open with declared schemas, create when absent, append only.

A table named ``t`` under a root folder lives at ``{root}/{t}.parquet`` (a
Parquet file or a folder of part files; Spark reads both). Stored rows are
never updated or deleted: writes are appends of new part files, so a rerun
that appends nothing leaves the table byte-for-byte unchanged.

A job that must change stored rows writes all tables anew with
``replace_tables``, beside the old files. Every function here reads and
appends to the newest complete set.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarterlens.sources import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def folder_numbers(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """The numbers N of the folders ``prefix=N`` under ``path``, in order; none if it is absent."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    statuses = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(hpath)
    names = [s.getPath().getName() for s in statuses if s.isDirectory()]
    return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith(f"{prefix}="))


REPLACED = "replaced"
COMPLETE = "complete"


def stored_path(spark: SparkSession, root: str, name: str) -> str:
    """Where the current files of a table are: in the newest complete replacement, or directly under ``root``."""
    base = f"{root.rstrip('/')}/{REPLACED}"
    for number in reversed(folder_numbers(spark, base, "set") if name in schemas.STORED_TABLES else []):
        if path_exists(spark, f"{base}/set={number}/{COMPLETE}/_SUCCESS"):
            return table_path(f"{base}/set={number}", name)
    return table_path(root, name)


def replace_tables(spark: SparkSession, root: str, rows: dict[str, DataFrame]) -> None:
    """Replace the rows of all stored tables at once.

    The tables are written beside the current ones, and a marker at the end
    puts them in force, so a run that stops before it changes nothing. Older
    files stay for those who still read them. There must be no other writer meanwhile.
    """
    base = f"{root.rstrip('/')}/{REPLACED}"
    target = f"{base}/set={max(folder_numbers(spark, base, 'set'), default=0) + 1}"
    for name, schema in schemas.STORED_TABLES.items():
        typed = rows[name].select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        typed.repartitionByRange(*SORT_KEYS[name]).sortWithinPartitions(*SORT_KEYS[name]).write.parquet(
            table_path(target, name))
    spark.range(1).write.parquet(f"{target}/{COMPLETE}")


def read_table(spark: SparkSession, root: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Scan ``{root}/{name}.parquet`` with its declared schema."""
    schema = schema or schemas.TABLES[name]
    return spark.read.schema(schema).parquet(stored_path(spark, root, name))


def open_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Create ``companies`` and ``financial_metrics`` empty when absent; open them.

    An existing table is only read, never rewritten, so a second call changes
    nothing.
    """
    opened = {}
    for name, schema in schemas.STORED_TABLES.items():
        path = stored_path(spark, root, name)
        if not path_exists(spark, path):
            spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
        opened[name] = spark.read.schema(schema).parquet(path)
    return opened


def describe_tables(spark: SparkSession, root: str) -> DataFrame:
    """One row per stored table and declared column, with the type that the stored files hold."""
    rows = []
    for name, declared in schemas.STORED_TABLES.items():
        held = {f.name.lower(): f.dataType.simpleString() for f in spark.read.parquet(stored_path(spark, root, name)).schema}
        rows += [(name, pos, column, held.get(column)) for pos, column in enumerate(declared.fieldNames(), start=1)]
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string")


# Rows are sorted by these columns inside each written file, so Parquet's
# per-row-group min/max statistics let a symbol filter skip most of a table.
SORT_KEYS = {"companies": ["symbol"], "financial_metrics": ["symbol", "period"]}


def append(df: DataFrame, root: str, name: str) -> None:
    """Append rows to a stored table as new part files; existing files are untouched.

    Each task sorts its own rows before writing (no shuffle), which keeps
    every file clustered by symbol. Without rows nothing is written.
    """
    schema = schemas.STORED_TABLES[name]
    rows = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    if rows.isEmpty():
        return
    rows.sortWithinPartitions(*SORT_KEYS[name]).write.mode("append").parquet(
        stored_path(df.sparkSession, root, name))


def workspace(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; jobs write scratch tables here.

    On a cluster this is a shared file system every executor can reach. The
    setting is read, never invented: an unset value is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder")
    return root.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """A fresh, uniquely named folder path under the workspace (not yet created)."""
    return f"{workspace(spark)}/{prefix}-{uuid.uuid4().hex}"


DECODE_PARTITIONS = "quarterlens.decode.partitions"


def read_responses(spark: SparkSession, root: str, partitions: int | None = None) -> DataFrame:
    """The landed responses under ``root``, with the declared schema.

    ``partitions``, or else the session's ``quarterlens.decode.partitions``,
    deals the rows to that many tasks before they are decoded, at the price of
    a shuffle of raw bodies: it helps where a table is one large row group,
    which a single task would read. Tables of many files need neither.
    """
    rows = read_table(spark, root, "responses")
    partitions = partitions or int(spark.conf.get(DECODE_PARTITIONS, "0"))
    return rows.repartition(partitions) if partitions else rows


def materialize(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under ``folder`` and return the scan of what was written.

    This cuts the lineage (a lost executor recomputes from these files, not
    from the raw input) and fixes the rows, so later writes elsewhere cannot
    change them. Unlike ``Dataset.checkpoint``, the plan runs only once.
    """
    path = f"{folder}/{name}.parquet"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete a scratch folder this run created (never a path that came from outside)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
