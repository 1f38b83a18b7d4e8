"""Intermediate tables in the shared folder that the session names.

``spark.checkpoint.dir`` is read, never set: every executor must be able to
reach the folder. Writing a table there cuts the lineage, so a lost executor
costs a re-read and not a recomputation of the stages before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from quarterlens.sources.tables import new_folder


RELEASE = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in a new shared folder and return the scan of it.

    Spark drops what it shuffled for the table as soon as it is written, so
    that a chain of such tables needs no more disk than its largest step.
    """
    path, conf = new_folder(df.sparkSession, name), df.sparkSession.conf
    before = conf.get(RELEASE, "false")
    conf.set(RELEASE, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(RELEASE, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)
