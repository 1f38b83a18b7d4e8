"""Command line: run a named query or a job on a store, e.g. under ``spark-submit``.

    python -m quarterlens query forecast_evaluation --tables /data/fundamentals --out /out/scores
    python -m quarterlens load --responses /data/landed --store /data/fundamentals --out /out/report

The other jobs take the same arguments as ``load``; ``python -m quarterlens --help`` lists what each does.

The session comes from the environment (``spark-submit`` sets the master);
``spark.checkpoint.dir`` must name a shared folder for jobs that write.
Results are written as Parquet to ``--out``.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quarterlens.plans import diagnostics, features, ingest, links, modelling
from quarterlens.plans.backfill import backfill
from quarterlens.plans.end_to_end import forecast_next_quarter, forecast_peers, run_end_to_end
from quarterlens.plans.load import load
from quarterlens.plans.restate import refresh_store
from quarterlens.plans.track_record import track_record
from quarterlens.plans.refresh import company_features, load_and_refresh, refresh_features
from quarterlens.sources import checks
from quarterlens.sources.schemas import RESPONSES
from quarterlens.sources.tables import open_tables, read_responses, table_path
from quarterlens.streaming.loads import publish, start_store_stream

QUERY_MODULES = (ingest, features, modelling, links, diagnostics, checks)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public query function of ``(spark, tables_dir)`` in the query modules."""
    found = {}
    for module in QUERY_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)[:2]
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and params == ["spark", "tables_dir"]):
                found[name] = fn
    found["open_tables"] = links.open_tables_report
    return found


def stream(spark: SparkSession, responses: str, store: str) -> DataFrame:
    """Load the files that landed in the folder ``responses.parquet`` under ``responses`` since the last run, publish all rows and refresh the features.

    Publishing makes rows final, so run this when every response up to now has landed.
    """
    open_tables(spark, store)
    landed = spark.readStream.schema(RESPONSES).parquet(table_path(responses, "responses"))
    start_store_stream(landed, store, f"{store.rstrip('/')}/stream-checkpoint").awaitTermination()
    publish(spark, store)
    refresh_features(spark, store)
    return company_features(spark, store)


# Jobs of (spark, folder of landed responses, store folder), with what they do.
JOBS: dict[str, tuple[Callable[[SparkSession, str, str], DataFrame], str]] = {
    "load": (lambda s, r, d: load(s, read_responses(s, r), d), "load a batch of landed responses into a store"),
    "refresh": (lambda s, r, d: load_and_refresh(s, read_responses(s, r), d), "load a batch and merge the feature table"),
    "score": (lambda s, r, d: run_end_to_end(s, read_responses(s, r), d), "load a batch, rebuild the features, fit and score the models"),
    "forecast": (lambda s, r, d: forecast_next_quarter(s, read_responses(s, r), d), "load a batch and forecast the next quarter"),
    "peers": (lambda s, r, d: forecast_peers(s, read_responses(s, r), d), "load a batch and forecast short histories by sector"),
    "restate": (lambda s, r, d: refresh_store(s, read_responses(s, r), d), "replace stored values by those of a newer batch, and add new ones"),
    "track": (lambda s, r, d: track_record(s, read_responses(s, r), d), "load month by month and compare each month's forecasts with what was reported"),
    "backfill": (lambda s, r, d: backfill(s, read_responses(s, r), d), "load landed history month by month"),
    "stream": (stream, "load newly landed responses as a stream and publish them"),
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="quarterlens")
    sub = parser.add_subparsers(dest="command", required=True)
    q = sub.add_parser("query", help="run a named query over stored tables")
    q.add_argument("name")
    q.add_argument("--tables", required=True, help="folder holding the Parquet tables")
    q.add_argument("--out", required=True, help="folder to write the result to")
    for name, (_, purpose) in JOBS.items():
        job = sub.add_parser(name, help=purpose)
        job.add_argument("--responses", required=True, help="folder holding responses.parquet")
        job.add_argument("--store", required=True, help="folder holding the stored tables")
        job.add_argument("--out", required=True, help="folder to write the result to")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"quarterlens-{args.command}").getOrCreate()
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")  # of a repeated key the last value holds
    if args.command == "query":
        queries = named_queries()
        if args.name not in queries:
            parser.error(f"unknown query {args.name}; known: {', '.join(sorted(queries))}")
        result = queries[args.name](spark, args.tables)
    else:
        result = JOBS[args.command][0](spark, args.responses, args.store)
    result.write.mode("errorifexists").parquet(args.out)
