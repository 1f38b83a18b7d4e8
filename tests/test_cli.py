"""The command line runs named queries and loads and writes Parquet results."""

from __future__ import annotations

import pytest

from quarterlens import cli
from quarterlens.plans import features
from quarterlens.sources.tables import new_folder, read_table
from tests.conftest import assert_same_rows


def test_every_named_query_is_reachable():
    names = cli.named_queries()
    for name in ("feature_views", "forecast_evaluation", "batch_facts", "company_history",
                 "restated_values", "open_tables", "symbol_history", "stored_schema_check"):
        assert name in names
    assert "symbol_history_from_view" not in names and "facts" in names


def test_query_writes_parquet(spark, data_root):
    d = f"{data_root}/sf0.001"
    out = new_folder(spark, "cli-out")
    cli.main(["query", "feature_views", "--tables", d, "--out", out])
    got = spark.read.parquet(out).toPandas()
    assert_same_rows(got, features.feature_views(spark, d).toPandas(), ["symbol", "period"])
    with pytest.raises(SystemExit):
        cli.main(["query", "no_such_query", "--tables", d, "--out", out + "-x"])


def test_load_writes_report(spark, data_root):
    d = f"{data_root}/sf0.001"
    store = new_folder(spark, "cli-store")
    for name in ("companies", "financial_metrics"):
        read_table(spark, d, name).write.parquet(f"{store}/{name}.parquet")
    out = new_folder(spark, "cli-report")
    cli.main(["load", "--responses", d, "--store", store, "--out", out])
    report = spark.read.parquet(out)
    assert report.count() == read_table(spark, d, "responses").select("symbol").distinct().count()


def test_stream_and_score_run_the_chain(spark, data_root):
    d = f"{data_root}/sf0.001"
    landed, store, out = (new_folder(spark, f"cli-{name}") for name in ("landed", "store", "out"))
    read_table(spark, d, "responses").write.parquet(f"{landed}/responses.parquet")
    cli.main(["stream", "--responses", landed, "--store", store, "--out", f"{out}/features"])
    streamed = read_table(spark, store, "financial_metrics").count()
    assert streamed == spark.read.parquet(f"{out}/features").count() > 0
    cli.main(["score", "--responses", d, "--store", store, "--out", f"{out}/scores"])
    assert spark.read.parquet(f"{out}/scores").count() > 0
    assert read_table(spark, store, "financial_metrics").count() == streamed
