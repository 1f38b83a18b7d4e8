"""Properties of the feature windows on generated panels: the same answer as plain SQL."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import duckdb
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quarterlens.operators import features as fx
from quarterlens.plans.features import FEATURES_SQL
from quarterlens.sources import schemas
from tests.conftest import assert_same_rows

values = st.one_of(st.none(), st.sampled_from([0.0, -1.0, -0.5, 0.25, 1.0, 2.0, 3.5]))
steps = st.sampled_from([60, 85, 91, 92, 100, 120, 182, 365])


@st.composite
def panels(draw):
    rows = []
    next_id = 1
    for symbol in draw(st.lists(st.sampled_from(["A", "B", "C.L", "dd"]), min_size=1,
                                max_size=3, unique=True)):
        day = dt.date(2000, 3, 31)
        for _ in range(draw(st.integers(1, 14))):
            day += dt.timedelta(days=draw(steps))
            kind = draw(st.sampled_from(["quarterly"] * 5 + ["annual"]))
            rows.append((next_id, symbol, day, kind, draw(values), draw(values), draw(values),
                         draw(values)))
            next_id += 1
    return rows


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=panels())
def test_features_match_sql_on_generated_panels(spark, rows):
    facts = spark.createDataFrame(rows, schemas.FINANCIAL_METRICS)
    got = fx.feature_table(facts.repartition(3)).toPandas()
    pdf = pd.DataFrame(rows, columns=schemas.FINANCIAL_METRICS.fieldNames())
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "financial_metrics.parquet")
    pdf.to_parquet(path)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW financial_metrics AS SELECT * FROM read_parquet('{path}')")
    want = con.execute(FEATURES_SQL).df()
    assert_same_rows(got, want, ["symbol", "period"])


# Generated payloads; every value here is made up for the test.
periods = st.sampled_from(["2023-03-31", "2023-3-31", "2023-06-30", "2023-09-30", "2022-12-31",
                           "2024-2-29", "2023-12-31"])
odd_periods = st.sampled_from(["2024-02-30", "2023-03-31 00:00:00", "31/03/2023", ""])
scalars = st.one_of(st.none(), st.integers(-5, 5), st.sampled_from([1.5, -0.25, 1e-3, 2.0]),
                    st.sampled_from(["-", "1.5", True]))


def _point(period):
    return st.one_of(
        st.fixed_dictionaries({"period": period, "v": scalars}),
        st.fixed_dictionaries({"period": period}),
        st.fixed_dictionaries({"v": scalars}),
        st.just(7), st.just(None))


@st.composite
def bodies(draw):
    quarterly = {"eps": draw(st.lists(_point(periods), max_size=6))}
    for name in draw(st.lists(st.sampled_from(["salesPerShare", "netMargin",
                                               "totalDebtToEquity", "otherRatio"]),
                              unique=True)):
        quarterly[name] = draw(st.lists(_point(st.one_of(periods, odd_periods)), max_size=6))
    if draw(st.booleans()):
        quarterly["broken"] = draw(st.sampled_from([{}, 3, "x", None]))
    return {"series": {"quarterly": quarterly}, "metric": {}}


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(docs=st.lists(bodies(), min_size=1, max_size=4))
def test_decoding_matches_python_on_generated_payloads(spark, docs):
    import json

    from quarterlens.operators import keys
    from quarterlens.operators import payloads as pl
    from tests import brute_force as bf

    t0 = dt.datetime(2025, 1, 6)
    rows = [(i + 1, "S" if i % 2 else "T", "metric", 200, json.dumps(d),
             t0 + dt.timedelta(hours=len(docs) - i)) for i, d in enumerate(docs)]
    responses = spark.createDataFrame(rows, schemas.RESPONSES)
    raw = pd.DataFrame(rows, columns=schemas.RESPONSES.fieldNames())
    sections = pl.metric_sections(responses)
    got = pl.metric_points(sections).toPandas()
    want = pd.DataFrame(bf.metric_points(raw), columns=got.columns)
    got["pos"] = got["pos"].astype("int64")
    assert_same_rows(got, want, ["response_id", "metric", "pos"])
    got = keys.batch_facts(pl.payload_fact_rows(sections)).toPandas()
    want = pd.DataFrame(bf.batch_facts(raw), columns=got.columns)
    assert_same_rows(got, want, ["symbol", "period"])
