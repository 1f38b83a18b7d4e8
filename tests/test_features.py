"""Feature windows: hand-built cases with known answers, SQL equivalence, and laws."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarterlens.operators import features as fx
from quarterlens.plans import features as pf
from quarterlens.sources import schemas
from tests.conftest import assert_same_rows, duck

N = None

# period, sales, eps, margin, debt | target, yoy, qoq, margin filled, debt filled.
# 2021-12-31 is missing on purpose; zero and negative EPS test the signs.
AAA = [
    ("2020-03-31", 10, 1, N, 0.5, 1, N, N, N, 0.5),
    ("2020-06-30", 11, 2, 0.1, N, -1, N, 1, 0.1, 0.5),
    ("2020-09-30", 0, 0, 0.3, N, N, N, -1, 0.3, 0.5),
    ("2020-12-31", 12, -1, N, N, -0.5, N, N, 0.2, 0.5),
    ("2021-03-31", 15, -0.5, N, N, -3, 0.5, -0.5, 0.2, 0.5),
    ("2021-06-30", 22, 1, 0.5, N, 0.5, 1, -3, 0.5, N),
    ("2021-09-30", 14, 1.5, N, 0.7, 1, N, 0.5, 0.4, 0.7),
    ("2022-03-31", 18, 3, 0.2, N, N, N, N, 0.2, 0.7),
    ("2022-06-30", N, N, N, 0.9, N, N, N, 0.35, 0.9),
    ("2022-09-30", 20, 2, 0.4, N, N, N, N, 0.4, 0.8),
]

# Day-band edges: sales and EPS start at 1 and double every row.
BBB = [
    ("2020-01-01", N, N), ("2020-03-20", N, N), ("2020-06-08", 1, N), ("2020-09-16", 1, N),
    ("2020-12-26", N, 15), ("2021-03-04", N, N), ("2021-05-24", 1, 15), ("2021-10-01", N, 15),
    ("2022-01-11", N, N),
]


def _f(x):
    return None if x is None else float(x)


def _facts(spark, extra_annual=False):
    rows = []
    next_id = 1
    for p, s, e, m, d, *_ in AAA:
        rows.append((next_id, "AAA", dt.date.fromisoformat(p), "quarterly", _f(s), _f(e), _f(m), _f(d)))
        next_id += 1
    for i, (p, _, _) in enumerate(BBB):
        v = float(2 ** i)
        rows.append((next_id, "BBB", dt.date.fromisoformat(p), "quarterly", v, v, 0.1, 0.2))
        next_id += 1
    if extra_annual:
        # An annual row on a quarter-end date must change nothing.
        rows.append((next_id, "AAA", dt.date(2020, 12, 31), "annual", 99.0, 99.0, 9.0, 9.0))
    return spark.createDataFrame(rows, schemas.FINANCIAL_METRICS)


@pytest.mark.parametrize("with_annual", [False, True])
def test_aaa_fixture(spark, with_annual):
    got = fx.feature_table(_facts(spark, with_annual)).where("symbol = 'AAA'").orderBy("period")
    got = got.toPandas()
    assert len(got) == len(AAA)
    for row, expected in zip(got.itertuples(), AAA):
        p, _, eps, _, _, target, yoy, qoq, margin, debt = expected
        assert row.period.isoformat() == p
        for value, want in [(row.current_eps, eps), (row.target_eps_growth, target),
                            (row.sales_growth_yoy, yoy), (row.eps_momentum_qoq, qoq),
                            (row.net_margin, margin), (row.total_debt_to_equity, debt)]:
            if want is None:
                assert pd.isna(value), (p, value)
            else:
                assert value == pytest.approx(want, abs=1e-9), (p, value, want)


def test_aaa_selections(spark):
    features = fx.feature_table(_facts(spark)).where("symbol = 'AAA'")
    ready = [r.period.isoformat() for r in fx.model_ready(features).collect()]
    assert ready == ["2021-03-31", "2021-06-30"]
    complete = [r.period.isoformat() for r in fx.complete_rows(features).collect()]
    assert complete == ["2021-03-31"]


def test_bbb_day_bands(spark):
    got = fx.feature_table(_facts(spark)).where("symbol = 'BBB'").orderBy("period").collect()
    for row, (p, qoq, yoy) in zip(got, BBB):
        assert row.period.isoformat() == p
        assert row.eps_momentum_qoq == (None if qoq is None else pytest.approx(qoq))
        assert row.sales_growth_yoy == (None if yoy is None else pytest.approx(yoy))


def test_symbols_and_order_do_not_matter(spark, sf001):
    facts = pf.facts(spark, sf001)
    full = fx.feature_table(facts)
    shuffled = fx.feature_table(facts.repartition(7, F.rand(seed=3)))
    some = ["ZQVTK", "ANBN"]
    alone = fx.feature_table(facts.where(F.col("symbol").isin(some)))
    keys = ["symbol", "period"]
    assert_same_rows(shuffled.toPandas(), full.toPandas(), keys)
    assert_same_rows(alone.toPandas(), full.where(F.col("symbol").isin(some)).toPandas(), keys)


def test_later_rows_change_no_earlier_values(spark, sf001):
    facts = pf.facts(spark, sf001).where("symbol = 'ZQVTK' AND period_type = 'quarterly'")
    cut = sorted(r.period for r in facts.select("period").collect())[40]
    before = fx.feature_table(facts.where(F.col("period") <= cut)).toPandas()
    after = fx.feature_table(facts).where(F.col("period") < cut).toPandas()
    before = before[before.period < cut]
    # Only the row before the cut may differ, and only in its target.
    last = before.period.max()
    assert_same_rows(after[after.period < last], before[before.period < last], ["period"])


SQL_CASES = [
    (pf.preprocessed_view, pf.PREPROCESSED_SQL, ["symbol", "period"], False),
    (pf.eps_growth_target, pf.EPS_TARGET_SQL, ["symbol", "period"], False),
    (pf.sales_growth_yoy, pf.SALES_YOY_SQL, ["symbol", "period"], False),
    (pf.eps_momentum_qoq, pf.EPS_QOQ_SQL, ["symbol", "period"], False),
    (pf.feature_views, pf.FEATURES_SQL, ["symbol", "period"], False),
    (pf.model_ready, pf.MODEL_READY_SQL, ["period", "symbol"], True),
    (pf.feature_preview, pf.FEATURE_PREVIEW_SQL, ["period", "symbol"], True),
    (pf.symbol_history, pf.SYMBOL_HISTORY_SQL, ["period"], True),
    (pf.complete_cases, pf.COMPLETE_CASES_SQL, ["symbol", "period"], False),
    (pf.clean_tail, pf.CLEAN_TAIL_SQL, ["symbol", "period"], False),
    (pf.target_series, pf.TARGET_SERIES_SQL, ["symbol", "period"], False),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql,keys,ordered", SQL_CASES,
                         ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_sql(spark, data_root, tables, query, sql, keys, ordered):
    tables_dir = f"{data_root}/{tables}"
    got = query(spark, tables_dir).toPandas()
    want = duck(tables_dir, sql)
    assert_same_rows(got, want, keys, ordered=ordered)


def test_views_are_published(spark, sf001):
    pf.feature_views(spark, sf001)
    n = spark.sql("SELECT COUNT(*) AS n FROM v_model_features").first().n
    m = spark.sql("SELECT COUNT(*) AS n FROM v_preprocessed_data").first().n
    assert n == m > 0


def test_company_history_matches_pandas(spark, data_root):
    from quarterlens.plans import links
    d = f"{data_root}/odd"
    got = links.company_history(spark, d).toPandas()
    companies = pd.read_parquet(f"{d}/companies.parquet")
    facts = pd.read_parquet(f"{d}/financial_metrics.parquet")
    assert sorted(got.symbol) == sorted(companies.symbol)
    for row in got.itertuples():
        mine = facts[facts.symbol == row.symbol].sort_values(["period", "period_type"])
        assert [(h["period"], h["period_type"]) for h in row.history] == \
            [(p.date() if hasattr(p, "date") else p, t) for p, t in zip(mine.period,
                                                                        mine.period_type)]


def test_symbol_history_through_the_view(spark, sf001):
    pf.feature_views(spark, sf001)
    got = pf.symbol_history_from_view(spark, "ZQVTK")
    want = pf.symbol_history(spark, sf001)
    assert_same_rows(got.toPandas(), want.toPandas(), ["period"], ordered=True)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(symbol,ZQVTK)" in plan
    assert pf.symbol_history_from_view(spark, "NO-SUCH").count() == 0
