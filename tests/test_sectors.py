"""Exact medians of spread groups, and sector trends against SQL."""

from __future__ import annotations

import random
import statistics

import pytest

from quarterlens.operators.medians import exact_medians
from quarterlens.plans import links
from tests.conftest import assert_same_rows, duck


def test_medians_of_a_hot_group_and_ties(spark, store):
    rng = random.Random(4)
    rows = [("hot", rng.choice([0.0, 0.0, rng.random()])) for _ in range(3001)] + [("two", 1.0), ("two", 2.0), ("one", 7.0)]
    rows += [(k, rng.random()) for k in "abcdef" for _ in range(rng.randint(1, 9))] + [("one", None), ("none", None)]
    found = {r.k: r["median"] for r in exact_medians(spark.createDataFrame(rows, "k string, v double"), ["k"], "v", store).collect()}
    groups = {k: [v for g, v in rows if g == k and v is not None] for k, _ in rows}
    assert found == {k: pytest.approx(statistics.median(v)) for k, v in groups.items() if v}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_sector_trends_equal_sql(spark, data_root, tables):
    d = f"{data_root}/{tables}"
    got, want = links.sector_trends(spark, d).toPandas(), duck(d, links.SECTOR_TRENDS_SQL)
    assert_same_rows(got, want, ["sector", "quarter_start"])
