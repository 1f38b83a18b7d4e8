"""Neighbour search against brute force, with repeated vectors and rows without a direction."""

import numpy as np

from quarterlens.llm import neighbours


def test_nearest_vectors(spark):
    vectors = np.random.default_rng(3).normal(size=(400, 12)).astype(np.float32)
    vectors[100:130] = vectors[10]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1050, [0.0] * 12), (1100, [float("nan")] * 12), (1150, [None] * 12), (1200, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = neighbours.nearest(table, "id % 10 = 0").collect()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    near = np.round(unit @ unit.T, 12)
    np.fill_diagonal(near, -2)
    hits = [{r.vec_id for r in found if r.query_id == q} & set(np.lexsort((np.arange(400), -near[q]))[:5].tolist())
            for q in range(0, 400, 10)]
    assert len(found) == 200 and sum(map(len, hits)) >= 180
    assert [r.vec_id for r in sorted((r for r in found if r.query_id == 10), key=lambda r: r.rank)] == [
        100, 101, 102, 103, 104]


def test_few_or_no_vectors(spark):
    one = spark.createDataFrame([(0, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert neighbours.nearest(one, "id % 10 = 0").count() == 0
    assert neighbours.nearest(one.where("vec_id > 0"), "id % 10 = 0").count() == 0


def test_each_length_is_searched_by_itself(spark):
    draw = np.random.default_rng(5)
    rows = [(i, draw.normal(size=3 if i % 4 else 7).tolist()) for i in range(120)]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "id % 10 = 0").collect()
    units = {i: np.array(v) / np.linalg.norm(v) for i, v in rows}
    for query in range(0, 120, 10):
        alike = [i for i in units if i != query and len(units[i]) == len(units[query])]
        best = sorted(alike, key=lambda i: -units[i] @ units[query])[:5]
        assert [r.vec_id for r in sorted(found) if r.query_id == query] == best
