"""Approximate nearest neighbours: a neighbour graph by NN-descent, and greedy search in it.

The vectors are dealt into blocks of bounded size, each with a graph of its
own. Only ids and links travel between the passes, with one copy of each
block's vectors; every query is searched in all blocks and the best results win.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarterlens.llm.scratch import stored

BLOCK = 8192
DEGREE = 16
# Nodes of a first cell, in which all are compared, and the number of ways to cut a block into cells.
CELL = 256
CUTS = 2
# The passes end when one adds less than this share to the graph's total nearness.
SETTLED = 0.02
# A walk ends when its so many best nodes have been opened.
DECIDING = 96
STARTS = 32
# Single precision leaves an error below this in a cosine of two unit vectors.
ROUNDING = 1e-5
LINKS = "block int, node long, other long, near float"


def usable_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) without rows that have no direction.

    Left out: null ids and vectors, zero vectors and those with a null or non-finite component.
    """
    vectors = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    good = vectors.where("id is not null and vector is not null").where(
        ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    return good.where(F.exists("vector", lambda x: x != 0))


def _dot(a, b):
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")),
                       F.lit(0.0), lambda s, x: s + x)


def cosine(a, b):
    """Cosine of two columns of number arrays, in double precision."""
    return _dot(a, b) / (F.sqrt(_dot(a, a)) * F.sqrt(_dot(b, b)))


def _units(vectors: pa.ChunkedArray) -> np.ndarray:
    """The vectors as rows of length 1; scaled first, so that no square over- or underflows."""
    flat = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return (rows / np.linalg.norm(rows, axis=1, keepdims=True)).astype(np.float32)


class Links:
    """The ``DEGREE`` nearest partners found so far of every node of a block, by place in the block."""

    def __init__(self, units: np.ndarray):
        self.units = units
        self.other = np.full((len(units), DEGREE), -1)
        self.near = np.full((len(units), DEGREE), -2, np.float32)
        self.waiting: list[tuple[np.ndarray, ...]] = []

    def compare(self, members: np.ndarray) -> None:
        """Introduce all ``members`` to each other."""
        near = self.units[members] @ self.units[members].T
        np.fill_diagonal(near, -2)
        a, b = np.nonzero(near > self.near[members].min(axis=1)[:, None])
        self.waiting.append((members[a], members[b], near[a, b]))
        if sum(len(w[0]) for w in self.waiting) > 1 << 19:
            self.settle()

    def settle(self) -> None:
        """Keep the nearest of old and new partners; ties go to the smaller one."""
        own = np.nonzero(self.other >= 0)
        node, other, near = map(np.concatenate, zip(*self.waiting, (own[0], self.other[own], self.near[own])))
        _, first = np.unique(node * len(self.units) + other, return_index=True)
        node, other, near = node[first], other[first], near[first]
        order = np.lexsort((other, -near, node))
        node, other, near = node[order], other[order], near[order]
        place = np.arange(len(node)) - np.searchsorted(node, node)
        keep = place < DEGREE
        self.other[node[keep], place[keep]] = other[keep]
        self.near[node[keep], place[keep]] = near[keep]
        self.waiting = []

    def table(self, block: int, ids: np.ndarray) -> pa.Table:
        self.settle()
        node, place = np.nonzero(self.other >= 0)
        return pa.table({"block": pa.array(np.full(len(node), block, np.int32)), "node": ids[node],
                         "other": ids[self.other[node, place]], "near": self.near[node, place]})


def _sorted(nodes: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    nodes = nodes.sort_by("id")
    return nodes["id"].to_numpy(), _units(nodes["vector"])


def _first_links(key: tuple, nodes: pa.Table) -> pa.Table:
    """Links within cells: nodes on the same sides of random planes."""
    ids, units = _sorted(nodes)
    links, draw = Links(units), np.random.default_rng(7)
    planes = max(0, int(np.ceil(np.log2(len(ids) / CELL))))
    for _ in range(CUTS):
        side = (units @ draw.normal(size=(units.shape[1], planes)) > 0) @ (1 << np.arange(planes))
        order = np.argsort(side, kind="stable")
        for cell in np.array_split(order, -(-len(ids) // CELL)):
            links.compare(cell)
    return links.table(key[0].as_py(), ids)


def _introduce(key: tuple, nodes: pa.Table, pivots: pa.Table) -> pa.Table:
    """Compare the partners of every pivot, and the pivot, with each other."""
    ids, units = _sorted(nodes)
    links = Links(units)
    members = pivots["members"].combine_chunks()
    places = np.searchsorted(ids, members.flatten().to_numpy())
    ends = np.cumsum(members.value_lengths().to_numpy())
    for own in np.split(places, ends[:-1]):
        links.compare(own)
    return links.table(key[0].as_py(), ids)


def neighbour_graph(nodes: DataFrame, blocks: int) -> DataFrame:
    """(block, node, other, near): about ``DEGREE`` nearest partners of every row (block, id, vector).

    The first links come from small cells. Then a join brings together each node's partners, in
    both directions, and introduces them to each other, so that neighbours of neighbours become
    neighbours. This repeats until the graph hardly improves.
    """
    graph = stored(_dealt(nodes, blocks).groupBy("block").applyInArrow(_first_links, LINKS), "graph")
    total = graph.agg(F.sum("near")).first()[0] or 0.0
    while True:
        partners = graph.select("block", F.col("node").alias("pivot"), F.array("node", "other").alias("pair")).unionByName(
            graph.select("block", F.col("other").alias("pivot"), F.array("node", "other").alias("pair")))
        # A pivot has at most as many partners as its block has nodes.
        pivots = (partners.select("block", "pivot", F.explode("pair").alias("id"))
                  .groupBy("block", "pivot").agg(F.collect_set("id").alias("members")))
        graph = stored(_dealt(nodes, blocks).groupBy("block").cogroup(
            _dealt(pivots.select("block", "members"), blocks).groupBy("block")).applyInArrow(_introduce, LINKS), "graph")
        before, total = total, graph.agg(F.sum("near")).first()[0] or 0.0
        if total - before <= SETTLED * abs(total):
            return graph


def _dealt(rows: DataFrame, blocks: int) -> DataFrame:
    """Rows by block, over enough partitions that few blocks share one."""
    return rows.repartition(4 * blocks, "block")


def walk(units: np.ndarray, partners: list[np.ndarray], query: np.ndarray, starts: np.ndarray,
         count: int) -> tuple[np.ndarray, np.ndarray]:
    """The nearest nodes that a greedy walk finds, at least ``count`` of them if there are, and their nearness."""
    seen, opened = np.zeros(len(units), bool), np.zeros(len(units), bool)
    seen[starts] = True
    pool, near = starts, units[starts] @ query
    while True:
        best = np.argsort(-near, kind="stable")[:max(DECIDING, count)]
        pool, near = pool[best], near[best]
        closed = pool[~opened[pool]]
        if not len(closed):
            border = near[min(count, len(near)) - 1] - ROUNDING
            return pool[near >= border], near[near >= border]
        opened[closed] = True
        reached = np.concatenate([partners[i] for i in closed])
        reached = np.unique(reached[~seen[reached]])
        seen[reached] = True
        pool, near = np.concatenate((pool, reached)), np.concatenate((near, units[reached] @ query))


def both_ways(node: np.ndarray, other: np.ndarray, size: int) -> list[np.ndarray]:
    """Each node's partners over links in either direction."""
    start, end = np.concatenate((node, other)), np.concatenate((other, node))
    order = np.argsort(start, kind="stable")
    return np.split(end[order], np.searchsorted(start[order], np.arange(1, size)))


def _search(key: tuple, nodes: pa.Table, links: pa.Table, count: int) -> pa.Table:
    """Walk through one block for every query; those come as rows of ``nodes`` that are marked as asked."""
    asked = nodes.filter(nodes["asked"])
    ids, units = _sorted(nodes.filter(pa.compute.invert(nodes["asked"])))
    out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.float32))]
    if len(asked) and len(ids):
        partners = both_ways(*(np.searchsorted(ids, links[c].to_numpy()) for c in ("node", "other")), len(ids))
        starts = np.unique(np.linspace(0, len(ids) - 1, STARTS).astype(np.int64))
        for query, unit in zip(asked["id"].to_numpy(), _units(asked["vector"])):
            found, near = walk(units, partners, unit, starts, count)
            out.append((np.full(len(found), query), ids[found], near))
    return pa.table(dict(zip(("node", "other", "near"), map(np.concatenate, zip(*out)))))


def greedy_search(graph: DataFrame, nodes: DataFrame, asked: DataFrame, blocks: int, count: int) -> DataFrame:
    """(node, other, near): the ``count`` nearest nodes, and ties, that greedy walks find for each row of ``asked``.

    Each is searched in its own blocks, ``first`` to ``last``.
    """
    everywhere = asked.select(F.explode(F.sequence("first", "last")).alias("block"), "id", "vector",
                              F.lit(True).alias("asked"))
    rows = nodes.select("block", "id", "vector", F.lit(False).alias("asked")).unionByName(everywhere)
    found = _dealt(rows, blocks).groupBy("block").cogroup(
        _dealt(graph.select("block", "node", "other"), blocks).groupBy("block")).applyInArrow(
        lambda key, left, right: _search(key, left, right, count), "node long, other long, near float")
    best = Window.partitionBy("node").orderBy(F.desc("near"), "other")
    placed = found.withColumn("_place", F.row_number().over(best))
    border = F.min(F.when(F.col("_place") <= count, F.col("near"))).over(Window.partitionBy("node"))
    return placed.withColumn("_border", border).where(F.col("near") >= F.col("_border") - ROUNDING).select(
        "node", "other", "near")


def nearest(rows: DataFrame, is_query, count: int = 5, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``count`` nearest other rows found for each query row.

    ``is_query`` is a condition on ``id``. The score is the cosine in double
    precision; ties go to the smaller id. Rows without a direction take no
    part (see ``usable_vectors``), and an id that repeats counts once. Vectors are compared with those of
    their own length only, as others have no cosine. Rows with the same vector are one node of
    the graph, for which the ``count + 1`` smallest ids stand: no more can be among the nearest.
    """
    vectors = stored(usable_vectors(rows, id_col, vector_col).withColumn(
        "same", F.struct(F.size("vector").alias("length"), F.xxhash64("vector"), F.xxhash64("vector", F.lit(1)))), "vectors")
    known = vectors.groupBy("id").agg(F.min("same").alias("same"))
    first = Window.partitionBy("same").orderBy("id").rowsBetween(Window.unboundedPreceding, 0)
    members = stored(known.withColumn("place", F.row_number().over(first)).withColumn("node", F.first("id").over(first))
                     .where(F.col("place") <= count + 1), "members")
    heads = members.where("place = 1").select("id", "same")
    own = F.ceil(F.count(F.lit(1)) / BLOCK).cast("int")
    last = F.sum("own").over(Window.orderBy("length")).cast("int") - 1  # one row a length
    spans = stored(heads.groupBy("same.length").agg(own.alias("own")).select(
        "length", "own", (last - F.col("own") + 1).alias("first"), last.alias("last")), "spans")
    blocks = (spans.agg(F.max("last")).first()[0] or 0) + 1
    nodes = stored(vectors.join(heads, ["id", "same"], "left_semi").dropDuplicates(["id"])
                   .withColumn("length", F.size("vector")).join(spans, "length").select(
        (F.col("first") + F.pmod(F.xxhash64("id"), "own")).cast("int").alias("block"), "id", "vector", "first", "last"), "nodes")
    queries = stored(known.where(is_query).join(heads.withColumnRenamed("id", "node"), "same")
                     .select(F.col("id").alias("query_id"), "node"), "queries")
    asked = nodes.join(queries.select(F.col("node").alias("id")).distinct(), "id", "left_semi")
    found = stored(greedy_search(neighbour_graph(nodes.select("block", "id", "vector"), blocks), nodes, asked, blocks, count + 1), "found")
    head = nodes.select("id", "vector")
    scored = stored(found.join(head.toDF("node", "_own"), "node").join(head.toDF("other", "_there"), "other")
                    .select("node", "other", cosine(F.col("_own"), F.col("_there")).alias("score")), "scores")
    pairs = (queries.join(scored, "node")
             .join(members.select(F.col("node").alias("other"), F.col("id").alias("vec_id")), "other")
             .where("query_id != vec_id"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (pairs.withColumn("rank", rank).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))
