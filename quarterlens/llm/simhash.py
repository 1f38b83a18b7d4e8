"""SimHash fingerprints and near-duplicate groups through an index of fingerprint bytes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlens.llm.components import connected_components
from quarterlens.llm.scratch import stored

SEED = 42
BYTES = 8
LOW_BITS = np.uint64(0x0101010101010101)


def shingle_hashes(text: bytes, width: int) -> np.ndarray:
    """XXH64 of every ``width``-word shingle, repeats included; a shorter text is one shingle.

    A-Z are lower-cased; words end at ASCII white space only.
    """
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    count = max(1, len(words) - width + 1)
    shingles = (map(b" ".join, zip(*(words[i:] for i in range(width)))) if len(words) >= width
                else [b" ".join(words)])
    return np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, count)


def majority_bits(hashes: np.ndarray) -> int:
    """The 64-bit number whose bits are those set in over half of ``hashes`` (0 for none).

    Eight counters share one word, one in each byte, so sums run over at most
    255 hashes before they are widened.
    """
    if not len(hashes):
        return 0
    starts = np.arange(0, len(hashes), 255)
    out = 0
    for bit in range(8):
        packed = np.add.reduceat((hashes >> np.uint64(bit)) & LOW_BITS, starts)
        counts = packed.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
        for byte in np.flatnonzero(2 * counts > len(hashes)):
            out |= 1 << (8 * int(byte) + bit)
    return out


def _fingerprint_batches(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(1).cast(pa.binary())
        prints = np.fromiter((majority_bits(shingle_hashes(t.as_py() or b"", width)) for t in texts),
                             np.uint64, len(texts))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))],
                                         names=["doc_id", "bits"])


def fingerprints(docs: DataFrame, width: int = 3, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(doc_id, bits) of every row; a null text counts as an empty one and gives 0."""
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(partial(_fingerprint_batches, width=width), "doc_id long, bits long")


def _groups_in_posting(bits: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint the index of the first one it is linked with, directly or in steps.

    Rows are compared in blocks. A posting fixes all but ``max_bits`` bytes, so
    it holds at most 256 ** max_bits different fingerprints, however many documents there are.
    """
    label = np.arange(len(bits))
    while True:
        before = label.copy()
        for lo in range(0, len(bits), 256):
            near = np.bitwise_count(bits[lo:lo + 256, None] ^ bits[None, :]) <= max_bits
            label[lo:lo + 256] = np.where(near, label[None, :], len(bits)).min(axis=1)
        label = label[label]
        if (label == before).all():
            return label


def _link_batches(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members = batch.column(0)
        offsets = members.offsets.to_numpy()
        ids = members.values.field("id").to_numpy()
        bits = members.values.field("bits").to_numpy().view(np.uint64)
        u, v = [ids[:0]], [ids[:0]]
        for lo, hi in zip(offsets[:-1], offsets[1:]):
            root = _groups_in_posting(bits[lo:hi], max_bits)
            linked = np.flatnonzero(root != np.arange(hi - lo))
            u.append(ids[lo:hi][linked])
            v.append(ids[lo:hi][root[linked]])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(u)), pa.array(np.concatenate(v))],
                                         names=["u", "v"])


def near_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (u, v) that join all different fingerprints at most ``max_bits`` bits apart.

    Such a pair agrees in at least 8 - max_bits bytes at the same positions.
    The inverted index is keyed by that many positional bytes at once, so two
    fingerprints meet in a posting exactly if they reach this minimum count of
    shared bytes; the bit distance is then verified. Each posting returns one
    link per member and not all pairs. ``prints`` has one row (id, bits) per
    different fingerprint.
    """
    masks = []
    for free in combinations(range(BYTES), max_bits):
        mask = (1 << 64) - 1
        for byte in free:
            mask &= ~(0xFF << (8 * byte))
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    keys = F.array(*[F.struct(F.lit(i).alias("index"), F.col("bits").bitwiseAND(F.lit(m)).alias("bytes"))
                     for i, m in enumerate(masks)])
    postings = (prints.select("id", "bits", F.explode(keys).alias("key"))
                .groupBy("key").agg(F.collect_list(F.struct("id", "bits")).alias("members"))
                .where("size(members) > 1").select("members"))
    return postings.mapInArrow(partial(_link_batches, max_bits=max_bits), "u long, v long")


def near_duplicate_groups(docs: DataFrame, width: int = 3, max_bits: int = 2,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``docs``.

    ``fingerprint`` is 16 lower-case hex digits; ``component_id`` is the
    smallest id among the documents reachable over links of at most
    ``max_bits`` differing bits. Equal fingerprints are linked once, through
    their smallest id, so large groups of copies cost no more than single
    documents. Null and empty texts share fingerprint 0. Rows with a null id
    get the component of their fingerprint if another row with an id has it, else null.
    """
    prints = stored(fingerprints(docs, width, id_col, text_col), "fingerprints")
    distinct = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    found = connected_components(near_links(distinct.where("id is not null"), max_bits))
    groups = (distinct.join(found, F.col("id") == F.col("node"), "left")
              .select("bits", F.coalesce("component", "id").alias("component_id")))
    return prints.join(groups, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")
