"""Document fingerprints that stay close when a text is edited: a randomised edit embedding.

A pointer walks over the text. In each step it writes the character under it
and then advances or not, as a table of random bits shared by all texts
decides from the step and the character. Texts at a small edit distance soon
walk in step again after each edit, so their embeddings differ in few places.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache, partial
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from quarterlens.llm.components import connected_components
from quarterlens.llm.scratch import stored

SYMBOLS = 128
BAND = 4
LIKENESS = 0.6
# Near copies among all documents are alike in this share of symbols, so they differ in at most FAR.
NEAR = 0.8
FAR = int((1 - NEAR) * SYMBOLS)
PIECE_ROWS = 1 << 15
PERIOD = 4096
CHUNK = 64
BLOCK_CHARS = 1 << 22
LAST_STEP = 1 << 40


@cache
def _shared() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The random bits; each symbol's sampled steps; all sampled steps in order.

    A symbol shows the step with the smallest random number among those that a
    walk makes. As walks of similar lengths mostly agree on it, texts need not be equally
    long. A smallest number at step s is next beaten at step s / u, with u uniform.
    """
    draw = np.random.default_rng(20)
    advance = draw.integers(0, 2, (PERIOD, 256)).astype(np.uint8)
    advance[:, 0] = 0  # 0 stands after the text's end
    samples = np.full((SYMBOLS, 80), LAST_STEP, np.int64)
    for row in samples:
        step = 0
        for i in range(len(row)):
            row[i] = step
            step = int((step + 1) / draw.random())
            if step >= LAST_STEP:
                break
    return advance, samples, np.unique(samples)


def embed(texts: list[str]) -> np.ndarray:
    """The sampled symbols of each text's walk, ``SYMBOLS`` numbers from 0 to 15 a text."""
    advance, samples, sampled = _shared()
    lengths = np.array([len(t) for t in texts], np.int64)
    codes = np.frombuffer("".join(t + "\0\0" for t in texts).encode("utf-32-le"), np.uint32)
    letters = (codes % 255 + 1).astype(np.uint8)
    starts = np.cumsum(lengths + 2) - lengths - 2
    ends = starts + lengths
    letters[ends] = letters[ends + 1] = 0
    # What is written: a four-bit hash of the character under the pointer and the next one.
    pairs = (codes[:-1] * np.uint32(0x9E3779B1) + codes[1:] * np.uint32(0x85EBCA77)) * np.uint32(0xC2B2AE3D)
    written = np.append(pairs >> np.uint32(28), 0).astype(np.uint8)
    out = np.zeros((len(texts), SYMBOLS), np.uint8)
    active, at = np.arange(len(texts)), starts.copy()
    seen = np.zeros((256, len(texts)), np.uint8)
    step = column = 0
    while len(active):
        for step in range(step, step + CHUNK):
            if step == sampled[column]:
                if column == len(seen):
                    seen = np.concatenate((seen, np.zeros_like(seen)))
                seen[column, :len(at)] = written[at]
                column += 1
            at += advance[step % PERIOD].take(letters.take(at))
        step += 1
        done = at >= ends[active]
        if done.any():
            last = samples[np.arange(SYMBOLS), (samples < step).sum(axis=1) - 1]
            rows = seen[np.searchsorted(sampled, last)]
            out[active[done]] = rows[:, :len(at)][:, done].T
            keep = np.flatnonzero(~done)
            seen = seen[:, keep]
            active, at = active[keep], at[keep]
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal symbols, row by row."""
    return (a == b).mean(axis=1)


def same_band(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether two fingerprints would meet in an index of bands of ``BAND`` symbols."""
    return (a == b).reshape(len(a), -1, BAND).all(axis=2).any(axis=1)


def _text(symbols: np.ndarray) -> list[str]:
    return [row.tobytes().hex()[1::2] for row in symbols]


def edited(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as many first characters of ``following``."""
    cut = len(text) // 4
    return text[:len(text) - cut] + following[:cut]


def _pair_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprint sorted rows (part, last, doc_id, text), each with its successor in the part."""
    carried: list[tuple] = []
    for batch in batches:
        rows = carried + list(zip(*(c.to_pylist() for c in batch.columns)))
        lo = 0
        while lo < len(rows) - 1:
            hi, chars = lo + 1, len(rows[lo][3])
            while hi < len(rows) and (hi == lo + 1 or chars < BLOCK_CHARS):
                chars += len(rows[hi][3])
                hi += 1
            yield _compare(rows[lo:hi])
            lo = hi - 1
        carried = rows[-1:]


def _compare(rows: list[tuple]) -> pa.RecordBatch:
    own = [i for i in range(len(rows) - 1) if not rows[i][1] and rows[i][0] == rows[i + 1][0]]
    texts = [r[3] for r in rows]
    changed = [edited(texts[i], texts[i + 1]) for i in own]
    prints = embed(texts + changed)
    here, after, new = prints[own], prints[[i + 1 for i in own]], prints[len(texts):]
    near = likeness(here, new)
    return pa.RecordBatch.from_arrays([
        pa.array([rows[i][2] for i in own], pa.int64()), pa.array([len(texts[i]) for i in own], pa.int64()),
        pa.array([hashlib.sha256(t.encode()).hexdigest() for t in changed], pa.string()),
        pa.array(_text(here), pa.string()), pa.array(_text(new), pa.string()),
        pa.array(near, pa.float64()), pa.array(likeness(here, after), pa.float64()),
        pa.array(same_band(here, new) & (near >= LIKENESS), pa.bool_())],
        names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited",
               "near_next", "edit_found"])


def _fingerprint_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [t or "" for t in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_text(embed(texts)), pa.string())],
                                         names=["doc_id", "fingerprint"])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint) of every row: ``SYMBOLS`` hex digits; a null text counts as an empty one."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        _fingerprint_batches, "doc_id long, fingerprint string")


def _planes(symbols: np.ndarray) -> np.ndarray:
    """Bit by bit of the symbols: (bit of 4, half of the symbols, row), 64 symbols a number."""
    bits = np.unpackbits(symbols, axis=1).reshape(len(symbols), SYMBOLS, 4)
    packed = np.ascontiguousarray(np.packbits(bits.transpose(2, 0, 1), axis=2))
    return np.ascontiguousarray(packed.view(np.uint64).transpose(0, 2, 1))


def _differing(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """In how many symbols each row of one half differs."""
    differ = a[0] ^ b[0]
    for one, other in zip(a[1:], b[1:]):
        differ |= one ^ other
    return np.bitwise_count(differ)


def _join(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels (each the smallest row of its class) after the classes of each a and b became one."""
    while (label[a] != label[b]).any():
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, np.maximum(label[a], label[b]), low)
        while (label[label] != label).any():
            label = label[label]
    return label


def connect(groups: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows that link all alike rows of each group, a run of equal ``groups``.

    Every two rows of a group are compared, until links join the whole group:
    each row with the next one, then with the one after that, and so on.
    """
    starts = np.concatenate(([0], np.flatnonzero(np.diff(groups)) + 1))
    ends = np.append(starts[1:], len(groups))
    (first, second), label = _planes(symbols).transpose(1, 0, 2), np.arange(len(groups))
    found, ahead, live = [(label[:0], label[:0])], 1, np.flatnonzero(ends - starts > 1)
    while len(live):
        lo, hi = starts[live[0]], ends[live[-1]]
        differ = _differing(first[:, lo:hi - ahead], first[:, lo + ahead:hi])
        a = np.flatnonzero(differ <= FAR) + lo
        a = a[(groups[a] == groups[a + ahead]) & (label[a] != label[a + ahead])]
        a = a[differ[a - lo] + _differing(second[:, a], second[:, a + ahead]) <= FAR]
        if len(a):
            found.append((a, a + ahead))
            label = _join(label, a, a + ahead)
            live = live[np.maximum.reduceat(label, starts)[live] != starts[live]]
        ahead += 1
        live = live[ends[live] - starts[live] > ahead]
    return tuple(np.concatenate(side) for side in zip(*found))


def _rows(u: np.ndarray, v: np.ndarray | None, **cut: pa.Array) -> pa.RecordBatch:
    columns = {"u": pa.array(u, pa.int64()), "v": pa.nulls(len(u), pa.int64()) if v is None else pa.array(v, pa.int64())}
    for name, kind in (("band", pa.int64()), ("piece", pa.int64()), ("symbols", pa.binary())):
        columns[name] = cut.get(name, pa.nulls(len(u), kind))
    return pa.RecordBatch.from_pydict(columns)


def _link_bands(batches: Iterator[pa.RecordBatch], piece_rows: int | None) -> Iterator[pa.RecordBatch]:
    """Links within sorted rows (band, id, symbols), and the members of bands that are not whole here.

    Those are the first and last band, which can go on in another task, and
    bands of more than ``piece_rows`` rows, which are compared piece by piece. Without ``piece_rows``
    every band is taken as whole.
    """
    piece, before, held = TaskContext.get().partitionId() << 32, None, None
    for batch in chain(batches, [None]):
        if batch is not None:
            if not len(batch):
                continue
            rows = [batch.column(0).to_numpy(), batch.column(1).to_numpy(),
                    np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint8).reshape(len(batch), -1)]
            held = rows if held is None else [np.concatenate(both) for both in zip(held, rows)]
        if held is None:
            return
        bands, ids, symbols = held
        at = int(np.searchsorted(bands, bands[-1]))
        split = batch is None or (piece_rows is not None and len(bands) - at >= piece_rows)
        if split:
            at = len(bands)
        if not at:
            continue
        held = None if split else [side[at:] for side in held]
        bands, ids, symbols = bands[:at], ids[:at], symbols[:at]
        a, b = connect(bands, symbols)
        if len(a):
            yield _rows(ids[a], ids[b])
        if piece_rows is not None:
            opened = before is None or before == bands[0]
            cut = ((bands == bands[0]) & opened) | ((bands == bands[-1]) & split)
            # A band that ends with an earlier piece is whole here; one that starts a task may not be.
            if cut.any():
                yield _rows(ids[cut], None, band=pa.array(bands[cut]), piece=pa.array(np.full(cut.sum(), piece)),
                            symbols=pa.array([row.tobytes() for row in symbols[cut]], pa.binary()))
            piece += 1
        before = bands[-1]


def _near_links(distinct: DataFrame) -> DataFrame:
    """Links (u, v) that join all fingerprints (id, fingerprint) that are alike.

    Alike fingerprints differ in at most ``FAR`` symbols, so at least one of
    ``FAR + 1`` bands is equal in both. Rows are dealt by ranges of band and id; a band that is spread
    over tasks, or too large for one comparison, is cut into pieces, and each two of
    them are compared in a second step.
    """
    cuts = [i * SYMBOLS // (FAR + 1) for i in range(FAR + 2)]
    keys = F.array(*[F.xxhash64(F.lit(lo), F.substring("fingerprint", lo + 1, hi - lo)) for lo, hi in pairwise(cuts)])
    schema = "u long, v long, band long, piece long, symbols binary"
    members = distinct.select(F.explode(keys).alias("band"), "id", F.unhex("fingerprint").alias("symbols"))
    found = stored(members.repartitionByRange("band", "id").sortWithinPartitions("band", "id")
                   .mapInArrow(partial(_link_bands, piece_rows=PIECE_ROWS), schema), "band-links")
    cut = found.where("v is null").select("band", "piece", F.col("u").alias("id"), "symbols")
    pieces = cut.select("band", "piece").distinct()
    others = pieces.select("band", F.col("piece").alias("other"))
    both = F.xxhash64("band", F.least("piece", "other"), F.greatest("piece", "other"))
    across = (cut.join(pieces.join(others, "band").where("piece != other"), ["band", "piece"])
              .select(both.alias("band"), "id", "symbols")
              .repartition("band").sortWithinPartitions("band", "id")
              .mapInArrow(partial(_link_bands, piece_rows=None), schema))
    return found.unionByName(across).where("v is not null").select("u", "v")


def near_copies(prints: DataFrame) -> DataFrame:
    """The rows of ``prints`` (doc_id, fingerprint, ...) with ``class_id``, the smallest id of their class.

    A class joins all documents over fingerprints that are alike in ``NEAR`` of
    their symbols. Equal fingerprints are one member of the index, so copies cost no
    more than a single text. Rows without an id take the class of their
    fingerprint, which is null if no row with an id has it.
    """
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    found = connected_components(_near_links(distinct.where("id is not null")))
    classes = (distinct.join(found, F.col("id") == F.col("node"), "left")
               .select("fingerprint", F.coalesce("component", "id").alias("class_id")))
    return prints.join(classes, "fingerprint")


def _part_of(bounds: np.ndarray):
    @pandas_udf("int")
    def part(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, ids.to_numpy(np.int64), side="right") - 1)
    return part


def edit_test(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every row and an edited form of its text, and compare the two.

    The edit takes characters from the next row by id; the first row follows
    the last. Rows are dealt by ranges of ids, and the first row of each range is also sent to
    the range before it. ``edit_found`` tells whether a search by bands
    would retrieve the edited text and its likeness would confirm it. Null texts
    count as empty, null ids come first, and rows with equal ids are in the order of their texts.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"),
                       F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))).alias("_key"))
    parts = 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = rows.agg(F.min("_key"), F.percentile_approx(
        "_key", [i / parts for i in range(1, parts)], 20 * parts)).first()
    bounds = np.unique(np.array([found[0], *(found[1] or [])] if found[0] is not None else [0], np.int64))
    part = _part_of(bounds)("_key")
    opens = F.element_at(F.lit(bounds.tolist()), F.col("_part") + 1) == F.col("_key")
    own = F.struct(F.col("_part").alias("part"), F.lit(False).alias("last"))
    before = F.struct(F.pmod(F.col("_part") - 1, F.lit(len(bounds))).alias("part"), F.lit(True).alias("last"))
    return (rows.withColumn("_part", part)
            .select("*", F.inline(F.when(opens, F.array(own, before)).otherwise(F.array(own))))
            .repartition("part").sortWithinPartitions("part", "last", "_key", "text")
            .select("part", "last", "doc_id", "text")
            .mapInArrow(_pair_batches, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                        "edited_fingerprint string, near_edited double, near_next double, edit_found boolean"))
