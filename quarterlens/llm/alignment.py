"""Alignment of two tokenizers' tokens on the same texts, and how often their ids meet.

Documents are encoded in blocks. A block lists each pair of ids that meet in it once, with the
number of its links, so a pair that is everywhere adds one row a block to the count over the
corpus. The counts return to each block, where they are summed by document.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterlens.llm.scratch import stored

SPACE = "▁"
# No token of a byte-level vocabulary spans the start of a white-space run; no piece that of a run of spaces.
BYTE_UNITS = re.compile(r"\s*\S+|\s+")
PIECE_UNITS = re.compile(" *[^ ]+| +")
MEMO_UNITS = 250_000
STEP_CHARS = 1 << 20
BLOCK_CHARS = 1 << 24


class Encoder:
    """Token ids of whole texts from the ids of their units, which are remembered up to a bound."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], units: re.Pattern, tokens: list[bytes]):
        self.encode_units, self.units, self.tokens = encode, units, tokens
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.memo: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        split = [self.units.findall(t) for t in texts]
        new = list(set().union(*split).difference(self.memo))
        if len(self.memo) + len(new) > MEMO_UNITS:
            self.memo, new = {}, list(set().union(*split))
        self.memo.update(zip(new, (np.array(ids, np.int32).tobytes() for ids in self.encode_units(new))))
        return [np.frombuffer(b"".join(map(self.memo.__getitem__, units)), np.int32) for units in split]

    def spells(self, ids: np.ndarray, text: bytes) -> bool:
        return b"".join(map(self.tokens.__getitem__, ids.tolist())) == text


def byte_level_encoder(model: str) -> Encoder:
    """A byte-level tokenizer from the JSON text of its file; special tokens are plain text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core
    from tokenizers import Tokenizer

    # Printable bytes are written as themselves, the others as the characters from 256 on, in order.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    value = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}
    tokenizer = Tokenizer.from_str(model)
    tokenizer.encode_special_tokens = True
    special = {t["id"] for t in json.loads(model)["added_tokens"]}
    tokens = [b""] * tokenizer.get_vocab_size()
    for text, i in tokenizer.get_vocab().items():
        tokens[i] = text.encode() if i in special else bytes(map(value.__getitem__, text))
    return Encoder(lambda units: [e.ids for e in tokenizer.encode_batch_fast(units, add_special_tokens=False)],
                   BYTE_UNITS, tokens)


def piece_encoder(model: bytes) -> Encoder:
    """A piece tokenizer from the content of its model file; it reads the first space as its own."""
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_proto=model)
    names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
    if any(SPACE in name.lstrip(SPACE) for name in names):
        raise ValueError("the model has pieces that span words")
    tokens = [bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace(SPACE, " ").encode()
              for i, name in enumerate(names)]
    lone = [pieces.piece_to_id(SPACE)]

    def encode(units: list[str]) -> list[list[int]]:
        return [lone if u == " " else ids
                for u, ids in zip(units, pieces.encode([u[1:] for u in units], num_threads=1))]

    return Encoder(encode, PIECE_UNITS, tokens)


@cache
def _encoders(models) -> tuple[Encoder, Encoder]:
    """Both encoders; built once in each Python process."""
    return byte_level_encoder(models.value[0]), piece_encoder(models.value[1])


def align(a_start: np.ndarray, a_end: np.ndarray, b_start: np.ndarray, b_end: np.ndarray
          ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(group of each A token, group of each B token, A and B token of each overlap).

    Each side's intervals are in order and don't overlap one another. A group
    ends where an interval starts at or after the end of all before it.
    """
    start, end = np.concatenate((a_start, b_start)), np.concatenate((a_end, b_end))
    order = np.lexsort((start,))
    reached = np.maximum.accumulate(end[order])
    group = np.empty(len(start), np.int64)
    group[order] = np.concatenate(([0], np.cumsum(start[order][1:] >= reached[:-1])))[:len(start)]
    first = np.searchsorted(b_end, a_start, side="right")
    met = np.searchsorted(b_start, a_end, side="left") - first
    a = np.repeat(np.arange(len(a_start)), met)
    b = np.arange(len(a)) - np.repeat(np.cumsum(met) - met - first, met)
    return group[:len(a_start)], group[len(a_start):], a, b


@cache
def _written(size: int) -> list[bytes]:
    """Each id in decimal, followed by each of the separators in turn."""
    return [b"%d%s" % (i, s) for i in range(size) for s in (b",", b"|", b";", b"")]


def _compare(texts: list[str | None], a: Encoder, b: Encoder) -> tuple[list[tuple], np.ndarray, np.ndarray]:
    """Per text (n_a, n_b, n_groups, n_links, sha256 of the groups); then each link's text and id pair."""
    spaced = [" " + t if t else "" for t in texts]
    empty = np.empty(0, np.int32)
    ids = []
    for text, x, y in zip(spaced, a.encode(spaced), b.encode(spaced)):
        data = text.encode()
        ids.append((x, y) if a.spells(x, data) and b.spells(y, data) else (empty, empty))
    sizes = np.array([(len(x), len(y)) for x, y in ids], np.int64).reshape(-1, 2)
    x, y = (np.concatenate([pair[side] for pair in ids] or [empty]) for side in (0, 1))
    x_end, y_end = np.cumsum(a.lengths[x]), np.cumsum(b.lengths[y])
    x_group, y_group, left, right = align(x_end - a.lengths[x], x_end, y_end - b.lengths[y], y_end)
    x_doc = np.repeat(np.arange(len(texts)), sizes[:, 0])
    n_links = np.bincount(x_doc[left], minlength=len(texts))
    opens = np.diff(x_group, prepend=-1) > 0
    n_groups = np.bincount(x_doc[opens], minlength=len(texts))
    # Write the groups in order: A before B in each, and after each token what separates it from the next.
    place = np.concatenate((2 * x_group, 2 * y_group + 1))
    order = np.argsort(place, kind="stable")
    place = place[order]
    step = np.diff(place, append=-1)
    separator = np.where(step == 0, 0, np.where((step == 1) & (place % 2 == 0), 1, 2))
    bounds = np.concatenate(([0], np.cumsum(sizes.sum(axis=1))))
    separator[bounds[1:][sizes.sum(axis=1) > 0] - 1] = 3
    written = _written(max(len(a.tokens), len(b.tokens)))
    parts = list(map(written.__getitem__, (4 * np.concatenate((x, y)).astype(np.int64)[order] + separator).tolist()))
    shas = [hashlib.sha256(b"".join(parts[lo:hi])).hexdigest() if lo < hi else ""
            for lo, hi in zip(bounds.tolist(), bounds[1:].tolist())]
    rows = list(zip(*sizes.T.tolist(), n_groups.tolist(), n_links.tolist(), shas))
    return rows, x_doc[left], x[left].astype(np.int64) * len(b.tokens) + y[right]


BLOCK_SCHEMA = ("block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
                "met array<int>, times array<int>, pair long, b_id int, n long")
ARROW_BLOCK = pa.schema([
    *[(c, pa.int64()) for c in ("block", "doc_id", "n_a", "n_b", "n_groups", "n_links")],
    ("groups_sha256", pa.string()), ("met", pa.list_(pa.int32())), ("times", pa.list_(pa.int32())),
    ("pair", pa.int64()), ("b_id", pa.int32()), ("n", pa.int64())])


def _rows(size: int, **columns) -> pa.RecordBatch:
    """A batch of the given columns, with nulls in all others."""
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type) for f in ARROW_BLOCK],
        schema=ARROW_BLOCK)


def _close(block: int, parts: list[tuple], n_b: int) -> Iterator[pa.RecordBatch]:
    """The rows of a block: its documents, then the id pairs that meet in it.

    A document lists its pairs by their place among the block's pairs in order.
    """
    pairs, place = np.unique(np.concatenate([p[2] for p in parts]), return_inverse=True)
    total, at = np.zeros(len(pairs), np.int64), 0
    for ids, rows, keys, times, sizes in parts:
        mine = place[at:at + len(keys)]
        at += len(keys)
        np.add.at(total, mine, times)
        offsets = pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32())
        n_a, n_b_tokens, n_groups, n_links, shas = zip(*rows)
        yield pa.RecordBatch.from_arrays(
            [pa.array([block] * len(ids), pa.int64()), pa.array(ids, pa.int64()),
             *[pa.array(c, pa.int64()) for c in (n_a, n_b_tokens, n_groups, n_links)], pa.array(shas, pa.string()),
             pa.ListArray.from_arrays(offsets, pa.array(mine, pa.int32())),
             pa.ListArray.from_arrays(offsets, pa.array(times, pa.int32())),
             *[pa.nulls(len(ids), t) for t in (pa.int64(), pa.int32(), pa.int64())]], schema=ARROW_BLOCK)
    yield _rows(len(pairs), block=np.full(len(pairs), block), pair=pairs, b_id=pairs % n_b, n=total)


def _steps(batches: Iterator[pa.RecordBatch], step_chars: int) -> Iterator[tuple[list, list[str | None]]]:
    """Ids and texts of a bounded number of characters at a time; one text may exceed the bound."""
    ids, texts, chars = [], [], 0
    for batch in batches:
        for i, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids.append(i)
            texts.append(text.as_py())
            chars += len(texts[-1] or "")
            if chars >= step_chars:
                yield ids, texts
                ids, texts, chars = [], [], 0
    if ids:
        yield ids, texts


def _align_batches(batches: Iterator[pa.RecordBatch], models, step_chars: int,
                   block_chars: int) -> Iterator[pa.RecordBatch]:
    a, b = _encoders(models)
    block, parts, chars = TaskContext.get().partitionId() << 32, [], 0
    for ids, texts in _steps(batches, step_chars):
        rows, doc, pair = _compare(texts, a, b)
        # Links of one document and pair are counted together.
        widest = len(a.tokens) * len(b.tokens)
        keys, times = np.unique(doc * widest + pair, return_counts=True)
        parts.append((ids, rows, keys % widest, times, np.bincount(keys // widest, minlength=len(ids))))
        chars += sum(len(t or "") for t in texts)
        if chars >= block_chars:
            yield from _close(block, parts, len(b.tokens))
            block, parts, chars = block + 1, [], 0
    if parts:
        yield from _close(block, parts, len(b.tokens))


RESULT_SCHEMA = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
                 "groups_sha256 string")


def _sum_counts(docs: pa.Table, pairs: pa.Table) -> pa.Table:
    """Each document's links with a best pair, and the sum of its links' counts."""
    pairs = pairs.sort_by("pair")
    total = pairs["total"].to_numpy()
    best = pairs["best"].to_numpy(zero_copy_only=False)
    met, times = docs["met"].combine_chunks(), docs["times"].combine_chunks()
    at, n = met.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
    bounds = np.concatenate(([0], np.cumsum(met.value_lengths().to_numpy())))

    def by_document(values: np.ndarray) -> pa.Array:
        return pa.array(np.diff(np.concatenate(([0], np.cumsum(values)))[bounds]), pa.int64())

    columns = {c: docs[c] for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links")}
    return pa.table(columns | {"n_best": by_document(n * best[at]), "count_sum": by_document(n * total[at]),
                               "groups_sha256": docs["groups_sha256"]})


def align_tokenizers(docs: DataFrame, byte_model: str | None = None, piece_model: str | None = None,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the tokens of a byte-level model (A) and a piece model (B) meet in every row of ``docs``.

    Both encode a space and the text. ``n_groups`` counts the shortest
    stretches that both cut alike, ``n_links`` the pairs of an A and a B token
    that share bytes. A pair of ids counts as often as it is linked in all
    documents: ``count_sum`` adds these counts over a text's links, and
    ``n_best`` is the number of links whose pair has the highest count of its B
    id. ``groups_sha256`` is the hash of the ids by group, ``a1,a2|b1;a3|b2``.

    Null and empty texts have zeros and an empty hash, and so does a text that
    the tokens of either model don't spell exactly, such as one with a literal
    U+2581. Rows are judged one by one, repeated ones too. A very long text is
    encoded whole in one task.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(byte_model or os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        a = file.read()
    with open(piece_model or os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        b = file.read()
    models = docs.sparkSession.sparkContext.broadcast((a, b))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    into_blocks = partial(_align_batches, models=models, step_chars=STEP_CHARS, block_chars=BLOCK_CHARS)
    blocks = stored(rows.mapInArrow(into_blocks, BLOCK_SCHEMA), "token-blocks")
    everywhere = F.sum("n").over(Window.partitionBy("pair")).alias("total")
    pairs = stored(blocks.where("pair is not null").select("block", "pair", "b_id", everywhere), "token-pairs")
    top = pairs.groupBy("b_id").agg(F.max("total").alias("top"))  # at most one row for each id of the vocabulary
    judged = pairs.join(F.broadcast(top), "b_id").select("block", "pair", "total", (F.col("total") == F.col("top")).alias("best"))
    texts = blocks.where("pair is null").drop("pair", "b_id", "n")
    return texts.groupBy("block").cogroup(judged.groupBy("block")).applyInArrow(_sum_counts, RESULT_SCHEMA)
