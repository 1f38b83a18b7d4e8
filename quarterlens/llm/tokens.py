"""Token counts of text sections from one encoding of the whole document."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LINE = r"[^\n]*\n|[^\n]+"
# Long white space, but for the last character if something follows. The split pattern makes this
# one word too, but looking ahead from so many characters exhausts its stack.
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{10000,}(?=[^\S\x1c-\x1f]|\Z)")


def default_ranks() -> str:
    """The multilingual rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Encoder:
    """Token ids of whole texts, however long their white space is."""

    def __init__(self, ranks: dict[bytes, int]):
        self.words, self.spaces = [
            tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
            for name, pattern in (("words", PATTERN), ("spaces", r"\s+"))]

    def encode(self, text: str) -> np.ndarray:
        found, done = [], 0
        for run in LONG_SPACE.finditer(text):
            found += [self.words.encode_to_numpy(text[done:run.start()], disallowed_special=()),
                      self.spaces.encode_to_numpy(run[0], disallowed_special=())]
            done = run.end()
        return np.concatenate([*found, self.words.encode_to_numpy(text[done:], disallowed_special=())])


@cache
def _encoder(key: str, ranks) -> tuple[Encoder, np.ndarray]:
    """The encoder and each token's length in bytes; built once in each Python process."""
    lengths = np.zeros(max(ranks.value.values()) + 1, np.int64)
    lengths[list(ranks.value.values())] = list(map(len, ranks.value))
    return Encoder(ranks.value), lengths


def attribute(ends: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Section of each token, given the tokens' end bytes and the sections' bounds from 0 to the end.

    A token that crosses a boundary belongs to the section that holds most of
    its bytes, on ties to the first of them.
    """
    starts = np.concatenate(([0], ends[:-1]))
    first = np.searchsorted(bounds, starts, side="right") - 1
    last = np.searchsorted(bounds, ends, side="left") - 1
    for i in np.flatnonzero(first != last):
        inside = np.arange(first[i], last[i] + 1)
        held = np.minimum(bounds[inside + 1], ends[i]) - np.maximum(bounds[inside], starts[i])
        first[i] = inside[held.argmax()]
    return first


def section_counts(text: str, encoder: Encoder, lengths: np.ndarray,
                   section: re.Pattern) -> tuple[np.ndarray, np.ndarray]:
    """Character bounds of the text's sections (one more than sections) and their token counts."""
    if not text:
        return np.zeros(1, np.int64), np.zeros(0, np.int64)
    cuts = {0, len(text), *(m.start() for m in section.finditer(text)), *(m.end() for m in section.finditer(text))}
    chars = np.array(sorted(cuts), np.int64)
    if text.isascii():
        bounds = chars
    else:
        data = np.frombuffer(text.encode(), np.uint8)
        bounds = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))[chars]
    ends = np.cumsum(lengths[encoder.encode(text)])
    return chars, np.bincount(attribute(ends, bounds), minlength=len(chars) - 1)


def _count_batches(batches: Iterator[pa.RecordBatch], ranks, section: str) -> Iterator[pa.RecordBatch]:
    encoder, lengths = _encoder("ranks", ranks)
    pattern = re.compile(section)
    for batch in batches:
        found = [section_counts(t.as_py() or "", encoder, lengths, pattern) for t in batch.column(1)]
        sizes = [len(n) for _, n in found]
        parts = pa.StructArray.from_arrays(
            [pa.array(np.concatenate([x for x in arrays] or [np.zeros(0)]).astype(np.int32))
             for arrays in ([c[:-1] for c, _ in found], [c[1:] for c, _ in found], [n for _, n in found])],
            ["start", "end", "tokens"])
        offsets = pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([int(n.sum()) for _, n in found], pa.int64()),
             pa.ListArray.from_arrays(offsets, parts)], names=["doc_id", "n_tokens", "sections"])


def count_tokens(docs: DataFrame, ranks_file: str | None = None, section: str = LINE,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_tokens, sections) of every row of ``docs``.

    Each match of the pattern ``section`` is one section, a line with its break
    by default, and so is each stretch between matches. ``sections`` lists
    them in order: character start and end, and tokens. The counts add up to
    ``n_tokens``, that of the whole text encoded at once, so they differ from
    counts of the sections encoded alone. Null and empty texts have no section.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_file or default_ranks()))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(partial(_count_batches, ranks=ranks, section=section),
                           "doc_id long, n_tokens long, sections array<struct<start: int, end: int, tokens: int>>")
