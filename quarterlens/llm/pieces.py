"""Subword encoding and decoding with a SentencePiece merge model, by a batched Viterbi pass."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
# A literal U+2581 must not read as a space: it takes this code, which no piece has, and so its bytes.
ESCAPED = 0x110000
BASE = np.uint64(0x9E3779B97F4A7C15)
# This fills up shorter units of a batch; no piece has it either.
PADDING = 0x110001
LATIN = "A-Za-zÀ-ɏ"
SPANS_UNITS = re.compile(rf"[ \t-\f]|[{LATIN}][^{LATIN}]|[^{LATIN}][{LATIN}]")
# Longer units are encoded in windows of twice this length. Many small numbers divide it, so that
# the windows of a repeated pattern split it alike.
HALF_WINDOW = 480
BLOCK_CHARS = 1 << 22
MEMO_UNITS = 700_000
MEMO_PAIRS = 4_000_000


def unit_pattern(pieces: list[str]) -> re.Pattern:
    """Matches the units of a text that no piece spans.

    They are a tab or line break (but not "\\r", which pieces may hold), a run of spaces
    up to the last one before a word, runs of Latin letters, runs of the other
    characters that longer pieces join, and single characters that none joins,
    such as most Chinese ones; each with the space before it.
    """
    joined = set().union(*[p for p in pieces if len(p) > 1]) - {SPACE}
    others = "".join(re.escape(c) for c in sorted(joined) if not re.match(f"[{LATIN}]", c))
    runs = f"| ?[{others}]+" if others else ""
    return re.compile(rf"[\t-\f]| +(?= [^ \t-\f])| ?[{LATIN}]+{runs}| ?[^ \t-\f]| +")


def default_model() -> str:
    """The merge model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class PieceCodec:
    """Encodes and decodes texts with the pieces of one model file.

    A merge model gives each piece a priority, and a word's pieces are those
    left when the best adjacent merge has been applied until none remains. A
    split has this property exactly if each pair of neighbouring pieces has it
    alone, so the best split of every prefix follows from those of shorter
    ones: a Viterbi pass whose step score is whether the two pieces stay apart.
    """

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        self.unknown = size
        self.texts = [model.id_to_piece(i) for i in range(size)]
        self.bytes = np.full(256, model.unk_id(), np.int32)
        self.decoded: list[bytes] = [b""] * size
        plain = {}
        for i, piece in enumerate(self.texts):
            if model.is_byte(i):
                value = int(piece[3:5], 16)
                self.bytes[value], self.decoded[i] = i, bytes([value])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                plain[piece] = i
                self.decoded[i] = piece.replace(SPACE, " ").encode()
        self.runs = {len(p): i for p, i in plain.items() if not p.strip(SPACE)}
        words = {p: i for p, i in plain.items() if p == SPACE or p.strip(SPACE)}
        if any(len(p) > 1 and (SPACE in p[1:] or SPANS_UNITS.search(p.removeprefix(SPACE))) for p in words):
            raise ValueError("the model has pieces that span words, white space or kinds of characters")
        self.units = unit_pattern([p.removeprefix(SPACE) for p in words])
        self.rank = {i: -model.get_score(i) for i in words.values()}
        self.ids = words
        self.parts: dict[int, tuple[int, int]] = {}
        for piece in sorted(words, key=len):
            if len(piece) > 1 and (parts := self._last_merge(piece)):
                self.parts[words[piece]] = parts
        usable = {p: i for p, i in words.items() if len(p) == 1 or i in self.parts}
        self.widest = max(map(len, usable), default=1)
        self.power = np.cumprod(np.array([1] + [BASE] * self.widest, np.uint64))
        keys = np.array([self._key(p) for p in usable], np.uint64)
        order = np.argsort(keys)
        self.keys, self.values = keys[order], np.array(list(usable.values()), np.int32)[order]
        self._reset()

    def _reset(self) -> None:
        self.memo: dict[str, bytes] = {}
        self.apart: dict[int, bool] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"memo": {}, "apart": {}}

    @staticmethod
    def _key(piece: str) -> int:
        key = 0
        for char in piece:
            key = (key * int(BASE) + ord(char)) & 0xFFFFFFFFFFFFFFFF
        return key

    def _last_merge(self, piece: str) -> tuple[int, int] | None:
        """The two pieces whose merge completes ``piece``, or None if merging never gets there."""
        parts = list(piece)
        while len(parts) > 2:
            ranked = [(self.rank[self.ids[a + b]], k) for k, (a, b) in enumerate(zip(parts, parts[1:]))
                      if a + b in self.ids]
            if not ranked:
                return None
            k = min(ranked)[1]
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        return tuple(self.ids[p] for p in parts) if all(p in self.ids for p in parts) else None

    def _edge(self, piece: int, side: int) -> list[tuple[int, float, float]]:
        """The pieces at one edge of ``piece`` over time: (piece, made at, used up at)."""
        out, end = [], float("inf")
        while piece in self.parts:
            out.append((piece, self.rank[piece], end))
            end, piece = self.rank[piece], self.parts[piece][side]
        return [*out, (piece, -1.0, end)]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether no merge ever joins the edges of two neighbouring pieces; ties go to the left."""
        if self.unknown in (left, right):
            return True
        for a, a_from, a_to in self._edge(left, 1):
            for b, b_from, b_to in self._edge(right, 0):
                if a_from <= b_to and b_from < a_to:
                    joined = self.ids.get(self.texts[a] + self.texts[b])
                    if joined is not None and self.rank[joined] < a_to and self.rank[joined] <= b_to:
                        return False
        return True

    def _all_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = (left.astype(np.int64) << 32 | right).tolist()
        known = self.apart
        for pair in set(pairs).difference(known):
            known[pair] = self._stay_apart(pair >> 32, pair & 0xFFFFFFFF)
        return np.fromiter(map(known.__getitem__, pairs), bool, len(pairs))

    def _encode_equal(self, codes: np.ndarray) -> list[list[int]]:
        """Piece ids of units of equal length, one per row of ``codes``; all rows advance together."""
        rows, length = codes.shape
        prefix = np.zeros((length + 1, rows), np.uint64)
        for i in range(length):
            prefix[i + 1] = prefix[i] * BASE + codes[:, i]
        piece = np.full((length + 1, rows), self.unknown, np.int32)
        start = np.zeros((length + 1, rows), np.int32)
        for end in range(1, length + 1):
            left = np.arange(rows)
            start[end] = end - 1
            for width in range(min(self.widest, end), 0, -1):
                key = prefix[end, left] - prefix[end - width, left] * self.power[width]
                slot = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
                hit = np.flatnonzero(self.keys[slot] == key)
                found, row = self.values[slot[hit]], left[hit]
                if end > width:
                    fits = self._all_apart(piece[end - width, row], found)
                    hit, found, row = hit[fits], found[fits], row[fits]
                piece[end, row], start[end, row] = found, end - width
                left = np.delete(left, hit)
                if not len(left):
                    break
        out: list[list[int]] = [[] for _ in range(rows)]
        for row, (pieces, starts) in enumerate(zip(piece.T.tolist(), start.T.tolist())):
            end = length
            while end:
                out[row].append(pieces[end] if pieces[end] != self.unknown else -end)
                end = starts[end]
            out[row].reverse()
        return out

    def _encode_long(self, codes: np.ndarray, shift: int = 0) -> list[int]:
        """Piece ids of one long unit from overlapping windows, which advance together.

        Two windows are joined where both end a piece and the pieces on the two
        sides stay apart, so the result is the unit's own split. If some windows
        never meet, as in one letter repeated, all but the first move by the
        length of the first piece; if that fails too, the unit is encoded in one go.
        """
        starts = np.arange(0, len(codes) - HALF_WINDOW, HALF_WINDOW)
        starts[1:] += shift
        padded = np.append(codes, np.full(2 * HALF_WINDOW, PADDING, np.uint64))
        found = []
        for start, ids in zip(starts, self._encode_equal(padded[starts[:, None] + np.arange(2 * HALF_WINDOW)])):
            ends = start + np.cumsum([len(self.texts[i]) if i >= 0 else 1 for i in ids])
            ids = np.array(ids)
            found.append((np.where(ids < 0, -ends, ids), ends))
        out, done = [], 0
        for (ids, ends), (after, after_ends) in zip(found, found[1:]):
            _, left, right = np.intersect1d(ends, after_ends[:-1], return_indices=True)
            pair = ids[left], after[right + 1]
            fits = np.flatnonzero(self._all_apart(*[np.where(i < 0, self.unknown, i) for i in pair]))
            if not len(fits):
                return self._encode_equal(codes[None])[0] if shift else self._encode_long(codes, int(found[0][1][0]))
            cut = ends[left[fits[len(fits) // 2]]]
            out += ids[(ends > done) & (ends <= cut)].tolist()
            done = cut
        ids, ends = found[-1]
        return out + ids[(ends > done) & (ends <= len(codes))].tolist()

    def _learn(self, units: list[str]) -> None:
        """Add the encodings of new units to the memo; units of similar length are filled up to one."""
        by_length: dict[int, list[str]] = {}
        for unit in units:
            if not unit.strip(" "):
                self.memo[unit] = np.array(self._run(len(unit)), np.int32).tobytes()
            else:
                step = 1 << max(len(unit).bit_length() - 4, 0)
                by_length.setdefault(-(-len(unit) // step) * step, []).append(unit)
        for length, alike in by_length.items():
            text = "".join(alike).encode("utf-32-le")
            sizes = np.array(list(map(len, alike)))
            codes = np.full((len(alike), length), PADDING, np.uint64)
            codes[np.arange(length) < sizes[:, None]] = np.frombuffer(text, np.uint32)
            codes = np.where(codes == ord(SPACE), ESCAPED, np.where(codes == 32, ord(SPACE), codes)).astype(np.uint64)
            if length > 2 * HALF_WINDOW:
                found = [self._encode_long(row[:size]) for row, size in zip(codes, sizes)]
            else:
                found = [ids[:len(ids) - length + size] for ids, size in zip(self._encode_equal(codes), sizes)]
            for unit, ids in zip(alike, found):
                if min(ids) < 0:  # a character without a piece: its UTF-8 bytes
                    ids = list(chain.from_iterable(
                        self.bytes[list(unit[-i - 1].encode())].tolist() if i < 0 else [i] for i in ids))
                self.memo[unit] = np.array(ids, np.int32).tobytes()

    def _run(self, spaces: int) -> list[int]:
        """A run of spaces merges from the left into the longest run pieces."""
        out, widest = [], max(self.runs)
        while spaces:
            take = max(n for n in self.runs if n <= min(spaces, widest))
            out.append(self.runs[take])
            spaces -= take
        return out

    def _join_runs(self, ids: np.ndarray) -> np.ndarray:
        """Merge a word's lone leading space with the run of spaces before it."""
        width = {i: n for n, i in self.runs.items()}
        out, spaces = [], 0
        for i in ids.tolist():
            if i in width:
                spaces += width[i]
                continue
            out += [*self._run(spaces), i]
            spaces = 0
        return np.array([*out, *self._run(spaces)], np.int32)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of each text; one space is put before a text that is not empty."""
        split = [self.units.findall(" " + t) if t else [] for t in texts]
        new = set().union(*split).difference(self.memo)
        if len(self.memo) + len(new) > MEMO_UNITS or len(self.apart) > MEMO_PAIRS:
            self._reset()
            new = set().union(*split)
        self._learn(list(new))
        out = [np.frombuffer(b"".join(map(self.memo.__getitem__, units)), np.int32) for units in split]
        return [self._join_runs(ids) if "  " in " " + text else ids for text, ids in zip(texts, out)]

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids; bytes that are no valid UTF-8 become U+FFFD."""
        return b"".join(map(self.decoded.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


def _encode_batches(batches: Iterator[pa.RecordBatch], codec) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(1).to_pylist()
        ids, exact, lo = [], [], 0
        while lo < len(texts):
            hi, chars = lo, 0
            while hi < len(texts) and (hi == lo or chars + len(texts[hi] or "") <= BLOCK_CHARS):
                chars += len(texts[hi] or "")
                hi += 1
            block = [t or "" for t in texts[lo:hi]]
            found = codec.value.encode(block)
            exact += [codec.value.decode(i) == t for i, t in zip(found, block)]
            ids += found
            lo = hi
        offsets = np.concatenate(([0], np.cumsum([len(i) for i in ids])))
        flat = np.concatenate(ids) if ids else np.empty(0, np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat)),
             pa.array(np.diff(offsets), pa.int32()), pa.array(exact, pa.bool_())],
            names=["doc_id", "piece_ids", "n_pieces", "round_trip"])


def encode_documents(docs: DataFrame, model_file: str | None = None, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """(doc_id, piece_ids, n_pieces, round_trip) of every row of ``docs``.

    ``round_trip`` says whether decoding the ids gives exactly the text. A null
    text is encoded as an empty one: no ids. The file is read once, on the driver.
    """
    codec = docs.sparkSession.sparkContext.broadcast(PieceCodec(model_file or default_model()))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(partial(_encode_batches, codec=codec),
                           "doc_id long, piece_ids array<int>, n_pieces int, round_trip boolean")
