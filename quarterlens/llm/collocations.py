"""Phrases whose words keep together, counted inside the distinct chunks of a corpus.

Texts are parsed into chunks that end where their own words say so, so equal passages give equal
chunks. No phrase crosses a stop; a chunk ends at one if the hash of the words before it is a
multiple of ``PIECES_A_CHUNK``. A long stretch without stops also ends where the hash of a window of words is a
multiple of ``PERIOD``, and the next chunk opens with that window. Windows are one word shorter
than the longest phrase, so each occurrence lies whole in the chunk that holds its first word
outside the closing window, and is counted there alone. Each distinct chunk is then read once,
with the number of times it occurs.

Frequent words get numbers. The phrases from each position on are dealt out as numbers by their first
two words, so all occurrences of a phrase meet in one place, which names it once if it is frequent.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from string import ascii_lowercase, ascii_uppercase
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterlens.llm.scratch import stored

LONGEST = 5
PERIOD = 32
LONG_PIECE = 32
PIECES_A_CHUNK = 8
STEP_CHARS = 1 << 23
BLOCK_WORDS = 3 << 19
UNKNOWN = "und"
SLICE_WORDS = 1 << 20
MOST_SLICES = 1024
FACTOR = np.uint64(0x9E3779B97F4A7C15)
# Stops and line breaks end a piece, which no phrase crosses; spaces and tabs part its words.
PIECES = str.maketrans(dict.fromkeys(".,;:!?\v\f\r", "\n") | {"\t": " "} | dict(zip(ascii_uppercase, ascii_lowercase)))


def windows(words: list[str], overlap: int) -> Iterator[tuple[str, bool]]:
    """The parts of one long piece, each with whether its last ``overlap`` words open the next one."""
    start = 0
    for i in range(1, len(words) - overlap):
        if crc32(" ".join(words[i:i + overlap]).encode()) % PERIOD == 0:
            yield " ".join(words[start:i + overlap]), True
            start = i
    yield " ".join(words[start:]), False


def chunks(text: str, overlap: int) -> Iterator[tuple[str, bool]]:
    """The chunks of a text: pieces joined by line breaks, and whether the last ``overlap`` words open the next chunk."""
    text = text.translate(PIECES)
    if "  " in text:
        text = re.sub("  +", " ", text)
    held = []
    for piece in text.split("\n"):
        piece = piece.strip(" ")
        if not piece:
            continue
        if piece.count(" ") < LONG_PIECE:
            held.append(piece)
        else:
            for part, shared in windows(piece.split(" "), overlap):
                held.append(part)
                if shared:
                    yield "\n".join(held), True
                    held = []
        if crc32(piece.encode()) % PIECES_A_CHUNK == 0:
            yield "\n".join(held), False
            held = []
    if held:
        yield "\n".join(held), False


CHUNK_SCHEMA = "lang string, chunk string, shared boolean, n long"


def _parse_batches(batches: Iterator[pa.RecordBatch], overlap: int) -> Iterator[pa.RecordBatch]:
    found: dict[tuple[str, str, bool], int] = defaultdict(int)
    chars = 0

    def rows() -> pa.RecordBatch:
        lang, chunk, shared = zip(*found)
        return pa.RecordBatch.from_arrays(
            [pa.array(lang), pa.array(chunk), pa.array(shared), pa.array(list(found.values()), pa.int64())],
            names=["lang", "chunk", "shared", "n"])

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = text.as_py() or ""
            for chunk, shared in chunks(text, overlap):
                found[lang, chunk, shared] += 1
            chars += len(text)
            if chars >= STEP_CHARS and found:
                yield rows()
                found.clear()
                chars = 0
    if found:
        yield rows()


class Block:
    """Pieces of one language as arrays, for counting phrases of any length.

    ``codes`` numbers the words in ``vocabulary``, where line breaks between
    pieces have code 0. ``times`` is how often a position counts: not at all
    in closing words.
    """

    def __init__(self, text: str, shared: np.ndarray, times: np.ndarray, overlap: int):
        vocabulary: dict[str, int] = {"\n": 0}
        self.codes = np.array([vocabulary.setdefault(w, len(vocabulary)) for w in text.replace("\n", " \n ").split(" ")],
                              np.int64)
        self.vocabulary = list(vocabulary)
        breaks = self.codes == 0
        piece = np.minimum(np.cumsum(breaks), len(times) - 1)
        left = np.append(np.flatnonzero(breaks), len(self.codes))[piece] - np.arange(len(self.codes))
        left[breaks] = 0
        self.times = np.where(left > np.where(shared, overlap, 0)[piece], times[piece], 0)


BLOCK_SCHEMA = ("block long, lang string, text string, shared array<boolean>, times array<long>, "
                "word string, code int, n long")
ARROW_BLOCK = pa.schema([("block", pa.int64()), ("lang", pa.string()), ("text", pa.string()),
                         ("shared", pa.list_(pa.bool_())), ("times", pa.list_(pa.int64())), ("word", pa.string()),
                         ("code", pa.int32()), ("n", pa.int64())])


def _close(number: int, lang: str, rows: list[tuple], overlap: int) -> Iterator[pa.RecordBatch]:
    """One row that holds the block's chunks, then its different words with their codes and occurrences."""
    found, closing, n = zip(*rows)
    text = "\n".join(found)
    pieces = np.array([chunk.count("\n") + 1 for chunk in found])
    times = np.repeat(n, pieces)
    shared = np.zeros(len(times), bool)
    shared[np.cumsum(pieces) - 1] = closing
    block = Block(text, shared, times, overlap)
    row = (number, lang, text, shared, times, None, None, None)
    yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, ARROW_BLOCK)], schema=ARROW_BLOCK)
    # Words found only in closing words count elsewhere, but phrases of this block need their numbers too.
    counts = np.zeros(len(block.vocabulary), np.int64)
    np.add.at(counts, block.codes, block.times)
    size = len(counts) - 1
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.full(size, number)), pa.array([lang] * size, pa.string()),
         *[pa.nulls(size, f.type) for f in list(ARROW_BLOCK)[2:5]], pa.array(block.vocabulary[1:], pa.string()),
         pa.array(np.arange(1, size + 1, dtype=np.int32)), pa.array(counts[1:])], schema=ARROW_BLOCK)


def _block_batches(batches: Iterator[pa.RecordBatch], overlap: int, block_words: int) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    rows: dict[str, list[tuple]] = defaultdict(list)
    words: dict[str, int] = defaultdict(int)
    for batch in batches:
        for lang, chunk, shared, n in zip(*(c.to_pylist() for c in batch.columns)):
            rows[lang].append((chunk, shared, n))
            words[lang] += chunk.count(" ") + chunk.count("\n") + 1
            if words[lang] >= block_words:
                yield from _close(number, lang, rows.pop(lang), overlap)
                number += 1
                words[lang] = 0
    for lang, left in rows.items():
        yield from _close(number, lang, left, overlap)
        number += 1


SLICE_SCHEMA = "lang string, slice int, ids binary, times binary"


def _slices(chunk_rows: pa.Table, numbers: pa.Table, longest: int, parts: int) -> pa.Table:
    """The first ``longest`` words from each position of a block, up to the first rare word, dealt out by the first two.

    Words are given by number, 0 after the end. A slice holds all lowest bytes of
    the first words, then all their next bytes and so on, which compresses well.
    """
    row = {c: chunk_rows[c][0].as_py() for c in ("lang", "text", "shared", "times")}
    block = Block(row["text"], np.array(row["shared"]), np.array(row["times"]), longest - 1)
    ids = np.zeros(len(block.vocabulary), np.int32)
    ids[numbers["code"].to_numpy()] = numbers["id"].to_numpy()
    ahead = np.append(ids[block.codes], np.zeros(longest, np.int32))
    size = len(block.codes)
    places = [ahead[:size]]
    for i in range(1, longest):
        places.append(np.where(places[-1] > 0, ahead[i:i + size], 0))
    second = places[min(1, longest - 1)]
    at = np.flatnonzero((block.times > 0) & (second > 0))
    pairs = places[0][at].astype(np.uint64) << np.uint64(32) | second[at].astype(np.uint64)
    slices = ((pairs * FACTOR >> np.uint64(32)) % np.uint64(parts)).astype(np.uint16)
    order = np.argsort(slices, kind="stable")
    at, slices = at[order], slices[order]
    planes = np.stack([p[at] for p in places]).view(np.uint8).reshape(longest, len(at), 4).transpose(0, 2, 1)
    times = block.times[at]
    starts = np.flatnonzero(np.diff(slices.astype(np.int64), prepend=-1))
    spans = list(zip(starts.tolist(), [*starts[1:].tolist(), len(at)]))
    return pa.table({"lang": pa.array([row["lang"]] * len(starts), pa.string()),
                     "slice": pa.array(slices[starts].astype(np.int32)),
                     "ids": pa.array([planes[:, :, i:j].tobytes() for i, j in spans], pa.binary()),
                     "times": pa.array([times[i:j].tobytes() for i, j in spans], pa.binary())})


def _frequent_phrases(rows: pa.Table, minimum: int, longest: int) -> pa.Table:
    """The phrases of two words or more in one slice of a language that occur ``minimum`` times or more."""
    planes = [np.frombuffer(b.as_buffer(), np.uint8).reshape(longest, 4, -1) for b in rows["ids"]]
    ids = np.ascontiguousarray(np.concatenate(planes, axis=2).transpose(0, 2, 1)).view(np.int32)[:, :, 0]
    times = np.concatenate([np.frombuffer(b.as_buffer(), np.int64) for b in rows["times"]])
    group, phrases, counts = ids[0].astype(np.int64), [], []
    for last in range(1, longest):
        # Only what follows a frequent phrase can be part of a longer one.
        at = np.flatnonzero(ids[last])
        keys = group[at] << 32 | ids[last][at]
        order = np.argsort(keys)
        at, keys = at[order], keys[order]
        starts = np.flatnonzero(np.diff(keys, prepend=-1))
        if not len(starts):
            break
        n = np.add.reduceat(times[at], starts)
        enough = n >= minimum
        phrases += ids[:last + 1, at[starts[enough]]].T.tolist()
        counts.append(n[enough])
        sizes = np.diff(starts, append=len(at))
        at = at[np.repeat(enough, sizes)]
        group = np.repeat(np.arange(enough.sum()), sizes[enough])
        ids, times = ids[:, at], times[at]
    return pa.table({"lang": pa.array([rows["lang"][0].as_py()] * len(phrases), pa.string()),
                     "ids": pa.array(phrases, pa.list_(pa.int32())),
                     "a": pa.array(np.concatenate([np.zeros(0, np.int64), *counts]))})


def phrase_counts(docs: DataFrame, minimum: int, longest: int = LONGEST, text_col: str = "text",
                  lang_col: str = "lang") -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, a) of all phrases of 1 to ``longest`` words that occur ``minimum`` times or more
    in a language, and (lang, n) with the number of all its words.

    Words are counted first, and the frequent ones numbered. Each position of
    the distinct chunks is then handed on once, with the words that follow it,
    so what is moved grows with the text and not with the number of frequent phrases.
    """
    texts = docs.select(F.coalesce(lang_col, F.lit(UNKNOWN)).alias("lang"), F.col(text_col).alias("text"))
    dictionary = (texts.mapInArrow(partial(_parse_batches, overlap=longest - 1), CHUNK_SCHEMA)
                  .groupBy("lang", "chunk", "shared").agg(F.sum("n").alias("n")))
    into_blocks = partial(_block_batches, overlap=longest - 1, block_words=BLOCK_WORDS)
    blocks = stored(dictionary.mapInArrow(into_blocks, BLOCK_SCHEMA), "chunk-blocks")
    # Words are numbered within 256 parts of a language, so that no task numbers all of them.
    used = (blocks.where("word is not null").select("block", "lang", "word", "code", "n")
            .withColumn("part", F.pmod(F.xxhash64("word"), F.lit(256))))
    total = F.sum("n").over(Window.partitionBy("lang", "part", "word"))
    number = F.dense_rank().over(Window.partitionBy("lang", "part").orderBy("word"))
    numbers = stored(used.withColumn("a", total).where(F.col("a") >= minimum).select(
        F.col("block").alias("user"), "code", "lang", "word", "a", (number * 256 + F.col("part")).cast("int").alias("id")),
        "frequent-words")
    vocabulary = numbers.select("lang", "word", "a", "id").distinct()
    words = stored(used.groupBy("lang").agg(F.sum("n").alias("n")), "word-totals")
    parts = min(MOST_SLICES, 1 + (words.agg(F.sum("n")).first()[0] or 0) // SLICE_WORDS)
    texts_of_blocks = blocks.where("text is not null").select("block", "lang", "text", "shared", "times")
    found = (texts_of_blocks.groupBy("block").cogroup(numbers.select("user", "code", "id").groupBy("user"))
             .applyInArrow(lambda left, right: _slices(left, right, longest, parts), SLICE_SCHEMA)
             .groupBy("lang", "slice")
             .applyInArrow(lambda rows: _frequent_phrases(rows, minimum, longest), "lang string, ids array<int>, a long"))
    spelled = (found.select("lang", "ids", "a", F.posexplode("ids").alias("place", "id"))
               .join(vocabulary.select("lang", "id", "word"), ["lang", "id"])
               .groupBy("lang", "ids", "a").agg(F.array_sort(F.collect_list(F.struct("place", "word"))).alias("words"))
               .select("lang", F.array_join("words.word", " ").alias("phrase"), "a"))
    counts = vocabulary.select("lang", F.col("word").alias("phrase"), "a").unionByName(spelled)
    return stored(counts, "phrase-counts"), words


def _best_first(*keys: str):
    return Window.partitionBy(*keys).orderBy(F.desc("score"), F.desc("a"), "phrase")


def collocations(docs: DataFrame, minimum: int = 100, top: int = 2000, covered: int = 100, longest: int = LONGEST,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than their parts suggest.

    A phrase of ``a`` occurrences, cut into a first part with ``l`` and a rest
    with ``r``, scores floor(1000 * a * n / (l * r)), where ``n`` is the
    number of words of the language; its weakest cut counts. A phrase goes if a longer one holds it
    in ``covered`` percent or more of its occurrences. Ties go to the more frequent phrase, then by text.

    Words are told apart by spaces and tabs, with letters A to Z made small;
    no phrase crosses a stop or a line break. Null and empty texts add
    nothing, a null language is ``und``, and repeated rows count each time. A very long
    piece is cut into chunks like any other.
    """
    counts, words = phrase_counts(docs, minimum, longest, text_col, lang_col)
    found = counts.withColumn("parts", F.split("phrase", " ")).where("size(parts) > 1")
    cuts = found.select("lang", "phrase", "a", "parts", F.explode(F.expr("sequence(1, size(parts) - 1)")).alias("k")).select(
        "lang", "phrase", "a", "k", F.expr("array_join(slice(parts, 1, k), ' ')").alias("head"),
        F.expr("array_join(slice(parts, k + 1, size(parts)), ' ')").alias("tail"))
    heads = counts.select("lang", F.col("phrase").alias("head"), F.col("a").alias("l"))
    tails = counts.select("lang", F.col("phrase").alias("tail"), F.col("a").alias("r"))
    exact = {c: f"cast({c} as decimal(20, 0))" for c in "anlr"}
    score = F.expr(f"(1000 * {exact['a']} * {exact['n']}) div ({exact['l']} * {exact['r']})")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r", "n")).alias("cut")
    scored = (cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).join(words, "lang")
              .groupBy("lang", "phrase", "a").agg(weakest))
    inside = found.where("size(parts) > 2").select("lang", "a", F.explode(F.expr(
        "flatten(transform(sequence(2, size(parts) - 1), w -> "
        "transform(sequence(1, size(parts) - w + 1), i -> array_join(slice(parts, i, w), ' '))))")).alias("phrase"))
    holders = inside.groupBy("lang", "phrase").agg(F.max("a").alias("held"))
    left = scored.join(holders, ["lang", "phrase"], "left").where(
        F.col("held").isNull() | (100 * F.col("held") < covered * F.col("a")))
    rows = left.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.n", "cut.score")
    # Each of 256 parts of a language hands on its best, so that no task ranks all phrases of one.
    part = F.pmod(F.xxhash64("phrase"), F.lit(256))
    ahead = (rows.withColumn("part", part).withColumn("rank", F.row_number().over(_best_first("lang", "part")))
             .where(F.col("rank") <= top))
    return (ahead.withColumn("rank", F.row_number().over(_best_first("lang"))).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"))
