"""Language-model scores of documents from corpus-wide word counts and a byte model."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlens.llm import bytemodel
from quarterlens.llm.scratch import stored

SMOOTHING = 0.1
# Words and windows that make up at least this share of all are broadcast: at most
# a million words and four million windows.
FREQUENT = 1e-6
FREQUENT_WINDOWS = 2.5e-7
HELD_WORDS = 500_000
HELD_WINDOWS = 1 << 20
BLOCK_BYTES = 1 << 19
BLOCK_WINDOWS = 1 << 15
PASSES = 5
END = b""  # the end of a text counts as a token; no word is empty


def _words(text: bytes) -> list[bytes]:
    """Words up to ASCII white space, A-Z in lower case, and the end."""
    return [*text.lower().split(), END]


def _blocks(column: pa.Array) -> Iterator[list[bytes]]:
    """Consecutive runs of texts of about ``BLOCK_BYTES`` bytes; a longer text stands alone."""
    block: list[bytes] = []
    size = 0
    for value in column.cast(pa.binary()):
        text = value.as_py() or b""
        if block and size + len(text) > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append(text)
        size += len(text)
    if block:
        yield block


def _word_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()

    def flush() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

    for batch in batches:
        for texts in _blocks(batch.column(0)):
            for text in texts:
                counts.update(_words(text))
            if len(counts) > HELD_WORDS:
                yield flush()
                counts.clear()
    yield flush()


def _window_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count windows: ``n`` in the texts that are learned from, ``uses`` in all."""
    none = np.empty(0, np.int64)
    counted = {True: (none, none), False: (none, none)}
    held: dict[bool, list[np.ndarray]] = {True: [], False: []}

    def count(learned: bool) -> None:
        """Add the held windows to those that are counted."""
        if held[learned]:
            found, uses = np.unique(np.concatenate(held[learned]), return_counts=True)
            held[learned].clear()
            old, before = counted[learned]
            merged, place = np.unique(np.concatenate((old, found)), return_inverse=True)
            total = np.bincount(place, np.concatenate((before, uses)), len(merged))
            counted[learned] = merged, total.astype(np.int64)

    def flush(learned: bool) -> pa.RecordBatch:
        found, uses = counted[learned]
        counted[learned] = none, none
        return pa.RecordBatch.from_arrays([pa.array(found), pa.array(uses * learned), pa.array(uses)],
                                          names=["window", "n", "uses"])

    for batch in batches:
        for learned in held:
            own = batch.column(0).filter(pa.array(np.array(batch.column(1).to_pylist(), bool) == learned))
            for texts in _blocks(own):
                found, inside, _ = bytemodel.windows(texts)
                held[learned].append(found[inside])
                if sum(map(len, held[learned])) > HELD_WINDOWS:
                    count(learned)
                    if len(counted[learned][0]) > HELD_WINDOWS:
                        yield flush(learned)
    for learned in held:
        count(learned)
        yield flush(learned)


def _group_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put sorted windows (near, window, n) into rows of whole groups: all windows with the same ``near``."""
    near, found, times = (np.empty(0, np.int64) for _ in range(3))

    def row(hi: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([found[:hi]]), pa.array([times[:hi]])], names=["windows", "times"])

    for batch in batches:
        near, found, times = (np.concatenate((old, new.to_numpy())) for old, new in zip((near, found, times), batch.columns))
        opens = int(np.searchsorted(near, near[-1])) if len(near) else 0
        if opens >= BLOCK_WINDOWS:
            yield row(opens)
            near, found, times = near[opens:], found[opens:], times[opens:]
    if len(found):
        yield row(len(found))


def _sum_batches(batches: Iterator[pa.RecordBatch], model, measure) -> Iterator[pa.RecordBatch]:
    total = 0
    for batch in batches:
        for found, times in zip(*batch.columns):
            total = total + measure(model.value, found.values.to_numpy(), times.values.to_numpy())
    if np.ndim(total):
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], names=["total"])


def _log_batches(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for found, times in zip(*batch.columns):
            found, times = found.values.to_numpy(), times.values.to_numpy()
            yield pa.RecordBatch.from_arrays(
                [pa.array(found), pa.array(bytemodel.log10_probabilities(model.value, found, times))],
                names=["window", "score"])


def window_scores(windows: DataFrame) -> DataFrame:
    """(window, score): log10 probability of each window's byte, learned from the counts ``n`` of all windows.

    The weights come from Newton steps whose sums run over all windows on the
    executors. The driver gets these sums and the counts of short contexts.
    """
    context = windows.sparkSession.sparkContext
    byte, near = F.shiftright("window", 8 * bytemodel.BEFORE), F.shiftright("window", 8 * (bytemodel.BEFORE - 3))
    short = (windows.groupBy((near.bitwiseAND(0xFFFF00) + byte).alias("key"))
             .agg(F.sum("n").alias("n")).toArrow())
    model = bytemodel.empty_model(short["key"].to_numpy(), short["n"].to_numpy())
    groups = stored(windows.select(near.bitwiseAND(0xFFFFFF).alias("near"), "window", "n")
                    .repartition("near").sortWithinPartitions("near")
                    .mapInArrow(_group_batches, "windows array<long>, times array<long>"), "windows")

    def summed(measure, shape: tuple[int, ...]) -> np.ndarray:
        rows = groups.mapInArrow(partial(_sum_batches, model=context.broadcast(model), measure=measure),
                                 "total array<double>").collect()
        return sum((np.array(r.total) for r in rows), np.zeros(int(np.prod(shape)))).reshape(shape)

    for _ in range(PASSES):
        bytemodel.step(model, summed(bytemodel.slopes, (*model.weights.shape, bytemodel.LENGTHS + 1)))
    model.refined = summed(bytemodel.outcomes, model.refined.shape)
    return groups.mapInArrow(partial(_log_batches, model=context.broadcast(model)), "window long, score double")


def _score_batches(batches: Iterator[pa.RecordBatch], frequent) -> Iterator[pa.RecordBatch]:
    """Sum up the counts and scores of what is frequent in each text; list the rest, which joins look up."""
    known_words, lookup = frequent.value
    number = TaskContext.get().partitionId() << 40
    for batch in batches:
        at = 0
        for texts in _blocks(batch.column(2)):
            tokens, known, gains, rare_words, word_ends = [], [], [], [], [0]
            for text in texts:
                words = _words(text)
                hits = [known_words[w] for w in words if w in known_words]
                tokens.append(len(words))
                known.append(len(hits))
                gains.append(sum(hits))
                if len(hits) < len(words):
                    rare_words += [w for w in words if w not in known_words]
                word_ends.append(len(rare_words))
            found, inside, starts = bytemodel.windows(texts)
            scores, missed = lookup.get(found)
            missed = missed[inside[missed]]
            scores[~inside] = 0
            ends = np.append(np.searchsorted(missed, starts), len(missed))
            rows = batch.slice(at, len(texts))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(number, number + len(texts))), rows.column(0), rows.column(1),
                 pa.array(tokens, pa.int64()), pa.array(known, pa.int64()), pa.array(gains, pa.float64()),
                 pa.array(np.add.reduceat(scores, starts)),
                 pa.ListArray.from_arrays(pa.array(word_ends, pa.int32()), pa.array(rare_words, pa.binary())),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found[missed]))],
                names=["row", "doc_id", "learned", "tokens", "known", "gain", "score", "words", "windows"])
            number += len(texts)
            at += len(texts)


def score_documents(docs: DataFrame, learn, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, learned, n_tokens, n_known, train_tokens, base_score, score) of every row.

    Texts of the rows that meet the condition ``learn`` are counted; all are
    scored. ``base_score`` comes from smoothed word counts, whatever the words' order. ``score``
    comes from the byte model, which reads the text as it is written. Both are
    log10 probabilities of the whole text. A null text counts as an empty one,
    whose only token is its end. If no row is learned from, all bytes are equally likely.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(learn, F.lit(False)).alias("learned"),
                       F.col(text_col).alias("text"))
    words = stored(rows.where("learned").select("text").mapInArrow(_word_batches, "word binary, n long")
                   .groupBy("word").agg(F.sum("n").alias("n")), "words")
    windows = stored(rows.select("text", "learned").mapInArrow(_window_batches, "window long, n long, uses long")
                     .groupBy("window").agg(F.sum("n").alias("n"), F.sum("uses").alias("uses")), "window-counts")
    scores = stored(window_scores(windows), "window-scores")
    total, types = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # What a word's count adds to the score of an unseen word.
    gains = words.select("word", "n", (F.log10(F.col("n") + SMOOTHING) - float(np.log10(SMOOTHING))).alias("_gain"))
    top = gains.where(F.col("n") > FREQUENT * total).toArrow()
    uses = windows.agg(F.sum("uses")).first()[0] or 0
    common = windows.where(F.col("uses") > FREQUENT_WINDOWS * uses).select("window").join(scores, "window").toArrow()
    frequent = docs.sparkSession.sparkContext.broadcast((
        dict(zip(top["word"].to_pylist(), top["_gain"].to_pylist())),
        bytemodel.Lookup(common["window"].to_numpy(), common["score"].to_numpy())))
    summed = stored(rows.select("doc_id", "learned", "text").mapInArrow(
        partial(_score_batches, frequent=frequent),
        "row long, doc_id long, learned boolean, tokens long, known long, gain double, score double, "
        "words array<binary>, windows array<long>"), "text-scores")
    rare_words = (summed.select("row", F.explode("words").alias("word")).join(gains, "word")
                  .groupBy("row").agg(F.count("*").alias("_known"), F.sum("_gain").alias("_gain")))
    rare_windows = (summed.select("row", F.explode("windows").alias("window"))
                    .join(scores.withColumnRenamed("score", "_score"), "window")
                    .groupBy("row").agg(F.sum("_score").alias("_score")))
    unseen = float(np.log10(SMOOTHING / (total + SMOOTHING * (types + 1))))
    return summed.join(rare_words, "row", "left").join(rare_windows, "row", "left").select(
        "doc_id", "learned", F.col("tokens").alias("n_tokens"),
        (F.col("known") + F.coalesce("_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("tokens") * unseen + F.col("gain") + F.coalesce("_gain", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("_score", F.lit(0.0))).alias("score"))
