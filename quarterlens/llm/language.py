"""Language identification: script ranges, per-word scores and a Viterbi pass over each text."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
# First and last code point of the main Unicode blocks of each script.
SCRIPTS = {
    "latin": [(0x41, 0x24F), (0x1E00, 0x1EFF)],
    "greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x400, 0x52F)],
    "armenian": [(0x530, 0x58F)],
    "hebrew": [(0x590, 0x5FF)],
    "arabic": [(0x600, 0x6FF), (0x750, 0x77F)],
    "devanagari": [(0x900, 0x97F)],
    "bengali": [(0x980, 0x9FF)],
    "tamil": [(0xB80, 0xBFF)],
    "thai": [(0xE00, 0xE7F)],
    "georgian": [(0x10A0, 0x10FF)],
    "hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "kana": [(0x3040, 0x30FF)],
    "han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF)],
}
BUCKETS = 1 << 16
# A language is a candidate for a script that holds at least this share of its training letters.
SCRIPT_SHARE = 0.01
OUT_OF_SCRIPT = np.float32(-50.0)
BLOCK_CHARS = 1 << 21
SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())]))


@cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Per code point: its lower-case letter (0 for anything but a letter), and its script."""
    lower = np.zeros(sys.maxunicode + 1, np.uint32)
    for code in range(sys.maxunicode + 1):
        char = chr(code)
        if char.isalpha():
            small = char.lower()
            lower[code] = ord(small) if len(small) == 1 else code
    script = np.zeros(sys.maxunicode + 1, np.uint8)
    for number, ranges in enumerate(SCRIPTS.values(), start=1):
        for first, last in ranges:
            script[first:last + 1] = number
    return lower, script


def _letters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Letter codes of the joined texts, each followed by one separator, and each text's start."""
    joined = "\n".join(texts) + "\n"
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    starts = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts])))
    return _tables()[0][codes], starts


def _buckets(letters: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Hashed trigrams around the letters at ``at``; word ends show as 0."""
    wide = np.concatenate(([0], letters, [0])).astype(np.uint32)
    mixed = (wide[at] * np.uint32(0x9E3779B1) ^ wide[at + 1] * np.uint32(0x85EBCA77)
             ^ wide[at + 2] * np.uint32(0xC2B2AE3D))
    return (mixed * np.uint32(0x27D4EB2F)) >> np.uint32(16)


def _blocks(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Consecutive runs of texts of about ``BLOCK_CHARS`` characters; a longer text stands alone."""
    lo, chars = 0, 0
    for i, text in enumerate(texts):
        if i > lo and chars + len(text) > BLOCK_CHARS:
            yield lo, i
            lo, chars = i, 0
        chars += len(text)
    if lo < len(texts):
        yield lo, len(texts)


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch.column(0).to_pylist(), object)
        texts = batch.column(1)
        for lang in set(langs.tolist()):
            own = texts.take(pa.array(np.flatnonzero(langs == lang))).to_pylist()
            total = counts.setdefault(lang, np.zeros(BUCKETS + len(SCRIPTS) + 1, np.int64))
            for lo, hi in _blocks(own):
                letters, _ = _letters(own[lo:hi])
                at = np.flatnonzero(letters)
                total[:BUCKETS] += np.bincount(_buckets(letters, at), minlength=BUCKETS)
                total[BUCKETS:] += np.bincount(_tables()[1][letters[at]], minlength=len(SCRIPTS) + 1)
    for lang, total in counts.items():
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(total[used])],
            names=["lang", "feature", "n"])


@dataclass(frozen=True)
class LanguageModel:
    """languages; log-probability of each trigram bucket; candidate languages of each script."""
    languages: list[str]
    scores: np.ndarray
    candidates: np.ndarray


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Count letter trigrams and scripts of all rows with a text and a language.

    The counts are summed on the executors; the driver receives at most one
    number per language and bucket, whatever the size of ``docs``. Without a
    usable row the model knows no language.
    """
    rows = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"))
    counted = (rows.where("lang is not null and text is not null")
               .mapInArrow(_count_batches, "lang string, feature int, n long")
               .groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counted["lang"].unique())
    counts = np.zeros((len(languages), BUCKETS + len(SCRIPTS) + 1))
    counts[np.searchsorted(languages, counted["lang"]) if languages else [],
           counted["feature"].to_numpy(int)] = counted["n"]
    grams, scripts = counts[:, :BUCKETS] + 0.1, counts[:, BUCKETS:]
    share = scripts / np.maximum(1, scripts.sum(axis=1, keepdims=True))
    return LanguageModel(languages, np.log(grams / grams.sum(axis=1, keepdims=True)).T.astype(np.float32),
                         (share >= SCRIPT_SHARE).T)


def _word_scores(texts: list[str], model: LanguageModel) -> tuple[np.ndarray, ...]:
    """Per word of the texts: scores by language, letters, start in its text, text number, if a language fits."""
    letters, starts = _letters(texts)
    at = np.flatnonzero(letters)
    if not len(at):
        none = np.empty(0, np.int64)
        return np.empty((0, len(model.languages)), np.float32), none, none, none, none.astype(bool)
    first = np.flatnonzero(np.diff(at, prepend=-2) > 1)
    begin = at[first]
    length = np.diff(np.append(first, len(at)))
    scores = np.add.reduceat(model.scores[_buckets(letters, at)], first, axis=0)
    # The script of a word's first letter narrows its candidates. No language fits an
    # unseen script, and then the word says nothing.
    fits = model.candidates[_tables()[1][letters[begin]]]
    scores = np.where(fits, scores, OUT_OF_SCRIPT * length[:, None])
    fitting = fits.any(axis=1)
    scores[~fitting] = 0
    text = np.searchsorted(starts, begin, side="right") - 1
    return scores.astype(np.float32), length, begin - starts[text], text, fitting


def best_path(scores: np.ndarray, counts: np.ndarray, penalty: float) -> np.ndarray:
    """Most likely language of each word: Viterbi where a change of language costs ``penalty``.

    ``counts`` has the words of each text, in the order of ``scores``. All
    texts advance together, one word a step, longest texts first. On ties the
    language stays, and a path starts from the first language in the list.
    """
    order = np.argsort(-counts, kind="stable")
    sizes = counts[order]
    begin = (np.cumsum(counts) - counts)[order]
    steps = int(sizes[0]) if len(sizes) else 0
    active = np.searchsorted(-sizes, -np.arange(steps), side="left")
    came = np.empty(scores.shape, np.int8 if scores.shape[1] < 128 else np.int32)
    own = np.arange(scores.shape[1])
    state = np.zeros((len(sizes), scores.shape[1]), np.float32)
    for step, n in enumerate(active):
        now, words = state[:n], begin[:n] + step
        top = now.argmax(axis=1)
        jump = now[np.arange(n), top] - np.float32(penalty)
        switch = jump[:, None] > now
        came[words] = np.where(switch, top[:, None], own)
        state[:n] = np.where(switch, jump[:, None], now) + scores[words]
        # Only differences matter; keeping them small keeps them exact in long texts.
        state[:n] -= state[:n].max(axis=1, keepdims=True)
    path = np.empty(len(scores), came.dtype)
    last = state.argmax(axis=1)
    for step in range(steps - 1, -1, -1):
        n = active[step]
        words = begin[:n] + step
        path[words] = last[:n]
        last[:n] = came[words, last[:n]]
    return path.astype(np.int64)


def label_texts(texts: list[str | None], model: LanguageModel,
                penalty: float) -> tuple[list[str], np.ndarray, pa.ListArray]:
    """Language, share of letters in that language, and labelled spans of each text.

    The scores of a text's words take far more memory than the text, so texts are labelled in
    blocks. Those of a block are of similar length, as each step of the path takes one word of each.
    """
    clean = [t or "" for t in texts]
    if not model.languages or not clean:
        return [UNKNOWN] * len(clean), np.zeros(len(clean)), pa.array([[]] * len(clean), SPANS)
    order = np.argsort([len(t) for t in clean], kind="stable")
    ordered = [clean[i] for i in order]
    parts = [_label_block(ordered[lo:hi], model, penalty) for lo, hi in _blocks(ordered)]
    names = [name for part in parts for name in part[0]]
    back = np.argsort(order)
    return ([names[i] for i in back], np.concatenate([part[1] for part in parts])[back],
            pa.concat_arrays([part[2] for part in parts]).take(pa.array(back)))


def _label_block(texts: list[str], model: LanguageModel, penalty: float) -> tuple[list[str], np.ndarray, pa.ListArray]:
    known = len(model.languages)
    scores, length, begin, text, fitting = _word_scores(texts, model)
    counts = np.bincount(text, minlength=len(texts))
    path = best_path(scores, counts, penalty)
    letters = np.bincount(text * known + path, length * fitting, len(texts) * known).reshape(len(texts), known)
    total = np.bincount(text, length, len(texts))
    top = letters.argmax(axis=1)
    share = letters[np.arange(len(texts)), top] / np.maximum(total, 1)
    names = [model.languages[i] if n else UNKNOWN for i, n in zip(top, total)]
    path = np.where(fitting, path, -1)
    opens = (np.diff(text, prepend=-1) != 0) | (np.diff(path, prepend=-1) != 0)
    first = np.flatnonzero(opens)
    last = np.append(first[1:], len(text)) - 1 if len(first) else first
    first, last = first[fitting[first]], last[fitting[first]]
    spans = pa.StructArray.from_arrays(
        [pa.array(begin[first], pa.int32()), pa.array(begin[last] + length[last], pa.int32()),
         pa.array(model.languages, pa.string()).take(pa.array(path[first]))], ["start", "end", "lang"])
    offsets = np.concatenate(([0], np.cumsum(np.bincount(text[first], minlength=len(texts)))))
    return names, share, pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans)


def _label_batches(batches: Iterator[pa.RecordBatch], model, penalty: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names, share, spans = label_texts(batch.column(1).to_pylist(), model.value, penalty)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names), pa.array(share), spans],
                                         names=["doc_id", "lang_pred", "score", "spans"])


def identify(docs: DataFrame, model: LanguageModel, penalty: float = 8.0, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score, spans) of every row of ``docs``.

    ``spans`` lists the stretches of one language in order, as character
    offsets; ``lang_pred`` is the language with most letters and ``score`` its
    share of all letters. Words in a script that no language of the model uses
    belong to none; a text of such words alone gets the first language with score 0 and no span.
    A text without words (null and empty ones too), and any text under a
    model without languages, gives "und", score 0 and no span.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(
        partial(_label_batches, model=shared, penalty=penalty),
        "doc_id long, lang_pred string, score double, "
        "spans array<struct<start: int, end: int, lang: string>>")
