"""Document rates that bring a corpus to target domain weights.

A classifier learned from a labelled table gives every document a probability
for each domain. Projected-gradient least squares then finds the nonnegative
rates, closest to 1, whose expected token totals by domain match the targets.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlens.llm.scratch import stored

DOMAINS = ("good", "low", "toxic")
TARGETS = {"good": 0.95, "low": 0.05, "toxic": 0.0}
# The classifier is fitted on at most this many labelled documents, chosen by a hash of their id.
TRAINING_DOCUMENTS = 20_000
# Its features are the most frequent words and runs of symbols among them.
FEATURES = 1 << 13
# The passes end when one changes every domain's total by less than this share of all tokens.
TOLERANCE = 2e-3


def label_domains(labels: DataFrame) -> DataFrame:
    """(doc_id, domain) of labelled documents: toxic first, else good or low by quality.

    Rows without an id or without both labels are left out; if an id repeats,
    its largest domain name holds.
    """
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").otherwise("low")
    return (labels.where("doc_id is not null and quality is not null and toxic is not null")
            .groupBy("doc_id").agg(F.max(domain).alias("domain")))


def domain_posteriors(docs: DataFrame, domains: DataFrame, names: tuple[str, ...] = DOMAINS,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, tokens, shares) of every row: its words, and a probability for each name in order.

    Logistic regression over the frequent words that a text holds. With fewer
    than two domains among the labelled documents, or no word at all, all get equal shares.
    """
    words = F.regexp_extract_all(F.lower(F.coalesce(F.col(text_col), F.lit(""))),
                                 F.lit(r"\p{L}+|[^\p{L}\s]+"), F.lit(0))
    rows = docs.select(F.col(id_col).alias("doc_id"), words.alias("words"))
    tokens = F.size("words").cast("long").alias("tokens")
    equal = rows.select("doc_id", tokens, F.array(*[F.lit(1.0 / len(names))] * len(names)).alias("shares"))
    number = F.array_position(F.array(*map(F.lit, names)), F.col("domain")) - 1
    chosen = (domains.where(F.col("domain").isin(*names))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS))
    training = stored(rows.join(chosen, "doc_id").select("words", number.cast("double").alias("label")),
                      "mixing-training")
    if (training.select("label").distinct().count() < 2
            or training.where("size(words) > 0").isEmpty()):
        return equal
    counted = CountVectorizer(inputCol="words", outputCol="features", vocabSize=FEATURES, minDF=1,
                              binary=True).fit(training)
    model = LogisticRegression(maxIter=40, regParam=1e-4, standardization=False,
                               family="multinomial").fit(counted.transform(training))
    # The model numbers only the domains up to the last one that it has seen.
    shares = F.concat(vector_to_array("probability"),
                      F.array_repeat(F.lit(0.0), len(names) - model.numClasses))
    return model.transform(counted.transform(rows)).select("doc_id", tokens, shares.alias("shares"))


def _rate(steps: list[np.ndarray]):
    """A row's rate after the given steps, each projected onto the nonnegative numbers."""
    rate = F.lit(1.0)
    if steps:
        moves = F.array(*[F.array(*[F.lit(float(x)) for x in step]) for step in steps])
        rate = F.aggregate(moves, rate, lambda r, move: F.greatest(F.lit(0.0), r + sum(
            F.col("shares")[i] * move[i] for i in range(len(steps[0])))))
    return rate


def mixing_rates(posteriors: DataFrame, weights: list[float]) -> DataFrame:
    """``posteriors`` with a ``rate`` per row; the rates keep the corpus's total of tokens.

    Least squares in the norm that counts each document by its tokens: the
    step length 1 then never overshoots, and documents with equal shares get
    equal rates, whatever their length. Every pass is one aggregate of a few
    numbers over the small table of shares. A domain that no document belongs
    to can't be filled; the rest still approach their targets. Empty texts keep their computed rate.
    """
    table = stored(posteriors, "domain-shares")
    size = len(weights)
    share = [F.col("shares")[i] for i in range(size)]
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    first = table.agg(F.sum("tokens"), *[F.sum(F.col("tokens") * share[i] * share[j])
                                         for i, j in pairs]).first()
    total = float(first[0] or 0)
    metric = np.zeros((size, size))
    for (i, j), value in zip(pairs, first[1:]):
        metric[i, j] = metric[j, i] = value or 0.0
    inverse = np.linalg.pinv(metric, rcond=1e-9)
    target = total * np.array(weights, float) / sum(weights)
    steps: list[np.ndarray] = []
    before = None
    while total:
        reached = table.select("tokens", "shares", _rate(steps).alias("rate")).agg(
            *[F.sum(F.col("tokens") * F.col("rate") * s) for s in share]).first()
        gap = target - np.array(reached, float)
        if before is not None and np.abs(gap - before).max() <= TOLERANCE * total:
            break
        before = gap
        steps.append(inverse @ gap)
    return table.withColumn("rate", _rate(steps))


def mix(docs: DataFrame, labels: DataFrame, targets: dict[str, float] | None = None,
        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, tokens, shares, rate, copies) of every row of ``docs``.

    ``copies`` is the rate rounded up or down by a hash of the id, so that the
    copies of many documents add up to their rates and a rerun decides alike.
    """
    targets = targets or TARGETS
    posteriors = domain_posteriors(docs, label_domains(labels), tuple(targets), id_col, text_col)
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)
    return mixing_rates(posteriors, list(targets.values())).withColumn(
        "copies", F.floor(F.col("rate") + chance).cast("int"))
