"""Named corpus queries: each reads whole tables under a folder and returns an operator's result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlens.llm import (
    alignment,
    collocations,
    language,
    licenses,
    mixing,
    neighbours,
    pieces,
    scoring,
    sharding,
    simhash,
    tokens,
    urls,
    walks,
)
from quarterlens.llm.scratch import stored


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: 3-word shingles, at most 2 differing bits."""
    return simhash.near_duplicate_groups(documents(spark, sf_dir), width=3, max_bits=2)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of them; ``held_out`` marks the rest."""
    docs = documents(spark, sf_dir).withColumn(
        "held_out", F.expr("crc32(cast(doc_id as string)) % 3 = 1"))
    model = language.train(docs.where("not held_out").select("text", "lang"))
    return language.identify(docs, model).select(
        "doc_id", F.expr("crc32(cast(doc_id as string)) % 3 = 1").alias("held_out"),
        "lang_pred", "score", "spans")


def source_mixing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rate and number of copies of every document that bring the corpus to the target domains."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    shares = [F.col("shares")[i].alias(f"share_{name}") for i, name in enumerate(mixing.TARGETS)]
    return mixing.mix(documents(spark, sf_dir), labels).select(
        "doc_id", "tokens", *shares, "rate", "copies")


def piece_encoding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives the text again."""
    return pieces.encode_documents(documents(spark, sf_dir))


SHARDS = 40


def even_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents moved from their present files into 40 shards of nearly equal bytes."""
    text = F.coalesce("text", F.lit(""))
    return sharding.reshard(sharding.with_old_shard(documents(spark, sf_dir)), SHARDS).select(
        "doc_id", (F.octet_length(text) + sharding.ROW_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "old_shard")


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every known license notice in the documents, with the share of it that the text holds."""
    return licenses.scan(documents(spark, sf_dir), licenses.notices(spark))


def line_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document, in all and by line."""
    return tokens.count_tokens(documents(spark, sf_dir))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 5 nearest embeddings of every fiftieth one, among all others."""
    return neighbours.nearest(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), "id % 50 = 0")


def edit_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited form of it, how alike they are, and its class of near copies."""
    return walks.near_copies(stored(walks.edit_test(documents(spark, sf_dir)), "edit-fingerprints"))


def model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language-model score of every document, learned from nine tenths of them; ``held_out`` marks the rest."""
    scored = scoring.score_documents(documents(spark, sf_dir), F.expr("crc32(cast(doc_id as string)) % 10 != 0"))
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def phrase_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words keep together most."""
    return collocations.collocations(documents(spark, sf_dir))


URL_RULES = [
    urls.Rule("org", "/", urls.ALLOW),
    urls.Rule("example.org", "/es/", urls.BLOCK),
    urls.Rule("example.org", "/en/1", urls.BLOCK),
    urls.Rule("com", "/fr/", urls.ALLOW),
    urls.Rule("com", "/de/", urls.BLOCK),
]


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return urls.judge(spark.read.parquet(f"{sf_dir}/pages.parquet"), URL_RULES)


def tokenizer_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer meet in every document."""
    return alignment.align_tokenizers(documents(spark, sf_dir))
