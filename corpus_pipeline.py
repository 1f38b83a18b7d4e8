"""From raw documents to training pieces: identify languages, drop near copies, mix, encode.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame that is
written as Parquet and read again as the next stage's documents. All but the
last return the columns of the documents they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlens.llm import language, mixing, pieces, simhash
from quarterlens.llm.scratch import stored


def _attach(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """``docs`` with the columns of ``decisions`` (one row per id); rows without one go."""
    return docs.join(decisions.withColumnRenamed("doc_id", "_id"), F.col("doc_id") == F.col("_id")).drop("_id")


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a language, and name it where ``lang`` is null.

    Texts without a letter go, null and empty ones too, and so do texts in a script that no
    known language uses, and rows without an id, which later stages couldn't tell apart.
    If no document names its language, none can be learned, and all texts with letters stay as they are.
    """
    docs = docs.where("doc_id is not null")
    model = language.train(docs)
    if not model.languages:
        return docs.where(r"text rlike '\\p{L}'")
    found = language.identify(docs, model).where("score > 0")
    decided = found.groupBy("doc_id").agg(F.min("lang_pred").alias("_lang"))
    return (_attach(docs, decided).where(r"text rlike '\\p{L}'")
            .withColumn("lang", F.coalesce("lang", "_lang")).select(docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id.

    Rows that repeat an id are one document and leave one row.
    """
    groups = simhash.near_duplicate_groups(docs, width=3, max_bits=2)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the domains reach their target weights."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    copies = stored(mixing.mix(docs, labels).where("copies > 0")
                    .groupBy("doc_id").agg(F.max("copies").alias("_copies")), "copies")
    return (_attach(docs, copies).withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies")))
            .select(docs.columns))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document that is left."""
    return pieces.encode_documents(docs)


STAGES = [
    ("language identification", identify_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``; return the last one's rows."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
