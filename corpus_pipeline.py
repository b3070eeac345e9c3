"""From raw documents to token ids: the stages of a training corpus.

Every stage takes the documents that the one before it kept, written as Parquet,
and all but the last return the same columns. ``run`` applies them in turn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from armlytics.llm import bpe, language, mixing, near_duplicates, toxicity
from armlytics.llm.tables import materialise


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text in a known language, NULL and empty ones included."""
    return language.keep_identified(docs, language.learn_filters(docs))


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not. NULL counts as empty text; repeated rows share their fate."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return toxicity.keep_clean(docs, toxicity.learn_toxicity(docs, labels))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates. Empty texts are copies of each other; NULL texts all stay."""
    repeated = materialise(near_duplicates.near_duplicate_classes(docs).where("not kept").select("doc_id"), "repeated")
    return docs.join(repeated, "doc_id", "left_anti").select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share of the words. NULL and empty texts keep one copy."""
    return mixing.take_copies(docs)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, as packed little-endian 32-bit integers; none for NULL and empty texts."""
    return bpe.encode_texts(docs, bpe.rank_file_in()).select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("language", known_language),
    ("toxicity", not_toxic),
    ("near duplicates", without_near_duplicates),
    ("mix", mixed_sources),
    ("tokens", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialise(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
