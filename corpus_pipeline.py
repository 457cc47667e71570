"""From raw documents to encoded training text.

Each stage takes the session, the documents its predecessor left and the folder of input
tables, and returns documents.  Results are written as Parquet between stages.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwell.llm import bpe, digest_index, mixing, near_dedup, quality
from orderwell.llm.tables import documents, staged


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that their nearest labelled neighbours vote down."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    model = quality.learn(documents(spark, folder), labels)
    return quality.score_quality(docs.select(F.struct("*").alias("row"), "text"), model).where(
        F.col("quality_score") >= quality.THRESHOLD).select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return digest_index.drop_exact_copies(docs, digest_index.create_index(spark))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return near_dedup.drop_near_duplicates(docs, shingle_words=5)


def sample_to_target_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sample documents so that sources, languages and topics get their target shares."""
    return mixing.sample_mix(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add each document's token ids."""
    return bpe.encode_documents(docs, bpe.tokenizer_file())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good_quality),
    ("exact copies", drop_exact_copies),
    ("near duplicates", drop_near_duplicates),
    ("mix", sample_to_target_mix),
    ("encode", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over the folder's documents."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
