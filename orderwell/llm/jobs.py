"""Ready-to-run jobs over a folder of tables, one Parquet dataset each.

Every job takes a session and the folder and returns a DataFrame over all of its table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwell.llm import (
    bpe, digest_index, hidden_markov, language_id, licenses, line_rules, metric_search, mixing, near_dedup, quality, toxicity,
)
from orderwell.llm.tables import documents, held_out


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Which licenses each document names, where the first and last mention begin, and how sure it is."""
    phrases = F.filter("matches", lambda m: m["phrase"])

    def labels(matches: Column | str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")

    return licenses.scan_licenses(documents(spark, folder)).withColumn("base", phrases).select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min(F.transform("base", lambda m: m["start"])).alias("first_word"),
        F.array_max(F.transform("base", lambda m: m["start"])).alias("last_word"),
        labels("base").alias("base_labels"), labels("matches").alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["coverage"])), F.lit(0.0)).alias("score"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity by a network trained on the labelled ones."""
    docs = documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    return toxicity.score_toxicity(docs, toxicity.learn(docs, labels)).select(
        "doc_id", held_out("doc_id", 5, 0).alias("held_out"), "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language from the labelled ones."""
    docs, held = documents(spark, folder), held_out("doc_id", 5, 0)
    return language_id.identify_languages(docs, language_id.learn(docs.where(~held))).select(
        "doc_id", held.alias("held_out"), "lang_pred", "score")


def search_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return metric_search.search_top(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Rake the documents' token weights to tempered shares and draw a sample by them."""
    return mixing.mix_documents(documents(spark, folder))


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which near-duplicate group each document is in, and whether it is the one that stays."""
    return near_dedup.link_near_duplicates(documents(spark, folder))


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each text, decode it again, and return digests of both for comparison."""
    definition = bpe.tokenizer_file()
    both = bpe.decode_documents(bpe.encode_documents(documents(spark, folder).select("doc_id", "text"), definition), definition)
    return both.select("doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
                       F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def score_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under a model of the documents outside the held-out fold."""
    held = held_out("doc_id", 7, 2)
    return hidden_markov.score_documents(documents(spark, folder), ~held).withColumn("held_out", held)


def find_exact_copies(spark: SparkSession, folder: str, index: str | None = None) -> DataFrame:
    """Which document stays of each group of equal texts, by way of a digest index.

    ``index`` is the folder of an index of earlier batches; without one a new index is started.
    """
    table = digest_index.create_index(spark, index)
    return digest_index.find_exact_copies(documents(spark, folder), table).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality by its nearest labelled documents."""
    docs = documents(spark, folder).select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    return quality.score_quality(docs, quality.learn(docs, labels)).select(
        "doc_id", held_out("doc_id", 5, 0).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= quality.THRESHOLD).cast("int").alias("predicted"))


def apply_line_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules once their bad lines are removed, and what the rules counted."""
    return line_rules.clean_documents(documents(spark, folder)).drop("text")
