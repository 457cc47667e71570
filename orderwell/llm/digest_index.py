"""Exact duplicates by a persistent index of text digests.

The index is a folder that holds a table bucketed and sorted by digest; any session can open it.  A
new batch is reduced to one row per digest before it is shuffled, sort-merge anti-joined with
the index, which is read in its buckets without a shuffle, and what is new is appended under the
batch's name.  A batch that is repeated under its name, say because its results were lost, is
answered as it was the first time.  Texts are equal when they are identical after lower-casing
A-Z; a null text counts as an empty one.
"""

from __future__ import annotations

import uuid
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwell.llm.tables import lower_ascii, split_by_keys, staged
from orderwell.session import fresh_dir


def text_digest() -> Column:
    """SHA-256 of the normalised ``text`` column in UTF-8."""
    return F.unhex(F.sha2(lower_ascii(F.coalesce("text", F.lit(""))), 256))


def create_index(spark: SparkSession, folder: str | None = None, buckets: int | None = None) -> str:
    """Open the index kept in ``folder``, starting an empty one if there is none, and return its table's name.

    Without a folder a new one below the session's work folder is used.  ``buckets`` is for a
    new index only and defaults to the session's number of shuffle partitions; choose it for
    the size the index will reach.
    """
    folder = folder or fresh_dir(spark, "digest-index")
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The files alone don't tell how many buckets there are, so that is kept beside them.
    spark.range(1).select(F.lit(buckets).alias("buckets")).write.mode("ignore").parquet(f"{folder}/layout")
    buckets = spark.read.parquet(f"{folder}/layout").first()["buckets"]
    name = f"digest_index_{sha256(folder.encode()).hexdigest()[:16]}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} (digest BINARY, doc_id BIGINT, batch STRING) USING parquet "
              f"OPTIONS (path '{folder}/digests') CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS")
    return name


def _register(digests: DataFrame, index: str, batch: str | None) -> tuple[DataFrame, DataFrame]:
    """Append the digests that the index lacks.

    Returns one row per digest of the batch, (digest, largest, group_size), and those of
    them that no other batch brought before.
    """
    spark = digests.sparkSession
    groups = staged(digests.groupBy("digest").agg(
        F.max("doc_id").alias("largest"), F.count("*").alias("group_size")), "digests")
    known = spark.table(index)
    others = known.where(F.col("batch") != batch) if batch else known
    new = staged(groups.join(others.select("digest").hint("merge"), "digest", "left_anti"), "new-digests")
    missing = new
    if batch:
        own = known.where(F.col("batch") == batch).select("digest")
        missing = staged(new.join(own.hint("merge"), "digest", "left_anti"), "missing-digests")
    # Dealt out like the buckets, so a batch adds one file to each of them.
    detail = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE EXTENDED {index}").collect()}
    missing.select("digest", F.col("largest").alias("doc_id"), F.lit(batch or uuid.uuid4().hex).alias("batch")).repartition(
        int(detail["Num Buckets"]), "digest").write.insertInto(index)
    return groups, new


def find_exact_copies(docs: DataFrame, index: str, batch: str | None = None) -> DataFrame:
    """Add a batch to the index and tell for each of its documents which one stays.

    ``docs`` needs doc_id (a whole number) and text; other columns are ignored.  Returns
    (doc_id, keep_id, group_size, kept, digest), one row per row of ``docs``.  The largest
    doc_id of a text's first batch stays; ``group_size`` counts the rows of this batch.
    Running a batch again gives the same result.  Of rows without a doc_id none is kept
    unless no equal text has one.
    """
    digests = staged(docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_digest().alias("digest")), "texts")
    groups, _ = _register(digests, index, batch)
    # Two written tables meet here, so adaptive execution can split a text with very many copies.
    stays = staged(groups.join(docs.sparkSession.table(index).select("digest", F.col("doc_id").alias("keep_id")),
                               "digest").select("digest", "keep_id", "group_size"), "stays")
    return digests.join(stays, "digest").select(
        "doc_id", "keep_id", "group_size", F.expr("doc_id <=> keep_id").alias("kept"), "digest")


def drop_exact_copies(docs: DataFrame, index: str, batch: str | None = None) -> DataFrame:
    """Add a batch to the index and return one row for each text that was new to it.

    The row with the largest doc_id stays, whole and as it was; among rows that repeat that
    doc_id too, any one.  Texts without a copy aren't shuffled.  Name the
    ``batch`` to be able to repeat it after a failure: the same documents return the same rows.
    """
    rows = docs.select(F.struct("*").alias("_row"), text_digest().alias("_digest"),
                       F.struct(F.col("doc_id").isNotNull(), F.col("doc_id")).alias("_order"))
    digests = rows.select(F.col("_order")["doc_id"].cast("long").alias("doc_id"), F.col("_digest").alias("digest"))
    groups, new = _register(digests, index, batch)
    known = groups.join(new, "digest", "left_anti")
    shared = staged(known.select("digest", F.lit(True).alias("known")).union(
        new.where("group_size > 1").select("digest", F.lit(False))).toDF("_digest", "_known"), "shared")
    may, alone = split_by_keys(rows, shared, "_digest")
    one = may.join(shared, "_digest", "left").where("_known is null or not _known").groupBy("_digest").agg(
        F.max_by("_row", "_order").alias("_row"))
    return alone.select("_row.*").unionByName(one.select("_row.*"))
