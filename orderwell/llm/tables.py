"""Helpers that several operators share: staging, text clean-up and prefilters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwell.session import fresh_dir

UPPER_ASCII = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Positions of the prefilter; its bitmaps take an eighth of that in bytes (4 MB).
FILTER_BITS = 1 << 25
#: Positions in one bitmap of ``bitmap_construct_agg``.
_BITMAP_BITS = 32768


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write a result to the shared work folder and read it back, which cuts its lineage."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; pure ASCII texts take the faster built-in path."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER_ASCII, UPPER_ASCII.lower()))


def held_out(doc_id: str | Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that no model learns from."""
    key = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(key.cast("string")) % folds == fold, F.lit(False))


def _place(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))


def split_by_keys(df: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Part ``df`` into rows whose key may be among ``keys`` and rows whose key surely isn't.

    A one-hash Bloom filter of at most 1,024 bitmaps of 4 KB is broadcast, so wide rows
    that need no join aren't shuffled for one.  Rows without a key are in the second part.
    """
    place = _place(F.col(key))
    bitmaps = keys.where(F.col(key).isNotNull()).select(place.alias("_place")).groupBy(
        F.expr("_place div 32768").alias("_bitmap")).agg(
        F.bitmap_construct_agg(F.col("_place") % _BITMAP_BITS).alias("_bits"))
    with_bits = df.withColumn("_bitmap", F.when(F.col(key).isNotNull(), (place / _BITMAP_BITS).cast("long"))).join(
        F.broadcast(bitmaps), "_bitmap", "left")
    position = (place % _BITMAP_BITS).cast("int")
    byte = F.conv(F.hex(F.substring(F.col("_bits"), (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    may = F.coalesce(F.getbit(byte, position % 8) == 1, F.lit(False))
    return with_bits.where(may).select(*df.columns), with_bits.where(~may).select(*df.columns)


def without_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows of ``df`` whose key isn't in the first column of ``keys``; only possible matches are shuffled."""
    rows, keys = df.select(F.struct("*").alias("_row"), F.col(key).alias("_key")), keys.toDF("_key")
    may, clear = split_by_keys(rows, keys, "_key")
    return clear.unionByName(may.join(keys, "_key", "left_anti")).select("_row.*")
