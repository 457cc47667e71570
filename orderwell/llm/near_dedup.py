"""Near-duplicate documents by MinHash bands and odd sketches.

A document is the set of its distinct shingles, runs of a few words.  Its MinHash samples serve
twice: groups of four make the band keys that bring similar documents together, and all
of them are folded into a parity bitmap, the odd sketch.  The population count of two
sketches' XOR estimates how many samples differ, precisely so for high similarities.
Pairs that pass form loose clusters, and within those the full sets decide.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import exp, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderwell.llm.components import connected_components
from orderwell.llm.tables import split_by_keys, staged, without_keys
from orderwell.llm.words import NOT_SPACE, Words, find_words, mix, slices

#: Words in a shingle, unless a caller asks for another length.
SHINGLE_WORDS = 4
#: Links need 100 * intersection >= SIMILAR_PERCENT * union.
SIMILAR_PERCENT = 80

BANDS, ROWS = 20, 4  # a pair at 0.8 shares no band with probability (1 - 0.8**4)**20 = 0.00003
SAMPLES = BANDS * ROWS
SKETCH_BITS = 1024

#: Buckets and clusters beyond so many documents are compared block by block.
SKETCH_BLOCK, SET_BLOCK = 256, 128

_MULTIPLIERS = (mix(np.arange(1, SAMPLES + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_ROLL = np.uint64(0x9E3779B97F4A7C15)


def most_differing_bits() -> int:
    """The largest XOR count of two sketches that may belong to a linked pair.

    A similarity J leaves 2 * SAMPLES * (1 - J) samples unshared, and m of these set
    (1 - exp(-2m / SKETCH_BITS)) / 2 of the bits.  Five standard deviations are allowed.
    """
    share = SIMILAR_PERCENT / 100
    least = share - 5 * sqrt(share * (1 - share) / SAMPLES)
    return int(SKETCH_BITS / 2 * (1 - exp(-4 * SAMPLES * (1 - least) / SKETCH_BITS))) + 1


def shingles(words: Words, length: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's shingles of ``length`` words in order, and where each text's begin.

    A text of fewer words has one shingle, the whole sequence; one without words has none.
    """
    h, n = words.hashes(), np.diff(words.first)
    full = n >= length
    offsets = np.concatenate([[0], np.cumsum(np.where(full, n - length + 1, n > 0))])
    out, alone = np.empty(offsets[-1], np.uint64), np.zeros(offsets[-1], bool)
    short = np.flatnonzero((n > 0) & ~full)
    alone[offsets[short]] = True
    value = np.zeros(len(short), np.uint64)
    for k in range(length - 1):
        more = n[short] > k
        value[more] = value[more] * _ROLL + h[words.first[short[more]] + k]
    out[alone] = mix(value)
    if len(h) >= length:
        last = len(h) - length + 1
        rolled = np.zeros(last, np.uint64)
        for k in range(length):
            rolled = rolled * _ROLL + h[k:last + k]
        out[~alone] = mix(rolled[words.doc[:last] == words.doc[length - 1:]])
    return out, offsets


def _signatures(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Band keys and odd sketches of texts that all have shingles."""
    narrow = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.empty((len(offsets) - 1, SAMPLES), np.uint64)
    for k in range(SAMPLES):
        least[:, k] = np.minimum.reduceat(narrow * _MULTIPLIERS[k], offsets[:-1])
    samples = mix(least + (np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32)))
    keys = np.zeros((len(least), BANDS), np.uint64)
    for r in range(ROWS):
        keys = keys * _ROLL + samples[:, r::ROWS]
    at = np.arange(len(least))[:, None] * SKETCH_BITS + (samples % np.uint64(SKETCH_BITS)).astype(np.int64)
    parity = np.bincount(at.ravel(), minlength=len(least) * SKETCH_BITS).reshape(len(least), SKETCH_BITS) & 1
    return mix(keys).view(np.int64), np.packbits(parity.astype(np.uint8), axis=1)


def _sketch_batches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            hashes, offsets = shingles(find_words(part.column("text"), NOT_SPACE), length)
            sets = [np.unique(hashes[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
            some = np.diff(offsets) > 0
            digest = [np.array([s.sum(), mix(s).sum()]).tobytes() if len(s) else None for s in sets]
            keys: list = [None] * len(sets)
            sketches: list = [None] * len(sets)
            if some.any():
                band_keys, bits = _signatures(hashes, np.append(offsets[:-1][some], offsets[-1]))
                for i, k, b in zip(np.flatnonzero(some), band_keys, bits):
                    keys[i], sketches[i] = k, b.tobytes()
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(map(len, sets), pa.int64()), pa.array(digest, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
                ["doc_id", "n_shingles", "digest", "bands", "sketch"])


def sketch_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Shingle count, set digest, band keys and odd sketch of each document's whole text."""
    return docs.select("doc_id", "text").mapInArrow(lambda batches: _sketch_batches(batches, shingle_words), T.StructType([
        T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("n_shingles", T.LongType()),
        T.StructField("digest", T.BinaryType()), T.StructField("bands", T.ArrayType(T.LongType())),
        T.StructField("sketch", T.BinaryType())]))


def _whole_units(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup batches sorted by ``unit`` so that none is cut; with where each unit begins."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        unit = batch.column("unit").to_numpy()
        if not len(unit):
            continue
        if rest and unit[-1] == rest[0].column("unit")[0].as_py() == unit[0]:
            rest.append(batch)
            continue
        before = np.flatnonzero(unit != unit[-1])
        cut = int(before[-1]) + 1 if len(before) else 0
        table = pa.Table.from_batches([*rest, batch.slice(0, cut)])
        if table.num_rows:
            yield table, _starts(table)
        rest = [batch.slice(cut)]
    if rest:
        table = pa.Table.from_batches(rest)
        yield table, _starts(table)


def _starts(table: pa.Table) -> np.ndarray:
    unit = table.column("unit").to_numpy()
    return np.concatenate([[0], np.flatnonzero(unit[1:] != unit[:-1]) + 1, [len(unit)]])


def _stars(ids: np.ndarray, alike: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from each id to the smallest id it is connected with through ``alike``."""
    order = np.argsort(ids)
    ids, alike = ids[order], alike[np.ix_(order, order)]
    label = np.arange(len(ids))
    while True:
        lower = np.where(alike, label, len(ids)).min(axis=1)
        lower = np.minimum(lower, label)[np.minimum(lower, label)]
        if (lower == label).all():
            break
        label = lower
    moved = label != np.arange(len(ids))
    return ids[moved], ids[label[moved]]


def _links(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    a, b = (np.concatenate(x) if found else np.zeros(0, np.int64) for x in (zip(*found) if found else ((), ())))
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _compare_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    most = most_differing_bits()
    for table, starts in _whole_units(batches):
        ids = table.column("id").to_numpy()
        bits = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint64).reshape(len(ids), -1)
        found = []
        pairs = starts[:-1][np.diff(starts) == 2]
        near = np.bitwise_count(bits[pairs] ^ bits[pairs + 1]).sum(axis=1, dtype=np.int64) <= most
        found.append((ids[pairs[near]], ids[pairs[near] + 1]))
        for a, b in zip(starts[:-1], starts[1:]):
            if b - a > 2:
                own = bits[a:b]
                differing = sum(np.bitwise_count(x[:, None] ^ x[None]).astype(np.int32) for x in own.T)
                found.append(_stars(ids[a:b], differing <= most))
        yield _links(found)


def _compare_sets(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for table, starts in _whole_units(batches):
        ids, texts = table.column("id").to_numpy(), pa.concat_arrays(table.column("text").cast(pa.large_string()).chunks)
        found = []
        for a, b in zip(starts[:-1], starts[1:]):
            hashes, offsets = shingles(find_words(texts.slice(a, b - a), NOT_SPACE), length)
            sets = [np.unique(hashes[x:y]) for x, y in zip(offsets[:-1], offsets[1:])]
            sizes = np.array([len(s) for s in sets])
            owner = np.repeat(np.arange(len(sets)), sizes)
            every = np.concatenate(sets)
            order = np.argsort(every, kind="stable")
            every, owner = every[order], owner[order]
            alike = np.zeros((len(sets), len(sets)), bool)
            for i, own in enumerate(sets):
                low, high = np.searchsorted(every, own), np.searchsorted(every, own, "right")
                count = high - low
                at = np.repeat(low - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())
                shared = np.bincount(owner[at], minlength=len(sets))
                alike[i] = 100 * shared >= SIMILAR_PERCENT * (sizes[i] + sizes - shared)
            found.append(_stars(ids[a:b], alike))
        yield _links(found)


def _link_within(members: DataFrame, block: int, attach: Callable[[DataFrame], DataFrame], compare) -> DataFrame:
    """(a, b): links that connect all ``members`` (group, id) whom ``compare`` finds alike within a group.

    A group is dealt into blocks, and its smallest id, the hub, joins every block.  Members
    that a block connects with the hub are connected with each other, so they aren't
    compared across blocks.  Any others are then compared with the whole group, block by
    block.  ``attach`` adds to (id, unit) what ``compare`` reads.
    """

    def compared(units: DataFrame) -> DataFrame:
        return attach(units).repartition("unit").sortWithinPartitions("unit").mapInArrow(compare, "a long, b long")

    def dealt(size: str) -> Column:
        return F.ceil(F.expr(size) / block).cast("int")

    def own(blocks: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(blocks)).cast("int")

    groups = staged(members.groupBy("group").agg(F.count("*").alias("size"), F.min("id").alias("hub")).where("size > 1"), "groups")
    sized = members.join(groups, "group").withColumn("blocks", dealt("size"))
    places = F.when(F.expr("id = hub"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(own("blocks")))
    links = staged(compared(sized.select("id", "group", F.explode(places).alias("place")).select(
        "id", F.xxhash64("group", "place").alias("unit"))), "links")

    apart = staged(sized.where("blocks > 1 and id != hub").join(
        links.toDF("id", "hub"), ["id", "hub"], "left_anti").select("group", "id", F.lit(True).alias("apart")), "apart")
    if apart.isEmpty():
        return links
    counts = apart.groupBy("group").agg(F.count("*").alias("n_apart"))
    again = sized.join(counts, "group").join(apart, ["group", "id"], "left").withColumn(
        "apart_blocks", dealt("n_apart")).withColumn("hub_blocks", dealt("size - n_apart"))
    among_apart = F.transform(F.sequence(F.lit(0), F.col("apart_blocks") - 1), lambda k: F.xxhash64(
        "group", F.lit("apart"), F.least(own("apart_blocks"), k), F.greatest(own("apart_blocks"), k)))
    with_others = F.transform(F.sequence(F.lit(0), F.col("hub_blocks") - 1), lambda k: F.xxhash64(
        "group", F.lit("others"), own("apart_blocks"), k))
    from_others = F.transform(F.sequence(F.lit(0), F.col("apart_blocks") - 1), lambda k: F.xxhash64(
        "group", F.lit("others"), k, own("hub_blocks")))
    units = F.when(F.col("apart"), F.concat(among_apart, with_others)).otherwise(from_others)
    return links.unionByName(compared(again.select("id", F.explode(units).alias("unit"))))


def link_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept): one row per document.

    ``docs`` needs doc_id (a whole number) and text; other columns are ignored.  Documents
    are linked when their shingle sets have a Jaccard similarity of 0.8 or more;
    ``component_id`` is the smallest doc_id reachable through links, and that document is
    kept.  Null or wordless texts have an empty set and are linked with nothing.  Rows that
    repeat a doc_id each get a row.  A row without a doc_id is linked with nothing and kept.
    """
    sketched = staged(sketch_documents(docs.withColumn("doc_id", F.col("doc_id").cast("long")), shingle_words), "sketches")
    linked = sketched.where("doc_id is not null and digest is not null")
    # Equal sets are one node of the graph, so groups of copies cost one comparison.
    nodes = staged(linked.groupBy("digest").agg(F.min("doc_id").alias("id")), "nodes")
    signatures = linked.join(nodes.select(F.col("id").alias("doc_id"), F.col("digest").alias("_digest")), "doc_id").where(
        "digest = _digest").select(F.col("doc_id").alias("id"), "bands", "sketch").dropDuplicates(["id"])
    signatures = staged(signatures, "signatures")
    in_buckets = signatures.select(F.explode("bands").alias("group"), "id")
    loose = connected_components(_link_within(
        in_buckets, SKETCH_BLOCK, lambda units: units.join(signatures.select("id", "sketch"), "id"), _compare_sketches))

    def with_text(units: DataFrame) -> DataFrame:
        units = staged(units, "units")
        texts, _ = split_by_keys(docs.select(F.col("doc_id").cast("long").alias("id"), "text"), units, "id")
        return units.join(texts, "id")

    links = _link_within(loose.select(F.col("component").alias("group"), "id"), SET_BLOCK, with_text,
                         lambda batches: _compare_sets(batches, shingle_words))
    components = connected_components(links).withColumnRenamed("component", "component_id")

    of_digest = staged(nodes.join(components, "id", "left").select(
        "digest", F.coalesce("component_id", "id").alias("component_id")), "components")
    return sketched.select("doc_id", "n_shingles", "digest").join(of_digest, "digest", "left").select(
        "doc_id", "n_shingles", F.when(F.col("digest").isNull(), F.col("doc_id")).otherwise(
            F.col("component_id")).alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The documents that stay: the one with the smallest doc_id of each linked group.

    Columns and rows stay as they are.  Rows that repeat a doc_id stay or go together, and
    rows without a doc_id stay.
    """
    return without_keys(docs, link_near_duplicates(docs, shingle_words).where("not kept").select("doc_id"), "doc_id")
