"""What conversations share: a trie of their turns, built by cutting sequences at half depth.

A node stands for a distinct sequence of first turns.  Stepping down turn by turn would take as many
rounds as the longest conversation has turns.  Instead every sequence is cut in the middle (van Emde Boas):
the cut prefix gets a name, the upper halves form one trie, and the lower halves hang in
forests below the names.  All of them are cut again in the next round, so ``log2`` of the depth
rounds leave single turns, which are the nodes.  After each cut equal pieces are counted together, so a
beginning that very many conversations share soon is a single row.

Totals are grafted the same way.  First each node adds up what lies within its own half, then
the totals of the lower tries are carried to the ends of the upper ones, from the deepest cut upward.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwell.llm.tables import staged

WORD = r"[^\x20\x09-\x0D]+"
#: Names and turns are told apart by so many bytes of SHA-256; a turn's word count follows in eight more.
NAME_BYTES, TURN_BYTES = 16, 24
#: Ids of conversations are joined in lists of at most so many before they are hashed.
LISTED = 1 << 13

NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_sha256 string")


def gather_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, turns): the role and text of each conversation's turns, in order, those without a number first.

    A null role or text becomes an empty one.  Turns with equal numbers are ordered by role and text.
    A conversation is one row, so it has to fit into memory, its copies and relatives needn't.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn), _by_turn).alias("turns")).select(
        "conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def _by_turn(a: Column, b: Column) -> Column:
    order = F.lit(0)
    for name in ("text", "role"):
        order = F.when(a[name] < b[name], -1).when(a[name] > b[name], 1).otherwise(order)
    return F.when(a["turn"].eqNullSafe(b["turn"]), order).when(a["turn"].isNull() | (a["turn"] < b["turn"]), -1).otherwise(1)


def _packed(turns: Column) -> Column:
    """A conversation as a row of bytes, ``TURN_BYTES`` for each turn."""
    def pack(t: Column) -> Column:
        whole = F.sha2(F.concat_ws("/", F.length(t["role"]).cast("string"), t["role"], t["text"]), 256)
        words = F.lpad(F.hex(F.regexp_count(t["text"], F.lit(WORD)).cast("long")), 16, "0")
        return F.concat(F.left(whole, F.lit(2 * NAME_BYTES)), words)

    return F.unhex(F.array_join(F.transform(turns, pack), ""))


def _name(root: Column, turns: Column) -> Column:
    return F.unhex(F.left(F.sha2(F.concat(root, turns), 256), F.lit(2 * NAME_BYTES)))


def _cut(pieces: DataFrame, half: int) -> DataFrame:
    """Cut pieces after ``half`` turns, name the cut prefixes, and count equal pieces together."""
    size, at = F.octet_length("turns"), half * TURN_BYTES
    first, cut = F.substring("turns", 1, at), F.col("cut")
    fields = ["root", "depth", "turns", "name", "seq"]

    def piece(*columns: Column) -> Column:
        return F.struct(*(c.alias(name) for c, name in zip(columns, fields)))

    whole = piece(*map(F.col, fields))
    upper = piece(F.col("root"), F.col("depth"), first, cut, F.when(size == at, F.col("seq")))
    lower = piece(cut, F.col("depth") + half, F.expr(f"substring(turns, {at + 1})"), F.col("name"), F.col("seq"))
    parts = F.when(size < at, F.array(whole)).when(size == at, F.array(upper)).otherwise(F.array(upper, lower))
    return (pieces.withColumn("cut", _name(F.col("root"), first))
            .select("n_convs", "conv_id", F.explode(parts).alias("part")).select("part.*", "n_convs", "conv_id")
            .groupBy("root", "depth", "turns", "name").agg(
                F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.max("seq").alias("seq")))


def _totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("name", "depth").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))


def _graft(own: DataFrame, steps: dict[int, DataFrame]) -> DataFrame:
    """Add up ``leaves`` and ``saved`` over each node's subtree.

    ``steps[s]`` links each node at a depth that is a multiple of s with the one s turns above.
    """
    def climb(rows: DataFrame, step: int) -> DataFrame:
        return rows.join(steps[step], "name").select(F.col("root").alias("name"), (F.col("depth") - step).alias("depth"), "leaves", "saved")

    # Within a node's own half: what is less than ``step`` turns below.
    near, step = {1: own}, 1
    while step in steps:
        odd = F.col("depth") % (2 * step) == step
        near[2 * step] = staged(_totals(near[step].where(~odd).unionByName(climb(near[step].where(odd), step))), "near-totals")
        step *= 2
    done = near[step]
    while step > 1:
        step //= 2
        odd = F.col("depth") % (2 * step) == step
        done = staged(done.unionByName(_totals(near[step].where(odd).unionByName(climb(done, step)))), "totals")
    return done


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(seq, ends): each group's smallest id, and the digest of its lists one after the other."""
    key, seq, digest = None, None, hashlib.sha256()
    for batch in batches:
        done = []
        for group, first, ids in zip(*(batch.column(c).to_pylist() for c in ("whole", "first", "ids"))):
            if group == key:
                digest.update(b",")
            else:
                if key is not None:
                    done.append((seq, digest.hexdigest()))
                key, seq, digest = group, first, hashlib.sha256()
            digest.update(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.int64()), pa.array([d[1] for d in done], pa.string())], ["seq", "ends"])
    if key is not None:
        yield pa.RecordBatch.from_arrays([pa.array([seq], pa.int64()), pa.array([digest.hexdigest()])], ["seq", "ends"])


def _ends(sequences: DataFrame) -> DataFrame:
    """(seq, ends) for each distinct whole sequence: its smallest conv_id, and the SHA-256 of all its ids.

    The ids of a sequence that very many conversations share are hashed list by list, never held at once.
    """
    lists = sequences.groupBy(F.sha2("turns", 256).alias("whole"), F.floor(F.col("conv_id") / LISTED).alias("list")).agg(
        F.min("conv_id").alias("first"), F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return lists.repartition("whole").sortWithinPartitions("whole", "list").select("whole", "first", "ids").mapInArrow(
        _hash_lists, "seq long, ends string")


def build_trie(conversations: DataFrame) -> DataFrame:
    """The nodes of the trie of ``conversations``, which has conv_id (unique) and turns (see :func:`gather_turns`).

    A node is a distinct sequence of first turns, compared by role and text, from the one without
    turns (depth 0) on; conversations that begin with it are its members.  One row per node:
    ``conv_id`` its smallest member, ``depth``, ``parent_conv_id`` (null for depth 0), ``n_convs``
    members, ``n_children``, ``n_leaves`` (nodes without children in its subtree, itself included),
    ``saved_tokens`` (words that storing each node of the subtree once saves) and
    ``ends_sha256`` (digest of the comma-joined ids of members that end there).

    A conversation with null or no turns only belongs to depth 0.  Without conversations there are no nodes.
    """
    packed = staged(conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.coalesce(_packed(F.col("turns")), F.unhex(F.lit(""))).alias("turns")), "sequences")
    size = (F.octet_length("turns") / TURN_BYTES).cast("long")
    top = packed.agg(F.max(size).alias("deepest"), F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"),
                     F.min(F.when(size == 0, F.col("conv_id"))).alias("seq")).first()
    spark = conversations.sparkSession
    if not top["n_convs"]:
        return spark.createDataFrame([], NODE)
    none = F.unhex(F.lit(""))
    pieces = packed.where(size > 0).groupBy("turns").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).select(
        none.alias("root"), F.lit(0).cast("long").alias("depth"), "turns", F.lit(None).cast("binary").alias("name"),
        F.col("conv_id").alias("seq"), "n_convs", "conv_id")
    half, steps = 1 << max(top["deepest"].bit_length() - 1, 0), {}
    while half:
        pieces = staged(_cut(pieces, half), "pieces")
        steps[half] = pieces.where("name is not null").select("root", "name")
        half //= 2

    words = F.conv(F.hex(F.substring("turns", NAME_BYTES + 1, 8)), 16, 10).cast("long")
    root = spark.range(1).select(
        F.lit(None).cast("binary").alias("root"), F.lit(0).cast("long").alias("depth"), none.alias("name"),
        *(F.lit(top[c]).cast("long").alias(c) for c in ("n_convs", "conv_id", "seq")), F.lit(0).cast("long").alias("words"))
    nodes = pieces.select("root", F.col("depth") + 1, "name", "n_convs", "conv_id", "seq", words).toDF(*root.columns).unionByName(root)
    children = pieces.groupBy(F.col("root").alias("name")).agg(F.count("*").alias("n_children"))
    nodes = staged(nodes.join(children, "name", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long"))), "nodes")
    totals = _graft(nodes.select("name", "depth", (F.col("n_children") == 0).cast("long").alias("leaves"),
                                 ((F.col("n_convs") - 1) * F.col("words")).alias("saved")), steps)
    # All first turns have the same parent, which is known, so they take no part in the join.
    parents = nodes.where("n_children > 0 and depth > 0").select(F.col("name").alias("root"), F.col("conv_id").alias("parent_conv_id"))
    low = nodes.where("depth > 1").join(parents, "root")
    high = nodes.where("depth <= 1").withColumn("parent_conv_id", F.when(F.col("depth") == 1, F.lit(top["conv_id"]).cast("long")))
    placed = staged(low.unionByName(high), "placed")
    return placed.join(totals.drop("depth"), "name").join(_ends(packed), "seq", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"), F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
