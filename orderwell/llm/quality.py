"""Document quality by a vote of the nearest labelled documents.

A document is a point in a latent-semantic space: the counts of its byte pairs and of the
bytes in words that repeat the word before, weighted by rarity and reduced by a singular
value decomposition.  Junk, tables, shouting and stutter differ in these from prose in any
language.  The labelled points are few and broadcast; every
document is compared with all of them, block by block, and its nearest neighbours vote
with their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderwell.llm.tables import held_out
from orderwell.llm.words import NOT_SPACE, find_words, slices, text_bytes

#: Labelled documents of each class that the vote may hold; fewer are taken if there are fewer.
PER_CLASS = 2048
TERMS, DIMENSIONS, NEIGHBOURS = 2048, 48, 25
#: The vote weighs a neighbour by its similarity to this power.
SHARPNESS = 8
#: Votes of the labelled documents' average that join the neighbours', for short texts.
PRIOR = 1.0
THRESHOLD = 0.3

#: A term for each byte pair, and one for bytes in repeated words.
_REPEATED = 1 << 16
_PAIRS = 1 << 17


def _pairs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The terms of all texts, and the text each belongs to."""
    data, offsets = text_bytes(texts)
    if len(data) < 2:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    doc = np.repeat(np.arange(len(texts)), np.diff(offsets))
    inside = doc[1:] == doc[:-1]
    words = find_words(texts, NOT_SPACE)
    hashes, length = words.hashes(), words.end - words.start
    again = np.flatnonzero((hashes[1:] == hashes[:-1]) & (words.doc[1:] == words.doc[:-1])) + 1
    stutter = np.repeat(words.doc[again], length[again])
    return (np.concatenate([(data[:-1].astype(np.int64) * 256 + data[1:])[inside], np.full(len(stutter), _REPEATED)]),
            np.concatenate([doc[1:][inside], stutter]))


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            pair, doc = _pairs(part.column("text"))
            key, count = np.unique(doc * _PAIRS + pair, return_counts=True)
            cuts = np.searchsorted(key, np.arange(part.num_rows + 1) * _PAIRS).astype(np.int32)
            lists = (pa.ListArray.from_arrays(cuts, pa.array(v.astype(np.int32))) for v in (key % _PAIRS, count))
            yield pa.RecordBatch.from_arrays([part.column("label"), *lists], ["label", "pairs", "counts"])


@dataclass
class Neighbours:
    """A fitted vote: term columns, their map into the latent space, and the labelled points."""

    column: np.ndarray
    project: np.ndarray
    points: np.ndarray
    votes: np.ndarray
    weights: np.ndarray

    def _locate(self, counts: np.ndarray) -> np.ndarray:
        rate = np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
        placed = rate.astype(np.float32) @ self.project
        return placed / np.maximum(np.linalg.norm(placed, axis=1, keepdims=True), 1e-9)

    def score(self, texts: pa.Array) -> np.ndarray:
        """The share of the neighbours' weight that votes 1; texts without pairs get the base rate."""
        if not len(self.points):
            return np.full(len(texts), 0.5)
        pair, doc = _pairs(texts)
        width = self.project.shape[0]
        counts = np.bincount(doc * width + self.column[pair], minlength=len(texts) * width).reshape(-1, width)
        alike = self._locate(counts) @ self.points.T
        k = min(NEIGHBOURS, alike.shape[1])
        nearest = np.argpartition(-alike, k - 1, axis=1)[:, :k]
        weight = np.clip(np.take_along_axis(alike, nearest, 1), 0, 1).astype(np.float64) ** SHARPNESS * self.weights[nearest]
        base = float(np.average(self.votes, weights=self.weights))
        total = weight.sum(axis=1)
        share = ((weight * self.votes[nearest]).sum(axis=1) + PRIOR * base) / (total + PRIOR)
        return np.where(counts.sum(axis=1) > 0, share, base)


def fit(examples: pa.Table, class_sizes: dict[int, int]) -> Neighbours:
    """Fit the latent space and its labelled points on counted examples.

    ``class_sizes`` has how many labelled documents each class has in all, so that a class
    taken whole and one taken in part vote with the weight they have in the corpus.
    """
    labels = examples.column("label").to_numpy().astype(np.float64)
    pairs, counts = (examples.column(c).combine_chunks() for c in ("pairs", "counts"))
    owner = np.repeat(np.arange(len(labels)), pairs.value_lengths().to_numpy())
    pair, count = pairs.flatten().to_numpy(), counts.flatten().to_numpy()
    spread = np.bincount(pair, minlength=_PAIRS)
    terms = np.argsort(-spread, kind="stable")[:TERMS]
    column = np.full(_PAIRS, TERMS)  # the last column holds all rarer pairs
    column[terms] = np.arange(TERMS)
    table = np.bincount(owner * (TERMS + 1) + column[pair], count, len(labels) * (TERMS + 1)).reshape(len(labels), -1)
    rarity = np.log((1 + len(labels)) / (1 + np.append(spread[terms], (table[:, -1] > 0).sum()))) + 0.5
    weighted = np.sqrt(table / np.maximum(table.sum(axis=1, keepdims=True), 1)) * rarity
    # A randomised decomposition: two passes bring out the strongest directions.
    basis = np.random.default_rng(7).standard_normal((TERMS + 1, DIMENSIONS + 16))
    for _ in range(3):
        basis, _ = np.linalg.qr(weighted.T @ (weighted @ basis))
    _, _, right = np.linalg.svd(weighted @ basis, full_matrices=False)
    project = (rarity[:, None] * (basis @ right.T[:, :DIMENSIONS])).astype(np.float32)
    share = {k: n / max(1, int((labels == k).sum())) for k, n in class_sizes.items()}
    model = Neighbours(column, project, np.zeros((0, DIMENSIONS), np.float32), labels, np.array([share[int(x)] for x in labels]))
    model.points = model._locate(table)
    return model


def learn(docs: DataFrame, labels: DataFrame, folds: int = 5, fold: int = 0) -> Neighbours:
    """Fit on up to ``PER_CLASS`` labelled documents of each class outside the held-out fold.

    ``labels`` has doc_id and a label of 0 or 1; rows without either are left out.  The choice
    follows a hash of the id, so it doesn't depend on how the tables are partitioned.
    Without any labelled document the vote is empty, and every text will score 0.5.
    """
    empty = Neighbours(np.zeros(_PAIRS, int), np.zeros((1, 1), np.float32), np.zeros((0, 1), np.float32), np.zeros(0), np.zeros(0))
    usable = labels.toDF("doc_id", "label").where(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull()).where(
        ~held_out("doc_id", folds, fold))
    sizes = {int(r["label"]): r["count"] for r in usable.groupBy("label").count().collect()}
    if not sizes:
        return empty
    chosen = None
    for label in sorted(sizes):
        some = usable.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(PER_CLASS)
        chosen = some if chosen is None else chosen.union(some)
    # At most 2 * PER_CLASS narrow rows are broadcast, and only their documents are counted.
    counted = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        F.col("label").cast("int").alias("label"), "text").mapInArrow(
        _count_pairs, "label int, pairs array<int>, counts array<int>")
    examples = counted.toArrow()
    return fit(examples, sizes) if examples.num_rows else empty


def score_quality(docs: DataFrame, model: Neighbours) -> DataFrame:
    """``docs`` with quality_score (0 to 1), from each whole text.

    A null or empty text gets the share of good documents among the labelled ones.  A column
    that is already called quality_score is replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    columns = [c for c in docs.columns if c.lower() != "quality_score"]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_text"):
                score = pa.array(sent.value.score(part.column("_text")), pa.float64())
                yield pa.RecordBatch.from_arrays([part.column("_row"), score], ["_row", "quality_score"])

    packed = docs.select(F.struct(*columns).alias("_row"), F.col("text").alias("_text"))
    out = T.StructType([packed.schema["_row"], T.StructField("quality_score", T.DoubleType())])
    return packed.mapInArrow(scored, out).select("_row.*", "quality_score")
