"""Periodic runs: stretches of a text in which the same words come round again and again.

A run is a stretch of consecutive words with smallest period q (words q apart are equal)
that no neighbouring word extends, of at least ``LEAST_WORDS`` words and ``LEAST_ROUNDS`` periods.

Periods are searched by octaves, b to 2b - 1.  A run of such a period keeps agreeing with
itself one period on for 2b words or more, so it covers one of the boundaries set every b words
together with the b words after it.  A tile of the text therefore only looks at its boundaries:
the Z-function of a boundary tells for each period how far the text from there on equals the
text one period later, and the reversed one how far it did before.  Boundaries whose value
doesn't reach the next boundary can't be in a run.

Long texts are exploded into overlapping tiles, longer ones for longer periods, which are
dealt out over the cluster.  What a tile finds is clipped at its edges, so the pieces are shuffled by
document and period and stitched where they overlap.  A text that fits into one tile needs no stitching.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderwell.llm.tables import staged
from orderwell.llm.words import NOT_SPACE, Words, find_words, mix, slices, texts_of

LEAST_WORDS, LEAST_ROUNDS = 24, 3
#: Boundary distance of the shortest periods, which share one octave: runs have 24 words, so those of
#: periods below 8 agree with themselves for 17 words or more.
FIRST_OCTAVE = 8
#: Words that a tile answers for; those of long periods are longer.
TILE_WORDS = 1 << 13
#: Texts up to this size are one tile.  It is a size in bytes, so texts can be told apart without reading words.
WHOLE_BYTES = 1 << 16

RUNS = "array<struct<start:long,length:long,period:long>>"
TILE = "tile_start long, low long, high long, open_left boolean, open_right boolean, words binary"


class Stretches:
    """Hashes of any stretch of a sequence of 64-bit values, each from two prefix sums."""

    _BASE = np.uint64(0x9E3779B97F4A7C15)
    _INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

    def __init__(self, values: np.ndarray):
        powers = np.full(len(values) + 1, self._BASE)
        powers[0] = 1
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * np.cumprod(powers)[:-1], out=self.sums[1:])
        self.inverse = np.full(len(values) + 1, self._INVERSE)
        self.inverse[0] = 1
        np.cumprod(self.inverse, out=self.inverse)

    def hash(self, start: np.ndarray, length: int) -> np.ndarray:
        return (self.sums[start + length] - self.sums[start]) * self.inverse[start]

    def windows(self, length: int) -> np.ndarray:
        """The hash of the stretch of ``length`` from every place on."""
        return (self.sums[length:] - self.sums[:-length]) * self.inverse[:len(self.sums) - length]


@dataclass
class Agreements:
    """Longest stretches [start, end) whose words equal those ``period`` later."""

    start: np.ndarray
    end: np.ndarray
    period: np.ndarray


def octaves(longest: int, first: int = FIRST_OCTAVE) -> Iterator[tuple[int, int, int]]:
    """(boundary distance, lowest period, highest period + 1) up to the period ``longest``."""
    low, distance = 1, first
    while low <= longest:
        high = distance if low == 1 else 2 * distance
        yield distance, low, high
        low, distance = high, distance if low == 1 else 2 * distance


def agreements(text: Stretches, distance: int, low: int, high: int) -> Agreements:
    """Where a text agrees with itself one period on, for the periods of an octave.

    Only agreements that cover a boundary and all words up to the next one are found.
    """
    size = len(text.sums) - 1
    windows = text.windows(distance) if size >= distance else np.zeros(0, np.uint64)
    boundaries = np.arange(0, len(windows), distance)
    if high <= distance:
        found = [(here, np.full(len(here), period)) for period in range(low, high)
                 for at in [boundaries[boundaries + period < len(windows)]]
                 for here in [at[windows[at] == windows[at + period]]]]
        boundary, period = (np.concatenate([x[k] for x in found]) for k in (0, 1))
    else:
        # The places one period after a boundary are those between the next two.
        later = np.zeros(len(boundaries) * distance, np.uint64)
        later[:max(len(windows) - distance, 0)] = windows[distance:]
        row, column = np.nonzero(later.reshape(-1, distance) == windows[boundaries, None])
        inside = (row + 1) * distance + column < len(windows)
        boundary, period = row[inside] * distance, column[inside] + distance
    order = np.lexsort((boundary, period))
    boundary, period = boundary[order], period[order]
    # Neighbouring boundaries of the same period belong together.
    new = np.append(True, (period[1:] != period[:-1]) | (boundary[1:] != boundary[:-1] + distance))[:len(boundary)]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(boundary))[:len(first)] - 1
    start, end, period = boundary[first], boundary[last] + distance, period[first]
    # The Z-functions' values beyond them are below the distance, so halving steps find them.
    step = distance // 2
    while step:
        ahead = np.flatnonzero(end + period + step <= size)
        ahead = ahead[text.hash(end[ahead], step) == text.hash(end[ahead] + period[ahead], step)]
        end[ahead] += step
        back = np.flatnonzero(start >= step)
        back = back[text.hash(start[back] - step, step) == text.hash(start[back] - step + period[back], step)]
        start[back] -= step
        step //= 2
    return Agreements(start, end, period)


def _smallest_period(start: np.ndarray, end: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Which rows have the smallest period of their stretch.

    A stretch that holds two of its periods also has their common divisor as a period, and so
    has the run around it.
    """
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    new = np.append(True, (start[1:] != start[:-1]) | (end[1:] != end[:-1]))[:len(start)]
    least = period[new][np.cumsum(new) - 1] if len(start) else period
    return order[new | (end - start < period + least)]


def runs_in(values: np.ndarray, longest: int, low: int = 1, high: int | None = None,
            open_left: bool = False, open_right: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, period) of the runs in a sequence, with periods from ``low`` to below ``high``.

    A stretch that touches an open edge may go on beyond it and is returned at any length.
    """
    text, found = Stretches(values), []
    for distance, first, after in octaves(longest):
        if first >= low and (high is None or after <= high):
            found.append(agreements(text, distance, first, after))
    if not found:
        return (np.zeros(0, np.int64),) * 3
    start, end, period = (np.concatenate([getattr(a, name) for a in found]) for name in ("start", "end", "period"))
    end = end + period
    long = end - start >= np.maximum(LEAST_WORDS, LEAST_ROUNDS * period)
    keep = long | (open_left & (start == 0)) | (open_right & (end == len(values)))
    start, end, period = start[keep], end[keep], period[keep]
    keep = _smallest_period(start, end, period)
    return start[keep], end[keep], period[keep]


def _word_values(words: Words) -> np.ndarray:
    """Values that equal words of one text share; words of different texts never agree."""
    return mix(words.hashes() ^ mix(words.doc.astype(np.uint64) + np.uint64(1)))


def _without_rounds(words: Words, start: np.ndarray, end: np.ndarray, period: np.ndarray) -> pa.Array:
    """The texts' words joined by single spaces, without those that a run repeats."""
    n = len(words.start)
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, start + period, 1)
    np.add.at(edges, end, -1)
    kept = np.flatnonzero(np.cumsum(edges[:n]) == 0)
    doc = words.doc[kept]
    followed = np.append(doc[1:] == doc[:-1], False)[:len(kept)]
    # A kept word takes the space after it along, but for the last one of its text.
    data = np.append(words.data, np.uint8(32))
    data[words.end[kept[followed]]] = 32
    marks = np.zeros(len(data) + 1, np.int64)
    np.add.at(marks, words.start[kept], 1)
    np.add.at(marks, words.end[kept] + followed, -1)
    size = words.end[kept] - words.start[kept] + followed
    ends = np.cumsum(np.bincount(doc, size, len(words.first) - 1)).astype(np.int64)
    return texts_of(data[np.cumsum(marks[:-1]) > 0], np.concatenate([[0], ends]))


def _run_lists(doc: np.ndarray, n: int, start: np.ndarray, end: np.ndarray, period: np.ndarray) -> pa.Array:
    """One list of runs for each text, by start and then period."""
    order = np.lexsort((period, start, doc))
    fields = [pa.array(x[order].astype(np.int64)) for x in (start, end - start, period)]
    cuts = np.searchsorted(doc[order], np.arange(n + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(cuts), pa.StructArray.from_arrays(fields, ["start", "length", "period"]))


def _collapse_whole(part: pa.RecordBatch) -> pa.RecordBatch:
    """Texts that fit into one tile: find their runs and take the repeats out at once."""
    words = find_words(part.column("text"), NOT_SPACE, lower=False)
    n_words = np.diff(words.first)
    start, end, period = runs_in(_word_values(words), int(n_words.max(initial=0)) // LEAST_ROUNDS)
    doc = words.doc[start]
    first = words.first[doc]
    return pa.RecordBatch.from_arrays(
        [part.column("doc_id"), pa.array(n_words.astype(np.int64)),
         _run_lists(doc, part.num_rows, start - first, end - first, period), _without_rounds(words, start, end, period)],
        ["doc_id", "n_words", "runs", "text"])


def tiles(n: int, own: int) -> Iterator[tuple[int, int, int, int]]:
    """(first word, end, lowest period, highest period + 1) of the tiles of a text with ``n`` words.

    Tiles answer for ``own`` words each, or eight times their longest boundary distance, and reach
    one distance further to the left and three to the right, so neighbours overlap in any run they share.
    """
    groups: list[list[int]] = []
    for distance, low, high in octaves(n // LEAST_ROUNDS):
        if groups and distance * 8 <= own:
            groups[-1][0], groups[-1][2] = distance, high
        else:
            groups.append([distance, low, high])
    for distance, low, high in groups:
        step = max(own // distance, 8) * distance
        for at in range(0, n, step):
            yield max(at - distance, 0), min(at + step + 3 * distance, n), low, high


def _cut_into_tiles(batches: Iterator[pa.RecordBatch], own: int) -> Iterator[pa.RecordBatch]:
    """Number the words of each text and hand its tiles on, one at a time."""
    names = ["_key", *(part.split()[0] for part in TILE.split(", "))]
    for batch in batches:
        for k in range(batch.num_rows):
            words = find_words(batch.column("text").slice(k, 1), NOT_SPACE, lower=False)
            number = np.unique(words.hashes(), return_inverse=True)[1].astype("<u4")
            for start, end, low, high in tiles(len(number), own):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("_key").slice(k, 1), *(pa.array([x]) for x in (
                        start, low, high, start > 0, end < len(number), number[start:end].tobytes()))], names)


def _solve_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(_key, start, end, period) of what each tile finds, counted from the text's first word."""
    for batch in batches:
        for tile in batch.to_pylist():
            values = mix(np.frombuffer(tile["words"], "<u4").astype(np.uint64) + np.uint64(1))
            found = runs_in(values, tile["high"] - 1, tile["low"], tile["high"], tile["open_left"], tile["open_right"])
            start, end, period = (x.astype(np.int64) for x in found)
            yield pa.RecordBatch.from_arrays(
                [pa.array([tile["_key"]] * len(start), pa.string()), pa.array(start + tile["tile_start"]),
                 pa.array(end + tile["tile_start"]), pa.array(period)], ["_key", "start", "end", "period"])


def _stitch(pieces: DataFrame) -> DataFrame:
    """(_key, runs): pieces of one document and period that share a period's length belong to one run."""
    by_place = Window.partitionBy("_key", "period").orderBy("start", "end")
    before = by_place.rowsBetween(Window.unboundedPreceding, -1)
    joined = pieces.withColumn("new", (F.coalesce(F.max("end").over(before), F.lit(-1)) < F.col("start") + F.col("period")).cast("int")) \
        .withColumn("run", F.sum("new").over(by_place)).groupBy("_key", "period", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end"))
    length = F.col("end") - F.col("start")
    return joined.where(length >= F.greatest(F.lit(LEAST_WORDS), LEAST_ROUNDS * F.col("period"))) \
        .groupBy("_key", "start", "end").agg(F.min("period").alias("period")).groupBy("_key").agg(
        F.array_sort(F.collect_list(F.struct("start", length.alias("length"), "period"))).alias("runs"))


def _collapse_known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take repeats out of texts whose runs are known."""
    for batch in batches:
        for k in range(batch.num_rows):
            row = batch.slice(k, 1)
            words = find_words(row.column("text"), NOT_SPACE, lower=False)
            runs = row.column("runs")[0].as_py() or []
            start, length, period = (np.array([r[name] for r in runs], np.int64) for name in ("start", "length", "period"))
            yield pa.RecordBatch.from_arrays(
                [row.column("doc_id"), pa.array([len(words.start)]), _run_lists(np.zeros(len(runs), np.int64), 1, start, start + length, period),
                 _without_rounds(words, start, start + length, period)], ["doc_id", "n_words", "runs", "text"])


def collapse_runs(docs: DataFrame, tile_words: int = TILE_WORDS, whole_bytes: int = WHOLE_BYTES) -> DataFrame:
    """Find the runs of each whole text and keep one round of each.

    Returns (doc_id, n_words, runs, text), one row per row of ``docs``: ``runs`` lists start,
    length and period in words, by start and then period; ``text`` is the words that stay, joined
    by single spaces.  A word is dropped if any run has it after its first round.  Words are
    runs without white space and must be equal letter by letter.

    A null or empty text has no words and no runs.  Other columns are ignored, and repeated
    rows are answered one by one.  Texts above ``whole_bytes`` are solved in tiles that answer for
    ``tile_words`` words or more; neither changes the result.
    """
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, runs {RUNS}, text string"
    docs = docs.select("doc_id", "text")
    long = F.coalesce(F.octet_length("text") > whole_bytes, F.lit(False))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield _collapse_whole(part)

    # Rows that repeat both id and text have the same runs, so their pieces may fall together.
    keyed = docs.where(long).withColumn("_key", F.concat_ws("/", F.col("doc_id").cast("string"), F.sha2("text", 256)))
    cut = keyed.select("_key", "text").mapInArrow(lambda batches: _cut_into_tiles(batches, tile_words), f"_key string, {TILE}")
    pieces = cut.repartition("_key", "low", "tile_start").mapInArrow(_solve_tiles, "_key string, start long, end long, period long")
    known = keyed.join(staged(_stitch(pieces), "runs"), "_key", "left").select("doc_id", "text", "runs")
    return docs.where(~long).mapInArrow(whole, schema).unionByName(known.mapInArrow(_collapse_known, schema))
