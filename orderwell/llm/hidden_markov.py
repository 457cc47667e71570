"""Document likelihood under a hidden Markov model of words.

A hidden state emits a symbol for each word: one of its own for a common word, else a
class by the word's ending.  Baum-Welch learns the states: in each pass over all training
documents every task sums its expected counts, and Spark adds them up.  Within its class a rarer word has the probability
its count in the whole training text gives it.  A scaled forward recursion over all words
of a document yields its exact likelihood.

The vocabulary grows with the corpus and is never gathered: counts of very common words
are broadcast, and the others meet the documents in a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwell.llm.tables import staged
from orderwell.llm.words import NOT_SPACE, Words, find_words, slices, text_bytes

STATES = 8
#: Words with a symbol of their own, and classes for all others.
OWN_SYMBOLS, CLASSES = 2000, 256
#: Words that hold this share of all tokens are broadcast; there can't be more than its inverse.
COMMON_SHARE = 1e-6
PASSES = 4
#: Many texts step through the recursion together.
BATCH_BYTES, BATCH_SYMBOLS = 3_000_000, 500_000
#: Distinct words that a task counts before it hands them on.
HELD_WORDS = 1_000_000

#: The token that closes every text; no word hashes to it in practice.
END = np.int64(0)


def _classes(words: Words) -> np.ndarray:
    """The class of each word by its last two bytes."""
    last = words.data[words.end - 1].astype(np.int64)
    before = np.where(words.end - words.start > 1, words.data[np.maximum(words.end - 2, 0)], 0)
    return (last * 31 + before) % CLASSES


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, class, n) for runs of texts, each word once a run; the end of a text has class -1."""
    held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    texts = 0

    def summed() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        word, kind, n = (np.concatenate(x) for x in zip(*held))
        word, first, slot = np.unique(word, return_index=True, return_inverse=True)
        return word, kind[first], np.bincount(slot, n).astype(np.int64)

    def batch_of(word, kind, n) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(word, pa.int64()), pa.array(kind, pa.int32()), pa.array(n, pa.int64())],
                                          ["word", "class", "n"])

    for batch in batches:
        for part in slices(batch):
            words = find_words(part.column("text"), NOT_SPACE)
            texts += part.num_rows
            word, first, n = np.unique(words.hashes().view(np.int64), return_index=True, return_counts=True)
            held.append((word, _classes(words)[first] if len(first) else first, n))
            if sum(len(x[0]) for x in held) > HELD_WORDS:
                held = [summed()]
                if len(held[0][0]) > HELD_WORDS / 2:
                    yield batch_of(*held.pop())
    if held:
        yield batch_of(*summed())
    yield batch_of([END], [-1], [texts])


@dataclass
class WordModel:
    """Symbols of common words, the training text's sizes, and the states' probabilities."""

    words: np.ndarray  # hashes of common words, sorted
    counts: np.ndarray
    symbols: np.ndarray
    class_norm: np.ndarray  # log10 of what a class's counts are divided by
    tokens: int
    distinct: int
    texts: int
    start: np.ndarray = field(default_factory=lambda: np.zeros(0))
    move: np.ndarray = field(default_factory=lambda: np.zeros(0))
    emit: np.ndarray = field(default_factory=lambda: np.zeros(0))  # one row per symbol

    @property
    def n_symbols(self) -> int:
        return OWN_SYMBOLS + CLASSES + 1

    def read(self, texts: pa.Array) -> "Reading":
        words = find_words(texts, NOT_SPACE)
        h = words.hashes().view(np.int64)
        count, symbol = np.zeros(len(h), np.int64), OWN_SYMBOLS + _classes(words)
        if len(self.words) and len(h):
            slot = np.minimum(np.searchsorted(self.words, h), len(self.words) - 1)
            common = self.words[slot] == h
            count[common] = self.counts[slot[common]]
            own = common & (self.symbols[slot] >= 0)
            symbol[own] = self.symbols[slot[own]]
        return Reading(words, h, count, symbol, self.n_symbols - 1)

    def forward(self, text: "Symbols", keep: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray | None, np.ndarray]:
        """Natural log-likelihood of each text's symbols, with emissions, forward values (if kept) and scales by step."""
        seen = self.emit[text.by_step]
        states = np.empty_like(seen) if keep else None
        scales = np.empty(len(seen), np.float32)
        now = None
        for t, (a, b) in enumerate(text.steps):
            now = (self.start if t == 0 else now[:b - a] @ self.move) * seen[a:b]
            scales[a:b] = now.sum(axis=1)
            now /= scales[a:b, None]
            if keep:
                states[a:b] = now
        return text.sum_by_text(np.log(scales)), seen, states, scales

    def expected_counts(self, text: "Symbols") -> np.ndarray:
        """Expected starts, moves and emissions, in one row of numbers."""
        _, seen, alpha, scales = self.forward(text, keep=True)
        seen /= scales[:, None]
        beta = np.ones_like(alpha)
        for (before, _), (a, b) in zip(reversed(text.steps[:-1]), reversed(text.steps[1:])):
            # Texts are in order of length, so those that go on come first.
            beta[before:before + b - a] = (beta[a:b] * seen[a:b]) @ self.move.T
        begun = text.steps[0][1] if text.steps else 0
        moves = self.move * (alpha[text.step_before()].T @ (beta * seen)[begun:])
        gamma = alpha * beta
        gamma /= gamma.sum(axis=1, keepdims=True)
        emitted = np.stack([np.bincount(text.by_step, g, self.n_symbols) for g in gamma.T], axis=1)
        return np.concatenate([gamma[:begun].sum(axis=0), moves.ravel(), emitted.ravel()])

    def update(self, counts: np.ndarray) -> None:
        """Take over expected counts, smoothed."""
        s = STATES
        start, move, emit = counts[:s] + 1, counts[s:s + s * s].reshape(s, s) + 1, counts[s + s * s:].reshape(-1, s) + 0.1
        self.start = (start / start.sum()).astype(np.float32)
        self.move = (move / move.sum(axis=1, keepdims=True)).astype(np.float32)
        self.emit = (emit / emit.sum(axis=0)).astype(np.float32)


class Symbols:
    """The symbols of some texts, each closed by the end symbol, in one flat array.

    ``by_step`` has them in the order of the recursion: first symbols of all texts, longest text first,
    then the second ones, so that each of the ``steps`` is one slice.
    """

    def __init__(self, flat: np.ndarray, length: np.ndarray):
        self.flat, self.length = flat, length
        self.rank = np.empty(len(length), np.int64)
        self.rank[np.argsort(-length, kind="stable")] = np.arange(len(length))
        self.reach = len(length) - np.searchsorted(np.sort(length), np.arange(1, length.max(initial=0) + 1))
        ends = np.cumsum(self.reach)
        starts = ends - self.reach
        self.steps = list(zip(starts.tolist(), ends.tolist()))
        step = np.arange(len(flat)) - np.repeat(np.cumsum(length) - length, length)
        self.by_step = np.empty_like(flat)
        self.by_step[starts[step] + np.repeat(self.rank, length)] = flat

    def step_before(self) -> np.ndarray:
        """Where the symbol before each one lies in ``by_step``, for all but first symbols."""
        return np.arange(self.reach[:1].sum(), len(self.flat)) - np.repeat(self.reach[:-1], self.reach[1:])

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sums of values in the order of ``by_step``, one for each text."""
        place = np.arange(len(values)) - np.repeat([a for a, _ in self.steps], self.reach).astype(np.int64)
        return np.bincount(place, values, len(self.length))[self.rank]


class Reading(Symbols):
    """The symbols of some texts with the words they stand for."""

    def __init__(self, words: Words, hashes: np.ndarray, count: np.ndarray, symbol: np.ndarray, end: int):
        self.words, self.hashes, self.count, self.symbol = words, hashes, count, symbol
        length = np.diff(words.first) + 1
        flat = np.full(length.sum(), end)
        flat[np.arange(len(symbol)) + words.doc] = symbol
        super().__init__(flat, length)


def _stored_symbols(docs: DataFrame, sent: Broadcast) -> DataFrame:
    """Each text's symbols as little-endian 16-bit numbers, so that words are looked up once for all passes."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, size=BATCH_BYTES):
                text = sent.value.read(part.column("text"))
                ends = np.concatenate([[0], 2 * np.cumsum(text.length)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.Array.from_buffers(
                    pa.binary(), part.num_rows, [None, pa.py_buffer(ends), pa.py_buffer(text.flat.astype("<u2"))])], ["symbols"])

    return staged(docs.select("text").mapInArrow(read, "symbols binary"), "symbols")


def _first_model(counts: DataFrame) -> WordModel:
    """Sizes and common words of the counted training text, with states still to be learned."""
    words = counts.where("class >= 0")
    tokens, distinct, texts = (x or 0 for x in counts.agg(
        F.sum("n"), F.count("*"), F.sum(F.when(F.col("class") < 0, F.col("n")))).first())
    common = words.where(F.col("n") >= max(2, COMMON_SHARE * tokens)).toArrow()
    word, kind, n = (common.column(c).to_numpy() for c in ("word", "class", "n"))
    order = np.argsort(word)
    word, kind, n = word[order], kind[order], n[order]
    symbols = np.full(len(word), -1)
    own = np.lexsort((word, -n))[:OWN_SYMBOLS]
    symbols[own] = np.arange(len(own))
    sizes = np.ones(CLASSES)
    for r in words.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():
        sizes[r["class"]] += r["n"] + r["v"]
    np.subtract.at(sizes, kind[own], n[own] + 1)
    model = WordModel(word, n, symbols, np.log10(sizes), tokens, distinct, texts)
    # Emissions start near the overall shares; random differences let the states part.
    share = np.zeros(model.n_symbols)
    share[:len(own)] = n[own]
    share[OWN_SYMBOLS:-1], share[-1] = sizes, texts
    random = np.random.default_rng(3)
    noise = random.gamma(1.0, size=(model.n_symbols, STATES))
    model.update(np.concatenate([np.ones(STATES), (np.eye(STATES) * 9 * STATES + 1).ravel() * 100,
                                 (share[:, None] * noise).ravel()]))
    return model


def train(docs: DataFrame, counts: DataFrame) -> WordModel:
    """Learn the states from ``docs``; every pass reads all of them.

    ``counts`` are the same documents' word counts.
    """
    model = _first_model(counts)
    context = docs.sparkSession.sparkContext
    symbols = _stored_symbols(docs, context.broadcast(model))
    for _ in range(PASSES):
        sent = context.broadcast(model)

        def expect(batches: Iterator[pa.RecordBatch], sent: Broadcast = sent) -> Iterator[pa.RecordBatch]:
            total = 0.0
            for batch in batches:
                for part in slices(batch, "symbols", BATCH_SYMBOLS * 2):
                    data, offsets = text_bytes(part.column("symbols"))
                    total = total + sent.value.expected_counts(Symbols(data.view("<u2").astype(np.int64), np.diff(offsets) // 2))
            if isinstance(total, np.ndarray):
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total)), pa.int32()), pa.array(total)], ["cell", "n"])

        cells = symbols.mapInArrow(expect, "cell int, n double").groupBy("cell").agg(
            F.sum("n").alias("n")).toArrow()
        gathered = np.zeros(STATES + STATES * STATES + model.n_symbols * STATES)
        gathered[cells.column("cell").to_numpy()] = cells.column("n").to_numpy()
        model.update(gathered)
        sent.unpersist()
    return model


def score_documents(docs: DataFrame, training: Column) -> DataFrame:
    """Likelihood of each whole text, learned from the rows where ``training`` holds.

    Returns (doc_id, n_tokens, n_known, train_tokens, base_score, score), one row per row of
    ``docs``, which needs doc_id and text; other columns are ignored.  Tokens are runs
    without white space, with A-Z lower-cased, and one end per text, so a null or empty text
    has one token.  ``n_known`` are those that the training text has.  ``base_score`` is the
    log10 probability under single-word counts with one added, ``score`` the one under the
    hidden Markov model.
    """
    learned = docs.where(training).select("text")
    counts = staged(learned.mapInArrow(_count_words, "word long, class int, n long").groupBy("word", "class").agg(
        F.sum("n").alias("n")).where("n > 0"), "word-counts")
    model = train(learned, counts)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What common words and states decide; rarer words are listed for the join."""
        model = sent.value
        for batch in batches:
            for part in slices(batch, size=BATCH_BYTES):
                text = model.read(part.column("text"))
                doc, n = text.words.doc, part.num_rows
                known, rare = text.count > 0, text.symbol >= OWN_SYMBOLS
                logs = np.log10(text.count + 1.0)
                likelihood = model.forward(text)[0] / np.log(10)
                norm = np.bincount(doc[rare], model.class_norm[text.symbol[rare] - OWN_SYMBOLS], n)
                # Only the rare ones' counts enter the model's score; own symbols have theirs in the states.
                sums = [np.bincount(doc, logs, n), np.bincount(doc[rare], logs[rare], n)]
                order = np.lexsort((text.hashes[~known], doc[~known]))
                word, owner = text.hashes[~known][order], doc[~known][order]
                new = np.flatnonzero(np.append(True, (word[1:] != word[:-1]) | (owner[1:] != owner[:-1]))) if len(word) else np.zeros(0, int)
                times = np.diff(np.append(new, len(word)))
                cuts = np.searchsorted(owner[new], np.arange(n + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(text.length), pa.array(np.bincount(doc[known], minlength=n)),
                     pa.array(sums[0], pa.float64()), pa.array(likelihood - norm + sums[1], pa.float64()),
                     pa.ListArray.from_arrays(cuts, pa.array(word[new])), pa.ListArray.from_arrays(cuts, pa.array(times.astype(np.int32)))],
                    ["doc_id", "n_tokens", "known", "base", "model", "words", "times"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    # Rows get a number before they are written, so that repeated ids stay apart.
    read = staged(docs.select("doc_id", "text").mapInArrow(
        score, f"doc_id {id_type}, n_tokens long, known long, base double, model double, words array<long>, times array<int>"
    ).withColumn("row", F.monotonically_increasing_id()), "readings")
    listed = read.select("row", F.explode(F.arrays_zip("words", "times")).alias("w")).select(
        "row", F.col("w.words").alias("word"), F.col("w.times").alias("times"))
    rest = counts.where("class >= 0").where(F.col("n") < max(2, COMMON_SHARE * model.tokens)).select("word", "n")
    found = listed.join(rest, "word").groupBy("row").agg(
        F.sum("times").alias("more"), F.sum(F.col("times") * F.log10(F.col("n") + 1.0)).alias("logs"))
    more, logs = F.coalesce("more", F.lit(0)), F.coalesce("logs", F.lit(0.0))
    end_log = float(np.log10(model.texts + 1))
    per_token = float(np.log10(model.tokens + model.distinct + 1))
    return read.drop("words", "times").join(found, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + more + int(model.texts > 0)).alias("n_known"),
        F.lit(int(model.tokens)).cast("long").alias("train_tokens"),
        (F.col("base") + logs + end_log - F.col("n_tokens") * per_token).alias("base_score"),
        (F.col("model") + logs).alias("score"))
