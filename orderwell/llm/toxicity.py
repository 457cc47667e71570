"""Toxic documents by a bidirectional gated recurrent network.

A word enters as an embedding of its own and the mean embedding of its character trigrams,
so inflected and unseen forms still speak.  Two recurrent passes read a window of words,
attention weighs their states, and the weighted sum gives the window's score.  All
overlapping windows of a text are scored, and the highest score is the text's.

The network is trained here, in numpy, on a bounded sample of labelled documents.  Labels
are for documents: after the first round only those windows of a toxic document count as
toxic that the network finds so, and its worst window in any case.  Embeddings start with
how much more often toxic documents hold a word or trigram than chance would have it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwell.llm.tables import held_out
from orderwell.llm.words import LETTER_OR_DIGIT, find_words, slices

#: Labelled documents of each class that are learned from at most, and windows of theirs a round.
PER_CLASS, TRAIN_WINDOWS = 1500, 10_000
WINDOW, STRIDE = 32, 16
WORD_ROWS, TRIGRAM_ROWS, WIDTH, STATE = 8192, 4096, 12, 12
ROUNDS, BATCH, RATE = 4, 128, 0.01
THRESHOLD = 0.5


@dataclass
class Windows:
    """Windows of words: ``index`` points into the distinct words, -1 is padding."""

    index: np.ndarray
    doc: np.ndarray
    word: np.ndarray  # embedding row of each distinct word
    trigram: np.ndarray  # embedding rows of all their trigrams
    first: np.ndarray  # where each word's trigrams begin; one more entry than words


def windows_of(texts: pa.Array) -> Windows:
    """All overlapping windows of some texts; the last one of a text is padded."""
    words = find_words(texts, LETTER_OR_DIGIT)
    hashes, at, slot = np.unique(words.hashes(), return_index=True, return_inverse=True)
    start, length = words.start[at], (words.end - words.start)[at]
    first = np.concatenate([[0], np.cumsum(length)])
    place = np.arange(first[-1]) + np.repeat(start - first[:-1], length)
    data = np.concatenate([words.data, [0]]).astype(np.int64)
    before, after = data[place - 1], data[np.minimum(place + 1, len(data) - 1)]
    before[first[:-1][length > 0]] = 0
    after[first[1:][length > 0] - 1] = 0
    trigram = (before * 961 + data[place] * 31 + after) * 2654435761 % (1 << 32) % TRIGRAM_ROWS
    n = np.diff(words.first)
    each = np.where(n > 0, 1 + -(-np.maximum(n - WINDOW, 0) // STRIDE), 0)
    doc = np.repeat(np.arange(len(n)), each)
    begin = words.first[:-1][doc] + (np.arange(len(doc)) - np.repeat(np.cumsum(each) - each, each)) * STRIDE
    index = begin[:, None] + np.arange(WINDOW)
    inside = index < words.first[1:][doc][:, None]
    index = np.where(inside, slot[np.minimum(index, max(len(slot) - 1, 0))] if len(slot) else -1, -1)
    return Windows(index, doc, (hashes % np.uint64(WORD_ROWS)).astype(np.int64), trigram, first)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class Network:
    """Embeddings, a recurrent cell for each direction, and attention over their states."""

    def __init__(self, seed: int = 1):
        random = np.random.default_rng(seed)
        shapes = {"word": (WORD_ROWS, WIDTH), "trigram": (TRIGRAM_ROWS, WIDTH), "attend": (2 * STATE,), "out": (2 * STATE,), "bias": (1,)}
        for way in "fb":
            shapes |= {f"enter_{way}": (2 * WIDTH, 3 * STATE), f"recur_{way}": (STATE, 3 * STATE), f"shift_{way}": (3 * STATE,)}
        self.p = {k: (random.standard_normal(s) * (0.0 if k in ("bias", "shift_f", "shift_b") else 0.3)).astype(np.float32)
                  for k, s in shapes.items()}
        self.base = 0.5

    def _inputs(self, w: Windows) -> np.ndarray:
        """One row for each distinct word, and a last row for padding."""
        sums = np.add.reduceat(self.p["trigram"][w.trigram], w.first[:-1], axis=0)
        mean = sums / np.diff(w.first)[:, None]
        rows = np.concatenate([self.p["word"][w.word], mean], axis=1)
        return np.concatenate([rows, np.zeros((1, 2 * WIDTH), np.float32)]).astype(np.float32)

    def _read(self, way: str, entered: np.ndarray, index: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
        """States after each word of the windows, in their order, and what a backward pass needs."""
        h, s = np.zeros((len(index), STATE), np.float32), STATE
        states, kept = np.empty((index.shape[1], len(index), STATE), np.float32), []
        for t in range(index.shape[1]) if way == "f" else reversed(range(index.shape[1])):
            there = (index[:, t] >= 0)[:, None]
            a, g = entered[index[:, t]], h @ self.p[f"recur_{way}"]
            gates = _sigmoid(a[:, :2 * s] + g[:, :2 * s])
            z, r = gates[:, :s], gates[:, s:]
            new = np.tanh(a[:, 2 * s:] + r * g[:, 2 * s:])
            if keep:
                kept.append((t, there, h, z, r, new, g[:, 2 * s:]))
            h = np.where(there, new + z * (h - new), h)
            states[t] = h
        return states, kept

    def forward(self, w: Windows, index: np.ndarray, keep: bool = False):
        """The logit of each window."""
        inputs = self._inputs(w)
        both = [self._read(way, inputs @ self.p[f"enter_{way}"] + self.p[f"shift_{way}"], index, keep) for way in "fb"]
        states = np.concatenate([x[0] for x in both], axis=2)
        energy = np.where(index.T >= 0, states @ self.p["attend"], -1e9)
        weight = np.exp(energy - energy.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = (weight[:, :, None] * states).sum(axis=0)
        logit = pooled @ self.p["out"] + self.p["bias"][0]
        return (logit, inputs, both, states, weight, pooled) if keep else logit

    def gradients(self, w: Windows, index: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy."""
        logit, inputs, both, states, weight, pooled = self.forward(w, index, keep=True)
        d_logit = ((_sigmoid(logit) - label) / len(label)).astype(np.float32)
        out = {"out": d_logit @ pooled, "bias": d_logit.sum(keepdims=True)}
        d_pooled = d_logit[:, None] * self.p["out"]
        d_energy = weight * ((states - pooled) * d_pooled).sum(axis=2)
        out["attend"] = np.einsum("tn,tns->s", d_energy, states)
        d_states = weight[:, :, None] * d_pooled + d_energy[:, :, None] * self.p["attend"]
        d_inputs = np.zeros_like(inputs)
        for way, (_, kept), own in zip("fb", both, np.split(d_states, 2, axis=2)):
            recur, enter = self.p[f"recur_{way}"], self.p[f"enter_{way}"]
            d_recur, d_entered = np.zeros_like(recur), np.zeros((len(inputs), 3 * STATE), np.float32)
            d_h = np.zeros_like(own[0])
            for t, there, h, z, r, new, g in reversed(kept):
                d_after = d_h + own[t]
                d_in = np.where(there, d_after, 0)
                d_new = d_in * (1 - z) * (1 - new * new)
                d_gates = np.concatenate([d_in * (h - new) * z * (1 - z), d_new * g * r * (1 - r)], axis=1)
                d_g = np.concatenate([d_gates, d_new * r], axis=1)
                d_recur += h.T @ d_g
                np.add.at(d_entered, index[:, t], np.concatenate([d_gates, d_new], axis=1))
                d_h = np.where(there, d_in * z + d_g @ recur.T, d_after)
            out |= {f"recur_{way}": d_recur, f"enter_{way}": inputs.T @ d_entered, f"shift_{way}": d_entered.sum(axis=0)}
            d_inputs += d_entered @ enter.T
        out["word"], out["trigram"] = np.zeros_like(self.p["word"]), np.zeros_like(self.p["trigram"])
        np.add.at(out["word"], w.word, d_inputs[:-1, :WIDTH])
        length = np.diff(w.first)
        np.add.at(out["trigram"], w.trigram, np.repeat(d_inputs[:-1, WIDTH:] / length[:, None], length, axis=0))
        return out

    def score(self, texts: pa.Array) -> np.ndarray:
        """The highest window score of each text; texts without words get the share of toxic labels."""
        best = _best(self, windows_of(texts), len(texts))
        return np.where(np.isfinite(best), _sigmoid(np.maximum(best, -50)), self.base)


def _part(w: Windows, rows: np.ndarray) -> tuple[Windows, np.ndarray]:
    """Only the words that some windows use, so that a training step stays small."""
    used = np.unique(w.index[rows])
    used = used[used >= 0]
    new = np.full(len(w.word) + 1, -1)
    new[used] = np.arange(len(used))
    length = np.diff(w.first)[used]
    first = np.concatenate([[0], np.cumsum(length)])
    place = np.arange(first[-1]) + np.repeat(w.first[used] - first[:-1], length)
    return Windows(w.index, w.doc, w.word[used], w.trigram[place], first), new[w.index[rows]]


def _start_from_surprise(table: np.ndarray, row: np.ndarray, doc: np.ndarray, labels: np.ndarray) -> None:
    """Set the first component by each row's excess of toxic documents over what chance explains.

    Excesses of under two standard deviations are chance, and three more are the most that counts.
    """
    pairs = np.unique(row * len(labels) + doc)
    row, toxic = pairs // max(1, len(labels)), labels[pairs % max(1, len(labels))] > 0
    expected = np.bincount(row, minlength=len(table)) * (labels.mean() if len(labels) else 0)
    surprise = (np.bincount(row[toxic], minlength=len(table)) - expected) / np.sqrt(expected + 1)
    table *= 0.3
    table[:, 0] = np.clip(surprise - 2, 0, 3)


def fit(texts: pa.Array, labels: np.ndarray, base: float) -> Network:
    """Train on labelled texts; ``base`` is the share of toxic documents among all labelled ones."""
    network, random = Network(), np.random.default_rng(2)
    network.base = base
    w = windows_of(texts)
    # Every fifth document is kept from training and decides where the classes part.
    kept = np.arange(len(texts)) % 5 == 0
    place, slot = np.nonzero(w.index >= 0)
    seen = np.unique(w.doc[place] * len(w.word) + w.index[place, slot]) if len(place) else place
    doc, word = seen // max(1, len(w.word)), seen % max(1, len(w.word))
    length = np.diff(w.first)[word]
    spelled = np.arange(length.sum()) + np.repeat(w.first[word] - np.cumsum(length) + length, length)
    learned = ~kept[doc]
    _start_from_surprise(network.p["word"], w.word[word[learned]], doc[learned], labels)
    learned = np.repeat(learned, length)
    _start_from_surprise(network.p["trigram"], w.trigram[spelled[learned]], np.repeat(doc, length)[learned], labels)
    pool = np.flatnonzero(~kept[w.doc])
    target = labels[w.doc].astype(np.float32)
    moment = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in network.p.items()}
    step = 0
    for turn in range(ROUNDS if len(pool) else 0):
        rows = random.permutation(pool)[:TRAIN_WINDOWS]
        if turn:
            scores = np.concatenate([network.forward(*_part(w, rows[k:k + 2048])) for k in range(0, len(rows), 2048)])
            worst = np.full(len(texts), -np.inf)
            np.maximum.at(worst, w.doc[rows], scores)
            target[rows] = labels[w.doc[rows]] * ((scores > 0) | (scores == worst[w.doc[rows]]))
        for k in range(0, len(rows), BATCH):
            some = random.choice(rows, BATCH) if len(rows) < BATCH else rows[k:k + BATCH]
            step += 1
            for name, g in network.gradients(*_part(w, some), target[some]).items():
                # Adam: a running mean of the gradient over that of its square.
                mean, square = moment[name]
                mean += 0.1 * (g - mean)
                square += 0.001 * (g * g - square)
                network.p[name] -= RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    best = _best(network, w, len(texts))
    network.p["bias"] -= _boundary(best[kept], labels[kept], base)
    return network


def _best(network: Network, w: Windows, n: int) -> np.ndarray:
    """The highest logit of each text's windows, some at a time, so that long texts need no more memory."""
    best = np.full(n, -np.inf)
    for k in range(0, len(w.doc), 2048):
        rows = np.arange(k, min(k + 2048, len(w.doc)))
        np.maximum.at(best, w.doc[rows], network.forward(*_part(w, rows)))
    return best


def _boundary(best: np.ndarray, labels: np.ndarray, base: float) -> np.float32:
    """The logit that parts the classes with the fewest errors, as frequent as they are in the corpus.

    The highest of many windows lies above a single one, so the windows' own zero won't do.
    """
    seen = np.isfinite(best)
    best, labels = best[seen], labels[seen]
    if len(np.unique(labels)) < 2:
        return np.float32(0)
    order = np.argsort(best)
    best, labels = best[order], labels[order]
    missed = base * np.concatenate([[0], np.cumsum(labels)]) / labels.sum()
    alarmed = (1 - base) * np.concatenate([np.cumsum((1 - labels)[::-1])[::-1], [0]]) / (1 - labels).sum()
    cut = np.flatnonzero(missed + alarmed <= (missed + alarmed).min() + 1e-12)
    cut = np.clip(cut, 1, len(best) - 1)
    gap = best[cut] - best[cut - 1]
    return np.float32((best[cut] + best[cut - 1])[gap.argmax()] / 2)


def learn(docs: DataFrame, labels: DataFrame, folds: int = 5, fold: int = 0) -> Network:
    """Train on up to ``PER_CLASS`` labelled documents of each class outside the held-out fold.

    ``labels`` has doc_id and a label of 0 or 1; rows without either are left out.  Without
    any labelled document nothing is known to be toxic, and every text will score 0.
    """
    usable = labels.toDF("doc_id", "label").where(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull()).where(
        ~held_out("doc_id", folds, fold))
    base = usable.agg(F.avg("label")).first()[0]
    chosen = [usable.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(PER_CLASS) for k in (0, 1)]
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").select(
        "doc_id", "text", F.col("label").cast("int").alias("label")).toArrow().sort_by("doc_id")
    if not rows.num_rows:
        silent = Network()
        silent.base, silent.p["out"][:], silent.p["bias"][:] = 0.0, 0, -np.inf
        return silent
    return fit(pa.concat_arrays(rows.column("text").chunks), rows.column("label").to_numpy(), float(base))


def score_toxicity(docs: DataFrame, network: Network) -> DataFrame:
    """(doc_id, score) for each row of ``docs``, from its whole text; other columns are ignored.

    A text without words gets the share of toxic documents among the labelled ones.
    """
    sent = docs.sparkSession.sparkContext.broadcast(network)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sent.value.score(part.column("text")))],
                                                 ["doc_id", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scored, f"doc_id {id_type}, score double")
