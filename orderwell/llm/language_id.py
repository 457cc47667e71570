"""Language identification by cross-parsing.

For each language a suffix automaton holds every substring of some labelled text.  A new
text is parsed greedily: each phrase is the longest match from where the last one ended.
The language whose text yields the fewest phrases, over what a text of that language needs
on average, describes the new text best.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderwell.llm.words import LOWER, slices, text_bytes

#: Labelled documents and characters of text that a language is learned from at most.
DOCUMENTS, CHARACTERS = 64, 30_000
#: Texts are parsed in blocks of so many bytes, side by side; a phrase ends with its block.
BLOCK = 1024
UNDETERMINED = "und"

#: Letters by themselves, bytes of non-ASCII characters by their low five bits, all else as one gap.
SYMBOL = np.zeros(256, np.int64)
SYMBOL[97:123] = np.arange(1, 27)
SYMBOL[128:] = 27 + (np.arange(128, 256) & 31)
SYMBOLS = 27 + 32


def _symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of all texts, with runs of gaps as one, and where each text begins."""
    data, offsets = text_bytes(texts)
    found = SYMBOL[LOWER[data]]
    keep = np.ones(len(found), bool)
    keep[1:] = (found[1:] > 0) | (found[:-1] > 0)
    kept = np.concatenate([[0], np.cumsum(keep)])
    return found[keep], kept[offsets]


def suffix_automaton(text: np.ndarray) -> np.ndarray:
    """Moves of the automaton that accepts all substrings of ``text``; -1 where there is none.

    State 0 is the start.  States are added symbol by symbol; one is cloned when a shorter
    substring begins to occur where the longer ones it was grouped with don't.
    """
    moves, link, length = [{}], [-1], [0]
    last = 0
    for symbol in text.tolist():
        state = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = state
            at = link[at]
        if at >= 0:
            target = moves[at][symbol]
            if length[target] > length[at] + 1:
                clone = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                while at >= 0 and moves[at].get(symbol) == target:
                    moves[at][symbol] = clone
                    at = link[at]
                link[target] = target = clone
            link[state] = target
        last = state
    table = np.full((len(moves), SYMBOLS), -1, np.int32)
    for state, own in enumerate(moves):
        table[state, list(own)] = list(own.values())
    return table


@dataclass
class Parser:
    """The automata of all languages in one table; ``roots`` are their start states."""

    languages: list[str]
    table: np.ndarray
    roots: np.ndarray
    usual: np.ndarray  # phrases per symbol that a text of each language needs on average

    def phrases(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """How many phrases each text has in each language, and each text's number of symbols."""
        return self.count(*_symbols(texts))

    def count(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same for texts given as symbols."""
        size = np.diff(offsets)
        blocks = -(-size // BLOCK)
        doc = np.repeat(np.arange(len(size)), blocks)
        part = np.arange(len(doc)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        start = offsets[:-1][doc] + part * BLOCK
        length = np.minimum(BLOCK, offsets[1:][doc] - start)
        order = np.argsort(-length, kind="stable")
        start, length = start[order], length[order]
        count = np.ones((len(doc), len(self.roots)), np.int32)
        state = np.tile(self.roots, (len(doc), 1))
        flat = self.table.ravel()
        for t in range(int(length[0]) if len(length) else 0):
            n = int(np.searchsorted(-length, -t, "left"))
            symbol = data[start[:n] + t][:, None]
            after = flat[state[:n] * SYMBOLS + symbol]
            stuck = after < 0
            if stuck.any():
                count[:n] += stuck
                # A symbol the language never has is a phrase of its own.
                again = np.maximum(flat[self.roots * SYMBOLS + symbol], self.roots)
                after = np.where(stuck, again, after)
            state[:n] = after
        total = np.zeros((len(size), len(self.roots)))
        np.add.at(total, doc[order], count)
        return total, size

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Each text's language and how clearly it wins: 0 for a tie, towards 1 for no rival."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        total, size = self.phrases(texts)
        cost = total / self.usual
        order = np.argsort(cost, axis=1, kind="stable")
        best = np.take_along_axis(cost, order[:, :1], 1)[:, 0]
        next_ = np.take_along_axis(cost, order[:, 1:2], 1)[:, 0] if len(self.roots) > 1 else np.full(len(size), np.inf)
        lettered = [x is not None and any(c.isalpha() for c in x) for x in texts.to_pylist()]
        score = np.where(lettered, 1 - best / np.maximum(next_, 1e-9), 0.0)
        return [self.languages[k] if ok else UNDETERMINED for k, ok in zip(order[:, 0], lettered)], np.clip(score, 0, 1)


def learn(docs: DataFrame) -> Parser:
    """Build the automata from doc_id, text and lang of ``docs``.

    Each language takes up to ``DOCUMENTS`` documents by a hash of their ids, and from all of
    them equal stretches that begin at a place given by the id, ``CHARACTERS`` in all; what
    short documents lack, the longer ones add.  Four fifths build the automaton, and the rest
    tells how many phrases the language's texts usually need.  Rows without an id, a text or
    a language are left out.  Without any other row every text will be undetermined.
    """
    order, whole = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"), Window.partitionBy("lang")
    usable = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & F.col("doc_id").isNotNull())
    chosen = usable.select("doc_id", "lang").withColumn("place", F.row_number().over(order)).where(
        F.col("place") <= DOCUMENTS).withColumn("stretch", F.ceil(CHARACTERS / F.count("*").over(whole)).cast("int"))
    # Only a few narrow rows for each language are broadcast, and four stretches of each text return.
    begin = F.pmod(F.xxhash64("doc_id"), F.greatest(F.char_length("text") - F.col("stretch"), F.lit(0)) + 1).cast("int")
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "lang", "place", "stretch", F.substring("text", begin + 1, F.col("stretch") * 4).alias("text")).collect()
    texts: dict[str, list[str]] = {}
    stretch = {r["lang"]: r["stretch"] for r in rows}
    for r in sorted(rows, key=lambda r: (r["lang"], r["place"], r["text"])):
        texts.setdefault(r["lang"], []).append(r["text"])
    if not texts:
        return Parser([], np.zeros((0, SYMBOLS), np.int32), np.zeros(0, int), np.zeros(0))
    tables, tests, roots = [], [], []
    for lang, own in texts.items():
        turns = [t[k:k + stretch[lang]] for k in range(0, 4 * stretch[lang], stretch[lang]) for t in own if k < len(t)]
        data, _ = _symbols(pa.array([" ".join(turns)[:CHARACTERS]]))
        cut = len(data) * 4 // 5
        roots.append(sum(map(len, tables)))
        table = suffix_automaton(data[:cut])
        tables.append(np.where(table < 0, -1, table + roots[-1]))
        tests.append(data[cut:])
    parser = Parser(list(texts), np.concatenate(tables).astype(np.int32), np.array(roots), np.ones(len(texts)))
    total, size = parser.count(np.concatenate(tests), np.cumsum([0, *map(len, tests)]))
    rate = np.diag(total) / np.maximum(size, 1)
    # Languages with very little text can't tell; they get the average.
    parser.usual = np.where(size >= BLOCK, rate, rate[size >= BLOCK].mean() if (size >= BLOCK).any() else 1.0)
    return parser


def identify_languages(docs: DataFrame, parser: Parser) -> DataFrame:
    """(doc_id, lang_pred, score) for each row of ``docs``, from its whole text.

    A text that is null or has no letter is "und" with score 0.  Columns but doc_id and text
    are ignored.
    """
    sent = docs.sparkSession.sparkContext.broadcast(parser)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                languages, score = sent.value.predict(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(languages, pa.string()), pa.array(score)],
                                                 ["doc_id", "lang_pred", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(identify, f"doc_id {id_type}, lang_pred string, score double")
