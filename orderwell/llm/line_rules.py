"""Quality rules that clean a document line by line and then judge what is left.

Every line is held against rules for punctuation, navigation and boilerplate, and a line
that breaks one is removed.  A document that loses too much of its text this way is
rejected, and so is one that is very short or repeats itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from orderwell.llm.words import NOT_LINE_BREAK, NOT_SPACE, Words, find_words, mix, slices, text_bytes, texts_of

#: A line passes if a sentence ends in it; closing quotes and brackets may follow the mark.
SENTENCE_END = r"""[.!?…。！？।؟۔]["'”’»」』)\]]*(\s|$)|[。！？]"""
#: Lines made of short labels between separators, and lines that only lead elsewhere.
NAVIGATION = (r"^\s*[^|›»•·>]{0,30}([|›»•·>][^|›»•·>]{1,30}){2,}$|"
              r"(?i)^\s*(skip to content|back to top|read more|next page|previous page|log ?in|sign ?up|share this)\b.{0,40}$")
#: Phrases of notices that sites put on every page.
BOILERPLATE = (r"(?i)all rights reserved|cookie (policy|settings)|(use|uses|accept) cookies|enable javascript|privacy policy|"
               r"terms of (use|service)|subscribe to our|lorem ipsum")

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))

#: Words of a window that must not recur, and the share of a text's words in such windows, in percent.
WINDOW, MOST_REPEATED = 5, 20
LEAST_WORDS = 10
#: Share of its words' characters that a document may lose with removed lines.
MOST_LOST = 0.5

RESULT = ("text string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "lost double, base_failed boolean, kept boolean")


def _copies(keys: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: does it occur more than once in its document, and did it occur there before?"""
    _, first, slot, n = np.unique(keys ^ mix(doc.astype(np.uint64)), return_index=True, return_inverse=True, return_counts=True)
    again = np.ones(len(keys), bool)
    again[first] = False
    return n[slot] > 1, again


def repeated_words(words: Words, window: int = WINDOW) -> np.ndarray:
    """Whether each word lies in a run of ``window`` words that its text has twice or more."""
    h = words.hashes()
    starts = np.arange(max(len(h) - window + 1, 0))
    starts = starts[words.doc[starts] == words.doc[starts + window - 1]]
    keys = np.zeros(len(starts), np.uint64)
    for k in range(window):
        keys = mix(keys + h[starts + k])
    begin = starts[_copies(keys, words.doc[starts])[0]]
    edges = np.zeros(len(h) + 1, np.int64)
    edges[begin] += 1
    edges[begin + window] -= 1
    return np.cumsum(edges[:-1]) > 0


def broken_lines(lines: pa.Array) -> np.ndarray:
    """Whether each line breaks one of the rules."""
    broken = pc.invert(pc.match_substring_regex(lines, SENTENCE_END))
    for rule in (NAVIGATION, BOILERPLATE):
        broken = pc.or_(broken, pc.match_substring_regex(lines, rule))
    return broken.to_numpy(zero_copy_only=False)


def clean_texts(texts: pa.Array) -> list[pa.Array]:
    """The columns of :data:`RESULT` for some texts."""
    n = len(texts)
    data, offsets = text_bytes(texts)
    words, lines = (find_words(texts, inside, lower=False) for inside in (NOT_SPACE, NOT_LINE_BREAK))
    chars = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])
    word_chars = chars[words.end] - chars[words.start]
    # Lines without a word are left as they are.
    in_line = np.searchsorted(lines.start, words.start, "right") - 1
    size = np.bincount(in_line, word_chars, len(lines.start))
    filled = size > 0
    start, end, doc = lines.start[filled], lines.end[filled], lines.doc[filled]
    _, again = _copies(lines.hashes()[filled], doc)
    broken = np.zeros(0, bool)
    if len(start):
        broken = broken_lines(texts_of(data, np.append(start, len(data))))
    lost = np.bincount(doc[broken], size[filled][broken], n)

    # A removed line takes the line break after it along.
    edges = np.zeros(len(data) + 2, np.int64)
    after = np.minimum(end + 1, offsets[doc + 1])
    np.add.at(edges, start[broken], 1)
    np.add.at(edges, after[broken], -1)
    left = np.cumsum(edges[:len(data)]) == 0
    cleaned = texts_of(data[left], np.concatenate([[0], np.cumsum(left)])[offsets])

    n_words = np.diff(words.first)
    total = np.bincount(words.doc, word_chars, n)
    repeats = np.bincount(words.doc[repeated_words(words)], minlength=n)
    marks = np.concatenate([[0], np.cumsum(SYMBOLS[data])])
    failed = (n_words < LEAST_WORDS) | (100 * repeats > MOST_REPEATED * n_words)
    share = lost / np.maximum(total, 1)
    whole = (np.asarray(x).astype(np.int64) for x in
             (n_words, total, marks[offsets[1:]] - marks[offsets[:-1]], np.bincount(doc[again], minlength=n), repeats))
    return [cleaned, *map(pa.array, whole), pa.array(share), pa.array(failed), pa.array(~failed & (share <= MOST_LOST))]


def clean_documents(docs: DataFrame) -> DataFrame:
    """Clean and judge each row of ``docs`` by its whole text.

    Returns doc_id and: ``text``, without the lines that broke a rule; ``n_words`` and
    ``word_chars``, the runs without white space and their characters; ``n_symbols``, the
    characters ``#*$%&|<>``; ``n_dup_lines``, lines that equal an earlier one;
    ``n_repeat_words``, words in a window of five that the text has more than once;
    ``lost``, the share of ``word_chars`` in removed lines; ``base_failed``, for texts of under ten
    words or with over 20% repeated ones; and ``kept``.

    A null text counts as empty, and an empty one isn't kept.  Other columns are ignored, and
    repeated rows are judged one by one.
    """
    names = [part.split()[0] for part in RESULT.split(", ")]

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *clean_texts(part.column("text"))], ["doc_id", *names])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(clean, f"doc_id {id_type}, {RESULT}")
