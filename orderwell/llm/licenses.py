"""License notices and mentions by a positional index of their rarest words.

Templates are word sequences.  The index holds the positions of each template's rarest
words, rare by the corpus itself.  A text's occurrences of such words say where a template
would begin; there its words are compared, and its key phrases must stand complete.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwell.llm.words import LETTER_OR_DIGIT, find_words, slices


@dataclass(frozen=True)
class Template:
    """A text to find.  ``keys`` are the phrases it can't do without; by default all of it."""

    label: str
    text: str
    keys: tuple[str, ...] = field(default=())

    @property
    def is_phrase(self) -> bool:
        return not self.keys


#: Mentions that name a license.
PHRASES = (
    Template("gpl", "gnu general public license"),
    Template("apache", "apache license"),
    Template("cc-by", "cc by"),
    Template("mit", "mit license"),
)

#: Standard notices, as their licenses word them.
NOTICES = (
    Template("apache-2.0", "Licensed under the Apache License, Version 2.0", ("Apache License", "Version 2.0")),
    Template("gpl-3.0", "licensed under the GNU General Public License, version 3", ("GNU General Public License", "version 3")),
    Template("gpl-2.0", "under the terms of the GNU General Public License as published by the Free Software Foundation; "
             "either version 2 of the License", ("GNU General Public License", "version 2")),
    Template("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0", ("CC BY-NC 4.0",)),
    Template("cc-by-sa-4.0", "Licensed under CC BY-SA 4.0", ("CC BY-SA 4.0",)),
    Template("cc-by-4.0", "Licensed under CC BY 4.0", ("CC BY 4.0",)),
    Template("mit-notice", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
             "and associated documentation files", ("Permission is hereby granted", "free of charge")),
    Template("mit-notice", "Released under the MIT License", ("MIT License",)),
    Template("bsd-notice", "Redistribution and use in source and binary forms, with or without modification, are permitted "
             "provided that the following conditions are met", ("Redistribution and use in source and binary forms",)),
    Template("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
             ("Mozilla Public License", "2.0")),
)

#: Rarest words of a notice that are looked up; a phrase needs one, as all of it must match.
ANCHORS = 3
#: Share of a notice's words that must stand at their places.
COVERAGE = 0.6

MATCH_TYPE = "array<struct<label:string,phrase:boolean,start:long,words:long,coverage:double>>"


def _hashes(text: str) -> np.ndarray:
    return find_words(pa.array([text]), LETTER_OR_DIGIT).hashes()


class PositionalIndex:
    """Where each template's rarest words stand in it, given how many texts hold each word."""

    def __init__(self, templates: Sequence[Template], spread: dict[int, int]):
        self.templates = templates
        self.words = [_hashes(t.text) for t in templates]
        self.keys = []
        self.postings: dict[int, list[tuple[int, int]]] = {}
        for k, (template, words) in enumerate(zip(templates, self.words)):
            needed = np.zeros(len(words), bool)
            for phrase in template.keys or (template.text,):
                p = _hashes(phrase)
                at = next(i for i in range(len(words)) if np.array_equal(words[i:i + len(p)], p))
                needed[at:at + len(p)] = True
            self.keys.append(np.flatnonzero(needed))
            rare = sorted(self.keys[-1], key=lambda i: (spread.get(int(words[i]), 0), i))
            for i in rare[:1 if template.is_phrase else ANCHORS]:
                self.postings.setdefault(int(words[i]), []).append((k, int(i)))
        self.anchors = np.array(sorted(self.postings), np.uint64)

    def find(self, texts: pa.Array) -> tuple[np.ndarray, list[list[dict]]]:
        """Each text's number of words, and its matches in order of their start."""
        words = find_words(texts, LETTER_OR_DIGIT)
        h = words.hashes()
        starts: dict[int, list[np.ndarray]] = {}
        slot = np.minimum(np.searchsorted(self.anchors, h), len(self.anchors) - 1)
        found = np.flatnonzero(self.anchors[slot] == h)
        by_word = {int(a): found[slot[found] == k] for k, a in enumerate(self.anchors)} if len(found) else {}
        for word, at in by_word.items():
            for k, i in self.postings[word]:
                # The text is that of the anchor: a start before its first word can't complete a key phrase.
                fits = at[at - i >= words.first[words.doc[at]]] - i
                starts.setdefault(k, []).append(fits)
        matches: list[list[dict]] = [[] for _ in range(len(texts))]
        for k, some in starts.items():
            template, own = self.templates[k], self.words[k]
            start = np.unique(np.concatenate(some))
            place = start[:, None] + np.arange(len(own))
            inside = place < words.first[words.doc[start] + 1][:, None]
            same = inside & (h[np.minimum(place, len(h) - 1)] == own)
            coverage = same.mean(axis=1)
            good = same[:, self.keys[k]].all(axis=1) & (coverage >= (1 if template.is_phrase else COVERAGE))
            for s, c in zip(start[good], coverage[good]):
                doc = int(words.doc[s])
                matches[doc].append({"label": template.label, "phrase": template.is_phrase,
                                     "start": int(s - words.first[doc]), "words": len(own), "coverage": float(c)})
        for own in matches:
            own.sort(key=lambda m: (m["start"], m["label"]))
        return np.diff(words.first), matches


def _spread(docs: DataFrame, templates: Sequence[Template]) -> dict[int, int]:
    """In how many of all texts each template word occurs: one small row per word."""
    vocabulary = np.unique(np.concatenate([_hashes(t.text) for t in templates]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for part in slices(batch):
                words = find_words(part.column("text"), LETTER_OR_DIGIT)
                h = words.hashes()
                slot = np.minimum(np.searchsorted(vocabulary, h), len(vocabulary) - 1)
                known = vocabulary[slot] == h
                pairs = np.unique(words.doc[known] * len(vocabulary) + slot[known])
                total += np.bincount(pairs % len(vocabulary), minlength=len(vocabulary))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(vocabulary)), pa.int32()), pa.array(total)], ["word", "n"])

    counts = docs.select("text").mapInArrow(count, "word int, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {int(vocabulary[r["word"]]): r["n"] for r in counts.collect()}


def scan_licenses(docs: DataFrame, phrases: Sequence[Template] = PHRASES, notices: Sequence[Template] = NOTICES) -> DataFrame:
    """(doc_id, n_words, matches) for each row of ``docs``, from its whole text.

    Words are runs of digits, letters and characters beyond ASCII, with A-Z lower-cased.  A
    match has its label, whether it is a phrase, its first word (from 0), its length in words
    and the share of them that stand at their places.  Null and empty texts have no words.
    Overlapping matches are all reported.  Columns but doc_id and text are ignored.
    """
    templates = (*phrases, *notices)
    sent = docs.sparkSession.sparkContext.broadcast(PositionalIndex(templates, _spread(docs, templates)))
    kind = pa.list_(pa.struct([("label", pa.string()), ("phrase", pa.bool_()), ("start", pa.int64()),
                               ("words", pa.int64()), ("coverage", pa.float64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                n, matches = sent.value.find(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(n, pa.int64()), pa.array(matches, kind)],
                                                 ["doc_id", "n_words", "matches"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {id_type}, n_words long, matches {MATCH_TYPE}")
