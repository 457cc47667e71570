"""Byte-pair encoding and decoding of whole texts, long ones in parallel halves.

A long text is cut in half until the pieces are short, and the pieces are encoded side by
side.  Two neighbours are then joined by encoding a window around the cut again: once the
window's first tokens agree with the left side and its last with the right side, the cut
has no effect beyond them and the three parts are the encoding of the whole.  Until then
the window grows, at most to both sides.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderwell.llm.words import slices

#: Texts with more characters than this are cut in half.
PIECE_CHARS = 16_384
#: Tokens on each side of a cut that are encoded again at first, and that must agree.
#: The window spans more bytes beyond the agreeing tokens than a special token has.
WINDOW, AGREE = 64, 16
#: Threads that encode the pieces of one text.
THREADS = 2

#: How byte-level tokenizers part a text before they merge.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Vocabularies write a visible Latin-1 byte as that character, and the others as those from 256 on.
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_OF = {chr(b): b for b in _VISIBLE} | {
    chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in _VISIBLE)}


def tokenizer_file(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """The text of a tokenizer file; its folder defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class Encoder:
    """A byte-level tokenizer that encodes long texts piece by piece.

    ``definition`` is the JSON of a byte-level BPE tokenizer whose ids follow its merges.
    """

    def __init__(self, definition: str, piece_chars: int = PIECE_CHARS, window: int = WINDOW, agree: int = AGREE):
        parts = json.loads(definition)
        self.piece_chars, self.window, self.agree = piece_chars, window, agree
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        ranks = {bytes(map(BYTE_OF.__getitem__, token)): i for token, i in parts["model"]["vocab"].items()
                 if token not in self.special}
        self.encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=self.special)
        self.options = {"allowed_special": set(self.special), "disallowed_special": ()}
        self.length = np.zeros(self.encoding.n_vocab, np.int64)
        for token, i in [*ranks.items(), *((t.encode(), i) for t, i in self.special.items())]:
            self.length[i] = len(token)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.encoding.encode(text, **self.options), np.uint32)

    def _cut(self, text: str) -> list[str]:
        if len(text) <= self.piece_chars:
            return [text]
        half = len(text) // 2
        return [*self._cut(text[:half]), *self._cut(text[half:])]

    def _join(self, left: tuple[bytes, np.ndarray], right: tuple[bytes, np.ndarray]) -> tuple[bytes, np.ndarray]:
        (a, x), (b, y) = left, right
        reach = self.window
        while True:
            i, j = max(0, len(x) - reach), min(len(y), reach)
            start, end = len(a) - int(self.length[x[i:]].sum()), int(self.length[y[:j]].sum())
            # A token may end inside a character; a window may not.
            while i > 0 and a[start] & 0xC0 == 0x80:
                i -= 1
                start -= int(self.length[x[i]])
            while j < len(y) and b[end] & 0xC0 == 0x80:
                end += int(self.length[y[j]])
                j += 1
            w = self._ids((a[start:] + b[:end]).decode())
            k = self.agree
            if (i == 0 or len(w) >= k and np.array_equal(w[:k], x[i:i + k])) and (
                    j == len(y) or len(w) >= k and np.array_equal(w[-k:], y[j - k:j])):
                return a + b, np.concatenate([x[:i], w, y[j:]])
            reach *= 4

    def encode(self, text: str) -> np.ndarray:
        """The token ids of a text, equal to those of encoding it in one go."""
        pieces = self._cut(text)
        if len(pieces) == 1:
            return self._ids(text)
        ids = self.encoding.encode_batch(pieces, num_threads=THREADS, **self.options)
        level = [(piece.encode(), np.array(x, np.uint32)) for piece, x in zip(pieces, ids)]
        while len(level) > 1:
            level = [self._join(*level[k:k + 2]) if k + 1 < len(level) else level[k] for k in range(0, len(level), 2)]
        return level[0][1]

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids; bytes that are no whole character become replacement characters."""
        return self.encoding.decode(ids.tolist())


@lru_cache(maxsize=2)
def _encoder(definition: str) -> Encoder:
    return Encoder(definition)


def _with_column(docs: DataFrame, source: str, name: str, kind: T.DataType, make) -> DataFrame:
    """Add a column made from ``source`` batch by batch; other columns pass through untouched."""

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_from"):
                yield pa.RecordBatch.from_arrays([part.column("_row"), make(part.column("_from"))], ["_row", name])

    packed = docs.select(F.struct(*(c for c in docs.columns if c != name)).alias("_row"), F.col(source).alias("_from"))
    return packed.mapInArrow(added, T.StructType([packed.schema["_row"], T.StructField(name, kind)])).select("_row.*", name)


def encode_documents(docs: DataFrame, definition: str) -> DataFrame:
    """``docs`` with ``tokens``: the ids of each whole text as little-endian unsigned 32-bit integers.

    That is the layout of training shards.  A null or empty text has no tokens.  A column
    that is already called tokens is replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(definition)

    def make(texts: pa.Array) -> pa.Array:
        encode = _encoder(sent.value).encode
        return pa.array([encode(x or "").astype("<u4").tobytes() for x in texts.to_pylist()], pa.binary())

    return _with_column(docs, "text", "tokens", T.BinaryType(), make)


def decode_documents(encoded: DataFrame, definition: str) -> DataFrame:
    """``encoded`` with ``decoded``: the text that each row's ``tokens`` stand for, special tokens included."""
    sent = encoded.sparkSession.sparkContext.broadcast(definition)

    def make(tokens: pa.Array) -> pa.Array:
        decode = _encoder(sent.value).decode
        return pa.array([decode(np.frombuffer(x or b"", "<u4")) for x in tokens.to_pylist()], pa.string())

    return _with_column(encoded, "tokens", "decoded", T.StringType(), make)
