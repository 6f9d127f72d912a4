"""Packing token sequences of fixed capacity, by harmonic classes.

A document's tokens are cut into pieces of exactly capacity/k tokens for
k = 1, 2, 4, ... (its length in binary), down to a grain; what is left is one
piece below the grain. Pieces of class k go k to a sequence. As the count is
fixed, a worker fills sequences without knowing of any other, and full
sequences of whole classes have no padding. Each task ends with at most one
open sequence a class; these hold a number of equal pieces, which is written in
binary as well: sequences of a power of two of tokens, which need no padding.
Only pieces below the grain are ever padded.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from tokenizers import Tokenizer

from starmart.llm.texts import fields, slices

ADDS = ("start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


def tokenizer_file(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The content of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


class WordTokenizer:
    """Ids of texts by a tokenizer that never joins characters across white space.

    Words are therefore encoded alone, once each while they are remembered.
    Words of letters, which are one piece to the tokenizer, go to it many at a
    time; the ids that end a piece part them again. Strings that look like
    special tokens are ordinary text.
    """

    def __init__(self, content: str, max_known: int = 500_000):
        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.encode_special_tokens = True
        self.last = np.zeros(self.tokenizer.get_vocab_size() + 1, bool)
        self.last[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {}
        self.max_known = max_known

    def _alone(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn_letters(self, words: list[str], together: int = 1000) -> None:
        for i in range(0, len(words), together):
            part = words[i:i + together]
            ids = np.array(self.tokenizer.encode(" ".join(part), add_special_tokens=False).ids, "<u4")
            packed, ends = ids.tobytes(), (4 * (np.flatnonzero(self.last[ids]) + 1)).tolist()
            if len(ends) != len(part):  # letters newer than either library's tables
                self.known.update((w, self._alone(w)) for w in part)
                continue
            self.known.update((w, packed[a:b]) for w, a, b in zip(part, [0, *ends[:-1]], ends, strict=True))

    def _learn(self, words: set[str]) -> None:
        stems, others = {}, []
        for word in words:
            stem = word[:-1] if word[-1] in ".," else word
            if stem.lower().isalpha():  # some letters get a mark in lower case, which parts the word
                stems[word] = stem.lower() if stem.isascii() else stem
            else:
                others.append(word)
        self._learn_letters(list(set(stems.values()) - self.known.keys()))
        for word in [*others, ".", ","]:
            self.known[word] = self._alone(word)
        for word, stem in stems.items():
            self.known[word] = self.known[stem] + (self.known[word[-1]] if word[-1] in ".," else b"")

    def encode(self, texts: list[str], together: int = 500) -> Iterator[bytes]:
        """Packed ids (little-endian unsigned 32-bit) of each text."""
        for i in range(0, len(texts), together):
            split = [t.split() for t in texts[i:i + together]]
            if len(self.known) > self.max_known:
                self.known = {}
            self._learn(set().union(*split) - self.known.keys())
            for words in split:
                yield b"".join(map(self.known.__getitem__, words))


def cut(n: int, capacity: int, grain: int) -> list[int]:
    """Lengths of the pieces of ``n`` tokens, longest first."""
    pieces = [capacity] * (n // capacity)
    left, size = n % capacity, capacity // 2
    while left >= grain and size >= grain:
        if left >= size:
            pieces.append(size)
            left -= size
        size //= 2
    return pieces + [left] * (left > 0)


class Bins:
    """The open sequences of one task: one a class; ``place`` fills them in turn."""

    def __init__(self, task: int, capacity: int, grain: int):
        self.next = task << 32
        self.capacity, self.grain = capacity, grain
        self.open: dict[int, list] = {}

    def place(self, piece: list, rows: list) -> None:
        """Add a piece (its third value is the length); a sequence that is full goes to ``rows``."""
        slot = max(piece[2], self.grain) if piece[2] >= self.grain else self.grain
        held = self.open.setdefault(slot, [])
        held.append(piece)
        if len(held) == self.capacity // slot:
            self.write(held, rows)
            self.open[slot] = []

    def write(self, pieces: list, rows: list) -> None:
        offset = 0
        for piece in pieces:
            rows.append((*piece, self.next, offset))
            offset += piece[2]
        self.next += 1

    def finish(self, rows: list) -> None:
        """Write what is open as sequences of a power of two of pieces."""
        for held in self.open.values():
            while held:
                n = 1 << len(held).bit_length() - 1
                self.write(held[:n], rows)
                held = held[n:]


def pack(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", capacity: int = 2048,
         grain: int = 8, end: int = 1) -> DataFrame:
    """One row for each piece: where it lies in its document and in which sequence.

    ``tokenizer`` is the content of a tokenizer file; every text is followed by
    the id ``end``, so NULL and empty texts are that one token. ``capacity``
    and ``grain`` are powers of two. Sequence ids differ between tasks. A
    repeated key is packed as often as it occurs.
    """
    if capacity & (capacity - 1) or grain & (grain - 1) or not 0 < grain <= capacity:
        raise ValueError("capacity and grain must be powers of two, the grain at most the capacity")
    sent = docs.sparkSession.sparkContext.broadcast(tokenizer)
    schema = fields(ADDS)
    schema = type(schema)([docs.schema[key], *schema])
    arrow = to_arrow_schema(schema)
    stop = np.array([end], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordTokenizer(sent.value)
        bins = Bins(TaskContext.get().partitionId(), capacity, grain)

        def batch_of(rows: list) -> pa.RecordBatch:
            columns = zip(*rows, strict=True) if rows else [[]] * len(arrow)
            k, start, length, crc, total, sequence, offset = columns
            return pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip((k, start, length, crc, total, sequence, offset), arrow, strict=True)],
                schema=arrow)

        for batch in slices(batches):
            rows: list[tuple] = []
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for name, ids in zip(batch.column(0).to_pylist(), encoder.encode(texts), strict=True):
                ids += stop
                start = 0
                for n in cut(len(ids) // 4, capacity, grain):
                    crc = zlib.crc32(ids[4 * start:4 * (start + n)])
                    bins.place([name, start, n, crc, len(ids) // 4], rows)
                    start += n
            yield batch_of(rows)
        rows = []
        bins.finish(rows)
        yield batch_of(rows)

    return docs.select(key, text).mapInArrow(run, schema)
