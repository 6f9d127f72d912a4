"""Likelihood of texts under an n-gram model kept as an Elias-Fano trie.

The model is a bigram model smoothed by a unigram prior:

    p(w | h) = (c(h, w) + m * p(w)) / (c(h) + m),   p(w) = (c(w) + 1) / (N + V + 1)

with N training tokens of V kinds. It is too large for one machine, so it is
cut by word: a shard holds all contexts of its words. The numerator then needs
the shard of ``w`` alone, and the denominators, summed over a text, are one term
for each token as well (the end of a text standing for its start). So each token
is sent to one shard once, both to be counted and to be scored. Words too
frequent for one shard are spread over all of them by context, with their counts
known beforehand.

In a shard, the trie has two levels. Words point to their contexts by a monotone
sequence in Elias-Fano coding; contexts are sorted within their word and found by
successor search there; each has its smoothed probability in 16 bits. The levels
are memory-mapped, so they need not stay in memory.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.texts import batch_numbers, slices, text_shards, words

#: Hash of the end of a text, which also stands for its start as a context. No word holds a line break.
END = xxhash.xxh3_64_intdigest(b"\n")
#: Texts worked through at a time, which bounds what a task holds of their tokens.
ROWS = 2048


def token_ids(text: str | None) -> np.ndarray:
    """Hashes of the words of a text and its end."""
    found = words(text)
    ids = np.empty(len(found) + 1, np.uint64)
    ids[:-1] = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    ids[-1] = END
    return ids


def mapped(array: np.ndarray) -> np.ndarray:
    """The same values in a memory-mapped file that goes when they are no longer used."""
    if not array.size:
        return array
    with tempfile.TemporaryFile() as file:
        array.tofile(file)
        file.flush()
        return np.memmap(file, array.dtype, "r", shape=array.shape)


class EliasFano:
    """A monotone sequence in about 2 + log2(largest / length) bits a value.

    The low bits of each value are stored as they are, in whole bytes; the high
    bits as a bit string with a one for each value after as many zeros as its
    high part. ``counts`` has the ones before every 64 bits.
    """

    def __init__(self, values: np.ndarray):
        values = values.astype(np.uint64)
        ratio = int(values[-1]) // len(values) if len(values) else 0
        self.low_bits = 0 if ratio < 2 else 8 if ratio < 1 << 12 else 16
        self.low = mapped((values & np.uint64((1 << self.low_bits) - 1)).astype(np.uint16 if self.low_bits > 8 else np.uint8))
        ones = (values >> np.uint64(self.low_bits)).astype(np.int64) + np.arange(len(values))
        bits = np.zeros((int(ones[-1]) // 64 + 1 if len(ones) else 0) * 64, bool)
        bits[ones] = True
        self.high = mapped(np.packbits(bits))
        self.counts = np.concatenate([[0], np.cumsum(bits.reshape(-1, 64).sum(1))])

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        out = np.empty(len(at), np.int64)
        for i in range(0, len(at), 1 << 16):
            part = at[i:i + (1 << 16)]
            group = np.searchsorted(self.counts, part, side="right") - 1
            bits = np.unpackbits(self.high.reshape(-1, 8)[group], axis=1)
            place = (np.cumsum(bits, axis=1, dtype=np.uint8) > (part - self.counts[group])[:, None]).argmax(1)
            out[i:i + len(part)] = (group * 64 + place - part << self.low_bits) + self.low[part]
        return out


class Trie:
    """Contexts and smoothed probabilities of the words of one shard."""

    def __init__(self, word: np.ndarray, context: np.ndarray, values: np.ndarray, n_words: int):
        """One entry for each seen (word number, context), sorted by both, with its log10 numerator."""
        self.pointers = EliasFano(np.searchsorted(word, np.arange(n_words + 1)))
        self.contexts = mapped(context.astype(np.uint32))
        self.least = float(values.min()) if len(values) else 0.0
        self.step = (float(values.max()) - self.least) / 65535 or 1.0 if len(values) else 1.0
        self.codes = mapped(np.rint((values - self.least) / self.step).astype(np.uint16))

    def find(self, word: np.ndarray, context: np.ndarray) -> np.ndarray:
        """The stored value of each (word number, context), NaN where there is none."""
        low, end = self.pointers[word], self.pointers[word + 1]
        high = end.copy()
        while (open_ := low < high).any():  # successor search among the word's contexts
            middle = low + high >> 1
            less = open_ & (self.contexts[np.minimum(middle, len(self.contexts) - 1)] < context)
            low, high = np.where(less, middle + 1, low), np.where(open_ & ~less, middle, high)
        out = np.full(len(word), np.nan)
        if len(self.contexts):
            at = np.minimum(low, len(self.contexts) - 1)
            seen = (low < end) & (self.contexts[at] == context)
            out[seen] = self.least + self.codes[at[seen]] * self.step
        return out


def flat(table: pa.Table, name: str) -> np.ndarray:
    """All values of a list column, one after another."""
    return table[name].combine_chunks().flatten().to_numpy(zero_copy_only=False)


def vocabulary(texts: DataFrame, shards: int) -> tuple[int, int, np.ndarray, np.ndarray]:
    """Tokens, kinds of tokens, and the hashes and counts of words too frequent for one shard.

    Those are words with more than a quarter of a shard's fair share, so at most
    four a shard.
    """
    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, ROWS):
            ids, counts = np.unique(np.concatenate([token_ids(t) for t in batch.column(0).to_pylist()]), return_counts=True)
            shard = (ids % np.uint64(shards)).astype(np.int32)
            order = np.argsort(shard, kind="stable")
            edges = np.searchsorted(shard[order], np.arange(shards + 1))
            rows = [(s, ids.view(np.int64)[order[a:b]], counts[order[a:b]])
                    for s, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)) if a < b]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=["shard", "ids", "counts"])

    types = [pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64())]

    def count(table: pa.Table) -> pa.Table:
        ids, at = np.unique(flat(table, "ids"), return_inverse=True)
        counts = np.bincount(at, flat(table, "counts")).astype(np.int64)
        top = np.argsort(-counts, kind="stable")[:4 * shards]
        top = top[counts[top] * 4 * shards > counts.sum()]
        return pa.table({"n": [int(counts.sum())], "kinds": [len(ids)], "ids": pa.array([ids[top]], types[1]),
                         "counts": pa.array([counts[top]], types[1])})

    found = (texts.mapInArrow(scatter, "shard int, ids array<long>, counts array<long>").groupBy("shard")
             .applyInArrow(count, "n long, kinds long, ids array<long>, counts array<long>").collect())
    total = sum(r["n"] for r in found)
    frequent = sorted((i & 0xFFFFFFFFFFFFFFFF, c) for r in found for i, c in zip(r["ids"], r["counts"], strict=True)
                      if c * 4 * shards > total)
    return (total, sum(r["kinds"] for r in found), np.array([i for i, _ in frequent], np.uint64),
            np.array([c for _, c in frequent], np.int64))


def score_documents(docs: DataFrame, held_out: str = "held_out", key: str = "doc_id", text: str = "text",
                    prior: float = 300.0) -> DataFrame:
    """Token counts and log10 probabilities of every text, by a model learnt from the rows not ``held_out``.

    ``n_tokens`` (words and the end), ``n_known`` (seen in training),
    ``train_tokens``, ``base_score`` (unigrams with one added to each count) and
    ``score`` (the bigram model). NULL and empty texts are their end alone; a
    NULL in ``held_out`` counts as held out. Keys are whole numbers, may repeat and
    may be NULL; each row is scored by itself. Rows must come in the same order when a
    lost task is run again, as they do from files.
    """
    shards = text_shards(docs, text, megabytes=8)
    docs = docs.select(F.col(key).cast("long").alias(key), text, F.coalesce(F.col(held_out), F.lit(True)).alias("held_out"))
    total, kinds, often, often_counts = vocabulary(docs.filter("not held_out").select(text), shards)
    size = total + kinds + 1

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in zip(batch_numbers(), slices(batches, ROWS)):
            yield scattered(batch, number)

    def scattered(batch: pa.RecordBatch, block: int) -> pa.RecordBatch:
        found = [token_ids(t) for t in batch.column(1).to_pylist()]
        sizes = np.array([len(f) for f in found])
        word = np.concatenate(found)
        before = np.concatenate([[END], word[:-1]]).astype(np.uint64)
        context = ((before * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)).astype(np.uint32)
        text_no = np.repeat(np.arange(len(found), dtype=np.int16), sizes)
        frequent = often[np.minimum(np.searchsorted(often, word), len(often) - 1)] == word if len(often) else np.zeros(len(word), bool)
        shard = np.where(frequent, word + before, word) % np.uint64(shards)
        order = np.lexsort((context, word, shard))
        word, context, shard, text_no = word[order], context[order], shard[order], text_no[order]
        held = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
        trained = ~held[text_no]
        new_word = np.concatenate([[True], (word[1:] != word[:-1]) | (shard[1:] != shard[:-1])])
        pairs = np.flatnonzero(new_word | np.concatenate([[True], context[1:] != context[:-1]]))
        firsts = np.flatnonzero(new_word)
        uses = np.diff(np.append(pairs, len(word))).astype(np.int32)
        learnt = np.add.reduceat(trained.astype(np.int32), pairs)
        contexts = np.diff(np.append(np.searchsorted(pairs, firsts), len(pairs))).astype(np.int32)
        edges = np.arange(shards + 1, dtype=np.uint64)
        a, b, c = (np.searchsorted(shard[at], edges) for at in (firsts, pairs, slice(None)))
        rows = [(s, block, word.view(np.int64)[firsts[a[s]:a[s + 1]]], contexts[a[s]:a[s + 1]],
                 context.view(np.int32)[pairs[b[s]:b[s + 1]]], uses[b[s]:b[s + 1]], learnt[b[s]:b[s + 1]],
                 text_no[c[s]:c[s + 1]], [], [], []) for s in range(shards) if c[s] < c[s + 1]]
        rows.append((block % shards, block, [], [], [], [], [], [], batch.column(0).to_pylist(), sizes, held))
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

    sent = ("shard int, block long, words array<long>, contexts array<int>, context array<int>, uses array<int>, "
            "learnt array<int>, texts array<short>, ids array<long>, sizes array<int>, held array<boolean>")
    names = [part.split()[0] for part in sent.split(", ")]
    ints, longs = pa.list_(pa.int32()), pa.list_(pa.int64())
    types = [pa.int32(), pa.int64(), longs, ints, ints, ints, ints, pa.list_(pa.int16()), longs, ints, pa.list_(pa.bool_())]
    answer = ("block long, texts array<short>, known array<int>, base array<double>, score array<float>, "
              "ids array<long>, sizes array<int>, held array<boolean>")

    def answered(table: pa.Table) -> pa.Table:
        kinds_of = pa.schema([("block", pa.int64()), ("texts", pa.list_(pa.int16())), ("known", ints),
                              ("base", pa.list_(pa.float64())), ("score", pa.list_(pa.float32())), ("ids", longs),
                              ("sizes", ints), ("held", pa.list_(pa.bool_()))])
        word, at = np.unique(flat(table, "words").view(np.uint64), return_inverse=True)
        owner = np.repeat(at, flat(table, "contexts"))
        context = flat(table, "context").view(np.uint32)
        learnt = flat(table, "learnt")
        counts = np.bincount(owner, learnt, len(word)).astype(np.int64)
        if len(often) and len(word):
            near = np.minimum(np.searchsorted(often, word), len(often) - 1)
            counts = np.where(often[near] == word, often_counts[near], counts)
        unigram = prior * (counts + 1) / size
        taught = np.flatnonzero(learnt)
        pair, place = np.unique(owner[taught].astype(np.uint64) << np.uint64(32) | context[taught], return_inverse=True)
        seen = (pair >> np.uint64(32)).astype(np.int64)
        trie = Trie(seen, pair & np.uint64(0xFFFFFFFF), np.log10(np.bincount(place, learnt[taught], len(pair)) + unigram[seen]), len(word))
        value = trie.find(owner, context)
        value = np.where(np.isnan(value), np.log10(unigram[owner]), value) - np.log10(counts[owner] + prior)
        base = np.log10(counts + 1)[owner]
        uses = flat(table, "uses")
        lengths = [table[c].combine_chunks().value_lengths().to_numpy() for c in ("context", "texts")]
        ends, ends_of_texts = (np.concatenate([[0], np.cumsum(x)]) for x in lengths)
        texts = flat(table, "texts")
        rows = []
        for i, (block, ids, sizes, held) in enumerate(zip(*(table[c].to_pylist() for c in ("block", "ids", "sizes", "held")), strict=True)):
            part = slice(ends[i], ends[i + 1])
            who = texts[ends_of_texts[i]:ends_of_texts[i + 1]]
            met = np.unique(who)
            each = uses[part]
            sums = [np.bincount(who, np.repeat(x[part], each))[met] if len(who) else [] for x in (counts[owner] > 0, base, value)]
            rows.append((block, met, np.asarray(sums[0]).astype(np.int32), sums[1], np.asarray(sums[2], np.float32), ids, sizes, held))
        return pa.table([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), kinds_of, strict=True)], schema=kinds_of)

    def gather(table: pa.Table) -> pa.Table:
        texts, sizes = flat(table, "texts"), flat(table, "sizes").astype(np.int64)
        ids = table["ids"].combine_chunks().flatten()
        known, base, score = (np.bincount(texts, flat(table, c), len(ids)) for c in ("known", "base", "score"))
        return pa.table({key: ids, "held_out": flat(table, "held").astype(bool), "n_tokens": sizes,
                         "n_known": known.astype(np.int64), "train_tokens": np.full(len(ids), total, np.int64),
                         "base_score": base - sizes * np.log10(size), "score": score})

    return (docs.mapInArrow(scatter, sent).groupBy("shard").applyInArrow(answered, answer).groupBy("block").applyInArrow(
        gather, f"`{key}` long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"))
