"""Removal of passages that occur more than once anywhere in a collection.

A string of ``length`` bytes that starts at two places or more is a repeat, and
every byte that a repeat covers goes. Sorting all suffixes of all texts would show
them, as equal strings become neighbours, but few suffixes can be in a repeat:

1. Each string of ``length`` bytes has an anchor, the third of it with the least
   hash. Neighbouring strings mostly share theirs and form a run. Equal strings
   have equal anchors at the same distance.
2. Anchors are counted. The strings of an anchor that occurs once don't repeat. If
   an anchor's runs are equal everywhere, all of their strings do.
3. Only where runs differ are suffixes sorted, from the anchor on: by multikey
   quicksort to a shallow depth, and by blind tries where they share more. What two
   neighbours share after the anchor and before it tells how far a repeat reaches.
   Anchors too frequent for one sort have their strings counted by digest.

Texts are dealt out in slabs of a few megabytes. A slab reports each anchor once,
so the most frequent one weighs as much as there are slabs.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from starmart.llm.texts import fields

#: Bytes of text in a slab, and in a shard: as much as has its anchors, or suffixes, judged in one place.
SLAB = SHARD = 4 << 20
#: Bytes that are hashed at a time, and the bits that hold a place among them.
PART, PLACES = 1 << 20, np.uint64((1 << 22) - 1)
#: What is known of an anchor that isn't unique: its runs are equal, differ, or are too many to be sorted.
EQUAL, MIXED, WIDE = 1, 2, 3

RANDOM = np.random.default_rng(7)
BYTES, FACTORS = (RANDOM.integers(0, 2**63, n, np.uint64) * np.uint64(2) + np.uint64(1) for n in (256, 64))
RUN = np.dtype([("text", "i8"), ("first", "i8"), ("last", "i8"), ("anchor", "i8"), ("core", "u8"), ("whole", "u8")])
COUNTED = np.dtype([("core", "u8"), ("whole", "u8"), ("n", "i8")])
JUDGED = np.dtype([("core", "u8"), ("state", "i8")])
SENT = "shard int, slab int, data binary"
PIECES = "shard int, slab int, text long, at long, until long, before binary, after binary"
SPANS = "slab int, text long, at long, until long"


def hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes from each place on."""
    found, n, step = BYTES[data], 1, 0
    while n < size:
        more = min(n, size - n)
        found = found[:len(found) - more] * FACTORS[step] + found[more:]
        n, step = n + more, step + 1
    found ^= found >> np.uint64(32)
    found *= FACTORS[-1]
    return found ^ found >> np.uint64(29)


def least(values: np.ndarray, size: int) -> np.ndarray:
    """The least of the ``size`` values from each place on."""
    n = 1
    while n < size:
        more = min(n, size - n)
        values, n = np.minimum(values[:len(values) - more], values[more:]), n + more
    return values


def parts(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, np.ndarray, bytes]]:
    """Texts joined up to about ``PART`` bytes, longer ones cut; with the number of each and the place it is cut from."""
    held, size = [], 0
    for number, text in enumerate(texts):
        for start in range(0, len(text) - length + 1, PART):
            piece = text[start:start + PART + length - 1]
            held.append((number, start, piece))
            size += len(piece)
            if size >= PART // 4:
                yield *map(np.array, zip(*((n, s) for n, s, _ in held))), [p for *_, p in held]
                held, size = [], 0
    if held:
        yield *map(np.array, zip(*((n, s) for n, s, _ in held))), [p for *_, p in held]


def runs(texts: list[bytes], length: int) -> np.ndarray:
    """The runs of all strings of ``length`` bytes in the texts: first and last start, anchor, and hashes of the anchor and the run."""
    gram, found = length // 3, [np.empty(0, RUN)]
    for number, offset, pieces in parts(texts, length):
        sizes = np.array([len(p) for p in pieces])
        data = np.frombuffer(b"".join(pieces), np.uint8)
        grams = hashes(data, gram)
        anchors = least(grams & ~PLACES | np.arange(len(grams), dtype=np.uint64), length - gram + 1) & PLACES
        piece = np.repeat(np.arange(len(pieces)), sizes)[:len(anchors)]
        ends = np.cumsum(sizes)
        starts = np.flatnonzero(np.arange(length, len(anchors) + length) <= ends[piece])
        anchors, piece = anchors[starts].astype(np.int64), piece[starts]
        first = np.flatnonzero(np.r_[True, (anchors[1:] != anchors[:-1]) | (piece[1:] != piece[:-1])])
        last = np.r_[first[1:], len(starts)] - 1
        made = np.empty(len(first), RUN)
        at, until, piece = starts[first], starts[last], piece[first]
        whole = (until - at).astype(np.uint64)
        for step in range(length // gram):  # together these grams cover the run
            whole = (whole * FACTORS[step] + grams[at + step * gram]) * FACTORS[-2] + grams[until + length - (step + 1) * gram]
        shift = offset[piece] - (ends - sizes)[piece]
        made["text"], made["first"], made["last"] = number[piece], at + shift, until + shift
        made["anchor"], made["core"], made["whole"] = anchors[first] + shift, grams[anchors[first]], whole
        found.append(made)
    return np.concatenate(found)


def joined(text: np.ndarray, first: np.ndarray, last: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Text, first and last start of runs given in order, those that adjoin as one."""
    new = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (first[1:] != last[:-1] + 1)][:len(text)])
    return zip(text[new].tolist(), first[new].tolist(), last[np.r_[new[1:], len(text)][:len(new)] - 1].tolist())


def by_digest(texts: list[bytes], found: np.ndarray, length: int) -> tuple[list[tuple[int, int, bytes]], list[tuple[int, int, int]]]:
    """Each string of the runs once, by text, start and digest; and the runs of those that start at several places, joined."""
    sizes = found["last"] - found["first"] + 1
    text = np.repeat(found["text"], sizes)
    start = np.arange(len(text)) + np.repeat(found["first"] - np.cumsum(sizes) + sizes, sizes)
    digests = np.array([xxhash.xxh3_128_digest(texts[t][s:s + length]) for t, s in zip(text.tolist(), start.tolist())], "V16")
    _, once, which, n = np.unique(digests, return_index=True, return_inverse=True, return_counts=True)
    again = n[which] > 1
    return (list(zip(text[once].tolist(), start[once].tolist(), digests[once].tolist())),
            list(joined(text[again], start[again], start[again])))


def summed(records: np.ndarray) -> np.ndarray:
    """One record per anchor, with the hash of its runs, or 0 where they differ."""
    records = records[np.argsort(records["core"], kind="stable")]
    first = np.flatnonzero(np.r_[True, records["core"][1:] != records["core"][:-1]][:len(records)])
    out = records[first]
    if len(out):
        low, high = (f.reduceat(records["whole"], first) for f in (np.minimum, np.maximum))
        out["whole"] = np.where(low == high, low, 0)
        out["n"] = np.add.reduceat(records["n"], first)
    return out


def shared(a: bytes, b: bytes) -> int:
    """How many bytes two strings share from their start on."""
    n = min(len(a), len(b))
    return n - ((int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])).bit_length() + 7) // 8


def shallow_sort(suffixes: list[bytes], words: int) -> Iterator[np.ndarray]:
    """Multikey quicksort by words of eight bytes: in order, the groups of suffixes that share their first ``words``."""
    keys = np.frombuffer(b"".join(s[:8 * words].ljust(8 * words, b"\0") for s in suffixes), ">u8").reshape(len(suffixes), words)
    todo = [(np.arange(len(suffixes)), 0)]
    while todo:
        rows, depth = todo.pop()
        if depth == words or len(rows) == 1:
            yield rows
            continue
        key = keys[rows, depth]
        pivot = key[len(key) // 2]
        parts = (rows[key > pivot], depth), (rows[key == pivot], depth + 1), (rows[key < pivot], depth)
        todo += [part for part in parts if len(part[0])]


class Branch(dict):
    """A node of a blind trie: subtrees by the byte at ``depth``. Leaves are lists of equal suffixes."""

    def __init__(self, depth: int, *items):
        super().__init__(items)
        self.depth = depth


def blind_trie(suffixes: list[bytes], rows: list[int]) -> Branch | list[int]:
    """A trie that keeps only the bytes where suffixes part; each new one is compared with one other."""
    root: Branch | list[int] = [rows[0]]
    for row in rows[1:]:
        new, node = suffixes[row], root
        while isinstance(node, Branch):
            node = node.get(new[node.depth:node.depth + 1]) or next(iter(node.values()))
        other = suffixes[node[0]]
        depth = shared(new, other)
        if depth == len(new) == len(other):
            node.append(row)
            continue
        above, node = None, root
        while isinstance(node, Branch) and node.depth < depth:
            above, node = node, node[new[node.depth:node.depth + 1]]
        key = new[depth:depth + 1]
        if isinstance(node, Branch) and node.depth == depth:
            node[key] = [row]
            continue
        branch = Branch(depth, (other[depth:depth + 1], node), (key, [row]))
        if above is None:
            root = branch
        else:
            above[new[above.depth:above.depth + 1]] = branch
    return root


def reaches(before: list[bytes], after: list[bytes], length: int) -> tuple[list[int], list[int]]:
    """How far repeats reach before and after each anchor; 0 and 0 where there is none.

    ``before`` holds the bytes before each anchor in reverse, ``after`` those from it on.
    Subtrees are merged from the leaves up, the smaller into the larger, in the order of
    what stands before: there, neighbours share the most.
    """
    back, on, gram = [0] * len(after), [0] * len(after), length // 3

    def meet(members: list, new: tuple[bytes, int], depth: int) -> None:
        at = bisect_left(members, new)
        for text, row in members[max(0, at - 1):at + 1]:
            both = shared(text, new[0])
            if both + depth >= length:
                for r in (row, new[1]):
                    back[r], on[r] = max(back[r], both), max(on[r], depth)
        members.insert(at, new)

    for group in shallow_sort(after, min(2, gram // 8)):
        if len(group) == 1:
            continue
        nodes = [blind_trie(after, group.tolist())]
        for node in nodes:
            if isinstance(node, Branch):
                nodes += node.values()
        merged: dict[int, list] = {}
        for node in reversed(nodes):
            members: list = []
            if isinstance(node, Branch):
                below = sorted((merged.pop(id(child)) for child in node.values()), key=len)
                if node.depth >= gram:
                    members = below.pop()
                    for new in (new for child in below for new in child):
                        meet(members, new, node.depth)
            else:
                for row in node:
                    meet(members, (before[row], row), len(after[row]))
            merged[id(node)] = members
    return back, on


def remove_repeats(docs: DataFrame, keep: list[str], length: int = 200, most: int = 20_000) -> DataFrame:
    """Texts without the bytes of any ``length``-byte string that occurs at another place, too.

    Returns, for each row of ``docs``, the columns ``keep``, ``n_bytes``, ``removed`` (the maximal spans
    taken out, in bytes) and ``kept`` (the remaining bytes; a cut may part a character). What counts as a
    repeat is judged on the texts as they are, and never crosses two of them. A NULL text counts as empty.
    Equal rows are copies of each other, so all of them lose what is long enough. Anchors with more than
    ``most`` occurrences are judged by digests instead of a sort. Where a kept column has the name of a
    new one, the new one replaces it.
    """
    made = fields("n_bytes long, removed array<struct<start: long, end: long>>, kept binary")
    keep = [c for c in keep if c not in made.names]
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slabs, shards = total // SLAB + 1, total // SHARD + 1
    texts = docs.select(F.pmod(F.xxhash64(*keep, "text"), F.lit(slabs)).cast("int").alias("_slab"),
                        F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("_text"), *(docs[c] for c in keep))
    by_slab = texts.groupBy("_slab")

    sent, cut_out, span, added = (to_arrow_schema(f) for f in (fields(SENT), fields(PIECES), fields(SPANS), made))

    def table(schema: pa.Schema, columns: list) -> pa.Table:
        return pa.Table.from_pydict(dict(zip(schema.names, columns)), schema)

    def dealt(slab: int, records: np.ndarray) -> pa.Table:
        """Records in one row for each shard."""
        shard = (records["core"] % np.uint64(shards)).astype(np.int64)
        records, shard = records[np.argsort(shard, kind="stable")], np.sort(shard)
        numbers, first = np.unique(shard, return_index=True)
        return table(sent, [numbers, [slab] * len(numbers), [r.tobytes() for r in np.split(records, first[1:])][:len(numbers)]])

    def count(key, rows):
        found = runs(rows["_text"].to_pylist(), length)
        records = np.ones(len(found), COUNTED)
        records["core"], records["whole"] = found["core"], found["whole"]
        return dealt(key[0].as_py(), summed(records))

    def judge(key, rows):
        slabs = [np.frombuffer(data, COUNTED) for data in rows["data"].to_pylist()]
        every = summed(np.concatenate(slabs))
        state = np.where(every["whole"] != 0, EQUAL, np.where(every["n"] > most, WIDE, MIXED)) * (every["n"] > 1)
        back = []
        for records in slabs:
            states = state[np.searchsorted(every["core"], records["core"])]
            judged = np.empty(np.count_nonzero(states), JUDGED)
            judged["core"], judged["state"] = records["core"][states > 0], states[states > 0]
            back.append(judged.tobytes())
        return table(sent, [[key[0].as_py()] * len(slabs), rows["slab"], back])

    def cut(key, rows, judged):
        texts = rows["_text"].to_pylist()
        names = [xxhash.xxh3_64_intdigest(t) - 2**63 for t in texts]
        slab, found = key[0].as_py() if key[0].is_valid else 0, runs(texts, length)
        known = np.concatenate([np.empty(0, JUDGED), *(np.frombuffer(d, JUDGED) for d in judged["data"].to_pylist())])
        known.sort(order="core")
        at = np.searchsorted(known["core"], found["core"])
        at[at == len(known)] = 0
        state = np.where(known["core"][at] == found["core"], known["state"][at], 0) if len(known) else np.zeros(len(found), int)
        out = []
        same, (once, again) = found[state == EQUAL], by_digest(texts, found[state == WIDE], length)
        for text, start, end in [*joined(same["text"], same["first"], same["last"]), *again]:
            out.append((slab % shards, slab, names[text], start, end + length, None, None))
        mixed = found[state == MIXED]
        new = np.r_[True, (mixed["text"][1:] != mixed["text"][:-1]) | (mixed["anchor"][1:] != mixed["anchor"][:-1])][:len(mixed)]
        for text, anchor, core in zip(*(mixed[c][new].tolist() for c in ("text", "anchor", "core"))):
            data = texts[text]
            out.append((core % shards, slab, names[text], anchor, None, data[max(0, anchor - length + length // 3):anchor][::-1],
                        data[anchor:anchor + length]))
        for text, start, digest in once:
            out.append((digest[0] % shards, slab, names[text], start, start + length, None, digest))
        return table(cut_out, list(zip(*out)) or [[]] * 7)

    def sort(rows):
        whole = rows.filter(rows["after"].is_null())
        digests = rows.filter(pa.compute.and_(rows["before"].is_null(), rows["after"].is_valid()))
        counts = digests.group_by("after").aggregate([([], "count_all")])
        again = counts.filter(pa.compute.greater(counts["count_all"], 1))["after"]
        digests = digests.filter(pa.compute.is_in(digests["after"], again.combine_chunks()))
        pieces = rows.filter(rows["before"].is_valid())
        back, on = reaches(pieces["before"].to_pylist(), pieces["after"].to_pylist(), length) if len(pieces) else ([], [])
        at = pieces["at"].to_numpy()
        pieces = table(span, [pieces["slab"], pieces["text"], at - np.array(back, int), at + np.array(on, int)])
        return pa.concat_tables([whole.select(span.names), digests.select(span.names), pieces.filter(np.array(on, int) > 0)])

    def remove(rows, spans):
        found = defaultdict(list)
        for name, start, end in zip(*(spans[c].to_pylist() for c in ("text", "at", "until"))):
            found[name].append((start, end))
        sizes, removed, kept = [], [], []
        for text in rows["_text"].to_pylist():
            gone, left, at = [], [], 0
            for start, end in sorted(found.get(xxhash.xxh3_64_intdigest(text) - 2**63, ())):
                if gone and start <= gone[-1]["end"]:
                    gone[-1]["end"] = max(end, gone[-1]["end"])
                else:
                    gone.append({"start": start, "end": end})
            for span in gone:
                left.append(text[at:span["start"]])
                at = span["end"]
            sizes.append(len(text))
            removed.append(gone)
            kept.append(b"".join([*left, text[at:]]))
        new = [pa.array(v, f.type) for v, f in zip((sizes, removed, kept), added)]
        return pa.table([*(rows[c] for c in keep), *new], names=[*keep, *added.names])

    judged = by_slab.applyInArrow(count, fields(SENT)).groupBy("shard").applyInArrow(judge, fields(SENT))
    pieces = by_slab.cogroup(judged.groupBy("slab")).applyInArrow(cut, fields(PIECES))
    spans = pieces.groupBy("shard").applyInArrow(sort, fields(SPANS))
    schema = T.StructType([*(docs.schema[c] for c in keep), *made])
    return by_slab.cogroup(spans.groupBy("slab")).applyInArrow(remove, schema)
