"""Exact groups of similar texts: an n-gram Jaccard join.

A text is the set of its word n-grams; two texts are linked when their sets
overlap enough, and groups are what links connect. All links count, yet few
pairs are compared:

1. Screen. Tokens (hashed n-grams) go to shards that see which of them occur in
   more than one text. A text can only be linked if enough of its tokens do.
   Texts with equal sets are one from here on.
2. Prefix filters. Put the tokens of every set in one order, the same for all
   texts. Two similar sets then share a token among the first few of each.
   This holds for every such order, so several are used, all with rare tokens
   first but otherwise different, and a pair must meet in all of them.
3. Stars, then the rest. Each text is first compared with the most typical text
   it meets, which joins large groups of near copies with one comparison each.
   Then only pairs that meet but are not yet in one group are compared. What is
   left out are pairs whose link would join what is joined already.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.texts import batch_numbers, text_shards, words
from starmart.session import new_run_dir, work_dir

ODD = np.uint64(0x9E3779B97F4A7C15)
ORDERS = 3


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def shingles(text: str | None, size: int) -> np.ndarray:
    """The distinct hashed ``size``-word passages of a text, sorted.

    A text with fewer words is one passage; one without words has none.
    """
    found = words(text)
    if not found:
        return np.zeros(0, np.uint64)
    ids = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    n = max(1, len(ids) - size + 1)
    total = np.full(n, min(len(ids), size), np.uint64)
    for i in range(min(len(ids), size)):
        total = total * ODD + ids[i:i + n]
    return np.unique(mix(total))


def _screen(docs: DataFrame, key: str, text: str, size: int, shards: int) -> DataFrame:
    """``id, n, print, shared`` for each text: set size, fingerprint of the set, tokens found in other texts too.

    A task sends each shard one row a batch: the tokens (32 bits of the hash,
    the shard having used up others) text by text. Shards answer with counts.
    A chance equality of two tokens only lets a text through to the next step.
    """
    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = batch_numbers()
        for batch in batches:
            sets = [shingles(t, size) for t in batch.column(1).to_pylist()]
            if not sets:
                continue
            sizes = np.array([len(s) for s in sets])
            tokens = np.concatenate(sets)
            prints = [int(mix(s).sum(dtype=np.uint64)).to_bytes(8, "little") for s in sets]
            prints = np.frombuffer(b"".join(prints), np.int64)
            ids = batch.column(0).to_numpy()
            owner = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)
            shard = ((tokens & np.uint64(0xFFFFFFFF)) % np.uint64(shards)).astype(np.int32)
            order = np.argsort(shard, kind="stable")
            edges = np.searchsorted(shard[order], np.arange(shards + 1))
            short = (tokens >> np.uint64(32)).astype(np.uint32).view(np.int32)[order]
            owner = owner[order]
            block = next(numbers)
            rows = []
            for s in range(shards):
                part = slice(edges[s], edges[s + 1])
                if part.start < part.stop:
                    texts, counts = np.unique(owner[part], return_counts=True)
                    rows.append((s, block, texts, counts, short[part], [], [], []))
            rows.append((block % shards, block, [], [], [], ids, sizes, prints))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

    names = ["shard", "block", "texts", "counts", "tokens", "ids", "sizes", "prints"]
    ints, longs = pa.list_(pa.int32()), pa.list_(pa.int64())
    types = [pa.int32(), pa.int64(), ints, ints, ints, longs, ints, longs]
    kinds = "block long, texts array<int>, counts array<int>, {}ids array<long>, sizes array<int>, prints array<long>"

    def count(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        tokens = table["tokens"].combine_chunks().flatten().to_numpy()
        if len(tokens):
            ordered = np.sort(tokens)
            again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
            at = np.minimum(np.searchsorted(again, tokens), max(0, len(again) - 1))
            shared = np.concatenate([[0], np.cumsum(again[at] == tokens if len(again) else np.zeros(len(tokens), bool))])
            counts = table["counts"].combine_chunks()
            ends = np.cumsum(counts.flatten().to_numpy())
            found = (shared[ends] - shared[np.concatenate([[0], ends[:-1]])]).astype(np.int32)
            table = table.set_column(table.schema.get_field_index("counts"), "counts",
                                     pa.ListArray.from_arrays(counts.offsets, pa.array(found)))
        return table.drop_columns(["shard", "tokens"])

    def gather(table: pa.Table) -> pa.Table:
        texts, counts, ids, sizes, prints = (table[c].combine_chunks().flatten().to_numpy()
                                             for c in ("texts", "counts", "ids", "sizes", "prints"))
        shared = np.bincount(texts, counts, len(ids)).astype(np.int64)
        return pa.table({"id": ids, "n": sizes.astype(np.int64), "print": prints, "shared": shared})

    return (docs.select(F.col(key).cast("long"), text)
            .mapInArrow(scatter, "shard int, " + kinds.format("tokens array<int>, "))
            .groupBy("shard").applyInArrow(count, kinds.format(""))
            .groupBy("block").applyInArrow(gather, "id long, n long, print long, shared long"))


def components(edges: DataFrame) -> DataFrame:
    """``id, component`` for every node of the undirected ``edges`` (a, b): the least node it is connected to.

    Alternates two steps that hang neighbours on the least node around them,
    until nothing changes; the number of rounds grows with the logarithm of the
    longest path. No edges give an empty result.
    """
    work_dir(edges.sparkSession)
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct()
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        edges = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = (edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least.select("a", "m")).filter("a <> b").distinct().checkpoint())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        before = now


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough."""
    left = sets.select(F.col("id").alias("a"), F.col("tokens").alias("x"))
    right = sets.select(F.col("id").alias("b"), F.col("tokens").alias("y"))
    both = F.size(F.array_intersect("x", "y"))
    return (pairs.join(left, "a").join(right, "b")
            .filter(both * (100 + percent) >= percent * (F.size("x") + F.size("y"))).select("a", "b"))


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text",
                   most: int = 5000) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` (the least key reachable by links) for every row.

    Texts link when their sets of ``size``-word passages have at least
    ``percent`` of their union in common. NULL and empty texts have no passages
    and no links. Keys are whole numbers without repeats. Intermediate tables
    are written to the shared work folder. A passage that more than ``most`` texts
    meet in is worked on by several tasks.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "similar")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    shards = text_shards(docs, text, megabytes=16)
    texts = stored(_screen(docs, key, text, size, shards), "texts")
    alike = (texts.filter(f"n > 0 and 100 * shared >= {percent} * n").groupBy("print", "n")
             .agg(F.min("id").alias("id")))
    sets = stored(_sets(docs.select(F.col(key).cast("long").alias("id"), text).join(alike.select("id"), "id"), text, size), "sets")
    nodes = stored(_prefixes(sets, percent), "nodes")
    groups = components(_links(nodes, sets, percent, stored, most))
    first = F.coalesce("component", "id")
    named = alike.join(groups, "id", "left").select("print", "n", first.alias("component"))
    return (texts.join(named, ["print", "n"], "left")
            .select(F.col("id").cast(docs.schema[key].dataType).alias(key), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "id").cast(docs.schema[key].dataType).alias("component_id")))


def _sets(docs: DataFrame, text: str, size: int) -> DataFrame:
    """``id`` and ``tokens`` of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles(t, size).view(np.int64) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], names=["id", "tokens"])

    return docs.select("id", text).mapInArrow(run, "id long, tokens array<long>")


def _prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """``id, n, alone`` and under each order the first tokens that other sets have too (``prefixes``).

    ``alone`` counts the tokens that no other set has. They come first in every
    order and match nothing, so sets with enough of them have no prefix left and
    drop out.
    """
    tokens = sets.select("id", F.size("tokens").alias("n"), F.explode("tokens").alias("token"))
    common = tokens.groupBy("token").agg(F.count("*").alias("df")).filter("df > 1")
    prefix = F.col("n") - F.ceil(F.col("n") * percent / 100.0 - 1e-9) + 1 - F.col("alone")

    def ordered(k: int):
        """The tokens in order ``k``: by frequency, in ever wider classes for k > 0, where a hash decides."""
        def place(t):
            rarity = t["df"] if k == 0 else F.floor(F.log2(t["df"]) / k)
            return F.struct(rarity.cast("long").alias("c"), F.xxhash64(t["token"], F.lit(k)).alias("h"), t["token"].alias("t"))
        return F.array_sort(F.transform("held", place))

    return (tokens.join(common, "token").groupBy("id", "n")
            .agg(F.collect_list(F.struct("df", "token")).alias("held"))
            .withColumn("alone", F.col("n") - F.size("held"))
            .withColumn("prefix", prefix.cast("int")).filter("prefix > 0")
            .select("id", "n", "alone", F.array(*[
                F.transform(F.slice(ordered(k), F.lit(1), F.col("prefix")), lambda x: x["t"])
                for k in range(ORDERS)]).alias("prefixes")))


def _links(nodes: DataFrame, sets: DataFrame, percent: int, stored, most: int) -> DataFrame:
    """Links (a, b) enough to connect every group.

    The sets that meet in a very frequent token are compared in parts: each part
    has about ``most`` of those on one side, and all on the other.
    """
    met = nodes.select("id", "n", "alone", F.posexplode(F.col("prefixes")[0]).alias("place", "token"))

    def possible(a: str, b: str):
        """Whether sets that first meet here can be similar: they share nothing that comes before in the order."""
        return F.expr(f"{percent} * ({a}.n + {b}.n) <= {100 + percent} * "
                      f"least({a}.n - {a}.alone - {a}.place, {b}.n - {b}.alone - {b}.place)")

    def meeting(pairs: DataFrame) -> DataFrame:
        """Pairs that share a prefix token under the other orders too."""
        left = nodes.select(F.col("id").alias("a"), F.col("prefixes").alias("x"))
        right = nodes.select(F.col("id").alias("b"), F.col("prefixes").alias("y"))
        every = F.lit(True)
        for k in range(1, ORDERS):
            every = every & F.arrays_overlap(F.col("x")[k], F.col("y")[k])
        return pairs.join(left, "a").join(right, "b").filter(every).select("a", "b")

    typical = met.groupBy("token").agg(F.min(F.struct("alone", "id", "n")).alias("p"))
    stars = (met.join(typical, "token").filter(F.col("p.id") != F.col("id"))
             .groupBy("id").agg(F.min("p").alias("p")).select(F.col("p.id").alias("a"), F.col("id").alias("b")))
    links = stored(_linked(meeting(stars), sets, percent), "stars")
    groups = components(links)
    met = met.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = (met.groupBy("token").agg(F.min(F.struct("alone", "id", "component")).alias("p"), F.min("component").alias("low"),
                                      F.max("component").alias("high"), F.count("*").alias("n")).filter("low <> high")
             .select("token", F.col("p.component").alias("main"), F.ceil(F.col("n") / most).cast("int").alias("parts")))
    met = met.join(mixed, "token")
    apart = met.filter("component <> main").withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    met = met.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    rest = (apart.alias("a").join(met.alias("b"), F.expr(
        "a.token = b.token and a.part = b.part and a.component <> b.component and (b.component = b.main or a.id < b.id)") & possible("a", "b"))
        .select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct())
    return links.union(stored(_linked(meeting(rest), sets, percent), "rest"))
