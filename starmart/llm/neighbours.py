"""Approximate nearest neighbours by largest inner product.

Vectors are put into lists by their nearest centre, and a query looks only into
the lists with the nearest centres. In large tables a centre is the sum of a
coarse place and a finer step from there, so that a small sample gives as many
lists as the table needs. How many lists a query looks into is measured by
comparing a few hundred vectors with the whole table. Within a list, dimensions are scanned in
column blocks of randomly rotated vectors. After a rotation every block is a
fair sample of a distance, so after each block a hypothesis test asks whether
the whole distance can still beat the best found so far; most candidates are
abandoned after few dimensions. What remains is scored exactly, on the
original vectors in double precision.

Largest inner product is nearest distance once every vector gets one more
component that makes all of equal length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 16


@dataclass
class Index:
    """A rotation, the centres (every place plus every step), and how many lists a query looks into."""

    norm: float
    rotation: np.ndarray
    places: np.ndarray
    steps: np.ndarray
    probes: int = 1

    def place(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """Rotated vectors of equal length; queries have nothing in the added component."""
        gap = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(0, self.norm**2 - (vectors**2).sum(1)))
        return (np.column_stack([vectors, gap]) @ self.rotation).astype(np.float32)

    def far(self, placed: np.ndarray) -> np.ndarray:
        """Squared distance to every centre, less the part that is the same for all."""
        places, steps = ((c**2).sum(1) - 2 * placed @ c.T for c in (self.places, self.steps))
        return (places[:, :, None] + steps[:, None, :] + 2 * self.places @ self.steps.T).reshape(len(placed), -1)

    def lists(self, placed: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` nearest centres of each vector, in any order."""
        rows = max(1, 4_000_000 // (len(self.places) * len(self.steps)))
        return np.concatenate([np.argpartition(self.far(placed[i:i + rows]), n - 1, axis=1)[:, :n] for i in range(0, len(placed), rows)])


def means(points: np.ndarray, n: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """``n`` centres of the points by k-means, and the nearest of each point."""
    def nearest() -> np.ndarray:
        return ((centres**2).sum(1) - 2 * points @ centres.T).argmin(1)

    centres = points[rng.choice(len(points), n, replace=False)]
    for _ in range(8):
        near = nearest()
        sums = np.zeros_like(centres)
        np.add.at(sums, near, points)
        size = np.bincount(near, minlength=n)[:, None]
        centres = np.where(size > 0, sums / np.maximum(1, size), centres).astype(np.float32)
    return centres, nearest()


def fit(sample: np.ndarray, norm: float, n: int, filled: int = 2000, seed: int = 5) -> Index:
    """Learn the centres for a table of ``n`` vectors from a sample, for lists of about ``filled`` vectors in large tables."""
    rng = np.random.default_rng(seed)
    d = sample.shape[1] + 1
    none = np.zeros((1, d), np.float32)
    index = Index(norm, np.linalg.qr(rng.normal(size=(d, d)))[0], none, none)
    placed = index.place(sample)
    index.places, home = means(placed, max(1, int(len(sample) ** 0.5 / 2)), rng)
    steps = min(n // (filled * len(index.places)), len(sample) // 4)
    if steps > 1:
        index.steps, _ = means(placed - index.places[home], steps, rng)
    return index


def probes_needed(index: Index, vectors: DataFrame, ids: np.ndarray, asked: np.ndarray, k: int, recall: float = 0.98) -> int:
    """The least number of lists in which the queries ``asked`` find the share ``recall`` of their ``k`` nearest of all ``vectors``.

    Each task returns no more than ``k`` vectors a query.
    """
    def nearest(batches):
        score, where = np.zeros((len(asked), 0)), np.zeros((len(asked), 0), np.int64)
        for batch in batches:
            if len(batch):
                held = matrix(batch.column(1))
                near = np.where(ids[:, None] == batch.column(0).to_numpy(), -np.inf, asked @ held.T)
                score = np.column_stack([score, near])
                where = np.column_stack([where, np.broadcast_to(index.lists(index.place(held), 1)[:, 0], near.shape)])
                best = np.argsort(-score, axis=1)[:, :k]
                score, where = np.take_along_axis(score, best, 1), np.take_along_axis(where, best, 1)
        query = np.repeat(np.arange(len(asked)), score.shape[1])
        real = np.isfinite(score.ravel())
        yield pa.RecordBatch.from_arrays([pa.array(c[real]) for c in (query, where.ravel(), score.ravel())], names=["query", "list", "score"])

    order = Window.partitionBy("query").orderBy(F.desc("score"), "list")
    best = vectors.mapInArrow(nearest, "query long, list long, score double").withColumn("rank", F.row_number().over(order)) \
        .filter(F.col("rank") <= k).groupBy("query").agg(F.collect_list("list").alias("lists")).collect()
    ranks = []
    for row in best:
        far = index.far(index.place(asked[row.query:row.query + 1], query=True))[0]
        ranks.extend(np.searchsorted(np.sort(far), far[row.lists]))
    return int(np.quantile(ranks, recall)) + 1 if ranks else 1


def scan(queries: np.ndarray, placed: np.ndarray, k: int, doubt: float = 3.0) -> list[np.ndarray]:
    """For each query the rows of ``placed`` that may be among its ``k`` nearest.

    A candidate is dropped when its distance so far, scaled up to all
    dimensions and lowered by ``doubt`` standard errors, is above the ``k``-th
    best of the first rows scanned in full.
    """
    d = placed.shape[1]
    first = min(len(placed), 4 * k)
    blocks = [np.ascontiguousarray(placed[:, i:i + BLOCK].T) for i in range(0, d, BLOCK)]
    found = []
    for q in queries:
        near = ((placed[:first] - q) ** 2).sum(1)
        limit = np.partition(near, k - 1)[k - 1] if first > k else np.inf
        alive = np.arange(len(placed))
        so_far = np.zeros(len(placed), np.float32)
        seen = 0
        for block in blocks:
            part = block if len(alive) == len(placed) else block[:, alive]
            so_far = so_far + ((part - q[seen:seen + len(block), None]) ** 2).sum(0)
            seen += len(block)
            sure = 1.0 if seen == d else (1 + doubt * (2 / seen * (1 - seen / d)) ** 0.5)
            stay = so_far * (d / seen) <= limit * sure * (1 + 1e-5)
            alive, so_far = alive[stay], so_far[stay]
        found.append(alive)
    return found


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A list column whose rows have equal length as a matrix of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 0)


def usable(vectors: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is there, finite and not zero."""
    value = F.col(vector)
    bad = F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.filter(value.isNotNull() & (F.size(value) > 0) & ~bad & F.exists(value, lambda x: x != 0))


def dealt(held: DataFrame, asked: DataFrame, most: int) -> tuple[DataFrame, DataFrame]:
    """Both sides with the ``part`` of a list's vectors and the ``block`` of its queries, of about ``most`` rows each.

    Vectors are repeated for every block and queries for every part, so each
    vector of a list meets each of its queries once. Lists without queries are
    left out. The table of lists that is broadcast is bounded by the index's sample.
    """
    def pieces(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("list").agg(F.ceil(F.count("*") / most).cast("int").alias(name))

    cut = F.broadcast(pieces(held, "parts").join(pieces(asked, "blocks"), "list"))

    def one(of: str):
        return F.pmod(F.xxhash64("id"), F.col(of)).cast("int")

    def every(of: str):
        return F.explode(F.sequence(F.lit(0), F.col(of) - 1))

    return (held.join(cut, "list").withColumn("part", one("parts")).withColumn("block", every("blocks")).drop("parts", "blocks"),
            asked.join(cut, "list").withColumn("block", one("blocks")).withColumn("part", every("parts")).drop("parts", "blocks"))


def search(vectors: DataFrame, queries: DataFrame, k: int = 20, key: str = "vec_id", vector: str = "embedding",
           sample: int = 8000, most: int = 20_000) -> DataFrame:
    """The ``k`` nearest found of every query, other than itself: ``query_id, rank, vec_id, score``.

    Nearest first, equal scores by smaller key. Rows with a NULL, empty or zero
    vector or a NULL or non-finite component take no part, nor do vectors of
    another length than most. The index is learnt from about
    ``sample`` vectors and holds all. Lists of more than ``most`` vectors or
    queries are searched in parts by several tasks. No vectors give an empty result.
    """
    spark = vectors.sparkSession
    vectors = usable(vectors.select(key, vector), vector)
    queries = usable(queries.select(key, vector), vector)
    long = F.sqrt(F.aggregate(vector, F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double")))
    lengths = vectors.groupBy(F.size(vector).alias("size")).agg(F.count("*").alias("n"), F.max(long).alias("norm"))
    usual = lengths.orderBy(F.desc("n"), F.desc("size")).first()
    if not usual:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size, n, norm = usual
    fits = F.size(vector) == size
    vectors, queries = vectors.filter(fits), queries.filter(fits)
    chosen = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 30)) <= int((1 << 30) * min(1.0, sample / n))
    rows = vectors.filter(chosen).orderBy(key).limit(2 * sample).collect() or [vectors.first()]
    known = np.array([r[1] for r in rows], float)
    index = fit(known, norm, n)
    some = np.random.default_rng(6).choice(len(rows), min(300, len(rows)), replace=False)
    every = vectors.select(F.col(key).cast("long"), F.col(vector).cast("array<double>"))
    index.probes = probes_needed(index, every, np.array([r[0] for r in rows])[some], known[some], k)
    sent = spark.sparkContext.broadcast(index)

    def listed(query: bool):
        def run(batches):
            index = sent.value
            for batch in batches:
                if not len(batch):
                    continue
                near = index.lists(index.place(matrix(batch.column(1)), query), index.probes if query else 1)
                which = np.repeat(np.arange(len(batch)), near.shape[1])
                taken = batch.take(pa.array(which))
                yield pa.RecordBatch.from_arrays([taken.column(0), taken.column(1), pa.array(near.ravel().astype(np.int32))],
                                                 names=["id", "vector", "list"])
        return run

    schema = "id long, vector array<double>, list int"
    held = every.mapInArrow(listed(False), schema)
    asked = queries.select(F.col(key).cast("long"), F.col(vector).cast("array<double>")).mapInArrow(listed(True), schema)
    held, asked = dealt(held, asked, most)

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        index = sent.value
        ids, asking = left["id"].to_numpy(), right["id"].to_numpy()
        made: list[tuple] = []
        if len(ids) and len(asking):
            original, wanted = matrix(left["vector"]), matrix(right["vector"])
            near = scan(index.place(wanted, query=True), index.place(original), k + 1)
            for q, alive, who in zip(wanted, near, asking, strict=True):
                alive = alive[ids[alive] != who]
                score = (original[alive] * q).sum(1)
                best = np.lexsort((ids[alive], -score))[:k]
                made.append((np.full(len(best), who), ids[alive][best], score[best]))
        columns = [np.concatenate(c) for c in zip(*made, strict=True)] if made else [[], [], []]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})

    found = held.groupBy("list", "part", "block").cogroup(asked.groupBy("list", "part", "block")).applyInArrow(
        compare, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
