"""Manifest of a table as a Merkle DAG, and proofs that rows are unchanged.

Each row is a leaf. The leaves of a group, in the order of their key, are hashed in
runs of eight, and so are the results until one digest, the group's, remains. The
groups' digests, in the order of the groups, lead to the root in the same way. The
manifest stores a record for each run: its digest and those of its children.

Proofs descend from the root. A leaf's rank tells by its digits which child to take at
each level; the children that aren't taken, left and right of it, are a segment of its
path. Requests with the same upper digits descend together, so the root's record is
read once. A path is turned round at the end, as digests are recomputed from the leaf up.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import new_run_dir

#: Nodes hashed together.
WIDTH = 8


def row_digest(columns: Sequence[str]) -> Column:
    """SHA-256 of the columns' values, each as its length in bytes, a colon and itself, or ``-`` for NULL."""
    texts = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def joined(digests: Column | str) -> Column:
    """Digests as one string."""
    return F.array_join(digests, "")


def ranked(rows: DataFrame, by: str, order: Sequence[str]) -> DataFrame:
    """``rows`` with ``tree`` (a number for each value of ``by``, rising with it), ``rank`` in it from 0, and its ``size``.

    Rows are sorted over all tasks and stored, so places are counted from what each
    task holds: no task sees a whole group, and none that is repeated changes an order.
    """
    spark, path = rows.sparkSession, new_run_dir(rows.sparkSession, "ranked")
    keys = [by, *(c for c in order if c != by)]
    rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_at", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path).withColumn("_part", F.shiftright("_at", 33))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # over one row for each task that wrote
    before = rows.groupBy("_part").count().select("_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    rows = rows.join(F.broadcast(before), "_part").withColumn("_at", F.col("_before") + F.col("_at").bitwiseAND(2**33 - 1))
    groups = rows.groupBy(F.col(by).alias("_by")).agg(F.min("_at").alias("tree"), F.count("*").alias("size"))
    return rows.join(groups, F.col(by).eqNullSafe(F.col("_by"))).withColumn("rank", F.col("_at") - F.col("tree")) \
        .drop("_at", "_part", "_before", "_by")


def store_trees(nodes: DataFrame, path: str) -> list[DataFrame]:
    """Records of all runs, a table for each level from the leaves up.

    ``nodes`` have tree, rank, size and digest. A record has tree, rank, ``size`` (runs of its tree at
    this level), ``digest``, ``lone`` (the tree's only node, which isn't hashed again) and ``children``.
    """
    levels, most = [], nodes.agg(F.max("size")).first()[0] or 0
    while not levels or most > 1:
        children = F.array_sort(F.collect_list(F.struct((F.col("rank") % WIDTH).alias("digit"), "digest")))
        runs = nodes.groupBy("tree", F.floor(F.col("rank") / WIDTH).alias("rank"), F.ceil(F.col("size") / WIDTH).alias("size"),
                             (F.col("size") == 1).alias("lone")).agg(children["digest"].alias("children"))
        runs.withColumn("digest", F.when(F.col("lone"), F.col("children")[0]).otherwise(F.sha2(joined("children"), 256))) \
            .write.parquet(f"{path}/{len(levels)}")
        levels.append(nodes.sparkSession.read.parquet(f"{path}/{len(levels)}"))
        nodes, most = levels[-1].filter("size > 1"), -(-most // WIDTH)
    return levels


def tops(levels: list[DataFrame]) -> list[DataFrame]:
    """The trees' last digests, by the level that they are on."""
    return [level.filter("size = 1").select("tree", "rank", "digest") for level in levels]


def descend(levels: list[DataFrame], starts: list[DataFrame], wanted: DataFrame) -> DataFrame:
    """Paths from the trees' tops to the runs of the ``wanted`` leaves (tree, rank).

    ``starts`` has, by level, nodes with ``path``, the segments above them. Returns a row for each such run: tree,
    rank, children, lone and path, and the further columns of ``starts``.
    """
    nodes = None
    for level in reversed(range(len(levels))):
        nodes = starts[level] if nodes is None else nodes.unionByName(starts[level])
        asked = wanted.select("tree", F.floor(F.col("rank") / WIDTH ** (level + 1)).alias("rank")).distinct()
        found = nodes.join(asked, ["tree", "rank"], "left_semi") \
            .join(levels[level].select("tree", "rank", "digest", "children", "lone"), ["tree", "rank", "digest"]).drop("digest")
        if level:
            nodes = found.select("*", F.posexplode("children").alias("digit", "digest")) \
                .withColumn("path", stepped()).withColumn("rank", F.col("rank") * WIDTH + F.col("digit")) \
                .drop("digit", "children", "lone")
    return found


def stepped() -> Column:
    """The path down to child ``digit``: one more segment, the children left and right of it."""
    left, right = F.slice("children", F.lit(1), F.col("digit")), F.slice("children", F.col("digit") + 2, F.lit(WIDTH))
    segment = F.struct(joined(left).alias("left"), joined(right).alias("right"))
    return F.when(F.col("lone"), F.col("path")).otherwise(F.concat("path", F.array(segment)))


@dataclass
class Manifest:
    """The stored records of a table: its leaves with their places, the groups' trees and the tree of the groups."""

    leaves: DataFrame
    groups: DataFrame
    group_levels: list[DataFrame]
    root_levels: list[DataFrame]
    columns: Sequence[str]
    key: str


def build_manifest(rows: DataFrame, columns: Sequence[str], key: str, group: str) -> Manifest:
    """Store the manifest of ``rows`` over ``columns``, with a tree for each value of ``group``.

    NULL groups come first, strings in the order of their bytes. Rows with equal keys are ordered by digest.
    """
    spark, path = rows.sparkSession, new_run_dir(rows.sparkSession, "manifest")
    leaves = rows.select(F.col(key).alias("key"), F.col(group).alias("group"), row_digest(columns).alias("digest"))
    ranked(leaves, "group", ["key", "digest"]).drop("group").write.parquet(f"{path}/leaves")
    leaves = spark.read.parquet(f"{path}/leaves")
    levels = store_trees(leaves, f"{path}/groups")
    subroots = None
    for height, top in enumerate(tops(levels)):
        top = top.select(F.lit(0).alias("all"), F.col("tree").alias("group"), "digest", F.lit(height).alias("height"))
        subroots = top if subroots is None else subroots.unionByName(top)
    ranked(subroots, "all", ["group"]).write.parquet(f"{path}/subroots")
    groups = spark.read.parquet(f"{path}/subroots")
    return Manifest(leaves, groups, levels, store_trees(groups, f"{path}/root"), columns, key)


def verify(manifest: Manifest, rows: DataFrame) -> DataFrame:
    """Check ``rows`` against the manifest by recomputing the root from each.

    Returns, for each leaf whose key is among the rows, the key and ``leaf``, ``subroot``, ``root``
    (digests as stored), ``proof`` (its siblings from the leaf up, left and right ones of each level),
    ``folded_root`` (the root as it follows from the given row and the proof) and ``verified``. Of rows with
    the same key, the one with the least digest counts. Rows that the manifest lacks are left out.
    """
    given = rows.select(F.col(manifest.key).alias("key"), row_digest(manifest.columns).alias("given")).groupBy("key").agg(F.min("given").alias("given"))
    leaves = manifest.leaves.join(given.withColumnRenamed("key", "_key"), F.col("key").eqNullSafe(F.col("_key")))
    asked = leaves.groupBy("tree", F.floor(F.col("rank") / WIDTH).alias("rank")) \
        .agg(F.collect_list(F.struct((F.col("rank") % WIDTH).cast("int").alias("digit"), "key", F.col("digest").alias("leaf"), "given")).alias("asked"))
    path = new_run_dir(rows.sparkSession, "asked")
    asked.write.parquet(path)
    asked = rows.sparkSession.read.parquet(path)

    none = F.array().cast("array<struct<left: string, right: string>>")
    starts = [top.withColumn("path", none).withColumn("root", F.col("digest")) for top in tops(manifest.root_levels)]
    trees = manifest.groups.select(F.col("group"), "height", F.col("tree"), F.col("rank"))
    wanted = trees.join(asked.select(F.col("tree").alias("group")).distinct(), "group", "left_semi")
    subroots = descend(manifest.root_levels, starts, wanted).select("*", F.posexplode("children").alias("digit", "digest")) \
        .withColumn("path", stepped()).withColumn("rank", F.col("rank") * WIDTH + F.col("digit")) \
        .join(trees, ["tree", "rank"]) \
        .select(F.col("group").alias("tree"), F.lit(0).cast("long").alias("rank"), "digest", "path", "root", F.col("digest").alias("subroot"), "height")
    path = new_run_dir(rows.sparkSession, "subroots")
    subroots.write.parquet(path)
    subroots = rows.sparkSession.read.parquet(path)

    starts = [subroots.filter(F.col("height") == height).drop("height") for height in range(len(manifest.group_levels))]
    runs = asked.select("tree", (F.col("rank") * WIDTH).alias("rank"))
    found = descend(manifest.group_levels, starts, runs).join(asked, ["tree", "rank"]).select("*", F.explode("asked").alias("one"))
    path_up = F.reverse(stepped())
    folded = F.aggregate("path", F.col("given"), lambda digest, s: F.sha2(F.concat(s["left"], digest, s["right"]), 256))
    return found.select("root", "subroot", "path", "children", "lone", "one.*").withColumn("path", path_up) \
        .withColumn("folded_root", folded) \
        .select(F.col("key").alias(manifest.key), "leaf", "subroot", "root",
                joined(F.transform("path", lambda s: F.concat(s["left"], s["right"]))).alias("proof"),
                "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
