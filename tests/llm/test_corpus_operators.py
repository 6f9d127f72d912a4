"""Repeat removal, whitening and manifests against brute-force versions, with odd rows."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import jobs, merkle, repeats, whitening

# --- repeated passages ---------------------------------------------------------


def without_repeats(texts, length):
    """What remains of each text when every window that starts twice goes."""
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if seen[text[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        out.append(bytes(b for b, g in zip(text, gone) if not g))
    return out


@pytest.mark.parametrize("length, most", [(30, 20_000), (48, 3), (60, 20_000)])
@pytest.mark.parametrize("letters", ["ab", "abcdefgh é"])
def test_repeats_match_brute_force(spark, monkeypatch, length, most, letters):
    monkeypatch.setattr(repeats, "SLAB", 2000)
    monkeypatch.setattr(repeats, "SHARD", 5000)
    r = random.Random(length)
    word = lambda least, most: "".join(r.choice(letters) for _ in range(r.randint(least, most)))
    common = [word(5, 200) for _ in range(12)]
    texts = ["".join(r.choice(common) if r.random() < 0.6 else word(1, 60) for _ in range(r.randint(0, 6))) for _ in range(100)]
    texts += [texts[0]] * 3 + ["", None, "a" * 500, "ab" * 200]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {row.doc_id: row for row in repeats.remove_repeats(docs, ["doc_id"], length, most).collect()}
    raw = [(t or "").encode() for t in texts]
    for i, (text, want) in enumerate(zip(raw, without_repeats(raw, length), strict=True)):
        assert bytes(got[i].kept) == want
        assert got[i].n_bytes == len(text)
        assert sum(s.end - s.start for s in got[i].removed) == len(text) - len(want)


def test_repeats_in_copies_short_texts_and_clashing_columns(spark):
    rows = [(1, "x" * 10, "a"), (1, "x" * 10, "a"), (None, None, "b"), (2, "short", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    got = repeats.remove_repeats(docs, ["doc_id", "kept"], length=9)
    assert got.columns == ["doc_id", "n_bytes", "removed", "kept"]
    assert Counter((r.doc_id, bytes(r.kept)) for r in got.collect()) == {(1, b""): 2, (None, b""): 1, (2, b"short"): 1}
    assert repeats.remove_repeats(docs.filter("false"), ["doc_id"]).count() == 0


def test_frequent_passage_makes_one_span_in_each_text():
    passage = bytes(range(40, 120))
    texts = [bytes([i]) + passage + bytes([i]) for i in range(5)]
    once, again = repeats.by_digest(texts, repeats.runs(texts, 30), 30)
    assert again == [(i, 1, 51) for i in range(5)]
    assert len(once) == len({t[s:s + 30] for t in texts for s in range(len(t) - 29)})


# --- whitening -----------------------------------------------------------------


@pytest.mark.parametrize("matrix", [
    np.zeros((3, 3)), np.eye(20), np.diag([5.0, 5.0, 5.0, 1.0, 1.0]), np.full((6, 6), 2.0), np.array([[4.0]]),
    np.cov(np.random.default_rng(1).standard_normal((40, 90)))])
def test_components_solve_the_eigenproblem(matrix):
    count = min(32, len(matrix))
    values, vectors = whitening.components(matrix, count)
    scale = max(np.abs(matrix).max(), 1)
    assert np.abs(values - np.linalg.eigvalsh(matrix)[::-1][:count]).max() < 1e-13 * scale
    assert np.abs(vectors @ matrix - values[:, None] * vectors).max() < 1e-13 * scale
    assert np.abs(vectors @ vectors.T - np.eye(count)).max() < 1e-13


def test_whitening_matches_numpy(spark):
    x = np.random.default_rng(2).standard_normal((60, 5)) @ np.diag([5, 4, 3, 2, 1])
    odd = [(100, None), (101, [1.0, None, 0.0, 0.0, 0.0]), (102, [float("nan")] * 5), (103, [float("inf")] * 5), (104, [1.0]), (105, [])]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + odd
    got = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), ["vec_id"], most=3).collect()
    grid = np.floor(64 * x).astype(int) + 1_000_000
    centred = grid - grid.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / 60)
    want = centred @ axes[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    assert len(got) == 180
    for row in got:
        assert abs(row.whitened) == pytest.approx(abs(want[row.vec_id, row.component - 1]), abs=1e-9)
        assert row.deviation == ((60 * grid[row.vec_id] - grid.sum(0)) ** 2).sum()
        assert row.explained == pytest.approx(values[::-1][row.component - 1] / values.sum())
        assert row.n == 60 and row.identity_error < 1e-9


def test_whitening_without_variance_or_vectors(spark):
    same = spark.createDataFrame([(1, [2.0, 3.0], "x"), (1, [2.0, 3.0], "x")], "vec_id long, embedding array<double>, n string")
    got = whitening.whiten(same, ["vec_id", "n"]).collect()
    assert [(r.n, r.deviation, r.whitened) for r in got] == [(2, 0, None)] * 4
    assert whitening.whiten(same.filter("false"), ["vec_id"]).count() == 0


# --- manifest ------------------------------------------------------------------


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes):
    """The last digest, and for each node the siblings left and right of it at each level."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        groups = [nodes[i:i + 8] for i in range(0, len(nodes), 8)]
        for k, i in enumerate(places):
            paths[k].append(("".join(groups[i // 8][:i % 8]), "".join(groups[i // 8][i % 8 + 1:])))
            places[k] = i // 8
        nodes = [digest("".join(g)) for g in groups]
    return nodes[0], paths


def test_manifest_matches_brute_force(spark):
    # Made-up rows: a NULL group of 70, others of 9, 1 and 10, and ten of one row each.
    group = lambda i: None if i < 70 else "x" if i < 79 else "y" if i == 79 else f"é{i}" if i < 90 else "z"
    rows = [(i, group(i), [None, "", "Aé", "HELLO"][i % 4]) for i in range(100)]
    columns = ["id", "kind", "text"]
    docs = spark.createDataFrame(rows, "id long, kind string, text string")
    manifest = merkle.build_manifest(docs, columns, key="id", group="kind")
    found = merkle.verify(manifest, docs.withColumn("text", F.lower("text")))

    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    kinds = sorted(groups, key=lambda k: (k is not None, (k or "").encode()))
    trees = [tree([leaf(r) for r in groups[k]]) for k in kinds]
    root, upper = tree([t[0] for t in trees])
    want = {}
    for kind, (subroot, paths), above in zip(kinds, trees, upper):
        for row, path in zip(groups[kind], paths):
            folded = leaf((row[0], row[1], row[2] and row[2].lower()))
            for left, right in path + above:
                folded = digest(left + folded + right)
            want[row[0]] = (leaf(row), subroot, root, "".join(a + b for a, b in path + above), folded, folded == root)
    assert {r.id: tuple(r)[1:] for r in found.collect()} == want
    assert not want[2][-1] and want[0][-1]

    few = merkle.verify(manifest, docs.filter("id IN (3, 79, 85)")).collect()
    assert {r.id: tuple(r)[1:4] for r in few} == {i: want[i][:3] for i in (3, 79, 85)}
    assert all(r.verified for r in few)


def test_manifest_of_one_row_repeated_rows_and_none(spark):
    one = spark.createDataFrame([(5, None)], "id long, kind string")
    row = merkle.verify(merkle.build_manifest(one, ["id", "kind"], "id", "kind"), one).first()
    assert row.leaf == row.subroot == row.root == leaf((5, None)) and row.proof == "" and row.verified
    again = one.unionAll(one).unionAll(spark.createDataFrame([(None, "k")] * 20, one.schema))
    found = merkle.verify(merkle.build_manifest(again, ["id", "kind"], "id", "kind"), again).collect()
    assert len(found) == 22 and all(r.verified for r in found)
    assert merkle.verify(merkle.build_manifest(one.filter("false"), ["id"], "id", "kind"), one).count() == 0


# --- over a folder of tables -----------------------------------------------------


def test_jobs_give_digests_of_every_row(spark, tmp_path):
    # Made-up texts: the second and third share 200 bytes.
    texts = ["alone " * 3, "begin " + "0123456789" * 20, "0123456789" * 20 + " end"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in jobs.documents_without_repeats(spark, str(tmp_path)).collect()}
    assert [(got[i].n_removed, got[i].n_spans) for i in range(3)] == [(0, 0), (200, 1), (200, 1)]
    assert got[1].kept_sha256 == digest("begin ")
