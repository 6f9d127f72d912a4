"""Operators that relate rows to each other, against brute force. All texts are made up for the tests."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm import chat, neighbours, ngram_model, similarity


def brute_groups(texts, size, percent):
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    least = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    least[a] = least[b] = min(least[a], least[b])
        if all(least[least[i]] == least[i] for i in range(len(texts))):
            break
    return {i: (len(s), least[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize(("size", "percent", "most"), [(4, 85, 5000), (5, 80, 3)])
def test_groups_equal_brute_force(spark, size, percent, most):
    rng = random.Random(size)
    base = [[f"w{rng.randint(0, 400)}" for _ in range(rng.choice([3, 12, 40, 60]))] for _ in range(12)]
    texts = [None, "", "  ", "one", "ONE", "one two", "Été one two three", "été one two three"]
    for _ in range(110):  # copies with none to four changed words, and some shared passages
        words = list(rng.choice(base))
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = f"n{rng.randint(0, 10**6)}"
        texts.append(" ".join(words + (base[0][:12] if rng.random() < 0.2 else [])))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity.similar_groups(docs, size, percent, most=most).collect()}
    assert found == brute_groups(texts, size, percent)


def test_no_documents_have_no_groups(spark):
    assert similarity.similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_long_path(spark):
    nodes = random.Random(1).sample(range(1000), 60)
    edges = spark.createDataFrame([*zip(nodes, nodes[1:], strict=False), (2000, 2001), (2001, 2001)], "a long, b long")
    found = {r.id: r.component for r in similarity.components(edges).collect()}
    assert found == {n: min(nodes) for n in nodes} | {2000: 2000, 2001: 2000}


def test_neighbours_find_nearly_all(spark):
    rng = np.random.default_rng(2)
    data = rng.normal(size=(1500, 24)) * rng.uniform(0.5, 2, (1500, 1))
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    odd = [(1500, None), (1501, [0.0] * 24), (1502, [float("nan")] * 24), (1503, [None] * 24), (1504, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.search(table, table.filter("vec_id % 20 = 0"), k=10, most=200).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = 0
    for q in range(0, 1500, 20):
        score = data @ data[q]
        score[q] = -np.inf
        hits += len(set(np.argsort(-score)[:10].tolist()) & {v for v, _ in found[q]})
        assert all(abs(s - float(data[v] @ data[q])) < 1e-9 for v, s in found[q])
        assert found[q] == sorted(found[q], key=lambda x: (-x[1], x[0]))
    assert hits >= 0.9 * 750 and max(found) == 1480
    assert neighbours.search(table.limit(0), table.limit(0)).count() == 0


def test_queries_of_larger_tables_look_into_smaller_shares(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(60, 16))
    share = []
    for n in (4000, 32000):
        data = centres[rng.integers(0, 60, n)] + 0.4 * rng.normal(size=(n, 16))
        index = neighbours.fit(data[:2000], float(np.sqrt((data**2).sum(1).max())), n, filled=50)
        table = spark.createDataFrame(pa.table({"id": np.arange(n), "v": list(data)}))
        index.probes = neighbours.probes_needed(index, table, np.arange(100), data[:100], 10)
        home = index.lists(index.place(data), 1)[:, 0]
        looked = index.lists(index.place(data[100:200], query=True), index.probes)
        score = data[100:200] @ data.T
        score[np.arange(100), np.arange(100, 200)] = -np.inf
        best = np.argsort(-score, axis=1)[:, :10]
        assert np.mean([np.isin(home[b], at).mean() for b, at in zip(best, looked, strict=True)]) >= 0.9
        share.append(np.mean([np.isin(home, at).mean() for at in looked]))
    assert share[1] < 0.6 * share[0]


def test_few_and_equal_vectors(spark):
    table = spark.createDataFrame([(i, [1.0, 0.0]) for i in range(5)], "vec_id long, embedding array<double>")
    rows = neighbours.search(table, table.filter("vec_id = 2"), k=20).orderBy("rank").collect()
    assert [(r.rank, r.vec_id, r.score) for r in rows] == [(1, 0, 1.0), (2, 1, 1.0), (3, 3, 1.0), (4, 4, 1.0)]


def test_vectors_and_queries_of_a_list_are_dealt_out(spark):
    held = spark.range(300).selectExpr("id", "cast(id % 100 = 0 as int) AS list")
    asked = spark.range(1000, 1500).selectExpr("id", "cast(id % 100 = 0 as int) * 2 AS list")
    left, right = neighbours.dealt(held, asked, 100)
    group = ["list", "part", "block"]
    assert max(r["count"] for side in (left, right) for r in side.groupBy(group).count().collect()) < 150
    met = left.join(right.withColumnRenamed("id", "query"), group)
    assert met.count() == met.select("id", "query").distinct().count() == 297 * 495


def test_one_vector_of_another_length(spark):
    table = spark.createDataFrame([(0, [9.0])] + [(i, [1.0, float(i)]) for i in range(1, 6)], "vec_id long, embedding array<double>")
    rows = neighbours.search(table, table.filter("vec_id < 2"), k=2).orderBy("rank").collect()
    assert [(r.query_id, r.vec_id, r.score) for r in rows] == [(1, 5, 6.0), (1, 4, 5.0)]


def test_chat_log_is_folded_and_read_back(spark):
    # An invented chat log whose texts hold control strings.
    log = [(1, 1, 1, "message", "user", "Hi <|end|>"), (1, 2, 2, "message", "assistant", ""), (1, 3, 2, "delta", "assistant", "Wro"),
           (1, 4, 2, "delta", "assistant", "ng"), (1, 5, 2, "regenerate", "assistant", None), (1, 6, 2, "delta", "assistant", "Right "),
           (1, 7, 2, "delta", "assistant", "<\\|x<|"), (1, 8, 1, "edit", "user", "Hello <|turn|>"), (2, None, None, "message", None, None)]
    events = spark.createDataFrame(log, "conv_id long, seq long, message long, op string, role string, text string")
    messages = chat.fold_events(events).orderBy("conv_id", "seq")
    assert [(r.role, r.text) for r in messages.collect()] == [("user", "Hello <|turn|>"), ("assistant", "Right <\\|x<|"), ("", "")]
    turns = chat.render(messages)
    joined = "".join(r.formatted for r in turns.filter("conv_id = 1").orderBy("seq").collect())
    assert chat.read_turns(joined) == [("user", "Hello <|turn|>"), ("assistant", "Right <\\|x<|")]
    row = chat.read_back(turns).filter("conv_id = 1").first()
    said = b"user\nHello <|turn|>\nassistant\nRight <\\|x<|\n"
    assert (row.n_turns, row.turns_sha256) == (2, hashlib.sha256(said).hexdigest())
    assert (row.loss_chars, row.loss_sha256) == (12, hashlib.sha256(b"Right <\\|x<|").hexdigest())
    assert row.formatted_chars == len(joined)


def test_repeated_turns_are_kept(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a")] * 3, "conv_id long, turn long, role string, text string")
    assert chat.read_back(chat.format_turns(turns)).first().n_turns == 3


def test_likelihoods_equal_the_formula(spark):
    rng = random.Random(6)
    texts = [" ".join(rng.choices(["the", "The", "a", "b", f"r{i}"], [60, 9, 9, 9, 2], k=rng.randint(0, 80))) for i in range(150)] + [None, "", "new"]
    held = [i % 7 == 2 for i in range(len(texts))]
    docs = spark.createDataFrame([(i, t, h) for i, (t, h) in enumerate(zip(texts, held, strict=True))], "doc_id long, text string, held_out boolean")
    tokens = [(t or "").encode().lower().split() + [b"\n"] for t in texts]
    one, two = Counter(), Counter()
    for t, h in zip(tokens, held, strict=True):
        if not h:
            one.update(t)
            two.update(zip([b"\n", *t], t, strict=False))
    size = sum(one.values()) + len(one) + 1
    for r in ngram_model.score_documents(docs).collect():
        t = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(t), sum(one[w] > 0 for w in t), sum(one.values()))
        assert math.isclose(r.base_score, sum(math.log10((one[w] + 1) / size) for w in t), rel_tol=1e-9)
        score = sum(math.log10((two[h, w] + 300 * (one[w] + 1) / size) / (one[h] + 300)) for h, w in zip([b"\n", *t], t, strict=False))
        assert abs(r.score - score) < 1e-3 * len(t)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b", True)], "doc_id long, text string, held_out boolean")
    row = ngram_model.score_documents(docs).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0.0)
    assert ngram_model.score_documents(docs.limit(0)).count() == 0


def test_coded_sequence_reads_back():
    rng = np.random.default_rng(1)
    for top, n in ((1, 1), (50, 1000), (10**6, 3000), (10**9, 100)):
        values = np.sort(rng.integers(0, top, n))
        assert (ngram_model.EliasFano(values)[np.arange(n)] == values).all()


def test_likelihoods_of_repeated_rows_and_null_keys(spark):
    rows = [(i % 3 or None, text, False) for i, text in enumerate(["a b a", "b c", None, "a b a", "b c", "d"])]
    once = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean").coalesce(1)
    known = {(r.doc_id, r.n_tokens, r.n_known) for r in ngram_model.score_documents(once).collect()}
    twice = ngram_model.score_documents(once.unionAll(once)).collect()
    assert len(twice) == 12 and {(r.doc_id, r.n_tokens, r.n_known) for r in twice} == known
    assert all(r.n_known == r.n_tokens for r in twice)
