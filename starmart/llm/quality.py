"""Quality filtering by weak supervision.

Each rule looks at one measure of a text and votes good, bad, or abstains where
the measure says little. No rule is trusted: expectation-maximisation over the
votes of the whole collection estimates how often each rule is right on good
and on bad texts, and the posterior probability of being good decides. So one
odd measure does not remove a text that the other rules speak for, as it would
if all rules had to pass.

Two limits stand outside the vote: texts of fewer than 10 words, and texts of
which more than a fifth of the words lie in repeated five-word passages.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.texts import SPACES, annotate

SYMBOLS = "#*$%&|<>"
WINDOW = 5
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
ADDS = ", ".join(f"{m} long" for m in MEASURES) + ", base_failed boolean, votes string, quality double, kept boolean"


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that lie in a ``window``-word passage found twice or more, the first one included."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    mixed = np.zeros(n, np.uint64)
    for i in range(window):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + ids[i:i + n]
    ordered = np.sort(mixed)
    if (ordered[1:] != ordered[:-1]).all():
        return 0
    _, group, count = np.unique(mixed, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(count[group] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return int((np.cumsum(edges) > 0).sum())


def measure(text: str | None, passages: bool = True) -> dict[str, int]:
    """The measures of one text; all 0 for NULL and empty texts. The votes don't need the repeated ``passages``."""
    text = text or ""
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return {"n_words": len(words), "word_chars": len(text) - sum(map(text.count, SPACES)),
            "n_symbols": sum(map(text.count, SYMBOLS)), "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": repeated_words(words) if passages else 0}


#: Each rule gives a value, the limit up to which it votes good (+), and the one from which it votes bad (-).
#: Between the two it abstains (0).
RULES: dict[str, tuple[Callable[[dict, list[str], str], float], float, float]] = {
    "symbols a word": (lambda m, words, text: m["n_symbols"] / max(1, m["n_words"]), 0.05, 0.2),
    "words with more than letters and a stop": (lambda m, words, text: 1 - (
        sum(map(str.isalpha, words)) + sum(map(text.count, ".,"))) / max(1, len(words)), 0.15, 0.35),
    "words in capitals": (lambda m, words, text: sum(map(str.isupper, words)) / max(1, len(words)), 0.15, 0.5),
    "mean word length off 5.5": (lambda m, words, text:
                                 abs(m["word_chars"] / max(1, m["n_words"]) - 5.5), 2.5, 4.5),
    "words a sentence end": (lambda m, words, text:
                             m["n_words"] / (1 + sum(map(text.count, ".!?。"))), 60, 200),
}


def votes(measures: dict, text: str) -> str:
    """One character a rule: + good, - bad, 0 abstains."""
    words = text.split()
    values = ((rule(measures, words, text), good, bad) for rule, good, bad in RULES.values())
    return "".join("+" if v <= good else "-" if v >= bad else "0" for v, good, bad in values)


def posteriors(counts: dict[str, int], rounds: int = 100) -> dict[str, float]:
    """The probability of being good for each pattern of votes, by expectation-maximisation.

    Rules are taken as independent given the class. Each rule has, for either
    class, a probability of each of its three answers, smoothed by a prior that
    rules are more often right than wrong, which also fixes which class is
    "good" when the votes alone leave it open.
    """
    patterns = sorted(counts)
    if not patterns:
        return {}
    n = np.array([counts[p] for p in patterns], float)
    answers = np.array([["+0-".index(c) for c in p] for p in patterns])
    hot = np.eye(3)[answers]  # pattern, rule, answer
    prior = np.array([[8.0, 3.0, 1.0], [4.0, 3.0, 5.0]]) * max(1.0, 0.001 * n.sum())
    good = np.clip(0.5 + 0.4 * (hot[..., 0] - 2 * hot[..., 2]).mean(1), 0.05, 0.95)
    for _ in range(rounds):
        weights = np.stack([good, 1 - good]) * n
        chance = np.einsum("cp,pra->cra", weights, hot) + prior[:, None, :]
        chance /= chance.sum(-1, keepdims=True)
        share = (weights.sum(1) + [9, 1]) / (n.sum() + 10)
        score = np.log(share)[:, None] + np.einsum("pra,cra->cp", hot, np.log(chance))
        good = 1 / (1 + np.exp(np.clip(score[1] - score[0], -500, 500)))
    return dict(zip(patterns, good.tolist(), strict=True))


def judge_quality(docs: DataFrame, text: str = "text", keep: list[str] | None = None, least: float = 0.5) -> DataFrame:
    """Measures, ``votes``, posterior ``quality`` and the verdict ``kept`` for every row.

    NULL, empty and very short texts fail the fixed limits and are not kept.
    The texts are read twice, as the rules' accuracies come from the votes of
    all rows; of these only the counts of each pattern (at most three to the
    number of rules) reach the driver. ``keep`` names the columns to carry over
    (default: all but the text); new columns replace columns of the same name.
    """
    def vote():
        return lambda texts: {"votes": [votes(measure(t, passages=False), t or "") for t in texts]}

    patterns = annotate(docs, text, "votes string", vote, []).groupBy("votes").count().collect()
    verdicts = posteriors({r["votes"]: r["count"] for r in patterns})

    def judge():
        def work(texts):
            rows = [measure(t) for t in texts]
            out = {m: [r[m] for r in rows] for m in MEASURES}
            out["base_failed"] = [r["n_words"] < 10 or 100 * r["n_repeat_words"] > 20 * r["n_words"] for r in rows]
            out["votes"] = [votes(r, t or "") for r, t in zip(rows, texts, strict=True)]
            out["quality"] = [verdicts[v] for v in out["votes"]]
            out["kept"] = [not f and q >= least for f, q in zip(out["base_failed"], out["quality"], strict=True)]
            return out
        return work

    return annotate(docs, text, ADDS, judge, [c for c in docs.columns if c != text] if keep is None else keep)
