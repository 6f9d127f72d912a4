"""Language identification by averaged subword embeddings.

A word is represented by its hashed character n-grams; a text by the mean of
all their embeddings, which a linear softmax maps to the languages. Embeddings
and weights are trained by stochastic gradient descent on a bounded sample of
labelled texts. On texts held back from the training, a temperature is fitted
so that the scores are probabilities, and the least score that a prediction
needs to be accepted.

As the model is linear after the mean, every n-gram has a fixed contribution to
each language, and so has every word: a prediction adds up those of the words.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.texts import annotate

BUCKETS = 1 << 16
ADDS = "lang_pred string, score double, accepted boolean"
UNKNOWN = "und"
#: Words remembered by a task; past it they are forgotten, which changes no result.
MOST_KNOWN = 250_000


LONGEST = 4
MARK = 10  # a line break stands at both ends of every word


@cache
def letters() -> np.ndarray:
    """For every code point, whether it is a letter or the mark."""
    return np.array([chr(c).isalpha() or c == MARK for c in range(0x110000)])


def subwords(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Number of the word and bucket of every n-gram of 1 to 4 letters or word ends. Words hold no white space."""
    text = "\n" + "\n".join(words).lower() + "\n"
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    codes = codes[letters()[codes]].astype(np.uint64)
    mark = codes == MARK
    word = np.cumsum(mark) - 1
    owners, buckets = [], []
    mixed = np.zeros(len(codes), np.uint64)
    whole = np.ones(len(codes), bool)  # no mark inside the n-gram, and not marks alone
    for size in range(1, LONGEST + 1):
        n = len(codes) - size + 1
        if n < 1:
            break
        mixed = (mixed[:n] + codes[size - 1:]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
        whole = whole[:n] & ~mark[size - 2:size - 2 + n] if size > 2 else whole[:n]
        fits = whole & ~(mark[:n] & mark[size - 1:]) if size < 3 else whole
        owners.append(word[:n][fits])
        buckets.append((mixed[fits] >> np.uint64(20)).astype(np.int64) % BUCKETS)
    return np.concatenate(owners), np.concatenate(buckets)


@dataclass
class LanguageModel:
    """``table`` has the contribution of each bucket to each of ``languages``."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    least: float = 0.0

    def logits(self, buckets: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return counts @ self.table[buckets] / counts.sum() + self.bias

    def words(self, words: list[str]) -> np.ndarray:
        """A row for each word: the summed contributions of its subwords, and last their number."""
        owner, bucket = subwords(words)
        columns = [np.bincount(owner, self.table[bucket, k], len(words)) for k in range(len(self.languages))]
        return np.stack([*columns, np.bincount(owner, minlength=len(words))], 1)

    def predict(self, logits: np.ndarray) -> tuple[str, float]:
        z = logits / self.temperature
        p = np.exp(z - z.max())
        best = int(p.argmax())
        return self.languages[best], float(p[best] / p.sum())


def train(texts: list[str], languages: list[str], size: int = 16, epochs: int = 4, rate: float = 0.5,
          wrong: float = 0.001, seed: int = 7) -> LanguageModel:
    """Train on whole texts and on short stretches of them; every fifth text calibrates.

    ``wrong`` is the share of right predictions that the rejection may cost.
    """
    rng = np.random.default_rng(seed)
    names = sorted(set(languages))
    parts: list[tuple] = []
    for i, (text, language) in enumerate(zip(texts, languages, strict=True)):
        words = text.split()
        starts = rng.integers(0, max(1, len(words) - 8), 2)
        for some in (words, *(words[s:s + int(rng.integers(2, 12))] for s in starts)):
            buckets, counts = np.unique(subwords(some)[1], return_counts=True)
            if len(buckets):
                parts.append((buckets, counts / counts.sum(), names.index(language), i % 5 == 4))
    model = LanguageModel(names, np.zeros((BUCKETS, len(names))), np.zeros(len(names)))
    if not parts:
        return model
    vectors = rng.normal(0, 1 / size, (BUCKETS, size))
    weights = rng.normal(0, 0.1, (size, len(names)))
    bias = np.zeros(len(names))
    learning = [p for p in parts if not p[3]] or parts
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for k in rng.permutation(len(learning)):
            buckets, shares, label, _ = learning[k]
            mean = shares @ vectors[buckets]
            z = mean @ weights + bias
            error = np.exp(z - z.max())
            error /= error.sum()
            error[label] -= 1
            vectors[buckets] -= step * np.outer(shares * len(shares) ** 0.5, weights @ error)
            weights -= step * np.outer(mean, error)
            bias -= 0.1 * step * error
    model.table, model.bias = vectors @ weights, bias
    held = [p for p in parts if p[3]] or parts
    logits = np.array([model.logits(b, s) for b, s, *_ in held])
    labels = np.array([p[2] for p in held])

    def loss(t: float) -> float:
        z = logits / t
        top = z.max(1, keepdims=True)
        return float((np.log(np.exp(z - top).sum(1)) + top[:, 0] - z[np.arange(len(z)), labels]).mean())

    model.temperature = float(min(np.geomspace(0.05, 20, 60), key=loss))
    right = [s for z, label in zip(logits, labels, strict=True) for name, s in [model.predict(z)] if name == names[label]]
    model.least = float(np.quantile(right, wrong)) * 0.95 if right else 0.0
    return model


def labelled_sample(docs: DataFrame, text: str, language: str, key: str, most: int) -> tuple[list[str], list[str]]:
    """About ``most`` labelled texts, as many of each language, chosen by a hash of the key."""
    known = docs.filter(F.col(language).isNotNull() & F.col(text).isNotNull())
    sizes = {r[language]: r["count"] for r in known.groupBy(language).count().collect()}
    chosen = F.lit(False)
    for name, n in sizes.items():
        share = most / len(sizes) / n
        chosen = chosen | ((F.col(language) == name) & (F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 30)) < share * (1 << 30)))
    rows = sorted(known.filter(chosen).select(text, language).limit(2 * most).collect())
    return [r[0] for r in rows], [r[1] for r in rows]


def identify_language(docs: DataFrame, labelled: DataFrame, text: str = "text", language: str = "lang",
                      key: str = "doc_id", keep: list[str] | None = None, sample: int = 1200) -> DataFrame:
    """``lang_pred``, its probability ``score`` and whether it is ``accepted``, for every row of ``docs``.

    The model learns from about ``sample`` rows of ``labelled`` (the bound of
    what reaches the driver); rows without text or language are left out. NULL
    texts and texts without a letter are ``und`` with score 0 and not accepted,
    as is everything if nothing is labelled. ``keep`` names the columns to
    carry over (default: all but the text); new columns replace columns of the
    same name.
    """
    model = train(*labelled_sample(labelled, text, language, key, sample))
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        model = sent.value
        known: dict[str, int] = {}
        rows = np.zeros((MOST_KNOWN, len(model.languages) + 1), np.float32)

        def work(texts):
            nonlocal known, rows
            out = {"lang_pred": [], "score": [], "accepted": []}
            split = [(t or "").split() for t in texts]
            new = list(set().union(*split) - known.keys())
            if len(known) + len(new) > len(rows):
                known, new = {}, list(set().union(*split))
                rows = np.zeros((max(MOST_KNOWN, len(new)), rows.shape[1]), np.float32)
            first = len(known)
            known.update(zip(new, range(first, first + len(new)), strict=True))
            rows[first:first + len(new)] = model.words(new)
            for words in split:
                name, score = UNKNOWN, 0.0
                if words and model.languages:
                    total = rows[np.fromiter(map(known.__getitem__, words), np.int64, len(words))].sum(0, np.float64)
                    if total[-1]:
                        name, score = model.predict(total[:-1] / total[-1] + model.bias)
                out["lang_pred"].append(name)
                out["score"].append(score)
                out["accepted"].append(name != UNKNOWN and score >= model.least)
            return out
        return work

    return annotate(docs, text, ADDS, make, [c for c in docs.columns if c != text] if keep is None else keep)
