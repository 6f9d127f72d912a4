"""Secrets in texts: three fixed forms, and strings that look random.

The fixed forms are assignments to a secret-like name, cloud access keys and
long hexadecimal strings. Beside them, every other long unbroken token is put
to a battery of randomness tests. A generated key is a sequence of independent,
evenly distributed characters of its alphabet; names, paths and words are not.
Per token: infer the encoding (the smallest alphabet that holds it), then test
uniformity of the alphabet (chi-squared), runs above and below the alphabet's
middle, and serial correlation. The chance that the smallest of three p-values is
as small as it is gives the token's p-value under "this is random".

Most tokens that are not random have p-values near zero, but short names often
get higher ones. They give themselves away by pairs of characters as in words and
numbers: vowel beside consonant, digit beside digit. Tokens with more such pairs
than random ones have are never reported, and they are counted: from those that
pass the battery, and the share of names of their length that have few such pairs
by chance, follows how many names are among the finds. Below a p-value of one half,
random tokens are taken to be as many in each stretch as above it. The cut of a
class of encoding and length is the lowest one that holds the share of false finds
under ``rate``. Short tokens, on which the tests say little, thus need a higher
p-value than long ones, or are not reported at all.
"""

from __future__ import annotations

import hashlib
import math
import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.texts import annotate

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Groups of hexadecimal digits in one case with hyphens between them; they are tested without the hyphens.
PARTED = re.compile(r"[0-9a-f]+(?:-[0-9a-f]+)+|[0-9A-F]+(?:-[0-9A-F]+)+")
#: Tokens to test: at least 20 characters of the widest alphabet, not inside a longer one.
TOKEN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}")

ALPHABETS = {
    "hex": "0123456789abcdef",
    "upper_hex": "0123456789ABCDEF",
    "parted_hex": "0123456789abcdef",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base62": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "base64url": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
}
PLACES = {name: {c: i for i, c in enumerate(letters)} for name, letters in ALPHABETS.items()}
BINS = 20

#: Kinds of characters: other, digit, and vowel and consonant in lower and upper case.
KINDS = np.array([1 if chr(c).isdigit() else 0 if not chr(c).isalpha() else
                  2 + 2 * chr(c).isupper() + (chr(c).lower() not in "aeiouy") for c in range(128)])
#: Whether two neighbours of these kinds are a pair as in words and numbers.
PAIRS = np.zeros((6, 6), bool)
PAIRS[[1, 2, 3, 4, 5], [1, 3, 2, 5, 4]] = True


def _kinds(text: str) -> np.ndarray:
    return KINDS[np.frombuffer(text.encode("ascii"), np.uint8)]


#: The share of such pairs in random tokens, and the least to expect in names (in hexadecimal: numbers).
RANDOM_PAIRS = {name: float(PAIRS[np.ix_(_kinds(letters), _kinds(letters))].mean()) for name, letters in ALPHABETS.items()}
NAME_PAIRS = {name: {16: 0.9, 32: 0.65}.get(len(letters), 0.5) for name, letters in ALPHABETS.items()}

ADDS = "n_assign long, n_access long, n_hex long, base_sha256 string, spans string"


def base_spans(text: str) -> list[tuple[int, int, int, str]]:
    """(start, order of the kind, end, kind) of the three fixed forms, sorted."""
    found = []
    low = text.lower()
    if any(name in low for name in ("passw", "secret", "token", "api")):
        found += [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), "hex") for m in HEX.finditer(text)]
    return sorted(found)


def encoding(token: str) -> str | None:
    """The smallest alphabet that holds all characters, or None. Hyphens may part 20 or more hexadecimal digits."""
    if "-" in token and PARTED.fullmatch(token) and len(token) - token.count("-") >= 20:
        return "parted_hex"
    body = set(token.rstrip("="))
    return next((name for name, places in PLACES.items() if body <= places.keys()), None)


def tested(token: str, name: str) -> str:
    """The characters of a token that carry its content."""
    return token.replace("-", "").lower() if name == "parted_hex" else token.rstrip("=")


def _upper_tail(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def p_random(token: str, name: str) -> float:
    """The p-value of the battery under "independent and uniform over the alphabet"."""
    places = PLACES[name]
    x = np.fromiter((places[c] for c in tested(token, name)), float)
    n, size = len(x), len(places)
    # Chi-squared over at most eight equal parts of the alphabet, so that each expects a few characters.
    parts = min(8, size, max(2, n // 5))
    seen = np.bincount((x * parts // size).astype(int), minlength=parts)
    expected = np.diff(np.ceil(np.arange(parts + 1) * size / parts)) * n / size
    chi = float(((seen - expected) ** 2 / expected).sum())
    free = parts - 1
    z = ((chi / free) ** (1 / 3) - (1 - 2 / (9 * free))) / math.sqrt(2 / (9 * free))
    uniform = math.erfc(z / math.sqrt(2)) / 2
    high = x >= size / 2
    a = int(high.sum())
    b = n - a
    if a == 0 or b == 0:
        return 0.0
    mean = 1 + 2 * a * b / n
    spread = math.sqrt(max(1e-9, (mean - 1) * (mean - 2) / (n - 1)))
    runs = _upper_tail((1 + int((high[1:] != high[:-1]).sum()) - mean) / spread)
    d = x - x.mean()
    serial = _upper_tail((float((d[1:] * d[:-1]).sum() / (d * d).sum()) + 1 / n) * math.sqrt(n))
    return 1 - (1 - min(uniform, runs, serial)) ** 3


def most_pairs(n: int, name: str) -> float:
    """The number of pairs as in words that hardly any random token of ``n`` characters exceeds: three deviations above the mean."""
    share = RANDOM_PAIRS[name]
    return (n - 1) * share + 3 * math.sqrt((n - 1) * share * (1 - share))


def like_words(token: str, name: str) -> bool:
    """Whether a token has more pairs as in words and numbers than random ones."""
    kinds = _kinds(tested(token, name))
    return int(PAIRS[kinds[1:], kinds[:-1]].sum()) > most_pairs(len(kinds), name)


def length_class(n: int) -> int:
    """Classes of tokens by length: doubling from 20."""
    return min(6, int(math.log2(n / 20) * 2))


def missed_names(group: str) -> float:
    """For each name of a class that is like words, how many are not: by the binomial distribution at its least length."""
    name, _, step = group.rpartition("-")
    n, share = math.ceil(20 * 2 ** (int(step) / 2)), NAME_PAIRS[name]
    few = sum(math.comb(n - 1, k) * share**k * (1 - share)**(n - 1 - k) for k in range(int(most_pairs(n, name)) + 1))
    return few / (1 - few)


def other_tokens(text: str, base: list[tuple]) -> list[tuple[int, int, str, int, bool]]:
    """(start, end, class, p-value bin, like words) of the tokens outside the ``base`` spans that fit an alphabet."""
    found = []
    for m in TOKEN.finditer(text):
        name = encoding(m[0])
        if name and not any(start < m.end() and m.start() < stop for start, _, stop, _ in base):
            found.append((m.start(), m.end(), f"{name}-{length_class(len(tested(m[0], name)))}",
                          min(BINS - 1, int(p_random(m[0], name) * BINS)), like_words(m[0], name)))
    return found


def all_spans(text: str, limits: dict[str, int]) -> list[tuple[int, int, int, str]]:
    """The fixed forms and the random tokens of one text, in the form of ``base_spans``."""
    base = base_spans(text)
    return sorted(base + [(start, 3, stop, "random") for start, stop, name, bin_, words in other_tokens(text, base)
                          if not words and bin_ >= limits.get(name, BINS)])


def _named(spans: list[tuple]) -> str:
    return ",".join(f"{kind}:{start}:{stop}" for start, _, stop, kind in spans)


def cuts(counts: dict[str, list[int]], names: dict[str, list[int]], rate: float) -> dict[str, int]:
    """For every class, the lowest p-value bin above which at most ``rate`` of the finds are false.

    ``counts`` has the possible finds by bin, ``names`` the tokens that are like words.
    """
    found = {}
    half = BINS // 2
    for name, bins in counts.items():
        # Names among the finds of each bin of the upper half; as there are fewer the higher the bin, their mean is safe.
        false = missed_names(name) * sum(names.get(name, [0] * BINS)[half:]) / (BINS - half)
        each = sum(bins[half:]) / (BINS - half) - false  # random tokens in each bin
        best = BINS
        for cut in range(BINS - 1, -1, -1):
            finds = sum(bins[cut:])
            random = each * (BINS - cut) if cut < half else finds - false * (BINS - cut)
            if finds and 1 - min(1.0, random / finds) <= rate:
                best = cut
        found[name] = best
    return found


def corpus_cuts(docs: DataFrame, text: str = "text", rate: float = 0.05) -> dict[str, int]:
    """The cuts for a collection. Only a histogram of a few hundred counts reaches the driver."""
    def make():
        def work(texts):
            return {"t": [[{"name": name, "bin": bin_, "words": words} for _, _, name, bin_, words in other_tokens(t, base_spans(t))]
                          if t else [] for t in texts]}
        return work

    counts: dict[str, list[int]] = {}
    names: dict[str, list[int]] = {}
    tokens = annotate(docs, text, "t array<struct<name: string, bin: int, words: boolean>>", make, [])
    for row in tokens.select(F.explode("t").alias("t")).groupBy("t.name", "t.bin", "t.words").count().collect():
        (names if row["words"] else counts).setdefault(row["name"], [0] * BINS)[row["bin"]] = row["count"]
    return cuts(counts, names, rate)


def find_secrets(docs: DataFrame, text: str = "text", keep: list[str] | None = None, rate: float = 0.05) -> DataFrame:
    """Counts, digest and ``spans`` of the secrets of every row.

    ``spans`` joins all finds as ``kind:start:end`` (code points, end
    exclusive) by start; ``random`` are the finds of the test battery, at most
    ``rate`` of which should be false in each class of encoding and length.
    NULL and empty texts have none. The texts are read twice: the cuts need
    the p-values of all rows. ``keep`` names the columns to carry over
    (default: all but the text); new columns replace columns of the same name.
    """
    limits = corpus_cuts(docs, text, rate)

    def make():
        def work(texts):
            out = {k: [] for k in ("n_assign", "n_access", "n_hex", "base_sha256", "spans")}
            for t in texts:
                spans = all_spans(t or "", limits)
                base = [s for s in spans if s[3] != "random"]
                for kind in ("assign", "access", "hex"):
                    out[f"n_{kind}"].append(sum(s[3] == kind for s in base))
                out["base_sha256"].append(hashlib.sha256(_named(base).encode()).hexdigest())
                out["spans"].append(_named(spans))
            return out
        return work

    return annotate(docs, text, ADDS, make, [c for c in docs.columns if c != text] if keep is None else keep)


def masked(text: str, spans: list[tuple], mark: str) -> str:
    """``text`` with every stretch covered by spans replaced by ``mark``."""
    parts, at = [], 0
    for start, _, stop, _ in spans:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, stop)
    return "".join(parts) + text[at:]


def mask_secrets(docs: DataFrame, text: str = "text", mark: str = "[SECRET]", rate: float = 0.05) -> DataFrame:
    """The rows of ``docs`` with every secret in ``text`` replaced by ``mark``; NULL stays NULL."""
    limits = corpus_cuts(docs, text, rate)

    def make():
        return lambda texts: {text: [t and masked(t, all_spans(t, limits), mark) for t in texts]}

    return annotate(docs, text, f"`{text}` string", make, docs.columns).select(*docs.columns)
