"""Byte-level BPE as a finite-state transducer, and a streaming decoder.

The merges of a rank file define which tokens may stand next to each other:
tokens ``a`` and ``b`` are compatible when merging the bytes of both gives just
``a`` and ``b`` again. A split of a text into tokens that are each their own
encoding and pairwise compatible is the encoding of the text. That condition
is local, so a nondeterministic machine can read byte by byte, guess where
tokens end, and drop guesses that break it. ``Transducer`` determinises the
machine while it reads: a state is the set of guesses still alive. What all of
them agree on is written out; no guess outlives the longest token, which
bounds the wait.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import os
import struct

import regex
from pyspark.sql import DataFrame

from starmart.llm.texts import Remembered, annotate

#: The pattern that cuts a text before merging, as published with the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

ADDS = "n_tokens long, ids_sha256 string, decoded_sha256 string"


def rank_file(folder: str | None = None, name: str = "byte_bpe_multi_50k.tiktoken") -> bytes:
    """The content of a rank file; the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes to rank, from lines of base64 text and number."""
    return {base64.b64decode(a): int(b) for a, b in map(bytes.split, content.splitlines())}


class Transducer:
    """Encodes pieces of text; states and moves are made when first needed.

    Positions are counted in bytes. Each move says which token ends there if
    the text ended there; which of these tokens are in the encoding is known
    once the guesses still alive agree on everything before them.
    ``max_states`` bounds the memory: past it, the learned states are forgotten
    and made again when needed, which changes no result.
    """

    def __init__(self, ranks: dict[bytes, int], max_states: int = 500_000):
        self.ranks = ranks
        self.tokens = {r: t for t, r in ranks.items()}
        self.lengths = {r: len(t) for t, r in ranks.items()}
        self.longest = max(self.lengths.values())
        self.max_states = max_states
        self.pairs = Remembered(self._fits, max_states)
        self.child: dict[int, int] = {}
        self.ends = [-1]
        for token, rank in ranks.items():
            if self.merge(token) != [rank]:
                continue
            node = 0
            for byte in token:
                if (node << 8 | byte) not in self.child:
                    self.child[node << 8 | byte] = len(self.ends)
                    self.ends.append(-1)
                node = self.child[node << 8 | byte]
            self.ends[node] = rank
        self._forget()

    def _forget(self) -> None:
        # A guess is one number: last whole token + 1, trie node of the open token, bytes of the open token.
        start = (0,)
        self.ids = {start: 0}
        self.states = [start]
        self.moves: dict[int, tuple[int, int]] = {}

    def merge(self, data: bytes) -> list[int]:
        """Merge by rank, lowest first: the definition, used for the few bytes of a token or pair."""
        parts = [data[i:i + 1] for i in range(len(data))]
        ranks = [self.ranks.get(data[i:i + 2], 1 << 60) for i in range(len(data) - 1)]
        while ranks and (low := min(ranks)) < 1 << 60:
            i = ranks.index(low)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            if i:
                ranks[i - 1] = self.ranks.get(parts[i - 1] + parts[i], 1 << 60)
            if i < len(ranks):
                ranks[i] = self.ranks.get(parts[i] + parts[i + 1], 1 << 60)
        return [self.ranks[p] for p in parts]

    def _fits(self, pair: tuple[int, int]) -> bool:
        last, token = pair[0] - 1, pair[1]
        return last < 0 or self.merge(self.tokens[last] + self.tokens[token]) == [last, token]

    def _move(self, state: int, byte: int) -> tuple[int, int]:
        alive, ended = [], -1
        for guess in self.states[state]:
            grown = self.child.get((guess >> 12 & 0xFFFFFFFF) << 8 | byte)
            if grown is not None:
                alive.append((guess >> 44 << 32 | grown) << 12 | (guess & 0xFFF) + 1)
                if ended < 0 <= self.ends[grown] and self.pairs[guess >> 44, self.ends[grown]]:
                    ended = self.ends[grown]
        alive.append(ended + 1 << 44)
        key = tuple(alive)
        if key not in self.ids:
            self.ids[key] = len(self.states)
            self.states.append(key)
        return self.ids[key], ended

    def encode(self, piece: bytes) -> list[int]:
        """The ids of one piece. A piece that is a token itself is that token."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        if len(self.states) > self.max_states:
            self._forget()
        out: list[int] = []
        waiting: list[int] = []
        state, moves = 0, self.moves
        for byte in piece:
            move = moves.get(state << 8 | byte)
            if move is None:
                move = moves[state << 8 | byte] = self._move(state, byte)
            state = move[0]
            waiting.append(move[1])
            if len(waiting) >= 8 * self.longest:
                here = len(waiting)
                out += self._settled(waiting, {here - (guess & 0xFFF) for guess in self.states[state]})
        return out + self._settled(waiting, {len(waiting)})

    def _settled(self, waiting: list[int], starts: set[int]) -> list[int]:
        """Take off ``waiting`` and return the tokens before the point that all ``starts`` lead back to."""
        while len(starts) > 1:
            at = max(starts)
            starts = starts - {at} | {at - self.lengths[waiting[at - 1]]}
        at = end = starts.pop()
        found = []
        while at:
            found.append(waiting[at - 1])
            at -= self.lengths[found[-1]]
        del waiting[:end]
        return found[::-1]


class Encoder:
    """Text to packed ids (little-endian unsigned 32-bit).

    The ids of chunks and pieces seen before are remembered, up to
    ``max_known`` of each. A chunk is what stands between single spaces, with
    the space before it: no match of the split pattern crosses such a point, so
    chunks can be encoded alone.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT, max_known: int = 1_000_000):
        self.transducer = Transducer(ranks)
        self.cut = regex.compile(pattern)
        self.by_piece = Remembered(self._piece, max_known)
        self.by_chunk = Remembered(self._chunk, max_known)

    def _piece(self, piece: str) -> bytes:
        ids = self.transducer.encode(piece.encode())
        return struct.pack(f"<{len(ids)}I", *ids)

    def _pieces(self, text: str) -> bytes:
        return b"".join(map(self.by_piece.__getitem__, self.cut.findall(text)))

    def encode(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        found = list(map(self.by_chunk.__getitem__, rest))
        if None in found or first != first.rstrip():
            return self._pieces(text)
        return self._pieces(first) + b"".join(found)

    def _chunk(self, chunk: str) -> bytes | None:
        """The ids of a chunk, or None if white space at its ends can belong to its neighbours."""
        return self._pieces(" " + chunk) if chunk and chunk == chunk.strip() else None


class Decoder:
    """Ids to text, a stretch at a time.

    The state between calls is the unfinished UTF-8 character at the end of the
    last stretch (at most three bytes), kept by an incremental decoder. Bytes
    that are no UTF-8 become U+FFFD.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = {r: t for t, r in ranks.items()}
        self.reset()

    def reset(self) -> None:
        self.machine = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, packed: bytes, last: bool = False) -> str:
        ids = struct.unpack(f"<{len(packed) // 4}I", packed)
        return self.machine.decode(b"".join(map(self.tokens.__getitem__, ids)), last)


def encode_documents(docs: DataFrame, ranks: bytes, text: str = "text", keep: list[str] | None = None,
                     stretch: int = 1 << 16) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded text of every row.

    ``ranks`` is the content of a rank file (about a megabyte, sent to every
    task). NULL and empty texts have no tokens and the digest of nothing. The
    text is decoded ``stretch`` ids at a time. ``keep`` names the columns to
    carry over (default: all but the text); new columns replace columns of the
    same name.
    """
    sent = docs.sparkSession.sparkContext.broadcast(ranks)

    def make():
        table = read_ranks(sent.value)
        encoder, decoder = Encoder(table), Decoder(table)

        def work(texts):
            out = {"n_tokens": [], "ids_sha256": [], "decoded_sha256": []}
            for value in texts:
                packed = encoder.encode(value or "")
                seen = hashlib.sha256()
                decoder.reset()
                for i in range(0, len(packed), 4 * stretch):
                    seen.update(decoder.feed(packed[i:i + 4 * stretch]).encode())
                seen.update(decoder.feed(b"", last=True).encode())
                out["n_tokens"].append(len(packed) // 4)
                out["ids_sha256"].append(hashlib.sha256(packed).hexdigest())
                out["decoded_sha256"].append(seen.hexdigest())
            return out
        return work

    return annotate(docs, text, ADDS, make, [c for c in docs.columns if c != text] if keep is None else keep)
