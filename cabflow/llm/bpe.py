"""Byte-level BPE encoding and decoding over padded token matrices.

Texts are cut into pieces by the vocabulary's split pattern.  The distinct
pieces of a chunk of texts are laid out by length as rows of padded NumPy
matrices, and every round merges each row's leftmost pair of least rank, until
no row has a pair that the vocabulary knows.
"""

from __future__ import annotations

import base64
import hashlib
import heapq

import numpy as np
import regex
from pyspark.sql import DataFrame

from cabflow.llm.common import map_texts

SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

NO_RANK = np.int32(2**31 - 1)
LENGTH_BOUNDS = (4, 8, 12, 16, 24, 32, 64, 128, 256)
MAX_REMEMBERED = 200_000  # pieces, and words, that one worker keeps: some 60 MB


class PairTable:
    """Open-addressed hash table from a pair of token ids to the merged id."""

    BITS = 20

    def __init__(self, keys: np.ndarray, merged: np.ndarray):
        self.bits = max(self.BITS, int(len(keys) * 2).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.merged = np.full(1 << self.bits, NO_RANK, np.int32)
        left, slots = np.arange(len(keys)), self._slots(keys)
        while len(left):
            free = np.flatnonzero(self.keys[slots[left]] < 0)
            _, first = np.unique(slots[left[free]], return_index=True)
            placed = free[first]
            self.keys[slots[left[placed]]] = keys[left[placed]]
            self.merged[slots[left[placed]]] = merged[left[placed]]
            left = np.delete(left, placed)
            slots[left] = (slots[left] + 1) & ((1 << self.bits) - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each merged pair; NO_RANK for unknown pairs and padding (-1)."""
        keys = (left.astype(np.int64) << 32) | right.astype(np.int64)
        keys[(left < 0) | (right < 0)] = -2
        slots = self._slots(keys)
        found = self.keys[slots]
        out = np.where(found == keys, self.merged[slots], NO_RANK)
        open_ = np.flatnonzero((found != keys) & (found != -1) & (keys != -2))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & ((1 << self.bits) - 1)
            found = self.keys[slots[open_]]
            hit = found == keys[open_]
            out[open_[hit]] = self.merged[slots[open_[hit]]]
            open_ = open_[~hit & (found != -1)]
        return out


class BytePairCodec:
    """Encodes and decodes with one rank file; token ids are the ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.pieces = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.pieces[rank] = token
        self.split = regex.compile(pattern).findall
        self.byte_ids = np.array([ranks[bytes([i])] for i in range(256)], np.int32)
        keys, merged = [], []
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    keys.append(left << 32 | right)
                    merged.append(rank)
        self.pairs = PairTable(np.array(keys, np.int64), np.array(merged, np.int32))
        self.known: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def encode_batch(self, texts: list[str]) -> list[bytes]:
        """Per text, its token ids as little-endian unsigned 32-bit integers.

        The split pattern never joins a word to a space after it, and a single
        space between two words always goes with the second.  So a text whose
        spaces all stand between non-space characters is the sequence of its
        space-separated words, each encoded once; any other text is cut by the
        pattern as a whole.
        """
        words = [t.split(" ") for t in texts]
        if len(self.words) > MAX_REMEMBERED:
            self.words.clear()
        if len(self.known) > MAX_REMEMBERED:
            self.known.clear()
        unseen = set().union(*(w[1:] for w in words)).difference(self.words)
        plain = [w for w in unseen if w.isalpha()]  # one run of letters is one piece
        mixed = [w for w in unseen.difference(plain) if w and not w[0].isspace() and not w[-1].isspace()]
        odd = unseen.difference(plain, mixed)
        cut = [[" " + w[:-1], w[-1]] if w[-1] in ".,;:!?" and w[:-1].isalpha() else self.split(" " + w)
               for w in mixed]
        whole = {i: self.split(t) for i, (t, w) in enumerate(zip(texts, words))
                 if w[0][-1:].isspace() or not odd.isdisjoint(w[1:])}
        heads = [self.split(w[0]) for w in words]
        pieces = list(set().union(*cut, *whole.values(), *heads).difference(self.known))
        self.known.update(zip(pieces, self._encode_pieces(pieces)))
        self.words.update(zip(plain, self._encode_pieces([" " + w for w in plain])))
        get, word = self.known.__getitem__, self.words.__getitem__
        self.words.update((w, b"".join(map(get, parts))) for w, parts in zip(mixed, cut))
        return [b"".join(map(get, whole[i])) if i in whole
                else b"".join(map(get, heads[i])) + b"".join(map(word, w[1:]))
                for i, w in enumerate(words)]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        out = [b""] * len(pieces)
        raw = [p.encode() for p in pieces]
        lengths = np.array([len(r) for r in raw], np.int64)
        low = 0
        for high in LENGTH_BOUNDS:
            for rows in self._blocks(np.flatnonzero((lengths > low) & (lengths <= high)), high):
                tokens = np.full((len(rows), high), -1, np.int32)
                inside = np.arange(high) < lengths[rows, None]
                tokens[inside] = self.byte_ids[np.frombuffer(b"".join(raw[i] for i in rows.tolist()), np.uint8)]
                for i, ids in zip(rows.tolist(), self._merge(tokens)):
                    out[i] = ids
            low = high
        for i in np.flatnonzero(lengths > low):
            out[i] = self._merge_long(raw[i])
        return out

    @staticmethod
    def _blocks(rows: np.ndarray, width: int):
        size = max(1, 250_000 // width)
        for start in range(0, len(rows), size):
            yield rows[start:start + size]

    def _merge(self, tokens: np.ndarray) -> list[bytes]:
        """Merge every row to its end; returns the packed ids per row."""
        done: list[bytes] = [b""] * len(tokens)
        origin = np.arange(len(tokens))
        ranks = self.pairs.ranks(tokens[:, :-1].ravel(), tokens[:, 1:].ravel()).reshape(len(tokens), -1)
        while len(tokens):
            at = ranks.argmin(1) if ranks.shape[1] else np.zeros(len(tokens), np.int64)
            best = ranks[np.arange(len(tokens)), at] if ranks.shape[1] else np.full(len(tokens), NO_RANK)
            ended = best == NO_RANK
            if ended.any():
                rows = tokens[ended]
                counts = (rows >= 0).sum(1)
                packed = rows.astype("<u4").tobytes()
                width = rows.shape[1] * 4
                for k, (i, n) in enumerate(zip(origin[ended].tolist(), counts.tolist())):
                    done[i] = packed[k * width:k * width + 4 * n]
                going = ~ended
                tokens, ranks, origin, at, best = (x[going] for x in (tokens, ranks, origin, at, best))
                if not len(tokens):
                    break
            # Put the merged token at its place and close the gap in both matrices.
            rows = np.arange(len(tokens))
            width = tokens.shape[1] - 1
            tokens[rows, at] = best
            take = np.arange(width) + (np.arange(width) > at[:, None])
            tokens = np.take_along_axis(tokens, take, 1)
            if width == 1:
                ranks = np.empty((len(tokens), 0), np.int32)
                continue
            take = np.arange(width - 1) + (np.arange(width - 1) >= at[:, None])
            ranks = np.take_along_axis(ranks, take, 1)
            inner = at > 0
            ranks[rows[inner], at[inner] - 1] = self.pairs.ranks(
                tokens[rows[inner], at[inner] - 1], best[inner])
            inner = at < width - 1
            ranks[rows[inner], at[inner]] = self.pairs.ranks(
                best[inner], tokens[rows[inner], at[inner] + 1])
        return done

    def _merge_long(self, raw: bytes) -> bytes:
        """The same merges for one very long piece, kept in a heap by (rank, place)."""
        parts: list[bytes | None] = [raw[i:i + 1] for i in range(len(raw))]
        after, before = list(range(1, len(raw) + 1)), list(range(-1, len(raw) - 1))
        heap = []

        def offer(i: int) -> None:
            j = after[i]
            if j < len(parts) and (rank := self.ranks.get(parts[i] + parts[j])) is not None:
                heapq.heappush(heap, (rank, i, len(parts[i]), len(parts[j])))

        for i in range(len(raw)):
            offer(i)
        while heap:
            _, i, left, right = heapq.heappop(heap)
            j = after[i]
            if parts[i] is None or len(parts[i]) != left or j >= len(parts) or len(parts[j]) != right:
                continue
            parts[i] += parts[j]
            parts[j] = None
            after[i] = after[j]
            if after[j] < len(parts):
                before[after[j]] = i
            offer(i)
            if before[i] >= 0:
                offer(before[i])
        return np.array([self.ranks[p] for p in parts if p is not None], "<u4").tobytes()


def read_ranks(path: str) -> dict[bytes, int]:
    """A ``.tiktoken`` rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


_codecs: dict[int, BytePairCodec] = {}


def worker_codec(ranks: dict[bytes, int]) -> BytePairCodec:
    """The codec of a vocabulary, built once per Python worker and kept with what it has learned."""
    key = hash(frozenset(ranks.items()))
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = BytePairCodec(ranks)
    return _codecs[key]


def token_digests(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id",
                  text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Encode every text, decode it again and digest both sides.

    Returns id, n_tokens, ids_sha256 (ids as little-endian unsigned 32-bit
    integers), decoded_sha256 (bytes decoded from the ids) and, if asked for,
    token_ids.  One row per input row; a NULL text counts as empty, extra
    columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def make():
        codec = worker_codec(shared.value)

        def digest(texts):
            rows = [(len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(codec.decode(ids)).hexdigest(),
                     np.frombuffer(ids, "<i4")) for ids in codec.encode_batch(texts)]
            return rows if with_ids else [r[:3] for r in rows]
        return digest

    outputs = [("n_tokens", "long"), ("ids_sha256", "string"), ("decoded_sha256", "string")]
    return map_texts(docs, text_col, [id_col], outputs + [("token_ids", "array<int>")] * with_ids, make,
                     chunk_chars=500_000)
