"""Word-level BPE with word-end tokens, encoded along a trie of the distinct words.

In byte-pair encoding, the tokens of a text's beginning depend on nothing but
the last of them: a token may follow another exactly if encoding both together
keeps them apart.  So each prefix of a word has one state, its last token,
found from the states of shorter prefixes.  Words that begin alike share these
states.  A depth-first walk over a trie of the words computes each only once.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import regex
from pyspark.sql import DataFrame

from cabflow.llm.common import map_texts

PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
WORD_END = "</w>"
NEVER = 1 << 60
ENDING = 4  # letters that tokens are looked up by
MAX_REMEMBERED = 300_000  # words, and pairs of tokens, that one worker keeps


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte: printable ones for themselves, the others in order from U+0100."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


def insert_words(words: Iterable[str]) -> dict:
    """A trie over all letters of each word but its last, which is a symbol of its own.

    A node maps letters to further nodes; a word alone on its branch stands
    there itself, and words that end at a node are listed under "".
    """
    trie: dict = {}
    for word in words:
        node, depth = trie, 0
        while depth < len(word) - 1:
            letter = word[depth]
            depth += 1
            below = node.get(letter)
            if below is None:
                node[letter] = word
                break
            if isinstance(below, str):
                node[letter] = {"": [below]} if len(below) - 1 == depth else {below[depth]: below}
            node = node[letter]
        else:
            node.setdefault("", []).append(word)
    return trie


class Endings:
    """Tokens by their letters, and how long those with a given ending can be."""

    def __init__(self, tokens: dict[str, int]):
        self.tokens = tokens
        self.longer: dict[str, set[int]] = {}
        for token in tokens:
            if len(token) > ENDING:
                self.longer.setdefault(token[-ENDING:], set()).add(len(token))
        self.known: dict[str, list[int]] = {}

    def sizes(self, ending: str) -> list[int]:
        """Lengths of the tokens that a text with this ending may end in, longest first."""
        found = self.known.get(ending)
        if found is None:
            if len(self.known) > MAX_REMEMBERED:
                self.known.clear()
            short = [n for n in range(len(ending), 0, -1) if ending[-n:] in self.tokens]
            found = self.known[ending] = sorted(self.longer.get(ending, ()), reverse=True) + short
        return found


class WordCodec:
    """Encodes and decodes with the vocabulary and merges of one tokenizer file."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], special: dict[str, int]):
        self.tokens = {i: t for t, i in (vocabulary | special).items()}
        self.special = special
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")").split if special else None
        self.find_pieces = regex.compile(PIECES).findall
        self.odd_space = regex.compile(r"[\x1c-\x1f]").search
        self.letters = byte_letters()
        self.ranks: dict[tuple[int, int], int] = {}
        self.first: dict[int, tuple] = {}  # the tokens at a token's left edge as it grows, with the rank that ends each
        self.last: dict[int, tuple] = {}
        merged = {a + b for a, b in merges}
        for token, i in vocabulary.items():
            if token not in merged:
                self.first[i] = self.last[i] = ((i, NEVER),)
        usable = set(self.first)
        for rank, (a, b) in enumerate(merges):
            left, right, whole = vocabulary[a], vocabulary[b], vocabulary[a + b]
            self.ranks[left, right] = rank
            if whole in usable or left not in usable or right not in usable:
                continue
            if self._meet(left, right) == (left, right):
                usable.add(whole)
                self.first[whole] = self.first[left][:-1] + ((left, rank), (whole, NEVER))
                self.last[whole] = self.last[right][:-1] + ((right, rank), (whole, NEVER))
        self.inner = Endings({self.tokens[i]: i for i in usable if not self.tokens[i].endswith(WORD_END)})
        self.final = Endings({self.tokens[i][:-len(WORD_END)]: i for i in usable if self.tokens[i].endswith(WORD_END)})
        self.longest = max(map(len, [*self.inner.tokens, *self.final.tokens]), default=1)
        self.follows: dict[tuple[int, int], bool] = {}
        self.known: dict[str, bytes] = {}  # ids of lower-case pieces
        self.words: dict[str, bytes] = {}  # ids of words as they stand in texts

    def _meet(self, left: int, right: int) -> tuple[int, int] | None:
        """The first tokens that merge across the border while two neighbours are built, if any do.

        Merges happen by rank and, for equal ranks, from left to right.
        """
        edge, border = iter(self.last[left]), iter(self.first[right])
        (a, until_a), (b, until_b) = next(edge), next(border)
        while True:
            rank = self.ranks.get((a, b), NEVER)
            if rank < until_a and rank <= until_b:
                return a, b
            if until_a == until_b == NEVER:
                return None
            if until_a <= until_b:
                a, until_a = next(edge)
            else:
                b, until_b = next(border)

    def _may_follow(self, left: int, right: int) -> bool:
        pair = left << 32 | right
        answer = self.follows.get(pair)
        if answer is None:
            if len(self.follows) > MAX_REMEMBERED:
                self.follows.clear()
            answer = self.follows[pair] = self._meet(left, right) is None
        return answer

    def encode_words(self, words: Iterable[str]) -> Iterator[tuple[str, list[int]]]:
        """Each distinct word, given in byte letters, with its token ids."""
        # Per depth of the current path: its letter, the last token there and where that token starts.
        path, tokens, starts = [""], [-1], [0]
        waiting = [(0, "", insert_words(words))]
        while waiting:
            depth, letter, node = waiting.pop()
            if depth:
                del path[depth:], tokens[depth:], starts[depth:]
                path.append(letter)
                self._extend("".join(path[-self.longest:]), depth, tokens, starts)
            for letter, below in node.items():
                if isinstance(below, dict):
                    waiting.append((depth + 1, letter, below))
                    continue
                for word in below if isinstance(below, list) else [below]:
                    for end in range(depth + 1, len(word)):
                        self._extend(word[max(0, end - self.longest):end], end, tokens, starts)
                    yield word, self._finish(word, tokens, starts)
                    del tokens[depth + 1:], starts[depth + 1:]

    def _extend(self, tail: str, depth: int, tokens: list[int], starts: list[int]) -> None:
        """Add the state of a prefix of this depth that ends in ``tail``: the one token it can end in."""
        token, start = self._last_token(self.inner, tail, depth, tokens)
        tokens.append(token)
        starts.append(start)

    def _finish(self, word: str, tokens: list[int], starts: list[int]) -> list[int]:
        """The word's tokens: the one that ends it, then back from state to state."""
        token, at = self._last_token(self.final, word[-self.longest:], len(word), tokens)
        ids = [token]
        while at:
            ids.append(tokens[at])
            at = starts[at]
        return ids[::-1]

    def _last_token(self, known: Endings, tail: str, depth: int, tokens: list[int]) -> tuple[int, int]:
        for size in known.sizes(tail[-ENDING:]):
            token = known.tokens.get(tail[-size:]) if size <= len(tail) else None
            if token is not None and (size == depth or self._may_follow(tokens[depth - size], token)):
                return token, depth - size
        raise ValueError("the vocabulary lacks a byte")

    def encode_batch(self, texts: list[str]) -> list[bytes]:
        """Per text, its token ids as little-endian unsigned 32-bit integers."""
        parts = [self._words(t) for t in texts]
        for remembered in (self.known, self.words):
            if len(remembered) > MAX_REMEMBERED:
                remembered.clear()
        unseen = set().union(*parts).difference(self.words, self.special)
        pieces = {w: self._pieces(w) for w in unseen}
        spelled = {"".join(map(self.letters.__getitem__, p.encode())): p
                   for p in set().union(*pieces.values()).difference(self.known)}
        for word, ids in self.encode_words(spelled):
            self.known[spelled[word]] = np.array(ids, "<u4").tobytes()
        known = self.known.__getitem__
        self.words |= {w: known(own[0]) if len(own) == 1 else b"".join(map(known, own)) for w, own in pieces.items()}
        self.words |= {w: i.to_bytes(4, "little") for w, i in self.special.items()}
        return [b"".join(map(self.words.__getitem__, words)) for words in parts]

    def _words(self, text: str) -> list[str]:
        """The text cut at white space and around special tokens, which stay whole."""
        if self.special and any(s in text for s in self.special):
            parts = self.split_special(text)
            return [w for i, p in enumerate(parts) for w in ([p] if i % 2 else self._words(p))]
        return text.split() if not self.odd_space(text) else regex.findall(r"\S+", text)

    def _pieces(self, word: str) -> list[str]:
        if not word.isascii():
            # Letters are lower-cased one by one: a sigma at a word's end is like any other.
            word = unicodedata.normalize("NFC", word).replace("Σ", "σ")
        word = word.lower()
        if word.isalpha():
            return [word]
        if word[-1] in ".,;:!?" and word[:-1].isalpha():
            return [word[:-1], word[-1]]
        return self.find_pieces(word)

    def decode(self, ids: bytes) -> str:
        """The tokens as the vocabulary writes them, separated by spaces."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def read_tokenizer(path: str) -> tuple[dict[str, int], list[tuple[str, str]], dict[str, int]]:
    """Vocabulary, merges and special tokens of a tokenizer file in JSON."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    vocabulary = {t: i for t, i in spec["model"]["vocab"].items() if t not in special}
    return vocabulary, [tuple(m.split(" ") if isinstance(m, str) else m) for m in spec["model"]["merges"]], special


_codecs: dict[int, WordCodec] = {}


def worker_codec(tokenizer: tuple) -> WordCodec:
    """The codec of a tokenizer, built once per Python worker."""
    key = hash((frozenset(tokenizer[0].items()), *tokenizer[1]))
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = WordCodec(*tokenizer)
    return _codecs[key]


def word_token_digests(docs: DataFrame, tokenizer: tuple, id_col: str = "doc_id", text_col: str = "text",
                       with_ids: bool = False) -> DataFrame:
    """Encode every text, decode it again and digest both sides.

    Returns id, n_tokens, ids_sha256 (ids as little-endian unsigned 32-bit
    integers), decoded_sha256 (UTF-8) and, if asked for, token_ids.  One row
    per input row, repeated ones included; a NULL text counts as empty, extra
    columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def make():
        codec = worker_codec(shared.value)

        def digest(texts):
            rows = [(len(ids) // 4, hashlib.sha256(ids).hexdigest(),
                     hashlib.sha256(codec.decode(ids).encode()).hexdigest(), np.frombuffer(ids, "<i4"))
                    for ids in codec.encode_batch(texts)]
            return rows if with_ids else [r[:3] for r in rows]
        return digest

    outputs = [("n_tokens", "long"), ("ids_sha256", "string"), ("decoded_sha256", "string")]
    return map_texts(docs, text_col, [id_col], outputs + [("token_ids", "array<int>")] * with_ids, make)
