"""Byte-level BPE encoding over a trie of distinct words, and decoding.

A prefix of a word has one encoding, and its last token is all that longer
prefixes need to know of it: the encoding of a longer prefix ends in some token
``t``, and what stands before ``t`` is the encoding of a shorter prefix. So each
trie node keeps one last token, found among the tokens that end there and can
follow the state of the node where they begin. Words that share a prefix share
its nodes.

Distinct words in sorted order are the trie's depth-first order; the states of
the current path lie on a stack, and the next word starts at the depth up to
which it equals the one before. Every task keeps the words that it has seen, so
texts are encoded where they are read, without a shuffle.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.rows import in_small_batches

# White space as Unicode defines it; pattern engines differ on the control characters.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def word_pattern(letter: str, number: str) -> str:
    """The vocabulary's split of texts into words, for classes of letters and numbers."""
    return rf"'(?:[stmd]|re|ve|ll)| ?[{letter}]+| ?[{number}]+| ?[^{SPACE}{letter}{number}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"


WORDS = regex.compile(word_pattern(r"\p{L}", r"\p{N}"))

# The standard library's patterns are faster, but know letters only as word characters that are no decimal digits.
# That is the same in texts without other numbers, such as fractions or Roman numerals, below U+10000.
OTHER_NUMBERS = re.compile("[" + "".join(c for c in map(chr, range(0x10000)) if unicodedata.category(c) in ("Nl", "No")) + "]")
HIGH = re.compile("[\U00010000-\U0010ffff]")
PLAIN_WORDS = re.compile(
    rf"'(?:[stmd]|re|ve|ll)| ?[^\W\d_]+| ?\d+| ?(?:[^\w{SPACE}]|_)+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)


def split_words(text: str) -> list[str]:
    """The words of a text as the vocabulary's merges see them."""
    return (WORDS if OTHER_NUMBERS.search(text) or HIGH.search(text) else PLAIN_WORDS).findall(text)


NEVER = 1 << 40
SPLIT_TEXTS = 200


def byte_characters() -> dict[str, int]:
    """The printable characters by which byte-level vocabularies write bytes."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Tokens, merges and special tokens of a byte-level BPE file."""

    def __init__(self, definition: str):
        data = json.loads(definition)
        byte_of = byte_characters()
        as_bytes = lambda token: bytes(byte_of[c] for c in token)
        self.ids = {as_bytes(t): i for t, i in data["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in data.get("added_tokens", [])}
        self.bytes_of = {i: t for t, i in self.ids.items()} | {i: t.encode() for t, i in self.special.items()}
        self.merges: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(data["model"]["merges"]):
            left, right = map(as_bytes, merge.split(" ") if isinstance(merge, str) else merge)
            pair = self.ids[left], self.ids[right]
            self.merges[pair] = rank
            self.parts.setdefault(self.ids[left + right], (*pair, rank))
        self.longest = max(map(len, self.ids))
        self.edges: tuple[dict, dict] = ({}, {})
        self._encoder: Encoder | None = None

        self.ids = {t: i for t, i in self.ids.items() if self.can_be_made(i)}
        self.edges = {}, {}  # filled for all tokens by now; tasks need those of their own words

    def edge(self, token: int, side: int) -> list[tuple[int, int, int]]:
        """The pieces at a token's end (side 1) or start (side 0), with the ranks at which each is made and used up."""
        pieces = self.edges[side].get(token)
        if pieces is None:
            pieces, used, piece = [], NEVER, token
            while piece in self.parts:
                pieces.append((piece, self.parts[piece][2], used))
                used = self.parts[piece][2]
                piece = self.parts[piece][side]
            self.edges[side][token] = pieces = [*pieces, (piece, -1, used)]
        return pieces

    def first_merge_across(self, left: int, right: int) -> tuple[int, int] | None:
        """The first merge over the border of two tokens while each is built; None if they can stand side by side."""
        first, found, merges = NEVER, None, self.merges
        starts = self.edge(right, 0)
        for a, a_made, a_used in self.edge(left, 1):
            for b, b_made, b_used in starts:
                if b_used > a_made and a_used > b_made and (a, b) in merges:
                    rank = merges[a, b]
                    if a_made < rank < a_used and b_made < rank <= b_used and rank < first:
                        first, found = rank, (a, b)
        return found

    def can_be_made(self, token: int) -> bool:
        """Whether merging a token's own bytes yields that token."""
        parts = self.parts.get(token)
        return parts is None or self.first_merge_across(*parts[:2]) == parts[:2]


    def encoder(self) -> Encoder:
        """The encoder of this Python process, which goes on from task to task."""
        if self._encoder is None:
            self._encoder = Encoder(self)
        return self._encoder


class Encoder:
    """Encodes words, keeping those already seen up to a bound on memory."""

    def __init__(self, vocabulary: Vocabulary, keep_words: int = 150_000, keep_letters: int = 20_000_000):
        self.v, self.keep_words, self.keep_letters, self.letters = vocabulary, keep_words, keep_letters, 0
        self.seen: dict[str, bytes] = {}
        self.side_by_side: dict[tuple[int, int], bool] = {}
        self.packed = {i: np.int32(i).tobytes() for i in vocabulary.bytes_of}
        self.specials = re.compile("(" + "|".join(map(re.escape, vocabulary.special)) + ")")

    def learn(self, words: set[str]) -> None:
        """Encode distinct words by walking their trie depth-first.

        ``last[n]`` is the last token of the current path's first ``n`` bytes,
        and ``begin[n]`` the byte where it begins. A word's ids are read off
        backwards from its end.
        """
        ids, packed, side_by_side, longest = self.v.ids, self.packed, self.side_by_side, self.v.longest
        path, last, begin = b"", [-1], [0]
        for word in sorted(w.encode() for w in words):
            shared, most = 0, min(len(path), len(word))
            while shared < most and path[shared] == word[shared]:
                shared += 1
            del last[shared + 1 :], begin[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                for start in range(end - 1, max(-1, end - longest - 1), -1):
                    token = ids.get(word[start:end])
                    if token is None:
                        continue
                    if start:
                        pair = last[start], token
                        fits = side_by_side.get(pair)
                        if fits is None:
                            fits = side_by_side[pair] = self.v.first_merge_across(*pair) is None
                        if not fits:
                            continue
                    last.append(token)
                    begin.append(start)
                    break
            path = word
            codes, end = [], len(word)
            while end:
                codes.append(packed[last[end]])
                end = begin[end]
            self.seen[word.decode()] = b"".join(reversed(codes))
            self.letters += len(word)

    def words(self, text: str | None) -> list[str]:
        """A text's words, its special tokens among them; null has none."""
        if not text:
            return []
        if not any(s in text for s in self.v.special):
            return split_words(text)
        return [w for i, part in enumerate(self.specials.split(text)) for w in ([part] if i % 2 else split_words(part))]

    def encode_texts(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids per text."""
        words = [self.words(t) for t in texts]
        needed = set().union(*words)
        if len(self.seen) > self.keep_words or self.letters > self.keep_letters:
            self.seen.clear()
            self.letters = 0
        if len(self.side_by_side) > self.keep_words:
            self.side_by_side.clear()
        # No word that the pattern yields equals a special token's string.
        self.seen |= {s: self.packed[i] for s, i in self.v.special.items()}
        self.learn(needed.difference(self.seen))
        return [np.frombuffer(b"".join(map(self.seen.__getitem__, w)), dtype=np.int32) for w in words]


def encode_texts(docs: DataFrame, definition: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the token ids of each whole text as an array column.

    ``definition`` is the content of a byte-level BPE file in the JSON format of
    the tokenizers library. Strings of special tokens become those tokens, as
    that library has it. Null and empty texts have no ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary(definition))  # a vocabulary file, not data

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = shared.value.encoder()
        for batch in batches:
            # A text's words take many times its memory, so few texts are split at once.
            parts = (batch.iloc[i : i + SPLIT_TEXTS].tolist() for i in range(0, len(batch), SPLIT_TEXTS))
            yield pd.Series([ids for part in parts for ids in encoder.encode_texts(part)], dtype=object)

    return in_small_batches(docs).withColumn(ids, encode(F.col(text)))


def decode_ids(encoded: DataFrame, definition: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the text that each array of token ids stands for; null counts as no ids.

    Bytes that form no character become U+FFFD; unknown ids stand for nothing.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(Vocabulary(definition).bytes_of)

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        get = shared.value.get
        for batch in batches:
            yield pd.Series([b"".join([get(i, b"") for i in ([] if x is None else x.tolist())]).decode(errors="replace") for x in batch], dtype=object)

    return in_small_batches(encoded).withColumn(text, decode(F.col(ids)))
