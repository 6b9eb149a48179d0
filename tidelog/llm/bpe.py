"""Byte-pair encoding and decoding of whole texts with an existing vocabulary.

The vocabulary file is a JSON tokenizer of the ``word end`` kind: text is
composed (NFC), white space is unified, letters are lower-cased, words are cut
by a pattern, their bytes are written as printable characters, and the last
character of a word carries the suffix ``</w>``.

A short word is encoded in a contiguous array: it holds the word's parts and,
beside each boundary, the rank of the merge that would remove it.  The smallest
rank is searched again and again, its boundary deleted, and the ranks of the two
neighbouring boundaries refreshed.  Long words use a heap for the same merges,
since scanning them would take time with the square of their length.
"""

from __future__ import annotations

import heapq
import json
from unicodedata import normalize

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.llm.rows import add_columns

#: Longest word, in parts, that is encoded by scanning.
SHORT_WORD = 64

#: Words whose tokens a task remembers before it starts afresh.
REMEMBERED_WORDS = 300_000

NO_MERGE = 1 << 60

SPACES = regex.compile(r"\s+")

#: Characters at which Python splits text although they are no white space.
SEPARATORS = regex.compile(r"[\x1c-\x1f]")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte.

    Bytes of visible Latin-1 characters stand for themselves; the rest follow,
    in order, from U+0100.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in visible else chr(next(others)) for b in range(256)]


class BpeCodec:
    """Encodes texts to token ids and decodes ids to text."""

    def __init__(self, definition: str) -> None:
        """``definition`` is the content of the JSON tokenizer file."""
        parts = json.loads(definition)
        model = parts["model"]
        self.vocabulary: dict[str, int] = model["vocab"]
        self.suffix: str = model["end_of_word_suffix"]
        self.special = {token["content"]: token["id"] for token in parts["added_tokens"]}
        self.tokens = [""] * (1 + max([*self.vocabulary.values(), *self.special.values()]))
        for token, number in [*self.vocabulary.items(), *self.special.items()]:
            self.tokens[number] = token
        self.ranks: dict[tuple[int, int], int] = {}
        self.merged: list[int] = []
        for rank, (left, right) in enumerate(model["merges"]):
            self.ranks[self.vocabulary[left], self.vocabulary[right]] = rank
            self.merged.append(self.vocabulary[left + right])
        split = next(p["pattern"]["Regex"] for p in parts["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        characters = byte_characters()
        self.inner_bytes = [self.vocabulary.get(c) for c in characters]
        self.last_bytes = [self.vocabulary.get(c + self.suffix) for c in characters]
        self.remembered: dict[str, list[int]] = {}

    def merge_short(self, parts: list[int]) -> list[int]:
        """Merge the parts of a short word in an array of boundaries and ranks."""
        rank_of = self.ranks.get
        ranks = [rank_of(pair, NO_MERGE) for pair in zip(parts, parts[1:])]
        while ranks and (least := min(ranks)) < NO_MERGE:
            i = ranks.index(least)
            parts[i] = self.merged[least]
            del parts[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank_of((parts[i - 1], parts[i]), NO_MERGE)
            if i < len(ranks):
                ranks[i] = rank_of((parts[i], parts[i + 1]), NO_MERGE)
        return parts

    def merge_long(self, parts: list[int]) -> list[int]:
        """The same merges for a word of any length, with a heap of candidate pairs."""
        after = [*range(1, len(parts)), -1]
        before = [*range(-1, len(parts) - 1)]
        heap = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] >= 0 and (rank := self.ranks.get((parts[i], parts[after[i]]))) is not None:
                heapq.heappush(heap, (rank, i, parts[i], parts[after[i]]))

        for i in range(len(parts)):
            offer(i)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if parts[i] != left or j < 0 or parts[j] != right:
                continue
            parts[i], parts[j] = self.merged[rank], -1
            after[i] = after[j]
            if after[j] >= 0:
                before[after[j]] = i
            after[j] = -1
            offer(before[i])
            offer(i)
        return [part for part in parts if part >= 0]

    def encode_word(self, word: str) -> list[int]:
        """Token ids of one word; bytes that the vocabulary lacks are left out."""
        *inner, last = word.encode("utf-8")
        parts = [self.inner_bytes[b] for b in inner]
        parts.append(self.last_bytes[last])
        if None in parts:
            parts = [part for part in parts if part is not None]
        return (self.merge_short if len(parts) <= SHORT_WORD else self.merge_long)(parts)

    def encode_spaceless(self, text: str) -> list[int]:
        """Token ids of a text that holds neither white space nor a special token."""
        lowered = normalize("NFC", text).replace("Σ", "σ").lower()
        ids: list[int] = []
        for word in [lowered] if lowered.isalpha() else self.words.findall(lowered):
            tokens = self.remembered.get(word)
            if tokens is None:
                tokens = self.encode_word(word)
                if len(word) <= SHORT_WORD:
                    self.remembered[word] = tokens
            ids += tokens
        return ids

    def encode_plain(self, text: str) -> list[int]:
        """Token ids of a text that holds no special token."""
        # Words never cross white space, so what stands between it is encoded once and remembered.
        remembered = self.remembered
        if len(remembered) > REMEMBERED_WORDS:
            remembered.clear()
        ids: list[int] = []
        for part in SPACES.split(text) if SEPARATORS.search(text) else text.split():
            tokens = remembered.get(part)
            if tokens is None:
                tokens = self.encode_spaceless(part)
                if len(part) <= SHORT_WORD:
                    remembered[part] = tokens
            ids += tokens
        return ids

    def encode(self, text: str | None) -> list[int]:
        """Token ids of a whole text; null counts as empty."""
        if not text:
            return []
        if self.specials is None or not self.specials.search(text):
            return self.encode_plain(text)
        ids: list[int] = []
        for i, piece in enumerate(self.specials.split(text)):
            ids += [self.special[piece]] if i % 2 else self.encode_plain(piece)
        return ids

    def decode(self, ids: list[int]) -> str:
        """The tokens of the ids, separated by spaces, special ones included."""
        return " ".join(map(self.tokens.__getitem__, ids))


def read_definition(spark, path: str) -> str:
    """Content of a tokenizer file on the driver's disk or in any store that Spark reads."""
    if "://" in path:
        return spark.read.text(path, wholetext=True).first()[0]
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, tokenizer: str, decode: bool = False) -> DataFrame:
    """Add ``n_tokens`` and ``token_ids`` for the whole text of every row.

    ``token_ids`` holds the ids as little-endian unsigned 32-bit integers.
    With ``decode``, ``decoded`` is the text that decoding those ids gives.
    Null and empty texts have no tokens and decode to an empty text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_definition(docs.sparkSession, tokenizer))

    def start():
        codec = BpeCodec(shared.value)

        def each(text):
            ids = codec.encode(text)
            packed = np.array(ids, dtype="<u4").tobytes()
            return (len(ids), packed, codec.decode(ids)) if decode else (len(ids), packed)

        return each

    return add_columns(docs, F.col("text"), "n_tokens long, token_ids binary" + ", decoded string" * decode, start)


def decode_tokens(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``decoded``, the text of ``token_ids``; null ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(read_definition(encoded.sparkSession, tokenizer))

    def start():
        codec = BpeCodec(shared.value)
        return lambda packed: (codec.decode(np.frombuffer(packed or b"", dtype="<u4").tolist()),)

    return add_columns(encoded, F.col("token_ids"), "decoded string", start)


def token_digests(encoded: DataFrame) -> DataFrame:
    """Add SHA-256 digests of the ids and of the decoded text, to compare whole results briefly."""
    return encoded.withColumns(
        {"ids_sha256": F.sha2("token_ids", 256), "decoded_sha256": F.sha2(F.col("decoded").cast("binary"), 256)}
    )
