"""Removing passages that occur more than once anywhere in a table of texts.

A window is a fixed number of consecutive words.  Confirming which windows recur
takes two steps, so that few of them have to be shuffled:

1. Every window has an anchor, its ten-word phrase with the smallest hash.
   Consecutive windows mostly share one, and form a stretch.  Equal windows have
   equal anchors, so an anchor that occurs once rules out its whole stretch, and
   stretches that are equal wherever their anchor occurs recur as a whole.
2. Only where stretches around an anchor differ are single windows compared.

Documents are dealt into chunks.  For each chunk the passages confirmed there are
compiled into an Aho-Corasick automaton of word codes, and all documents of the
chunk are streamed through it to locate every occurrence.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.llm.rows import CHUNK, SLICE_ROWS, VALUE, arrow_schema, in_chunks, record_batch, utf8, written

ANCHOR_WORDS = 10
CHUNK_DOCS = 1_000

#: Words of one text that are hashed at once.
PIECE_WORDS = 1 << 17

#: Base of the polynomial hash of word spans, modulo 2**64, and its inverse.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


@dataclass
class Windows:
    """Consecutive windows of a text, as stretches that share an anchor.

    ``hashes`` and ``stretches`` work out the hashes of single windows and of
    whole stretches, as long as the hasher holds this text.
    """

    sizes: np.ndarray
    anchors: np.ndarray
    hashes: Callable[[], np.ndarray]
    stretches: Callable[[], np.ndarray]


def powers(of: int, count: int) -> np.ndarray:
    factors = np.full(count, of, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors)


class SpanHasher:
    """Hashes spans of a byte string in constant time each."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(0, np.uint64)

    def prepare(self, joined: bytes) -> None:
        size = len(joined) + 1
        if size > len(self.up):
            self.up, self.down = powers(BASE, 2 * size), powers(INVERSE, 2 * size)
        values = np.frombuffer(joined, np.uint8).astype(np.uint64) + np.uint64(1)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * self.up[: len(values)])])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        found = (self.sums[ends] - self.sums[starts]) * self.down[starts]
        found = (found ^ (found >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        return (found ^ (found >> np.uint64(29))).view(np.int64)


def smallest_places(values: np.ndarray, width: int) -> np.ndarray:
    """For every run of ``width`` values the place of its first smallest one."""
    places, covered = np.arange(len(values)), 1
    while covered < width:
        step = min(covered, width - covered)
        left, right = places[:-step], places[step:]
        places = np.where(values[right] < values[left], right, left)
        covered += step
    return places


def among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values stand in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def find_windows(words: list[bytes], size: int, hasher: SpanHasher) -> Windows:
    """Windows of ``size`` words with their anchors; ``words`` holds at least one window."""
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    hasher.prepare(joined)
    count = len(words) - size + 1
    phrase = min(ANCHOR_WORDS, size)
    phrases = hasher.spans(starts[: len(words) - phrase + 1], ends[phrase - 1 :])
    places = smallest_places(phrases, size - phrase + 1)
    first = np.flatnonzero(np.concatenate([[True], places[1:] != places[:-1]]))
    sizes = np.diff(np.append(first, count))
    return Windows(
        sizes,
        phrases[places[first]],
        lambda: hasher.spans(starts[:count], ends[size - 1 :]),
        lambda: hasher.spans(starts[first], ends[first + sizes + size - 2]),
    )


def pieces(words: list[bytes], size: int, hasher: SpanHasher):
    """The windows of a text of any length, piece by piece, with the word at which each piece starts."""
    for at in range(0, len(words) - size + 1, PIECE_WORDS):
        yield at, find_windows(words[at : at + PIECE_WORDS + size - 1], size, hasher)


def counted(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows of a matrix and how often each occurs."""
    rows = rows[np.lexsort(rows.T)]
    new = np.flatnonzero(np.concatenate([[True], (rows[1:] != rows[:-1]).any(1)])[: len(rows)])
    return rows[new], np.diff(np.append(new, len(rows)))


def anchor_rows(batches, size: int, schema: pa.Schema):
    """Stretches of windows: chunk, anchor, hash of the stretch, and how often a batch holds them."""
    hasher = SpanHasher()
    for batch in batches:
        found = [np.zeros((0, 3), np.int64)]
        for at in range(0, batch.num_rows, SLICE_ROWS):
            part = batch.slice(at, SLICE_ROWS)
            for chunk, text in zip(part.column(CHUNK).to_pylist(), part.column(VALUE).to_pylist(), strict=True):
                for _, windows in pieces((text or b"").split(), size, hasher):
                    owner = np.full(len(windows.anchors), chunk)
                    found.append(np.stack([owner, windows.anchors, windows.stretches()], axis=1))
        rows, times = counted(np.concatenate(found))
        yield record_batch(schema, [rows[:, 0].astype(np.int32), rows[:, 1], rows[:, 2], times])


def disputed_windows(docs: pa.Table, anchors: pa.Table, size: int, schema: pa.Schema) -> pa.Table:
    """Windows of one chunk whose anchors stand in differing stretches, each once with its count."""
    wanted = np.sort(anchors.column("anchor").to_numpy())
    hasher, found = SpanHasher(), [np.zeros((0, 2), np.int64)]
    for text in docs.column(VALUE).to_pylist() if len(wanted) else []:
        for _, windows in pieces((text or b"").split(), size, hasher):
            wanted_here = among(windows.anchors, wanted)
            if wanted_here.any():
                chosen = np.repeat(wanted_here, windows.sizes)
                owners = np.repeat(windows.anchors, windows.sizes)
                found.append(np.stack([owners[chosen], windows.hashes()[chosen]], axis=1))
    rows, times = counted(np.concatenate(found))
    chunk = (docs if len(docs) else anchors).column(CHUNK)[0].as_py()
    return pa.Table.from_batches([record_batch(schema, [np.full(len(rows), chunk, np.int32), rows[:, 0], rows[:, 1], times])])


@dataclass
class Confirmed:
    """What is known to recur in a chunk: anchors of whole stretches, and single windows with their anchors."""

    whole: np.ndarray
    single: np.ndarray
    single_anchors: np.ndarray


def recurring_spans(words: list[bytes], size: int, hasher: SpanHasher, confirmed: Confirmed) -> list[tuple[int, int]]:
    """Longest spans of words that recurring windows cover without a gap."""
    covered = np.zeros(max(0, len(words) - size + 1) + 2, bool)
    for at, windows in pieces(words, size, hasher):
        known = np.repeat(among(windows.anchors, confirmed.whole), windows.sizes)
        if among(windows.anchors, confirmed.single_anchors).any():
            known |= among(windows.hashes(), confirmed.single)
        covered[at + 1 : at + 1 + len(known)] = known
    edges = np.flatnonzero(covered[1:] != covered[:-1]).tolist()
    spans: list[tuple[int, int]] = []
    for start, last in zip(edges[::2], edges[1::2], strict=True):
        if spans and start <= spans[-1][1]:
            start = spans.pop()[0]
        spans.append((start, last + size - 1))
    return spans


def word_codes(words: list[bytes], vocabulary: dict[bytes, int]) -> str:
    """Words as text for the automaton: two characters of separate ranges for each."""
    numbers = np.fromiter(map(vocabulary.get, words, [0] * len(words)), np.uint32, len(words))
    pairs = np.stack([0x20000 + (numbers >> 15), 0x10000 + (numbers & 0x7FFF)], axis=1).astype("<u4")
    return pairs.tobytes().decode("utf-32-le")


def cut_passages(docs: pa.Table, known: pa.Table, size: int) -> list[tuple[str, int, int]]:
    """For each document of a chunk the text without recurring passages, its words and how many went."""
    windows = known.column("window")
    confirmed = Confirmed(
        np.sort(known.filter(windows.is_null()).column("anchor").to_numpy()),
        np.sort(windows.drop_null().to_numpy()),
        np.unique(known.filter(windows.is_valid()).column("anchor").to_numpy()),
    )
    texts = [(text or b"").split() for text in docs.column(VALUE).to_pylist()]
    hasher = SpanHasher()
    passages = {}
    if len(known):
        for words in texts:
            for a, b in recurring_spans(words, size, hasher, confirmed):
                passages[tuple(words[a:b])] = b - a
    vocabulary = {word: i for i, word in enumerate(dict.fromkeys(w for p in passages for w in p), start=1)}
    automaton = ahocorasick.Automaton()
    for passage, length in passages.items():
        automaton.add_word(word_codes(list(passage), vocabulary), length)
    if passages:
        automaton.make_automaton()
    results = []
    for words in texts:
        kept, done = [], 0
        # A text's own passages hold all others found there, so the longest ones never overlap.
        for last, length in automaton.iter_long(word_codes(words, vocabulary)) if passages and words else ():
            end = (last + 1) // 2
            kept += words[done : end - length]
            done = end
        kept += words[done:]
        results.append((b" ".join(kept).decode("utf-8", "replace"), len(words), len(words) - len(kept)))
    return results


def remove_repeats(docs: DataFrame, window_words: int = 35) -> DataFrame:
    """``docs`` with ``text`` freed from recurring passages, and ``n_words`` and ``n_removed`` added.

    Words are separated by white space and compared unchanged.  A word goes if
    any window of ``window_words`` words that covers it also starts elsewhere,
    in the same text or another; all occurrences go.  What remains is joined by
    single spaces.  Null texts count as empty and come back empty.  Rows that
    repeat are occurrences of their own, so their texts go if long enough.
    """
    kept = [name for name in docs.columns if name not in ("text", "n_words", "n_removed")]
    chunked = in_chunks(docs, CHUNK_DOCS)
    texts = chunked.select(CHUNK, utf8("text").alias(VALUE))

    ddl = f"`{CHUNK}` int, anchor long, stretch long, n long"
    schema = arrow_schema(ddl)
    rows = written(texts.mapInArrow(lambda batches: anchor_rows(batches, window_words, schema), ddl), "repeats")
    recurring = (
        rows.groupBy("anchor")
        .agg(F.sum("n").alias("n"), (F.min("stretch") != F.max("stretch")).alias("disputed"))
        .where(F.col("n") > 1)
        .drop("n")
    )
    anchors = written(rows.select(CHUNK, "anchor").join(recurring, "anchor").distinct(), "repeats")

    window_ddl = f"`{CHUNK}` int, anchor long, window long, n long"
    window_schema = arrow_schema(window_ddl)
    windows = (
        texts.groupBy(CHUNK)
        .cogroup(anchors.where("disputed").groupBy(CHUNK))
        .applyInArrow(lambda a, b: disputed_windows(a, b, window_words, window_schema), window_ddl)
    )
    windows = written(windows, "repeats")
    repeated = windows.groupBy("anchor", "window").agg(F.sum("n").alias("total")).where(F.col("total") > 1)
    single = windows.join(repeated, ["anchor", "window"]).select(CHUNK, "anchor", "window")
    whole = anchors.where("not disputed").select(CHUNK, "anchor", F.lit(None).cast("long").alias("window"))

    carried = chunked.select(CHUNK, utf8("text").alias(VALUE), *[F.col(f"`{name}`") for name in kept])
    result = docs.select(*[docs[f"`{name}`"] for name in kept])
    for name, kind in (("text", "string"), ("n_words", "long"), ("n_removed", "long")):
        result = result.withColumn(name, F.lit(None).cast(kind))

    def cut(left: pa.Table, right: pa.Table) -> pa.Table:
        text, n_words, n_removed = zip(*cut_passages(left, right, window_words), strict=True) if len(left) else ([],) * 3
        columns = [pa.array(text, pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())]
        return pa.Table.from_arrays([left.column(n) for n in kept] + columns, names=[*kept, "text", "n_words", "n_removed"])

    return carried.groupBy(CHUNK).cogroup(whole.union(single).groupBy(CHUNK)).applyInArrow(cut, result.schema)
