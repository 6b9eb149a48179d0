"""Exact top-k text search by BM25 for any number of queries, whole documents included.

Each text is read once, and only its word counts are written.  Queries are dealt
into blocks of bounded size, and every block is searched in all documents, one
shard after another.

A shard is an inverted index whose documents stand in blocks, documents that lean on
the same word together.  For every frequent word it knows the most that it adds to a
score in each block.  Block-max WAND passes over all blocks in which these maxima and
the rare words found cannot reach the score to beat.  Long queries share some word with
almost every document, so this is decided for many queries at once, and what is left is
scored by products of matrices.  Queries that lean on the same word stand together too:
they share most of their frequent words, and only these enter the product.  The rounding error of these scores is bounded, and all
documents that may be among the best within that bound are scored exactly.

Documents are searched in waves, each several times as large as the one before.  The
scores reached in one wave are the scores to beat in the next, so that tasks skip more
and return few rows.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelog.llm.rows import SLICE_ROWS, arrow_schema, record_batch, written
from tidelog.session import run_dir

WORDS = re.compile(r"\w+")

K1 = 1.2
B = 0.75

#: A shard is full when it has so many documents or so many words.
SHARD_DOCS = 4_096
SHARD_WORDS = 2_000_000

#: Documents in a block of a shard, which is scored or skipped as a whole.
BLOCK_DOCS = 64

#: The first wave has about so many documents at least, each later one brings the total to so many times as many.
WAVE_DOCS = 16_384
WAVE_GROWTH = 8

#: A block of queries is sent to every task; it has about so many queries and words at most.
BLOCK_QUERIES = 20_000
BLOCK_WORDS = 4_000_000

#: Queries of a block that are scored at once.
QUERIES_AT_ONCE = 512

#: Words in a larger share of all documents are scored by a product of matrices, but never more than so many.
COMMON_SHARE = 0.05
MOST_COMMON = 1_024

#: Entries of rare words that are added up at once.
ENTRIES_AT_ONCE = 100_000

#: What tasks find.
FOUND = "query_id long, doc_id long, score double"

#: Pieces between white space whose words a task remembers before it starts afresh.
REMEMBERED_PIECES = 500_000


class WordCounter:
    """Counts the words of texts; 63 bits of a hash stand for each word."""

    def __init__(self) -> None:
        self.pieces: dict[str, list[int]] = {}

    def count(self, text: str | None) -> dict[int, int]:
        """How often each word occurs."""
        if len(self.pieces) > REMEMBERED_PIECES:
            self.pieces.clear()
        found: dict[int, int] = {}
        for piece, times in Counter((text or "").lower().split()).items():
            words = self.pieces.get(piece)
            if words is None:
                words = [xxhash.xxh64_intdigest(word.encode()) >> 1 for word in WORDS.findall(piece)]
                self.pieces[piece] = words
            for word in words:
                found[word] = found.get(word, 0) + times
        return found


def count_words(texts: DataFrame, name: str) -> DataFrame:
    """For every row its id in the column ``name``, its number of words, and distinct ``words`` with their ``times``."""
    ddl = f"{name} long, length long, words array<long>, times array<int>"
    schema = arrow_schema(ddl)

    def run(batches):
        counter = WordCounter()
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                counts = [counter.count(text) for text in part.column("text").to_pylist()]
                words, times = [list(c) for c in counts], [list(c.values()) for c in counts]
                yield record_batch(schema, [part.column(name).to_pylist(), [sum(n) for n in times], words, times])

    return texts.select(name, "text").mapInArrow(run, ddl)


def flat(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of all lists in a column, and the borders between the lists."""
    lists = column.combine_chunks()
    if isinstance(lists, pa.ChunkedArray):
        lists = pa.concat_arrays(lists.chunks) if lists.num_chunks else pa.array([], column.type)
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    return lists.flatten().to_numpy(zero_copy_only=False), np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size says, one range after another."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def leading_words(borders: np.ndarray, words: np.ndarray, times: np.ndarray, n_words: int) -> np.ndarray:
    """The word that each text repeats most, of several the most frequent one; ``n_words`` for a text without words."""
    leading = np.full(len(borders) - 1, n_words)
    filled = np.flatnonzero(np.diff(borders))
    if len(filled):
        leading[filled] = n_words - np.maximum.reduceat(times * (n_words + 1) + n_words - words, borders[filled]) % (n_words + 1)
    return leading


@dataclass
class Queries:
    """A block of queries, those that lean on the same word together.

    Words are numbered from the most frequent one on; the first ``common`` are common.

    ``least`` is the score that a document must reach for each query.
    """

    ids: list[int | None]
    borders: np.ndarray
    words: np.ndarray
    weights: np.ndarray
    hashes: np.ndarray
    numbers: np.ndarray
    common: int
    least: np.ndarray


def gather_queries(asked: DataFrame, frequencies: DataFrame, n_docs: int) -> Queries:
    """Bring a block of counted queries to the driver, its words weighted by how few documents hold them."""
    table = asked.select("query_id", "words", "times").toArrow()
    words, borders = flat(table.column("words"))
    hashes, places = np.unique(words, return_inverse=True)
    known = asked.select(F.explode("words").alias("word")).distinct().join(frequencies, "word").toArrow()
    held = np.zeros(len(hashes))
    held[np.searchsorted(hashes, known.column("word").to_numpy())] = known.column("count").to_numpy()
    order = np.argsort(-held, kind="stable")
    numbers = np.empty(len(hashes), np.int64)
    numbers[order] = np.arange(len(hashes))
    times = flat(table.column("times"))[0].astype(np.int64)
    weights = np.log(1 + (n_docs - held + 0.5) / (held + 0.5))[places] * times
    common = min(MOST_COMMON, int((held > COMMON_SHARE * n_docs).sum()))
    placed = np.argsort(leading_words(borders, numbers[places], times, len(hashes)), kind="stable")
    sizes = np.diff(borders)[placed]
    at = ranges(borders[placed], sizes)
    ids = table.column("query_id").take(pa.array(placed)).to_pylist()
    borders = np.concatenate([[0], np.cumsum(sizes)])
    return Queries(ids, borders, numbers[places][at], weights[at], hashes, numbers, common, np.zeros(len(ids)))


class Shard:
    """Inverted index of the words that some documents share with a block of queries.

    It holds what each word adds to a document's score per weight, and the most
    that each common word adds in every block of documents.
    """

    def __init__(self, docs: pa.Table, queries: Queries, mean_words: float) -> None:
        self.queries = queries
        hashes, borders = flat(docs.column("words"))
        # Each distinct word is looked up once.
        own, places = np.unique(hashes, return_inverse=True)
        found = np.minimum(np.searchsorted(queries.hashes, own), len(queries.hashes) - 1)
        word = np.where(queries.hashes[found] == own, queries.numbers[found], -1)[places]
        shared = np.flatnonzero(word >= 0)
        doc = np.repeat(np.arange(len(docs)), np.diff(borders))[shared]
        word, times = word[shared], flat(docs.column("times"))[0][shared].astype(np.int64)
        # Documents with the same most frequent word, which often are of one language, stand together.
        leading = leading_words(np.searchsorted(doc, np.arange(len(docs) + 1)), word, times, len(queries.hashes))
        lengths = docs.column("length").to_numpy()
        placed = np.lexsort((lengths, leading))
        self.ids = docs.column("doc_id").to_numpy()[placed]
        doc = np.argsort(placed)[doc]
        # In one order of words, equal texts get equal sums.
        order = np.argsort(doc * len(queries.hashes) + word)
        doc, self.words, times = doc[order], word[order], times[order]
        length = lengths[placed][doc] / mean_words
        self.gains = times * (K1 + 1) / (times + K1 * (1 - B + B * length))
        self.borders = np.searchsorted(doc, np.arange(len(docs) + 1))

        common = self.words < queries.common
        self.common = np.zeros((queries.common, len(docs)), np.float32)
        self.common[self.words[common], doc[common]] = self.gains[common]
        self.blocks = np.arange(0, len(docs), BLOCK_DOCS)
        self.peaks = np.maximum.reduceat(self.common, self.blocks, axis=1)
        rare = np.flatnonzero(~common)
        rare = rare[np.argsort(self.words[rare], kind="stable")]
        self.rare_docs, self.rare_gains = doc[rare], self.gains[rare].astype(np.float32)
        counts = np.bincount(self.words[rare], minlength=len(queries.hashes))
        self.rare_borders = np.concatenate([[0], np.cumsum(counts)])

    def rare_scores(self, first: int, last: int) -> np.ndarray:
        """What rare words add to the score of each document, one row for each query from ``first`` to before ``last``."""
        borders = self.queries.borders[first : last + 1]
        row = np.repeat(np.arange(last - first), np.diff(borders))
        word = self.queries.words[borders[0] : borders[-1]]
        weight = self.queries.weights[borders[0] : borders[-1]].astype(np.float32)
        scores = np.zeros((last - first, len(self.ids)), np.float32)
        cells = scores.reshape(-1)
        starts, sizes = self.rare_borders[word], self.rare_borders[word + 1] - self.rare_borders[word]
        found = np.flatnonzero(sizes)
        steps = np.cumsum(sizes[found]) // ENTRIES_AT_ONCE
        for some in np.split(found, np.flatnonzero(np.diff(steps)) + 1):
            at, n = ranges(starts[some], sizes[some]), sizes[some]
            cell = np.repeat(row[some] * len(self.ids), n) + self.rare_docs[at]
            np.add.at(cells, cell, np.repeat(weight[some], n) * self.rare_gains[at])
        return scores

    def common_weights(self, first: int, last: int) -> np.ndarray:
        """Weights of the common words, one row for each query from ``first`` to before ``last``."""
        borders = self.queries.borders[first : last + 1]
        row = np.repeat(np.arange(last - first), np.diff(borders))
        word = self.queries.words[borders[0] : borders[-1]]
        common = word < self.queries.common
        asked = np.zeros((last - first, self.queries.common), np.float32)
        asked[row[common], word[common]] = self.queries.weights[borders[0] : borders[-1]][common]
        return asked

    def rough_scores(self, first: int, last: int, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores in single precision, one row for each query from ``first`` to before ``last``, and the blocks opened.

        Blocks where no document can reach the query's ``least`` score are
        skipped; the scores of their documents may lack the common words.
        """
        scores, asked = self.rare_scores(first, last), self.common_weights(first, last)
        bounds = asked @ self.peaks + np.maximum.reduceat(scores, self.blocks, axis=1)
        opened = bounds >= least[:, None]
        used = np.flatnonzero(asked.any(axis=0))
        common = self.common
        if 2 * len(used) < len(common):
            asked, common = asked[:, used], common[used]
        share = opened.mean(axis=0)
        # Picking queries costs more than scoring all where most need it.  Such blocks often follow one another.
        runs = np.flatnonzero(np.diff(np.concatenate([[False], share > 0.5, [False]])))
        for start, end in runs.reshape(-1, 2) * BLOCK_DOCS:
            scores[:, start:end] += asked @ common[:, start:end]
        for block in np.flatnonzero((share > 0) & (share <= 0.5)):
            docs, rows = slice(self.blocks[block], self.blocks[block] + BLOCK_DOCS), np.flatnonzero(opened[:, block])
            scores[rows, docs] += asked[rows] @ common[:, docs]
        return scores, opened

    def exact_scores(self, weights: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Scores of some documents for a query that gives each word its weight."""
        sizes = self.borders[docs + 1] - self.borders[docs]
        at = ranges(self.borders[docs], sizes)
        return np.bincount(np.repeat(np.arange(len(docs)), sizes), weights[self.words[at]] * self.gains[at], len(docs))

    def search(self, k: int, best: list[list[tuple[float, int]]]) -> None:
        """Bring the ``k`` best (-score, id) of each query up to date with the documents of this shard."""
        borders = self.queries.borders
        weights = np.zeros(len(self.queries.hashes))
        for first in range(0, len(best), QUERIES_AT_ONCE):
            last = min(first + QUERIES_AT_ONCE, len(best))
            # Every term that is added may cost a rounding error, on either side of a comparison.
            room = 1 - (np.diff(borders[first : last + 1]) + 8) * 2.0**-22
            own_least = np.array([-found[-1][0] if len(found) == k else 0.0 for found in best[first:last]])
            least = np.maximum(own_least, self.queries.least[first:last]) * room
            rough, _ = self.rough_scores(first, last, least)
            highest = rough.max(axis=1)
            for i in np.flatnonzero((highest >= least) & (highest > 0)):
                scores = rough[i]
                if not least[i] and len(scores) > k:
                    least[i] = np.partition(scores, -k)[-k] * room[i]
                docs = np.flatnonzero((scores >= least[i]) & (scores > 0))
                own = slice(borders[first + i], borders[first + i + 1])
                weights[self.queries.words[own]] = self.queries.weights[own]
                exact = self.exact_scores(weights, docs)
                weights[self.queries.words[own]] = 0
                chosen = np.lexsort((self.ids[docs], -exact))[:k]
                found = zip((-exact[chosen]).tolist(), self.ids[docs[chosen]].tolist(), strict=True)
                best[first + i] = sorted([*best[first + i], *found])[:k]


def search_block(counted: DataFrame, queries: Queries, mean_words: float, k: int, path: str) -> None:
    """Add to the table at ``path`` the ``k`` best documents that each task finds for each query."""
    shared = counted.sparkSession.sparkContext.broadcast(queries)
    schema = arrow_schema(FOUND)

    def run(batches):
        queries = shared.value
        best: list[list[tuple[float, int]]] = [[] for _ in queries.ids]
        waiting: list[pa.RecordBatch] = []
        docs = words = 0
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                waiting.append(batch.slice(at, SLICE_ROWS))
                docs += waiting[-1].num_rows
                words += len(waiting[-1].column("words").flatten())
                if docs >= SHARD_DOCS or words >= SHARD_WORDS:
                    Shard(pa.Table.from_batches(waiting), queries, mean_words).search(k, best)
                    waiting, docs, words = [], 0, 0
        if waiting:
            Shard(pa.Table.from_batches(waiting), queries, mean_words).search(k, best)
        rows = [(name, doc_id, -score) for name, found in zip(queries.ids, best, strict=True) for score, doc_id in found]
        yield record_batch(schema, list(zip(*rows, strict=True)) or [[], [], []])

    counted.mapInArrow(run, FOUND).write.mode("append").parquet(path)
    shared.destroy()


def scores_to_beat(spark: SparkSession, path: str, queries: Queries, k: int) -> np.ndarray:
    """The ``k``-th best score found so far for each query, 0 where fewer documents are known."""
    found = spark.read.schema(FOUND).parquet(path)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"))
    last = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") == k)
    reached = {row["query_id"]: row["score"] for row in last.select("query_id", "score").toLocalIterator()}
    return np.array([reached.get(name, 0.0) for name in queries.ids])


def search_texts(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best rows of (doc_id, text) for each of the queries (query_id, text) by BM25.

    Words are runs of letters, digits and underscores in lower case; a word that
    a query repeats counts as often.  Returned are ``query_id``, ``rank`` from 1,
    ``doc_id`` and ``score``, of equal scores the smaller ``doc_id`` first.
    Texts without any word of the query are not listed, so null and empty ones
    never are.  Repeated rows of ``docs`` are each a result, and rows without
    ``doc_id`` only count in the statistics; of repeated queries, the last by
    text counts.
    """
    counted = written(count_words(docs, "doc_id"), "search")
    last = queries.groupBy("query_id").agg(F.max("text").alias("text"))
    asked = written(count_words(last, "query_id").where(F.size("words") > 0), "search")
    frequencies = written(counted.select(F.explode("words").alias("word")).groupBy("word").count(), "search")
    n_docs, n_words = counted.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    n_queries, n_asked = asked.agg(F.count("*"), F.coalesce(F.sum(F.size("words")), F.lit(0))).first()

    spark = docs.sparkSession
    waves = 0
    while n_docs >= WAVE_DOCS * WAVE_GROWTH ** (waves + 1):
        waves += 1
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(WAVE_GROWTH**waves))
    usable = counted.where(F.col("doc_id").isNotNull())
    blocks = max(-(-n_queries // BLOCK_QUERIES), -(-n_asked // BLOCK_WORDS))
    mean_words = max(n_words / max(1, n_docs), 1e-9)
    paths: list[str] = []
    for block in range(blocks):
        some = asked.where(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == block)
        gathered = gather_queries(some, frequencies, n_docs)
        if not gathered.ids:
            continue
        paths.append(run_dir(spark, "search"))
        for wave in range(waves + 1):
            if wave:
                gathered.least = scores_to_beat(spark, paths[-1], gathered, k)
            start = WAVE_GROWTH ** (wave - 1) if wave else 0
            docs_of_wave = usable.where((slot >= start) & (slot < WAVE_GROWTH**wave))
            # Small shards would cost as much as full ones.
            tasks = max(1, n_docs * (WAVE_GROWTH**wave - start) // WAVE_GROWTH**waves // SHARD_DOCS)
            search_block(docs_of_wave.coalesce(tasks), gathered, mean_words, k, paths[-1])
    found = spark.read.schema(FOUND).parquet(*paths) if paths else spark.createDataFrame([], FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "doc_id", "score")
