"""Language-model scores of texts from the lattice of all ways to cut them into subwords.

The subwords are those of an existing vocabulary.  Their probabilities come from
how often each one occurs in the training texts.  The probability of a word is
the sum over all its segmentations, found by a forward recursion over its
characters in log space.  Subwords do not cross white space, so the probability
of a text is the product over its words and its end.

The counts of words grow with the corpus and are never held in one place.
Documents are read in chunks.  Within a chunk words are numbered, and texts become
lists of these numbers.  The distinct words are counted, looked up in a shuffle,
and their scores are handed back to the chunk by number.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from math import exp, log, log10
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.llm.rows import SLICE_ROWS, arrow_schema, record_batch, utf8, written

#: Bytes of text after which a chunk ends with its current text.
CHUNK_BYTES = 48 << 20

#: Marks the end of a text among the counted words; no word holds a space.
END = " "

#: Marks the start of a word in the vocabulary.
WORD_START = "▁"


@dataclass
class Subwords:
    """Log probabilities of the vocabulary's pieces, of unlisted bytes and of the end of a text."""

    pieces: dict[str, float]
    unlisted_byte: float
    end: float
    longest: int


def split_words(text: bytes | None) -> list[str]:
    """Words between ASCII white space, with A-Z in lower case."""
    return b" ".join((text or b"").lower().split()).decode("utf-8", "replace").split(" ") if text and text.strip() else []


def count_pieces(words: DataFrame, vocabulary: bytes) -> dict[str, int]:
    """How often the vocabulary's usual segmentation uses each piece in (word, n)."""
    ddl = "piece string, n long"
    schema = arrow_schema(ddl)

    def run(batches):
        encoder = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
        counts: Counter = Counter()
        for batch in batches:
            found, times = (column.to_pylist() for column in batch.columns)
            for pieces, n in zip(encoder.encode(found, num_threads=1), times, strict=True):
                for piece in pieces:
                    counts[piece] += n
        yield record_batch(schema, [[encoder.id_to_piece(i) for i in counts], list(counts.values())])

    rows = words.select("word", "n").mapInArrow(run, ddl).groupBy("piece").agg(F.sum("n").alias("n")).collect()
    return {row["piece"]: row["n"] for row in rows}


def weigh_pieces(vocabulary: bytes, counts: dict[str, int], texts: int) -> Subwords:
    """Probabilities of pieces from their counts plus one, so that none is impossible."""
    encoder = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
    listed = [i for i in range(encoder.get_piece_size()) if not encoder.is_control(i) and not encoder.is_unknown(i)]
    weights = {encoder.id_to_piece(i): 1 + counts.get(encoder.id_to_piece(i), 0) for i in listed}
    total = log(sum(weights.values()) + texts + 1)
    in_bytes = [weights.pop(encoder.id_to_piece(i)) for i in listed if encoder.is_byte(i)]
    byte = log(max(1, sum(in_bytes)) / 256) - total
    return Subwords(
        {piece: log(n) - total for piece, n in weights.items()}, byte, log(texts + 1) - total, max(map(len, weights))
    )


class WordLattice:
    """Likelihood of words one after another; what a word shares with the start of the last one is kept."""

    def __init__(self, subwords: Subwords) -> None:
        self.subwords = subwords
        self.last = ""
        self.forward = [0.0]

    def likelihood(self, word: str) -> float:
        """Natural log of the summed probability of all segmentations of one word."""
        marked = WORD_START + word
        pieces, longest, forward = self.subwords.pieces, self.subwords.longest, self.forward
        shared = len(commonprefix((marked, self.last)))
        del forward[shared + 1 :]
        for end in range(shared + 1, len(marked) + 1):
            paths = []
            for start in range(max(0, end - longest), end):
                score = pieces.get(marked[start:end])
                if score is not None:
                    paths.append(forward[start] + score)
            if not paths:
                paths.append(forward[end - 1] + len(marked[end - 1].encode()) * self.subwords.unlisted_byte)
            best = max(paths)
            forward.append(best + log(sum([exp(path - best) for path in paths])) if len(paths) > 1 else best)
        self.last = marked
        return forward[-1]


class Chunk:
    """Texts as lists of word numbers, with how often the training texts among them hold each word."""

    def __init__(self) -> None:
        self.numbers: defaultdict[str, int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        self.doc_ids: list[int] = []
        self.texts: list[np.ndarray] = []
        self.training: list[bool] = []
        self.size = 0

    def add(self, doc_id: int, text: bytes | None, training: bool) -> None:
        words = [*split_words(text), END]
        self.texts.append(np.fromiter(map(self.numbers.__getitem__, words), np.int32, len(words)))
        self.doc_ids.append(doc_id)
        self.training.append(training)
        self.size += len(text or b"")

    def rows(self, chunk: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        """One row for each word, then one for each text."""
        learned = [text for text, training in zip(self.texts, self.training, strict=True) if training]
        counts = np.bincount(np.concatenate([np.zeros(0, np.int32), *learned]), minlength=len(self.numbers))
        words = {"number": np.arange(len(counts), dtype=np.int32), "word": list(self.numbers), "n": counts}
        parts = [(len(counts), words)]
        for at in range(0, len(self.texts), SLICE_ROWS):
            texts = self.texts[at : at + SLICE_ROWS]
            parts.append((len(texts), {"doc_id": self.doc_ids[at : at + SLICE_ROWS], "numbers": [text.tobytes() for text in texts]}))
        for size, part in parts:
            part["chunk"] = np.full(size, chunk)
            columns = [pa.array(part[f.name], f.type) if f.name in part else pa.nulls(size, f.type) for f in schema]
            yield pa.RecordBatch.from_arrays(columns, schema=schema)


def number_words(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Turn (doc_id, text, training) into the rows of chunks; chunks are numbered apart in every task."""
    number, chunk = TaskContext.get().partitionId() << 32, Chunk()
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE_ROWS):
            for row in zip(*[column.to_pylist() for column in batch.slice(at, SLICE_ROWS).columns], strict=True):
                chunk.add(*row)
                if chunk.size >= CHUNK_BYTES:
                    yield from chunk.rows(number, schema)
                    number, chunk = number + 1, Chunk()
    if chunk.texts:
        yield from chunk.rows(number, schema)


def score_texts(docs: DataFrame, training: Column, vocabulary: bytes) -> DataFrame:
    """Score every whole text with a model learned from the rows for which ``training`` is true.

    A-Z are lower-cased and words are separated by white space; each text has
    one end beside its words.  Returned are ``doc_id`` and

    - ``n_tokens``: words and end; ``n_known``: those that the training texts hold;
    - ``train_tokens``: all tokens of the training texts;
    - ``base_score``: log10 probability by counts of whole words plus one;
    - ``score``: log10 probability by the subword lattice.

    Null and empty texts consist of an end.  Without training texts all counts are 0.
    """
    ddl = "chunk long, number int, word string, n long, doc_id long, numbers binary"
    schema = arrow_schema(ddl)
    texts = docs.select("doc_id", utf8("text"), F.coalesce(training, F.lit(False)))
    numbered = written(texts.mapInArrow(lambda batches: number_words(batches, schema), ddl), "likelihood")
    counted = numbered.where(F.col("word").isNotNull())
    totals = written(counted.groupBy("word").agg(F.sum("n").alias("n")), "likelihood")
    ends = totals.where(F.col("word") == END).agg(F.sum("n")).first()[0] or 0
    pieces = count_pieces(totals.where((F.col("word") != END) & (F.col("n") > 0)), vocabulary)
    shared = docs.sparkSession.sparkContext.broadcast(weigh_pieces(vocabulary, pieces, ends))

    total_ddl = "word string, total long, lattice double"
    total_schema = arrow_schema(total_ddl)

    def weigh(batches):
        lattice = WordLattice(shared.value)
        for batch in batches:
            scores = [shared.value.end if w == END else lattice.likelihood(w) for w in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], schema=total_schema)

    # In order, neighbouring words share their beginnings.
    in_order = totals.withColumnRenamed("n", "total").sortWithinPartitions("word")
    weighed = written(in_order.mapInArrow(weigh, total_ddl), "likelihood")
    all_tokens, distinct = weighed.agg(F.coalesce(F.sum("total"), F.lit(0)), F.count_if(F.col("total") > 0)).first()
    looked_up = counted.select("chunk", "number", "word").join(weighed, "word").drop("word")

    score_ddl = "doc_id long, n_tokens long, n_known long, counts_log double, lattice double"
    score_schema = arrow_schema(score_ddl)

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        order = np.argsort(right.column("number").to_numpy())
        times, lattice = right.column("total").to_numpy()[order], right.column("lattice").to_numpy()[order] / log(10)
        counts, known = np.log10(times + 1), times > 0
        rows = []
        for doc_id, numbers in zip(left.column("doc_id").to_pylist(), left.column("numbers").to_pylist(), strict=True):
            at = np.frombuffer(numbers, np.int32)
            rows.append((doc_id, len(at), int(known[at].sum()), float(counts[at].sum()), float(lattice[at].sum())))
        return pa.Table.from_batches([record_batch(score_schema, list(zip(*rows, strict=True)) or [[]] * 5)])

    coded = numbered.where(F.col("numbers").isNotNull()).select(F.col("chunk").alias("owner"), "doc_id", "numbers")
    scored = coded.groupBy("owner").cogroup(looked_up.groupBy("chunk")).applyInArrow(score, score_ddl)
    return scored.select(
        "doc_id",
        "n_tokens",
        "n_known",
        F.lit(all_tokens).cast("long").alias("train_tokens"),
        (F.col("counts_log") - F.col("n_tokens") * log10(all_tokens + distinct + 1)).alias("base_score"),
        F.col("lattice").alias("score"),
    )
