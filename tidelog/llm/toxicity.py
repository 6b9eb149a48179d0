"""Toxicity scores from averaged subword embeddings and a linear softmax.

A word is the mean of the vectors of its character n-grams and of itself, so a
misspelt word lies near the one it stands for.  A text is the mean of its
distinct words.  Vectors and softmax are trained together.  Because everything
before the softmax is a mean, each word adds a fixed amount to a text's score,
and scoring is a lookup of words.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidelog.llm.rows import add_columns

WORDS = regex.compile(r"[\p{L}\p{N}@$*]+")
BUCKETS = 1 << 17
SIZE = 4

#: Word scores that a task remembers before it starts afresh.
REMEMBERED_WORDS = 300_000


def distinct_words(text: str | None) -> list[str]:
    return sorted(set(WORDS.findall((text or "").lower())))


def subwords(word: str) -> list[int]:
    """Buckets of a word's character 3- to 5-grams, edges marked, and of the word itself."""
    marked = f"<{word}>"
    grams = [marked[i : i + size] for size in (3, 4, 5) for i in range(len(marked) - size + 1)]
    return [crc32(gram.encode()) % BUCKETS for gram in [*grams, marked]]


@dataclass
class ToxicityModel:
    """Amounts that subwords add to the log odds of a text being toxic."""

    bucket_scores: np.ndarray
    bias: float


class Mean:
    """Means of columns of a matrix, and the gradient that flows back to those columns."""

    def __init__(self, members: list[list[int]], columns: int) -> None:
        counts = np.array([len(m) for m in members])
        self.index = np.array([i for m in members for i in m], np.int32)
        self.starts = np.concatenate([[0], np.cumsum(counts)[:-1]])
        self.weight = (1 / counts).astype(np.float32)
        order = np.argsort(self.index, kind="stable")
        self.owner = np.repeat(np.arange(len(members), dtype=np.int32), counts)[order]
        self.used, self.used_starts = np.unique(self.index[order], return_index=True)
        self.columns = columns

    def forward(self, matrix: np.ndarray) -> np.ndarray:
        return np.stack([np.add.reduceat(row[self.index], self.starts) for row in matrix]) * self.weight

    def backward(self, gradient: np.ndarray) -> np.ndarray:
        out = np.zeros((len(gradient), self.columns), np.float32)
        for row, values in zip(out, gradient * self.weight, strict=True):
            row[self.used] = np.add.reduceat(values[self.owner], self.used_starts)
        return out


def train(texts: list[list[str]], labels: list[int], toxic_share: float, steps: int = 100, rate: float = 0.05) -> ToxicityModel:
    """Fit vectors and softmax to lists of distinct words with labels 0 or 1.

    ``toxic_share`` is the share of label 1 among all labelled texts; the bias
    is moved by it if the given texts hold the two labels in other shares.
    """
    seen: dict[str, int] = {}
    for words in texts:
        for word in words:
            seen[word] = seen.get(word, 0) + 1
    place = {word: i for i, word in enumerate(word for word, n in seen.items() if n > 1)}
    members = [[place[word] for word in words if word in place] for words in texts]
    target = np.array([label for label, m in zip(labels, members, strict=True) if m], np.float32)
    members = [m for m in members if m]
    if not members or target.min() == target.max():
        odds = min(max(toxic_share, 1e-3), 1 - 1e-3)
        return ToxicityModel(np.zeros(BUCKETS), float(np.log(odds / (1 - odds))))
    to_texts, to_words = Mean(members, len(place)), Mean([subwords(word) for word in place], BUCKETS)

    random = np.random.default_rng(1)
    vectors = random.normal(0, 0.1, (SIZE, BUCKETS)).astype(np.float32)
    softmax = random.normal(0, 1, (2, SIZE)).astype(np.float32)
    bias = np.zeros((2, 1), np.float32)
    state = [[np.zeros_like(p), np.zeros_like(p)] for p in (vectors, softmax, bias)]
    wanted = np.stack([1 - target, target])
    balance = (wanted / wanted.sum(1, keepdims=True) / 2).sum(0)
    scale = np.float32(np.mean([len(m) for m in members]))
    for step in range(1, steps + 1):
        means = to_texts.forward(to_words.forward(vectors)) * scale
        logits = softmax @ means + bias
        odds = np.exp(logits - logits.max(0))
        error = (odds / odds.sum(0) - wanted) * balance
        back = to_words.backward(to_texts.backward(softmax.T @ error * scale))
        gradients = (back + 1e-6 * vectors, error @ means.T + 1e-4 * softmax, error.sum(1, keepdims=True))
        for value, gradient, (first, second) in zip((vectors, softmax, bias), gradients, state, strict=True):
            first += 0.1 * (gradient - first)
            second += 0.01 * (gradient**2 - second)
            value -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    prior = min(max(toxic_share, 1e-3), 1 - 1e-3)
    log_odds = (softmax[1] - softmax[0]) @ vectors * scale
    return ToxicityModel(log_odds.astype(np.float64), float(bias[1, 0] - bias[0, 0] + np.log(prior / (1 - prior))))


def fit_toxicity(docs: DataFrame, labels: DataFrame, texts_per_label: int = 2_000) -> ToxicityModel:
    """Learn from (doc_id, text) and (doc_id, toxic); labels other than 0 and 1 are left out.

    Fitting uses at most ``texts_per_label`` texts of each label, those with
    the smallest hash of ``doc_id``.
    """
    known = docs.select("doc_id").join(labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic"), "doc_id")
    shares = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    # Twice as many as wanted pass by their hash alone, so that few rows are left to rank.
    part = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    likely = F.lit(False)
    for label, count in shares.items():
        likely |= (F.col("toxic") == label) & (part <= 2_000_000 * texts_per_label // count)
    order = Window.partitionBy("toxic").orderBy(part, "doc_id")
    ranked = known.where(likely).distinct().withColumn("place", F.row_number().over(order))
    chosen = F.broadcast(ranked.where(F.col("place") <= texts_per_label).drop("place"))
    texts = docs.select("doc_id", "text").join(chosen, "doc_id")
    words = add_columns(texts, F.col("text"), "words array<string>", lambda: lambda text: (distinct_words(text),))
    rows = words.select("doc_id", "words", "toxic").toArrow().sort_by("doc_id")
    share = shares.get(1, 0) / max(1, sum(shares.values()))
    return train(rows.column("words").to_pylist(), rows.column("toxic").to_pylist(), share)


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``is_toxic`` (0 or 1) for the whole text of every row.

    A text without words, empty or null, gets the score of a text about which
    nothing is known.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        scores = shared.value.bucket_scores.tolist()
        remembered: dict[str, float] = {}

        def each(text):
            words = distinct_words(text)
            if len(remembered) > REMEMBERED_WORDS:
                remembered.clear()
            total = 0.0
            for word in words:
                score = remembered.get(word)
                if score is None:
                    parts = subwords(word)
                    score = remembered[word] = sum([scores[part] for part in parts]) / len(parts)
                total += score
            odds = shared.value.bias + total / max(1, len(words))
            return (float(1 / (1 + np.exp(-odds))),)

        return each

    scored = add_columns(docs, F.col("text"), "toxicity double", start)
    return scored.withColumn("is_toxic", (F.col("toxicity") >= threshold).cast("int"))
