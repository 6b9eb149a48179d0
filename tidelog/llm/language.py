"""Language identification by known words, with character n-grams for unseen ones.

A word that the training texts hold is scored by its log frequency in each
language.  Any other word falls back to its longest known character n-grams:
first those of ``MAX_GRAM`` characters, then shorter ones, down to single letters.
"""

from __future__ import annotations

from array import array
from collections import Counter, defaultdict
from dataclasses import dataclass
from math import log

import numpy as np
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidelog.llm.rows import add_columns, arrow_schema, record_batch
from tidelog.operators.hints import broadcast_if_small

LETTERS = regex.compile(r"\p{L}+")
MAX_GRAM = 5
UNKNOWN = "und"

#: Unseen words whose scores a task remembers before it starts afresh.
REMEMBERED_WORDS = 200_000


@dataclass
class LanguageModel:
    """Log frequencies of words and character n-grams, one value per language."""

    languages: list[str]
    words: dict[str, int]
    word_scores: np.ndarray
    grams: dict[str, int]
    gram_scores: np.ndarray


def grams_of(word: str, size: int) -> list[str]:
    """Character n-grams of a word with its edges marked."""
    marked = f"<{word}>" if size > 1 else word
    return [marked[i : i + size] for i in range(len(marked) - size + 1)]


def count_words(labelled: DataFrame) -> DataFrame:
    """Occurrences of every lower-cased word in each language of (text, lang)."""
    ddl = "lang string, word string, n long"
    schema = arrow_schema(ddl)

    def run(batches):
        for batch in batches:
            counts: dict[str, Counter] = defaultdict(Counter)
            for text, lang in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                counts[lang].update(LETTERS.findall((text or "").lower()))
            rows = [(lang, word, n) for lang, found in counts.items() for word, n in found.items()]
            yield record_batch(schema, list(zip(*rows, strict=True)) or [[], [], []])

    return labelled.select("text", "lang").mapInArrow(run, ddl).groupBy("lang", "word").agg(F.sum("n").alias("n"))


def fit_languages(labelled: DataFrame, docs_per_language: int = 1_000) -> LanguageModel:
    """Learn a model from (doc_id, text, lang); rows without an id or a language are left out.

    Fitting uses at most ``docs_per_language`` documents of each language,
    those with the smallest hash of ``doc_id``, and all their words.  A table
    without any labelled row gives a model that knows no language.
    """
    known = labelled.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", "lang")
    # Twice as many as wanted pass by their hash alone, so that few rows are left to rank.
    part = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    sizes = broadcast_if_small(known.groupBy("lang").agg(F.count(F.lit(1)).alias("labelled")))
    likely = known.join(sizes, "lang").where(part * F.col("labelled") <= 2_000_000 * docs_per_language)
    order = Window.partitionBy("lang").orderBy(part, "doc_id")
    chosen = likely.withColumn("place", F.row_number().over(order)).where(F.col("place") <= docs_per_language)
    ids = F.broadcast(chosen.select("doc_id").distinct())
    texts = labelled.select("doc_id", "text", "lang").join(ids, "doc_id", "left_semi")
    return build_model(count_words(texts.where(F.col("lang").isNotNull())).toArrow().sort_by("word").to_pylist())


def build_model(rows: list[dict]) -> LanguageModel:
    """The model of counted words: dictionaries with lang, word and n."""
    languages = sorted({row["lang"] for row in rows})
    place = {lang: i for i, lang in enumerate(languages)}
    words = {word: i for i, word in enumerate(sorted({row["word"] for row in rows}))}
    counts = np.zeros((len(words), len(languages)))
    grams: dict[str, int] = {}
    seen, lengths = array("l"), array("l")
    for row in rows:
        counts[words[row["word"]], place[row["lang"]]] += row["n"]
        before = len(seen)
        for size in range(1, MAX_GRAM + 1):
            seen.extend([grams.setdefault(gram, len(grams)) for gram in grams_of(row["word"], size)])
        lengths.append(len(seen) - before)
    weights = np.zeros((len(grams), len(languages)))
    langs = np.repeat(np.array([place[row["lang"]] for row in rows], np.int64), lengths)
    np.add.at(weights, (np.array(seen), langs), np.repeat([1 + log(row["n"]) for row in rows], lengths))
    sizes = np.fromiter(map(len, grams), dtype=np.int64, count=len(grams))
    for size in range(1, MAX_GRAM + 1):
        inside = sizes == size
        weights[inside] = np.log((weights[inside] + 0.1) / (weights[inside].sum(0) + 1))
    return LanguageModel(languages, words, np.log((counts + 0.1) / (counts.sum(0) + 1)), grams, weights)


def backoff_scores(model: LanguageModel, word: str) -> np.ndarray:
    """Mean score of the longest known n-grams of an unseen word; zeros if none is known."""
    for size in range(MAX_GRAM, 0, -1):
        found = [model.grams[gram] for gram in grams_of(word, size) if gram in model.grams]
        if found:
            return model.gram_scores[found].mean(0)
    return np.zeros(len(model.languages))


def predict_text(model: LanguageModel, unseen: dict[str, np.ndarray], text: str | None) -> tuple[str, float]:
    """Language of one text and how clearly its words speak for it.

    The score is the mean probability that the words, each on its own, give to
    the language.  ``unseen`` remembers scores of words outside the model.
    """
    found = LETTERS.findall((text or "").lower())
    if not found or not model.languages:
        return UNKNOWN, 0.0
    known = np.fromiter(map(model.words.get, found, [-1] * len(found)), dtype=np.int64, count=len(found))
    scores = model.word_scores[known[known >= 0]]
    if len(scores) < len(found):
        rest = []
        for i in np.flatnonzero(known < 0):
            word = found[i]
            if word not in unseen:
                if len(unseen) >= REMEMBERED_WORDS:
                    unseen.clear()
                unseen[word] = backoff_scores(model, word)
            rest.append(unseen[word])
        scores = np.concatenate([scores, np.array(rest)])
    best = int(scores.sum(0).argmax())
    odds = np.exp(scores - scores.max(1, keepdims=True))
    return model.languages[best], float((odds[:, best] / odds.sum(1)).mean())


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` (0 to 1) for the whole text of every row.

    A null text or one without a letter is ``und`` with score 0; equal scores
    go to the language that sorts first.  Repeated rows are each scored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        unseen: dict[str, np.ndarray] = {}
        return lambda text: predict_text(shared.value, unseen, text)

    return add_columns(docs, F.col("text"), "lang_pred string, lang_score double", start)
