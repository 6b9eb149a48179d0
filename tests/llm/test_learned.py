"""Operators that learn: accuracy on texts that they have not seen, and sums worked out plainly."""

import os
import random
from collections import Counter
from math import exp, log10

import pytest
import sentencepiece
from pyspark.sql import functions as F

from tidelog.llm.language import fit_languages, predict_languages
from tidelog.llm.likelihood import WORD_START, WordLattice, score_texts, weigh_pieces
from tidelog.llm.toxicity import fit_toxicity, score_toxicity

#: Made-up languages: each joins syllables of its own.
SYLLABLES = {"xa": ["ka", "to", "ri", "me"], "xb": ["bro", "sch", "ent", "ung"], "xc": ["que", "llo", "cion", "as"]}


def text_in(rnd, lang, words):
    return " ".join("".join(rnd.choices(SYLLABLES[lang], k=rnd.randrange(1, 5))) for _ in range(words))


def test_languages_of_unseen_texts(spark, docs, no_docs):
    rnd = random.Random(1)
    rows = [(i, text_in(rnd, lang, 8), lang) for i, lang in enumerate(list(SYLLABLES) * 60)]
    made = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_languages(made.where("doc_id < 120").union(spark.createDataFrame([(999, "tokame", None)], made.schema)))
    assert model.languages == sorted(SYLLABLES)
    found = predict_languages(made.where("doc_id >= 120"), model).collect()
    assert sum(row["lang"] == row["lang_pred"] for row in found) >= 0.98 * len(found)
    for row in predict_languages(docs, model).collect():
        assert (row["lang_pred"] == "und") == (not any(c.isalpha() for c in row["text"] or ""))
        assert 0 <= row["lang_score"] <= 1
    nothing = fit_languages(made.where("false"))
    assert {row["lang_pred"] for row in predict_languages(docs, nothing).collect()} == {"und"}
    assert predict_languages(no_docs, model).count() == 0


def test_toxicity_of_unseen_texts_and_spellings(spark, docs):
    rnd = random.Random(2)
    # Invented insults stand for real ones.
    bad = ["snorkwit", "blargface", "zorpbrain"]
    rows = []
    for i in range(600):
        words = text_in(rnd, rnd.choice(list(SYLLABLES)), 40).split()
        if i % 3 == 0:
            for _ in range(3):
                words[rnd.randrange(40)] = rnd.choice(bad)
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    made = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(made.where("doc_id < 400"), made)
    found = score_toxicity(made.where("doc_id >= 400"), model).collect()
    assert sum(row["toxic"] == row["is_toxic"] for row in found) >= 0.95 * len(found)
    misspelt = spark.createDataFrame([(1, "toka snorkwitt rime"), (2, "toka rimeto rime")], "doc_id long, text string")
    scores = {row["doc_id"]: row["toxicity"] for row in score_toxicity(misspelt, model).collect()}
    assert scores[1] > scores[2]
    assert all(0 <= row["toxicity"] <= 1 for row in score_toxicity(docs, model).collect())
    assert all(row["is_toxic"] == 0 for row in score_toxicity(docs, fit_toxicity(made, made.where("toxic = 0"))).collect())


@pytest.fixture(scope="module")
def vocabulary() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def test_word_is_the_sum_of_its_segmentations(vocabulary):
    subwords = weigh_pieces(vocabulary, {"▁the": 50, "re": 9, "▁": 3}, 10)

    def total(rest):
        ways = [(n, subwords.pieces[rest[:n]]) for n in range(1, len(rest) + 1) if rest[:n] in subwords.pieces]
        return sum(exp(score) * total(rest[n:]) for n, score in ways) if rest else 1.0

    lattice = WordLattice(subwords)
    for word in ("there", "therein", "the", "the", "a", "unthinkable", "unthinking"):
        assert exp(lattice.likelihood(word)) == pytest.approx(total(WORD_START + word))
    assert lattice.likelihood("\U00012345") < lattice.likelihood("a")


def test_counts_of_whole_words(docs, no_docs, vocabulary):
    rows = docs.collect()
    tokens = [[*(row["text"] or "").encode().lower().split(), None] for row in rows]
    counts = Counter(t for row, found in zip(rows, tokens, strict=True) if row["doc_id"] % 3 for t in found)
    n, v = sum(counts.values()), len(counts)
    wanted = {
        row["doc_id"]: (len(found), sum(counts[t] > 0 for t in found), n, sum(log10((counts[t] + 1) / (n + v + 1)) for t in found))
        for row, found in zip(rows, tokens, strict=True)
    }
    scored = score_texts(docs, F.col("doc_id") % 3 != 0, vocabulary).collect()
    assert len(scored) == len(rows)
    for row in scored:
        assert tuple(row[1:4]) == wanted[row["doc_id"]][:3]
        assert row["base_score"] == pytest.approx(wanted[row["doc_id"]][3])
        assert row["score"] < 0
    assert score_texts(no_docs, F.lit(True), vocabulary).count() == 0
    assert {row["train_tokens"] for row in score_texts(docs, F.lit(False), vocabulary).collect()} == {0}


def test_vocabulary_has_the_word_start(vocabulary):
    assert sentencepiece.SentencePieceProcessor(model_proto=vocabulary).encode("a", out_type=str)[0].startswith(WORD_START)
