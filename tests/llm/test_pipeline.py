"""The stages of the corpus pipeline, one by one on odd rows and all together."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline
from corpus_pipeline import STAGES, distinct_documents, known_language, mixed_sources, tokens, without_repeated_passages

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


@pytest.fixture(scope="module")
def corpus(spark, docs):
    """Odd texts with the columns of documents, some in two made-up languages."""
    rows = [(r["doc_id"], r["text"], None, r["source"], len(r["text"] or "")) for r in docs.collect()]
    rows += [(1000 + i, f"tomake lusika {'veno ' * (i % 5)}{i}", "aa", "s9", 20) for i in range(20)]
    rows += [(2000 + i, f"dwrch ffynn {'llyg ' * (i % 5)}{i}", "bb", None, 20) for i in range(20)]
    rows += [(None, "tomake lusika alone", "aa", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")


def test_languages_drop_only_texts_without_letters(spark, corpus):
    kept = known_language(spark, corpus, "")
    assert kept.columns == COLUMNS
    lettered = [r["text"] for r in corpus.collect() if r["text"] and any(c.isalpha() for c in r["text"])]
    assert sorted(r["text"] for r in kept.collect()) == sorted(lettered)
    unlabelled = corpus.where("lang is null")
    assert known_language(spark, unlabelled, "").count() == unlabelled.count()


def test_stages_keep_columns_and_take_empty_tables(spark, corpus):
    none = corpus.where("false")
    for name, stage in STAGES[:3]:
        empty = stage(spark, none, "")
        assert empty.columns == COLUMNS and empty.count() == 0, name
    assert tokens(spark, mixed_sources(spark, none, ""), "").count() == 0


def test_near_duplicates_and_passages(spark, corpus):
    once = distinct_documents(spark, corpus, "")
    texts = [r["text"] for r in once.collect()]
    assert len(texts) == len(set(texts)) and once.columns == COLUMNS
    cut = without_repeated_passages(spark, corpus, "")
    assert cut.count() == corpus.count()
    assert all(r["n_chars"] == (None if r["text"] is None else len(r["text"])) for r in cut.collect())


def test_mixture_is_in_order_of_slots(spark, tmp_path):
    rows = [(i, "w " * (5 + i % 7), "big" if i % 10 else f"small{i % 3}") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixed_sources(spark, docs, str(tmp_path)).collect()
    assert [row["slot"] for row in mixed] == sorted(row["slot"] for row in mixed)
    assert {row["source"] for row in mixed[:400]} == {"big", "small0", "small1", "small2"}


def test_all_stages(spark, corpus, work):
    corpus.write.parquet(f"{work}/documents.parquet")
    made = corpus_pipeline.run(spark, work)
    assert made.columns == ["doc_id", "lang", "source", "n_tokens", "token_ids", "slot"]
    rows = made.collect()
    assert all(r["n_tokens"] == len(np.frombuffer(r["token_ids"], "<u4")) for r in rows)
    assert {r["lang"] for r in rows} == {"aa", "bb"} and 0 < len({r["doc_id"] for r in rows}) <= corpus.count()
