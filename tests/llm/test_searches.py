import random
import re
from collections import Counter
from math import log

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidelog.llm import neighbours, search
from tidelog.llm.neighbours import nearest_neighbours, usable_vectors
from tidelog.llm.queries import similar_texts
from tidelog.llm.search import search_texts


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors of different lengths; many are equal, and the last ones are unusable."""
    rnd = np.random.default_rng(4)
    rows = [(i, (rnd.normal(size=8) * rnd.uniform(0.5, 2)).astype(np.float32).tolist()) for i in range(700)]
    rows += [(i, rows[5][1]) for i in range(700, 760)]
    return [*rows, (800, None), (801, [0.0] * 8), (802, [1.0] * 7 + [None]), (803, [float("nan")] * 8), (804, [1.0])]


def test_neighbours_same_as_comparing_all(spark, vectors, monkeypatch):
    monkeypatch.setattr(neighbours, "LEAF", 16)
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", 300)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 20)
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    usable = {i: np.array(v, np.float32).astype(float) for i, v in vectors[:-5]}
    found: dict = {}
    for row in nearest_neighbours(usable_vectors(table), F.col("vec_id") % 20 == 0, k=20).orderBy("rank").collect():
        found.setdefault(row["query_id"], []).append((row["vec_id"], row["score"]))
    assert found.keys() == {i for i in usable if i % 20 == 0}
    hits = total = 0
    for i, near in found.items():
        scores = sorted((-float((usable[i] * v).sum()), j) for j, v in usable.items() if j != i)[:20]
        assert [j for j, _ in near] == [j for _, j in scores]
        assert [s for _, s in near] == pytest.approx([-s for s, _ in scores])
    for row in nearest_neighbours(usable_vectors(table), F.col("vec_id") % 20 == 0, k=20, relax=1.5).collect():
        total += 1
        hits += row["vec_id"] in {j for j, _ in found[row["query_id"]]}
    assert hits >= 0.8 * total


def test_few_or_no_vectors(spark, vectors):
    table = spark.createDataFrame(vectors[:3], "vec_id long, embedding array<float>")
    assert nearest_neighbours(usable_vectors(table), F.col("vec_id") == 0).count() == 2
    assert nearest_neighbours(usable_vectors(table.where("false")), F.col("vec_id") == 0).count() == 0


def test_texts_same_as_scoring_all(spark, docs, texts, no_docs, monkeypatch):
    monkeypatch.setattr(search, "SHARD_DOCS", 9)
    monkeypatch.setattr(search, "SLICE_ROWS", 4)
    monkeypatch.setattr(search, "BLOCK_QUERIES", 12)
    monkeypatch.setattr(search, "QUERIES_AT_ONCE", 5)
    monkeypatch.setattr(search, "ENTRIES_AT_ONCE", 7)
    monkeypatch.setattr(search, "BLOCK_DOCS", 3)
    monkeypatch.setattr(search, "WAVE_DOCS", 8)
    rnd = random.Random(6)
    full = [text for text in texts if text and len(text.split()) > 12]
    asked = [(i, " ".join(rnd.sample(rnd.choice(full).split(), 6))) for i in range(25)] + [(90, None), (91, "zzz"), (92, "again again")]
    rows = [(row["doc_id"], re.findall(r"\w+", (row["text"] or "").lower())) for row in docs.collect()]
    mean = sum(len(words) for _, words in rows) / len(rows)
    held = Counter(word for _, words in rows for word in set(words))
    found: dict = {}
    queries = spark.createDataFrame(asked, "query_id long, text string")
    for row in search_texts(docs, queries, k=7).orderBy("rank").collect():
        found.setdefault(row["query_id"], []).append((row["doc_id"], row["score"]))
    for name, text in asked:
        scores = []
        for doc_id, words in rows:
            counts, score = Counter(words), 0.0
            for word, times in Counter((text or "").lower().split()).items():
                if counts[word]:
                    weight = log(1 + (len(rows) - held[word] + 0.5) / (held[word] + 0.5))
                    n = counts[word]
                    score += times * weight * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * len(words) / mean))
            scores += [(-round(score, 9), doc_id)] if score else []
        best = sorted(scores)[:7]
        assert [(-round(score, 9), doc_id) for doc_id, score in found.get(name, [])] == best
    assert search_texts(no_docs, queries).count() == 0


def test_every_twentieth_document_is_a_query(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = similar_texts(spark, str(tmp_path)).collect()
    with_words = {row["doc_id"] for row in docs.collect() if re.search(r"\w", row["text"] or "")}
    assert {row["query_id"] for row in found} == {i for i in with_words if i % 20 == 0}
    assert all(row["doc_id"] == row["query_id"] for row in found if row["rank"] == 1)


def test_more_queries_than_a_block_holds(spark, docs, monkeypatch):
    """Made-up queries beyond a block's size are all answered, as in one block."""
    queries = docs.where("text is not null").select(F.col("doc_id").alias("query_id"), "text")
    together = sorted(search_texts(docs, queries, k=3).collect())
    for name in ("BLOCK_QUERIES", "MOST_QUERIES"):
        monkeypatch.setattr(search, name, 10, raising=False)
    assert sorted(search_texts(docs, queries, k=3).collect()) == together


def test_one_huge_vector_leaves_other_neighbours_right(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LEAF", 16)
    rnd = np.random.default_rng(5)
    made = rnd.normal(size=(600, 8))
    made /= np.linalg.norm(made, axis=1, keepdims=True)
    made[599] *= 1e9
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(made)], "vec_id long, vector array<double>")
    found: dict = {}
    for row in nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=5).orderBy("rank").collect():
        found.setdefault(row["query_id"], []).append(row["vec_id"])
    for i in range(0, 600, 20):
        products = made @ made[i]
        assert found[i] == [j for j in np.argsort(-products) if j != i][:5]


def test_equally_near_vectors_go_by_id(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", 400)
    unit = [(i, [float(i == j) for j in range(600)]) for i in range(600)]
    table = spark.createDataFrame(unit, "vec_id long, embedding array<float>").repartition(4)
    near = nearest_neighbours(usable_vectors(table), F.col("vec_id").isin(0, 300, 599), k=20).orderBy("query_id", "rank")
    found = {}
    for row in near.collect():
        found.setdefault(row["query_id"], []).append(row["vec_id"])
    assert found == {i: [j for j in range(21) if j != i][:20] for i in (0, 300, 599)}


def test_blocks_that_cannot_hold_a_better_text_are_skipped(spark):
    """Made-up texts in two languages: none of the other one is scored once good ones are known."""
    rnd = random.Random(3)
    tongues = [[f"{tongue}{i}" for i in range(30)] for tongue in "ab"]
    texts = [(i, " ".join(["aa", "bb"][i % 2] for _ in range(9)) + " " + " ".join(rnd.choices(tongues[i % 2], k=20))) for i in range(512)]
    docs = search.count_words(spark.createDataFrame(texts, "doc_id long, text string"), "doc_id")
    frequencies = docs.select(F.explode("words").alias("word")).groupBy("word").count()
    asked = docs.where("doc_id < 20").withColumnRenamed("doc_id", "query_id")
    queries = search.gather_queries(asked, frequencies, len(texts))
    shard = search.Shard(docs.toArrow(), queries, 29.0)
    full, opened = shard.rough_scores(0, 20, np.zeros(20))
    assert opened.all()
    least = np.partition(full, -10)[:, -10]
    some, opened = shard.rough_scores(0, 20, least * 0.9999)
    assert 0 < opened.mean() <= 0.6
    good = full >= least[:, None]
    assert np.allclose(some[good], full[good])


def test_queries_that_share_frequent_words_stand_together(spark):
    """Made-up queries in two languages by turns: each language is scored with its own words only."""
    texts = [(i, " ".join(["aa aa aa", "bb bb bb"][i % 2].split() + [f"w{i}"])) for i in range(40)] + [(40, "")]
    docs = search.count_words(spark.createDataFrame(texts, "doc_id long, text string"), "doc_id")
    frequencies = docs.select(F.explode("words").alias("word")).groupBy("word").count()
    queries = search.gather_queries(docs.withColumnRenamed("doc_id", "query_id"), frequencies, len(texts))
    assert sorted(queries.ids) == list(range(41))
    tongues = [i % 2 for i in queries.ids if i < 40]
    assert tongues in ([0] * 20 + [1] * 20, [1] * 20 + [0] * 20)
    shard = search.Shard(docs.toArrow(), queries, 3.9)
    assert (shard.common_weights(0, 20) > 0).any(axis=0).sum() == 1
