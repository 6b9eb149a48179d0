from collections import Counter, defaultdict

import numpy as np
import pytest

from tidelog.llm import mixing
from tidelog.llm.mixing import fit_temperature, mix_sources


@pytest.fixture(scope="module")
def uneven(spark):
    """One source holds most tokens; the texts are made up."""
    rows = [(i, "w " * (5 + i % 7), "big" if i % 10 else f"small{i % 3}") for i in range(3000)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def test_every_source_keeps_its_budget(uneven):
    tokens: dict = defaultdict(int)
    for row in uneven.collect():
        tokens[row["source"]] += len(row["text"].split())
    rows = mix_sources(uneven, max_repeats=3.0).collect()
    drawn: dict = defaultdict(int)
    for row in rows:
        assert row["tokens"] == len(row["text"].split()) and 0 <= row["slot"] < 1
        drawn[row["source"]] += row["tokens"]
    times = {source: drawn[source] / n for source, n in tokens.items()}
    assert times["big"] == 1
    assert 2.5 < max(times.values()) < 3.1
    copies = Counter((row["doc_id"], row["epoch"]) for row in rows)
    assert set(copies.values()) == {1} and len({doc for doc, _ in copies}) == 3000


def test_temperature_meets_its_limit(spark):
    sizes = np.array([900, 50, 30, 20])
    totals = spark.createDataFrame([(int(n),) for n in sizes], "tokens long")
    found = fit_temperature(totals, entropy=1.0)
    weights = (sizes / 1000) ** found.exponent
    weights /= weights.sum()
    assert abs(-(weights * np.log(weights)).sum() - 1.0) < 1e-3
    found = fit_temperature(totals, max_repeats=2.0, budget=1000)
    times = (sizes / 1000) ** found.exponent * found.tokens_per_weight / sizes
    assert abs(times.max() - 2.0) < 1e-2
    assert fit_temperature(totals, max_repeats=None).exponent == 0


def test_odd_rows(docs, no_docs):
    mixed = mix_sources(docs)
    assert {row["doc_id"] for row in mixed.collect()} == {row["doc_id"] for row in docs.collect()}
    assert mix_sources(no_docs).count() == 0


def test_texts_without_words_stay(spark):
    table = spark.createDataFrame([(1, "a b", "only"), (2, "", "only")], "doc_id long, text string, source string")
    for seed in range(6):
        assert sorted(row["doc_id"] for row in mix_sources(table, seed=seed).collect()) == [1, 2]


def test_larger_of_two_nearly_equal_sources_stays_whole(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_TOKENS", 1)
    names = ["larger"] * 10_000 + ["smaller"] * 9_996 + ["small"] * 1_010
    rows = [(i, "w", name) for i, name in enumerate(names)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), max_repeats=None)
    assert mixed.where("source = 'larger'").count() == 10_000
    assert mixed.select("doc_id").distinct().count() == len(rows)


def test_small_sources_gain_weight(spark):
    totals = spark.createDataFrame([(9990,), (10,)], "tokens long")
    found = fit_temperature(totals)
    weights = np.array([0.999, 0.001]) ** found.exponent
    assert weights[1] / weights.sum() > 0.0035
