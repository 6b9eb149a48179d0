"""Small tables of texts that the tests make up, odd rows included."""

from __future__ import annotations

import random

import pytest


def make_texts(seed: int = 3) -> list[str | None]:
    """Invented texts: copies, shared passages, one word over and over, separators, other scripts, null and empty."""
    rnd = random.Random(seed)
    vocabulary = ["".join(rnd.choice("aeioubdklmnrst") for _ in range(rnd.randrange(2, 8))) for _ in range(300)]

    def words(n: int) -> list[str]:
        return [rnd.choice(vocabulary) for _ in range(n)]

    shared = words(60)
    texts: list[str | None] = [" ".join(words(rnd.randrange(1, 160))) for _ in range(40)]
    texts += [" ".join(words(20) + shared + words(30)) for _ in range(4)]
    texts += [" ".join(shared[10:50] + words(5) + shared[:36]), " ".join(shared[:34])]
    base = words(200)
    texts += [" ".join(base), " ".join(base), "\n".join(base), " ".join(base[:120] + ["changed"] + base[121:])]
    texts += [" ".join(["again"] * 90), " ".join(["again"] * 50), "x", "", None, None, "  \t\n ", "12345 !!!", "A\x00b \x1c c"]
    texts += ["été ÑANDÚ straße ΣΑΣ 日本語 \U0001f600", "don't STOP now, it's <|endoftext|> 2024", " ".join(words(4000))]
    return texts


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    return make_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with ids, further columns that have names used inside the operators, and two rows repeated."""
    rows = [(i, text, f"s{i % 3}" if i % 7 else None, i * 10, "kept") for i, text in enumerate(texts)]
    return spark.createDataFrame(
        rows + rows[:2], "doc_id long, text string, source string, bits long, anchor string"
    ).repartition(5)


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.where("false")
