"""Personal data against plain patterns, and disclosing terms in a corpus made for them.

All addresses and numbers in this file are made up for the tests.
"""

from __future__ import annotations

import random
import re
import time

import pytest

from tidelog.llm.privacy import emails, find_disclosures, passes_luhn, personal_data, sanitise_texts

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain(text: str) -> list[tuple[str, int, int]]:
    """The patterns as they stand, checked afterwards."""
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            keep = {
                "email": lambda: True,
                "ip": lambda: all(int(p) <= 255 for p in m[0].split(".")),
                "card": lambda: 16 <= len(digits) <= 19 and passes_luhn(digits),
                "phone": lambda: 8 <= len(digits) <= 15,
            }[kind]()
            if keep:
                out.append((kind, *m.span()))
    return out


def test_spans_equal_plain_patterns():
    rnd = random.Random(5)
    pieces = ["a", "B7", "@", "@x", ".", "..", "-", "_", "1", "23", "255", "256", "0001", " ", "+", "+4", "(", ")", "é", "\n",
              "a@b.c", "1.2.3.4", "4111 1111 1111 1111", "4111-1111-1111-1112", "+49 30 1234567", "%", "٣"]
    for _ in range(20_000):
        text = "".join(rnd.choice(pieces) for _ in range(rnd.randrange(14)))
        assert personal_data(text) == plain(text), text


def test_long_runs_take_linear_time():
    start = time.perf_counter()
    for run in ("a" * 1_000_000, "@" * 1_000_000, "1" * 1_000_000, "1." * 500_000, "+1" * 500_000, "a@b" * 300_000):
        personal_data(run)
    assert time.perf_counter() - start < 20
    assert list(emails("x@y@z.de_d@e.f")) == [(2, 8), (8, 14)]


def test_luhn():
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")


@pytest.fixture(scope="module")
def corpus(spark):
    rnd = random.Random(2)
    common = [f"word{chr(97 + i)}" for i in range(26)]

    def filler(n):
        return " ".join(rnd.choice(common) for _ in range(n))

    rows = [(i, filler(200)) for i in range(40)]
    rows += [(100 + i, f"{filler(30)} Quarrybridge {filler(3)} pat.doe@example.com {filler(30)}") for i in range(4)]
    # One text many times is no evidence that its words belong to the address.
    rows += [(200 + i, "lonesome harbour lights kim@example.org " + "wordz " * 20) for i in range(5)]
    rows += [(300, None), (301, ""), (None, "Quarrybridge pat.doe@example.com"), (100, rows[40][1]), (302, "Quarrybridge alone")]
    return spark.createDataFrame([(*row, "x", 3) for row in rows], "doc_id long, text string, term string, row int").repartition(5)


def test_terms_that_disclose_an_address(corpus):
    found = find_disclosures(corpus).collect()
    assert len(found) == corpus.count()
    texts = {row["doc_id"]: row["text"] for row in corpus.collect()}
    marked = {}
    for row in found:
        text = texts[row["doc_id"]]
        assert [tuple(s) for s in row["base"]] == plain(text or "")
        assert row["base"] or not row["terms"]
        marked.setdefault(row["doc_id"], []).append({text[s["start"] : s["end"]] for s in row["terms"]})
    assert all(words == {"Quarrybridge"} for i in (100, 101, 102, 103, None) for words in marked[i])
    assert len(marked[100]) == 2
    assert not any(words for i, sets in marked.items() if i not in (100, 101, 102, 103, None) for words in sets)


def test_sanitised_texts(corpus):
    clean = sanitise_texts(corpus, find_disclosures(corpus, remove_at=2.0)).collect()
    assert len(clean) == corpus.count()
    texts = {row["doc_id"]: row["clean_text"] for row in clean}
    assert texts[None] == "[name] [email]" and texts[300] is None and texts[301] == ""
    assert "pat.doe" not in texts[101] and "[email]" in texts[101] and texts[302] == "Quarrybridge alone"
    removed = sanitise_texts(corpus, find_disclosures(corpus, remove_at=0.85)).where("doc_id is null").first()
    assert removed["clean_text"] == " [email]"


def test_no_documents(corpus):
    assert find_disclosures(corpus.where("false")).count() == 0
