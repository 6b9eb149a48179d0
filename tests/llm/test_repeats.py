from collections import Counter

import pytest

from tidelog.llm import repeats
from tidelog.llm.repeats import remove_repeats


def brute(texts, size):
    split = [(text or "").encode().split() for text in texts]
    seen = Counter(tuple(words[i : i + size]) for words in split for i in range(len(words) - size + 1))
    kept = []
    for words in split:
        gone = {
            j
            for i in range(len(words) - size + 1)
            if seen[tuple(words[i : i + size])] > 1
            for j in range(i, i + size)
        }
        kept.append((b" ".join(w for j, w in enumerate(words) if j not in gone).decode(), len(words), len(gone)))
    return kept


@pytest.mark.parametrize(("size", "chunk", "piece"), [(35, 1000, 1 << 17), (35, 7, 50), (12, 10, 1 << 17), (3, 20, 40)])
def test_same_as_comparing_all_windows(docs, monkeypatch, size, chunk, piece):
    monkeypatch.setattr(repeats, "CHUNK_DOCS", chunk)
    monkeypatch.setattr(repeats, "PIECE_WORDS", piece)
    rows = docs.collect()
    wanted = Counter((row["doc_id"], *kept) for row, kept in zip(rows, brute([r["text"] for r in rows], size), strict=True))
    found = remove_repeats(docs, size).collect()
    assert Counter((r["doc_id"], r["text"], r["n_words"], r["n_removed"]) for r in found) == wanted
    assert {r["anchor"] for r in found} == {"kept"}


def test_empty_table(no_docs):
    assert remove_repeats(no_docs).count() == 0
