import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from tidelog.llm import simhash
from tidelog.llm.components import components
from tidelog.llm.simhash import drop_near_duplicates, near_duplicates, near_links


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_linked(prints, ids, max_bits):
    """The smallest id that links reach from each fingerprint, by comparing all pairs."""
    group = dict(zip(prints, ids, strict=True))
    for a, i in zip(prints, ids, strict=True):
        group[a] = min(group[a], i)
    changed = True
    while changed:
        changed = False
        for a in group:
            for b in group:
                if (a ^ b).bit_count() <= max_bits and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def test_groups_same_as_comparing_all_pairs(docs):
    rows = docs.collect()
    prints = [plain_fingerprint(row["text"]) for row in rows]
    group = smallest_linked(prints, [row["doc_id"] for row in rows], 3)
    wanted = Counter((row["doc_id"], p, group[p]) for row, p in zip(rows, prints, strict=True))
    found = near_duplicates(docs).collect()
    assert Counter((r["doc_id"], r["bits"] % (1 << 64), r["component_id"]) for r in found) == wanted
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group.values()))


@pytest.mark.parametrize("max_bits", [1, 3, 4])
def test_links_of_dense_and_sparse_fingerprints(spark, monkeypatch, max_bits):
    monkeypatch.setattr(simhash, "SMALL_CELL", 4)
    rnd = random.Random(max_bits)
    prints = {0, (1 << 64) - 1, *(rnd.getrandbits(64) for _ in range(30))}
    for start in list(prints)[:8]:
        for _ in range(25):
            start ^= sum(1 << b for b in rnd.sample(range(64), rnd.randrange(1, max_bits + 3)))
            prints.add(start)
    ids = {p: i for i, p in enumerate(sorted(prints))}
    signed = {int(np.uint64(p).astype(np.int64)): i for p, i in ids.items()}
    links = near_links(spark.createDataFrame([(p,) for p in signed], "bits long"), max_bits)
    group = smallest_linked(list(ids), list(ids.values()), max_bits)
    joined = {r["node"]: r["component"] for r in components(links).collect()}
    sets: dict = {}
    for p, i in signed.items():
        sets.setdefault(joined.get(p, p), set()).add(i)
    wanted: dict = {}
    for p, i in ids.items():
        wanted.setdefault(group[p], set()).add(i)
    assert sorted(map(sorted, sets.values())) == sorted(map(sorted, wanted.values()))


def test_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    assert {r["node"]: r["component"] for r in components(links).collect()} == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_empty_table(no_docs):
    assert near_duplicates(no_docs).count() == 0


def test_each_group_keeps_one_row(spark):
    """Made-up texts, some without an id and some that share one."""
    one, two, three = (" ".join(f"{name}{i}" for i in range(60)) for name in ("a", "b", "c"))
    rows = [(None, one), (None, one), (7, two), (7, three), (7, three), (8, two), (None, three)]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(row["doc_id"], row["text"]) for row in kept} == {(None, one), (7, two), (7, three)}
    assert len(kept) == 3
