"""Columns and digests of the ready-made jobs, on odd tables and against plain versions."""

from __future__ import annotations

from hashlib import sha256
from zlib import crc32

import pyarrow.parquet as pq

from tests.llm.test_merkle import expected, h
from tests.llm.test_privacy import plain
from tidelog.llm import queries


def rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def test_private_spans(spark, odd_dir):
    texts = sorted((r["doc_id"], r["text"] or "") for r in rows(odd_dir, "documents"))
    got = sorted(queries.private_spans(spark, odd_dir).collect(), key=lambda r: r["doc_id"])
    assert [r["doc_id"] for r in got] == [i for i, _ in texts]
    for row, (_, text) in zip(got, texts, strict=True):
        spans = plain(text)
        written = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert row["base_sha256"] == sha256(written.encode()).hexdigest()
        assert row["spans"] == written or row["spans"].startswith(written + ",term:")
        assert [row[f"n_{k}"] for k in ("email", "ip", "card", "phone")] == [
            sum(kind == k for kind, _, _ in spans) for k in ("email", "ip", "card", "phone")
        ]


def test_document_proofs(spark, odd_dir):
    leaves = []
    for row in rows(odd_dir, "documents"):
        def leaf(text, row=row):
            fields = [row["doc_id"], row["source"], row["lang"], row["n_chars"], text]
            return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields])

        text = row["text"]
        if text is not None and crc32(str(row["doc_id"]).encode()) % 5 == 0:
            text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
        leaves.append((row["doc_id"], row["source"], leaf(row["text"]), leaf(text)))
    want = sorted((k[0], k[1], *value) for k, values in expected(leaves).items() for value in values)
    assert sorted(tuple(r) for r in queries.document_proofs(spark, odd_dir).collect()) == want


def test_whitened_embeddings(spark, odd_dir):
    got = queries.whitened_embeddings(spark, odd_dir)
    assert got.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    usable = [r for r in rows(odd_dir, "embeddings") if r["embedding"] is not None]
    assert got.count() == 16 * len(usable) and got.where("identity_error > 1e-8").count() == 0
