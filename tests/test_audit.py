"""Audit, sketch and decoding jobs against brute force over the odd and mid tables."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from tests import brute
from tidelog.plans import jobs

UUID = re.compile(r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}")


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def tables(request):
    from tests.conftest import data_root

    d = f"{data_root()}/{request.param}"
    log = brute.rows(d, "topic_records")
    return d, log, brute.distinct_records(log)


def test_decode_and_quarantine(spark, tables):
    d, _, recs = tables
    got = {(r.topic, r.partition, r.offset): (r.name, r.decoded) for r in jobs.decode_events(spark, d).collect()}
    want = {(r["topic"], r["partition"], r["offset"]): brute.decode(r["value"]) for r in recs}
    assert got == want
    bad = {(r.topic, r.partition, r.offset): (bytes(r.value) if r.value is not None else None, r.reason)
           for r in jobs.quarantine_bad_payloads(spark, d).collect()}
    want_bad = {(r["topic"], r["partition"], r["offset"]): (r["value"], brute.problem(r["value"]))
                for r in recs if brute.problem(r["value"]) is not None}
    assert bad == want_bad


def test_names(spark, tables):
    d, _, recs = tables
    named = [(r["topic"], r["partition"], r["offset"], brute.decode(r["value"])[0]) for r in recs]
    counts = Counter((t, n) for t, _, _, n in named if n is not None)
    got = {(r.topic, r.name): r.records for r in jobs.duplicate_event_names(spark, d).collect()}
    assert got == {k: c for k, c in counts.items() if c >= 2}
    got_nc = {(r.topic, r.partition, r.offset): r.name for r in jobs.nonconforming_names(spark, d).collect()}
    want_nc = {(t, p, o): n for t, p, o, n in named if n is not None and not UUID.fullmatch(n)}
    assert got_nc == want_nc
    est = {r.topic: r.distinct_names for r in jobs.approx_distinct_names(spark, d).collect()}
    exact = Counter(t for t, _ in counts)
    assert set(est) == set(exact)
    for t, n in exact.items():
        assert abs(est[t] - n) <= 0.05 * n


def test_keys(spark, tables):
    d, log, recs = tables
    per_topic = Counter(r["topic"] for r in recs)
    keys = Counter((r["topic"], r["key"]) for r in recs if r["key"] is not None)
    top = {}
    for t in {t for t, _ in keys}:
        ranked = sorted(((k, c) for (tt, k), c in keys.items() if tt == t), key=lambda kc: (-kc[1], kc[0]))
        for i, (k, c) in enumerate(ranked[:5], 1):
            top[(t, i)] = (k, c)
    got = {(r.topic, r.rank): (bytes(r.key), r.records) for r in jobs.key_skew_top(spark, d).collect()}
    assert got == top
    heavy = {(r.topic, bytes(r.key)): r.share for r in jobs.approx_heavy_keys(spark, d).collect()}
    for (t, k), c in keys.items():
        share = c / per_topic[t]
        if share >= 0.01:
            assert abs(heavy[(t, k)] - share) <= 0.001
        if share < 0.009:
            assert (t, k) not in heavy
    est = {r.topic: r.distinct_keys for r in jobs.approx_distinct_keys(spark, d).collect()}
    exact = Counter(r["topic"] for r in {(x["topic"], x["key"]): x for x in log if x["key"] is not None}.values())
    assert set(est) == set(exact)
    for t, n in exact.items():
        assert abs(est[t] - n) <= 0.05 * n


def test_size_quantiles(spark, tables):
    d, _, recs = tables
    sizes = {}
    for r in recs:
        if r["value"] is not None:
            sizes.setdefault(r["topic"], []).append(len(r["value"]))
    got = {r.topic: (r.p50, r.p90, r.p99) for r in jobs.approx_payload_size_quantiles(spark, d).collect()}
    assert set(got) == set(sizes)
    for t, s in sizes.items():
        n = len(s)
        for q, v in zip((0.5, 0.9, 0.99), got[t]):
            assert sum(x <= v for x in s) >= (q - 0.01) * n
            assert sum(x < v for x in s) <= (q + 0.01) * n


def test_scan_subscribe_dedup(spark, tables):
    d, log, recs = tables
    scan = jobs.archive_scan(spark, d)
    assert scan.columns == ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]
    assert scan.count() == len(log)
    sub = jobs.topic_subscribe(spark, d).collect()
    wanted = {"Orders.Created", "audit.trail", "orders.created,orders.updated", " events.v1"}
    assert len(sub) == sum(1 for r in log if r["topic"] in wanted)
    assert {r.topic for r in sub} <= {"Orders.Created", "audit.trail"}
    dedup = jobs.archive_dedup(spark, d)
    keys = [(r.topic, r.partition, r.offset) for r in dedup.collect()]
    assert len(keys) == len(set(keys)) == len(recs)
