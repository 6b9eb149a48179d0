"""Producer-side jobs against brute force over the outbox and the archive."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import pytest

from tests import brute
from tidelog.plans import jobs

V4 = re.compile(r"[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}")


def _md5_name(i: int) -> str:
    h = hashlib.md5(str(i).encode()).hexdigest()
    return f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:]}"


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def tables(request):
    from tests.conftest import data_root

    d = f"{data_root()}/{request.param}"
    events = {}
    for r in brute.rows(d, "outgoing_events"):
        events.setdefault(r["event_id"], r)
    return d, events, brute.rows(d, "topic_records")


def test_produce(spark, tables):
    d, events, _ = tables
    got = {r.event_id: (r.topic, r.key, bytes(r.value)) for r in jobs.produce_events(spark, d).collect()}
    assert got == {i: (e["topic"], None, brute.encode(e["name"])) for i, e in events.items()}
    keyed = {r.event_id: (r.name, bytes(r.value)) for r in jobs.produce_keyed_events(spark, d).collect()}
    assert keyed == {i: (_md5_name(i), brute.encode(_md5_name(i))) for i in events}
    rand = jobs.produce_random_events(spark, d).collect()
    assert sorted(r.event_id for r in rand) == sorted(events)
    assert all(V4.fullmatch(r.name) and bytes(r.value) == brute.encode(r.name) for r in rand)
    assert len({r.name for r in rand}) == len(rand)


def test_text_and_round_trip(spark, tables):
    d, events, _ = tables
    got = {r.event_id: r.text_form for r in jobs.event_to_text(spark, d).collect()}
    assert got == {i: "EventMessage [name=%s]" % ("null" if e["name"] is None else e["name"]) for i, e in events.items()}
    assert jobs.round_trip_mismatches(spark, d).count() == 0


def test_delivery_checks(spark, tables):
    d, events, log = tables
    present = {(r["topic"], r["value"]) for r in log}
    want_missing = {i for i, e in events.items() if (e["topic"], brute.encode(e["name"])) not in present}
    got = {r.event_id for r in jobs.undelivered_events(spark, d).collect()}
    assert got == want_missing
    copies = Counter((r["topic"], r["value"]) for r in brute.distinct_records(log))
    want_re = {i: copies[(e["topic"], brute.encode(e["name"]))] for i, e in events.items()}
    want_re = {i: c for i, c in want_re.items() if c >= 2}
    got_re = {r.event_id: r.copies for r in jobs.redelivered_events(spark, d).collect()}
    assert got_re == want_re


def test_replay_topic_range(spark, tables):
    d, _, log = tables
    starts = {}
    for c in brute.rows(d, "committed_offsets"):
        if c["group_id"] == "replay-tool" and c["topic"] == "orders.created" and c["offset"] >= 0:
            starts[c["partition"]] = max(starts.get(c["partition"], -1), c["offset"])
    want = {
        (r["partition"], r["offset"]): (r["key"], r["value"])
        for r in brute.distinct_records(log)
        if r["topic"] == "orders.created" and r["offset"] >= starts.get(r["partition"], -1)
    }
    got = {}
    for r in jobs.replay_topic_range(spark, d).collect():
        assert r.topic == "orders.created.replay"
        got[(r.source_partition, r.source_offset)] = (
            None if r.key is None else bytes(r.key),
            None if r.value is None else bytes(r.value),
        )
    assert got == want
