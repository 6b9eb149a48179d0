"""Laws of the offset operators, checked on generated and real inputs."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from tidelog.operators.offsets import newest_by_key
from tidelog.schemas import LOG_SCHEMA
from tidelog.operators.offsets import (
    default_offsets,
    earliest_offsets,
    latest_offsets,
    merge_offsets,
    store_positions,
)
from tidelog.plans import jobs
from tidelog.sources.archive import read_table
from tidelog.sources.versioned import read_versioned

entries = st.lists(
    st.tuples(st.sampled_from(["a", "b", "A"]), st.integers(0, 3), st.integers(-1, 50)), max_size=12
)


def _map(spark, rows):
    return spark.createDataFrame(rows, "topic string, partition int, offset bigint")


def _rows(df):
    return sorted(map(tuple, df.collect()))


@settings(max_examples=15, deadline=None)
@given(entries, entries, entries)
def test_merge_laws(spark, a, b, c):
    A, B, C = (_map(spark, x) for x in (a, b, c))
    ab = _rows(merge_offsets(A, B))
    assert ab == _rows(merge_offsets(B, A))
    assert _rows(merge_offsets(merge_offsets(A, B), C)) == _rows(merge_offsets(A, merge_offsets(B, C)))
    assert _rows(merge_offsets(A, A)) == _rows(merge_offsets(A))
    want = {}
    for t, p, o in a + b:
        want[(t, p)] = max(want.get((t, p), o), o)
    assert ab == sorted((t, p, o) for (t, p), o in want.items())


def test_latest_minus_earliest_counts_a_gap_free_log(spark):
    from datetime import datetime, timezone

    from tidelog.schemas import LOG_SCHEMA

    t = datetime(2026, 3, 2, tzinfo=timezone.utc)
    # Made-up gap-free partitions, with one replayed row.
    rows = [(None, b"x", "a", 0, o, t, 0) for o in range(5, 12)] + [(None, b"x", "b", 1, o, t, 0) for o in range(3)]
    log = spark.createDataFrame(rows + rows[:1], LOG_SCHEMA)
    lo = {(r.topic, r.partition): r.offset for r in earliest_offsets(log).collect()}
    hi = {(r.topic, r.partition): r.offset for r in latest_offsets(log).collect()}
    assert {k: hi[k] - lo[k] for k in lo} == {("a", 0): 7, ("b", 1): 3}


def test_mode_semantics(spark, odd_dir):
    meta = read_table(spark, odd_dir, "partition_state")
    log = read_table(spark, odd_dir, "topic_records")
    latest = _rows(default_offsets(meta, log, "LaTeSt", "kc-west"))
    assert latest == _rows(default_offsets(meta, log, "latest", "kc-west"))
    earliest = _rows(default_offsets(meta, log, "largest", "kc-west"))
    assert earliest == _rows(default_offsets(meta, log, "smallest", "kc-west"))
    assert latest != earliest
    lo = {(r.topic, r.partition): r.offset for r in earliest_offsets(log).collect()}
    for topic, partition, offset, fallback in earliest:
        assert (offset, fallback) == ((lo[(topic, partition)], False) if (topic, partition) in lo else (0, True))
    # A null mode names no offset: every partition falls back to 0.
    nothing = _rows(default_offsets(meta, log, None, "kc-west"))
    assert nothing == sorted((t, p, 0, True) for t, p, _, _ in latest)


def test_store_is_order_free_and_idempotent(spark, odd_dir, work):
    commits = read_table(spark, odd_dir, "committed_offsets").select(
        "group_id", "topic", "partition", "offset", "committed_at"
    )
    halves = commits.randomSplit([0.5, 0.5], seed=7)
    once = _rows(store_positions(commits))
    staged = _rows(store_positions(store_positions(halves[1]).unionByName(halves[0])))
    assert once == staged
    store = f"{work}/positions"
    first = _rows(jobs.offset_store_upsert(spark, odd_dir, store))
    again = _rows(jobs.offset_store_upsert(spark, odd_dir, store))
    assert first == again == once
    assert read_versioned(spark, store) is not None


def test_newest_record_of_each_key(spark):
    # Made-up records: a deleted key, an empty value, a key in two partitions and a null key.
    rows = [(b"k", b"old", 0, 1), (b"k", b"new", 0, 5), (b"k", b"new", 0, 5), (b"gone", b"v", 0, 2), (b"gone", None, 0, 3),
            (b"", b"", 0, 4), (None, b"v", 0, 6), (b"k", b"other", 1, 0)]
    log = spark.createDataFrame([(k, v, "t", p, o, None, -1) for k, v, p, o in rows], LOG_SCHEMA)
    kept = newest_by_key(log)
    assert kept.columns == log.columns
    found = {(bytes(r.key), r.partition): (bytes(r.value), r.offset) for r in kept.collect()}
    assert found == {(b"k", 0): (b"new", 5), (b"", 0): (b"", 4), (b"k", 1): (b"other", 0)}
    assert sorted(map(str, newest_by_key(kept).collect())) == sorted(map(str, kept.collect()))
