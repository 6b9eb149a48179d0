"""Gap alarms, histories of keys, matches across topics and wider topics, against plain-Python versions."""

from __future__ import annotations

import re
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tests import brute
from tidelog.functions.partitioner import key_partition
from tidelog.operators.delays import done_times
from tidelog.operators.history import join_current, key_history
from tidelog.operators.numbering import widen_topic
from tidelog.operators.offsets import records
from tidelog.plans import jobs
from tidelog.schemas import LOG_SCHEMA
from tidelog.streaming.consumer import drain
from tidelog.streaming.gaps import gap_alarms, saved_runs, watch_gaps

FOLDERS = pytest.mark.parametrize("folder", ["odd", "sf0.001"])


def plain(df) -> list[tuple]:
    return sorted((tuple(bytes(v) if isinstance(v, bytearray) else v for v in row) for row in df.collect()), key=repr)


def same(df, want: list[tuple]) -> None:
    assert plain(df) == sorted(want, key=repr)


def stored_records(folder: str) -> tuple[str, list[dict]]:
    from tests.conftest import data_root

    d = f"{data_root()}/{folder}"
    found = {(r["topic"], r["partition"], r["offset"]): r for r in brute.rows(d, "topic_records")}
    rows = [found[k] for k in sorted(found)]
    return d, [r | {"timestamp": r["timestamp"].replace(tzinfo=None)} for r in rows]


@FOLDERS
def test_gap_alarms_after_all_waiting(spark, folder):
    d, rows = stored_records(folder)
    want = []
    for a, b in zip(rows, rows[1:]):
        if (a["topic"], a["partition"]) == (b["topic"], b["partition"]) and b["offset"] > a["offset"] + 1:
            lost = b["offset"] - a["offset"] - 1
            want.append((a["topic"], a["partition"], a["offset"] + 1, b["offset"] - 1, lost, a["timestamp"], b["timestamp"]))
    same(jobs.gap_alarm(spark, d), want)


def test_gaps_wait_shrink_and_close_across_restarts(spark, work):
    """Made-up offsets that arrive out of order; every arrival is a new start of the watch."""
    start = datetime(2026, 3, 2, 8, tzinfo=timezone.utc)

    def land(minute: int, *offsets: int) -> None:
        rows = [(None, None, "t", 0, o, start + timedelta(seconds=o), 0) for o in offsets]
        spark.createDataFrame(rows, LOG_SCHEMA).write.mode("append").parquet(f"{work}/log")
        drain(watch_gaps(spark, f"{work}/log", work, clock=lambda: start + timedelta(minutes=minute)))

    def alarms(minute: int) -> list:
        found = gap_alarms(saved_runs(spark, work), start + timedelta(minutes=minute), wait_seconds=3600)
        return [row[2:4] for row in plain(found)]

    assert alarms(0) == []
    land(0, 5, 6, 20)
    assert alarms(59) == [] and alarms(60) == [(7, 19)]
    land(30, 30, 2, 12)  # splits the first gap, whose parts wait no longer than before
    assert alarms(60) == [(13, 19), (7, 11)] and alarms(90) == [(13, 19), (21, 29), (3, 4), (7, 11)]
    land(95, *range(7, 12), 12, 13, 30)  # closes one part and shortens the other
    assert alarms(95) == [(14, 19), (21, 29), (3, 4)]
    land(99, *range(0, 31))
    assert alarms(10_000) == []


@FOLDERS
@pytest.mark.parametrize("block", [3, 1 << 20])
def test_key_history(spark, folder, block):
    d, rows = stored_records(folder)
    held = defaultdict(list)
    for r in rows:
        if r["key"] is not None:
            held[r["topic"], r["partition"], r["key"]].append(r)
    want = []
    for key, own in held.items():
        starts = [r for before, r in zip([None, *own], own) if before is None or before["value"] != r["value"]]
        for r, after in zip(starts, [*starts[1:], {"offset": None, "timestamp": None}]):
            if r["value"] is not None:
                want.append((*key, r["value"], r["offset"], after["offset"], r["timestamp"], after["timestamp"]))
    same(key_history(jobs.archive_scan(spark, d), block), want)


def test_history_deals_records_out_by_key_and_block(spark, odd_dir):
    plan = key_history(jobs.archive_scan(spark, odd_dir))._jdf.queryExecution().executedPlan().toString()
    dealt = {re.sub(r"#\d+L?", "", found) for found in re.findall(r"hashpartitioning\((.*?), \d+\)", plan)}
    assert dealt == {"topic, partition, key, block", "topic, partition, key"}


@pytest.mark.parametrize("block", [1, 2, 3, 100])
def test_history_of_values_across_blocks(spark, block):
    """Made-up values that go on for several blocks, copies, deletions and an empty value."""
    t = datetime(2026, 3, 2, 8)
    values = {0: b"a", 1: b"a", 4: b"a", 5: b"b", 6: b"b", 7: None, 9: None, 12: b"", 13: b"", 20: b"a"}
    rows = [(b"k", v, "t", 0, o, t - timedelta(seconds=o), 0) for o, v in values.items()]
    log = spark.createDataFrame(rows + rows[::2] + [(None, b"a", "t", 0, 2, t, 0)], LOG_SCHEMA)
    found = key_history(log, block).orderBy("from_offset").select("value", "from_offset", "until_offset", "valid_until")
    ends = [(b"a", 0, 5), (b"b", 5, 7), (b"", 12, 20), (b"a", 20, None)]
    assert [tuple(row) for row in found.collect()] == [(*end, end[2] and t - timedelta(seconds=end[2])) for end in ends]


@FOLDERS
@pytest.mark.parametrize("within", [["topic", "key"], ["topic", "partition", "offset"]])
def test_records_within_groups(spark, folder, within):
    log = jobs.archive_scan(spark, stored_records(folder)[0])
    for columns in (["key", "value", "timestamp"], ["key"]):
        assert plain(records(log, *columns, within=within)) == plain(records(log, *columns))


def test_history_is_stored_once(spark, odd_dir, work):
    first = plain(jobs.key_history(spark, odd_dir, work))
    assert plain(jobs.key_history(spark, odd_dir, work)) == first and first


@FOLDERS
def test_join_topics(spark, folder):
    d, rows = stored_records(folder)
    held = defaultdict(list)
    for r in rows:
        if r["topic"] == "orders.created" and r["timestampType"] in (0, 1) and r["key"] is not None:
            held[r["key"]].append((r["timestamp"], r["partition"], r["offset"], r["value"]))
    want = []
    for r in rows:
        if r["topic"] == "orders.updated" and r["timestampType"] in (0, 1):
            known = [c for c in held.get(r["key"], []) if c[0] <= r["timestamp"]]
            time, partition, offset, value = max(known, key=lambda c: c[:3], default=(None,) * 4)
            own = (r["partition"], r["offset"], r["key"], r["timestamp"], r["value"])
            want.append((*own, partition, offset, time, value))
    same(jobs.join_topics(spark, d), want)


def test_match_at_the_same_time(spark):
    """Made-up records: equal times go to the largest partition and offset, keys differ by case and spaces."""
    t = datetime(2026, 3, 2, 8)
    new = [(b"k", b"1", "new", 0, 9, t, 0), (b"k", None, "new", 1, 3, t, 0), (b"k", b"3", "new", 1, 2, t, 0), (None, b"4", "new", 0, 1, t, 0)]
    asked = [(b"k", b"", 0, t), (b"k", b"", 1, t - timedelta(hours=1)), (b"K", b"", 2, t), (b"k ", b"", 3, t), (None, b"", 4, t), (b"k", b"", 5, t + timedelta(days=9))]
    log = spark.createDataFrame(new + [(k, v, "old", 0, o, at, 1) for k, v, o, at in asked], LOG_SCHEMA)
    found = {r.offset: (r.n_partition, r.n_offset, r.n_value) for r in join_current(log, "old", "new", "n_").collect()}
    nothing = (None, None, None)
    assert found == {0: (1, 3, None), 1: nothing, 2: nothing, 3: nothing, 4: nothing, 5: (1, 3, None)}


def test_matches_read_records_once_and_values_again(spark):
    """Made-up records, one a copy; the key of one is null."""
    t = datetime(2026, 3, 2, 8)
    read = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def seen(kind):
        read.add(1)
        return kind

    held = [(b"k", b"1", "new", 0, 1, t, 0), (b"k", b"1", "new", 0, 1, t, 0), (b"k", b"2", "new", 0, 2, t, -1)]
    asked = [(b"k", b"a", "old", 0, 1, t, 0), (None, b"b", "old", 0, 2, t, 0)]
    log = spark.createDataFrame(held + asked, LOG_SCHEMA).withColumn("timestampType", seen("timestampType"))
    found = join_current(log, "old", "new", "n_").select("offset", "value", "n_offset", "n_value")
    assert plain(found) == [(1, b"a", 1, b"1"), (2, b"b", None, None)]
    assert read.value == len(held + asked) + len(held)


@pytest.mark.parametrize("block", [2, 5, 100])
def test_done_times(spark, block):
    """Made-up commits that go back, repeat, reach past the log or come before the record."""
    t = datetime(2026, 3, 2, 8)
    log = spark.createDataFrame([(None, None, "t", 0, o, t, 0) for o in (0, 1, 2, 3, 7, 8, 8)], LOG_SCHEMA)
    made = [("g", 2, 5), ("g", 8, 9), ("g", 3, 1), ("g", 10, -60), ("late", 9, 4), ("idle", 0, 3), ("never", -1, 3)]
    commits = spark.createDataFrame(
        [(group, "t", 0, offset, t + timedelta(minutes=m)) for group, offset, m in made],
        "group_id string, topic string, partition int, offset long, committed_at timestamp",
    )
    found = defaultdict(dict)
    for row in done_times(log, commits, block).collect():
        found[row.group_id][row.offset] = row.done_at and (row.done_at - t) // timedelta(minutes=1)
    assert found == {
        "g": {0: 1, 1: 1, 2: 1, 3: 9, 7: 9, 8: None},
        "late": dict.fromkeys((0, 1, 2, 3, 7, 8), 4),
        "idle": dict.fromkeys((0, 1, 2, 3, 7, 8)),
    }


def test_done_times_read_records_once(spark):
    """Made-up records, one a copy; the last has no timestamp but still ends the log."""
    t = datetime(2026, 3, 2, 8)
    read = spark.sparkContext.accumulator(0)

    @F.udf("timestamp")
    def seen(time):
        read.add(1)
        return time

    rows = [(None, None, "t", 0, o, t, 0) for o in (0, 1, 1, 9)] + [(None, None, "t", 0, 20, t, -1)]
    log = spark.createDataFrame(rows, LOG_SCHEMA).withColumn("timestamp", seen("timestamp"))
    commits = spark.createDataFrame(
        [("g", "t", 0, 21, t), ("h", "t", 0, 22, t)],
        "group_id string, topic string, partition int, offset long, committed_at timestamp",
    )
    found = done_times(log, commits, block=4).select("group_id", "offset", "done_at")
    assert plain(found) == [("g", 0, t), ("g", 1, t), ("g", 9, t)]
    assert read.value == 4


def murmur2(data: bytes) -> int:
    """The hash with plain integers."""
    m, mask = 0x5BD1E995, 0xFFFFFFFF
    h = 0x9747B28C ^ len(data)
    for i in range(0, len(data) - 3, 4):
        k = int.from_bytes(data[i : i + 4], "little") * m & mask
        h = (h * m & mask) ^ ((k ^ k >> 24) * m & mask)
    if len(data) % 4:
        h = (h ^ int.from_bytes(data[len(data) // 4 * 4 :], "little")) * m & mask
    h = (h ^ h >> 13) * m & mask
    return h ^ h >> 15


def test_partitions_of_keys(spark):
    keys = [b"", b"cust-00001234", b"\xff\x00\x80", *[bytes(range(250 - n, 250)) for n in range(1, 12)]]
    table = spark.createDataFrame([(k,) for k in [*keys, None]], "key binary")
    found = [row[0] for row in table.select(key_partition(F.col("key"), 48)).collect()]
    assert found == [*[(murmur2(k) & 0x7FFFFFFF) % 48 for k in keys], None] and found[:2] == [9, 37]


@FOLDERS
def test_widen_topic(spark, folder):
    d, rows = stored_records(folder)
    own = {(r["partition"], r["offset"]): r for r in rows if r["topic"] == "orders.created"}
    log = jobs.archive_scan(spark, d).where("topic = 'orders.created'")
    found = sorted(plain(widen_topic(log, "wide", 48, block=50)), key=lambda row: (row[3], row[4]))
    assert len(found) == len(own)
    last, expected = {}, defaultdict(int)
    for source, offset, topic, partition, new, key, value, time, kind in found:
        r = own.pop((source, offset))
        assert (topic, key, value, time, kind) == ("wide", r["key"], r["value"], r["timestamp"], r["timestampType"])
        assert new == expected[partition] and 0 <= partition < 48
        expected[partition] += 1
        if key is not None:
            assert partition == (murmur2(key) & 0x7FFFFFFF) % 48
            assert offset > last.get((source, key), -1)
            last[source, key] = offset
