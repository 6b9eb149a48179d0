"""Jobs that write archives and positions, against plain-Python versions, and run twice."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests import brute
from tidelog.operators import percentiles
from tidelog.operators.hints import broadcast_if_small
from tidelog.operators.numbering import offset_blocks, records_before, renumber_records
from tidelog.operators.percentiles import exact_percentiles
from tidelog.plans import jobs
from tidelog.schemas import LOG_SCHEMA
from tidelog.sources.parts import publish, read_published


def offsets_of(tables_dir: str) -> dict:
    """Offsets present in each (topic, partition), in order."""
    found = defaultdict(set)
    for r in brute.rows(tables_dir, "topic_records"):
        found[r["topic"], r["partition"]].add(r["offset"])
    return {k: sorted(v) for k, v in found.items()}


def as_set(df) -> set:
    return {tuple(bytes(v) if isinstance(v, bytearray) else v for v in row) for row in df.collect()}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_rebuild_topics(spark, folder, work):
    from tests.conftest import data_root

    d = f"{data_root()}/{folder}"
    present = offsets_of(d)
    saved = defaultdict(lambda: -1)
    for c in brute.rows(d, "committed_offsets"):
        key = (c["group_id"], c["topic"], c["partition"])
        saved[key] = max(saved[key], c["offset"])
    want = {(*k, at, sum(o < at for o in present.get(k[1:], []))) for k, at in saved.items() if at >= 0}
    assert as_set(jobs.rebuild_topics(spark, d, f"{work}/a", f"{work}/p")) == want

    new = {(*k, o): i for k, offsets in present.items() for i, o in enumerate(offsets)}
    moved = {
        (r["key"], r["value"], r["topic"], r["partition"], new[r["topic"], r["partition"], r["offset"]], r["timestamp"], r["timestampType"])
        for r in brute.distinct_records(brute.rows(d, "topic_records"))
    }
    rebuilt = read_published(spark, f"{work}/a", LOG_SCHEMA)
    rows = [(r.key and bytes(r.key), r.value if r.value is None else bytes(r.value), *r[2:]) for r in rebuilt.collect()]
    assert len(rows) == len(moved) == len(new)
    plain = lambda rows: {(r[0] or None, *r[1:5], r[6]) for r in rows}
    assert plain(rows) == plain(moved)


def test_records_before_any_position(spark):
    """Positions in gaps, at borders of blocks and bytes, before the first and behind the last record."""
    present = [3, 4, 7, 8, 15, 16, 32767, 32768, 32770, 200_000, 200_001]
    log = spark.createDataFrame([("t", 0, o) for o in present + present[:4]], "topic string, partition int, offset long")
    probes = sorted({max(0, o + by) for o in present for by in (-2, -1, 0, 1, 2)} | {0, 65_535, 65_536, 100_000, 10**12})
    asked = spark.createDataFrame([("t", p, at) for p in (0, 1) for at in probes], "topic string, partition int, at long")
    got = as_set(records_before(asked, offset_blocks(log), "at", "n"))
    assert got == {("t", 0, at, sum(o < at for o in present)) for at in probes} | {("t", 1, at, 0) for at in probes}


def test_renumbering_again_changes_nothing(spark, odd_dir):
    log = jobs.archive_scan(spark, odd_dir)
    once = renumber_records(log, offset_blocks(log))
    twice = renumber_records(once, offset_blocks(once))
    content = ["topic", "partition", "offset", "timestampType", F.sha2("value", 256)]
    assert as_set(once.select(*content)) == as_set(twice.select(*content)) and once.count() == twice.count()


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_resume_groups(spark, folder, work):
    from tests.conftest import data_root

    d = f"{data_root()}/{folder}"
    present = offsets_of(d)
    commits = brute.rows(d, "committed_offsets")
    partitions = {(p["topic"], p["partition"]) for p in brute.rows(d, "partition_state") if p["cluster"] == "kc-west"}
    want = set()
    for group, topic in {(c["group_id"], c["topic"]) for c in commits}:
        for t, partition in partitions:
            if t == topic:
                held = present.get((t, partition), [])
                end = held[-1] + 1 if held else 0
                own = [c["offset"] for c in commits if (c["group_id"], c["topic"], c["partition"]) == (group, t, partition)]
                start = max([held[0] if held else 0, *[o for o in own if 0 <= o <= end]])
                want.add((group, t, partition, start, end, sum(o >= start for o in held)))
    first = jobs.resume_groups(spark, d, work)
    assert as_set(first) == want

    fields = "group_id string, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in LOG_SCHEMA)
    schema = spark.createDataFrame([], fields).schema
    read = read_published(spark, f"{work}/records", schema).select("group_id", "topic", "partition", "offset").collect()
    expected = Counter((g, t, p, o) for g, t, p, start, _, _ in want for o in present.get((t, p), []) if o >= start)
    assert Counter(map(tuple, read)) == expected
    starts = {r["group_id"]: json.loads(r["starts"]) for r in spark.read.parquet(f"{work}/starts").collect()}
    assert all(starts[g][t][str(p)] == start for g, t, p, start, _, _ in want)

    again = jobs.resume_groups(spark, d, work)
    assert again.count() == len(want) and again.where("records > 0 or start_offset <> next_offset").count() == 0
    assert read_published(spark, f"{work}/records", schema).count() == len(read)


@pytest.mark.parametrize(
    "job",
    [jobs.archive_dedup, jobs.compact_topics, jobs.erase_deleted_keys, jobs.produce_events, jobs.repair_text_payloads],
)
def test_writing_twice_adds_nothing(spark, odd_dir, work, job):
    other = spark.createDataFrame([(b"k", b"v", "kept", 0, 1, datetime(2026, 3, 2), 0)], LOG_SCHEMA)
    publish(other, work, "other")
    first, second = job(spark, odd_dir, work), job(spark, odd_dir, work)
    assert first.count() == second.count() > 0 and first.exceptAll(second).count() == 0
    everything = read_published(spark, work, LOG_SCHEMA)
    assert everything.count() == second.count() + 1 and everything.where("topic = 'kept'").count() == 1


def test_a_failed_write_leaves_the_archive_as_it_was(spark, work):
    rows = spark.createDataFrame([(b"k", b"v", "t", 0, 1, datetime(2026, 3, 2), 0)], LOG_SCHEMA)
    publish(rows, work, "p")
    with pytest.raises(Exception, match="made to fail"):
        publish(rows.withColumn("key", F.raise_error(F.lit("made to fail")).cast("binary")), work, "p")
    assert read_published(spark, work, LOG_SCHEMA).select("key").first()[0] == b"k"
    with pytest.raises(ValueError):
        publish(rows, work, "no/../name")
    assert read_published(spark, f"{work}/nothing", LOG_SCHEMA).count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_repair_text_payloads(spark, folder):
    from tests.conftest import data_root

    d = f"{data_root()}/{folder}"
    want = set()
    for r in brute.distinct_records(brute.rows(d, "topic_records")):
        try:
            text = (r["value"] or b"").decode()
        except UnicodeDecodeError:
            continue
        if text.startswith("EventMessage [name=") and text.endswith("]"):
            name = text[len("EventMessage [name=") : -1]
            want.add((r["topic"], r["partition"], r["offset"], r["key"], None if name == "null" else name))
    got = jobs.repair_text_payloads(spark, d)
    assert got.columns == ["topic", "partition", "offset", "key", "name", "value"]
    rows = as_set(got)
    assert {r[:5] for r in rows} == want and len(want) > 0
    assert all(json.loads(r[5]) == {"name": r[4]} for r in rows)


def test_payload_members(spark, odd_dir):
    kinds = {str: "string", bool: "boolean", type(None): "null", dict: "object", list: "array", int: "number", float: "number"}
    odd = [b'{"a.b":{"x":1},"a b":[],"":null,"c":1,"c":"x"}', b'{"n\\u0061me":"x","Name":true}', b"{}", b'"name"', b' {"name":1e2}\n']
    rows = [(None, v, "made", 0, i, datetime(2026, 3, 2), 0) for i, v in enumerate(odd + odd[:1])]
    log = jobs.archive_scan(spark, odd_dir).unionByName(spark.createDataFrame(rows + rows[:2], LOG_SCHEMA))
    want = Counter()
    records = [r for r in brute.distinct_records(brute.rows(odd_dir, "topic_records"))]
    for topic, value in [(r["topic"], r["value"]) for r in records] + [("made", r[1]) for r in rows]:
        if brute.decode(value)[1]:
            for member, held in json.loads(value).items():
                want[topic, member, kinds[type(held)]] += 1
    from tidelog.operators.audit import payload_members

    assert as_set(payload_members(log)) == {(*k, n) for k, n in want.items()}


def percentile(values: list[int], percent: int) -> int | None:
    values = sorted(values)
    return values[-(-len(values) * percent // 100) - 1] if values else None


@pytest.mark.parametrize("bits", [2, 12])
def test_exact_percentiles(spark, bits):
    values = {"one": [5], "hot": [i * i % 1009 - 300 for i in range(3000)], "tied": [7] * 50 + [-(10**12)], "two": [1, 2]}
    rows = [(k, v) for k, vs in values.items() for v in vs] + [("one", None), ("none", None)]
    df = spark.createDataFrame(rows, "k string, v long")
    got = as_set(exact_percentiles(df, ["k"], "v", {"low": 1, "half": 50, "most": 99, "all": 100}, bits))
    assert got == {(k, *[percentile(vs, p) for p in (1, 50, 99, 100)]) for k, vs in values.items()}


def test_percentiles_send_counts_not_values(spark, monkeypatch):
    plans = []

    def planned(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return broadcast_if_small(df)

    monkeypatch.setattr(percentiles, "broadcast_if_small", planned)
    df = spark.createDataFrame([("a", v * v) for v in range(999)] + [(None, 1), ("b", None)], "k string, waited long")
    assert [tuple(row) for row in exact_percentiles(df, ["k"], "waited", {"half": 50}).collect()] == [("a", 499 * 499)]
    dealt = [line for plan in plans for line in plan.splitlines() if "hashpartitioning" in line]
    assert dealt and not [line for line in dealt if "waited" in line or "_value" in line]



@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_delivery_latency(spark, folder):
    from tests.conftest import data_root

    d = f"{data_root()}/{folder}"
    events = {e["event_id"]: e for e in brute.rows(d, "outgoing_events")}.values()
    names = Counter((e["topic"], e["name"]) for e in events)
    arrived = {}
    for r in brute.rows(d, "topic_records"):
        if r["timestampType"] in (0, 1) and r["value"] is not None:
            key = r["topic"], r["value"]
            arrived[key] = min(arrived.get(key, r["timestamp"]), r["timestamp"])
    hours = defaultdict(lambda: [0, []])
    for e in events:
        if e["name"] is not None and names[e["topic"], e["name"]] == 1:
            hour = hours[e["topic"], e["created_at"].replace(minute=0, second=0, microsecond=0, tzinfo=None)]
            hour[0] += 1
            at = arrived.get((e["topic"], brute.encode(e["name"])))
            if at is not None:
                hour[1].append((at - e["created_at"]) // timedelta(microseconds=1))
    want = {(*k, n, len(v), percentile(v, 50), percentile(v, 99)) for k, (n, v) in hours.items()}
    got = jobs.delivery_latency(spark, d).withColumn("hour", F.date_format("hour", "yyyy-MM-dd HH"))
    assert as_set(got) == {(t, h.strftime("%Y-%m-%d %H"), *rest) for t, h, *rest in want}


def test_console_preview_prints_its_lines(spark, odd_dir, capsys):
    rows = jobs.console_preview(spark, odd_dir).orderBy("batch", "position").collect()
    printed = capsys.readouterr().out
    assert printed.count("-------- batch") == len({r["batch"] for r in rows})
    assert "\n".join(r["line"] for r in rows if r["batch"] == rows[0]["batch"]) in printed


def test_erased_keys_leave_every_topic(spark):
    """Made-up records: a key deleted in one partition, one deleted and written again, an empty key and none."""
    rows = [
        (b"gone", b"1", "a", 0, 1), (b"gone", None, "a", 0, 2), (b"gone", b"2", "b", 1, 9), (b"back", None, "a", 0, 3),
        (b"back", b"3", "a", 0, 4), (b"gone ", b"4", "a", 0, 5), (b"", b"", "a", 0, 6), (None, None, "a", 0, 7), (None, b"5", "a", 0, 8),
    ]
    log = spark.createDataFrame([(*r, datetime(2026, 3, 2), 0) for r in rows + rows[-3:]], LOG_SCHEMA)
    from tidelog.operators.offsets import without_deleted_keys

    kept = without_deleted_keys(log)
    assert sorted(r.offset for r in kept.collect()) == [2, 3, 4, 5, 6, 7, 8]
    assert without_deleted_keys(kept).count() == 7


def test_publishing_a_stream_again_adds_nothing(spark, odd_dir, work):
    first = jobs.publish_event_stream(spark, odd_dir, work).count()
    assert jobs.publish_event_stream(spark, odd_dir, work).count() == first > 0
