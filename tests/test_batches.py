"""Rate-capped batch slicing and the console preview against brute force."""

from __future__ import annotations

from tests import brute
from tidelog.plans import jobs
from tidelog.sources.archive import read_table


def _render(b):
    if b is None:
        return "null"
    try:
        return b.decode("utf-8")
    except UnicodeDecodeError:
        return "0x" + b.hex()


def test_console_preview(spark, odd_dir):
    recs = [r for r in brute.distinct_records(brute.rows(odd_dir, "topic_records")) if r["topic"] == "orders.created"]
    start = {}
    for r in recs:
        start[r["partition"]] = min(start.get(r["partition"], r["offset"]), r["offset"])
    batches = {}
    for r in recs:
        batches.setdefault((r["offset"] - start[r["partition"]]) // 10000, []).append(r)
    want = {}
    for b, rs in batches.items():
        for i, r in enumerate(sorted(rs, key=lambda r: (r["partition"], r["offset"]))[:10], 1):
            want[(b, i)] = f"({_render(r['key'])},{_render(r['value'])})"
    got = {(r.batch, r.position): r.line for r in jobs.console_preview(spark, odd_dir).collect()}
    assert got == want
