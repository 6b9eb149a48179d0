"""The watch over outbox and log, against a plain version and across restarts."""

from __future__ import annotations

from datetime import timedelta

import pytest

from tests import brute
from tidelog.plans import jobs

HOUR = timedelta(hours=1)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_overdue_events(spark, folder):
    from tests.conftest import data_root

    d = f"{data_root()}/{folder}"
    events = {e["event_id"]: e for e in brute.rows(d, "outgoing_events")}.values()
    arrived = {}
    for r in brute.rows(d, "topic_records"):
        if r["timestampType"] in (0, 1) and r["value"] is not None:
            key = r["topic"], r["value"]
            arrived[key] = min(arrived.get(key, r["timestamp"]), r["timestamp"])
    latest = max(e["created_at"] for e in events)
    want = set()
    for e in events:
        at = arrived.get((e["topic"], brute.encode(e["name"])))
        if e["created_at"] + HOUR <= latest and (at is None or at > e["created_at"] + HOUR):
            want.add((e["event_id"], e["topic"], e["name"]))
    got = jobs.delivery_watch(spark, d).collect()
    assert {(r.event_id, r.topic, r.name) for r in got} == want and len(got) == len(want)
