"""Endpoint parsing and topology jobs against brute force over the registry tables."""

from __future__ import annotations

import pytest

from tests import brute
from tidelog.plans import jobs

# Endpoint split cases: (endpoint, host, port).
SPLITS = [
    ("PLAINTEXTSASL://b1.example:9092", "b1.example", 9092),
    ("b1.example:9092", "b1.example", 9092),
    ("SSL://[::1]:9093", "[::1]", 9093),
    ("SSL://[2001:db8::1]:9093", "[2001:db8::1]", 9093),
    ("PLAINTEXT://:9092", "", 9092),
    ("SSL://h:-1", "h", -1),
    ("PLAINTEXT://b1.example", None, None),
    ("b1.example", None, None),
    ("SSL://h:x", None, None),
    ("SSL://h: 9092", None, None),
    ("SSL://h:9092/", None, None),
    ("SSL://h:99999999999", None, None),
    ("SSL://h:9092\n", None, None),
    (None, None, None),
]


def _registry(d):
    regs = {}
    for r in brute.rows(d, "broker_registrations"):
        regs.setdefault((r["cluster"], r["broker_id"]), r["info"])
    return regs


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_endpoint_jobs(spark, folder):
    from tests.conftest import data_root

    d = f"{data_root()}/{folder}"
    regs = _registry(d)
    got = {(r.cluster, r.broker_id): (r.endpoint, r.host, r.port) for r in jobs.endpoint_host_port(spark, d).collect()}
    want = {}
    for k, info in regs.items():
        e = brute.first_endpoint(info)
        want[k] = (e, *brute.split_endpoint(e))
    assert got == want
    got_first = {(r.cluster, r.broker_id): r.endpoint for r in jobs.first_endpoint(spark, d).collect()}
    assert got_first == {k: v[0] for k, v in want.items()}

    addr = {k: brute.address(brute.protocol_endpoint(i, "PLAINTEXTSASL")) for k, i in regs.items()}
    addr = {k: a for k, a in addr.items() if a is not None}
    got_addr = {(r.cluster, r.broker_id): r.address for r in jobs.endpoint_by_protocol(spark, d).collect()}
    assert got_addr == addr

    lists = {}
    for (c, b), a in sorted(addr.items()):
        lists.setdefault(c, []).append(a)
    got_lists = {r.cluster: r.brokers for r in jobs.broker_list(spark, d).collect()}
    assert got_lists == {c: ",".join(v) for c, v in lists.items()}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_leader_jobs(spark, folder):
    from tests.conftest import data_root

    d = f"{data_root()}/{folder}"
    regs = _registry(d)
    meta = {}
    for r in brute.rows(d, "partition_state"):
        meta.setdefault((r["cluster"], r["topic"], r["partition"]), r["leader"])

    def split_of(c, leader):
        if leader is None or (c, leader) not in regs:
            return None, None
        return brute.split_endpoint(brute.first_endpoint(regs[(c, leader)]))

    got = {(r.cluster, r.topic, r.partition): (r.leader, r.host, r.port) for r in jobs.partition_leaders(spark, d).collect()}
    assert got == {k: (ld, *split_of(k[0], ld)) for k, ld in meta.items()}

    health = {}
    for (c, t, p), ld in meta.items():
        h = health.setdefault((c, t), [0, 0, 0, 0])
        h[0] += 1
        h[1] += ld is None
        h[2] += ld is not None and ld < 0
        h[3] += ld is not None and ld >= 0 and split_of(c, ld)[1] is None
    got_h = {(r.cluster, r.topic): [r.partitions, r.null_leaders, r.no_leader, r.unreachable] for r in jobs.topic_leader_health(spark, d).collect()}
    assert got_h == health
    dropped = {(r.cluster, r.topic): r.dropped for r in jobs.topic_leader_health(spark, d).collect()}
    assert dropped == {k: v[1] > 0 for k, v in health.items()}

    clusters = {c for c, _ in regs} | {c for c, _, _ in meta}
    summary = {}
    for c in clusters:
        brokers = [b for (cc, b) in regs if cc == c]
        readable = [b for b in brokers if brute.split_endpoint(brute.first_endpoint(regs[(c, b)]))[1] is not None]
        proto = [b for b in brokers if brute.address(brute.protocol_endpoint(regs[(c, b)], "PLAINTEXTSASL")) is not None]
        parts = [(k, ld) for k, ld in meta.items() if k[0] == c]
        leaderless = sum(1 for _, ld in parts if ld is None or ld < 0)
        unreachable = sum(1 for _, ld in parts if ld is not None and ld >= 0 and ld not in readable)
        summary[c] = (len(brokers), len(readable), len(proto), len(parts), leaderless, unreachable)
    got_s = {
        r.cluster: (r.brokers, r.readable_brokers, r.protocol_brokers, r.partitions, r.leaderless, r.unreachable_leaders)
        for r in jobs.cluster_health_summary(spark, d).collect()
    }
    assert got_s == summary


def test_launch_bootstrap(spark, mid_dir):
    regs = _registry(mid_dir)
    lists = {}
    for (c, b), info in sorted(regs.items()):
        a = brute.address(brute.protocol_endpoint(info, "PLAINTEXTSASL"))
        if a is not None:
            lists.setdefault(c, []).append(a)
    want = {
        r["launch_id"]: (r["cluster"], ",".join(lists[r["cluster"]]) if r["cluster"] in lists else None)
        for r in brute.rows(mid_dir, "consumer_launches")
        if len(r["args"]) >= 2
    }
    got = {r.launch_id: (r.cluster, r.brokers) for r in jobs.launch_bootstrap(spark, mid_dir).collect()}
    assert got == want
