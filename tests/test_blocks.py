"""Ordered scans give the same answers whatever their block size.

The scans run in blocks of offsets or commit times and carry answers across
block borders; tiny blocks put many borders inside every partition, so the
results must still equal the reference SQL, which scans whole partitions.
"""

from __future__ import annotations

import pytest

from tests.sqlcheck import assert_matches
from tidelog.operators import audit, offsets
from tidelog.plans.reference_sql import reference_sql
from tidelog.sources.archive import read_table

SQL = reference_sql()


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request):
    from tests.conftest import data_root

    return f"{data_root()}/{request.param}"


@pytest.mark.parametrize("block", [7, 500])
def test_offset_blocks(spark, folder, block):
    log = read_table(spark, folder, "topic_records")
    assert_matches(audit.offset_gap_ranges(log, block), SQL["offset_gap_ranges"], folder)
    assert_matches(audit.out_of_order_timestamps(log, block), SQL["out_of_order_timestamps"], folder)
    assert_matches(audit.late_record_share(log, block), SQL["late_record_share"], folder)


@pytest.mark.parametrize("seconds", [600, 3600])
def test_time_blocks(spark, folder, seconds):
    commits = read_table(spark, folder, "committed_offsets")
    assert_matches(offsets.offset_rewinds(commits, seconds), SQL["offset_rewinds"], folder)
    assert_matches(offsets.commit_cadence(commits, seconds), SQL["group_commit_cadence"], folder)


@pytest.mark.parametrize("seconds", [60, 3600])
def test_lag_time_blocks(spark, folder, seconds):
    commits = read_table(spark, folder, "committed_offsets")
    log = read_table(spark, folder, "topic_records")
    assert_matches(offsets.lag_at_commits(commits, log, seconds), SQL["consumer_lag_over_time"], folder)
