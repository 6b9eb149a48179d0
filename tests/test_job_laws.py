"""Laws stated for whole jobs: idempotent rewrites, exact splits, reruns that add nothing."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests import brute
from tidelog.operators.offsets import records
from tidelog.plans import jobs
from tidelog.schemas import LOG_COLUMNS
from tidelog.sources.archive import write_archive


def test_dedup_is_idempotent(spark, odd_dir, work):
    once = jobs.archive_dedup(spark, odd_dir)
    write_archive(records(once, *LOG_COLUMNS), f"{work}/again", mode="overwrite")
    twice = spark.read.parquet(f"{work}/again").select(*LOG_COLUMNS)
    assert once.count() == twice.count()
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_quarantine_splits_every_record_once(spark, odd_dir):
    bad = jobs.quarantine_bad_payloads(spark, odd_dir)
    recs = brute.distinct_records(brute.rows(odd_dir, "topic_records"))
    assert bad.count() == sum(1 for r in recs if brute.problem(r["value"]) is not None)
    # The decoded side lives next to the quarantine in the same write.
    path = bad.inputFiles()[0].split("/status=")[0]
    good = spark.read.parquet(path).where(F.col("status") == "decoded")
    assert good.count() + bad.count() == len(recs)
    keys = good.select("topic", "partition", "offset").intersect(bad.select("topic", "partition", "offset"))
    assert keys.count() == 0


def test_custom_processor_job(spark, odd_dir):
    got = sorted(
        ((r.topic, r.partition, r.offset, r.name, r.problem) for r in jobs.custom_batch_processor(spark, odd_dir).collect()),
        key=repr,
    )
    want = sorted(
        ((r["topic"], r["partition"], r["offset"], brute.decode(r["value"])[0], brute.problem(r["value"]))
         for r in brute.rows(odd_dir, "topic_records")),
        key=repr,
    )
    assert got == want


def test_scan_rejects_a_table_without_a_log_column(spark, small_dir, work):
    import pytest

    from tidelog.sources.archive import read_log

    path = f"{work}/partial"
    spark.read.parquet(f"{small_dir}/topic_records.parquet").drop("timestampType").write.parquet(path)
    with pytest.raises(ValueError):
        read_log(spark, path)
