"""Streaming jobs: batches, restarts, exactly-once sinks and kept state."""

from __future__ import annotations

import json
import os
from datetime import datetime, timedelta, timezone
from tidelog.schemas import LOG_SCHEMA
from tidelog.sources import kafka_read_options, starting_offsets
from tidelog.sources.archive import read_log, read_written, write_archive
from tidelog.sources.versioned import VersionedWriter, read_versioned, write_versioned
from tidelog.streaming.consumer import AVAILABLE_NOW

T0 = datetime(2026, 3, 2, tzinfo=timezone.utc)


def _rows(topic, partition, offsets, value=b'{"name":"n"}', key=None):
    return [(key, value, topic, partition, o, T0 + timedelta(seconds=o), 0) for o in offsets]


def _land(spark, folder, rows):
    """Write made-up log rows as new files in a watched folder."""
    spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_kafka_options_keep_topic_names_whole():
    import pytest

    with pytest.raises(ValueError):
        kafka_read_options("b1:9092", ["orders.created,orders.updated"], 12)
    with pytest.raises(ValueError):
        kafka_read_options("b1:9092", [" events.v1"], 12)
    opts = kafka_read_options("b1:9092,b2:9092", ["orders.created", "Orders.Created"], partitions=12)
    assert opts["subscribe"] == "orders.created,Orders.Created"
    assert opts["kafka.security.protocol"] == "SASL_PLAINTEXT"
    assert opts["maxOffsetsPerTrigger"] == str(10000 * 12)
    assert opts["startingOffsets"] == "latest"
    assert opts["failOnDataLoss"] == "true"


def test_kafka_starts_from_saved_positions(spark):
    saved = spark.createDataFrame([("b", 1, 7), ("a", 0, 5), ("b", 0, 0)], "topic string, partition int, offset long")
    document = starting_offsets(saved)
    assert json.loads(document) == {"a": {"0": 5}, "b": {"0": 0, "1": 7}}
    assert kafka_read_options("b1:9092", ["a", "b"], 3, start=document)["startingOffsets"] == document


def test_state_table_always_grows_by_a_version(spark, work):
    path = f"{work}/state"
    write_versioned(spark.range(1), path, 7)
    writer = VersionedWriter(path)
    for n in range(2, 6):
        writer.write(spark.range(n))
        assert read_versioned(spark, path).count() == n
    assert sorted(os.listdir(path)) == ["v=000000000007", "v=000000000010", "v=000000000011"]


def test_topic_of_digits_stays_text(spark, work):
    rows = [(None, b"v", "007", 0, 1, None, 0)]
    log = spark.createDataFrame(rows, LOG_SCHEMA)
    write_archive(log, f"{work}/archive")
    assert [row.topic for row in read_log(spark, f"{work}/archive").collect()] == ["007"]
    write_archive(log.where("false"), f"{work}/none")
    assert read_written(spark, f"{work}/none", log).count() == 0
