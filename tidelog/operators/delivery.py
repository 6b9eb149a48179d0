"""The producer side: outbox events turned into records, and delivery checks.

An outbox row becomes one record: the event ``{"name": ...}`` encoded as
compact JSON in UTF-8, a null key and the target topic as given.  Repeated
outbox rows (retries) are one event and are published once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.functions.payload import (
    encode_event,
    event_text,
    is_text_form,
    keyed_name,
    random_name,
    text_form_name,
    utf8_text,
    with_decoded,
)
from tidelog.operators.hints import broadcast_if_small, computed
from tidelog.operators.offsets import records
from tidelog.operators.percentiles import exact_percentiles
from tidelog.schemas import RECORD_KEY

NAMINGS = ("given", "keyed", "random")


def outbox_events(outbox: DataFrame) -> DataFrame:
    """One row per distinct event id.

    Outbox retries are exact copies, so distinct rows are distinct events; the
    hash aggregation combines retries map-side.
    """
    return outbox.distinct()


def name_events(events: DataFrame, naming: str = "given") -> DataFrame:
    """Choose each event's name: as given, an MD5 of its id, or a fresh random UUID."""
    if naming == "given":
        return events
    if naming == "keyed":
        return events.withColumn("name", keyed_name("event_id"))
    if naming == "random":
        return events.withColumn("name", random_name())
    raise ValueError(f"naming must be one of {NAMINGS}")


def to_records(events: DataFrame) -> DataFrame:
    """Wrap events as outgoing records: topic as given, null key, encoded value."""
    return events.select(
        "event_id",
        "topic",
        "name",
        F.lit(None).cast("binary").alias("key"),
        encode_event("name").alias("value"),
    )


def produce(outbox: DataFrame, naming: str = "given") -> DataFrame:
    """Outgoing records for every distinct outbox event."""
    return to_records(name_events(outbox_events(outbox), naming))


def event_to_text(outbox: DataFrame) -> DataFrame:
    """The bean's text form of each event, the producer's fallback payload."""
    return outbox_events(outbox).select("event_id", event_text("name").alias("text_form"))


def _expected(outbox: DataFrame) -> DataFrame:
    return to_records(outbox_events(outbox))


def undelivered_events(outbox: DataFrame, log: DataFrame) -> DataFrame:
    """Events whose encoded payload never reached their topic.

    Delivery is matched by content: some record of the same topic carries the
    same bytes.  The log side is first reduced to its distinct (topic, value)
    pairs within the outbox's topics, with a partial aggregation.
    """
    expected = _expected(outbox)
    topics = broadcast_if_small(outbox.select("topic").distinct(), materialize=False)
    seen = log.join(topics, "topic", "left_semi").select("topic", "value").distinct()
    return (
        expected.join(seen, ["topic", "value"], "left_anti")
        .join(outbox_events(outbox).select("event_id", "created_at"), "event_id")
        .select("event_id", "topic", "name", "created_at")
    )


def redelivered_events(outbox: DataFrame, log: DataFrame) -> DataFrame:
    """Events whose payload was written to their topic more than once."""
    expected = _expected(outbox)
    topics = broadcast_if_small(outbox.select("topic").distinct(), materialize=False)
    copies = (
        records(log.join(topics, "topic", "left_semi"), "value")
        .groupBy("topic", "value")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    return (
        expected.join(copies, ["topic", "value"])
        .where(F.col("copies") >= 2)
        .select("event_id", "topic", "copies")
    )


def round_trip_mismatches(outbox: DataFrame) -> DataFrame:
    """Events whose name does not survive encoding and decoding exactly."""
    encoded = outbox_events(outbox).select("event_id", "name", encode_event("name").alias("value"))
    trip = with_decoded(encoded, name="decoded").select("event_id", "name", "decoded")
    return trip.where(~F.col("name").eqNullSafe(F.col("decoded")))


def replay_starts(commits: DataFrame, topic: str, group: str) -> DataFrame:
    """Per partition of ``topic``: the group's largest committed offset of 0 or more."""
    return (
        commits.where((F.col("group_id") == group) & (F.col("topic") == topic) & (F.col("offset") >= 0))
        .groupBy("partition")
        .agg(F.max("offset").alias("start"))
    )


def replay_records(log: DataFrame, starts: DataFrame, topic: str, target: str) -> DataFrame:
    """Distinct records of ``topic`` from each partition's start onward, addressed to ``target``.

    Partitions without a start replay from their first retained offset.
    """
    wanted = (
        log.where(F.col("topic") == topic)
        .join(broadcast_if_small(starts), "partition", "left")
        .where(F.col("start").isNull() | (F.col("offset") >= F.col("start")))
    )
    return (
        records(wanted, "key", "value")
        .select(
            F.col("partition").alias("source_partition"),
            F.col("offset").alias("source_offset"),
            F.lit(target).alias("topic"),
            "key",
            "value",
        )
    )


def delivery_latency(outbox: DataFrame, log: DataFrame) -> DataFrame:
    """How long events take from the outbox to their topic, per topic and hour of their creation.

    An event is recognised by its payload, so that those without a name, or with
    one that another event of the topic has too, are left out.  The latency is the
    earliest timestamp of its records less the time of creation, in microseconds;
    clocks may make it negative.  Percentiles are exact.
    """
    events = outbox_events(outbox).where(F.col("name").isNotNull())
    shared = events.groupBy("topic", "name").agg(F.count(F.lit(1)).alias("events"), F.min("created_at").alias("created_at"))
    expected = shared.where(F.col("events") == 1).select("topic", "created_at", encode_event("name").alias("value"))
    topics = broadcast_if_small(outbox.select("topic").distinct(), materialize=False)
    timed = log.where(F.col("timestampType").isin(0, 1)).join(topics, "topic", "left_semi")
    arrived = timed.groupBy("topic", "value").agg(F.min("timestamp").alias("arrived"))
    latency = F.unix_micros("arrived") - F.unix_micros("created_at")
    hour = F.date_trunc("hour", "created_at").alias("hour")
    # Payloads have done their work here; only times are kept for counting.
    measured = expected.join(arrived, ["topic", "value"], "left").select("topic", hour, latency.alias("latency"))
    measured = computed(measured)
    hours = measured.groupBy("topic", "hour").agg(
        F.count(F.lit(1)).alias("events"), F.count("latency").alias("delivered")
    )
    percentiles = exact_percentiles(measured, ["topic", "hour"], "latency", {"p50_us": 50, "p99_us": 99})
    return hours.join(percentiles, ["topic", "hour"], "left").select(
        "topic", "hour", "events", "delivered", "p50_us", "p99_us"
    )


def text_payloads(log: DataFrame) -> DataFrame:
    """Records whose payload is an event's text form, with the name in it and the JSON payload it should have been.

    The producer falls back to that form when it cannot encode an event.
    """
    text = utf8_text("value")
    found = records(log.where(is_text_form(text)), "key", "value")
    named = found.withColumn("name", text_form_name(text))
    return named.select(*RECORD_KEY, "key", "name", encode_event("name").alias("value"))
