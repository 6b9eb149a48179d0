"""Jobs over a folder of tables, one per question a data team asks of its topics.

Every job takes ``(spark, tables_dir)``: ``tables_dir`` holds the archived log
``topic_records`` of cluster ``kc-west`` and the metadata tables
(``outgoing_events``, ``committed_offsets``, ``broker_registrations``,
``partition_state``, ``consumer_launches``) as ``<name>.parquet``.  Jobs that
write (streams, producers, stores) keep their output, checkpoints and state
under a fresh folder inside the session's ``spark.checkpoint.dir`` and return
what they wrote, read back.

Jobs that write an archive take its path as ``archive``.  Each owns a part of it
(see ``tidelog.sources.parts``), so that running a job again replaces what it
wrote before and adds no rows.
"""

from __future__ import annotations

import logging
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidelog.functions.payload import with_decoded
from tidelog.operators import audit, batches, delays, delivery, history, launches, numbering, offsets, restart, topology
from tidelog.operators.hints import broadcast_if_small, computed
from tidelog.schemas import LOG_COLUMNS, LOG_SCHEMA, RECORD_KEY
from tidelog.session import run_dir, table_path
from tidelog.sources.archive import read_log, read_table
from tidelog.sources.parts import publish, read_published
from tidelog.sources.versioned import VersionedWriter, complete_version, read_versioned
from tidelog.streaming import jobs as streams
from tidelog.streaming.consumer import drain
from tidelog.streaming.deliveries import REPORT, watch_deliveries
from tidelog.streaming.gaps import WAIT_SECONDS, gap_alarms, saved_runs, watch_gaps

logger = logging.getLogger(__name__)

CLUSTER = "kc-west"
MAIN_TOPIC = "orders.created"
UPDATES_TOPIC = "orders.updated"
AUDIT_TOPIC = "audit.trail"
FIRST_START = "2026-03-05T00:00:00Z"
POSITIONS_AS_OF = "2026-03-05T12:00:00Z"
ARCHIVED_WEEK = ("2026-03-02T00:00:00Z", "2026-03-09T00:00:00Z")
ARCHIVER_GROUP = "orders-archiver"
REPLAY_GROUP = "replay-tool"
REPLAY_TARGET = "orders.created.replay"
WIDE_TARGET = "orders.created.wide"
WIDE_PARTITIONS = 48
SUBSCRIBED = ["Orders.Created", "audit.trail", "orders.created,orders.updated", " events.v1"]
LISTED_TOPICS = ["orders.created", "user.signup", "dlq.orders", "empty.topic", "Orders.Created"]
LOOKUP_TOPICS = ["orders.created", "metrics.raw", "user.signup", "events.v1", "payments.settled", "missing.topic"]


def _log(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "topic_records")


def _t(spark: SparkSession, d: str, name: str) -> DataFrame:
    return read_table(spark, d, name)


# ---------------------------------------------------------------- scans and sinks


def archive_scan(spark: SparkSession, d: str) -> DataFrame:
    """The whole archive as a bounded table with the declared log schema."""
    return read_log(spark, table_path(d, "topic_records"))


def _published(records: DataFrame, archive: str | None, part: str) -> DataFrame:
    """Write records as a part of an archive, a fresh one when no path is given, and read them back."""
    spark = records.sparkSession
    archive = archive or f"{run_dir(spark, part)}/archive"
    publish(records, archive, part)
    return read_published(spark, archive, records.schema, part)


def archive_dedup(spark: SparkSession, d: str, archive: str | None = None) -> DataFrame:
    """Rewrite the archive with replayed copies removed, stored by topic."""
    return _published(offsets.records(_log(spark, d), *LOG_COLUMNS).select(*LOG_COLUMNS), archive, "records")


def compact_topics(spark: SparkSession, d: str, archive: str | None = None) -> DataFrame:
    """The archive reduced to the newest record of every message key, without deleted keys, stored by topic."""
    return _published(offsets.newest_by_key(_log(spark, d)).select(*LOG_COLUMNS), archive, "compacted")


def erase_deleted_keys(spark: SparkSession, d: str, archive: str | None = None) -> DataFrame:
    """The archive without the data of deleted keys, such as former customers, stored by topic."""
    return _published(offsets.without_deleted_keys(_log(spark, d)).select(*LOG_COLUMNS), archive, "erased")


def key_history(spark: SparkSession, d: str, archive: str | None = None) -> DataFrame:
    """Every value that each key has held, from which record until which, stored by topic."""
    return _published(history.key_history(_log(spark, d)), archive, "history")


def widen_topic(spark: SparkSession, d: str, archive: str | None = None) -> DataFrame:
    """Copy orders.created into a topic with 48 partitions, so that rate-capped consumers drain it faster."""
    log = _log(spark, d).where(F.col("topic") == MAIN_TOPIC)
    return _published(numbering.widen_topic(log, WIDE_TARGET, WIDE_PARTITIONS), archive, "widened")


def join_topics(spark: SparkSession, d: str) -> DataFrame:
    """Every order update with the order record of its key that was current then."""
    return history.join_current(_log(spark, d), UPDATES_TOPIC, MAIN_TOPIC, "created_")


def rebuild_topics(spark: SparkSession, d: str, archive: str | None = None, positions: str | None = None) -> DataFrame:
    """Rebuild the archive with gap-free offsets and translate every group's saved position.

    The records go to ``archive``, stored by topic, and the new positions to the
    table ``positions``.  Returned are the positions, old and new.
    """
    log = _log(spark, d)
    blocks = computed(numbering.offset_blocks(log))
    _published(numbering.renumber_records(log, blocks), archive, "rebuilt")
    positions = positions or f"{run_dir(spark, 'rebuilt-positions')}/positions"
    VersionedWriter(positions).write(numbering.translate_positions(_t(spark, d, "committed_offsets"), blocks))
    return read_versioned(spark, positions)


def resume_groups(spark: SparkSession, d: str, target: str | None = None) -> DataFrame:
    """Restart every consumer group from its saved positions, write what it reads and save where it got to.

    ``target`` keeps the records read (``records``), the start documents of the
    last run (``starts``) and the saved positions (``positions``), which count
    beside the commits.  They are saved only once the records are written,
    and a run that failed before is repeated as it was: what it wrote is
    replaced.  When nothing new has arrived, another run reads nothing.
    """
    target = target or run_dir(spark, "resume_groups")
    log, commits = _log(spark, d), _t(spark, d, "committed_offsets").select(*offsets.GROUP_KEY, "offset")
    saved = read_versioned(spark, f"{target}/positions")
    if saved is not None:
        commits = commits.unionByName(saved)
    # A run is numbered after the positions that it starts from, so that a repeated one has the same number.
    run = complete_version(spark, f"{target}/positions") + 1
    ranges = computed(restart.restart_ranges(commits, _t(spark, d, "partition_state"), log, CLUSTER))
    documents = computed(restart.start_documents(ranges))
    VersionedWriter(f"{target}/starts").write(documents)
    publish(restart.read_groups(log, documents), f"{target}/records", f"run-{run}")
    reached = ranges.select(*offsets.GROUP_KEY, F.col("next_offset").alias("offset"))
    VersionedWriter(f"{target}/positions").write(reached)
    return ranges


def offsets_by_hour(spark: SparkSession, d: str) -> DataFrame:
    """For every partition and hour of the archived week, the first offset to read from."""
    return offsets.offsets_by_hour(_log(spark, d), *ARCHIVED_WEEK)


def topic_subscribe(spark: SparkSession, d: str) -> DataFrame:
    """Records of the subscribed topics; names match exactly and are never split."""
    return (
        _log(spark, d)
        .where(F.col("topic").isin(SUBSCRIBED))
        .select("topic", "partition", "offset", "value")
    )


# ---------------------------------------------------------------- payloads


def decode_events(spark: SparkSession, d: str) -> DataFrame:
    """Every record's decoded name and whether its payload holds a JSON object."""
    decoded = with_decoded(_log(spark, d).select(*RECORD_KEY, "value"), problem="problem").select(
        *RECORD_KEY, "name", F.col("problem").isNull().alias("decoded")
    )
    return offsets.records(decoded, "name", "decoded")


def quarantine_bad_payloads(spark: SparkSession, d: str) -> DataFrame:
    """Split records into a decoded table and a quarantine, in one pass.

    Both land in one write partitioned by status, so every record is in
    exactly one of ``status=decoded`` and ``status=quarantine``.
    """
    out = f"{run_dir(spark, 'quarantine')}/records"
    recs = offsets.records(_log(spark, d), "key", "value", "timestamp", "timestampType")
    tagged = with_decoded(recs, problem="reason").select(
        *LOG_COLUMNS,
        "name",
        "reason",
        F.when(F.col("reason").isNull(), F.lit("decoded")).otherwise(F.lit("quarantine")).alias("status"),
    )
    tagged.write.mode("overwrite").partitionBy("status").parquet(out)
    return (
        spark.read.parquet(out)
        .where(F.col("status") == "quarantine")
        .select("topic", "partition", "offset", "value", "reason")
    )


def duplicate_event_names(spark: SparkSession, d: str) -> DataFrame:
    """Event names carried by two or more records of a topic; random names never repeat."""
    return audit.duplicate_event_names(_log(spark, d))


def nonconforming_names(spark: SparkSession, d: str) -> DataFrame:
    """Records whose decoded name is not a canonical lower-case UUID."""
    return audit.nonconforming_names(_log(spark, d))


# ---------------------------------------------------------------- offsets


def earliest_offsets(spark: SparkSession, d: str) -> DataFrame:
    """First retained offset of every partition in the archive."""
    return offsets.earliest_offsets(_log(spark, d))


def latest_offsets(spark: SparkSession, d: str) -> DataFrame:
    """End of every partition in the archive: the next offset to be written."""
    return offsets.latest_offsets(_log(spark, d))


def topic_partitions(spark: SparkSession, d: str) -> DataFrame:
    """Partitions of the listed topics in kc-west's metadata; names match exactly."""
    return offsets.topic_partitions(_t(spark, d, "partition_state"), LISTED_TOPICS, CLUSTER)


def default_offsets(spark: SparkSession, d: str) -> DataFrame:
    """Latest offset of every kc-west metadata partition, 0 when the log has none."""
    return offsets.default_offsets(_t(spark, d, "partition_state"), _log(spark, d), "latest", CLUSTER)


def read_last_offsets(spark: SparkSession, d: str) -> DataFrame:
    """Default latest offsets of several topics, dropping topics with a leaderless partition."""
    return offsets.read_last_offsets(
        _t(spark, d, "partition_state"), _log(spark, d), LOOKUP_TOPICS, "latest", CLUSTER
    )


def merge_offsets(spark: SparkSession, d: str) -> DataFrame:
    """A group's stored positions merged with the log's ends on the topics it commits on."""
    commits = _t(spark, d, "committed_offsets").where(F.col("group_id") == ARCHIVER_GROUP)
    stored = commits.groupBy("topic", "partition").agg(F.max("offset").alias("offset"))
    log = _log(spark, d).join(broadcast_if_small(commits.select("topic").distinct(), materialize=False), "topic", "left_semi")
    return offsets.merge_offsets(offsets.latest_offsets(log), stored)


def consumer_lag(spark: SparkSession, d: str) -> DataFrame:
    """How far each group's position is behind the end of each partition."""
    return offsets.consumer_lag(_t(spark, d, "committed_offsets"), _log(spark, d))


def consumer_lag_over_time(spark: SparkSession, d: str) -> DataFrame:
    """Every commit's lag behind the log end at the time it was made."""
    return offsets.lag_at_commits(_t(spark, d, "committed_offsets"), _log(spark, d))


def consume_delay(spark: SparkSession, d: str) -> DataFrame:
    """How long records wait until each group has committed a position past them, per topic and hour."""
    return delays.consume_delay(_log(spark, d), _t(spark, d, "committed_offsets"))


def group_commit_cadence(spark: SparkSession, d: str) -> DataFrame:
    """Per group and partition: commits, median interval between commits and the longest stall."""
    return offsets.commit_cadence(_t(spark, d, "committed_offsets"))


def invalid_committed_offsets(spark: SparkSession, d: str) -> DataFrame:
    """Commits that cannot be resumed from, with the first problem that applies."""
    return offsets.invalid_committed_offsets(_t(spark, d, "committed_offsets"), _log(spark, d))


def uncommitted_partitions(spark: SparkSession, d: str) -> DataFrame:
    """Partitions of a group's topics on which it never committed a usable position."""
    return offsets.uncommitted_partitions(
        _t(spark, d, "committed_offsets"), _t(spark, d, "partition_state"), CLUSTER
    )


def positions_as_of(spark: SparkSession, d: str) -> DataFrame:
    """Each group's committed position per partition as of a chosen time."""
    return offsets.positions_as_of(_t(spark, d, "committed_offsets"), POSITIONS_AS_OF)


def offset_rewinds(spark: SparkSession, d: str) -> DataFrame:
    """Commits that move a group's position backwards on a partition."""
    return offsets.offset_rewinds(_t(spark, d, "committed_offsets"))


def offset_store_upsert(spark: SparkSession, d: str, store: str | None = None) -> DataFrame:
    """Upsert all commits into a position store keyed by group, topic and partition.

    The new version folds the previous one with the commits, so rerunning with
    the same commits leaves the store unchanged.
    """
    store = store or f"{run_dir(spark, 'offset_store')}/positions"
    commits = _t(spark, d, "committed_offsets").select(
        "group_id", "topic", "partition", "offset", "committed_at"
    )
    current = read_versioned(spark, store)
    merged = offsets.store_positions(commits if current is None else commits.unionByName(current))
    VersionedWriter(store).write(merged)
    return read_versioned(spark, store)


# ---------------------------------------------------------------- audits


def partition_offset_summary(spark: SparkSession, d: str) -> DataFrame:
    """Per partition: offset range, records, missing offsets, replayed rows, time range."""
    return audit.partition_offset_summary(_log(spark, d))


def offset_gap_ranges(spark: SparkSession, d: str) -> DataFrame:
    """Every run of missing offsets inside each partition's retained range."""
    return audit.offset_gap_ranges(_log(spark, d))


def duplicate_offset_rows(spark: SparkSession, d: str) -> DataFrame:
    """Positions stored more than once, and whether the copies differ."""
    return audit.duplicate_offset_rows(_log(spark, d))


def out_of_order_timestamps(spark: SparkSession, d: str) -> DataFrame:
    """Records timestamped earlier than some lower offset of their partition."""
    return audit.out_of_order_timestamps(_log(spark, d))


def partition_skew(spark: SparkSession, d: str) -> DataFrame:
    """Share of records per partition within its topic and overall."""
    return audit.partition_skew(_log(spark, d))


def key_skew_top(spark: SparkSession, d: str) -> DataFrame:
    """The five most frequent keys of each topic."""
    return audit.key_skew_top(_log(spark, d))


def partition_coverage(spark: SparkSession, d: str) -> DataFrame:
    """kc-west metadata partitions against partitions with records in the log."""
    return audit.partition_coverage(_t(spark, d, "partition_state"), _log(spark, d), CLUSTER)


def payload_size_stats(spark: SparkSession, d: str) -> DataFrame:
    """Payload size profile per topic: records, nulls, bytes, range, standard-size count."""
    return audit.payload_size_stats(_log(spark, d))


def late_record_share(spark: SparkSession, d: str) -> DataFrame:
    """Per topic and day: share of create-time records that arrived behind a lower offset, and the worst delay."""
    return audit.late_record_share(_log(spark, d))


def tombstone_share(spark: SparkSession, d: str) -> DataFrame:
    """Per topic and day: share of null payloads among keyed records, and unkeyed nulls."""
    return audit.tombstone_share(_log(spark, d))


def topic_throughput_by_minute(spark: SparkSession, d: str) -> DataFrame:
    """Records and payload bytes per topic and minute, against the per-partition consumer cap."""
    return audit.topic_throughput(_log(spark, d))


def payload_members(spark: SparkSession, d: str) -> DataFrame:
    """JSON members and value types that each topic carries, to notice events with other fields than a name."""
    return audit.payload_members(_log(spark, d))


def approx_distinct_keys(spark: SparkSession, d: str) -> DataFrame:
    """Estimated distinct keys per topic (HyperLogLog++)."""
    return audit.approx_distinct_keys(_log(spark, d))


def approx_distinct_names(spark: SparkSession, d: str) -> DataFrame:
    """Estimated distinct decoded names per topic (HyperLogLog++)."""
    return audit.approx_distinct_names(_log(spark, d))


def approx_heavy_keys(spark: SparkSession, d: str) -> DataFrame:
    """Keys holding at least 1% of their topic's records, with their share."""
    return audit.heavy_keys(_log(spark, d))


def approx_payload_size_quantiles(spark: SparkSession, d: str) -> DataFrame:
    """Approximate p50, p90 and p99 payload size per topic."""
    return audit.approx_payload_size_quantiles(_log(spark, d))


# ---------------------------------------------------------------- batches


def rate_capped_batches(spark: SparkSession, d: str) -> DataFrame:
    """Every capped 10-second batch of every partition, with its count and offset range."""
    return batches.rate_capped_batches(_log(spark, d))


def rate_capped_read(spark: SparkSession, d: str) -> DataFrame:
    """The first capped batch of every partition, read from its first retained offset."""
    log = _log(spark, d)
    cursor = offsets.earliest_offsets(log).withColumnRenamed("offset", "start")
    return batches.capped_slice(log, cursor).select(*LOG_COLUMNS)


def backlog_batches(spark: SparkSession, d: str) -> DataFrame:
    """Capped batches and seconds needed to drain each partition."""
    return batches.backlog_batches(_log(spark, d))


def batch_head(spark: SparkSession, d: str) -> DataFrame:
    """First ten records of each capped batch of orders.created and whether more follow."""
    return batches.batch_head(_log(spark, d), MAIN_TOPIC)


def console_preview(spark: SparkSession, d: str) -> DataFrame:
    """Print and return readable (key,value) lines for the head of each capped batch of orders.created."""
    preview = computed(batches.console_preview(_log(spark, d), MAIN_TOPIC))
    # Ten lines a batch, fetched one partition at a time.
    for row in preview.orderBy("batch", "position").toLocalIterator():
        if row["position"] == 1:
            print(f"-------- batch {row['batch']} --------")
        print(row["line"])
    return preview


# ---------------------------------------------------------------- topology


def first_endpoint(spark: SparkSession, d: str) -> DataFrame:
    """First advertised endpoint of each broker registration."""
    return topology.first_endpoints(_t(spark, d, "broker_registrations"))


def endpoint_host_port(spark: SparkSession, d: str) -> DataFrame:
    """Each broker's first endpoint split into host and port."""
    return topology.endpoint_host_port(_t(spark, d, "broker_registrations"))


def endpoint_by_protocol(spark: SparkSession, d: str) -> DataFrame:
    """Each broker's host:port for the PLAINTEXTSASL protocol."""
    return topology.protocol_addresses(_t(spark, d, "broker_registrations"))


def broker_list(spark: SparkSession, d: str) -> DataFrame:
    """Bootstrap server string per cluster."""
    return topology.broker_list(_t(spark, d, "broker_registrations"))


def partition_leaders(spark: SparkSession, d: str) -> DataFrame:
    """Every partition with its leader's host and port."""
    return topology.partition_leaders(_t(spark, d, "partition_state"), _t(spark, d, "broker_registrations"))


def topic_leader_health(spark: SparkSession, d: str) -> DataFrame:
    """Leaderless and unreachable partitions per topic, and whether offset lookup drops it."""
    return topology.topic_leader_health(_t(spark, d, "partition_state"), _t(spark, d, "broker_registrations"))


def cluster_health_summary(spark: SparkSession, d: str) -> DataFrame:
    """One line per cluster: brokers, readable brokers, partitions, leaderless, unreachable."""
    return topology.cluster_health_summary(_t(spark, d, "partition_state"), _t(spark, d, "broker_registrations"))


def leader_broker_load(spark: SparkSession, d: str) -> DataFrame:
    """Partitions and topics led by each broker, and whether it is registered."""
    return topology.leader_broker_load(_t(spark, d, "partition_state"), _t(spark, d, "broker_registrations"))


# ---------------------------------------------------------------- launches


def launch_validation(spark: SparkSession, d: str) -> DataFrame:
    """Argument checks and effective settings of every consumer launch; logs rejected ones."""
    checked = launches.launch_validation(_t(spark, d, "consumer_launches"))
    launches.log_rejected_launches(checked)
    return checked


def launch_effective_source(spark: SparkSession, d: str) -> DataFrame:
    """Whether each launch's topic argument names a topic of its cluster, and how many partitions it reads."""
    return launches.launch_effective_source(_t(spark, d, "consumer_launches"), _t(spark, d, "partition_state"))


def launch_bootstrap(spark: SparkSession, d: str) -> DataFrame:
    """Bootstrap server string each launch would connect with."""
    return launches.launch_bootstrap(_t(spark, d, "consumer_launches"), _t(spark, d, "broker_registrations"))


def launch_start_positions(spark: SparkSession, d: str) -> DataFrame:
    """Where each kc-west launch starts in every partition of its topic."""
    return launches.launch_start_positions(
        _t(spark, d, "consumer_launches"), _t(spark, d, "partition_state"), _log(spark, d), CLUSTER
    )


def downtime_skipped_records(spark: SparkSession, d: str) -> DataFrame:
    """Records a restarted consumer skips between the previous stop and its launch."""
    return launches.downtime_skipped_records(_t(spark, d, "consumer_launches"), _log(spark, d), CLUSTER)


# ---------------------------------------------------------------- producer side


def _produce(spark: SparkSession, d: str, archive: str | None, part: str, naming: str) -> DataFrame:
    recs = delivery.produce(_t(spark, d, "outgoing_events"), naming)
    return _published(recs.select("event_id", "topic", "name", "key", "value"), archive, part)


def produce_events(spark: SparkSession, d: str, archive: str | None = None) -> DataFrame:
    """Publish every distinct outbox event to the archive, stored by topic."""
    return _produce(spark, d, archive, "produced", "given").drop("name")


def produce_keyed_events(spark: SparkSession, d: str, archive: str | None = None) -> DataFrame:
    """Publish every distinct event named by the MD5 of its id."""
    return _produce(spark, d, archive, "produced-keyed", "keyed")


def produce_random_events(spark: SparkSession, d: str, archive: str | None = None) -> DataFrame:
    """Publish every distinct event named by a fresh random UUID; read back once written."""
    return _produce(spark, d, archive, "produced-random", "random")


def repair_text_payloads(spark: SparkSession, d: str, archive: str | None = None) -> DataFrame:
    """Publish events again as JSON that the producer sent in their text form, under their own topic."""
    return _published(delivery.text_payloads(_log(spark, d)), archive, "repaired")


def delivery_latency(spark: SparkSession, d: str) -> DataFrame:
    """Events, delivered events and exact median and 99th percentile of their latency, per topic and hour."""
    return delivery.delivery_latency(_t(spark, d, "outgoing_events"), _log(spark, d))


def event_to_text(spark: SparkSession, d: str) -> DataFrame:
    """The bean text form of every outbox event."""
    return delivery.event_to_text(_t(spark, d, "outgoing_events"))


def undelivered_events(spark: SparkSession, d: str) -> DataFrame:
    """Outbox events whose encoded payload never reached their topic."""
    return delivery.undelivered_events(_t(spark, d, "outgoing_events"), _log(spark, d))


def redelivered_events(spark: SparkSession, d: str) -> DataFrame:
    """Outbox events whose payload was written to their topic more than once."""
    return delivery.redelivered_events(_t(spark, d, "outgoing_events"), _log(spark, d))


def round_trip_mismatches(spark: SparkSession, d: str) -> DataFrame:
    """Outbox events whose name does not survive encoding and decoding."""
    return delivery.round_trip_mismatches(_t(spark, d, "outgoing_events"))


def replay_topic_range(spark: SparkSession, d: str, archive: str | None = None) -> DataFrame:
    """Republish a topic from a group's saved positions into a replay topic.

    The start positions are read once and frozen before any record is read.
    """
    starts = delivery.replay_starts(_t(spark, d, "committed_offsets"), MAIN_TOPIC, REPLAY_GROUP)
    replay = delivery.replay_records(_log(spark, d), computed(starts), MAIN_TOPIC, REPLAY_TARGET)
    return _published(replay, archive, "replayed")


# ---------------------------------------------------------------- streams


def consume_topic(spark: SparkSession, d: str) -> DataFrame:
    """The consumer job on one topic, capped per partition, drained and read back from its Parquet sink."""
    work = run_dir(spark, "consume_topic")
    log = _log(spark, d).where(F.col("topic") == MAIN_TOPIC).select(*LOG_COLUMNS, "_metadata.file_path")
    batches.plan_slices(log, f"{work}/plan")
    drain(streams.consume_capped(spark, log, f"{work}/plan", work))
    columns = "topic string, partition int, offset long, timestamp timestamp, name string"
    return spark.read.schema(columns).parquet(f"{work}/out").drop("batch")


def consume_from_latest(spark: SparkSession, d: str) -> DataFrame:
    """Consume audit.trail from the partition ends frozen at the job's first start."""
    work = run_dir(spark, "consume_from_latest")
    drain(streams.consume_from_latest(spark, table_path(d, "topic_records"), work, AUDIT_TOPIC, FIRST_START))
    return spark.read.schema("partition int, offset long, name string").parquet(f"{work}/out")


def consume_rate_capped(spark: SparkSession, d: str) -> DataFrame:
    """Drain every topic as a stream capped per partition, keeping record coordinates."""
    work = run_dir(spark, "consume_rate_capped")
    log = _log(spark, d).select(*RECORD_KEY, "_metadata.file_path")
    batches.plan_slices(log, f"{work}/plan")
    drain(streams.consume_all(spark, log, f"{work}/plan", work))
    return spark.read.schema("topic string, partition int, offset long").parquet(f"{work}/out").drop("batch")


def consume_progress(spark: SparkSession, d: str) -> DataFrame:
    """What each batch of the capped consumer read from every partition, to see its progress and that the cap holds."""
    work = run_dir(spark, "consume_progress")
    log = _log(spark, d).select(*RECORD_KEY, "_metadata.file_path")
    batches.plan_slices(log, f"{work}/plan")
    drain(streams.log_progress(spark, log, f"{work}/plan", work))
    columns = "batch long, topic string, partition int, records long, rows long, first_offset long, last_offset long"
    logged = spark.read.schema(columns).parquet(f"{work}/progress")
    return logged.select("batch", "topic", "partition", "records", "rows", "first_offset", "last_offset")


def custom_batch_processor(spark: SparkSession, d: str) -> DataFrame:
    """The consumer with a user-supplied processor: here, the payload classifier.

    Drained with an available-now trigger: the run reads what is there and stops.
    """
    work = run_dir(spark, "custom_processor")

    def classify(stream: DataFrame) -> DataFrame:
        decoded = with_decoded(stream, problem="problem")
        return decoded.select("topic", "partition", "offset", "name", "problem")

    from tidelog.sources.archive import stream_log
    from tidelog.streaming.consumer import consume

    q = consume(
        stream_log(spark, table_path(d, "topic_records")),
        checkpoint=f"{work}/checkpoint",
        sink=f"{work}/out",
        processor=classify,
        trigger=streams.AVAILABLE_NOW,
    )
    drain(q)
    return spark.read.parquet(f"{work}/out")


def mirror_topics_to_table(spark: SparkSession, d: str) -> DataFrame:
    """Copy every topic into a table stored by topic, with names decoded."""
    work = run_dir(spark, "mirror")
    drain(streams.mirror_topics(spark, table_path(d, "topic_records"), work))
    mirrored = StructType([*LOG_SCHEMA.fields, StructField("name", StringType())])
    return spark.read.schema(mirrored).parquet(f"{work}/mirror")


def stream_topic_counts(spark: SparkSession, d: str) -> DataFrame:
    """Running row counts per topic, maintained as the archive streams in."""
    work = run_dir(spark, "topic_counts")
    drain(streams.topic_counts(spark, table_path(d, "topic_records"), work))
    return read_versioned(spark, f"{work}/counts")


def stream_latest_offsets(spark: SparkSession, d: str) -> DataFrame:
    """Each partition's end offset, maintained as the archive streams in."""
    work = run_dir(spark, "latest_offsets")
    drain(streams.latest_offsets_stream(spark, table_path(d, "topic_records"), work))
    return read_versioned(spark, f"{work}/latest")


def stream_dedup_replays(spark: SparkSession, d: str) -> DataFrame:
    """The archive streamed with each position emitted once."""
    work = run_dir(spark, "dedup_replays")
    drain(streams.dedup_replays(spark, table_path(d, "topic_records"), work))
    return spark.read.schema(LOG_SCHEMA).parquet(f"{work}/out")


def stream_commit_positions(spark: SparkSession, d: str) -> DataFrame:
    """Consume orders.created and store the next position per partition after every batch."""
    work = run_dir(spark, "commit_positions")
    drain(streams.commit_positions(spark, table_path(d, "topic_records"), work, MAIN_TOPIC))
    return read_versioned(spark, f"{work}/positions").select("topic", "partition", "position")


def stream_dead_letter(spark: SparkSession, d: str) -> DataFrame:
    """Decode the archive as it streams; undecodable rows go to a dead-letter table."""
    work = run_dir(spark, "dead_letter")
    drain(streams.dead_letter(spark, table_path(d, "topic_records"), work))
    return spark.read.parquet(f"{work}/dead_letter").select("topic", "partition", "offset", "value", "reason")


def publish_event_stream(spark: SparkSession, d: str, target: str | None = None) -> DataFrame:
    """Publish outbox events as a stream, one record per event id.

    ``target`` holds the archive and the stream's progress, so that another run
    on it publishes only events that are new.
    """
    target = target or run_dir(spark, "publish_stream")
    archive = f"{target}/archive"
    drain(streams.publish_events(spark, table_path(d, "outgoing_events"), target, archive))
    return spark.read.schema("event_id long, topic string, key binary, value binary").parquet(archive)


def delivery_watch(spark: SparkSession, d: str) -> DataFrame:
    """Watch outbox and log as streams and report events whose record has not reached its topic within an hour."""
    work = run_dir(spark, "delivery_watch")
    drain(watch_deliveries(spark, table_path(d, "outgoing_events"), table_path(d, "topic_records"), work))
    return spark.read.schema(REPORT).parquet(f"{work}/overdue")


def gap_alarm(spark: SparkSession, d: str) -> DataFrame:
    """Watch every partition for missing offsets as it streams in; the alarms once every waiting time has run out."""
    work = run_dir(spark, "gap_alarm")
    drain(watch_gaps(spark, table_path(d, "topic_records"), work))
    all_due = datetime.now(timezone.utc) + timedelta(seconds=WAIT_SECONDS)
    return gap_alarms(saved_runs(spark, work), all_due)
