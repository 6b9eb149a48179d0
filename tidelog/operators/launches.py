"""Consumer launches: argument checks, bootstrap strings and start positions.

A launch passes a coordination address and one topic name; the topic argument
is taken verbatim and never split at commas or trimmed.  The start setting
``smallest`` (in any case) means the earliest retained offset; every other
value, null included, starts at the latest offset at launch time.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelog.operators.hints import broadcast_if_small
from tidelog.operators.offsets import earliest_offsets, log_end_at, records, running_before
from tidelog.operators.topology import broker_list
from tidelog.schemas import DEFAULT_BATCH_INTERVAL_MS, DEFAULT_RATE_PER_PARTITION, PARTITION_KEY

log = logging.getLogger(__name__)

_SIGNED_DIGITS = r"^[+-]?[0-9]+\z"


def _has_topic() -> Column:
    return F.size("args") >= 2


def _earliest_mode() -> Column:
    return F.coalesce(F.lower(F.col("offset_reset")) == "smallest", F.lit(False))


def launch_validation(launches: DataFrame) -> DataFrame:
    """Check each launch like the consumer entry point and resolve its settings."""
    rate_text = F.col("max_rate_per_partition")
    parsed = F.when(rate_text.rlike(_SIGNED_DIGITS), rate_text.try_cast("int"))
    bad_rate = rate_text.isNotNull() & parsed.isNull()
    reason = F.when(~_has_topic(), F.lit("too_few_args")).when(bad_rate, F.lit("bad_rate"))
    rate = F.when(rate_text.isNull(), F.lit(DEFAULT_RATE_PER_PARTITION)).otherwise(parsed)
    interval = F.coalesce(F.col("batch_interval_ms"), F.lit(DEFAULT_BATCH_INTERVAL_MS))
    return (
        launches.select(
            "launch_id",
            reason.alias("reason"),
            F.when(_has_topic(), F.col("args")[1]).alias("topic"),
            F.when(_earliest_mode(), F.lit("earliest")).otherwise(F.lit("latest")).alias("start_mode"),
            rate.cast("int").alias("rate"),
            interval.cast("int").alias("interval_ms"),
        )
        .withColumn(
            "batch_cap",
            F.when(F.col("rate") > 0, F.expr("CAST(rate AS BIGINT) * interval_ms DIV 1000")),
        )
        .select(
            "launch_id",
            F.col("reason").isNull().alias("runs"),
            "reason",
            "topic",
            "start_mode",
            "rate",
            "interval_ms",
            "batch_cap",
        )
    )


def log_rejected_launches(validated: DataFrame) -> int:
    """Log an error for launches that would stop at the argument check; returns their count."""
    rejected = validated.where(F.col("reason") == "too_few_args").count()
    if rejected:
        log.error("%d launches have fewer than 2 arguments and do nothing", rejected)
    return rejected


def launch_bootstrap(launches: DataFrame, brokers: DataFrame) -> DataFrame:
    """The bootstrap server string each launch connects with; null when its cluster has none."""
    lists = broker_list(brokers)
    return (
        launches.where(_has_topic())
        .select("launch_id", "cluster")
        .join(lists, "cluster", "left")
        .select("launch_id", "cluster", "brokers")
    )


def _topic_launches(launches: DataFrame, cluster: str) -> DataFrame:
    return launches.where((F.col("cluster") == cluster) & _has_topic()).withColumn(
        "topic", F.col("args")[1]
    )


def launch_start_positions(
    launches: DataFrame, meta: DataFrame, log_df: DataFrame, cluster: str
) -> DataFrame:
    """Start offset of each launch in every metadata partition of its topic.

    ``smallest`` starts at the partition's first retained offset; any other
    setting at 1 + the largest offset among rows timestamped before the
    launch, or 0 (``is_fallback``) when there are none.

    The largest offset before each launch comes from a blocked scan of the
    records' time line (``log_end_at``), so no record is paired with a launch.
    """
    tl = _topic_launches(launches, cluster).select(
        "launch_id", "topic", "launched_at", _earliest_mode().alias("from_earliest")
    )
    parts = meta.where(F.col("cluster") == cluster).select(*PARTITION_KEY).distinct()
    wanted = tl.join(parts, "topic")

    recs = log_df.join(broadcast_if_small(tl.select("topic").distinct(), materialize=False), "topic", "left_semi")
    slots = log_end_at(wanted, recs, "launched_at", inclusive=False).withColumnRenamed("log_end", "latest_before")
    earliest = earliest_offsets(recs).withColumnRenamed("offset", "earliest")
    start = F.when(F.col("from_earliest"), F.col("earliest")).otherwise(F.col("latest_before"))
    return (
        slots.join(earliest, PARTITION_KEY, "left")
        .select(
            "launch_id",
            *PARTITION_KEY,
            F.coalesce(start, F.lit(0).cast("bigint")).alias("start_offset"),
            start.isNull().alias("is_fallback"),
        )
    )


def downtime_skipped_records(launches: DataFrame, log_df: DataFrame, cluster: str) -> DataFrame:
    """Records a restarted consumer never reads because it restarts from the latest offset.

    For each launch L whose previous launch P of the same application read the
    same topic and stopped cleanly, the records timestamped in
    ``[P.stopped_at, L.launched_at)`` are skipped unless L starts at the
    earliest offset.  The count comes from the topic's time line as the records
    before ``launched_at`` minus those before ``stopped_at``, so no record is
    ever paired with a window.
    """
    tl = _topic_launches(launches, cluster)
    w = Window.partitionBy("app_name").orderBy("launched_at")
    paired = tl.select(
        "launch_id",
        "app_name",
        "topic",
        "launched_at",
        _earliest_mode().alias("from_earliest"),
        F.lag("topic").over(w).alias("prev_topic"),
        F.lag("stopped_at").over(w).alias("prev_stopped_at"),
    )
    windows = paired.where(
        (F.col("prev_topic") == F.col("topic"))
        & F.col("prev_stopped_at").isNotNull()
        & ~F.col("from_earliest")
    ).select("launch_id", "app_name", "topic", "prev_stopped_at", "launched_at")
    topics = broadcast_if_small(windows.select("topic").distinct(), materialize=False)
    timed_rows = log_df.where(F.col("timestampType").isin(0, 1)).join(topics, "topic", "left_semi")
    timed = records(timed_rows, "timestamp")
    hits = _skipped_by_time_line(windows, timed)
    return windows.join(hits, "launch_id", "left").select(
        "launch_id",
        "app_name",
        "topic",
        F.coalesce("skipped", F.lit(0).cast("bigint")).alias("skipped"),
    )


def _skipped_by_time_line(windows: DataFrame, timed: DataFrame) -> DataFrame:
    """Per window, the records of its topic in ``[prev_stopped_at, launched_at)``
    as the difference of two running counts on the topic's time line."""
    probes = windows.select(
        "launch_id", "topic", F.col("prev_stopped_at").alias("_t"), F.lit(False).alias("_end")
    ).unionByName(
        windows.select("launch_id", "topic", F.col("launched_at").alias("_t"), F.lit(True).alias("_end"))
    )
    marks = timed.groupBy("topic", F.col("timestamp").alias("_at")).agg(F.count(F.lit(1)).alias("_mark"))
    before = running_before(probes, marks, ["topic"], "_t", "sum", inclusive=False)
    counts = before.groupBy("launch_id").agg(
        F.max(F.when(F.col("_end"), F.col("_upto"))).alias("_to"),
        F.max(F.when(~F.col("_end"), F.col("_upto"))).alias("_from"),
    )
    return (
        counts.join(windows.select("launch_id", "prev_stopped_at", "launched_at"), "launch_id")
        .where(F.col("launched_at") > F.col("prev_stopped_at"))
        .select("launch_id", (F.col("_to") - F.col("_from")).cast("bigint").alias("skipped"))
    )


def launch_effective_source(launches: DataFrame, meta: DataFrame) -> DataFrame:
    """What each launch would actually read: its topic argument resolved against its cluster.

    The topic argument is matched verbatim against the cluster's partition
    metadata, so a comma-joined list, a padded or re-cased name resolves to
    nothing.  ``partitions`` counts the partitions the launch would read and
    ``leaderless`` those among them without an elected leader (null or -1);
    ``reads`` holds when the launch passes its argument check and its topic
    exists.
    """
    parts = (
        meta.select("cluster", *PARTITION_KEY, "leader")
        .groupBy("cluster", *PARTITION_KEY)
        .agg(F.max(F.coalesce(F.col("leader"), F.lit(-1)) == -1).alias("no_leader"))
        .groupBy("cluster", "topic")
        .agg(
            F.count(F.lit(1)).alias("partitions"),
            F.count(F.when(F.col("no_leader"), F.lit(1))).alias("leaderless"),
        )
    )
    checked = launch_validation(launches).select("launch_id", "runs", "topic")
    resolved = (
        launches.select("launch_id", "app_name", "cluster")
        .join(checked, "launch_id")
        .join(parts, ["cluster", "topic"], "left")
    )
    exists = F.col("partitions").isNotNull()
    return resolved.select(
        "launch_id",
        "app_name",
        "cluster",
        "topic",
        exists.alias("topic_exists"),
        F.coalesce("partitions", F.lit(0).cast("bigint")).alias("partitions"),
        F.coalesce("leaderless", F.lit(0).cast("bigint")).alias("leaderless"),
        (F.col("runs") & exists).alias("reads"),
    )
