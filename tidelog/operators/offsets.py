"""Offset bounds, default start positions and consumer-group positions.

All of these reduce the log to one row per partition with a partial
aggregation before any shuffle, so only a handful of rows per task and
partition cross the network; joins then pair small per-partition tables.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidelog.operators.hints import broadcast_if_small
from tidelog.schemas import PARTITION_KEY, RECORD_KEY

logger = logging.getLogger(__name__)

GROUP_KEY = ["group_id", "topic", "partition"]
# Seconds per block for ordered scans over commit times.
DEFAULT_TIME_BLOCK_S = 86_400
# Seconds per block when records join the commit time line; records outnumber commits.
DEFAULT_LAG_BLOCK_S = 3_600


def records(log: DataFrame, *columns: str, within: list[str] | None = None) -> DataFrame:
    """One row per record (topic, partition, offset); replayed copies collapse.

    Rows sharing a position are exact copies, so distinct rows over the
    requested columns are distinct records.  Grouping on all of them keeps the
    deduplication a hash aggregation with a map-side combine (binary columns
    would otherwise force a sort-based ``first()``), and only the requested
    columns travel through the shuffle.

    Windows over groups of records would deal them out once more.  ``within``
    names the columns of such groups: copies then collapse inside each group, put
    in order by offset, and windows over it need no further shuffle or sort.
    """
    keep = list(dict.fromkeys(RECORD_KEY + list(columns)))
    if within is None:
        return log.select(*keep).distinct()
    rest = [name for name in keep if name not in within]
    in_order = Window.partitionBy(*within).orderBy(*rest)
    equal = [F.lag(name).over(in_order).eqNullSafe(F.col(name)) for name in rest]
    is_copy = reduce(and_, equal, F.row_number().over(in_order) > 1)
    return log.select(*keep, is_copy.alias("_is_copy")).where(~F.col("_is_copy")).select(*keep)


def offset_bounds(log: DataFrame) -> DataFrame:
    """Per partition: ``earliest`` (first retained offset) and ``latest`` (next offset)."""
    return log.groupBy(*PARTITION_KEY).agg(
        F.min("offset").alias("earliest"), (F.max("offset") + 1).alias("latest")
    )


def earliest_offsets(log: DataFrame) -> DataFrame:
    """First retained offset of every partition that has rows."""
    return log.groupBy(*PARTITION_KEY).agg(F.min("offset").alias("offset"))


def latest_offsets(log: DataFrame) -> DataFrame:
    """End of every partition that has rows: the next offset to be written."""
    return log.groupBy(*PARTITION_KEY).agg((F.max("offset") + 1).alias("offset"))


def merge_offsets(*maps: DataFrame) -> DataFrame:
    """Merge offset maps ``(topic, partition, offset)``: the larger offset wins.

    Partitions present on one side only survive.  The topic stays in the key,
    so equal partition ids of different topics never collide.  The merge is
    commutative, associative and idempotent.
    """
    if not maps:
        raise ValueError("merge_offsets needs at least one offset map")
    union = maps[0].select(*PARTITION_KEY, "offset")
    for m in maps[1:]:
        union = union.unionByName(m.select(*PARTITION_KEY, "offset"))
    return union.groupBy(*PARTITION_KEY).agg(F.max("offset").alias("offset"))


def cluster_partitions(meta: DataFrame, cluster: str | None = None) -> DataFrame:
    """Distinct partitions of the metadata, optionally of one cluster."""
    if cluster is not None:
        meta = meta.where(F.col("cluster") == cluster)
    return meta.select(*PARTITION_KEY).distinct()


def topic_partitions(
    meta: DataFrame, topics: Iterable[str], cluster: str | None = None
) -> DataFrame:
    """Partitions of the named topics.  Names match exactly and are never split."""
    names = list(topics)
    if cluster is not None:
        meta = meta.where(F.col("cluster") == cluster)
    return meta.where(F.col("topic").isin(names)).select(*PARTITION_KEY).distinct()


def _mode_bounds(log: DataFrame, mode: str) -> DataFrame:
    if mode.lower() == "latest":
        return latest_offsets(log)
    # Any other mode, 'largest' included, means the earliest offset.
    return earliest_offsets(log)


def default_offsets(
    meta: DataFrame, log: DataFrame, mode: str, cluster: str | None = None
) -> DataFrame:
    """Every metadata partition with its earliest or latest offset, or 0.

    ``mode`` equal to 'latest' in any case gives the next offset; every other
    value gives the first retained offset.  ``is_fallback`` marks partitions
    without rows in the log, which get 0.  Partitions found only in the log are
    not listed.  A null ``mode`` names no offset at all, so every partition
    falls back to 0.
    """
    parts = cluster_partitions(meta, cluster)
    if mode is None:
        logger.warning("offset mode is null; every partition falls back to offset 0")
        return parts.select(
            *PARTITION_KEY, F.lit(0).cast("bigint").alias("offset"), F.lit(True).alias("is_fallback")
        )
    topics = broadcast_if_small(parts.select("topic").distinct(), materialize=False)
    bounds = _mode_bounds(log.join(topics, "topic", "left_semi"), mode)
    return parts.join(bounds, PARTITION_KEY, "left").select(
        *PARTITION_KEY,
        F.coalesce(F.col("offset"), F.lit(0).cast("bigint")).alias("offset"),
        F.col("offset").isNull().alias("is_fallback"),
    )


def read_last_offsets(
    meta: DataFrame,
    log: DataFrame,
    topics: Iterable[str],
    mode: str,
    cluster: str | None = None,
) -> DataFrame:
    """Default offsets of several topics; a topic whose leader lookup fails is dropped whole.

    A partition with a null leader makes the lookup of its topic fail, so the
    whole topic disappears from the result.  A leader of -1 or an unregistered
    broker does not drop it.
    """
    names = list(topics)
    if cluster is not None:
        meta = meta.where(F.col("cluster") == cluster)
    meta = meta.where(F.col("topic").isin(names))
    failed = meta.where(F.col("leader").isNull()).select("topic").distinct()
    offsets = default_offsets(meta, log.where(F.col("topic").isin(names)), mode)
    return offsets.join(failed, "topic", "left_anti").select(
        *PARTITION_KEY, "offset", "is_fallback"
    )


def group_positions(commits: DataFrame) -> DataFrame:
    """A group's largest usable committed offset per partition (-1 means none)."""
    return (
        commits.where(F.col("offset") != -1)
        .groupBy(*GROUP_KEY)
        .agg(F.max("offset").alias("position"))
    )


def consumer_lag(commits: DataFrame, log: DataFrame) -> DataFrame:
    """How far each group's position is behind the end of each partition."""
    latest = broadcast_if_small(latest_offsets(log).withColumnRenamed("offset", "latest"))
    return (
        group_positions(commits)
        .join(latest, PARTITION_KEY)
        .select(*GROUP_KEY, "position", "latest", (F.col("latest") - F.col("position")).alias("lag"))
    )


def running_before(
    probes: DataFrame,
    marks: DataFrame,
    keys: list[str],
    at: str,
    how: str,
    inclusive: bool = True,
    block_seconds: int = DEFAULT_LAG_BLOCK_S,
) -> DataFrame:
    """Add ``_upto`` to each probe row: the ``max`` or ``sum`` (``how``) of
    ``_mark`` over the marks of the same ``keys`` timed at or before
    (``inclusive``) or strictly before the probe's time column ``at``.

    ``marks`` carries ``keys``, ``_at`` and ``_mark`` with one row per key and
    instant.  Marks and probes of a key form one time line: a running
    aggregate runs inside time blocks of ``block_seconds`` and a small table of
    per-block totals carries it across block borders.  No probe is ever paired
    with the marks before it, and no task holds more than one block of one key.
    Probes without a time get no row.
    """
    agg = {"max": F.max, "sum": F.sum}[how]
    # At one instant, marks sort before probes when they count and after when not.
    mark_kind, probe_kind = (0, 1) if inclusive else (1, 0)
    line = (
        probes.withColumn("_at", F.col(at))
        .withColumn("_kind", F.lit(probe_kind))
        .unionByName(marks.withColumn("_kind", F.lit(mark_kind)), allowMissingColumns=True)
        .withColumn("_block", F.floor(F.unix_seconds("_at") / int(block_seconds)))
    )
    so_far = (
        Window.partitionBy(*keys, "_block")
        .orderBy("_at", "_kind")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = line.withColumn("_in_block", agg("_mark").over(so_far)).where(F.col("_kind") == probe_kind)
    blocks = line.groupBy(*keys, "_block").agg(agg("_mark").alias("_block_total"))
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = broadcast_if_small(
        blocks.select(*keys, "_block", agg("_block_total").over(earlier).alias("_before"))
    )
    if how == "max":
        upto = F.greatest(F.col("_in_block"), F.col("_before"))
    else:
        upto = F.coalesce(F.col("_in_block"), F.lit(0)) + F.coalesce(F.col("_before"), F.lit(0))
    return (
        local.join(carried, [*keys, "_block"])
        .withColumn("_upto", upto)
        .drop("_at", "_kind", "_mark", "_block", "_in_block", "_before")
    )


def log_end_at(
    probes: DataFrame,
    log: DataFrame,
    at: str,
    inclusive: bool = True,
    block_seconds: int = DEFAULT_LAG_BLOCK_S,
) -> DataFrame:
    """Add ``log_end`` to each probe row: 1 + the largest offset of its partition
    among records timestamped at or before (``inclusive``) or strictly before its
    time column ``at``; null when there is none.

    ``probes`` carries ``topic``, ``partition`` and ``at``.  Records are first
    reduced to the largest offset per partition and distinct timestamp, then a
    blocked running maximum (``running_before``) answers every probe.
    """
    wanted = broadcast_if_small(probes.select(*PARTITION_KEY).distinct())
    marks = (
        log.join(wanted, PARTITION_KEY, "left_semi")
        .groupBy(*PARTITION_KEY, F.col("timestamp").alias("_at"))
        .agg(F.max("offset").alias("_mark"))
    )
    return (
        running_before(probes, marks, PARTITION_KEY, at, "max", inclusive, block_seconds)
        .withColumn("log_end", F.col("_upto") + 1)
        .drop("_upto")
    )


def lag_at_commits(
    commits: DataFrame, log: DataFrame, block_seconds: int = DEFAULT_LAG_BLOCK_S
) -> DataFrame:
    """Each commit's lag behind the log end as it stood at the commit time.

    ``log_end`` is 1 + the largest offset of the partition among records
    timestamped at or before ``committed_at`` (create or log-append time; null
    when there is none) and ``lag`` is ``log_end - offset``.  Commits of -1
    carry no position and are left out.
    """
    usable = commits.where(F.col("offset") != -1).select(*GROUP_KEY, "offset", "committed_at").distinct()
    timed = log.where(F.col("timestampType").isin(0, 1))
    return log_end_at(usable, timed, "committed_at", True, block_seconds).select(
        *GROUP_KEY, "committed_at", "offset", "log_end", (F.col("log_end") - F.col("offset")).alias("lag")
    )


def invalid_committed_offsets(commits: DataFrame, log: DataFrame) -> DataFrame:
    """Commits that cannot be resumed from, with the first problem that applies."""
    cols = [*GROUP_KEY, "offset", "committed_at"]
    distinct = commits.select(*cols).distinct()
    bounds = broadcast_if_small(offset_bounds(log))
    joined = distinct.join(bounds, PARTITION_KEY, "left")
    problem = (
        F.when(F.col("offset") == -1, F.lit("none"))
        .when(F.col("earliest").isNull(), F.lit("unknown_partition"))
        .when(F.col("offset") < F.col("earliest"), F.lit("before_start"))
        .when(F.col("offset") > F.col("latest"), F.lit("after_end"))
    )
    return joined.select(*cols, problem.alias("problem")).where(F.col("problem").isNotNull())


def uncommitted_partitions(
    commits: DataFrame, meta: DataFrame, cluster: str | None = None
) -> DataFrame:
    """Partitions of a group's topics where the group never committed offset 0 or more."""
    group_topics = commits.select("group_id", "topic").distinct()
    candidates = group_topics.join(cluster_partitions(meta, cluster), "topic")
    usable = commits.where(F.col("offset") >= 0).select(*GROUP_KEY).distinct()
    return candidates.join(usable, GROUP_KEY, "left_anti").select(*GROUP_KEY)


def positions_as_of(commits: DataFrame, as_of) -> DataFrame:
    """Each group's position per partition as it stood at time ``as_of``.

    Among the commits at the latest time not after ``as_of`` the largest offset
    wins; one aggregation over (time, offset) pairs finds both at once.
    """
    t = F.lit(as_of).cast("timestamp") if isinstance(as_of, str) else F.lit(as_of)
    latest = (
        commits.where((F.col("offset") != -1) & (F.col("committed_at") <= t))
        .groupBy(*GROUP_KEY)
        .agg(F.max(F.struct("committed_at", "offset")).alias("last"))
    )
    return latest.select(*GROUP_KEY, "last.offset", "last.committed_at")


def _previous_time(per_time: DataFrame, value: str, block_seconds: int) -> DataFrame:
    """Add ``prev_at`` and ``prev_value``: the latest earlier commit time of the same
    (group, topic, partition) and its ``value``.

    ``per_time`` holds one row per (group, topic, partition, committed_at).  The
    ordered window runs inside time blocks of ``block_seconds``, so a group that
    commits on one partition all week never lands whole in one task; a small
    table of per-block last commits carries the answer across block borders.
    """
    blocked = per_time.withColumn("block", F.floor(F.unix_seconds("committed_at") / int(block_seconds)))
    in_block = Window.partitionBy(*GROUP_KEY, "block").orderBy("committed_at")
    local = blocked.select(
        "*",
        F.lag("committed_at").over(in_block).alias("local_at"),
        F.lag(value).over(in_block).alias("local_value"),
    )
    last = blocked.groupBy(*GROUP_KEY, "block").agg(F.max(F.struct("committed_at", value)).alias("last"))
    across = Window.partitionBy(*GROUP_KEY).orderBy("block")
    carried = broadcast_if_small(
        last.select(*GROUP_KEY, "block", F.lag("last").over(across).alias("before"))
    )
    first_in_block = F.col("local_at").isNull()
    return (
        local.join(carried, [*GROUP_KEY, "block"])
        .withColumn("prev_at", F.when(first_in_block, F.col("before.committed_at")).otherwise(F.col("local_at")))
        .withColumn("prev_value", F.when(first_in_block, F.col(f"before.{value}")).otherwise(F.col("local_value")))
        .drop("block", "local_at", "local_value", "before")
    )


def offset_rewinds(commits: DataFrame, block_seconds: int = DEFAULT_TIME_BLOCK_S) -> DataFrame:
    """Commits that move a group's position backwards on a partition.

    The previous offset of a commit is the largest offset committed at the
    latest earlier commit time.  Commit times are first reduced to one row per
    (group, partition, time), so the ordered scan runs over distinct times.
    """
    usable = commits.where(F.col("offset") != -1).select(*GROUP_KEY, "committed_at", "offset").distinct()
    per_time = usable.groupBy(*GROUP_KEY, "committed_at").agg(F.max("offset").alias("top"))
    previous = _previous_time(per_time, "top", block_seconds).select(
        *GROUP_KEY, "committed_at", F.col("prev_value").alias("previous_offset")
    )
    return (
        usable.join(previous, [*GROUP_KEY, "committed_at"])
        .where(F.col("offset") < F.col("previous_offset"))
        .select(*GROUP_KEY, "committed_at", "offset", "previous_offset")
    )


def commit_cadence(commits: DataFrame, block_seconds: int = DEFAULT_TIME_BLOCK_S) -> DataFrame:
    """How regularly each group commits on each partition.

    Per (group, topic, partition): distinct commits, first and last commit
    time, the median interval between consecutive distinct commit times (the
    smallest interval that at least half of the intervals do not exceed), and
    the longest stall with the commits that bound it (the earliest one on
    ties).  Intervals are in seconds; a partition committed at one time only
    has none.
    """
    distinct = commits.select(*GROUP_KEY, "offset", "committed_at", "metadata").distinct()
    per_time = distinct.groupBy(*GROUP_KEY, "committed_at").agg(F.count(F.lit(1)).alias("n"))
    gap = (F.unix_micros("committed_at") - F.unix_micros("prev_at")) / F.lit(1_000_000.0)
    stepped = _previous_time(per_time, "n", block_seconds).withColumn("gap_s", gap)
    stall = F.min(
        F.when(F.col("gap_s").isNotNull(), F.struct((-F.col("gap_s")).alias("neg"), "prev_at", "committed_at"))
    )
    summary = stepped.groupBy(*GROUP_KEY).agg(
        F.sum("n").alias("commits"),
        F.min("committed_at").alias("first_commit"),
        F.max("committed_at").alias("last_commit"),
        F.percentile_approx("gap_s", 0.5, 100_000).alias("median_interval_s"),
        stall.alias("stall"),
    )
    return summary.select(
        *GROUP_KEY,
        "commits",
        "first_commit",
        "last_commit",
        "median_interval_s",
        (-F.col("stall.neg")).alias("longest_stall_s"),
        F.col("stall.prev_at").alias("stall_from"),
        F.col("stall.committed_at").alias("stall_to"),
    )


def store_positions(commits: DataFrame) -> DataFrame:
    """Fold commits into one position per (group, topic, partition).

    The position never moves backwards (largest offset, -1 included as a value)
    and the time is that of the latest commit.  The fold is order-free and
    idempotent, so any batching of the same commits gives the same store.
    """
    return commits.groupBy(*GROUP_KEY).agg(
        F.max("offset").alias("offset"), F.max("committed_at").alias("committed_at")
    )


def newest_by_key(log: DataFrame) -> DataFrame:
    """The record with the largest offset for each key of a partition; a null value deletes its key.

    Keys compare as bytes.  Records without a key are left out.
    """
    rest = F.struct("value", "offset", "timestamp", "timestampType")
    newest = log.where(F.col("key").isNotNull()).groupBy(*PARTITION_KEY, "key").agg(F.max_by(rest, "offset").alias("r"))
    return newest.select(*PARTITION_KEY, "key", "r.*").where(F.col("value").isNotNull()).select(*log.columns)


def without_deleted_keys(log: DataFrame) -> DataFrame:
    """Every record once, without the data of deleted keys.

    A key is deleted when its newest record in some partition has a null value.
    Then all its records that have a value go, in every topic.  Records with a
    null value stay, so that consumers still learn of the deletion, and so do
    those without a key.  Keys compare as bytes.
    """
    keyed = log.where(F.col("key").isNotNull())
    newest = keyed.groupBy(*PARTITION_KEY, "key").agg(F.max_by(F.col("value").isNull(), "offset").alias("deleted"))
    deleted = broadcast_if_small(newest.where("deleted").select("key").distinct())
    # Nulls would all meet in one task if the join had to shuffle.
    may_go = F.col("key").isNotNull() & F.col("value").isNotNull()
    kept = log.where(may_go).join(deleted, "key", "left_anti").select(*log.columns)
    return kept.unionByName(log.where(~may_go)).distinct()


def offsets_by_hour(log: DataFrame, first: str, last: str) -> DataFrame:
    """The smallest offset of each partition with a timestamp at or after every hour from ``first`` to ``last``.

    Records are first reduced to one offset per partition and hour.  Those
    without a usable timestamp do not count, but their partitions are listed.
    """
    start, end = F.lit(first).cast("timestamp"), F.lit(last).cast("timestamp")
    usable = F.col("timestampType").isin(0, 1) & (F.col("timestamp") >= start)
    hour = F.when(usable, F.least(F.date_trunc("hour", "timestamp"), end))
    smallest = log.groupBy(*PARTITION_KEY, hour.alias("hour")).agg(F.min("offset").alias("offset"))
    hours = F.explode(F.sequence(start, end, F.expr("interval 1 hour")))
    listed = smallest.select(*PARTITION_KEY).distinct().select(*PARTITION_KEY, hours.alias("hour"))
    later = Window.partitionBy(*PARTITION_KEY).orderBy("hour").rowsBetween(0, Window.unboundedFollowing)
    return listed.join(smallest, [*PARTITION_KEY, "hour"], "left").select(
        *PARTITION_KEY, "hour", F.min("offset").over(later).alias("offset")
    )
