"""How long records wait for their consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidelog.operators.audit import DEFAULT_BLOCK
from tidelog.operators.hints import broadcast_if_small, computed
from tidelog.operators.offsets import GROUP_KEY, offset_bounds, records
from tidelog.operators.percentiles import exact_percentiles
from tidelog.schemas import PARTITION_KEY


def done_times(log: DataFrame, commits: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """For every group and record of the partitions it reads: ``timestamp`` and ``done_at``.

    A group reads the partitions on which it committed an offset between 0 and
    the end of the log.  It is done with a record at the earliest time at which
    it committed a larger offset, null when it never did.

    Commits and records of a partition stand in one line of offsets.  The
    earliest time is carried down from the largest offset within blocks, and a
    small table carries it from block to block.
    """
    in_block = F.expr(f"offset DIV {int(block)}").alias("_block")
    # The last offset of every block tells both where partitions end and which blocks have records.
    blocks = computed(log.groupBy(*PARTITION_KEY, in_block).agg(F.max("offset").alias("offset")))
    ends = broadcast_if_small(offset_bounds(blocks).select(*PARTITION_KEY, "latest"))
    usable = computed(
        commits.join(ends, PARTITION_KEY)
        .where(F.col("offset").between(0, F.col("latest")))
        .groupBy(*GROUP_KEY, "offset")
        .agg(F.min("committed_at").alias("done_at"))
    )
    readers = broadcast_if_small(usable.select(*GROUP_KEY).distinct())
    timed = records(log.where(F.col("timestampType").isin(0, 1)), "timestamp")
    # A commit is done with the records below its offset; offset 0 is done with none.
    marks = usable.where(F.col("offset") > 0).withColumn("offset", F.col("offset") - 1).select("*", in_block)
    line = (
        timed.select("*", in_block)
        .join(readers, PARTITION_KEY)
        .withColumn("_is_record", F.lit(True))
        .unionByName(marks.withColumn("_is_record", F.lit(False)), allowMissingColumns=True)
    )
    above = Window.partitionBy(*GROUP_KEY, "_block").orderBy(F.desc("offset"), "_is_record")
    inside = F.min("done_at").over(above.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    later = Window.partitionBy(*GROUP_KEY).orderBy(F.desc("_block")).rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        blocks.join(readers, PARTITION_KEY)
        .unionByName(marks, allowMissingColumns=True)
        .groupBy(*GROUP_KEY, "_block")
        .agg(F.min("done_at").alias("_first"))
        .select(*GROUP_KEY, "_block", F.min("_first").over(later).alias("_later"))
    )
    found = line.withColumn("_inside", inside).where("_is_record").join(broadcast_if_small(carried), [*GROUP_KEY, "_block"])
    return found.select(*GROUP_KEY, "offset", "timestamp", F.least("_inside", "_later").alias("done_at"))


def consume_delay(log: DataFrame, commits: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Time from a record's timestamp until each group committed a position past it, per topic and hour.

    ``records`` counts those of the partitions that the group reads, ``done``
    those that it got past.  Percentiles are exact, in microseconds, and may be
    negative when clocks differ.
    """
    keys = ["group_id", "topic", "hour"]
    delay = F.unix_micros("done_at") - F.unix_micros("timestamp")
    measured = done_times(log, commits, block).select(
        "group_id", "topic", F.date_trunc("hour", "timestamp").alias("hour"), delay.alias("delay")
    )
    measured = computed(measured)
    hours = measured.groupBy(*keys).agg(F.count(F.lit(1)).alias("records"), F.count("delay").alias("done"))
    percentiles = exact_percentiles(measured, keys, "delay", {"p50_us": 50, "p99_us": 99})
    return hours.join(percentiles, keys, "left").select(*keys, "records", "done", "p50_us", "p99_us")
