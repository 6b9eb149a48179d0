"""Watching every partition for offsets that stay missing.

What is kept is not the records but their runs: stretches of offsets without a
gap.  A batch is first reduced to runs within blocks of offsets, so that no task
holds a whole partition, and these are joined with the saved ones.  Joining the
same records again changes nothing, so copies, replayed batches and restarts are
harmless.  An alarm is a question to the saved runs and the clock; it is due on
time even when no further record arrives.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidelog.operators.audit import DEFAULT_BLOCK
from tidelog.schemas import PARTITION_KEY
from tidelog.sources.archive import stream_log
from tidelog.sources.versioned import VersionedWriter, read_versioned
from tidelog.streaming.consumer import AVAILABLE_NOW, consume

#: How long a gap may stay open before it raises an alarm.
WAIT_SECONDS = 3600

#: Runs with the times of their first and last record, and the gap behind them: where the next run starts, the time
#: of its first record, and since when the gap is known.  These are null for the last run of a partition.
RUNS = (
    "topic string, partition int, first long, last long, first_time timestamp, last_time timestamp, "
    "next_first long, next_time timestamp, since timestamp"
)


def _now() -> datetime:
    return datetime.now(timezone.utc)


def _joined(runs: DataFrame, keys: list[str]) -> DataFrame:
    """Runs that overlap or touch become one; ``known`` tells about the gap behind its last saved part."""
    order = Window.partitionBy(*keys).orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("first") > reached + 1, F.lit(True)).cast("int")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        runs.withColumn("_starts", starts)
        .withColumn("_run", F.sum("_starts").over(upto))
        .groupBy(*keys, "_run")
        .agg(
            F.min_by("first_time", "first").alias("first_time"),
            F.max_by("last_time", "last").alias("last_time"),
            F.max_by("known", F.when(F.col("known").isNotNull(), F.col("first"))).alias("known"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
        .drop("_run")
    )


def add_records(runs: DataFrame, records: DataFrame, at: datetime, block: int = DEFAULT_BLOCK) -> DataFrame:
    """The saved ``runs`` with further records; gaps that were not known before are known since ``at``.

    What is left of a gap after records arrived in it keeps its waiting time.
    """
    offset, time = F.col("offset"), F.col("timestamp")
    nothing = F.lit(None).cast("struct<since:timestamp>").alias("known")
    single = records.select(
        *PARTITION_KEY, F.expr(f"offset DIV {int(block)}").alias("_block"),
        offset.alias("first"), offset.alias("last"), time.alias("first_time"), time.alias("last_time"), nothing,
    )
    arrived = _joined(single, [*PARTITION_KEY, "_block"]).drop("_block")
    saved = runs.select(
        *PARTITION_KEY, "first_time", "last_time", F.struct("since").alias("known"), "first", "last"
    )
    order = Window.partitionBy(*PARTITION_KEY).orderBy("first")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The last saved run before a gap tells since when it is known, unless no record stood behind that run.
    since = F.coalesce(F.last("known", ignorenulls=True).over(upto)["since"], F.lit(at))
    next_first = F.lead("first").over(order)
    return _joined(saved.unionByName(arrived), PARTITION_KEY).select(
        *PARTITION_KEY, "first", "last", "first_time", "last_time",
        next_first.alias("next_first"),
        F.lead("first_time").over(order).alias("next_time"),
        F.when(next_first.isNotNull(), since).alias("since"),
    )


def gap_alarms(runs: DataFrame, at: datetime, wait_seconds: int = WAIT_SECONDS) -> DataFrame:
    """The gaps that have been open for ``wait_seconds`` at the time ``at``, with the record times around them."""
    return runs.where(F.col("since") <= F.lit(at - timedelta(seconds=wait_seconds))).select(
        *PARTITION_KEY,
        (F.col("last") + 1).alias("gap_start"),
        (F.col("next_first") - 1).alias("gap_end"),
        (F.col("next_first") - F.col("last") - 1).alias("missing"),
        F.col("last_time").alias("time_before"),
        F.col("next_time").alias("time_after"),
    )


def saved_runs(spark: SparkSession, work: str) -> DataFrame:
    """The runs that a watch has saved in ``work``."""
    runs = read_versioned(spark, f"{work}/runs", RUNS)
    return spark.createDataFrame([], RUNS) if runs is None else runs


def watch_gaps(
    spark: SparkSession, source: str, work: str, trigger: str = AVAILABLE_NOW, clock: Callable[[], datetime] = _now
) -> StreamingQuery:
    """Keep the runs of all partitions in ``work`` up to date with the log at ``source``."""
    writer = VersionedWriter(f"{work}/runs")

    def add(batch: DataFrame, _: int) -> None:
        writer.write(add_records(saved_runs(spark, work), batch, clock()))

    records = stream_log(spark, source).select(*PARTITION_KEY, "offset", "timestamp")
    return consume(records, checkpoint=f"{work}/checkpoint", batch_processor=add, trigger=trigger)
