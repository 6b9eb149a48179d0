"""The consumer: read a topic stream in micro-batches and hand it to a processor.

``consume`` wires source -> topic filter -> start positions -> processor ->
sink and starts the query under a checkpoint, so a restart resumes exactly
where the last committed batch ended.  The default trigger is the consumer's
10-second processing-time batch; bounded runs use ``available_now``.

Small state tables (start positions, committed positions, running counts)
are written as numbered versions (see ``tidelog.sources.versioned``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidelog.operators.hints import broadcast_if_small
from tidelog.operators.offsets import latest_offsets
from tidelog.schemas import DEFAULT_BATCH_INTERVAL_MS, PARTITION_KEY
from tidelog.sources.versioned import read_versioned, write_versioned

AVAILABLE_NOW = "available_now"
DEFAULT_TRIGGER = f"{DEFAULT_BATCH_INTERVAL_MS // 1000} seconds"


def freeze_start_positions(
    spark: SparkSession, log: DataFrame, path: str, before=None
) -> DataFrame:
    """Start positions frozen at the job's first start and reused on every restart.

    On the first start the positions are each partition's end (1 + largest
    offset) among rows timestamped before ``before`` (all rows when None), and
    they are written to ``path`` before any batch runs.  Later starts read them
    back, so "latest" never moves.
    """
    stored = read_versioned(spark, path)
    if stored is not None:
        return stored
    if before is not None:
        t = F.lit(before).cast("timestamp") if isinstance(before, str) else F.lit(before)
        log = log.where(F.col("timestamp") < t)
    write_versioned(latest_offsets(log).withColumnRenamed("offset", "start"), path, 0)
    return read_versioned(spark, path)


def _apply_starts(stream: DataFrame, starts: DataFrame) -> DataFrame:
    """Keep records at or after their partition's start; unknown partitions start at 0."""
    starts = broadcast_if_small(starts.select(*PARTITION_KEY, "start"))
    return (
        stream.join(starts, PARTITION_KEY, "left")
        .where(F.col("offset") >= F.coalesce(F.col("start"), F.lit(0)))
        .drop("start")
    )


def consume(
    stream: DataFrame,
    checkpoint: str,
    sink: str | None = None,
    topics: Iterable[str] | None = None,
    starts: DataFrame | None = None,
    processor: Callable[[DataFrame], DataFrame] | None = None,
    batch_processor: Callable[[DataFrame, int], None] | None = None,
    trigger: str = DEFAULT_TRIGGER,
    partition_by: list[str] | None = None,
    output_mode: str = "append",
    name: str | None = None,
) -> StreamingQuery:
    """Start a consumer over a record stream.

    ``topics`` keeps the records of the listed topics; names match exactly and
    are never split.  ``starts`` (topic, partition, start) skips records before
    each partition's start.  ``processor`` transforms the record stream (the
    consumer's extension point); ``batch_processor`` instead receives each
    micro-batch and its id.  Without a batch processor the result is appended
    to the Parquet table ``sink``, exactly once per record.
    """
    if topics is not None:
        stream = stream.where(F.col("topic").isin(list(topics)))
    if starts is not None:
        stream = _apply_starts(stream, starts)
    if processor is not None:
        stream = processor(stream)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if trigger == AVAILABLE_NOW else writer.trigger(processingTime=trigger)
    if batch_processor is not None:
        return writer.foreachBatch(batch_processor).start()
    if sink is None:
        raise ValueError("consume needs a sink path or a batch processor")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.format("parquet").option("path", sink).start()


def drain(query: StreamingQuery, timeout_s: float = 1800.0) -> None:
    """Run a started query until all data available now is processed, then stop it."""
    try:
        query.processAllAvailable()
    finally:
        if query.isActive:
            query.stop()
    if not query.awaitTermination(timeout_s):
        raise TimeoutError(f"streaming query {query.name} did not stop")
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")
