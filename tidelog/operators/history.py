"""What keys held over time: their history, and the value that was current at a moment.

A key may have a large share of all records.  Its records are put in order
within blocks only, and few rows of each block carry the answer to the next one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelog.operators.audit import DEFAULT_BLOCK
from tidelog.operators.hints import computed
from tidelog.operators.offsets import DEFAULT_LAG_BLOCK_S, records, running_before
from tidelog.schemas import PARTITION_KEY


def _across_blocks(edges: DataFrame, keys: list[str]) -> DataFrame:
    """The changes among the first and last ones of every block, with ``after``, the change that ends each.

    A ``first`` record with the value of the block before is no change, and what
    ends it ends the period that it goes on with.
    """
    downwards = Window.partitionBy(*keys).orderBy(F.desc("offset"))
    goes_on = (
        F.col("first")
        & F.lead("offset").over(downwards).isNotNull()
        & F.lead("value").over(downwards).eqNullSafe(F.col("value"))
    )
    known = edges.withColumn("goes_on", goes_on)
    change = F.when(F.col("goes_on"), F.col("after")).otherwise(F.struct("offset", "timestamp"))
    above = F.last(change, ignorenulls=True).over(downwards.rowsBetween(Window.unboundedPreceding, -1))
    return known.withColumn("after", F.coalesce("after", above)).where("NOT goes_on").select(*edges.columns)


def key_history(log: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Every value that a key has held in a partition, from which record until which.

    Records count in the order of their offsets.  Neighbouring records with
    equal values are one period; a null value deletes the key and gives no row.
    ``until_offset`` and ``valid_until`` belong to the key's next record after
    the period and are null for its current value.  Records without a key are
    left out.
    """
    keys = [*PARTITION_KEY, "key"]
    in_block = [*keys, "block"]
    blocks = log.where(F.col("key").isNotNull()).withColumn("block", F.expr(f"offset DIV {int(block)}"))
    upwards = Window.partitionBy(*in_block).orderBy("offset")
    first = F.lag("offset").over(upwards).isNull()
    same = F.lag("value").over(upwards).eqNullSafe(F.col("value"))
    held = records(blocks, "key", "value", "timestamp", "block", within=in_block)
    # Whether the first record of a block is a change depends on the block before, so it stays for now.
    starts = held.withColumns({"first": first, "same": same}).where("first OR NOT same").drop("same")
    starts = starts.withColumn("after", F.lead(F.struct("offset", "timestamp")).over(upwards))
    at_edge = F.col("first") | F.col("after").isNull()
    changes = starts.where(~at_edge).unionByName(_across_blocks(starts.where(at_edge), keys))
    return changes.where(F.col("value").isNotNull()).select(
        *keys,
        "value",
        F.col("offset").alias("from_offset"),
        F.col("after.offset").alias("until_offset"),
        F.col("timestamp").alias("valid_from"),
        F.col("after.timestamp").alias("valid_until"),
    )


def join_current(
    log: DataFrame, topic: str, current: str, prefix: str, block_seconds: int = DEFAULT_LAG_BLOCK_S
) -> DataFrame:
    """Every record of ``topic`` with the record of the topic ``current`` that was the newest of its key then.

    The match has the same key and the latest timestamp that is not after the
    record's own; of equal timestamps the largest partition, then offset.  Its
    columns start with ``prefix`` and are null without a match.  Partitions need
    not agree.  Records without a timestamp take no part, and those without a
    key match nothing.
    """
    timed = log.where(F.col("timestampType").isin(0, 1))
    columns = ["partition", "offset", "key", "timestamp", "value"]
    is_asked, is_held = F.col("topic") == topic, (F.col("topic") == current) & F.col("key").isNotNull()
    # Both topics are read once for the time line.  Only positions of ``current`` travel along it; values are
    # fetched for the matches alone.
    own_value = F.when(is_asked, F.col("value"))
    both = computed(records(timed.where(is_asked | is_held).withColumn("value", own_value), *columns))
    asked = both.where(is_asked).select(*columns)
    marks = both.where(is_held).select("key", F.col("timestamp").alias("_at"), F.struct("timestamp", "partition", "offset").alias("_mark"))
    probes = asked.where(F.col("key").isNotNull())
    found = running_before(probes, marks, ["key"], "timestamp", "max", True, block_seconds)
    matched = found.unionByName(asked.where(F.col("key").isNull()), allowMissingColumns=True).select(
        *columns,
        F.col("_upto.partition").alias(f"{prefix}partition"),
        F.col("_upto.offset").alias(f"{prefix}offset"),
        F.col("_upto.timestamp").alias(f"{prefix}timestamp"),
    )
    values = records(timed.where(is_held), "value").select(
        F.col("partition").alias(f"{prefix}partition"),
        F.col("offset").alias(f"{prefix}offset"),
        F.col("value").alias(f"{prefix}value"),
    )
    return matched.join(values, [f"{prefix}partition", f"{prefix}offset"], "left").select(
        *columns, *[f"{prefix}{name}" for name in ("partition", "offset", "timestamp", "value")]
    )
