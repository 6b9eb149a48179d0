"""Counting and numbering the records of a partition by offset, without sorting it.

Offsets are marked in bitmaps of ``BLOCK`` offsets, built where the records are
read, so that one small row per block crosses the network.  Adding up the blocks
before a position and the marks before it in its own block gives the number of
records before it, however large the partition is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidelog.functions.partitioner import key_partition
from tidelog.operators.hints import broadcast_if_small
from tidelog.operators.offsets import GROUP_KEY, records
from tidelog.schemas import LOG_COLUMNS, PARTITION_KEY

#: Offsets in one of Spark's bitmaps.
BLOCK = 1 << 15


def _block(position: str) -> F.Column:
    return F.expr(f"{position} DIV {BLOCK}")


def offset_blocks(log: DataFrame) -> DataFrame:
    """Per partition and block of offsets: ``marked``, a bitmap of its records, ``records`` and ``before``.

    ``before`` counts the records of all earlier blocks; repeated rows count once.
    """
    blocks = log.groupBy(*PARTITION_KEY, _block("offset").alias("block")).agg(
        F.bitmap_construct_agg(F.col("offset") % BLOCK).alias("marked")
    )
    counted = blocks.withColumn("records", F.bitmap_count("marked"))
    earlier = Window.partitionBy(*PARTITION_KEY).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return counted.withColumn("before", F.coalesce(F.sum("records").over(earlier), F.lit(0)))


def records_before(positions: DataFrame, blocks: DataFrame, position: str, count: str) -> DataFrame:
    """Add ``count``: the number of records of the partition with an offset below ``position`` (0 or more).

    ``blocks`` comes from ``offset_blocks``.  Positions may lie in gaps or
    outside the log; a partition without records gives 0.
    """
    # The last block that starts at or before the position, found on one time line of blocks and positions.
    asked = positions.withColumn("_block", _block(position)).withColumn("_kind", F.lit(1))
    known = blocks.select(
        *PARTITION_KEY, F.col("block").alias("_block"), F.lit(0).alias("_kind"),
        F.struct("block", "marked", "records", "before").alias("_own"),
    )
    upto = (
        Window.partitionBy(*PARTITION_KEY)
        .orderBy("_block", "_kind")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    last = F.last("_own", ignorenulls=True).over(upto)
    found = asked.unionByName(known, allowMissingColumns=True).withColumn("_last", last).where(F.col("_kind") == 1)
    place = F.col(position) % BLOCK
    whole = (place / 8).cast("int")
    # Of the byte that holds the position, only the lower bits stand for smaller offsets.
    byte = F.conv(F.hex(F.substring("_last.marked", whole + 1, F.lit(1))), 16, 10).cast("int")
    lower = F.bit_count(byte.bitwiseAND(F.expr(f"shiftleft(1, cast({position} % 8 as int)) - 1")))
    inside = F.bitmap_count(F.substring("_last.marked", F.lit(1), whole)) + lower
    within = F.when(F.col("_last.block") == F.col("_block"), inside).otherwise(F.col("_last.records"))
    return found.withColumn(count, F.coalesce(F.col("_last.before") + within, F.lit(0)).cast("long")).select(
        *positions.columns, count
    )


def renumber_records(log: DataFrame, blocks: DataFrame) -> DataFrame:
    """Every record once, with offsets 0, 1, 2 and so on in each partition, in the old order.

    A task puts the records of one block in order, never those of a partition.
    """
    # Copies, places within a block and counts of blocks all need the records dealt in the same way.
    dealt = log.select(*LOG_COLUMNS).withColumn("block", _block("offset")).repartition(*PARTITION_KEY, "block")
    once = dealt.dropDuplicates([*PARTITION_KEY, "block", "offset"])
    place = F.row_number().over(Window.partitionBy(*PARTITION_KEY, "block").orderBy("offset")) - 1
    starts = broadcast_if_small(blocks.select(*PARTITION_KEY, "block", "before"))
    numbered = once.withColumn("place", place).join(starts, [*PARTITION_KEY, "block"])
    return numbered.withColumn("offset", F.col("before") + F.col("place")).select(*LOG_COLUMNS)


def translate_positions(commits: DataFrame, blocks: DataFrame) -> DataFrame:
    """Each group's saved position in the old offsets and in those of ``renumber_records``.

    The saved position is the largest committed offset of 0 or more.
    """
    saved = commits.where(F.col("offset") >= 0).groupBy(*GROUP_KEY).agg(F.max("offset").alias("old_position"))
    return records_before(saved, blocks, "old_position", "new_position")


def widen_topic(log: DataFrame, target: str, partitions: int, block: int = BLOCK) -> DataFrame:
    """The records of one topic dealt anew into ``partitions`` partitions of the topic ``target``.

    Each goes where a producer's client sends its key, those without a key
    anywhere.  Every new partition numbers its records 0, 1, 2 and so on; the
    records of one key keep the order they had in their old partition.  A task
    orders the records of one block of old offsets, never those of a partition.
    """
    anywhere = F.pmod(F.xxhash64("partition", "offset"), F.lit(partitions)).cast("int")
    to = F.coalesce(key_partition(F.col("key"), partitions), anywhere)
    cells = ["_to", "source_partition", "_block"]
    dealt = records(log, *LOG_COLUMNS).select(
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        to.alias("_to"),
        F.expr(f"offset DIV {int(block)}").alias("_block"),
        "key", "value", "timestamp", "timestampType",
    )
    earlier = Window.partitionBy("_to").orderBy("source_partition", "_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy(*cells).agg(F.count(F.lit(1)).alias("_n")).select(
        *cells, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    place = F.row_number().over(Window.partitionBy(*cells).orderBy("source_offset")) - 1
    return dealt.withColumn("_place", place).join(broadcast_if_small(starts), cells).select(
        "source_partition",
        "source_offset",
        F.lit(target).alias("topic"),
        F.col("_to").alias("partition"),
        (F.col("_before") + F.col("_place")).alias("offset"),
        "key", "value", "timestamp", "timestampType",
    )
