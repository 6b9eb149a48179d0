"""Restarting consumer groups from their saved positions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.operators.hints import broadcast_if_small
from tidelog.operators.numbering import offset_blocks, records_before
from tidelog.operators.offsets import GROUP_KEY, cluster_partitions, offset_bounds, records
from tidelog.schemas import LOG_COLUMNS, PARTITION_KEY

#: The form of a start document: offsets by topic and partition.
STARTS = "map<string, map<string, bigint>>"


def restart_ranges(commits: DataFrame, meta: DataFrame, log: DataFrame, cluster: str | None = None) -> DataFrame:
    """What each group has left to read on every partition of its topics.

    A group's topics are those it has any commit on; their partitions come from
    the cluster's metadata.  ``next_offset`` is the partition's end, 0 without
    records.  ``start_offset`` is the group's largest commit that lies within 0
    and the end, but not before the first retained record.  ``records`` counts
    the records from there on, repeated rows once.
    """
    topics = commits.select("group_id", "topic").distinct()
    wanted = topics.join(cluster_partitions(meta, cluster), "topic")
    log = log.join(broadcast_if_small(topics.select("topic").distinct(), materialize=False), "topic", "left_semi")
    blocks = offset_blocks(log)
    bounds = broadcast_if_small(offset_bounds(log))
    none = F.lit(0).cast("long")
    bounded = wanted.join(bounds, PARTITION_KEY, "left").select(
        *GROUP_KEY, F.coalesce("earliest", none).alias("earliest"), F.coalesce("latest", none).alias("next_offset")
    )
    usable = F.when(F.col("offset").between(0, F.col("next_offset")), F.col("offset"))
    largest = (
        bounded.join(commits.select(*GROUP_KEY, "offset").distinct(), GROUP_KEY, "left")
        .groupBy(*GROUP_KEY, "earliest", "next_offset")
        .agg(F.max(usable).alias("saved"))
        .select(*GROUP_KEY, F.greatest("earliest", "saved").alias("start_offset"), "next_offset")
    )
    ends = records_before(largest, blocks, "next_offset", "_all")
    return records_before(ends, blocks, "start_offset", "_read").select(
        *GROUP_KEY, "start_offset", "next_offset", (F.col("_all") - F.col("_read")).alias("records")
    )


def start_documents(ranges: DataFrame) -> DataFrame:
    """Each group's start positions as one JSON document ``{"topic":{"partition":offset}}``.

    The form is that of the ``startingOffsets`` option of Spark's Kafka reader.
    """
    offset = F.struct("partition", "start_offset")
    topics = ranges.groupBy("group_id", "topic").agg(F.sort_array(F.collect_list(offset)).alias("offsets"))
    listed = topics.groupBy("group_id").agg(F.sort_array(F.collect_list(F.struct("topic", "offsets"))).alias("topics"))
    by_partition = lambda offsets: F.map_from_entries(
        F.transform(offsets, lambda o: F.struct(o["partition"].cast("string"), o["start_offset"]))
    )
    by_topic = F.map_from_entries(F.transform("topics", lambda t: F.struct(t["topic"], by_partition(t["offsets"]))))
    return listed.select("group_id", F.to_json(by_topic).alias("starts"))


def read_groups(log: DataFrame, documents: DataFrame) -> DataFrame:
    """The records that each group reads when it starts at its document's positions, with ``group_id``.

    The log is read once for all groups.  Repeated rows are read once.
    """
    topics = documents.select("group_id", F.explode(F.from_json("starts", STARTS)).alias("topic", "offsets"))
    starts = topics.select("group_id", "topic", F.explode("offsets").alias("partition", "start"))
    starts = broadcast_if_small(starts.withColumn("partition", F.col("partition").cast("int")))
    # Only what some group still needs is freed from copies.
    lowest = broadcast_if_small(starts.groupBy(*PARTITION_KEY).agg(F.min("start").alias("lowest")))
    needed = log.join(lowest, PARTITION_KEY).where(F.col("offset") >= F.col("lowest")).select(*LOG_COLUMNS)
    once = records(needed, *LOG_COLUMNS)
    return once.join(starts, PARTITION_KEY).where(F.col("offset") >= F.col("start")).select("group_id", *LOG_COLUMNS)
