"""Audits of an archived log: ranges, gaps, repeats, late records, skew, payloads.

Ordered questions about a partition ("the offset before this one", "the
latest timestamp so far") are answered in fixed-size offset blocks: an ordered
window runs inside each block, which holds at most ``block`` offsets however
hot the partition is, and a small table of per-block summaries carries the
answer across block borders.  No task ever holds a whole partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelog.functions.payload import is_plain_event, parse_document, utf8_text, with_decoded
from tidelog.operators.hints import broadcast_if_small
from tidelog.operators.offsets import records
from tidelog.schemas import DEFAULT_RATE_PER_PARTITION, PARTITION_KEY, RECORD_KEY
from tidelog.session import accept_repeated_members

# Offsets per block for the ordered scans below.
DEFAULT_BLOCK = 1 << 20
_CANONICAL_UUID = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"


def _timed() -> Column:
    """Rows that carry a real timestamp (create time or log append time)."""
    return F.col("timestampType").isin(0, 1)


def _offset_bitmaps(log: DataFrame, *more: Column) -> DataFrame:
    """Distinct ``records`` per partition and block of offsets, with further aggregates.

    A block's offsets are marked in a bitmap on the map side, so a shuffle
    carries one small row per block instead of one per record.
    """
    marked = F.bitmap_construct_agg(F.bitmap_bit_position("offset"))
    return log.groupBy(*PARTITION_KEY, F.bitmap_bucket_number("offset").alias("block")).agg(
        F.bitmap_count(marked).alias("records"), *more
    )


def partition_offset_summary(log: DataFrame) -> DataFrame:
    """Per partition: offset range, record count, missing offsets, replayed rows, time range."""
    summary = (
        _offset_bitmaps(
            log,
            F.count(F.lit(1)).alias("all_rows"),
            F.min("offset").alias("lo"),
            F.max("offset").alias("hi"),
            F.min(F.when(_timed(), F.col("timestamp"))).alias("min_ts"),
            F.max(F.when(_timed(), F.col("timestamp"))).alias("max_ts"),
        )
        .groupBy(*PARTITION_KEY)
        .agg(
            F.min("lo").alias("earliest"),
            (F.max("hi") + 1).alias("latest"),
            F.sum("records").alias("records"),
            F.sum("all_rows").alias("all_rows"),
            F.min("min_ts").alias("min_ts"),
            F.max("max_ts").alias("max_ts"),
        )
    )
    return summary.select(
        *PARTITION_KEY,
        "earliest",
        "latest",
        "records",
        (F.col("latest") - F.col("earliest") - F.col("records")).alias("missing"),
        (F.col("all_rows") - F.col("records")).alias("repeated_rows"),
        "min_ts",
        "max_ts",
    )


def offset_gap_ranges(log: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Every maximal run of absent offsets inside each partition's retained range."""
    offsets = log.select(*RECORD_KEY).distinct().withColumn("block", F.expr(f"offset DIV {int(block)}"))
    in_block = Window.partitionBy(*PARTITION_KEY, "block").orderBy("offset")
    inner = (
        offsets.withColumn("next", F.lead("offset").over(in_block))
        .where(F.col("next") > F.col("offset") + 1)
        .select(*PARTITION_KEY, (F.col("offset") + 1).alias("gap_start"), (F.col("next") - 1).alias("gap_end"))
    )
    blocks = offsets.groupBy(*PARTITION_KEY, "block").agg(
        F.min("offset").alias("lo"), F.max("offset").alias("hi")
    )
    across = Window.partitionBy(*PARTITION_KEY).orderBy("block")
    border = (
        blocks.withColumn("next_lo", F.lead("lo").over(across))
        .where(F.col("next_lo") > F.col("hi") + 1)
        .select(*PARTITION_KEY, (F.col("hi") + 1).alias("gap_start"), (F.col("next_lo") - 1).alias("gap_end"))
    )
    return inner.unionByName(border).select(
        *PARTITION_KEY,
        "gap_start",
        "gap_end",
        (F.col("gap_end") - F.col("gap_start") + 1).alias("missing"),
    )


def duplicate_offset_rows(log: DataFrame) -> DataFrame:
    """Positions stored more than once, and whether the copies differ in any column."""
    body = F.struct("key", "value", "timestamp", "timestampType")
    return (
        log.groupBy(*RECORD_KEY)
        .agg(F.count(F.lit(1)).alias("copies"), F.min(body).alias("lo"), F.max(body).alias("hi"))
        .where(F.col("copies") > 1)
        .select(*RECORD_KEY, "copies", (~F.col("lo").eqNullSafe(F.col("hi"))).alias("conflicting"))
    )


def _with_seen(timed: DataFrame, block: int) -> DataFrame:
    """Each record with ``seen``: the latest timestamp at a lower offset of its partition.

    ``timed`` holds one row per record with a ``timestamp``; ``seen`` is null
    for a partition's first record.
    """
    timed = timed.withColumn("block", F.expr(f"offset DIV {int(block)}"))
    in_block = (
        Window.partitionBy(*PARTITION_KEY, "block")
        .orderBy("offset")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local = timed.withColumn("seen_in_block", F.max("timestamp").over(in_block))
    blocks = timed.groupBy(*PARTITION_KEY, "block").agg(F.max("timestamp").alias("block_max"))
    earlier = Window.partitionBy(*PARTITION_KEY).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = broadcast_if_small(
        blocks.select(*PARTITION_KEY, "block", F.max("block_max").over(earlier).alias("seen_before"))
    )
    return local.join(carried, [*PARTITION_KEY, "block"]).withColumn(
        "seen", F.greatest(F.col("seen_in_block"), F.col("seen_before"))
    )


def out_of_order_timestamps(log: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Records whose timestamp is earlier than that of some lower offset in the partition.

    ``behind_us`` is the gap, in microseconds, to the latest timestamp seen at a
    lower offset.  Rows without a timestamp (type -1) take no part.
    """
    timed = records(log.where(_timed()), "timestamp")
    return (
        _with_seen(timed, block)
        .where(F.col("timestamp") < F.col("seen"))
        .select(
            *RECORD_KEY,
            "timestamp",
            (F.unix_micros("seen") - F.unix_micros("timestamp")).alias("behind_us"),
        )
    )


def late_record_share(log: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Per topic and day: create-time records, how many arrived late, and the worst delay.

    A record is late when a lower offset of its partition carries a later
    timestamp; its delay is the gap to the latest such timestamp.  Only
    create-time records (type 0) count: log-append times follow offset order.
    Days are those of the records' own timestamps (UTC session time).
    """
    created = records(log.where(F.col("timestampType") == 0), "timestamp")
    behind = F.unix_micros("seen") - F.unix_micros("timestamp")
    late = F.col("timestamp") < F.col("seen")
    per_day = (
        _with_seen(created, block)
        .groupBy("topic", F.to_date("timestamp").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count(F.when(late, F.lit(1))).alias("late_records"),
            F.max(F.when(late, behind)).alias("worst_behind_us"),
        )
    )
    return per_day.select(
        "topic",
        "day",
        "records",
        "late_records",
        (F.col("late_records") / F.col("records")).alias("late_share"),
        "worst_behind_us",
    )


def tombstone_share(log: DataFrame) -> DataFrame:
    """Per topic and day: keyed records, tombstones among them and their share.

    A tombstone is a keyed record with a null payload, the delete marker that
    compaction keeps for a while; ``unkeyed_nulls`` counts null payloads
    without a key, which compaction cannot remove.  Days are those of the
    record timestamps; records without one (type -1) fall under a null day.
    """
    flagged = log.select(
        *RECORD_KEY,
        F.when(_timed(), F.to_date("timestamp")).alias("day"),
        F.col("key").isNotNull().alias("keyed"),
        F.col("value").isNull().alias("null_value"),
    )
    per_day = (
        records(flagged, "day", "keyed", "null_value")
        .groupBy("topic", "day")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count(F.when(F.col("keyed"), F.lit(1))).alias("keyed_records"),
            F.count(F.when(F.col("keyed") & F.col("null_value"), F.lit(1))).alias("tombstones"),
            F.count(F.when(~F.col("keyed") & F.col("null_value"), F.lit(1))).alias("unkeyed_nulls"),
        )
    )
    share = F.when(F.col("keyed_records") > 0, F.col("tombstones") / F.col("keyed_records"))
    return per_day.select(
        "topic", "day", "records", "keyed_records", "tombstones", share.alias("tombstone_share"), "unkeyed_nulls"
    )


def topic_throughput(
    log: DataFrame, rate_per_partition: int = DEFAULT_RATE_PER_PARTITION
) -> DataFrame:
    """Records and payload bytes per topic and minute, with the busiest partition's load.

    Minutes are those of the records' timestamps; rows without a timestamp
    (type -1) are left out.  ``over_cap`` flags minutes in which one partition
    received more records than a consumer admitting ``rate_per_partition``
    records per second per partition can take in a minute.  Only positions,
    times and payload sizes travel through the deduplicating shuffle.
    """
    sized = log.where(_timed()).select(
        *RECORD_KEY,
        F.date_trunc("minute", "timestamp").alias("minute"),
        F.coalesce(F.octet_length("value"), F.lit(0)).cast("long").alias("bytes"),
    )
    per_partition = (
        records(sized, "minute", "bytes")
        .groupBy(*PARTITION_KEY, "minute")
        .agg(F.count(F.lit(1)).alias("records"), F.sum("bytes").alias("bytes"))
    )
    return (
        per_partition.groupBy("topic", "minute")
        .agg(
            F.sum("records").alias("records"),
            F.sum("bytes").alias("payload_bytes"),
            F.count(F.lit(1)).alias("partitions"),
            F.max("records").alias("max_partition_records"),
        )
        .withColumn("over_cap", F.col("max_partition_records") > F.lit(60 * int(rate_per_partition)))
    )


def partition_record_counts(log: DataFrame) -> DataFrame:
    """Distinct records per partition."""
    return _offset_bitmaps(log).groupBy(*PARTITION_KEY).agg(F.sum("records").alias("records"))


def partition_skew(log: DataFrame) -> DataFrame:
    """Share of records per partition within its topic and overall.

    The windows run over the per-partition counts, one row per partition.
    """
    counts = partition_record_counts(log)
    per_topic = F.sum("records").over(Window.partitionBy("topic"))
    overall = F.sum("records").over(Window.partitionBy())
    return counts.select(
        *PARTITION_KEY,
        "records",
        (F.col("records") / per_topic).alias("topic_share"),
        (F.col("records") / overall).alias("total_share"),
    )


def key_counts(log: DataFrame) -> DataFrame:
    """Records per (topic, key) over distinct records, null keys left out."""
    return (
        records(log, "key")
        .where(F.col("key").isNotNull())
        .groupBy("topic", "key")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def key_skew_top(log: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent keys of each topic; ties go to the smaller key bytes.

    The rank filter lets Spark cut each map task to ``k`` rows per topic before
    the exchange, so a topic with many keys never gathers them in one task.
    """
    w = Window.partitionBy("topic").orderBy(F.col("records").desc(), F.col("key").asc())
    return (
        key_counts(log)
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("topic", "rank", "key", "records")
    )


def partition_coverage(meta: DataFrame, log: DataFrame, cluster: str | None = None) -> DataFrame:
    """Partitions in a cluster's metadata against those with records in its log."""
    if cluster is not None:
        meta = meta.where(F.col("cluster") == cluster)
    known = meta.select(*PARTITION_KEY).distinct().withColumn("in_metadata", F.lit(True))
    counts = partition_record_counts(log)
    return known.join(counts, PARTITION_KEY, "full").select(
        *PARTITION_KEY,
        F.coalesce("in_metadata", F.lit(False)).alias("in_metadata"),
        F.coalesce("records", F.lit(0).cast("bigint")).alias("records"),
    )


def payload_size_stats(log: DataFrame, standard_bytes: int = 47) -> DataFrame:
    """Payload size profile per topic over distinct records."""
    # Copies of a record have equal payloads, so only the size is deduplicated.
    sized = records(log.select(*RECORD_KEY, F.length("value").alias("size")), "size")
    size = F.col("size")
    return (
        sized.groupBy("topic")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(size.isNull()).alias("null_values"),
            F.coalesce(F.sum(size), F.lit(0)).cast("bigint").alias("value_bytes"),
            F.min(size).cast("int").alias("min_bytes"),
            F.max(size).cast("int").alias("max_bytes"),
            F.count_if(size == standard_bytes).alias("standard_size"),
        )
    )


def approx_distinct_keys(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null keys per topic (HyperLogLog++, relative error ``rsd``)."""
    return (
        log.where(F.col("key").isNotNull())
        .groupBy("topic")
        .agg(F.approx_count_distinct("key", rsd).cast("double").alias("distinct_keys"))
    )


def approx_distinct_names(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct decoded event names per topic.

    Replayed copies carry the same name, so no deduplication is needed.
    """
    named = with_decoded(log.select("topic", "value")).where(F.col("name").isNotNull())
    return named.groupBy("topic").agg(
        F.approx_count_distinct("name", rsd).cast("double").alias("distinct_names")
    )


def heavy_keys(log: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Keys holding at least ``min_share`` of their topic's records.

    Shares are exact: the per-key counts are a partial aggregation, and the
    topic totals (null keys included) from the counts per partition.
    """
    totals = broadcast_if_small(partition_record_counts(log).groupBy("topic").agg(F.sum("records").alias("total")))
    counts = key_counts(log).withColumnRenamed("records", "n")
    return (
        counts.join(totals, "topic")
        .select("topic", "key", (F.col("n") / F.col("total")).alias("share"))
        .where(F.col("share") >= min_share)
    )


def approx_payload_size_quantiles(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90, p99 payload size per topic (rank error 1/``accuracy``)."""
    q = F.percentile_approx(F.col("size"), [0.5, 0.9, 0.99], accuracy)
    sized = log.where(F.col("value").isNotNull()).select(*RECORD_KEY, F.length("value").alias("size"))
    return (
        records(sized, "size")
        .groupBy("topic")
        .agg(q.alias("q"))
        .select(
            "topic",
            F.col("q")[0].cast("int").alias("p50"),
            F.col("q")[1].cast("int").alias("p90"),
            F.col("q")[2].cast("int").alias("p99"),
        )
    )


def decoded_records(log: DataFrame) -> DataFrame:
    """Distinct records with their decoded event name (null when undecodable).

    Names are decoded before replays collapse, so the deduplicating shuffle
    carries names rather than payloads.
    """
    named = with_decoded(log.select(*RECORD_KEY, "value")).select(*RECORD_KEY, "name")
    return records(named, "name")


def duplicate_event_names(log: DataFrame) -> DataFrame:
    """Names carried by two or more records of a topic; names compare exactly."""
    return (
        decoded_records(log)
        .where(F.col("name").isNotNull())
        .groupBy("topic", "name")
        .agg(F.count(F.lit(1)).alias("records"))
        .where(F.col("records") >= 2)
    )


def nonconforming_names(log: DataFrame) -> DataFrame:
    """Records whose name is not a canonical lower-case UUID.

    The filter runs before replays collapse, so only offending rows are shuffled.
    """
    named = with_decoded(log.select(*RECORD_KEY, "value")).select(*RECORD_KEY, "name")
    odd = named.where(F.col("name").isNotNull() & ~F.col("name").rlike(_CANONICAL_UUID))
    return records(odd, "name")


def payload_members(log: DataFrame) -> DataFrame:
    """Records per topic, top-level JSON member and type of its value.

    Only payloads that hold one JSON object take part.  A member repeated within
    an object counts by its last value.  Members are listed from the parsed
    document, whatever their names, so no schema has to be known.
    """
    accept_repeated_members(log.sparkSession)
    text = utf8_text("value")
    # Nearly all payloads hold a name and nothing else; they need no parsing of their own.
    document = F.when(is_plain_event(text), F.parse_json(F.lit('{"name":""}'))).otherwise(parse_document(text))
    parsed = log.select(*RECORD_KEY, document.alias("document")).where(F.schema_of_variant("document").startswith("OBJECT"))
    listed = parsed.lateralJoin(log.sparkSession.tvf.variant_explode(F.col("document").outer()))
    kind = F.schema_of_variant("value")
    type_name = (
        F.when(kind.isin("STRING", "BOOLEAN"), F.lower(kind))
        .when(kind == "VOID", F.lit("null"))
        .when(kind.startswith("OBJECT"), F.lit("object"))
        .when(kind.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("number"))
    )
    found = listed.select(*RECORD_KEY, F.col("key").alias("member"), type_name.alias("type"))
    return records(found, "member", "type").groupBy("topic", "member", "type").agg(F.count(F.lit(1)).alias("records"))
