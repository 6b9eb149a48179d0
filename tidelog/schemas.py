"""Schemas of the log and of the cluster metadata tables."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The record layout of Spark's Kafka source; an archived topic keeps it as is.
LOG_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)
LOG_COLUMNS = [f.name for f in LOG_SCHEMA.fields]

# A partition of a topic, and one record within it.
PARTITION_KEY = ["topic", "partition"]
RECORD_KEY = ["topic", "partition", "offset"]

# The event the producer publishes: a bean with one nullable string field.
EVENT_SCHEMA = StructType([StructField("name", StringType())])

# A planned batch of a capped stream: the offsets that it reads from each partition.
SLICE_SCHEMA = StructType(
    [
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("first", LongType()),
        StructField("last", LongType()),
        StructField("files", ArrayType(StringType())),
    ]
)

OUTBOX_SCHEMA = StructType(
    [
        StructField("event_id", LongType()),
        StructField("topic", StringType()),
        StructField("name", StringType()),
        StructField("created_at", TimestampType()),
    ]
)

COMMIT_SCHEMA = StructType(
    [
        StructField("group_id", StringType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("committed_at", TimestampType()),
        StructField("metadata", StringType()),
    ]
)

BROKER_SCHEMA = StructType(
    [
        StructField("cluster", StringType()),
        StructField("broker_id", IntegerType()),
        StructField("info", StringType()),
    ]
)

PARTITION_STATE_SCHEMA = StructType(
    [
        StructField("cluster", StringType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("leader", IntegerType()),
        StructField("leader_epoch", IntegerType()),
    ]
)

LAUNCH_SCHEMA = StructType(
    [
        StructField("launch_id", LongType()),
        StructField("cluster", StringType()),
        StructField("app_name", StringType()),
        StructField("args", ArrayType(StringType())),
        StructField("offset_reset", StringType()),
        StructField("max_rate_per_partition", StringType()),
        StructField("batch_interval_ms", IntegerType()),
        StructField("launched_at", TimestampType()),
        StructField("stopped_at", TimestampType()),
    ]
)

# Consumer defaults: 1,000 records per second per partition, 10-second batches.
DEFAULT_RATE_PER_PARTITION = 1000
DEFAULT_BATCH_INTERVAL_MS = 10000
DEFAULT_PREVIEW_ROWS = 10
