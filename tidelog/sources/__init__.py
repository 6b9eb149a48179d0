"""Reading and writing topic logs: a Parquet archive, or Kafka through Spark's connector."""

from tidelog.sources.archive import (
    read_log,
    read_table,
    stream_log,
    stream_table,
    write_archive,
)
from tidelog.sources.kafka import kafka_read_options, kafka_write_options, starting_offsets

__all__ = [
    "kafka_read_options",
    "kafka_write_options",
    "starting_offsets",
    "read_log",
    "read_table",
    "stream_log",
    "stream_table",
    "write_archive",
]
