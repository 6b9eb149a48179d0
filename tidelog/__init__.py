"""tidelog: publish, consume and inspect partitioned event logs with Spark.

A topic log is a table (or stream) of key/value records with the columns of
Spark's Kafka source: ``key, value, topic, partition, offset, timestamp,
timestampType``.  Every operator in this package is a DataFrame -> DataFrame
function over that schema or over the small metadata tables that describe a
cluster (broker registrations, partition leadership, committed positions and
consumer launches), so the same code runs against a live broker or against a
Parquet archive of its topics.

Subpackages:

* ``sources``   - reading and writing the log (Parquet archive or Kafka options)
* ``functions`` - column expressions: payload encode/decode, endpoint parsing
* ``operators`` - batch operators: offsets, audits, batching, topology, delivery
* ``streaming`` - Structured Streaming consumer and publisher jobs
* ``plans``     - ready-made jobs that take a folder of tables
"""

from tidelog.schemas import LOG_COLUMNS, LOG_SCHEMA, PARTITION_KEY, RECORD_KEY

__all__ = ["LOG_COLUMNS", "LOG_SCHEMA", "PARTITION_KEY", "RECORD_KEY"]
