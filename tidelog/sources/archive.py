"""The Parquet topic archive: bounded scans, file streams and the archive sink.

The archive is the log at rest.  Reads always use a declared schema (nothing is
inferred), so column pruning and filter pushdown reach the Parquet scan, and a
topic filter on an archive stored by topic becomes a partition filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidelog.schemas import (
    BROKER_SCHEMA,
    COMMIT_SCHEMA,
    LAUNCH_SCHEMA,
    LOG_COLUMNS,
    LOG_SCHEMA,
    OUTBOX_SCHEMA,
    PARTITION_STATE_SCHEMA,
)

TABLE_SCHEMAS = {
    "topic_records": LOG_SCHEMA,
    "outgoing_events": OUTBOX_SCHEMA,
    "committed_offsets": COMMIT_SCHEMA,
    "broker_registrations": BROKER_SCHEMA,
    "partition_state": PARTITION_STATE_SCHEMA,
    "consumer_launches": LAUNCH_SCHEMA,
}


def _check_columns(spark: SparkSession, path: str, schema: StructType) -> None:
    """Fail early when the stored table lacks a declared column or has another type."""
    stored = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    missing = [f.name for f in schema.fields if f.name not in stored]
    if missing:
        raise ValueError(f"{path} lacks columns {missing}")
    # A topic stored as a folder name has no type of its own: "007" would look like a number.
    wrong = [f.name for f in schema.fields if f.name != "topic" and stored[f.name] != f.dataType]
    if wrong:
        raise ValueError(f"{path} has unexpected types for {wrong}")


def read_log(spark: SparkSession, path: str, validate: bool = True) -> DataFrame:
    """Bounded scan of an archived log with the declared log schema."""
    if validate:
        _check_columns(spark, path, LOG_SCHEMA)
    return spark.read.schema(LOG_SCHEMA).parquet(path).select(*LOG_COLUMNS)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a folder of tables, with its declared schema when known."""
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    schema = TABLE_SCHEMAS.get(name)
    if schema is None:
        return spark.read.parquet(path)
    if name == "topic_records":
        return read_log(spark, path)
    return spark.read.schema(schema).parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a single file on the cluster file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def stream_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A file stream over a table.

    ``path`` may be a folder of Parquet files, or a single Parquet file: Spark's
    file stream needs a folder, so a single file is streamed as its folder
    restricted by a glob on the file name.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if _is_file(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        reader = reader.option("pathGlobFilter", name)
        path = folder
    return reader.parquet(path)


def stream_log(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The archive read as a stream with the declared log schema."""
    return stream_table(spark, path, LOG_SCHEMA, max_files_per_trigger).select(*LOG_COLUMNS)


def read_written(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read back a table written from ``like``: same columns and types, also when no row was written."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def write_archive(
    records: DataFrame,
    path: str,
    mode: str = "append",
    max_records_per_file: int = 1_000_000,
) -> None:
    """Write records to an archive stored by topic.

    Coordinates already on the rows are kept; the sink assigns none.  A failed
    task fails the job, unlike a producer that ignores send results.
    """
    (
        records.hint("rebalance", "topic")
        .write.mode(mode)
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy("topic")
        .parquet(path)
    )
