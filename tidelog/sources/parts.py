"""An archive that jobs can write to again and again: each job owns a part, and a rerun replaces only that.

A part is written as a new version, stored by topic, and readers take the newest
version that is complete.  So a failed write leaves the archive as it was, a
rerun adds no rows, and nothing is ever overwritten or deleted: old versions stay
until the archive's owner removes them.

    archive/part=<name>/v=<number>/topic=<topic>/*.parquet
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidelog.sources.archive import write_archive
from tidelog.sources.versioned import newest_complete, newest_version, subfolders

_PART_NAME = re.compile(r"[A-Za-z0-9._-]+")


def publish(records: DataFrame, archive: str, part: str) -> None:
    """Write records to ``archive`` as the whole content of ``part``; other parts stay as they are."""
    if not _PART_NAME.fullmatch(part):
        raise ValueError(f"not a name for a part: {part!r}")
    folder = f"{archive.rstrip('/')}/part={part}"
    version = newest_version(records.sparkSession, folder) + 1
    write_archive(records, f"{folder}/v={version:012d}", mode="errorifexists")


def read_published(spark: SparkSession, archive: str, schema: StructType, *parts: str) -> DataFrame:
    """The rows of the named parts of an archive, or of all parts, each in its newest complete version."""
    archive = archive.rstrip("/")
    names = [f"part={part}" for part in parts] or [n for n in subfolders(spark, archive) if n.startswith("part=")]
    newest = [newest_complete(spark, f"{archive}/{name}") for name in names]
    paths = [path for path in newest if path is not None]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", archive).parquet(*paths).select(*schema.names)
