"""Small state tables stored as numbered versions.

Each write goes to a new version folder and readers take the newest complete
one (marked by ``_SUCCESS``), so a failed write never damages the previous
state, and rewriting a version with the same number (a replayed batch) is
harmless.  Used for start positions, stored consumer positions and running
counts: tables of one row per partition or group, never record data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _fs(spark, path)
    return fs.exists(hpath)


def write_versioned(df: DataFrame, path: str, version: int) -> None:
    """Write ``df`` as version ``version`` of a small state table at ``path``."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/v={int(version):012d}")


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``, in order; none when it does not exist."""
    hpath, fs = _fs(spark, path)
    found = fs.listStatus(hpath) if fs.exists(hpath) else []
    return sorted(s.getPath().getName() for s in found if s.isDirectory())


def newest_version(spark: SparkSession, path: str) -> int:
    """Number of the newest version folder of a table, complete or not; -1 when there is none."""
    return max([int(name[2:]) for name in subfolders(spark, path) if name.startswith("v=")], default=-1)


def newest_complete(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest version that was written to its end, or None."""
    for name in reversed(subfolders(spark, path)):
        folder = f"{path.rstrip('/')}/{name}"
        if name.startswith("v=") and path_exists(spark, f"{folder}/_SUCCESS"):
            return folder
    return None


def complete_version(spark: SparkSession, path: str) -> int:
    """Number of the newest version that was written to its end; -1 when there is none."""
    folder = newest_complete(spark, path)
    return -1 if folder is None else int(folder.rpartition("v=")[2])


class VersionedWriter:
    """Writes new versions of a state table, each numbered after all that are stored.

    Of the versions that this writer made, the two newest stay: readers may
    still be reading the one before the last.  Versions of earlier runs are
    never removed.
    """

    def __init__(self, path: str) -> None:
        self.path = path.rstrip("/")
        self.made: list[int] = []

    def write(self, df: DataFrame) -> None:
        spark = df.sparkSession
        version = newest_version(spark, self.path) + 1
        write_versioned(df, self.path, version)
        self.made.append(version)
        while len(self.made) > 2:
            hpath, fs = _fs(spark, f"{self.path}/v={self.made.pop(0):012d}")
            fs.delete(hpath, True)


def read_versioned(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The newest complete version of a state table, or None when there is none."""
    folder = newest_complete(spark, path)
    if folder is None:
        return None
    return (spark.read.schema(schema) if schema is not None else spark.read).parquet(folder)
