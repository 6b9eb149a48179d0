"""Streaming rows through Python in Arrow batches, and tables written between steps."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidelog.session import run_dir

#: Rows handled at once, so that results of long texts stay small.
SLICE_ROWS = 256

#: Name of the column that carries a value into Python beside the rows' own columns.
VALUE = "value for python"


def arrow_schema(ddl: str) -> pa.Schema:
    """Arrow schema of a Spark schema string such as ``"id long, score double"``."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def record_batch(schema: pa.Schema, columns: list) -> pa.RecordBatch:
    """A batch from one sequence of values for each column of ``schema``."""
    arrays = [pa.array(values, type=field.type) for field, values in zip(schema, columns, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def add_columns(df: DataFrame, value: Column, ddl: str, start: Callable[[], Callable]) -> DataFrame:
    """Add columns that Python computes from one value of each row.

    ``start()`` runs once in each task and returns the function that turns a
    value (or null) into a tuple with the new columns.  The columns of ``df``
    pass through unchanged, save those that have a name of a new one.
    """
    added = arrow_schema(ddl)
    kept = [name for name in df.columns if name not in added.names]
    carried = df.select(*[df[f"`{name}`"] for name in kept], value.alias(VALUE))
    schema = StructType([field for field in carried.schema if field.name != VALUE] + StructType.fromDDL(ddl).fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = start()
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                rows = [each(value) for value in part.column(VALUE).to_pylist()]
                new = record_batch(added, list(zip(*rows, strict=True)))
                yield pa.RecordBatch.from_arrays(
                    [part.column(name) for name in kept] + new.columns, names=kept + added.names
                )

    return carried.mapInArrow(run, schema)


def utf8(column: str) -> Column:
    """The bytes of a text column."""
    return F.col(column).cast("binary")


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back, cutting its lineage."""
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Name of the column that says which chunk a row belongs to.
CHUNK = "chunk of rows"


def in_chunks(df: DataFrame, rows_per_chunk: int) -> DataFrame:
    """Add the column ``CHUNK``, which deals rows by ``doc_id`` into chunks of about ``rows_per_chunk``."""
    chunks = max(1, -(-df.count() // rows_per_chunk))
    return df.withColumn(CHUNK, F.pmod(F.xxhash64("doc_id"), F.lit(chunks)).cast("int"))


def id_remainder(column: str, parts: int) -> Column:
    """Remainder of the CRC-32 of an id's text, which deals rows into parts for learning and testing."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % parts
