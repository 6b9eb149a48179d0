"""Join hints that depend on measured sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.session import shared_dir

# Lookup tables of partitions, launches, topics or cursors stay far below this.
DEFAULT_BROADCAST_ROWS = 1_000_000


def computed(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the session's checkpoint folder, so counting it
    and joining it do not both recompute it."""
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc._jsc.sc().getCheckpointDir().isDefined():
        sc.setCheckpointDir(shared_dir(spark))
    return df.checkpoint(eager=True)


def broadcast_if_small(
    df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, materialize: bool = True
) -> DataFrame:
    """Broadcast a lookup table only after counting that it holds at most ``max_rows`` rows.

    Lookup tables here are reductions of the log (one row per partition, topic
    or launch).  Without statistics the planner sizes such a reduction like its
    input and would shuffle the log on the lookup key instead, sending a hot
    partition to a single task.  The table is computed once (checkpointed to
    the shared folder), counted, and marked for broadcast when small; larger
    ones are left to a shuffle join.  ``materialize=False`` skips the
    checkpoint for lookups that are cheap to recompute (a narrow scan of a
    metadata table).
    """
    small = computed(df) if materialize else df
    return F.broadcast(small) if small.count() <= max_rows else small
