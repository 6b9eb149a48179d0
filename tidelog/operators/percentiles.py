"""Exact percentiles of groups of any size, by counting instead of sorting."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidelog.operators.hints import broadcast_if_small

#: A range of values is cut into 2 to the power of so many parts at a time.  More parts take fewer passes over
#: the values, but every task sends a count for each part that it meets.
DIGIT_BITS = 8


def exact_percentiles(
    df: DataFrame, keys: list[str], value: str, percents: dict[str, int], digit_bits: int = DIGIT_BITS
) -> DataFrame:
    """Per group of ``keys``: the smallest value that at least so many percent of its values do not exceed.

    ``percents`` maps names of result columns to whole percents from 1 to 100,
    ``value`` is a column of whole numbers.  Nulls do not count, and groups
    without values are missing.

    The values between the smallest and largest are cut into equal ranges, which
    are counted to find the one that holds the answer.  Only values inside it are
    counted again, in finer ranges, until a range is a single value.  No task
    ever holds more of a group than its counts, even if most rows are in one.
    Values are counted where they are read and never sent, so ``df`` is read in
    every pass and should be a stored table.
    """
    known = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_value"))
    groups = known.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_all"), F.min("_value").alias("_low"), F.max("_value").alias("_high")
    )
    named = F.explode(F.array(*[F.struct(F.lit(n).alias("_name"), F.lit(p).alias("_percent")) for n, p in percents.items()]))
    sought = broadcast_if_small(
        groups.select("*", named.alias("_sought")).select(
            *keys, "_sought._name", "_low", "_high", F.expr("(_all * _sought._percent + 99) DIV 100").alias("_rank")
        )
    )
    span = sought.agg(F.max(F.col("_high") - F.col("_low"))).first()[0] or 0
    digits = -(-int(span).bit_length() // digit_bits)
    sought = sought.drop("_high")
    for digit in reversed(range(digits)):
        width = 1 << (digit * digit_bits)
        # The range found last is 2^digit_bits times as wide.
        inside = known.join(sought, keys).where(
            (F.col("_value") >= F.col("_low")) & (F.col("_value") - F.col("_low") < F.lit(min(width << digit_bits, (1 << 63) - 1)))
        )
        part = F.expr(f"(_value - _low) DIV {width}L").alias("_part")
        parts = inside.groupBy(*keys, "_name", "_low", "_rank", part).agg(F.count(F.lit(1)).alias("_n"))
        upto = Window.partitionBy(*keys, "_name").orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        reached = parts.withColumn("_upto", F.sum("_n").over(upto))
        holds = (F.col("_upto") >= F.col("_rank")) & (F.col("_upto") - F.col("_n") < F.col("_rank"))
        sought = broadcast_if_small(
            reached.where(holds).select(
                *keys,
                "_name",
                (F.col("_low") + F.col("_part") * F.lit(width)).alias("_low"),
                (F.col("_rank") - F.col("_upto") + F.col("_n")).alias("_rank"),
            )
        )
    columns = [F.max(F.when(F.col("_name") == name, F.col("_low"))).alias(name) for name in percents]
    return sought.groupBy(*keys).agg(*columns)
