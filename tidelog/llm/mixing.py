"""Mixing sources: temperature weights, realised as permutations of blocks under a token budget."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidelog.llm.rows import written

#: Sources whose logarithms of shares agree to this many parts of one are weighed together.
SHARE_STEPS = 1_000

BISECTIONS = 40

#: Up to about four readings, a text teaches a model almost as much as a new one would; later ones add little.
USEFUL_READINGS = 4.0

#: Each source is cut into this many blocks at least, and blocks hold about so many tokens at most.
LEAST_BLOCKS = 64
BLOCK_TOKENS = 1_000_000


@dataclass
class Temperature:
    """Weights are shares raised to ``exponent``; ``tokens_per_weight`` turns them into token budgets."""

    exponent: float
    tokens_per_weight: float


def count_tokens(docs: DataFrame) -> DataFrame:
    """Add ``tokens``, the number of words between white space; null texts have none."""
    # With a mark at either end, white space separates one more part than it has words, and one more.
    parts = F.split(F.concat(F.lit("| "), "text", F.lit(" |")), r"[\x20\x09-\x0D]+")
    return docs.withColumn("tokens", F.coalesce(F.size(parts) - 2, F.lit(0)).cast("long"))


def fit_temperature(
    totals: DataFrame, max_repeats: float | None = USEFUL_READINGS, entropy: float | None = None, budget: int | None = None
) -> Temperature:
    """The smallest exponent between 0 and 1 that meets a limit, found by bisection.

    ``totals`` has the positive ``tokens`` of each source.  With ``entropy``
    the entropy of the weights is at most that many nats.  Otherwise no source
    is read more than ``max_repeats`` times.  If no exponent meets the limit, it
    is 1.  Without a ``budget`` of tokens, it is the smallest with which every
    source is read once at least.

    The driver sees sources grouped by size, never more than a few ten thousand groups.
    """
    all_tokens = totals.agg(F.sum("tokens")).first()[0]
    if not all_tokens:
        return Temperature(1.0, 0.0)
    log_share = F.log(F.col("tokens") / F.lit(float(all_tokens)))
    grouped = totals.groupBy(F.floor(log_share * SHARE_STEPS).alias("step")).agg(F.count("*"), F.avg(log_share))
    _, sources, log_shares = np.array(grouped.collect(), dtype=float).T

    def measure(exponent: float) -> tuple[bool, float]:
        """Whether the exponent is large enough, and the tokens for a weight of one."""
        weights = np.exp(log_shares * exponent)
        times = np.exp(log_shares * (exponent - 1))
        total = (sources * weights).sum()
        per_weight = budget / total if budget else all_tokens / times.min()
        if entropy is not None:
            return np.log(total) - (sources * weights * log_shares).sum() * exponent / total <= entropy, per_weight
        return max_repeats is None or times.max() * per_weight / all_tokens <= max_repeats, per_weight

    low, high = 0.0, 1.0
    if measure(low)[0]:
        high = low
    for _ in range(BISECTIONS if high > low else 0):
        middle = (low + high) / 2
        low, high = (low, middle) if measure(middle)[0] else (middle, high)
    return Temperature(high, float(measure(high)[1]))


def mix_sources(docs: DataFrame, seed: int = 1, **limits) -> DataFrame:
    """The rows of ``docs`` as a mixture of their sources, with ``epoch``, ``slot`` and ``tokens`` added.

    Sources get budgets in proportion to their share of all tokens, raised to
    the exponent that ``fit_temperature`` finds for ``limits``.  A source is
    read in epochs.  Each takes its blocks in a new order until the budget is
    reached, so a source exceeds it by less than one block.  Without a ``budget``
    of tokens for all sources, the first epoch takes every block.  Reading the
    result by ``slot`` (0 to 1) mixes the sources evenly all along.

    A null source is a source of its own.  Rows without a word have no tokens:
    they belong to a block like all others.  Repeated rows are drawn together.
    """
    sized = written(count_tokens(docs).select("doc_id", "source", "tokens").distinct(), "mixing")
    sources = sized.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    totals = written(sources, "mixing")
    temperature = fit_temperature(totals.where(F.col("tokens") > 0), **limits)
    all_tokens = max(1, totals.agg(F.sum("tokens")).first()[0] or 0)

    share = F.col("tokens") / F.lit(float(all_tokens))
    budget = F.pow(share, F.lit(temperature.exponent)) * F.lit(temperature.tokens_per_weight)
    read_all = not limits.get("budget")
    if read_all:  # sources of nearly one size are weighed together, which can leave the larger a little short
        budget = F.greatest(budget, F.col("tokens"))
    budgets = totals.select(
        F.col("source").alias("from"),
        F.greatest(F.lit(LEAST_BLOCKS), F.ceil(F.col("tokens") / BLOCK_TOKENS)).alias("blocks"),
        F.when(F.col("tokens") > 0, budget).otherwise(0.0).alias("budget"),
        F.col("tokens").alias("source_tokens"),
    )

    def with_block(rows: DataFrame) -> DataFrame:
        joined = rows.join(budgets, rows["source"].eqNullSafe(budgets["from"]))
        return joined.withColumn("block", F.pmod(F.xxhash64("doc_id", F.lit(seed)), "blocks"))

    blocks = (
        with_block(sized)
        .groupBy("from", "block")
        .agg(F.sum("tokens").alias("block_tokens"), F.first("budget").alias("budget"), F.first("source_tokens").alias("n"))
    )
    last_epoch = F.greatest(F.lit(0), F.ceil(F.col("budget") / F.greatest("n", F.lit(1)) - 1e-9) - 1)
    epochs = blocks.withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch.cast("int"))))
    order = Window.partitionBy("from", "epoch").orderBy(F.xxhash64("block", "epoch", F.lit(seed)), "block")
    before = F.col("epoch") * F.col("n") + F.sum("block_tokens").over(order) - F.col("block_tokens")
    drawn = (
        epochs.withColumn("before", before)
        .where(
            (F.col("before") < F.col("budget") - 1e-6 * F.col("n"))
            | (F.col("epoch") == 0) & (F.lit(read_all) | (F.col("n") == 0))
        )
        .select(
            F.col("from").alias("drawn_from"),
            F.col("block").alias("drawn_block"),
            "epoch",
            F.when(F.col("budget") > 0, F.col("before") / F.col("budget")).otherwise(0.0).alias("slot"),
        )
    )
    drawn = written(drawn, "mixing")

    names = [name for name in docs.columns if name not in ("epoch", "slot", "tokens")]
    dealt = with_block(count_tokens(docs).select(F.struct(*[docs[f"`{n}`"] for n in names]).alias("row"), "doc_id", "source", "tokens"))
    matches = dealt["from"].eqNullSafe(drawn["drawn_from"]) & (dealt["block"] == drawn["drawn_block"])
    return dealt.join(drawn, matches).select(*[F.col(f"row.`{n}`").alias(n) for n in names], "epoch", "slot", "tokens")
