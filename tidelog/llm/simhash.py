"""Near-duplicate texts by 64-bit fingerprints of their word shingles.

Fingerprints that differ in few bits are found through the counts of one-bits
in their 32 two-bit segments.  A changed bit changes one count by one, so the
Manhattan distance between two rows of counts never exceeds the number of
differing bits, and pairs farther apart than the limit need no closer look.
The counts span a grid: with a limit of ``d`` they are dealt into ``2 * d``
blocks, and two fingerprints within the limit agree on at least ``d`` of them.
Each choice of ``d`` blocks is one grid; fingerprints meet in its cells.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.llm.components import components
from tidelog.llm.rows import add_columns, arrow_schema, record_batch, utf8, written

#: Shingles hashed at once.
BLOCK = 1 << 16

#: Bits set in each byte value, one row per value.
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)

LOW_BITS = 0x5555555555555555
SEGMENTS = 32

#: Cells with more fingerprints than this are searched one fingerprint at a time.
SMALL_CELL = 32


def fingerprint(text: bytes | None, shingle_words: int = 3, seed: int = 42) -> int:
    """Fingerprint of one UTF-8 text: a bit is set if over half the shingles' hashes have it.

    A-Z are lower-cased; words are separated by white space.  A text with fewer
    words than a shingle counts as one shingle; one without words gives 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])
    size = min(shingle_words, len(words))
    last = (ends[size - 1 :] - 1).tolist()
    first = starts[: len(last)].tolist()
    digest = xxhash.xxh64_intdigest
    set_bits = np.zeros(64, np.int64)
    for at in range(0, len(first), BLOCK):
        spans = zip(first[at : at + BLOCK], last[at : at + BLOCK], strict=True)
        hashes = np.array([digest(joined[a:b], seed) for a, b in spans], dtype="<u8")
        for i, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
            set_bits[8 * i : 8 * i + 8] += np.bincount(values, minlength=256) @ BITS
    return sum(1 << i for i in np.flatnonzero(2 * set_bits > len(first)).tolist())


def fingerprints(docs: DataFrame, shingle_words: int = 3, seed: int = 42) -> DataFrame:
    """Add ``bits``, the fingerprint of the whole text as a signed 64-bit integer."""

    def start():
        return lambda text: (int(np.uint64(fingerprint(text, shingle_words, seed)).astype(np.int64)),)

    return add_columns(docs, utf8("text"), "bits long", start)


def segment_counts(bits: Column) -> Column:
    """Counts of one-bits in two-bit segments, each written as that many ones.

    Written so, the Manhattan distance of two rows of counts is the number of
    bits in which they differ.
    """
    high = F.shiftrightunsigned(bits, 1)
    low = F.lit(LOW_BITS)
    return bits.bitwiseOR(high).bitwiseAND(low).bitwiseOR(F.shiftleft(bits.bitwiseAND(high).bitwiseAND(low), 1))


def grid_masks(max_bits: int) -> list[int]:
    """For each grid, the bits of the segments that its cells keep, as signed integers."""
    blocks = max(1, 2 * max_bits)
    cuts = [round(SEGMENTS * i / blocks) for i in range(blocks + 1)]
    block_bits = [sum(3 << (2 * s) for s in range(a, b)) for a, b in zip(cuts, cuts[1:])]
    kept = max(1, blocks - max_bits)
    masks = [sum(chosen) for chosen in combinations(block_bits, kept)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def differing_bits(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))


def cell_links(bits: np.ndarray, counts: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect what lies within ``max_bits`` in one cell, one fewer than its members at most.

    Starting anywhere, each fingerprint looks among those not yet reached, so a
    dense cell is connected in a few sweeps and never lists all its pairs.
    """
    links = []
    rest = np.arange(len(bits))
    waiting: list[int] = []
    while len(rest) or waiting:
        if not waiting:
            waiting, rest = [int(rest[0])], rest[1:]
        i = waiting.pop()
        near = differing_bits(counts[rest], counts[i]) <= max_bits
        near[near] = differing_bits(bits[rest[near]], bits[i]) <= max_bits
        found = rest[near].tolist()
        links += [(int(bits[i]), int(bits[j])) for j in found]
        waiting += found
        rest = rest[~near]
    return links


def search_cells(batches, max_bits: int, schema):
    """Links within each cell of rows (grid, cell, bits, counts) that arrive sorted by cell."""

    def links(columns: list[np.ndarray]):
        grid, cell, bits, counts = columns
        new = np.flatnonzero(np.concatenate([[True], (grid[1:] != grid[:-1]) | (cell[1:] != cell[:-1])]))
        sizes = np.diff(np.append(new, len(cell)))
        run = np.repeat(np.arange(len(new)), sizes)
        small = sizes <= SMALL_CELL
        pairs = []
        for step in range(1, int(sizes[small].max(initial=1))):
            i = np.flatnonzero((run[step:] == run[:-step]) & small[run[step:]])
            i = i[differing_bits(counts[i], counts[i + step]) <= max_bits]
            i = i[differing_bits(bits[i], bits[i + step]) <= max_bits]
            pairs += zip(bits[i].tolist(), bits[i + step].tolist(), strict=True)
        for k in np.flatnonzero(~small):
            at = slice(new[k], new[k] + sizes[k])
            pairs += cell_links(bits[at], counts[at], max_bits)
        return record_batch(schema, [[a for a, _ in pairs], [b for _, b in pairs]])

    held = None
    for batch in batches:
        columns = [column.to_numpy() for column in batch.columns]
        if held is not None:
            columns = [np.concatenate(pair) for pair in zip(held, columns, strict=True)]
        if not len(columns[0]):
            continue
        grid, cell = columns[0], columns[1]
        open_from = int(np.argmax((grid == grid[-1]) & (cell == cell[-1])))
        held = [column[open_from:] for column in columns]
        if open_from:
            yield links([column[:open_from] for column in columns])
    if held is not None:
        yield links(held)


def near_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all distinct ``bits`` within ``max_bits`` of each other.

    Not every such pair is listed: a cell lists enough of them to hold its members together.
    """
    grids = F.explode(
        F.array(
            *[
                F.struct(F.lit(i).alias("grid"), F.col("counts").bitwiseAND(F.lit(mask)).alias("cell"))
                for i, mask in enumerate(grid_masks(max_bits))
            ]
        )
    )
    placed = distinct.select("bits", segment_counts(F.col("bits")).alias("counts"))
    cells = placed.select(grids.alias("at"), "bits", "counts").select("at.grid", "at.cell", "bits", "counts")
    ddl = "a long, b long"
    schema = arrow_schema(ddl)
    ordered = cells.repartition("grid", "cell").sortWithinPartitions("grid", "cell")
    return ordered.mapInArrow(lambda batches: search_cells(batches, max_bits, schema), ddl).distinct()


def fingerprint_groups(marked: DataFrame, max_bits: int) -> DataFrame:
    """For each of the distinct ``bits`` the ``component`` it belongs to and the smallest ``doc_id`` that has it."""
    distinct = written(marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "simhash")
    joined = components(near_links(distinct, max_bits))
    return distinct.join(joined.withColumnRenamed("node", "bits"), "bits", "left").withColumn(
        "component", F.coalesce("component", "bits")
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """For every row its ``doc_id``, ``bits`` and ``component_id``.

    Texts whose fingerprints differ in at most ``max_bits`` bits are linked,
    and ``component_id`` is the smallest ``doc_id`` that links reach.  Null and
    empty texts have fingerprint 0 and are linked like any other.  Repeated
    rows each get a result.
    """
    marked = written(fingerprints(docs.select("doc_id", "text"), shingle_words).select("doc_id", "bits"), "simhash")
    grouped = fingerprint_groups(marked, max_bits)
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return marked.join(grouped.join(smallest, "component").select("bits", "component_id"), "bits")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One row of each group of near duplicates in ``docs``: the one with the smallest ``doc_id``.

    Rows without ``doc_id`` come last.  Of different texts with the same
    ``doc_id``, or without one, a hash of the text decides.
    """
    text_hash = F.xxhash64("text").alias("text_hash")
    marked = fingerprints(docs.select("doc_id", "text"), shingle_words).select("doc_id", "bits", text_hash)
    marked = written(marked, "simhash")
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    firsts = marked.groupBy("bits").agg(F.min(place).alias("first"))
    joined = firsts.join(fingerprint_groups(marked, max_bits).select("bits", "component"), "bits")
    kept = joined.groupBy("component").agg(F.min("first").alias("first"))
    kept = kept.select(F.col("first.doc_id").alias("kept_id"), F.col("first.text_hash").alias("kept_hash"))
    same = docs["doc_id"].eqNullSafe(kept["kept_id"]) & (F.xxhash64(docs["text"]) == kept["kept_hash"])
    return docs.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text"]).select(*docs.columns)
