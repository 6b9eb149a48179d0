"""A manifest of a dataset: one digest for all rows, and for each row the proof that it belongs.

Rows are the leaves of one tree per group (such as a source), and the groups'
digests are the leaves of a tree above them.  In every tree up to ``FANOUT``
neighbouring nodes are hashed together, level by level, until one is left.

The leaves are dealt to aligned parts, full subtrees of ``PART_LEVELS`` levels.  Every part computes
the digest of its own subtree.  Then parts exchange digests as in a butterfly
network: in each round, parts at the same place of neighbouring subtrees meet,
swap the digests of those subtrees and all compute the same parent.  After the
last round each part knows every sibling on its way to the top, so the proofs of
its rows need nothing from above.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelog.llm.rows import arrow_schema, record_batch, written
from tidelog.operators.hints import broadcast_if_small

#: Nodes that are hashed together.
FANOUT = 16

#: Levels of a tree that one part holds: 4,096 leaves.
PART_LEVELS = 3

#: Length of a digest in hexadecimal digits.
DIGEST = 64

#: Siblings on the way up: the digests of a run of nodes, one after another, and the own place among them.
STEPS = "array<struct<run string, place int>>"


def field_text(column: str) -> Column:
    """A value as part of a record: ``-`` for null, else its length in bytes, a colon and its text."""
    text = F.col(f"`{column}`").cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def record_digest(*columns: str) -> Column:
    """SHA-256 of the columns of a row, in lower-case hexadecimal digits."""
    return F.sha2(F.concat(*[field_text(name) for name in columns]).cast("binary"), 256)


def digest(nodes: str) -> str:
    """Digest of the digests that ``nodes`` holds one after another."""
    return sha256(nodes.encode()).hexdigest()


def numbered(df: DataFrame, group: str, order: list[str], number: str) -> DataFrame:
    """Number the rows of every group from 0 in the given order, nulls first.

    Rows are sorted in ranges and only the sizes of ranges are added up, so that
    no task holds a whole group.
    """
    columns = [F.col(name).asc_nulls_first() for name in [group, *order]]
    at = df.repartitionByRange(*columns).sortWithinPartitions(*columns).withColumn("at", F.monotonically_increasing_id())
    at = written(at, "manifest-order").withColumn("range", F.shiftright("at", 33))
    ranges = at.groupBy(group, "range").agg(F.min("at").alias("from"), F.count(F.lit(1)).alias("size"))
    before = Window.partitionBy(group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select(
        group, "range", (F.coalesce(F.sum("size").over(before), F.lit(0)) - F.col("from")).alias("shift")
    )
    placed = at.join(broadcast_if_small(starts), [group, "range"])
    return placed.withColumn(number, F.col("at") + F.col("shift")).drop("at", "range", "shift")


def part_digests(leaves: DataFrame, height: int) -> DataFrame:
    """Digest ``node`` of every part of the leaves (tree, part, number, leaf)."""

    def reduce(key: tuple, part: pa.Table) -> pa.Table:
        nodes = "".join(part.sort_by("number").column("leaf").to_pylist())
        levels = tree_levels(nodes, part.column("leaves")[0].as_py(), height)
        return pa.Table.from_batches([record_batch(schema, [[key[0].as_py()], [key[1].as_py()], [levels[-1]]])])

    schema = arrow_schema("tree string, part long, node string")
    return leaves.groupBy("tree", "part").applyInArrow(reduce, "tree string, part long, node string")


def tree_levels(nodes: str, leaves: int, height: int) -> list[str]:
    """Nodes of a part level by level, each level in one string; the last one holds a single node.

    In a tree of several parts every part has the same height, so that a part
    with few leaves hashes single nodes too.
    """
    levels = [nodes]
    for _ in range(height):
        if leaves <= FANOUT**height and len(levels[-1]) == DIGEST:
            break
        below, run = levels[-1], FANOUT * DIGEST
        levels.append("".join([digest(below[i : i + run]) for i in range(0, len(below), run)]))
    return levels


def exchange(nodes: DataFrame, largest: int) -> DataFrame:
    """Let nodes (tree, part, parts, node) climb to the top of their trees, all at the same time.

    ``parts`` is the number of nodes of the tree and ``largest`` that of the
    largest tree.  ``node`` becomes the top, and ``steps`` lists the siblings
    met on the way.  In a round a node meets at most ``FANOUT`` others; subtrees
    that are not full send copies to places where they have no node themselves.
    """
    nodes = nodes.withColumn("steps", F.array().cast(STEPS))
    span = 1
    while span < largest:
        subtree = F.expr(f"part DIV {span}")
        full = F.expr(f"least({span}, parts - (part DIV {span}) * {span})")
        places = F.expr(f"sequence(part % {span}, {span - 1}L, full)") if span > 1 else F.array(F.lit(0).cast("long"))
        sent = nodes.withColumn("full", full).withColumn("meet", F.explode(places))
        met = Window.partitionBy("tree", F.expr(f"part DIV {span * FANOUT}"), "meet").orderBy("child")
        everyone = met.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        swapped = (
            sent.withColumn("child", subtree)
            .withColumn("run", F.concat_ws("", F.collect_list("node").over(everyone)))
            .where(F.col("meet") == F.col("part") % span)
        )
        step = F.struct("run", (F.col("child") % FANOUT).cast("int").alias("place"))
        climbs = F.col("parts") > span
        nodes = swapped.select(
            "tree",
            "part",
            "parts",
            F.when(climbs, F.sha2(F.col("run").cast("binary"), 256)).otherwise(F.col("node")).alias("node"),
            F.when(climbs, F.concat("steps", F.array(step))).otherwise(F.col("steps")).cast(STEPS).alias("steps"),
        )
        span *= FANOUT
    return nodes


def fold(leaf: str, steps: list[tuple[str, str]]) -> str:
    """The digest at the top for a leaf between the siblings of each step."""
    for before, after in steps:
        leaf = digest(before + leaf + after)
    return leaf


def beside(run: str, place: int) -> tuple[str, str]:
    """The digests before and after the one at ``place``."""
    return run[: place * DIGEST], run[(place + 1) * DIGEST :]


def prove(leaves: DataFrame, tops: DataFrame, height: int) -> DataFrame:
    """Digests of the proof of every leaf, and the root that ``found`` leads to, from each part's way to the top."""
    ddl = "id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    schema = arrow_schema(ddl)

    def run(part: pa.Table, top: pa.Table) -> pa.Table:
        part, top = part.sort_by("number"), top.to_pylist()[0]
        levels = tree_levels("".join(part.column("leaf").to_pylist()), part.column("leaves")[0].as_py(), height)
        upper = [beside(step["run"], step["place"]) for step in top["steps"]]
        above = "".join([before + after for before, after in upper])
        rows = []
        for i, (number, leaf, found) in enumerate(zip(*[part.column(c).to_pylist() for c in ("id", "leaf", "found")])):
            steps = []
            for level in levels[:-1]:
                start = i // FANOUT * FANOUT * DIGEST
                steps.append(beside(level[start : start + FANOUT * DIGEST], i % FANOUT))
                i //= FANOUT
            proof = digest("".join([before + after for before, after in steps]) + above)
            rows.append((number, leaf, top["subroot"], top["root"], proof, fold(found, steps + upper)))
        return pa.Table.from_batches([record_batch(schema, list(zip(*rows, strict=True)))])

    return leaves.groupBy("tree", "part").cogroup(tops.groupBy("tree", "part")).applyInArrow(run, ddl)


def build_manifest(rows: DataFrame, found: Column | None = None, part_levels: int = PART_LEVELS) -> DataFrame:
    """Digests that prove the membership of every row of (id, tree, leaf), and whether it is unchanged.

    ``leaf`` is the digest of a row at the time of the manifest and ``found``
    that of the row as it is now (the same when not given).  ``tree`` names the
    row's group.  Leaves of a tree stand in the order of ``id``, trees in that of
    their names, nulls first; rows that share an id stand in the order of their
    digests.  Returns (id, leaf, subroot, root, proof_sha256, folded_root,
    verified): the tops of the row's tree and of all trees, the digest of all
    siblings on the way up, and the root that ``found`` and those siblings lead
    to.  Other columns are ignored.  No rows give no rows.
    """
    part_leaves = FANOUT**part_levels
    now = F.col("leaf") if found is None else found
    # Names of trees may be null, which joins would drop, so that they get a text that never is.
    named = rows.select(F.col("id").cast("long").alias("id"), field_text("tree").alias("key"), "tree", "leaf", now.alias("found"))
    hashed = written(named, "manifest-leaves")
    leaves = numbered(hashed.drop("tree").withColumnRenamed("key", "tree"), "tree", ["id", "leaf", "found"], "number")
    sizes = leaves.groupBy("tree").agg(F.count(F.lit(1)).alias("leaves"))
    leaves = leaves.join(broadcast_if_small(sizes), "tree").withColumn("part", F.expr(f"number DIV {part_leaves}"))
    parts = part_digests(leaves, part_levels).join(
        broadcast_if_small(sizes.select("tree", F.expr(f"(leaves + {part_leaves - 1}) DIV {part_leaves}").alias("parts"))), "tree"
    )
    most = sizes.agg(F.max("leaves")).first()[0] or 0
    ways = written(exchange(parts, -(-most // part_leaves)), "manifest-parts")

    names = hashed.select("key", "tree").distinct().withColumn("all", F.lit(""))
    ordered = numbered(names, "all", ["tree"], "part").drop("tree")
    trees = ordered.join(ways.where(F.col("part") == 0).select(F.col("tree").alias("key"), "node"), "key")
    count = ordered.count()
    tops = exchange(
        trees.select(F.col("all").alias("tree"), "part", F.lit(count).cast("long").alias("parts"), "node"), count
    )
    tops = trees.select("key", "part").join(
        tops.select("part", F.col("node").alias("root"), F.col("steps").alias("upper")), "part"
    )
    whole = ways.join(broadcast_if_small(tops.drop("part").withColumnRenamed("key", "tree")), "tree").select(
        "tree", "part", F.col("node").alias("subroot"), "root", F.concat("steps", "upper").cast(STEPS).alias("steps")
    )
    proven = prove(leaves.select("tree", "part", "number", "leaves", "id", "leaf", "found"), whole, part_levels)
    return proven.withColumn("verified", F.col("folded_root") == F.col("root"))
