"""The dataset manifest against trees built in plain Python."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tidelog.llm import merkle


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def climb(nodes: list[str]) -> tuple[str, list[list[list[str]]]]:
    """The top of a tree, and for every leaf the lists of siblings before and after it, level by level."""
    ways, above = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        parents, members = [], []
        for start in range(0, len(nodes), 16):
            run = nodes[start : start + 16]
            for place in range(len(run)):
                for leaf in above[start + place]:
                    ways[leaf].append([run[:place], run[place + 1 :]])
            parents.append(h(*run))
            members.append(sum(above[start : start + 16], []))
        nodes, above = parents, members
    return nodes[0], ways


def expected(rows: list[tuple]) -> dict:
    """(id, leaf, found) -> what the manifest says, from (id, tree, leaf, found)."""
    trees = sorted({row[1] for row in rows}, key=lambda t: (t is not None, (t or "").encode()))
    order = lambda row: (row[0] is not None, row[0] or 0, row[2], row[3])
    parts = [sorted([row for row in rows if row[1] == tree], key=order) for tree in trees]
    climbed = [climb([row[2] for row in part]) for part in parts]
    root, upper = climb([top for top, _ in climbed])
    out = {}
    for part, (top, ways), above in zip(parts, climbed, upper):
        for row, way in zip(part, ways):
            node = row[3]
            for before, after in way + above:
                node = h(*before, node, *after)
            proof = h(*[n for before, after in way + above for n in before + after])
            out.setdefault((row[0], row[2], row[3]), []).append((top, root, proof, node, node == root))
    return out


@pytest.mark.parametrize("levels", [1, 2])
def test_manifest_equals_plain_trees(spark, levels):
    # Small parts, so that trees of some hundred leaves climb several rounds and end in subtrees that are not full.
    sizes = {"wide": 700, "b": 273, "é": 17, None: 16, "": 1, "two": 2, **{f"t{i}": 1 for i in range(14)}}
    rows, number = [], 0
    for tree, size in sizes.items():
        for _ in range(size):
            number += 1
            leaf = h(str(number))
            rows.append((number * 7 % 1031, tree, leaf, h("changed") if number % 5 == 0 else leaf))
    rows += [(None, "b", h("x"), h("x")), (None, "b", h("y"), h("y")), rows[0]]
    made = spark.createDataFrame(rows, "id long, tree string, leaf string, found string").repartition(7)
    manifest = merkle.build_manifest(made.withColumn("part", F.lit(1)).withColumn("node", F.lit("n")), F.col("found"), levels)
    want = expected(rows)
    got = {}
    for row in manifest.collect():
        got.setdefault((row["id"], row["leaf"]), []).append(tuple(row)[2:])
    flat = {}
    for (number, leaf, _), values in want.items():
        flat.setdefault((number, leaf), []).extend(values)
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in flat.items()}
    assert {row[-1] for values in got.values() for row in values} == {True, False}


def test_manifest_of_no_rows_and_of_one(spark):
    none = spark.createDataFrame([], "id long, tree string, leaf string")
    assert merkle.build_manifest(none).count() == 0
    one = merkle.build_manifest(spark.createDataFrame([(1, None, h("a"))], none.schema)).first()
    assert (one["root"], one["subroot"], one["proof_sha256"], one["verified"]) == (h("a"), h("a"), h(""), True)


def test_record_digest_tells_null_from_text(spark):
    row = spark.createDataFrame([(5, "é", None)], "a long, b string, c string")
    assert row.select(merkle.record_digest("a", "b", "c")).first()[0] == h("1:52:é-")
