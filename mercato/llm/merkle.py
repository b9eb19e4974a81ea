"""A manifest of a table as Merkle trees, with a proof of membership for each row.

Each group of rows, such as a language, has a tree over its rows in order; the roots of
these trees have a tree of their own. A node's digest is the SHA-256 of its children's
digests as text. A run that ends early gives a node all the same, so a lone node is hashed
alone until one node is left.

The rows of a tree are dealt to partitions of ``BLOCK`` levels: runs of rows under one node.
Each partition hashes its own rows up to that node. Then the partitions exchange digests
like a butterfly: in each round, ``fanout`` partitions that stand at the same place of
neighbouring subtrees swap the digests of these subtrees, and each hashes their parent.
So every partition has all digests beside its way to the root after the last round, and none
has to be sent back down. No task sees more than one partition's rows or one swap.

Defined cases: an empty table has an empty manifest. Rows without an order value come first.
Equal rows are leaves of their own. A group of one row has that row's digest as its root.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Levels of the tree that one partition hashes by itself: 4096 rows for pairs.
BLOCK = 12

_STEP = pa.struct([("siblings", pa.string()), ("before", pa.int32())])
_PROOF = "array<struct<siblings: string, before: int>>"


def row_digest(values: list[Column]) -> Column:
    """SHA-256 of the values in turn: their length in bytes, a colon and the value, or ``-`` for a null."""
    texts = [value.cast("string") for value in values]
    marked = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*marked), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and the digests beside its way up lead to."""

    def up(node: Column, step: Column) -> Column:
        cut = 64 * step["before"]
        left, right = step["siblings"].substr(F.lit(1), cut), step["siblings"].substr(cut + 1, F.length(step["siblings"]))
        return F.sha2(F.concat(left, node, right), 256)

    return F.aggregate(proof, leaf, up)


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests of a proof, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: step["siblings"]), ""), 256)


def _levels(leaves: list[str], fanout: int, height: int | None) -> list[list[str]]:
    """The digests of each level from the leaves up: ``height`` levels above them, or until one node is left."""
    levels = [leaves]
    while len(levels[-1]) > 1 if height is None else len(levels) <= height:
        below = levels[-1]
        runs = ("".join(below[i : i + fanout]) for i in range(0, len(below), fanout))
        levels.append([sha256(run.encode()).hexdigest() for run in runs])
    return levels


def _exchange(parts: DataFrame, fanout: int) -> DataFrame:
    """Give each partition its tree's root and the digests beside its way up, by swaps round by round.

    ``parts`` has ``tree``, ``part`` (from 0 without gaps), ``parts`` (their number) and ``node``.
    Adds ``proof``; ``node`` becomes the root. Places that the last subtrees lack are filled with
    partitions without rows, so that every swap has all its members: fewer than ``fanout`` for each real one.
    """
    most = parts.agg(F.max("parts")).first()[0] or 1
    sizes = [1]
    while sizes[-1] < most:
        sizes.append(sizes[-1] * fanout)
    full = F.filter(F.array(*[F.lit(s).cast("long") for s in sizes]), lambda s: s >= F.col("parts"))[0]
    places = F.sequence(F.col("part"), full - 1, F.col("parts"))
    state = parts.select("tree", "parts", "node", F.col("part").alias("own"), F.explode(places).alias("part"))
    state = state.withColumn("node", F.when(F.col("part") == F.col("own"), F.col("node"))).drop("own")
    state = state.withColumn("proof", F.array().cast(_PROOF))
    for size in sizes[:-1]:
        digit = F.floor(F.col("part") / size) % fanout
        swap = Window.partitionBy("tree", F.floor(F.col("part") / (size * fanout)), F.col("part") % size)
        state = state.withColumn("digit", digit).withColumn(
            "met", F.array_sort(F.collect_list(F.struct("digit", "node")).over(swap))
        )
        real = F.filter("met", lambda m: m["node"].isNotNull())
        others = F.filter(real, lambda m: m["digit"] != F.col("digit"))
        step = F.struct(
            F.array_join(F.transform(others, lambda m: m["node"]), "").alias("siblings"),
            F.size(F.filter(others, lambda m: m["digit"] < F.col("digit"))).alias("before"),
        )
        parent = F.when(F.size(real) > 0, F.sha2(F.array_join(F.transform(real, lambda m: m["node"]), ""), 256))
        more = F.col("parts") > size
        state = state.select(
            "tree",
            "parts",
            "part",
            F.when(more, parent).otherwise(F.col("node")).alias("node"),
            F.when(more, F.concat("proof", F.array(step))).otherwise(F.col("proof")).alias("proof"),
        )
    return state.where(F.col("part") < F.col("parts")).drop("parts")


def _placed(leaves: DataFrame, run: int) -> DataFrame:
    """Add to each row its partition ``part``, its tree's number of partitions ``parts`` and its place ``at`` in the tree.

    Rows are sorted by ranges and numbered within these, so a tree may hold most of all rows.
    """
    ranged = leaves.repartitionByRange("tree", "order", "leaf").sortWithinPartitions("tree", "order", "leaf")
    ranged = ranged.withColumn("id", F.monotonically_increasing_id()).checkpoint()
    ranged = ranged.withColumn("range", F.shiftright("id", 33))
    counts = ranged.groupBy("tree", "range").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first"))
    before = Window.partitionBy("tree").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        "tree",
        "range",
        (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        F.ceil(F.sum("n").over(Window.partitionBy("tree")) / run).alias("parts"),
    )
    at = F.col("id") + F.col("shift")
    placed = ranged.join(starts, ["tree", "range"]).withColumn("at", at).withColumn("part", F.floor(F.col("at") / run))
    return placed.drop("id", "range", "shift")


def build_manifest(
    rows: DataFrame, leaf: Column, group: Column, order: Column, keep: dict[str, Column] | None = None, fanout: int = 2
) -> DataFrame:
    """One row per row: ``group``, ``leaf``, ``subroot``, ``root``, ``proof`` and the columns of ``keep``.

    ``leaf`` is the row's digest, from ``row_digest``. Groups are strings, in the order of their bytes
    after the null group; each is one row of the last tree. ``folded(leaf, proof)`` gives ``root``.
    """
    run = fanout**BLOCK
    tree = F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit(""))
    kept = F.struct(*[value.alias(name) for name, value in (keep or {"none": F.lit(None).cast("int")}).items()])
    leaves = rows.select(tree.alias("tree"), order.alias("order"), leaf.alias("leaf"), kept.alias("kept")).checkpoint()
    placed = _placed(leaves, run)

    def top(key: tuple, part: pa.Table) -> pa.Table:
        part = part.sort_by("at")
        many = part["parts"][0].as_py()
        node = _levels(part["leaf"].to_pylist(), fanout, BLOCK if many > 1 else None)[-1][0]
        return pa.table({"tree": [key[0].as_py()], "part": [key[1].as_py()], "parts": [many], "node": [node]})

    tops = placed.select("tree", "part", "parts", "at", "leaf").groupBy("tree", "part")
    tops = tops.applyInArrow(top, "tree string, part long, parts long, node string").checkpoint()
    joined = _exchange(tops, fanout).withColumnRenamed("node", "subroot").checkpoint()

    # One row for each group from here on.
    by_name = Window.partitionBy(F.lit(0))
    roots = joined.where("part = 0").select(
        F.lit("").alias("tree"),
        (F.row_number().over(by_name.orderBy("tree")) - 1).cast("long").alias("part"),
        F.count(F.lit(1)).over(by_name).alias("parts"),
        F.col("subroot").alias("node"),
        F.col("tree").alias("named"),
    )
    roots = roots.checkpoint()
    last = _exchange(roots.drop("named"), fanout).join(roots.select("part", "named"), "part")
    last = last.select(F.col("named").alias("tree"), F.col("node").alias("root"), F.col("proof").alias("rest"))
    above = joined.join(last, "tree").select("tree", "part", "subroot", "root", F.concat("proof", "rest").alias("above"))

    def prove(part: pa.Table, above: pa.Table) -> pa.Table:
        part = part.sort_by("at")
        leaves, rest = part["leaf"].to_pylist(), above["above"][0].as_py()
        siblings, before = [], []
        for level, nodes in enumerate(_levels(leaves, fanout, BLOCK if part["parts"][0].as_py() > 1 else None)[:-1]):
            width = fanout**level
            runs = [nodes[i : i + fanout] for i in range(0, len(nodes), fanout)]
            beside = ["".join(r[:k] + r[k + 1 :]) for r in runs for k in range(len(r))]
            siblings.append([beside[i // width] for i in range(len(leaves))])
            before.append([i // width % fanout for i in range(len(leaves))])
        siblings += [[step["siblings"]] * len(leaves) for step in rest]
        before += [[step["before"]] * len(leaves) for step in rest]
        steps = pa.StructArray.from_arrays(
            [
                pa.array([s for leaf in zip(*siblings, strict=True) for s in leaf], pa.string()),
                pa.array([b for leaf in zip(*before, strict=True) for b in leaf], pa.int32()),
            ],
            fields=list(_STEP),
        )
        ends = pa.array([len(siblings) * i for i in range(len(leaves) + 1)], pa.int32())
        same = lambda name: pa.array([above[name][0].as_py()] * len(leaves), pa.string())
        columns = {"tree": part["tree"], "leaf": part["leaf"], "kept": part["kept"]}
        columns |= {"subroot": same("subroot"), "root": same("root"), "proof": pa.ListArray.from_arrays(ends, steps)}
        return pa.table(columns)

    kinds = f"tree string, leaf string, kept {leaves.schema['kept'].dataType.simpleString()}"
    proven = placed.groupBy("tree", "part").cogroup(above.groupBy("tree", "part"))
    proven = proven.applyInArrow(prove, f"{kinds}, subroot string, root string, proof {_PROOF}")
    name = F.when(F.col("tree") != "", F.expr("substring(tree, 2)"))
    return proven.select(name.alias("group"), "leaf", "subroot", "root", "proof", *[f"kept.{c}" for c in keep or {}])


DOCUMENT_FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def check_documents(docs: DataFrame, now: dict[str, str]) -> DataFrame:
    """The manifest of documents, by language in the order of their ids, and whether each row still fits it.

    ``now`` names columns that hold what is found now in place of what the manifest was made from.
    ``folded_root`` is the root that the row leads to as it is now.
    """
    current = [F.col(now.get(name, name)) for name in DOCUMENT_FIELDS]
    keep = {"doc_id": F.col("doc_id"), "current": row_digest(current)}
    made = build_manifest(docs, row_digest([F.col(c) for c in DOCUMENT_FIELDS]), F.col("lang"), F.col("doc_id"), keep)
    checked = made.withColumn("folded_root", folded(F.col("current"), F.col("proof")))
    return checked.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        proof_digest(F.col("proof")).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
