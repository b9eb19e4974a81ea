"""Manifests equal those of trees built level by level on one machine."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from mercato.llm import merkle


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def tree(leaves: list[str], fanout: int) -> tuple[str, list[list[str]]]:
    """The root, and for each leaf the digests beside its way up."""
    beside, nodes, level = [[] for _ in leaves], leaves, 1
    while len(nodes) > 1:
        for i in range(len(leaves)):
            at = i // level
            run = range(at - at % fanout, min(at - at % fanout + fanout, len(nodes)))
            beside[i] += [nodes[k] for k in run if k != at]
        nodes = [digest("".join(nodes[i : i + fanout])) for i in range(0, len(nodes), fanout)]
        level *= fanout
    return nodes[0], beside


def field(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


@pytest.mark.parametrize("fanout,sizes", [(2, {"a": 1, "b": 37, "é": 8, None: 5, "": 2}), (3, {"a": 100, "b": 9}), (2, {None: 1})])
def test_equals_one_machine(spark, monkeypatch, fanout, sizes):
    monkeypatch.setattr(merkle, "BLOCK", 2)  # several rounds of exchange
    rng = random.Random(5)
    rows = [(i, lang, f"text {i}") for i, lang in enumerate(lang for lang, n in sizes.items() for _ in range(n))]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(5)
    leaf = merkle.row_digest([F.col("doc_id"), F.col("text")])
    got = merkle.build_manifest(frame, leaf, F.col("lang"), F.col("doc_id"), {"doc_id": F.col("doc_id")}, fanout)
    got = got.withColumn("again", merkle.folded(F.col("leaf"), F.col("proof"))).collect()
    assert len(got) == len(rows)
    langs = sorted(sizes, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {}
    for lang in langs:
        own = sorted(r for r in rows if r[1] == lang)
        root, beside = tree([digest(field(r[0]) + field(r[2])) for r in own], fanout)
        trees[lang] = root, {r[0]: b for r, b in zip(own, beside, strict=True)}
    root, above = tree([trees[lang][0] for lang in langs], fanout)
    for r in got:
        subroot, beside = trees[r["group"]]
        assert (r["subroot"], r["root"], r["again"]) == (subroot, root, root)
        want = "".join(beside[r["doc_id"]] + above[langs.index(r["group"])])
        assert "".join(step["siblings"] for step in r["proof"]) == want


def test_changed_and_odd_rows(spark):
    rows = [(1, "s", "en", 3, "abc", 3), (2, None, None, None, None, None), (2, None, None, None, None, None)]
    rows += [(None, "s", "en", 1, "", 1), (5, "s", "en", 2, "é\n", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string, now long")
    docs = docs.withColumn("leaf", F.lit(1)).withColumn("tree", F.lit("x")).withColumn("at", F.lit(0))
    got = merkle.check_documents(docs, {"n_chars": "now"}).collect()
    assert sorted((r["doc_id"] or 0, r["verified"]) for r in got) == [(0, True), (1, True), (2, True), (2, True), (5, False)]
    assert next(r for r in got if r["doc_id"] == 5)["leaf"] == digest("1:51:s2:en1:23:é\n")


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, lang string, n_chars long, text string")
    assert merkle.check_documents(docs, {}).count() == 0
