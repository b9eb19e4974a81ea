"""Document quality: held-out accuracy of the classifier, and the pull of sites on undecided texts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from mercato.llm.site_quality import judge_documents

DOCS = "doc_id long, text string, host string, path string"
LABELS = "doc_id long, quality int"


def corpus(spark, n: int = 900):
    """Texts made up for the test: good ones use one vocabulary more, others another; host x is mostly bad."""
    rng = random.Random(9)
    rows, truth = [], {}
    for i in range(n):
        host = rng.choice("abx")
        good = rng.random() < (0.1 if host == "x" else 0.9)
        own = [f"{'fine' if good else 'awful'}{k}" for k in range(12)]
        words = [rng.choice(own) if rng.random() < 0.1 else f"w{rng.randrange(400)}" for _ in range(60)]
        rows.append((i, " ".join(words), host, rng.choice("pq")))
        truth[i] = good
    rows += [(n, None, "x", None), (n + 1, "", "a", None), (n + 2, "w1 w2 w3", "x", "p"), (n + 3, "w1 w2 w3", "a", "p")]
    return spark.createDataFrame(rows, DOCS), truth


def test_held_out_accuracy_and_site_prior(spark):
    docs, truth = corpus(spark)
    labels = spark.createDataFrame([(i, int(g)) for i, g in truth.items() if i % 2] + [(-1, None), (-2, 1)], LABELS)
    judged = judge_documents(docs.withColumn("site", F.lit(1)), labels, F.col("quality") == 1, F.col("host"), F.col("path"))
    got = {r["doc_id"]: r for r in judged.collect()}
    assert len(got) == len(truth) + 4
    held_out = [got[i]["kept"] == g for i, g in truth.items() if i % 2 == 0]
    assert sum(held_out) >= 0.95 * len(held_out)
    n = len(truth)
    assert abs(got[n + 2]["evidence"] - got[n + 3]["evidence"]) < 1e-9
    assert got[n + 2]["probability"] < got[n + 3]["probability"]
    # The path without other documents takes its site's share.
    assert abs(got[n]["section_share"] - got[n]["site_share"]) < 0.05


def test_unlabelled_and_empty_tables(spark):
    docs, _ = corpus(spark, 20)
    none = spark.createDataFrame([], LABELS)
    judge = lambda d, l: judge_documents(d, l, F.col("quality") == 1, F.col("host"), F.col("path"))
    assert {round(r["probability"], 9) for r in judge(docs, none).collect()} == {0.5}
    assert judge(spark.createDataFrame([], DOCS), none).count() == 0
