"""Language model: exact counts, correct gradients, a probability that sums to one, and better than counts alone."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from mercato.llm import language_model as lm

SCHEMA = "doc_id long, text string"


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def tokens(text: str | None) -> list[str]:
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower(text or "")), "\n"]


@pytest.mark.parametrize("frequent", [20, 1_000_000])
def test_base_scores_match_counting_and_model_beats_them(spark, monkeypatch, frequent):
    monkeypatch.setattr(lm, "FREQUENT", frequent)
    rng = random.Random(6)
    follow = {f"w{i}": [f"w{(i * 7 + k) % 60}" for k in (1, 2)] for i in range(60)}

    def text() -> str:
        word, out = f"w{rng.randrange(60)}", []
        for _ in range(rng.choice([5, 80, 300])):
            out.append(word.upper() if rng.random() < 0.1 else word)
            word = rng.choice(follow.get(word, ["w0", "w9"])) if rng.random() < 0.95 else f"x{rng.randrange(500)}"
        return " ".join(out)

    rows = [(i, text()) for i in range(240)] + [(300, None), (301, ""), (302, "ÉTÉ x new\x1cword")] + [(303, "w1 w2")] * 2
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("word", F.lit(1)).withColumn("row", F.lit("x"))
    scored = lm.score_documents(docs, F.col("doc_id") % 3 != 0).collect()
    got = {r["doc_id"]: r for r in scored}
    assert sorted(r["doc_id"] for r in scored) == [i for i, _ in rows]  # repeated rows included
    counts = Counter(t for i, x in rows if i % 3 for t in tokens(x))
    n, v = sum(counts.values()), len(counts)
    gain = 0.0
    for i, x in rows:
        words, r = tokens(x), got[i]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(t in counts for t in words), n)
        assert math.isclose(r["base_score"], sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in words), rel_tol=1e-9)
        if i % 3 == 0:
            gain += r["score"] - r["base_score"]
    assert gain > 0.2 * sum(got[i]["n_tokens"] for i in got if i % 3 == 0)


def test_gradients_and_carried_state():
    rng = np.random.default_rng(0)
    net = {k: v.astype(np.float64) for k, v in lm.start_network(np.ones(lm.CLASSES)).items()}
    net["out"] = rng.normal(0, 0.3, net["out"].shape)
    before, target = rng.integers(0, 9, (2, 5, 3))
    h = rng.normal(size=(3, lm.HIDDEN))
    loss, grads, _ = lm.window_gradients(net, before, target, h)
    for name, place in [("in", (int(before[1, 0]), 3)), ("in", (int(before[1, 0]), 60)), ("state", (2, 30)), ("state", (1, 60)), ("state", (0, 0)), ("out", (4, int(target[0, 0]))), ("bias", (2,))]:
        net[name][place] += 1e-6
        higher = lm.window_gradients(net, before, target, h)[0]
        net[name][place] -= 1e-6
        assert math.isclose((higher - loss) / 1e-6, grads[name][place], rel_tol=1e-3, abs_tol=1e-8), name
    # Scoring side by side and in windows equals reading one document at a time, step by step.
    documents = [np.append(rng.integers(1, lm.CLASSES, n), 0) for n in (0, 3, lm.WINDOW - 1, 50)]
    for document, score in zip(documents, lm.class_scores(net, documents), strict=True):
        h, last, total = np.zeros((1, lm.HIDDEN)), 0, 0.0
        for word in document:
            h = lm.advance(net, net["in"][[last]], h)[0]
            logits = h @ net["out"] + net["bias"]
            total += float(logits[0, word] - np.log(np.exp(logits).sum()))
            last = word
        assert math.isclose(total, score, rel_tol=1e-4)


def test_without_training_documents_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], SCHEMA)
    got = {r["doc_id"]: r for r in lm.score_documents(docs, F.lit(False)).collect()}
    assert got[1]["n_known"] == got[1]["train_tokens"] == 0 and got[1]["base_score"] == 0.0
    assert math.isfinite(got[2]["score"])
    assert lm.score_documents(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_network_learns_from_every_word(spark):
    """Each word has a class of its own; its input weights change only if the network was fed with it."""
    docs = spark.createDataFrame([(1, " ".join(f"w{i}" + " often" * 99 for i in range(60))), (2, "short")], SCHEMA)
    vocabulary, _ = lm.learn_vocabulary(docs)
    net = lm.start_network(vocabulary.class_tokens)
    net["out"] = np.random.default_rng(1).normal(0, 0.3, net["out"].shape).astype(np.float32)
    learned = lm.refine_network(docs, spark.sparkContext.broadcast(vocabulary), net)
    assert (learned["in"] != net["in"]).any(axis=1)[1:63].all()
