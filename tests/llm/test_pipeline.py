"""The stages in order, each on what the one before kept. All texts are made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(8)
    words = ["the", "of", "and", "to", "in", "a", *[f"word{chr(97 + i % 26)}{i}" for i in range(500)]]
    prose = lambda n: " ".join(rng.choice(words[:6] if rng.random() < 0.4 else words) for _ in range(n))
    good = [(i, prose(150), "en", f"s{i % 3}", None) for i in range(40)]
    copies = [(100 + i, good[i][1] + " more", "en", "s0", 1) for i in range(10)]
    bad = [(200, "too short", "en", "s1", 1), (201, None, None, None, None), (202, "again and again " * 40, "en", "s2", 1)]
    private = [(300, prose(80) + " write to someone@example.org now", "en", "s1", 1)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame(good + copies + bad + private, schema)
    docs = docs.withColumns({c: F.lit("x") for c in ("kept", "spans", "slot", "length", "id")})  # names that stages use too
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    kept = [docs]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept.append(stage(spark, kept[-1], str(tmp_path)).checkpoint())
        assert kept[-1].columns == docs.columns
    ids = [{r["doc_id"] for r in k.select("doc_id").collect()} for k in kept]
    originals = set(range(40)) | {300}
    assert ids[1] == originals | set(range(100, 110))
    assert ids[2] == ids[3] == ids[4] == originals
    assert "someone@" not in kept[3].where("doc_id = 300").first()["text"]
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in packed.select("doc_id").collect()} == originals
    assert all(len(r["ids"]) == 4 * r["length"] for r in packed.collect())
