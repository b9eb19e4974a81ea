"""Repeated passages: found in the middle of lines, kept once, and nothing else is touched."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from mercato.llm.repeated_passages import remove_passages, repeated_passages

SCHEMA = "doc_id long, text string"


def test_embedded_passages_are_removed_but_for_the_first(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdeéß😀") for _ in range(rng.randrange(2, 8)))
    prose = lambda n: [word() + rng.choice(["", "", ",", ".\n"]) for _ in range(n)]
    rows, where = [], {}
    for passage in range(12):
        shared = " ".join(prose(60)).replace("\n ", "\n").strip()
        for k in range(4):
            doc = 10 * passage + k
            before, after = " ".join(prose(rng.randrange(40))), " ".join(prose(rng.randrange(40)))
            text = f"{before} {shared} {after}"
            where[doc] = (len(before) + 1, len(before) + 1 + len(shared))
            rows.append((doc, text))
    rows += [(500 + i, " ".join(prose(300))) for i in range(30)] + [(900, None), (901, ""), (902, "short line\n" * 2)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("number", F.lit("x"))
    found = {r["doc_id"]: r for r in repeated_passages(docs).collect()}
    assert set(found) == {d for d in where if d % 10}
    texts = dict(rows)
    for doc, r in found.items():
        earlier = range(doc // 10 * 10, doc)
        assert r["first_doc_id"] in earlier
        start, end = where[doc]
        assert start <= r["start"] < r["end"] <= end + 1
        assert any(texts[doc][r["start"] : r["end"]] in texts[e] for e in earlier)
    cleaned = {r["doc_id"]: r["text"] for r in remove_passages(docs, repeated_passages(docs)).collect()}
    for doc, text in texts.items():
        r = found.get(doc)
        assert cleaned[doc] == (text[: r["start"]] + text[r["end"] :] if r else text)


def test_copies_repeated_rows_and_empty_table(spark):
    text = " ".join(f"word{i}" for i in range(100))
    got = repeated_passages(spark.createDataFrame([(1, text), (2, text.upper()), (3, text), (3, text)], SCHEMA))
    assert sorted((r["doc_id"], r["start"], r["end"], r["n_words"]) for r in got.collect()) == [
        (2, 0, len(text), 100), (3, 0, len(text), 100)]
    assert repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
