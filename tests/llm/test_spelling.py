"""Spelling variants equal those found by comparing all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from mercato.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def expected(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 5 * counts[word] else None

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return {w: (form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


def test_equals_all_pairs(spark):
    rng = random.Random(3)
    words = {"".join(rng.choice("abé") for _ in range(rng.choice([6, 6, 7, 8, 9, 12]))) for _ in range(500)}
    for word in sorted(words)[:200]:  # a letter lost, added or replaced anywhere, also next to an equal one
        at, letter = rng.randrange(len(word)), rng.choice("abéz")
        words |= {word[:at] + word[at + 1 :], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :]}
    counts = {w: 5 ** rng.randint(1, 5) + rng.choice([0, 0, 1]) for w in words if len(w) >= 6}
    got = spelling.group_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in got} == expected(counts)
    assert len(got) == len(counts)


def test_counts_words_of_whole_texts(spark):
    texts = ["Straße STRASSE straße, naïveté! x" * 3, None, "", "Éclairs éclairs" + " filler" * 5000, "ΑΒΓKelvin42lengthy"]
    rows = [(i, t) for i, t in enumerate(texts)] + [(0, texts[0])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("word", F.lit("clash"))
    got = spelling.frequent_words(spelling.text_words(docs), 6, 2).collect()
    runs = (re.findall("[A-Za-zÀ-ÿ]+", t or "") for _, t in rows)
    lower = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    want = Counter(w.translate(lower) for run in runs for w in run if len(w) >= 6)
    assert {r["word"]: r["n"] for r in got} == {w: n for w, n in want.items() if n >= 2}


def test_no_words(spark):
    assert spelling.group_variants(spark.createDataFrame([], "word string, n long")).count() == 0
