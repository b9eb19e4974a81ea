"""Language identification: held-out texts, exact n-gram counts and odd rows."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from mercato.llm import language_id

# Made-up vocabularies; the languages share some words.
SHARED = ["a", "le", "radio", "taxi"]
WORDS = {
    "en": ["the", "house", "which", "thought", "water", "and", "with"],
    "fr": ["une", "maison", "être", "déjà", "eaux", "et", "avec"],
    "ru": ["дом", "вода", "который", "и", "с", "мысль"],
    "zh": ["这是房子", "水和火", "我们想要"],
}


def text(rng: random.Random, lang: str, words: int) -> str:
    return " ".join(rng.choice(WORDS[lang] * 3 + SHARED) for _ in range(words))


def test_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(i, lang, text(rng, lang, rng.choice([4, 30, 300]))) for i, lang in enumerate(rng.choice(list(WORDS)) for _ in range(600))]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    got = language_id.predict_language(docs, F.col("doc_id") % 2 == 0).collect()
    held = [(rows[r["doc_id"]][1], r["lang_pred"]) for r in got if r["doc_id"] % 2]
    assert len(got) == 600 and sum(a == b for a, b in held) >= 0.98 * len(held)
    assert all(0 <= r["score"] <= 1 for r in got)


def plain_ngrams(text: str) -> Counter:
    """The n-grams of a text of letters and blanks, one by one."""
    found = Counter()
    for word in text.lower().split():
        if len(word) == 1:
            found[f" {word} "] += 1
        else:
            found.update(f" {word} "[i : i + 4] for i in range(len(word) - 1))
    return found


def test_ngrams_of_each_text():
    texts = ["The cat sat on a mat", "", "a", "être là", "a a  a"]
    grams, owner = language_id.ngrams(texts)
    for i, one in enumerate(texts):
        want = plain_ngrams(one)
        assert sorted(Counter(grams[owner == i].tolist()).values()) == sorted(want.values())
    assert len(set(grams.tolist())) == len(set().union(*map(plain_ngrams, texts)))


def test_long_texts_are_cut_at_blanks(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "en", "the house which thought " * 40), (2, "fr", "maison")], "doc_id long, lang string, text string")
    whole = language_id.learn_filters(docs)
    monkeypatch.setattr(language_id, "SLICE", 50)
    monkeypatch.setattr(language_id, "HELD", 10)
    cut = language_id.learn_filters(docs)
    assert whole.langs == cut.langs and (whole.masks == cut.masks).all() and whole.reached == pytest.approx(cut.reached)


def test_odd_rows(spark):
    rows = [(1, "en", "the house"), (2, None, "the house"), (3, "fr", None), (4, "fr", "maison"), (5, "en", "12 + 3 = 15!")]
    rows += [(6, "en", ""), (7, "fr", "zzzz"), (None, "fr", "maison"), (4, "fr", "maison"), (8, None, "́")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    docs = docs.withColumn("score", F.lit("clash")).withColumn("n", F.lit("clash"))
    got = sorted((r["doc_id"] or 0, r["lang_pred"]) for r in language_id.predict_language(docs, F.lit(True)).collect())
    und = language_id.UNKNOWN
    assert got == [(0, "fr"), (1, "en"), (2, "en"), (3, und), (4, "fr"), (4, "fr"), (5, und), (6, und), (7, "fr"), (8, und)]


def test_nothing_to_learn(spark):
    docs = spark.createDataFrame([(1, None, "some text")], "doc_id long, lang string, text string")
    assert [r["lang_pred"] for r in language_id.predict_language(docs, F.lit(True)).collect()] == [language_id.UNKNOWN]
    assert language_id.predict_language(docs.limit(0), F.lit(True)).count() == 0
