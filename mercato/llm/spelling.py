"""Spelling variants: words that differ by one letter, grouped under their common form.

A word and one that comes from it by one edit are found by asymmetric chunks. One word, the
longer of two, is cut into two disjoint halves; an edit touches only one of them. The other word
offers the grams that such a half can equal: at its own place, or shifted by one after a lost
letter. Many words share a half, such as an ending, so the touched half is cut in two once more
and its untouched part must match along. Words meet by a join on these chunks, and a pair stands
if its edit distance is one.

A word's form is its most frequent near word, if that is ``LEAD`` times as frequent as the word.
Forms have forms of their own, and the last one is the root. Frequencies grow at each step,
so there are no circles.

Defined cases: null texts have no words. A word without near words is its own root. Ties between
forms go to the first in code-point order.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Latin letters, with the accented ones of western European languages.
LETTERS = r"[A-Za-zÀ-ÿ]+"
LEAD = 5


def text_words(docs: DataFrame) -> DataFrame:
    """One row (``doc_id``, ``word``) for each run of letters; A to Z are lower-cased."""
    low = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return docs.select("doc_id", F.explode(F.regexp_extract_all(low, F.lit(LETTERS), F.lit(0))).alias("word"))


def frequent_words(words: DataFrame, least_length: int = 6, least_count: int = 5) -> DataFrame:
    """The distinct words (``word``) that are long and frequent enough, and how often each occurs (``n``)."""
    long = words.where(F.length("word") >= least_length)
    return long.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count)


def _chunks(length: Column) -> list[tuple[Column, Column]]:
    """For each quarter that an edit may touch: the letters before it, and those after it, in a word of this length."""
    half = F.floor(length / 2)
    cuts = [F.lit(0), F.floor(half / 2), half, half + F.floor((length - half) / 2), length]
    return [(before, length - after) for before, after in zip(cuts[:-1], cuts[1:], strict=True)]


def _keyed(words: DataFrame, length: Column) -> DataFrame:
    """Each word once for each quarter, by what it keeps if a word of ``length`` is edited there."""
    word, own = F.col("word"), F.length("word")
    keys = [
        F.xxhash64(length, F.lit(quarter), word.substr(F.lit(1), left), word.substr(own - right + 1, right))
        for quarter, (left, right) in enumerate(_chunks(length))
    ]
    return words.select("word", "n", F.explode(F.array(*keys)).alias("key"))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs at edit distance one, in both directions: ``word``, ``near`` and ``near_n``."""
    own = F.length("word")
    longer = _keyed(words, own).select("key", F.col("word").alias("a"), F.col("n").alias("a_n"))
    other = _keyed(words, own).union(_keyed(words, own + 1)).select("key", F.col("word").alias("b"), F.col("n").alias("b_n"))
    apart = (F.length("a") > F.length("b")) | (F.col("a") < F.col("b"))
    met = longer.join(other, (longer["key"] == other["key"]) & apart & (F.levenshtein("a", "b", 1) == 1))
    pairs = met.select("a", "a_n", "b", "b_n").distinct()
    both = F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")),
    )
    return pairs.select(F.inline(both))


def _roots(forms: DataFrame) -> DataFrame:
    """The last form of each word (``word``, ``root``); each round doubles the steps taken."""
    reached = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = reached.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next")
        further = further.checkpoint()
        reached = further.drop("next")
        if further.where("next IS NOT NULL").isEmpty():
            return reached


def group_variants(words: DataFrame) -> DataFrame:
    """Each of the distinct words (``word``, ``n``) with ``form``, ``root``, ``n_near`` and ``form_n``."""
    words = words.select("word", "n").checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    common = -F.col("best.rank") >= LEAD * F.col("n")
    found = words.join(near, "word", "left").select(
        "word",
        F.when(common, F.col("best.form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, -F.col("best.rank")).alias("form_n"),
    )
    found = found.checkpoint()
    rooted = found.join(_roots(found.where("form IS NOT NULL")), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
