"""Rule-based document filter: repetition and length rules, then distance from the language's usual text.

A document's histograms of character classes and of its language's most common
words are compared with those of all documents of that language. The distance is
the Jensen-Shannon divergence in bits: 0 for equal histograms, 1 for disjoint ones.
Everything is computed within the row; only the few reference histograms are aggregated.

Defined cases: a null text has no words and fails the length rule. Documents below
a minimum length skip the comparison that needs it. A null or unlisted language is
compared by character classes only, with the documents of all such languages.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"\x20\x09-\x0D"
SYMBOLS = "#*$%&|<>"
MARKS = r"""!"'()+,./:;=?@\\\[\]^_`{}~-"""

#: The most common words of each language, in lower case.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "with", "as"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "auf"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un"],
}

CHAR_CLASSES = ["space", "symbol", "upper", "digit", "mark", "other"]
WINDOW = 5

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20


def _once(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, also where lambdas inside refer to it for each element."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _total(parts: Column) -> Column:
    return F.aggregate(parts, F.lit(0.0), lambda a, x: a + x)


def _kept_chars(text: Column, chars: str) -> Column:
    """How many characters of a class the text has."""
    return F.length(F.regexp_replace(text, f"[^{chars}]++", ""))


def _by_language(key: Column, values: dict[str, Column], otherwise: Column) -> Column:
    return reduce(lambda rest, lang: F.when(key == lang, values[lang]).otherwise(rest), values, otherwise)


def reference_key(lang: Column) -> Column:
    """The language if it is a listed one, else ``?``."""
    return F.when(lang.isin(*COMMON_WORDS), lang).otherwise(F.lit("?"))


def histograms(text: Column, key: Column) -> Column:
    """A text's ``words``, its counts by character class ``chars`` and by common word ``common``; other words come last."""
    none = F.array().cast("array<string>")
    bins = _by_language(key, {k: F.array(*map(F.lit, v)) for k, v in COMMON_WORDS.items()}, none)

    def characters(words: Column) -> Column:
        def classes(rare: Column) -> Column:
            spaces = F.length(text) - F.length(F.array_join(words, ""))
            return F.array(spaces, *[_kept_chars(rare, c) for c in (SYMBOLS, "A-Z", "0-9", MARKS)])

        counted = _once(F.regexp_replace(text, r"[a-z\x20]++", ""), classes)
        return _once(counted, lambda c: F.concat(c, F.array(F.length(text) - _total(c).cast("int"))))

    def common(words: Column) -> Column:
        def counts(seen: Column) -> Column:
            each = F.transform(bins, lambda b: F.size(F.filter(seen, lambda w: w == b)))
            return F.concat(each, F.array(F.size(words) - F.size(seen)))

        listed = {k: F.filter(words, lambda w: w.isin(*v)) for k, v in COMMON_WORDS.items()}
        return _once(_by_language(key, listed, none), counts)

    return _once(
        F.array_remove(F.split(text, f"[{SPACE}]+"), ""),
        lambda w: F.struct(w.alias("words"), characters(w).alias("chars"), common(w).alias("common")),
    )


def _shares(counts: Column) -> Column:
    return F.transform(counts, lambda n: n / F.greatest(_total(counts), F.lit(1.0)))


def language_references(docs: DataFrame, min_chars: int, min_words: int) -> dict[str, tuple[list, list]]:
    """The mean shares of character classes and common words, by reference key.

    One row per listed language and one for the rest, whatever the number of documents.
    """
    text, key = F.coalesce("text", F.lit("")), reference_key(F.col("lang"))

    def shares(h: Column) -> Column:
        long_enough = (F.length(text) >= min_chars) & (F.size(h["words"]) >= min_words)
        return F.when(long_enough, F.struct(_shares(h["chars"]).alias("c"), _shares(h["common"]).alias("w")))

    measured = docs.select(key.alias("key"), _once(histograms(text, key), shares).alias("q")).select("key", "q.c", "q.w")
    n_words = 1 + max(map(len, COMMON_WORDS.values()))
    means = measured.groupBy("key").agg(
        F.array(*[F.avg(F.get("c", F.lit(i))) for i in range(len(CHAR_CLASSES))]).alias("c"),
        F.array(*[F.avg(F.get("w", F.lit(i))) for i in range(n_words)]).alias("w"),
    )
    return {
        r["key"]: (r["c"], [x for x in r["w"] if x is not None]) for r in means.collect() if r["c"][0] is not None
    }


def divergence(shares: Column, reference: Column) -> Column:
    """Jensen-Shannon divergence of two histograms of equal length, in bits."""

    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    return _total(F.zip_with(shares, reference, lambda p, q: (part(p, q) + part(q, p)) / 2))


def repeated_words(words: Column) -> Column:
    """How many words lie in windows of five words that occur twice or more.

    Positions are only sorted for texts that repeat a window at all.
    """
    starts = F.when(F.size(words) >= WINDOW, F.sequence(F.lit(0), F.size(words) - WINDOW)).otherwise(
        F.array().cast("array<int>")
    )
    digests = lambda hashes: F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))
    return _once(_once(F.transform(words, lambda w: F.xxhash64(w)), digests), _covered)


def _covered(windows: Column) -> Column:
    """How many positions the repeated ones among the digests of successive windows cover."""
    placed = F.sort_array(F.transform(windows, lambda x, i: F.struct(x.alias("x"), i.alias("i"))))

    def count(sorted_windows: Column) -> Column:
        again = F.filter(
            sorted_windows,
            lambda e, k: (e["x"] == F.get(sorted_windows, k - 1)["x"]) | (e["x"] == F.get(sorted_windows, k + 1)["x"]),
        )
        starts = F.sort_array(F.transform(again, lambda e: e["i"]))
        return F.aggregate(
            starts,
            F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
            lambda a, s: F.struct((a["n"] + F.least(F.lit(WINDOW), s - a["last"])).alias("n"), s.alias("last")),
            lambda a: a["n"],
        )

    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), _once(placed, count)).otherwise(0)


def rules_verdict(
    docs: DataFrame,
    max_char_divergence: float = 0.06,
    max_word_divergence: float = 0.055,
    min_chars: int = 200,
    min_words: int = 100,
) -> Column:
    """For each document of ``docs``: its measures ``m``, ``base_failed`` and the verdict ``kept``.

    The measures are one expression rather than a chain of columns. Spark repeats the
    definitions of such a chain when a filter follows it, each within the next.
    """
    references = language_references(docs, min_chars, min_words)
    text, key = F.coalesce("text", F.lit("")), reference_key(F.col("lang"))
    far = lambda value, limit: F.coalesce(value > limit, F.lit(False))

    def reference(which: int) -> Column:
        values = {k: F.array(*map(F.lit, shares[which])) for k, shares in references.items()}
        return _by_language(key, values, F.lit(None).cast("array<double>"))

    def measures(h: Column) -> Column:
        words = h["words"]
        lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(f"[^{SPACE}]"))
        compared = (F.size(words) >= min_words) & (key != "?")
        found = {
            "n_words": F.size(words),
            "word_chars": F.length(text) - F.get(h["chars"], F.lit(0)),
            "n_symbols": F.get(h["chars"], F.lit(1)),
            "n_dup_lines": _once(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
            "n_repeat_words": repeated_words(words),
        }
        divergences = {
            "char_divergence": F.when(F.length(text) >= min_chars, divergence(_shares(h["chars"]), reference(0))),
            "word_divergence": F.when(compared, divergence(_shares(h["common"]), reference(1))),
        }
        return F.struct(*[v.cast("long").alias(k) for k, v in found.items()], *[v.alias(k) for k, v in divergences.items()])

    def judged(m: Column) -> Column:
        failed = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])
        odd = far(m["char_divergence"], max_char_divergence) | far(m["word_divergence"], max_word_divergence)
        return F.struct(m.alias("m"), failed.alias("base_failed"), (~failed & ~odd).alias("kept"))

    return _once(_once(histograms(text, key), measures), judged)


def apply_rules(docs: DataFrame, **limits: float) -> DataFrame:
    """All documents with their measures, ``base_failed``, both divergences and ``kept``; these replace columns of the same name."""
    judged = docs.select("*", rules_verdict(docs, **limits).alias("q_verdict"))
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "char_divergence", "word_divergence"]
    own = [c for c in docs.columns if c not in (*added, "base_failed", "kept")]
    return judged.select(*own, "q_verdict.m.*", "q_verdict.base_failed", "q_verdict.kept")


def keep_passing(docs: DataFrame, **limits: float) -> DataFrame:
    """The documents that pass, with their columns as they were."""
    return docs.where(rules_verdict(docs, **limits)["kept"])
