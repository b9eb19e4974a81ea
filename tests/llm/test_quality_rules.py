"""Quality rules: measures against plain counting, and junk told from prose. All texts are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

from mercato.llm.quality_rules import apply_rules, keep_passing

SCHEMA = "doc_id long, text string, lang string, kept string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text: str) -> tuple[int, ...]:
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often, covered = Counter(windows), set()
    for i, w in enumerate(windows):
        if often[w] > 1:
            covered.update(range(i, i + 5))
    lines = [x for x in text.split("\n") if WORD.search(x)]
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_measures_and_verdicts(spark):
    rng = random.Random(0)
    common = ["the", "of", "and", "to", "in", "a"]
    prose = lambda n: " ".join(rng.choice(common) if rng.random() < 0.4 else f"w{''.join(rng.choices('abcdé', k=6))}" for _ in range(n))
    clean = [prose(rng.choice([12, 150, 400])) for _ in range(80)]
    shouted = [prose(200).upper() for _ in range(3)] + [prose(200).replace(" ", "### ") for _ in range(3)]
    repeats = ["again and again once more " * 30, "a\nb\na\n\n \na\x0bb", "x", "", "one two three four five " * 2 + prose(60)]
    pieces = ["a", "b", " ", "\n", "#", "\x0c", "\x1c", "é", "  ", "c d e f g "]
    odd = ["".join(rng.choice(pieces) for _ in range(rng.randrange(60))) for _ in range(200)]
    texts = [*clean, *shouted, *repeats, *odd, None]
    docs = spark.createDataFrame([(i, t, rng.choice(["en", "en", "en", None, "xx"]) if i >= 86 else "en", "") for i, t in enumerate(texts)], SCHEMA)
    got = {r["doc_id"]: r for r in apply_rules(docs).collect()}
    for i, text in enumerate(texts):
        r, expected = got[i], counted(text or "")
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == expected, text
        assert r["base_failed"] == (expected[0] < 10 or 100 * expected[4] > 20 * expected[0])
        assert not (r["kept"] and r["base_failed"])
    assert all(got[i]["kept"] for i in range(80)) and not any(got[i]["kept"] for i in range(80, 86))
    passing = keep_passing(docs)
    assert passing.columns == docs.columns
    assert {r["doc_id"] for r in passing.collect()} == {i for i, r in got.items() if r["kept"]}


def test_empty_table(spark):
    assert apply_rules(spark.createDataFrame([], SCHEMA)).count() == 0
