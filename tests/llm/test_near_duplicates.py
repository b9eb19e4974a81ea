"""Near-duplicate classes against all-pairs similarity, on texts made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from mercato.llm import near_duplicates
from mercato.llm.near_duplicates import COMPONENTS, drop_near_duplicates, duplicate_classes, signatures
from mercato.llm.words import plain, shingle_hashes, word_hashes
from mercato.operators.components import connected_components

SCHEMA = "doc_id long, text string"


def shingles(text: str) -> set:
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_classes_match_all_pairs(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(3000)]
    texts: list[str | None] = []
    for _ in range(25):
        base = [rng.choice(words) for _ in range(rng.choice([3, 40, 300]))]
        texts.append(" ".join(base))
        for _ in range(rng.choice([0, 1, 12])):
            copy = list(base)
            for _ in range(rng.randrange(1 + len(copy) // 60)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    texts += [None, None, "", "", " \n", texts[0]]
    got = dict(duplicate_classes(spark.createDataFrame(list(enumerate(texts)), SCHEMA)).collect())
    assert sorted(got) == list(range(len(texts)))

    root = list(range(len(texts)))

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    sets = [shingles(t or "") for t in texts]
    for i, x in enumerate(sets):
        for j in range(i):
            y = sets[j]
            alike = texts[i] is not None and texts[i] == texts[j]
            if alike or (x and y and len(x & y) >= 0.8 * len(x | y)):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    assert got == {i: find(i) for i in range(len(texts))}


def test_repeated_lines_do_not_hide_copies(spark):
    """Copies that differ by a line repeated 40 times still share most of their shingles."""
    rng = random.Random(9)
    texts = []
    for k in range(20):
        base = " ".join(f"w{rng.randrange(100_000)}" for _ in range(300))
        texts += [base, base + "\n" + "\n".join([" ".join(f"line{k}x{i}" for i in range(10))] * 40)]
    got = dict(duplicate_classes(spark.createDataFrame(list(enumerate(texts)), SCHEMA)).collect())
    assert got == {i: i // 2 * 2 for i in range(40)}


def test_signature_estimates_probability_jaccard():
    # Weights 1 and 3 against 3 and 1: the similarity is 2 * 1 / (1 + 3) = 0.5.
    hits = 0
    for k in range(60):
        keys = np.array([2 * k, 2 * k + 1], np.uint64)
        a, b = (signatures(keys, np.array(w), 1) for w in ([1, 3], [3, 1]))
        hits += (a == b).mean()
    assert abs(hits / 60 - 0.5) < 0.05
    assert signatures(np.zeros(0, np.uint64), np.zeros(0), 2).shape == (2, COMPONENTS)


def test_word_hashes_depend_on_the_word_alone():
    texts = plain(pa.array(["One  two\none", None, "", "two ONE", "ß two"]))
    hashes, bounds = word_hashes(texts)
    assert list(bounds) == [0, 3, 3, 3, 5, 7]
    assert hashes[0] == hashes[2] == hashes[4] and hashes[1] == hashes[3] == hashes[6]
    assert len(set(hashes)) == 3
    keys, counts = shingle_hashes(plain(pa.array(["a b c d e f a b c d e", "a b"])))
    assert len(keys) == 7 and sorted(counts) == [1, 1, 1, 1, 1, 1, 2]


def test_components_of_long_chain_and_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(1, 50)] + [(7, 7)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert len({found[i] for i in range(61)}) == 1
    assert len({found[i] for i in range(100, 150)}) == 1
    assert found[0] != found[100]


def test_empty_table_and_clashing_columns(spark):
    assert duplicate_classes(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = spark.createDataFrame([(1, "a b c", 5, 6), (2, "a b c", 5, 6)], SCHEMA + ", id long, bucket long")
    assert dict(duplicate_classes(rows).collect()) == {1: 1, 2: 1}


def test_missing_and_repeated_ids(spark):
    """Nothing is lost for want of an id, and a repeated row stays once."""
    long = " ".join(f"w{i}" for i in range(100))
    rows = [(None, "alone here", "a"), (1, long, "b"), (None, long + " end", "c"), (2, "twice over", "d"), (2, "twice over", "d")]
    rows += [(3, None, "e"), (None, None, "f"), (4, "one text", "g"), (4, "another text", "h"), (None, "no id twice", "i"), (None, "no id twice", "i")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string").repartition(3)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["row"] for r in kept.collect()) == ["a", "b", "d", "e", "f", "g", "h", "i"]


def test_links_between_followers_count(spark, monkeypatch):
    """Texts from one template with many choices: most are nearly alike enough, few are alike enough."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 20, raising=False)
    rng = random.Random(11)
    template = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(250):
        words = list(template)
        for slot in range(30):
            words[slot * 13 + 5] += rng.choice("ab")
        texts.append(" ".join(words))
    number: dict[tuple, int] = {}  # whole numbers compare faster than runs of words
    sets = [{number.setdefault(x, len(number)) for x in shingles(t)} for t in texts]
    alike = [(i, j) for i in range(len(texts)) for j in range(i) if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    got = dict(duplicate_classes(spark.createDataFrame(list(enumerate(texts)), SCHEMA)).collect())
    assert [(i, j) for i, j in alike if got[i] != got[j]] == []
    assert len(set(got.values())) > 10


def test_links_of_a_large_family_grow_with_its_size(spark, monkeypatch):
    """As many links as join the family, not one for each pair."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 20)
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", 20_000)
    texts = [" ".join(f"w{i}" for i in range(200)) + f" end{k}" for k in range(80)]
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    seen = []
    across = near_duplicates.links_across

    def alone(docs, met, signed, roots):
        """All documents as classes of their own, as if no leader had been found."""
        seen.extend(across(docs, met, signed, roots.limit(0)).collect())
        return across(docs, met, signed, roots.limit(0))

    monkeypatch.setattr(near_duplicates, "links_across", alone)
    assert {r["class_id"] for r in duplicate_classes(docs).collect()} == {0}
    links = {(r["a"], r["b"]) for r in seen}
    found = connected_components(spark.createDataFrame(sorted(links), "a long, b long")).collect()
    assert len(found) == 80 and len({r["root"] for r in found}) == 1
    assert len(links) < 80 * 79 / 4
