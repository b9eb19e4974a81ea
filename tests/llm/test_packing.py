"""Packing: exact token ids, gapless sequences within capacity, and close to the least number of them."""

from __future__ import annotations

import os
import random
import zlib

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mercato.llm.mixing import scheduled
from mercato.llm.packing import pack_documents, plan_sequences

SCHEMA = "doc_id long, text string"


def definition(name: str) -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    with open(os.path.join(folder, name), encoding="utf-8") as f:
        return f.read()


def ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_fill_sequences(spark, name):
    rng = random.Random(4)
    words = ["The", "naïve", "GRÖSSE,", "it's", "42", "x_y", "don't!!", " ", "日本語", "é", "İ", "ΣΑΣ", "a b", "\x1c", "###", "<|endoftext|>", "x<|startoftext|>.y", "<|endoftext|>!", "\t", "\n\n"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.choice([0, 3, 20, 400]))) for _ in range(120)] + [None, ""]
    got = pack_documents(spark.createDataFrame(list(enumerate(texts)), SCHEMA), definition(name), 64, keep_ids=True).collect()
    tokenizer = Tokenizer.from_str(definition(name))
    pieces = {(r["doc_id"], r["piece"]): r for r in got}
    assert len(pieces) == len(got)
    for doc, text in enumerate(texts):
        expected = ids(tokenizer, text)
        for piece, at in enumerate(range(0, len(expected), 64)):
            row, part = pieces.pop((doc, piece)), expected[at : at + 64]
            packed = b"".join(i.to_bytes(4, "little") for i in part)
            assert (row["start"], row["length"], row["ids"], row["ids_crc32"]) == (at, len(part), packed, zlib.crc32(packed))
    assert not pieces
    sequences: dict[int, list] = {}
    for r in got:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for slots in sequences.values():
        at = 0
        for offset, length in sorted(slots):
            assert offset == at
            at += length
        assert at <= 64
    assert len(sequences) <= 1 + 1.05 * sum(r["length"] for r in got) / 64


def best_fit(lengths: list[int], capacity: int) -> int:
    rooms: list[int] = []
    for length in sorted(lengths, reverse=True):
        fitting = [r for r in rooms if r >= length]
        room = min(fitting) if fitting else capacity
        if fitting:
            rooms.remove(room)
        rooms.append(room - length)
    return len(rooms)


@pytest.mark.parametrize("seed", range(20))
def test_plan_equals_best_fit_of_single_pieces(seed):
    rng = random.Random(seed)
    capacity = rng.choice([10, 50, 200])
    lengths = [min(capacity, 1 + int(rng.expovariate(3 / capacity))) for _ in range(rng.randrange(1, 400))]
    histogram = {n: lengths.count(n) for n in set(lengths)}
    slots = plan_sequences(histogram, capacity)
    assert {n: sum(last - first + 1 for k, first, last, *_ in slots if k == n) for n in histogram} == histogram
    used = {first + i // each for _, a, b, each, first, _ in slots for i in range(b - a + 1)}
    assert len(used) == best_fit(lengths, capacity)


def test_hot_length_and_empty_table(spark):
    text = definition("word_bpe_49k.json")
    same = spark.createDataFrame([(i % 900, "one two three") for i in range(1000)], SCHEMA)
    got = pack_documents(same, text, 16).collect()
    assert len(got) == 1000 and len({(r["sequence_id"], r["offset"]) for r in got}) == 1000
    assert len({r["sequence_id"] for r in got}) == 250
    assert pack_documents(spark.createDataFrame([], SCHEMA), text).count() == 0


def test_sequences_follow_the_order_of_the_mix(spark):
    """A source with a third of all rows has its target share in every stretch, until another source runs out."""
    rng = random.Random(6)
    sources = ["big"] * 2000 + [f"s{i % 8}" for i in range(4000)]
    rows = [(i, " ".join(["word"] * rng.randrange(1, 90)), s) for i, s in enumerate(sources)]
    docs = spark.createDataFrame(rows, SCHEMA + ", source string")
    weights = {"big": 200, **{f"s{i}": 100 for i in range(8)}}
    mixed = scheduled(docs, weights, block_documents=10).withColumn("place", F.expr("slot * 10 + block_place"))
    packed = pack_documents(mixed, definition("word_bpe_49k.json"), 64, keep_ids=True, order="place").collect()
    assert {r["doc_id"] for r in packed} == set(range(len(rows)))
    assert len({(r["sequence_id"], r["offset"]) for r in packed}) == len(packed)
    assert all(len(r["ids"]) == 4 * r["length"] for r in packed)
    tokens: dict[int, list[int]] = {}
    for r in packed:
        held = tokens.setdefault(r["sequence_id"], [0, 0])
        held[sources[r["doc_id"]] == "big"] += r["length"]
    assert sorted(tokens) == list(range(len(tokens))) and all(sum(t) <= 64 for t in tokens.values())
    # The eight sources last for 5000 documents of the mix, about five sixths of all.
    stretch = len(tokens) // 8
    for at in range(0, 6 * stretch, stretch):
        other, big = (sum(tokens[k][i] for k in range(at, at + stretch)) for i in (0, 1))
        assert abs(big / (big + other) - 0.2) < 0.06
    late = [tokens[k] for k in range(len(tokens) - stretch // 2, len(tokens))]
    assert sum(t[1] for t in late) > 0.8 * sum(map(sum, late))
