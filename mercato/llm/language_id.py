"""The language of each document, by Bloom filters of n-grams that hold one bit for each language.

N-grams are runs of four letters within a word; a blank before and after the word counts as
a letter. A letter of a script without blanks, such as Han, is an n-gram by itself. A language
has the n-grams that make up at least ``LEAST_SHARE`` of it, so it has ``1 / LEAST_SHARE`` of them
at most, whatever the size of the corpus. An n-gram that is ``STRAY`` times as frequent in another
language comes from quotations and is left out.

The filters of all languages lie side by side: a place holds a mask with one bit for each
language, and the masks at an n-gram's two places have in common the languages that contain
it. A document's bits are summed by language. A filter that is filled to a share f also
answers by chance, with probability f squared, which is taken off. The result is divided by
what the language's own texts reach, and the greatest one decides.

Defined cases: a text that is null or has no letter is ``und`` with score 0, and so is every text
if nothing was learned. Ties go to the language with more text. A text with letters but no known
n-gram goes to the largest language with score 0. Repeated rows are answered one by one.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.words import mix

LEAST_SHARE = 1e-5
STRAY = 10
#: Places in the filters for each n-gram of the language that has most.
ROOM = 16
UNKNOWN = "und"

#: Code points handled at once, and distinct n-grams a task holds before it passes them on.
SLICE = 1 << 20
HELD = 1 << 21
#: From here on, scripts write words without blanks between them.
_UNSPACED = 0x2E80
_FACTORS = np.random.default_rng(7).integers(1, 1 << 63, 4, dtype=np.uint64) | np.uint64(1)


@cache
def _letters() -> np.ndarray:
    """For each code point: 2 for a letter, 1 for a mark that belongs to a letter, else 0."""
    return np.array([{"L": 2, "M": 1}.get(unicodedata.category(chr(c))[0], 0) for c in range(0x110000)], np.uint8)


def _slices(texts: pa.Array) -> Iterator[list[tuple[int, str]]]:
    """Numbered texts in slices of bounded size. Long texts are cut at blanks."""
    held: list[tuple[int, str]] = []
    size = 0
    for number, value in enumerate(texts):
        text, start = value.as_py() or "", 0
        while start < len(text):
            end = start + SLICE
            if end < len(text):
                end = text.rfind(" ", start + SLICE // 2, end) + 1 or end
            part = text[start:end]
            start = end
            if size + len(part) > SLICE and held:
                yield held
                held, size = [], 0
            held.append((number, part))
            size += len(part)
    if held:
        yield held


def ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all n-grams, and the place of each one's text in the list."""
    low = [f" {text.lower()} " for text in texts]
    codes = np.frombuffer("".join(low).encode("utf-32-le", "replace"), np.uint32)
    owner = np.repeat(np.arange(len(low), dtype=np.int32), [len(text) for text in low])
    kinds = _letters()[codes]
    symbols = np.where(kinds > 0, codes, np.uint32(0))
    kept = symbols > 0
    kept[1:] |= symbols[:-1] > 0
    kept[0] = True
    symbols, owner = symbols[kept], owner[kept]
    padded = np.concatenate([symbols, np.zeros(3, np.uint32)])
    first, second, third, last = (padded[k : k + len(symbols)] for k in range(4))
    single = (second >= _UNSPACED) | ((first == 0) & (third == 0))
    valid = np.flatnonzero((second > 0) & ((third > 0) | single))
    single = single[valid]
    grams = second[valid] * _FACTORS[1]
    for factor, part in zip(_FACTORS[[0, 2, 3]], (first, third, last), strict=True):
        grams += np.where(single, np.uint32(0), part[valid]) * factor
    return mix(grams), owner[np.minimum(valid + 1, len(owner) - 1)]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of n-grams by language, summed over a task's rows as far as ``HELD`` allows."""
    found: defaultdict[str, list[tuple[np.ndarray, np.ndarray]]] = defaultdict(list)

    def merged(lang: str) -> tuple[np.ndarray, np.ndarray]:
        grams, back = np.unique(np.concatenate([g for g, _ in found[lang]]), return_inverse=True)
        return grams, np.bincount(back, np.concatenate([n for _, n in found[lang]])).astype(np.int64)

    def rows() -> Iterator[pa.RecordBatch]:
        for lang in found:
            grams, counts = merged(lang)
            names = pa.array([lang] * len(grams), pa.string())
            yield pa.RecordBatch.from_arrays([names, pa.array(grams.view(np.int64)), pa.array(counts)], names=["lang", "gram", "n"])
        found.clear()

    held = 0
    for batch in batches:
        langs = batch["lang"].to_pylist()
        for part in _slices(batch["text"]):
            by_lang = defaultdict(list)
            for number, text in part:
                by_lang[langs[number]].append(text)
            for lang, texts in by_lang.items():
                found[lang].append(np.unique(ngrams(texts)[0], return_counts=True))
                held += len(found[lang][-1][0])
            if held > HELD:
                for lang in found:
                    found[lang] = [merged(lang)]
                held = sum(len(g) for parts in found.values() for g, _ in parts)
                if held > HELD // 2:
                    yield from rows()
                    held = 0
    yield from rows()


@dataclass
class Filters:
    """The filters of all languages, the largest language first."""

    langs: list[str]
    masks: np.ndarray  # one row for each 64 languages
    chance: np.ndarray
    reached: np.ndarray

    def hits(self, grams: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
        """The number of n-grams that each language contains, by text."""
        places = np.uint64(self.masks.shape[1] - 1)
        one, two = (grams & places).astype(np.int64), ((grams >> np.uint64(32)) & places).astype(np.int64)
        out = np.zeros((texts, len(self.langs)))
        for word, slice_ in enumerate(self.masks):
            both = slice_[one] & slice_[two]
            for k in range(64 * word, min(64 * word + 64, len(self.langs))):
                out[:, k] = np.bincount(owner[(both >> np.uint64(k % 64)) & np.uint64(1) > 0], minlength=texts)
        return out

    def shares(self, hits: np.ndarray, n: np.ndarray) -> np.ndarray:
        """How far each text looks like each language, from 0 to 1."""
        real = (hits / np.maximum(n, 1)[:, None] - self.chance) / (1 - self.chance)
        return np.clip(real / self.reached, 0, 1)


def learn_filters(docs: DataFrame) -> Filters:
    """Filters from documents with ``text`` and ``lang``; rows that lack one are skipped."""
    known = docs.select("lang", "text").where("lang IS NOT NULL AND text IS NOT NULL")
    counts = known.mapInArrow(_count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    counts = counts.checkpoint()
    # One row for each language.
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total")).orderBy(F.desc("total"), "lang").collect()
    langs = [r["lang"] for r in totals]
    if not langs:
        return Filters([], np.zeros((0, 1), np.uint64), np.zeros(0), np.ones(0))
    sizes = docs.sparkSession.createDataFrame([(r["lang"], r["total"], k) for k, r in enumerate(totals)], "lang string, total long, k int")
    shares = counts.join(F.broadcast(sizes), "lang").withColumn("share", F.col("n") / F.col("total"))
    frequent = shares.where(F.col("share") >= LEAST_SHARE)
    by_gram = frequent.groupBy("gram").agg(F.max("share").alias("most"), F.collect_list(F.struct("k", "share")).alias("langs"))
    own = by_gram.select("gram", F.explode(F.filter("langs", lambda x: x["share"] * STRAY >= F.col("most"))).alias("x"))
    # At most 1 / LEAST_SHARE rows for each language.
    kept = own.select("gram", "x.k", "x.share").toArrow()
    grams, k, share = (kept[c].to_numpy() for c in ("gram", "k", "share"))
    grams = grams.view(np.uint64)
    places = 1 << int(ROOM * np.bincount(k).max() - 1).bit_length()
    masks = np.zeros((-(-len(langs) // 64), places), np.uint64)
    for hashed in (grams, grams >> np.uint64(32)):
        np.bitwise_or.at(masks, (k // 64, (hashed & np.uint64(places - 1)).astype(np.int64)), np.uint64(1) << (k % 64).astype(np.uint64))
    filled = np.array([np.count_nonzero(masks[i // 64] >> np.uint64(i % 64) & np.uint64(1)) / places for i in range(len(langs))])
    return Filters(langs, masks, filled**2, np.maximum(np.bincount(k, share, len(langs)), 1e-9))


def predict_language(docs: DataFrame, learn: Column) -> DataFrame:
    """All documents with ``lang_pred`` and ``score``, learned from those where ``learn`` holds.

    The prediction depends on the text alone. Returns ``doc_id`` and both.
    """
    shared = docs.sparkSession.sparkContext.broadcast(learn_filters(docs.where(learn)))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = shared.value
        names = pa.array([*filters.langs, UNKNOWN], pa.string())
        for batch in batches:
            hits, n = np.zeros((len(batch), len(filters.langs))), np.zeros(len(batch))
            lettered = np.zeros(len(batch), bool)
            for part in _slices(batch["text"]):
                numbers = np.array([number for number, _ in part])
                grams, owner = ngrams([text for _, text in part])
                np.add.at(hits, numbers, filters.hits(grams, owner, len(part)))
                np.add.at(n, numbers, np.bincount(owner, minlength=len(part)))
                for number, text in part:
                    lettered[number] = lettered[number] or any(map(str.isalpha, text))
            best, score = np.full(len(batch), len(filters.langs)), np.zeros(len(batch))
            if filters.langs:
                shares = filters.shares(hits, n)
                best = np.where(lettered, shares.argmax(axis=1), best)
                score = np.where(lettered, shares.max(axis=1), score)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], names.take(pa.array(best)), pa.array(score)], names=["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")
