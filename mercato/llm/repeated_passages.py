"""Passages that repeat within a corpus: all occurrences but the earliest are removed.

Texts are cut into short units, each unit is digested, and equal digests anywhere in the
corpus are the same unit. The occurrence with the smallest document id and position stays.
Lines alone would not do as units, since a passage can start in the middle of one. So
a unit also ends at words that have the least hash among their neighbours. These depend on
the words near them alone, so a passage is cut in the same places wherever it stands.
Runs of repeated units count if they have enough words; single phrases repeat by nature.

Any passage of ``2 * NEIGHBOURS + min_words`` words is found, all but its edges. Positions
count code points of the original text, the end is exclusive. Case and white space don't
matter. Defined cases: null and empty texts have no units. Repeated rows of one document
have the same positions, so they count as one occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.llm.words import mix, plain, run_hashes, slices, text_bytes, words_with_places

NEIGHBOURS = 16
MIN_WORDS = 18


def _unit_starts(hashes: np.ndarray, bounds: np.ndarray, broken: np.ndarray) -> np.ndarray:
    """The words that start a unit: the first of each text and line, and local minima."""
    first = np.zeros(len(hashes), bool)
    first[bounds[:-1][bounds[:-1] < bounds[1:]]] = True
    first |= broken
    if len(hashes) >= NEIGHBOURS:
        pairs = mix(hashes + np.roll(hashes, -1) * np.uint64(3))
        windows = np.lib.stride_tricks.sliding_window_view(pairs, NEIGHBOURS)
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        inside = np.flatnonzero(text[: len(windows)] == text[NEIGHBOURS - 1 :])
        first[inside + windows[inside].argmin(axis=1)] = True
    return np.flatnonzero(first)


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = plain(batch["text"])
        for low, high in slices(texts):
            part = texts.slice(low, high - low)
            hashes, bounds, begins, ends = words_with_places(part)
            if not len(hashes):
                continue
            data = text_bytes(part)
            breaks = np.concatenate([[0], np.cumsum(data == 10)])
            broken = np.zeros(len(hashes), bool)
            broken[1:] = breaks[begins[1:]] > breaks[begins[:-1]]
            starts = _unit_starts(hashes, bounds, broken)
            stops = np.append(starts[1:], len(hashes))
            text = np.searchsorted(bounds, starts, "right") - 1
            points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            sizes = np.array([len(t.as_buffer()) for t in part])
            origin = points[np.concatenate([[0], np.cumsum(sizes)])[text]]
            new = np.concatenate([[True], text[1:] != text[:-1]])
            number = np.arange(len(starts)) - np.maximum.accumulate(np.where(new, np.arange(len(starts)), 0))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].slice(low, high - low).take(pa.array(text)),
                    pa.array(number.astype(np.int32)),
                    pa.array((points[begins[starts]] - origin).astype(np.int32)),
                    pa.array((points[ends[stops - 1]] - origin).astype(np.int32)),
                    pa.array((stops - starts).astype(np.int32)),
                    pa.array(run_hashes(hashes, starts, stops).view(np.int64)),
                ],
                names=["doc_id", "number", "start", "end", "words", "digest"],
            )


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """One row per removable passage: ``doc_id``, ``start``, ``end``, ``n_words`` and ``first_doc_id``.

    The last is the document that keeps the passage's first unit.
    """
    schema = "doc_id long, number int, start int, end int, words int, digest long"
    units = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_units, schema)
    place = F.struct("doc_id", "number")
    repeated = (
        units.groupBy("digest")
        .agg(F.min(place).alias("first"), F.max(place).alias("last"))
        .where("first != last")
        .select("digest", "first")
        .checkpoint()
    )
    # The digests are stored and nothing after the join groups by them, so Spark can split
    # the rows of a very common unit over tasks.
    later = units.join(repeated, "digest").where(place != F.col("first")).drop("digest").distinct()
    in_order = Window.partitionBy("doc_id").orderBy("number")
    return (
        later.withColumn("run", F.col("number") - F.row_number().over(in_order))
        .groupBy("doc_id", "run")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.sum("words").alias("n_words"),
            F.min_by("first.doc_id", "number").alias("first_doc_id"),
        )
        .where(F.col("n_words") >= min_words)
        .drop("run")
    )


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """The documents without the given passages (``doc_id``, ``start``, ``end``)."""
    cuts = passages.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("r_cuts"))
    text = F.col("text")

    def step(a: Column, c: Column) -> Column:
        before = F.substring(text, a["at"] + 1, c["start"] - a["at"])
        return F.struct(c["end"].alias("at"), F.concat(a["out"], before).alias("out"))

    none = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = F.aggregate("r_cuts", none, step, lambda a: F.concat(a["out"], F.substring(text, a["at"] + 1, F.length(text))))
    return docs.join(cuts, "doc_id", "left").withColumn("text", F.coalesce(rest, text)).select(*docs.columns)
