"""Nearest neighbours by cosine: probed lists, scanned with early abandoning.

Vectors are scaled to length 1, rotated at random and dealt to the list of their nearest
centre. A query scans the lists of its nearest centres, as many as a sample of queries needs to
find the share ``recall`` of their neighbours. After the rotation, the distance
over the first d of D dimensions, times D / d, estimates the whole distance with an error
that shrinks with d. So a candidate is tested after each block of columns: if its partial
distance is too large for it to be among the nearest found so far, at the error that
``doubt`` allows, it is abandoned and its other columns are not read.

Equal vectors are searched once. Each stands for the smallest ids that could be among the
neighbours, which loses none. Long lists and their queries are met in blocks, so no task
holds a whole list. The centres are fitted to a bounded sample; all vectors are searched.

Defined cases: vectors that are null, zero, or hold null or non-finite components take no
part, nor do those of another length than most. Ties go to the smaller id. With few vectors
all lists are scanned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors that the centres are fitted to.
SAMPLE = 20_000
#: Sample vectors that serve as queries to find how many lists must be probed.
CALIBRATION = 500
#: Vectors a list holds on average, and the most centres there are.
LIST_SIZE = 1_000
MAX_LISTS = 16_384
#: Vectors and queries of one list that a task meets at once.
BLOCK = 4_096
QUERY_BLOCK = 1_024
COLUMNS = 16


def rotation(dimensions: int) -> np.ndarray:
    """A random rotation, the same in every run."""
    q, r = np.linalg.qr(np.random.default_rng(7).normal(size=(dimensions, dimensions)))
    return q * np.sign(np.diag(r))


def fit_centres(vectors: np.ndarray, lists: int, rounds: int = 8) -> np.ndarray:
    """Spherical k-means over unit vectors."""
    rng = np.random.default_rng(11)
    centres = vectors[rng.choice(len(vectors), lists, replace=False)].copy()
    for _ in range(rounds):
        nearest = np.concatenate([(part @ centres.T).argmax(axis=1) for part in np.array_split(vectors, 1 + len(vectors) // 4096)])
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centres)
    return centres


def probes_needed(vectors: np.ndarray, centres: np.ndarray, k: int, recall: float) -> int:
    """How many of the nearest centres' lists hold the share ``recall`` of nearest neighbours.

    Measured within the sample. Neighbours among all vectors are closer, so they lie in fewer lists.
    """
    tried = vectors[:CALIBRATION]
    alike = tried @ vectors.T
    np.fill_diagonal(alike, -2)
    near = np.argsort(-alike, axis=1)[:, : min(k, len(vectors) - 1)]
    order = np.argsort(np.argsort(-(tried @ centres.T), axis=1), axis=1)
    lists = (vectors @ centres.T).argmax(axis=1)
    ranks = np.take_along_axis(order, lists[near], axis=1).ravel()
    return 1 + int(np.quantile(ranks, recall, method="higher")) if len(ranks) else 1


def scan(queries: np.ndarray, vectors: np.ndarray, k: int, doubt: float) -> Iterator[tuple[int, np.ndarray]]:
    """For each query the rows of its ``k`` nearest vectors, abandoning others by their partial distances."""
    dimensions = vectors.shape[1]
    blocks = [np.ascontiguousarray(vectors[:, c : c + COLUMNS]) for c in range(0, dimensions, COLUMNS)]
    first = min(len(vectors), 4 * k)
    for i, query in enumerate(queries):
        # The first vectors are measured in full and set the bar.
        bar = np.partition(((vectors[:first] - query) ** 2).sum(axis=1), min(k, first) - 1)[min(k, first) - 1]
        alive, partial, seen = np.arange(len(vectors)), np.zeros(len(vectors)), 0
        for block in blocks:
            part = block[alive] - query[seen : seen + block.shape[1]]
            partial += np.einsum("ij,ij->i", part, part)
            seen += block.shape[1]
            if seen < dimensions:
                keep = partial <= bar * seen / dimensions * (1 + doubt / np.sqrt(seen)) ** 2 + 1e-12
                alive, partial = alive[keep], partial[keep]
        best = np.argpartition(partial, k - 1)[:k] if len(alive) > k else np.arange(len(alive))
        if len(alive) > k:  # keep all that tie with the last
            best = np.flatnonzero(partial <= partial[best].max() + 1e-12)
        yield i, alive[best]


def _usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``v``, the vector in double precision, of the rows that take part."""
    v = F.col("embedding").cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    some = vectors.select(F.col("vec_id"), v.alias("v")).where(
        v.isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(v, lambda x: x != 0)
    )
    usual = some.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return some.where(F.size("v") == (usual["n"] if usual else 0))


def cosine(a: Column, b: Column) -> Column:
    """Cosine of two arrays in double precision."""
    total = lambda x: F.aggregate(x, F.lit(0.0), lambda s, e: s + e)
    length = lambda x: F.sqrt(total(F.transform(x, lambda e: e * e)))
    return total(F.zip_with(a, b, lambda x, y: x * y)) / (length(a) * length(b))


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 5, recall: float = 0.97, doubt: float = 2.1
) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of each query's ``k`` nearest other vectors.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` selects the queries by ``vec_id``.
    """
    spark = vectors.sparkSession
    usable = _usable(vectors)
    # Of equal vectors, only the k + 1 smallest ids can be neighbours of anything.
    order = F.row_number().over(Window.partitionBy("v").orderBy("vec_id"))
    distinct = (
        usable.withColumn("n", order)
        .where(F.col("n") <= k + 1)
        .groupBy("v")
        .agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
        .select(F.xxhash64("v", F.get("ids", F.lit(0))).alias("key"), "v", "ids")
        .checkpoint()
    )
    asked = usable.where(is_query).select("vec_id", "v")
    asked_vectors = distinct.join(asked.select("v").distinct(), "v", "left_semi").select("key", "v")

    count = distinct.count()
    sample = distinct.select("key", "v").orderBy(F.xxhash64("key"), "key").limit(SAMPLE).collect()
    if not sample:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    fitted = np.array([r["v"] for r in sample])
    turn = rotation(fitted.shape[1])
    fitted = (fitted / np.abs(fitted).max(axis=1, keepdims=True)) @ turn
    fitted /= np.linalg.norm(fitted, axis=1, keepdims=True)
    centres = fit_centres(fitted, int(np.clip(count // LIST_SIZE, 1, min(MAX_LISTS, len(fitted)))))
    probes = probes_needed(fitted, centres, k, recall)
    shared = spark.sparkContext.broadcast((turn, centres))

    def dealt(probed: int):
        def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            turn, centres = shared.value
            for batch in batches:
                for at in range(0, len(batch), 2048):
                    part = batch.iloc[at : at + 2048]
                    x = np.stack(part["v"].to_numpy())
                    x = (x / np.abs(x).max(axis=1, keepdims=True)) @ turn
                    x /= np.linalg.norm(x, axis=1, keepdims=True)
                    lists = np.argsort(-(x @ centres.T), axis=1, kind="stable")[:, :probed]
                    yield pd.DataFrame({"key": part["key"].to_numpy(), "x": list(x), "lists": list(lists)})

        return deal

    schema = "key long, x array<double>, lists array<int>"
    stored = distinct.select("key", "v").mapInPandas(dealt(1), schema).withColumn("list", F.get("lists", F.lit(0)))
    probing = asked_vectors.mapInPandas(dealt(probes), schema).withColumn("list", F.explode("lists"))
    stored, probing = stored.drop("lists").checkpoint(), probing.drop("lists").checkpoint()

    # Each list becomes a grid of blocks of vectors and blocks of queries.
    blocks = lambda rows, size, name: rows.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / size).cast("int").alias(name))
    grid = blocks(stored, BLOCK, "rows").join(blocks(probing, QUERY_BLOCK, "columns"), "list")  # a row per list
    own = lambda name: F.pmod(F.xxhash64("key"), F.col(name)).cast("int")
    every = lambda name: F.explode(F.sequence(F.lit(0), F.col(name) - 1))
    left = probing.join(F.broadcast(grid), "list").select("list", own("columns").alias("column"), every("rows").alias("row"), "key", "x")
    right = stored.join(F.broadcast(grid), "list").select("list", own("rows").alias("row"), every("columns").alias("column"), "key", "x")

    def meet(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or candidates.empty:
            return pd.DataFrame({"query": [], "key": []}, dtype="int64")
        q, c = (np.stack(side["x"].to_numpy()) for side in (queries, candidates))
        keys, own_keys = candidates["key"].to_numpy(), queries["key"].to_numpy()
        found = [(np.full(len(rows), own_keys[i]), keys[rows]) for i, rows in scan(q, c, k + 1, doubt)]
        return pd.DataFrame({"query": np.concatenate([f[0] for f in found]), "key": np.concatenate([f[1] for f in found])})

    cell = ["list", "row", "column"]
    met = left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInPandas(meet, "query long, key long")

    # Exact scores, then the k + 1 best vectors of each distinct query; one of them may be the query itself.
    scored = (
        met.join(distinct, "key")
        .join(asked_vectors.select(F.col("key").alias("query"), F.col("v").alias("q")), "query")
        .select("query", "ids", cosine(F.col("q"), F.col("v")).alias("score"))
    )
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.get("ids", F.lit(0)))
    near = (
        scored.withColumn("n", F.row_number().over(best))
        .where(F.col("n") <= k + 1)
        .groupBy("query")
        .agg(F.collect_list(F.struct("score", "ids")).alias("near"))
        .join(asked_vectors.withColumnRenamed("key", "query"), "query")
        .select("v", "near")
        .checkpoint()
    )
    flat = F.flatten(
        F.transform("near", lambda c: F.transform(c["ids"], lambda i: F.struct((-c["score"]).alias("far"), i.alias("vec_id"))))
    )
    others = F.slice(F.sort_array(F.filter(flat, lambda c: c["vec_id"] != F.col("query_id"))), 1, k)
    return (
        asked.withColumnRenamed("vec_id", "query_id")
        .join(near, "v")
        .select("query_id", F.posexplode(others).alias("place", "found"))
        .select("query_id", (F.col("place") + 1).alias("rank"), "found.vec_id", (-F.col("found.far")).alias("score"))
    )
