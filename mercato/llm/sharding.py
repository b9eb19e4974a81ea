"""Shards of nearly equal size that never split a group.

Groups stand in the order of their hash, and each shard is a contiguous run of
them. The smallest possible capacity is found by binary search: a capacity will do
if filling shards greedily needs no more than there are. The search needs sizes of
runs of groups only, so Spark sums groups into hash buckets, and splits further the
few buckets where a cut may fall. The driver sees some ten thousand sums at most,
whatever the number of groups.

A group larger than the even share gets a shard of its own, and the others share
the rest; otherwise one large group would set the capacity of all shards.

Defined cases: a null text counts as an empty one, equal texts form one group, and
an empty table gives an empty result. With few groups some shards stay empty.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.numbering import number_within

#: Buckets that a level of the search may add, as a power of two.
LEVEL_BITS = 13


@dataclass(frozen=True)
class Run:
    """Consecutive groups: the first and last hash, and their total size."""

    first: int
    last: int
    size: int

    @property
    def atomic(self) -> bool:
        return self.first == self.last


@dataclass(frozen=True)
class Plan:
    """Hashes with a shard of their own, and the first hash of each later shard among the others."""

    alone: dict[int, int]
    starts: list[int]
    first_shared: int

    def shard_of(self, key: Column) -> Column:
        shared = F.lit(self.first_shared)
        if self.starts:
            starts = F.array(*[F.lit(s).cast("long") for s in self.starts])
            shared = shared + F.size(F.filter(starts, lambda s: s <= key))
        for alone, shard in self.alone.items():
            shared = F.when(key == F.lit(alone).cast("long"), F.lit(shard)).otherwise(shared)
        return shared.cast("int")


def greedy_cuts(runs: list[Run], ends: list[int], shards: int, capacity: int, fluid: bool) -> list[int] | None:
    """Where greedy filling ends each shard, as a sum of sizes; None if the shards don't suffice.

    ``fluid`` lets a cut fall anywhere inside a run of several groups: no real cut gets further.
    """
    at, cuts = 0, []
    for _ in range(shards):
        reach = at + capacity
        if reach >= ends[-1]:
            return cuts + [ends[-1]] * (shards - len(cuts))
        k = bisect_right(ends, reach)
        whole = ends[k - 1] if k else 0
        at = max(at, reach if fluid and not runs[k].atomic else whole)
        cuts.append(at)
    return None


def smallest_capacity(runs: list[Run], ends: list[int], shards: int, fluid: bool) -> int:
    low, high = -(-ends[-1] // shards), ends[-1]
    while low < high:
        middle = (low + high) // 2
        if greedy_cuts(runs, ends, shards, middle, fluid) is None:
            low = middle + 1
        else:
            high = middle
    return low


def even_cuts(ends: list[int], shards: int, capacity: int) -> list[int]:
    """Indexes of the runs that start a new shard: near even shares, none above the capacity."""
    latest_start = [ends[-1]]  # the least that must be placed before the last k shards
    starts = [0, *ends]
    for _ in range(shards - 1):
        least = latest_start[-1] - capacity
        latest_start.append(starts[bisect_right(starts, least - 1)] if least > 0 else 0)
    cuts, at = [], 0
    for left in range(shards, 1, -1):
        aim = at + (ends[-1] - at) / left
        k = bisect_right(starts, aim)
        near = [s for s in starts[max(0, k - 1) : k + 1] if at <= s <= at + capacity] or [at]
        best = max(min(near, key=lambda s: abs(s - aim)), latest_start[left - 1], at)
        at = best
        cuts.append(bisect_right(starts, at) - 1)
    return cuts


def _summed(sizes: DataFrame, bucket: Column) -> list[Run]:
    rows = (
        sizes.groupBy(bucket.alias("bucket"))
        .agg(F.min("key").alias("first"), F.max("key").alias("last"), F.sum("size").alias("size"))
        .collect()
    )
    return [Run(r["first"], r["last"], r["size"]) for r in rows]


def plan_shards(sizes: DataFrame, shards: int) -> Plan:
    """The plan for rows of ``key`` (a 64-bit hash of the group) and ``size``."""
    total = sizes.agg(F.sum("size")).first()[0]
    if not total:
        return Plan({}, [], 0)
    # Fewer groups than shards can be above the even share.
    largest = (
        sizes.groupBy("key").agg(F.sum("size").alias("size")).orderBy(F.desc("size"), "key").limit(shards).collect()
    )
    alone: dict[int, int] = {}
    for row in largest:
        if len(alone) < shards - 1 and row["size"] * (shards - len(alone)) > total:
            alone[row["key"]] = len(alone)
            total -= row["size"]
    rest = sizes.where(~F.col("key").isin(*alone)) if alone else sizes
    shared = shards - len(alone)

    bits = LEVEL_BITS
    runs = _summed(rest, F.shiftright("key", 64 - bits))
    while runs:
        runs.sort(key=lambda r: r.first)
        ends, at = [], 0
        for run in runs:
            at += run.size
            ends.append(at)
        capacity = smallest_capacity(runs, ends, shared, fluid=False)
        least = smallest_capacity(runs, ends, shared, fluid=True)
        near = greedy_cuts(runs, ends, shared, least, fluid=True)
        far = greedy_cuts(runs, ends, shared, capacity, fluid=True)
        held = _earliest(ends, shared, least)
        open_runs = [
            run
            for run, end in zip(runs, ends, strict=True)
            if not run.atomic and any(end > a and end - run.size < b for a, b in zip(held, far, strict=True))
        ]
        if capacity == least or near is None or not open_runs:
            cuts = even_cuts(ends, shared, capacity)
            # A cut behind the last run starts an empty shard: no hash reaches it.
            return Plan(alone, [runs[c].first for c in cuts if c < len(runs)], len(alone))
        # Split each open run evenly over its own hashes, so the number of new sums stays bounded.
        parts = max(2, (1 << bits) // len(open_runs))
        firsts = F.array(*[F.lit(r.first).cast("long") for r in open_runs])
        lasts = F.array(*[F.lit(r.last).cast("long") for r in open_runs])
        where = F.size(F.filter(firsts, lambda x: x <= F.col("key")))
        span = (F.get(lasts, F.col("run") - 1) - F.get(firsts, F.col("run") - 1)) / F.lit(float(parts))
        inside = (
            rest.withColumn("run", where)
            .where((F.col("run") > 0) & (F.col("key") <= F.get(lasts, F.col("run") - 1)))
            .withColumn("part", F.floor((F.col("key") - F.get(firsts, F.col("run") - 1)) / span))
        )
        finer = _summed(inside, F.struct("run", "part"))
        split = set(open_runs)
        runs = [r for r in runs if r not in split] + finer
    return Plan(alone, [], len(alone))


def _earliest(ends: list[int], shards: int, capacity: int) -> list[int]:
    """For each cut, a sum that any filling with at least this capacity reaches."""
    at, out = 0, []
    for _ in range(shards):
        k = bisect_right(ends, at + capacity)
        at = max(at, ends[k - 1] if k else 0)
        out.append(at)
    return out


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """One row per document: ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    The size is the text's UTF-8 bytes plus 8 for the id; equal texts share a shard.
    Slots number a shard's documents from 0 without gaps.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.xxhash64(text).alias("key"),
    ).persist(StorageLevel.DISK_ONLY)
    plan = plan_shards(rows.select("key", "size"), shards)
    placed = rows.withColumn("shard", plan.shard_of(F.col("key"))).drop("key")
    return number_within(placed, "shard", ["doc_id", "text_crc32"], "slot")
