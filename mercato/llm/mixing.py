"""Sources interleaved so that every stretch of the corpus has the target shares.

Each source is cut into blocks of documents. Under Pfair scheduling, block j of a source
with weight w may start from floor(j / w) and must be done by ceil((j + 1) / w). Taking
the released block with the earliest deadline keeps all deadlines, so at any point each
source is less than one block from its share. With whole-number weights the schedule
repeats, so one period of it serves any number of documents.

All documents stay. Once a source has run out its slots close up, and the others go on
in proportion. Sources too small or too many for slots of their own form a pool, which has
the sum of their weights. Within it, document r of a source with weight w is due between r / w
and (r + 1) / w, at a point of that span that differs by source. In the order of these times
each member is within a document of its share. Defined case: a null source counts as an
empty name.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.llm.numbering import number_within, stretch_of

#: Slots in a period, the sum of all weights.
PERIOD = 1000
BLOCK_DOCUMENTS = 100
#: A source's weight is this power of its documents. Below 1 it raises small sources.
EXPONENT = 0.5
#: Sources that would have fewer slots are pooled once there is a pool: whole slots would miss their shares.
LEAST_SLOTS = 10


def _sizes(docs: DataFrame, exponent: float) -> DataFrame:
    """One row per source with its documents (``m_count``) and weight (``m_power``)."""
    sizes = docs.groupBy(F.coalesce("source", F.lit("")).alias("m_source")).agg(F.count(F.lit(1)).alias("m_count"))
    return sizes.withColumn("m_power", F.pow("m_count", F.lit(float(exponent))))


def target_weights(docs: DataFrame, exponent: float = EXPONENT, named: int = 200) -> dict[str | None, int]:
    """Weights that sum to ``PERIOD``, in proportion to a power of each source's documents.

    Up to ``named`` sources all have their own weight. If there are more, the largest have,
    and all others share the weight of the key None, the sum of theirs.
    """
    sizes = _sizes(docs, exponent)
    largest = sizes.orderBy(F.desc("m_count"), "m_source").limit(named + 1).collect()
    power = {r["m_source"]: r["m_power"] for r in largest}
    if len(largest) > named:
        total = sizes.agg(F.sum("m_power")).first()[0]
        power = {r["m_source"]: r["m_power"] for r in largest[:named] if PERIOD * r["m_power"] >= LEAST_SLOTS * total}
        power[None] = total - sum(power.values())
    # Each has one slot at least. Beside a pool only the pool itself could have less.
    given = 0 if None in power else 1
    spare = PERIOD - given * len(power)
    exact = {k: spare * p / sum(power.values()) for k, p in power.items()}
    weights = {k: max(1, given + int(x)) for k, x in exact.items()}
    for k in sorted(exact, key=lambda k: int(exact[k]) - exact[k])[: PERIOD - sum(weights.values())]:
        weights[k] += 1
    return weights


def schedule(weights: dict[str | None, int]) -> list[tuple[str | None, int, int, int, int]]:
    """One period: each slot's source, its block within the period, release, deadline and slot."""
    period = sum(weights.values())
    releases = sorted(
        (j * period // w, -(-(j + 1) * period // w), i, source, j)
        for i, (source, w) in enumerate(weights.items())
        for j in range(w)
    )
    ready: list[tuple] = []
    slots, at = [], 0
    for slot in range(period):
        while at < period and releases[at][0] <= slot:
            release, deadline, i, source, j = releases[at]
            heapq.heappush(ready, (deadline, i, j, release, source))
            at += 1
        deadline, _, j, release, source = heapq.heappop(ready)
        slots.append((source, j, release, deadline, slot))
    return slots


def _numbered_pool(members: DataFrame, sizes: DataFrame) -> DataFrame:
    """Rows of the pool's sources with ``m_rank``, numbered so that each source keeps to its share."""
    sizes = sizes.join(members.select("m_source").distinct(), "m_source", "left_semi")
    last = sizes.agg(F.max(F.col("m_count") / F.col("m_power"))).first()[0] or 1.0
    phase = F.pmod(F.xxhash64("m_source"), F.lit(1 << 20)) / (1 << 20)
    timed = (
        number_within(members, "m_source", ["doc_id"], "m_turn")
        .join(sizes, "m_source")
        .withColumn("m_due", (F.col("m_turn") + phase) / F.col("m_power"))
    )
    numbered = number_within(timed, "m_pool", ["m_due", "m_source", "m_turn"], "m_rank", stretch_of(timed, F.col("m_due") / last))
    return numbered.drop("m_turn", "m_count", "m_power", "m_due")


def scheduled(
    docs: DataFrame, weights: dict[str | None, int], block_documents: int = BLOCK_DOCUMENTS, exponent: float = EXPONENT
) -> DataFrame:
    """All rows with ``block`` (of its source), ``release``, ``deadline``, ``slot`` and ``block_place``.

    Sources without an entry in ``weights`` share that of None, by the ``exponent`` of their documents.
    """
    if not weights:
        kinds = {"block": "long", "release": "long", "deadline": "long", "slot": "long", "block_place": "long"}
        return docs.withColumns({k: F.lit(None).cast(v) for k, v in kinds.items()})
    spark, period = docs.sparkSession, sum(weights.values())
    pools = {source: i for i, source in enumerate(weights)}
    names = spark.createDataFrame([(s, i) for s, i in pools.items() if s is not None], "m_name string, m_named int")
    plan = spark.createDataFrame(
        [(pools[s], j, r, d, t, weights[s]) for s, j, r, d, t in schedule(weights)],
        "m_pool int, m_turn long, m_release long, m_deadline long, m_slot long, m_weight long",
    )
    # Both small tables are bounded by the period.
    pooled = (
        docs.join(F.broadcast(names), F.coalesce("source", F.lit("")) == F.col("m_name"), "left")
        .withColumn("m_pool", F.coalesce("m_named", F.lit(pools.get(None, 0))))
        .drop("m_name", "m_named")
    )
    if None in weights:
        pool = F.col("m_pool") == pools[None]
        members = pooled.where(pool).withColumn("m_source", F.coalesce("source", F.lit("")))
        own = number_within(pooled.where(~pool), "m_pool", ["doc_id", "source"], "m_rank")
        ranked = own.unionByName(_numbered_pool(members, _sizes(docs, exponent)).drop("m_source"))
    else:
        ranked = number_within(pooled, "m_pool", ["doc_id", "source"], "m_rank")
    weight = F.get(F.array(*[F.lit(w).cast("long") for w in weights.values()]), F.col("m_pool"))
    block = F.expr(f"m_rank DIV {block_documents}")
    round_ = F.floor(F.col("block") / weight)
    return (
        ranked.withColumn("block", block)
        .withColumn("m_turn", F.col("block") % weight)
        .withColumn("m_round", round_)
        .join(F.broadcast(plan), ["m_pool", "m_turn"])
        .withColumn("release", F.col("m_round") * period + F.col("m_release"))
        .withColumn("deadline", F.col("m_round") * period + F.col("m_deadline"))
        .withColumn("slot", F.col("m_round") * period + F.col("m_slot"))
        .withColumn("block_place", F.col("m_rank") % block_documents)
        .select(*docs.columns, "block", "release", "deadline", "slot", "block_place")
    )


def with_positions(placed: DataFrame) -> DataFrame:
    """Add ``position``, from 0 without gaps, to rows of ``scheduled``."""
    filled = placed.groupBy("slot").agg(F.count(F.lit(1)).alias("n")).withColumn("m_round", F.floor(F.col("slot") / PERIOD))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    # One row per period of some hundred thousand documents, then one per slot within each period.
    rounds = filled.groupBy("m_round").agg(F.sum("n").alias("n"))
    before = rounds.select("m_round", F.coalesce(F.sum("n").over(earlier.orderBy("m_round")), F.lit(0)).alias("m_before"))
    starts = filled.join(before, "m_round").select(
        "slot",
        (F.col("m_before") + F.coalesce(F.sum("n").over(earlier.partitionBy("m_round").orderBy("slot")), F.lit(0))).alias("m_start"),
    )
    return placed.join(starts, "slot").withColumn("position", F.col("m_start") + F.col("block_place")).drop("m_start")


def in_mix_order(docs: DataFrame, weights: dict[str | None, int] | None = None) -> DataFrame:
    """All rows with ``place``, a whole number of their own that grows along the mix but may leave gaps."""
    placed = scheduled(docs, target_weights(docs) if weights is None else weights)
    place = F.col("slot") * BLOCK_DOCUMENTS + F.col("block_place")
    return placed.select(*docs.columns, place.alias("place"))


def mix_documents(docs: DataFrame, weights: dict[str | None, int] | None = None) -> DataFrame:
    """All documents in the order of the mix, with their columns as they were."""
    # The whole row travels as one column, so no name of its columns can clash.
    rows = docs.select("doc_id", "source", F.struct(*docs.columns).alias("row"))
    return in_mix_order(rows, weights).orderBy("place").select("row.*")
