"""Near-duplicate documents by ProbMinHash, banding and exact verification.

Documents are sets of five-word shingles; how often one occurs doesn't matter. Each
shingle sends arrivals of a Poisson process, all at the same rate; each arrival falls on a
random component of the signature, which keeps the first. A shingle stops as soon as its
next arrival is later than all components' firsts. Two signatures agree on a component
with the Jaccard similarity of the sets, which is also what verification measures.

Documents that agree on a whole band are compared. Within a band's bucket, the most
central document (the one with the most company over all bands) leads; others are
linked to the leader that their signatures resemble most, and lead themselves if they
resemble none. Map tasks do so with their own rows first, so a large group of copies
reaches the next step as a few leaders. A link stands if the exact Jaccard similarity
of the shingle sets reaches the threshold. Connected documents form a class.

Leaders only save work. Where a bucket still holds several classes, every document is then
compared with all those of the other classes, so a link between two followers counts too.
Such pairs are compared where they meet; only the classes that they join leave the task.

Equal texts are one document throughout. A pair of exactly the threshold's similarity
shares no band with a probability under 1e-5. Defined cases: a null text is never a
duplicate; texts without words are duplicates if they are equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.words import mix, plain, shingle_hashes, slices
from mercato.operators.components import connected_components

BANDS = 30
ROWS = 5
COMPONENTS = BANDS * ROWS
THRESHOLD = 0.8

#: Signatures that agree this much count as surely similar enough to need no leader of their own.
COVERED = 0.78
#: Signatures that agree less are not verified: 3.7 standard deviations below the threshold.
POSSIBLE = 0.68
#: Documents of a bucket that a task holds at once; the bucket's others pass by.
BLOCK = 2_000
#: Bytes of shingle sets and signatures that a task holds at once where shingles are compared.
BLOCK_BYTES = 1 << 22

_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_LOW = np.uint64(0xFFFFFFFF)


def signatures(keys: np.ndarray, weights: np.ndarray, texts: int) -> np.ndarray:
    """ProbMinHash signatures, one row of 32-bit element ids a text; all ones for a text without shingles."""
    text = (keys >> np.uint64(44)).astype(np.int64)
    element = mix(keys & np.uint64((1 << 44) - 1))
    identity = element & _LOW
    # Time of arrival in the high half and the element in the low half: one minimum finds both.
    firsts = np.full(texts * COMPONENTS, _EMPTY)
    time, alive, step = np.zeros(len(keys)), np.arange(len(keys)), 0
    while len(alive):
        step += 1
        drawn = mix(element[alive] + np.uint64(step * 0xD1B54A32D192ED03 % (1 << 64)))
        gap = -np.log(((drawn >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)) / weights[alive]
        time[alive] += gap
        component = (mix(drawn) % np.uint64(COMPONENTS)).astype(np.int64)
        packed = (time[alive].astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)) | identity[alive]
        np.minimum.at(firsts, text[alive] * COMPONENTS + component, packed)
        owners, back = np.unique(text[alive], return_inverse=True)
        latest = firsts.reshape(texts, COMPONENTS)[owners].max(axis=1)
        alive = alive[packed < latest[back]]
    return (firsts & _LOW).astype(np.uint32).reshape(texts, COMPONENTS)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = plain(batch["text"])
        for first, last in slices(texts):
            part = texts.slice(first, last - first)
            keys, _ = shingle_hashes(part)
            signed = signatures(keys, np.ones(len(keys)), len(part))
            some = np.zeros(len(part), bool)
            some[(keys >> np.uint64(44)).astype(np.int64)] = True
            bands = np.zeros((len(part), BANDS), np.uint64)
            for row in range(ROWS):
                bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + signed[:, row::ROWS] + np.uint64(1))
            bands = mix(bands + np.arange(BANDS, dtype=np.uint64))
            yield pa.RecordBatch.from_arrays(
                [
                    *[batch[c].slice(first, last - first) for c in ("doc_id", "digest", "check")],
                    pa.array([b.astype(np.int64) if s else [] for b, s in zip(bands, some, strict=True)], pa.list_(pa.int64())),
                    pa.array([s.astype(np.uint8).tobytes() for s in signed], pa.binary()),
                ],
                names=["doc_id", "digest", "check", "bands", "signature"],
            )


def _lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link each row to the leaders of its bucket; rows come by bucket, the most central first.

    Gives a row with ``other`` for each link, and one without for each leader.
    """
    bucket, ids, leaders, used = None, [], np.empty((8, COMPONENTS), np.uint8), 0
    for batch in batches:
        out: list[tuple] = []
        signed = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint8).reshape(-1, COMPONENTS)
        columns = (batch[c].to_pylist() for c in ("bucket", "id", "company"))
        for row, (key, own, company) in enumerate(zip(*columns, strict=True)):
            if key != bucket:
                bucket, ids, used = key, [], 0
            best = 0.0
            if used:
                alike = (leaders[:used] == signed[row]).mean(axis=1)
                for k in np.argsort(-alike, kind="stable")[:2]:
                    if alike[k] >= POSSIBLE:
                        out.append((key, own, company, None, ids[k]))
                best = alike.max()
            if best < COVERED:
                if used == len(leaders):
                    leaders = np.concatenate([leaders, np.empty_like(leaders)])
                leaders[used] = signed[row]
                ids.append(own)
                used += 1
                out.append((key, own, company, signed[row].tobytes(), None))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in out], kind) for i, kind in enumerate(kinds)],
            names=["bucket", "id", "company", "signature", "other"],
        )


_LED = "bucket long, id long, company long, signature binary, other long"


def meetings(signed: DataFrame) -> DataFrame:
    """One row (``bucket``, ``id``, ``n``) for each band that a document shares with any of the ``n`` in its bucket."""
    banded = signed.select("id", F.explode("bands").alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").checkpoint()
    return banded.join(shared, "bucket")


def leader_links(met: DataFrame, signed: DataFrame) -> DataFrame:
    """Distinct pairs (``a``, ``b``) of documents and their likely leaders, from ``meetings`` and signatures."""
    company = met.groupBy("id").agg(F.sum("n").alias("company"))
    rows = met.select("id", "bucket").join(company, "id").join(signed.select("id", "signature"), "id")
    by_bucket = ["bucket", F.desc("company"), "id"]
    local = rows.select("bucket", "id", "company", "signature").sortWithinPartitions(*by_bucket)
    local = local.mapInArrow(_lead, _LED).checkpoint()
    led = local.where("other IS NULL").drop("other").repartition("bucket").sortWithinPartitions(*by_bucket)
    links = local.where("other IS NOT NULL").select("id", "other").union(
        led.mapInArrow(_lead, _LED).where("other IS NOT NULL").select("id", "other")
    )
    return links.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()


def _grown(n: int, *arrays: np.ndarray) -> tuple[np.ndarray, ...]:
    """The arrays with room for more than ``n`` rows."""
    return arrays if n < len(arrays[0]) else tuple(np.concatenate([x, np.empty_like(x)]) for x in arrays)


def _accompanied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows that may be similar to one of another class in their cell; rows come by cell, those that stay first."""
    cell, used, out = None, 0, []
    ids, classes, held = np.empty(8, np.int64), np.empty(8, np.int64), np.empty((8, COMPONENTS), np.uint8)
    found = np.empty(8, bool)

    def finished() -> None:
        out.extend((cell[0], ids[k], classes[k]) for k in np.flatnonzero(found[:used]))

    def given() -> pa.RecordBatch:
        columns = [pa.array([r[i] for r in out], pa.int64()) for i in range(3)]
        out.clear()
        return pa.RecordBatch.from_arrays(columns, names=["bucket", "id", "class"])

    for batch in batches:
        signed = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint8).reshape(-1, COMPONENTS)
        columns = (batch[c].to_pylist() for c in ("bucket", "cell", "stays", "id", "class"))
        for row, (bucket, part, stays, own, known) in enumerate(zip(*columns, strict=True)):
            if (bucket, part) != cell:
                finished()
                cell, used = (bucket, part), 0
            others = np.flatnonzero(classes[:used] != known)
            likely = others[(held[others] == signed[row]).mean(axis=1) >= POSSIBLE] if len(others) else others
            found[likely] = True
            if stays:
                ids, classes, held, found = _grown(used, ids, classes, held, found)
                ids[used], classes[used], held[used], found[used] = own, known, signed[row], len(likely) > 0
                used += 1
            elif len(likely):
                out.append((bucket, own, known))
        yield given()
    finished()
    yield given()


def _alike(x: np.ndarray, y: np.ndarray) -> bool:
    both = len(np.intersect1d(x, y, assume_unique=True))
    return both >= THRESHOLD * (len(x) + len(y) - both)


def _connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each class that a cell joins to others, linked to the least of them; rows come as for ``_accompanied``."""
    cell, used, sets, now = None, 0, [], {}
    classes, held = np.empty(8, np.int64), np.empty((8, COMPONENTS), np.uint8)
    marks = np.zeros(1 << 20, np.uint8)

    def given(links: list[tuple[int, int]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in links], pa.int64()) for i in (0, 1)], names=["a", "b"])

    for batch in batches:
        links: list[tuple[int, int]] = []
        signed = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint8).reshape(-1, COMPONENTS)
        columns = (batch[c].to_pylist() for c in ("bucket", "cell", "stays", "class", "shingles"))
        for row, (bucket, part, stays, known, packed) in enumerate(zip(*columns, strict=True)):
            if (bucket, part) != cell:
                links.extend(now.items())
                cell, used, sets, now = (bucket, part), 0, [], {}
            known, shingles = now.get(known, known), np.frombuffer(packed, np.uint32)
            others = np.flatnonzero(classes[:used] != known)
            likely = others[(held[others] == signed[row]).mean(axis=1) >= POSSIBLE] if len(others) else others
            if len(likely):
                # Shingles with equal low bits are at least as many as equal shingles, and quicker to count.
                low = shingles & np.uint32(len(marks) - 1)
                marks[low] = 1
                sizes = np.array([len(sets[k]) for k in likely])
                hits = marks[np.concatenate([sets[k] for k in likely]) & np.uint32(len(marks) - 1)]
                most = np.add.reduceat(hits, np.cumsum(sizes) - sizes, dtype=np.int64)
                marks[low] = 0
                likely = likely[most >= THRESHOLD * (sizes + len(shingles) - most)]
            for k in likely:
                if classes[k] != known and _alike(sets[k], shingles):
                    known, old = sorted((known, int(classes[k])))
                    classes[:used][classes[:used] == old] = known
                    now = {c: known if to == old else to for c, to in now.items()} | {old: known}
            if stays:
                classes, held = _grown(used, classes, held)
                classes[used], held[used] = known, signed[row]
                sets.append(shingles)
                used += 1
        yield given(links)
    yield given(list(now.items()))


def _in_cells(rows: DataFrame) -> DataFrame:
    """The rows of each ``bucket``, dealt to as many cells as its ``blocks``.

    Each cell keeps one block of the bucket's documents, and compares them with each other and
    with the documents of all earlier blocks.
    """
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    dealt = dealt.withColumn("cell", F.explode(F.sequence("block", F.col("blocks") - 1)))
    return dealt.select("bucket", "cell", (F.col("block") == F.col("cell")).alias("stays"), "id", "class")


def _by_cell(rows: DataFrame) -> DataFrame:
    return rows.repartition("bucket", "cell").sortWithinPartitions("bucket", "cell", F.desc("stays"))


def links_across(docs: DataFrame, met: DataFrame, signed: DataFrame, roots: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) between the classes of similar documents that share a band and differ in their ``root``.

    A document without a root is a class of its own. The links connect whatever all pairs would
    connect, but each cell gives fewer than it has documents. Signatures tell first which
    documents need a comparison of their shingles at all.
    """
    placed = met.join(roots, "id", "left").select("bucket", "id", "n", F.coalesce("root", "id").alias("class"))
    mixed = placed.groupBy("bucket").agg(F.min("class").alias("least"), F.max("class").alias("most")).where("least != most")
    several = placed.join(mixed.select("bucket"), "bucket").withColumn("blocks", F.ceil(F.col("n") / BLOCK))
    signature = signed.select("id", "signature")
    asked = _by_cell(_in_cells(several).join(signature, "id")).mapInArrow(_accompanied, "bucket long, id long, class long")
    asked = asked.distinct().checkpoint()
    sets = shingle_sets(docs, asked.select("id").distinct())
    sizes = asked.join(sets.select("id", F.length("shingles").alias("size")), "id").groupBy("bucket")
    blocks = sizes.agg(F.ceil(F.sum(F.col("size") + COMPONENTS) / BLOCK_BYTES).alias("blocks"))
    rows = _in_cells(asked.join(blocks, "bucket")).join(signature, "id").join(sets, "id")
    return _by_cell(rows).mapInArrow(_connect, "a long, b long").distinct()


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = plain(batch["text"])
        for first, last in slices(texts):
            part = texts.slice(first, last - first)
            keys, _ = shingle_hashes(part)
            ends = np.searchsorted(keys, np.arange(1, len(part) + 1, dtype=np.uint64) << np.uint64(44))
            low = (keys & _LOW).astype(np.uint32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["id"].slice(first, last - first),
                    pa.array([np.unique(x).tobytes() for x in np.split(low, ends[:-1])], pa.binary()),
                ],
                names=["id", "shingles"],
            )


def shingle_sets(docs: DataFrame, asked: DataFrame) -> DataFrame:
    """``shingles``, the packed hashes of a document's shingles, for each ``id`` that is asked for."""
    texts = docs.select(F.col("doc_id").alias("id"), "text").join(asked, "id", "left_semi")
    return texts.mapInArrow(_shingle_sets, "id long, shingles binary").checkpoint()


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = ([np.frombuffer(v.as_buffer(), np.uint32) for v in batch[c]] for c in ("shingles_a", "shingles_b"))
        keep = [_alike(x, y) for x, y in zip(*sets, strict=True)]
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def verified_links(docs: DataFrame, links: DataFrame) -> DataFrame:
    """The links whose documents' shingle sets have the threshold's Jaccard similarity."""
    sets = shingle_sets(docs, links.select(F.col("a").alias("id")).union(links.select("b")).distinct())
    side = lambda c: sets.select(F.col("id").alias(c), F.col("shingles").alias(f"shingles_{c}"))
    return links.join(side("a"), "a").join(side("b"), "b").mapInArrow(_similar, "a long, b long")


def _joined(roots: DataFrame, links: DataFrame) -> DataFrame:
    """``roots`` with the classes made one that further links connect. Documents without a class join under their own id."""
    side = lambda c: roots.select(F.col("id").alias(c), F.col("root").alias(f"root_{c}"))
    ends = links.join(side("a"), "a", "left").join(side("b"), "b", "left")
    tops = connected_components(ends.select(F.coalesce("root_a", "a").alias("a"), F.coalesce("root_b", "b").alias("b")))
    tops = tops.select(F.col("id").alias("root"), F.col("root").alias("top")).checkpoint()
    alone = tops.join(roots, "root", "left_anti").select(F.col("root").alias("id"), "root")
    return roots.union(alone).join(tops, "root", "left").select("id", F.coalesce("top", "root").alias("root")).checkpoint()


def _classes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``digest`` and ``check`` of the text, and ``class_id`` for each row with a text."""
    texts = docs.select(
        "doc_id", "text", F.xxhash64("text").alias("digest"), F.hash("text").alias("check")
    ).where("text IS NOT NULL")
    signed = texts.mapInArrow(
        _sign, "doc_id long, digest long, check int, bands array<long>, signature binary"
    ).checkpoint()
    copies = (
        signed.groupBy("digest", "check")
        .agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands"), F.first("signature").alias("signature"))
        .checkpoint()
    )
    met = meetings(copies).checkpoint()
    led = leader_links(met, copies).checkpoint()
    roots = connected_components(verified_links(docs, led))
    more = links_across(docs, met, copies, roots).checkpoint()
    if not more.isEmpty():
        roots = _joined(roots, more)
    classes = roots.join(roots.groupBy("root").agg(F.min("id").alias("class_id")), "root").select("id", "class_id")
    named = (
        copies.select("digest", "check", "id")
        .join(classes, "id", "left")
        .select("digest", "check", F.coalesce("class_id", "id").alias("class_id"))
        .checkpoint()
    )
    return signed.select("doc_id", "digest", "check").join(named, ["digest", "check"])


def duplicate_classes(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id`` and ``class_id``, the least ``doc_id`` of its near-duplicates.

    Ids should be unique and not null; ``drop_near_duplicates`` needs neither.
    """
    known = _classes(docs).select("doc_id", "class_id")
    return known.union(docs.where("text IS NULL").select("doc_id", F.col("doc_id").alias("class_id")))


def _with_own_ids(docs: DataFrame) -> DataFrame:
    """``row``, which holds all columns, ``text``, its hashes and ``doc_id``, unique for each different text.

    Texts without an id, or with one that another text has too, get one from their content, above all usual ids.
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text", F.xxhash64("text").alias("digest"), F.hash("text").alias("check"))
    named = F.col("row.doc_id").cast("long")
    spread = rows.groupBy(named.alias("taken")).agg(F.min("digest").alias("least"), F.max("digest").alias("most"))
    taken = spread.where("least != most AND taken IS NOT NULL").select("taken").checkpoint()
    if not taken.isEmpty():
        rows = rows.join(taken, named == F.col("taken"), "left")
        named = F.when(F.col("taken").isNull(), named)
    unusual = F.col("digest").bitwiseAND((1 << 62) - 1).bitwiseOR(1 << 62)
    return rows.select("row", "text", "digest", "check", F.coalesce(named, unusual).alias("doc_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each class, the one with the least id, and all documents without a text.

    A repeated row stays once. Documents without an id of their own count as the last of their class.
    """
    unusual = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1 OR doc_id IS NULL")
    if unusual.isEmpty():  # ids alone tell the documents apart, which spares the joins by text
        kept = duplicate_classes(docs).where("doc_id = class_id").select("doc_id")
        return docs.join(kept, "doc_id", "left_semi")
    rows, key = _with_own_ids(docs), ["doc_id", "digest", "check"]
    classes = _classes(rows).where("doc_id = class_id").groupBy(*key).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    found, repeated = rows.where("text IS NOT NULL").join(classes, key, "left_semi"), classes.where("n > 1")
    if not repeated.isEmpty():
        once = found.join(repeated, key, "left_semi").groupBy(*key).agg(F.first("row").alias("row"))
        found = found.join(repeated, key, "left_anti").select("row").union(once.select("row"))
    return found.select("row.*").union(docs.where("text IS NULL"))
