"""Documents packed into training sequences of fixed length.

A document becomes its token ids and an end id. Only documents longer than a sequence
are cut. The pieces are packed by best fit, longest first, which needs only to know how
many pieces of each length there are: the plan is made from that histogram, with runs of
equal sequences as single entries. Each piece then takes the planned slot of its rank
among the pieces of its length. The plan's size depends on the sequence length, not on
the number of documents.

Documents may come in an order, such as that of a source mix. Each kind of sequence in the
plan is then spread evenly over the corpus, and the pieces of each length take their slots in
order. So the pieces of a sequence come from about the same part of the order, and sequences
are numbered by the earliest document they hold.

Defined cases: a null text is an empty one, which has the end id alone. Repeated rows
are packed as often as they occur.
"""

from __future__ import annotations

import unicodedata
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mercato.llm.numbering import number_within, stretch_of
from mercato.llm.words import plain

END = b"\0\0\0\0"
#: Words that a worker remembers; about 200 bytes each.
REMEMBERED = 1_000_000

#: How byte-level tokenizers write the 256 bytes: printable ones as themselves, the others from U+0100 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_HIDDEN = [b for b in range(256) if b not in _PRINTABLE]
BYTE_CHARS = {b: chr(b) for b in _PRINTABLE} | {b: chr(256 + i) for i, b in enumerate(_HIDDEN)}


class WordIds(dict):
    """Token ids of words, as little-endian 32-bit integers, computed on first use.

    Only for tokenizers that drop white space, so that a text's ids are its words' ids in turn.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        # A plain word may go to the model directly if that gives what the whole tokenizer gives.
        self.direct = all(self._letters(w) == self._encoded(w) for w in ("word", "Größe", "ÉTÉ", "ñandú"))

    def _encoded(self, word: str) -> bytes:
        return _packed(self.tokenizer.encode(word, add_special_tokens=False).ids)

    def _letters(self, word: str) -> bytes:
        low = unicodedata.normalize("NFC", word).lower()
        return _packed([t.id for t in self.tokenizer.model.tokenize(low.encode().decode("latin-1").translate(BYTE_CHARS))])

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        text = word.decode()
        letters = text.rstrip(".,!?;:#$%&*|")
        if self.direct and letters.isalpha() and max(letters) < "İ":
            ids = self._letters(letters) if letters == text else self[letters.encode()] + self[text[len(letters) :].encode()]
        else:
            ids = self._encoded(text)
        self[word] = ids
        return ids


def _packed(ids: list[int]) -> bytes:
    return b"".join(i.to_bytes(4, "little") for i in ids)


_encoders: dict[int, Callable[[str], bytes]] = {}


def _encoder(definition: str) -> Callable[[str], bytes]:
    """Text to ids; kept between a worker's tasks."""
    key = zlib.crc32(definition.encode())
    if key not in _encoders:
        tokenizer = Tokenizer.from_str(definition)
        words = WordIds(tokenizer)
        sample = " Some words,  with\nwhite\tspace 12 "
        if words._encoded(sample) == b"".join(words._encoded(w) for w in sample.split()):
            # bytes.split() splits at ASCII white space only; rarer space stays within a word, for the tokenizer to drop.
            _encoders[key] = lambda text: b"".join(map(words.__getitem__, text.encode().split()))
        else:
            _encoders[key] = words._encoded
    return _encoders[key]


def tokenized_pieces(docs: DataFrame, definition: str, capacity: int, keep_ids: bool, order: str | None = None) -> DataFrame:
    """One row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and, if asked for, ``ids``.

    ``definition`` is the tokenizer's JSON text. ``ids`` holds little-endian 32-bit integers.
    With ``order``, a column of the documents, its value comes as ``place``.
    """
    shared: Broadcast[str] = docs.sparkSession.sparkContext.broadcast(definition)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(shared.value)
        for batch in batches:
            rows: list[tuple] = []
            columns = (batch[c].to_pylist() for c in ("doc_id", "place"))
            for doc, place, text in zip(*columns, plain(batch["text"]), strict=True):
                ids = encode(text.as_py()) + END
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc, piece, at // 4, len(part) // 4, zlib.crc32(part), part if keep_ids else None, place))
            kinds = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64(), "ids": pa.binary(), "place": pa.int64()}
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds.values())], names=list(kinds)
            )

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary, place long"
    place = F.lit(None) if order is None else F.col(order)
    pieces = docs.select(F.col("doc_id").cast("long"), "text", place.cast("long").alias("place")).mapInArrow(cut, schema)
    return pieces.drop(*[] if keep_ids else ["ids"], *["place"] if order is None else [])


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Slots for all pieces: length, first and last rank, pieces a sequence, first sequence and offset there.

    The pieces of ranks first to last fill equal sequences in turn. Best fit, longest
    first: each piece goes where it leaves the least room.
    """
    # Sequences with equal room and equal content are one entry: their number and (length, pieces, offset) parts.
    by_room: defaultdict[int, list[tuple[int, tuple]]] = defaultdict(list)
    rooms: list[int] = []

    def put(room: int, count: int, parts: tuple) -> None:
        if not by_room[room]:
            insort(rooms, room)
        by_room[room].append((count, parts))

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            k = bisect_left(rooms, length)
            if k == len(rooms):
                count, parts, room = left, (), capacity  # new sequences, as many as could be needed
            else:
                room = rooms[k]
                count, parts = by_room[room].pop()
                if not by_room[room]:
                    rooms.pop(k)
            each = min(room // length, left)
            filled = min(count, left // each)
            left -= filled * each
            put(room - each * length, filled, (*parts, (length, each, capacity - room)))
            if parts and count > filled:
                put(room, count - filled, parts)
    slots, first, ranks = [], 0, defaultdict(int)
    for entries in by_room.values():
        for count, parts in entries:
            for length, each, offset in parts:
                slots.append((length, ranks[length], ranks[length] + count * each - 1, each, first, offset))
                ranks[length] += count * each
            first += count
    return slots


def _planned(ranked: DataFrame, plan: DataFrame) -> DataFrame:
    """Rows of ``length`` and ``rank`` with ``sequence_id``, ``offset`` and ``share``, the sequence's place among its kind."""
    place = F.col("rank") - F.col("first_rank")
    # The plan is bounded by the sequence length, so every task can hold it.
    return (
        ranked.join(F.broadcast(plan), "length")
        .where("rank BETWEEN first_rank AND last_rank")
        .withColumn("sequence_id", (F.col("first_sequence") + F.floor(place / F.col("each"))).cast("long"))
        .withColumn("offset", (F.col("part_offset") + place % F.col("each") * F.col("length")).cast("long"))
        .withColumn("share", (F.floor(place / F.col("each")) + 0.5) * F.col("each") / (F.col("last_rank") - F.col("first_rank") + 1))
        .select(*ranked.columns, "sequence_id", "offset", "share")
    )


def _planned_in_order(pieces: DataFrame, plan: DataFrame, last: int) -> DataFrame:
    """``sequence_id`` and ``offset`` for each ``place`` and ``piece``; ``last`` is the greatest place."""
    along = lambda c: stretch_of(pieces, F.col(c) / (last + 1))
    keys = pieces.select("length", "place", "piece")
    ranked = number_within(keys, "length", ["place", "piece"], "rank", along("place")).checkpoint()
    slots = _planned(ranked.select("length", "rank"), plan).drop("rank")
    spread = number_within(slots, "length", ["share", "sequence_id", "offset"], "rank", stretch_of(pieces, F.col("share")))
    filled = ranked.join(spread.drop("share"), ["length", "rank"]).drop("length", "rank").checkpoint()
    earliest = filled.groupBy("sequence_id").agg(F.min(F.struct("place", "piece")).alias("held"))
    earliest = earliest.select("sequence_id", "held.*", F.lit(0).alias("corpus"))
    numbers = number_within(earliest, "corpus", ["place", "piece"], "number", along("place")).select("sequence_id", "number")
    return filled.join(numbers, "sequence_id").select("place", "piece", F.col("number").alias("sequence_id"), "offset")


def pack_documents(
    docs: DataFrame, definition: str, capacity: int = 2048, keep_ids: bool = False, order: str | None = None
) -> DataFrame:
    """The pieces of ``tokenized_pieces`` with ``sequence_id`` and ``offset``, their place in the packed sequences.

    ``order`` names a column with a different whole number from 0 for each row, which the sequences follow.
    """
    spark = docs.sparkSession
    pieces = tokenized_pieces(docs, definition, capacity, keep_ids, order).checkpoint()
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = spark.createDataFrame(
        plan_sequences(histogram, capacity),
        "length long, first_rank long, last_rank long, each long, first_sequence long, part_offset long",
    )
    if order is None:
        ranked = number_within(pieces, "length", ["doc_id", "piece", "ids_crc32"], "rank")
        return _planned(ranked, plan).select(*pieces.columns, "sequence_id", "offset")
    last = pieces.agg(F.max("place")).first()[0] or 0
    return pieces.join(_planned_in_order(pieces, plan, last), ["place", "piece"]).select(
        *[c for c in pieces.columns if c != "place"], "sequence_id", "offset"
    )
