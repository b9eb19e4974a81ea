"""Continuous ingestion of messages that may be loaded again, surviving restarts.

Each micro-batch is committed once to an append-only log (see ``batchlog``): a batch
replayed after a failure is skipped, so replays never duplicate rows. Now and then the log
is folded into a snapshot with one row per message. A reader takes the snapshot and
only those batches that came after it, so neither a batch nor a read goes through
the whole log. Old snapshots and batches stay until whoever runs the stream removes them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mercato.operators import checkout as co
from mercato.sources.sinks import newest_version
from mercato.sources.versions import latest_row
from mercato.streaming.batchlog import BATCH_COLUMN, commit_batch


@dataclass(frozen=True)
class MessageLog:
    """All loads of messages under ``path``. Of each message (``keys``), the load with the greatest ``version`` counts.

    The log is folded as soon as it holds ``fold_at`` times as many rows as the snapshot, so a row
    is written a bounded number of times on average, however long the stream runs.
    """

    path: str
    keys: tuple[str, ...]
    version: str
    fold_at: float = 0.25

    def start(self, stream: DataFrame, checkpoint_path: str, trigger: dict | None = None) -> StreamingQuery:
        """Commit every micro-batch of ``stream`` once."""

        def write(batch: DataFrame, batch_id: int) -> None:
            commit_batch(batch, f"{self.path}/batches", batch_id)
            self.fold(batch.sparkSession, batch_id)

        writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_path)
        return (writer.trigger(**trigger) if trigger else writer).start()

    def _parts(self, spark: SparkSession) -> tuple[DataFrame | None, DataFrame]:
        """The snapshot, if there is one, and the loads after it."""
        loads = spark.read.parquet(f"{self.path}/batches")
        newest = newest_version(spark, f"{self.path}/snapshots")
        if newest is None:
            return None, loads.drop(BATCH_COLUMN)
        last = int(newest.rsplit("-", 1)[1])
        return spark.read.parquet(newest), loads.where(F.col(BATCH_COLUMN) > last).drop(BATCH_COLUMN)

    def read(self, spark: SparkSession) -> DataFrame:
        """One row per message; exact copies collapse."""
        snapshot, loads = self._parts(spark)
        # The snapshot's rows are the latest of their messages, so all rows are compared in one go.
        rows = loads if snapshot is None else loads.unionByName(snapshot)
        return latest_row(rows, list(self.keys), [self.version])

    def fold(self, spark: SparkSession, batch_id: int) -> None:
        """Write a new snapshot up to this batch if enough has come in since the last one."""
        snapshot, loads = self._parts(spark)
        stored = 0 if snapshot is None else snapshot.count()  # both from the file footers
        if loads.count() > self.fold_at * stored:
            # A snapshot that a stopped run left incomplete is written over.
            self.read(spark).write.mode("overwrite").parquet(f"{self.path}/snapshots/upto-{batch_id:012d}")


def event_log(path: str) -> MessageLog:
    """For streams of ``web.conformed_calls``."""
    return MessageLog(path, ("event_source", "event_id"), "loaded_at")


EVENTS_TABLE_COLUMNS = ["event_source", "event_id", "event_type", "event_ts", "visitor_id", "user_id", "page_url", "loaded_at"]


def checkout_log(path: str) -> MessageLog:
    """For streams of ``checkout_stream``."""
    return MessageLog(path, ("id",), "uuid_ts")


def checkout_stream(tracks: DataFrame) -> DataFrame:
    """Track calls reduced to the columns checkout orders need."""
    return tracks.select(*co.ORDER_EVENT_COLUMNS)


ORDERS_TABLE_COLUMNS = ["order_id", "ordered_at", "total", "product_uid", "refund_amount", "refunded_at", "is_deleted", "is_paid_order"]


def current_checkout_orders(messages: DataFrame) -> DataFrame:
    """The checkout orders table over the messages received so far."""
    return co.orders_from_events(co.checkout_messages(messages)).select(*ORDERS_TABLE_COLUMNS)
