"""Exactly-once landing of arriving purchase lines into the purchase history.

Layout of a feed store (all under one root on shared storage)::

    history/base/                            the purchase extract the history starts from
    history/landed/delivery=D/batch_id=N/    accepted records that micro-batch D brought
    quarantine/delivery=D/batch_id=N/        rejected records that micro-batch D brought
    totals/<name>/                           running totals, of the extract and by micro-batch
    _checkpoints/<query>/                    stream progress

A micro-batch writes only its own ``delivery`` folder and leaves out records that
other deliveries have landed before.  To find those it reads just the partitions
of the delivery batches that it holds.  After a failure the stream repeats the
micro-batch, which writes the same folder anew; what landed earlier is never
rewritten, so nothing is added twice and nothing is lost.
"""

from __future__ import annotations

import dataclasses
import hashlib
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from vendorscope.session import folder_names, path_exists, workspace_path
from vendorscope.sources.schemas import FEED_SCHEMA, PURCHASE_LINE_COLUMNS, PURCHASE_LINE_SCHEMA
from vendorscope.sources.tables import load_purchases
from vendorscope.streaming.feed import (
    ACCEPTED_COLUMNS,
    FEED_KEY,
    QUARANTINE_COLUMNS,
    accepted,
    feed_stream,
    one_per_record,
    parse_records,
    rejected,
)

DELIVERY = "delivery"
HISTORY_COLUMNS = (*PURCHASE_LINE_COLUMNS, "feed_seq", "batch_id")


@dataclasses.dataclass(frozen=True)
class FeedStore:
    root: str

    @property
    def history_base(self) -> str:
        return f"{self.root}/history/base"

    @property
    def history_landed(self) -> str:
        return f"{self.root}/history/landed"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    def checkpoint(self, query: str) -> str:
        return f"{self.root}/_checkpoints/{query}"

    def totals(self, name: str) -> str:
        return f"{self.root}/totals/{name}"

    @classmethod
    def for_feed(cls, spark: SparkSession, feed_path: str, purchases_source: object = "") -> "FeedStore":
        """The store of one feed and the extract it adds to, under the session's shared workspace."""
        digest = hashlib.md5(f"{feed_path}\n{purchases_source}".encode()).hexdigest()[:16]
        return cls(workspace_path(spark, "feeds", digest))


def stream_location(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """(folder, file glob) to stream ``path``: a folder as is, a file via its folder."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return hpath.getParent().toString(), hpath.getName()
    return path, None


def _read_landed(spark: SparkSession, table: str, columns: Sequence[str]) -> DataFrame:
    """All records of a landed table; the declared schema also covers deliveries without any."""
    schema = _schema(columns)
    if not path_exists(spark, table):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table).select(*columns)


def add_delivery(new: DataFrame, table: str, columns: Sequence[str], delivery: str) -> None:
    """Write the records of ``new`` that no other delivery has landed as ``delivery``, replacing an unfinished attempt."""
    spark, fresh = new.sparkSession, new.select(*columns)
    if set(folder_names(spark, table)) - {f"{DELIVERY}={delivery}"}:
        batches = [row["batch_id"] for row in new.select("batch_id").distinct().collect()]
        landed = _read_landed(spark, table, (*columns, DELIVERY))
        known = landed.where(F.col("batch_id").isin(batches) & (F.col(DELIVERY) != delivery)).select(FEED_KEY)
        fresh = fresh.join(known, FEED_KEY, "left_anti").select(*columns)
    # One file per delivery batch, more only where a batch is large.
    fresh.hint("rebalance", "batch_id").write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        "batch_id"
    ).parquet(f"{table}/{DELIVERY}={delivery}")


def land_records(records: DataFrame, store: FeedStore, delivery: str | None = None) -> None:
    """Land raw feed records: accepted to history, rejected to quarantine.

    Repeating a ``delivery`` replaces what it landed; without a name it is a new one.
    """
    delivery = delivery or uuid.uuid4().hex
    parsed = parse_records(one_per_record(records)).persist()
    try:
        add_delivery(accepted(parsed), store.history_landed, ACCEPTED_COLUMNS, delivery)
        add_delivery(rejected(parsed), store.quarantine, QUARANTINE_COLUMNS, delivery)
    finally:
        parsed.unpersist()


def bootstrap_history(spark: SparkSession, purchases_source: str, store: FeedStore) -> None:
    """Start the history from the purchase extract, once; later calls keep it."""
    if path_exists(spark, f"{store.history_base}/_SUCCESS"):
        return
    base = load_purchases(spark, purchases_source, None).withColumns(
        {"feed_seq": F.lit(None).cast("long"), "batch_id": F.lit(None).cast("long")}
    )
    base.write.mode("overwrite").parquet(store.history_base)


def read_landed(spark: SparkSession, store: FeedStore) -> DataFrame:
    """Accepted feed records, one per feed_seq, in the accepted-record schema."""
    return _read_landed(spark, store.history_landed, ACCEPTED_COLUMNS)


def read_delivery(spark: SparkSession, store: FeedStore, delivery: str) -> DataFrame:
    """Accepted feed records that one delivery landed."""
    return _read_landed(spark, f"{store.history_landed}/{DELIVERY}={delivery}", ACCEPTED_COLUMNS)


def read_quarantine(spark: SparkSession, store: FeedStore) -> DataFrame:
    return _read_landed(spark, store.quarantine, QUARANTINE_COLUMNS)


def read_history(spark: SparkSession, store: FeedStore) -> DataFrame:
    """The purchase history: base extract plus every landed record."""
    base = spark.read.parquet(store.history_base).select(*HISTORY_COLUMNS)
    return base.unionByName(read_landed(spark, store).select(*HISTORY_COLUMNS))


def _schema(columns: Sequence[str]) -> T.StructType:
    """Types of the named feed, purchase-line, quarantine or partition columns."""
    known = {f.name: f for f in PURCHASE_LINE_SCHEMA.fields}
    known.update({f.name: f for f in FEED_SCHEMA.fields if f.name in ("feed_seq", "batch_id", "arrived_at")})
    texts = ("reason", "po_date_text", "issue_date_text", DELIVERY)
    known.update({name: T.StructField(name, T.StringType()) for name in texts})
    return T.StructType([known[c] for c in columns])


def start_landing(
    spark: SparkSession,
    feed_path: str,
    store: FeedStore,
    on_landed: Callable[[SparkSession, str], None] | None = None,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
    query_name: str = "landing",
) -> StreamingQuery:
    """Stream ``feed_path`` into ``store``; ``on_landed`` gets the name of each landed delivery.

    Without ``processing_time`` the query consumes what is available and stops
    (``availableNow``); with it the query keeps polling at that interval.
    """
    folder, glob = stream_location(spark, feed_path)
    stream = feed_stream(spark, folder, glob, max_files_per_trigger)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        delivery = f"{query_name}-{epoch_id:09d}"
        land_records(batch, store, delivery)
        if on_landed is not None:
            on_landed(batch.sparkSession, delivery)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", store.checkpoint(query_name))
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()
