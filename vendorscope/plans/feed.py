"""Jobs over the feed of arriving purchase lines.

Stream jobs run with an ``availableNow`` trigger: they consume everything that
has arrived, checkpoint their progress in the feed store and stop; running
them again resumes after the last processed file.  Their result is the state
of the store afterwards.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from vendorscope.config import BEST_FIRST, ShortlistConfig
from vendorscope.plans.shortlist import as_sources
from vendorscope.sources.tables import Sources, load_feed, load_published
from vendorscope.streaming import feed as feed_ops
from vendorscope.streaming.landing import (
    FeedStore,
    bootstrap_history,
    read_history,
    read_landed,
    read_quarantine,
    start_landing,
)
from vendorscope.streaming.refresh import start_refresh_on_arrival
from vendorscope.streaming.running_totals import PAIR_PROFILE, SUPPLIER_ACTIVITY, current_totals, start_running_totals

# Clock of the last recompute once the whole feed has arrived.
FEED_AS_OF = dt.datetime(2025, 1, 4)


def _store(spark: SparkSession, src: Sources, store: "FeedStore | str | None") -> FeedStore:
    if isinstance(store, FeedStore):
        return store
    if isinstance(store, str):
        return FeedStore(store)
    return FeedStore.for_feed(spark, src.feed, src.purchases)


def _land(spark: SparkSession, src: Sources, store: FeedStore) -> None:
    start_landing(spark, src.feed, store).awaitTermination()


def ingest_feed(spark: SparkSession, data: "str | Sources", store: "FeedStore | str | None" = None) -> DataFrame:
    """Accepted arriving records, one per feed_seq, in the purchase-line schema."""
    src = as_sources(data)
    fs = _store(spark, src, store)
    _land(spark, src, fs)
    return read_landed(spark, fs)


def quarantine_feed(spark: SparkSession, data: "str | Sources", store: "FeedStore | str | None" = None) -> DataFrame:
    """Arriving records whose date texts cannot be read, with reason and raw texts."""
    src = as_sources(data)
    fs = _store(spark, src, store)
    _land(spark, src, fs)
    return read_quarantine(spark, fs)


def land_feed_batches(spark: SparkSession, data: "str | Sources", store: "FeedStore | str | None" = None) -> DataFrame:
    """The purchase history after landing every arrived batch exactly once."""
    src = as_sources(data)
    fs = _store(spark, src, store)
    bootstrap_history(spark, src.purchases, fs)
    _land(spark, src, fs)
    return read_history(spark, fs)


def refresh_on_arrival(
    spark: SparkSession,
    data: "str | Sources",
    config: ShortlistConfig = BEST_FIRST.replace(as_of=FEED_AS_OF),
    store: "FeedStore | str | None" = None,
    target: str | None = None,
) -> DataFrame:
    """Republish the score shortlist from the full history after each arrived batch."""
    src = as_sources(data)
    fs = _store(spark, src, store)
    out = target or src.published
    query = start_refresh_on_arrival(spark, src.feed, src.purchases, src.suppliers, out, fs, config)
    query.awaitTermination()
    return load_published(spark, out)


def _totals(spark: SparkSession, data: "str | Sources", store, spec) -> DataFrame:
    src = as_sources(data)
    fs = _store(spark, src, store)
    start_running_totals(spark, src.feed, fs, spec).awaitTermination()
    return current_totals(spark, src.purchases, fs, spec)


def stream_pair_profile(spark: SparkSession, data: "str | Sources", store: "FeedStore | str | None" = None) -> DataFrame:
    """Running per (unit, supplier, item) line counts, receipts, price sums and last issue."""
    return _totals(spark, data, store, PAIR_PROFILE)


def stream_supplier_activity(
    spark: SparkSession, data: "str | Sources", store: "FeedStore | str | None" = None
) -> DataFrame:
    """Running per (unit, supplier) line counts, ordered value, first order and last issue."""
    return _totals(spark, data, store, SUPPLIER_ACTIVITY)


def late_feed_lines(spark: SparkSession, data_dir: str, threshold_days: int = 30) -> DataFrame:
    """Accepted arriving lines whose delivery lies more than ``threshold_days`` in the past."""
    records = load_feed(spark, as_sources(data_dir).feed)
    good = feed_ops.accepted(feed_ops.parse_records(feed_ops.one_per_record(records)))
    return feed_ops.late_lines(good, threshold_days)


def feed_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery batch: records received, distinct, accepted and quarantined; arrival span."""
    return feed_ops.batch_summary(load_feed(spark, as_sources(data_dir).feed))
