"""Keep the published shortlist current as purchase-line batches arrive.

Scores cannot be patched line by line: one new line moves its supplier's total for every
item, ages and recencies move with the clock, and ranks are global within an item.  But all
of them follow from exact sums and counts per pair.  Each landed delivery adds the partial
sums of its lines in the shortlist's scope, and a refresh rebuilds the shortlist from these
pair rows without reading purchase lines.  The result depends only on which records have
landed, not on how they were grouped into batches.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vendorscope.config import ShortlistConfig
from vendorscope.operators.features import UNIT_SUPPLIER, features_of_pairs
from vendorscope.operators.scoring import composite_score
from vendorscope.sources.sinks import replace_table
from vendorscope.sources.tables import load_suppliers
from vendorscope.streaming.landing import FeedStore, bootstrap_history, start_landing
from vendorscope.streaming.running_totals import add_delivery_totals, feature_pairs, partial_totals


def republish(
    spark: SparkSession,
    store: FeedStore,
    purchases_source: str,
    suppliers_source: str,
    target: str,
    config: ShortlistConfig,
) -> None:
    """Score shortlist over the history's pair sums, replacing the published table."""
    from vendorscope.plans.shortlist import shortlist_from_scores

    totals = partial_totals(spark, purchases_source, store, feature_pairs(config))
    frequency = totals.groupBy(*UNIT_SUPPLIER).agg(F.sum("po_lines").alias("total_sup_freq"))
    suppliers = load_suppliers(spark, suppliers_source, config.unit_id)
    features = features_of_pairs(totals.where(F.col("item_id").isNotNull()), frequency, suppliers, config.as_of)
    scored = composite_score(features, method=config.rank_method)
    replace_table(shortlist_from_scores(scored, config), target)


def start_refresh_on_arrival(
    spark: SparkSession,
    feed_path: str,
    purchases_source: str,
    suppliers_source: str,
    target: str,
    store: FeedStore,
    config: ShortlistConfig,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Land each arriving micro-batch, then republish the shortlist."""
    bootstrap_history(spark, purchases_source, store)

    def refresh(session: SparkSession, delivery: str) -> None:
        add_delivery_totals(session, store, feature_pairs(config), delivery)
        republish(session, store, purchases_source, suppliers_source, target, config)

    return start_landing(
        spark,
        feed_path,
        store,
        on_landed=refresh,
        max_files_per_trigger=max_files_per_trigger,
        processing_time=processing_time,
        query_name="refresh",
    )
