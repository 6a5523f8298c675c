"""Running totals of the purchase history, kept as lines arrive.

Every landed delivery gets a small table of mergeable partial sums per key, written right
after it has landed; the purchase extract gets one too, on first use.  The current
totals combine these tables, so they count each landed record once however late it
arrives, and reading them scans no purchase lines.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vendorscope.config import ShortlistConfig
from vendorscope.functions.exact_sums import Tally
from vendorscope.operators.cleaning import filter_scope
from vendorscope.operators.features import pair_tally
from vendorscope.session import folder_names, path_exists
from vendorscope.sources.tables import load_purchases
from vendorscope.streaming.landing import DELIVERY, FeedStore, read_delivery, start_landing


@dataclasses.dataclass(frozen=True)
class RunningTotals:
    """A tally of the rows that have all ``required`` columns, and the columns that its totals are shown as.

    ``scope`` keeps the rows that count; by default all do.
    """

    name: str
    tally: Tally
    required: Sequence[str]
    shown: Sequence[str] = ("*",)
    scope: Callable[[DataFrame], DataFrame] = lambda lines: lines

    def partial(self, lines: DataFrame) -> DataFrame:
        required = " AND ".join(f"{column} IS NOT NULL" for column in self.required)
        return self.tally.partial(self.scope(lines).where(required))


PAIR_PROFILE = RunningTotals(
    "pair_profile",
    Tally(
        ("unit_id", "supplier_id", "item_id"),
        {"received": "receive_qty", "price": "base_price"},
        {"lines": ("count", "1"), "po_lines": ("count", "po_id"), "last_issue": ("max", "issue_date")},
    ),
    required=("unit_id", "supplier_id", "item_id"),
    shown=(
        "unit_id", "supplier_id", "item_id", "lines", "po_lines", "coalesce(received, 0D) AS received",
        "price AS price_sum", "price_n AS price_count", "last_issue",
    ),
)

SUPPLIER_ACTIVITY = RunningTotals(
    "supplier_activity",
    Tally(
        ("unit_id", "supplier_id"),
        {"ordered": "total_amount"},
        {"lines": ("count", "1"), "first_po": ("min", "po_date"), "last_issue": ("max", "issue_date")},
    ),
    required=("unit_id", "supplier_id"),
    shown=("unit_id", "supplier_id", "lines", "coalesce(ordered, 0D) AS ordered_value", "first_po", "last_issue"),
)


def feature_pairs(config: ShortlistConfig) -> RunningTotals:
    """What the supplier features of one scope need; lines without an item count for their supplier."""
    unit, item_type, org = config.unit_id, config.item_type_id, config.purchase_org_id
    return RunningTotals(
        f"feature_pairs_{unit}_{item_type}_{org}_{config.cost_unit}",
        pair_tally(config.cost_unit),
        required=("supplier_id",),
        scope=lambda lines: filter_scope(lines.where(F.col("unit_id") == unit), item_type, org),
    )


def add_delivery_totals(spark: SparkSession, store: FeedStore, kept: RunningTotals, delivery: str) -> None:
    """Write the partial totals of one landed delivery; doing it again replaces them."""
    target = f"{store.totals(kept.name)}/landed/{DELIVERY}={delivery}"
    kept.partial(read_delivery(spark, store, delivery)).write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).parquet(target)


def partial_totals(spark: SparkSession, purchases_source: str, store: FeedStore, kept: RunningTotals) -> DataFrame:
    """Merged partial rows of the purchase extract and every landed delivery.

    Deliveries that other jobs landed without totals are caught up on first; they show in the folder names.
    """
    base, landed = f"{store.totals(kept.name)}/base", f"{store.totals(kept.name)}/landed"
    if not path_exists(spark, f"{base}/_SUCCESS"):
        history = path_exists(spark, f"{store.history_base}/_SUCCESS")
        lines = load_purchases(spark, store.history_base if history else purchases_source, None)
        kept.partial(lines).write.mode("overwrite").parquet(base)
    have = {name for name in folder_names(spark, landed) if path_exists(spark, f"{landed}/{name}/_SUCCESS")}
    for name in sorted(set(folder_names(spark, store.history_landed)) - have):
        add_delivery_totals(spark, store, kept, name.removeprefix(f"{DELIVERY}="))
    parts = spark.read.parquet(base)
    if folder_names(spark, landed):
        parts = parts.unionByName(spark.read.schema(parts.schema).parquet(landed).select(*parts.columns))
    return kept.tally.merge(parts)


def start_running_totals(
    spark: SparkSession, feed_path: str, store: FeedStore, kept: RunningTotals, processing_time: str | None = None
) -> StreamingQuery:
    """Land arriving records in ``store`` and keep totals of them."""

    def summarize(session: SparkSession, delivery: str) -> None:
        add_delivery_totals(session, store, kept, delivery)

    return start_landing(spark, feed_path, store, on_landed=summarize, processing_time=processing_time)


def current_totals(spark: SparkSession, purchases_source: str, store: FeedStore, kept: RunningTotals) -> DataFrame:
    """Totals of the purchase extract and every landed delivery, combined."""
    return kept.tally.totals(partial_totals(spark, purchases_source, store, kept)).selectExpr(*kept.shown)
