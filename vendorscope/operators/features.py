"""The nine supplier features per (unit, supplier, item).

Plan shape, chosen for skew and scale:

1. The pair statistics are one exact tally of the scoped lines keyed by
   (unit, supplier, item).  Partial aggregation combines a hot supplier's
   lines map-side before the shuffle; a second, small one unites the scales.
2. Supplier order totals are a second aggregation of the same scoped lines
   that reads only the six integer columns it needs (a few percent of the
   table's bytes) and also combines map-side.  The alternatives cost more at
   scale: a window over each supplier's pairs puts a supplier that sells most
   items into a single task, and materializing the pair table writes and
   re-reads it.
3. Totals meet the de-duplicated master at supplier grain, and that table
   joins the pair rows on (unit, supplier).  AQE broadcasts it when its
   measured size is small; otherwise the sort-merge join splits the
   partitions of a supplier with very many items across tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendorscope.config import FEATURES
from vendorscope.functions.exact_sums import Tally, mean_cents, round_cents
from vendorscope.functions.time import age_in_months, recency_days, timestamp_literal
from vendorscope.operators.cleaning import clean_suppliers

UNIT_PAIR = ("unit_id", "supplier_id", "item_id")
UNIT_SUPPLIER = ("unit_id", "supplier_id")


def line_cost(price: str, qty: str, unit: int = 100_000) -> str:
    """SQL for a line's received value in ``unit``s, to two decimals."""
    return f"rint({price} * {qty} / {float(unit)!r}D * 100D) / 100D"


def pair_tally(cost_unit: int = 100_000, keys: tuple[str, ...] = UNIT_PAIR) -> Tally:
    """The sums and counts of purchase lines that the features need.

    Lines without an item form a null-item group, which only counts toward the
    supplier's total order lines.
    """
    return Tally(
        keys,
        sums={
            "price": "base_price",
            "received": "receive_qty",
            "lead": "lead_days",
            "deviance": "order_qty - receive_qty",
            "cost": line_cost("base_price", "receive_qty", cost_unit),
        },
        others={"po_lines": ("count", "po_id"), "last_issue": ("max", "issue_date")},
    )


def supplier_frequency(lines: DataFrame) -> DataFrame:
    """Order lines per (unit, supplier), lines without an item included."""
    return (
        lines.where(F.col("supplier_id").isNotNull())
        .groupBy(*UNIT_SUPPLIER)
        .agg(F.count("po_id").alias("total_sup_freq"))
    )


def build_features(
    lines: DataFrame,
    suppliers: DataFrame,
    as_of: dt.datetime,
    cost_unit: int = 100_000,
) -> DataFrame:
    """Features of every (unit, supplier, item) with both ids non-null.

    ``lines`` are already scoped; ``suppliers`` is the raw master of the same
    unit(s).  Pairs whose supplier has no master row in the unit are dropped.
    Means ignore nulls and are null when empty; sums of nothing are 0.
    """
    pairs = pair_tally(cost_unit).partial(lines.where(F.col("supplier_id").isNotNull() & F.col("item_id").isNotNull()))
    return features_of_pairs(pairs, supplier_frequency(lines), suppliers, as_of)


def features_of_pairs(
    pairs: DataFrame,
    frequency: DataFrame,
    suppliers: DataFrame,
    as_of: "dt.datetime | Column",
    by: tuple[str, ...] = (),
) -> DataFrame:
    """The features from partial rows of :func:`pair_tally` and the suppliers' order lines.

    With ``by``, both tables hold several cases told apart by these columns, on which ``as_of`` may depend.
    """
    master = clean_suppliers(suppliers).select(*UNIT_SUPPLIER, "registration_date")
    supplier_side = master.join(frequency, list(UNIT_SUPPLIER), "inner")
    clock = timestamp_literal(as_of) if isinstance(as_of, dt.datetime) else as_of
    return (
        pair_tally(keys=(*by, *UNIT_PAIR)).totals(pairs)
        .join(supplier_side, [*by, *UNIT_SUPPLIER], "inner")
        .select(
            *by,
            *UNIT_PAIR,
            mean_cents("price").alias("base_price"),
            round_cents(F.coalesce(F.col("received"), F.lit(0.0))).alias("receive_qty"),
            mean_cents("lead").alias("time_to_deliver"),
            F.col("po_lines").alias("item_sup_freq"),
            F.col("total_sup_freq"),
            round_cents(F.coalesce(F.col("cost"), F.lit(0.0))).alias("cost_lac"),
            age_in_months("registration_date", clock).alias("age_in_months"),
            mean_cents("deviance").alias("qty_deviance"),
            recency_days("last_issue", clock).alias("recency"),
        )
    )


def null_feature_names(features: DataFrame) -> DataFrame:
    """Add ``null_features``: names of the pair's null features in feature order."""
    names = F.array(*[F.when(F.col(f).isNull(), F.lit(f)) for f in FEATURES])
    return features.withColumn("null_features", F.array_compact(names))
