"""Within-item ranks, the composite score and the shortlist filter.

All windows partition by (unit, item), so one shuffle serves the nine feature
ranks and the score rank.  A window partition holds the pairs of one item --
bounded by the number of suppliers selling it, not by its purchase lines,
which were aggregated away before this step.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendorscope.config import CRITERIA
from vendorscope.functions.ranking import average_rank, average_rank_distributed, average_ranks_distributed
from vendorscope.functions.time import timestamp_literal

ITEM_GROUP = ("unit_id", "item_id")


def rank_column(feature: str) -> str:
    return f"rank_{feature}"


def criterion_ranks(features: DataFrame, by: tuple[str, ...] = ITEM_GROUP, method: str = "window") -> DataFrame:
    """Add ``rank_<feature>``: ascending mean-position rank within the item.

    ``method="distributed"`` ranks without a per-item window, for items whose
    pairs do not fit one task.
    """
    if method == "distributed":
        return average_ranks_distributed(features, {name: rank_column(name) for name, _ in CRITERIA}, by)
    return features.withColumns({rank_column(name): average_rank(name, by) for name, _ in CRITERIA})


def score_expression() -> Column:
    """Signed sum of the nine ranks; null when any rank is null."""
    total: Column | None = None
    for name, sign in CRITERIA:
        term = F.col(rank_column(name))
        total = (term if sign > 0 else -term) if total is None else (total + term if sign > 0 else total - term)
    return total


def composite_score(features: DataFrame, by: tuple[str, ...] = ITEM_GROUP, method: str = "window") -> DataFrame:
    """Features plus their within-item ranks and the composite ``score``."""
    return criterion_ranks(features, by, method).withColumn("score", score_expression())


def rank_in_item(
    df: DataFrame,
    value: str,
    best_first: bool,
    by: tuple[str, ...] = ITEM_GROUP,
    name: str = "supplier_rank",
    method: str = "window",
) -> DataFrame:
    """Rank ``value`` within the item; ``best_first`` gives the highest value rank 1."""
    if method == "distributed":
        return average_rank_distributed(df, value, by, best_first, name)
    return df.withColumn(name, average_rank(value, by, descending=best_first))


def is_top(rank: "str | Column", k: int, ties: str) -> Column:
    """Whether a rank is shortlisted.

    ``ties="within"`` takes every rank <= k; ``ties="exact"`` takes ranks equal
    to exactly 1, 2, ..., k, so a two-way tie for first (1.5) takes neither row.
    Neither rule promises exactly k rows per item.
    """
    col = F.col(rank) if isinstance(rank, str) else rank
    return col <= F.lit(float(k)) if ties == "within" else col.isin([float(i) for i in range(1, k + 1)])


def keep_top(df: DataFrame, k: int, ties: str, rank: str = "supplier_rank") -> DataFrame:
    """Keep shortlisted rows (see :func:`is_top`)."""
    return df.where(is_top(rank, k, ties))


def shortlist_rows(ranked: DataFrame, as_of: dt.datetime, unit_id: int | None = None) -> DataFrame:
    """Published shortlist columns from ranked pairs."""
    unit = F.col("unit_id") if unit_id is None else F.lit(unit_id).cast("long")
    return ranked.select(
        unit.alias("unit_id"),
        "item_id",
        "supplier_id",
        F.col("supplier_rank").cast("double").alias("supplier_rank"),
        F.col("recency").cast("double").alias("recency"),
        timestamp_literal(as_of).alias("inserted_at"),
    )
