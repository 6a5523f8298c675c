"""Refresh cycles that publish the shortlist, and comparisons with what is published.

A refresh re-reads both sources, computes the full shortlist, then replaces
the published table; it is idempotent for the same inputs and ``as_of``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorscope.config import AS_WRITTEN, BEST_FIRST, ShortlistConfig
from vendorscope.plans.models import shortlist_by_model
from vendorscope.plans.shortlist import as_sources, shortlist_by_score
from vendorscope.sources.schemas import SHORTLIST_KEY
from vendorscope.sources.sinks import classify_changes, replace_table, upsert_table
from vendorscope.sources.tables import Sources, load_published


def _target(sources: Sources, target: "str | None") -> str:
    out = target or sources.published
    if out is None:
        raise ValueError("no published table given")
    return out


def refresh_shortlist(
    spark: SparkSession,
    data: "str | Sources",
    config: ShortlistConfig = BEST_FIRST,
    target: str | None = None,
) -> DataFrame:
    """One cycle: recompute the score shortlist and replace the published table with it."""
    src = as_sources(data)
    out = _target(src, target)
    replace_table(shortlist_by_score(spark, src, config), out)
    return load_published(spark, out)


def upsert_shortlist(
    spark: SparkSession,
    data: "str | Sources",
    config: ShortlistConfig = BEST_FIRST,
    target: str | None = None,
) -> DataFrame:
    """Merge the fresh score shortlist into the published table by (item, supplier)."""
    src = as_sources(data)
    out = _target(src, target)
    upsert_table(shortlist_by_score(spark, src, config), out)
    return load_published(spark, out)


def refresh_model_shortlist(
    spark: SparkSession,
    data: "str | Sources",
    config: ShortlistConfig = BEST_FIRST,
    target: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """The full model cycle: features, four fits, save the winner, replace the published table."""
    src = as_sources(data)
    out = _target(src, target)
    replace_table(shortlist_by_model(spark, src, config, model_path), out)
    return load_published(spark, out)


def refresh_model_shortlist_as_written(
    spark: SparkSession, data: "str | Sources", target: str | None = None, model_path: str | None = None
) -> DataFrame:
    """The model cycle with the legacy wiring."""
    return refresh_model_shortlist(spark, data, AS_WRITTEN, target, model_path)


def shortlist_change_set(spark: SparkSession, data_dir: str, config: ShortlistConfig = BEST_FIRST) -> DataFrame:
    """Each fresh shortlist row tagged 'insert' or 'update' against the published table."""
    src = as_sources(data_dir)
    updates = shortlist_by_score(spark, src, config)
    tagged = classify_changes(updates, load_published(spark, src.published))
    return tagged.select("item_id", "supplier_id", "action")


def shortlist_diff(spark: SparkSession, data_dir: str, config: ShortlistConfig = BEST_FIRST) -> DataFrame:
    """Added, removed, re-ranked and unchanged pairs between published and fresh shortlists."""
    src = as_sources(data_dir)
    new = shortlist_by_score(spark, src, config).select(*SHORTLIST_KEY, F.col("supplier_rank").alias("new_rank"))
    old = load_published(spark, src.published).select(*SHORTLIST_KEY, F.col("supplier_rank").alias("old_rank"))
    both = old.join(new, list(SHORTLIST_KEY), "full_outer")
    change = (
        F.when(F.col("old_rank").isNull(), F.lit("added"))
        .when(F.col("new_rank").isNull(), F.lit("removed"))
        .when(F.col("old_rank") != F.col("new_rank"), F.lit("changed"))
        .otherwise(F.lit("same"))
    )
    return both.select(*SHORTLIST_KEY, "old_rank", "new_rank", change.alias("change"))
