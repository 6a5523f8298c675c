"""Features, scores and the score shortlist.

Every plan here is keyed by unit: a single-unit run filters the unit at the
scan (a pushed Parquet filter) and the all-units run reuses the same plan with
unit in every grouping and window key, so units never mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorscope.config import AS_WRITTEN, BEST_FIRST, FEATURES, ShortlistConfig
from vendorscope.operators.cleaning import clean_suppliers, filter_scope
from vendorscope.operators.features import build_features
from vendorscope.operators.scoring import (
    composite_score,
    criterion_ranks,
    keep_top,
    rank_column,
    rank_in_item,
    shortlist_rows,
)
from vendorscope.sources.tables import Sources, load_purchases, load_suppliers


def as_sources(data: "str | Sources") -> Sources:
    return data if isinstance(data, Sources) else Sources.from_dir(data)


def scoped_lines(spark: SparkSession, data: "str | Sources", config: ShortlistConfig, all_units: bool = False) -> DataFrame:
    """The unit's (or every unit's) lines of the configured item type and organization."""
    src = as_sources(data)
    lines = load_purchases(spark, src.purchases, None if all_units else config.unit_id)
    return filter_scope(lines, config.item_type_id, config.purchase_org_id)


def unit_features(spark: SparkSession, data: "str | Sources", config: ShortlistConfig, all_units: bool = False) -> DataFrame:
    """Features keyed by (unit_id, supplier_id, item_id)."""
    src = as_sources(data)
    suppliers = load_suppliers(spark, src.suppliers, None if all_units else config.unit_id)
    return build_features(scoped_lines(spark, src, config, all_units), suppliers, config.as_of, config.cost_unit)


def scored_pairs(spark: SparkSession, data: "str | Sources", config: ShortlistConfig, all_units: bool = False) -> DataFrame:
    """Features, their within-item ranks and the composite score (null if a feature is null)."""
    return composite_score(unit_features(spark, data, config, all_units), method=config.rank_method)


def shortlist_from_scores(scored: DataFrame, config: ShortlistConfig, value: str = "score") -> DataFrame:
    """Rank ``value`` among the item's pairs that have one, keep the top, publish columns."""
    eligible = scored.where(F.col(value).isNotNull())
    ranked = rank_in_item(eligible, value, config.best_first, method=config.rank_method)
    return shortlist_rows(keep_top(ranked, config.k, config.ties), config.as_of)


# ---- jobs -----------------------------------------------------------------


def purchase_lines(spark: SparkSession, data_dir: str, config: ShortlistConfig = BEST_FIRST) -> DataFrame:
    """One unit's purchase lines with the declared schema, NaN as null."""
    return load_purchases(spark, as_sources(data_dir).purchases, config.unit_id)


def supplier_master(spark: SparkSession, data_dir: str, config: ShortlistConfig = BEST_FIRST) -> DataFrame:
    """One unit's supplier master rows with the declared schema."""
    return load_suppliers(spark, as_sources(data_dir).suppliers, config.unit_id)


def clean_supplier_master(spark: SparkSession, data_dir: str, config: ShortlistConfig = BEST_FIRST) -> DataFrame:
    """One unit's master, first row per supplier by ``row_seq``, without ``bin``."""
    return clean_suppliers(supplier_master(spark, data_dir, config))


def supplier_features(spark: SparkSession, data_dir: str, config: ShortlistConfig = BEST_FIRST) -> DataFrame:
    """The nine features of every (supplier, item) pair of the unit."""
    return unit_features(spark, data_dir, config).select("supplier_id", "item_id", *FEATURES)


def feature_ranks(spark: SparkSession, data_dir: str, config: ShortlistConfig = BEST_FIRST) -> DataFrame:
    """Each feature's ascending mean-position rank within the item."""
    ranked = criterion_ranks(unit_features(spark, data_dir, config), method=config.rank_method)
    return ranked.select("supplier_id", "item_id", *[rank_column(f) for f in FEATURES])


def pair_scores(spark: SparkSession, data_dir: str, config: ShortlistConfig = BEST_FIRST) -> DataFrame:
    """Composite score of every pair (null when a feature is missing)."""
    return scored_pairs(spark, data_dir, config).select("supplier_id", "item_id", F.col("score").cast("double"))


def shortlist_by_score(spark: SparkSession, data_dir: str, config: ShortlistConfig = BEST_FIRST) -> DataFrame:
    """Best suppliers of each item by composite score; the default run."""
    return shortlist_from_scores(scored_pairs(spark, data_dir, config), config)


def shortlist_by_score_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score shortlist with the legacy wiring: lowest score first, exact ranks 1..k."""
    return shortlist_by_score(spark, data_dir, AS_WRITTEN)


def shortlist_all_units(spark: SparkSession, data_dir: str, config: ShortlistConfig = BEST_FIRST) -> DataFrame:
    """The score shortlist of every unit at once, each with its own master and lines."""
    return shortlist_from_scores(scored_pairs(spark, data_dir, config, all_units=True), config)
