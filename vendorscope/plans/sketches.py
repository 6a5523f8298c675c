"""Estimates over the whole purchase history, all units."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vendorscope.operators import sketches
from vendorscope.plans.shortlist import as_sources
from vendorscope.sources.tables import load_purchases


def _all_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_purchases(spark, as_sources(data_dir).purchases, None)


def items_per_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct items each supplier delivers, across all units."""
    return sketches.distinct_per_group(_all_lines(spark, data_dir), "supplier_id", "item_id", "items_estimate")


def suppliers_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct suppliers selling each item, across all units."""
    return sketches.distinct_per_group(_all_lines(spark, data_dir), "item_id", "supplier_id", "suppliers_estimate")


def lead_days_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each supplier's median and 90th-percentile lead days."""
    return sketches.lead_days_quantiles(_all_lines(spark, data_dir))


def heavy_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suppliers carrying at least one percent of all purchase lines."""
    return sketches.heavy_suppliers(_all_lines(spark, data_dir))
