"""Readers for the procurement tables.

A source is either a path (Parquet file or directory) or a :class:`JdbcSource`.
Readers check the declared columns, cast to the declared types, apply the unit
filter at the scan (it reaches Parquet as a pushed filter and JDBC as a WHERE
clause) and turn NaN in double columns into null.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vendorscope.sources.schemas import (
    FEED_SCHEMA,
    PURCHASE_LINE_SCHEMA,
    SHORTLIST_SCHEMA,
    SUPPLIER_SCHEMA,
)
from vendorscope.sources.snapshots import read_snapshot


@dataclasses.dataclass(frozen=True)
class JdbcSource:
    """A relational table read through Spark's JDBC data source.

    ``partition_column`` with bounds and ``num_partitions`` splits the read into
    parallel range queries; ``columns`` renames source columns to ours.
    """

    url: str
    table: str
    properties: Mapping[str, str] = dataclasses.field(default_factory=dict)
    partition_column: str | None = None
    lower_bound: int | None = None
    upper_bound: int | None = None
    num_partitions: int | None = None
    columns: Mapping[str, str] = dataclasses.field(default_factory=dict)



@dataclasses.dataclass(frozen=True)
class Sources:
    """Where one run reads its inputs and finds the published shortlist."""

    purchases: "str | JdbcSource"
    suppliers: "str | JdbcSource"
    published: "str | JdbcSource | None" = None
    feed: str | None = None

    @classmethod
    def from_dir(cls, data_dir: str) -> "Sources":
        """Tables stored as ``<data_dir>/<table>.parquet``."""
        base = data_dir.rstrip("/")
        return cls(
            purchases=f"{base}/procurement_info.parquet",
            suppliers=f"{base}/supplier_info.parquet",
            published=f"{base}/supplier_rank.parquet",
            feed=f"{base}/procurement_feed.parquet",
        )


def read_table(spark: SparkSession, source: "str | JdbcSource") -> DataFrame:
    """Load a table from a Parquet path or a JDBC source, without type checks."""
    if isinstance(source, JdbcSource):
        reader = spark.read.format("jdbc").option("url", source.url).option("dbtable", source.table)
        for key, value in source.properties.items():
            reader = reader.option(key, value)
        if source.partition_column is not None:
            reader = (
                reader.option("partitionColumn", source.partition_column)
                .option("lowerBound", source.lower_bound)
                .option("upperBound", source.upper_bound)
                .option("numPartitions", source.num_partitions)
            )
        df = reader.load()
        if source.columns:
            df = df.withColumnsRenamed(dict(source.columns))
        return df
    return spark.read.parquet(source)


def conform(df: DataFrame, schema: T.StructType, what: str) -> DataFrame:
    """Select the declared columns in declared order, cast to declared types.

    A missing column is an error.  Casts between equal types vanish in the plan,
    so pruning and filter pushdown are unaffected.
    """
    present = {name.lower(): name for name in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise ValueError(f"{what}: missing column(s) {', '.join(missing)}")
    # One SQL projection instead of an expression object per column keeps
    # plan building to a single call into the JVM.
    return df.selectExpr(
        *[f"CAST(`{present[f.name.lower()]}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema.fields]
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column."""
    doubles = {f.name for f in df.schema.fields if isinstance(f.dataType, T.DoubleType)}
    return df.selectExpr(
        *[f"nanvl(`{c}`, CAST(NULL AS DOUBLE)) AS `{c}`" if c in doubles else f"`{c}`" for c in df.columns]
    )


def _unit_filter(unit_id: int | None) -> Column | None:
    return None if unit_id is None else F.col("unit_id") == F.lit(unit_id)


def load_purchases(
    spark: SparkSession,
    source: "str | JdbcSource",
    unit_id: int | None = 144,
    nan_as_null: bool = True,
) -> DataFrame:
    """Purchase-order lines of one unit (all units when ``unit_id`` is None).

    Repeated lines stay repeated; text is untouched; NaN becomes null unless
    ``nan_as_null`` is False.
    """
    df = conform(read_table(spark, source), PURCHASE_LINE_SCHEMA, "purchase lines")
    cond = _unit_filter(unit_id)
    if cond is not None:
        df = df.where(cond)
    return nan_to_null(df) if nan_as_null else df


def load_suppliers(
    spark: SparkSession, source: "str | JdbcSource", unit_id: int | None = 144
) -> DataFrame:
    """Supplier master rows of one unit (all units when ``unit_id`` is None)."""
    df = conform(read_table(spark, source), SUPPLIER_SCHEMA, "supplier master")
    cond = _unit_filter(unit_id)
    return df if cond is None else df.where(cond)


def load_published(spark: SparkSession, source: "str | JdbcSource") -> DataFrame:
    """The published shortlist table, as it stands now."""
    published = read_snapshot(spark, source) if isinstance(source, str) else None
    table = read_table(spark, source) if published is None else published
    return conform(table, SHORTLIST_SCHEMA, "published shortlist")


def load_feed(spark: SparkSession, source: str) -> DataFrame:
    """All arriving purchase-line records as a batch, dates still raw text."""
    return conform(read_table(spark, source), FEED_SCHEMA, "purchase feed")
