"""Cleaning of the supplier master and scoping of purchase lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_if_present(df: DataFrame, *cols: str) -> DataFrame:
    """Drop the named columns, ignoring any that are absent."""
    present = [c for c in cols if c in df.columns]
    return df.drop(*present) if present else df


def keep_first(df: DataFrame, key: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Keep one row per ``key``: the one that sorts first by ``order_by``.

    Runs as an aggregation (``min_by`` over a struct of the row), so rows are
    combined map-side before the shuffle and a key repeated millions of times
    costs no more than one row per map task.  Null keys form one group.  If a
    key column is absent the input is returned unchanged.
    """
    if not all(k in df.columns for k in key):
        return df
    first = F.min_by(F.struct(*df.columns), F.struct(*order_by)).alias("_first")
    return df.groupBy(*key).agg(first).select("_first.*")


def clean_suppliers(suppliers: DataFrame) -> DataFrame:
    """De-duplicate a supplier master: drop ``bin``, keep the first row per supplier.

    "First" is the smallest ``row_seq`` within each (unit, supplier), so units
    never mix; the other copies are dropped even when they disagree.
    """
    return keep_first(drop_if_present(suppliers, "bin"), ["unit_id", "supplier_id"], ["row_seq"])


def filter_scope(lines: DataFrame, item_type_id: int, purchase_org_id: int) -> DataFrame:
    """Lines of one item type and purchasing organization; null fails both tests."""
    return lines.where(
        (F.col("item_type_id") == F.lit(item_type_id)) & (F.col("purchase_org_id") == F.lit(purchase_org_id))
    )


class DropColumns(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage dropping the listed columns; absent columns are ignored."""

    columns = Param(Params._dummy(), "columns", "columns to drop", TypeConverters.toListString)

    @keyword_only
    def __init__(self, columns: list[str] | None = None) -> None:
        super().__init__()
        self._setDefault(columns=[])
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return drop_if_present(dataset, *self.getOrDefault(self.columns))


class KeepFirst(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage keeping the first row per key by an explicit order."""

    key = Param(Params._dummy(), "key", "key columns", TypeConverters.toListString)
    orderBy = Param(Params._dummy(), "orderBy", "columns deciding which row is first", TypeConverters.toListString)

    @keyword_only
    def __init__(self, key: list[str] | None = None, orderBy: list[str] | None = None) -> None:
        super().__init__()
        self._setDefault(key=[], orderBy=[])
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return keep_first(dataset, self.getOrDefault(self.key), self.getOrDefault(self.orderBy))


def supplier_cleaning_pipeline() -> PipelineModel:
    """The master cleaning as a reusable, persistable two-stage ML pipeline."""
    stages = [
        DropColumns(columns=["bin"]),
        KeepFirst(key=["unit_id", "supplier_id"], orderBy=["row_seq"]),
    ]
    return PipelineModel(stages=stages)
