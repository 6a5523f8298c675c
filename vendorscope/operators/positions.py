"""Global positions and dense codes without an unpartitioned window.

A window with no PARTITION BY moves every row into one task.  Instead rows are
range-partitioned and sorted on the ordering, numbered as they lie in each partition,
and shifted by the row count of all earlier partitions.  The offsets table has one row per
partition, so broadcasting it is bounded by the partition count.  Partition
assignment is frozen with a reliable checkpoint first, because re-running a
range exchange could sample different bounds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vendorscope.session import cut_lineage

_ROW_BITS = 33


def _order(cols: Sequence["str | Column"]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def global_position(df: DataFrame, order_by: Sequence["str | Column"], name: str = "position") -> DataFrame:
    """Add the 1-based place of each row in the total order ``order_by``.

    The ordering should be unique per row; ties are numbered arbitrarily.
    """
    order = _order(order_by)
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # The generated id holds the partition above its lowest 33 bits and the row's place in it below.
    placed = cut_lineage(ordered.withColumn("_id", F.monotonically_increasing_id()))
    placed = placed.withColumns({
        "_part": F.shiftright("_id", _ROW_BITS), "_place": F.col("_id").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)) + 1
    })
    counts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = counts.select("_part", (F.sum("_n").over(before) - F.col("_n")).alias("_offset"))
    return (
        placed.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_place")).cast("long"))
        .drop("_id", "_part", "_place", "_offset")
    )


def dense_codes(df: DataFrame, column: str, name: str) -> DataFrame:
    """Map each distinct non-null ``column`` value to 0..n-1 in numeric order.

    Returns (column, name); the code of a value is the number of distinct
    values smaller than it.
    """
    distinct = df.select(column).where(F.col(column).isNotNull()).distinct()
    placed = global_position(distinct, [column], "_pos")
    return placed.select(column, (F.col("_pos") - 1).alias(name))
