"""Within-group ranking with ties sharing their mean position."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vendorscope.session import cut_lineage


def average_rank(c: "Column | str", by: Sequence[str], descending: bool = False) -> Column:
    """Rank of ``c`` within each ``by`` group; ties share the mean of their positions.

    Null values get a null rank and do not take positions: 1, 1, 2, null gives
    1.5, 1.5, 3, null.  With the default RANGE frame, ``count(c)`` over the
    window counts every non-null value up to and including the current row's
    ties, i.e. the last tied position, and ``rank()`` is the first one.
    """
    if isinstance(c, str):
        # Written as SQL text: one call into the JVM instead of one per node.
        window = f"(PARTITION BY {', '.join(f'`{b}`' for b in by)} ORDER BY `{c}` {'DESC' if descending else 'ASC'} NULLS LAST)"
        return F.expr(f"CASE WHEN `{c}` IS NOT NULL THEN (rank() OVER {window} + count(`{c}`) OVER {window}) / 2.0D END")
    order = c.desc_nulls_last() if descending else c.asc_nulls_last()
    w = Window.partitionBy(*by).orderBy(order)
    return F.when(c.isNotNull(), (F.rank().over(w) + F.count(c).over(w)) / F.lit(2.0))


def average_ranks_distributed(
    df: DataFrame, names: Mapping[str, str], by: Sequence[str], descending: bool = False
) -> DataFrame:
    """``df`` plus a rank column for each value column of ``names``: the same mean-position
    ranks as :func:`average_rank`, without a per-group window.

    For groups too large for one task.  ``df`` is computed once.  Its values of all columns form one
    long table, whose tie counts are range-partitioned on (column, group, value) in a single sort, so
    one group can span many partitions.  Prefix sums within each partition and the counts of the
    group's earlier partitions number them; those offsets come from a window over one row per
    (partition, column, group).  The rank of a value is ``before + (ties + 1) / 2``.
    """
    rows = cut_lineage(df.withColumn("_row", F.monotonically_increasing_id()))
    values = F.array(*[F.struct(F.lit(name).alias("_of"), F.col(value).cast("double").alias("_value")) for value, name in names.items()])
    long = rows.select("_row", *by, F.inline(values)).where(F.col("_value").isNotNull())
    group = ["_of", *by]
    ties = long.groupBy(*group, "_value").agg(F.count(F.lit(1)).alias("_ties"))
    order = F.desc("_value") if descending else F.asc("_value")
    placed = cut_lineage(
        ties.repartitionByRange(*[F.col(c) for c in group], order).withColumn("_part", F.spark_partition_id())
    )
    earlier = Window.unboundedPreceding, -1
    within = Window.partitionBy("_part", *group).orderBy(order).rowsBetween(*earlier)
    local = placed.withColumn("_before", F.coalesce(F.sum("_ties").over(within), F.lit(0)))
    chunks = placed.groupBy("_part", *group).agg(F.sum("_ties").alias("_n"))
    across = Window.partitionBy(*group).orderBy("_part").rowsBetween(*earlier)
    offsets = chunks.select("_part", *group, F.coalesce(F.sum("_n").over(across), F.lit(0)).alias("_offset"))
    ranks = local.join(offsets, ["_part", *group]).select(
        *group, "_value", (F.col("_offset") + F.col("_before") + (F.col("_ties") + 1) / F.lit(2.0)).alias("_rank")
    )
    per_row = long.join(ranks, [*group, "_value"]).groupBy("_row").agg(
        *[F.max(F.when(F.col("_of") == name, F.col("_rank"))).alias(name) for name in names.values()]
    )
    return rows.join(per_row, "_row", "left").drop("_row")


def average_rank_distributed(
    df: DataFrame, value: str, by: Sequence[str], descending: bool = False, name: str = "rank"
) -> DataFrame:
    """``df`` plus ``name``, the distributed rank of one column."""
    return average_ranks_distributed(df, {value: name}, by, descending)
