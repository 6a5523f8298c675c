"""Per-group distinct counts, quantiles and heavy hitters over purchase lines.

Choice of method by group cardinality:

* Distinct items per supplier (and suppliers per item) have many groups, so a
  per-group HyperLogLog buffer (kilobytes each, in every map task) would cost
  far more than shuffling the distinct (group, value) pairs.  The count is
  therefore exact, in two aggregations that both combine map-side; an exact
  count satisfies any error bound.
* Lead-time quantiles need each supplier's whole value distribution and one
  supplier may hold a large share of all lines, so they use Spark's mergeable
  quantile sketch (``percentile_approx``): bounded memory per group and
  partial aggregation before the shuffle.
* Heavy suppliers need one count per supplier (combined map-side) and one
  total, summed from those counts in a scalar subquery that reuses their
  shuffle rather than reading the lines again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_per_group(lines: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """Number of distinct non-null ``value`` per non-null ``group`` (0 if none)."""
    pairs = lines.where(F.col(group).isNotNull()).select(group, value).distinct()
    return pairs.groupBy(group).agg(F.count(value).alias(name))


def lead_days_quantiles(lines: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Median and 90th percentile of each supplier's lead days, rank error <= n/accuracy."""
    usable = lines.where(F.col("supplier_id").isNotNull() & F.col("lead_days").isNotNull())
    q = F.percentile_approx("lead_days", [0.5, 0.9], accuracy)
    return (
        usable.groupBy("supplier_id")
        .agg(F.count(F.lit(1)).alias("lines"), q.alias("q"))
        .select("supplier_id", "lines", F.col("q")[0].alias("median_lead"), F.col("q")[1].alias("p90_lead"))
    )


def heavy_suppliers(lines: DataFrame, min_share_pct: float = 1.0) -> DataFrame:
    """Suppliers holding at least ``min_share_pct`` percent of all supplier lines."""
    counts = lines.where(F.col("supplier_id").isNotNull()).groupBy("supplier_id").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).scalar()
    share = (F.col("n") * F.lit(100.0) / total).alias("share_estimate")
    return counts.select("supplier_id", share).where(F.col("share_estimate") >= F.lit(min_share_pct))
