"""Fills gaps in purchase lines from their other columns and from related lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorscope.plans.shortlist import as_sources
from vendorscope.sources.tables import Sources, load_purchases

#: Ids, each with columns that can tell it: lines alike in these columns must hold a single id.
#: Of several rules for an id, the first that finds one counts.
TOLD_BY = (
    ("supplier_id", ("po_id",)),
    ("supplier_id", ("item_id", "supplier_name")),
    ("po_id", ("unit_id", "po_no")),
    ("item_id", ("supplier_id", "item_name")),
)

#: Columns that follow from others of the same line.
DERIVED = {
    "base_price": "if(total_qty != 0, total_amount / total_qty, NULL)",
    "order_qty": "total_qty",
    "receive_qty": "transaction_qty",
    "issue_date": "po_date + make_dt_interval(0, 0, 0, TRY_CAST(lead_days * 86400 AS DECIMAL(18, 6)))",
    "lead_days": "CAST(floor(timestampdiff(MICROSECOND, po_date, issue_date) / 86400000000) AS DOUBLE)",
}


def _matched(lines: DataFrame, column: str) -> Column:
    """Texts match without surrounding spaces and in any case."""
    return F.upper(F.trim(column)) if dict(lines.dtypes)[column] == "string" else F.col(column)


def _join_told_ids(lines: DataFrame, gaps: DataFrame) -> tuple[DataFrame, dict[str, list[str]]]:
    """``gaps`` with a column for each rule of TOLD_BY, and the names of these columns by id."""
    found: dict[str, list[str]] = {}
    for number, (column, told_by) in enumerate(TOLD_BY):
        keys = {f"_key_{number}_{name}": _matched(lines, name) for name in told_by}
        told = f"_told_{number}"
        single = (
            lines.where(F.col(column).isNotNull())
            .groupBy(*[key.alias(name) for name, key in keys.items()])
            .agg(F.min(column).alias(told), F.max(column).alias("_last"))
            .where(F.col(told) == F.col("_last"))
            .drop("_last")
        )
        asked = gaps.withColumns({name: F.when(F.col(column).isNull(), key) for name, key in keys.items()})
        gaps = asked.join(single, list(keys), "left").drop(*keys)
        found.setdefault(column, []).append(told)
    return gaps, found


def fill_gaps(lines: DataFrame) -> DataFrame:
    """Purchase lines with nulls filled where their value is certain, and ``filled``, the names of these columns.

    Values come from the lines as they are, never from filled ones.  Only lines that lack an
    id are joined with what other lines tell; what they tell has one row per key.
    """
    lacks_id = F.reduce(F.array(*[F.col(column).isNull() for column, _ in TOLD_BY]), F.lit(False), lambda a, b: a | b)
    gaps, found = _join_told_ids(lines, lines.where(lacks_id))
    rows = lines.where(~lacks_id).unionByName(gaps, allowMissingColumns=True)
    values = {column: F.coalesce(*names) for column, names in found.items()}
    values |= {column: F.expr(value) for column, value in DERIVED.items()}
    filled = [
        F.when(F.col(column).isNull() & values[column].isNotNull(), F.lit(column)) for column in lines.columns if column in values
    ]
    return rows.select(
        *[F.coalesce(column, values[column]).alias(column) if column in values else column for column in lines.columns],
        F.array_compact(F.array(*filled)).alias("filled"),
    )


def repair_purchases(spark: SparkSession, data: "str | Sources") -> DataFrame:
    """The purchase lines of all units with their gaps filled, so that fewer drop out of the ranking."""
    return fill_gaps(load_purchases(spark, as_sources(data).purchases, None))
