"""Data-quality and purchase-history summaries over raw lines and master."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendorscope.functions.exact_sums import Tally
from vendorscope.sources.schemas import PURCHASE_LINE_COLUMNS


def unknown_suppliers(lines: DataFrame, master: DataFrame) -> DataFrame:
    """Suppliers with lines but no master row in the unit.

    Lines are first reduced to (supplier, item) rows, so the anti-join and the
    final aggregation read pair rows, not lines.
    """
    pairs = (
        lines.where(F.col("supplier_id").isNotNull())
        .groupBy("unit_id", "supplier_id", "item_id")
        .agg(F.count(F.lit(1)).alias("n"), F.max("issue_date").alias("last_issue"))
    )
    known = master.select("unit_id", "supplier_id").distinct()
    return (
        pairs.join(known, ["unit_id", "supplier_id"], "left_anti")
        .groupBy("supplier_id")
        .agg(
            F.sum("n").cast("long").alias("lines"),
            F.count("item_id").alias("items"),
            F.max("last_issue").alias("last_issue"),
        )
    )


def master_conflicts(suppliers: DataFrame) -> DataFrame:
    """(unit, supplier) listed more than once, and whether registration dates differ.

    A null date counts as one more distinct value.
    """
    dates = F.count_distinct("registration_date") + F.max(
        F.when(F.col("registration_date").isNull(), 1).otherwise(0)
    )
    return (
        suppliers.groupBy("unit_id", "supplier_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("row_seq").alias("kept_row_seq"),
            dates.cast("long").alias("registration_dates"),
        )
        .where(F.col("rows") > 1)
        .withColumn("conflicting", F.col("registration_dates") > 1)
    )


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Lines, distinct lines over all 27 columns, and repeats, per unit.

    Grouping treats null as equal to null and NaN as equal to NaN.  Copies of
    one line are combined map-side, so a line repeated millions of times does
    not overload a reducer.
    """
    copies = lines.groupBy(*PURCHASE_LINE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return (
        copies.groupBy("unit_id")
        .agg(F.sum("copies").cast("long").alias("lines"), F.count(F.lit(1)).alias("distinct_lines"))
        .withColumn("repeated", F.col("lines") - F.col("distinct_lines"))
    )


def scope_summary(lines: DataFrame) -> DataFrame:
    """Lines, keyed lines, distinct suppliers and items per unit, item type and organization."""
    keyed = F.col("supplier_id").isNotNull() & F.col("item_id").isNotNull()
    return lines.groupBy("unit_id", "item_type_id", "purchase_org_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(keyed).alias("keyed_lines"),
        F.count_distinct("supplier_id").alias("suppliers"),
        F.count_distinct("item_id").alias("items"),
    )


def supplier_spend(lines: DataFrame) -> DataFrame:
    """Ordered and received value per unit, supplier and normalised currency code.

    Sums are exact; currencies are never converted.
    """
    tally = Tally(
        ("unit_id", "supplier_id", "currency"),
        {"ordered": "total_amount", "received": "transaction_value"},
        {"lines": ("count", "1")},
    )
    spent = lines.where(F.col("supplier_id").isNotNull()).withColumn("currency", F.upper(F.trim(F.col("currency_code"))))
    return tally.totals(tally.partial(spent)).select(
        *tally.keys,
        "lines",
        F.coalesce("ordered", F.lit(0.0)).alias("ordered_value"),
        F.coalesce("received", F.lit(0.0)).alias("received_value"),
    )


def order_type_values(lines: DataFrame) -> DataFrame:
    """Distinct order types, compared exactly; null is one value."""
    return lines.select("po_type").distinct()


def org_names_by_id(lines: DataFrame) -> DataFrame:
    """Every distinct spelling of each organization's name, null first, then by code point."""
    spellings = lines.select("purchase_org_id", "purchase_org").distinct()
    tagged = F.struct(F.col("purchase_org").isNotNull().alias("present"), F.col("purchase_org").alias("name"))
    return spellings.groupBy("purchase_org_id").agg(
        F.transform(F.sort_array(F.collect_list(tagged)), lambda s: s["name"]).alias("purchase_org_names")
    )


def frequency_preview(lines: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` pair and supplier order-frequency rows in key order."""
    pairs = (
        lines.where(F.col("supplier_id").isNotNull() & F.col("item_id").isNotNull())
        .groupBy("supplier_id", "item_id")
        .agg(F.count("po_id").alias("freq"))
        .orderBy("supplier_id", "item_id")
        .limit(n)
        .select(F.lit("pair").alias("kind"), "supplier_id", "item_id", "freq")
    )
    suppliers = (
        lines.where(F.col("supplier_id").isNotNull())
        .groupBy("supplier_id")
        .agg(F.count("po_id").alias("freq"))
        .orderBy("supplier_id")
        .limit(n)
        .select(F.lit("supplier").alias("kind"), "supplier_id", F.lit(None).cast("long").alias("item_id"), "freq")
    )
    return pairs.unionByName(suppliers)
