"""Parsing and validation of arriving purchase-line records.

A record is accepted when both date texts are null or valid (see
:func:`vendorscope.functions.time.parse_date_text`); otherwise it is
quarantined with the reason and its raw texts.  Re-delivered copies share a
``feed_seq`` and are identical, so one row per ``feed_seq`` is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from vendorscope.functions.time import MICROS_PER_DAY, floor_div, parse_date_text
from vendorscope.sources.schemas import FEED_SCHEMA, PURCHASE_LINE_COLUMNS
from vendorscope.sources.tables import nan_to_null

FEED_KEY = "feed_seq"
ACCEPTED_COLUMNS = ("feed_seq", "batch_id", "arrived_at", *PURCHASE_LINE_COLUMNS)
QUARANTINE_COLUMNS = ("feed_seq", "batch_id", "arrived_at", "reason", "po_date_text", "issue_date_text")


def feed_stream(
    spark: SparkSession, folder: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The arriving records in ``folder`` as a stream with the declared schema."""
    reader: DataStreamReader = spark.readStream.schema(FEED_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def parse_records(records: DataFrame) -> DataFrame:
    """Add parsed dates and a ``reason`` (null when the record is good)."""
    parsed = nan_to_null(records).withColumns(
        {"po_date_parsed": parse_date_text("po_date"), "issue_date_parsed": parse_date_text("issue_date")}
    )
    bad = {name: F.col(name).isNotNull() & F.col(f"{name}_parsed").isNull() for name in ("po_date", "issue_date")}
    reason = F.concat_ws(",", *[F.when(is_bad, F.lit(name)) for name, is_bad in bad.items()])
    return parsed.withColumn("reason", F.when(bad["po_date"] | bad["issue_date"], reason))


def accepted(parsed: DataFrame) -> DataFrame:
    """Good records in the purchase-line schema, prefixed by feed_seq, batch_id, arrived_at."""
    good = parsed.where(F.col("reason").isNull())
    return good.select(
        *[
            F.col(f"{c}_parsed").alias(c) if c in ("po_date", "issue_date") else F.col(c)
            for c in ACCEPTED_COLUMNS
        ]
    )


def rejected(parsed: DataFrame) -> DataFrame:
    """Bad records with the failure reason and both raw date texts."""
    return parsed.where(F.col("reason").isNotNull()).select(
        "feed_seq",
        "batch_id",
        "arrived_at",
        "reason",
        F.col("po_date").alias("po_date_text"),
        F.col("issue_date").alias("issue_date_text"),
    )


def one_per_record(records: DataFrame) -> DataFrame:
    """One row per feed_seq (copies are identical); combined map-side before the shuffle."""
    return records.dropDuplicates([FEED_KEY])


def late_lines(good: DataFrame, threshold_days: int = 30) -> DataFrame:
    """Accepted records delivered more than ``threshold_days`` after their issue date."""
    elapsed = F.timestamp_diff("MICROSECOND", F.col("issue_date"), F.col("arrived_at"))
    return good.where(
        F.col("issue_date").isNotNull() & (elapsed > F.lit(threshold_days * MICROS_PER_DAY))
    ).select(
        "feed_seq", "batch_id", "arrived_at", "issue_date", floor_div(elapsed, MICROS_PER_DAY).alias("lateness_days")
    )


def batch_summary(records: DataFrame) -> DataFrame:
    """Per delivery batch: received and distinct records, good and bad, arrival span."""
    parsed = parse_records(records)
    return parsed.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("feed_seq").alias("distinct_records"),
        F.count_distinct(F.when(F.col("reason").isNull(), F.col("feed_seq"))).alias("good"),
        F.count_distinct(F.when(F.col("reason").isNotNull(), F.col("feed_seq"))).alias("bad"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
    )
