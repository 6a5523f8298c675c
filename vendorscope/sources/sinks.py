"""Publishing the shortlist: whole-table replacement and key-based upsert.

Folders hold versioned snapshots (see :mod:`vendorscope.sources.snapshots`): readers see the
table before or after a change.  JDBC tables are truncated and refilled, which is not atomic, so
their new content is computed and stored in full first; a failed replacement keeps it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendorscope.session import cut_lineage, fresh_path, remove_path
from vendorscope.sources.schemas import SHORTLIST_COLUMNS, SHORTLIST_KEY
from vendorscope.sources.snapshots import merge_into_snapshot, read_manifest, replace_snapshot
from vendorscope.sources.tables import JdbcSource, load_published


def _refill(df: DataFrame, target: JdbcSource) -> None:
    writer = df.write.mode("overwrite").option("truncate", "true")
    for key, value in target.properties.items():
        writer = writer.option(key, value)
    writer.jdbc(target.url, target.table)


def replace_table(df: DataFrame, target: "str | JdbcSource", keys: Sequence[str] = SHORTLIST_KEY) -> None:
    """Replace ``target`` as a whole with ``df``; ``keys`` are what later upserts go by."""
    if isinstance(target, str):
        replace_snapshot(df, target, keys)
        return
    spark = df.sparkSession
    staging = fresh_path(spark, "staging")
    df.write.mode("overwrite").parquet(staging)
    try:
        _refill(spark.read.parquet(staging), target)
    except Exception as err:
        raise RuntimeError(f"replacing {target.table} failed; the full result is kept at {staging}") from err
    remove_path(spark, staging)


def merge_by_key(target: DataFrame, updates: DataFrame, keys: Sequence[str] = SHORTLIST_KEY) -> DataFrame:
    """Target rows whose key has no update, plus every update row."""
    kept = target.join(updates.select(*keys).distinct(), list(keys), "left_anti")
    return kept.unionByName(updates.select(*target.columns))


def upsert_table(updates: DataFrame, target: "str | JdbcSource", keys: Sequence[str] = SHORTLIST_KEY) -> None:
    """Insert new keys and replace the rows of existing keys; keep other rows.

    Idempotent: applying the same updates again leaves the same table.  In a snapshot only the
    buckets of the updated keys are written anew.
    """
    spark, rows = updates.sparkSession, updates.select(*SHORTLIST_COLUMNS)
    if isinstance(target, str) and read_manifest(spark, target) is not None:
        merge_into_snapshot(cut_lineage(rows), target, keys)
    else:
        replace_table(merge_by_key(load_published(spark, target), rows, keys), target, keys)


def classify_changes(updates: DataFrame, target: DataFrame, keys: Sequence[str] = SHORTLIST_KEY) -> DataFrame:
    """Tag each update row 'update' when the target holds its key (any unit), else 'insert'."""
    present = target.select(*keys).distinct().withColumn("_present", F.lit(True))
    return updates.join(present, list(keys), "left").withColumn(
        "action", F.when(F.col("_present"), F.lit("update")).otherwise(F.lit("insert"))
    ).drop("_present")
