"""Published tables that change at one stroke and rewrite only what an update touches.

Layout of a table folder::

    _data/<write>/bucket=N/    Parquet files of one write, by bucket of the key
    _current.json              the schema, the number of buckets and the folder of each bucket

A write adds new folders and then switches ``_current.json`` to them in one rename, so readers
see the table before or after it, never in between; frames read earlier stay valid, since no
write deletes anything.  A failed write leaves the table as it was.  One writer at a time.  The
rename is atomic on HDFS and local disks; object stores promise less.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

POINTER = "_current.json"
BUCKET = "bucket"


def _paths(spark: SparkSession, *names: str):
    """Hadoop paths, and the file context that holds them."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    paths = [jvm.org.apache.hadoop.fs.Path(name) for name in names]
    uri = paths[0].getFileSystem(conf).makeQualified(paths[0]).toUri()
    return jvm.org.apache.hadoop.fs.FileContext.getFileContext(uri, conf), *paths


def read_manifest(spark: SparkSession, table: str) -> dict | None:
    """What ``_current.json`` says; None for a folder of plain files or none at all."""
    context, pointer = _paths(spark, f"{table}/{POINTER}")
    if not context.util().exists(pointer):
        return None
    stream = context.open(pointer)
    try:
        return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def _switch(spark: SparkSession, table: str, manifest: dict) -> None:
    jvm = spark.sparkContext._jvm
    context, new, pointer = _paths(spark, f"{table}/_next-{uuid.uuid4().hex}.json", f"{table}/{POINTER}")
    stream = new.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(new)
    stream.write(json.dumps(manifest).encode())
    stream.close()
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context.rename(new, pointer, options)


def _bucket(keys: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def _read_folders(spark: SparkSession, table: str, manifest: dict, folders: Sequence[str]) -> DataFrame:
    schema = StructType.fromJson(manifest["schema"])
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{table}/{folder}" for folder in folders])


def read_snapshot(spark: SparkSession, table: str) -> DataFrame | None:
    """The table as it stands now; None if it was not published in this layout."""
    manifest = read_manifest(spark, table)
    return None if manifest is None else _read_folders(spark, table, manifest, list(manifest["folders"].values()))


def _write_buckets(df: DataFrame, table: str, keys: Sequence[str], buckets: int) -> dict[str, str]:
    """Write ``df`` by bucket; returns the folder of each bucket that has rows."""
    spark, folder = df.sparkSession, f"_data/{uuid.uuid4().hex}"
    placed = df.withColumn(BUCKET, _bucket(keys, buckets)).hint("rebalance", BUCKET)
    placed.write.option("partitionOverwriteMode", "static").partitionBy(BUCKET).parquet(f"{table}/{folder}")
    context, path = _paths(spark, f"{table}/{folder}")
    names = [status.getPath().getName() for status in context.util().listStatus(path)]
    return {name.partition("=")[2]: f"{folder}/{name}" for name in names if name.startswith(f"{BUCKET}=")}


def replace_snapshot(df: DataFrame, table: str, keys: Sequence[str], buckets: int = 32) -> None:
    """Make ``df`` the whole table."""
    folders = _write_buckets(df, table, keys, buckets)
    _switch(df.sparkSession, table, {"schema": df.schema.jsonValue(), "buckets": buckets, "folders": folders})


def merge_into_snapshot(updates: DataFrame, table: str, keys: Sequence[str]) -> None:
    """Replace the rows whose key is in ``updates`` and add new ones, rewriting only the buckets of these keys."""
    spark = updates.sparkSession
    manifest = read_manifest(spark, table)
    if manifest is None:
        raise ValueError(f"{table} was not published as a snapshot")
    # At most one row per bucket.
    touched = [str(row[0]) for row in updates.select(_bucket(keys, manifest["buckets"])).distinct().collect()]
    folders = manifest["folders"]
    old = _read_folders(spark, table, manifest, [folders[bucket] for bucket in touched if bucket in folders])
    kept = old.join(updates.select(*keys).distinct(), list(keys), "left_anti").select(*old.columns)
    new = _write_buckets(kept.unionByName(updates.select(*old.columns)), table, keys, manifest["buckets"])
    _switch(spark, table, manifest | {"folders": folders | new})
