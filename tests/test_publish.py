"""Replacement, upsert, change tagging and diff of the published shortlist."""

import datetime as dt
import os
import threading

import pytest
from pyspark.sql import functions as F

from tests.sqlcheck import assert_same_rows
from vendorscope.plans import publish, shortlist
from vendorscope.session import path_exists
from vendorscope.sources.schemas import SHORTLIST_SCHEMA
from vendorscope.sources.sinks import classify_changes, merge_by_key, replace_table, upsert_table
from vendorscope.sources.snapshots import read_manifest
from vendorscope.sources.tables import Sources, load_published

T0 = dt.datetime(2024, 12, 31, 22)
T1 = dt.datetime(2025, 1, 1)


def _table(spark, rows):
    return spark.createDataFrame(rows, SHORTLIST_SCHEMA)


def test_upsert_keeps_replaces_and_adds(spark, scratch_dir):
    target = os.path.join(scratch_dir, "published")
    _table(spark, [(145, 1, 100, 1.0, 5.0, T0), (144, 2, 200, 2.0, None, T0)]).write.parquet(target)
    updates = _table(spark, [(144, 2, 200, 1.0, 7.0, T1), (144, 3, 300, 3.0, 1.0, T1)])
    upsert_table(updates, target)
    once = sorted(tuple(r) for r in load_published(spark, target).collect())
    assert once == sorted([(145, 1, 100, 1.0, 5.0, T0), (144, 2, 200, 1.0, 7.0, T1), (144, 3, 300, 3.0, 1.0, T1)])
    upsert_table(updates, target)
    assert sorted(tuple(r) for r in load_published(spark, target).collect()) == once


def test_replace_is_whole_and_idempotent(spark, scratch_dir):
    target = os.path.join(scratch_dir, "published")
    _table(spark, [(145, 9, 900, 1.0, 1.0, T0)]).write.parquet(target)
    new = _table(spark, [(144, 1, 100, 1.5, 2.0, T1)])
    replace_table(new, target)
    replace_table(new, target)
    assert [tuple(r) for r in load_published(spark, target).collect()] == [(144, 1, 100, 1.5, 2.0, T1)]


def test_classify_and_merge(spark):
    target = _table(spark, [(145, 1, 100, 1.0, 5.0, T0)])
    updates = _table(spark, [(144, 1, 100, 2.0, 1.0, T1), (144, 1, 101, 1.0, 1.0, T1)])
    actions = {(r["item_id"], r["supplier_id"]): r["action"] for r in classify_changes(updates, target).collect()}
    assert actions == {(1, 100): "update", (1, 101): "insert"}
    assert merge_by_key(target, updates).count() == 2


def test_refresh_cycle_replaces_every_unit(spark, sf001, scratch_dir):
    base = Sources.from_dir(sf001)
    target = os.path.join(scratch_dir, "supplier_rank")
    spark.read.parquet(base.published).write.parquet(target)
    src = Sources(purchases=base.purchases, suppliers=base.suppliers, published=target)
    first = sorted(tuple(r) for r in publish.refresh_shortlist(spark, src).collect())
    again = sorted(tuple(r) for r in publish.refresh_shortlist(spark, src).collect())
    assert first == again
    assert {r[0] for r in first} == {144}
    diff = publish.shortlist_diff(spark, sf001)
    changes = {r["change"] for r in diff.collect()}
    assert changes <= {"added", "removed", "changed", "same"}
    assert path_exists(spark, target)


def test_readers_see_the_table_before_or_after_a_replacement(spark, scratch_dir):
    target = os.path.join(scratch_dir, "published")
    sizes = (200, 300)
    tables = [_table(spark, [(144, i, i, 1.0, 1.0, T0) for i in range(size)]) for size in sizes]
    replace_table(tables[0], target)
    opened_before = load_published(spark, target)
    seen, done = [], threading.Event()

    def read():
        while not done.is_set():
            seen.append(load_published(spark, target).count())

    reader = threading.Thread(target=read)
    reader.start()
    for turn in range(1, 7):
        replace_table(tables[turn % 2], target)
    done.set()
    reader.join()
    assert seen and set(seen) <= set(sizes)
    assert opened_before.count() == sizes[0]


def test_failed_replacement_leaves_the_table(spark, scratch_dir):
    target = os.path.join(scratch_dir, "published")
    replace_table(_table(spark, [(144, 1, 100, 1.5, 2.0, T1)]), target)
    broken = _table(spark, [(144, 2, 200, 1.0, 1.0, T1)]).withColumn("recency", F.raise_error(F.lit("made to fail")))
    with pytest.raises(Exception, match="made to fail"):
        replace_table(broken.withColumn("recency", F.col("recency").cast("double")), target)
    assert [row.item_id for row in load_published(spark, target).collect()] == [1]


def test_upsert_rewrites_only_the_buckets_of_its_keys(spark, scratch_dir):
    target = os.path.join(scratch_dir, "published")
    replace_table(_table(spark, [(144, i, i, 1.0, 1.0, T0) for i in range(500)]), target)
    before = read_manifest(spark, target)["folders"]
    upsert_table(_table(spark, [(144, 7, 7, 2.0, 1.0, T1), (144, 900, 900, 3.0, 1.0, T1)]), target)
    after = read_manifest(spark, target)["folders"]
    assert len(before) == 32 and sum(before[bucket] != after[bucket] for bucket in before) in (1, 2)
    ranks = {row.item_id: row.supplier_rank for row in load_published(spark, target).collect()}
    assert ranks == {i: 1.0 for i in range(500)} | {7: 2.0, 900: 3.0}


def test_empty_table(spark, scratch_dir):
    target = os.path.join(scratch_dir, "published")
    replace_table(_table(spark, []), target)
    assert load_published(spark, target).count() == 0
    upsert_table(_table(spark, [(144, 1, 1, 1.0, None, T1)]), target)
    assert load_published(spark, target).count() == 1


def test_upsert_cycle_on_published_copy(spark, sf001, scratch_dir):
    base = Sources.from_dir(sf001)
    target = os.path.join(scratch_dir, "supplier_rank")
    spark.read.parquet(base.published).write.parquet(target)
    before = load_published(spark, target).toPandas()
    src = Sources(purchases=base.purchases, suppliers=base.suppliers, published=target)
    fresh = shortlist.shortlist_by_score(spark, src).toPandas()
    merged = publish.upsert_shortlist(spark, src).toPandas()
    again = publish.upsert_shortlist(spark, src).toPandas()
    key = ["item_id", "supplier_id"]
    assert not merged.duplicated(key).any()
    assert_same_rows(again, merged)
    new_keys = set(map(tuple, fresh[key].values.tolist()))
    kept = before[[k not in new_keys for k in map(tuple, before[key].values.tolist())]]
    assert len(merged) == len(kept) + len(fresh)
