"""Feed landing, quarantine, restarts, re-deliveries and the streaming refresh.

All records are made up for the tests.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.feedkit import feed_record, line, write_feed_file, write_lines, write_suppliers
from vendorscope.config import BEST_FIRST
from vendorscope.operators.cleaning import filter_scope
from vendorscope.operators.features import build_features
from vendorscope.operators.scoring import composite_score
from vendorscope.plans.shortlist import shortlist_from_scores
from vendorscope.sources.tables import load_published, load_suppliers
from vendorscope.streaming import feed as feed_ops
from vendorscope.streaming import landing
from vendorscope.streaming.landing import (
    FeedStore,
    bootstrap_history,
    land_records,
    read_history,
    read_landed,
    read_quarantine,
    start_landing,
)
from vendorscope.streaming.refresh import start_refresh_on_arrival
from vendorscope.streaming.running_totals import PAIR_PROFILE, SUPPLIER_ACTIVITY, current_totals, start_running_totals


def batch_records():
    b1 = [feed_record(1, 1, supplier=1, item=10, po_date="2024-12-01", issue="2024-12-20 10:00:00"),
          feed_record(2, 1, supplier=2, item=10, po_date=" 2024-12-2 ", issue="2024-12-21"),
          feed_record(3, 1, supplier=3, item=10, po_date="03/12/2024", issue="2024-12-22")]
    b2 = [feed_record(4, 2, supplier=1, item=11, po_date="2024-12-05", issue="N/A"),
          feed_record(5, 2, supplier=2, item=11, po_date="", issue="2024-13-01"),
          feed_record(6, 2, supplier=3, item=11, po_date=None, issue=None, price=float("nan"))]
    b3 = [feed_record(7, 3, supplier=1, item=10, po_date="2024-12-07", issue="2024-12-30 08:00:00", price=12.5),
          feed_record(8, 3, supplier=2, item=10, po_date="2024-12-08", issue="2019-06-30")]
    return b1, b2, b3


def test_landing_exactly_once_with_redelivery(spark, scratch_dir):
    b1, b2, b3 = batch_records()
    feed = os.path.join(scratch_dir, "feed")
    write_feed_file(feed, "001.parquet", b1)
    write_feed_file(feed, "002.parquet", b2)
    write_feed_file(feed, "003.parquet", b1 + b3)  # batch 1 re-delivered with batch 3
    store = FeedStore(os.path.join(scratch_dir, "store"))
    start_landing(spark, feed, store, max_files_per_trigger=1).awaitTermination()

    landed = {r["feed_seq"]: r for r in read_landed(spark, store).collect()}
    assert sorted(landed) == [1, 2, 6, 7, 8]
    assert landed[2]["po_date"] == dt.datetime(2024, 12, 2)
    assert landed[1]["issue_date"] == dt.datetime(2024, 12, 20, 10)
    assert landed[6]["po_date"] is None and landed[6]["base_price"] is None
    bad = {r["feed_seq"]: r for r in read_quarantine(spark, store).collect()}
    assert sorted(bad) == [3, 4, 5]
    assert bad[3]["reason"] == "po_date" and bad[3]["po_date_text"] == "03/12/2024"
    assert bad[4]["reason"] == "issue_date"
    assert bad[5]["reason"] == "po_date,issue_date"


def test_a_first_delivery_looks_for_no_earlier_ones(spark, scratch_dir, monkeypatch):
    b1, b2, _ = batch_records()
    feed, store = os.path.join(scratch_dir, "feed"), FeedStore(os.path.join(scratch_dir, "store"))
    records = spark.read.parquet(os.path.dirname(write_feed_file(feed, "1.parquet", b1 + b2 + b1)))
    read, looked = landing._read_landed, []
    monkeypatch.setattr(landing, "_read_landed", lambda spark, table, columns: looked.append(table) or read(spark, table, columns))
    land_records(records, store, "first")
    land_records(records, store, "first")  # a repeat replaces what it landed
    assert not looked
    land_records(records, store, "second")
    assert looked == [store.history_landed, store.quarantine]
    assert sorted(r["feed_seq"] for r in read_landed(spark, store).collect()) == [1, 2, 6]
    assert sorted(r["feed_seq"] for r in read_quarantine(spark, store).collect()) == [3, 4, 5]


def test_each_date_text_is_matched_once(spark, scratch_dir):
    b1, b2, _ = batch_records()
    records = spark.read.parquet(os.path.dirname(write_feed_file(os.path.join(scratch_dir, "feed"), "1.parquet", b1 + b2)))
    parsed = feed_ops.parse_records(records)
    plan = parsed.select("reason", "po_date_parsed", "issue_date_parsed")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") == 2 and "regexp_extract" not in plan
    reasons = {r["feed_seq"]: r["reason"] for r in parsed.collect()}
    assert reasons == {1: None, 2: None, 3: "po_date", 4: "issue_date", 5: "po_date,issue_date", 6: None}


def test_restart_and_replay_add_nothing_twice(spark, scratch_dir):
    b1, b2, b3 = batch_records()
    feed = os.path.join(scratch_dir, "feed")
    store = FeedStore(os.path.join(scratch_dir, "store"))
    write_feed_file(feed, "001.parquet", b1)
    start_landing(spark, feed, store).awaitTermination()
    write_feed_file(feed, "002.parquet", b2)
    write_feed_file(feed, "003.parquet", b3 + b2)
    start_landing(spark, feed, store, max_files_per_trigger=1).awaitTermination()
    # A replayed micro-batch lands again without effect.
    land_records(spark.read.parquet(os.path.join(feed, "003.parquet")), store)
    counts = read_landed(spark, store).groupBy("feed_seq").count().collect()
    assert sorted(r["feed_seq"] for r in counts) == [1, 2, 6, 7, 8]
    assert all(r["count"] == 1 for r in counts)
    assert read_quarantine(spark, store).count() == 3


def _world(scratch_dir):
    base = [line(supplier=s, item=i, po=10 * s + i, price=float(5 * s + i), ordered=10.0, received=float(8 + s),
                 issue=f"2024-11-{10 + s:02d} 00:00:00", lead=float(3 * s))
            for s in (1, 2, 3) for i in (10, 11)]
    purchases = write_lines(os.path.join(scratch_dir, "procurement_info.parquet"), base)
    suppliers = write_suppliers(
        os.path.join(scratch_dir, "supplier_info.parquet"),
        [(1, 144, 1, "one", "2010-01-01 00:00:00", None, "Active"),
         (2, 144, 2, "two", "2015-06-01 00:00:00", None, "Active"),
         (3, 144, 3, "three", "2020-03-01 00:00:00", None, "Active")],
    )
    return purchases, suppliers


@pytest.mark.parametrize("per_trigger", [1, None])
def test_refresh_on_arrival_equals_batch_recompute(spark, scratch_dir, per_trigger):
    purchases, suppliers = _world(scratch_dir)
    b1, b2, b3 = batch_records()
    feed = os.path.join(scratch_dir, "feed")
    for i, records in enumerate([b1, b2, b3 + b1], start=1):
        write_feed_file(feed, f"{i:03d}.parquet", records)
    target = os.path.join(scratch_dir, "published")
    config = BEST_FIRST.replace(as_of=dt.datetime(2025, 1, 4))
    store = FeedStore(os.path.join(scratch_dir, "store"))
    start_refresh_on_arrival(spark, feed, purchases, suppliers, target, store, config,
                             max_files_per_trigger=per_trigger).awaitTermination()
    published = {tuple(r) for r in load_published(spark, target).collect()}

    records = spark.read.parquet(feed)
    good = feed_ops.accepted(feed_ops.parse_records(feed_ops.one_per_record(records)))
    all_lines = spark.read.parquet(purchases).unionByName(good.drop("feed_seq", "batch_id", "arrived_at"))
    scoped = filter_scope(all_lines.where("unit_id = 144"), 1, 11)
    scored = composite_score(build_features(scoped, load_suppliers(spark, suppliers, 144), config.as_of))
    expected = {tuple(r) for r in shortlist_from_scores(scored, config).collect()}
    assert published == expected and published
    history = read_history(spark, store)
    assert history.count() == 6 + 5
    assert history.where(F.col("feed_seq").isNull()).count() == 6


def test_refresh_keeps_pair_sums_of_its_own_scope_only(spark, scratch_dir):
    _, suppliers = _world(scratch_dir)
    others = ({}, {"unit": 7}, {"item_type": 2}, {"item_type": None}, {"org": 12}, {"org": None}, {"supplier": None}, {"item": None})
    lines = [line(**{"supplier": s, "item": 10, "price": 5.0 * s, **other}) for s in (1, 2, 2) for other in others]
    purchases = write_lines(os.path.join(scratch_dir, "lines.parquet"), lines)
    arrived = [feed_record(i, 1, **{"supplier": 3, "item": 10, "price": 9.0, **other}) for i, other in enumerate(others)]
    feed = os.path.join(scratch_dir, "feed")
    write_feed_file(feed, "1.parquet", arrived)
    target, config = os.path.join(scratch_dir, "published"), BEST_FIRST.replace(as_of=dt.datetime(2025, 1, 4))
    store = FeedStore(os.path.join(scratch_dir, "store"))
    start_refresh_on_arrival(spark, feed, purchases, suppliers, target, store, config).awaitTermination()

    (name,) = os.listdir(store.totals(""))
    for part in ("base", "landed"):
        kept = spark.read.parquet(f"{store.totals(name)}/{part}")
        assert {(r["unit_id"], r["item_id"]) for r in kept.collect()} == {(144, 10), (144, None)}
    assert read_history(spark, store).count() == len(lines) + len(arrived)
    scoped = filter_scope(read_history(spark, store).where("unit_id = 144"), 1, 11)
    scored = composite_score(build_features(scoped, load_suppliers(spark, suppliers, 144), config.as_of))
    published = [tuple(r) for r in load_published(spark, target).collect()]
    assert sorted(published) == sorted(tuple(r) for r in shortlist_from_scores(scored, config).collect())
    assert len(published) == 3


def test_running_totals_match_batch(spark, scratch_dir):
    purchases, _ = _world(scratch_dir)
    b1, b2, b3 = batch_records()
    feed = os.path.join(scratch_dir, "feed")
    write_feed_file(feed, "001.parquet", b1 + b2)
    store = FeedStore(os.path.join(scratch_dir, "store"))
    spec = PAIR_PROFILE
    start_running_totals(spark, feed, store, spec).awaitTermination()
    write_feed_file(feed, "002.parquet", b3 + b1)
    start_running_totals(spark, feed, store, spec).awaitTermination()
    got = {tuple(r) for r in current_totals(spark, purchases, store, spec).collect()}

    bootstrap_history(spark, purchases, store)
    land_records(spark.read.parquet(feed), store)
    history = read_history(spark, store)
    keys = list(spec.tally.keys)
    exact = lambda column: F.col(column).cast("decimal(22,6)")

    expected = {
        tuple(r)
        for r in history.where(F.col("supplier_id").isNotNull() & F.col("item_id").isNotNull())
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count("po_id").alias("po_lines"),
            F.coalesce(F.sum(exact("receive_qty")), F.lit(0)).cast("double").alias("received"),
            F.sum(exact("base_price")).cast("double").alias("price_sum"),
            F.count("base_price").alias("price_count"),
            F.max("issue_date").alias("last_issue"),
        )
        .collect()
    }
    assert got == expected

    activity = SUPPLIER_ACTIVITY
    start_running_totals(spark, feed, store, activity).awaitTermination()
    rows = {(r["unit_id"], r["supplier_id"]): r for r in current_totals(spark, purchases, store, activity).collect()}
    assert rows[(144, 1)]["lines"] == history.where("supplier_id = 1").count()


def test_continuous_landing_with_a_processing_time_trigger(spark, scratch_dir):
    b1, b2, _ = batch_records()
    feed = os.path.join(scratch_dir, "feed")
    write_feed_file(feed, "001.parquet", b1)
    store = FeedStore(os.path.join(scratch_dir, "store"))
    query = start_landing(spark, feed, store, processing_time="1 second")
    try:
        query.processAllAvailable()
        write_feed_file(feed, "002.parquet", b2)
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(r["feed_seq"] for r in read_landed(spark, store).collect()) == [1, 2, 6]
    assert sorted(r["feed_seq"] for r in read_quarantine(spark, store).collect()) == [3, 4, 5]


def test_refresh_on_arrival_survives_a_restart(spark, scratch_dir):
    purchases, suppliers = _world(scratch_dir)
    b1, b2, b3 = batch_records()
    feed = os.path.join(scratch_dir, "feed")
    target = os.path.join(scratch_dir, "published")
    config = BEST_FIRST.replace(as_of=dt.datetime(2025, 1, 4))
    store = FeedStore(os.path.join(scratch_dir, "store"))
    write_feed_file(feed, "001.parquet", b1)
    start_refresh_on_arrival(spark, feed, purchases, suppliers, target, store, config).awaitTermination()
    write_feed_file(feed, "002.parquet", b2 + b1)
    write_feed_file(feed, "003.parquet", b3)
    start_refresh_on_arrival(spark, feed, purchases, suppliers, target, store, config).awaitTermination()
    published = {tuple(r) for r in load_published(spark, target).collect()}

    records = spark.read.parquet(feed)
    good = feed_ops.accepted(feed_ops.parse_records(feed_ops.one_per_record(records)))
    all_lines = spark.read.parquet(purchases).unionByName(good.drop("feed_seq", "batch_id", "arrived_at"))
    scoped = filter_scope(all_lines.where("unit_id = 144"), 1, 11)
    scored = composite_score(build_features(scoped, load_suppliers(spark, suppliers, 144), config.as_of))
    assert published == {tuple(r) for r in shortlist_from_scores(scored, config).collect()}


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_deliveries_of_only_good_or_only_bad_records(spark, scratch_dir, order):
    good = [feed_record(1, 1, supplier=1, item=10, po_date="2024-12-01", issue="2024-12-20")]
    bad = [feed_record(2, 2, supplier=1, item=10, po_date="x", issue="2024-12-20")]
    feed, store = os.path.join(scratch_dir, "feed"), FeedStore(os.path.join(scratch_dir, "store"))
    for i in order:
        write_feed_file(feed, f"{i}.parquet", (good, bad)[i])
        start_landing(spark, feed, store).awaitTermination()
        assert read_quarantine(spark, store).count() + read_landed(spark, store).count() == 1 + (i != order[0])
    assert [r["feed_seq"] for r in read_landed(spark, store).collect()] == [1]
    assert [r["feed_seq"] for r in read_quarantine(spark, store).collect()] == [2]


def test_totals_count_late_deliveries_once_and_hold_large_sums(spark, scratch_dir):
    purchases, _ = _world(scratch_dir)
    feed, store = os.path.join(scratch_dir, "feed"), FeedStore(os.path.join(scratch_dir, "store"))
    lines = [feed_record(i, i, supplier=9, item=10, po_date="2024-12-01", issue="2024-12-20", price=8e12) for i in (1, 2, 3)]
    recent, late = lines[:2], {**lines[2], "arrived_at": lines[2]["arrived_at"] - dt.timedelta(days=300)}
    write_feed_file(feed, "1.parquet", recent)
    start_running_totals(spark, feed, store, PAIR_PROFILE).awaitTermination()
    write_feed_file(feed, "2.parquet", [late, recent[0]])
    start_running_totals(spark, feed, store, PAIR_PROFILE).awaitTermination()
    row = current_totals(spark, purchases, store, PAIR_PROFILE).where("supplier_id = 9").first()
    assert (row["lines"], row["price_sum"]) == (3, 2.4e13)
