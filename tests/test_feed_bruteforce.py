"""Feed jobs against a plain-Python reading of the same records."""

import datetime as dt
import math
import re

import pandas as pd
import pytest

from vendorscope.plans import feed

PATTERN = re.compile(r"^(\d{4})-(\d{1,2})-(\d{1,2})(?: (\d{2}):(\d{2}):(\d{2}))?$")


def parse(text):
    """Plain-Python date-text parser: (ok, value)."""
    if text is None:
        return True, None
    m = PATTERN.match(text.strip(" "))
    if not m:
        return False, None
    parts = [int(p) if p is not None else 0 for p in m.groups()]
    try:
        return True, dt.datetime(*parts)
    except ValueError:
        return False, None


def brute_force(data_dir):
    records = pd.read_parquet(f"{data_dir}/procurement_feed.parquet").drop_duplicates("feed_seq")
    good, bad = {}, {}
    for rec in records.to_dict("records"):
        po_ok, po = parse(rec["po_date"])
        is_ok, issue = parse(rec["issue_date"])
        if po_ok and is_ok:
            good[rec["feed_seq"]] = (rec, po, issue)
        else:
            reason = ",".join(n for n, ok in (("po_date", po_ok), ("issue_date", is_ok)) if not ok)
            bad[rec["feed_seq"]] = (rec, reason)
    return good, bad


@pytest.fixture(scope="module")
def store_root():
    import tempfile

    return tempfile.mkdtemp(prefix="feed-store-")


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_ingest_and_quarantine(spark, request, which, store_root):
    data_dir = request.getfixturevalue(which)
    good, bad = brute_force(data_dir)
    store = f"{store_root}/{which}"
    landed = {r["feed_seq"]: r for r in feed.ingest_feed(spark, data_dir, store).collect()}
    quarantined = {r["feed_seq"]: r for r in feed.quarantine_feed(spark, data_dir, store).collect()}
    assert set(landed) == set(good)
    assert set(quarantined) == set(bad)
    for seq, (rec, po, issue) in good.items():
        row = landed[seq]
        assert row["po_date"] == po and row["issue_date"] == issue
        price = rec["base_price"]
        assert (row["base_price"] is None) == (price is None or math.isnan(price))
    for seq, (rec, reason) in bad.items():
        row = quarantined[seq]
        assert row["reason"] == reason
        assert row["po_date_text"] == rec["po_date"] and row["issue_date_text"] == rec["issue_date"]


def test_batch_summary_and_late_lines(spark, sf001):
    good, bad = brute_force(sf001)
    raw = pd.read_parquet(f"{sf001}/procurement_feed.parquet")
    summary = {r["batch_id"]: r for r in feed.feed_batch_summary(spark, sf001).collect()}
    for batch, frame in raw.groupby("batch_id"):
        row = summary[batch]
        seqs = set(frame["feed_seq"])
        assert row["records"] == len(frame) and row["distinct_records"] == len(seqs)
        assert row["good"] == len(seqs & set(good)) and row["bad"] == len(seqs & set(bad))
    late = {r["feed_seq"]: r["lateness_days"] for r in feed.late_feed_lines(spark, sf001).collect()}
    expected = {}
    for seq, (rec, _, issue) in good.items():
        if issue is not None:
            elapsed = rec["arrived_at"].to_pydatetime() - issue
            if elapsed > dt.timedelta(days=30):
                expected[seq] = elapsed // dt.timedelta(days=1)
    assert late == expected
