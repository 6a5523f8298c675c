"""Audits of shortlists and forecasts.  Records that a test writes are made up for it."""

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest

from tests.feedkit import line, write_lines, write_suppliers
from tests.sqlcheck import duck
from vendorscope.config import BEST_FIRST
from vendorscope.plans import audit, forecast, shortlist, statements
from vendorscope.sources.tables import Sources, load_purchases


def world(folder, name, records):
    suppliers = [(s, 144, s, f"s{s}", "2010-01-01 00:00:00", None, "Active") for s in range(1, 6)]
    return Sources(
        write_lines(os.path.join(folder, f"{name}.parquet"), records),
        write_suppliers(os.path.join(folder, "suppliers.parquet"), suppliers),
        "", "",
    )


def lines():
    return [
        line(supplier=s, item=i, po=10 * s + i, price=float(5 * s + i), ordered=10.0, received=float(8 + s),
             issue=f"2024-{month:02d}-01 00:00:00", lead=float(3 * s))
        for s in range(1, 6) for i in (10, 11) for month in ((3, 9) if s > 2 else (4,))
    ]


def test_later_lines_change_nothing(spark, scratch_dir):
    then = dt.datetime(2024, 7, 1)
    early = [r for r in lines() if str(r["issue_date"]) < "2024-07"]
    expected = shortlist.shortlist_by_score(spark, world(scratch_dir, "early", early), BEST_FIRST.replace(as_of=then))
    rows = audit.shortlist_as_of(spark, world(scratch_dir, "all", lines()), then)
    assert sorted(rows.collect()) == sorted(expected.collect()) != []
    assert audit.shortlist_as_of(spark, world(scratch_dir, "all2", lines()), dt.datetime(2020, 1, 1)).count() == 0


def test_stability(spark, scratch_dir):
    data = world(scratch_dir, "all", lines())
    first, second = dt.datetime(2024, 7, 1), dt.datetime(2025, 1, 1)
    old, new = ({(r.item_id, r.supplier_id) for r in audit.shortlist_as_of(spark, data, at).collect()} for at in (first, second))
    for row in audit.shortlist_stability(spark, data, first, second).collect():
        assert row.suppliers == sum(item == row.item_id for item, _ in old)
        assert row.stayed == sum(item == row.item_id for item, _ in old & new)
        assert row.stay_share == row.stayed / row.suppliers
    same = audit.shortlist_stability(spark, data, first, first).collect()
    assert same and all(r.stay_share == r.stay_share_clock == 1.0 for r in same)


def test_mixed_currencies(spark, scratch_dir):
    records = []
    for supplier, item, currency in [(1, 10, "usd"), (1, 10, "USD "), (2, 10, "EUR"), (2, 10, "BDT"), (3, 11, "USD"), (4, 11, "usd"), (9, 11, "EUR"), (5, 11, None)]:
        records.append({**line(supplier=supplier, item=item, po=1, price=2.0, ordered=1.0, received=1.0,
                               issue="2024-03-01 00:00:00", lead=1.0), "currency_code": currency})
    rows = audit.mixed_currency_prices(spark, world(scratch_dir, "money", records)).collect()
    assert [tuple(r) for r in rows] == [(10, ["BDT", "EUR", "USD"], 2, 1)]


def _by_key(frame, keys):
    return frame.sort_values(keys, na_position="first").reset_index(drop=True)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_off_shortlist_spend_matches_statement(spark, request, which):
    data_dir = request.getfixturevalue(which)
    keys = ["item_id", "currency", "uom"]
    expected = _by_key(duck(data_dir).execute(statements.statement("off_shortlist_spend")).fetchdf(), keys)
    found = _by_key(audit.off_shortlist_spend(spark, data_dir).toPandas(), keys)
    assert len(found) > 100
    pd.testing.assert_frame_equal(found, expected, check_dtype=False, rtol=1e-12)


def test_every_criterion_keeps_or_drops_the_whole_shortlist(spark, sf001):
    rows = audit.criterion_influence(spark, sf001).collect()
    base = shortlist.shortlist_by_score(spark, sf001).count()
    assert len(rows) == 9 and {row.kept + row.dropped for row in rows} == {base}


def test_shortlists_at_several_clocks_with_missing_ids_and_repeated_lines(spark, scratch_dir):
    gaps = [{**row, column: None} for row in lines()[::3] for column in ("supplier_id", "item_id", "issue_date", "base_price")]
    data = world(scratch_dir, "gaps", lines() + lines()[::2] + gaps)
    clocks = tuple(dt.datetime(2024, month, 1) for month in (2, 4, 7, 10))
    found = sorted(tuple(row) for row in audit.shortlists_at(spark, data, clocks).collect())
    each = {clock: audit.shortlist_as_of(spark, data, clock).collect() for clock in clocks}
    assert found == sorted((clock, row.item_id, row.supplier_id) for clock, rows in each.items() for row in rows)
    assert not each[clocks[0]] and each[clocks[1]] and each[clocks[3]]


def test_backtest_follows_the_shortlist_of_each_clock(spark, sf001):
    clocks = (dt.datetime(2021, 1, 1), dt.datetime(2023, 1, 1))
    lines = shortlist.scoped_lines(spark, sf001, BEST_FIRST).toPandas().dropna(subset=["supplier_id", "item_id", "issue_date"])
    expected = {}
    for clock in clocks:
        listed = {(r.item_id, r.supplier_id) for r in audit.shortlist_as_of(spark, sf001, clock).collect()}
        own = lines[(lines.issue_date > clock) & (lines.issue_date <= clock.replace(year=clock.year + 1))].copy()
        own["listed"] = [pair in listed for pair in zip(own.item_id, own.supplier_id)]
        own = own[own.groupby("item_id").listed.transform("nunique") == 2]
        price = own.base_price.where(own.base_price > 0)
        own["index"] = price / price.groupby(own.item_id).transform("mean")
        timed = own[own.order_qty.notna() & own.receive_qty.notna()]
        for group, part in own.groupby("listed"):
            full = timed[timed.listed == group]
            expected[clock, group] = (
                len(part), part.item_id.nunique(), part["index"].mean(), part.lead_days.mean(), (full.receive_qty >= full.order_qty).mean()
            )
    found = {(row.as_of, row.shortlisted): tuple(row)[2:] for row in audit.backtest_shortlist(spark, sf001, clocks).collect()}
    assert len(found) == 4 and found.keys() == expected.keys()
    for key, values in expected.items():
        assert found[key] == pytest.approx(values, rel=1e-12)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_forecasts_beat_the_mean_and_cover_every_new_line(spark, request, which):
    data_dir = request.getfixturevalue(which)
    cutoff = pd.Timestamp(2024, 1, 1)
    lines = load_purchases(spark, f"{data_dir}/procurement_info.parquet", None).toPandas()
    found = forecast.forecast_lead_days(spark, data_dir).toPandas()
    assert len(found) == (lines.po_date >= cutoff).sum()
    assert np.isfinite(found.predicted_lead_days).all()
    mean = lines[(lines.po_date < cutoff) & (lines.issue_date < cutoff)].lead_days.mean()
    known = found[found.lead_days.notna()]
    assert ((known.lead_days - known.predicted_lead_days) ** 2).sum() < 0.8 * ((known.lead_days - mean) ** 2).sum()


def test_forecast_of_lines_with_nothing_to_learn_from(spark, sf001):
    found = forecast.forecast_lead_days(spark, sf001, cutoff=dt.datetime(1990, 1, 1))
    assert found.count() > 0 and found.where("predicted_lead_days IS NOT NULL").count() == 0
