"""Estimate queries against exact brute-force answers and their stated error bounds."""

import math

import pandas as pd
import pytest

from vendorscope.plans import sketches


def _lines(data_dir):
    frame = pd.read_parquet(f"{data_dir}/procurement_info.parquet")
    for c in frame.select_dtypes("float").columns:
        frame.loc[frame[c].isna(), c] = None
    return frame


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_distinct_counts_within_bounds(spark, request, which):
    data_dir = request.getfixturevalue(which)
    lines = _lines(data_dir)
    got = {r[0]: r[1] for r in sketches.items_per_supplier(spark, data_dir).collect()}
    exact = lines[lines.supplier_id.notna()].groupby("supplier_id")["item_id"].nunique()
    assert set(got) == set(exact.index)
    for key, n in exact.items():
        assert abs(got[key] - n) <= max(1, 0.05 * n)
    got = {r[0]: r[1] for r in sketches.suppliers_per_item(spark, data_dir).collect()}
    exact = lines[lines.item_id.notna()].groupby("item_id")["supplier_id"].nunique()
    assert set(got) == set(exact.index)
    for key, n in exact.items():
        assert abs(got[key] - n) <= max(1, 0.05 * n)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_lead_quantiles_within_rank_error(spark, request, which):
    data_dir = request.getfixturevalue(which)
    lines = _lines(data_dir)
    usable = lines[lines.supplier_id.notna() & lines.lead_days.notna()]
    groups = {k: sorted(v) for k, v in usable.groupby("supplier_id")["lead_days"]}
    for row in sketches.lead_days_quantiles(spark, data_dir).collect():
        values = groups[row["supplier_id"]]
        n = len(values)
        assert row["lines"] == n
        slack = max(1, 0.01 * n)
        for q, got in ((0.5, row["median_lead"]), (0.9, row["p90_lead"])):
            assert got in values
            lo = values.index(got) + 1
            hi = n - values[::-1].index(got)
            target = q * n
            assert lo - slack <= target <= hi + slack, (row["supplier_id"], q, got)
    assert len(groups) == sketches.lead_days_quantiles(spark, data_dir).count()


def test_heavy_suppliers(spark, sf001):
    lines = _lines(sf001)
    counts = lines[lines.supplier_id.notna()].groupby("supplier_id").size()
    share = counts * 100.0 / counts.sum()
    got = {r[0]: r[1] for r in sketches.heavy_suppliers(spark, sf001).collect()}
    assert set(share[share >= 1].index) <= set(got)
    assert not set(share[share < 0.9].index) & set(got)
    for key, value in got.items():
        assert math.isclose(value, share[key], rel_tol=0.1)
