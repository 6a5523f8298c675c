"""Readers: declared schema, missing columns, NaN handling, unit filter at the scan."""

import contextlib
import io
import os

import pandas as pd
import pytest

from vendorscope.sources.schemas import PURCHASE_LINE_COLUMNS
from vendorscope.sources.tables import load_purchases, load_suppliers


def test_missing_column_is_an_error(spark, odd, scratch_dir):
    path = os.path.join(scratch_dir, "lines")
    spark.read.parquet(f"{odd}/procurement_info.parquet").drop("lead_days").write.parquet(path)
    with pytest.raises(ValueError, match="lead_days"):
        load_purchases(spark, path)


def test_nan_becomes_null_and_repeats_stay(spark, odd):
    raw = pd.read_parquet(f"{odd}/procurement_info.parquet")
    raw = raw[raw.unit_id == 144]
    got = load_purchases(spark, f"{odd}/procurement_info.parquet").toPandas()
    assert list(got.columns) == list(PURCHASE_LINE_COLUMNS)
    assert len(got) == len(raw)
    for c in ("base_price", "lead_days", "receive_qty"):
        assert got[c].isna().sum() == raw[c].isna().sum()
    assert int(got.duplicated().sum()) == int(raw.duplicated().sum())


def test_unit_filter_reaches_the_scan(spark, odd):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        load_suppliers(spark, f"{odd}/supplier_info.parquet", 145).explain(mode="formatted")
    assert "EqualTo(unit_id,145)" in out.getvalue()
