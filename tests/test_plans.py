"""Physical plan shape: pushdown, pruning, a single fact scan, no Python evaluation."""

import contextlib
import io
import re

import pytest

from vendorscope.plans import audit, reports, shortlist, sketches


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_flagship_reads_lines_with_pushdown_and_pruning(spark, sf001):
    """One full scan for the pair statistics and one narrow scan for supplier totals."""
    text = plan_text(shortlist.shortlist_by_score(spark, sf001))
    pushed = re.findall(r"procurement_info\.parquet\]\nPushedFilters: \[([^\n]*)\]", text)
    schemas = re.findall(r"procurement_info\.parquet\]\nPushedFilters: [^\n]*\nReadSchema: ([^\n]*)", text)
    assert len(pushed) == len(schemas) == 2
    for filters in pushed:
        for f in ("EqualTo(unit_id,144)", "EqualTo(item_type_id,1)", "EqualTo(purchase_org_id,11)"):
            assert f in filters
    for schema in schemas:
        for unused in ("item_name", "supplier_name", "po_no", "currency_code", "transaction_value"):
            assert unused not in schema
    narrow = min(schemas, key=len)
    for heavy in ("base_price", "receive_qty", "order_qty", "lead_days", "issue_date"):
        assert heavy not in narrow


@pytest.mark.parametrize(
    "job",
    [
        shortlist.shortlist_by_score,
        shortlist.shortlist_all_units,
        reports.supplier_scorecard,
        reports.duplicate_lines,
        reports.model_report,
        sketches.lead_days_quantiles,
    ],
)
def test_no_python_evaluation(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in text


def test_item_windows_are_partitioned(spark, sf001):
    text = plan_text(shortlist.shortlist_all_units(spark, sf001))
    windows = re.findall(r"\(\d+\) Window\nInput[^\n]*\nArguments: ([^\n]*)", text)
    assert windows
    for args in windows:
        assert re.search(r"\[unit_id#\d+L?, item_id#\d+L?\]", args), args


def test_backtest_moves_pair_sums_before_repeating_them_per_clock(spark, sf001):
    text = plan_text(audit.backtest_shortlist(spark, sf001))
    keys = [re.findall(r"(\w+)#", found) for found in re.findall(r"Arguments: hashpartitioning\(([^\n]*)", text)]
    assert ["unit_id", "supplier_id", "item_id"] in keys
    assert not [found for found in keys if {"as_of", "unit_id", "supplier_id", "item_id"} <= set(found)]
    # The totals of an item and its window share one exchange.
    assert keys.count(["as_of", "item_id"]) == 1 and ["as_of", "item_id", "shortlisted"] not in keys
