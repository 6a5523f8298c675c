"""A small hand-checked case: features, scores and both shortlist presets."""

import datetime as dt

import pytest

from vendorscope.config import AS_WRITTEN, BEST_FIRST, FEATURES
from vendorscope.operators.features import build_features
from vendorscope.operators.scoring import composite_score, keep_top, rank_in_item
from vendorscope.plans.shortlist import shortlist_from_scores
from vendorscope.sources.schemas import PURCHASE_LINE_SCHEMA, SUPPLIER_SCHEMA

AS_OF = dt.datetime(2024, 2, 1)

SUPPLIERS = [
    (1, 144, 10, "a", "2020-01-01", "BIN-1", "Active"),
    (2, 144, 20, "b", "2022-01-01", None, "Active"),
    (3, 144, 30, "c", "2022-01-01", None, "active"),
    (4, 144, 40, "d", "2023-12-01", None, "Active"),
    (5, 144, 10, "a again", "2023-06-01", None, "Active"),  # later copy: dropped
    (6, 145, 50, "e", "2019-01-01", None, "Active"),  # other unit
    (7, 144, 60, "f", "2010-01-01", None, "Blocked"),  # no purchases
]

# (unit, type, org, supplier, item, po, price, ordered, received, issue, lead)
LINES = [
    (144, 1, 11, 10, 100, 1, 100.0, 100.0, 100.0, "2024-01-10", 5.0),
    (144, 1, 11, 10, 100, 1, 110.0, 200.0, 200.0, "2024-01-20", 7.0),
    (144, 1, 11, 20, 100, 2, 125.0, 120.0, 100.0, "2024-01-15", 10.0),
    (144, 1, 11, 30, 100, 3, 125.0, 100.0, 60.0, "2024-01-05", 12.0),
    (144, 1, 11, 40, 100, 4, 150.0, 100.0, 20.0, "2024-01-01", 20.0),
    (144, 1, 11, 10, 200, 5, 50.0, 400.0, 400.0, "2024-01-25", 4.0),
    (144, 1, 11, 20, 200, 6, 60.0, 100.0, 90.0, "2024-01-12", 9.0),
    (144, 1, 11, 30, 200, 7, 60.0, 100.0, 90.0, "2024-01-12", 9.0),
    (144, 1, 11, 50, 100, 8, 1.0, 10.0, 10.0, "2024-01-30", 1.0),  # not in this unit's master
    (145, 1, 11, 10, 100, 9, 1.0, 10.0, 10.0, "2024-01-30", 1.0),  # other unit
    (144, 2, 11, 10, 100, 10, 1.0, 10.0, 10.0, "2024-01-30", 1.0),  # other item type
    (144, 1, 12, 10, 100, 11, 1.0, 10.0, 10.0, "2024-01-30", 1.0),  # other organization
    (144, 1, 11, 10, None, 12, 1.0, 10.0, 10.0, "2024-01-30", 1.0),  # no item: supplier total only
]

# item, supplier, nine features, score, ascending rank, descending rank
EXPECTED = [
    (100, 10, 105.0, 300.0, 6.0, 2, 4, 0.32, 49, 0.0, 12, 16.0, 4.0, 1.0),
    (100, 20, 125.0, 100.0, 10.0, 1, 2, 0.12, 25, 20.0, 17, 4.5, 3.0, 2.0),
    (100, 30, 125.0, 60.0, 12.0, 1, 2, 0.08, 25, 40.0, 27, -0.5, 2.0, 3.0),
    (100, 40, 150.0, 20.0, 20.0, 1, 1, 0.03, 2, 80.0, 31, -10.0, 1.0, 4.0),
    (200, 10, 50.0, 400.0, 4.0, 1, 4, 0.2, 49, 0.0, 7, 10.0, 3.0, 1.0),
    (200, 20, 60.0, 90.0, 9.0, 1, 2, 0.05, 25, 10.0, 20, -2.0, 1.5, 2.5),
    (200, 30, 60.0, 90.0, 9.0, 1, 2, 0.05, 25, 10.0, 20, -2.0, 1.5, 2.5),
]


def _frames(spark, lines=LINES, suppliers=SUPPLIERS):
    from pyspark.sql import functions as F

    sup = spark.createDataFrame(
        [(a, b, c, d, e, f, g) for a, b, c, d, e, f, g in suppliers],
        "row_seq long, unit_id long, supplier_id long, supplier_name string, registration_date string, bin string, status string",
    ).withColumn("registration_date", F.col("registration_date").cast("timestamp_ntz"))
    rows = []
    for unit, typ, org, sup_id, item, po, price, ordered, received, issue, lead in lines:
        rec = {f.name: None for f in PURCHASE_LINE_SCHEMA.fields}
        rec.update(
            unit_id=unit, item_type_id=typ, purchase_org_id=org, supplier_id=sup_id, item_id=item, po_id=po,
            base_price=price, order_qty=ordered, receive_qty=received, lead_days=lead,
        )
        rec["issue_date"] = dt.datetime.fromisoformat(issue) if issue else None
        rows.append(tuple(rec[f.name] for f in PURCHASE_LINE_SCHEMA.fields))
    lin = spark.createDataFrame(rows, PURCHASE_LINE_SCHEMA)
    return lin, sup.select(*SUPPLIER_SCHEMA.fieldNames())


def _scoped(lines):
    from vendorscope.operators.cleaning import filter_scope

    return filter_scope(lines.where("unit_id = 144"), 1, 11)


def test_features_scores_and_ranks(spark):
    lines, suppliers = _frames(spark)
    scored = composite_score(build_features(_scoped(lines), suppliers.where("unit_id = 144"), AS_OF))
    ranked = rank_in_item(rank_in_item(scored, "score", False, name="asc"), "score", True, name="desc")
    got = sorted(
        tuple(r) for r in ranked.select("item_id", "supplier_id", *FEATURES, "score", "asc", "desc").collect()
    )
    assert got == sorted(EXPECTED)


@pytest.mark.parametrize(
    "config, expected",
    [
        (BEST_FIRST, {(100, 10), (100, 20), (100, 30), (200, 10), (200, 20), (200, 30)}),
        (AS_WRITTEN, {(100, 40), (100, 30), (100, 20), (200, 10)}),
    ],
)
def test_shortlist_presets(spark, config, expected):
    lines, suppliers = _frames(spark)
    scored = composite_score(build_features(_scoped(lines), suppliers.where("unit_id = 144"), AS_OF))
    out = shortlist_from_scores(scored, config.replace(as_of=AS_OF))
    assert {(r["item_id"], r["supplier_id"]) for r in out.collect()} == expected


def test_single_supplier_item_scores_one(spark):
    lines, suppliers = _frames(spark, lines=[LINES[0]])
    scored = composite_score(build_features(_scoped(lines), suppliers, AS_OF)).collect()
    assert [r["score"] for r in scored] == [1.0]


def test_empty_scope_gives_empty_shortlist(spark):
    lines, suppliers = _frames(spark, lines=[LINES[-2]])
    out = shortlist_from_scores(composite_score(build_features(_scoped(lines), suppliers, AS_OF)), BEST_FIRST)
    assert out.count() == 0
    assert out.columns == ["unit_id", "item_id", "supplier_id", "supplier_rank", "recency", "inserted_at"]


def test_null_prices_and_order_ids(spark):
    line = (144, 1, 11, 10, 300, None, None, None, None, "2024-01-10", None)
    lines, suppliers = _frames(spark, lines=[line])
    row = build_features(_scoped(lines), suppliers, AS_OF).collect()[0]
    assert row["item_sup_freq"] == 0 and row["receive_qty"] == 0.0 and row["cost_lac"] == 0.0
    assert row["base_price"] is None and row["time_to_deliver"] is None and row["qty_deviance"] is None


@pytest.mark.parametrize("tied, kept", [(2, 0), (3, 3), (5, 5), (6, 0)])
def test_exact_ties_rule(spark, tied, kept):
    df = spark.createDataFrame([(1, 1, s, 7.0) for s in range(tied)], "unit_id long, item_id long, supplier_id long, score double")
    ranked = rank_in_item(df, "score", False)
    assert keep_top(ranked, 3, "exact").count() == kept


def test_all_units_contains_the_single_unit_run(spark, sf001):
    from vendorscope.plans import shortlist

    everyone = shortlist.shortlist_all_units(spark, sf001)
    one = shortlist.shortlist_by_score(spark, sf001)
    assert everyone.where("unit_id = 144").exceptAll(one).count() == 0
    assert one.exceptAll(everyone.where("unit_id = 144")).count() == 0
    assert everyone.select("unit_id").distinct().count() > 1
