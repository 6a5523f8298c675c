import datetime as dt
import math
from collections import Counter, defaultdict

import pytest

from vendorscope.plans.repair import repair_purchases
from vendorscope.sources.tables import load_purchases

DAY = dt.timedelta(days=1)


def repaired(rows):
    """The same rules, line by line."""
    text = lambda value: value.strip(" ").upper() if isinstance(value, str) else value
    rules = {
        "supplier_id": [("po_id",), ("item_id", "supplier_name")], "po_id": [("unit_id", "po_no")], "item_id": [("supplier_id", "item_name")],
    }
    told = defaultdict(set)
    for row in rows:
        for column, keys in ((c, k) for c, all_keys in rules.items() for k in all_keys):
            told[column, keys, tuple(text(row[k]) for k in keys)].add(row[column])
    for row in rows:
        new = {}
        for column, all_keys in rules.items():
            for keys in all_keys:
                own = tuple(text(row[k]) for k in keys)
                candidates = told[column, keys, own] - {None}
                if None not in own and len(candidates) == 1:
                    new.setdefault(column, *candidates)
        if None not in (row["total_amount"], row["total_qty"]) and row["total_qty"]:
            new["base_price"] = row["total_amount"] / row["total_qty"]
        new |= {"order_qty": row["total_qty"], "receive_qty": row["transaction_qty"]}
        if None not in (row["po_date"], row["lead_days"]):
            new["issue_date"] = row["po_date"] + row["lead_days"] * DAY
        if None not in (row["po_date"], row["issue_date"]):
            new["lead_days"] = float(math.floor((row["issue_date"] - row["po_date"]) / DAY))
        filled = [c for c in row if row[c] is None and new.get(c) is not None]
        yield tuple((row | {c: new[c] for c in filled}).values()) + (tuple(filled),)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_only_certain_values_are_filled(spark, data_root, folder):
    lines = [row.asDict() for row in load_purchases(spark, f"{data_root}/{folder}/procurement_info.parquet", None).collect()]
    found = repair_purchases(spark, f"{data_root}/{folder}")
    assert found.columns == [*lines[0], "filled"]
    got = Counter(tuple(row)[:-1] + (tuple(row.filled),) for row in found.collect())
    expected = Counter(repaired(lines))
    assert got == expected
    assert any(row[-1] for row in expected)
