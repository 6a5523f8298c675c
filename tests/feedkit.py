"""Builders of small, made-up procurement tables and feed files for tests.

Every name, id and number here is invented for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from vendorscope.sources.schemas import FEED_SCHEMA, PURCHASE_LINE_SCHEMA, SUPPLIER_SCHEMA

_ARROW = {
    "LongType()": pa.int64(),
    "DoubleType()": pa.float64(),
    "StringType()": pa.string(),
    "TimestampNTZType()": pa.timestamp("us"),
}


def arrow_schema(spark_schema) -> pa.Schema:
    return pa.schema([(f.name, _ARROW[repr(f.dataType)]) for f in spark_schema.fields])


def line(unit=144, supplier=1, item=10, po=1, price=10.0, ordered=5.0, received=5.0,
         po_date="2024-12-01 00:00:00", issue="2024-12-10 00:00:00", lead=9.0, item_type=1, org=11, **extra):
    rec = {f.name: None for f in PURCHASE_LINE_SCHEMA.fields}
    rec.update(unit_id=unit, item_type_id=item_type, purchase_org_id=org, supplier_id=supplier, item_id=item,
               po_id=po, base_price=price, order_qty=ordered, receive_qty=received, lead_days=lead,
               total_amount=None if price is None or ordered is None else price * ordered,
               currency_code="USD", po_type="Local", purchase_org="Central")
    rec["po_date"] = po_date
    rec["issue_date"] = issue
    rec.update(extra)
    return rec


def feed_record(seq: int, batch: int, **kwargs) -> dict:
    rec = line(**kwargs)
    rec["feed_seq"] = seq
    rec["batch_id"] = batch
    rec["arrived_at"] = dt.datetime(2025, 1, 1) + dt.timedelta(hours=2 * (batch - 1), minutes=seq % 60)
    return rec


def write_feed_file(folder: str, name: str, records: list[dict]) -> str:
    os.makedirs(folder, exist_ok=True)
    schema = arrow_schema(FEED_SCHEMA)
    cols = {f.name: [r.get(f.name) for r in records] for f in schema}
    path = os.path.join(folder, name)
    pq.write_table(pa.table(cols, schema=schema), path)
    return path


def write_lines(path: str, records: list[dict]) -> str:
    schema = arrow_schema(PURCHASE_LINE_SCHEMA)
    conv = []
    for r in records:
        r = dict(r)
        for k in ("po_date", "issue_date"):
            r[k] = dt.datetime.fromisoformat(r[k]) if r[k] else None
        conv.append(r)
    pq.write_table(pa.table({f.name: [r[f.name] for r in conv] for f in schema}, schema=schema), path)
    return path


def write_suppliers(path: str, rows: list[tuple]) -> str:
    schema = arrow_schema(SUPPLIER_SCHEMA)
    cols = list(zip(*rows)) if rows else [[] for _ in schema]
    data = {}
    for f, values in zip(schema, cols):
        values = list(values)
        if f.name == "registration_date":
            values = [dt.datetime.fromisoformat(v) if v else None for v in values]
        data[f.name] = values
    pq.write_table(pa.table(data, schema=schema), path)
    return path
