"""Declared schemas of the procurement tables.

Every reader selects and casts to these schemas, so downstream jobs never
depend on inferred types.  Timestamps are naive (``timestamp_ntz``).
"""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def _fields(spec: str) -> list[T.StructField]:
    """Nullable fields from a ``"name type, name type"`` column list."""
    out = []
    for column in spec.split(","):
        name, type_name = column.split()
        out.append(T.StructField(name, _TYPES[type_name], True))
    return out


# Purchase-order lines: 27 columns in extract order.
PURCHASE_LINE_DDL = (
    "unit_id bigint, item_type_id bigint, purchase_org_id bigint, purchase_org string, "
    "po_type string, supplier_id bigint, supplier_name string, po_no string, po_id bigint, "
    "item_id bigint, item_name string, currency_code string, po_net_value double, "
    "total_amount double, total_qty double, uom_name string, base_price double, "
    "order_qty double, final_price double, reference_qty double, receive_qty double, "
    "rest_qty double, po_date timestamp_ntz, issue_date timestamp_ntz, "
    "transaction_qty double, transaction_value double, lead_days double"
)
PURCHASE_LINE_SCHEMA = T.StructType(_fields(PURCHASE_LINE_DDL))
PURCHASE_LINE_COLUMNS: tuple[str, ...] = tuple(PURCHASE_LINE_SCHEMA.fieldNames())

# Supplier master extract.
SUPPLIER_DDL = (
    "row_seq bigint, unit_id bigint, supplier_id bigint, supplier_name string, "
    "registration_date timestamp_ntz, bin string, status string"
)
SUPPLIER_SCHEMA = T.StructType(_fields(SUPPLIER_DDL))

# Arriving purchase lines: sender record number, delivery batch, arrival time,
# then the purchase-line columns with both dates as raw text.
FEED_SCHEMA = T.StructType(
    _fields("feed_seq bigint, batch_id bigint, arrived_at timestamp_ntz")
    + [
        T.StructField(f.name, T.StringType(), True) if f.name in ("po_date", "issue_date") else f
        for f in PURCHASE_LINE_SCHEMA.fields
    ]
)

# The published shortlist table.
SHORTLIST_DDL = (
    "unit_id bigint, item_id bigint, supplier_id bigint, supplier_rank double, "
    "recency double, inserted_at timestamp_ntz"
)
SHORTLIST_SCHEMA = T.StructType(_fields(SHORTLIST_DDL))
SHORTLIST_COLUMNS: tuple[str, ...] = tuple(SHORTLIST_SCHEMA.fieldNames())
SHORTLIST_KEY: tuple[str, ...] = ("item_id", "supplier_id")
