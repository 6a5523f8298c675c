"""Declared schemas, table readers, sinks and the model store."""

from vendorscope.sources.schemas import (
    FEED_SCHEMA,
    PURCHASE_LINE_SCHEMA,
    SHORTLIST_SCHEMA,
    SUPPLIER_SCHEMA,
)
from vendorscope.sources.tables import (
    JdbcSource,
    Sources,
    load_feed,
    load_published,
    load_purchases,
    load_suppliers,
    read_table,
)

__all__ = [
    "FEED_SCHEMA",
    "PURCHASE_LINE_SCHEMA",
    "SHORTLIST_SCHEMA",
    "SUPPLIER_SCHEMA",
    "JdbcSource",
    "Sources",
    "load_feed",
    "load_published",
    "load_purchases",
    "load_suppliers",
    "read_table",
]
