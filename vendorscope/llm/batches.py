"""Rows in and out of Arrow batches; whole numbers stay whole when some are null."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def arrow_schema(columns: str) -> pa.Schema:
    """The Arrow form of a column list such as ``"doc_id long, text string"``; works where a session is, not inside tasks."""
    return to_arrow_schema(StructType.fromDDL(columns))


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of all batches, each a tuple in column order."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def to_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
