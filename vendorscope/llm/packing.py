"""Packs documents into fixed-length token sequences in the order of a space-filling curve.

A document's vector counts its hashed byte trigrams.  Three random projections
of it are the coordinates of a Hilbert curve, so documents with similar wording
have nearby keys.  Range partitions on that key are packed independently, each
as one gapless stream of ids cut at the sequence length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from vendorscope.llm.batches import arrow_schema, rows_of, to_batch
from vendorscope.llm.tokens import ID_TYPE, tokenizer_file, word_encoder

DIMENSIONS = 3
BITS = 16
_BUCKETS = 4096
_PROJECTION = np.random.default_rng(7).choice([-1.0, 1.0], size=(_BUCKETS, DIMENSIONS))

PIECES = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
)


def project_text(text: str | None) -> np.ndarray:
    """Coordinates in [0, 2**BITS) of a text; texts under three bytes share the centre."""
    codes = np.frombuffer((text or "").encode("utf-8", "replace"), dtype=np.uint8).astype(np.uint16)
    if len(codes) < 3:
        return np.full(DIMENSIONS, 1 << (BITS - 1), dtype=np.int64)
    hashed = (codes[:-2] * np.uint16(40503) + codes[1:-1] * np.uint16(30011) + codes[2:] * np.uint16(52711)) >> 4
    counts = np.bincount(hashed, minlength=_BUCKETS)
    # A projected unit vector stays within a few units of zero.
    point = counts @ _PROJECTION / np.linalg.norm(counts)
    return np.clip((point + 8) / 16 * (1 << BITS), 0, (1 << BITS) - 1).astype(np.int64)


def hilbert_key(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position along the Hilbert curve of each row of ``points`` (integers below ``2**bits``).

    Works from the highest bit down.  At each level the coordinates are first
    turned into the frame of the cell reached so far, which for every axis is a
    reflection of the first axis or an exchange with it.
    """
    axes = points.astype(np.int64).T.copy()
    count = len(axes)
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for axis in range(count):
            upper = (axes[axis] >> level) & 1 == 1
            exchange = np.where(upper, 0, (axes[0] ^ axes[axis]) & below)
            axes[0] ^= np.where(upper, below, exchange)
            axes[axis] ^= exchange
    for axis in range(1, count):
        axes[axis] ^= axes[axis - 1]
    flips = np.zeros(axes.shape[1], dtype=np.int64)
    for level in range(bits - 1, 0, -1):
        flips ^= np.where((axes[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    axes ^= flips
    key = np.zeros(axes.shape[1], dtype=np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in range(count):
            key = (key << 1) | ((axes[axis] >> level) & 1)
    return key


@F.pandas_udf(LongType())
def curve_key(texts: pd.Series) -> pd.Series:
    """Hilbert key of each text."""
    if not len(texts):
        return pd.Series([], dtype="int64")
    return pd.Series(hilbert_key(np.stack([project_text(text) for text in texts])))


def power_of_two_cuts(total: int) -> list[int]:
    """``total`` as a sum of falling powers of two."""
    return [1 << bit for bit in range(total.bit_length() - 1, -1, -1) if total >> bit & 1]


class _Sequences:
    """Collects pieces of documents and closes a sequence whenever it is full."""

    def __init__(self, first_id: int, length: int):
        self.next_id, self.length = first_id, length
        self.open: list[tuple[int, int, int, bytes]] = []
        self.room = length
        self.closed: list[tuple] = []

    def add(self, doc_id: int, ids: bytes) -> None:
        total, start = len(ids) // ID_TYPE.itemsize, 0
        while start < total:
            taken = min(self.room, total - start)
            piece = ids[start * ID_TYPE.itemsize : (start + taken) * ID_TYPE.itemsize]
            self.open.append((doc_id, start, total, piece))
            start += taken
            self.room -= taken
            if not self.room:
                self._close()

    def _close(self) -> None:
        offset = 0
        for doc_id, start, total, piece in self.open:
            length = len(piece) // ID_TYPE.itemsize
            self.closed.append((doc_id, start, length, total, self.next_id, offset, piece))
            offset += length
        self.next_id += 1
        self.open, self.room = [], self.length

    def finish(self) -> None:
        """Cut the unfilled last sequence into powers of two, which need no padding."""
        rest, full = self.open, self.length
        self.open = []
        cuts = power_of_two_cuts(full - self.room)
        for cut in cuts:
            self.length = self.room = cut
            while self.room and rest:
                doc_id, start, total, piece = rest.pop(0)
                size = self.room * ID_TYPE.itemsize
                self.open.append((doc_id, start, total, piece[:size]))
                self.room -= len(self.open[-1][3]) // ID_TYPE.itemsize
                if piece[size:]:
                    rest.insert(0, (doc_id, start + size // ID_TYPE.itemsize, total, piece[size:]))
            self._close()
        self.length = self.room = full

    def take(self) -> list[tuple]:
        rows, self.closed = self.closed, []
        return rows


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    length: int = 2048,
    end_id: int = 1,
    id_col: "str | Column" = "doc_id",
    text_col: "str | Column" = "text",
) -> DataFrame:
    """Pieces of documents laid gaplessly into sequences of at most ``length`` ids.

    Every document's ids (``end_id`` last) lie in exactly one piece each.  Only
    the last sequence of a partition can stay unfilled; it is cut into shorter
    ones whose lengths are powers of two, so nothing is padded.  A null or empty
    text is a document of just ``end_id``; repeated rows are packed once each, and a null
    doc_id stays null; an empty table gives no rows.  Columns other than the id and text are ignored.
    """
    end, schema = np.array([end_id], dtype=ID_TYPE).tobytes(), arrow_schema(PIECES)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = _Sequences(TaskContext.get().partitionId() << 32, length)
        encoder = word_encoder(tokenizer)
        for doc_id, text in rows_of(batches):
            sequences.add(doc_id, encoder.encode(text) + end)
            if len(sequences.closed) >= 1000:
                yield to_batch(sequences.take(), schema)
        sequences.finish()
        yield to_batch(sequences.take(), schema)

    column = lambda c: F.col(c) if isinstance(c, str) else c
    rows = docs.select(column(id_col).cast("long").alias("doc_id"), column(text_col).alias("text"))
    keyed = rows.withColumn("curve_key", curve_key("text"))
    ordered = keyed.repartitionByRange("curve_key", "doc_id").sortWithinPartitions("curve_key", "doc_id")
    return ordered.select("doc_id", "text").mapInArrow(pack, PIECES)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every token of every document lies in sequences of 2048, with a checksum per piece."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    pieces = pack_documents(docs, tokenizer_file("word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
