"""Token-id files: byte planes of fixed-size id blocks, compressed plane by plane.

Rows of a file are runs of whole documents in id order.  A run's ids are cut
into blocks of ``BLOCK_IDS``; each block is stored as four byte planes (all first
bytes, all second bytes, ...), because the planes of one significance compress
far better than whole ids.  The columns beside the planes are the chunk index:
which documents a run holds, their lengths and the run's place in its file part.
Files are Parquet written by Spark, so a lost task leaves no partial output and
the format reads from any store that Spark reaches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vendorscope.llm.batches import arrow_schema, rows_of, to_batch
from vendorscope.llm.tokens import ID_TYPE, tokenizer_file, word_encoder
from vendorscope.session import fresh_path

BLOCK_IDS = 65_536
RUN_IDS = 262_144

CHUNKS = "part int, part_start long, n_ids long, doc_ids array<long>, lengths array<long>, planes array<binary>"
DOCUMENTS = "doc_id long, start long, n_tokens long, ids binary"


def to_planes(ids: bytes, block_ids: int = BLOCK_IDS) -> list[bytes]:
    """Compressed byte planes of each block, in block order, lowest byte first."""
    codec = zstandard.ZstdCompressor(level=1)
    values = np.frombuffer(ids, dtype=np.uint8).reshape(-1, ID_TYPE.itemsize)
    blocks = (values[at : at + block_ids] for at in range(0, len(values), block_ids))
    return [codec.compress(plane.tobytes()) for block in blocks for plane in block.T]


def from_planes(planes: list[bytes]) -> bytes:
    """The ids that ``to_planes`` stored."""
    codec = zstandard.ZstdDecompressor()
    width = ID_TYPE.itemsize
    raw = [np.frombuffer(codec.decompress(plane), dtype=np.uint8) for plane in planes]
    return b"".join(np.stack(raw[at : at + width], axis=1).tobytes() for at in range(0, len(raw), width))


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2) -> None:
    """Encode ``docs`` (doc_id, text) and write their ids in ascending doc_id order to a new folder.

    Null and empty texts are stored as just ``end_id``; repeated ids follow each
    other, and documents without an id come first.  An empty table writes a folder without chunks.
    """
    end, schema = np.array([end_id], dtype=ID_TYPE).tobytes(), arrow_schema(CHUNKS)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        encoder = word_encoder(tokenizer)
        doc_ids: list[int | None] = []
        encoded: list[bytes] = []
        size = 0

        def chunk() -> pa.RecordBatch:
            lengths = [len(ids) // ID_TYPE.itemsize for ids in encoded]
            return to_batch([(part, start, size, doc_ids, lengths, to_planes(b"".join(encoded)))], schema)

        for doc_id, text in rows_of(batches):
            doc_ids.append(doc_id)
            encoded.append(encoder.encode(text) + end)
            size += len(encoded[-1]) // ID_TYPE.itemsize
            if size >= RUN_IDS:
                yield chunk()
                start += size
                doc_ids, encoded, size = [], [], 0
        if doc_ids:
            yield chunk()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, CHUNKS).write.option("compression", "uncompressed").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a folder with their ids: doc_id, start (ids of all documents before it), n_tokens, ids."""
    chunks = spark.read.schema(CHUNKS).parquet(path)
    # One row per file part, so this window and the broadcast stay small.
    totals = chunks.groupBy("part").agg(F.sum("n_ids").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset"))

    schema, width = arrow_schema(DOCUMENTS), ID_TYPE.itemsize

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first, doc_ids, lengths, planes in rows_of(batches):
            ids, documents, at = from_planes(planes), [], 0
            for doc_id, length in zip(doc_ids, lengths):
                documents.append((doc_id, first + at, length, ids[at * width : (at + length) * width]))
                at += length
            yield to_batch(documents, schema)

    placed = chunks.join(F.broadcast(offsets), "part").withColumn("first", F.col("offset") + F.col("part_start"))
    return placed.select("first", "doc_ids", "lengths", "planes").mapInArrow(decode, DOCUMENTS)


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's ids to token files and list what the files hold, with a checksum each."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    path = fresh_path(spark, "token_files")
    write_token_files(docs, path, tokenizer_file("byte_bpe_50k.json"))
    stored = read_token_files(spark, path)
    return stored.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
