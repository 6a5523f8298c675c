"""Turns documents into fill-in-the-middle examples, from texts kept in seekable compressed frames.

A stored text is a list of independent zstandard frames with the number of line ends before
each.  Finding where a line starts decompresses one frame.  Examples are written by streaming
the frames of each part in the order that the example wants, cutting only the frames at its edges.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorscope.llm.batches import arrow_schema, rows_of, to_batch

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
FRAME_CHARS = 65_536

STORED = "doc_id long, frames array<binary>, line_ends array<long>, n_lines long, has_marker boolean"
EXAMPLES = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


class StoredText(NamedTuple):
    """A text of ``n_lines`` lines in frames of ``FRAME_CHARS`` characters; ``line_ends`` counts those before each frame."""

    frames: list[bytes]
    line_ends: list[int]
    n_lines: int

    @classmethod
    def of(cls, text: str) -> "StoredText":
        codec = zstandard.ZstdCompressor(level=1)
        frames, line_ends, seen = [], [], 0
        for at in range(0, len(text), FRAME_CHARS):
            part = text[at : at + FRAME_CHARS]
            frames.append(codec.compress(part.encode()))
            line_ends.append(seen)
            seen += part.count("\n")
        return cls(frames, line_ends, seen + (text[-1:] not in ("", "\n")))

    def frame(self, number: int) -> str:
        return zstandard.ZstdDecompressor().decompress(self.frames[number]).decode()

    def place_after(self, lines: int) -> tuple[int, int]:
        """Frame and character where the first ``lines`` lines have ended."""
        if not lines:
            return 0, 0
        number = bisect_left(self.line_ends, lines) - 1
        part, at = self.frame(number), 0
        for _ in range(lines - self.line_ends[number]):
            at = part.find("\n", at) + 1
            if not at:  # the last line of the text has no end
                return len(self.frames), 0
        return number, at

    def stream(self, start: tuple[int, int], end: tuple[int, int]) -> Iterator[str]:
        """The text between two places, frame by frame."""
        for number in range(start[0], min(end[0] + 1, len(self.frames))):
            part = self.frame(number)
            yield part[start[1] if number == start[0] else 0 : end[1] if number == end[0] else None]


def choose(doc_id: int | None, n_lines: int, seed: int, percent: int, spm_percent: int) -> tuple[str, int, int]:
    """Form of a document's example, and the lines before and up to the end of its middle, by hash."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, other, drawn, order = (int(digest[at : at + 8], 16) for at in (0, 8, 16, 24))
    first, second = sorted((one % (n_lines + 1), other % (n_lines + 1)))
    form = "plain" if drawn % 100 >= percent else "spm" if order % 100 < spm_percent else "psm"
    return form, first, second


def restored(output: "str | Column", form: "str | Column") -> Column:
    """The document that an example was made from."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    part = lambda number: F.get(F.split(output, "<[PSM]>", -1), F.lit(number))
    prefix, suffix = F.when(form == "psm", part(1)).otherwise(part(2)), F.when(form == "psm", part(2)).otherwise(part(1))
    return F.when(form == "plain", output).otherwise(F.concat(prefix, part(3), suffix))


def store_texts(docs: DataFrame) -> DataFrame:
    """Texts of (doc_id, text) as seekable frames; null and empty texts have none.  Other columns are ignored."""
    schema = arrow_schema(STORED)

    def store(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in rows_of([batch]):
                text = text or ""
                has_marker = any(marker in text for marker in (PREFIX, SUFFIX, MIDDLE))
                rows.append((doc_id, *StoredText.of(text), has_marker))
            yield to_batch(rows, schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(store, STORED)


def infilling_examples(
    stored: DataFrame, seed: int = 7, percent: int = 100, spm_percent: int = 50
) -> DataFrame:
    """One example per stored text: its lines cut in prefix, middle and suffix, with the middle moved to the end.

    ``percent`` of the documents are rearranged, of these ``spm_percent`` with the suffix first.  The
    rest, empty texts and texts that hold a marker stay plain; their character counts are null.
    The choice depends on ``seed`` and doc_id only, so repeated ids are cut alike.
    """
    schema = arrow_schema(EXAMPLES)

    def build(doc_id: int | None, text: StoredText, has_marker: bool) -> tuple:
        form, first, second = choose(doc_id, text.n_lines, seed, percent, spm_percent)
        start, end = (0, 0), (len(text.frames), 0)
        if form == "plain" or has_marker or not text.frames:
            return doc_id, text.n_lines, "plain", None, None, "".join(text.stream(start, end))
        one, other = text.place_after(first), text.place_after(second)
        prefix, middle, suffix = ("".join(text.stream(*ends)) for ends in ((start, one), (one, other), (other, end)))
        parts = (PREFIX, prefix, SUFFIX, suffix) if form == "psm" else (SUFFIX, suffix, PREFIX, prefix)
        return doc_id, text.n_lines, form, len(prefix), len(middle), "".join((*parts, MIDDLE, middle))

    def arrange(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield to_batch([build(doc_id, StoredText(*text), marked) for doc_id, *text, marked in rows_of([batch])], schema)

    return stored.mapInArrow(arrange, EXAMPLES)


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The example of every document, with digests of it and of the document rebuilt from it."""
    examples = infilling_examples(store_texts(spark.read.parquet(f"{data_dir}/documents.parquet")))
    return examples.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored("output", "form"), 256).alias("restored_sha256"),
    )
