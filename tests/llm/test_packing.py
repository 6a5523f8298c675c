import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.samples import ODD_TEXTS, odd_documents
from vendorscope.llm.packing import hilbert_key, pack_documents, packed_documents, power_of_two_cuts
from vendorscope.llm.tokens import tokenizer_file

TOKENIZER = tokenizer_file("word_bpe_49k.json")


def expected_ids(text):
    library = Tokenizer.from_file(TOKENIZER)
    return [*library.encode(text or "", add_special_tokens=False).ids, 1]


def ids_of(piece):
    return np.frombuffer(bytes(piece), dtype="<u4").tolist()


def check_layout(pieces, length):
    """Every sequence is gapless from 0, and full or a power of two."""
    sequences = {}
    for row in pieces:
        assert len(ids_of(row.ids)) == row.length
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for parts in sequences.values():
        at = 0
        for offset, size in sorted(parts):
            assert offset == at
            at += size
        assert at == length or (at < length and at & (at - 1) == 0)


def test_each_id_lies_in_one_piece(spark):
    pieces = pack_documents(odd_documents(spark), TOKENIZER, length=64).collect()
    check_layout(pieces, 64)
    by_doc = {}
    for row in pieces:
        by_doc.setdefault(row.doc_id, []).append(row)
    for i, text in enumerate(ODD_TEXTS):
        rows = sorted(by_doc[i * 7 - 7], key=lambda r: r.start)
        expected = expected_ids(text)
        assert {r.doc_tokens for r in rows} == {len(expected)}
        if i:  # the first row is in the table twice
            assert sum((ids_of(r.ids) for r in rows), []) == expected
        else:
            assert sum(r.length for r in rows) == 2 * len(expected)


def test_large_ids_stay_whole_beside_null_ids(spark):
    docs = spark.createDataFrame([(2**60 + 1, "a b"), (None, "c")], "doc_id long, text string").coalesce(1)
    assert {row.doc_id for row in pack_documents(docs, TOKENIZER).collect()} == {2**60 + 1, None}


def test_empty_table(spark):
    assert pack_documents(odd_documents(spark).limit(0), TOKENIZER).count() == 0


def test_power_of_two_cuts():
    assert power_of_two_cuts(1500) == [1024, 256, 128, 64, 16, 8, 4]
    assert power_of_two_cuts(0) == []


@pytest.mark.parametrize("dimensions,bits", [(2, 4), (3, 3)])
def test_hilbert_curve_visits_each_cell_through_neighbours(dimensions, bits):
    side = 1 << bits
    cells = np.stack(np.meshgrid(*[range(side)] * dimensions), axis=-1).reshape(-1, dimensions)
    keys = hilbert_key(cells, bits)
    assert sorted(keys) == list(range(side**dimensions))
    steps = np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)
    assert set(steps) == {1}


def test_documents_table(spark, sf001):
    rows = packed_documents(spark, sf001)
    documents = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    assert rows.select("doc_id").distinct().count() == documents.count()
    assert rows.groupBy("doc_id").agg({"length": "sum", "doc_tokens": "max"}).where("`sum(length)` <> `max(doc_tokens)`").count() == 0
