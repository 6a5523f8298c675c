import numpy as np
from tokenizers import Tokenizer

from tests.llm.samples import odd_documents
from vendorscope.llm.token_files import from_planes, read_token_files, to_planes, write_token_files
from vendorscope.llm.tokens import tokenizer_file

TOKENIZER = tokenizer_file("byte_bpe_50k.json")


def test_planes_round_trip():
    for count in (0, 1, 7, 8, 20):
        ids = np.random.default_rng(count).integers(0, 2**32, count, dtype=np.uint32).astype("<u4").tobytes()
        assert from_planes(to_planes(ids, block_ids=7)) == ids


def test_files_return_every_id_in_document_order(spark, scratch_dir):
    docs = odd_documents(spark).repartition(5)
    write_token_files(docs, f"{scratch_dir}/ids", TOKENIZER)
    stored = sorted(read_token_files(spark, f"{scratch_dir}/ids").collect(), key=lambda r: (r.doc_id, r.start))
    library = Tokenizer.from_file(TOKENIZER)
    source = sorted(docs.select("doc_id", "text").collect())
    start = 0
    assert len(stored) == len(source)
    for row, (doc_id, text) in zip(stored, source):
        expected = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(expected))
        assert np.frombuffer(bytes(row.ids), dtype="<u4").tolist() == expected
        start += len(expected)


def test_large_ids_stay_whole_beside_null_ids(spark, scratch_dir):
    docs = spark.createDataFrame([(2**60 + 1, "a b"), (None, "c")], "doc_id long, text string").coalesce(1)
    write_token_files(docs, f"{scratch_dir}/ids", TOKENIZER)
    assert {row.doc_id for row in read_token_files(spark, f"{scratch_dir}/ids").collect()} == {2**60 + 1, None}


def test_empty_table(spark, scratch_dir):
    write_token_files(odd_documents(spark).limit(0), f"{scratch_dir}/none", TOKENIZER)
    assert read_token_files(spark, f"{scratch_dir}/none").count() == 0
