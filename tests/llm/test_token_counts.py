import os
import random

import pytest
from tokenizers import Tokenizer

from tests.llm.samples import ODD_TEXTS, odd_documents
from vendorscope.llm.token_counts import PieceTransducer, TokenCounter, document_token_counts, token_count
from vendorscope.llm.tokens import tokenizer_file

TOKENIZER = tokenizer_file("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(TOKENIZER)


def test_counts_of_random_texts_are_those_of_the_library(library):
    rng = random.Random(5)
    odd = " \n\t'aabcdeehinorstttu1é.,-!\xa0中_<|"
    # The last texts have no place to cut.
    texts = ["".join(rng.choices(odd, k=rng.randint(0, 60))) for _ in range(4000)]
    texts += ["a" * 10_000, "".join(rng.choices("thenosaid", k=50_000)), "<|endoftext|>the<|endoftext|>", None, ""]
    expected = [len(library.encode(text or "", add_special_tokens=False)) for text in texts]
    assert TokenCounter(TOKENIZER).count(texts).tolist() == expected


def test_equal_merges_join_from_the_left():
    vocabulary = {"a": 0, "b": 1, "aa": 2, "aab": 3}
    merges = [("a", "a"), ("aa", "b")]
    for max_states in (1, 100):
        counted = PieceTransducer(vocabulary, merges, max_states)
        # aa; aa a; aa aa; aab; aa a b
        assert [counted.count(text) for text in ("aa", "aaa", "aaaa", "aab", "aaab")] == [1, 2, 2, 1, 3]


def test_odd_documents(spark, library):
    docs = odd_documents(spark).select("doc_id", "text", token_count("text", TOKENIZER).alias("n"))
    for row in docs.collect():
        assert row.n == len(library.encode(row.text or "", add_special_tokens=False))
    assert docs.count() == len(ODD_TEXTS) + 1
    assert docs.limit(0).count() == 0


def test_documents_table(spark, sf001, library):
    rows = {row.doc_id: row for row in document_token_counts(spark, sf001).collect()}
    texts = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text").collect()
    assert len(rows) == len(texts)
    for doc_id, text in texts:
        n = len(library.encode(text or "", add_special_tokens=False))
        assert rows[doc_id][1:] == (len((text or "").encode()), n, n > 512)
