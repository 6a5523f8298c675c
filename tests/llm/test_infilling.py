import hashlib
import os
import re

import pytest

from tests.llm.samples import ODD_TEXTS, odd_documents
from vendorscope.llm.infilling import StoredText, infilled_documents, infilling_examples, restored, store_texts


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected(doc_id, text):
    """An example made by cutting a list of lines."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = sha(f"7:{doc_id}")
    h = [int(digest[at : at + 8], 16) for at in (0, 8, 16, 24)]
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
    if not text or any(marker in text for marker in ("<P>", "<S>", "<M>")):
        return doc_id, len(lines), "plain", None, None, text
    if h[3] % 100 < 50:
        return doc_id, len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("frame_chars", [1, 3, 1000])
def test_places_and_streams_of_stored_texts(monkeypatch, frame_chars):
    monkeypatch.setattr("vendorscope.llm.infilling.FRAME_CHARS", frame_chars)
    for text in ("", "\n", "a", "ab\n\ncdé\n", "ab\n\ncde", "\n\n\na"):
        stored = StoredText.of(text)
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        assert stored.n_lines == len(lines)
        places = [stored.place_after(count) for count in range(len(lines) + 1)]
        for a in range(len(places)):
            for b in range(a, len(places)):
                assert "".join(stored.stream(places[a], places[b])) == "".join(lines[a:b])


def test_odd_documents(spark):
    # Made up: the last texts hold markers or look like them.
    texts = [*ODD_TEXTS, "a <P> b\nc", "<S\n>\n<X>\n", "line\n" * 40_000 + "end"]
    docs = odd_documents(spark, texts)
    rows = infilling_examples(store_texts(docs)).withColumn("restored", restored("output", "form")).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        text = texts[(row.doc_id + 7) // 7]
        assert tuple(row) == (*expected(row.doc_id, text), text or "")
    assert infilling_examples(store_texts(docs.limit(0))).count() == 0


def test_documents_left_plain(spark):
    stored = store_texts(odd_documents(spark))
    forms = lambda **options: {row.form for row in infilling_examples(stored, **options).collect()}
    assert forms(percent=0) == {"plain"}
    assert forms(spm_percent=0) == {"plain", "psm"}


def test_documents_table(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text").collect()
    found = {row.doc_id: tuple(row) for row in infilled_documents(spark, sf001).collect()}
    assert len(found) == len(docs)
    for doc_id, text in docs:
        *columns, output = expected(doc_id, text)
        assert found[doc_id] == (*columns, sha(output), sha(text or ""))
