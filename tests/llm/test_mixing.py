from collections import defaultdict

import pytest

from tests.llm.samples import odd_documents
from tests.llm.test_quality import WORD
from vendorscope.llm.mixing import mix_sources, mixed_documents, mixed_texts


def water_levels(sizes, share, weights, most):
    """Targets by resharing what exceeds a source's limit until nothing does."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {source: weights[i % len(weights)] for i, source in enumerate(order)}
    target, left, open_sources = {}, share * sum(sizes.values()), set(sizes)
    while open_sources:
        total = sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if left * weight[s] / total >= most * sizes[s]}
        if not full:
            return target | {s: left * weight[s] / total for s in open_sources}
        target |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in full)
        open_sources -= full
    return target


def check(rows, sources):
    sizes, taken = defaultdict(int), defaultdict(int)
    for row in rows:
        sizes[sources[row.doc_id]] += row.size
        taken[sources[row.doc_id]] += row.taken
        assert 0 <= row.taken <= 2 * row["size"]
    targets = water_levels(sizes, 1.5, (5, 2, 1), 2)
    for row in rows:
        source = sources[row.doc_id]
        assert row.source_size == sizes[source]
        assert row.target == pytest.approx(targets[source])
    for source, words in taken.items():
        assert abs(words - targets[source]) <= 1


def test_documents_meet_their_source_targets(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    check(mixed_documents(spark, sf001).collect(), {r.doc_id: r.source for r in docs.select("doc_id", "source").collect()})


def test_small_ranges_give_the_same_mix(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    assert sorted(mix_sources(docs).collect()) == sorted(mix_sources(docs.repartition(7), range_documents=10).collect())


def test_odd_rows(spark):
    docs = odd_documents(spark)
    rows = mix_sources(docs).collect()
    assert len(rows) == docs.count()
    check(rows, {r.doc_id: r.source for r in docs.collect()})
    assert mix_sources(docs.limit(0)).count() == 0


def test_mixed_texts_hold_the_taken_words(spark):
    docs = odd_documents(spark)
    mixed = mixed_texts(docs)
    assert mixed.columns == docs.columns
    words = defaultdict(int)
    for row in mixed.collect():
        words[row.doc_id] += len(WORD.findall(row.text))
    taken = defaultdict(int)
    for row in mix_sources(docs).collect():
        taken[row.doc_id] += row.taken
    assert {k: v for k, v in taken.items() if v} == dict(words)
