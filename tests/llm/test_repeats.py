import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from tests.llm.samples import ODD_TEXTS, odd_documents
from vendorscope.llm.repeats import Run, find_repeats, runs_of_documents, summarize_repeats
from vendorscope.llm.suffix_tree import SuffixTree


def plain_runs(words, min_length, min_periods):
    """All runs by trying every period at every place."""
    found, n = {}, len(words)
    for period in range(1, n // min_periods + 1):
        start = 0
        while start < n:
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            if end - start >= max(min_length, min_periods * period):
                found.setdefault((start, end), period)  # smaller periods come first
            start = max(start + 1, end - period + 1)
    return sorted((Run(a, b - a, p) for (a, b), p in found.items()), key=lambda run: (run.start, run.period))


def random_words(rng):
    """Made-up word lists that hold periodic passages, some of them damaged."""
    words = [rng.randint(0, rng.choice([1, 3, 30])) for _ in range(rng.randint(0, 40))]
    for _ in range(rng.randint(0, 3)):
        motif = [rng.randint(0, 3) for _ in range(rng.randint(1, 6))]
        words += (motif * 9)[: rng.randint(1, 50)]
        words += [rng.randint(0, 50) for _ in range(rng.randint(0, 4))]
    return words


def by_first_occurrence(words):
    codes = {}
    return np.array([codes.setdefault(word, len(codes)) for word in words], dtype=np.int64)


def test_runs_of_random_words():
    rng = random.Random(4)
    for min_length, min_periods in ((24, 3), (4, 2), (1, 2), (5, 4)):
        documents = [random_words(rng) for _ in range(400)]
        found = runs_of_documents([by_first_occurrence(words) for words in documents], min_length, min_periods)
        for words, runs in zip(documents, found):
            assert runs == plain_runs(words, min_length, min_periods), words


def test_suffix_tree_sorts_suffixes_and_compares_them():
    rng = random.Random(1)
    for _ in range(300):
        symbols = [rng.randint(0, rng.choice([0, 1, 5])) for _ in range(rng.randint(1, 30))] + [-1]
        tree = SuffixTree(symbols)
        assert np.argsort(tree.rank).tolist() == sorted(range(len(symbols)), key=lambda i: symbols[i:])
        i, j = (side.ravel() for side in np.meshgrid(*[range(len(symbols))] * 2))
        i, j = i[i != j], j[i != j]
        for a, b, common in zip(i.tolist(), j.tolist(), tree.common(i, j).tolist()):
            assert symbols[a : a + common] == symbols[b : b + common]
            assert symbols[a + common] != symbols[b + common]


def test_odd_documents(spark):
    rows = find_repeats(odd_documents(spark)).collect()
    assert len(rows) == len(ODD_TEXTS) + 1
    for row in rows:
        text = ODD_TEXTS[(row.doc_id + 7) // 7] or ""
        if text.startswith("word word"):
            assert [tuple(run) for run in row.runs] == [(0, 5000, 1)] and row.collapsed == "word"
        else:
            assert not row.runs and row.collapsed == " ".join(text.encode().decode().split())
    assert find_repeats(odd_documents(spark).limit(0)).count() == 0


def test_summary_names_the_most_often_repeated_run(spark):
    # Made up: two runs of 30 and 40 words, repeated 10 and 20 times.
    text = "x " + "a b c " * 10 + "y " + "d e " * 20 + "z"
    docs = spark.createDataFrame([(1, text), (None, "a")], "doc_id long, text string")
    row, none = summarize_repeats(docs).orderBy(F.col("doc_id").desc_nulls_last()).collect()
    sha = lambda value: hashlib.sha256(value.encode()).hexdigest()
    assert tuple(row) == (1, 2, 32, 40, 2, 20000, sha("1,30,3\n32,40,2\n"), sha("x a b c y d e z"))
    assert tuple(none) == (None, 0, None, None, None, None, sha(""), sha("a"))
