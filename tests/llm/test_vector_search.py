import math

import numpy as np

from vendorscope.llm import vector_search
from vendorscope.llm.vector_search import top_products


def test_matches_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(1)
    vectors = {i: rng.normal(size=6).tolist() for i in range(400)}
    vectors |= {i: [0.5] * 6 for i in range(400, 440)}  # many equal vectors, so ties
    odd = {500: None, 510: [1.0, None], 520: [float("nan")] * 6, 530: [float("inf")] * 6, 540: [], 550: [0.25, 0.5]}
    table = spark.createDataFrame([(i, v, 1) for i, v in (vectors | odd | {None: [9.0] * 6}).items()], "vec_id long, embedding array<float>, rank int")
    for name in ("VECTORS_PER_RING", "QUERIES_PER_BLOCK", "ANNULUS"):
        monkeypatch.setattr(vector_search, name, 20)
    got = {}
    for row in top_products(table, "vec_id % 10 = 0", k=7, pivots=5).collect():
        got.setdefault(row.query_id, []).append((row["rank"], row.vec_id, row.score))
    whole = {i: [math.floor(1024 * float(np.float32(x))) for x in v] for i, v in (vectors | {540: [], 550: odd[550]}).items()}
    for query in (i for i in whole if i % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in whole.items() if i != query)
        assert sorted(got[query]) == [(n, i, -s) for n, (s, i) in enumerate(scores[:7], 1)]
    assert set(got) == {i for i in whole if i % 10 == 0}
    assert top_products(table.limit(0), "true").count() == 0


def test_repeated_ids_leave_room_for_all_neighbours(spark):
    rows = [(0, [1.0, 0.0])] * 9 + [(i, [i / 16, 0.5]) for i in range(1, 8)] + [(7, [0.0, 0.5]), (7, [7 / 16, 0.5])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = top_products(table, "vec_id = 0", k=5, pivots=3).orderBy("rank").collect()
    assert [(r["rank"], r.vec_id, r.score) for r in found] == [(n, 8 - n, 1024 * 64 * (8 - n)) for n in range(1, 6)]


def test_most_rings_are_never_searched(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "VECTORS_PER_RING", 50)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(8, 5)) * 10
    rows = [(i, (centres[i % 8] + rng.normal(size=5) / 50).tolist()) for i in range(1600)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    vectors = vector_search.integer_vectors(table, "vec_id % 20 = 0")
    pivots = vector_search.choose_pivots(vectors, 24)
    index = vector_search.index_vectors(vectors, pivots)
    rings = index.select("pivot", "part").distinct().count()
    searched = vector_search.rings_in_reach(vector_search.bound_queries(index, pivots, 10), index).count()
    assert rings > 30
    assert 80 <= searched < 80 * rings / 2
