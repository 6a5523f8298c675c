import re

import numpy as np
import xxhash

from tests.llm.samples import odd_documents
from vendorscope.llm.components import connected_components
from vendorscope.llm.simhash import BKTree, near_duplicates, neighbour_links


def plain_fingerprint(text, span):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + span]) for i in range(len(words) - span + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(ids, links):
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(group[a], group[b])
            changed |= group[a] != least or group[b] != least
            group[a] = group[b] = least
    return group


def test_matches_brute_force(spark):
    base = [f"word{i}" for i in range(200)]
    texts = [" ".join(base), " ".join(base).upper(), " ".join(base[:-1]), " ".join(base[5:]), "one", "One", "a b", None, "",
             " \n", "a b c", "ß É a", *[" ".join(base[i : i + 60]) for i in range(0, 100, 3)], "long " * 70000]
    docs = odd_documents(spark, texts)
    rows = near_duplicates(docs, 3, 2).collect()
    assert len(rows) == docs.count()
    source = {r.doc_id: plain_fingerprint(r.text, 3) for r in docs.collect()}
    links = [(a, b) for a in source for b in source if a < b and (source[a] ^ source[b]).bit_count() <= 2]
    expected = plain_components(source, links)
    for row in rows:
        assert row.fingerprint == f"{source[row.doc_id]:016x}"
        assert row.component_id == expected[row.doc_id]


def test_crowded_shards_keep_every_link(spark):
    rng = np.random.default_rng(3)
    near = {int(rng.integers(0, 2**16)) << 20 for _ in range(300)}  # all agree on the other bits
    far = {int(x) for x in rng.integers(-(2**63), 2**63, 300)}
    values = sorted(near | far)
    table = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    found = {}
    for tree_size in (40, 10_000):
        links = neighbour_links(table, 2, tree_size)
        found[tree_size] = {r.node: r.component for r in connected_components(links, "a", "b").collect()}
    links = [(a, b) for a in values for b in values if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 2]
    linked = {v for link in links for v in link}
    expected = {k: v for k, v in plain_components(values, links).items() if k in linked}
    assert found[40] == found[10_000] == expected


def test_tree_finds_all_within_radius():
    rng = np.random.default_rng(5)
    values = [int(v) for v in rng.integers(0, 4096, 400)]
    tree = BKTree(values[0])
    for value in values[1:]:
        tree.add(value)
    for value in range(0, 4096, 57):
        assert set(tree.within(value, 2)) == {v for v in values if (v ^ value).bit_count() <= 2}


def test_long_chains_join(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links, "a", "b").collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_empty_table(spark):
    assert near_duplicates(odd_documents(spark).limit(0), 3, 2).count() == 0
