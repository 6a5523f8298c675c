"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Two fingerprints within ``max_bits`` differing bits agree on at least one of
``max_bits + 1`` disjoint groups of bits.  Fingerprints are therefore dealt into
shards that agree on such a group, each shard gets a BK-tree, and a fingerprint
meets only the trees that can hold a neighbour.  A shard that is too large for
one tree is dealt again by groups of its remaining bits, which loses no link.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from vendorscope.llm.components import connected_components
from vendorscope.session import cut_lineage

BITS = 64
HASH_SEED = 42
_HASHES_AT_ONCE = 1 << 16


def simhash(text: str | None, shingle_words: int) -> int:
    """Fingerprint of a text as a signed 64-bit integer; 0 if it has no word."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    span = min(shingle_words, len(words))
    shingles = map(joined.__getitem__, map(slice, starts[: len(words) - span + 1].tolist(), ends[span - 1 :].tolist()))
    total = len(words) - span + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), dtype="<u8", count=total)
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, total, _HASHES_AT_ONCE):
        block = hashes[at : at + _HASHES_AT_ONCE].view(np.uint8).reshape(-1, BITS // 8)
        ones += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total).view("<i8")[0])


def fingerprint(text: "str | Column", shingle_words: int) -> Column:
    """SimHash of a text column: lower-cased words, hashed in runs of ``shingle_words``."""

    @F.pandas_udf(LongType())
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(value, shingle_words) for value in texts], dtype="int64")

    return hashed(text)


class BKTree:
    """Fingerprints in a tree whose edges carry the Hamming distance between child and parent."""

    def __init__(self, root: int):
        self.root = root
        self.children: dict[int, dict[int, int]] = {root: {}}

    def add(self, value: int) -> None:
        node = self.root
        while node != value:
            below = self.children[node]
            distance = (node ^ value).bit_count()
            if distance not in below:
                below[distance] = value
                self.children[value] = {}
                return
            node = below[distance]

    def within(self, value: int, radius: int) -> Iterator[int]:
        """Members at most ``radius`` bits from ``value``; by the triangle inequality no other edge can lead to one."""
        open_nodes = [self.root]
        while open_nodes:
            node = open_nodes.pop()
            distance = (node ^ value).bit_count()
            if distance <= radius:
                yield node
            open_nodes += [child for edge, child in self.children[node].items() if abs(edge - distance) <= radius]


def tree_links(members: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that connect all members of a shard which chains of neighbours connect: one link per joined pair of groups."""
    unsigned = [value & 0xFFFFFFFFFFFFFFFF for value in members]
    signed = dict(zip(unsigned, members))
    group = {value: value for value in unsigned}

    def top(value: int) -> int:
        while group[value] != value:
            group[value] = group[group[value]]
            value = group[value]
        return value

    links = []
    tree = BKTree(unsigned[0])
    for value in unsigned[1:]:
        for near in tree.within(value, radius):
            a, b = top(value), top(near)
            if a != b:
                group[a] = b
                links.append((signed[value], signed[near]))
        tree.add(value)
    return links


def _bit_groups(fixed: int, count: int) -> list[int]:
    """``fixed`` extended by each of ``count`` disjoint groups of the bits that it leaves free.

    Neighbouring bits go to different groups, so that bits which vary together are spread evenly.
    """
    free = [bit for bit in range(BITS) if not fixed >> bit & 1]
    return [fixed | sum(1 << bit for bit in free[i::count]) for i in range(count)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def neighbour_links(fingerprints: DataFrame, max_bits: int, tree_size: int = 2048) -> DataFrame:
    """Links ``a, b`` between distinct ``fingerprint`` values that connect all within ``max_bits`` bits."""
    shard = ["mask", "shared"]
    pending = fingerprints.select("fingerprint", F.lit(0).cast("long").alias("mask"))
    masks, shards = [0], []
    while True:
        finer = {mask: _bit_groups(mask & 0xFFFFFFFFFFFFFFFF, max_bits + 1) for mask in masks}
        choices = F.create_map(*[
            part for mask, group in finer.items()
            for part in (F.lit(mask).cast("long"), F.array(*[F.lit(_signed(m)).cast("long") for m in group]))
        ])
        dealt = pending.select("fingerprint", F.explode(choices[F.col("mask")]).alias("mask"))
        dealt = dealt.withColumn("shared", F.col("fingerprint").bitwiseAND(F.col("mask")))
        crowded = cut_lineage(dealt.groupBy(*shard).count().where(F.col("count") > tree_size).select(*shard))
        masks = [row["mask"] for row in crowded.select("mask").distinct().collect()]
        if not masks:
            shards.append(dealt)
            break
        shards.append(dealt.join(crowded, shard, "left_anti"))
        pending = cut_lineage(dealt.join(crowded, shard, "left_semi").select("fingerprint", "mask"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            links = [link for members in batch["members"] for link in tree_links(members.tolist(), max_bits)]
            yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    found = []
    for dealt in shards:
        trees = dealt.groupBy(*shard).agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1)
        found.append(trees.select("members").mapInPandas(search, "a long, b long"))
    links = found[0]
    for more in found[1:]:
        links = links.union(more)
    return links


def _with_component(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Rows with distinct fingerprints and the ``component`` that chains of neighbours put each in."""
    members = connected_components(neighbour_links(distinct, max_bits), "a", "b")
    return distinct.join(members, distinct["fingerprint"] == members["node"], "left").select(
        *[distinct[c] for c in distinct.columns], F.coalesce("component", "fingerprint").alias("component")
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int, max_bits: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row of ``docs``.

    A component holds all documents that chains of fingerprints at most
    ``max_bits`` apart connect; its id is the smallest document id in it.  Texts
    without a word (null, empty, white space) have fingerprint zero and are
    linked like any other.  Repeated rows come out as often as they went in.
    """
    hashed = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), fingerprint(text_col, shingle_words).alias("fingerprint")
    )
    hashed = cut_lineage(hashed)
    classes = _with_component(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), max_bits)
    named = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_fingerprint = classes.join(named, "component").select("fingerprint", "component_id")
    return hashed.join(by_fingerprint, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), BITS // 4, "0")).alias("fingerprint"), "component_id"
    )


def without_near_duplicates(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """One row of ``docs`` (doc_id, text, ...) from each near-duplicate group: that with the smallest id.

    Rows are told apart by id and text together, so null and repeated ids lose no
    text.  A row without an id stays only if its whole group has none.
    """
    named = F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(" "), F.coalesce("text", F.lit("")))
    document = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document")
    rows = docs.select(document, F.sha2(named, 256).alias("row_digest"))
    doc_id = F.col("document.doc_id")
    order = F.struct(doc_id.isNull().alias("unnamed"), doc_id, "row_digest")
    hashed = cut_lineage(rows.select(order.alias("row"), fingerprint("document.text", shingle_words).alias("fingerprint")))
    classes = _with_component(hashed.groupBy("fingerprint").agg(F.min("row").alias("first")), max_bits)
    kept = classes.groupBy("component").agg(F.min("first").alias("first")).select("first.row_digest")
    return rows.join(kept, "row_digest", "left_semi").dropDuplicates(["row_digest"]).select("document.*")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, fingerprints at most two bits apart."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), shingle_words=3, max_bits=2)
