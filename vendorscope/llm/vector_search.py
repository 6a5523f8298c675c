"""Exact top-k search by inner product over a pivot-distance index.

Every vector gets one more component that brings it to the length of the longest,
so the largest inner products belong to the smallest distances.  The index keys
each vector by its nearest pivot and its distance to that pivot, and is cut into rings:
vectors of one pivot within a range of distances.

A query first looks in the ring that it lies in itself.  Its k-th best score there
bounds how far anything better can be, and by the triangle inequality only
rings within that reach are searched, each from the query's own distance outwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vendorscope.operators.positions import global_position
from vendorscope.session import cut_lineage

SCALE = 1024
#: Rows per side of a search task: a ring holds about so many vectors, and queries come in blocks of so many.
VECTORS_PER_RING = 16_384
QUERIES_PER_BLOCK = 2_048
ANNULUS = 512
#: Up to so many rings their table is broadcast; beyond it, Spark chooses the join.
BROADCAST_RINGS = 100_000
#: Below any score: stands for a query without k known neighbours.
NO_FLOOR = -(1 << 63)

KEYED = "vec_id long, vector array<double>, is_query boolean, norm double, pivot int, distance double"
BOUNDED = (
    "query_id long, vector array<double>, floor long, reach double, away array<double>, home_pivot int, home_part int"
)
FOUND = "query_id long, vec_id long, score long"


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled with zeros, which adds nothing to a product."""
    rows = np.zeros((len(vectors), width))
    for row, vector in zip(rows, vectors):
        row[: len(vector)] = vector
    return rows


def _scores(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact integer products: in doubles while they are exact, in whole numbers beyond that."""
    if np.abs(vectors).max(initial=0) * np.abs(query).sum() < 2**53:
        return (vectors @ query).astype(np.int64)
    return vectors.astype(np.int64) @ query.astype(np.int64)


class Pivots(NamedTuple):
    """Places of the pivots; ``longest`` is the squared length that all vectors are brought to."""

    places: np.ndarray
    width: int
    longest: float

    def distances(self, points: np.ndarray, extra: np.ndarray) -> np.ndarray:
        """Distance of each point, with its further component, to each pivot."""
        full = np.column_stack([points, extra])
        squares = (full**2).sum(axis=1)[:, None] + (self.places**2).sum(axis=1) - 2 * full @ self.places.T
        return np.sqrt(np.maximum(squares, 0))

    def reach(self, query: np.ndarray, floor: int) -> float:
        """Distance beyond which every score lies below ``floor``, with more slack than rounding can need."""
        if floor == NO_FLOOR:
            return np.inf
        return float(np.sqrt(max(0.0, float(query @ query) + self.longest - 2.0 * floor))) * (1 + 1e-9) + 1e-3


class Ring:
    """Vectors of one pivot, sorted by their distance to it."""

    def __init__(self, members: pd.DataFrame, pivots: Pivots):
        members = members.sort_values("distance", ignore_index=True)
        self.ids, self.distances = members["vec_id"].to_numpy(), members["distance"].to_numpy()
        self.vectors, self.pivots = _matrix(members["vector"], pivots.width), pivots

    def best(self, query_id: int, query: np.ndarray, away: float, k: int, floor: int = NO_FLOOR) -> dict[int, int]:
        """Scores by vec_id of the k best vectors that reach ``floor``, for a query ``away`` from the pivot.

        The query's own id is left out; any other counts once, with its best score.
        """
        best: dict[int, int] = {}
        low = high = int(np.searchsorted(self.distances, away))
        while low > 0 or high < len(self.ids):
            below = away - self.distances[low - 1] if low else np.inf
            above = self.distances[high] - away if high < len(self.ids) else np.inf
            if min(below, above) > self.pivots.reach(query, floor):
                break
            annulus = slice(max(0, low - ANNULUS), low) if below <= above else slice(high, high + ANNULUS)
            low, high = (annulus.start, high) if below <= above else (low, min(len(self.ids), annulus.stop))
            scores, members = _scores(self.vectors[annulus], query), self.ids[annulus]
            good = np.flatnonzero((scores >= floor) & (members != query_id))
            found: dict[int, int] = {}
            for i in good[np.lexsort((members[good], -scores[good]))]:
                if len(found) == k:
                    break
                found.setdefault(int(members[i]), int(scores[i]))
            for vec_id, score in found.items():
                best[vec_id] = max(score, best.get(vec_id, score))
            best = dict(sorted(best.items(), key=lambda hit: (-hit[1], hit[0]))[:k])
            if len(best) == k:
                floor = max(floor, min(best.values()))
        return best


def choose_pivots(rows: DataFrame, count: int) -> Pivots | None:
    """As many vectors as there are pivots, chosen by hash; None for an empty table."""
    width, longest = rows.agg(F.max(F.size("vector")), F.max("norm")).first()
    if width is None:
        return None
    chosen = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(count).select("vector", "norm").toPandas()
    return Pivots(np.column_stack([_matrix(chosen["vector"], width), np.sqrt(longest - chosen["norm"])]), width, longest)


def index_vectors(rows: DataFrame, pivots: Pivots) -> DataFrame:
    """``rows`` with their pivot, their distance to it and the ``part`` that, with the pivot, names their ring."""

    def key(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            extra = np.sqrt(np.maximum(pivots.longest - batch["norm"], 0))
            away = pivots.distances(_matrix(batch["vector"], pivots.width), extra)
            pivot = away.argmin(axis=1) if len(batch) else np.array([], dtype=int)
            yield batch.assign(pivot=pivot, distance=away[np.arange(len(batch)), pivot])

    keyed = cut_lineage(rows.mapInPandas(key, KEYED))
    # Equal vectors can be many, so their place in the table decides where they are cut.
    placed = keyed.withColumn("place", F.monotonically_increasing_id())
    parts = max(1, -(-keyed.count() // VECTORS_PER_RING))
    return cut_lineage(
        placed.repartitionByRange(parts, "pivot", "distance", "place").drop("place").withColumn("part", F.spark_partition_id())
    )


def bound_queries(index: DataFrame, pivots: Pivots, k: int) -> DataFrame:
    """Each query of the index with the k-th best score of its own ring and the reach that this leaves.

    Also gives its distance ``away`` from each pivot and a ``block`` of queries from neighbouring rings.
    """

    def look_around(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = []
        members = list(batches)
        for (pivot, part), own in pd.concat(members).groupby(["pivot", "part"]) if members else ():
            asking: dict[int, tuple] = {}
            for query_id, vector in zip(own["vec_id"][own["is_query"]], own["vector"][own["is_query"]]):
                asking[query_id] = min(tuple(vector), asking.get(query_id, tuple(vector)))
            ring = Ring(own, pivots) if asking else None
            points = _matrix(list(asking.values()), pivots.width)
            for (query_id, vector), query, away in zip(asking.items(), points, pivots.distances(points, np.zeros(len(points)))):
                best = ring.best(query_id, query, away[pivot], k)
                floor = min(best.values()) if len(best) == k else NO_FLOOR
                rows.append((query_id, vector, floor, pivots.reach(query, floor), away, pivot, part))
        yield pd.DataFrame(rows, columns=[column.split()[0] for column in BOUNDED.split(", ")])

    columns = ["vector", "floor", "reach", "away", "home_pivot", "home_part"]
    bounded = index.select("vec_id", "vector", "is_query", "pivot", "distance", "part").mapInPandas(look_around, BOUNDED)
    # An id that is there more than once asks with its least vector.
    bounded = bounded.groupBy("query_id").agg(F.min(F.struct(*columns)).alias("least")).select("query_id", "least.*")
    placed = global_position(bounded, ["home_pivot", "home_part", "query_id"], "place")
    return placed.withColumn("block", F.floor((F.col("place") - 1) / QUERIES_PER_BLOCK))


def rings_in_reach(queries: DataFrame, index: DataFrame) -> DataFrame:
    """One row per query and ring that its bound can't rule out."""
    rings = cut_lineage(index.groupBy("pivot", "part").agg(F.min("distance").alias("inner"), F.max("distance").alias("outer")))
    if rings.count() <= BROADCAST_RINGS:
        rings = F.broadcast(rings)
    asked = queries.select("block", "query_id", "vector", "floor", "reach", F.posexplode("away").alias("pivot", "distance"))
    near = (F.col("inner") <= F.col("distance") + F.col("reach")) & (F.col("outer") >= F.col("distance") - F.col("reach"))
    return asked.join(rings, "pivot").where(near).drop("reach", "inner", "outer")


def integer_vectors(vectors: DataFrame, is_query: str) -> DataFrame:
    """Usable rows of (vec_id, embedding) in whole numbers, with their squared length and whether they are queries."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector"),
        F.coalesce(F.expr(is_query), F.lit(False)).alias("is_query"),
    )
    return rows.withColumn("norm", F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))


def top_products(vectors: DataFrame, is_query: str, k: int = 10, pivots: int = 32) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the k best other vectors of every row that ``is_query`` selects.

    ``vectors`` has vec_id and embedding.  Components count as floor(1024 * x);
    ties go to the smaller vec_id.  Rows whose id or vector is null, or whose vector holds
    a null or non-finite component, take no part.  Other columns are ignored.  Of rows that
    share an id the best one counts; as a query, such an id is its least vector.
    """
    rows = integer_vectors(vectors, is_query)
    chosen = choose_pivots(rows, pivots)
    if chosen is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    index = index_vectors(rows, chosen)
    asked = rings_in_reach(bound_queries(index, chosen, k), index)

    def search(key: tuple, members: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        ring = Ring(members, chosen)
        found = [
            (query_id, vec_id, score)
            for query_id, query, away, floor in zip(
                asking["query_id"], _matrix(asking["vector"], chosen.width), asking["distance"], asking["floor"]
            )
            for vec_id, score in ring.best(query_id, query, away, k, floor).items()
        ]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"], dtype="int64")

    # A ring goes only to the blocks with a query that can reach it.
    keys = ["pivot", "part", "block"]
    dealt = index.join(asked.select(*keys).distinct(), ["pivot", "part"])
    # Named anew, since both sides of the search come from the same rows.
    dealt = dealt.select(*[F.col(c).alias(c) for c in (*keys, "vec_id", "vector", "distance")])
    hits = dealt.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(search, FOUND)
    # Rows of one id can lie in different rings.  Dealt by query, the hits need no second shuffle for their ranks.
    hits = hits.repartition("query_id").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return hits.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best other vectors for every hundredth vector."""
    return top_products(spark.read.parquet(f"{data_dir}/embeddings.parquet"), "vec_id % 100 = 0", k=10)
