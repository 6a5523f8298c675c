"""Mixes document sources to target weights.

Each document gets a hash-random key.  Within a source, documents are taken in
key order until the source's budget of words is used up, after as many whole
passes over the source as the budget allows.  Key ranges of about
``RANGE_DOCUMENTS`` documents keep the running sums distributed: the sums of the
ranges before a document's own are added to the running sum inside its range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vendorscope.operators.positions import global_position
from vendorscope.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
RANGE_DOCUMENTS = 5_000
#: Up to so many sources their table is broadcast; beyond it, Spark chooses the join.
BROADCAST_SOURCES = 100_000


def _source_targets(sized: DataFrame, share: float, weights: Sequence[float], most_epochs: float) -> DataFrame:
    """One row per source: source, place, documents, source_size, target.

    Sources share ``share`` times all words by weight.  What exceeds
    ``most_epochs`` times a source's size goes to the others by weight: all
    sources below their limit then hold the same number of words per weight.
    """
    totals = sized.groupBy("source").agg(F.count(F.lit(1)).alias("documents"), F.sum("size").alias("source_size"))
    placed = global_position(totals, [F.col("source").asc_nulls_last()], "place")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    placed = placed.withColumn("weight", F.get(cycle, ((F.col("place") - 1) % len(weights)).cast("int")))
    placed = cut_lineage(placed.withColumn("limit", F.col("source_size") * float(most_epochs)))

    words, all_weights = placed.agg(F.sum("source_size"), F.sum("weight")).first()
    budget = share * (words or 0)
    per_weight = budget / all_weights if all_weights else 0.0
    while True:
        full = F.col("weight") * per_weight >= F.col("limit")
        used, open_weights = placed.agg(
            F.sum(F.when(full, F.col("limit"))), F.sum(F.when(~full, F.col("weight")))
        ).first()
        if not open_weights:
            break
        reshared = (budget - (used or 0.0)) / open_weights
        if reshared <= per_weight:
            break
        per_weight = reshared
    return placed.withColumn("target", F.least(F.col("limit"), F.col("weight") * per_weight))


def mix_sources(
    docs: DataFrame,
    keep: Sequence["str | Column"] = ("doc_id",),
    share: float = 1.5,
    weights: Sequence[float] = (5, 2, 1),
    most_epochs: float = 2,
    seed: int = 17,
    range_documents: int = RANGE_DOCUMENTS,
) -> DataFrame:
    """The ``keep`` columns of every row with its size, source_size, target and taken.

    Sizes are words.  Sources in code point order, null last, have the repeating
    ``weights``.  ``taken`` counts the words that the mix takes of a document: its
    size for each whole pass over the source, plus what the cut at the budget
    leaves of it.  Null and wordless texts have size 0 and nothing is taken of
    them.  The order depends on doc_id alone, so a rerun takes the same words.
    """
    id_hash = F.xxhash64(F.lit(seed), F.col("doc_id"))
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = docs.select(F.struct(*keep).alias("kept"), F.col("source").alias("source"), size.alias("size"), id_hash.alias("key"))
    targets = _source_targets(sized.select("source", "size"), share, weights, most_epochs)
    if targets.count() <= BROADCAST_SOURCES:
        targets = F.broadcast(targets)

    same = sized["source"].eqNullSafe(targets["source"])
    ranges = F.ceil(F.col("documents") / range_documents)
    position = F.col("key") / 2.0**64 + 0.5
    dealt = sized.join(targets, same).select(
        "kept", "size", "key", "place", "source_size", "target",
        F.least(F.floor(position * ranges), ranges - 1).alias("range"),
    )
    sums = dealt.groupBy("place", "range").agg(F.sum("size").alias("range_size"))
    earlier = Window.partitionBy("place").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("place", "range", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)).alias("ranges_before"))

    inside = Window.partitionBy("place", "range").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("ranges_before") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    budget = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    last_pass = F.greatest(F.lit(0), F.least(F.col("size"), budget - passes * F.col("source_size") - before))
    return dealt.join(sums, ["place", "range"]).select(
        "kept.*", "size", "source_size", "target", (passes * F.col("size") + last_pass).cast("long").alias("taken")
    )


def first_words(text: Column, count: Column) -> Column:
    """The text up to the end of its ``count``-th word, white space unchanged."""
    words = F.split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    return F.array_join(F.slice(words, F.lit(1), count), "")


def mixed_texts(docs: DataFrame, **settings) -> DataFrame:
    """The rows of a mix: each document as often as it is taken, the one at a source's budget cut short.

    Returns the columns of ``docs``; ``n_chars``, if there, counts the text's characters again.
    """
    taken = mix_sources(docs, keep=[F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document")], **settings)
    rest = F.col("taken") % F.col("size")
    copies = F.when(F.col("taken") > 0, F.ceil(F.col("taken") / F.col("size"))).otherwise(0).cast("int")
    repeated = taken.where(F.col("taken") > 0).select(
        "document", "size", rest.cast("int").alias("rest"), F.explode(F.sequence(F.lit(1), copies)).alias("copy"),
        copies.alias("copies"),
    )
    cut = (F.col("copy") == F.col("copies")) & (F.col("rest") > 0)
    text = F.when(cut, first_words(F.col("document.text"), F.col("rest"))).otherwise(F.col("document.text"))
    changed = F.col("document").withField("text", text)
    if "n_chars" in docs.columns:
        changed = changed.withField("n_chars", F.length(text).cast(docs.schema["n_chars"].dataType))
    return repeated.select(changed.alias("document")).select("document.*")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes."""
    return mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
