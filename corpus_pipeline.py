"""Turns a documents table into packed training sequences, stage by stage.

Each stage takes (spark, docs, data_dir) and returns a DataFrame.  ``run`` writes
every stage's result to the shared workspace and gives the next stage what it
reads back, so a lost executor costs no more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorscope.llm import mixing, packing, quality, simhash, toxicity
from vendorscope.llm.tokens import tokenizer_file
from vendorscope.session import fresh_path


def keep_clean_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove failed lines, and documents that the quality rules reject; null and empty texts are among these."""
    document = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document")
    kept = quality.clean_lines(docs, keep=[document]).where("kept")
    changed = F.col("document").withField("text", F.col("clean_text"))
    if "n_chars" in docs.columns:
        changed = changed.withField("n_chars", F.length("clean_text").cast(docs.schema["n_chars"].dataType))
    return kept.select(changed.alias("document")).select("document.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that more likely than not hold a toxic word; null and empty texts stay."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return docs.where(toxicity.text_score(spark, "text", toxicity.train_tagger(docs, labels)) < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, once."""
    return simhash.without_near_duplicates(docs, shingle_words=3, max_bits=2)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and cut sources to their target weights; texts without a word give the mix nothing."""
    return mixing.mixed_texts(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lay all documents into sequences of 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_clean_text),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed sequences of the documents table in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        path = fresh_path(spark, "corpus")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
