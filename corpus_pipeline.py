"""Prepares the documents table for language-model training, stage by stage.

Each stage takes the documents that the one before it kept. Toxic documents go,
one document of each group of near copies stays, documents that hold benchmark
items go, and the rest is encoded to token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.llm import bpe, decontaminate, minhash, toxicity
from lapsekit.llm.common import stored
from lapsekit.sources.tables import read_table


def _keyed(docs: DataFrame) -> DataFrame:
    """Adds ``row_key``, which tells rows with another doc_id or text apart; doc_id may be missing or repeat."""
    return docs.withColumn("row_key", F.xxhash64("doc_id", "text"))


def _key_and_text(docs: DataFrame) -> DataFrame:
    """The texts with their keys in the place of ids, as the operators take them."""
    return _keyed(docs).select(F.col("row_key").alias("doc_id"), "text")


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rows whose keys stand in ``rejected`` as doc_id."""
    keys = rejected.select(F.col("doc_id").alias("row_key")).distinct()
    return _keyed(docs).join(keys, "row_key", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that score as toxic; the model learns from the labelled ones among ``docs``."""
    model = toxicity.fit_on_labels(docs, read_table(spark, sf_dir, "labels"))
    scores = toxicity.score_toxicity(_key_and_text(docs), model)
    return _without(docs, scores.where(F.col("score") >= toxicity.THRESHOLD))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies; repeated rows become one."""
    groups = minhash.near_duplicates(_key_and_text(docs)).select(F.col("doc_id").alias("row_key"), "component_id").distinct()
    ids = _keyed(docs.select("doc_id", "text")).select("row_key", "doc_id").distinct()
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("first")
    kept = groups.join(ids, "row_key").groupBy("component_id").agg(first).select("first.row_key")
    return _keyed(docs).join(kept, "row_key", "left_semi").dropDuplicates(["row_key"]).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    items = decontaminate.split_items(read_table(spark, sf_dir, "benchmark"))
    return _without(docs, decontaminate.find_leaks(_key_and_text(docs), items))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document that is left."""
    return bpe.encode_documents(docs).select("doc_id", "token_ids", F.size("token_ids").alias("n_tokens"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies the stages to the documents table; each result is written before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
