"""Prepare a document table for training, in five stages.

Toxic documents, near copies and documents that hold benchmark items go; what
is left is mixed by source and dealt into shards. Each stage works on all rows
that the stage before it kept, and its result is written before the next one
starts, so a lost executor costs a stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.llm import decontamination, mixing, sharding, shingle_join, toxicity
from clickmart.llm.common import free_name, read_table, written
from clickmart.llm.queries import held_out_document

SHARDS = 8


def drop_toxic(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keep documents that score below 0.7; documents without text stay."""
    labels = read_table(spark, source, "labels").filter(~held_out_document())
    return docs.filter(toxicity.fit_toxicity(docs, labels).score(F.col("text")) < 0.7)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keep the smallest id of each group that shares 80 % of its five-word shingles."""
    return shingle_join.without_near_copies(docs, length=5, threshold=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keep documents that hold less than half of any benchmark item."""
    return decontamination.without_leaks(docs, read_table(spark, source, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Take 1.5 times all words, sources weighing 3, 1, 2 in turn, at most 2 epochs each."""
    return mixing.mix_documents(docs, weights=[3, 1, 2], share=1.5, max_epochs=2)


def deal_shards(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Add each document's shard; repeated documents share one."""
    return docs.withColumn(free_name(docs, "shard"), sharding.shard_of(F.col("doc_id"), SHARDS))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", deal_shards),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """All stages over the documents below ``source``."""
    docs = read_table(spark, source, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, source), f"corpus-{name}")
    return docs
