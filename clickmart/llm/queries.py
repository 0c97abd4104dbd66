"""Ready-to-run forms of the operators over the tables below ``source``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.llm import (
    decontamination,
    fill_in_middle,
    filter_audit,
    mixing,
    neighbours,
    personal_data,
    repeated_passages,
    sequence_files,
    sharding,
    shingle_join,
    token_counts,
    toxicity,
)
from clickmart.llm.common import read_table


def document_token_counts(spark: SparkSession, source: str) -> DataFrame:
    """Tokens of every document by the word tokenizer in ``TOKENIZER_DIR``."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_counts.count_tokens(read_table(spark, source, "documents"), file)


def document_mix(spark: SparkSession, source: str) -> DataFrame:
    """A mix of 1.5 times all words, sources weighing 3, 1, 2 in turn, at most 2 epochs each."""
    docs = read_table(spark, source, "documents")
    return mixing.taken_words(docs, weights=[3, 1, 2], share=1.5, max_epochs=2)


def document_shards(spark: SparkSession, source: str) -> DataFrame:
    """Eight shards by document id, and where each document goes with a ninth."""
    placed = sharding.shard_documents(read_table(spark, source, "documents"), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def held_out_document() -> Column:
    """Whether a document's labels only serve to measure accuracy."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3 == 1


def document_toxicity(spark: SparkSession, source: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels.

    Labels of documents with a checksum of id remainder 1 by 3 are held out
    from all fitting, so accuracy can be measured on them.
    """
    docs = read_table(spark, source, "documents")
    held_out = held_out_document()
    model = toxicity.fit_toxicity(docs, read_table(spark, source, "labels").filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def document_personal_data(spark: SparkSession, source: str) -> DataFrame:
    """Personal data of every document: strict counts and checksum, and all spans."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs, personal_data.fit_judge(docs))
    counts = [personal_data.kind_count(F.col("strict"), kind).alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select(
        "doc_id", *counts,
        F.sha2(personal_data.span_list(F.col("strict")), 256).alias("base_sha256"),
        personal_data.span_list(F.col("spans")).alias("spans"))


def document_benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Benchmark items of which at least half is found in a document, in any order."""
    return decontamination.leaked_items(read_table(spark, source, "documents"), read_table(spark, source, "benchmark"))


def document_near_copies(spark: SparkSession, source: str) -> DataFrame:
    """Components of documents that share 90 % of their three-word shingles."""
    return shingle_join.join_similar(read_table(spark, source, "documents"), length=3, threshold=90)


def document_repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """What is left of every document without 13-word passages of earlier ones."""
    left = repeated_passages.remove_repeats(read_table(spark, source, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def embedding_neighbours(spark: SparkSession, source: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = read_table(spark, source, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def document_filter_audit(spark: SparkSession, source: str) -> DataFrame:
    """What five filters remove from each source, in all their orders."""
    labels = read_table(spark, source, "labels")
    return filter_audit.order_report(filter_audit.count_failures(spark, f"{source}/documents.parquet", labels))


def document_fill_in_middle(spark: SparkSession, source: str) -> DataFrame:
    """Checksums of every document's fill-in-the-middle form, and of the text restored from it."""
    moved = fill_in_middle.fill_in_middle(read_table(spark, source, "documents"))
    text = fill_in_middle.restored(F.col("output"), F.col("form"))
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(text, 256).alias("restored_sha256"))


def document_sequences(spark: SparkSession, source: str) -> DataFrame:
    """Every document's place and checksum in sequence files of word tokens, read back from them."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = sequence_files.write_sequences(read_table(spark, source, "documents"), file)
    found = sequence_files.read_documents(files)
    return found.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.crc32("ids").alias("ids_crc32"))
