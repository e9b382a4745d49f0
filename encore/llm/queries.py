"""Jobs over a folder of corpus tables, one per operator of this subpackage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import (alignment, embeddings, gap_packing, jaccard, lines, mixing, packing, perplexity,
                        search, sharding, toxicity)
from encore.sources import table_path


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with its ids' CRC."""
    packed = packing.pack_documents(_documents(spark, data_dir))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def sharded_documents(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """The shard and slot of every document, with row counts at most one apart."""
    text = F.coalesce(F.col("text"), F.lit(""))
    sizes = _documents(spark, data_dir).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"))
    return (sharding.assign_shards(sizes, "doc_id", shards)
            .withColumn("grown_shard", F.lit(None).cast("int")))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents repeated or dropped towards damped source shares, in random order."""
    return mixing.mix_sources(_documents(spark, data_dir))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text figures of every document and whether the quality rules keep it."""
    return perplexity.judge_documents(_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, by a model of the labelled documents outside the
    held-out fifth."""
    docs = _documents(spark, data_dir)
    model = toxicity.fit(docs, spark.read.parquet(table_path(data_dir, "labels")))
    return toxicity.score_toxicity(docs, model, keep=["doc_id"]).select(
        "doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"),
        F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
        "toxic_spans")


def documents_without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages that an earlier document has too."""
    return lines.drop_shared_lines(_documents(spark, data_dir))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by a similarity of 0.9 of their three-word n-grams."""
    return jaccard.link_similar(_documents(spark, data_dir), n=3, percent=90).select(
        "doc_id", "n_shingles", "component_id")


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-equal vectors of one label, linked by a cosine of 0.93."""
    return embeddings.link_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))


def closely_packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies when packed into the fewest sequences."""
    packed = gap_packing.pack_closely(_documents(spark, data_dir))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "sequence_id", "offset")


def best_matching_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each text of the benchmark best."""
    return search.search(_documents(spark, data_dir), spark.read.parquet(table_path(data_dir, "benchmark")))


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers overlap in every document."""
    return alignment.align_tokenizers(_documents(spark, data_dir)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
