"""Runnable jobs of the training-data operators: each reads its table whole and returns one result
row per document, vector or piece."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.jobs.common import read_keyed
from weft.llm.common import fold_of, staged
from weft.llm.embedding_dedup import near_duplicate_vectors
from weft.llm.exact_topk import exact_top_k, quantised
from weft.llm.hamming_search import nearest_neighbours
from weft.llm.language_id import identify_language, train_language_model
from weft.llm.mixing import mix_sources, mixture_plan, sampling_rows
from weft.llm.packing import pack_documents
from weft.llm.quality_rules import score_quality, train_quality_rules, with_quality
from weft.llm.secrets import BASE_KINDS, KINDS, find_secrets, join_secrets, span_list, text_digest
from weft.llm.sharding import assign_shards
from weft.llm.simhash_dedup import near_duplicate_groups


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three of four folds of the labelled ones."""
    docs = read_keyed(spark, data_dir, "documents")
    held_out = fold_of("doc_id", 4) == 2
    return identify_language(docs, train_language_model(docs, ~held_out), "doc_id", "text", held_out.alias("held_out"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from four of five folds of the labels."""
    docs, labels = read_keyed(spark, data_dir, "documents"), read_keyed(spark, data_dir, "labels")
    held_out = fold_of("doc_id", 5) == 0
    return score_quality(docs, train_quality_rules(docs, labels, ~held_out), F.col("doc_id"), held_out.alias("held_out"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts per kind, all spans, and a digest of those found without
    looking at their surroundings."""
    docs = read_keyed(spark, data_dir, "documents").select("doc_id", "text")
    names = [k.name for k in KINDS]
    base = [names.index(name) for name in BASE_KINDS]
    spans = F.coalesce("spans", F.array().cast("array<struct<start:bigint,kind:int,end:bigint,reached:bigint>>"))
    keys = docs.select("doc_id", text_digest().alias("__text_digest"))
    found = join_secrets(keys, find_secrets(docs)).select("doc_id", spans.alias("spans"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[count(k).alias(f"n_{names[k]}") for k in base],
        F.sha2(span_list(F.filter("spans", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        span_list(F.col("spans")).alias("spans"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1,024 tokens. The vocabulary file
    ``byte_bpe_50k.tiktoken`` is read from the folder that TOKENIZER_DIR names."""
    return pack_documents(read_keyed(spark, data_dir, "documents"), vocabulary_path())


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    return assign_shards(read_keyed(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth vector, the five others with the highest inner product of components in
    steps of 1/256."""
    return exact_top_k(quantised(read_keyed(spark, data_dir, "embeddings")), F.col("id") % 50 == 0)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources, weighted 1, 2, 3 in turn, takes of each document. Good
    documents, as the quality classifier scores them, are drawn before others."""
    docs = read_keyed(spark, data_dir, "documents")
    rules = train_quality_rules(docs, read_keyed(spark, data_dir, "labels"), F.lit(True))
    rows = staged(sampling_rows(with_quality(docs, rules), "doc_id", weight=F.col("__quality")), "mix-rows")
    return mix_sources(rows, mixture_plan(rows)).select(
        "doc_id", F.col("__size").alias("size"), "source_size", "target",
        (F.col("__copies") * F.col("__size") + F.col("__part")).alias("taken"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_keyed(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every vector at a cosine of at least 0.95."""
    return near_duplicate_vectors(read_keyed(spark, data_dir, "embeddings"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every twentieth vector, the twenty others with the largest inner product that a search by
    binary codes finds."""
    return nearest_neighbours(read_keyed(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
