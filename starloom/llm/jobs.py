"""The operators of this package applied to the corpus tables in a folder.

``documents`` has ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``; ``labels`` has ``doc_id`` and
``toxic``; ``embeddings`` has ``vec_id`` and ``embedding``; ``benchmark`` has ``item_id`` and ``text``. The tokenizer is a file in the folder named by
``TOKENIZER_DIR``, unless its path is given.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import bpe, contamination, divergence, language_model, licences, lines, manifest, near_texts, near_vectors, packing, spans, topk, toxicity


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def fold(parts: int) -> Column:
    """A fixed part of the documents for each remainder, by the checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings connected by cosines of 0.95 and more."""
    return near_vectors.near_vector_groups(_read(spark, folder, "embeddings"))


def document_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model that learned from six sevenths of them."""
    docs = _read(spark, folder, "documents")
    model = language_model.fit(docs.where(fold(7) != 2))
    return language_model.score(docs, model).select(
        "doc_id",
        (fold(7) == 2).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of every document lies in training sequences of 1024 tokens."""
    packed = packing.pack(_read(spark, folder, "documents"), tokenizer or default_tokenizer())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 embeddings with the largest inner product for every twentieth one."""
    rows = _read(spark, folder, "embeddings")
    return topk.top_products(rows, rows.where("vec_id % 20 = 0"))


def near_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of nearly equal documents."""
    return near_texts.near_text_groups(_read(spark, folder, "documents"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels."""
    docs, labels = _read(spark, folder, "documents"), _read(spark, folder, "labels")
    scored = toxicity.score(docs.select("doc_id", "text"), toxicity.fit(docs, labels.where(fold(4) != 2)))
    return scored.select("doc_id", (fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses to earlier documents, and the digest of what stays."""
    kept = lines.drop_repeated_lines(_read(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the passages that earlier documents hold."""
    return spans.drop_repeated_passages(_read(spark, folder, "documents")).select("doc_id", "n_dropped", "text")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licence that each document is, and those whose notices it holds."""
    return licences.scan_licences(_read(spark, folder, "documents"))


def encoded_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of every document's token ids, and of the text decoded from them."""
    path = tokenizer or default_tokenizer()
    decoded = bpe.decode(bpe.encode(_read(spark, folder, "documents"), path), path)
    return decoded.select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in ten consecutive words of a benchmark item, and in which items."""
    found = contamination.find_contamination(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))
    items = F.sha2(F.array_join("items", ",").cast("binary"), 256)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        items.alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words that stand out in each."""
    return divergence.source_divergence(_read(spark, folder, "documents"))


def verified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The Merkle proof of every document, and whether it holds after a fifth of the texts went to lower case."""
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    received = F.when(fold(5) == 0, lower).otherwise(F.col("text"))
    found = manifest.dataset_manifest(_read(spark, folder, "documents"), received)
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2("proof", 256).alias("proof_sha256"), "folded_root", "verified")
