"""The operators applied to whole tables, each with a compact result per row."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.llm import (
    alignment, language, licences, lines, neighbours, packing, quality, shingles, tokens, vector_groups, warc,
)
from millwright.llm.common import id_remainder, table


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = table(spark, source_dir, "documents")
    held_out = F.coalesce(id_remainder("doc_id", 3) == 1, F.lit(False))
    model = language.fit(docs.where(~held_out))
    return language.identify(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return neighbours.nearest_neighbours(table(spark, source_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def page_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """All pages written to web archives, repeated payloads once, and read back."""
    packages = warc.write_packages(table(spark, source_dir, "pages"))
    return warc.read_packages(packages, with_payload=False)


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document as byte-level tokens and back: counts and digests of both directions."""
    path = tokenizer_file("byte_bpe_50k.json")
    encoded = tokens.encode_documents(table(spark, source_dir, "documents"), path)
    return tokens.decode_documents(encoded, path).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def document_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """The licences that each document states."""
    return licences.find_licences(table(spark, source_dir, "documents")).select("doc_id", "licences")


def near_duplicate_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of nearly equal embeddings of one label, and the one of each to keep."""
    return vector_groups.near_duplicate_vectors(table(spark, source_dir, "embeddings"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """How good every document is, learned from three quarters of the labelled ones."""
    docs = table(spark, source_dir, "documents")
    held_out = F.coalesce(id_remainder("doc_id", 4) == 2, F.lit(False))
    labels = table(spark, source_dir, "labels").select("doc_id", "quality")
    model = quality.fit(docs.where(~held_out).join(labels, "doc_id"), metadata=("n_chars",))
    scored = quality.score_documents(docs.select("doc_id", "text", "n_chars", held_out.alias("held_out")), model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share most of their five-word shingles."""
    return shingles.near_duplicates(table(spark, source_dir, "documents"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents as tokens, packed into training sequences of 4096."""
    docs = table(spark, source_dir, "documents")
    return packing.pack(packing.token_pieces(docs, tokenizer_file("word_bpe_49k.json")))


def shared_lines_dropped(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the lines found in ten or more documents."""
    return lines.drop_shared_lines(table(spark, source_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """How two tokenizers cut every document, and how usual their links are in the whole collection."""
    found = alignment.align_documents(table(spark, source_dir, "documents"), tokenizer_file("byte_bpe_50k.json"),
                                      tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))
