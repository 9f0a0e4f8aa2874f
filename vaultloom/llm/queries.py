"""Queries that run each corpus operator on a directory of Parquet tables and return easily compared results.

Large outputs such as token ids and deduplicated texts are reduced to their SHA-256. Call the
operators directly to get the full values.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultloom.llm import bpe
from vaultloom.llm.chat import format_conversations
from vaultloom.llm.decontamination import find_contamination
from vaultloom.llm.jaccard_join import find_similarity_groups
from vaultloom.llm.language_id import identify_languages, train_language_model
from vaultloom.llm.licenses import scan_licenses
from vaultloom.llm.quality_classifier import score_quality, train_quality_model
from vaultloom.llm.quality_rules import apply_quality_rules
from vaultloom.llm.repeats import deduplicate
from vaultloom.llm.token_counts import count_tokens, load_word_piece_vocabulary
from vaultloom.storage import join_path

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``sf_dir``."""
    return spark.read.parquet(join_path(sf_dir, f"{name}.parquet"))


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the local path of a tokenizer file. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def held_out(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` assigns a row to ``fold``. Null ids belong to no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def bpe_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document to token ids, and decode them back to text."""
    tokenizer = bpe.WordTokenizer.from_file(
        tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    )
    return bpe.round_trip(read_table(spark, sf_dir, "documents"), tokenizer).select(
        "doc_id",
        F.expr("length(ids) DIV 4 AS n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_counts(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the word pieces of every document, to budget a training run before encoding anything."""
    vocabulary = load_word_piece_vocabulary(tokenizer_path(PIECE_MODEL, tokenizer_dir))
    return count_tokens(read_table(spark, sf_dir, "documents"), vocabulary)


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check every document against the quality thresholds for its language and source."""
    return apply_quality_rules(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "failed_rules",
    )


def suffix_array_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove every 50-byte substring that also occurs in an earlier document."""
    return deduplicate(read_table(spark, sf_dir, "documents"), min_bytes=50).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def chat_formatting(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Render every conversation as ChatML, after a minimum-cost repair of its roles."""
    return format_conversations(read_table(spark, sf_dir, "conversations"))


def quality_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a model trained on 80% of the quality labels."""
    docs = read_table(spark, sf_dir, "documents")
    labels = (
        read_table(spark, sf_dir, "labels")
        .where(~held_out(5, 0))
        .selectExpr("doc_id", "quality AS label")
    )
    return score_quality(docs, train_quality_model(docs, labels)).select(
        "doc_id",
        held_out(5, 0).alias("held_out"),
        "score",
        F.expr("int(score >= 0.3D) AS predicted"),
    )


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of every document with a model trained on 75% of the documents."""
    docs = read_table(spark, sf_dir, "documents")
    model = train_language_model(docs.where(~held_out(4, 2)))
    return identify_languages(docs, model).select(
        "doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score"
    )


def ngram_jaccard_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents whose four-word shingle sets have a Jaccard similarity of at least 0.85."""
    groups = find_similarity_groups(
        read_table(spark, sf_dir, "documents"), width=4, threshold=0.85
    )
    return groups.select("doc_id", "n_shingles", "component_id")


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the licences detected in every document. ``score`` is its highest detection priority divided by 100."""
    scanned = scan_licenses(read_table(spark, sf_dir, "documents"))
    return scanned.withColumn(
        "base", F.expr("filter(detections, found -> found.base)")
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "bigint(array_min(base.first_word)) AS first_word",
        "bigint(array_max(base.first_word)) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(detections.label)), ',') AS labels",
        "coalesce(array_max(detections.priority), 0) / 100 AS score",
    )


def benchmark_decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the words in every document that are covered by a ten-word n-gram from a benchmark item."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, window=10).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )
