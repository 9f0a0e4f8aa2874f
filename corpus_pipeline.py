"""Corpus pipeline that turns raw documents into token ids in five sequential stages.

Each stage takes a Spark session, a documents DataFrame and the directory of input tables. All but
the last preserve their input columns, including any beyond ``doc_id``, ``text`` and ``lang``. Empty
input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultloom.llm import bpe
from vaultloom.llm.decontamination import drop_contaminated
from vaultloom.llm.frames import store
from vaultloom.llm.jaccard_join import drop_near_duplicates
from vaultloom.llm.language_id import filter_by_language_score, train_language_model
from vaultloom.llm.queries import WORD_TOKENIZER, read_table, tokenizer_path
from vaultloom.llm.repeats import remove_repeats
from vaultloom.storage import temporary_folder


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on ``lang`` and drop texts that are null, have no letters or have no best-matching language.

    Documents with a null ``lang`` are scored like any other.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ``doc_id`` per near-duplicate cluster (Jaccard threshold 0.8 on five-word shingles).

    Duplicate rows are kept once. A text with no words forms its own cluster.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove 50-byte substrings that also occur under a lower ``doc_id``, and drop documents emptied as a result.

    ``n_chars`` is updated for modified texts. Rows with a null text or id are left unchanged.
    """
    return remove_repeats(docs, min_bytes=50, length_column="n_chars")


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def tokenization(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``n_tokens``, packed ``ids`` and the SHA-256 of the decoded text.

    A null text has no tokens.
    """
    tokenizer = bpe.WordTokenizer.from_file(tokenizer_path(WORD_TOKENIZER))
    return bpe.round_trip(docs, tokenizer).select(
        "doc_id",
        F.expr("length(ids) DIV 4 AS n_tokens"),
        "ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language_id", language_id),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("decontamination", decontamination),
    ("tokenization", tokenization),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with temporary_folder(spark) as temp_dir:
        for _, stage in cleaning_stages:
            docs = store(stage(spark, docs, sf_dir), temp_dir)
        return store(final_stage(spark, docs, sf_dir))
