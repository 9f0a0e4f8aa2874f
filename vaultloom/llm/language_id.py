"""Identify languages from words, backing off to progressively shorter character n-grams.

Based on Jauhiainen et al., "HeLI, a Word-Based Backoff Method for Language
Identification" (2016).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultloom.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
    row_sums,
    runs,
    slice_by_size,
    to_struct_array,
)
from vaultloom.llm.frames import (
    BATCH_BYTES,
    compute_count_thresholds,
    apply_text_udf,
    store,
    make_text_udf,
    select_texts,
)
from vaultloom.llm.words import TokenizedTexts, build_byte_classes
from vaultloom.storage import temporary_folder

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
MAX_MODEL_ENTRIES = 1 << 20
MIN_SCORE = 0.5

# Longer words are represented only by their n-grams, which bounds the size of a model entry.
_MAX_WORD_BYTES = 48
_LETTERS = build_byte_classes(rb"[a-z\x80-\xFF]")
_WORD_FEATURE_KIND = 0
_PREDICTION_SCHEMA = "lang_pred STRING, score DOUBLE"


@dataclass(frozen=True)
class LanguageModel:
    """Log frequencies of words and character n-grams, stored as a sparse feature-by-language matrix.

    Attributes:
        languages: The model's languages, in sorted order.
        rows: Feature-to-row mappings for words (at index 0) and for n-grams of each length.
        offsets: The start offset of each row's entries. Rows are numbered from 1.
        columns: The language index of each entry.
        gains: Each entry's log frequency minus the default for a language without that feature.
    """

    languages: list[str]
    rows: list[dict[str, int]]
    offsets: np.ndarray
    columns: np.ndarray
    gains: np.ndarray

    def evidence(self, word: str) -> list[int]:
        """Return the row of a known word, or back off to the rows of its longest known n-grams."""
        if row := self.rows[_WORD_FEATURE_KIND].get(word):
            return [row]
        padded = f" {word} "
        for length in range(len(self.rows) - 1, 0, -1):
            get_row = self.rows[length].get
            if ngram_rows := [
                row
                for n in range(len(padded) - length + 1)
                if (row := get_row(padded[n : n + length]))
            ]:
                return ngram_rows
        return []

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return ``lang_pred`` and ``score`` for a batch of texts."""
        if not self.languages:
            return to_struct_array(
                lang_pred=pa.repeat(UNDETERMINED, len(texts)),
                score=np.zeros(len(texts)),
            )
        words = _words(texts)
        unique_words, word_indices = words.distinct()
        rows_per_word = [self.evidence(word.decode()) for word in unique_words]
        feature_counts = np.fromiter(map(len, rows_per_word), np.int64)
        feature_rows = np.fromiter(chain.from_iterable(rows_per_word), np.int64)
        row_sizes = self.offsets[feature_rows + 1] - self.offsets[feature_rows]
        entry_indices = concat_ranges(self.offsets[feature_rows], row_sizes)
        entry_to_word = np.repeat(lengths_to_row_indices(feature_counts), row_sizes)
        word_scores = np.zeros((len(self.languages), len(unique_words)))
        flat_indices = self.columns[entry_indices] * len(unique_words) + entry_to_word
        np.add.at(
            word_scores.ravel(),
            flat_indices,
            self.gains[entry_indices] / feature_counts[entry_to_word],
        )
        text_scores = np.stack(
            [
                row_sums(lang_scores[word_indices], words.offsets)
                for lang_scores in word_scores
            ],
            axis=1,
        )
        probabilities = 1 / np.exp(
            text_scores - text_scores.max(axis=1, keepdims=True)
        ).sum(axis=1)
        has_letter = pc.match_substring_regex(texts, r"\p{L}").fill_null(False)
        return to_struct_array(
            lang_pred=pc.if_else(
                has_letter,
                pa.array(self.languages).take(text_scores.argmax(axis=1)),
                UNDETERMINED,
            ),
            score=pc.if_else(has_letter, probabilities, 0.0),
        )


def train_language_model(
    docs: DataFrame,
    max_ngram_length: int = MAX_NGRAM_LENGTH,
    max_entries: int = MAX_MODEL_ENTRIES,
) -> LanguageModel:
    """Train a model on the lowercased word and n-gram counts of all texts with a non-null ``lang``.

    The model is broadcast, so it is capped at ``max_entries``. Each language gets an equal quota for
    its most frequent words and n-grams, and rarer words are scored as unseen. A feature missing from a
    language gets half the frequency of the rarest entry of that kind. Duplicate rows are all counted.
    """
    labelled_texts = select_texts(
        docs.where(F.col("lang").isNotNull()), "string(lang) AS lang"
    ).drop("doc_id")
    with temporary_folder(docs.sparkSession) as folder:
        word_counts = labelled_texts.mapInArrow(
            _count_words, "lang STRING, feature STRING, count BIGINT"
        )
        word_counts = store(
            _sum_feature_counts(
                word_counts.withColumn("kind", F.lit(_WORD_FEATURE_KIND))
            ),
            folder,
        )
        feature_counts = word_counts.unionByName(
            store(
                _sum_feature_counts(_extract_ngrams(word_counts, max_ngram_length)),
                folder,
            )
        )
        totals = feature_counts.groupBy("lang", "kind").agg(
            F.sum("count").alias("total")
        )
        language_count = word_counts.select("lang").distinct().count()
        if not (
            entries_per_group := max_entries
            // (max(language_count, 1) * (max_ngram_length + 1))
        ):
            raise ValueError(
                f"{max_entries} entries are too few for {language_count} languages"
            )
        eligible_features = feature_counts.where(
            F.octet_length("feature") <= _MAX_WORD_BYTES
        )
        # Safe to broadcast: this has fewer rows than the model has entries.
        thresholds = compute_count_thresholds(
            eligible_features, ["lang", "kind"], "1", entries_per_group
        ).join(totals, ["lang", "kind"])
        top_features = eligible_features.join(
            F.broadcast(thresholds), ["lang", "kind"]
        ).where("count >= floor")
        return _build_model(
            top_features.selectExpr(
                "lang", "kind", "feature", "ln(count / total) AS value"
            ).toArrow(),
            max_ngram_length,
        )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each row, using only its text and no shuffle.

    The prediction is the language with the highest sum of log frequencies, with ties broken
    alphabetically. ``score`` is its likelihood normalised over all languages. Text that is null or
    has no letters gets ``und`` with score 0, as does all text if the model is empty. Each row is
    scored independently, including duplicates and rows with a null ``doc_id``.
    """
    return apply_text_udf(docs, _make_predict_udf(docs.sparkSession, model))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows of ``docs`` whose language score exceeds ``min_score``, preserving all columns.

    An empty model cannot score texts, so in that case only texts with no letters are dropped.
    """
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(
        _make_predict_udf(docs.sparkSession, model)("text")["score"] > min_score
    )


def _make_predict_udf(
    spark: SparkSession, model: LanguageModel
) -> Callable[[str], Column]:
    broadcast_model = spark.sparkContext.broadcast(vars(model))
    return make_text_udf(
        lambda: LanguageModel(**broadcast_model.value).predict, _PREDICTION_SCHEMA
    )


def _words(texts: pa.Array) -> TokenizedTexts:
    """Tokenise texts into lowercase runs of Unicode letters and marks."""
    return TokenizedTexts(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), r"[^\p{L}\p{M}\x00-\x7F]+", " "
        ),
        _LETTERS,
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for batch_slice in slice_by_size(
                pc.binary_length(texts).to_numpy(), 2 * BATCH_BYTES
            ):
                words, counts = (
                    _words(texts[batch_slice]).values.value_counts().flatten()
                )
                columns = [pa.repeat(lang, len(words)), words.cast(pa.string()), counts]
                yield pa.record_batch(columns, ["lang", "feature", "count"])


def _extract_ngrams(word_counts: DataFrame, max_ngram_length: int) -> DataFrame:
    """Extract character n-grams from each space-padded word, dropping the uninformative space unigram."""
    padded = F.concat(F.lit(" "), "feature", F.lit(" "))
    ngrams_by_length = [
        F.regexp_extract_all(padded, F.lit(f"(?=(.{{{n}}}))"))
        for n in range(1, max_ngram_length + 1)
    ]
    return (
        word_counts.select("lang", "count", F.posexplode(F.array(*ngrams_by_length)))
        .selectExpr("lang", "count", "pos + 1 AS kind", "explode(col) AS feature")
        .where("feature != ' '")
    )


def _sum_feature_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("lang", "kind", "feature").agg(F.sum("count").alias("count"))


def _build_model(entries: pa.Table, max_ngram_length: int) -> LanguageModel:
    languages = sorted(entries["lang"].unique().to_pylist())
    entries = entries.sort_by(
        [(name, "ascending") for name in ("kind", "feature", "lang")]
    )
    kinds, features, gains = (
        entries[name].to_numpy().copy() for name in ("kind", "feature", "value")
    )
    starts, sizes = runs(kinds, features)
    rows: list[dict[str, int]] = [{} for _ in range(max_ngram_length + 1)]
    for row, (kind, feature) in enumerate(
        zip(kinds[starts].tolist(), features[starts]), 1
    ):
        rows[kind][feature] = row
    for kind in np.unique(kinds):
        gains[kinds == kind] -= gains[kinds == kind].min() - np.log(2)
    columns = pc.index_in(entries["lang"], pa.array(languages, pa.string())).to_numpy()
    return LanguageModel(
        languages, rows, lengths_to_offsets([0, *sizes]), columns, gains
    )
