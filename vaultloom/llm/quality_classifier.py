"""Logistic regression over hashed word n-grams, trained with follow-the-regularised-leader (FTRL).

The update is FTRL-Proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013).
Shards of the training set are trained in parallel, and their states are averaged after each epoch.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.llm.arrays import (
    changes,
    mix64,
    lengths_to_row_indices,
    row_sums,
    runs,
    slice_by_size,
    to_struct_array,
)
from vaultloom.llm.frames import (
    BATCH_BYTES,
    TASK_BYTES,
    apply_text_udf,
    store,
    make_text_udf,
    total,
)
from vaultloom.llm.words import TokenizedTexts, build_byte_classes
from vaultloom.storage import temporary_folder

MAX_EXAMPLES = 40_000

# Tokens are words and runs of punctuation. Case is preserved.
_TOKENS = build_byte_classes(rb"[0-9A-Za-z\x80-\xFF]", rb"[^\x20\x09-\x0D]")
# Sentinel hashes for the start of a text, and for a token that repeats the previous token.
_START, _AGAIN = 1, 2
_BIAS_INDEX = 0


@dataclass(frozen=True)
class FtrlConfig:
    """Hyperparameters for feature hashing and FTRL training.

    Attributes:
        features: The size of the hashed feature space, including the bias.
        longest_gram: The maximum n-gram length, in tokens.
        alpha, beta: The per-weight learning rate is ``alpha / (beta + norm of its past gradients)``.
        l1, l2: The regularisation strengths. ``l1`` keeps the weights of rare n-grams at zero.
        epochs: The number of passes over the examples.
    """

    features: int = 1 << 18
    longest_gram: int = 2
    alpha: float = 4.0
    beta: float = 0.1
    l1: float = 0.002
    l2: float = 0.001
    epochs: int = 3

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the weights from the adjusted gradient sums ``z`` and squared gradient sums ``n``."""
        soft_thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -soft_thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def update(
        self,
        z: np.ndarray,
        n: np.ndarray,
        indices: np.ndarray,
        values: np.ndarray,
        label: int,
    ) -> None:
        """Update ``z`` and ``n`` in place from one sparse example."""
        old_n = n[indices]
        weights = self.weights(z[indices], old_n)
        gradient = (_sigmoid(weights @ values) - label) * values
        new_n = old_n + gradient**2
        z[indices] += (
            gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha * weights
        )
        n[indices] = new_n

    def hashed_grams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature indices of the n-grams ending at each token, and each text's token offset."""
        tokenized = TokenizedTexts(texts, _TOKENS)
        token_hashes = tokenized.hashes()
        row_indices = lengths_to_row_indices(tokenized.counts)
        token_hashes[~changes(token_hashes, row_indices)] = _AGAIN
        ngrams = [mix64(token_hashes)]
        while len(ngrams) < self.longest_gram:
            ngrams.append(
                mix64(
                    np.where(changes(row_indices), _START, np.roll(ngrams[-1], 1))
                    + token_hashes
                )
            )
        return (np.stack(ngrams, axis=1) % (self.features - 1)).astype(
            np.int64
        ) + 1, tokenized.offsets

    def vectors(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield a sparse vector per text: feature counts divided by the token count, and 1 for the bias."""
        for batch_slice in slice_by_size(
            pc.binary_length(texts).to_numpy(), BATCH_BYTES
        ):
            ngrams, offsets = self.hashed_grams(texts[batch_slice])
            for text_ngrams in np.split(ngrams, offsets[1:-1]):
                indices = np.sort(text_ngrams, axis=None)
                run_starts, counts = runs(indices)
                yield np.append(indices[run_starts], _BIAS_INDEX), np.append(
                    counts / max(len(text_ngrams), 1), 1
                )


@dataclass(frozen=True)
class QualityModel:
    """Trained weights, and the settings that map n-grams to them."""

    settings: FtrlConfig
    weights: np.ndarray


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: FtrlConfig = FtrlConfig(),
    max_examples: int = MAX_EXAMPLES,
) -> QualityModel:
    """Train a classifier to predict the 0/1 ``label`` in ``labels`` from the text, joined on ``doc_id``.

    At most ``max_examples`` distinct label rows are sampled by a hash of their ids, and broadcast.
    Null ids and labels are ignored, null text is treated as empty, and rows are deduplicated.
    With no examples, all weights are zero. The model does not depend on row order.
    """
    spark = docs.sparkSession
    sampled_labels = (
        labels.selectExpr("doc_id", "int(label) AS label", "xxhash64(doc_id) AS draw")
        .dropna()
        .distinct()
        .orderBy("draw", "doc_id", "label")
        .limit(max_examples)
    )
    texts = docs.selectExpr("doc_id", "coalesce(string(text), '') AS text")
    state = np.zeros((2, settings.features))
    with temporary_folder(spark) as temp_dir:
        examples = store(
            texts.join(F.broadcast(sampled_labels), "doc_id").distinct(), temp_dir
        )
        num_shards = max(
            1, math.ceil(total(examples, "octet_length(text)") / (TASK_BYTES // 2))
        )
        for epoch in range(settings.epochs):
            shuffled = examples.withColumn(
                "draw", F.xxhash64("doc_id", "text", "label", F.lit(epoch))
            )
            state = state + _average_shard_updates(
                shuffled, num_shards, state, settings
            )
    return QualityModel(settings, settings.weights(*state))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability of label 1, for every row without a shuffle.

    Null or blank text is scored by the bias alone. Rows are scored independently, including
    duplicates and rows with a null ``doc_id``.
    """
    settings = model.settings
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(model.weights)

    def score_batch(texts: pa.Array) -> pa.Array:
        ngrams, offsets = settings.hashed_grams(texts)
        dot_products = row_sums(broadcast_weights.value[ngrams], offsets).sum(
            axis=1
        ) / np.maximum(np.diff(offsets), 1)
        return to_struct_array(
            score=_sigmoid(dot_products + broadcast_weights.value[_BIAS_INDEX])
        )

    return apply_text_udf(docs, make_text_udf(lambda: score_batch, "score DOUBLE"))


def _average_shard_updates(
    examples: DataFrame, num_shards: int, state: np.ndarray, settings: FtrlConfig
) -> np.ndarray:
    """Train each shard from ``state`` in ``draw`` order, and return the mean state delta."""
    broadcast_state = examples.sparkSession.sparkContext.broadcast(state)

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        local_state = broadcast_state.value.copy()
        for vector, label in zip(
            settings.vectors(shard["text"].combine_chunks()), shard["label"].to_numpy()
        ):
            settings.update(*local_state, *vector, label)
        delta_z, delta_n = local_state - broadcast_state.value
        updated_features = np.flatnonzero(delta_n)
        return pa.table(
            {
                "feature": updated_features,
                "z": delta_z[updated_features],
                "n": delta_n[updated_features],
            }
        )

    # Sum as decimals so that the result does not depend on aggregation order.
    sums = (
        examples.withColumn("shard", F.pmod("draw", F.lit(num_shards)))
        .groupBy("shard")
        .applyInArrow(train_shard, "feature BIGINT, z DOUBLE, n DOUBLE")
        .groupBy("feature")
        .agg(
            *(
                F.expr(f"double(sum(CAST({name} AS DECIMAL(28, 15)))) AS {name}")
                for name in "zn"
            )
        )
        .toArrow()
    )
    broadcast_state.destroy()
    total_delta = np.zeros_like(state)
    total_delta[:, sums["feature"].to_numpy()] = (
        sums["z"].to_numpy(),
        sums["n"].to_numpy(),
    )
    return total_delta / num_shards


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
