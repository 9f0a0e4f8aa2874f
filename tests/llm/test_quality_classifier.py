import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    to_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    stored,
)
from vaultloom.llm.quality_classifier import (
    FtrlConfig,
    score_quality,
    train_quality_model,
)
from vaultloom.llm.queries import quality_classifier


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id BIGINT, label INT")


def test_ftrl_update_matches_hand_computed_values():
    config = FtrlConfig(alpha=1, beta=1, l1=0.1, l2=0)
    z, n = np.zeros((2, 3))
    config.update(z, n, np.array([0, 2]), np.array([1, 0.1]), 1)
    assert (z, n) == (pytest.approx([-0.5, 0, -0.05]), pytest.approx([0.25, 0, 0.0025]))
    assert config.weights(z, n) == pytest.approx([0.4 / 1.5, 0, 0])
    config.update(z, n, np.array([0]), np.array([1.0]), 0)
    gradient = 1 / (1 + math.exp(-0.4 / 1.5))
    assert z[0] == pytest.approx(
        -0.5 + gradient - (math.hypot(0.5, gradient) - 0.5) * 0.4 / 1.5
    )


def test_training_is_order_independent_and_scores_match_reference_on_edge_cases(spark):
    # Deliberately corrupt every other text to create low-quality examples.
    rows = make_edge_case_rows(
        *(
            generate_text(40, i).replace(" ", " " if i % 2 else " $$$ ")
            for i in range(60)
        )
    )
    labels_df = create_labels_df(
        spark,
        [
            *((doc_id, doc_id % 2) for doc_id in range(140)),
            (101, 1),
            (None, 1),
            (150, None),
        ],
    )
    model = train_quality_model(documents(spark, rows), labels_df)
    assert np.array_equal(
        model.weights,
        train_quality_model(documents(spark, rows[::-1]), labels_df).weights,
    )

    scores = score_quality(documents(spark, rows), model).collect()
    feature_vectors = model.settings.vectors(pa.array([text or "" for _, text in rows]))
    expected = [
        1 / (1 + math.exp(-model.weights[indices] @ values))
        for indices, values in feature_vectors
    ]
    assert sorted(row.score for row in scores) == pytest.approx(
        sorted(expected), abs=1e-9
    )
    assert all(
        (score > 0.5) == doc_id % 2
        for doc_id, score in scores
        if doc_id in range(140, 160)
    )


def test_empty_training_set_gives_neutral_scores(spark):
    model = train_quality_model(documents(spark, []), create_labels_df(spark, []))
    assert to_multiset(
        score_quality(documents(spark, [(1, "some text"), (2, None)]), model)
    ) == to_multiset([(1, 0.5), (2, 0.5)])
    assert score_quality(documents(spark, []), model).collect() == []


def test_quality_classifier_query_per_class_recall_on_held_out_documents(
    spark, data_dir
):
    labels = dict(stored(data_dir, "labels", "doc_id", "quality"))
    held_out = quality_classifier(spark, data_dir).where("held_out").collect()
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in held_out
                    if labels.get(row.doc_id) == label
                ]
            )
            >= 0.85
        )
