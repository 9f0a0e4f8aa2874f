import numpy as np
import pytest
import regex

from tests.llm.corpus import (
    to_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    stored,
    generate_vocabulary,
)
from vaultloom.llm.language_id import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from vaultloom.llm.queries import language_id


@pytest.fixture(scope="module")
def model(spark):
    rows = [(1, "The cat, the hat", "en"), (2, "der Hut—der HUND hat Füße", "de")]
    return train_language_model(
        documents(spark, [*rows, (3, "ignored", None), (4, None, "fr")])
    )


def test_evidence_backs_off_from_words_to_longest_known_ngrams(model):
    assert model.languages == ["de", "en"]
    (hat_index,) = model.evidence("hat")
    frequencies = (
        np.exp(model.gains[model.offsets[hat_index] : model.offsets[hat_index + 1]])
        / 12
    )
    assert frequencies == pytest.approx([1 / 6, 1 / 4])
    assert model.evidence("hunde") == [
        model.rows[4][ngram] for ngram in (" hun", "hund")
    ]
    assert model.evidence("mat") == [model.rows[3]["at "]]
    assert model.evidence("süs") == [model.rows[1]["ü"]]
    assert model.evidence("日本") == []


def test_scores_are_normalized_likelihoods(spark, model):
    docs_df = documents(spark, enumerate(["HAT", "Hunde", "日本", "12 !", None]))
    predictions = {
        row.doc_id: row[1:] for row in identify_languages(docs_df, model).collect()
    }
    assert predictions[0] == ("en", pytest.approx(0.6))
    assert predictions[1][0] == "de"
    assert [predictions[doc_id] for doc_id in (2, 3, 4)] == [
        ("de", 0.5),
        ("und", 0),
        ("und", 0),
    ]
    assert to_multiset(filter_by_language_score(docs_df, model)) == to_multiset(
        docs_df.where("doc_id < 2")
    )


def test_size_limited_model_handles_edge_cases(spark):
    other_vocabulary = generate_vocabulary(3000, letters="jkqvwxyzäö")
    rows = [(*row, "aa") for row in make_edge_case_rows()] + [
        (200, generate_text(20_000, 1, other_vocabulary), "bb")
    ]
    small_model = train_language_model(documents(spark, rows), max_entries=5_500)
    assert 0 < len(small_model.rows[0]) < 1100
    predictions = identify_languages(documents(spark, rows), small_model).collect()
    assert to_multiset(
        row[:1] for row in predictions if row.lang_pred == "und"
    ) == to_multiset(
        row[:1] for row in rows if not regex.search(r"\p{L}", row[1] or "")
    )
    assert {row[:2] for row in predictions if row.doc_id in (50, 51, 200)} == {
        (50, "aa"),
        (51, "aa"),
        (200, "bb"),
    }
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )


def test_empty_training_set_predicts_undetermined_language(spark):
    empty_model = train_language_model(documents(spark, []))
    docs_df = documents(spark, [(1, "text"), (2, "42")])
    assert to_multiset(identify_languages(docs_df, empty_model)) == to_multiset(
        [(1, "und", 0), (2, "und", 0)]
    )
    assert to_multiset(
        filter_by_language_score(docs_df, empty_model), "doc_id"
    ) == to_multiset([(1,)])


def test_language_id_query_accuracy_on_held_out_documents(spark, data_dir):
    languages = dict(stored(data_dir, "documents", "doc_id", "lang"))
    held_out = language_id(spark, data_dir).where("held_out").collect()
    assert np.mean([row.lang_pred == languages[row.doc_id] for row in held_out]) > 0.98
