import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    to_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    stored,
    generate_vocabulary,
)
from vaultloom.llm.quality_rules import (
    SKETCH_ACCURACY,
    apply_quality_rules,
    compute_text_metrics,
    compute_quartiles,
    sketch,
)
from vaultloom.llm.queries import quality_rules

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_base_metrics(doc_id, text):
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_base_metrics_and_rules_match_reference_on_edge_cases(spark):
    ngram = generate_text(8, 1)
    rows = make_edge_case_rows(
        f"{ngram} {generate_text(50, 2)} {ngram}",
        "a " * 8,
        "a " * 9,
        "x\n\n\nx\nx\r\n \n \n<#>",
        ngram,
    )
    result_df = apply_quality_rules(documents(spark, rows))
    assert to_multiset(result_df, *BASE_COLUMNS) == to_multiset(
        reference_base_metrics(*row) for row in rows
    )
    assert result_df.where("kept = base_failed").collect() == []
    assert apply_quality_rules(documents(spark, [])).collect() == []


def test_outlier_thresholds_depend_on_peer_group(spark):
    symbol_words = [f"<{word}" for word in generate_vocabulary(300)]
    long_words = [word * 2 for word in generate_vocabulary(300)]
    rows = [(doc_id, generate_text(60, doc_id), "en", "news") for doc_id in range(100)]
    rows += [
        (doc_id, generate_text(60, doc_id, symbol_words), "en", None)
        for doc_id in range(100, 120)
    ]
    rows += [
        (doc_id, generate_text(60, doc_id, long_words), None, "news")
        for doc_id in range(120, 140)
    ]
    rows += [
        (200, generate_text(60, 200, symbol_words), "en", "news"),
        (201, generate_text(60, 201, long_words), "en", "small"),
        (202, generate_text(60, 202, long_words), None, "small"),
        (203, generate_text(60, 203), None, "news"),
        (204, generate_text(60, 204).upper(), "rare", "small"),
    ]
    rejected_df = apply_quality_rules(documents(spark, rows), min_peers=20).where(
        "NOT kept"
    )
    expected = {200: "symbols", 201: "word_length", 203: "word_length", 204: "capitals"}
    assert dict(rejected_df.select("doc_id", "failed_rules").collect()) == expected


def test_merged_sketches_give_accurate_quartiles(spark):
    texts = [
        generate_text(30, seed, generate_vocabulary(5, seed)) for seed in range(200)
    ]
    metrics_df = compute_text_metrics(documents(spark, enumerate(texts)))
    merged_df = sketch(metrics_df.where("doc_id < 70")).union(
        sketch(metrics_df.where("doc_id >= 70"))
    )
    quartiles = (
        compute_quartiles(merged_df, ["signal"]).where("signal = 'word_length'").first()
    )
    exact_quartiles = np.quantile(
        [(len(text) - 29) / 30 for text in texts], [0.25, 0.75], method="inverted_cdf"
    )
    assert quartiles.peers == 200
    assert [quartiles.q1, quartiles.q3] == pytest.approx(
        exact_quartiles, rel=SKETCH_ACCURACY
    )
    assert not re.search(
        "Python|Arrow|Pandas", merged_df._jdf.queryExecution().executedPlan().toString()
    )


def test_quality_rules_query_keeps_high_quality_and_rejects_low_quality_documents(
    spark, data_dir
):
    results = quality_rules(spark, data_dir).collect()
    expected = (
        reference_base_metrics(*row)
        for row in stored(data_dir, "documents", "doc_id", "text")
    )
    assert to_multiset(row[: len(BASE_COLUMNS)] for row in results) == to_multiset(
        expected
    )
    labels = dict(stored(data_dir, "labels", "doc_id", "quality"))
    length_filtered_rows = [row for row in results if row.n_words >= 20]
    assert (
        np.mean(
            [row.kept for row in length_filtered_rows if labels.get(row.doc_id) == 1]
        )
        > 0.97
    )
    assert (
        np.mean(
            [row.kept for row in length_filtered_rows if labels.get(row.doc_id) == 0]
        )
        < 0.1
    )
