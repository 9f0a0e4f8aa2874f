"""Tests for benchmark decontamination. All benchmark items are synthetic."""

import re

import pytest

from tests.llm.corpus import (
    to_multiset,
    run_duckdb_query,
    documents,
    make_edge_case_rows,
    generate_text,
)
from vaultloom.llm.decontamination import (
    AUTOMATON_BYTES,
    drop_contaminated,
    find_contamination,
)
from vaultloom.llm.expected import BENCHMARK_HITS_SQL
from vaultloom.llm.queries import benchmark_decontamination

QUESTION = generate_text(25, 1).split()
BENCHMARK_ITEMS = [
    (9, " ".join(QUESTION)),
    (9, "Forty-two"),
    (10, " ".join(QUESTION[12:]).upper().replace("É", "é")),
    (10, "Forty-two"),
    (10, "Forty-two"),
    (None, "nameless item"),
    (11, "again " * 12),
    (12, None),
    (13, "?!"),
]
ROWS = make_edge_case_rows(
    " ".join(QUESTION[:9]),
    "Intro: " + ",\n".join(QUESTION[2:12]),
    " ".join([*QUESTION[:11], "gap", *QUESTION[11:]]),
    "forty two forty two, but not forty twofold",
    "a nameless item",
)


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id BIGINT, text STRING")


def brute_force(doc_id, text):
    def tokenize(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    words = tokenize(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in BENCHMARK_ITEMS:
        width = min(len(tokenize(item)), 10)
        ngrams = {
            tuple(tokenize(item)[n : n + width])
            for n in range(len(tokenize(item)) - width + 1)
        } - {()}
        for n in range(len(words)):
            if tuple(words[n : n + width]) in ngrams:
                hit_positions.update(range(n, n + width))
                item_ids.add(item_id)
    return (
        doc_id,
        len(words),
        len(hit_positions),
        ",".join(sorted(map(str, item_ids - {None}))),
    )


@pytest.mark.parametrize("automaton_bytes", [AUTOMATON_BYTES, 600])
def test_hits_match_reference_with_one_or_multiple_automata(spark, automaton_bytes):
    docs_df = documents(spark, ROWS)
    benchmark_df = benchmark(spark, BENCHMARK_ITEMS)
    expected = [brute_force(*row) for row in ROWS]
    hits_df = find_contamination(docs_df, benchmark_df, automaton_bytes=automaton_bytes)
    assert to_multiset(
        hits_df.selectExpr("doc_id", "n_words", "n_hit", "array_join(item_ids, ',')")
    ) == to_multiset(expected)
    clean_rows = [
        row for row, (_, _, hit_count, _) in zip(ROWS, expected) if not hit_count
    ]
    assert to_multiset(
        drop_contaminated(docs_df, benchmark_df, automaton_bytes=automaton_bytes)
    ) == to_multiset(documents(spark, clean_rows))


def test_duplicate_items_do_not_require_extra_automata(spark):
    hits_df = find_contamination(
        documents(spark, ROWS),
        benchmark(spark, BENCHMARK_ITEMS * 200),
        automaton_bytes=20_000,
    )
    assert "Join" not in hits_df._jdf.queryExecution().executedPlan().toString()
    summary_df = hits_df.selectExpr(
        "doc_id", "n_words", "n_hit", "array_join(item_ids, ',')"
    )
    assert to_multiset(summary_df) == to_multiset(brute_force(*row) for row in ROWS)


def test_span_offsets_refer_to_original_text(spark):
    text = "Größe:  FORTY -- two!"
    (span,) = (
        find_contamination(
            documents(spark, [(1, text)]), benchmark(spark, BENCHMARK_ITEMS)
        )
        .first()
        .spans
    )
    assert (span.first_word, span.end_word, text.encode()[span.start : span.end]) == (
        1,
        3,
        b"FORTY -- two",
    )


def test_handles_empty_tables(spark):
    assert (
        find_contamination(
            documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    assert find_contamination(
        documents(spark, [(1, "a b")]), benchmark(spark, [])
    ).collect() == [(1, 2, [], [], 0)]


def test_hits_match_duckdb_on_stored_documents(spark, data_dir):
    assert to_multiset(benchmark_decontamination(spark, data_dir)) == run_duckdb_query(
        data_dir, BENCHMARK_HITS_SQL
    )
