import random
import re
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    to_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    stored,
)
from vaultloom.llm.queries import suffix_array_dedup
from vaultloom.llm.repeats import deduplicate, remove_repeats, find_repeated_spans
from vaultloom.llm.suffix_arrays import longest_previous_factors, sort_suffixes


def brute_force(rows, width=50):
    """Yield each row's document ID, byte length, removed spans and remaining bytes."""
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_doc_id_by_window = {}
    for doc_id, data in sorted(row for row in encoded_rows if row[0] is not None):
        for start in range(len(data) - width + 1):
            min_doc_id_by_window.setdefault(data[start : start + width], doc_id)
    for doc_id, data in encoded_rows:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if (
                doc_id is not None
                and min_doc_id_by_window[data[start : start + width]] < doc_id
            ):
                removal_mask[start : start + width] = b"x" * width
        spans = tuple(match.span() for match in re.finditer(b"x+", removal_mask))
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def make_repeated_passage_rows():
    rng = random.Random(4)
    source = generate_text(400, 1)
    boilerplate = generate_text(25, 2)
    texts = [
        source,
        source,
        "x" * 49,
        "x" * 50,
        "again " * 30,
        source[:30],
        source[30:60],
        generate_text(60_000, 50)[90_000:],
    ]
    for i in range(60):
        start = rng.randrange(len(source))
        excerpt = source[start : start + rng.choice([44, 47, 50, 53, 120])]
        texts.append(
            f"{generate_text(rng.randrange(12), i + 100)}{excerpt}{generate_text(5, i + 200)} {boilerplate[i % 7 :]} {excerpt}"
        )
    return make_edge_case_rows(*texts)


@settings(deadline=None, max_examples=200)
@given(
    st.text("ab\x00ÿ", max_size=30), st.integers(1, 3), st.integers(1, 20), st.randoms()
)
def test_suffix_order_and_longest_previous_factors_match_brute_force(
    text, repeats, depth, rng
):
    data = text.encode("latin-1") * repeats
    starts = np.arange(max(len(data) - depth + 1, 0))
    ranks = np.array([rng.randrange(9) for _ in starts], np.int64)
    prefixes = [data[start : start + depth] for start in starts]
    order, lcp = sort_suffixes(np.frombuffer(data, np.uint8), starts, depth)
    sorted_prefixes = [prefixes[i] for i in order]
    assert sorted_prefixes == sorted(prefixes)
    assert lcp.tolist() == [
        len(commonprefix(pair))
        for pair in zip([b"", *sorted_prefixes], sorted_prefixes)
    ]
    assert longest_previous_factors(
        np.frombuffer(data, np.uint8), starts, ranks, depth
    ).tolist() == [
        max(
            (len(commonprefix([prefix, prefixes[i]])) for i in starts[ranks < rank]),
            default=0,
        )
        for prefix, rank in zip(prefixes, ranks)
    ]


def test_removes_duplicate_spans_and_keeps_first_occurrence(spark):
    results = deduplicate(documents(spark, make_repeated_passage_rows())).collect()
    expected = to_multiset(brute_force(make_repeated_passage_rows()))
    assert (
        to_multiset(
            (*row[:2], tuple(map(tuple, row.spans)), row.kept) for row in results
        )
        == expected
    )


@pytest.mark.parametrize(("width", "hot_anchor"), [(50, 1), (50, 10), (13, 4)])
def test_spans_match_brute_force_with_small_blocks_hot_anchors_and_multiple_passes(
    spark, monkeypatch, width, hot_anchor
):
    monkeypatch.setattr(
        "vaultloom.llm.repeats.task_count", lambda _, size: 2 if size else 1
    )
    results = find_repeated_spans(
        documents(spark, make_repeated_passage_rows()), width, 20_000, hot_anchor
    ).collect()
    expected = [
        (doc_id, spans)
        for doc_id, _, spans, _ in brute_force(set(make_repeated_passage_rows()), width)
        if spans
    ]
    assert to_multiset(
        (row.doc_id, tuple(map(tuple, row.spans))) for row in results
    ) == to_multiset(expected)


def test_removes_spans_from_every_copy_of_heavily_duplicated_row(spark, small_hot_keys):
    passage = generate_text(20, 1)
    prefix = generate_text(20, 2)
    rows = [
        (1, passage),
        *[(2, f"{prefix} {passage}")] * 300,
        (2, passage),
        (3, prefix),
    ]
    deduplicated_df = deduplicate(documents(spark, rows))
    assert to_multiset(deduplicated_df, "doc_id", "kept") == to_multiset(
        (doc_id, remaining_bytes) for doc_id, _, _, remaining_bytes in brute_force(rows)
    )


def test_remove_repeats_preserves_valid_utf8_and_drops_emptied_rows(spark):
    passage = generate_text(20, 1)
    docs_df = documents(
        spark,
        enumerate(
            [f"Ω{passage}é", f"start é{passage}è end", f"\n{passage}", None, ""], 1
        ),
    )
    deduplicated_df = remove_repeats(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert dict(deduplicated_df.select("doc_id", "text").collect()) == {
        1: f"Ω{passage}é",
        2: "start  end",
        4: None,
        5: "",
    }


@pytest.mark.parametrize("rows", [[], [(1, generate_text(30, 1))]])
def test_input_without_duplicates_is_unchanged(spark, rows):
    assert to_multiset(
        deduplicate(documents(spark, rows)), "doc_id", "kept"
    ) == to_multiset((doc_id, text.encode()) for doc_id, text in rows)


def test_suffix_array_dedup_query_matches_brute_force(spark, data_dir):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(remaining_bytes),
            len(spans),
            sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, remaining_bytes in brute_force(
            stored(data_dir, "documents", "doc_id", "text")
        )
    ]
    assert to_multiset(suffix_array_dedup(spark, data_dir)) == to_multiset(expected)
