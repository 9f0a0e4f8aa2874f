import random
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    HASH_COLLISION_TEXTS,
    to_multiset,
    run_duckdb_query,
    documents,
    make_edge_case_rows,
    generate_text,
    generate_vocabulary,
)
from vaultloom.llm import jaccard_join
from vaultloom.llm.expected import SIMILARITY_GROUPS_SQL
from vaultloom.llm.frames import store
from vaultloom.llm.jaccard_join import (
    SizeAwareJoin,
    drop_near_duplicates,
    find_similarity_groups,
)
from vaultloom.llm.queries import ngram_jaccard_join
from vaultloom.llm.shingles import build_shingle_sets


def brute_force_jaccard_join(texts, width, threshold):
    tokenized_texts = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in tokenized_texts
    ]
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(range(len(shingle_sets)), 2)
    )
    return shingle_sets, {
        (a, b)
        for a, b, overlap in overlaps
        if overlap
        and overlap
        >= Fraction(threshold) * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    }


def brute_force(rows, width, threshold):
    shingle_sets, similar_pairs = brute_force_jaccard_join(
        [text for _, text in rows], width, threshold
    )
    components = [{i} for i in range(len(rows))]
    for a, b in similar_pairs:
        merged = components[a] | components[b]
        for i in merged:
            components[i] = merged
    component_ids = [
        min((rows[i][0] for i in component if rows[i][0] is not None), default=None)
        for component in components
    ]
    return [
        (doc_id, len(shingles), component_id)
        for (doc_id, _), shingles, component_id in zip(
            rows, shingle_sets, component_ids
        )
    ]


def make_near_duplicate_chains():
    """Generate clusters in which each text is a small edit of an earlier one, so similar pairs form chains."""
    rng = random.Random(8)
    words = generate_vocabulary(40)
    texts = []
    for cluster_id, length in enumerate([1, 3, 5, 9, 14, 22, 35, 50, 50, 70, 160]):
        variants = [generate_text(length, cluster_id, words).split()]
        for _ in range(30):
            edited = list(rng.choice(variants))
            for _ in range(rng.randint(1, 1 + length // 30)):
                position = rng.choice([0, len(edited), rng.randint(0, len(edited))])
                edited[position : position + rng.randint(0, 1)] = rng.choices(
                    words, k=rng.randint(0, 2)
                )
            variants.append(edited)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "threshold", "boundary"), [(4, "0.85", None), (2, "0.7", 25)]
)
def test_similarity_groups_match_brute_force(
    spark, monkeypatch, request, width, threshold, boundary
):
    if boundary:
        request.getfixturevalue("small_hot_keys")
        monkeypatch.setattr(jaccard_join, "_TILE", 3)
        monkeypatch.setattr(jaccard_join, "_COPIES_AT_ONCE", 3)
    rows = (
        make_edge_case_rows("ONE", "", *make_near_duplicate_chains())
        + [(60, "One")] * 7
        + [(None, None)] * 5
    )
    groups_df = find_similarity_groups(
        documents(spark, rows), width, float(threshold), boundary, block_bytes=40_000
    )
    assert to_multiset(
        groups_df, "doc_id", "n_shingles", "component_id"
    ) == to_multiset(brute_force(rows, width, threshold))


def test_similar_pairs_share_a_posting_list_for_any_size_boundary(spark, tmp_path):
    texts = make_near_duplicate_chains()
    threshold = Fraction(4, 5)
    shingle_sets, similar_pairs = brute_force_jaccard_join(texts, 3, threshold)
    sets_df = build_shingle_sets(
        documents(spark, enumerate(texts)), 3, threshold
    ).withColumn("node", F.col("doc_id"))
    join = SizeAwareJoin(
        store(sets_df.where("digest IS NOT NULL")), threshold, str(tmp_path)
    )
    for boundary in (0, 6, 13, 48, 1000):
        postings_df = join.postings(boundary)
        candidates_df = (
            postings_df.alias("a")
            .join(postings_df.alias("b"), "list")
            .where("a.size <= b.reach AND b.size <= a.reach")
        )
        assert {
            (a, b) for a, b in similar_pairs if shingle_sets[a] != shingle_sets[b]
        } <= to_multiset(candidates_df.select("a.node", "b.node").distinct()).keys()


def test_cheapest_boundary_classifies_sets_with_long_posting_lists_as_light(
    spark, tmp_path
):
    rng = random.Random(1)
    common_shingle_sets = [sorted(rng.sample(range(60), 6)) for _ in range(2000)]
    rare_shingle_sets = [
        list(range(100 * (i // 2 + 1), 100 * (i // 2 + 1) + 40)) for i in range(200)
    ]
    rows = [
        (node, len(shared), 1.0, shared)
        for node, shared in enumerate(common_shingle_sets + rare_shingle_sets)
    ]
    sets_df = spark.createDataFrame(
        rows, "node BIGINT, size BIGINT, commonness DOUBLE, shared ARRAY<BIGINT>"
    )
    assert (
        SizeAwareJoin(sets_df, Fraction(4, 5), str(tmp_path)).cheapest_boundary() == 6
    )


def test_keeps_one_row_per_group_with_inclusive_threshold(spark):
    words = generate_vocabulary(24)
    original = " ".join(words)
    at_threshold = " ".join(words[:20])
    below_threshold = " ".join(words[5:])
    rows = [
        (2, original),
        (2, original),
        (3, at_threshold),
        (4, below_threshold),
        (None, original),
        (5, None),
        (6, None),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, rows))
    assert to_multiset(deduplicated_df) == to_multiset(
        documents(spark, [(2, original), (4, below_threshold), (5, None), (6, None)])
    )


def test_keeps_distinct_texts_with_same_id_and_colliding_hash(spark):
    docs_df = documents(
        spark, [(doc_id, text) for doc_id in (1, None) for text in HASH_COLLISION_TEXTS]
    )
    assert docs_df.select(F.hash("text")).distinct().count() == 1
    assert to_multiset(drop_near_duplicates(docs_df), "doc_id", "text") == to_multiset(
        (1, text) for text in HASH_COLLISION_TEXTS
    )


def test_empty_input_returns_no_groups(spark):
    assert find_similarity_groups(documents(spark, [])).collect() == []


def test_ngram_jaccard_join_query_matches_duckdb(spark, data_dir):
    assert to_multiset(ngram_jaccard_join(spark, data_dir)) == run_duckdb_query(
        data_dir, SIMILARITY_GROUPS_SQL
    )
