import random

from tests.brute_force.matching import components, find_typo_pairs
from tests.helpers import create_arrow_df, rows_of
from vaultloom.operators.graph import connected_components
from vaultloom.operators.matching import (
    cluster_connected_keys,
    find_single_edit_pairs,
    build_same_as_mapping,
)


def test_connected_components_handles_chains_stars_and_loops_across_tasks(
    spark, small_hot_keys, tmp_path
):
    rng = random.Random(1)
    edges = [(f"c{n:03}", f"c{n + 1:03}") for n in range(300)]
    edges += [("centre", f"s{n}") for n in range(300)] + [("alone", "alone")] * 3
    edges += [(f"r{rng.randrange(300)}", f"r{rng.randrange(300)}") for _ in range(150)]
    rng.shuffle(edges)
    labels = rows_of(
        connected_components(
            create_arrow_df(spark, edges, "a STRING, b STRING"), str(tmp_path), 60
        )
    )
    assert len(labels) == len(dict(labels))
    assert components(labels) == components(edges)
    assert len({component for _, component in labels}) == len(components(edges))


def test_clustering_treats_keys_and_partners_as_distinct_nodes(spark):
    pairs_df = create_arrow_df(
        spark, [("a", "b"), ("b", None), ("c", "b"), ("c", "d")], "k STRING, p STRING"
    )
    assert rows_of(cluster_connected_keys(pairs_df)) == [
        ("a", "a", 2, 2),
        ("b", "b", 1, 0),
        ("c", "a", 2, 2),
    ]


def test_match_rules_compare_whole_values_and_ignore_blanks(spark):
    rows = [
        ("1", "a:b", "c"),
        ("2", "a", "b:c"),
        ("3", "a", " "),
        ("4", "a", " "),
        ("5", "a:b", "c"),
    ]
    mapping_df = build_same_as_mapping(
        create_arrow_df(spark, rows, "id STRING, x STRING, y STRING"),
        "id",
        [["x", "y"]],
    )
    assert [master for _, master, _ in rows_of(mapping_df)] == list("12341")


def test_finds_all_pairs_at_edit_distance_one(spark):
    rng = random.Random(2)
    names = [
        "".join(rng.choices("aAbÄä🙂 ", k=rng.randrange(6))) for _ in range(400)
    ] + [None]
    source_df = create_arrow_df(spark, [(name,) for name in names], "name STRING")
    assert rows_of(find_single_edit_pairs(source_df, "name")) == find_typo_pairs(names)
