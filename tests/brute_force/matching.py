"""Reference implementations of connected components (set union) and typo detection (all-pairs comparison)."""

import re
from collections import Counter
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

from tests.helpers import md5, read_table_rows


def components(edges) -> set[frozenset]:
    component_by_node = {}
    for a, b in edges:
        smaller, larger = sorted(
            (
                component_by_node.setdefault(a, {a}),
                component_by_node.setdefault(b, {b}),
            ),
            key=len,
        )
        if smaller is not larger:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return set(
        map(
            frozenset,
            {
                id(component): component for component in component_by_node.values()
            }.values(),
        )
    )


def normalize_name(name: str) -> str:
    return name.strip(" ").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def find_typo_pairs(names) -> list[tuple]:
    def has_edit_distance_one(shorter: str, longer: str) -> bool:
        if len(shorter) == len(longer):
            return sum(x != y for x, y in zip(shorter, longer)) == 1
        return len(longer) == len(shorter) + 1 and any(
            longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
        )

    counts = Counter(filter(None, (normalize_name(name) for name in names if name)))
    return [
        (a, b, counts[a], counts[b])
        for a, b in combinations(sorted(counts), 2)
        if has_edit_distance_one(*sorted((a, b), key=len))
    ]


def read_named_movies(data_dir: str) -> list[dict]:
    return [
        row
        for row in read_table_rows(data_dir, "movie_feed")
        if (row["movie_name"] or "").strip(" ")
    ]


def near_duplicate_firms(rows, data_dir):
    firms = [row["firm"] for row in read_table_rows(data_dir, "review_feed")]
    assert rows == find_typo_pairs(firms) != []


def same_as_clusters(rows, data_dir):
    edges = []
    for row in read_named_movies(data_dir):
        name = row["movie_name"]
        match_key = (row["movie_year"], row["run_time"], row["directors"])
        edges.append((name, (re.sub(" +", " ", normalize_name(name)),)))
        if all((value or "").strip(" ") for value in match_key):
            edges.append((name, match_key))
    clusters = [
        [node for node in component if isinstance(node, str)]
        for component in components(edges)
    ]
    assert rows == sorted(
        (md5(name), name, min(map(md5, names)), len(names))
        for names in clusters
        for name in names
    )


def link_graph_components(rows, data_dir):
    edges = []
    for row in read_named_movies(data_dir):
        key = md5(row["movie_name"])
        people = ",".join(
            row[name] or "" for name in ("casts", "directors", "writers")
        ).split(",")
        edges += [
            (key, key),
            *((key, (person.strip(" "),)) for person in people if person.strip(" ")),
        ]
    expected = []
    for component in components(edges):
        movie_keys = [node for node in component if isinstance(node, str)]
        summary = min(movie_keys), len(movie_keys), len(component) - len(movie_keys)
        expected += [(key, *summary) for key in movie_keys]
    assert rows == sorted(expected)
