"""Entity resolution and fuzzy matching for business keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.functions.sql import quoted
from vaultloom.functions.text import normalize_ascii_case, is_filled
from vaultloom.operators.graph import connected_components
from vaultloom.operators.skew import skew_join
from vaultloom.storage import materialize, temporary_folder


def cluster_connected_keys(pairs_df: DataFrame) -> DataFrame:
    """Cluster keys that are transitively connected through shared partners.

    ``pairs_df`` has two string columns with separate namespaces: a key and a nullable partner.
    Returns one row per ``key``, with its cluster's ``least_key`` and counts of ``keys`` and
    ``partners``. The graph is bipartite, which avoids generating all pairs of a partner's keys.
    """
    edges_df = pairs_df.toDF("key", "partner").selectExpr(
        "'k' || key", "coalesce('p' || partner, 'k' || key)"
    )
    with temporary_folder(pairs_df.sparkSession) as temp_dir:
        nodes_df = materialize(
            connected_components(edges_df, temp_dir).selectExpr(
                "component", "IF(startswith(node, 'k'), substr(node, 2), NULL) AS key"
            )
        )
    clusters_df = nodes_df.groupBy("component").agg(
        F.min("key").alias("least_key"),
        F.count("key").alias("keys"),
        F.expr("count_if(key IS NULL) AS partners"),
    )
    return skew_join(
        nodes_df.where("key IS NOT NULL"), clusters_df, ["component"]
    ).drop("component")


def build_same_as_mapping(
    rows: DataFrame, key: str, match_rules: Sequence[Sequence[str]]
) -> DataFrame:
    """Map each ``key`` to its cluster's ``master_key`` and ``cluster_size``.

    A match rule is a list of SQL string expressions. Two keys match if each has a row with the
    same non-blank values for all of a rule's expressions. The master is the cluster's minimum key.
    """

    def build_signature_sql(rule_index: int, rule: Sequence[str]) -> str:
        # Length-prefix each value so that different lists cannot concatenate to the same string.
        parts_sql = ", ".join(f"length({expr}), {expr}" for expr in rule)
        is_complete = " AND ".join(map(is_filled, rule))
        return f"IF({is_complete}, sha2(concat_ws(':', {rule_index}, {parts_sql}), 256), NULL)"

    signatures_sql = ", ".join(
        build_signature_sql(rule_index, rule)
        for rule_index, rule in enumerate(match_rules)
    )
    pairs_df = rows.selectExpr(
        quoted(key), f"explode(array({signatures_sql})) AS signature"
    ).distinct()
    return cluster_connected_keys(pairs_df).selectExpr(
        f"key AS {quoted(key)}", "least_key AS master_key", "keys AS cluster_size"
    )


def find_single_edit_pairs(rows: DataFrame, column: str) -> DataFrame:
    """Find all pairs of names with a Levenshtein distance of 1.

    Names are first trimmed and ASCII-lowercased. Each pair is ordered as ``name_a`` <
    ``name_b``, with their row counts in ``rows_a`` and ``rows_b``.

    Each name is expanded into patterns with a wildcard replacing each character or inserted at
    each position. Joining on these patterns yields only true matches, so there are no false
    positives to filter out other than rare pattern hash collisions.
    """
    normalized_df = (
        rows.groupBy(column)
        .count()
        .selectExpr(f"{normalize_ascii_case(quoted(column))} AS name", "count")
    )
    names_df = materialize(
        normalized_df.where("name != ''")
        .groupBy("name")
        .agg(F.sum("count").alias("rows"))
        .selectExpr("xxhash64(name) AS id", "*")
    )

    def build_patterns(chars_replaced: int) -> DataFrame:
        positions_df = names_df.selectExpr(
            "*", f"explode(sequence(0, length(name) - {chars_replaced})) AS at"
        )
        pattern_sql = (
            f"xxhash64(at, left(name, at), substr(name, at + {1 + chars_replaced}))"
        )
        return positions_df.selectExpr(f"{pattern_sql} AS pattern", "id")

    substitutions_df = build_patterns(1)
    insertions_df = build_patterns(0)
    # Force a sort-merge join: Spark underestimates the exploded patterns and might broadcast them.
    pairs_df = (
        substitutions_df.join(
            substitutions_df.union(insertions_df)
            .toDF("pattern", "other")
            .hint("merge"),
            "pattern",
        )
        .where("id != other")
        .selectExpr("least(id, other) AS id", "greatest(id, other) AS other")
        .distinct()
    )
    return (
        pairs_df.join(names_df.selectExpr("id", "struct(name, rows) AS x"), "id")
        .join(names_df.selectExpr("id AS other", "struct(name, rows) AS y"), "other")
        .where("levenshtein(x.name, y.name, 1) = 1")
        .selectExpr("least(x, y) AS a", "greatest(x, y) AS b")
        .selectExpr(
            "a.name AS name_a",
            "b.name AS name_b",
            "a.rows AS rows_a",
            "b.rows AS rows_b",
        )
    )
