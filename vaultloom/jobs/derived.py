"""Jobs that build derived data: entity matches, connected components, Bloom filters and scores."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from vaultloom.functions.hashing import add_hashes
from vaultloom.functions.text import normalize_case_and_spaces
from vaultloom.jobs.common import (
    CREDIT_ROLES_BY_COLUMN,
    RUN,
    candidates,
    model,
    read_table,
    open_vault_snapshot,
    split_into_two_loads,
)
from vaultloom.operators.matching import (
    cluster_connected_keys,
    find_single_edit_pairs,
    build_same_as_mapping,
)
from vaultloom.operators.multi_active import find_new_members
from vaultloom.operators.prescreen import probe_bloom_filter, build_bloom_filter
from vaultloom.operators.scoring import GradeModel
from vaultloom.operators.staging import (
    add_audit_columns,
    add_hash_keys,
    cast_fields,
    explode_lists,
)
from vaultloom.operators.targets import valid_rows
from vaultloom.storage import join_path, materialize
from vaultloom.warehouse import Warehouse

_SCORING_START = datetime(2024, 1, 21, tzinfo=UTC)


def same_as_clusters(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store a same-as link that maps spelling variants and renamed movies to one master key.

    Names match if they differ only in spacing or ASCII case, or if any of their records share
    the same year, run time and directors. Hub keys are unchanged.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    movies_df = _read_named_movies(spark, data_dir)
    match_rules = [
        [normalize_case_and_spaces("movie_name")],
        ["movie_year", "run_time", "directors"],
    ]
    names_df = movies_df.select("hk_movie", "movie_name").distinct()
    clusters_df = names_df.join(
        build_same_as_mapping(movies_df, "hk_movie", match_rules), "hk_movie"
    )
    link_df = add_hashes(clusters_df, {"lk_movie_same_as": ["hk_movie", "master_key"]})
    link_df = add_audit_columns(link_df, model("movies").audit, "movie_matching", RUN)
    return warehouse.save("movies", "movie_same_as_link", link_df).select(
        clusters_df.columns
    )


def link_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group movies linked by shared people into connected components that can be moved independently."""
    movies_df = _read_named_movies(spark, data_dir).select(
        "hk_movie", *CREDIT_ROLES_BY_COLUMN
    )
    edges_df = explode_lists(
        movies_df.distinct(), CREDIT_ROLES_BY_COLUMN, "person", "role"
    ).drop("role")
    vertices_df = movies_df.selectExpr("hk_movie", "string(NULL)").distinct()
    components_df = cluster_connected_keys(edges_df.union(vertices_df))
    return components_df.toDF("hk_movie", "component_key", "movies", "persons")


def near_duplicate_firms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all employer name pairs at edit distance 1 as candidates for a same-as link."""
    pairs_df = find_single_edit_pairs(
        read_table(spark, data_dir, "review_feed"), "firm"
    )
    return pairs_df.withColumnsRenamed({"name_a": "firm_a", "name_b": "firm_b"})


def stored_key_prescreen(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store a Bloom filter of the movie hub keys and probe it to flag definitely new movies."""
    warehouse = warehouse or Warehouse.scratch(spark)
    hub = model("movies").table("movie_hub")
    stored_df = open_vault_snapshot(spark, data_dir, [hub]).read(hub.layout)
    bloom_filter_df = warehouse.save(
        hub.namespace, "movie_hub_summary", build_bloom_filter(stored_df, hub.key)
    )
    names_df = (
        _read_named_movies(spark, data_dir).select(hub.key, "movie_name").distinct()
    )
    return probe_bloom_filter(names_df, hub.key, bloom_filter_df)


def recommend_score_sat(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Train a model on earlier reviews' grades to predict ``recommend``, then score later reviews.

    The model is saved in the warehouse. Scores are written to a multi-active satellite of the
    review link, so reviews with the same key and timestamp each retain their own score.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    review_descriptor = model("reviews")
    feature_fields = [
        field for field in review_descriptor.fields if field.type == "NUMERIC"
    ]
    feature_columns = [field.name for field in feature_fields]
    key_columns = review_descriptor.table("job_review_lnk").business_key
    training_df, inference_df = split_into_two_loads(
        read_table(spark, data_dir, "review_feed"), _SCORING_START
    )
    training_df = training_df.select("row_id", "recommend", *feature_columns).distinct()
    inference_df = inference_df.select(
        "row_id", "recommend", *feature_columns, "delivered_at", *key_columns
    ).distinct()

    model_path = join_path(warehouse.root, "models", "recommend.json")
    label_expr = "CASE recommend WHEN 'yes' THEN TRUE WHEN 'no' THEN FALSE END"
    GradeModel(feature_columns).trained(
        cast_fields(training_df, feature_fields), label_expr
    ).save(spark, model_path)
    scored_df = GradeModel.load(spark, model_path).score(
        cast_fields(inference_df, feature_fields)
    )
    scored_df = materialize(scored_df.drop(*feature_columns))
    score_descriptor = model("review_scores")
    satellite = score_descriptor.table("review_score_sat")
    warehouse.create(satellite.layout)
    incoming_df = candidates(scored_df, score_descriptor, satellite.name)
    stored_df = warehouse.read(satellite.layout)
    warehouse.append(
        satellite.layout, find_new_members(incoming_df, stored_df, satellite, "row_id")
    )
    return scored_df.select("row_id", "recommend", "score")


def _read_named_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw movie records that have a name and add the hub hash key."""
    hub = model("movies").table("movie_hub")
    return add_hash_keys(
        valid_rows(read_table(spark, data_dir, "movie_feed"), hub), [hub]
    )
