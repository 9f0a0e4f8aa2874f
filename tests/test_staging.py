import pytest

from tests.helpers import (
    HOMES,
    RUN,
    STAFF,
    create_arrow_df,
    md5,
    get_executed_plan,
    rows_of,
    create_staff_df,
    values_of,
)
from vaultloom import AuditColumns
from vaultloom.jobs.common import model, read_table
from vaultloom.model import Field, Rules
from vaultloom.operators.staging import (
    add_audit_columns,
    apply_rules,
    stage,
    explode_lists,
)
from vaultloom.operators.targets import apply_step, target_rows, explode_valid_targets


def test_computes_hash_keys_and_hashdiff_for_movie(spark):
    movies = model("movies")
    row = (
        "007",
        "Köln",
        "1994",
        "9.30",
        "Drama",
        "R",
        "2h 22m",
        None,
        "25000000",
        "$5",
    )
    source_df = create_arrow_df(
        spark, [row], ", ".join(f"{field.name} STRING" for field in movies.fields)
    )
    staged_df = stage(source_df, movies, RUN)
    link_df = target_rows(staged_df, movies.table("movie_genre_link"))
    assert rows_of(link_df) == [
        (
            md5("Köln|Drama"),
            md5("Köln"),
            md5("Drama"),
            RUN.load_time,
            "movies",
            False,
            1704067200,
        )
    ]
    assert rows_of(
        target_rows(staged_df, movies.table("movie_sat")), "hk_movie", "hdiff"
    ) == [
        (
            "2fc01bde301ce78776bfd009c2edc542",
            md5("7|1994|9.3|2h 22m|None|25000000|None"),
        )
    ]


def test_missing_source_column_is_named_in_error(spark):
    with pytest.raises(ValueError, match="town"):
        stage(create_staff_df(spark).drop("town"), STAFF, RUN)


def test_staging_prunes_columns_and_avoids_shuffles_and_python_udfs(spark, data_dir):
    reviews = model("reviews")
    staged_df = stage(read_table(spark, data_dir, "review_feed"), reviews, RUN)
    plan = get_executed_plan(target_rows(staged_df, reviews.table("review_sat")))
    assert "Exchange" not in plan and "Python" not in plan
    hub_plan = get_executed_plan(target_rows(staged_df, reviews.table("job_hub")))
    assert "ReadSchema: struct<job_title:string>" in hub_plan


def test_hard_rules_apply_in_order_and_are_idempotent(spark):
    field = Field("cell", rules=Rules(trim=True, upper=True, null_markers=("", "N/A")))
    expected = {
        " straße ": "STRASSE",
        "ﬁn": "FIN",
        "\ti  x": "\tI  X",
        " n/a": None,
        "  ": None,
    }
    source_df = create_arrow_df(
        spark, [(raw, raw) for raw in expected], "raw STRING, cell STRING"
    )
    cleaned_df = apply_rules(source_df, [field])
    assert (
        dict(rows_of(cleaned_df))
        == dict(rows_of(apply_rules(cleaned_df, [field])))
        == expected
    )


def test_audit_columns_use_configured_types(spark):
    audit_columns = AuditColumns(
        load_time=Field("loaded"), deleted=Field("gone", "INTEGER"), job_id=Field("id")
    )
    result_df = add_audit_columns(spark.range(1), audit_columns, "it's", RUN)
    assert rows_of(result_df, "loaded", "rsrc", "gone", "id") == [
        ("2024-01-01 00:00:00.000000", "it's", 0, "1704067200")
    ]


def test_hub_requires_one_non_blank_key_field_and_link_requires_all_hubs(spark):
    rows = [
        (1, None, "Acme", " ", "\t"),
        (2, "", "  ", "None", None),
        (3, "R1", None, "Cook", ""),
    ]
    schema = (
        "id INT, test_field STRING, firm STRING, job_title STRING, job_location STRING"
    )
    targets_df = explode_valid_targets(
        create_arrow_df(spark, rows, schema), model("reviews").tables
    )
    assert rows_of(targets_df, "id", "table_name") == [
        (1, "employer_hub"),
        (1, "location_hub"),
        (2, "job_hub"),
        *(
            (3, name)
            for name in ("employer_hub", "job_hub", "job_review_lnk", "review_sat")
        ),
    ]


def test_explode_lists_returns_distinct_entries(spark):
    source_df = create_arrow_df(
        spark, [(" A B ,, A B,\tC , ", None), ("", "D")], "x STRING, y STRING"
    )
    exploded_df = explode_lists(
        source_df, {"x": "first", "y": "second"}, "entry", "label"
    )
    assert rows_of(exploded_df) == [("first", "\tC"), ("first", "A B"), ("second", "D")]


def test_apply_step_accepts_sql_or_function(spark):
    source_df = create_staff_df(
        spark, ("Ann", "Acme", "Ulm", 1), ("Bo", "Acme", "Bonn", 1)
    )
    homes_df = target_rows(stage(source_df, STAFF, RUN), HOMES)
    sql_result_df = apply_step(
        homes_df, "SELECT upper(town) FROM {rows} WHERE town RLIKE '^.{3}$'"
    )
    function_result_df = apply_step(
        homes_df, lambda df: df.where("length(town) = 3").selectExpr("upper(town)")
    )
    assert (
        values_of(sql_result_df, "*") == values_of(function_result_df, "*") == ["ULM"]
    )
