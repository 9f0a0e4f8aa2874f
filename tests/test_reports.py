"""Test reports and integrity checks on small datasets against hand-computed results."""

from dataclasses import replace

from tests.helpers import (
    FIRMS,
    HOMES,
    JOBS,
    PERSONS,
    RUN,
    STAFF,
    day,
    create_arrow_df,
    md5,
    rows_of,
    create_staff_df,
)
from vaultloom import Snapshot
from vaultloom.functions.sql import with_columns
from vaultloom.model import Field
from vaultloom.operators.integrity import find_hash_collisions, reconcile, build_run_log
from vaultloom.operators.marts import bridge, flatten, build_rollup_report
from vaultloom.operators.profiling import profile_columns
from vaultloom.operators.staging import stage
from vaultloom.operators.targets import candidate_rows
from vaultloom.operators.temporal import find_restatements


def vault(spark, *rows, without_hub_row: str = "") -> Snapshot:
    """Build a snapshot that simulates daily appends without deduplication. The town ``gone`` marks a deletion."""
    audit_exprs = {
        "meta_is_deleted": "town <=> 'gone'",
        "meta_job_instance_id": "unix_seconds(ldts) DIV 86400 - 19722",
    }
    staged_df = with_columns(
        stage(create_staff_df(spark, *rows), STAFF, RUN), audit_exprs
    )
    tables = {table.name: candidate_rows(staged_df, table) for table in STAFF.tables}
    return Snapshot(
        spark,
        {
            **tables,
            "persons": tables["persons"].where(f"person != '{without_hub_row}'"),
        },
    )


def test_detects_hash_collisions_from_delimiter_and_null_token(spark):
    keys = [
        ("a|b", "c"),
        ("a|b", "c"),
        ("a", "b|c"),
        ("x", None),
        ("x", "None"),
        ("y", "z"),
        ("y", "z"),
    ]
    collisions_df = find_hash_collisions(
        create_arrow_df(spark, keys, "person STRING, firm STRING"), [JOBS]
    )
    assert set(rows_of(collisions_df)) == {
        ("jobs", md5("a|b|c"), 2, 3),
        ("jobs", md5("x|None"), 2, 2),
    }


def test_reconcile_compares_extract_to_vault_by_value(spark):
    towns = [
        ("Ann", "Bonn", 1),
        ("Ann", "Ulm", 2),
        ("Bo", None, 1),
        ("Cy", "Kiel", 1),
        ("Di", "gone", 1),
    ]
    snapshot = vault(
        spark, *((person, None, *rest) for person, *rest in towns), without_hub_row="Cy"
    )
    extract = {"Ann": "Ulm", "Bo": "None", "Di": "gone", "Ed": "Jena"}
    source_df = create_staff_df(
        spark, *((person, None, town, 9) for person, town in extract.items())
    )
    assert set(
        rows_of(
            reconcile(
                candidate_rows(stage(source_df, STAFF, RUN), HOMES), snapshot, HOMES
            )
        )
    ) == {
        (md5("Ann"), "equal", True),
        (md5("Bo"), "different", True),
        (md5("Cy"), "vault_only", False),
        (md5("Di"), "source_only", True),
        (md5("Ed"), "source_only", False),
    }


def test_run_log_counts_duplicates_new_keys_and_deletions(spark):
    rows = [("Ann", None, "Ulm", 1)] * 2 + [
        ("Ann", None, "gone", 2.5),
        ("Bo", None, "Kiel", 2),
    ]
    assert rows_of(build_run_log(vault(spark, *rows), [HOMES])) == [
        ("homes", 1, 2, 1, 1, 1, 0, day(1)),
        ("homes", 2, 2, 0, 2, 1, 1, day(2)),
    ]


def test_bridge_has_one_row_per_path_effective_once_all_links_are_loaded(spark):
    rows = [
        ("Ann", "Acme", None, 1),
        ("Ann", "Acme", None, 5),
        ("Ann", "Bolt", None, 4),
        ("Bo", "Acme", None, 1),
    ]
    base_snapshot = vault(spark, *rows, without_hub_row="Bo")
    clients = replace(
        JOBS, name="clients", parents=(PERSONS, replace(FIRMS, key="hk_client"))
    )
    clients_df = vault(spark, ("Ann", "Cogs", None, 2), ("Bo", "Cogs", None, 2)).read(
        JOBS.layout
    )
    tables = {table.name: base_snapshot.read(table.layout) for table in STAFF.tables}
    snapshot = Snapshot(
        spark,
        {**tables, "clients": clients_df.withColumnRenamed("hk_firm", "hk_client")},
    )
    assert rows_of(
        bridge(snapshot, PERSONS, [JOBS, clients]),
        "known_from",
        "hk_person",
        "hk_firm",
        "hk_client",
    ) == [
        (day(2), md5("Ann"), md5("Acme"), md5("Cogs")),
        (day(4), md5("Ann"), md5("Bolt"), md5("Cogs")),
    ]


def test_flatten_returns_point_in_time_records(spark):
    rows = [
        ("Ann", "Acme", "Ulm", 1),
        ("Ann", "Bolt", "Bonn", 2),
        ("Ann", "Cogs", "Kiel", 3),
    ]
    snapshot = vault(
        spark,
        *rows,
        ("Bo", None, "Jena", 1),
        ("Cy", "Acme", "gone", 2),
        without_hub_row="Bo",
    )
    flat_df = flatten(snapshot, HOMES, [JOBS], day(2))
    assert rows_of(flat_df, "person", "firm", "town") == [
        (None, None, "Jena"),
        ("Ann", "Bolt", "Bonn"),
    ]


def test_rollup_distinguishes_totals_from_null_groups(spark):
    df = create_arrow_df(
        spark,
        [("a", "x", 1), ("a", None, 2), ("b", "x", 4)],
        "one STRING, two STRING, n INT",
    )
    assert rows_of(
        build_rollup_report(df, ["one", "two"], {"n": "sum(n)"}, total="*")
    ) == [
        ("*", "*", 7),
        ("a", None, 2),
        ("a", "*", 3),
        ("a", "x", 1),
        ("b", "*", 4),
        ("b", "x", 4),
    ]


def test_profile_computes_column_statistics(spark):
    df = create_arrow_df(
        spark,
        [("1", "äö"), ("1", ""), ("1.5", None), (" ", None), (None, "äö")],
        "n STRING, s STRING",
    )
    profile_df = profile_columns(df, [Field("n", "INTEGER"), Field("s")])
    assert rows_of(profile_df) == [("n", 5, 1, 1, 3, 2, 3), ("s", 5, 2, 1, 2, 0, 2)]


def test_late_arriving_fact_is_reported_as_restatement(spark):
    facts = [
        ("Ann", 1, 1, "Ulm"),
        ("Ann", 2, 9, "Bonn"),
        ("Ann", 6, 1, "Kiel"),
        ("Bo", 5, 6, "Jena"),
    ]
    rows = [
        (person, day(valid_day), day(known_day), town)
        for person, valid_day, known_day, town in facts
    ]
    facts_df = create_arrow_df(
        spark, rows, "person STRING, valid TIMESTAMP, known TIMESTAMP, town STRING"
    )
    result_df = find_restatements(facts_df, "person", "valid", "known", day(5))
    assert rows_of(result_df, "person", "then.town AS a", "now.town AS b") == [
        ("Ann", "Ulm", "Bonn"),
        ("Bo", None, "Jena"),
    ]
