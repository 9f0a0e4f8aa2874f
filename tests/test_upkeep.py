"""Test table contents after maintenance operations. Their reports are validated against SQL in test_jobs."""

from collections import Counter
from dataclasses import replace
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrameWriter

from tests.helpers import (
    FIRMS,
    HOMES,
    JOBS,
    PERSONS,
    RUN,
    STAFF,
    day,
    md5,
    get_executed_plan,
    rows_of,
    create_staff_df,
    values_of,
)
from vaultloom import LoadOptions, Run, Warehouse, load
from vaultloom.execution import default_setting
from vaultloom.functions.sql import with_columns
from vaultloom.jobs.common import read_table, list_vault_rows
from vaultloom.jobs.loads import append_then_cleanup_load
from vaultloom.model import Rules
from vaultloom.operators.integrity import orphans
from vaultloom.operators.skew import HOT_KEY_ROWS_SETTING
from vaultloom.plans.migration import (
    migrate_link_keys,
    rebuild_hash_diffs,
    rekey_hub,
    rekey_vault,
)
from vaultloom.plans.subsets import purge_deleted, purge_keys, sample_vault
from vaultloom.plans.upkeep import (
    archive_history,
    deduplicate_tables,
    compact,
    get_partition_file_stats,
    repair_history,
    repair_orphans,
    roll_back,
)

BLIND_APPEND = LoadOptions(blind=True)

# A link from a job to a town, which stores no business key, and a satellite on that nested link.
TOWNS = replace(FIRMS, name="towns", key="hk_town", key_fields=("town",), fields=())
SITES = replace(JOBS, name="sites", key="lk_site", parents=(JOBS, TOWNS))
DESKS = replace(
    HOMES, name="desks", key="hk_desk", parents=(SITES,), fields=(STAFF.field("firm"),)
)
NESTED = replace(STAFF, tables=(*STAFF.tables, TOWNS, SITES, DESKS))


def content(store, descriptor=STAFF) -> list[tuple]:
    return rows_of(list_vault_rows(store, descriptor.tables))


def get_partition_files(warehouse, table, day_number: int) -> list[str]:
    partition_df = warehouse.scan(table.layout).where(
        f"load_date = '{day(day_number).date()}'"
    )
    return values_of(partition_df, "_metadata.file_path")


def test_deduplicated_blind_appends_match_regular_load(spark, warehouse):
    source_df = create_staff_df(
        spark,
        *(("Ann", "Acme", town, load_day) for load_day, town in enumerate("AABA", 1)),
    )
    baseline = Warehouse.scratch(spark)
    load(baseline, STAFF, source_df, RUN)
    load(warehouse, STAFF, source_df.union(source_df), RUN, BLIND_APPEND)
    for _ in range(2):
        deduplicate_tables(warehouse, STAFF.tables)
        assert content(warehouse) == content(baseline)


def test_repair_history_restores_missing_versions_and_removes_redundant_ones(
    spark, warehouse
):
    initial_rows = [("Ann", None, "A", 2), ("Ann", None, "A", 4), ("Bo", None, "C", 9)]
    full_df = create_staff_df(
        spark, *initial_rows, ("Ann", None, "B", 3), ("Ann", None, "A", 1)
    )
    load(warehouse, STAFF.only("homes"), create_staff_df(spark, *initial_rows), RUN)
    untouched_files = get_partition_files(warehouse, HOMES, 9)
    retained_df = load(
        warehouse, STAFF, full_df, RUN, LoadOptions(dry_run=True)
    ).candidates("homes")

    repair_history(warehouse, HOMES, retained_df)
    assert rows_of(warehouse.read(HOMES.layout), "ldts", "town") == [
        (day(load_day), town)
        for load_day, town in [(1, "A"), (3, "B"), (4, "A"), (9, "C")]
    ]
    assert get_partition_files(warehouse, HOMES, 9) == untouched_files
    assert repair_history(warehouse, HOMES, retained_df).isEmpty()


def test_compaction_merges_small_files_and_skips_compacted_partitions(spark, warehouse):
    for days in [(1, 2), (1,), (1,)]:
        source_df = create_staff_df(
            spark, *((None, "Acme", None, load_day) for load_day in days)
        )
        load(warehouse, STAFF.only("firms"), source_df, RUN, BLIND_APPEND)
    rows_before = rows_of(warehouse.scan(FIRMS.layout))
    untouched_files = get_partition_files(warehouse, FIRMS, 2)
    assert values_of(compact(warehouse, FIRMS.layout), "files") == [1, 3]
    assert values_of(get_partition_file_stats(warehouse, FIRMS.layout), "files") == [
        1,
        1,
    ]
    assert rows_of(warehouse.scan(FIRMS.layout)) == rows_before
    assert get_partition_files(warehouse, FIRMS, 2) == untouched_files


def test_rollback_restores_previous_vault_state(spark, warehouse):
    load(
        warehouse,
        STAFF,
        create_staff_df(spark, ("Ann", "Acme", "A", 1), ("Bo", "Acme", "B", 2)),
        RUN,
    )
    rows_before = content(warehouse)
    untouched_files = get_partition_files(warehouse, HOMES, 1)
    second_run = Run.at(day(3))
    load(
        warehouse,
        STAFF,
        create_staff_df(spark, ("Cy", "Cogs", "C", 2), ("Ann", "Acme", "D", 3)),
        second_run,
    )

    removed_counts = roll_back(warehouse, STAFF.tables, second_run.job_id)
    assert list(removed_counts.items()) == [
        ("homes", 2),
        ("jobs", 1),
        ("persons", 1),
        ("firms", 1),
    ]
    assert not any(roll_back(warehouse, STAFF.tables, second_run.job_id).values())
    assert content(warehouse) == rows_before
    assert get_partition_files(warehouse, HOMES, 1) == untouched_files


def test_interrupted_purge_deleted_resumes_from_purge_log(
    spark, warehouse, monkeypatch
):
    versions = [
        ("Ann", "Ulm", 1),
        ("Ann", "gone", 2),
        ("Bo", "gone", 1),
        ("Bo", "back", 2),
    ]
    soft_delete_steps = {
        "homes": lambda df: with_columns(df, {"meta_is_deleted": "town = 'gone'"})
    }
    source_df = create_staff_df(
        spark,
        *((person, "Acme", town, load_day) for person, town, load_day in versions),
    )
    load(warehouse, STAFF, source_df, RUN, LoadOptions(steps=soft_delete_steps))
    original_replace_partitions = Warehouse.replace_partitions

    def fail_on_hub(self, layout, *args, **kwargs):
        if layout.name == "persons":
            raise ConnectionError("stopped")
        original_replace_partitions(self, layout, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Warehouse, "replace_partitions", fail_on_hub)
        purge_deleted(warehouse, STAFF, HOMES, RUN)
    assert orphans(warehouse, STAFF.tables).isEmpty()
    assert rows_of(purge_deleted(warehouse, STAFF, HOMES, RUN)) == [
        (md5("Ann"), day(2), 1, 2, 1)
    ]
    for table in (PERSONS, JOBS, HOMES):
        assert set(values_of(warehouse.read(table.layout), "hk_person")) == {md5("Bo")}


def test_purge_cascades_to_link_satellites(spark, warehouse):
    workplaces = replace(HOMES, name="workplaces", key="hk_workplace", parents=(JOBS,))
    descriptor = replace(STAFF, tables=(*STAFF.tables, workplaces))
    soft_delete_steps = {
        "homes": lambda df: with_columns(df, {"meta_is_deleted": "town = 'gone'"})
    }
    source_df = create_staff_df(
        spark, ("Ann", "Acme", "gone", 1), ("Bo", "Acme", "Ulm", 1)
    )
    load(warehouse, descriptor, source_df, RUN, LoadOptions(steps=soft_delete_steps))
    purge_deleted(warehouse, descriptor, HOMES, RUN)
    assert values_of(warehouse.read(workplaces.layout), "hk_workplace") == [
        md5("Bo|Acme")
    ]
    assert orphans(warehouse, descriptor.tables).isEmpty()


def test_invalid_hashes_are_corrected_in_place_idempotently(spark, warehouse):
    faulty_steps = {
        "jobs": lambda df: with_columns(df, {"lk_job": "hk_firm"}),
        "homes": lambda df: with_columns(df, {"hdiff": "md5(hdiff || ldts)"}),
        "persons": lambda df: df.where("person != 'Cy'"),
    }
    source_df = create_staff_df(
        spark, *((person, "Acme", "Ulm", 1) for person in ("Ann", "Bo", "Cy"))
    )
    load(warehouse, STAFF, source_df, RUN, LoadOptions(blind=True, steps=faulty_steps))

    report_df = migrate_link_keys(warehouse, warehouse, JOBS, RUN)
    assert values_of(report_df, "status") == ["orphan", "rekeyed", "rekeyed"]
    assert migrate_link_keys(warehouse, warehouse, JOBS, RUN).isEmpty()
    assert rows_of(warehouse.read(JOBS.layout), "lk_job", "ldts") == sorted(
        (md5(business_key), day(1)) for business_key in ("Ann|Acme", "Bo|Acme")
    )
    assert values_of(warehouse.table("staff", "jobs_quarantine"), "hk_person") == [
        md5("Cy")
    ]

    assert rebuild_hash_diffs(warehouse, warehouse, HOMES).count() == 3
    assert rebuild_hash_diffs(warehouse, warehouse, HOMES).isEmpty()
    assert values_of(warehouse.read(HOMES.layout), "hdiff") == [md5("Ulm")] * 3


def test_rekeying_merges_business_key_variants_in_all_tables(spark, warehouse):
    source_df = create_staff_df(
        spark,
        (" ann", "Acme", "A", 1),
        ("Ann", "Acme", "B", 2),
        ("n/a", "Bolt", "C", 1),
    )
    load(warehouse, STAFF, source_df, RUN)
    target = Warehouse.scratch(spark)
    rules = Rules(trim=True, upper=True, null_markers=("N/A",))
    rekey_hub(warehouse, target, STAFF, PERSONS, rules, RUN)

    assert rows_of(target.read(PERSONS.layout), "hk_person", "person", "ldts") == [
        (md5("ANN"), "ANN", day(1))
    ]
    assert rows_of(target.read(HOMES.layout), "hk_person", "town") == [
        (md5("ANN"), t) for t in "AB"
    ]
    assert values_of(target.read(JOBS.layout), "lk_job") == [md5("ANN|Acme")] * 2
    assert orphans(target, STAFF.tables).isEmpty()
    for name in ("persons", "jobs", "homes"):
        assert values_of(target.table("staff", f"{name}_quarantine"), "hk_person") == [
            md5("n/a")
        ]


def test_sample_is_a_subset_with_referential_integrity(spark, warehouse):
    names = [f"person {i}" for i in range(40)]
    load(
        warehouse,
        STAFF,
        create_staff_df(spark, *((name, f"{name} Ltd", "A", 1) for name in names)),
        RUN,
    )
    sample = sample_vault(warehouse, warehouse, "sample", STAFF, PERSONS, share=0.5)
    expected_count = sum(md5(name) < "8" for name in names)
    assert Counter(row[0] for row in content(sample)) == {
        t.name: expected_count for t in STAFF.tables
    }
    assert set(content(sample)) < set(content(warehouse))
    assert orphans(sample, STAFF.tables).isEmpty()


def test_sample_follows_nested_links_and_includes_only_referenced_parents(
    spark, warehouse
):
    names = [f"person {i}" for i in range(20)]
    load(
        warehouse,
        NESTED,
        create_staff_df(spark, *((name, "Acme", name, 1) for name in names)),
        RUN,
    )
    expected_count = sum(md5(name) < "8" for name in names)
    for hub in (PERSONS, TOWNS):
        sample = sample_vault(warehouse, warehouse, "sample", NESTED, hub, share=0.5)
        row_counts = {
            table.name: sample.read(table.layout).count() for table in NESTED.tables
        }
        assert row_counts == {**dict.fromkeys(row_counts, expected_count), "firms": 1}
        assert orphans(sample, NESTED.tables).isEmpty()


def test_rekeying_cascades_through_nested_links_and_merges_histories(spark, warehouse):
    source_df = create_staff_df(
        spark,
        (" ann", "Acme", "ulm", 2),
        ("Ann", "Acme", "Ulm ", 1),
        ("Ann", "Acme", "Kiel", 3),
    )
    load(warehouse, NESTED, source_df, RUN)
    target = Warehouse.scratch(spark)
    rules = dict.fromkeys(["persons", "towns"], Rules(trim=True, upper=True))
    key_map_df = rekey_vault(warehouse, target, NESTED, rules, RUN, retained=source_df)
    merged_key = md5("ANN|Acme|ULM")
    expected = sorted([(merged_key, day(1)), (md5("ANN|Acme|KIEL"), day(3))])
    for table in (SITES, DESKS):
        assert rows_of(target.read(table.layout), table.key, "ldts") == expected
    assert key_map_df.where(f"new_key = '{merged_key}'").count() == 2
    assert orphans(target, NESTED.tables).isEmpty()


def test_large_history_is_not_shuffled_for_quarantine_or_file_sizing(
    spark, warehouse, monkeypatch
):
    plans = {}
    original_insert_into = DataFrameWriter.insertInto

    def capture_plan_and_insert(writer, name):
        plans[name] = get_executed_plan(writer._df)
        original_insert_into(writer, name)

    monkeypatch.setattr(DataFrameWriter, "insertInto", capture_plan_and_insert)
    monkeypatch.setattr("vaultloom.operators.skew.BROADCAST_ROWS", 0)
    monkeypatch.setattr("vaultloom.warehouse.bulk.LEAST_FILE_ROWS", 0)
    source_df = create_staff_df(
        spark, ("ann", "Acme", "A", 1), ("Ann", "Acme", "A", 2), ("Bo", "Acme", "B", 2)
    )
    target = Warehouse.scratch(spark)
    with default_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        load(warehouse, STAFF, source_df, RUN)
        rekey_vault(warehouse, target, STAFF, {"persons": Rules(upper=True)}, RUN)

    assert rows_of(target.read(HOMES.layout), "ldts", "hk_person") == [
        (day(1), md5("ANN")),
        (day(2), md5("BO")),
    ]
    assert rows_of(target.read(JOBS.layout), "ldts", "lk_job") == [
        (day(1), md5("ANN|Acme")),
        (day(2), md5("BO|Acme")),
    ]
    assert [
        "REBALANCE" in plan
        for name, plan in plans.items()
        if name.endswith(("`homes`", "`jobs`"))
    ] == [False] * 4
    assert [
        "hashpartitioning" in plan
        for name, plan in plans.items()
        if "homes_quarantine" in name
    ] == [False]


@pytest.mark.parametrize("hot_key_rows", ["1", "10000"])
def test_rekeying_deduplicates_all_histories_and_quarantines_orphans(
    spark, warehouse, monkeypatch, hot_key_rows
):
    monkeypatch.setattr("vaultloom.warehouse.bulk.LEAST_FILE_ROWS", 0)
    histories = {"ann": "AB", "Ann": "CAB", "Bo": "AABA", "Cy": "A", "Di": "B"}
    rows = [
        (person, "Acme", town, n)
        for person, towns in histories.items()
        for n, town in enumerate(towns, 1)
    ]
    faulty_steps = {
        "persons": lambda df: df.where("person != 'Cy'"),
        "homes": lambda df: with_columns(
            df, {"hk_person": "nullif(hk_person, md5('Di'))", "hdiff": "town"}
        ),
    }
    descriptor = STAFF.only("persons", "homes")
    target = Warehouse.scratch(spark)
    load(
        warehouse,
        descriptor,
        create_staff_df(spark, *rows, *rows),
        RUN,
        LoadOptions(blind=True, steps=faulty_steps),
    )
    with default_setting(spark, HOT_KEY_ROWS_SETTING, hot_key_rows):
        rekey_vault(warehouse, target, descriptor, {"persons": Rules(upper=True)}, RUN)

    expected_versions = [
        ("ANN", 1, "C"),
        ("ANN", 2, "B"),
        ("BO", 1, "A"),
        ("BO", 3, "B"),
        ("BO", 4, "A"),
    ]
    expected = sorted(
        (md5(person), day(load_day), town)
        for person, load_day, town in expected_versions
    )
    assert rows_of(target.read(HOMES.layout), "hk_person", "ldts", "town") == expected
    assert values_of(target.table("staff", "homes_quarantine"), "hk_person") == [
        None,
        None,
        md5("Cy"),
        md5("Cy"),
    ]


def test_interrupted_purge_keys_resumes_from_purge_log(spark, warehouse, monkeypatch):
    load(
        warehouse,
        NESTED,
        create_staff_df(spark, ("Ann", "Acme", "Ulm", 1), ("Ann", "Bolt", "Ulm", 1)),
        RUN,
    )
    keys_df = spark.sql(
        "SELECT md5(explode) AS hk_firm FROM explode(array('Acme', 'Acme', 'unknown')) t(explode)"
    )
    original_replace_partitions = Warehouse.replace_partitions

    def fail_on_inner_link(self, layout, *args, **kwargs):
        if layout.name == "jobs":
            raise ConnectionError("stopped")
        original_replace_partitions(self, layout, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Warehouse, "replace_partitions", fail_on_inner_link)
        purge_keys(warehouse, NESTED, FIRMS, keys_df, RUN)
    assert orphans(warehouse, NESTED.tables).isEmpty()
    purged_keys = {
        "desks": "Ann|Acme|Ulm",
        "firms": "Acme",
        "jobs": "Ann|Acme",
        "sites": "Ann|Acme|Ulm",
    }
    purge_log_df = purge_keys(warehouse, NESTED, FIRMS, keys_df.limit(0), RUN)
    assert rows_of(purge_log_df) == [
        (name, md5(key), md5("Acme"), 1) for name, key in purged_keys.items()
    ]
    assert [warehouse.read(table.layout).count() for table in NESTED.tables] == [1] * 7
    assert values_of(warehouse.read(DESKS.layout), "firm") == ["Bolt"]


def test_orphans_are_detected_and_repaired_idempotently(spark, warehouse):
    source_df = create_staff_df(
        spark, ("Ann", "Acme", "A", 2), ("Ann", "Bolt", "B", 3), ("Bo", "Acme", "A", 4)
    )
    load(
        warehouse,
        STAFF,
        source_df,
        RUN,
        LoadOptions(steps={"persons": "SELECT * FROM {rows} LIMIT 0"}),
    )
    assert set(rows_of(orphans(warehouse, STAFF.tables))) == {
        (child, "persons", md5(person), count, day(first_day))
        for child in ("homes", "jobs")
        for person, count, first_day in [("Ann", 2, 2), ("Bo", 1, 4)]
    }
    for _ in range(2):
        repair_orphans(
            warehouse,
            STAFF,
            create_staff_df(spark, ("Ann", None, None, 9), ("Cy", "Cogs", None, 9)),
            RUN,
        )
        assert rows_of(
            warehouse.read(PERSONS.layout), "ldts", "hk_person", "person", "rsrc"
        ) == [
            (day(2), md5("Ann"), "Ann", "repair"),
            (day(4), md5("Bo"), None, "repair"),
        ]


def test_interrupted_archiving_does_not_lose_or_duplicate_rows(
    spark, warehouse, monkeypatch
):
    versions = [
        ("Ann", "A", 1),
        ("Ann", "A", 1),
        ("Ann", "B", 2),
        ("Ann", "C", 4),
        ("Bo", "D", 1),
    ]
    source_df = create_staff_df(
        spark, *((person, None, town, load_day) for person, town, load_day in versions)
    )
    load(warehouse, STAFF.only("homes"), source_df, RUN, BLIND_APPEND)
    untouched_files = get_partition_files(warehouse, HOMES, 2)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(
            Warehouse, "replace_partitions", Mock(side_effect=ConnectionError)
        )
        archive_history(warehouse, HOMES, day(3))
    for _ in range(2):
        assert values_of(
            warehouse.read(archive_history(warehouse, HOMES, day(3))), "town"
        ) == ["A", "A"]
        assert values_of(warehouse.read(HOMES.layout), "town") == list("BCD")
    assert get_partition_files(warehouse, HOMES, 2) == untouched_files


def test_cleanup_after_blind_load_keeps_one_row_per_link_key(spark, data_dir, tmp_path):
    rows = [
        {"row_id": 1, "delivered_at": day(1), "movie_name": "a|b", "genre": "c"},
        {"row_id": 2, "delivered_at": day(5), "movie_name": "a", "genre": "b|c"},
    ]
    feed_df = spark.createDataFrame(
        rows, read_table(spark, data_dir, "movie_feed").schema
    )
    feed_df.write.parquet(str(tmp_path / "movie_feed.parquet"))
    links_df = append_then_cleanup_load(spark, str(tmp_path)).where(
        "table_name = 'movie_genre_link'"
    )
    assert rows_of(links_df, "hash_key", "ldts", "rows_removed") == [
        (md5("a|b|c"), day(1), 1)
    ]
