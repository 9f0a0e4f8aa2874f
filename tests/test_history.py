"""Tests for satellite change detection, deltas and derived views."""

import re
from dataclasses import replace

import pytest

from tests.helpers import (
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
)
from vaultloom.functions.sql import with_columns
from vaultloom.operators.delta import (
    deduplicate,
    new_keys,
    find_changes_against_history,
    compute_satellite_delta,
)
from vaultloom.operators.extracts import (
    compute_change_rates,
    diff_extracts,
    build_status_rows,
)
from vaultloom.operators.history import (
    changes,
    add_end_dates,
    build_link_effectivity,
    build_validity_periods,
)
from vaultloom.operators.multi_active import (
    find_changed_sets,
    deduplicate_daily_members,
)
from vaultloom.operators.staging import stage
from vaultloom.operators.targets import candidate_rows
from vaultloom.operators.temporal import build_pit_table
from vaultloom.operators.upserts import (
    build_initial_dimension,
    merge_dimension,
    merge_sightings,
    tracking_schema,
)
from vaultloom.storage import materialize

TOWN_OBSERVATIONS = [("Ulm", 2), ("Ulm", 1), ("Ulm", 4), ("Bonn", 3)]


@pytest.fixture(params=["ordinary key", "hot key"])
def homes(request, spark):
    """Return a factory that builds one person's satellite rows from ``(town, day)`` pairs."""
    if request.param == "hot key":
        request.getfixturevalue("small_hot_keys")

    def build_satellite_rows(*observations):
        source_df = create_staff_df(
            spark, *(("Ann", "Acme", *observation) for observation in observations)
        )
        return candidate_rows(stage(source_df, STAFF, RUN), HOMES)

    return build_satellite_rows


def collect_town_history(rows) -> list[tuple]:
    return [(town, load_ts.day) for load_ts, town in rows_of(rows, "ldts", "town")]


def test_reverting_to_earlier_value_counts_as_change(homes):
    history_df = changes(homes(*TOWN_OBSERVATIONS), HOMES)
    assert (
        collect_town_history(history_df)
        == collect_town_history(changes(history_df, HOMES))
        == [("Ulm", 1), ("Bonn", 3), ("Ulm", 4)]
    )


def test_timestamp_tie_keeps_highest_sequence_number(homes):
    assert collect_town_history(
        changes(homes(("Ulm", 1), ("Bonn", 1), (None, 1)), HOMES)
    ) == [(None, 1)]


def test_delta_compares_with_stored_version_and_returns_late_rows(homes):
    stored_df = changes(homes(("Ulm", 2)), HOMES)
    delta = compute_satellite_delta(
        homes(("Kiel", 1), ("Ulm", 2.5), *TOWN_OBSERVATIONS), stored_df, HOMES
    )
    assert collect_town_history(delta.inserts) == [("Bonn", 3), ("Ulm", 4)]
    assert collect_town_history(delta.late) == [("Kiel", 1), ("Ulm", 1), ("Ulm", 2)]
    assert (
        collect_town_history(
            compute_satellite_delta(
                homes(*TOWN_OBSERVATIONS), stored_df.union(delta.inserts), HOMES
            ).inserts
        )
        == []
    )


def test_deleted_key_is_reinserted_even_with_unchanged_attributes(homes):
    stored_df = changes(homes(("Ulm", 1)), HOMES).replace(
        False, True, "meta_is_deleted"
    )
    incoming_df = homes(("Ulm", 2), ("Ulm", 3), ("Ulm", 4))
    assert collect_town_history(
        compute_satellite_delta(incoming_df, stored_df, HOMES).inserts
    ) == [("Ulm", 2)]


@pytest.mark.parametrize(
    ("deleted", "inserted"), [("town IS NULL", 0), ("town IS NOT NULL", 1)]
)
def test_attributes_break_tie_between_tombstone_and_active_row(
    homes, deleted, inserted
):
    tied_df = homes((None, 1), ("None", 1)).select(HOMES.layout.columns)
    stored_df = with_columns(tied_df, {"meta_is_deleted": deleted})
    assert (
        compute_satellite_delta(homes((None, 2)), stored_df, HOMES).inserts.count()
        == inserted
    )


def test_delta_prunes_stored_attribute_columns(homes):
    stored_df = materialize(changes(homes(*TOWN_OBSERVATIONS), HOMES))
    scans = re.findall(
        "ReadSchema: .*",
        get_executed_plan(
            compute_satellite_delta(homes(*TOWN_OBSERVATIONS), stored_df, HOMES).inserts
        ),
    )
    assert scans and not any("town" in scan for scan in scans)


def test_late_rows_are_compared_against_stored_history(homes):
    stored_df = changes(homes(TOWN_OBSERVATIONS[0]), HOMES)
    changes_df = find_changes_against_history(
        homes(("Kiel", 2), *TOWN_OBSERVATIONS[1:]), stored_df, HOMES
    )
    assert collect_town_history(changes_df) == [("Ulm", 1), ("Bonn", 3), ("Ulm", 4)]
    assert (
        collect_town_history(
            find_changes_against_history(homes(*TOWN_OBSERVATIONS), changes_df, HOMES)
        )
        == []
    )


def test_validity_periods_distinguish_null_from_string_with_same_hash(homes):
    periods_df = build_validity_periods(homes((None, 1), (None, 2), ("None", 3)), HOMES)
    assert rows_of(periods_df.drop("hk_person")) == [
        (day(1), day(3), None),
        (day(3), None, "None"),
    ]


def test_end_dating_keeps_unchanged_versions_and_leaves_no_gaps(homes):
    end_dated_df = add_end_dates(homes(("Ulm", 1), ("Ulm", 1), ("Ulm", 2)), HOMES)
    assert rows_of(
        end_dated_df, "valid_from", "valid_to", "version_no", "is_current"
    ) == [
        (day(1), day(2), 1, False),
        (day(2), None, 2, True),
    ]


def test_batch_and_incremental_dimension_merges_match(homes):
    empty_df = build_initial_dimension(changes(homes(), HOMES), HOMES)
    inserted_df = merge_dimension(empty_df, homes(*TOWN_OBSERVATIONS[:2]), HOMES)
    assert rows_of(inserted_df.drop("hk_person")) == [("Ulm", day(1), "inserted")]
    for dimension_df in (empty_df, inserted_df):
        merged_df = merge_dimension(
            dimension_df, homes(*TOWN_OBSERVATIONS, ("Ulm", 5)), HOMES
        )
        assert rows_of(merged_df.drop("hk_person")) == [("Ulm", day(4), "updated")]


def test_detects_new_link_between_existing_hub_keys(spark):
    def build_link_rows(*observations):
        source_df = create_staff_df(
            spark,
            *(
                (person, firm, None, load_day)
                for person, firm, load_day in observations
            ),
        )
        return candidate_rows(stage(source_df, STAFF, RUN), JOBS)

    stored_df = deduplicate(
        build_link_rows(("Ann", "Acme", 1), ("Bo", "Bolt", 1)), JOBS
    )
    incoming_df = build_link_rows(
        ("Ann", "Acme", 2), ("Ann", "Bolt", 3), ("Ann", "Bolt", 2), ("Ann", " ", 2)
    )
    assert rows_of(new_keys(incoming_df, stored_df, JOBS), "lk_job", "ldts") == [
        (md5("Ann|Bolt"), day(2))
    ]


def test_blank_secondary_key_closes_effectivity_period_without_opening_another(spark):
    firms = ["Acme", "Acme", " ", None, "Acme", "Bolt"]
    source_df = create_staff_df(
        spark,
        *(
            ("Ann", firm, None, load_day)
            for load_day, firm in enumerate(firms, start=1)
        ),
    )
    effectivity_df = build_link_effectivity(stage(source_df, STAFF, RUN), JOBS, PERSONS)
    assert rows_of(effectivity_df, "valid_from", "valid_to", "hk_firm") == [
        (day(1), day(3), md5("Acme")),
        (day(5), day(6), md5("Acme")),
        (day(6), None, md5("Bolt")),
    ]


def test_empty_extract_marks_all_keys_as_removed(spark):
    source_df = create_staff_df(
        spark,
        ("Ann", "A", None, 1),
        ("Ann", "B", "Ulm", 2),
        (None, "A", "", 3),
        ("Ann", "B", "Ulm", 4),
    )
    records_df = source_df.where("person IS NOT NULL")
    events_df = diff_extracts(records_df, source_df, "person", "seen", ["firm", "town"])
    assert rows_of(events_df.drop("person")) == [
        (day(1), "added", None, True),
        (day(2), "changed", "firm,town", False),
        (day(3), "removed", None, False),
        (day(4), "added", None, False),
    ]
    assert rows_of(compute_change_rates(records_df, "person", "seen", ["firm"])) == [
        ("firm", 2, 1, 1, 1, 0.5)
    ]


def test_status_satellite_loads_incrementally_from_stored_state(spark):
    def append_status_rows(stored_df, *observations):
        source_df = create_staff_df(
            spark,
            *((person, None, None, load_day) for person, load_day in observations),
        )
        return stored_df.union(
            build_status_rows(
                stage(source_df, STAFF, RUN),
                stored_df,
                status_satellite,
                "payroll",
                RUN,
            )
        )

    status_satellite = replace(HOMES, fields=())
    stored_df = append_status_rows(
        spark.createDataFrame([], status_satellite.layout.schema),
        ("Ann", 1),
        ("Bo", 1),
        ("Bo", 2),
    )
    stored_df = append_status_rows(materialize(stored_df), ("Bo", 2), ("Ann", 3))
    expected_flags = [
        ("Ann", 1, False),
        ("Ann", 2, True),
        ("Ann", 3, False),
        ("Bo", 1, False),
        ("Bo", 3, True),
    ]
    assert rows_of(stored_df, "hk_person", "ldts", "meta_is_deleted") == sorted(
        (md5(person), day(load_day), is_deleted)
        for person, load_day, is_deleted in expected_flags
    )


def test_multi_active_set_is_stored_only_when_changed(spark):
    towns = [f"town {i}" for i in range(700)]
    towns_by_day = {1: towns, 2: towns[::-1] + towns[:5], 5: towns[1:], 6: towns}
    source_df = create_staff_df(
        spark,
        *(
            ("Ann", "A", town, load_day)
            for load_day in towns_by_day
            for town in towns_by_day[load_day]
        ),
    )
    members_df = deduplicate_daily_members(
        candidate_rows(stage(source_df, STAFF, RUN), HOMES), HOMES
    )
    assert rows_of(
        find_changed_sets(members_df, HOMES), "ldts", "member_no", "hdiff", "set_size"
    ) == [
        (day(load_day), member_no, hashdiff, len(towns_by_day[load_day]))
        for load_day in (1, 5, 6)
        for member_no, hashdiff in enumerate(
            sorted(map(md5, towns_by_day[load_day])), start=1
        )
    ]


def test_pit_table_uses_rows_loaded_at_or_before_snapshot_time(spark):
    def stage_rows(*rows):
        return stage(
            create_staff_df(
                spark, *((name, "A", None, load_day) for name, load_day in rows)
            ),
            STAFF,
            RUN,
        )

    hub_df = stage_rows(("Ann", 2.5), ("Late", 9))
    satellite_df = stage_rows(("Ann", 1), ("Ann", 4), ("Ann", 4.001), ("Orphan", 2))
    pit_df = build_pit_table(hub_df, PERSONS, {"pointer": satellite_df}, day(2), day(5))
    assert rows_of(pit_df) == [
        (md5("Ann"), day(snapshot_day), day(load_day))
        for snapshot_day, load_day in [(3, 1), (4, 4), (5, 4.001)]
    ]


def test_record_tracking_merge_is_order_independent_and_idempotent(spark):
    source_df = create_staff_df(
        spark, *(("Ann", "A", None, load_day) for load_day in (1, 1.5, 2, 3))
    )
    source_df = source_df.union(source_df)
    tracking_df = spark.createDataFrame([], tracking_schema("person"))
    for sequence_numbers in ("3", "0, 1", "2, 3"):
        batch_df = source_df.where(f"number IN ({sequence_numbers})")
        tracking_df = merge_sightings(tracking_df, batch_df, "person", "seen", "number")
    assert rows_of(tracking_df.drop("days")) == [("Ann", day(1), day(3), 3, 4)]
