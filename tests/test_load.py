"""End-to-end load tests on a small model. The malformed input files are synthetic."""

import shutil
from dataclasses import replace
from unittest.mock import Mock

import pytest

from tests.helpers import (
    FIRMS,
    HOMES,
    PERSONS,
    RUN,
    STAFF,
    day,
    get_executed_plan,
    rows_of,
    create_staff_df,
    staff_spec,
    values_of,
)
from vaultloom import (
    ConnectorWarehouse,
    Descriptor,
    DescriptorError,
    Feed,
    LoadOptions,
    Run,
    Snapshot,
    Warehouse,
    load,
    load_feeds,
    load_files,
)
from vaultloom.jobs.common import list_vault_rows
from vaultloom.model import Rules
from vaultloom.plans.files import reject_layout
from vaultloom.plans.late_rows import late_table
from vaultloom.plans.replay import StagingArea
from vaultloom.plans.restart import load_or_resume, find_unfinished_run
from vaultloom.sources.rejects import RejectedRecordError
from vaultloom.warehouse import DataSourceConnector, FolderConnector, MissingTableError
from vaultloom.warehouse.schemas import IncompatibleSchemaError

FIRST_BATCH = [
    ("Ann", "Acme", "Ulm", 1),
    ("Ann", "Acme", "Bonn", 2),
    ("Bo", " ", None, 2),
]
SECOND_BATCH = [
    ("Ann", "Bolt", "Bonn", 3),
    ("Ann", "Acme", "Ulm", 4),
    (None, "Cogs", "Kiel", 4),
]
HEADER = "person,firm,town,number\n"


def content(store, descriptor=STAFF) -> list[tuple]:
    return rows_of(list_vault_rows(store, descriptor.tables))


@pytest.fixture(scope="module")
def loaded_at_once(spark):
    warehouse = Warehouse.scratch(spark)
    load(
        warehouse,
        STAFF,
        create_staff_df(spark, *FIRST_BATCH, *SECOND_BATCH).repartition(3),
        RUN,
    )
    assert len(content(warehouse)) == 11
    return content(warehouse)


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_incremental_loads_match_single_load_and_are_idempotent(
    spark, warehouse, loaded_at_once, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("vaultloom.plans.load.BROADCAST_ROWS", broadcast_rows)
    for rows in (FIRST_BATCH, SECOND_BATCH, FIRST_BATCH + SECOND_BATCH):
        load(warehouse, STAFF, create_staff_df(spark, *rows), RUN)
    assert content(warehouse) == loaded_at_once


def test_failed_load_resumes_under_original_run(
    spark, warehouse, loaded_at_once, monkeypatch
):
    source_df = create_staff_df(spark, *FIRST_BATCH, *SECOND_BATCH)
    original_append = Warehouse.append
    written_tables = []

    def failing_append(self, layout, rows, **options):
        if layout.name == "jobs":
            raise ConnectionError("stopped")
        written_tables.append(layout.name)
        original_append(self, layout, rows, **options)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Warehouse, "append", failing_append)
        load_or_resume(warehouse, STAFF, source_df, RUN)
    assert set(written_tables) == {"staff_runs", "persons", "firms"}
    assert find_unfinished_run(warehouse, STAFF) == RUN

    load_or_resume(warehouse, STAFF, source_df, Run.at(day(20)))
    assert content(warehouse) == loaded_at_once
    assert find_unfinished_run(warehouse, STAFF) is None


def test_dry_run_returns_pending_rows_without_modifying_tables(spark, warehouse):
    load(warehouse, STAFF.only("firms"), create_staff_df(spark, *FIRST_BATCH), RUN)
    plan = load(
        warehouse,
        STAFF,
        create_staff_df(spark, *SECOND_BATCH),
        RUN,
        LoadOptions(dry_run=True),
    )
    assert values_of(plan.pending("firms"), "firm") == ["Bolt", "Cogs"]
    assert rows_of(plan.summary()) == [
        ("firms", 3, 3, 3, 2),
        ("homes", 3, 2, 1, 2),
        ("jobs", 3, 2, 2, 2),
        ("persons", 3, 2, 1, 1),
    ]
    load(
        warehouse,
        STAFF,
        create_staff_df(spark),
        RUN,
        LoadOptions(dry_run=True, delete=True),
    )
    assert [table.name for table in STAFF.tables if warehouse.exists(table.layout)] == [
        "firms"
    ]
    assert values_of(warehouse.read(FIRMS.layout), "firm") == ["Acme"]


def test_full_reload_validates_source_and_drops_only_target_tables(spark, warehouse):
    load(
        warehouse,
        STAFF.only("firms", "persons"),
        create_staff_df(spark, *FIRST_BATCH),
        RUN,
    )
    source_df = create_staff_df(spark, SECOND_BATCH[2])
    reload_options = LoadOptions(delete=True)
    with pytest.raises(ValueError, match="firm"):
        load(warehouse, STAFF, source_df.drop("firm"), RUN, reload_options)
    load(warehouse, STAFF.only("firms"), source_df, RUN, reload_options)
    assert values_of(warehouse.read(FIRMS.layout), "firm") == ["Cogs"]
    assert values_of(warehouse.read(PERSONS.layout), "person") == ["Ann", "Bo"]


def test_late_rows_are_inserted_when_enabled(spark, warehouse):
    descriptor = STAFF.only("homes")
    late_df = create_staff_df(spark, ("Ann", None, "Kiel", 1.5))
    load(warehouse, descriptor, create_staff_df(spark, *FIRST_BATCH[:2]), RUN)
    load(warehouse, descriptor, late_df, RUN, LoadOptions(place_late_rows=True))
    assert values_of(warehouse.read(HOMES.layout), "town") == ["Bonn", "Kiel", "Ulm"]


def test_late_arriving_changes_are_written_to_late_table_once(spark, warehouse, caplog):
    descriptor = STAFF.only("homes")
    initial_rows = [*FIRST_BATCH[:2], ("Ann", None, "Ulm", 1.2)]
    load(warehouse, descriptor, create_staff_df(spark, *initial_rows), RUN)
    df = create_staff_df(
        spark,
        *initial_rows,
        ("Ann", None, "Kiel", 1.5),
        ("Ann", None, "Jena", 2),
        ("Ann", None, "Ulm", 0)
    )
    assert [
        load(warehouse, descriptor, df, Run.at(day(n))).late_rows for n in (5, 6)
    ] == [{"homes": 3}, {"homes": 0}]
    assert values_of(warehouse.read(late_table(HOMES).layout), "town") == [
        "Jena",
        "Kiel",
        "Ulm",
    ]
    assert values_of(warehouse.read(HOMES.layout), "town") == ["Bonn", "Ulm"]
    assert "3 rows came too late for homes" in caplog.text


def test_summary_scans_each_stored_table_once(spark, warehouse):
    steps = {
        "homes": "SELECT * EXCEPT (meta_is_deleted), town <=> 'Bonn' AS meta_is_deleted FROM {rows}"
    }
    load(
        warehouse,
        STAFF,
        create_staff_df(spark, *FIRST_BATCH),
        RUN,
        LoadOptions(steps=steps),
    )
    plan = get_executed_plan(
        load(
            warehouse,
            STAFF,
            create_staff_df(spark, *SECOND_BATCH),
            RUN,
            LoadOptions(dry_run=True),
        ).summary()
    )
    assert (plan.count("FileScan"), plan.count("Exchange hashpartitioning")) == (4, 4)


def test_shared_hub_deduplicates_keys_regardless_of_feed_order(spark):
    feeds = [
        Feed(
            replace(STAFF, record_source="b"),
            create_staff_df(spark, ("Ann", "", "", 1), ("Bo", "", "", 1)),
        ),
        Feed(
            replace(STAFF, record_source="a"),
            create_staff_df(spark, ("Bo", "", "", 2), ("Ann", "", "", 1)),
        ),
    ]
    for ordered_feeds in (feeds, feeds[::-1]):
        plan = load_feeds(
            Snapshot(spark), ordered_feeds, RUN, LoadOptions(dry_run=True)
        )
        assert rows_of(plan.pending("persons"), "person", "rsrc") == [
            ("Ann", "a"),
            ("Bo", "b"),
        ]

    conflicting_descriptor = replace(
        STAFF, tables=(replace(PERSONS, key_fields=("firm",)),)
    )
    with pytest.raises(DescriptorError, match="persons"):
        load_feeds(
            Snapshot(spark), [*feeds, Feed(conflicting_descriptor, feeds[0].rows)]
        )


def test_custom_step_affects_only_its_target_table(spark, warehouse):
    steps = {
        "firms": "SELECT *, length(firm) AS letters FROM {rows} WHERE firm != 'Bolt'"
    }
    descriptor = STAFF.only("firms", "persons")
    for _ in range(2):
        load(
            warehouse,
            descriptor,
            create_staff_df(spark, *SECOND_BATCH[::2]),
            RUN,
            LoadOptions(steps=steps),
        )
    assert rows_of(warehouse.scan(FIRMS.layout), "firm", "letters") == [("Cogs", 4)]
    assert values_of(warehouse.read(PERSONS.layout), "person") == ["Ann"]


def test_schema_evolution_is_opt_in_and_only_adds_columns(spark, warehouse):
    def make_descriptor(*fields):
        other_fields = [
            field
            for field in STAFF.fields
            if field.name not in {f.name for f in fields}
        ]
        return replace(
            STAFF,
            tables=(replace(HOMES, fields=fields),),
            fields=(*fields, *other_fields),
        )

    town = STAFF.field("town")
    firm = STAFF.field("firm")
    extend_options = LoadOptions(extend_tables=True)
    update_df = create_staff_df(spark, ("Ann", "Bolt", "Ulm", 2))
    load(warehouse, make_descriptor(town), create_staff_df(spark, FIRST_BATCH[0]), RUN)
    with pytest.raises(IncompatibleSchemaError, match=r"added=\('firm',\)"):
        load(warehouse, make_descriptor(town, firm), update_df, RUN)
    with pytest.raises(IncompatibleSchemaError, match=r"removed=\('town',\)"):
        load(warehouse, make_descriptor(firm), update_df, RUN, extend_options)
    with pytest.raises(IncompatibleSchemaError, match=r"retyped=\('town',\)"):
        load(
            warehouse,
            make_descriptor(replace(town, type="INTEGER")),
            update_df,
            RUN,
            extend_options,
        )

    preview = load(
        warehouse,
        make_descriptor(town, firm),
        update_df,
        RUN,
        replace(extend_options, dry_run=True),
    )
    assert values_of(preview.pending("homes"), "firm") == ["Bolt"]
    load(warehouse, make_descriptor(town, firm), update_df, RUN, extend_options)
    assert rows_of(warehouse.scan(HOMES.layout), "town", "firm") == [
        ("Ulm", None),
        ("Ulm", "Bolt"),
    ]


@pytest.fixture
def resources(tmp_path):
    folder = tmp_path / "resources"
    (folder / "input").mkdir(parents=True)
    (folder / "input/a.csv").write_text(
        HEADER + "Ann,Acme,Ulm,1\nBo,Bolt,Kiel,two\nCy,Cogs\n"
    )
    (folder / "input/b.csv").write_text("person,town\nDi,Bonn\n")
    return folder


def make_firms_descriptor(**extraction) -> Descriptor:
    descriptor = Descriptor.from_dict(
        staff_spec(file_archive_path="input", **extraction)
    )
    return replace(descriptor, tables=(descriptor.table("firms"),))


def test_rejects_are_stored_once_with_reason_and_raw_record(warehouse, resources):
    for _ in range(2):
        load_files(warehouse, make_firms_descriptor(), str(resources), RUN)
    assert values_of(warehouse.read(FIRMS.layout), "firm") == ["Acme"]
    rejects_df = warehouse.read(reject_layout(make_firms_descriptor()))
    assert rows_of(
        rejects_df, "file_path", "reason", "field_name", "cell", "record"
    ) == [
        ("input/a.csv", "bad_value", "number", "two", "Bo,Bolt,Kiel,two"),
        ("input/a.csv", "field_count", None, None, "Cy,Cogs"),
        ("input/b.csv", "missing_field", "firm", None, None),
        ("input/b.csv", "missing_field", "firm", None, "Di,Bonn"),
    ]


def test_rejects_can_fail_the_load_or_be_dropped(warehouse, resources):
    with pytest.raises(RejectedRecordError):
        load_files(
            warehouse,
            make_firms_descriptor(reject_procedure="fail"),
            str(resources),
            RUN,
        )
    assert not warehouse.exists(FIRMS.layout)
    lenient_descriptor = make_firms_descriptor(
        reject_procedure="drop", null_unreadable=True
    )
    load_files(warehouse, lenient_descriptor, str(resources), RUN)
    assert values_of(warehouse.read(FIRMS.layout), "firm") == ["Acme", "Bolt"]
    assert not warehouse.exists(reject_layout(lenient_descriptor))


def test_high_water_mark_advances_only_after_successful_load(warehouse, resources):
    descriptor = make_firms_descriptor(
        increment_logic="number", reject_procedure="drop"
    )
    failing_options = LoadOptions(
        steps={"firms": "SELECT * FROM {rows} WHERE raise_error(firm) IS NULL"}
    )
    with pytest.raises(Exception, match="Acme"):
        load_files(warehouse, descriptor, str(resources), RUN, failing_options)
    load_files(warehouse, descriptor, str(resources), RUN)
    (resources / "input/c.csv").write_text(
        HEADER + "Ed,Equal,,1\nFay,Above,,2\nGil,Null,,\n"
    )
    load_files(warehouse, descriptor, str(resources), Run.at(day(2)))
    assert values_of(warehouse.read(FIRMS.layout), "firm") == ["Above", "Acme"]


def test_single_run_stores_rejects_from_every_folder(warehouse, resources, tmp_path):
    for folder in (resources, shutil.copytree(resources, tmp_path / "more"), resources):
        load_files(warehouse, make_firms_descriptor(), str(folder), RUN)
    assert warehouse.read(reject_layout(make_firms_descriptor())).count() == 8


def test_interrupted_replay_does_not_lose_or_duplicate_records(
    warehouse, resources, monkeypatch
):
    (resources / "input/c.csv").write_text(HEADER + "Bo,Bolt,Kiel,two\n" * 2)
    descriptor = make_firms_descriptor()
    StagingArea(warehouse, descriptor).take_in(str(resources), RUN)
    relaxed_fields = [
        replace(f, optional_column=True, rules=Rules(null_markers=("two",)))
        for f in descriptor.fields
    ]
    staging_area = StagingArea(
        warehouse, replace(descriptor, fields=tuple(relaxed_fields))
    )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Warehouse, "replace", Mock(side_effect=ConnectionError))
        staging_area.replay()
    for _ in range(2):
        staging_area.replay()
    assert rows_of(staging_area.staged(), "person", "_first_reason") == [
        ("Ann", None),
        *[("Bo", "bad_value")] * 3,
        ("Di", "missing_field"),
    ]
    assert rows_of(staging_area.quarantined(), "reason", "record") == [
        ("field_count", "Cy,Cogs")
    ]


def test_external_warehouse_loads_through_data_source_connector(
    spark, loaded_at_once, tmp_path
):
    connector = DataSourceConnector(
        spark, "orc", lambda table, _: {"path": str(tmp_path / table.table)}
    )
    store = ConnectorWarehouse(spark, connector)
    for rows in (FIRST_BATCH, FIRST_BATCH + SECOND_BATCH):
        load(store, STAFF, create_staff_df(spark, *rows), RUN)
    assert content(store) == loaded_at_once


def test_external_warehouse_supports_initial_load_rerun_and_full_reload(
    spark, loaded_at_once, tmp_path
):
    store = ConnectorWarehouse(spark, FolderConnector(spark, str(tmp_path)), "project")
    with pytest.raises(MissingTableError):
        store.append(FIRMS.layout, spark.range(1))
    for created_count in (4, 0):
        assert (
            len(
                load(
                    store,
                    STAFF,
                    create_staff_df(spark, *FIRST_BATCH, *SECOND_BATCH),
                    RUN,
                ).created
            )
            == created_count
        )
        assert content(store) == loaded_at_once
    assert list(tmp_path.glob("project/staff/firms/*/load_date=2024-01-03"))
    load(
        store,
        STAFF.only("firms"),
        create_staff_df(spark, SECOND_BATCH[2]),
        RUN,
        LoadOptions(delete=True),
    )
    assert values_of(store.read(FIRMS.layout), "firm") == ["Cogs"]
    assert values_of(store.read(PERSONS.layout), "person") == ["Ann", "Bo"]
