import json
import os
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from tests.helpers import (
    FIRMS,
    RUN,
    STAFF,
    day,
    get_executed_plan,
    rows_of,
    create_staff_df,
    values_of,
)
from vaultloom import ConnectorWarehouse, Snapshot, Warehouse
from vaultloom.model import Destination
from vaultloom.operators.delta import new_keys
from vaultloom.operators.staging import stage
from vaultloom.operators.targets import target_rows
from vaultloom.operators.upserts import merge_latest
from vaultloom.storage import materialize, get_shared_folder, temporary_folder
from vaultloom.warehouse import (
    BatchTable,
    DataSourceConnector,
    KeyedTable,
    MissingTableError,
    NumberedTable,
    TableId,
    UnknownStateError,
)
from vaultloom.warehouse.journal import Journal
from vaultloom.warehouse.schemas import publish_schemas

LAYOUT = FIRMS.layout


def firms(spark, **load_days):
    source_df = create_staff_df(
        spark, *((None, firm, None, load_day) for firm, load_day in load_days.items())
    )
    return target_rows(stage(source_df, STAFF, RUN), FIRMS)


def stored(warehouse) -> list[str]:
    return values_of(warehouse.read(LAYOUT), "firm")


def get_matching_files(rows, condition: str = "TRUE") -> set[str]:
    return set(values_of(rows.where(condition), "_metadata.file_path"))


@pytest.fixture
def filled(spark, warehouse):
    warehouse.replace(LAYOUT, firms(spark, a=1, b=2, c=2.999, d=3))
    return warehouse


def test_append_to_missing_table_raises_and_creates_nothing(spark, warehouse):
    with pytest.raises(MissingTableError):
        warehouse.append(LAYOUT, firms(spark, a=1))
    assert not spark.catalog.databaseExists(warehouse.prefix + LAYOUT.namespace)


def test_append_matches_columns_by_name_and_preserves_existing_rows(spark, filled):
    assert not filled.create(LAYOUT)
    filled.append(LAYOUT, firms(spark, e=2).select(LAYOUT.columns[::-1]))
    assert stored(filled) == list("abcde")
    assert filled.partitions(LAYOUT) == {"2024-01-01", "2024-01-02", "2024-01-03"}


def test_range_scan_prunes_partitions(filled):
    df = filled.read_loaded_between(FIRMS, day(2), day(3))
    assert values_of(df, "firm") == ["b", "c"]
    assert "InMemoryFileIndex(1 paths)" in get_executed_plan(df)


def test_failed_rewrite_preserves_existing_table(filled):
    failing_df = filled.read(LAYOUT).where("IF(firm = 'd', raise_error('stop'), TRUE)")
    with pytest.raises(Exception, match="stop"):
        filled.replace(LAYOUT, failing_df)
    assert stored(filled) == list("abcd")
    filled.drop(LAYOUT)
    assert not filled.exists(LAYOUT)


def test_swap_interrupted_after_journal_commit_completes_on_next_access(
    filled, monkeypatch
):
    filtered_df = filled.read(LAYOUT).where("firm > 'b'")
    original_add = Journal.add

    def add_then_fail(self, entry):
        original_add(self, entry)
        raise ConnectionError("stopped")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Journal, "add", add_then_fail)
        filled.replace(LAYOUT, filtered_df)
    assert stored(filled) == ["c", "d"]


def test_changes_are_visible_across_sessions_sharing_only_storage(spark, filled):
    filled.replace_partitions(LAYOUT, [day(1).date(), day(2).date()], firms(spark, x=2))
    other_warehouse = filled.reopened()
    assert not other_warehouse.create(LAYOUT)
    other_warehouse.append(LAYOUT, firms(spark, y=2, z=9))
    assert stored(filled) == stored(filled.reopened()) == list("dxyz")
    retired_files = set(values_of(filled.reopened().retired_files(LAYOUT), "path"))
    assert len(retired_files) == 2 and not retired_files & get_matching_files(
        filled.scan(LAYOUT)
    )
    other_warehouse.drop(LAYOUT)
    assert not filled.exists(LAYOUT)


def test_data_files_without_journal_raise_unknown_state_error(spark, warehouse):
    firms(spark, a=1).write.parquet(f"{warehouse.folder('staff', 'firms')}/data_0123")
    for action in (warehouse.retired_files, warehouse.create):
        with pytest.raises(UnknownStateError):
            action(LAYOUT)


def test_journal_finds_latest_entry_regardless_of_reader_lag(spark, tmp_path):
    writer = Journal(spark, str(tmp_path))
    reader = Journal(spark, str(tmp_path))
    assert reader.last() == (0, None)
    for version in range(1, 20):
        writer.add({"n": version})
        assert Journal(spark, str(tmp_path)).last() == (version, {"n": version})
        assert version % 6 or reader.last()[0] == version


def test_replace_partitions_adds_overwrites_and_empties_only_listed_partitions(
    spark, filled
):
    files_before = get_matching_files(filled.scan(LAYOUT))
    untouched_files = get_matching_files(filled.scan(LAYOUT), "firm = 'd'")
    partition_dates = [day(day_number).date() for day_number in (1, 2, 9)]
    filled.replace_partitions(LAYOUT, partition_dates, firms(spark, x=2, y=9))
    filled.append(LAYOUT, firms(spark, z=2))
    assert stored(filled) == list("dxyz")
    assert (
        set(values_of(filled.retired_files(LAYOUT), "path"))
        == files_before - untouched_files
    )
    with pytest.raises(ValueError, match="2024-01-03"):
        filled.replace_partitions(LAYOUT, partition_dates, firms(spark, stray=3))


def test_append_to_emptied_partition_does_not_restore_deleted_rows(spark, filled):
    filled.replace_partitions(LAYOUT, [day(2).date()], firms(spark))
    filled.append(LAYOUT, firms(spark, new=2))
    assert stored(filled) == ["a", "d", "new"]


def test_overwriting_derived_table_allows_schema_change(spark, warehouse):
    warehouse.save("test", "derived", spark.range(2))
    assert warehouse.save(
        "test", "derived", spark.range(1).toDF("other")
    ).collect() == [(0,)]


def test_relative_root_resolves_to_same_location_in_catalog(spark, tmp_path):
    root = os.path.relpath(tmp_path / "my vault")
    warehouse = Warehouse(spark, root, prefix="relative_")
    warehouse.replace(LAYOUT, firms(spark, a=1, b=2))
    warehouse.replace_partitions(LAYOUT, [day(2).date()], firms(spark, c=2))
    assert stored(warehouse) == ["a", "c"]
    assert len(list(tmp_path.rglob("part-*.parquet"))) == 3


def test_drop_rejects_managed_table(spark, filled):
    layout = replace(LAYOUT, name="managed")
    firms(spark, a=1).write.saveAsTable(filled.table_name(layout))
    with pytest.raises(PermissionError):
        filled.drop(layout)


def test_join_does_not_shuffle_bucketed_table(spark):
    warehouse = Warehouse.scratch(spark, buckets=8, file_format="orc")
    warehouse.replace(LAYOUT, firms(spark, a=1, b=2))
    new_keys_df = new_keys(firms(spark, b=3, c=3), warehouse.read(LAYOUT), FIRMS)
    assert get_executed_plan(new_keys_df).count("Exchange hashpartitioning") == 1
    assert values_of(new_keys_df, "firm") == ["c"]


def counters(warehouse, **options) -> KeyedTable:
    return KeyedTable(
        warehouse,
        "test",
        "counters",
        StructType.fromDDL("id BIGINT, n BIGINT"),
        "id",
        **options,
    )


def count_parquet_rows(paths) -> int:
    return sum(
        pq.read_metadata(str(path).removeprefix("file://")).num_rows for path in paths
    )


def test_merge_io_scales_with_batch_keys_and_rerun_writes_nothing(spark, tmp_path):
    table = counters(Warehouse(spark, str(tmp_path)), shard_rows=1_000)
    table.upsert(spark.range(100_000).selectExpr("id", "0L AS n"))
    batch_df = spark.range(99_990, 100_010).selectExpr("id", "1L AS n")
    assert count_parquet_rows(table.rows_of(batch_df).inputFiles()) <= 20 * 1_000
    for _ in range(2):
        table.merge(
            batch_df,
            lambda existing_df: merge_latest(existing_df, batch_df, "id", ["n"]),
        )
        assert count_parquet_rows(tmp_path.rglob("part-*.parquet")) == 100_020
    assert rows_of(
        counters(Warehouse(spark, str(tmp_path))).read().groupBy("n").count()
    ) == [(0, 99_990), (1, 20)]


def test_compaction_keeps_latest_rows_and_limits_file_count(spark, warehouse):
    table = counters(warehouse)
    for step in range(10):
        table.upsert(spark.range(step, step + 5).selectExpr("id", f"{step}L AS n"))
    assert rows_of(table.read()) == [(key, min(key, 9)) for key in range(14)]
    live_files = {Path(path).name for path in table.read().inputFiles()}
    retired_files = {
        Path(path).name for path in values_of(table.retired_files(), "path")
    }
    assert len(live_files) <= 4 and retired_files and not live_files & retired_files


def test_batches_share_a_partition_and_are_committed_exactly_once(
    spark, warehouse, monkeypatch
):
    table = BatchTable(warehouse, "test", "batches")
    for batch_id in (0, 1, 1, 2):
        table.write(batch_id, spark.range(batch_id, batch_id + 1))
    original_append = Warehouse.append

    def append_then_fail(*args, **kwargs):
        original_append(*args, **kwargs)
        raise ConnectionError("stopped")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Warehouse, "append", append_then_fail)
        table.write(3, spark.range(3, 4))
    assert values_of(table.read(), "id") == [0, 1, 2]
    BatchTable(warehouse.reopened(), "test", "batches").write(3, spark.range(3, 4))
    assert rows_of(warehouse.table("test", "batches"), "id", "batch_group") == [
        (n, 0) for n in range(4)
    ]
    with pytest.raises(ValueError, match="another checkpoint"):
        table.write(0, spark.range(1))


def test_numbered_table_overwrites_existing_part(spark, warehouse):
    table = NumberedTable(warehouse, "test", "parts")
    for part_number, df in [
        (0, spark.range(2)),
        (1, spark.range(5, 9)),
        (1, spark.range(5, 6)),
    ]:
        table.write(part_number, df)
    assert values_of(table.read(), "id") == [0, 1, 5]


def test_snapshot_is_read_only(spark):
    with pytest.raises(PermissionError):
        Snapshot(spark).create(LAYOUT)


def test_connector_options_are_derived_from_destination(spark):
    destination = Destination("bigquery", "some-project", "gs://some-bucket/tmp")
    store = ConnectorWarehouse.for_descriptor(
        spark, replace(STAFF, destination=destination)
    )
    assert store.connector.options(
        TableId(store.project, "staff", "firms"), store.load_time
    ) == {
        "table": "some-project.staff.firms",
        "temporaryGcsBucket": "some-bucket",
        "partitionField": "ldts",
        "partitionType": "DAY",
    }


def test_data_source_connector_delegates_ddl_to_execute_hook(spark, tmp_path):
    statements = []
    base_connector = DataSourceConnector(
        spark, "orc", lambda table, _: {"path": str(tmp_path / str(table))}
    )
    store = ConnectorWarehouse(
        spark, replace(base_connector, execute=statements.append), "p"
    )
    for action in (store.drop, store.create, store.create, store.drop):
        action(LAYOUT)
    assert statements == [
        "CREATE SCHEMA IF NOT EXISTS `p.staff`",
        "DROP TABLE IF EXISTS `p.staff.firms`",
    ]
    with pytest.raises(PermissionError):
        ConnectorWarehouse(spark, base_connector, "p").drop(LAYOUT)


def test_published_schemas_match_table_layout(spark, tmp_path):
    file_names = publish_schemas(spark, STAFF, tmp_path.as_uri())
    columns = json.loads((tmp_path / file_names["jobs"]).read_text())
    assert columns[0] == {
        "name": "lk_job",
        "type": "STRING",
        "mode": "NULLABLE",
        "description": "Hash of person, firm",
    }
    assert [column["type"] for column in columns[3:]] == [
        "TIMESTAMP",
        "STRING",
        "BOOL",
        "INTEGER",
    ]


def test_intermediate_data_is_materialized_in_shared_folder(spark):
    assert get_shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")
    with temporary_folder(spark) as folder:
        folder = folder.removeprefix("file:")
        assert Path(folder).parent == Path(get_shared_folder(spark))
        assert all(
            folder in path for path in materialize(spark.range(3), folder).inputFiles()
        )
    assert not Path(folder).exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=cluster_context))
