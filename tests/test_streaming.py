"""Streaming tests with out-of-order rows and every micro-batch delivered twice."""

import os
from datetime import timedelta
from unittest import mock
from unittest.mock import Mock

import pytest

from tests.helpers import (
    FIRMS,
    HOMES,
    RUN,
    STAFF,
    day,
    rows_of,
    create_staff_df,
    staff_spec,
    values_of,
)
from vaultloom import Descriptor, LoadOptions, load
from vaultloom.execution import rebalance_partitions
from vaultloom.operators.staging import stage
from vaultloom.operators.targets import candidate_rows
from vaultloom.plans.upkeep import roll_back
from vaultloom.sources.csv_uniform import read_uniform_stream
from vaultloom.sources.incremental import split_by_number, split_by_time
from vaultloom.streaming.intake import FileIngestion
from vaultloom.streaming.lateness import LateRowRouter
from vaultloom.streaming.runner import StreamConfig, replay
from vaultloom.streaming.vault import (
    StreamingHistory,
    start_latest_upsert,
    start_vault_load,
)
from vaultloom.streaming.windows import start_window_counts, start_window_dedup
from vaultloom.warehouse import IndexedWarehouse, KeyedTable

SECOND_IN_DAYS = 1 / 86_400


@pytest.fixture(autouse=True)
def repeated_batches(monkeypatch):
    """Process every micro-batch twice, as Spark does after a failure just before the batch commits."""
    original_for_each_batch = StreamConfig.for_each_batch

    def for_each_batch_twice(self, stream, handle, **options):
        def process_twice(batch_df, batch_id):
            handle(batch_df, batch_id)
            handle(batch_df, batch_id)

        return original_for_each_batch(self, stream, process_twice, **options)

    monkeypatch.setattr(StreamConfig, "for_each_batch", for_each_batch_twice)


def make_deliveries(spark, *batches):
    """Create one DataFrame per batch of ``(town, day)`` records, all for the same person."""
    return [
        create_staff_df(spark, *(("Ann", "Acme", *row) for row in batch))
        for batch in batches
    ]


def test_streaming_satellite_load_resumes_across_restarts(spark, warehouse):
    replay(
        make_deliveries(spark, [("A", 1), ("B", 2)], [("B", 3), ("A", 4)]),
        lambda stream, config: start_vault_load(
            stream, warehouse, STAFF.only("homes"), config, RUN
        ),
    )
    assert rows_of(spark.table(warehouse.table_name(HOMES.layout)), "ldts", "town") == [
        (day(1), "A"),
        (day(2), "B"),
        (day(4), "A"),
    ]


def test_stream_parses_load_timestamps_before_loading_tables(spark, warehouse):
    (batch_df,) = make_deliveries(spark, [("A", 1), ("B", 2)])
    raw_df = batch_df.selectExpr(
        "person",
        "town",
        "IF(town = 'A', ' 2024-01-02', 'noon') AS seen",
        "string(number)",
    )
    with mock.patch("vaultloom.streaming.vault.load", side_effect=load) as load_spy:
        replay(
            [raw_df],
            lambda stream, config: start_vault_load(
                stream, warehouse, STAFF.only("homes"), config, RUN
            ),
        )
    assert load_spy.call_args.args[2].dtypes[-2:] == [
        ("seen", "timestamp"),
        ("number", "bigint"),
    ]
    assert rows_of(warehouse.read(HOMES.layout), "ldts", "town") == [(day(2), "A")]


def test_large_batch_is_rebalanced_only_when_concentrated_in_few_partitions(spark):
    num_partitions = 4 * spark.sparkContext.defaultParallelism
    balanced_df = spark.range(0, 5_000_000, numPartitions=num_partitions)
    assert rebalance_partitions(balanced_df) is balanced_df
    skewed_df = balanced_df.where("id < 1000")
    assert (rebalance_partitions(skewed_df) is skewed_df) == (
        spark.sparkContext.defaultParallelism <= 2
    )


def test_indexed_loads_never_read_the_vault(spark, warehouse, monkeypatch):
    store = IndexedWarehouse(warehouse, STAFF.tables)
    first_df, second_df = make_deliveries(
        spark, [("A", 1), ("B", 3)], [("C", 2), ("B", 4), ("A", 5)]
    )
    load(store, STAFF, first_df, RUN)
    with monkeypatch.context() as patch:
        patch.setattr(
            "vaultloom.warehouse.TableStore.read", Mock(side_effect=AssertionError)
        )
        load(store, STAFF, second_df, RUN)
    assert rows_of(warehouse.read(HOMES.layout), "ldts", "town") == [
        (day(1), "A"),
        (day(3), "B"),
        (day(5), "A"),
    ]
    assert values_of(warehouse.table("staff", "homes_late"), "town") == ["C"]
    assert values_of(warehouse.read(FIRMS.layout), "firm") == ["Acme"]


@pytest.mark.parametrize("size", [200, 3_200])
def test_index_lookup_reads_one_file_regardless_of_vault_size(spark, warehouse, size):
    load(
        warehouse,
        STAFF.only("firms"),
        create_staff_df(spark, *((None, str(n), None, 1) for n in range(size))),
        RUN,
    )
    keys_df = spark.sql("SELECT md5('7') AS hk_firm")
    matched_df = IndexedWarehouse(warehouse, [FIRMS], shard_rows=100).known(
        FIRMS, keys_df, few=True
    )
    assert rows_of(matched_df) == rows_of(keys_df)
    assert (
        len(matched_df.inputFiles()) == 1
        and spark.read.parquet(*matched_df.inputFiles()).count() < 150
    )


def test_only_small_batches_use_index_key_lookup(spark, warehouse):
    store = IndexedWarehouse(warehouse, [HOMES])
    descriptor = STAFF.only("homes")
    persons = [str(number) for number in range(10)]
    first_df, *later_dfs = (
        create_staff_df(spark, *((p, None, town, n) for p in persons))
        for n, town in enumerate("ABBA", 1)
    )
    load(store, descriptor, first_df, RUN)
    df_class = type(first_df)
    with (
        mock.patch.object(
            KeyedTable, "rows_of", autospec=True, side_effect=KeyedTable.rows_of
        ) as lookup_spy,
        mock.patch.object(
            df_class, "persist", autospec=True, side_effect=df_class.persist
        ) as persist_spy,
    ):
        for batch_df in later_dfs:
            load(store, descriptor, batch_df, RUN)
        assert (lookup_spy.call_count, persist_spy.call_count) == (0, len(later_dfs))
        load(store, descriptor, create_staff_df(spark, ("0", None, "A", 5)), RUN)
        assert lookup_spy.call_count == 1
    expected = [
        (day(n), town) for n, town in [(1, "A"), (2, "B"), (4, "A")] for _ in persons
    ]
    assert rows_of(warehouse.read(HOMES.layout), "ldts", "town") == expected


def test_index_stays_consistent_after_failed_upsert_and_external_rollback(
    spark, warehouse, monkeypatch
):
    store = IndexedWarehouse(warehouse, [FIRMS])
    descriptor = STAFF.only("firms")
    (batch_df,) = make_deliveries(spark, [("A", 1)])
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(KeyedTable, "upsert", Mock(side_effect=ConnectionError))
        load(store, descriptor, batch_df, RUN)
    load(store, descriptor, batch_df, RUN)
    assert roll_back(warehouse, [FIRMS], RUN.job_id) == {"firms": 1}
    load(store, descriptor, batch_df, RUN)
    assert values_of(warehouse.read(FIRMS.layout), "firm") == ["Acme"]


def test_single_day_feed_splits_into_three_batches(spark):
    (feed_df,) = make_deliveries(
        spark, [("A", 1 + n // 2 * SECOND_IN_DAYS) for n in range(6)]
    )
    for batches in (split_by_time(feed_df, "seen"), split_by_number(feed_df, "number")):
        assert [values_of(batch_df, "number") for batch_df in batches] == [
            [0, 1],
            [2, 3],
            [4, 5],
        ]


def test_stream_rejects_non_idempotent_options(warehouse):
    with pytest.raises(ValueError):
        start_vault_load(
            None,
            warehouse,
            STAFF,
            StreamConfig("unused"),
            RUN,
            LoadOptions(delete=True),
        )
    with pytest.raises(ValueError):
        start_vault_load(
            None, warehouse, STAFF.ordered_by(), StreamConfig("unused"), RUN
        )


def test_late_row_corrects_stored_history(spark, warehouse):
    history = StreamingHistory(warehouse, HOMES, "history")

    def start_query(stream, config):
        return history.start(candidate_rows(stage(stream, STAFF, RUN), HOMES), config)

    replay(make_deliveries(spark, [("A", 1), ("A", 3)], [("B", 2)]), start_query)
    assert rows_of(history.read(), "valid_from", "valid_to", "town") == [
        (day(1), day(2), "A"),
        (day(2), day(3), "B"),
        (day(3), None, "A"),
    ]


def test_upsert_does_not_overwrite_newer_record_with_older(spark, warehouse):
    batches = make_deliveries(spark, [(None, 5)], [("A", 4)])
    table = KeyedTable(warehouse, "staff", "latest", batches[0].schema, "person")
    replay(
        batches,
        lambda stream, config: start_latest_upsert(stream, table, ["seen"], config),
    )
    assert rows_of(table.read(), "town", "seen") == [(None, day(5))]


def test_window_counts_and_deduplication_include_late_rows(spark, warehouse):
    batches = make_deliveries(
        spark,
        [("A", 1), ("B", 30)],
        [("C", 1 + 14 * SECOND_IN_DAYS), ("D", 1 + 15 * SECOND_IN_DAYS)],
    )
    window_starts = [day(1), day(1) + timedelta(seconds=15), day(30)]

    def start_count_query(stream, config):
        return start_window_counts(stream, "seen", warehouse, "staff", "counts", config)

    def start_dedup_query(stream, config):
        return start_window_dedup(
            stream, ["person"], "seen", warehouse, "staff", "once", config
        )

    replay(batches, start_count_query)
    replay(batches, start_dedup_query)
    counts_df = warehouse.table("staff", "counts")
    deduplicated_df = warehouse.table("staff", "once")
    assert rows_of(counts_df, "window_start", "row_count") == list(
        zip(window_starts, [2, 1, 1])
    )
    assert rows_of(deduplicated_df, "window_start", "town") == list(
        zip(window_starts, "ADB")
    )


def test_router_keeps_all_rows_and_persists_watermark_across_restarts(spark, warehouse):
    first_df, second_df = make_deliveries(
        spark, [("A", 9), ("B", 1)], [("C", 8), ("D", 7.99), (None, 20)]
    )
    batches = [
        df.selectExpr(
            "town",
            "nvl2(town, seen, NULL) AS seen",
            f"timestamp_seconds({arrival_seconds}) AS came",
        )
        for df, arrival_seconds in [(first_df, 0), (second_df, 86_400)]
    ]
    router = LateRowRouter(warehouse, "staff", event_time="seen", arrival_time="came")
    replay(batches, router.start)
    assert values_of(router.table("timely").read(), "town") == ["A", "B", "C"]
    assert rows_of(router.table("late").read(), "town", "watermark") == [("D", day(8))]
    assert values_of(router.table("left_out").read(), "town") == [None]


def test_each_landed_file_is_ingested_once(warehouse, tmp_path):
    # Synthetic files: one has a malformed record and the other is missing declared fields.
    files = {
        "a.csv": "person,firm,town,number\nAnn,Acme,,1\nBo,Bolt,,x\n",
        "b.csv": "person\nCy\n",
    }
    ingestion = FileIngestion(warehouse, Descriptor.from_dict(staff_spec()))
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for name, text in files.items():
        (landing_dir / name).write_text(text)
        ingestion.start(
            str(landing_dir), StreamConfig(str(tmp_path / "progress"))
        ).awaitTermination()
    assert rows_of(ingestion.table("log").read().drop("file_id")) == [
        ("a.csv", "staged", 1, 1),
        ("b.csv", "refused", 0, 1),
    ]
    assert rows_of(ingestion.table("stage").read(), "person", "number") == [("Ann", 1)]
    assert values_of(ingestion.table("quarantine").read(), "record") == [
        None,
        "Bo,Bolt,,x",
        "Cy",
    ]


def test_ingestion_does_not_skip_old_or_empty_files(spark, warehouse, tmp_path):
    descriptor = Descriptor.from_dict(staff_spec(search_expression="*.csv"))
    ingestion = FileIngestion(warehouse, descriptor)
    landing_dir = tmp_path / "landing"
    seen = []
    landing_dir.mkdir()
    header = "person,firm,town,number"
    for names, file_times in [
        (["new.csv", "other.txt"], None),
        (["moved.csv"], (0, 0)),
        (["no bytes.csv"], None),
    ]:
        for name in names:
            (landing_dir / name).write_text(
                f"{header}\n{name},,,\n" * (name != "no bytes.csv")
            )
            os.utime(landing_dir / name, file_times)
        ingestion.start(
            str(landing_dir), StreamConfig(str(tmp_path / "intake"))
        ).awaitTermination()
        stream = read_uniform_stream(
            spark, str(landing_dir), descriptor.extraction, header.split(",")
        )
        config = StreamConfig(str(tmp_path / "uniform"))
        config.for_each_batch(
            stream, lambda batch_df, _: seen.extend(values_of(batch_df, "person"))
        ).awaitTermination()
    assert rows_of(ingestion.table("log").read(), "file_path", "status") == [
        ("moved.csv", "staged"),
        ("new.csv", "staged"),
        ("no bytes.csv", "refused"),
    ]
    assert set(seen) == {"new.csv", "moved.csv"}


def test_live_stream_triggers_every_fifteen_seconds(spark, tmp_path):
    stream = spark.readStream.format("rate").load()
    query = StreamConfig(str(tmp_path), live=True).start(
        stream.writeStream.format("noop")
    )
    try:
        assert query._jsq.streamingQuery().trigger().intervalMs() == 15_000
    finally:
        query.stop()
