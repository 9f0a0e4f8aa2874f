"""Test that the hot-key code paths return exactly the same results as plain windows and joins."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    day,
    create_arrow_df,
    sort_nulls_first,
    get_executed_plan,
    rows_of,
)
from vaultloom.jobs.common import read_table
from vaultloom.operators import skew
from vaultloom.operators.ranking import earliest_with_count, first_per_key
from vaultloom.operators.skew import find_hot_keys, skew_join, lookup_small
from vaultloom.operators.temporal import as_of_join
from vaultloom.operators.timeline import Timeline

SCHEMA = "key STRING, at TIMESTAMP, serial BIGINT, value STRING"


def events(num_timestamps: int, seed: int = 3, count: int = 900) -> list[tuple]:
    """Generate events with two hot keys (one null), many infrequent keys, timestamp ties and exact duplicates."""
    rng = random.Random(seed)
    rows = [
        (
            rng.choice(["hot", None, f"k{rng.randrange(60)}"]),
            day(rng.randrange(num_timestamps) / 50),
            serial,
            rng.choice(["a", "a", "b", None]),
        )
        for serial in range(count)
    ]
    return rows + rows[::7]


def group_histories_by_key(rows: list[tuple]) -> list[list[tuple]]:
    latest_by_key_and_time = {
        row[:2]: row for row in sorted(rows, key=lambda row: row[2])
    }
    return [
        list(group)
        for _, group in groupby(
            sort_nulls_first(latest_by_key_and_time.values()), lambda row: row[0]
        )
    ]


@pytest.mark.parametrize(("times", "crowded"), [(5, True), (3_000, False)])
def test_timeline_operations_match_per_key_reference(
    spark, small_hot_keys, times, crowded
):
    rows = events(times)
    timeline = Timeline.of(
        create_arrow_df(spark, rows, SCHEMA), ["key"], "at"
    ).one_per_time(["serial"])
    assert len(timeline.hot_keys.pieces) == 2
    assert timeline.has_crowded_times == crowded

    expected = []
    for history in group_histories_by_key(rows):
        serials = [None, *(row[2] for row in history), None]
        last_non_null = None
        for row_number, row in enumerate(history, start=1):
            last_non_null = row[2] if row[2] % 40 == 0 else last_non_null
            expected.append(
                (
                    *row,
                    serials[row_number - 1],
                    serials[row_number + 1],
                    row_number,
                    last_non_null,
                )
            )
    windowed_timeline = (
        timeline.with_previous(before="serial")
        .with_next(after="serial")
        .with_number("number")
        .with_latest("rare", "IF(serial % 40 = 0, serial, NULL)")
    )
    assert rows_of(windowed_timeline.rows()) == sort_nulls_first(expected)

    changes = [
        next(run)
        for h in group_histories_by_key(rows)
        for _, run in groupby(h, lambda row: row[3])
    ]
    assert rows_of(timeline.changes(["value"]).rows()) == sort_nulls_first(changes)


def test_hot_key_is_split_across_partitions(spark):
    df = spark.range(600_000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "id AS at", "id AS value"
    )
    changes_df = Timeline.of(df, ["key"], "at").changes(["value"]).rows()
    by_partition = changes_df.withColumn("task", F.spark_partition_id()).groupBy("task")
    hot_row_counts = [
        count for _, count in by_partition.agg(F.expr("count_if(key = 0)")).collect()
    ]
    assert sum(hot_row_counts) == 200_000
    assert max(hot_row_counts) < 60_000


def test_unskewed_keys_need_one_shuffle_and_one_sort(spark):
    timeline = Timeline.of(create_arrow_df(spark, events(50), SCHEMA), ["key"], "at")
    windowed_timeline = (
        timeline.one_per_time(["serial"])
        .changes(["value"])
        .with_next(end="at")
        .with_number("n")
    )
    plan = get_executed_plan(windowed_timeline.rows())
    assert plan.count("Exchange") == 1
    assert plan.count("Sort [") == 1


def test_sampling_prunes_columns_and_hashes_only_sampled_rows(spark, data_dir):
    keyed_df = read_table(spark, data_dir, "review_feed").selectExpr(
        "*", "md5(firm) AS key"
    )
    plan = get_executed_plan(skew.sample_by_filter(keyed_df, 0.01).select("key"))
    assert "ReadSchema: struct<firm:string>" in plan
    assert plan.index("md5") < plan.index("rand")


def test_uniform_distribution_has_no_hot_keys(spark):
    assert not find_hot_keys(
        spark.range(2_000_000).selectExpr("id % 100 AS key"), ["key"]
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, small_hot_keys, how):
    df = create_arrow_df(spark, events(50), SCHEMA)
    lookup_df = create_arrow_df(
        spark, [("hot", 1), ("hot", 2), ("k1", 3), (None, 4)], "key STRING, found INT"
    )
    joined_df = skew_join(df, lookup_df, ["key"], how)
    assert "_salt" in get_executed_plan(joined_df)
    assert rows_of(joined_df) == rows_of(df.join(lookup_df, "key", how))


def test_salted_join_matches_int_and_bigint_keys(spark, small_hot_keys):
    df = create_arrow_df(
        spark, [(7, number) for number in range(50)], "key INT, number INT"
    )
    lookup_df = create_arrow_df(spark, [(7,), (2**40,)], "key BIGINT")
    assert skew_join(df, lookup_df, ["key"], "inner").count() == 50


def test_lookup_is_broadcast_only_within_row_threshold(spark, monkeypatch):
    def has_broadcast_hint(rows: int) -> bool:
        joined_df = lookup_small(spark.range(100), spark.range(rows), ["id"])
        return "broadcast" in joined_df._jdf.queryExecution().analyzed().toString()

    monkeypatch.setattr(skew, "BROADCAST_ROWS", 5)
    assert has_broadcast_hint(5)
    assert not has_broadcast_hint(6)


def test_first_per_key_reduces_before_the_shuffle(spark):
    rows = [
        ("a", 1, "x"),
        ("a", 1, "y"),
        ("a", 1, None),
        ("a", 2, "z"),
        ("b", None, "n"),
        ("b", 0, "m"),
    ]
    source_df = create_arrow_df(spark, rows, "key STRING, low INT, high STRING")
    first_df = first_per_key(source_df, ["key"], least=["low"], greatest=["high"])
    assert "Partial" in get_executed_plan(first_df).partition("Exchange")[2]
    assert rows_of(first_df) == [("a", 1, "y"), ("b", None, "n")]


def test_earliest_with_count_orders_nulls_last(spark):
    early_ts = day(-700_000)
    rows = [("a", None, 1), ("a", day(5), None), ("a", day(5), 9), ("b", None, None)]
    rows += [
        ("c", early_ts, 2**31 - 1),
        ("c", day(1), 0),
        ("d", None, -(2**31)),
        ("d", None, -1),
    ]
    earliest_df = earliest_with_count(
        create_arrow_df(spark, rows, "key STRING, x TIMESTAMP, y INT"),
        ["key"],
        "x",
        "y",
        "n",
    )
    assert "Sort" not in get_executed_plan(earliest_df)
    assert rows_of(earliest_df) == [
        ("a", day(5), 9, 3),
        ("b", None, None, 1),
        ("c", early_ts, 2**31 - 1, 2),
        ("d", None, -(2**31), 2),
    ]


def test_as_of_join_matches_brute_force_search(spark, small_hot_keys):
    facts = events(300, count=200)
    lookups = [row[:2] for row in events(300, seed=4)]
    lookups += [("hot", None), ("unknown", day(9))]

    def find_latest_serial(key, as_of):
        candidates = [
            row[1:3]
            for row in facts
            if key and as_of and row[0] == key and row[1] <= as_of
        ]
        return max(candidates)[1] if candidates else None

    left_df = create_arrow_df(spark, lookups, "key STRING, moment TIMESTAMP")
    joined_df = as_of_join(
        left_df, create_arrow_df(spark, facts, SCHEMA), ["key"], "moment", "at"
    )
    assert rows_of(joined_df, "key", "moment", "fact.serial") == sort_nulls_first(
        (key, as_of, find_latest_serial(key, as_of)) for key, as_of in lookups
    )
