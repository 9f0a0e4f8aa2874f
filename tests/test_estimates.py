import math
from datetime import timedelta

from tests.helpers import day, create_arrow_df, rows_of, values_of
from vaultloom.operators.prescreen import probe_bloom_filter, build_bloom_filter
from vaultloom.operators.profiling import find_frequent_values, estimate_lag_quantiles
from vaultloom.operators.scoring import GradeModel


def test_finds_frequent_value_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = """CASE WHEN id % 100 = 0 THEN ' '
                    WHEN id % 250 = 1 THEN 'rare'
                    WHEN id % 2 = 1 THEN string(id)
               END AS value"""
    source_df = spark.range(1_000_000).selectExpr(value_expr)
    ((_, value, estimate),) = rows_of(find_frequent_values(source_df, ["value"]))
    assert value == " " and abs(estimate - 10_000) < 500


def test_lag_quantile_rank_error_is_within_half_a_percent(spark):
    lags = [(i * 7919) % 20_000 - 50.5 for i in range(20_000)]
    rows = [(day(2) - timedelta(seconds=lag), day(2)) for lag in lags] + [
        (None, day(3))
    ]
    source_df = create_arrow_df(spark, rows, "seen TIMESTAMP, came TIMESTAMP")
    quantiles = {"low": 0.0, "middle": 0.5, "high": 0.99}
    ((date, count, *estimates, max_lag),) = rows_of(
        estimate_lag_quantiles(source_df, "seen", "came", quantiles)
    )
    sorted_lags = sorted(map(math.floor, lags))
    assert (date, count, estimates[0], max_lag) == (
        day(2).date(),
        20_000,
        -51,
        sorted_lags[-1],
    )
    for estimate, quantile in zip(estimates, quantiles.values()):
        assert abs(sorted_lags.index(estimate) - quantile * count) <= 0.005 * count


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(200_000).selectExpr(
        "id < 100000 AS stored", "md5(string(id)) AS key"
    )
    bloom_filter_df = build_bloom_filter(keys_df.where("stored"), "key")
    counts_df = (
        probe_bloom_filter(keys_df, "key", bloom_filter_df)
        .groupBy("stored", "maybe_stored")
        .count()
    )
    counts = {row[:2]: row[2] for row in rows_of(counts_df)}
    assert counts[True, True] == 100_000
    assert counts[False, True] < 1_000
    assert bloom_filter_df.count() < 30_000


def test_single_class_model_scores_all_rows_one_half(spark):
    df = create_arrow_df(
        spark, [(5.0, True), (None, True), (1e30, None)], "grade DOUBLE, yes BOOLEAN"
    )
    assert (
        values_of(GradeModel(["grade"]).trained(df, "yes").score(df), "score")
        == [0.5] * 3
    )


def test_model_trained_on_separable_data_scores_identically_after_reload(
    spark, tmp_path
):
    examples = [(1.0, False), (2.0, False), (4.0, True), (5.0, True), (1e30, True)]
    df = create_arrow_df(spark, examples, "grade DOUBLE, yes BOOLEAN")
    model_path = str(tmp_path / "model")
    model = GradeModel(["grade"]).trained(df, "yes")
    model.save(spark, model_path)
    scores = [
        score for *_, score in rows_of(GradeModel.load(spark, model_path).score(df))
    ]
    assert scores == values_of(model.score(df), "score")
    assert 0 < scores[0] < scores[1] < 0.5 < scores[2] < scores[3] == scores[4] < 1
