"""Check the error bounds of estimates against exact counts and held-out labels."""

import math
from collections import Counter, defaultdict
from contextlib import suppress
from datetime import UTC, datetime, timedelta

import numpy as np

from tests.csv_model import is_parseable
from tests.helpers import day, md5, read_table_rows

HUB_KEYS = {
    "employer_hub": [("test_field", "firm")],
    "job_hub": [("job_title",)],
    "location_hub": [("job_location",)],
    "job_review_lnk": [("test_field", "firm"), ("job_title",)],
}


def approx_key_counts(rows, data_dir):
    daily_keys = defaultdict(list)
    for row in read_table_rows(data_dir, "review_feed"):
        for table, hubs in HUB_KEYS.items():
            if all(any((row[name] or "").strip(" ") for name in hub) for hub in hubs):
                key = tuple(row[name] for hub in hubs for name in hub)
                daily_keys[table, row["delivered_at"].date()].append(key)
    cumulative_keys = defaultdict(set)
    assert [row[:2] for row in rows] == sorted(daily_keys)
    for table, date, count, daily_estimate, total_estimate in rows:
        cumulative_keys[table].update(daily_keys[table, date])
        assert count == len(daily_keys[table, date])
        for estimate, exact in [
            (daily_estimate, set(daily_keys[table, date])),
            (total_estimate, cumulative_keys[table]),
        ]:
            assert abs(estimate - len(exact)) <= max(2, 0.05 * len(exact))


def hot_business_keys(rows, data_dir):
    feed = read_table_rows(data_dir, "review_feed")
    fields = ("firm", "job_title", "job_location")
    exact_counts = Counter(
        (name, row[name]) for row in feed for name in fields if row[name] is not None
    )
    estimates = {row[:2]: row[2] for row in rows}
    assert estimates.keys() >= {
        key for key, count in exact_counts.items() if count >= 0.01 * len(feed)
    }
    for key, estimate in estimates.items():
        assert (
            exact_counts[key] >= 0.005 * len(feed) >= abs(estimate - exact_counts[key])
        )


def arrival_lag_quantiles(rows, data_dir):
    lags = defaultdict(list)
    for row in read_table_rows(data_dir, "address_feed"):
        for fmt in (
            "%Y",
            "%Y-%m",
            "%Y-%m-%d",
            "%Y-%m-%d %H:%M:%S",
            "%Y-%m-%d %H:%M:%S.%f",
        ):
            with suppress(ValueError):
                event_time = datetime.strptime(
                    (row["ldts"] or "").strip(" "), fmt
                ).replace(tzinfo=UTC)
                arrival_time = row["delivered_at"]
                lags[arrival_time.date()].append(
                    (arrival_time - event_time) // timedelta(seconds=1)
                )
    assert [row[0] for row in rows] == sorted(lags)
    for date, count, *estimates, max_lag in rows:
        sorted_lags = sorted(lags[date])
        assert (count, max_lag) == (len(sorted_lags), sorted_lags[-1])
        for estimate, quantile in zip(estimates, (0.5, 0.9, 0.99), strict=True):
            min_rank = math.floor((quantile - 0.005) * count)
            max_rank = math.ceil((quantile + 0.005) * count)
            assert estimate in sorted_lags[max(min_rank - 1, 0) : max_rank]


def stored_key_prescreen(rows, data_dir):
    stored_keys = {
        row["hk_movie"] for row in read_table_rows(data_dir, "stored_movie_hub")
    }
    names = {row["movie_name"] or "" for row in read_table_rows(data_dir, "movie_feed")}
    assert [row[:2] for row in rows] == sorted(
        (md5(n), n) for n in names if n.strip(" ")
    )
    assert all(might_exist for key, _, might_exist in rows if key in stored_keys)
    false_positive_flags = [
        might_exist for key, _, might_exist in rows if key not in stored_keys
    ]
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags) + 3


def area_under_curve(scores: list[float], labels: list[bool]) -> float:
    positive_scores = np.array(scores)[labels]
    negative_scores = np.array(scores)[np.logical_not(labels)]
    return (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2


def recommend_score_sat(rows, data_dir):
    feed = read_table_rows(data_dir, "review_feed")
    holdout = {row["row_id"]: row for row in feed if row["delivered_at"] >= day(21)}
    assert [row[:2] for row in rows] == [
        (row_id, holdout[row_id]["recommend"]) for row_id in sorted(holdout)
    ]
    assert all(0 <= score <= 1 for _, _, score in rows)

    def get_rating(row_id: int) -> float:
        cell = holdout[row_id]["overall_rating"] or ""
        return float(cell) if is_parseable(cell, "NUMERIC") else 3.0

    labelled_rows = [row for row in rows if row[1] in ("yes", "no")]
    labels = [answer == "yes" for _, answer, _ in labelled_rows]
    assert (
        min(Counter(labels).values()) >= 100
    ), "too few labels to compare two rankings"
    baseline_auc = area_under_curve(
        [get_rating(row_id) for row_id, _, _ in labelled_rows], labels
    )
    assert (
        area_under_curve([score for _, _, score in labelled_rows], labels)
        >= baseline_auc - 0.02
    )
