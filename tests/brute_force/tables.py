"""Checks for jobs whose output describes stored tables or contains wall-clock timestamps."""

import re
from collections import defaultdict
from datetime import UTC, datetime

from tests.helpers import day, sort_nulls_first, md5, read_table_rows

AUDIT_COLUMN_DDL = [
    "ldts timestamp",
    "rsrc string",
    "meta_is_deleted boolean",
    "meta_job_instance_id bigint",
]
TEST_START_TIME = datetime.now(UTC)


def vault_table_setup(rows, data_dir):
    schemas = defaultdict(list)
    for table, column, position, data_type, count in sorted(
        rows, key=lambda row: row[2]
    ):
        schemas[table, count].append(f"{column} {data_type}")
        assert position == len(schemas[table, count])
    movie_count = len(read_table_rows(data_dir, "stored_movie_hub"))
    assert sorted(count for _, count in schemas) == [0] * 10 + [movie_count]
    assert all(schema[-4:] == AUDIT_COLUMN_DDL for schema in schemas.values())
    assert schemas["employer_hub", 0][:-4] == ["hk_employer string", "firm string"]
    assert schemas["job_review_lnk", 0][1:-4] == ["hk_employer string", "hk_job string"]
    assert schemas["review_sat", 0][3] == "overall_rating decimal(38,9)"
    assert schemas["movie_sat", 0][-6:-4] == ["box_office bigint", "hdiff string"]


def partition_compaction(rows, data_dir):
    partitions = defaultdict(list)
    for row in read_table_rows(data_dir, "stored_movie_sat"):
        partitions[row["ldts"].date()].append(tuple(row.values()))
    assert [row[:4] for row in rows] == [
        (
            date,
            len(partition_rows),
            len(set(partition_rows)),
            len({row[0] for row in partition_rows}),
        )
        for date, partition_rows in sorted(partitions.items())
    ]
    assert all(
        files_before > files_after == 1 for *_, files_before, files_after in rows
    )


def ingest_time(rows, data_dir):
    assert [row[:3] for row in rows] == sort_nulls_first(
        (row["row_id"], row["person_name"], row["delivered_at"])
        for row in read_table_rows(data_dir, "address_feed")
    )
    timestamps = {row[3] for row in rows}
    assert len(timestamps) == 3
    assert TEST_START_TIME <= min(timestamps) and max(timestamps) <= datetime.now(UTC)


def _try_parse_timestamp(cell: str | None) -> datetime | None:
    match = re.fullmatch(
        r" *(\d{4}(-\d\d(-\d\d( \d\d:\d\d:\d\d(\.\d{1,6})?)?)?)?) *", cell or ""
    )
    try:
        return match and datetime.fromisoformat(
            match[1] + "0000-01-01"[len(match[1]) :]
        ).replace(tzinfo=UTC)
    except ValueError:
        return None


def vault_reopen_load(rows, data_dir):
    runs = defaultdict(dict)
    for row in sorted(
        read_table_rows(data_dir, "address_feed"), key=lambda row: row["row_id"]
    ):
        if (row["person_name"] or "").strip(" ") and (
            load_time := _try_parse_timestamp(row["ldts"])
        ):
            run_start = next(
                (day(n) for n in (11, 21) if row["delivered_at"] < day(n)), day(31)
            )
            runs[int(run_start.timestamp())][md5(row["person_name"]), load_time] = md5(
                str(row["address"])
            )
    expected, histories = [], defaultdict(list)
    for job_id, records in sorted(runs.items()):
        for (key, load_time), hdiff in sorted(records.items()):
            history = histories[key]
            if not history:
                expected.append(("person_hub", key, load_time, None, job_id))
            if history and load_time <= history[-1][0]:
                expected += [("address_late", key, load_time, hdiff, job_id)] * (
                    (load_time, hdiff) not in history
                )
            elif not history or history[-1][1] != hdiff:
                history.append((load_time, hdiff))
                expected.append(("address_sat", key, load_time, hdiff, job_id))
    assert rows == sort_nulls_first(expected)
