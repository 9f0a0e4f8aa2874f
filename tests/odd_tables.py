"""Generate small synthetic input tables in which nearly every row is an edge case.

Values are sampled from short lists to produce key collisions, timestamp ties and duplicate rows.
"""

from __future__ import annotations

import csv
import io
import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.brute_force.files import COLUMNS
from tests.helpers import RUN, day, md5

NAMES = ["hot"] * 8 + [
    None,
    "",
    "  ",
    "\t",
    "None",
    "a|b",
    "a",
    " A",
    "b|c",
    "c",
    "Straße",
    "007",
]
TEXTS = [None, "", "None", "x", "x", "x", 'a "b",\r\nc\\', " é🙂 "]
NUMBERS = [None, "4", "4", "4", " 04", "4.0", "-0.00005", "3,5", "", "1" * 22]
LISTS = [None, "", "hot", "hot", "a, hot ,,a", "a|b,c", " , "]
DATES = [
    None,
    "2024-01-20",
    " 2024-02-29",
    "2023-02-30",
    "0001-01-01",
    "0000-01-01",
    "",
]
TIMES = [None, "2024", "2024-01", "1969-12-31 23:59:59.5", "0001", "9999-12-31", "soon"]
TIMES += [
    f"2024-01-{day_of_month:02}{time_suffix}"
    for day_of_month in (1, 10, 16)
    for time_suffix in ("", " 00:00:00.000001  ")
]
ARRIVAL_TIMES = [day(day_number) for day_number in (1, 1.0001, 10, 16, 16.5, 21)] + [
    day(16) - timedelta(microseconds=1)
]
LOAD_TIMES = [day(day_number) for day_number in (-23, -19, -7 + 2 / 24, -6, 0.5, 10)]
KEYS = [md5(str(name)) for name in NAMES]

_VALUES_BY_COLUMN = {
    "delivered_at": ARRIVAL_TIMES,
    "date_review": DATES,
    "recommend": ["yes", "no", "Yes", None],
    "run_time": ["1h 5m", "2h", "55m", "1h5m", "12345m", "2h\n", None],
    "hdiff": [md5("one"), md5("two")],
    "rsrc": ["movies", "backfill"],
    "meta_is_deleted": [False, True],
    "meta_job_instance_id": [1, 2, 3, RUN.job_id],
    "o_orderstatus": ["F", "O", None],
    **dict.fromkeys(["casts", "directors", "writers"], LISTS),
    **dict.fromkeys(
        ["test_field", "firm", "job_title", "job_location", "person_name"], NAMES
    ),
    **dict.fromkeys(["movie_name", "genre", "certificate"], NAMES),
}
_VALUES_BY_TYPE = {
    pa.int32(): [None, 1, 2],
    pa.int64(): [None, -1, 4, 4],
    pa.float64(): [None, 4.0, 4.0, 1e-5, 2e23, 2.5e7],
    pa.timestamp("us"): [
        None,
        *(timestamp.replace(tzinfo=None) for timestamp in ARRIVAL_TIMES),
    ],
    pa.timestamp("us", "UTC"): LOAD_TIMES,
}
_NUMERIC_TEXT_COLUMNS = {
    "movie_rank",
    "rating",
    "budget",
    "box_office",
    "overall_rating",
}
_VARIED_TEXT_COLUMNS = {
    "tagline",
    "address",
    "pros",
    "event_type",
    "text",
    "o_orderpriority",
}
_DIALECTS = [("UTF_8", ",", "\n")] * 3 + [
    ("ISO_8859_1", ";", "\r\n"),
    ("UTF_16", "\t", "\n"),
]
_ROW_COUNTS = {
    "review_feed": 3_600,
    "address_feed": 300,
    "movie_feed": 150,
    "stored_movie_sat": 120,
    "stored_movie_genre_link": 40,
    "stored_movie_cert_link": 40,
    "stored_movie_hub": 14,
    "stored_genre_hub": 14,
    "stored_cert_hub": 14,
    "erasure_requests": 30,
    "events": 80,
    "lineitem": 80,
    "orders": 40,
    "documents": 20,
}


def write_edge_case_tables(output_dir: Path, schema_dir: str, seed: int = 1) -> None:
    """Write edge-case Parquet tables to ``output_dir`` using the schemas of the tables in ``schema_dir``."""
    rng = random.Random(seed)
    for table_name, row_count in _ROW_COUNTS.items():
        schema = pq.read_schema(
            Path(schema_dir, f"{table_name}.parquet")
        ).remove_metadata()
        rows = [
            {field.name: rng.choice(_get_candidate_values(field)) for field in schema}
            for _ in range(row_count)
        ]
        for row_index, row in enumerate(rows):
            if not table_name.startswith("stored"):
                row[schema.names[0]] = (
                    row_index // 8
                    if table_name in ("events", "lineitem")
                    else row_index
                )
            if (
                table_name == "review_feed"
                and row["delivered_at"] == day(21)
                and row_index % 2
            ):
                row["date_review"] = "2024-03-01"
            if table_name == "review_feed" and row["overall_rating"] == "-0.00005":
                row["recommend"] = "no"
        if table_name not in ("movie_feed", "erasure_requests", "orders", "documents"):
            rows += rows[::5]
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{table_name}.parquet"
        )
    uploads = _generate_uploads(rng)
    for table_name, rows in {
        "movie_files": uploads,
        "movie_export": _generate_export_chunks(uploads, rng),
    }.items():
        schema = pq.read_schema(
            Path(schema_dir, f"{table_name}.parquet")
        ).remove_metadata()
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{table_name}.parquet"
        )


def _generate_export_chunks(uploads: list[dict], rng: random.Random) -> list[dict]:
    """Split UTF-8 uploads with no skipped rows into shuffled byte chunks, ignoring record boundaries."""
    chunks = [
        {
            "file_id": upload["file_id"],
            "piece_bytes": upload["file_bytes"][start : start + 37],
        }
        for upload in uploads
        if upload["codepage"] == "UTF_8" and not upload["skip_rows"]
        for start in range(0, len(upload["file_bytes"]) + 1, 37)
    ]
    return rng.sample(
        [{"piece_id": chunk_id, **chunk} for chunk_id, chunk in enumerate(chunks)],
        len(chunks),
    )


def _generate_uploads(rng: random.Random) -> list[dict]:
    """Generate movie CSV uploads with schema drift and malformed records, plus a few non-CSV files."""
    headers = [COLUMNS] * 3 + [
        COLUMNS[::-1],
        COLUMNS[1:],
        ["rating", "studio", *COLUMNS[:10]],
    ]
    paths = ["input/movies_1.csv"] * 4 + [
        "input/movies_/1.csv",
        "../movies_1.csv",
        "input/_x.csv",
    ]
    uploads = []
    for file_index in range(40):
        encoding, delimiter, line_terminator = rng.choice(_DIALECTS)
        header = rng.choice(headers)
        skip_rows = rng.choice([0, 0, 2])
        buffer = io.StringIO()
        buffer.write(f'"7 inch{line_terminator}{line_terminator}' if skip_rows else "")
        writer = csv.writer(
            buffer,
            delimiter=delimiter,
            lineterminator=line_terminator,
            quoting=csv.QUOTE_ALL,
        )
        writer.writerow(header)
        for _ in range(rng.choice([0, 3, 40])):
            values = [
                rng.choice(_get_candidate_values(pa.field(name, pa.string())))
                for name in header
            ]
            writer.writerow(values[: rng.choice([None] * 9 + [-1])])
        content = buffer.getvalue().encode(encoding, errors="replace")
        uploads.append(
            {
                "file_id": file_index - 5,
                "file_path": rng.choice(paths),
                "modified_at": rng.choice(ARRIVAL_TIMES),
                "codepage": encoding,
                "column_sep": delimiter,
                "row_sep": line_terminator,
                "skip_rows": skip_rows,
                "file_bytes": {0: b"", 1: b"", 2: b"\xff"}.get(file_index, content),
            }
        )
    return uploads


def _get_candidate_values(field: pa.Field) -> list:
    if field.name in _VALUES_BY_COLUMN:
        return _VALUES_BY_COLUMN[field.name]
    if field.type in _VALUES_BY_TYPE:
        return _VALUES_BY_TYPE[field.type]
    if field.name.startswith(("hk_", "lk_")):
        return KEYS
    if field.name in _NUMERIC_TEXT_COLUMNS:
        return NUMBERS
    if field.name == "ldts":
        return TIMES
    return TEXTS if field.name in _VARIED_TEXT_COLUMNS else ["4"]
