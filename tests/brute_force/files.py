"""Check the movie file ingestion jobs against Python's built-in CSV reader."""

import re
from collections import Counter, defaultdict
from collections.abc import Callable
from typing import NamedTuple

from tests.csv_model import ParsedFile, is_parseable, parse_upload
from tests.helpers import RUN, sort_nulls_first, md5, read_table_rows
from vaultloom.jobs.common import model

DECLARED_TYPES = {field.name: field.type for field in model("movies").fields}
COLUMNS = [*DECLARED_TYPES, "casts", "directors", "writers"]
ATTRIBUTES = [
    "movie_rank",
    "movie_year",
    "rating",
    "run_time",
    "tagline",
    "budget",
    "box_office",
]
AUDIT_VALUES = (RUN.load_time, "movies", False, RUN.job_id)


class Upload(NamedTuple):
    id: int
    row: dict
    file: ParsedFile

    @property
    def is_plain(self) -> bool:
        return [self.row[n] for n in ("codepage", "column_sep", "row_sep")] == [
            "UTF_8",
            ",",
            "\n",
        ]

    @property
    def is_selected(self) -> bool:
        return bool(re.fullmatch(r"input/movies_[^/]*\.csv", self.row["file_path"]))

    @property
    def missing(self) -> list[str]:
        return [name for name in DECLARED_TYPES if name not in self.file.header]

    @property
    def accepted(self) -> list[dict]:
        valid_records = (
            [] if self.missing else [r for r in self.file.records if not self.fault(r)]
        )
        return [
            {name: self.file.cell(record, name) for name in DECLARED_TYPES}
            for record in valid_records
        ]

    def fault(self, record: list[str]) -> tuple | None:
        if len(record) != len(self.file.header):
            return "field_count", None, None
        cells = ((name, self.file.cell(record, name)) for name in DECLARED_TYPES)
        invalid_cells = [
            (name, cell)
            for name, cell in cells
            if cell and not is_parseable(cell, DECLARED_TYPES[name])
        ]
        return ("bad_value", *invalid_cells[0]) if invalid_cells else None


def read_uploads(data_dir: str) -> list[Upload]:
    rows = read_table_rows(data_dir, "movie_files")
    return [Upload(row["file_id"], row, parse_upload(row)) for row in rows]


def expected_scan_rows(
    data_dir: str, predicate: Callable[[Upload], bool]
) -> list[tuple]:
    return sort_nulls_first(
        (upload.id, *(upload.file.cell(record, name) for name in COLUMNS))
        for upload in filter(predicate, read_uploads(data_dir))
        for record in upload.file.well_formed
    )


def build_expected_vault(uploads: list[Upload]) -> dict[tuple[str, str], str]:
    """Return the maximum detail value for each (table, hash key) pair."""
    converters = {"INTEGER": int, "FLOAT": float, "STRING": str}
    candidates = []
    for record in (record for upload in uploads for record in upload.accepted):
        name, genre, cert = (
            record[field] if (record[field] or "").strip(" ") else None
            for field in ("movie_name", "genre", "certificate")
        )
        for hub, value in {"movie": name, "genre": genre, "cert": cert}.items():
            if value:
                candidates.append((f"{hub}_hub", md5(value), value))
            if value and name and hub != "movie":
                parent_keys = f"{md5(name)}|{md5(value)}"
                candidates.append(
                    (f"movie_{hub}_link", md5(f"{name}|{value}"), parent_keys)
                )
        if name:
            values = (
                record[field] and converters[DECLARED_TYPES[field]](record[field])
                for field in ATTRIBUTES
            )
            candidates.append(("movie_sat", md5(name), md5("|".join(map(str, values)))))
    return {(table, key): detail for table, key, detail in sorted(candidates)}


def csv_scan(rows, data_dir):
    assert rows == expected_scan_rows(
        data_dir, lambda upload: upload.is_plain and not upload.row["skip_rows"]
    )


def csv_dialect(rows, data_dir):
    assert rows == expected_scan_rows(data_dir, lambda upload: not upload.is_plain)


def csv_skip_rows(rows, data_dir):
    assert rows == expected_scan_rows(
        data_dir, lambda upload: upload.row["skip_rows"] > 0
    )


def movie_vault_load(rows, data_dir):
    vault = build_expected_vault(read_uploads(data_dir))
    assert rows == sorted(
        (*key, detail, *AUDIT_VALUES) for key, detail in vault.items()
    )


def csv_scan_pattern(rows, data_dir):
    assert rows == sorted(
        (
            file_id,
            row["file_path"],
            len(file.records),
            len(file.records) - len(file.well_formed),
        )
        for file_id, row, file in (
            upload for upload in read_uploads(data_dir) if upload.is_selected
        )
    )


def reject_rows(rows, data_dir):
    expected = []
    for upload in read_uploads(data_dir):
        errors = filter(None, map(upload.fault, upload.file.records))
        errors = (
            [("missing_field", upload.missing[0], None)] if upload.missing else errors
        )
        expected += [(upload.id, *error) for error in errors]
    assert rows == sort_nulls_first(expected)


def header_drift_check(rows, data_dir):
    expected = []
    for upload in read_uploads(data_dir):
        expected += [(upload.id, name, "missing", None) for name in upload.missing]
        for name in set(upload.file.header):
            position = upload.file.header.index(name)
            if COLUMNS[position : position + 1] != [name]:
                drift_type = "moved" if name in COLUMNS else "unknown"
                expected.append((upload.id, name, drift_type, position + 1))
    assert rows == sort_nulls_first(expected)


def infer_column_types(rows, data_dir):
    expected = []
    for file_id, _, file in read_uploads(data_dir):
        for name in set(file.header):
            cells = list(
                filter(None, (file.cell(record, name) for record in file.well_formed))
            )
            valid_types = [
                t
                for t in ("INTEGER", "FLOAT", "DATE", "STRING")
                if all(is_parseable(c, t) for c in cells)
            ]
            inferred_type = valid_types[0] if cells else "STRING"
            expected.append(
                (
                    file_id,
                    name,
                    inferred_type,
                    len(cells),
                    len(file.well_formed) - len(cells),
                )
            )
    assert rows == sorted(expected)


def movie_hub_preview(rows, data_dir):
    files_with_key = [
        upload.file
        for upload in read_uploads(data_dir)
        if "movie_name" in upload.file.header
    ]
    names = [
        file.cell(record, "movie_name")
        for file in files_with_key
        for record in file.well_formed
    ]
    assert rows == sort_nulls_first((md5(str(n)), n, *AUDIT_VALUES) for n in names)


def cloud_warehouse_load(rows, data_dir):
    selected = [upload for upload in read_uploads(data_dir) if upload.is_selected]
    counts = Counter(table for table, _ in build_expected_vault(selected))
    assert rows == [
        (name, f"example-project.movies.{name}.json", count, count)
        for name, count in sorted(counts.items())
    ]


def stream_file_intake(rows, data_dir):
    assert rows == sorted(
        (
            upload.id,
            "refused" if upload.missing else "staged",
            len(upload.accepted),
            len(upload.file.records) - len(upload.accepted),
        )
        for upload in read_uploads(data_dir)
    )


def reject_replay(rows, data_dir):
    converters = {"INTEGER": int, "FLOAT": float, "STRING": str}
    expected = []
    for upload in read_uploads(data_dir):
        for record in (
            upload.file.well_formed if set(upload.missing) <= {"certificate"} else []
        ):
            cells = [
                (upload.file.cell(record, name), dtype)
                for name, dtype in DECLARED_TYPES.items()
            ]
            cells = [
                (
                    None if dtype != "STRING" and cell in ("unknown", "n/a") else cell,
                    dtype,
                )
                for cell, dtype in cells
            ]
            reason = ("missing_field",) if upload.missing else upload.fault(record)
            if reason and all(
                is_parseable(cell, dtype) for cell, dtype in cells if cell
            ):
                expected.append(
                    (
                        upload.id,
                        reason[0],
                        *(cell and converters[dtype](cell) for cell, dtype in cells),
                    )
                )
    assert rows == sort_nulls_first(expected)


def csv_large_file_scan(rows, data_dir):
    contents = defaultdict(bytes)
    for chunk in sorted(
        read_table_rows(data_dir, "movie_export"), key=lambda chunk: chunk["piece_id"]
    ):
        contents[chunk["file_id"]] += chunk["piece_bytes"]
    dialect = {"codepage": "UTF_8", "column_sep": ",", "row_sep": "\n", "skip_rows": 0}
    files = {
        file_id: parse_upload({"file_bytes": content, **dialect})
        for file_id, content in contents.items()
    }
    assert rows == sort_nulls_first(
        (file_id, *(file.cell(record, name) for name in ["chart_date", *COLUMNS]))
        for file_id, file in files.items()
        for record in file.well_formed
    )


def csv_any_codepage(rows, data_dir):
    assert rows == sort_nulls_first(
        (
            codec,
            row["row_id"],
            *(
                (row[name] or "").encode(codec, "replace").decode(codec) or None
                for name in COLUMNS
            ),
        )
        for row in read_table_rows(data_dir, "movie_feed")
        for codec in ("ASCII", "WINDOWS_1252", "ISO_8859_5", "UTF_16LE")
    )
