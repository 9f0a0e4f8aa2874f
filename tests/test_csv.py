"""Tests for landing and reading CSV files. All test data, including the corrupted files, is synthetic."""

import random
from itertools import product
from pathlib import Path

import pytest

from tests.csv_model import parse_upload
from tests.helpers import day, create_arrow_df, sort_nulls_first, rows_of, values_of
from vaultloom.model import Dialect, Extraction
from vaultloom.sources.csv_blocks import find_chunks
from vaultloom.sources.csv_files import read_headers, read_records, well_formed
from vaultloom.sources.csv_uniform import read_uniform
from vaultloom.sources.files import (
    UPLOAD_COLUMN_SEPARATORS,
    UPLOAD_ROW_SEPARATORS,
    list_files,
)
from vaultloom.sources.inspection import count_records, detect_header_drift, infer_types
from vaultloom.sources.landing import export_csv, land_uploads

UPLOAD_SCHEMA = (
    "file_id BIGINT, file_path STRING, file_bytes BINARY,"
    " codepage STRING, column_sep STRING, row_sep STRING, skip_rows INT"
)
CSV_FRAGMENTS = [
    "a",
    "é",
    " ",
    '"',
    '""',
    ",",
    ";",
    "|",
    "\t",
    "\n",
    "\r\n",
    "\r",
    "\n\n",
    "\\",
    "#",
    "NA",
]
ENCODINGS = {
    "UTF_8": [("utf-8", ""), ("utf-8", "\ufeff")],
    "ISO_8859_1": [("latin-1", "")],
    "UTF_16": [("utf-16-le", "\ufeff"), ("utf-16-be", "\ufeff")],
}


def make_upload(
    number: int, content: bytes, path: str = "in/file.csv", **dialect
) -> dict:
    return {
        "file_id": number,
        "file_path": path,
        "file_bytes": content,
        **vars(Dialect()),
        **dialect,
    }


def land_and_list_files(
    spark, landing_dir: Path, uploads: list[dict], extraction=Extraction()
):
    land_uploads(
        create_arrow_df(spark, [upload.values() for upload in uploads], UPLOAD_SCHEMA),
        str(landing_dir),
    )
    return list_files(spark, str(landing_dir), extraction)


def make_edge_case_text(rng: random.Random) -> str:
    return "".join(rng.choices(CSV_FRAGMENTS, k=rng.randrange(5)))


def make_edge_case_upload(
    number: int, codepage: str, column_sep: str, row_sep: str, records: int = 25
) -> dict:
    rng = random.Random(number)

    def format_cell(cell: str) -> str:
        skip_quoting = not set(cell) & set(f'{column_sep}"\r\n') and rng.random() < 0.7
        return cell if skip_quoting else '"' + cell.replace('"', '""') + '"'

    preamble = rng.sample(
        ['"unclosed', "", 'a 7" reel', f"x{column_sep}y"], rng.randrange(4)
    )
    lines = [
        column_sep.join(map(format_cell, rng.sample(["x", "y", "z", "x", 'o"dd\n'], 4)))
    ]
    for _ in range(records):
        field_count = rng.choice([4, 4, 4, 4, 0, 1, 5])
        lines.append(
            column_sep.join(
                format_cell(make_edge_case_text(rng)) for _ in range(field_count)
            )
        )
    codec, bom = rng.choice(ENCODINGS[codepage])
    content = (bom + row_sep.join(preamble + lines) + rng.choice(["", row_sep])).encode(
        codec
    )
    dialect = Dialect(codepage, column_sep, row_sep, len(preamble))
    return make_upload(number, content, f"in [1]/a*b {number}.csv", **vars(dialect))


def assert_matches_python_csv(records, uploads: list[dict]) -> None:
    parsed_files = {upload["file_id"]: parse_upload(upload) for upload in uploads}
    assert rows_of(well_formed(records), "_file_id", "x", "y", "z") == sort_nulls_first(
        (file_id, *(file.cell(record, name) for name in "xyz"))
        for file_id, file in parsed_files.items()
        for record in file.well_formed
    )
    assert rows_of(count_records(records).drop("file_path")) == [
        (file_id, len(file.records), len(file.records) - len(file.well_formed))
        for file_id, file in parsed_files.items()
    ]


def test_read_records_matches_python_csv_for_all_dialects(spark, tmp_path):
    dialects = (
        list(product(ENCODINGS, UPLOAD_COLUMN_SEPARATORS, UPLOAD_ROW_SEPARATORS)) * 4
    )
    uploads = [
        make_edge_case_upload(file_id, *dialect)
        for file_id, dialect in enumerate(dialects)
    ]
    uploads += [
        make_upload(101, b"x,y\n"),
        make_upload(102, b"only a preamble", skip_rows=2),
        make_upload(103, b"x,y\n\xff,1\n"),
        make_upload(104, "x\n1".encode("utf-16") + b"\x00", codepage="UTF_16"),
        make_upload(105, "x\n".encode("utf-16") + b"\x00\xd8", codepage="UTF_16"),
        make_upload(106, b"x,y\n1,2\n", codepage="EBCDIC"),
        make_upload(107, "x\n🙂上".encode("utf-16"), codepage="UTF_16"),
        make_upload(108, b'x,y\n"' + b'long ""cell"",\n' * 30_000 + b'",1\n'),
        make_upload(109, b'x,y\n7" reel,1\n2,3\n'),
        make_upload(
            110, b"x,y\n" + (b"a file that outweighs the others" * 20 + b",1\n") * 2_000
        ),
    ]
    uploads += [
        make_upload(200 + n, b"", **vars(Dialect(*dialect)))
        for n, dialect in enumerate(dialects)
    ]
    assert_matches_python_csv(
        read_records(land_and_list_files(spark, tmp_path, uploads), "xyz"), uploads
    )


def test_large_files_are_read_in_blocks(spark, tmp_path):
    uploads = [
        make_edge_case_upload(1, "UTF_8", ",", "\n", records=400),
        make_edge_case_upload(2, "ISO_8859_1", "|", "\r\n", records=400),
        make_edge_case_upload(3, "UTF_16", ";", "\n"),
        make_upload(4, b"x,y\n" + b"1,2\n" * 400 + b"\xff,1\n"),
        make_upload(
            5, b'\xef\xbb\xbfx,y\n7" reel,1\n' + b'2,"' + b"many lines\n" * 300 + b'"\n'
        ),
        make_upload(6, b"\n" * 300),
        make_upload(7, b"x\nsmall"),
    ]
    records_df = read_records(
        land_and_list_files(spark, tmp_path, uploads),
        "xyz",
        large_file_bytes=100,
        block_bytes=700,
    )
    assert_matches_python_csv(records_df, uploads)


def test_malformed_input_parses_identically_across_block_sizes(spark, tmp_path):
    rng, uploads = random.Random(3), []
    for file_id in range(150):
        codepage = rng.choice(list(ENCODINGS))
        dialect = Dialect(
            codepage, ",", rng.choice(UPLOAD_ROW_SEPARATORS), rng.choice([0, 0, 1, 12])
        )
        # In UTF-16, the last fragment contains the bytes of a line feed across a character boundary.
        fragments = [
            "a",
            "é",
            ",",
            dialect.row_sep,
            '"',
            "\r",
            "\n",
            "\u0a41\u0100\u0a41",
        ]
        text = "".join(
            rng.choices(
                fragments,
                [9, 1, 4, 4, rng.choice([0.1, 1, 5]), 1, 1, 1],
                k=rng.randrange(200),
            )
        )
        codec, bom = rng.choice(ENCODINGS[codepage])
        content = (bom + text).encode(codec, "replace") + rng.choice(
            [b""] * 9 + [b"\xff"]
        )
        uploads.append(make_upload(file_id, content, **vars(dialect)))
    files_df = land_and_list_files(
        spark, tmp_path, [*uploads, make_upload(150, b"x:y\n1:2\n", column_sep=":")]
    )
    columns = ("_file_id", "string(_header)", "_record", "string(_cells)")
    expected = rows_of(read_records(files_df), *columns)
    assert len(expected) > 1_000
    for block_bytes in (5, 40):
        assert (
            rows_of(
                read_records(files_df, large_file_bytes=0, block_bytes=block_bytes),
                *columns,
            )
            == expected
        )
    headers = [row[:2] for row in expected if row[2] is None]
    for large_file_bytes in (0, 1 << 20):
        assert (
            rows_of(
                read_headers(files_df, large_file_bytes=large_file_bytes), *columns[:2]
            )
            == headers
        )


@pytest.mark.parametrize("cell", ['Vinyl 12"', '"never closed', 'two""quotes'])
def test_stray_quote_does_not_drop_records_or_reduce_parallelism(spark, tmp_path, cell):
    files_df = land_and_list_files(
        spark,
        tmp_path,
        [make_upload(1, f"x,y\n{cell},0\n".encode() + b"plain,1\n" * 999)],
    )
    records_df = well_formed(
        read_records(files_df, "x", large_file_bytes=0, block_bytes=500)
    )
    assert values_of(records_df, "x") == sorted([cell, *["plain"] * 999])
    assert max(values_of(find_chunks(files_df, 8_000, 500), "end - start")) < 520


@pytest.mark.parametrize(
    "dialect",
    [
        Dialect("CP037", "||", "\n\n", 2),
        Dialect("SHIFT_JIS", "?", "|"),
        Dialect("UTF_32", "ab", "ba"),
        Dialect("UTF_8", "→", "\\"),
    ],
    ids=str,
)
def test_export_round_trips_with_custom_dialect(spark, tmp_path, dialect):
    rng = random.Random(6)
    rows = [
        (
            make_edge_case_text(rng),
            make_edge_case_text(rng) + rng.choice(["", "ポ", "b"]),
        )
        for _ in range(200)
    ]
    export_csv(
        create_arrow_df(spark, rows, "x STRING, y STRING"), str(tmp_path), dialect
    )
    files_df = list_files(spark, str(tmp_path), Extraction(dialect=dialect))
    codec = dialect.codepage
    expected = sort_nulls_first(
        tuple(cell.encode(codec, "replace").decode(codec) or None for cell in row)
        for row in rows
    )
    for large_file_bytes in (0, 1 << 20):
        records_df = read_records(
            files_df, "xy", large_file_bytes=large_file_bytes, block_bytes=50
        )
        assert rows_of(well_formed(records_df), "x", "y") == expected


def test_unsupported_dialects_and_utf_16_without_bom(spark, tmp_path):
    uploads = [
        make_upload(1, b"x:y\n1:2\n", column_sep=":"),
        make_upload(2, b"x\r1\r", row_sep="\r"),
        make_upload(3, b"x\n1\n", skip_rows=-1),
        make_upload(4, b"(\nx\n1\n", row_sep="(", skip_rows=1),
        make_upload(5, b"x\n1\n", column_sep=""),
        make_upload(6, "x\n1".encode("utf-16-le"), codepage="UTF_16"),
        make_upload(7, "x\n1".encode("utf-16-be"), codepage="UTF_16"),
    ]
    counts_df = count_records(
        read_records(land_and_list_files(spark, tmp_path, uploads))
    )
    assert rows_of(counts_df, "file_id", "records") == [
        (n, int(n > 5)) for n in range(1, 8)
    ]


def test_upload_paths_stay_inside_landing_dir_and_round_trip(spark, tmp_path):
    paths = [
        "../out.csv",
        "/a//b",
        "_hidden/.x",
        "a b+c%20:d!@1.gz",
        "",
        "ü" * 300,
        "k=v/f",
        "a",
        "a/b",
    ]
    uploads = [
        make_upload(file_id, b"x", path) for file_id, path in enumerate([*paths, "a"])
    ]
    landing_dir = tmp_path / "landing zone+ü"
    land_and_list_files(spark, landing_dir, uploads)
    files_df = land_and_list_files(spark, landing_dir, uploads)
    assert rows_of(files_df, "file_id", "file_path", "content") == [
        (upload["file_id"], upload["file_path"], b"x") for upload in uploads
    ]
    assert list(tmp_path.iterdir()) == [landing_dir]


def test_unselected_files_are_never_opened(spark, tmp_path):
    paths = [
        "in/m_1.csv",
        "in/M_2.csv",
        "in/m_3.csv.bak",
        "in/m_/4.csv",
        "old/m_5.csv",
        "in/m_6xcsv",
    ]
    uploads = [
        make_upload(file_id, b"x\n1", path) for file_id, path in enumerate(paths)
    ]
    files_df = land_and_list_files(
        spark, tmp_path, uploads, Extraction("in/", "m_*.csv")
    )
    for path in tmp_path.rglob("*@*"):
        if "@0@" not in path.name:
            path.unlink()
    assert rows_of(count_records(read_records(files_df))) == [(0, "in/m_1.csv", 1, 0)]


def test_plain_files_use_descriptor_dialect(spark, tmp_path):
    (tmp_path / "a+b 100%.csv").write_bytes(
        "title\r\nx;y\r\nKöln;2\r\n".encode("latin-1")
    )
    extraction = Extraction(
        pattern="a?b*", dialect=Dialect("ISO_8859_1", ";", "\r\n", 1)
    )
    records_df = well_formed(
        read_records(list_files(spark, str(tmp_path), extraction), ["x"])
    )
    actual = rows_of(records_df, "_file_id", "_file_path", "x")
    assert actual == [(None, "a+b 100%.csv", "Köln")]


def test_export_round_trips_through_uniform_reader(spark, tmp_path):
    rng = random.Random(5)
    texts = [make_edge_case_text(rng) for _ in range(3_000)] + [
        None,
        "\ufeff",
        "\x00",
        "x" * 100_000,
    ]
    rows = [(text, rng.choice(texts), day(1.5)) for text in texts]
    export_csv(
        create_arrow_df(spark, rows, "a STRING, b STRING, at TIMESTAMP"), str(tmp_path)
    )
    records_df = read_uniform(
        spark, str(tmp_path), Extraction(uniform=True), ["a", "b", "at"]
    )
    assert rows_of(records_df, "a", "b", "at", "_malformed") == sort_nulls_first(
        (a or None, b or None, "2024-01-01 12:00:00.000000", False) for a, b, _ in rows
    )


@pytest.mark.parametrize("multiline", [True, False])
def test_uniform_reader_flags_wrong_field_counts(spark, tmp_path, multiline):
    (tmp_path / "a.csv").write_bytes(b"x;y\r\n1;2\r\n3\r\n4;5;6\r\n")
    dialect = Dialect(column_sep=";", row_sep="\r\n")
    extraction = Extraction(uniform=True, multiline=multiline, dialect=dialect)
    records_df = read_uniform(spark, str(tmp_path), extraction, ["x", "y"])
    assert rows_of(records_df, "x", "y", "_malformed") == [
        ("1", "2", False),
        ("3", None, True),
        ("4", "5", True),
    ]


def test_uniform_reader_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1,2\n")
    (tmp_path / "b.csv").write_text("y,x\n1,2\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_uniform(spark, str(tmp_path), Extraction(uniform=True), ["x"]).collect()


def test_header_drift_uses_first_position_of_duplicate_column(spark, tmp_path):
    uploads = [
        make_upload(1, b"a,b,c\n"),
        make_upload(2, b"b,b,new,c\n"),
        make_upload(3, b""),
    ]
    drift_df = detect_header_drift(
        read_headers(land_and_list_files(spark, tmp_path, uploads)), "abc", "ab"
    )
    assert rows_of(drift_df.drop("file_path")) == [
        (2, "a", "missing", None),
        (2, "b", "moved", 1),
        (2, "c", "moved", 4),
        (2, "new", "unknown", 3),
        (3, "a", "missing", None),
        (3, "b", "missing", None),
    ]


def test_single_nonconforming_value_widens_inferred_type(spark, tmp_path):
    content = b"i,f,d,s,e\n1,1,2024-02-29,2024-02-29,\n,2.5,,2023-02-29,\nmalformed\n"
    types_df = infer_types(
        read_records(
            land_and_list_files(
                spark, tmp_path, [make_upload(1, content), make_upload(2, b"h")]
            )
        )
    )
    assert rows_of(types_df.drop("file_path")) == [
        (1, "d", "DATE", 1, 1),
        (1, "e", "STRING", 0, 2),
        (1, "f", "FLOAT", 2, 0),
        (1, "i", "INTEGER", 1, 1),
        (1, "s", "STRING", 2, 0),
        (2, "h", "STRING", 0, 0),
    ]


def test_empty_directory_has_no_records(spark, tmp_path):
    assert values_of(read_records(list_files(spark, str(tmp_path))), "_record") == []
