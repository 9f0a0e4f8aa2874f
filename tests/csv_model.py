"""Reference parser for CSV uploads, based on Python's built-in ``csv`` module."""

from __future__ import annotations

import csv
import io
import re
from datetime import date
from typing import NamedTuple

_CODECS = {"UTF_8": "utf-8-sig", "ISO_8859_1": "latin-1", "UTF_16": "utf-16"}
csv.field_size_limit(1 << 24)


class ParsedFile(NamedTuple):
    header: list[str]
    records: list[list[str]]

    @property
    def well_formed(self) -> list[list[str]]:
        return [record for record in self.records if len(record) == len(self.header)]

    def cell(self, record: list[str], name: str) -> str | None:
        return (
            (record[self.header.index(name)] or None) if name in self.header else None
        )


def parse_upload(upload: dict) -> ParsedFile:
    try:
        text = upload["file_bytes"].decode(_CODECS[upload["codepage"]])
    except (KeyError, UnicodeError):
        return ParsedFile([], [])
    for _ in range(upload["skip_rows"]):
        text = text.partition(upload["row_sep"])[2]
    reader = csv.reader(io.StringIO(text, newline=""), delimiter=upload["column_sep"])
    header, *records = [row for row in reader if row] or [[]]
    return ParsedFile(header, records)


def is_parseable(cell: str, data_type: str) -> bool:
    if data_type == "INTEGER":
        return (
            bool(re.fullmatch(r" *[+-]?[0-9]+ *", cell))
            and -(2**63) <= int(cell) < 2**63
        )
    if data_type == "DATE":
        try:
            return date.fromisoformat(cell.strip(" ")).isoformat() == cell.strip(" ")
        except ValueError:
            return False
    return data_type == "STRING" or bool(
        re.fullmatch(r" *[+-]?[0-9]+(\.[0-9]+)? *", cell)
    )
