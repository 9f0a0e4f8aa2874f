"""Write incoming data to a landing folder.

Each upload is written under its original path, with its ID and dialect appended to the file name,
as in ``input/movies.csv@17@UTF_8@x2c@x0a@0``. This prevents collisions between uploads of the same
path and lets readers get a file's dialect from the listing alone, without joining a manifest.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import asdict
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import TimestampType

from vaultloom.functions.hashing import to_hash_input
from vaultloom.functions.sql import literal, quoted, with_columns
from vaultloom.model import Dialect
from vaultloom.sources.csv_grammar import escaped
from vaultloom.sources.task_files import resolve_uri, whole_file
from vaultloom.storage import absolute_uri, unique_name

_TAG_PARTS = ("file_id", "codepage", "column_sep", "row_sep", "skip_rows")
_TAG_PATTERN = literal(r"@(-?\d+)@([\w-]+)@(x[0-9a-f]*)@(x[0-9a-f]*)@(-?\d+)\z")
_MAX_NAME_LENGTH = 150

# Multiline CSV files are not splittable across tasks, so limit the size of exported files.
_RECORDS_PER_FILE = 200_000


def land_uploads(uploads: DataFrame, folder: str) -> None:
    """Write each row's ``file_bytes`` to ``folder``, under its ``file_path`` and upload tag.

    Files are written on the executors. A file gets its final name only once it is complete, and
    that name depends only on the row, so task retries are idempotent.
    """
    uri = absolute_uri(uploads.sparkSession, folder)

    def encode_empty_line(upload: dict) -> bytes:
        """Return an empty line as a placeholder for an empty upload, since Spark skips zero-byte files."""
        return (upload["row_sep"] or "\n").encode(
            "utf-16" if upload["codepage"] == "UTF_16" else "utf-8"
        )

    def write_partition(rows: Iterator[dict]) -> None:
        file_system, root = resolve_uri(uri)
        for upload in rows:
            with whole_file(
                file_system, f"{root}/{_build_landing_path(upload)}"
            ) as stream:
                stream.write(upload["file_bytes"] or encode_empty_line(upload))

    _write_partitions(
        uploads.select("file_path", "file_bytes", *_TAG_PARTS), write_partition
    )


def assemble_uploads(
    parts: DataFrame, folder: str, file_path: str, dialect: Dialect = Dialect()
) -> None:
    """Concatenate the ``piece_bytes`` of each ``file_id`` in ``piece_id`` order and land them as one upload.

    Each file's parts are streamed through a single writer, so they need not all fit in memory.
    """
    uri = absolute_uri(parts.sparkSession, folder)
    dialect_options = asdict(dialect)

    def write_partition(rows: Iterator[dict]) -> None:
        file_system, root = resolve_uri(uri)
        for file_id, file_parts in groupby(rows, itemgetter("file_id")):
            path = _build_landing_path(
                {"file_id": file_id, "file_path": file_path, **dialect_options}
            )
            with whole_file(file_system, f"{root}/{path}") as stream:
                stream.writelines(part["piece_bytes"] for part in file_parts)

    sorted_parts = parts.repartition("file_id").sortWithinPartitions(
        "file_id", "piece_id"
    )
    _write_partitions(sorted_parts.select("file_id", "piece_bytes"), write_partition)


def tag_part_sql(landed_path: str, part: str) -> str:
    """Build SQL that extracts one part of a file's upload tag as a string, or null if the file is untagged."""
    value_sql = f"nullif(regexp_extract({landed_path}, {_TAG_PATTERN}, {_TAG_PARTS.index(part) + 1}), '')"
    return (
        f"string(unhex(substr({value_sql}, 2)))" if part.endswith("_sep") else value_sql
    )


def original_path_sql(landed_path: str) -> str:
    """Build SQL that recovers a file's original upload path. Untagged paths are returned unchanged."""
    encoded_path_sql = f"regexp_replace(regexp_replace({landed_path}, {_TAG_PATTERN}, ''), '[+]/|!', '')"
    return f"IF({landed_path} RLIKE {_TAG_PATTERN}, try_url_decode({encoded_path_sql}), {landed_path})"


def export_csv(rows: DataFrame, folder: str, dialect: Dialect = Dialect()) -> None:
    """Append ``rows`` to ``folder`` as CSV files, each with a header.

    Characters that the codepage cannot encode are replaced with a question mark.
    """
    timestamp_exprs = {
        field.name: to_hash_input(quoted(field.name), field.dataType)
        for field in rows.schema
        if field.dataType == TimestampType()
    }
    rows = with_columns(rows, timestamp_exprs)
    if dialect != Dialect():
        _export_in_dialect(rows, folder, **asdict(dialect))
        return
    writer = rows.write.option("maxRecordsPerFile", _RECORDS_PER_FILE)
    writer.csv(
        folder,
        mode="append",
        header=True,
        quoteAll=True,
        escape='"',
        emptyValue="",
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def _export_in_dialect(
    rows: DataFrame,
    folder: str,
    codepage: str,
    column_sep: str,
    row_sep: str,
    skip_rows: int,
) -> None:
    """Write CSV in a custom dialect, since Spark's writer supports few codepages and only short row separators."""
    uri = absolute_uri(rows.sparkSession, folder)
    file_prefix = unique_name("part")
    # Extra quoting cases: non-ASCII characters may be replaced with "?", and readers would skip an empty line.
    non_ascii_pattern = r"\P{ASCII}" if "?" in column_sep + row_sep else ""
    needs_quotes = literal(
        rf'["\r\n{escaped(column_sep + row_sep)}{non_ascii_pattern}]'
        + r"|\A\z" * (len(rows.columns) == 1)
    )

    def build_line_sql(cells: Iterable[str]) -> str:
        values = (f"coalesce(string({cell}), '')" for cell in cells)
        quoted_values = (
            f"""IF({v} RLIKE {needs_quotes}, '"' || replace({v}, '"', '""') || '"', {v})"""
            for v in values
        )
        return f"concat_ws({literal(column_sep)}, {', '.join(quoted_values)}) || {literal(row_sep)} AS line"

    header = (
        row_sep * skip_rows
        + rows.sparkSession.sql(f"SELECT {build_line_sql(map(literal, rows.columns))}")
        .first()
        .line
    )

    def write_partition(lines: Iterator[dict]) -> None:
        file_system, root = resolve_uri(uri)
        with whole_file(
            file_system, f"{root}/{file_prefix}_{TaskContext.get().partitionId()}.csv"
        ) as stream:
            stream.writelines(
                codecs.iterencode(
                    chain([header], map(itemgetter("line"), lines)), codepage, "replace"
                )
            )

    _write_partitions(
        rows.selectExpr(build_line_sql(map(quoted, rows.columns))), write_partition
    )


def _build_landing_path(upload: dict) -> str:
    def sanitize_segment(segment: str) -> str:
        """Escape a path segment to prevent hidden files, overlong names and path traversal."""
        encoded = quote(segment, safe="")
        chunks = [
            encoded[i : i + _MAX_NAME_LENGTH]
            for i in range(0, len(encoded) or 1, _MAX_NAME_LENGTH)
        ]
        return "+/".join(
            "!" + chunk if chunk[:1] in "._" else chunk for chunk in chunks
        )

    codepage = re.sub(r"\W", "-", upload["codepage"], flags=re.ASCII) or "-"
    separators = "".join(
        f"@x{upload[sep].encode().hex()}" for sep in ("column_sep", "row_sep")
    )
    tag = f"@{upload['file_id']}@{codepage}{separators}@{upload['skip_rows']}"
    return "/".join(map(sanitize_segment, upload["file_path"].split("/"))) + tag


def _write_partitions(
    rows: DataFrame, write_partition: Callable[[Iterator[dict]], None]
) -> None:
    """Call ``write_partition`` on each partition's rows, holding one Arrow batch in memory at a time."""

    def consume_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        write_partition(row for batch in batches for row in batch.to_pylist())
        yield from ()

    rows.mapInArrow(consume_batches, "nothing INT").write.format("noop").mode(
        "append"
    ).save()
