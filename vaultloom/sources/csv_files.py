"""Read CSV files with different headers and dialects in a single scan.

Spark's CSV reader applies one dialect and one column order to all files and cannot skip a
preamble, so it would need a scan per file. This module parses records and cells with built-in
expressions that take the dialect from each file's row. Double quotes enclose cells containing
separators, line breaks or doubled quotes. Backslashes are literal, empty lines are skipped,
and empty cells are null. A file that cannot be decoded has no header and no records.

Record metadata columns start with an underscore; field names never do.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.functions.sql import literal, quoted
from vaultloom.sources.csv_blocks import BLOCK_BYTES, find_chunks, read_chunks
from vaultloom.sources.csv_grammar import cell_pattern, escaped, record_pattern
from vaultloom.sources.encodings import decode
from vaultloom.sources.files import LARGE_FILE_BYTES

_TINY_FILE_BYTES = 1 << 20
_BYTES_PER_TASK = 64 << 20
_MIN_SHUFFLE_BYTES = 16 << 20
_FILE_COLUMNS = ("file_id", "file_path", "column_sep")


def read_records(
    files: DataFrame,
    names: Sequence[str] = (),
    optional: Collection[str] = (),
    *,
    large_file_bytes: int = LARGE_FILE_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Parse the files returned by :func:`~vaultloom.sources.files.list_files` into records.

    Each of ``names`` becomes a string column, matched by exact header name and null if absent
    from the header. These metadata columns come first:

    * ``_file_id``, ``_file_path``, ``_column_sep``, ``_header`` and ``_missing``, the first of
      ``names`` that is neither in the header nor ``optional``.
    * ``_is_record``. Every file also yields one placeholder row where this is false, so that an
      empty or rejected file can be reported without a join.
    * ``_record`` (the raw text), ``_cells`` and ``_malformed``, which is true if the record's
      field count differs from the header's.

    Files larger than ``large_file_bytes`` are split into record-aligned chunks of up to about ``block_bytes``
    and read in parallel. Chunks and whole files use the same expressions, so neither size affects the result.
    """
    stats = _FileListingStats(files, large_file_bytes, block_bytes)
    pattern = stats.by_dialect(
        lambda sep, row_sep: rf"({record_pattern(sep, row_sep)})(?:{escaped(row_sep)}|\z)"
    )

    def extract_records(text_df: DataFrame) -> DataFrame:
        lines_sql = f"array_remove(regexp_extract_all(text, {pattern}, 1), '') AS lines"
        return (
            text_df.selectExpr(*_FILE_COLUMNS, "is_first", "header_text", lines_sql)
            .withColumn(
                "header_text", F.expr("IF(is_first, get(lines, 0), header_text)")
            )
            .transform(_with_header, stats.column_seps)
            .transform(_with_positions, names, optional)
            .selectExpr(
                "* EXCEPT (lines)", "posexplode_outer(lines) AS (line_no, line)"
            )
            .where("is_first OR line IS NOT NULL")
            .selectExpr(
                "* EXCEPT (line_no, line)",
                "IF(is_first AND line_no = 0, NULL, line) AS record",
            )
        )

    records = extract_records(
        stats.small_texts().selectExpr(
            "*", "TRUE AS is_first", "string(NULL) AS header_text"
        )
    )
    if stats.longest_small > max(_TINY_FILE_BYTES, stats.small_bytes / stats.cores):
        # One file exceeds the average bytes per core, so repartition to avoid skew in parsing and casting.
        records = records.repartition(stats.cores)
    if stats.large_bytes:
        records = records.unionByName(
            extract_records(read_chunks(stats.chunks(), stats.large_bytes))
        )
    return _with_cells(records, names, stats.column_seps)


def read_headers(
    files: DataFrame, *, large_file_bytes: int = LARGE_FILE_BYTES
) -> DataFrame:
    """Return each file's ``_file_id``, ``_file_path`` and ``_header`` without extracting its records."""
    stats = _FileListingStats(files, large_file_bytes, BLOCK_BYTES)
    pattern = stats.by_dialect(
        lambda sep, row_sep: f"(?:{escaped(row_sep)})*+({record_pattern(sep, row_sep)})"
    )
    headers = stats.small_texts().selectExpr(
        *_FILE_COLUMNS, f"nullif(regexp_extract(text, {pattern}), '') AS header_text"
    )
    if stats.large_bytes:
        headers = headers.union(
            stats.chunks().where("is_first").select(headers.columns)
        )
    parsed_headers = _with_header(headers, stats.column_seps)
    return parsed_headers.selectExpr(
        "file_id AS _file_id", "file_path AS _file_path", "header AS _header"
    )


def reparse_records(
    records: DataFrame, names: Sequence[str], optional: Collection[str] = ()
) -> DataFrame:
    """Parse records stored with their ``header`` and ``column_sep``, as :func:`read_records` does.

    Columns whose names begin with an underscore pass through.
    """
    column_seps = [
        sep for (sep,) in records.select("column_sep").dropna().distinct().collect()
    ]
    return _with_cells(_with_positions(records, names, optional), names, column_seps)


def well_formed(records: DataFrame) -> DataFrame:
    """Keep the records whose field count matches their header."""
    return records.where("_is_record AND NOT _malformed")


def cell_at_sql(position: str) -> str:
    """Build SQL for the cell value at a 1-based position. Position 0 yields null."""
    return f"nullif(get(_cells, int({position}) - 1), '')"


class _FileListingStats:
    """Size and dialect statistics for a file listing, which has at most a few dozen dialects."""

    def __init__(
        self, files: DataFrame, large_file_bytes: int, block_bytes: int
    ) -> None:
        self.cores = files.sparkSession.sparkContext.defaultParallelism
        self._files = files
        self._is_small = f"size <= {large_file_bytes}"
        groups = (
            files.coalesce(self.cores)
            .groupBy(
                "codepage",
                "column_sep",
                "row_sep",
                F.expr(f"{self._is_small} AS small"),
            )
            .agg(
                F.count("*").alias("files"),
                F.sum("size").alias("bytes"),
                F.max("size").alias("longest"),
            )
            .collect()
        )
        small_groups = [group for group in groups if group.small]
        large_groups = [group for group in groups if not group.small]
        self.small_bytes = sum(group.bytes for group in small_groups)
        self.longest_small = max((group.longest for group in small_groups), default=0)
        self.large_bytes = sum(group.bytes for group in large_groups if group.codepage)
        self._has_unreadable_large = not all(group.codepage for group in large_groups)
        self._small_files = sum(group.files for group in small_groups)
        self._codepages = {group.codepage for group in small_groups if group.codepage}
        self._separators = sorted(
            {(group.column_sep, group.row_sep) for group in groups if group.codepage}
        )
        self.column_seps = sorted({sep for sep, _ in self._separators})
        self._block_bytes = block_bytes

    def by_dialect(self, build_pattern: Callable[[str, str], str]) -> str:
        """Build a SQL CASE expression that selects the regex for each row's separators."""
        return _case_sql(
            (
                f"column_sep = {literal(sep)} AND row_sep = {literal(row_sep)}",
                build_pattern(sep, row_sep),
            )
            for sep, row_sep in self._separators
        )

    def small_texts(self) -> DataFrame:
        """Return the unchunked files with their decoded ``text``, excluding the preamble."""
        files = self._files.where(self._is_small)
        has_tiny_files = 0 < self.small_bytes < self._small_files * _TINY_FILE_BYTES
        num_partitions = max(self.cores, self.small_bytes // _BYTES_PER_TASK)
        # Spark estimates the cost of opening a file in megabytes, which creates too many tasks for tiny files.
        files = files.coalesce(num_partitions) if has_tiny_files else files
        text_df = files.withColumn(
            "text", decode("content", "codepage", self._codepages)
        ).drop("content")
        if has_tiny_files and self.small_bytes > _MIN_SHUFFLE_BYTES:
            # Spark also sorts files by size, which skews the first partition with all the larger files.
            text_df = text_df.repartition(num_partitions, "location")
        if self._has_unreadable_large:
            unreadable_files = self._files.where(
                f"NOT ({self._is_small}) AND codepage IS NULL"
            ).drop("content")
            text_df = text_df.unionByName(unreadable_files, allowMissingColumns=True)
        lines_sql = f"split(text, {self.by_dialect(lambda _, row_sep: escaped(row_sep))}, skip_rows + 1)"
        body_sql = f"CASE WHEN skip_rows = 0 THEN text WHEN skip_rows <= size THEN get({lines_sql}, skip_rows) END"
        return text_df.withColumn("text", F.expr(body_sql))

    def chunks(self) -> DataFrame:
        """Return the chunks of the large files that have a valid dialect."""
        large_files = self._files.where(
            f"NOT ({self._is_small}) AND codepage IS NOT NULL"
        )
        return find_chunks(large_files, self.large_bytes, self._block_bytes)


def _with_header(files: DataFrame, column_seps: Iterable[str]) -> DataFrame:
    header_sql = _cells("header_text", column_seps)
    return files.selectExpr(
        "* EXCEPT (header_text)", f"coalesce({header_sql}, array()) AS header"
    )


def _with_positions(
    files: DataFrame, names: Sequence[str], optional: Collection[str]
) -> DataFrame:
    """Derive the field count, column positions and first missing required column from ``header``, once per file."""
    requested_sql, required_sql = (
        f"CAST(array({', '.join(map(literal, columns))}) AS ARRAY<STRING>)"
        for columns in (names, [name for name in names if name not in optional])
    )
    return files.selectExpr(
        "*",
        "size(header) AS width",
        f"transform({requested_sql}, name -> array_position(header, name)) AS positions",
        f"get(array_except({required_sql}, header), 0) AS missing",
    )


def _with_cells(
    records: DataFrame, names: Sequence[str], column_seps: Iterable[str]
) -> DataFrame:
    # Using a generator (explode) ensures the cells are parsed once, however many filters reference them.
    return records.selectExpr(
        "*", f"explode(array({_cells('record', column_seps)})) AS _cells"
    ).selectExpr(
        *(name for name in records.columns if name.startswith("_")),
        *(
            f"{name} AS _{name}"
            for name in (*_FILE_COLUMNS, "header", "missing", "record")
        ),
        "record IS NOT NULL AS _is_record",
        "_cells",
        "record IS NOT NULL AND size(_cells) != width AS _malformed",
        *(
            f"{cell_at_sql(f'positions[{i}]')} AS {quoted(name)}"
            for i, name in enumerate(names)
        ),
    )


def _cells(record_col: str, column_seps: Iterable[str]) -> str:
    """Build SQL that splits a record into cells. Unquoting them in one transform keeps the generated code small."""
    pattern = _case_sql(
        (f"column_sep = {literal(sep)}", cell_pattern(sep)) for sep in column_seps
    )
    is_quoted = """startswith(cell, '"') AND endswith(cell, '"') AND cell != '"' """
    # Slice bytes to avoid a character-by-character scan.
    unquoted_sql = """replace(string(substr(binary(cell), 2, octet_length(cell) - 2)), '""', '"')"""
    cells_sql = f"regexp_extract_all(column_sep || {record_col}, {pattern}, 1)"
    return f"transform({cells_sql}, cell -> IF({is_quoted}, {unquoted_sql}, cell))"


def _case_sql(cases: Iterable[tuple[str, str]]) -> str:
    branches = " ".join(
        f"WHEN {condition} THEN {literal(value)}" for condition, value in cases
    )
    return f"CASE {branches} END" if branches else "string(NULL)"
