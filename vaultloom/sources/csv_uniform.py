"""Read CSV files that share a header and dialect with Spark's built-in reader."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from vaultloom.functions.sql import literal, quoted, require_columns
from vaultloom.model import DescriptorError, Dialect, Extraction
from vaultloom.sources.files import UNLIMITED_FILE_AGE_OPTIONS
from vaultloom.storage import join_path


def is_spark_compatible(dialect: Dialect) -> bool:
    """Return whether Spark's built-in CSV reader supports the dialect."""
    return dialect.codepage in (
        "UTF_8",
        "ISO_8859_1",
        "UTF_16",
    ) and dialect.row_sep in ("\n", "\r\n")


def read_uniform(
    spark: SparkSession,
    resources: str,
    extraction: Extraction,
    names: Sequence[str],
    optional: Sequence[str] = (),
) -> DataFrame:
    """Read the columns ``names`` as strings, in the schema that ``validate_records`` expects.

    The header is inferred from one file. The read fails if another file has a different header,
    or if a column is missing and not ``optional``.
    """
    folder = join_path(resources, extraction.folder)
    options = _options(extraction)
    sample = spark.read.options(**options).csv(folder)
    require_columns(sample, (name for name in names if name not in optional))
    reader = spark.read.options(**options).schema(
        _text_schema([*sample.columns, "_record"])
    )
    # Spark keeps the raw text of malformed records only, so rebuild the others from their cells.
    cells_sql = ", ".join(_quote_cell_sql(quoted(name)) for name in sample.columns)
    return reader.csv(folder, columnNameOfCorruptRecord="_record").selectExpr(
        "CAST(NULL AS BIGINT) AS _file_id",
        "_metadata.file_path AS _file_path",
        f"{literal(extraction.dialect.column_sep)} AS _column_sep",
        f"array({', '.join(map(literal, sample.columns))}) AS _header",
        "CAST(NULL AS STRING) AS _missing",
        "TRUE AS _is_record",
        f"coalesce(_record, concat_ws({literal(extraction.dialect.column_sep)}, {cells_sql})) AS _record",
        "_record IS NOT NULL AS _malformed",
        *(
            (
                quoted(name)
                if name in sample.columns
                else f"string(NULL) AS {quoted(name)}"
            )
            for name in names
        ),
    )


def read_uniform_stream(
    spark: SparkSession, resources: str, extraction: Extraction, header: Sequence[str]
) -> DataFrame:
    """Stream records from incoming files as string columns named by ``header``.

    A malformed record or header mismatch fails the stream. To quarantine those instead, use
    :class:`vaultloom.streaming.intake.FileIngestion`.
    """
    reader = spark.readStream.options(
        **_options(extraction), **UNLIMITED_FILE_AGE_OPTIONS
    ).schema(_text_schema(header))
    return reader.csv(join_path(resources, extraction.folder), mode="FAILFAST")


def _quote_cell_sql(cell: str) -> str:
    return f"""coalesce('"' || replace({cell}, '"', '""') || '"', '')"""


def _text_schema(names: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


def _options(extraction: Extraction) -> dict[str, str | bool]:
    dialect = extraction.dialect
    if not is_spark_compatible(dialect):
        raise DescriptorError(f"Spark's own CSV reader cannot read {dialect}")
    options = {
        "pathGlobFilter": extraction.pattern.replace("**", "*"),
        "encoding": dialect.codepage.replace("_", "-"),
        "sep": dialect.column_sep,
        "header": True,
        "enforceSchema": False,
        "escape": '"',
        "multiLine": extraction.multiline or dialect.codepage == "UTF_16",
        # Column pruning would hide field count mismatches.
        "columnPruning": False,
    }
    # Spark detects CRLF automatically; setting LF explicitly preserves a CR inside a cell.
    return {**options, "lineSep": "\n"} if dialect.row_sep == "\n" else options
