"""Profile files before loading them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.functions.sql import literal
from vaultloom.functions.types import is_unparseable
from vaultloom.operators.ranking import first_per_key
from vaultloom.operators.skew import skew_join
from vaultloom.sources.csv_files import cell_at_sql
from vaultloom.storage import materialize

_INFERRED_TYPES = ("INTEGER", "FLOAT", "DATE")
_FILE_COLUMNS_SQL = ("_file_id AS file_id", "_file_path AS file_path")


def count_records(records: DataFrame) -> DataFrame:
    """Count the total ``records`` and the ``malformed_records`` in each file."""
    return (
        records.selectExpr(*_FILE_COLUMNS_SQL, "_is_record", "_malformed")
        .groupBy("file_id", "file_path")
        .agg(
            F.count_if("_is_record").alias("records"),
            F.count_if("_malformed").alias("malformed_records"),
        )
    )


def detect_header_drift(
    headers: DataFrame, expected: Sequence[str], required: Sequence[str]
) -> DataFrame:
    """Report each file's ``missing``, ``unknown`` and ``moved`` columns.

    ``expected`` is the baseline header. Only its ``required`` columns can be reported as missing.
    """
    expected_sql, required_sql = (
        f"array({', '.join(map(literal, names))})" for names in (expected, required)
    )
    return (
        headers.selectExpr(
            *_FILE_COLUMNS_SQL,
            "_header",
            f"explode(array_union(_header, {required_sql})) AS column_name",
        )
        .selectExpr(
            "*",
            "int(nullif(array_position(_header, column_name), 0)) AS header_position",
        )
        .selectExpr(
            "file_id",
            "file_path",
            "column_name",
            f"""CASE WHEN header_position IS NULL THEN 'missing'
                     WHEN NOT array_contains({expected_sql}, column_name) THEN 'unknown'
                     WHEN array_position({expected_sql}, column_name) != header_position THEN 'moved'
                END AS finding""",
            "header_position",
        )
        .where("finding IS NOT NULL")
    )


def infer_types(records: DataFrame) -> DataFrame:
    """Infer the narrowest type that can parse every value, per file and column.

    Malformed records are ignored. An all-null column is inferred as ``STRING``, and only the
    first occurrence of a duplicate column name is used.
    """
    cells = (
        records.where("NOT _malformed")
        # With a non-outer explode, Spark would parse each file again to check for an empty header.
        .selectExpr("*", "posexplode_outer(_header) AS (before, column_name)")
        .where("column_name IS NOT NULL")
        .selectExpr(
            *_FILE_COLUMNS_SQL,
            "column_name",
            "before",
            "_is_record",
            f"{cell_at_sql('before + 1')} AS cell",
        )
    )
    type_branches = (
        f"WHEN NOT any({is_unparseable('cell', t)}) THEN '{t}'" for t in _INFERRED_TYPES
    )
    agg_exprs = [
        f"CASE WHEN count(cell) = 0 THEN 'STRING' {' '.join(type_branches)} ELSE 'STRING' END AS inferred_type",
        "count(cell) AS filled_cells",
        "count_if(_is_record AND cell IS NULL) AS null_cells",
    ]
    group_keys = ["file_id", "file_path", "column_name"]
    inferred_df = cells.groupBy(*group_keys, "before").agg(*map(F.expr, agg_exprs))
    return first_per_key(inferred_df, group_keys, least=["before"]).drop("before")


def find_duplicate_uploads(uploads: DataFrame) -> DataFrame:
    """Map each upload to the earliest upload with identical content and flag duplicates.

    The content is read once; only its hash is shuffled.
    """
    hashed_uploads = materialize(
        uploads.selectExpr("file_id", "modified_at", "md5(file_bytes) AS content_hash")
    )
    earliest_uploads = hashed_uploads.groupBy("content_hash").agg(
        F.expr("min(struct(modified_at, file_id)).file_id AS first_file_id")
    )
    return skew_join(hashed_uploads, earliest_uploads, ["content_hash"]).selectExpr(
        "file_id",
        "content_hash",
        "first_file_id",
        "first_file_id != file_id AS is_repeat",
    )
