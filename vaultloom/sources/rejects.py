"""Validate source records and split them into accepted records and rejects with a reason code.

=================  ==============================================================
``missing_field``  The header lacks a declared field; the whole file is rejected.
``field_count``    The record has more or fewer fields than its header.
``bad_value``      A value cannot be parsed as its declared type.
``missing_value``  A required value, or the record's own load time, is blank.
=================  ==============================================================
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from vaultloom.functions.sql import literal, quoted
from vaultloom.functions.types import parse
from vaultloom.model import Descriptor, Field
from vaultloom.operators.staging import apply_rules, has_value
from vaultloom.sources.csv_files import read_records, reparse_records
from vaultloom.sources.csv_uniform import read_uniform, is_spark_compatible
from vaultloom.sources.files import list_files

# Store the header and separator so a rejected record can be reparsed without its source file.
REJECT_SCHEMA = StructType(
    [
        Field("file_id", "INTEGER").column,
        *(
            Field(name).column
            for name in (
                "file_path",
                "reason",
                "field_name",
                "cell",
                "record",
                "column_sep",
            )
        ),
        StructField("header", ArrayType(StringType())),
    ]
)
_RAW_RECORD_COLUMNS = ("_record", "_column_sep", "_header")


class RejectedRecordError(ValueError):
    """Raised when a source file or record is invalid and the reject procedure is ``fail``."""


def read_source(
    spark: SparkSession, resources_dir: str, descriptor: Descriptor
) -> DataFrame:
    """Read the files selected by a descriptor and apply :func:`validate_records`."""
    extraction = descriptor.extraction
    if extraction.uniform and is_spark_compatible(extraction.dialect):
        return validate_records(
            read_uniform(spark, resources_dir, extraction, *_columns(descriptor)),
            descriptor,
        )
    return validate_files(list_files(spark, resources_dir, extraction), descriptor)


def validate_files(files_df: DataFrame, descriptor: Descriptor) -> DataFrame:
    """Read each listed file in its own CSV dialect and apply :func:`validate_records`."""
    return validate_records(read_records(files_df, *_columns(descriptor)), descriptor)


def revalidate_rejects(
    rejects_df: DataFrame, descriptor: Descriptor, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Reparse the output of :func:`select_rejects` and validate it against new rules."""
    return validate_records(
        reparse_records(rejects_df, *_columns(descriptor)), descriptor, extra_columns
    )


def validate_records(
    records_df: DataFrame, descriptor: Descriptor, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Clean and cast the declared fields, and record each row's first validation error in ``_fault``.

    The raw text and header are retained only for invalid records, which keeps the result cheap to
    store. ``extra_columns`` are passed through unchanged.
    """
    fields = descriptor.fields
    typed_columns = {
        field.name: f"_typed_{position}" for position, field in enumerate(fields)
    }
    checks = [
        ("_missing IS NOT NULL", _fault("missing_field", "_missing")),
        ("_malformed", _fault("field_count")),
        ("NOT _is_record", "NULL"),
    ]
    for field in fields:
        name = literal(field.name)
        column = quoted(field.name)
        is_required = field in descriptor.required_fields
        if field.type != "STRING" and (
            is_required or not descriptor.extraction.null_unreadable
        ):
            parse_failed = (
                f"{column} IS NOT NULL AND {typed_columns[field.name]} IS NULL"
            )
            checks.append((parse_failed, _fault("bad_value", name, column)))
        if is_required:
            checks.append(
                (f"NOT {has_value(field)}", _fault("missing_value", name, column))
            )
    when_clauses = " ".join(
        f"WHEN {condition} THEN {error}" for condition, error in checks
    )
    return (
        apply_rules(records_df, fields)
        .selectExpr(
            "*",
            *(
                f"{parse(quoted(f.name), f.type)} AS {typed_columns[f.name]}"
                for f in fields
            ),
        )
        .selectExpr("*", f"CASE {when_clauses} END AS _fault")
        .selectExpr(
            "_file_id",
            "_file_path",
            "_is_record",
            "_fault",
            *(
                f"IF(_fault IS NULL, NULL, {name}) AS {name}"
                for name in _RAW_RECORD_COLUMNS
            ),
            *extra_columns,
            *(
                f"{typed_column} AS {quoted(name)}"
                for name, typed_column in typed_columns.items()
            ),
        )
    )


def accepted(validated_df: DataFrame) -> DataFrame:
    """Return the valid records, with ``_file_id`` and the typed fields."""
    accepted_df = validated_df.where("_is_record AND _fault IS NULL")
    return accepted_df.drop("_file_path", "_is_record", "_fault", *_RAW_RECORD_COLUMNS)


def select_rejects(
    validated_df: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per rejected record, and one row with a null ``record`` per rejected file."""
    return validated_df.where("_fault IS NOT NULL").selectExpr(
        "_file_id AS file_id",
        "_file_path AS file_path",
        "_fault.*",
        *(f"{name} AS {name[1:]}" for name in _RAW_RECORD_COLUMNS),
        *extra_columns,
    )


def apply_reject_procedure(validated_df: DataFrame, procedure: str) -> DataFrame | None:
    """Apply a reject procedure: ``quarantine`` returns the rejects, and ``fail`` raises if there are any."""
    if procedure == "fail" and (first_reject := select_rejects(validated_df).first()):
        raise RejectedRecordError(
            f"the source has rejects, such as {first_reject.asDict()}"
        )
    return select_rejects(validated_df) if procedure == "quarantine" else None


def _columns(descriptor: Descriptor) -> tuple[list[str], list[str]]:
    """Return all field names and the names of those that are optional in the header."""
    fields = descriptor.fields
    return [field.name for field in fields], [
        field.name for field in fields if field.optional_column
    ]


def _fault(reason: str, field_name_expr: str = "NULL", cell_expr: str = "NULL") -> str:
    struct_fields = {
        "reason": literal(reason),
        "field_name": field_name_expr,
        "cell": cell_expr,
    }
    return f"struct({', '.join(f'string({value}) AS {name}' for name, value in struct_fields.items())})"
