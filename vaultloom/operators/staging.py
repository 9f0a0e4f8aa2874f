"""Stage a source: clean and cast its fields, then add hash keys and audit columns.

Every step is a narrow transformation, so staging never shuffles.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, TimestampType

from vaultloom.functions.hashing import add_hashes, to_hash_input
from vaultloom.functions.sql import (
    literal,
    is_in,
    quoted,
    require_columns,
    with_columns,
)
from vaultloom.functions.text import is_filled
from vaultloom.functions.types import SPARK_TYPES, convert
from vaultloom.model import AuditColumns, Descriptor, Field, Rules, Run, Table

# Temporary column that keeps the descriptor's sequence field on target rows for tie-breaking.
SEQUENCE_COLUMN = "_sequence"


def stage(source_df: DataFrame, descriptor: Descriptor, run: Run) -> DataFrame:
    """Build one wide row per valid source row, with all columns that the descriptor's tables need.

    Undeclared columns pass through. A declared field missing from the source raises an error.
    """
    extraction = descriptor.extraction
    typed_df = cast_fields(apply_rules(source_df, descriptor.fields), descriptor.fields)
    if required_fields := descriptor.required_fields:
        typed_df = typed_df.where(" AND ".join(map(has_value, required_fields)))
    if extraction.sequence_field:
        typed_df = typed_df.selectExpr(
            "*", f"{quoted(extraction.sequence_field)} AS {SEQUENCE_COLUMN}"
        )
    hashed_df = add_hash_keys(typed_df, descriptor.tables)
    return add_audit_columns(
        hashed_df,
        descriptor.audit,
        descriptor.record_source,
        run,
        extraction.load_time_field,
    )


def cast_shared_fields(source_df: DataFrame, descriptor: Descriptor) -> DataFrame:
    """Clean and cast the fields that every table uses, such as the load time; :func:`stage` does the rest.

    Caching the source after this step avoids parsing these fields again for each table.
    """
    shared_names = {
        descriptor.extraction.sequence_field,
        *(field.name for field in descriptor.required_fields),
    }
    fields = [
        field
        for field in descriptor.fields
        if field.name in shared_names and field.type != "STRING"
    ]
    return cast_fields(apply_rules(source_df, fields), fields)


def apply_rules(rows: DataFrame, fields: Iterable[Field]) -> DataFrame:
    """Apply each field's hard rules. Non-string columns are treated as already cleaned."""
    fields_with_rules = [field for field in fields if field.rules != Rules()]
    if not fields_with_rules:
        return rows
    string_columns = {
        column.name for column in rows.schema if column.dataType == StringType()
    }
    exprs = {
        f.name: _clean_cell_sql(quoted(f.name), f.rules)
        for f in fields_with_rules
        if f.name in string_columns
    }
    return with_columns(rows, exprs)


def cast_fields(
    rows: DataFrame, fields: Sequence[Field], count_unreadable: str | None = None
) -> DataFrame:
    """Cast ``fields`` to their declared types, replacing unparseable values with null.

    If set, ``count_unreadable`` names an added column that counts the failed casts in each row.
    """
    require_columns(rows, (field.name for field in fields))
    schema = rows.schema
    cast_exprs = {
        field.name: convert(quoted(field.name), schema[field.name].dataType, field.type)
        for field in fields
        if schema[field.name].dataType != SPARK_TYPES[field.type]
    }
    if count_unreadable is None:
        return with_columns(rows, cast_exprs)
    non_null_count_sql = (
        " + ".join(f"int({quoted(name)} IS NOT NULL)" for name in cast_exprs) or "0"
    )
    typed_df = with_columns(rows, {**cast_exprs, count_unreadable: non_null_count_sql})
    return with_columns(
        typed_df,
        {count_unreadable: f"{quoted(count_unreadable)} - ({non_null_count_sql})"},
    )


def add_hash_keys(rows: DataFrame, tables: Iterable[Table]) -> DataFrame:
    """Add the hash key columns for each table and its parents.

    Hash keys are derived only from business keys, never from other hashes, so no join is needed.
    """
    tables_and_parents = [
        target for table in tables for target in (table, *table.parents)
    ]
    return add_hashes(
        rows, {table.key: table.business_key for table in tables_and_parents}
    )


def add_audit_columns(
    rows: DataFrame,
    audit: AuditColumns,
    record_source: str,
    run: Run,
    load_time_column: str | None = None,
) -> DataFrame:
    """Add the four audit columns with their configured types, replacing any with the same names.

    The load time comes from ``load_time_column`` if given, and otherwise from the run.
    """
    load_time_sql = (
        quoted(load_time_column) if load_time_column else literal(run.load_time)
    )
    if audit.load_time.type == "STRING":
        load_time_sql = to_hash_input(load_time_sql, TimestampType())
    audit_values = {
        audit.load_time: (load_time_sql, "TIMESTAMP"),
        audit.record_source: (literal(record_source), "STRING"),
        audit.deleted: (literal(False), "BOOL"),
        audit.job_id: (literal(run.job_id), "INTEGER"),
    }
    cast_exprs = {
        column.name: convert(value_sql, SPARK_TYPES[source_type], column.type)
        for column, (value_sql, source_type) in audit_values.items()
    }
    return with_columns(rows, cast_exprs)


def explode_lists(
    rows: DataFrame,
    list_columns: Mapping[str, str],
    entry_column: str,
    label_column: str,
    separator: str = ",",
) -> DataFrame:
    """Explode delimited string columns into one row per entry.

    ``list_columns`` maps each column to its value in ``label_column``. Entries are trimmed and
    deduplicated within each list, and empty entries are dropped.
    """
    stack_args = ", ".join(
        f"{literal(label)}, {quoted(column)}" for column, label in list_columns.items()
    )
    delimiter_regex = literal(rf" *\Q{separator}\E *")
    entries_sql = f"array_distinct(split(trim(_list), {delimiter_regex}))"
    return (
        rows.selectExpr(
            "*",
            f"stack({len(list_columns)}, {stack_args}) AS ({quoted(label_column)}, _list)",
        )
        .selectExpr("*", f"explode({entries_sql}) AS {quoted(entry_column)}")
        .where(f"{quoted(entry_column)} != ''")
        .drop("_list", *list_columns)
    )


def has_value(field: Field) -> str:
    """Return a SQL predicate that is true when the field is neither null nor blank."""
    column = quoted(field.name)
    return is_filled(column) if field.type == "STRING" else f"({column} IS NOT NULL)"


def _clean_cell_sql(value_sql: str, rules: Rules) -> str:
    if rules.trim:
        value_sql = f"trim({value_sql})"
    if rules.upper:
        value_sql = f"upper({value_sql})"
    return f"IF({is_in(value_sql, rules.null_markers)}, NULL, {value_sql})"
