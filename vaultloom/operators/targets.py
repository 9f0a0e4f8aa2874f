"""Project staged data onto the schema of a hub, link or satellite."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from vaultloom.functions.hashing import add_hashes
from vaultloom.functions.sql import literal, quoted
from vaultloom.functions.text import is_filled
from vaultloom.model import Table
from vaultloom.operators.staging import SEQUENCE_COLUMN

# A custom transformation: a SQL query that references its input as {rows}, or a DataFrame function.
TargetStep = str | Callable[[DataFrame], DataFrame]


def is_valid(rows: DataFrame, table: Table) -> str:
    """Build a SQL predicate requiring a non-blank key field for each hub that ``table`` depends on."""
    schema = rows.schema

    def not_blank_sql(name: str) -> str:
        is_string = schema[name].dataType == StringType()
        return is_filled(quoted(name)) if is_string else f"{quoted(name)} IS NOT NULL"

    return " AND ".join(
        f"({' OR '.join(map(not_blank_sql, hub.key_fields))})" for hub in table.hubs
    )


def valid_rows(staged: DataFrame, table: Table) -> DataFrame:
    """Filter to rows that have the business keys required by ``table``."""
    return staged.where(is_valid(staged, table))


def explode_valid_targets(rows: DataFrame, tables: Iterable[Table]) -> DataFrame:
    """Explode each row into one row per table it is valid for, identified by ``table_name``."""
    name_exprs = ", ".join(
        f"IF({is_valid(rows, t)}, {literal(t.name)}, NULL)" for t in tables
    )
    exploded_df = rows.selectExpr(f"explode(array({name_exprs})) AS table_name", "*")
    return exploded_df.where("table_name IS NOT NULL")


def target_rows(staged: DataFrame, table: Table, keep: Iterable[str] = ()) -> DataFrame:
    """Project each staged row onto the columns of ``table``, followed by the ``keep`` columns.

    A satellite's hash diff covers only its attributes, so identical attribute values produce
    the same hash diff in every load.
    """
    if table.is_satellite:
        staged = with_hash_diff(staged, table)
    return staged.selectExpr(*map(quoted, [*table.layout.columns, *keep]))


def candidate_rows(staged: DataFrame, table: Table) -> DataFrame:
    """Return the valid rows for ``table``, including the tiebreak sequence column if present."""
    extra_columns = [SEQUENCE_COLUMN] if SEQUENCE_COLUMN in staged.columns else []
    return target_rows(valid_rows(staged, table), table, extra_columns)


def with_hash_diff(rows: DataFrame, satellite: Table) -> DataFrame:
    """Add the hash diff of the satellite's attributes, or of the empty string if it has none."""
    if not satellite.attributes:
        return rows.selectExpr("*", f"md5('') AS {quoted(satellite.hash_diff)}")
    return add_hashes(rows, {satellite.hash_diff: satellite.attributes})


def apply_step(rows: DataFrame, step: TargetStep) -> DataFrame:
    """Apply a custom transformation to a target table's rows."""
    if isinstance(step, str):
        # Only {rows} is a placeholder; escape all other braces, such as those in a regex.
        template = (
            step.replace("{", "{{").replace("}", "}}").replace("{{rows}}", "{rows}")
        )
        return rows.sparkSession.sql(template, rows=rows)
    return rows.transform(step)
