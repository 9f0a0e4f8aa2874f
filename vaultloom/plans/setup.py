"""Create the tables required by a model and describe existing tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from vaultloom.execution import run_in_parallel, union_all
from vaultloom.functions.sql import literal
from vaultloom.model import Layout, Table
from vaultloom.warehouse import TableStore
from vaultloom.warehouse.schemas import validate_schema


def create_missing_tables(
    store: TableStore, layouts: Sequence[Layout], *, extend: bool = False
) -> list[Layout]:
    """Create missing namespaces and tables, and return the layouts of the created tables.

    The schema of every existing table is validated against its layout before anything is changed.
    With ``extend``, missing columns are added; any other schema mismatch raises an error.
    """
    existing_layouts = [layout for layout in layouts if store.exists(layout)]
    schema_changes = [
        validate_schema(store, layout, may_extend=extend) for layout in existing_layouts
    ]
    for layout, change in zip(existing_layouts, schema_changes):
        if change.added:
            store.add_columns(layout, [layout.schema[name] for name in change.added])
    return [
        layout
        for layout in layouts
        if layout not in existing_layouts and store.create(layout)
    ]


def copy_tables(
    source: TableStore, target: TableStore, tables: Iterable[Table]
) -> None:
    """Copy the tables that are missing or empty in ``target``, skipping the rest."""
    layouts_to_copy = [
        table.layout for table in tables if not target.may_hold_rows(table.layout)
    ]
    create_missing_tables(target, layouts_to_copy)
    run_in_parallel(
        target.spark,
        lambda layout: target.append(layout, source.read(layout)),
        layouts_to_copy,
    )


def describe_tables(store: TableStore, tables: Iterable[Table]) -> DataFrame:
    """Return one row per column in each table's stored schema, with the table's row count."""

    def describe_table(table: Table) -> DataFrame:
        df = store.scan(table.layout).drop(table.layout.partitioning.column)
        columns_sql = ", ".join(
            f"({literal(name)}, {position}, {literal(data_type)})"
            for position, (name, data_type) in enumerate(df.dtypes, start=1)
        )
        return df.selectExpr("count(*) AS row_count").selectExpr(
            f"{literal(table.name)} AS table_name",
            f"inline(array({columns_sql})) AS (column_name, column_position, data_type)",
            "row_count",
        )

    return union_all(map(describe_table, tables))
