"""Compare expected schemas with stored tables and publish them for other tools."""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass

from pyspark.sql import SparkSession

from vaultloom.functions.types import SPARK_TYPES
from vaultloom.model import Descriptor, Layout
from vaultloom.storage import join_path, write_text
from vaultloom.warehouse.base import TableStore

logger = logging.getLogger(__name__)


class IncompatibleSchemaError(ValueError):
    """Raised when a stored table's schema is incompatible with its descriptor."""


@dataclass(frozen=True)
class SchemaDiff:
    """Column differences between the expected layout and the stored table."""

    added: tuple[str, ...] = ()
    removed: tuple[str, ...] = ()
    retyped: tuple[str, ...] = ()


def diff_schema(store: TableStore, layout: Layout) -> SchemaDiff:
    """Compare ``layout`` with the stored table, matching columns by name and ignoring case and order."""
    expected = {column.name.lower(): column for column in layout.schema}
    actual = {column.name.lower(): column for column in store.scan(layout).schema}
    if layout.partitioning and layout.partitioning.column not in layout.columns:
        actual.pop(layout.partitioning.column, None)
    return SchemaDiff(
        added=tuple(
            column.name for name, column in expected.items() if name not in actual
        ),
        removed=tuple(
            column.name for name, column in actual.items() if name not in expected
        ),
        retyped=tuple(
            column.name
            for name, column in expected.items()
            if name in actual and actual[name].dataType != column.dataType
        ),
    )


def validate_schema(
    store: TableStore, layout: Layout, *, may_extend: bool
) -> SchemaDiff:
    """Return the schema diff, raising on changes that would lose history. New columns require ``may_extend``."""
    diff = diff_schema(store, layout)
    if diff.removed or diff.retyped or (diff.added and not may_extend):
        raise IncompatibleSchemaError(
            f"{layout.name} does not match its descriptor: {diff}"
        )
    if diff.added:
        logger.warning("%s gains the columns %s", layout.name, ", ".join(diff.added))
    return diff


def publish_schemas(
    spark: SparkSession, descriptor: Descriptor, output_dir: str
) -> dict[str, str]:
    """Write one JSON schema per table to ``output_dir`` and return the file names keyed by table name.

    The files use BigQuery's schema format, which provisioning tools can consume directly.
    """
    type_names = {spark_type: name for name, spark_type in SPARK_TYPES.items()}
    project = descriptor.destination and descriptor.destination.project
    file_names = {}
    for table in descriptor.tables:
        columns = [
            {
                "name": column.name,
                "type": type_names[column.dataType],
                "mode": "NULLABLE",
                "description": column.metadata.get("comment", ""),
            }
            for column in table.layout.schema
        ]
        file_names[table.name] = ".".join(
            filter(None, (project, table.namespace, table.name, "json"))
        )
        write_text(
            spark,
            join_path(output_dir, file_names[table.name]),
            json.dumps(columns, indent=2),
        )
    return file_names
