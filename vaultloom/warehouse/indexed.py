"""Per-table key indexes that let frequent small loads avoid scanning the vault."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from vaultloom.execution import cached
from vaultloom.model import Layout, Table
from vaultloom.operators.history import get_state_columns, versions
from vaultloom.operators.ranking import first_per_key
from vaultloom.warehouse.base import TableStore
from vaultloom.warehouse.catalog import Warehouse
from vaultloom.warehouse.keyed import SHARD_ROWS, KeyedTable

# A satellite index has one row per version, plus a copy of the latest version with this column set to null.
_VERSION_COLUMN = "version_time"
# Up to this ratio of index rows to incoming rows, a full index scan is cheaper than a key lookup.
_ROWS_PER_LOOKUP = 8


class IndexedWarehouse(TableStore):
    """A warehouse that serves load-time lookups on ``tables`` from their key indexes.

    Each index is a :class:`KeyedTable` containing the keys and, for satellites, the state of each version.
    It records the table version it reflects. On a version mismatch (a new index, an interrupted load
    or a write by another job), the index is rebuilt in a single scan.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        tables: Iterable[Table],
        shard_rows: int = SHARD_ROWS,
    ) -> None:
        self.spark = warehouse.spark
        self._warehouse = warehouse
        self._indexes = {
            (t.namespace, t.name): (t, get_key_index(warehouse, t, shard_rows))
            for t in tables
        }

    def exists(self, layout: Layout) -> bool:
        return self._warehouse.exists(layout)

    def scan(self, layout: Layout) -> DataFrame:
        return self._warehouse.scan(layout)

    def create(self, layout: Layout) -> bool:
        return self._warehouse.create(layout)

    def add_columns(self, layout: Layout, columns: Sequence[StructField]) -> None:
        self._warehouse.add_columns(layout, columns)

    def drop(self, layout: Layout) -> None:
        self._warehouse.drop(layout)

    def may_hold_rows(self, layout: Layout) -> bool:
        index = self._current_index(layout)
        return not index.is_empty if index else self._warehouse.may_hold_rows(layout)

    def known(
        self,
        table: Table,
        keys: DataFrame,
        *,
        few: bool,
        history: bool = False,
        size: int = 0,
    ) -> DataFrame:
        if not (index := self._current_index(table.layout)):
            return super().known(table, keys, few=few, history=history)
        # Superseded entries are older versions of their keys, so including them does not change the latest.
        use_full_scan = not history and index.size <= _ROWS_PER_LOOKUP * size
        df = index.read_runs() if use_full_scan else index.rows_of(keys)
        return (
            df.where(F.isnull(_VERSION_COLUMN) != history).drop(_VERSION_COLUMN)
            if table.is_satellite
            else df
        )

    def append(
        self, layout: Layout, rows: DataFrame, *, arranged: bool = False
    ) -> None:
        """Append rows to a table and its index. Each row must be a new key or a newer version of a stored key."""
        if not (index := self._current_index(layout)):
            self._warehouse.append(layout, rows, arranged=arranged)
            return
        table, _ = self._indexes[layout.namespace, layout.name]
        with nullcontext() if rows.is_cached else cached(rows):
            self._warehouse.append(layout, rows, arranged=arranged)
            index_df = rows.select(_get_indexed_columns(table))
            max_rows = rows.count() * (2 if table.is_satellite else 1)
            index.upsert(
                _add_latest_entries(index_df, table),
                self._warehouse.edition(layout),
                max_rows,
            )

    def _current_index(self, layout: Layout) -> KeyedTable | None:
        """Return the table's index, if any, rebuilding it when stale. Requires a journal to detect changes."""
        table, index = self._indexes.get((layout.namespace, layout.name), (None, None))
        if (
            not index
            or not self.exists(layout)
            or not (table_version := self._warehouse.edition(layout))
        ):
            return None
        if index.note != table_version:
            df = self._warehouse.read(table.layout)
            df = (
                versions(df, table).rows()
                if table.is_satellite
                else df.select(table.key).distinct()
            )
            index.reset(
                _add_latest_entries(df.select(_get_indexed_columns(table)), table),
                table_version,
            )
        return index


def get_key_index(
    warehouse: Warehouse, table: Table, shard_rows: int = SHARD_ROWS
) -> KeyedTable:
    """Return the table's key index, which may be stale."""
    secondary_keys = [_VERSION_COLUMN] if table.is_satellite else []
    columns = [table.layout.schema[name] for name in _get_indexed_columns(table)]
    schema = StructType(
        [*columns, *(StructField(name, TimestampType()) for name in secondary_keys)]
    )
    return KeyedTable(
        warehouse,
        table.namespace,
        f"{table.name}__index",
        schema,
        table.key,
        secondary_keys,
        shard_rows,
    )


def _get_indexed_columns(table: Table) -> list[str]:
    if not table.is_satellite:
        return [table.key]
    return [
        table.key,
        table.load_time,
        *get_state_columns(table),
        table.audit.job_id.name,
    ]


def _add_latest_entries(df: DataFrame, table: Table) -> DataFrame:
    if not table.is_satellite:
        return df
    latest_df = first_per_key(df, [table.key], greatest=[table.load_time])
    return df.withColumn(_VERSION_COLUMN, F.col(table.load_time)).unionByName(
        latest_df, allowMissingColumns=True
    )
