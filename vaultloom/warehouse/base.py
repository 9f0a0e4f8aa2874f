"""The table storage interface that loads depend on."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from vaultloom.functions.sql import literal, quoted
from vaultloom.functions.times import utc_day
from vaultloom.model import Layout, Table


class MissingTableError(LookupError):
    """Raised when reading from or appending to a table that does not exist."""


class UnknownStateError(PermissionError):
    """Raised when a table's active files cannot be determined, so none can safely be replaced or removed."""


class TableStore(ABC):
    """Base class for a collection of tables. Unsupported write operations raise ``PermissionError``."""

    spark: SparkSession

    @abstractmethod
    def exists(self, layout: Layout) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def scan(self, layout: Layout) -> DataFrame:
        """Read the table with its stored schema, including any partition column."""

    def may_hold_rows(self, layout: Layout) -> bool:
        """Return False if the table is known to be empty without running a Spark job."""
        return self.exists(layout)

    def read(self, layout: Layout) -> DataFrame:
        """Read the table, selecting the columns of ``layout`` in order."""
        return self.scan(layout).selectExpr(*map(quoted, layout.columns))

    def known(
        self,
        table: Table,
        keys: DataFrame,
        *,
        few: bool,
        history: bool = False,
        size: int = 0,
    ) -> DataFrame:
        """Look up which ``keys`` exist and, for a satellite, their latest states. The result may be a superset.

        With ``history``, include the states of all their versions. Set ``few`` if the keys have been counted and
        are small enough to broadcast, so the stored rows are filtered without a shuffle. ``size`` is the
        approximate row count of ``keys``, if known.
        """
        df = self.read(table.layout)
        return (
            df.join(F.broadcast(keys.select(table.key)), table.key, "left_semi")
            if few
            else df
        )

    def read_loaded_between(
        self, table: Table, since: datetime, until: datetime
    ) -> DataFrame:
        """Read rows loaded from ``since`` (inclusive) to ``until`` (exclusive), pruning other daily partitions."""
        return self._read_loaded(
            table, {">=": since, "<=": until - timedelta(microseconds=1)}
        )

    def read_loaded_until(self, table: Table, as_of: datetime) -> DataFrame:
        """Read rows loaded at or before ``as_of``, pruning later daily partitions."""
        return self._read_loaded(table, {"<=": as_of})

    def create(self, layout: Layout) -> bool:
        """Create the table if it does not exist, and return whether it was created."""
        raise self._refusal("create", layout)

    def append(
        self, layout: Layout, rows: DataFrame, *, arranged: bool = False
    ) -> None:
        """Append rows to an existing table, matching columns by name.

        If ``arranged`` is set, the rows are written with their current partitioning, without a shuffle.
        """
        raise self._refusal("append to", layout)

    def add_columns(self, layout: Layout, columns: Sequence[StructField]) -> None:
        """Add nullable columns, which are null for all existing rows."""
        raise self._refusal("add columns to", layout)

    def drop(self, layout: Layout) -> None:
        """Drop the table if it exists."""
        raise self._refusal("drop", layout)

    def _read_loaded(self, table: Table, bounds: Mapping[str, datetime]) -> DataFrame:
        layout = table.layout
        df = self.scan(layout)
        partition_column = layout.partitioning.column
        for operator, bound in bounds.items():
            df = df.where(f"{quoted(table.load_time)} {operator} {literal(bound)}")
            # Spark cannot infer the partition from the load time, so pruning needs an explicit filter.
            if partition_column in df.columns:
                df = df.where(
                    f"{partition_column} {operator} {utc_day(literal(bound))}"
                )
        return df.selectExpr(*map(quoted, layout.columns))

    def _refusal(self, action: str, layout: Layout) -> PermissionError:
        return PermissionError(f"a {type(self).__name__} cannot {action} {layout.name}")

    def _require(self, layout: Layout) -> None:
        if not self.exists(layout):
            raise MissingTableError(
                f"there is no table {layout.namespace}.{layout.name}"
            )


class Snapshot(TableStore):
    """A read-only store of DataFrames keyed by table name, for dry runs and reports."""

    def __init__(
        self, spark: SparkSession, tables: Mapping[str, DataFrame] | None = None
    ) -> None:
        self.spark = spark
        self._tables = dict(tables or {})

    def exists(self, layout: Layout) -> bool:
        return layout.name in self._tables

    def scan(self, layout: Layout) -> DataFrame:
        self._require(layout)
        return self._tables[layout.name]
