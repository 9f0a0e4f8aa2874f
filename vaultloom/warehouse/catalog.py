"""Partitioned external tables stored under one root directory and registered in the session catalog.

Data is never modified in place. A rewrite goes to a new directory and is committed only when the
table's journal references it, so a job that fails midway loses no data. The journal is the source of
truth: a session re-registers any table whose catalog entry is missing or stale, so a vault persists
across processes without a metastore.

Superseded files are retained for active readers; :meth:`Warehouse.retired_files` lists
them for cleanup. Each table is expected to have one writer at a time.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import lru_cache
from threading import RLock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from vaultloom.execution import default_setting
from vaultloom.functions.sql import literal, is_in, quoted, require_columns
from vaultloom.model import Layout, Partitioning
from vaultloom.storage import (
    has_glob_match,
    join_path,
    make_folder,
    create_scratch_folder,
    unique_name,
)
from vaultloom.warehouse.base import TableStore, UnknownStateError
from vaultloom.warehouse.journal import Journal

_MIN_PARTITION_SIZE = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
_STAMP_PROPERTY = "vaultloom.stamp"


@dataclass(frozen=True)
class _TableState:
    """Metadata needed to register a table. Paths are relative to the table directory.

    Attributes:
        columns, clauses: DDL fragments for ``CREATE TABLE``.
        partition: The name of the partition column, if any.
        folder: Data directory for all partitions except those mapped to another location in ``moved``.
        stamp: Unique state ID, regenerated on every metadata change and stored as a table property.
    """

    columns: list[str]
    clauses: list[str]
    partition: str | None
    folder: str = field(default_factory=lambda: unique_name("data"))
    moved: dict[str, str] = field(default_factory=dict)
    stamp: str = field(default_factory=lambda: unique_name("state"))

    def changed(self, **changes) -> _TableState:
        return replace(self, **changes, stamp=unique_name("state"))


@dataclass(frozen=True)
class Warehouse(TableStore):
    """A table store backed by a single root directory.

    Attributes:
        root: Any path or URI that all executors can write to.
        prefix: Namespace prefix that isolates warehouses sharing a catalog.
        file_format: File format for new tables.
        buckets: Bucket count for new vault tables. Bucketing by key avoids shuffling stored rows during loads.
    """

    spark: SparkSession
    root: str
    prefix: str = ""
    file_format: str = "parquet"
    buckets: int | None = None

    @classmethod
    def scratch(cls, spark: SparkSession, **options) -> Warehouse:
        """Create an empty warehouse in the cluster's shared directory."""
        return cls(
            spark,
            create_scratch_folder(spark, "warehouse"),
            unique_name("scratch") + "_",
            **options,
        )

    def reopened(self) -> Warehouse:
        """Return a warehouse on the same storage with a fresh catalog prefix, simulating a new process."""
        return replace(self, prefix=unique_name("reopened") + "_")

    def table_name(self, layout: Layout) -> str:
        """Return the qualified SQL name, which resolves once the table is accessed through this warehouse."""
        return f"{quoted(self.prefix + layout.namespace)}.{quoted(layout.name)}"

    def folder(self, namespace: str, name: str) -> str:
        """Return the table's base directory."""
        return join_path(self.root, namespace, name)

    def exists(self, layout: Layout) -> bool:
        return self._entry(layout).refresh()

    def edition(self, layout: Layout) -> int:
        """Return the table version, which increases with every change, including incomplete ones."""
        return self._entry(layout).journal.last()[0]

    def create(self, layout: Layout) -> bool:
        """Create the table and its namespace if missing. Return whether the table was created."""
        if self.exists(layout):
            return False
        entry = self._entry(layout)
        if not self.edition(layout) and has_glob_match(
            self.spark, entry.folder, "data_*"
        ):
            raise UnknownStateError(f"{entry.folder} holds a table that has no journal")
        entry.commit(self._new_state(layout))
        return True

    def drop(self, layout: Layout) -> None:
        """Drop the table, leaving its files for later cleanup."""
        if self.exists(layout):
            self._entry(layout).require_external()
            self._entry(layout).commit(None)

    def add_columns(self, layout: Layout, columns: Sequence[StructField]) -> None:
        state = self._state(layout)
        self._entry(layout).commit(
            state.changed(columns=[*state.columns, *map(_build_column_ddl, columns)])
        )

    def scan(self, layout: Layout) -> DataFrame:
        self._require(layout)
        # Another tool may have appended data since the file listing was cached.
        self.spark.catalog.refreshTable(self.table_name(layout))
        return self.spark.table(self.table_name(layout))

    def table(self, namespace: str, name: str) -> DataFrame:
        """Read all columns of a table by name. The partition column, if any, comes last."""
        return self.scan(Layout(namespace, name, StructType()))

    def read_partitions(self, layout: Layout, values: Collection) -> DataFrame:
        """Read the given partitions. Partition pruning avoids listing the others."""
        filtered_df = self.scan(layout).where(
            is_in(quoted(layout.partitioning.column), values)
        )
        return filtered_df.selectExpr(*map(quoted, layout.columns))

    def partitions(self, layout: Layout) -> set[str]:
        """Return the table's partition values as strings."""
        self._require(layout)
        return _list_partitions(self.spark, self.table_name(layout))

    def may_hold_rows(self, layout: Layout) -> bool:
        if not self.exists(layout):
            return False
        partitioning = layout.partitioning
        name = self.table_name(layout)
        is_partitioned = (
            partitioning and partitioning.column in self.spark.table(name).columns
        )
        return not is_partitioned or bool(
            self.spark.sql(f"SHOW PARTITIONS {name}").take(1)
        )

    def append(
        self, layout: Layout, rows: DataFrame, *, arranged: bool = False
    ) -> None:
        self._require(layout)
        entry = self._entry(layout)
        entry.touch()
        self._insert(self.table_name(layout), layout, rows, arranged)
        entry.touch()
        if rows.sparkSession is not self.spark:
            # Streaming queries write through their own session, leaving this session's file listing stale.
            self.spark.catalog.refreshTable(self.table_name(layout))

    def replace(
        self, layout: Layout, rows: DataFrame, *, arranged: bool = False
    ) -> None:
        """Atomically overwrite the table with ``rows``, which may be derived from the table itself."""
        if self.create(layout):
            self.append(layout, rows, arranged=arranged)
            return
        state = self._state(layout).changed(folder=unique_name("data"), moved={})
        self._write_aside(layout, state, rows, arranged)
        self._entry(layout).commit(state)

    def replace_partitions(
        self,
        layout: Layout,
        values: Collection,
        rows: DataFrame,
        *,
        arranged: bool = False,
    ) -> None:
        """Atomically overwrite the partitions in ``values`` with ``rows``, leaving the others unchanged.

        A target partition that receives no rows is emptied.
        """
        if not values:
            return
        state = self._state(layout)
        existing = self.partitions(layout)
        requested = set(map(str, values))
        staged_state = state.changed(folder=unique_name("data"), moved={})
        written = self._write_aside(layout, staged_state, rows, arranged)
        if unexpected := written - requested:
            raise ValueError(
                f"rows lie outside the partitions to replace: {sorted(unexpected)}"
            )
        if existing <= requested:
            self._entry(layout).commit(staged_state)
            return
        # Point emptied partitions to empty directories. If they were dropped, the next append would
        # recreate them at their old locations, which still contain superseded files.
        self._entry(layout).move(
            state, dict.fromkeys(written | requested & existing, staged_state.folder)
        )

    def save(
        self,
        namespace: str,
        name: str,
        rows: DataFrame,
        partitioning: Partitioning | None = None,
    ) -> DataFrame:
        """Create or replace a derived table and read it back."""
        layout = Layout(namespace, name, rows.schema, partitioning)
        if self.create(layout):
            self.append(layout, rows)
        else:
            # Unlike replace(), this allows the schema to change.
            self._state(layout)
            state = self._new_state(layout)
            self._write_aside(layout, state, rows)
            self._entry(layout).commit(state)
        return self.read(layout)

    def retired_files(self, layout: Layout) -> DataFrame:
        """List the ``path`` and ``bytes`` of data files that the table's journal no longer references.

        Raises ``UnknownStateError`` if there is no journal, since any file could be live. Call only when
        no writer is active, since files from an uncommitted rewrite also appear unreferenced.
        """
        entry = self._entry(layout)
        version, state = entry.journal.last()
        if not version:
            raise UnknownStateError(
                f"{entry.folder} has no journal that says which files are live"
            )
        files_df = list_data_files(self.spark, entry.folder)
        if state is None:
            return files_df
        state = _TableState(**state)
        # Paths end in <folder>/[<partition>/]<file>.
        folder_expr = f"split_part(path, '/', {-3 if state.partition else -2})"
        map_args = ", ".join(
            f"{literal(f'{state.partition}={k}')}, {literal(v)}"
            for k, v in state.moved.items()
        )
        moved_folder_expr = (
            f"CAST(map({map_args}) AS MAP<STRING, STRING>)[split_part(path, '/', -2)]"
        )
        return files_df.where(
            f"{folder_expr} != coalesce({moved_folder_expr}, {literal(state.folder)})"
        )

    def _entry(self, layout: Layout) -> _CatalogEntry:
        return _get_catalog_entry(
            self.spark, self.root, self.prefix, layout.namespace, layout.name
        )

    def _state(self, layout: Layout) -> _TableState:
        """Return the current state of a table about to be modified, raising if it has no journal."""
        self._require(layout)
        if (state := self._entry(layout).journal.last()[1]) is None:
            raise UnknownStateError(
                f"{self.table_name(layout)} has no journal under {self.root}"
            )
        return _TableState(**state)

    def _new_state(self, layout: Layout) -> _TableState:
        columns = [_build_column_ddl(column) for column in layout.schema]
        clauses = [f"USING {self.file_format}"]
        if partitioning := layout.partitioning:
            clauses.append(f"PARTITIONED BY ({quoted(partitioning.column)})")
            if partitioning.column not in layout.columns:
                columns.append(
                    f"{quoted(partitioning.column)} {partitioning.data_type}"
                )
        if self.buckets and layout.key:
            clauses.append(
                f"CLUSTERED BY ({quoted(layout.key)}) INTO {self.buckets} BUCKETS"
            )
        return _TableState(columns, clauses, partitioning and partitioning.column)

    def _write_aside(
        self,
        layout: Layout,
        state: _TableState,
        rows: DataFrame,
        arranged: bool = False,
    ) -> set[str]:
        """Stage rows in the directory of an uncommitted state and return the partition values written."""
        entry = self._entry(layout)
        staging_table = self.table_name(replace(layout, name=unique_name(layout.name)))
        entry.define(staging_table, state)
        try:
            self._insert(staging_table, layout, rows, arranged)
            return (
                _list_partitions(self.spark, staging_table)
                if state.partition
                else set()
            )
        finally:
            self.spark.sql(f"DROP TABLE {staging_table}")

    def _insert(
        self, name: str, layout: Layout, rows: DataFrame, arranged: bool = False
    ) -> None:
        require_columns(rows, layout.columns)
        partitioning = layout.partitioning
        partition_exprs = (
            {partitioning.column: partitioning.expression} if partitioning else {}
        )
        columns = self.spark.table(name).columns
        rows = rows.selectExpr(
            *(f"{partition_exprs.get(c, quoted(c))} AS {quoted(c)}" for c in columns)
        )
        if rows.sparkSession is not self.spark:
            # A streaming query's session may have cached an outdated table location.
            rows.sparkSession.catalog.refreshTable(name)
        if self.buckets and layout.key:
            rows.repartition(self.buckets, layout.key).write.insertInto(name)
        elif arranged or not partitioning:
            rows.write.insertInto(name)
        else:
            # Rebalancing writes one file per small partition and splits large partitions across
            # tasks. Opening files is slow, so parallelize even small writes across all cores.
            with default_setting(rows.sparkSession, _MIN_PARTITION_SIZE, "1k"):
                rows.hint("rebalance", partitioning.column).write.insertInto(name)


def list_data_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` and ``bytes`` of the data files under ``folder``."""
    files_df = spark.read.format("binaryFile").load(folder, recursiveFileLookup=True)
    return files_df.selectExpr("_metadata.file_path AS path", "length AS bytes")


class _CatalogEntry:
    """Keeps a table's catalog entry in sync with its journal."""

    def __init__(
        self, spark: SparkSession, root: str, prefix: str, namespace: str, name: str
    ) -> None:
        self.folder = join_path(root, namespace, name)
        self.journal = Journal(spark, join_path(self.folder, "_journal"))
        self._spark = spark
        self._namespace = quoted(prefix + namespace)
        self._namespace_folder = join_path(root, namespace)
        self._name = f"{self._namespace}.{quoted(name)}"
        self._registered = 0
        self._lock = RLock()

    def refresh(self) -> bool:
        """Sync the catalog with the journal and return whether the table exists."""
        with self._lock:
            version, state = self.journal.last()
            is_registered = self._spark.catalog.tableExists(self._name)
            if not version:
                if is_registered and self._stamp():
                    raise UnknownStateError(
                        f"{self._name} belongs to another root; give this warehouse a prefix"
                    )
                return is_registered
            if version != self._registered or is_registered != bool(state):
                if not (
                    is_registered
                    and state
                    and self._is_current_in_metastore(state["stamp"])
                ):
                    self._register(state and _TableState(**state), is_registered)
                self._registered = version
            return bool(state)

    def commit(self, state: _TableState | None) -> None:
        """Commit a new table state. Passing ``None`` drops the table."""
        with self._lock:
            self.journal.add(state and asdict(state))
            self.refresh()

    def move(self, state: _TableState, locations: dict[str, str]) -> None:
        """Commit the current ``state`` with new partition locations, re-registering only those partitions."""
        with self._lock:
            state = state.changed(moved=state.moved | locations)
            version = self.journal.add(asdict(state))
            self._relocate(state, locations)
            self._registered = version

    def touch(self) -> None:
        """Increment the table version for an append. The writer keeps its own catalog up to date."""
        with self._lock:
            if state := self.journal.last()[1]:
                self._registered = self.journal.add(state)

    def define(self, name: str, state: _TableState) -> None:
        """Create a catalog table located at the state's main data directory."""
        location = literal(
            make_folder(self._spark, join_path(self.folder, state.folder))
        )
        self._spark.sql(
            f"CREATE TABLE {name} ({', '.join(state.columns)}) {' '.join(state.clauses)} LOCATION {location}"
        )

    def require_external(self) -> None:
        """Raise unless the table is external, since dropping a managed table deletes its files."""
        if self._spark.catalog.getTable(self._name).tableType != "EXTERNAL":
            raise PermissionError(
                f"{self._name} is not external, so the catalog would erase its files"
            )

    def _stamp(self) -> str | None:
        return dict(self._spark.sql(f"SHOW TBLPROPERTIES {self._name}").collect()).get(
            _STAMP_PROPERTY
        )

    def _is_current_in_metastore(self, stamp: str) -> bool:
        """Check the metastore for ``stamp``. In-memory catalogs miss partitions added by other processes."""
        return (
            self._spark.conf.get("spark.sql.catalogImplementation") != "in-memory"
            and self._stamp() == stamp
        )

    def _register(self, state: _TableState | None, is_registered: bool) -> None:
        sql = self._spark.sql
        if is_registered:
            self.require_external()
            sql(f"DROP TABLE {self._name}")
        if state is None:
            return
        if not self._spark.catalog.databaseExists(self._namespace):
            location = literal(make_folder(self._spark, self._namespace_folder))
            sql(f"CREATE NAMESPACE IF NOT EXISTS {self._namespace} LOCATION {location}")
        self.define(self._name, state)
        if state.partition and has_glob_match(
            self._spark, join_path(self.folder, state.folder), "*=*"
        ):
            sql(f"ALTER TABLE {self._name} RECOVER PARTITIONS")
        self._relocate(state, state.moved)

    def _relocate(self, state: _TableState, values: Collection[str]) -> None:
        """Set the locations of the given moved partitions, then mark ``state`` as fully registered."""
        existing = _list_partitions(self._spark, self._name) if values else set()
        for value in values:
            folder = join_path(
                self.folder, state.moved[value], f"{state.partition}={value}"
            )
            partition_spec = f"PARTITION ({quoted(state.partition)} = {literal(value)})"
            clause = (
                f"{partition_spec} SET"
                if value in existing
                else f"ADD {partition_spec}"
            )
            self._spark.sql(
                f"ALTER TABLE {self._name} {clause} LOCATION {literal(make_folder(self._spark, folder))}"
            )
        self._spark.sql(
            f"ALTER TABLE {self._name} SET TBLPROPERTIES ('{_STAMP_PROPERTY}' = {literal(state.stamp)})"
        )


_get_catalog_entry = lru_cache(maxsize=4096)(_CatalogEntry)


def _list_partitions(spark: SparkSession, name: str) -> set[str]:
    return {
        spec.partition("=")[2]
        for (spec,) in spark.sql(f"SHOW PARTITIONS {name}").collect()
    }


def _build_column_ddl(column: StructField) -> str:
    ddl = f"{quoted(column.name)} {column.dataType.simpleString()}"
    comment = column.metadata.get("comment")
    return f"{ddl} COMMENT {literal(comment)}" if comment else ddl
