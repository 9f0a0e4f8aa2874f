"""Load sources into the hubs, links and satellites defined by their descriptors.

There are no multi-table transactions. Instead, parents are written before their children and only
missing rows are appended, so an interrupted load can be completed by rerunning it.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field, replace
from functools import cached_property, partial, reduce
from itertools import groupby
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vaultloom.execution import cached, run_in_parallel, started, union_all
from vaultloom.functions.sql import literal, quoted
from vaultloom.model import Descriptor, DescriptorError, Kind, Layout, Run, Table
from vaultloom.operators.delta import (
    deduplicate,
    new_keys,
    find_changes_against_history,
    compute_satellite_delta,
)
from vaultloom.operators.history import changes
from vaultloom.operators.skew import BROADCAST_ROWS
from vaultloom.operators.staging import SEQUENCE_COLUMN, stage
from vaultloom.operators.targets import (
    TargetStep,
    apply_step,
    candidate_rows,
    target_rows,
)
from vaultloom.plans.late_rows import append_late_rows, late_table
from vaultloom.plans.setup import create_missing_tables
from vaultloom.warehouse import Snapshot, TableStore
from vaultloom.warehouse.bulk import DirectWriter
from vaultloom.warehouse.schemas import validate_schema

logger = logging.getLogger(__name__)


class Feed(NamedTuple):
    """Source rows (raw strings or typed) and the descriptor that maps them to target tables."""

    descriptor: Descriptor
    rows: DataFrame


@dataclass(frozen=True)
class LoadOptions:
    """Options that control how a load writes to the warehouse.

    Attributes:
        dry_run: Compute the pending rows without creating, dropping or writing tables.
        delete: Drop and recreate the descriptor's own tables first.
        extend_tables: Add missing columns to existing tables instead of failing schema validation.
        blind: Append all valid rows without reading the targets, deferring deduplication.
        place_late_rows: Backfill satellite history with rows that are not newer than their key's
            latest version. By default, late rows that differ from the history go to a side table.
        keep_unchanged_late_rows: Also write late rows that match the history to the side table.
        stop_after: The last kind of table to write, for example to load only hubs.
        steps: Custom transformations by table name. Any columns they add are stored.
    """

    dry_run: bool = False
    delete: bool = False
    extend_tables: bool = False
    blind: bool = False
    place_late_rows: bool = False
    keep_unchanged_late_rows: bool = False
    stop_after: Kind = Kind.SATELLITE
    steps: Mapping[str, TargetStep] = field(default_factory=dict)

    @property
    def writes_everything(self) -> bool:
        """Whether a load with these options writes all target tables."""
        return not self.dry_run and self.stop_after is Kind.SATELLITE


def load(
    store: TableStore,
    descriptor: Descriptor,
    source: DataFrame,
    run: Run | None = None,
    options: LoadOptions = LoadOptions(),
) -> LoadPlan:
    """Load one source. See :func:`load_feeds`."""
    return load_feeds(store, [Feed(descriptor, source)], run, options)


def load_feeds(
    store: TableStore,
    feeds: Sequence[Feed],
    run: Run | None = None,
    options: LoadOptions = LoadOptions(),
) -> LoadPlan:
    """Load multiple sources in one run, writing each shared table only once.

    Each target table scans the sources independently for the columns it needs. This suits
    columnar sources; cache any source that is expensive to re-read.
    """
    plan = LoadPlan(store, feeds, run or Run.now(), options)
    if not options.dry_run:
        plan.execute()
    return plan


class LoadPlan:
    """A plan for loading feeds that exposes each target table's rows at every stage of the load.

    Attributes:
        tables: Target tables by name.
        created: Names of the tables created by :meth:`execute`.
        late_rows: Number of rows that :meth:`execute` wrote to each satellite's side table.
    """

    def __init__(
        self, store: TableStore, feeds: Sequence[Feed], run: Run, options: LoadOptions
    ) -> None:
        self.tables = _shared_tables(feeds)
        if unknown_tables := set(options.steps) - set(self.tables):
            raise DescriptorError(
                f"steps are given for unknown tables: {sorted(unknown_tables)}"
            )
        self.created: list[str] = []
        self.late_rows = {
            name: 0 for name, table in self.tables.items() if table.is_satellite
        }
        self._store = store
        self._feeds = feeds
        self._run = run
        self._options = options
        self._sizes: list[int] | None = None
        self._counting = Lock()

    def projected(self, name: str) -> DataFrame:
        """Return all source rows, valid or not, projected onto the table's columns."""
        return self._rows(name, target_rows)

    def candidates(self, name: str) -> DataFrame:
        """Return the projected source rows that have the business keys the table requires."""
        return self._rows(name, candidate_rows)

    def pending(self, name: str) -> DataFrame:
        """Return the rows that a load would append to the table in its current state."""
        layout = self._layout(name)
        if self._options.delete or not self._store.exists(layout):
            return self._pending(name, None)
        schema_change = validate_schema(
            self._store, layout, may_extend=self._options.extend_tables
        )
        missing_columns = {
            c: F.lit(None).cast(layout.schema[c].dataType) for c in schema_change.added
        }
        extended_df = self._store.scan(layout).withColumns(missing_columns)
        return self._pending(name, Snapshot(self._store.spark, {name: extended_df}))

    def summary(self) -> DataFrame:
        """Return ``source_rows``, ``valid_rows``, ``distinct_keys`` and ``would_insert`` per table.

        The candidate, stored and pending keys of all tables are counted in a single aggregation.
        """

        def select_tagged_keys(table: Table) -> DataFrame:
            sources = {"offered": self.candidates(table.name)}
            if table.is_satellite or self._options.blind:
                sources["pending"] = self.pending(table.name)
            elif not self._options.delete and self._store.exists(
                layout := self._layout(table.name)
            ):
                validate_schema(
                    self._store, layout, may_extend=self._options.extend_tables
                )
                sources["stored"] = self._store.scan(layout)
            metadata_exprs = (
                f"{literal(table.name)} AS table_name",
                f"{'pending' not in sources} AS once",
            )
            return union_all(
                rows.selectExpr(
                    *metadata_exprs, f"{quoted(table.key)} AS key", f"'{role}' AS role"
                )
                for role, rows in sources.items()
            )

        def source_count_sql(table: Table) -> str:
            feed_sizes = zip(self._feeds, self._feed_sizes())
            row_count = sum(
                size for feed, size in feed_sizes if table in feed.descriptor.tables
            )
            return f"({literal(table.name)}, {row_count}L, 0L, 0L, 0L)"

        metrics = ("source_rows", "valid_rows", "distinct_keys", "would_insert")
        key_counts_df = (
            union_all(
                run_in_parallel(
                    self._store.spark, select_tagged_keys, self.tables.values()
                )
            )
            .groupBy("table_name", "once", "key")
            .agg(
                *(
                    F.expr(f"count_if(role = '{role}') AS {role}")
                    for role in ("offered", "stored", "pending")
                )
            )
            .where("offered > 0")
            .selectExpr(
                "table_name",
                "0L",
                "offered",
                "1L",
                "IF(once, bigint(stored = 0), pending)",
            )
        )
        source_counts_df = self._store.spark.sql(
            f"VALUES {', '.join(map(source_count_sql, self.tables.values()))}"
        )
        counts_df = source_counts_df.toDF("table_name", *metrics).union(key_counts_df)
        return counts_df.groupBy("table_name").agg(
            *(F.sum(m).alias(m) for m in metrics)
        )

    def execute(self) -> None:
        """Set up the target tables and append to them, writing independent tables in parallel."""
        # Stage first so that a source with a missing field fails before any table is dropped.
        is_single_day = not any(
            feed.descriptor.extraction.load_time_field for feed in self._stages
        )
        layouts = {name: self._layout(name) for name in self.tables}
        if self._options.delete:
            for tier in reversed(group_by_load_order(self.tables.values())):
                for table in tier:
                    self._store.drop(table.layout)
                    if table.is_satellite:
                        self._store.drop(late_table(table).layout)
        created = create_missing_tables(
            self._store, list(layouts.values()), extend=self._options.extend_tables
        )
        self.created = [layout.name for layout in created]

        def prepare(table: Table) -> tuple[DataFrame, DirectWriter]:
            layout = layouts[table.name]
            if (
                self._options.blind
                or layout in created
                or not self._store.may_hold_rows(layout)
            ):
                if table.parents and not (self._options.blind or is_single_day):
                    return self._first_rows(table)
                rows = self._pending(table.name, None)
            elif table.is_satellite and not self._options.place_late_rows:
                rows = self._without_late_rows(
                    table, lambda rows: cache_stack.enter_context(cached(rows))
                )
            else:
                rows = self._pending(table.name, self._store)
            return rows, DirectWriter(layout)

        def append(table: Table) -> None:
            rows, writer = futures[tables_to_load.index(table)].result()
            with writer.settings(rows.sparkSession):
                self._store.append(
                    layouts[table.name], rows, arranged=is_single_day or bool(writer)
                )
            logger.info("loaded %s.%s", table.namespace, table.name)

        kinds = list(Kind)[: list(Kind).index(self._options.stop_after) + 1]
        tables_to_load = [
            table for table in self.tables.values() if table.kind in kinds
        ]
        # Sample and plan downstream tables while upstream tables are being written.
        with ExitStack() as cache_stack, started(
            self._store.spark, prepare, tables_to_load
        ) as futures:
            for tier in group_by_load_order(tables_to_load):
                run_in_parallel(self._store.spark, append, tier)

    @cached_property
    def _stages(self) -> list[Feed]:
        return [
            Feed(descriptor, stage(rows, descriptor, self._run))
            for descriptor, rows in self._feeds
        ]

    def _feed_sizes(self) -> list[int]:
        with self._counting:
            if self._sizes is None:
                self._sizes = [feed.rows.count() for feed in self._feeds]
        return self._sizes

    def _rows(
        self, name: str, project: Callable[[DataFrame, Table], DataFrame]
    ) -> DataFrame:
        table = self.tables[name]
        projected_dfs = [
            project(rows, table)
            for descriptor, rows in self._stages
            if table in descriptor.tables
        ]
        rows = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), projected_dfs
        )
        step = self._options.steps.get(name)
        return rows if step is None else apply_step(rows, step)

    def _layout(self, name: str) -> Layout:
        layout = self.tables[name].layout
        if name not in self._options.steps:
            return layout
        added_fields = [
            c for c in self.projected(name).schema if c.name not in layout.columns
        ]
        return replace(layout, schema=StructType([*layout.schema, *added_fields]))

    def _known(
        self, store: TableStore, table: Table, rows: DataFrame, history: bool = False
    ) -> DataFrame:
        if table.name in self._options.steps:
            return store.known(table, rows, few=False, history=history)
        row_count = sum(self._feed_sizes())
        return store.known(
            table,
            rows,
            few=row_count <= BROADCAST_ROWS,
            history=history,
            size=row_count,
        )

    def _pending(self, name: str, store: TableStore | None) -> DataFrame:
        table = self.tables[name]
        rows = self.candidates(name)
        if self._options.blind:
            return rows.drop(SEQUENCE_COLUMN)
        if store is None:
            return deduplicate(rows, table)
        if not table.is_satellite:
            return new_keys(rows, self._known(store, table, rows), table)
        if self._options.place_late_rows:
            return find_changes_against_history(
                rows, self._known(store, table, rows, history=True), table
            )
        return compute_satellite_delta(
            rows, self._known(store, table, rows), table
        ).inserts

    def _first_rows(self, table: Table) -> tuple[DataFrame, DirectWriter]:
        """Prepare the initial load of a link or satellite. Large loads deduplicate and write in the same tasks."""
        rows = self.candidates(table.name)
        writer = DirectWriter.of(rows, table.layout)
        if table.is_satellite:
            return changes(rows, table, arrange=writer.arrange), writer
        return writer.arrange(deduplicate(rows, table)), writer

    def _without_late_rows(
        self, satellite: Table, cache: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Write a satellite's late-arriving rows to its side table and return its pending rows."""
        rows = self.candidates(satellite.name)
        delta = compute_satellite_delta(
            rows, self._known(self._store, satellite, rows), satellite, cache
        )
        versions_df = cache(delta.versions)
        if (late_df := delta.late_versions).isEmpty():
            # Return the cached DataFrame itself so a store that reads it twice need not cache a copy.
            return versions_df
        history_df = self._known(self._store, satellite, late_df, history=True)
        keep_unchanged = self._options.keep_unchanged_late_rows
        self.late_rows[satellite.name] = append_late_rows(
            self._store, satellite, late_df, history_df, keep_unchanged
        )
        return delta.inserts


def group_by_load_order(tables: Iterable[Table]) -> list[list[Table]]:
    """Group tables in load order: hubs, then links after their parents, then satellites."""

    def sort_key(table: Table) -> tuple[bool, int]:
        return table.is_satellite, 0 if table.is_satellite else table.depth

    return [
        list(tier) for _, tier in groupby(sorted(tables, key=sort_key), key=sort_key)
    ]


def _shared_tables(feeds: Sequence[Feed]) -> dict[str, Table]:
    tables: dict[str, Table] = {}
    for feed in feeds:
        for table in feed.descriptor.tables:
            if tables.setdefault(table.name, table) != table:
                raise DescriptorError(
                    f"the descriptors disagree about the table {table.name}"
                )
    return tables
