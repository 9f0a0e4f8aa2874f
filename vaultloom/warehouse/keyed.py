"""Merge-on-read tables whose upsert cost scales with the size of the change rather than the table.

A merge appends changed rows as a new sorted *run*, and readers take each row from the latest run
that contains it. Runs are hash-partitioned by key into shards of bounded size, so a key lookup reads
only the matching shards. A run is compacted with all later runs once they total at least three times
its size. This keeps both the number of runs and write amplification logarithmic.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from vaultloom.execution import cached
from vaultloom.functions.sql import is_in
from vaultloom.operators.ranking import first_per_key
from vaultloom.operators.skew import lookup_small
from vaultloom.storage import exists, join_path, unique_name
from vaultloom.warehouse.base import UnknownStateError
from vaultloom.warehouse.catalog import Warehouse, list_data_files
from vaultloom.warehouse.journal import Journal

SHARD_ROWS = 250_000
_RESHARD_FACTOR = 3


class _Run(NamedTuple):
    folder: str
    rows: int
    shards: int


class KeyedTable:
    """An initially empty table with one row per combination of ``key`` and any ``secondary_keys``.

    Every change is committed atomically through an entry in the table's journal.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        namespace: str,
        name: str,
        schema: StructType,
        key: str,
        secondary_keys: Sequence[str] = (),
        shard_rows: int = SHARD_ROWS,
    ) -> None:
        self.key = key
        self._spark = warehouse.spark
        self._folder = warehouse.folder(namespace, name)
        self._journal = Journal(self._spark, join_path(self._folder, "_runs"))
        self._columns = schema.names
        self._identity = [key, *secondary_keys]
        self._schema = StructType([*schema, StructField("_run", LongType())])
        self._shard_rows = shard_rows

    @property
    def is_empty(self) -> bool:
        """Whether the table has no rows."""
        return not self._runs()

    @property
    def size(self) -> int:
        """An upper bound on the number of rows returned by :meth:`read_runs`."""
        return sum(run.rows for run in self._runs())

    @property
    def note(self) -> int | None:
        """The checkpoint value stored with the latest commit, such as a source offset."""
        return (self._journal.last()[1] or {}).get("note")

    def read(self) -> DataFrame:
        """Read the latest version of every row."""
        runs = self._runs()
        return self._newest(self._scan(runs), runs)

    def read_runs(self) -> DataFrame:
        """Read all runs without a shuffle. The result may include superseded rows."""
        return self._scan(self._runs()).drop("_run")

    def rows_of(self, keys: DataFrame) -> DataFrame:
        """Look up the rows matching ``keys``, reading only the relevant shards."""
        runs = self._runs()
        if not runs:
            return self.read()
        keys = keys.select(self.key).distinct()
        key_counts = dict(
            keys.groupBy(self._shard(max(run.shards for run in runs))).count().collect()
        )
        matched_df = lookup_small(
            self._scan(runs, key_counts),
            keys,
            [self.key],
            "left_semi",
            sum(key_counts.values()),
        )
        return self._newest(matched_df, runs)

    def merge(
        self, keys: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply ``merge_fn`` to the existing rows matching ``keys`` and upsert any new or changed rows.

        Keys must not be null. Rows omitted by ``merge_fn`` are left unchanged.
        """
        if self.is_empty:
            self.upsert(merge_fn(self.read()))
            return
        with cached(self.rows_of(keys)) as existing_df:
            self.upsert(
                merge_fn(existing_df).select(self._columns).subtract(existing_df)
            )

    def upsert(
        self,
        rows: DataFrame,
        checkpoint: int | None = None,
        max_rows: int | None = None,
    ) -> None:
        """Insert or overwrite rows without looking up existing ones. Keys must be unique within ``rows``.

        Pass ``max_rows``, an upper bound on the row count, to avoid caching and counting the input.
        """
        runs = [*self._runs(), *self._write_counted(rows, max_rows)]
        sizes = [run.rows for run in runs]
        compact_from = next(
            (
                i
                for i, size in enumerate(sizes)
                if _RESHARD_FACTOR * size <= sum(sizes[i + 1 :])
            ),
            None,
        )
        if compact_from is not None:
            compacted = self._write(
                self._newest(self._scan(runs[compact_from:]), runs),
                sum(sizes[compact_from:]),
            )
            runs[compact_from:] = [
                compacted._replace(rows=self._scan([compacted]).count())
            ]
        self._journal.add({"runs": runs, "note": checkpoint})

    def reset(self, rows: DataFrame, checkpoint: int | None = None) -> None:
        """Overwrite the entire table with ``rows``."""
        self._journal.add({"runs": self._write_counted(rows), "note": checkpoint})

    def retired_files(self) -> DataFrame:
        """List the ``path`` and ``bytes`` of files outside any live run. Call only when no writer is active."""
        if not self._journal.last()[0]:
            raise UnknownStateError(
                f"{self._folder} has no journal that says which files are live"
            )
        is_live = is_in(
            "split_part(path, '/', -3)", (run.folder for run in self._runs())
        )
        return list_data_files(self._spark, self._folder).where(f"NOT ({is_live})")

    def _runs(self) -> list[_Run]:
        return [_Run(*run) for run in (self._journal.last()[1] or {}).get("runs", ())]

    def _shard(self, num_shards: int) -> Column:
        return F.pmod(
            F.xxhash64(F.col(self.key).cast(self._schema[self.key].dataType)),
            F.lit(num_shards),
        )

    def _scan(
        self, runs: Sequence[_Run], shard_ids: Collection[int] | None = None
    ) -> DataFrame:
        """Read runs. Shard counts are powers of two, so each shard of the largest run maps to one per run."""
        paths = []
        for run in runs:
            folder = join_path(self._folder, run.folder)
            run_shard_ids = (
                range(run.shards)
                if shard_ids is None
                else {shard % run.shards for shard in shard_ids}
            )
            if len(run_shard_ids) == run.shards:
                paths.append(folder)
            else:
                paths += (
                    path
                    for n in run_shard_ids
                    if exists(self._spark, path := f"{folder}/_shard={n}")
                )
        if not paths:
            return self._spark.range(0).select(
                *(F.lit(None).cast(c.dataType).alias(c.name) for c in self._schema)
            )
        return self._spark.read.schema(self._schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _newest(self, rows: DataFrame, runs: Sequence[_Run]) -> DataFrame:
        return (
            first_per_key(rows, self._identity, greatest=["_run"])
            if len(runs) > 1
            else rows
        ).drop("_run")

    def _write_counted(
        self, rows: DataFrame, row_count: int | None = None
    ) -> list[_Run]:
        if row_count is not None:
            return (
                [self._write(rows.select(self._columns), row_count)]
                if row_count
                else []
            )
        with cached(rows.select(self._columns)) as rows:
            return self._write_counted(rows, rows.count())

    def _write(self, rows: DataFrame, row_count: int) -> _Run:
        run = _Run(
            unique_name("run"),
            row_count,
            1 << ((row_count - 1) // self._shard_rows).bit_length(),
        )
        metadata_columns = {
            "_run": F.lit(self._journal.last()[0]).cast("long"),
            "_shard": self._shard(run.shards),
        }
        rows = rows.withColumns(metadata_columns)
        # A single-shard run is small enough to write in one task.
        partitioned_df = (
            rows.coalesce(1) if run.shards == 1 else rows.hint("rebalance", "_shard")
        )
        sorted_df = partitioned_df.sortWithinPartitions("_shard", *self._identity)
        sorted_df.write.parquet(
            join_path(self._folder, run.folder), partitionBy="_shard"
        )
        return run
