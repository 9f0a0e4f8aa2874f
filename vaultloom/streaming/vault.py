"""Streaming loads for vault, history and current-state tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from vaultloom.execution import default_setting
from vaultloom.functions.sql import identifier_list, quoted
from vaultloom.model import Descriptor, Field, Run, Table
from vaultloom.operators.history import versions
from vaultloom.operators.staging import SEQUENCE_COLUMN, cast_shared_fields
from vaultloom.operators.upserts import merge_latest
from vaultloom.plans.load import LoadOptions, load
from vaultloom.plans.setup import create_missing_tables
from vaultloom.streaming.runner import StreamConfig
from vaultloom.warehouse import IndexedWarehouse, KeyedTable, TableStore, Warehouse

_CACHE_COMPRESSION_SETTING = "spark.sql.inMemoryColumnarStorage.compressed"


def start_vault_load(
    stream: DataFrame,
    store: TableStore,
    descriptor: Descriptor,
    config: StreamConfig,
    run: Run | None = None,
    options: LoadOptions = LoadOptions(),
) -> StreamingQuery:
    """Start a query that runs a separate vault load for each micro-batch.

    The target tables are the only state, so known keys never expire and reprocessing a batch
    adds no rows. Without ``run``, each batch is stamped with the current time.

    With a :class:`Warehouse`, keys are looked up in indexes instead of scanning the vault. A
    satellite is read directly only when ``options.place_late_rows`` is enabled.
    """
    if options.delete or options.blind or not options.writes_everything:
        raise ValueError("a stream can only load what is new into all tables")
    if run and not descriptor.extraction.load_time_field:
        raise ValueError(
            "with one load time for all batches, no later change would be newer"
        )
    standard_layouts = [
        table.layout for table in descriptor.tables if table.name not in options.steps
    ]
    create_missing_tables(store, standard_layouts, extend=options.extend_tables)
    if isinstance(store, Warehouse):
        indexed_tables = [
            table
            for table in descriptor.tables
            if not (table.is_satellite and options.place_late_rows)
        ]
        store = IndexedWarehouse(store, indexed_tables)

    def load_batch(batch_df: DataFrame, _: int) -> None:
        load(store, descriptor, batch_df, run, options)

    # A query keeps the settings it starts with. Its caches last for one batch, so compression is not worth the cost.
    with default_setting(stream.sparkSession, _CACHE_COMPRESSION_SETTING, "false"):
        return config.for_each_batch(cast_shared_fields(stream, descriptor), load_batch)


class StreamingHistory:
    """Maintains an SCD Type 2 history of late and out-of-order satellite rows in the table ``name``.

    A late row can turn a previously unchanged row into a change, so the table retains a row for every
    key and load time, and flags those that start a validity period. Each batch reads only the rows
    for its keys and writes those that it inserts or updates.
    """

    def __init__(self, warehouse: Warehouse, satellite: Table, name: str) -> None:
        self._satellite = satellite
        fields = [
            Field(satellite.key),
            satellite.audit.load_time,
            satellite.audit.hash_diff,
            *satellite.fields,
        ]
        self._facts = StructType([field.column for field in fields]).add(
            SEQUENCE_COLUMN, "long"
        )
        schema = StructType(
            [*self._facts, *StructType.fromDDL("_opens BOOLEAN, _valid_to TIMESTAMP")]
        )
        self.table = KeyedTable(
            warehouse,
            satellite.namespace,
            name,
            schema,
            satellite.key,
            [satellite.load_time],
        )

    def start(self, rows: DataFrame, config: StreamConfig) -> StreamingQuery:
        """Start a query that merges each micro-batch into the history using :meth:`correct`."""
        return config.for_each_batch(rows, lambda batch_df, _: self.correct(batch_df))

    def correct(self, rows: DataFrame) -> None:
        """Merge rows into the history, keeping the row with the highest integer sequence per key and load time."""
        load_time = quoted(self._satellite.load_time)
        state = f"struct({identifier_list(self._satellite.attributes)})"
        sequence_expr = f"bigint({SEQUENCE_COLUMN if SEQUENCE_COLUMN in rows.columns else 'NULL'}) AS {SEQUENCE_COLUMN}"
        incoming_df = rows.selectExpr(
            *map(quoted, self._facts.names[:-1]), sequence_expr
        )

        def rebuild_history(stored_df: DataFrame) -> DataFrame:
            history = versions(
                stored_df.select(self._facts.names).union(incoming_df), self._satellite
            )
            history = history.with_previous(_before=state)
            changed_df = (
                history.where(f"NOT (_before <=> {state})")
                .with_next(_valid_to=load_time)
                .rows()
            )
            unchanged_df = history.where(f"_before <=> {state}").rows()
            return changed_df.selectExpr("*", "TRUE AS _opens").unionByName(
                unchanged_df, allowMissingColumns=True
            )

        self.table.merge(rows, rebuild_history)

    def read(self) -> DataFrame:
        """Return one row per validity period: key, ``valid_from``, an exclusive ``valid_to`` and the attributes."""
        satellite = self._satellite
        validity_exprs = (
            f"{quoted(satellite.load_time)} AS valid_from",
            "_valid_to AS valid_to",
        )
        changed_df = self.table.read().where("_opens")
        return changed_df.selectExpr(
            quoted(satellite.key), *validity_exprs, *map(quoted, satellite.attributes)
        )


def start_latest_upsert(
    rows: DataFrame, table: KeyedTable, order_by: Sequence[str], config: StreamConfig
) -> StreamingQuery:
    """Start a query that upserts the row with the highest ``order_by`` values per key, regardless of arrival order."""

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        table.merge(
            batch_df,
            lambda stored_df: merge_latest(stored_df, batch_df, table.key, order_by),
        )

    return config.for_each_batch(rows, upsert_batch)
