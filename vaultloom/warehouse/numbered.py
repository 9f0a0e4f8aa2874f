"""Tables that gain one numbered partition per run. Streaming queries use ``BatchTable`` instead."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from vaultloom.functions.sql import literal, quoted
from vaultloom.model import Layout, Partitioning
from vaultloom.warehouse.catalog import Warehouse


@dataclass(frozen=True)
class NumberedTable:
    """An exactly-once sink for rows without a key.

    A partition becomes visible only once fully written, and reusing a batch ID overwrites it.
    """

    warehouse: Warehouse
    namespace: str
    name: str
    number_column: str = "batch_id"

    def create(self, schema: StructType) -> Layout:
        """Create the table with ``schema`` plus the batch ID column if it does not exist."""
        layout = self._layout(
            StructType([*schema, StructField(self.number_column, LongType())])
        )
        self.warehouse.create(layout)
        return layout

    def write(self, batch_id: int, rows: DataFrame) -> None:
        """Overwrite the partition for ``batch_id`` with ``rows``, creating the table if needed."""
        batch_df = rows.selectExpr(
            "*", f"{literal(batch_id)} AS {quoted(self.number_column)}"
        )
        layout = self.create(rows.schema)
        self.warehouse.replace_partitions(layout, [batch_id], batch_df, arranged=True)

    def numbers(self) -> list[int]:
        """Return the batch IDs of the partitions that have received rows, in ascending order."""
        layout = self._layout(StructType())
        exists = self.warehouse.exists(layout)
        return sorted(map(int, self.warehouse.partitions(layout))) if exists else []

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Read one batch, or all batches if ``batch_id`` is omitted."""
        df = self.warehouse.table(self.namespace, self.name)
        if batch_id is not None:
            df = df.where(f"{quoted(self.number_column)} = {literal(batch_id)}")
        return df.drop(self.number_column)

    def _layout(self, schema: StructType) -> Layout:
        return Layout(
            self.namespace,
            self.name,
            schema,
            Partitioning.by_number(self.number_column),
        )
