"""Exactly-once streaming sink for rows without a key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from vaultloom.model import Layout, Partitioning
from vaultloom.storage import join_path
from vaultloom.warehouse.catalog import Warehouse
from vaultloom.warehouse.journal import Journal

# One day of micro-batches at the live trigger interval.
BATCHES_PER_PARTITION = 5760
_BATCH_GROUP_PARTITIONING = Partitioning(
    "batch_group", "BIGINT", f"batch_id DIV {BATCHES_PER_PARTITION}"
)
_QUERY_ID_PROPERTY = "sql.streaming.queryId"


class BatchTable:
    """A table appended to by a single streaming query, with roughly one partition per day.

    A journal records when each batch starts and commits. A committed batch is not written again.
    Rows from an uncommitted batch are hidden from readers and deleted before the batch is retried.
    """

    def __init__(self, warehouse: Warehouse, namespace: str, name: str) -> None:
        self._warehouse = warehouse
        self._namespace = namespace
        self._name = name
        self._journal = Journal(
            warehouse.spark, join_path(warehouse.folder(namespace, name), "_batches")
        )

    def create(self, schema: StructType) -> Layout:
        """Create the table with ``schema`` plus a ``batch_id`` column if it does not exist."""
        table_schema = StructType([*schema, StructField("batch_id", LongType())])
        layout = Layout(
            self._namespace, self._name, table_schema, _BATCH_GROUP_PARTITIONING
        )
        self._warehouse.create(layout)
        return layout

    def write(self, batch_id: int, rows: DataFrame) -> None:
        """Append the rows of batch ``batch_id``, creating the table if it does not exist."""
        layout = self.create(rows.schema)
        entry = {
            "stream": self._warehouse.spark.sparkContext.getLocalProperty(
                _QUERY_ID_PROPERTY
            ),
            "number": batch_id,
        }
        _, last_entry = self._journal.last()
        if last_entry and (
            last_entry["stream"] != entry["stream"] or last_entry["number"] > batch_id
        ):
            raise ValueError(
                f"{self._name} was filled from another checkpoint, whose batches would be mixed up"
            )
        if last_entry and last_entry["number"] == batch_id:
            if last_entry["finished"]:
                return
            partition_values = [batch_id // BATCHES_PER_PARTITION]
            committed_df = self._warehouse.read_partitions(
                layout, partition_values
            ).where(f"batch_id < {batch_id}")
            self._warehouse.replace_partitions(layout, partition_values, committed_df)
        self._journal.add({**entry, "finished": False})
        self._warehouse.append(
            layout, rows.selectExpr("*", f"{batch_id}L AS batch_id"), arranged=True
        )
        self._journal.add({**entry, "finished": True})

    def read(self) -> DataFrame:
        """Return the rows of all committed batches."""
        _, last_entry = self._journal.last()
        next_batch_id = (
            last_entry["number"] + last_entry["finished"] if last_entry else 0
        )
        df = self._warehouse.table(self._namespace, self._name)
        return df.where(f"batch_id < {next_batch_id}").drop(
            "batch_id", _BATCH_GROUP_PARTITIONING.column
        )
