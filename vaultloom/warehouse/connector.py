"""Access to an external warehouse through a caller-supplied connector."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from importlib import import_module
from typing import NamedTuple
from urllib.parse import urlparse

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vaultloom.functions.sql import quoted, require_columns
from vaultloom.model import (
    Descriptor,
    DescriptorError,
    Destination,
    Layout,
    Partitioning,
)
from vaultloom.model.fields import check_choice
from vaultloom.storage import exists, join_path, make_folder, unique_name
from vaultloom.warehouse.base import MissingTableError, TableStore
from vaultloom.warehouse.journal import Journal

# Data source error messages that indicate a missing table. Any other error is re-raised.
_NOT_FOUND_MESSAGES = (
    "PATH_NOT_FOUND",
    "TABLE_OR_VIEW_NOT_FOUND",
    "Not found: Table",
    "Not found: Dataset",
    "{name} not found",
)


class TableId(NamedTuple):
    """Identifier of an external table. If no project is set, the connector's default applies."""

    project: str | None
    dataset: str
    table: str = ""

    def __str__(self) -> str:
        return ".".join(filter(None, self))


class Connector(ABC):
    """Interface to an external warehouse. ``day_column`` is an optional timestamp column for daily partitioning."""

    @abstractmethod
    def create_dataset(self, dataset: TableId) -> None:
        """Create the dataset if it does not exist."""

    @abstractmethod
    def exists(self, table: TableId) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def create_table(
        self, table: TableId, schema: StructType, day_column: str | None
    ) -> None:
        """Create an empty table in an existing dataset."""

    @abstractmethod
    def drop_table(self, table: TableId) -> None:
        """Drop an existing table."""

    @abstractmethod
    def read(self, table: TableId) -> DataFrame:
        """Read all rows of an existing table."""

    @abstractmethod
    def append(self, table: TableId, rows: DataFrame, day_column: str | None) -> None:
        """Append rows to an existing table. The rows must include all of its columns."""


@dataclass(frozen=True)
class ConnectorWarehouse(TableStore):
    """A connector-backed table store for one ``project``, with one dataset per namespace.

    Tables that contain the ``load_time`` column are partitioned by day on that column.
    """

    spark: SparkSession
    connector: Connector
    project: str | None = None
    load_time: str = "ldts"

    @classmethod
    def for_descriptor(
        cls,
        spark: SparkSession,
        descriptor: Descriptor,
        connector: Connector | None = None,
    ) -> ConnectorWarehouse:
        """Create a warehouse for the descriptor's project. ``connector`` defaults to one for its destination."""
        destination = descriptor.destination
        if not (connector or destination):
            raise DescriptorError("the descriptor names no destination")
        connector = connector or DataSourceConnector.for_destination(spark, destination)
        return cls(
            spark,
            connector,
            destination and destination.project,
            descriptor.audit.load_time.name,
        )

    def exists(self, layout: Layout) -> bool:
        return self.connector.exists(self._id(layout))

    def scan(self, layout: Layout) -> DataFrame:
        self._require(layout)
        return self.connector.read(self._id(layout))

    def create(self, layout: Layout) -> bool:
        if self.exists(layout):
            return False
        self.connector.create_dataset(TableId(self.project, layout.namespace))
        self.connector.create_table(
            self._id(layout), layout.schema, self._day_column(layout)
        )
        return True

    def drop(self, layout: Layout) -> None:
        if self.exists(layout):
            self.connector.drop_table(self._id(layout))

    def append(
        self, layout: Layout, rows: DataFrame, *, arranged: bool = False
    ) -> None:
        self._require(layout)
        require_columns(rows, layout.columns)
        self.connector.append(
            self._id(layout),
            rows.selectExpr(*map(quoted, layout.columns)),
            self._day_column(layout),
        )

    def _id(self, layout: Layout) -> TableId:
        return TableId(self.project, layout.namespace, layout.name)

    def _day_column(self, layout: Layout) -> str | None:
        return self.load_time if self.load_time in layout.columns else None


@dataclass(frozen=True)
class DataSourceConnector(Connector):
    """Reads and appends through the Spark data source ``source``.

    Attributes:
        options: Returns the data source options for a table and its day column.
        execute: Runs a SQL statement in the warehouse, which a data source cannot do. If omitted,
            datasets must already exist and tables cannot be dropped.
    """

    spark: SparkSession
    source: str
    options: Callable[[TableId, str | None], Mapping[str, str]]
    execute: Callable[[str], object] | None = None

    @classmethod
    def for_destination(
        cls, spark: SparkSession, destination: Destination
    ) -> DataSourceConnector:
        """Create a BigQuery connector. Requires spark-bigquery and the google-cloud-bigquery package."""
        check_choice("destination database", destination.database, ["bigquery"])

        def build_options(table: TableId, day_column: str | None) -> dict[str, str]:
            options = {"table": str(table)}
            if destination.staging_folder:
                options["temporaryGcsBucket"] = urlparse(
                    destination.staging_folder
                ).netloc
            if day_column:
                options |= {"partitionField": day_column, "partitionType": "DAY"}
            return options

        def execute(statement: str) -> None:
            import_module("google.cloud.bigquery").Client(destination.project).query(
                statement
            ).result()

        return cls(spark, destination.database, build_options, execute)

    def create_dataset(self, dataset: TableId) -> None:
        if self.execute:
            self.execute(f"CREATE SCHEMA IF NOT EXISTS {quoted(str(dataset))}")

    def exists(self, table: TableId) -> bool:
        try:
            return bool(self.read(table).columns)
        except (AnalysisException, Py4JJavaError) as exc:
            if any(
                message.format(name=table.table) in str(exc)
                for message in _NOT_FOUND_MESSAGES
            ):
                return False
            raise

    def create_table(
        self, table: TableId, schema: StructType, day_column: str | None
    ) -> None:
        self.append(table, self.spark.createDataFrame([], schema), day_column)

    def drop_table(self, table: TableId) -> None:
        if not self.execute:
            raise PermissionError(
                f"this connector cannot run statements, and so cannot drop {table}"
            )
        self.execute(f"DROP TABLE IF EXISTS {quoted(str(table))}")

    def read(self, table: TableId) -> DataFrame:
        return (
            self.spark.read.format(self.source)
            .options(**self.options(table, None))
            .load()
        )

    def append(self, table: TableId, rows: DataFrame, day_column: str | None) -> None:
        rows.write.format(self.source).options(**self.options(table, day_column)).mode(
            "append"
        ).save()


@dataclass(frozen=True)
class FolderConnector(Connector):
    """Stores tables as files under ``root/project/dataset/table``, without a catalog.

    Dropping a table writes a tombstone to its journal and leaves its files for later cleanup.
    """

    spark: SparkSession
    root: str
    file_format: str = "parquet"

    def create_dataset(self, dataset: TableId) -> None:
        make_folder(self.spark, self._folder(dataset))

    def exists(self, table: TableId) -> bool:
        return self._journal(table).last()[1] is not None

    def create_table(
        self, table: TableId, schema: StructType, day_column: str | None
    ) -> None:
        if not exists(self.spark, self._folder(table._replace(table=""))):
            raise MissingTableError(f"there is no dataset for {table}")
        folder = unique_name("data")
        make_folder(self.spark, self._folder(table, folder))
        self._journal(table).add({"schema": schema.jsonValue(), "folder": folder})

    def drop_table(self, table: TableId) -> None:
        self._journal(table).add(None)

    def read(self, table: TableId) -> DataFrame:
        _, state = self._journal(table).last()
        return self.spark.read.load(
            self._folder(table, state["folder"]),
            self.file_format,
            StructType.fromJson(state["schema"]),
        )

    def append(self, table: TableId, rows: DataFrame, day_column: str | None) -> None:
        writer = rows.write
        if day_column:
            partition = Partitioning.by_day(day_column)
            df = rows.withColumn(partition.column, F.expr(partition.expression)).hint(
                "rebalance", partition.column
            )
            writer = df.write.partitionBy(partition.column)
        writer.save(
            self._folder(table, self._journal(table).last()[1]["folder"]),
            self.file_format,
            "append",
        )

    def _folder(self, table: TableId, *parts: str) -> str:
        return join_path(self.root, *filter(None, table), *parts)

    def _journal(self, table: TableId) -> Journal:
        return Journal(self.spark, self._folder(table, "_journal"))
