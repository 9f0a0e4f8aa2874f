"""Table stores backed by a root directory, an external warehouse or plain DataFrames."""

from vaultloom.warehouse.base import (
    MissingTableError,
    Snapshot,
    TableStore,
    UnknownStateError,
)
from vaultloom.warehouse.batches import BatchTable
from vaultloom.warehouse.catalog import Warehouse
from vaultloom.warehouse.connector import (
    Connector,
    ConnectorWarehouse,
    DataSourceConnector,
    FolderConnector,
    TableId,
)
from vaultloom.warehouse.indexed import IndexedWarehouse
from vaultloom.warehouse.keyed import KeyedTable
from vaultloom.warehouse.numbered import NumberedTable

__all__ = [
    "BatchTable",
    "Connector",
    "ConnectorWarehouse",
    "DataSourceConnector",
    "FolderConnector",
    "IndexedWarehouse",
    "KeyedTable",
    "MissingTableError",
    "NumberedTable",
    "Snapshot",
    "TableId",
    "TableStore",
    "UnknownStateError",
    "Warehouse",
]
