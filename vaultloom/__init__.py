"""Load and maintain a Data Vault on Spark, from a descriptor of its hubs, links and satellites."""

from vaultloom.model import AuditColumns, Descriptor, DescriptorError, Run
from vaultloom.plans.files import load_files, read_descriptor
from vaultloom.plans.load import Feed, LoadOptions, LoadPlan, load, load_feeds
from vaultloom.session import get_session
from vaultloom.warehouse import ConnectorWarehouse, Snapshot, Warehouse

__all__ = [
    "AuditColumns",
    "ConnectorWarehouse",
    "Descriptor",
    "DescriptorError",
    "Feed",
    "LoadOptions",
    "LoadPlan",
    "Run",
    "Snapshot",
    "Warehouse",
    "get_session",
    "load",
    "load_feeds",
    "load_files",
    "read_descriptor",
]
