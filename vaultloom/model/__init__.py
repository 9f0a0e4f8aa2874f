"""Load configuration: the source, vault model, audit columns and run metadata."""

from vaultloom.model.audit import AuditColumns, Run
from vaultloom.model.descriptor import Descriptor, Destination, Dialect, Extraction
from vaultloom.model.fields import DescriptorError, Field, Rules
from vaultloom.model.layout import Layout, Partitioning
from vaultloom.model.table import Kind, Table

__all__ = [
    "AuditColumns",
    "Descriptor",
    "DescriptorError",
    "Destination",
    "Dialect",
    "Extraction",
    "Field",
    "Kind",
    "Layout",
    "Partitioning",
    "Rules",
    "Run",
    "Table",
]
