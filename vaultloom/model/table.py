"""Hubs, links and satellites."""

from __future__ import annotations

from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql.types import StructType

from vaultloom.model.audit import AuditColumns
from vaultloom.model.fields import DescriptorError, Field, check_name
from vaultloom.model.layout import Layout, Partitioning


class Kind(StrEnum):
    """The three vault table types, in load order."""

    HUB = "hub"
    LINK = "link"
    SATELLITE = "sat"


@dataclass(frozen=True)
class Table:
    """A vault table with its parents resolved.

    For a hub, ``key_fields`` is the business key. For a link, it lists the dependent child keys that
    distinguish multiple relationships between the same parents, such as a person's role in a movie.
    """

    namespace: str
    name: str
    kind: Kind
    key: str
    key_fields: tuple[str, ...] = ()
    parents: tuple[Table, ...] = ()
    fields: tuple[Field, ...] = ()
    audit: AuditColumns = AuditColumns()

    def __post_init__(self) -> None:
        check_name(self.namespace)
        check_name(self.name)
        layout = self.layout
        columns = [
            name.lower() for name in (*layout.columns, layout.partitioning.column)
        ]
        if self.kind is Kind.HUB and (self.parents or not self.key_fields):
            raise DescriptorError(f"hub {self.name} needs a business key and no parent")
        if self.kind is Kind.LINK and not self.parents:
            raise DescriptorError(f"link {self.name} needs parents")
        if self.is_satellite and (len(self.parents) != 1 or self.key_fields):
            raise DescriptorError(
                f"satellite {self.name} needs one parent and no business key"
            )
        if any(parent.is_satellite for parent in self.parents):
            raise DescriptorError(f"{self.name} has a satellite as its parent")
        if len(set(columns)) < len(columns):
            raise DescriptorError(f"{self.name} would have a column twice: {columns}")
        if self.audit.load_time.type != "TIMESTAMP":
            raise DescriptorError(
                "vault tables are partitioned by a load time of type TIMESTAMP"
            )

    @property
    def is_satellite(self) -> bool:
        """Whether the table is a satellite, which stores attribute history."""
        return self.kind is Kind.SATELLITE

    @property
    def business_key(self) -> tuple[str, ...]:
        """The hash key's input fields: each parent's in order, then the table's own."""
        inherited = (name for parent in self.parents for name in parent.business_key)
        return *inherited, *self.key_fields

    @property
    def hubs(self) -> tuple[Table, ...]:
        """All ancestor hubs, or the table itself if it is a hub."""
        return tuple(hub for parent in self.parents for hub in parent.hubs) or (self,)

    @property
    def depth(self) -> int:
        """The length of the table's longest chain of ancestors."""
        return max((parent.depth + 1 for parent in self.parents), default=0)

    @property
    def parent_keys(self) -> dict[str, Table]:
        """A mapping from each foreign key column to the parent table it references."""
        if self.is_satellite:
            return {self.key: self.parents[0]}
        return {parent.key: parent for parent in self.parents}

    @property
    def attributes(self) -> list[str]:
        """The names of the source fields that the table stores."""
        return [field.name for field in self.fields]

    @property
    def load_time(self) -> str:
        """The name of the load time column."""
        return self.audit.load_time.name

    @property
    def hash_diff(self) -> str:
        """The name of a satellite's hashdiff column."""
        return self.audit.hash_diff.name

    @property
    def layout(self) -> Layout:
        """The table layout: hash key, parent keys (links), fields, hashdiff (satellites), audit columns."""
        key_tables = (self,) if self.is_satellite else (self, *self.parents)
        fields = [
            *(
                Field(t.key, description=f"Hash of {', '.join(t.business_key)}")
                for t in key_tables
            ),
            *self.fields,
            *([self.audit.hash_diff] if self.is_satellite else []),
            *self.audit.trailing,
        ]
        schema = StructType([field.column for field in fields])
        partitioning = Partitioning.by_day(self.load_time)
        return Layout(self.namespace, self.name, schema, partitioning, self.key)
