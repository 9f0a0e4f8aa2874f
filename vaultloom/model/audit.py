"""Audit column definitions and the run metadata that populates them."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, datetime

from vaultloom.model.fields import Field, check_choice

# Maps audit config keys to AuditColumns attributes.
_ROLES = {
    "hdiff": "hash_diff",
    "ldts": "load_time",
    "rsrc": "record_source",
    "is_deleted": "deleted",
    "job_instance": "job_id",
}


@dataclass(frozen=True)
class AuditColumns:
    """The name and type of each audit column."""

    hash_diff: Field = Field("hdiff")
    load_time: Field = Field("ldts", "TIMESTAMP")
    record_source: Field = Field("rsrc")
    deleted: Field = Field("meta_is_deleted", "BOOL")
    job_id: Field = Field("meta_job_instance_id", "INTEGER")

    @classmethod
    def from_dict(cls, config: Mapping) -> AuditColumns:
        """Parse ``{"technical_fields": {role: {"name": ..., "type": ...}}}``.

        Omitted roles keep their defaults.
        """
        overrides = {}
        for role, column in config["technical_fields"].items():
            check_choice("audit role", role, _ROLES)
            overrides[_ROLES[role]] = Field(column["name"], column["type"].upper())
        return cls(**overrides)

    @property
    def trailing(self) -> tuple[Field, ...]:
        """The last four columns of every vault table."""
        return self.load_time, self.record_source, self.deleted, self.job_id


@dataclass(frozen=True)
class Run:
    """One execution of a load. Both values are fixed up front, so retries write the same rows."""

    load_time: datetime
    job_id: int

    @classmethod
    def at(cls, load_time: datetime) -> Run:
        """Create a run whose job ID is ``load_time`` in epoch seconds. Naive datetimes are treated as UTC."""
        load_time = load_time.replace(tzinfo=load_time.tzinfo or UTC)
        return cls(load_time, int(load_time.timestamp()))

    @classmethod
    def now(cls) -> Run:
        """Create a run that starts at the current time."""
        return cls.at(datetime.now(UTC))
