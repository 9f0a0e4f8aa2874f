"""Source fields and their cleaning rules."""

from __future__ import annotations

import re
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql.types import StructField

from vaultloom.functions.types import SPARK_TYPES


class DescriptorError(ValueError):
    """Raised when a descriptor or audit configuration is invalid."""


def check_name(name: str) -> None:
    """Validate a table or column name. A leading underscore is reserved."""
    if not re.fullmatch(r"[^\W_]\w*", name):
        raise DescriptorError(
            f"{name!r} is not a name of letters, digits and inner underscores"
        )


def check_choice(label: str, value: object, choices: Collection) -> None:
    """Raise :class:`DescriptorError` if ``value`` is not in ``choices``."""
    if value not in choices:
        raise DescriptorError(
            f"unknown {label} {value!r}; expected one of {list(choices)}"
        )


@dataclass(frozen=True)
class Rules:
    """Hard rules for cleaning raw text, applied in this order before casting and hashing."""

    trim: bool = False
    upper: bool = False
    null_markers: Collection[str] = ()


@dataclass(frozen=True)
class Field:
    """A named, typed column.

    A record is not loaded if a ``required`` field is blank. An ``optional_column`` may be
    missing from a file's header, in which case it is read as null.
    """

    name: str
    type: str = "STRING"
    required: bool = False
    rules: Rules = Rules()
    description: str = ""
    optional_column: bool = False

    def __post_init__(self) -> None:
        check_name(self.name)
        check_choice(f"type of {self.name}", self.type, SPARK_TYPES)

    @property
    def column(self) -> StructField:
        """The nullable table column that stores this field."""
        metadata = {"comment": self.description} if self.description else None
        return StructField(self.name, SPARK_TYPES[self.type], metadata=metadata)
