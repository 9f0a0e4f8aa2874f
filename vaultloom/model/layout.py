"""Physical table layout: name, schema and partitioning."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from vaultloom.functions.sql import quoted
from vaultloom.functions.times import utc_day


@dataclass(frozen=True)
class Partitioning:
    """A partition column and the SQL expression that derives it from a row."""

    column: str
    data_type: str
    expression: str

    @classmethod
    def by_day(cls, time_column: str) -> Partitioning:
        """Partition by the UTC date of a timestamp column."""
        return cls("load_date", "DATE", utc_day(quoted(time_column)))

    @classmethod
    def by_number(cls, column: str) -> Partitioning:
        """Partition by an integer column, such as a job or batch ID."""
        return cls(column, "BIGINT", quoted(column))

    def values_of(self, rows: DataFrame) -> list:
        """Collect the distinct partition values of ``rows``."""
        return [
            value for (value,) in rows.selectExpr(self.expression).distinct().collect()
        ]


@dataclass(frozen=True)
class Layout:
    """A table definition as exposed to readers. ``key`` is the optional bucketing column."""

    namespace: str
    name: str
    schema: StructType
    partitioning: Partitioning | None = None
    key: str | None = None

    @property
    def columns(self) -> list[str]:
        """The column names in order, excluding any column used only for partitioning."""
        return self.schema.fieldNames()
