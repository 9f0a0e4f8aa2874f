"""Load a source incrementally, using a high-water mark or consecutive time ranges."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vaultloom.functions.sql import quoted
from vaultloom.functions.times import SECONDS_PER_DAY, period_number
from vaultloom.model import Field, Layout
from vaultloom.warehouse import NumberedTable, TableStore


@dataclass(frozen=True)
class HighWaterMark:
    """The maximum loaded value of ``field``, stored in a table with one row per extraction."""

    store: TableStore
    namespace: str
    name: str
    field: Field

    def above(self, rows: DataFrame) -> DataFrame:
        """Return the rows strictly above the high-water mark, adding it as ``previous_mark``.

        Returns all rows if no mark exists. The filter uses a literal, so that a typed source
        can skip whole files through predicate pushdown.
        """
        mark = None
        if self.store.exists(self._layout):
            mark = (
                self.store.read(self._layout)
                .agg(F.max(self.field.name))
                .toArrow()[0][0]
                .as_py()
            )
        mark_literal = F.lit(mark).cast(self.field.column.dataType)
        increment = (
            rows if mark is None else rows.where(F.col(self.field.name) > mark_literal)
        )
        return increment.withColumn("previous_mark", mark_literal)

    def advance(self, loaded_df: DataFrame) -> None:
        """Advance the mark to the maximum value in ``loaded_df``. Call only after those rows are committed."""
        self.store.create(self._layout)
        self.store.append(
            self._layout, loaded_df.agg(F.max(self.field.name).alias(self.field.name))
        )

    def reset(self) -> None:
        """Clear the mark, so that the next extraction is a full load."""
        self.store.drop(self._layout)

    @property
    def _layout(self) -> Layout:
        return Layout(self.namespace, self.name, StructType([self.field.column]))


def extract_increment(
    source: DataFrame, mark: HighWaterMark, target: NumberedTable, part_number: int
) -> DataFrame:
    """Write the rows above ``mark`` to ``target`` under ``part_number``, then advance the mark.

    If a run fails between the two steps, the retry finds the existing part and only advances the mark.
    """
    if part_number not in target.numbers():
        target.write(part_number, mark.above(source))
    increment = target.read(part_number)
    mark.advance(increment)
    return increment


def split_by_days(rows: DataFrame, time: str, num_batches: int = 3) -> list[DataFrame]:
    """Split a backlog into chronological batches with roughly equal numbers of whole UTC days."""
    day_sql = period_number(quoted(time), SECONDS_PER_DAY)
    return _split(
        rows,
        day_sql,
        lambda bound: f"{quoted(time)} < timestamp_seconds({(bound + 1) * SECONDS_PER_DAY})",
        num_batches,
    )


def split_by_time(rows: DataFrame, time: str, num_batches: int = 3) -> list[DataFrame]:
    """Split a backlog into chronological batches with roughly equal numbers of distinct timestamps."""
    column = quoted(time)
    return _split(
        rows,
        f"unix_micros({column})",
        lambda bound: f"{column} <= timestamp_micros({bound})",
        num_batches,
    )


def split_by_number(
    rows: DataFrame, column: str, num_batches: int = 3
) -> list[DataFrame]:
    """Split a backlog into batches ordered by an integer column."""
    return _split(
        rows, quoted(column), lambda bound: f"{quoted(column)} <= {bound}", num_batches
    )


def _split(
    rows: DataFrame,
    key_sql: str,
    build_predicate: Callable[[int], str],
    num_batches: int,
) -> list[DataFrame]:
    """Split rows into ranges of ``key_sql``. Equal keys share a batch, so low cardinality yields fewer batches."""
    keys = rows.selectExpr(f"{key_sql} AS position").distinct()
    (upper_bounds,) = keys.agg(
        F.percentile_approx(
            "position", [i / num_batches for i in range(1, num_batches + 1)]
        )
    ).first()
    batches = []
    for predicate in map(build_predicate, sorted(set(upper_bounds or ()))[:-1]):
        batches.append(rows.where(predicate))
        rows = rows.where(f"NOT ({predicate}) OR {key_sql} IS NULL")
    return [*batches, rows]
