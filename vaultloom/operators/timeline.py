"""Skew-tolerant window operations over each key's rows in time order.

A window processes all rows of a key in one task. That is the fastest plan for non-hot keys: any
chain of the operations below needs only one shuffle and one sort. Hot keys are instead split into
time slices with equal row counts. Each operation runs within the slices, then again over just the
first and last row of each slice to propagate values across slice boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.functions.sql import identifier_list, quoted, with_columns
from vaultloom.operators.ranking import first_per_key
from vaultloom.operators.skew import (
    HotKeys,
    sample_by_filter,
    find_hot_keys,
    get_shuffle_task_count,
)

Step = Callable[[DataFrame], DataFrame]

_SLICES_PER_TASK = 8
_SAMPLED_PER_SLICE = 20
_BOUNDARY_COLUMNS = ("_opens_slice", "_closes_slice", "_lane")
_CUMULATIVE_FRAME = "ROWS UNBOUNDED PRECEDING"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def unchanged(rows: DataFrame) -> DataFrame:
    """Return the input unchanged (identity transformation)."""
    return rows


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by ``keys`` and ordered by ``time``. Chain operations, then call :meth:`rows`.

    ``time`` must be a non-null timestamp or numeric column. Operations that reference other rows
    require it to be unique per key, which :meth:`one_per_time` ensures.
    """

    keys: Sequence[str]
    time: str
    hot_keys: HotKeys
    ordinary: DataFrame
    sliced: DataFrame | None = None
    has_crowded_times: bool = False

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str], time: str) -> Timeline:
        """Create a timeline, sampling the key columns of ``rows`` to detect hot keys."""
        hot_keys = find_hot_keys(rows, keys)
        if not hot_keys:
            return cls(keys, time, hot_keys, rows)
        num_slices = _SLICES_PER_TASK * get_shuffle_task_count(rows.sparkSession)
        fractions = [f"{i / num_slices}D" for i in range(1, num_slices)]
        time_expr = f"double({quoted(time)})"
        quantiles_expr = f"percentile_approx({time_expr}, array({', '.join(fractions)}), {4 * num_slices})"
        sample_df = sample_by_filter(
            rows, _SAMPLED_PER_SLICE * num_slices / hot_keys.rows
        )
        (boundaries,) = (
            sample_df.where(hot_keys.condition).selectExpr(quantiles_expr).first()
        )
        boundaries = sorted(set(boundaries or [0.0]))
        sliced_df = rows.where(hot_keys.condition).selectExpr(
            "*", f"{_bisect_sql(boundaries, time_expr)} AS _slice"
        )
        # Duplicate quantiles mean that a single time value has more rows than a slice should hold.
        has_time_skew = len(boundaries) < len(fractions)
        return cls(
            keys,
            time,
            hot_keys,
            rows.where(f"NOT {hot_keys.condition}"),
            sliced_df,
            has_time_skew,
        )

    def rows(self, partitioner: Step = unchanged) -> DataFrame:
        """Return all rows, applying ``partitioner`` separately to non-hot and hot keys."""
        if self.sliced is None:
            return partitioner(self.ordinary)
        return partitioner(self.ordinary).unionByName(
            partitioner(self.sliced.drop("_slice"))
        )

    def where(self, condition: str) -> Timeline:
        """Filter rows by a SQL condition."""
        return self._apply(lambda rows: rows.where(condition))

    def drop(self, *columns: str) -> Timeline:
        """Drop the given columns."""
        return self._apply(lambda rows: rows.drop(*columns))

    def join(self, lookup_df: DataFrame) -> Timeline:
        """Left join ``lookup_df``, which must have at most one row per key."""
        keys = list(self.keys)

        def join_sliced(rows: DataFrame) -> DataFrame:
            # Safe to broadcast: one row per hot key, and at most twice as many hot keys as tasks.
            return rows.join(
                F.broadcast(lookup_df.where(self.hot_keys.condition)), keys, "left"
            )

        return self._apply(lambda rows: rows.join(lookup_df, keys, "left"), join_sliced)

    def one_per_time(self, tiebreak_columns: Sequence[str]) -> Timeline:
        """Deduplicate by key and time, keeping the row with the highest ``tiebreak_columns``."""
        time = quoted(self.time)
        order_by = identifier_list([self.time, *tiebreak_columns])

        def deduplicate(rows: DataFrame, *extra_keys: str) -> DataFrame:
            window = f"PARTITION BY {identifier_list([*self.keys, *extra_keys])} ORDER BY {order_by}"
            flagged_df = rows.selectExpr(
                "*", f"lead({time}) OVER ({window}) <=> {time} AS _beaten"
            )
            return flagged_df.where("NOT _beaten").drop("_beaten")

        def deduplicate_sliced(rows: DataFrame) -> DataFrame:
            if self.has_crowded_times:
                # Slicing cannot split rows with the same time, so reduce them before any shuffle.
                return first_per_key(
                    rows, [*self.keys, self.time], greatest=tiebreak_columns
                )
            return deduplicate(rows, "_slice")

        return self._apply(deduplicate, deduplicate_sliced)

    def with_previous(self, **expressions: str) -> Timeline:
        """Add SQL expressions evaluated on the previous row (lag), or null on a key's first row."""
        return self._with_neighbour("lag", "_opens_slice", expressions)

    def with_next(self, **expressions: str) -> Timeline:
        """Add SQL expressions evaluated on the next row (lead), or null on a key's last row."""
        return self._with_neighbour("lead", "_closes_slice", expressions)

    def with_number(self, name: str) -> Timeline:
        """Add a 1-based row number within each key."""
        return self._with_running(
            name, "sum({})", "1", "coalesce({earlier}, 0) + {own}"
        )

    def with_latest(self, name: str, expression: str) -> Timeline:
        """Forward-fill a SQL expression: add its last non-null value up to and including each row."""
        return self._with_running(
            name, "last({}, TRUE)", expression, "coalesce({own}, {earlier})"
        )

    def changes(self, columns: Sequence[str]) -> Timeline:
        """Drop consecutive duplicates of ``columns`` within each key: A, A, B, A becomes A, B, A."""
        state = f"struct({identifier_list(columns)})"
        return (
            self.with_previous(_before=state)
            .where(f"NOT (_before <=> {state})")
            .drop("_before")
        )

    def _apply(self, step: Step, sliced_step: Step | None = None) -> Timeline:
        return replace(
            self,
            ordinary=step(self.ordinary),
            sliced=None if self.sliced is None else (sliced_step or step)(self.sliced),
        )

    def _with_neighbour(
        self, offset_func: str, boundary_flag: str, expressions: Mapping[str, str]
    ) -> Timeline:
        def shift(rows: DataFrame, window: str) -> DataFrame:
            shifted_exprs = (
                f"{offset_func}({expr}) {window} AS {name}"
                for name, expr in expressions.items()
            )
            return rows.selectExpr("*", *shifted_exprs)

        def shift_sliced(rows: DataFrame) -> DataFrame:
            boundary_exprs = {
                name: f"IF({boundary_flag}, {offset_func}({expr}) {self._over_ends()}, {name})"
                for name, expr in expressions.items()
            }
            shifted_df = self._grouped(
                shift(self._with_slice_ends(rows), self._over_slice()), "_lane"
            )
            return with_columns(shifted_df, boundary_exprs).drop(*_BOUNDARY_COLUMNS)

        return self._apply(lambda rows: shift(rows, self._over()), shift_sliced)

    def _with_running(
        self, name: str, agg_template: str, value_expr: str, merge_template: str
    ) -> Timeline:
        """Add a running aggregate. ``merge_template`` combines the prior and current slices' results."""
        agg_expr = agg_template.format(value_expr)

        def aggregate(rows: DataFrame) -> DataFrame:
            return rows.selectExpr(
                "*", f"{agg_expr} {self._over(_CUMULATIVE_FRAME)} AS {name}"
            )

        def aggregate_sliced(rows: DataFrame) -> DataFrame:
            totals_expr = agg_template.format("IF(_closes_slice, _own, NULL)")
            prior_total_expr = f"first(_earlier) {self._over_slice(_CUMULATIVE_FRAME)}"
            return (
                self._with_slice_ends(rows)
                .selectExpr(
                    "*", f"{agg_expr} {self._over_slice(_CUMULATIVE_FRAME)} AS _own"
                )
                .transform(self._grouped, "_lane")
                .selectExpr(
                    "*",
                    f"{totals_expr} {self._over_ends(_PRECEDING_FRAME)} AS _earlier",
                )
                .transform(self._grouped, "_slice")
                .selectExpr(
                    "*",
                    f"{merge_template.format(own='_own', earlier=prior_total_expr)} AS {name}",
                )
                .drop("_own", "_earlier", *_BOUNDARY_COLUMNS)
            )

        return self._apply(aggregate, aggregate_sliced)

    def _with_slice_ends(self, rows: DataFrame) -> DataFrame:
        """Flag each slice's first and last row. These share one ``_lane``; other rows use their slice ID."""
        return rows.selectExpr(
            "*",
            f"lag(_slice) {self._over_slice()} IS NULL AS _opens_slice",
            f"lead(_slice) {self._over_slice()} IS NULL AS _closes_slice",
        ).selectExpr("*", "IF(_opens_slice OR _closes_slice, NULL, _slice) AS _lane")

    def _grouped(self, rows: DataFrame, column: str) -> DataFrame:
        """Repartition with an explicit partition count. A single key's rows compress so well that
        Spark, which sizes partitions by bytes, would otherwise coalesce them again."""
        return rows.repartition(
            get_shuffle_task_count(rows.sparkSession), *self.keys, column
        )

    def _over(self, frame: str = "", *extra_keys: str) -> str:
        partition_by = ", ".join([identifier_list(self.keys), *extra_keys])
        return (
            f"OVER (PARTITION BY {partition_by} ORDER BY {quoted(self.time)} {frame})"
        )

    def _over_slice(self, frame: str = "") -> str:
        return self._over(frame, "_slice")

    def _over_ends(self, frame: str = "") -> str:
        return self._over(frame, "_lane")


def _bisect_sql(boundaries: Sequence[float], value_expr: str) -> str:
    """Build a SQL binary search that counts the sorted ``boundaries`` at or below ``value_expr``."""
    array_expr = (
        f"CAST(split('{' '.join(map(repr, boundaries))}', ' ') AS ARRAY<DOUBLE>)"
    )
    strides = ", ".join(
        str(1 << bit) for bit in reversed(range(len(boundaries).bit_length()))
    )
    increment_expr = f"IF({value_expr} >= try_element_at({array_expr}, _passed + _stride), _stride, 0)"
    return f"aggregate(array({strides}), 0, (_passed, _stride) -> _passed + {increment_expr})"
