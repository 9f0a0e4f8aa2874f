"""Temporal operators: as-of joins, bitemporal queries and point-in-time (PIT) tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.execution import union_all
from vaultloom.functions.sql import literal, identifier_list, quoted
from vaultloom.functions.times import floor_div
from vaultloom.model import Table
from vaultloom.operators.skew import skew_join
from vaultloom.operators.timeline import Timeline


def as_of_join(
    rows: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    row_time: str,
    fact_time: str,
    output_column: str = "fact",
) -> DataFrame:
    """Join each row to the latest fact for its key at or before ``row_time``.

    ``output_column`` is a struct of the non-key columns of ``facts``, or null if nothing matches.
    Timestamp ties are broken by the highest values in those columns. To avoid a many-to-many
    join, lookup timestamps are unioned with the facts, sorted by time and forward-filled.
    """
    key_columns = [quoted(key) for key in keys]
    fact_struct = f"struct({identifier_list(column for column in facts.columns if column not in keys)})"
    # Double the timestamps so that adding 1 sorts a lookup just after facts with the same timestamp.
    rows = rows.selectExpr("*", f"unix_micros({quoted(row_time)}) * 2 + 1 AS _tick")
    fact_events_df = facts.selectExpr(
        *key_columns,
        f"unix_micros({quoted(fact_time)}) * 2 AS _tick",
        f"{fact_struct} AS _fact",
    )
    events_df = fact_events_df.unionByName(
        rows.select(*keys, "_tick"), allowMissingColumns=True
    )
    matches = (
        Timeline.of(events_df.where("_tick IS NOT NULL"), keys, "_tick")
        .one_per_time(["_fact"])
        .with_latest(output_column, "_fact")
        .where("_fact IS NULL")
        .drop("_fact")
    )
    return skew_join(rows, matches.rows(), [*keys, "_tick"]).drop("_tick")


def find_restatements(
    facts: DataFrame, key: str, valid_time: str, known_time: str, as_of: datetime
) -> DataFrame:
    """Return each key's fact effective at ``as_of``, as known ``then`` and as known ``now``.

    Both are structs of ``valid_time`` and the remaining columns, whose highest values break ties.
    """
    value_columns = [
        name for name in facts.columns if name not in (key, valid_time, known_time)
    ]
    latest_expr = f"max(struct({identifier_list([valid_time, *value_columns])}))"
    as_of_literal = literal(as_of)
    return (
        facts.where(f"{quoted(valid_time)} <= {as_of_literal}")
        .groupBy(key)
        .agg(
            F.expr(
                f"{latest_expr} FILTER (WHERE {quoted(known_time)} <= {as_of_literal})"
            ).alias("then"),
            F.expr(latest_expr).alias("now"),
        )
    )


def build_pit_table(
    hub_rows: DataFrame,
    hub: Table,
    pointers: Mapping[str, DataFrame],
    start: datetime,
    end: datetime,
    interval: timedelta = timedelta(days=1),
) -> DataFrame:
    """Build a PIT table of the load times effective for each hub key at each ``snapshot_ts``.

    ``pointers`` maps each output column to a table containing the hub key and a load time. A key's
    snapshots begin at its first hub row. Rows are pre-aggregated by the first snapshot they are
    visible in, so the window processes at most one row per key and snapshot.
    """
    key = quoted(hub.key)
    interval_micros = interval // timedelta(microseconds=1)
    last_index = (end - start) // interval
    start_micros = f"unix_micros({literal(start)})"
    sources = {"_hub": hub_rows, **pointers}
    events_df = union_all(
        df.selectExpr(
            key, f"{quoted(hub.load_time)} AS _time", f"{source_index} AS _source"
        )
        for source_index, df in enumerate(sources.values())
    )
    first_index_expr = f"greatest(-{floor_div(f'{start_micros} - unix_micros(_time)', interval_micros)}, 0)"
    latest_load_times = (
        F.expr(f"max(_time) FILTER (WHERE _source = {source_index})").alias(name)
        for source_index, name in enumerate(sources)
    )
    window = f"OVER (PARTITION BY {key} ORDER BY _from)"
    return (
        events_df.selectExpr("*", f"{first_index_expr} AS _from")
        .where(f"_from <= {last_index}")
        .groupBy(hub.key, "_from")
        .agg(*latest_load_times)
        .selectExpr(
            key,
            "_from",
            f"coalesce(lead(_from) {window} - 1, {last_index}) AS _to",
            *(f"max({quoted(name)}) {window} AS {quoted(name)}" for name in sources),
        )
        .where("_hub IS NOT NULL")
        .selectExpr("*", "explode(sequence(_from, _to)) AS _snapshot")
        .selectExpr(
            key,
            f"timestamp_micros({start_micros} + _snapshot * {interval_micros}) AS snapshot_ts",
            *map(quoted, pointers),
        )
    )
