"""Upsert rows into tables that hold one row per key.

Each function takes the stored rows for the affected keys and returns the merged result.
Merges are idempotent, so an interrupted merge can safely be retried.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vaultloom.functions.sql import identifier_list, quoted
from vaultloom.functions.times import utc_day
from vaultloom.model import Table
from vaultloom.operators.history import get_current_versions, get_tiebreak_columns
from vaultloom.operators.ranking import first_per_key
from vaultloom.operators.timeline import Timeline


def merge_latest(
    stored: DataFrame, rows: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Keep the row with the highest ``order_by`` per key, so older rows never overwrite newer ones."""
    return first_per_key(stored.unionByName(rows), [key], greatest=order_by)


def tracking_schema(key: str) -> StructType:
    """Return the schema of a key tracking table. ``days`` lists the UTC days already merged."""
    return StructType.fromDDL(
        f"{quoted(key)} STRING, first_seen TIMESTAMP, last_seen TIMESTAMP,"
        " days_seen BIGINT, records BIGINT, days ARRAY<DATE>"
    )


def merge_sightings(
    stored: DataFrame, rows: DataFrame, key: str, time: str, record_id: str
) -> DataFrame:
    """Merge complete UTC days of key occurrences into a table with :func:`tracking_schema`.

    Days may arrive in any order or batching. Days already counted for a key are skipped.
    """
    daily_df = (
        rows.selectExpr(
            identifier_list([key]), f"{quoted(time)} AS seen", quoted(record_id)
        )
        .groupBy(key, F.expr(f"{utc_day('seen')} AS day"))
        .agg(
            F.min("seen").alias("first_seen"),
            F.max("seen").alias("last_seen"),
            F.count_distinct(record_id).alias("records"),
        )
    )
    new_days_df = (
        daily_df.join(stored.select(key, "days"), key, "left")
        .where("days IS NULL OR NOT array_contains(days, day)")
        .selectExpr("* EXCEPT (day, days)", "1L AS days_seen", "array(day) AS days")
    )
    return (
        stored.unionByName(new_days_df)
        .groupBy(key)
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("days_seen").alias("days_seen"),
            F.sum("records").alias("records"),
            F.expr("sort_array(flatten(collect_list(days))) AS days"),
        )
    )


def build_initial_dimension(stored: DataFrame, satellite: Table) -> DataFrame:
    """Build a current-state dimension: key, attributes, load time and ``last_action = 'stored'``."""
    columns = map(quoted, (satellite.key, *satellite.attributes, satellite.load_time))
    return get_current_versions(stored, satellite).selectExpr(
        *columns, "'stored' AS last_action"
    )


def merge_dimension(
    dimension: DataFrame, rows: DataFrame, satellite: Table
) -> DataFrame:
    """Upsert any number of batches at once, with the same result as merging them sequentially.

    New keys are ``inserted``. Existing keys are ``updated`` by a later row with different
    attribute values. Keys absent from the batches are left unchanged.
    """
    key = quoted(satellite.key)
    time = quoted(satellite.load_time)
    attributes_struct = f"struct({identifier_list(satellite.attributes)})"
    existing_df = dimension.selectExpr(
        key, f"{time} AS _known_time", f"{attributes_struct} AS _known_values"
    )
    upserts_df = (
        Timeline.of(rows, [satellite.key], satellite.load_time)
        .join(existing_df)
        .where(f"_known_time IS NULL OR {time} > _known_time")
        .one_per_time(get_tiebreak_columns(rows, satellite))
        .with_previous(_before=attributes_struct)
        .where(f"NOT (coalesce(_before, _known_values) <=> {attributes_struct})")
        .rows()
        .selectExpr(
            key,
            *map(quoted, satellite.attributes),
            time,
            "IF(_before IS NULL AND _known_time IS NULL, 'inserted', 'updated') AS last_action",
        )
    )
    return merge_latest(dimension, upserts_df, satellite.key, [satellite.load_time])
