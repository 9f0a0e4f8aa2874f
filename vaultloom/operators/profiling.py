"""Profile a source before modelling or loading it. Each profile requires a single scan."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.functions.sql import literal, quoted
from vaultloom.functions.times import floor_div, utc_day
from vaultloom.functions.types import is_unparseable
from vaultloom.model import Field, Table
from vaultloom.operators.targets import is_valid

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_PRECISION = 14
# Frequent-items sketches are merged in this many groups, so no single task merges them all.
_MERGE_GROUPS = 64
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def profile_columns(rows: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Compute exact counts of null, blank, distinct and unparseable values per string column.

    Rows are grouped by value first, so each distinct value is type-checked only once.
    """
    column_names = [field.name for field in fields]
    value_counts_df = (
        rows.unpivot([], column_names, "column_name", "cell")
        .groupBy("column_name", "cell")
        .count()
    )
    # Add a zero count per column so that every column is profiled even if the source is empty.
    zero_counts_df = rows.sparkSession.range(1, numPartitions=1).selectExpr(
        f"explode(array({', '.join(map(literal, column_names))}))",
        "CAST(NULL AS STRING)",
        "0L",
    )
    non_string_types = {field.type for field in fields} - {"STRING"}
    unparseable_sql = " OR ".join(
        f"column_name IN ({', '.join(literal(f.name) for f in fields if f.type == declared_type)})"
        f" AND {is_unparseable('cell', declared_type)}"
        for declared_type in sorted(non_string_types)
    )
    metrics = [
        "sum(count) AS row_count",
        "sum(IF(cell IS NULL, count, 0)) AS null_cells",
        "sum(IF(trim(cell) = '', count, 0)) AS blank_cells",
        "count(cell) AS distinct_values",
        f"sum(IF({unparseable_sql or 'FALSE'}, count, 0)) AS unreadable_cells",
        "max(length(cell)) AS max_length",
    ]
    return (
        value_counts_df.union(zero_counts_df)
        .groupBy("column_name")
        .agg(*map(F.expr, metrics))
    )


def estimate_key_growth(
    rows: DataFrame, tables: Sequence[Table], time: str
) -> DataFrame:
    """Estimate each table's distinct keys per UTC day (``day_keys``) and cumulatively (``total_keys``).

    Only one fixed-size sketch per table and day is shuffled; these are merged for the running total.
    """

    def build_key_hash_sql(table: Table) -> str:
        # xxhash64 skips nulls, so follow each key column with a null indicator.
        parts_sql = ", ".join(
            f"{quoted(name)}, {quoted(name)} IS NULL" for name in table.business_key
        )
        return f"{literal(table.name)}, IF({is_valid(rows, table)}, xxhash64({parts_sql}), NULL)"

    keys_sql = f"stack({len(tables)}, {', '.join(map(build_key_hash_sql, tables))}) AS (table_name, key)"
    cumulative_sketch_sql = (
        "hll_union_agg(sketch) OVER (PARTITION BY table_name ORDER BY load_date)"
    )
    return (
        rows.selectExpr(keys_sql, f"{utc_day(quoted(time))} AS load_date")
        .where("key IS NOT NULL")
        .groupBy("table_name", "load_date")
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("key", _SKETCH_PRECISION).alias("sketch"),
        )
        .selectExpr(
            "* EXCEPT (sketch)",
            "hll_sketch_estimate(sketch) AS day_keys",
            f"hll_sketch_estimate({cumulative_sketch_sql}) AS total_keys",
        )
    )


def find_frequent_values(
    rows: DataFrame, columns: Sequence[str], share: float = 0.01
) -> DataFrame:
    """Find values that occur in at least ``share`` of all rows, using one sketch per column.

    There are no false negatives, but values down to 75% of the threshold may also be reported.
    """
    # Any value outside a group's top k has a frequency below share / 10 in that group.
    top_k = math.ceil(10 / share)
    sketches_sql = ", ".join(
        f"{literal(name)}, approx_top_k(string({quoted(name)}), {top_k}, {4 * top_k})"
        for name in columns
    )
    return (
        rows.withColumn("_group", F.pmod(F.spark_partition_id(), _MERGE_GROUPS))
        .groupBy("_group")
        .agg(F.count("*").alias("rows"), F.expr(f"map({sketches_sql}) AS found"))
        .selectExpr("sum(rows) OVER () AS total", "found")
        .selectExpr("total", "explode(found) AS (field_name, items)")
        .selectExpr("total", "field_name", "inline(items) AS (business_key, rows)")
        .groupBy("total", "field_name", "business_key")
        .agg(F.sum("rows").alias("estimated_rows"))
        .where(
            f"business_key IS NOT NULL AND estimated_rows >= total * {0.75 * share}D"
        )
        .drop("total")
    )


def estimate_lag_quantiles(
    rows: DataFrame, event_time: str, arrival_time: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Estimate ``quantiles`` of event-to-arrival lag, in whole seconds, per UTC arrival date."""
    lag_micros_sql = (
        f"unix_micros({quoted(arrival_time)}) - unix_micros({quoted(event_time)})"
    )
    lags_df = rows.selectExpr(
        f"{utc_day(quoted(arrival_time))} AS load_date",
        f"{floor_div(lag_micros_sql, 1_000_000)} AS lag",
    )
    estimates = F.percentile_approx("lag", list(quantiles.values()), _QUANTILE_ACCURACY)
    return (
        lags_df.groupBy("load_date")
        .agg(
            F.count("lag").alias("row_count"),
            estimates.alias("at"),
            F.max("lag").alias("max_lag"),
        )
        .where("row_count > 0")
        .selectExpr(
            "load_date",
            "row_count",
            *(
                f"at[{position}] AS {quoted(name)}"
                for position, name in enumerate(quantiles)
            ),
            "max_lag",
        )
    )
