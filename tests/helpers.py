"""Shared test helpers and a small sample Data Vault model."""

from __future__ import annotations

import hashlib
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vaultloom import Descriptor, Run

RUN = Run.at(datetime(2024, 1, 1, tzinfo=UTC))


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


def day(day_of_month: float) -> datetime:
    """Return a timestamp in January 2024, where ``day(1)`` is midnight UTC on January 1."""
    return RUN.load_time + timedelta(days=day_of_month - 1)


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows in ascending order, nulls first, with timestamps in UTC."""
    return sorted_rows((df.selectExpr(*columns) if columns else df).toArrow())


def sorted_rows(table: pa.Table) -> list[tuple]:
    return sort_nulls_first(zip(*(column.to_pylist() for column in table.columns)))


def sort_nulls_first(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def values_of(df: DataFrame, column: str) -> list:
    return [value for (value,) in rows_of(df, column)]


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def staff_spec(**extraction) -> dict:
    """Build a descriptor spec with person and firm hubs, an employment link and a satellite for the person's town."""

    def build_field(name: str, data_type: str, *targets: str) -> dict:
        tables = [{"table_name": target} for target in targets]
        return {"field_name": name, "technical_type": data_type, "targets": tables}

    def build_table(name: str, stereotype: str, key_column: str, **options) -> dict:
        return {
            "table_name": name,
            "stereotype": stereotype,
            "key_column_name": key_column,
            **options,
        }

    return {
        "pipeline_name": "staff",
        "record_source_name_expression": "payroll",
        "data_extraction": extraction,
        "fields": [
            build_field("person", "STRING", "persons"),
            build_field("firm", "STRING", "firms"),
            build_field("town", "STRING", "homes"),
            build_field("number", "INTEGER"),
        ],
        "data_vault_model": [
            {
                "schema_name": "staff",
                "tables": [
                    build_table("homes", "sat", "hk_person", parent_table="persons"),
                    build_table(
                        "jobs", "link", "lk_job", link_objects=["persons", "firms"]
                    ),
                    build_table("persons", "hub", "hk_person", hkey=["person"]),
                    build_table("firms", "hub", "hk_firm", hkey=["firm"]),
                ],
            }
        ],
    }


STAFF = Descriptor.from_dict(staff_spec()).ordered_by(
    load_time="seen", sequence="number"
)
HOMES, JOBS, PERSONS, FIRMS = STAFF.tables


def create_staff_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Create a DataFrame from ``(person, firm, town, day of month)`` rows, with sequence numbers in input order."""
    numbered_rows = [
        (*row[:3], day(row[3]), sequence) for sequence, row in enumerate(rows)
    ]
    schema = "person STRING, firm STRING, town STRING, seen TIMESTAMP, number BIGINT"
    return create_arrow_df(spark, numbered_rows, schema)


def create_arrow_df(spark: SparkSession, rows, schema: str) -> DataFrame:
    """Create a DataFrame through Arrow to avoid starting a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
