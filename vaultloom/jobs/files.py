"""Read and inspect the uploaded movie CSV files."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from vaultloom.execution import run_in_parallel, union_all
from vaultloom.functions.sql import literal
from vaultloom.jobs.common import (
    CREDIT_ROLES_BY_COLUMN,
    RUN,
    land_movie_uploads,
    model,
    read_table,
    upload_model,
)
from vaultloom.model import Dialect, Rules
from vaultloom.plans.files import append_rejects, reject_layout
from vaultloom.plans.replay import StagingArea
from vaultloom.sources.csv_files import read_headers, read_records, well_formed
from vaultloom.sources.files import list_files
from vaultloom.sources.inspection import (
    count_records,
    detect_header_drift,
    infer_types,
    find_duplicate_uploads,
)
from vaultloom.sources.landing import export_csv, assemble_uploads, land_uploads
from vaultloom.sources.rejects import accepted, read_source, apply_reject_procedure
from vaultloom.storage import (
    join_path,
    make_folder,
    materialize,
    create_scratch_folder,
    temporary_folder,
)
from vaultloom.warehouse import Warehouse

_PLAIN_CSV_FILTER = "codepage = 'UTF_8' AND column_sep = ',' AND row_sep = '\n'"
_PARTNER_DIALECTS = (
    Dialect("ASCII", ":", "\r"),
    Dialect("WINDOWS_1252", "||", "\r\n"),
    Dialect("ISO_8859_5", "\x1f", "\x1e"),
    Dialect("UTF_16LE", "\t", "\n"),
)
_NULL_MARKER_RULES = Rules(null_markers=("unknown", "n/a"))


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the plain comma-separated movie files into string columns."""
    return _read_source_columns(
        spark, data_dir, f"{_PLAIN_CSV_FILTER} AND skip_rows = 0"
    )


def csv_dialect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the movie files with a non-default encoding, column separator or row separator."""
    return _read_source_columns(spark, data_dir, f"NOT ({_PLAIN_CSV_FILTER})")


def csv_skip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the movie files that have lines of free text before their header."""
    return _read_source_columns(spark, data_dir, "skip_rows > 0")


def csv_large_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each chart history export into a single file and read it in parallel splits."""
    export_dir = create_scratch_folder(spark, "exports")
    assemble_uploads(
        read_table(spark, data_dir, "movie_export"), export_dir, "chart_history.csv"
    )
    columns = ["chart_date", *_get_declared_columns(), *CREDIT_ROLES_BY_COLUMN]
    records_df = read_records(
        list_files(spark, export_dir), columns, large_file_bytes=0
    )
    return well_formed(records_df).selectExpr("_file_id AS file_id", *columns)


def csv_any_codepage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the movie feed through CSV using four partners' encodings and separators."""
    columns = [*_get_declared_columns(), *CREDIT_ROLES_BY_COLUMN]
    feed_df = read_table(spark, data_dir, "movie_feed").select("row_id", *columns)
    landing_dir = create_scratch_folder(spark, "resources")

    def round_trip(dialect: Dialect) -> DataFrame:
        extraction = (
            upload_model()
            .extracting(folder=dialect.codepage, dialect=dialect)
            .extraction
        )
        export_csv(
            feed_df,
            make_folder(spark, join_path(landing_dir, extraction.folder)),
            extraction.dialect,
        )
        records_df = well_formed(
            read_records(list_files(spark, landing_dir, extraction), feed_df.columns)
        )
        return records_df.selectExpr(
            f"{literal(dialect.codepage)} AS codepage",
            "bigint(row_id) AS row_id",
            *columns,
        )

    return union_all(run_in_parallel(spark, round_trip, _PARTNER_DIALECTS))


def csv_scan_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records in files matching the descriptor's folder and pattern."""
    landing_dir = land_movie_uploads(spark, data_dir)
    extraction = model("movies").extraction
    make_folder(spark, join_path(landing_dir, extraction.folder))
    return count_records(read_records(list_files(spark, landing_dir, extraction)))


def reject_rows(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store valid movie records with their declared types and report reject reasons for the rest.

    A rejected file is reported once, but its records are also stored in the reject table.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    descriptor = upload_model()
    with temporary_folder(spark) as landing_dir, temporary_folder(spark) as work_dir:
        land_uploads(read_table(spark, data_dir, "movie_files"), landing_dir)
        validated_df = materialize(
            read_source(spark, landing_dir, descriptor), work_dir
        )
        append_rejects(
            warehouse,
            descriptor,
            apply_reject_procedure(validated_df, "quarantine"),
            landing_dir,
            RUN,
        )
        warehouse.save(*descriptor.side_table("accepted"), accepted(validated_df))
    rejects_df = warehouse.read(reject_layout(descriptor))
    report_df = rejects_df.where("reason != 'missing_field' OR record IS NULL")
    return report_df.select("file_id", "reason", "field_name", "cell")


def reject_replay(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stage the movie files, replay quarantined records with relaxed rules and return the recovered rows.

    The ``certificate`` column becomes optional, and non-string fields parse ``unknown`` and ``n/a`` as null.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    descriptor = upload_model()
    with temporary_folder(spark) as landing_dir:
        land_uploads(read_table(spark, data_dir, "movie_files"), landing_dir)
        StagingArea(warehouse, descriptor).take_in(landing_dir, RUN)
    relaxed_fields = tuple(
        (
            replace(field, optional_column=field.name == "certificate")
            if field.type == "STRING"
            else replace(field, rules=_NULL_MARKER_RULES)
        )
        for field in descriptor.fields
    )
    staging_area = StagingArea(warehouse, replace(descriptor, fields=relaxed_fields))
    staging_area.replay()
    recovered_df = staging_area.staged().where("_first_reason IS NOT NULL")
    return recovered_df.selectExpr(
        "file_id", "_first_reason AS first_reason", *_get_declared_columns()
    )


def header_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift between the file headers and the descriptor."""
    headers_df = read_headers(list_files(spark, land_movie_uploads(spark, data_dir)))
    return detect_header_drift(
        headers_df,
        [*_get_declared_columns(), *CREDIT_ROLES_BY_COLUMN],
        _get_declared_columns(),
    ).drop("file_path")


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types from all its values, to draft or validate a descriptor."""
    records_df = read_records(list_files(spark, land_movie_uploads(spark, data_dir)))
    return infer_types(records_df).drop("file_path")


def repeated_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect duplicate uploads by content to avoid loading the same data twice."""
    return find_duplicate_uploads(read_table(spark, data_dir, "movie_files"))


def _get_declared_columns() -> list[str]:
    return [field.name for field in model("movies").fields]


def _read_source_columns(
    spark: SparkSession, data_dir: str, dialect_filter: str
) -> DataFrame:
    files_df = list_files(spark, land_movie_uploads(spark, data_dir)).where(
        dialect_filter
    )
    columns = [*_get_declared_columns(), *CREDIT_ROLES_BY_COLUMN]
    records_df = well_formed(read_records(files_df, columns))
    return records_df.selectExpr("_file_id AS file_id", *columns)
