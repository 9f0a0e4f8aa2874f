"""Load the CSV files selected by a descriptor from a resource directory."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vaultloom.functions.sql import literal, quoted
from vaultloom.model import AuditColumns, Descriptor, Field, Layout, Partitioning, Run
from vaultloom.operators.staging import add_audit_columns
from vaultloom.plans.load import Feed, LoadOptions, LoadPlan
from vaultloom.plans.setup import create_missing_tables
from vaultloom.sources.incremental import HighWaterMark
from vaultloom.sources.rejects import (
    REJECT_SCHEMA,
    accepted,
    read_source,
    apply_reject_procedure,
)
from vaultloom.storage import (
    absolute_uri,
    join_path,
    materialize,
    read_text,
    temporary_folder,
)
from vaultloom.warehouse import TableStore


def read_descriptor(
    spark: SparkSession,
    resource_dir: str,
    descriptor_file: str,
    audit_file: str | None = None,
) -> Descriptor:
    """Read and validate a descriptor and optional audit configuration from a resource directory."""

    def read_json(filename: str) -> dict:
        return json.loads(read_text(spark, join_path(resource_dir, filename)))

    audit = (
        AuditColumns.from_dict(read_json(audit_file)) if audit_file else AuditColumns()
    )
    return Descriptor.from_dict(read_json(descriptor_file), audit)


def load_files(
    store: TableStore,
    descriptor: Descriptor,
    resource_dir: str,
    run: Run | None = None,
    options: LoadOptions = LoadOptions(),
) -> LoadPlan | None:
    """Read a descriptor's files once, handle rejected records, and load the accepted ones.

    Quarantined records go to the table defined by :func:`reject_layout`. If the descriptor has an
    increment field, only records above the high-water mark are loaded, and the mark advances after
    the last table is written. A dry run returns its plan, which exposes the pending rows.
    """
    run = run or Run.now()
    extraction = descriptor.extraction
    watermark = None
    if extraction.increment_field:
        field = descriptor.field(extraction.increment_field)
        watermark = HighWaterMark(store, *descriptor.side_table("mark"), field)

    def build_plan(validated_df: DataFrame) -> LoadPlan:
        accepted_df = accepted(validated_df)
        accepted_df = (
            watermark.above(accepted_df)
            if watermark and not options.delete
            else accepted_df
        )
        return LoadPlan(store, [Feed(descriptor, accepted_df)], run, options)

    if options.dry_run:
        source_df = read_source(store.spark, resource_dir, descriptor)
        apply_reject_procedure(source_df, extraction.reject_procedure)
        return build_plan(source_df)
    with temporary_folder(store.spark) as temp_dir:
        # Materialize so the CSV is parsed once and each table reads only the columns it needs.
        parsed_df = materialize(
            read_source(store.spark, resource_dir, descriptor), temp_dir
        )
        if (
            rejects_df := apply_reject_procedure(parsed_df, extraction.reject_procedure)
        ) is not None:
            append_rejects(store, descriptor, rejects_df, resource_dir, run)
        if watermark and options.delete:
            watermark.reset()
        build_plan(parsed_df).execute()
        if watermark and options.writes_everything:
            watermark.advance(accepted(parsed_df))
    return None


def reject_layout(descriptor: Descriptor) -> Layout:
    """Return the layout of a source's reject table, including the run's audit columns.

    A file is identified by its upload ID, or otherwise by its path and ``resources`` directory.
    """
    audit = descriptor.audit
    schema = StructType(
        [
            *REJECT_SCHEMA,
            Field("resources").column,
            *(field.column for field in audit.trailing),
        ]
    )
    partitioning = Partitioning.by_day(audit.load_time.name)
    return Layout(*descriptor.side_table("rejects"), schema, partitioning)


def append_rejects(
    store: TableStore,
    descriptor: Descriptor,
    rejects: DataFrame,
    resource_dir: str,
    run: Run,
) -> None:
    """Append a resource directory's rejected records, skipping those already written by this run."""
    layout = reject_layout(descriptor)
    audit = descriptor.audit
    uri_literal = literal(absolute_uri(store.spark, resource_dir))
    rejects = rejects.selectExpr(
        *REJECT_SCHEMA.names, f"IF(file_id IS NULL, {uri_literal}, NULL) AS resources"
    )
    if not create_missing_tables(store, [layout], extend=True):
        existing_df = store.read(layout).where(
            f"{quoted(audit.job_id.name)} = {literal(run.job_id)}"
        )
        rejects = rejects.exceptAll(existing_df.select(rejects.columns))
    store.append(
        layout, add_audit_columns(rejects, audit, descriptor.record_source, run)
    )
