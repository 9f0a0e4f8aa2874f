"""Ingest CSV files from a landing directory as they arrive, validating each file once."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from vaultloom.execution import cached, run_in_parallel
from vaultloom.model import Descriptor
from vaultloom.sources.files import list_files, find_empty_files
from vaultloom.sources.rejects import (
    REJECT_SCHEMA,
    accepted,
    select_rejects,
    validate_files,
)
from vaultloom.storage import materialize, temporary_folder
from vaultloom.streaming.runner import StreamConfig
from vaultloom.warehouse import BatchTable, Warehouse

_LOG_SCHEMA = (
    "file_id BIGINT, file_path STRING, status STRING,"
    " accepted_records BIGINT, rejected_records BIGINT"
)


@dataclass(frozen=True)
class FileIngestion:
    """Ingests a source's files into its ``stage`` (typed records), ``quarantine`` and ``log`` tables."""

    warehouse: Warehouse
    descriptor: Descriptor

    def table(self, table_type: str) -> BatchTable:
        """Return the ``stage``, ``quarantine`` or ``log`` table."""
        return BatchTable(self.warehouse, *self.descriptor.side_table(table_type))

    def start(self, resources_dir: str, config: StreamConfig) -> StreamingQuery:
        """Start a query that ingests the files selected by the descriptor as they arrive."""
        fields = (field.column for field in self.descriptor.fields)
        self.table("stage").create(StructType([REJECT_SCHEMA["file_id"], *fields]))
        self.table("quarantine").create(REJECT_SCHEMA)
        self.table("log").create(StructType.fromDDL(_LOG_SCHEMA))
        extraction = self.descriptor.extraction

        def ingest(files_df: DataFrame, batch_id: int) -> None:
            with cached(
                find_empty_files(
                    files_df, batch_id, config.checkpoint, resources_dir, extraction
                )
            ) as empty_df:
                self.take_in(
                    files_df if empty_df.isEmpty() else files_df.union(empty_df),
                    batch_id,
                )

        return config.for_each_batch(
            list_files(self.warehouse.spark, resources_dir, extraction, watch=True),
            ingest,
        )

    def take_in(self, files_df: DataFrame, batch_id: int) -> None:
        """Ingest one batch of listed files. The log is written last, so it lists only completed files."""
        with temporary_folder(self.warehouse.spark) as temp_dir:
            validated_df = materialize(
                validate_files(files_df, self.descriptor), temp_dir
            )
            staged_df = accepted(validated_df).withColumnRenamed("_file_id", "file_id")
            outputs = {"stage": staged_df, "quarantine": select_rejects(validated_df)}
            run_in_parallel(
                self.warehouse.spark,
                lambda table_type: self.table(table_type).write(
                    batch_id, outputs[table_type]
                ),
                outputs,
            )
            self.table("log").write(batch_id, build_ingestion_log(validated_df))


def build_ingestion_log(validated_df: DataFrame) -> DataFrame:
    """Return each file's status (``staged`` or ``refused``) and its accepted and rejected record counts."""
    agg_exprs = [
        "IF(any(_fault.reason <=> 'missing_field'), 'refused', 'staged') AS status",
        "count_if(_is_record AND _fault IS NULL) AS accepted_records",
        "count_if(_is_record AND _fault IS NOT NULL) AS rejected_records",
    ]
    by_file = validated_df.groupBy(
        F.col("_file_id").alias("file_id"), F.col("_file_path").alias("file_path")
    )
    return by_file.agg(*map(F.expr, agg_exprs))
