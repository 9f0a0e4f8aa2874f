"""Stage files and quarantine rejected records for replay once the parsing rules are corrected."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from vaultloom.execution import run_in_parallel
from vaultloom.functions.sql import literal
from vaultloom.model import Descriptor, Layout, Partitioning, Run
from vaultloom.plans.setup import create_missing_tables
from vaultloom.sources.rejects import (
    REJECT_SCHEMA,
    accepted,
    read_source,
    select_rejects,
    revalidate_rejects,
)
from vaultloom.storage import materialize, temporary_folder
from vaultloom.warehouse import Warehouse

# Immutable lineage of a record: the ingesting run, its ID within that run, and its first rejection reason.
_LINEAGE_SCHEMA = "_job_id BIGINT, _record_no BIGINT, _first_reason STRING"
_RECORD_KEY_COLUMNS = ["_job_id", "_record_no"]
_LINEAGE_COLUMNS = [*_RECORD_KEY_COLUMNS, "_first_reason"]
_RUN_PARTITIONING = Partitioning.by_number("_job_id")


@dataclass(frozen=True)
class StagingArea:
    """A typed staging table and a quarantine table that together hold each source record exactly once."""

    warehouse: Warehouse
    descriptor: Descriptor

    def staged(self) -> DataFrame:
        """Return staged records with ``file_id``, typed fields and lineage columns.

        Records recovered from quarantine have a non-null ``_first_reason``.
        """
        return self.warehouse.read(self._stage)

    def quarantined(self) -> DataFrame:
        """Return rejected records with their current ``reason``, content and lineage columns."""
        return self.warehouse.read(self._quarantine)

    def take_in(self, resources: str, run: Run) -> None:
        """Stage the files that the descriptor selects. Retrying a run overwrites that run's partitions."""
        spark = self.warehouse.spark
        create_missing_tables(self.warehouse, [self._stage, self._quarantine])
        lineage_exprs = (
            f"{literal(run.job_id)} AS _job_id",
            "_fault.reason AS _first_reason",
        )
        with temporary_folder(spark) as temp_dir:
            validated_df = read_source(spark, resources, self.descriptor).selectExpr(
                "*", *lineage_exprs
            )
            validated_df = materialize(
                validated_df.selectExpr(
                    "*", "monotonically_increasing_id() AS _record_no"
                ),
                temp_dir,
            )
            outputs = [
                (self._stage, _select_accepted_records(validated_df)),
                (self._quarantine, select_rejects(validated_df, _LINEAGE_COLUMNS)),
            ]
            run_in_parallel(
                spark,
                lambda output: self.warehouse.replace_partitions(
                    output[0], [run.job_id], output[1], arranged=True
                ),
                outputs,
            )

    def replay(self) -> None:
        """Revalidate quarantined records against the descriptor's rules and move valid ones to staging.

        Records are staged before they are removed from quarantine, and already staged records are
        skipped, so a replay is idempotent and safe to retry after a failure.
        """
        with temporary_folder(self.warehouse.spark) as temp_dir:
            validated_df = materialize(
                revalidate_rejects(
                    self.quarantined(), self.descriptor, _LINEAGE_COLUMNS
                ),
                temp_dir,
            )
            already_recovered_df = self.staged().where("_first_reason IS NOT NULL")
            self.warehouse.append(
                self._stage,
                _select_accepted_records(validated_df).join(
                    already_recovered_df, _RECORD_KEY_COLUMNS, "left_anti"
                ),
            )
            self.warehouse.replace(
                self._quarantine, select_rejects(validated_df, _LINEAGE_COLUMNS)
            )

    @property
    def _stage(self) -> Layout:
        return self._layout(
            "staged",
            REJECT_SCHEMA["file_id"],
            *(field.column for field in self.descriptor.fields),
        )

    @property
    def _quarantine(self) -> Layout:
        return self._layout("quarantined", *REJECT_SCHEMA)

    def _layout(self, purpose: str, *columns: StructField) -> Layout:
        schema = StructType([*columns, *StructType.fromDDL(_LINEAGE_SCHEMA)])
        return Layout(*self.descriptor.side_table(purpose), schema, _RUN_PARTITIONING)


def _select_accepted_records(validated_df: DataFrame) -> DataFrame:
    return accepted(validated_df).withColumnRenamed("_file_id", "file_id")
