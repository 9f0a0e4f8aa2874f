"""Resume interrupted and incremental loads using only the state persisted by earlier runs."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vaultloom.functions.sql import literal
from vaultloom.model import Descriptor, Field, Layout, Run
from vaultloom.operators.staging import cast_fields
from vaultloom.plans.load import LoadOptions, LoadPlan, load
from vaultloom.sources.incremental import HighWaterMark
from vaultloom.warehouse import TableStore

_JOURNAL_FIELDS = (
    Field("job_id", "INTEGER"),
    Field("load_time", "TIMESTAMP"),
    Field("open", "INTEGER"),
)


def load_or_resume(
    store: TableStore,
    descriptor: Descriptor,
    source_df: DataFrame,
    run: Run | None = None,
    options: LoadOptions = LoadOptions(),
) -> LoadPlan:
    """Load ``source_df`` as ``run``, or resume an earlier unfinished run if there is one.

    A journal table stored alongside the vault records the start and completion of each run.
    """
    unfinished_run = find_unfinished_run(store, descriptor)
    run = unfinished_run or run or Run.now()
    if not (unfinished_run or options.dry_run):
        _record(store, descriptor, run, +1)
    plan = load(store, descriptor, source_df, run, options)
    if options.writes_everything:
        _record(store, descriptor, run, -1)
    return plan


def load_increment(
    store: TableStore,
    descriptor: Descriptor,
    source_df: DataFrame,
    run: Run | None = None,
    options: LoadOptions = LoadOptions(),
) -> LoadPlan:
    """Load the rows above the stored high-water mark of the descriptor's increment field."""
    increment_field = descriptor.field(descriptor.extraction.increment_field)
    high_water_mark = HighWaterMark(
        store, *descriptor.side_table("mark"), increment_field
    )
    increment_df = cast_fields(source_df, [increment_field])
    if not options.delete:
        increment_df = high_water_mark.above(increment_df)
    elif not options.dry_run:
        high_water_mark.reset()
    plan = load(store, descriptor, increment_df, run, options)
    if options.writes_everything:
        high_water_mark.advance(increment_df)
    return plan


def find_unfinished_run(store: TableStore, descriptor: Descriptor) -> Run | None:
    """Return the run of this source that started but did not finish, or None."""
    journal = _journal(descriptor)
    if not store.exists(journal):
        return None
    entries_by_run = store.read(journal).groupBy(
        "job_id", F.unix_micros("load_time").alias("micros")
    )
    open_run = entries_by_run.agg(F.sum("open").alias("open")).where("open > 0").first()
    if open_run is None:
        return None
    return Run(
        datetime.fromtimestamp(0, UTC) + timedelta(microseconds=open_run.micros),
        open_run.job_id,
    )


def _journal(descriptor: Descriptor) -> Layout:
    return Layout(
        *descriptor.side_table("runs"),
        StructType([field.column for field in _JOURNAL_FIELDS]),
    )


def _record(
    store: TableStore, descriptor: Descriptor, run: Run, open_delta: int
) -> None:
    journal = _journal(descriptor)
    values_sql = ", ".join(map(literal, (run.job_id, run.load_time, open_delta)))
    store.create(journal)
    store.append(
        journal, store.spark.sql(f"SELECT {values_sql}").toDF(*journal.columns)
    )
