"""Load and maintain the vault of a descriptor from the command line."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import SparkSession

from vaultloom.execution import cached
from vaultloom.model import Descriptor, DescriptorError, Run
from vaultloom.operators.integrity import orphans, build_run_log
from vaultloom.plans.files import load_files, read_descriptor
from vaultloom.plans.load import LoadOptions
from vaultloom.plans.subsets import purge_deleted
from vaultloom.plans.upkeep import (
    archive_history,
    deduplicate_tables,
    compact,
    roll_back,
)
from vaultloom.session import get_session
from vaultloom.sources.rejects import RejectedRecordError
from vaultloom.warehouse import (
    ConnectorWarehouse,
    MissingTableError,
    Snapshot,
    TableStore,
    Warehouse,
)
from vaultloom.warehouse.schemas import IncompatibleSchemaError, publish_schemas

logger = logging.getLogger("vaultloom")

_MAX_DISPLAY_ROWS = 100


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if not (args.warehouse or args.external or args.dry_run):
        parser.error("name a --warehouse; a load may also be --external or a --dry-run")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    spark = get_session()
    try:
        descriptor = read_descriptor(
            spark, args.resources, args.descriptor, args.audit_config
        )
        return args.command(_store(spark, args, descriptor), descriptor, args) or 0
    except (
        DescriptorError,
        IncompatibleSchemaError,
        MissingTableError,
        PermissionError,
        RejectedRecordError,
    ) as error:
        logger.error("%s", error)
        return 1


def _load(store: TableStore, descriptor: Descriptor, args: Namespace) -> None:
    """Load the CSV files that the descriptor selects."""
    if args.input_folder is not None:
        descriptor = descriptor.extracting(folder=args.input_folder)
    options = LoadOptions(
        dry_run=args.dry_run,
        delete=args.delete,
        extend_tables=args.extend_tables,
        blind=args.blind,
        place_late_rows=args.place_late_rows,
    )
    if args.publish_schemas and not args.dry_run:
        publish_schemas(store.spark, descriptor, args.publish_schemas)
    plan = load_files(store, descriptor, args.resources, _run(args), options)
    if args.dry_run:
        for table_name in plan.tables:
            print(f"Pending rows of {table_name}:")
            plan.pending(table_name).show(truncate=40)
        plan.summary().orderBy("table_name").show(len(plan.tables), truncate=False)


def _check_orphans(store: Warehouse, descriptor: Descriptor, _: Namespace) -> int:
    """Show keys that a link or satellite holds and its parent lacks; fail if there are any."""
    if not any(table.parents for table in descriptor.tables):
        return 0
    with cached(orphans(store, descriptor.tables)) as orphans_df:
        count = orphans_df.count()
        for orphan in orphans_df.take(_MAX_DISPLAY_ROWS):
            print(
                f"{orphan.child_table} holds {orphan.missing_key}, which {orphan.parent_table} lacks"
            )
    print(
        f"{count} orphaned keys in all"
        + f"; the first {_MAX_DISPLAY_ROWS} are shown" * (count > _MAX_DISPLAY_ROWS)
    )
    return 1 if count else 0


def _runs(store: Warehouse, descriptor: Descriptor, _: Namespace) -> None:
    """Show what the latest runs wrote to each table."""
    run_log_df = build_run_log(store, descriptor.tables)
    run_log_df.orderBy(
        run_log_df[descriptor.audit.job_id.name].desc(), "table_name"
    ).show(_MAX_DISPLAY_ROWS, False)


def _deduplicate(store: Warehouse, descriptor: Descriptor, _: Namespace) -> None:
    """Remove the duplicates that blind appends left."""
    deduplicate_tables(store, descriptor.tables)


def _compact(store: Warehouse, descriptor: Descriptor, _: Namespace) -> None:
    """Merge the small files of each table and day."""
    for table in descriptor.tables:
        compact(store, table.layout)


def _archive(store: Warehouse, descriptor: Descriptor, args: Namespace) -> None:
    """Move the versions of a satellite that were superseded at some time to its archive."""
    archive_history(store, descriptor.table(args.satellite), args.before)


def _rollback(store: Warehouse, descriptor: Descriptor, args: Namespace) -> None:
    """Remove the rows that one run wrote."""
    for table_name, row_count in roll_back(
        store, descriptor.tables, args.job_id
    ).items():
        logger.info("removed %d rows from %s", row_count, table_name)


def _purge(store: Warehouse, descriptor: Descriptor, args: Namespace) -> None:
    """Erase the keys that a satellite marks as deleted."""
    purge_log_df = purge_deleted(
        store, descriptor, descriptor.table(args.satellite), _run(args)
    )
    logger.info("purged %d keys", purge_log_df.count())


def _run(args: Namespace) -> Run:
    run = Run.at(args.load_time) if args.load_time else Run.now()
    run = run if args.job_id is None else replace(run, job_id=args.job_id)
    logger.info("job id %d, load time %s", run.job_id, run.load_time.isoformat())
    return run


def _store(spark: SparkSession, args: Namespace, descriptor: Descriptor) -> TableStore:
    if args.external:
        return ConnectorWarehouse.for_descriptor(spark, descriptor)
    if not args.warehouse:
        return Snapshot(spark)
    return Warehouse(spark, args.warehouse, args.prefix, buckets=args.buckets)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="vaultloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable) -> Callable:
        """Register a subcommand with the common arguments and return its ``add_argument`` method."""
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(
            command=handler, external=False, dry_run=False, load_time=None
        )
        add_argument = subparser.add_argument
        add_argument(
            "descriptor",
            help="the descriptor's JSON file, relative to the resource folder",
        )
        add_argument(
            "--resources",
            default=".",
            help="folder or URI that holds descriptor and input files",
        )
        add_argument(
            "--audit-config",
            help="JSON file that names the audit columns, relative to the same",
        )
        add_argument("--warehouse", help="folder or URI that holds the tables")
        add_argument("--prefix", default="", help="text to put before every namespace")
        add_argument(
            "--buckets", type=int, help="the number of buckets by key of each table"
        )
        return add_argument

    add_argument = add_command("load", _load)
    add_argument(
        "--input-folder", help="read from this folder instead of the descriptor's"
    )
    add_argument(
        "--external",
        action="store_true",
        help="load the descriptor's destination instead",
    )
    add_argument(
        "--dry-run", action="store_true", help="show the pending rows and write nothing"
    )
    add_argument(
        "--delete",
        action="store_true",
        help="drop and recreate the descriptor's tables first",
    )
    add_argument(
        "--extend-tables", action="store_true", help="add new fields to stored tables"
    )
    add_argument(
        "--blind",
        action="store_true",
        help="append without reading the tables; clean up later",
    )
    add_argument(
        "--place-late-rows",
        action="store_true",
        help="fit older rows into satellite history",
    )
    add_argument(
        "--publish-schemas",
        metavar="FOLDER",
        help="write each table's JSON schema there",
    )
    add_argument(
        "--load-time",
        type=datetime.fromisoformat,
        help="ISO time, UTC unless zoned; default now",
    )
    add_argument("--job-id", type=int, help="default: the load time in epoch seconds")

    add_command("check", _check_orphans)
    add_command("runs", _runs)
    add_command("clean", _deduplicate)
    add_command("compact", _compact)
    add_argument = add_command("archive", _archive)
    add_argument("--satellite", required=True, help="the satellite to thin out")
    add_argument(
        "--before",
        type=datetime.fromisoformat,
        required=True,
        help="ISO time, UTC unless zoned",
    )
    add_argument = add_command("rollback", _rollback)
    add_argument("--job-id", type=int, required=True, help="the run to undo")
    add_argument = add_command("purge", _purge)
    add_argument(
        "--satellite", required=True, help="the satellite that holds the deletion marks"
    )
    add_argument(
        "--job-id", type=int, help="that of a purge which stopped, to finish it"
    )
    return parser
