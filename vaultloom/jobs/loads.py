"""End-to-end loads from files or feeds into Data Vault tables."""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultloom.execution import cached, ensure_parallelism, union_all
from vaultloom.functions.sql import literal
from vaultloom.jobs.common import (
    AUDIT_COLUMNS,
    CREDIT_ROLES_BY_COLUMN,
    RUN,
    list_appended_rows,
    feed_model,
    land_movie_uploads,
    model,
    read_table,
    read_resource_text,
    open_vault_snapshot,
    split_into_two_loads,
    upload_model,
    list_vault_rows,
    create_working_copy,
)
from vaultloom.model import Field, Kind, Run
from vaultloom.operators.skew import skew_join
from vaultloom.operators.staging import explode_lists
from vaultloom.operators.temporal import as_of_join
from vaultloom.plans.files import load_files, read_descriptor
from vaultloom.plans.late_rows import late_table
from vaultloom.plans.load import Feed, LoadOptions, load, load_feeds
from vaultloom.plans.restart import load_increment, load_or_resume
from vaultloom.plans.upkeep import deduplicate_tables
from vaultloom.sources.landing import export_csv, land_uploads
from vaultloom.storage import (
    join_path,
    make_folder,
    materialize,
    create_scratch_folder,
    temporary_folder,
    write_text,
)
from vaultloom.warehouse import (
    Connector,
    ConnectorWarehouse,
    FolderConnector,
    Snapshot,
    Warehouse,
)
from vaultloom.warehouse.schemas import publish_schemas

_DRY_RUN = LoadOptions(dry_run=True)
_VERSION_KEY = ("table_name", "hash_key", "ldts")
_ADDRESS_RUNS = [Run.at(datetime(2024, 1, day, tzinfo=UTC)) for day in (11, 21, 31)]


def movie_vault_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load a folder of movie CSV files into three hubs, two links and a satellite.

    Each file is read with its own CSV dialect. Invalid files and records go to a reject table.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    movies = upload_model()
    with temporary_folder(spark) as landing_dir:
        land_uploads(read_table(spark, data_dir, "movie_files"), landing_dir)
        load_files(warehouse, movies, landing_dir, RUN)
    return list_vault_rows(warehouse, movies.tables).select(
        "table_name", "hash_key", "detail", *AUDIT_COLUMNS
    )


def movie_hub_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the movie hub row for each CSV record without using a warehouse."""
    hub_only = upload_model().only("movie_hub")
    plan = load_files(
        Snapshot(spark), hub_only, land_movie_uploads(spark, data_dir), RUN, _DRY_RUN
    )
    return plan.projected("movie_hub")


def review_vault_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load job reviews from CSV into three hubs, a link and the link's satellite."""
    warehouse = warehouse or Warehouse.scratch(spark)
    reviews = feed_model("reviews")
    with temporary_folder(spark) as landing_dir:
        export_csv(
            ensure_parallelism(read_table(spark, data_dir, "review_feed")), landing_dir
        )
        load_files(warehouse, reviews, landing_dir, RUN)
    return list_vault_rows(warehouse, reviews.tables).select(*_VERSION_KEY, "detail")


def address_history_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load out-of-order address records from CSV by event time, keeping only address changes.

    Records with a missing name or an unparseable timestamp are quarantined.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    addresses = model("addresses")
    with temporary_folder(spark) as landing_dir:
        export_csv(
            ensure_parallelism(read_table(spark, data_dir, "address_feed")), landing_dir
        )
        load_files(
            warehouse, addresses, landing_dir, RUN, LoadOptions(place_late_rows=True)
        )
    hub, satellite = (warehouse.read(table.layout) for table in addresses.tables)
    persons = hub.selectExpr("hk_person", "person_name", "ldts AS hub_ldts")
    history = skew_join(satellite, persons, ["hk_person"], "inner")
    return history.select(*persons.columns, "address", "hdiff", *AUDIT_COLUMNS)


def movie_vault_incremental_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load new deliveries into the existing movie vault and return the rows appended by this run."""
    movies = feed_model("movies")
    warehouse = create_working_copy(spark, data_dir, movies.tables, warehouse)
    load(warehouse, movies, read_table(spark, data_dir, "movie_feed"), RUN)
    return list_appended_rows(warehouse, data_dir, movies.tables).select(
        *_VERSION_KEY, "detail"
    )


def vault_full_reload(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Drop the movie tables and rebuild their full history from all retained deliveries."""
    movies = feed_model("movies")
    warehouse = create_working_copy(spark, data_dir, movies.tables, warehouse)
    load(
        warehouse,
        movies,
        read_table(spark, data_dir, "movie_feed"),
        RUN,
        LoadOptions(delete=True),
    )
    return list_vault_rows(warehouse, movies.tables).select(*_VERSION_KEY, "hdiff")


def load_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that pending movie deliveries would add to each table, without writing."""
    movies = feed_model("movies")
    feed = read_table(spark, data_dir, "movie_feed")
    return load(
        open_vault_snapshot(spark, data_dir, movies.tables), movies, feed, RUN, _DRY_RUN
    ).summary()


def vault_load_restart(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stop a review load after the hubs, then resume it to match an uninterrupted load.

    The second attempt recovers the original load timestamp and job ID from the journal.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    reviews = model("reviews").ordered_by(sequence="row_id")
    feed = read_table(spark, data_dir, "review_feed")
    load_or_resume(warehouse, reviews, feed, RUN, LoadOptions(stop_after=Kind.HUB))
    load_or_resume(warehouse, reviews, feed)
    vault_rows = list_vault_rows(warehouse, reviews.tables)
    return vault_rows.select(
        "table_name", "hash_key", "hdiff", "ldts", "meta_job_instance_id"
    )


def append_then_cleanup_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append movie deliveries without reading the vault, then deduplicate the tables.

    ``rows_removed`` is the number of duplicates removed for each remaining row.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    movies = feed_model("movies").only("movie_hub", "movie_genre_link", "movie_sat")
    load(
        warehouse,
        movies,
        read_table(spark, data_dir, "movie_feed"),
        RUN,
        LoadOptions(blind=True),
    )
    appended_counts = materialize(
        list_vault_rows(warehouse, movies.tables).groupBy(*_VERSION_KEY).count()
    )
    deduplicate_tables(warehouse, movies.tables, trust_keys=True)
    deduplicated = list_vault_rows(warehouse, movies.tables).select(
        *_VERSION_KEY, "hdiff"
    )
    return (
        as_of_join(
            appended_counts,
            deduplicated,
            ["table_name", "hash_key"],
            "ldts",
            "ldts",
            "kept",
        )
        .select("table_name", "hash_key", "kept.*", "count")
        .groupBy(*_VERSION_KEY, "hdiff")
        .agg(F.expr("sum(count) - 1 AS rows_removed"))
    )


def multi_source_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load addresses and movie directors into separate namespaces with a shared person hub."""
    warehouse = warehouse or Warehouse.scratch(spark)
    movie_feed = read_table(spark, data_dir, "movie_feed")
    directors = explode_lists(
        movie_feed, {"directors": "director"}, "person_name", "credit_role"
    )
    feeds = [
        Feed(
            model("people_from_addresses"), read_table(spark, data_dir, "address_feed")
        ),
        Feed(model("people_from_movies"), directors),
    ]
    plan = load_feeds(warehouse, feeds, RUN)
    source_counts = plan.candidates("person_hub").groupBy("hk_person")
    source_counts = source_counts.agg(
        F.expr("int(count(DISTINCT rsrc)) AS source_count")
    )
    hub = warehouse.read(plan.tables["person_hub"].layout)
    return hub.select("hk_person", "person_name", "ldts", "rsrc").join(
        source_counts, "hk_person"
    )


def split_sat_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Route movie attributes to fast- and slow-changing satellites, storing the year in both."""
    warehouse = warehouse or Warehouse.scratch(spark)
    descriptor = model("movies_split")
    load(warehouse, descriptor, read_table(spark, data_dir, "movie_feed"), RUN)
    vault_rows = list_vault_rows(
        warehouse, descriptor.children(descriptor.table("movie_hub"))
    )
    return vault_rows.selectExpr("table_name", "hash_key AS hk_movie", "ldts", "hdiff")


def credit_link_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Explode the cast, director and writer lists and load a person hub and a link with roles."""
    warehouse = warehouse or Warehouse.scratch(spark)
    descriptor = model("credits")
    # Most lists repeat in every delivery, so deduplicate to the earliest before exploding.
    credit_lists = read_table(spark, data_dir, "movie_feed").groupBy(
        "movie_name", *CREDIT_ROLES_BY_COLUMN
    )
    credit_lists = credit_lists.agg(F.min("delivered_at").alias("delivered_at"))
    with cached(
        explode_lists(
            credit_lists, CREDIT_ROLES_BY_COLUMN, "person_name", "credit_role"
        )
    ) as credit_rows:
        load(warehouse, descriptor, credit_rows, RUN)
    return warehouse.read(descriptor.table("credit_link").layout).drop(
        *AUDIT_COLUMNS[1:]
    )


def sat_schema_change(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Evolve the stored movie satellite's schema to add ``directors``, then continue loading."""
    warehouse = create_working_copy(
        spark, data_dir, [model("movies").table("movie_sat")], warehouse
    )
    descriptor = model("movies_with_directors").only("movie_sat")
    feed = read_table(spark, data_dir, "movie_feed")
    load(warehouse, descriptor, feed, RUN, LoadOptions(extend_tables=True))
    satellite = warehouse.read(descriptor.table("movie_sat").layout)
    return satellite.select("hk_movie", "ldts", "directors", "hdiff")


def cloud_warehouse_load(
    spark: SparkSession, data_dir: str, connector: Connector | None = None
) -> DataFrame:
    """Run a movie load that reads its descriptor, configuration and input from shared storage.

    Table schemas are published to the same storage. Tables are written to an external warehouse
    through ``connector``, which defaults to a new file-based warehouse. Return the schema file,
    row count and distinct key count for each table.
    """
    bucket = land_movie_uploads(spark, data_dir)
    config_files = ("descriptors/movies.json", "audit.json")
    for name in config_files:
        write_text(spark, join_path(bucket, name), read_resource_text(name))

    movies = read_descriptor(spark, bucket, *config_files)
    warehouse = ConnectorWarehouse.for_descriptor(
        spark, movies, connector or _create_temp_connector(spark)
    )
    make_folder(spark, join_path(bucket, movies.extraction.folder))
    schema_files = publish_schemas(spark, movies, join_path(bucket, "schemas"))
    load_files(warehouse, movies, bucket, RUN)
    return union_all(
        warehouse.read(table.layout).selectExpr(
            f"{literal(table.name)} AS table_name",
            f"{literal(schema_files[table.name])} AS schema_file",
            "count(*) AS row_count",
            f"count(DISTINCT {table.key}) AS distinct_keys",
        )
        for table in movies.tables
    )


def external_warehouse_reload(
    spark: SparkSession, data_dir: str, connector: Connector | None = None
) -> DataFrame:
    """Load the first movie batch into an external warehouse twice, then fully reload from the second.

    Another team's table is added to the dataset after the first run and is preserved by the
    reload. Return statistics for every table after each run.
    """
    movies = feed_model("movies")
    warehouse = ConnectorWarehouse.for_descriptor(
        spark, movies, connector or _create_temp_connector(spark)
    )
    hub = movies.table("movie_hub")
    unrelated_layout = replace(hub.layout, name="other_hub")

    def load_and_report(
        run_no: int, df: DataFrame, options: LoadOptions = LoadOptions()
    ) -> DataFrame:
        created_tables = load(warehouse, movies, df, RUN, options).created
        report = union_all(
            warehouse.read(layout).selectExpr(
                f"{run_no} AS run_no",
                f"{literal(layout.name)} AS table_name",
                f"{literal(layout.name in created_tables)} AS created",
                "count(*) AS row_count",
                "min(ldts) AS first_ldts",
                "max(ldts) AS last_ldts",
            )
            for layout in (*(table.layout for table in movies.tables), unrelated_layout)
            if warehouse.exists(layout)
        )
        return materialize(report)

    first_batch, second_batch = split_into_two_loads(
        read_table(spark, data_dir, "movie_feed")
    )
    first_report = load_and_report(1, first_batch)
    warehouse.create(unrelated_layout)
    warehouse.append(
        unrelated_layout, open_vault_snapshot(spark, data_dir, [hub]).read(hub.layout)
    )
    return union_all(
        [
            first_report,
            load_and_report(2, first_batch),
            load_and_report(3, second_batch, LoadOptions(delete=True)),
        ]
    )


def vault_reopen_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load addresses in three incremental runs, storing late-arriving records in a side table.

    The runs share only the vault's storage. Each recovers the existing tables and the high-water
    mark from it, as a new process would.
    """
    storage = warehouse or Warehouse.scratch(spark)
    addresses = model("addresses")
    addresses = replace(
        addresses, fields=(*addresses.fields, Field("delivered_at", "TIMESTAMP"))
    )
    addresses = addresses.extracting(increment_field="delivered_at")
    feed = read_table(spark, data_dir, "address_feed")
    for run in _ADDRESS_RUNS:
        available_rows = (
            feed
            if run is _ADDRESS_RUNS[-1]
            else split_into_two_loads(feed, run.load_time)[0]
        )
        load_increment(
            storage.reopened(),
            addresses,
            available_rows,
            run,
            LoadOptions(keep_unchanged_late_rows=True),
        )
    vault = storage.reopened()
    tables = (*addresses.tables, late_table(addresses.table("address_sat")))
    vault_rows = list_vault_rows(
        vault, (table for table in tables if vault.exists(table.layout))
    )
    return vault_rows.selectExpr(
        "table_name", "hash_key AS hk_person", "ldts", "hdiff", "meta_job_instance_id"
    )


def _create_temp_connector(spark: SparkSession) -> Connector:
    return FolderConnector(spark, create_scratch_folder(spark, "external"))
