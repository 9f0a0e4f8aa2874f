"""Recompute the hashes of a stored vault after a hashing bug or a rule change."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.execution import run_in_parallel, union_all
from vaultloom.functions.hashing import add_hashes
from vaultloom.functions.sql import literal, quoted, with_columns
from vaultloom.model import Descriptor, Kind, Rules, Run, Table
from vaultloom.operators.delta import deduplicate, deduplicate_stored
from vaultloom.operators.history import changes, get_tiebreak_columns, get_state_columns
from vaultloom.operators.marts import business_keys
from vaultloom.operators.skew import skew_join, lookup_small
from vaultloom.operators.staging import apply_rules, stage
from vaultloom.operators.targets import candidate_rows, is_valid, with_hash_diff
from vaultloom.operators.timeline import Step, Timeline
from vaultloom.plans.load import group_by_load_order
from vaultloom.storage import materialize, temporary_folder
from vaultloom.warehouse import NumberedTable, TableStore, Warehouse
from vaultloom.warehouse.bulk import DirectWriter, use_zstd_compression


def rebuild_hash_diffs(
    source: TableStore, target: Warehouse, satellite: Table
) -> DataFrame:
    """Rewrite a satellite with hash diffs computed from its attributes only.

    Returns the key, load time, ``old_hdiff`` and ``new_hdiff`` of each corrected row. ``source`` and
    ``target`` may be the same warehouse.
    """
    hash_diff = quoted(satellite.hash_diff)
    stored_df = source.read(satellite.layout).selectExpr("*", f"{hash_diff} AS _old")
    rebuilt_df = with_hash_diff(stored_df, satellite)
    corrections_df = materialize(
        rebuilt_df.where(f"NOT (_old <=> {hash_diff})").selectExpr(
            quoted(satellite.key),
            quoted(satellite.load_time),
            "_old AS old_hdiff",
            f"{hash_diff} AS new_hdiff",
        )
    )
    target.replace(satellite.layout, rebuilt_df)
    return corrections_df


def migrate_link_keys(
    source: TableStore, target: Warehouse, link: Table, run: Run
) -> DataFrame:
    """Rewrite a link with hash keys computed from the business keys of all its hubs.

    Rows whose parent is missing from its hub are written to ``<link>_quarantine``. The result
    has one row per affected combination of ``old_key`` and parent keys, with ``new_key``,
    ``status`` (``rekeyed`` or ``orphan``) and ``row_count``. ``source`` and ``target`` may be the same.
    The link's satellites must be reloaded, as an incorrect key does not uniquely identify a link row.
    """
    if link.depth > 1:
        raise ValueError(f"the parents of {link.name} are not all hubs")
    keys_by_hub = {
        hub: business_keys(source.read(hub.layout), hub) for hub in link.parents
    }
    key_maps = {
        hub: _to_key_map(rows, hub, hub.key, hub.key_fields)
        for hub, rows in keys_by_hub.items()
    }
    rows = materialize(_with_new_keys(source.read(link.layout), link, key_maps))
    _write_rekeyed(target, link, _with_new_values(rows, link), run, merge=False)
    return (
        rows.where(f"NOT (_new_key <=> {quoted(link.key)})")
        .groupBy(F.col(link.key).alias("old_key"), *link.parent_keys, "_new_key")
        .agg(F.count("*").alias("row_count"))
        .selectExpr(
            "* EXCEPT (_new_key, row_count)",
            "_new_key AS new_key",
            "IF(_new_key IS NULL, 'orphan', 'rekeyed') AS status",
            "row_count",
        )
    )


def rekey_hub(
    source: TableStore,
    target: Warehouse,
    descriptor: Descriptor,
    hub: Table,
    rules: Rules,
    run: Run,
) -> DataFrame:
    """Run :func:`rekey_vault` for one hub, without deduplicating link and satellite rows.

    Returns the hub's key map: ``old_key``, ``new_key``, and the ``merged_keys`` and
    ``child_rows`` counts.
    """
    key_map_df = rekey_vault(
        source, target, descriptor, {hub.name: rules}, run, merge_children=False
    )
    hub_key_map_df = key_map_df.where(f"table_name = {literal(hub.name)}").drop(
        "table_name"
    )
    return _build_key_map_report(
        source, descriptor.key_holders(hub), hub, hub_key_map_df
    )


def rekey_vault(
    source: TableStore,
    target: Warehouse,
    descriptor: Descriptor,
    rules: Mapping[str, Rules],
    run: Run,
    retained: DataFrame | None = None,
    merge_children: bool = True,
) -> DataFrame:
    """Write a new vault with business keys normalized by ``rules``, which is keyed by hub name.

    Business keys that normalize to the same value merge into one key, which is propagated through links
    of any depth to their satellites. Merged keys keep their earliest row, and merged histories keep only
    their changes. Rows whose keys cannot be recomputed are written to ``<table>_quarantine``. Attributes
    and audit columns are preserved.

    Key fields that a hub does not store are taken from its key's earliest row in the ``retained``
    source. Returns the stored map of hub and link keys: ``table_name``, ``old_key`` and ``new_key``.
    """
    if getattr(source, "root", None) == target.root:
        raise ValueError(
            "a stop between two tables would leave mixed keys; name a new warehouse"
        )
    key_maps: dict[Table, DataFrame] = {}

    def register_key_map(table: Table, key_map_df: DataFrame) -> None:
        merges_histories = merge_children and any(
            t.is_satellite and table in t.parents for t in required_tables
        )
        key_maps[table] = materialize(
            _flag_shared_keys(key_map_df) if merges_histories else key_map_df, temp_dir
        )

    def rekey_table(table: Table) -> None:
        stored_df = rows = source.read(table.layout)
        is_affected = any(hub.name in rules for hub in table.hubs)
        if table.is_satellite and is_affected:
            _rekey_satellite(
                target,
                table,
                stored_df,
                key_maps[table.parents[0]],
                run,
                merge_children,
                temp_dir,
            )
            return
        if table.kind is Kind.HUB and table in required_tables:
            keys_df = _get_hub_keys(stored_df, descriptor, table, retained, run)
            hub_rules = rules.get(table.name, Rules())
            cleaned_df = apply_rules(
                keys_df,
                [
                    replace(descriptor.field(name), rules=hub_rules)
                    for name in table.key_fields
                ],
            )
            cleaned_df = add_hashes(
                cleaned_df.where(is_valid(cleaned_df, table)),
                {"_new_key": table.key_fields},
            )
            new_key_column = "_new_key" if is_affected else table.key
            register_key_map(
                table, _to_key_map(cleaned_df, table, new_key_column, table.key_fields)
            )
            rows = _with_new_values(_with_new_keys(stored_df, table, key_maps), table)
        if table.kind is Kind.LINK and table in required_tables:
            # The business key values are only needed if a child link has to hash them again.
            has_child_link = any(
                t.kind is Kind.LINK and table in t.parents for t in required_tables
            )
            value_columns = _value_columns(table) if has_child_link else []
            rows = materialize(
                _with_new_values(
                    _with_new_keys(stored_df, table, key_maps), table, value_columns
                ),
                temp_dir,
            )
            register_key_map(table, _build_link_key_map(rows, table, value_columns))
        if is_affected:
            _write_rekeyed(
                target, table, rows, run, merge_children or not table.parents
            )
        else:
            target.replace(table.layout, stored_df)

    required_tables = _with_ancestors(
        t for name in rules for t in descriptor.beneath(descriptor.table(name))
    )
    with temporary_folder(target.spark) as temp_dir, use_zstd_compression(target.spark):
        for tier in group_by_load_order(descriptor.tables):
            run_in_parallel(target.spark, rekey_table, tier)
        key_map_dfs = (
            key_map_df.selectExpr(
                f"{literal(table.name)} AS table_name", "old_key", "_new.key AS new_key"
            )
            for table, key_map_df in key_maps.items()
        )
        return target.save(*descriptor.side_table("key_map"), union_all(key_map_dfs))


def _with_ancestors(tables: Iterable[Table]) -> set[Table]:
    return {t for table in tables for t in (table, *_with_ancestors(table.parents))}


def _get_hub_keys(
    stored_df: DataFrame,
    descriptor: Descriptor,
    hub: Table,
    retained: DataFrame | None,
    run: Run,
) -> DataFrame:
    """Return one row per hub key, with all of its business key fields."""
    missing_fields = [name for name in hub.key_fields if name not in hub.attributes]
    if not missing_fields or retained is None:
        return business_keys(stored_df, hub)
    extended_hub = replace(
        hub, fields=(*hub.fields, *map(descriptor.field, missing_fields))
    )
    earliest_df = deduplicate(
        candidate_rows(stage(retained, descriptor.only(hub.name), run), extended_hub),
        extended_hub,
    )
    return business_keys(
        skew_join(
            stored_df, earliest_df.select(hub.key, *missing_fields), [hub.key], "inner"
        ),
        extended_hub,
    )


def _to_key_map(
    rows: DataFrame, table: Table, new_key_column: str, value_columns: Iterable[str]
) -> DataFrame:
    """Map ``old_key`` to a ``_new`` struct holding the new ``key`` and its hash inputs ``v0``, ``v1``, etc."""
    value_fields_sql = "".join(
        f", {quoted(name)} AS v{n}" for n, name in enumerate(value_columns)
    )
    return rows.selectExpr(
        f"{quoted(table.key)} AS old_key",
        f"struct({quoted(new_key_column)} AS key{value_fields_sql}) AS _new",
    )


def _value_columns(table: Table) -> list[str]:
    return [f"_value_{n}" for n in range(len(table.business_key))]


def _build_link_key_map(
    rows: DataFrame, link: Table, value_columns: Sequence[str]
) -> DataFrame:
    """Build a link's key map, excluding ambiguous old keys that map to multiple new keys."""
    resolved_df = _to_key_map(
        rows.where("_new_key IS NOT NULL"), link, "_new_key", value_columns
    )
    candidates_df = resolved_df.groupBy("old_key").agg(
        F.min("_new").alias("_new"), F.max("_new.key").alias("_other")
    )
    return candidates_df.where("_new.key = _other").drop("_other")


def _flag_shared_keys(key_map_df: DataFrame) -> DataFrame:
    """Add ``_new.is_shared``, which is true if multiple old keys map to the same new key."""
    flattened_df = key_map_df.select("old_key", "_new.*").selectExpr(
        "*", "count(*) OVER (PARTITION BY key) > 1 AS is_shared"
    )
    return flattened_df.select(
        "old_key", F.struct(flattened_df.columns[1:]).alias("_new")
    )


def _with_new_keys(
    rows: DataFrame, table: Table, key_maps: Mapping[Table, DataFrame]
) -> DataFrame:
    """Add ``_new_key``, which is null if a parent is missing, and a ``_new_<n>`` struct for each parent."""
    parents = table.parent_keys or {table.key: table}
    value_exprs = []
    for index, (column, parent) in enumerate(parents.items()):
        rows = lookup_small(
            rows, key_maps[parent].toDF(column, f"_new_{index}"), [column]
        )
        value_exprs += (f"_new_{index}.v{n}" for n in range(len(parent.business_key)))
    if table.kind is not Kind.LINK:
        return with_columns(rows, {"_new_key": "_new_0.key"})
    rows = with_columns(
        rows,
        dict(
            zip(_value_columns(table), [*value_exprs, *map(quoted, table.key_fields)])
        ),
    )
    all_parents_matched = " AND ".join(
        f"_new_{index} IS NOT NULL" for index in range(len(parents))
    )
    rows = add_hashes(rows, {"_new_key": _value_columns(table)})
    return with_columns(
        rows, {"_new_key": f"IF({all_parents_matched}, _new_key, NULL)"}
    )


def _with_new_values(
    rows: DataFrame, table: Table, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Update the parent keys or business key fields of rows that have a new key.

    Returns the table's columns, ``_new_key`` and ``extra_columns``.
    """
    new_values = {column: f"_new_{n}.key" for n, column in enumerate(table.parent_keys)}
    if table.kind is Kind.HUB:
        new_values = {
            name: f"_new_0.v{n}"
            for n, name in enumerate(table.key_fields)
            if name in table.attributes
        }
    update_exprs = {
        name: f"IF(_new_key IS NULL, {quoted(name)}, {new_value})"
        for name, new_value in new_values.items()
    }
    return with_columns(rows, update_exprs).select(
        *table.layout.columns, "_new_key", *extra_columns
    )


def _apply_new_keys(rows: DataFrame, table: Table) -> DataFrame:
    return with_columns(
        rows.where("_new_key IS NOT NULL"), {table.key: "_new_key"}
    ).select(table.layout.columns)


def _quarantine(target: Warehouse, table: Table, rows: DataFrame, run: Run) -> None:
    quarantine_table = NumberedTable(
        target, table.namespace, f"{table.name}_quarantine", "job_id"
    )
    # Don't overwrite on a retry: the quarantined rows may already be gone from the source table.
    if run.job_id not in quarantine_table.numbers():
        quarantine_table.write(run.job_id, rows.select(table.layout.columns))


def _write_rekeyed(
    target: Warehouse, table: Table, rows: DataFrame, run: Run, merge: bool
) -> None:
    """Quarantine hub or link rows without a ``_new_key`` before overwriting the table with the rest."""
    _quarantine(target, table, rows.where("_new_key IS NULL"), run)
    rekeyed_df = _apply_new_keys(rows, table)
    writer = (
        DirectWriter.of(rekeyed_df, table.layout)
        if merge and table.parents
        else DirectWriter(table.layout)
    )
    if merge:
        rekeyed_df = writer.arrange(
            deduplicate_stored(rekeyed_df, table, trust_keys=True)
        )
    _replace(target, rekeyed_df, writer)


def _replace(target: Warehouse, rows: DataFrame, writer: DirectWriter) -> None:
    with writer.settings(rows.sparkSession):
        target.replace(writer.layout, rows, arranged=bool(writer))


def _rekey_satellite(
    target: Warehouse,
    satellite: Table,
    stored_df: DataFrame,
    key_map_df: DataFrame,
    run: Run,
    merge: bool,
    temp_dir: str,
) -> None:
    """Quarantine a satellite's orphans and write its rekeyed rows, like :func:`_write_rekeyed`.

    Orphan detection reads only the key column, since attributes make up most of a vault's size.
    """
    key, layout = satellite.key, satellite.layout
    key_map_df = key_map_df.toDF(key, "_new").withColumn("_new_key", F.col("_new.key"))
    unmatched_keys_df = materialize(
        stored_df.select(key).distinct().join(key_map_df, key, "left_anti"), temp_dir
    )
    orphans_df = lookup_small(
        stored_df, unmatched_keys_df, [key], "left_semi"
    ).unionByName(stored_df.where(F.isnull(key)))
    _quarantine(target, satellite, orphans_df, run)
    if not merge:
        target.replace(
            layout,
            _apply_new_keys(lookup_small(stored_df, key_map_df, [key]), satellite),
        )
        return
    writer = DirectWriter.of(stored_df, layout)
    _replace(
        target,
        _merge_histories(stored_df, satellite, key_map_df, writer.arrange),
        writer,
    )


def _merge_histories(
    stored_df: DataFrame, satellite: Table, key_map_df: DataFrame, arrange: Step
) -> DataFrame:
    """Return the change history for each new key.

    A history whose new key is not shared is deduplicated under its old key, reusing the shuffle from the
    join with ``key_map_df``. Only histories that share a new key are shuffled again.
    """
    key_map_df = key_map_df.selectExpr(
        quoted(satellite.key), "_new_key", "_new.is_shared AS _is_shared"
    )
    timeline = Timeline.of(stored_df, [satellite.key], satellite.load_time).join(
        key_map_df
    )
    unshared_history = timeline.where("NOT _is_shared").one_per_time(
        get_tiebreak_columns(stored_df, satellite)
    )
    unshared_history = _apply_new_keys(
        unshared_history.changes(get_state_columns(satellite)).rows(arrange), satellite
    )
    shared_history = _apply_new_keys(timeline.where("_is_shared").rows(), satellite)
    return unshared_history.unionByName(
        changes(shared_history, satellite, arrange=arrange)
    )


def _build_key_map_report(
    source: TableStore, key_columns: dict[Table, str], hub: Table, key_map_df: DataFrame
) -> DataFrame:
    key_references_df = union_all(
        source.read(table.layout).selectExpr(
            f"{quoted(column)} AS old_key", f"{int(table != hub)} AS is_child"
        )
        for table, column in key_columns.items()
    )
    merged_counts_df = key_map_df.groupBy("new_key").agg(
        F.count("*").alias("merged_keys")
    )
    return (
        key_references_df.groupBy("old_key")
        .agg(F.sum("is_child").alias("child_rows"))
        .join(skew_join(key_map_df, merged_counts_df, ["new_key"]), "old_key", "left")
        .selectExpr(
            "old_key",
            "new_key",
            "coalesce(merged_keys, 0) AS merged_keys",
            "child_rows",
        )
    )
