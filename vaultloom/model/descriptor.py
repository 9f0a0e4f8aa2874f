"""Source descriptors, which define a source's location, fields and target tables."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from graphlib import CycleError, TopologicalSorter

from vaultloom.model.audit import AuditColumns
from vaultloom.model.fields import DescriptorError, Field, Rules, check_choice
from vaultloom.model.table import Kind, Table

REJECT_PROCEDURES = ("quarantine", "drop", "fail")


@dataclass(frozen=True)
class Dialect:
    """CSV format options.

    ``codepage`` is any text encoding that Python supports. Separators may have multiple characters.
    ``skip_rows`` is the number of free-text lines before the header.
    """

    codepage: str = "UTF_8"
    column_sep: str = ","
    row_sep: str = "\n"
    skip_rows: int = 0

    def __post_init__(self) -> None:
        separators = self.column_sep + self.row_sep
        try:
            separators.encode(self.codepage)
        except LookupError:
            raise DescriptorError(f"unknown codepage {self.codepage!r}") from None
        except UnicodeError:
            raise DescriptorError(
                f"{self.codepage} cannot spell the separators {separators!r}"
            ) from None
        if (
            self.column_sep in self.row_sep
            or self.row_sep in self.column_sep
            or '"' in separators
        ):
            raise DescriptorError(
                "a separator cannot be empty, hold a quote or hold the other"
            )
        if self.skip_rows < 0:
            raise DescriptorError("the number of rows to skip cannot be negative")


@dataclass(frozen=True)
class Extraction:
    """Settings for extracting records from a source.

    Attributes:
        folder: The input folder, relative to the resource folder.
        pattern: Glob for files in the folder. ``*`` and ``?`` do not match a slash; ``**`` does.
        dialect: The default dialect for files that do not specify their own.
        uniform: Whether all files share one header, so Spark's CSV reader can read them in one scan.
        multiline: Whether values in uniform files may contain line breaks. If not, files are splittable.
        reject_procedure: Whether invalid records are quarantined, dropped or fail the load.
        null_unreadable: Whether to set an unparseable value to null instead of rejecting its record.
        increment_field: Watermark field. Only records above its highest loaded value are extracted.
        load_time_field: Provides a per-record load time that overrides the run's.
        sequence_field: Orders records that share a key and a load time.
    """

    folder: str = ""
    pattern: str = "**"
    dialect: Dialect = Dialect()
    uniform: bool = False
    multiline: bool = True
    reject_procedure: str = "quarantine"
    null_unreadable: bool = False
    increment_field: str | None = None
    load_time_field: str | None = None
    sequence_field: str | None = None

    def __post_init__(self) -> None:
        check_choice("reject procedure", self.reject_procedure, REJECT_PROCEDURES)
        if self.uniform and (self.dialect.skip_rows or "/" in self.pattern):
            raise DescriptorError(
                "uniform files begin with their header and lie in one folder"
            )


@dataclass(frozen=True)
class Destination:
    """An external warehouse: its connector, project and folder for staging uploads."""

    database: str
    project: str | None = None
    staging_folder: str | None = None


@dataclass(frozen=True)
class Descriptor:
    """A source and its target vault tables, validated on construction."""

    name: str
    record_source: str
    fields: tuple[Field, ...]
    tables: tuple[Table, ...]
    extraction: Extraction = Extraction()
    destination: Destination | None = None

    def __post_init__(self) -> None:
        if not self.tables:
            raise DescriptorError("the model has no table")
        field_names = [field.name for field in self.fields]
        _check_unique("field", field_names)
        _check_unique("table", (table.name for table in self.tables))
        business_keys: dict[str, tuple[str, ...]] = {}
        for table in self.tables:
            for name in table.business_key:
                check_choice(f"key field of {table.name}", name, field_names)
            if (
                business_keys.setdefault(table.key, table.business_key)
                != table.business_key
            ):
                raise DescriptorError(
                    f"key column {table.key} stands for two business keys"
                )
        extraction = self.extraction
        for name in filter(
            None,
            (
                extraction.increment_field,
                extraction.load_time_field,
                extraction.sequence_field,
            ),
        ):
            check_choice("field", name, field_names)
        if (
            extraction.load_time_field
            and self.field(extraction.load_time_field).type != "TIMESTAMP"
        ):
            raise DescriptorError(
                f"load time field {extraction.load_time_field} must be a TIMESTAMP"
            )

    @classmethod
    def from_dict(
        cls, spec: Mapping, audit: AuditColumns = AuditColumns()
    ) -> Descriptor:
        """Build a descriptor from the JSON format described in the README."""
        try:
            return cls(
                name=spec["pipeline_name"],
                record_source=spec["record_source_name_expression"],
                fields=tuple(map(_parse_field, spec["fields"])),
                tables=_tables(spec, audit),
                extraction=_parse_extraction(spec.get("data_extraction", {})),
                destination=_parse_destination(spec.get("data_destination")),
            )
        except KeyError as missing_key:
            raise DescriptorError(
                f"the descriptor lacks the key {missing_key}"
            ) from None

    @property
    def audit(self) -> AuditColumns:
        """The audit columns shared by all tables."""
        return self.tables[0].audit

    @property
    def required_fields(self) -> list[Field]:
        """The fields a record must have to be loaded, including the load time field if configured."""
        load_time_field = self.extraction.load_time_field
        return [
            field
            for field in self.fields
            if field.required or field.name == load_time_field
        ]

    def table(self, name: str) -> Table:
        """Look up a table by name."""
        tables = {table.name: table for table in self.tables}
        check_choice("table", name, tables)
        return tables[name]

    def field(self, name: str) -> Field:
        """Look up a field by name."""
        fields = {field.name: field for field in self.fields}
        check_choice("field", name, fields)
        return fields[name]

    def children(self, parent: Table) -> list[Table]:
        """Return the links and satellites that reference ``parent``."""
        return [table for table in self.tables if parent in table.parents]

    def key_holders(self, hub: Table) -> dict[Table, str]:
        """Map a hub and each of its children to the column that stores the hub's hash key."""
        return {
            t: t.key if t.is_satellite else hub.key for t in (hub, *self.children(hub))
        }

    def beneath(self, hub: Table) -> list[Table]:
        """Return a hub and all of its descendants, parents first."""
        return sorted(
            (table for table in self.tables if hub in table.hubs),
            key=lambda table: table.depth,
        )

    def side_table(self, suffix: str) -> tuple[str, str]:
        """Return the namespace and name of an auxiliary table for this source, such as its reject table."""
        return self.tables[0].namespace, re.sub(r"\W", "_", f"{self.name}_{suffix}")

    def only(self, *names: str) -> Descriptor:
        """Return a copy restricted to the named tables and the fields needed to load them."""
        tables = tuple(map(self.table, names))
        extraction = self.extraction
        used_fields = {
            extraction.increment_field,
            extraction.load_time_field,
            extraction.sequence_field,
        }
        used_fields.update(
            name for t in tables for name in (*t.business_key, *t.attributes)
        )
        fields = tuple(
            field
            for field in self.fields
            if field.required or field.name in used_fields
        )
        return replace(self, tables=tables, fields=fields)

    def extracting(self, **overrides) -> Descriptor:
        """Return a copy with the given :class:`Extraction` settings overridden."""
        return replace(self, extraction=replace(self.extraction, **overrides))

    def ordered_by(
        self, *, load_time: str | None = None, sequence: str | None = None
    ) -> Descriptor:
        """Return a copy that uses the given load time and sequence fields, adding them if undeclared."""
        field_names = {field.name for field in self.fields}
        field_types = {load_time: "TIMESTAMP", sequence: "INTEGER"}
        new_fields = (
            Field(name, dtype)
            for name, dtype in field_types.items()
            if name and name not in field_names
        )
        extraction = replace(
            self.extraction, load_time_field=load_time, sequence_field=sequence
        )
        return replace(self, fields=(*self.fields, *new_fields), extraction=extraction)


def _check_unique(label: str, names: Iterable[str]) -> None:
    duplicates = [
        name for name, count in Counter(map(str.lower, names)).items() if count > 1
    ]
    if duplicates:
        raise DescriptorError(f"{label} declared twice: {', '.join(duplicates)}")


def _parse_field(spec: Mapping) -> Field:
    rules = spec.get("hard_rules", {})
    for rule in rules:
        check_choice("hard rule", rule, Rules.__annotations__)
    return Field(
        name=spec["field_name"],
        type=spec["technical_type"].upper(),
        required=spec.get("required", False),
        rules=Rules(**{**rules, "null_markers": tuple(rules.get("null_markers", ()))}),
        description=spec.get("description", ""),
        optional_column=spec.get("optional_column", False),
    )


def _tables(spec: Mapping, audit: AuditColumns) -> tuple[Table, ...]:
    """Resolve each table's parents and mapped fields, and return the tables in declaration order."""
    declarations = [
        (model, table)
        for model in spec["data_vault_model"]
        for table in model["tables"]
    ]
    _check_unique("table", (table["table_name"] for _, table in declarations))
    entries = {
        table["table_name"]: (model["schema_name"], table)
        for model, table in declarations
    }

    fields_by_table: dict[str, list[Field]] = {name: [] for name in entries}
    for field in spec["fields"]:
        for target in field.get("targets", ()):
            check_choice(
                f"target table of {field['field_name']}", target["table_name"], entries
            )
            fields_by_table[target["table_name"]].append(_parse_field(field))

    parents = {}
    for name, (_, entry) in entries.items():
        check_choice(
            f"stereotype of {name}", entry["stereotype"], [kind.value for kind in Kind]
        )
        parents[name] = entry.get("link_objects") or [
            *filter(None, [entry.get("parent_table")])
        ]
        for parent in parents[name]:
            check_choice(f"parent of {name}", parent, entries)
    try:
        topological_order = list(TopologicalSorter(parents).static_order())
    except CycleError as error:
        raise DescriptorError(
            f"tables are their own parents: {error.args[1]}"
        ) from None

    tables_by_name: dict[str, Table] = {}
    for name in topological_order:
        namespace, entry = entries[name]
        tables_by_name[name] = Table(
            namespace=namespace,
            name=name,
            kind=Kind(entry["stereotype"]),
            key=entry["key_column_name"],
            key_fields=tuple(entry.get("hkey") or ()),
            parents=tuple(tables_by_name[parent] for parent in parents[name]),
            fields=tuple(fields_by_table[name]),
            audit=audit,
        )
    return tuple(tables_by_name[name] for name in entries)


def _parse_extraction(spec: Mapping) -> Extraction:
    """Parse the extraction settings. Empty values fall back to defaults, except for separators."""
    dialect = Dialect(
        codepage=(spec.get("codepage") or Dialect.codepage).upper().replace("-", "_"),
        column_sep=spec.get("columnseparator", Dialect.column_sep),
        row_sep=spec.get("rowseparator", Dialect.row_sep),
        skip_rows=int(spec.get("skip_first_rows") or 0),
    )
    return Extraction(
        folder=spec.get("file_archive_path") or Extraction.folder,
        pattern=spec.get("search_expression") or Extraction.pattern,
        dialect=dialect,
        uniform=spec.get("uniform_files", False),
        multiline=spec.get("multiline_cells", True),
        reject_procedure=spec.get("reject_procedure") or Extraction.reject_procedure,
        null_unreadable=spec.get("null_unreadable", False),
        increment_field=spec.get("increment_logic") or None,
        load_time_field=spec.get("load_time_field") or None,
        sequence_field=spec.get("sequence_field") or None,
    )


def _parse_destination(spec: Mapping | None) -> Destination | None:
    if not spec:
        return None
    return Destination(
        spec["database"].lower(), spec.get("project"), spec.get("temp_file")
    )
