"""Discover the input files that match a descriptor, in batch or streaming mode."""

from __future__ import annotations

import re
from dataclasses import asdict
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultloom.functions.sql import literal, is_in
from vaultloom.model import Extraction
from vaultloom.sources.landing import original_path_sql, tag_part_sql
from vaultloom.storage import absolute_uri, join_path

# Files above this size are never loaded as a single value.
LARGE_FILE_BYTES = 64 << 20
# By default a stream ignores files a week older than the newest one, which can skip moved files.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "3650000d"}

# Dialect settings allowed for uploads. A descriptor may declare any dialect.
UPLOAD_CODEPAGES = ("UTF_8", "ISO_8859_1", "UTF_16")
UPLOAD_COLUMN_SEPARATORS = (",", ";", "\t", "|")
UPLOAD_ROW_SEPARATORS = ("\n", "\r\n")

_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)
_WILDCARDS = {"**/": "(.*/)?", "**": ".*", "*": "[^/]*", "?": "[^/]"}


def list_files(
    spark: SparkSession,
    resources: str,
    extraction: Extraction = Extraction(),
    *,
    watch: bool = False,
) -> DataFrame:
    """Return one row per matching file under the resource folder, as a stream if ``watch`` is set.

    The columns are ``location``, ``file_path`` (relative to ``resources``), ``file_id`` (for
    tagged uploads), ``size``, the four dialect settings and ``content``. The dialect is null if an
    upload declares a disallowed one. All columns except the content come from the listing, so
    filtering on them avoids opening excluded files. A stream omits the content of large files.
    Spark skips zero-byte files and names that begin with a dot or an underscore.
    """
    reader = (
        spark.readStream.options(**UNLIMITED_FILE_AGE_OPTIONS) if watch else spark.read
    )
    source = reader.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    source = source.load(
        join_path(resources, extraction.folder), recursiveFileLookup=True
    )
    metadata_exprs = ("_metadata.file_path AS location", "_metadata.file_size AS size")
    if not watch:
        return _select_matching_files(
            source.selectExpr(*metadata_exprs, "content"), resources, extraction
        )
    small_files = source.where(f"length <= {LARGE_FILE_BYTES}").selectExpr(
        *metadata_exprs, "content"
    )
    large_files = source.where(f"length > {LARGE_FILE_BYTES}").selectExpr(
        *metadata_exprs, "binary(NULL)"
    )
    return _select_matching_files(small_files.union(large_files), resources, extraction)


def find_empty_files(
    batch_df: DataFrame,
    batch_id: int,
    checkpoint: str,
    resources: str,
    extraction: Extraction,
) -> DataFrame:
    """Return the zero-byte files that arrived in a micro-batch.

    Spark emits no rows for them, but logs them in the checkpoint with the batch's other files.
    """
    source_log = batch_df.sparkSession.read.json(
        join_path(checkpoint, f"sources/0/{{{batch_id},{batch_id}.compact}}"),
        "path STRING, batchId BIGINT",
    )
    candidates = source_log.where(f"batchId = {batch_id}").selectExpr(
        "path AS location", "0L AS size", "X'' AS content"
    )
    batch_files = batch_df.selectExpr("file_path AS given_path", "file_id AS given_id")
    join_condition = F.expr("file_path = given_path AND file_id <=> given_id")
    return _select_matching_files(candidates, resources, extraction).join(
        batch_files, join_condition, "left_anti"
    )


def _select_matching_files(
    listing: DataFrame, resources: str, extraction: Extraction
) -> DataFrame:
    """Add file metadata to a listing of ``location``, ``size`` and ``content``, and filter it by the glob pattern."""
    default_dialect = asdict(extraction.dialect)
    types = {"file_id": "BIGINT", "skip_rows": "INT"}
    tag_exprs = (
        f"try_cast(coalesce({tag_part_sql('location', name)}, string({literal(default)}))"
        f" AS {types.get(name, 'STRING')}) AS {name}"
        for name, default in {"file_id": None, **default_dialect}.items()
    )
    allowed = {
        "codepage": UPLOAD_CODEPAGES,
        "column_sep": UPLOAD_COLUMN_SEPARATORS,
        "row_sep": UPLOAD_ROW_SEPARATORS,
    }
    is_allowed = " AND ".join(
        is_in(name, [*values, default_dialect[name]])
        for name, values in allowed.items()
    )
    path_sql = original_path_sql(_relative_path_sql(listing.sparkSession, resources))
    files = listing.selectExpr(
        "location", f"{path_sql} AS file_path", "size", *tag_exprs, "content"
    ).withColumns(
        {
            name: F.expr(f"IF({is_allowed} AND skip_rows >= 0, {name}, NULL)")
            for name in allowed
        }
    )
    if extraction.pattern == "**":
        return files
    folder = "".join(
        part + "/" for part in extraction.folder.split("/") if part not in ("", ".")
    )
    return files.where(
        f"file_path RLIKE {literal(_glob_to_regex(folder + extraction.pattern))}"
    )


def _relative_path_sql(spark: SparkSession, folder: str) -> str:
    """Build SQL for the path of ``location`` relative to ``folder``."""
    root = unquote(urlparse(absolute_uri(spark, folder)).path)
    encoded_path_sql = "regexp_replace(location, '^[^/]*:(//[^/]*)?', '')"
    return (
        f"substr(url_decode(replace({encoded_path_sql}, '+', '%2B')), {len(root) + 2})"
    )


def _glob_to_regex(pattern: str) -> str:
    tokens = re.split(r"(\*\*/|\*\*|\*|\?)", pattern)
    return (
        r"(?s)\A"
        + "".join(_WILDCARDS.get(token, re.escape(token)) for token in tokens)
        + r"\z"
    )
