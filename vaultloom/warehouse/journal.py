"""A metadata log stored alongside a table's data files, so it persists across sessions and catalogs."""

from __future__ import annotations

import json
from bisect import bisect_left
from contextlib import closing

from pyspark.sql import SparkSession

from vaultloom.storage import resolve_hadoop_path, unique_name


class Journal:
    """An append-only log of versioned JSON files in which the latest entry is the current state.

    Entries are immutable and written atomically. The directory is never listed: validating the cached
    entry takes two lookups regardless of log size, and catching up takes a logarithmic number.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._file_system, self._folder = resolve_hadoop_path(spark, folder)
        self._last: tuple[int, dict | None] = 0, None

    def last(self) -> tuple[int, dict | None]:
        """Return the version and content of the latest entry, or ``(0, None)`` if the journal is empty."""
        if self._last[0] and not self._exists(self._last[0]):
            self._last = 0, None
        (cached_version, _), stride = self._last, 1
        while self._exists(cached_version + stride):
            stride *= 2
        if stride > 1:
            candidates = range(
                cached_version + stride // 2 + 1, cached_version + stride
            )
            version = (
                candidates.start
                - 1
                + bisect_left(candidates, True, key=lambda n: not self._exists(n))
            )
            with closing(self._file_system.open(self._path(version))) as stream:
                self._last = version, json.loads(bytes(stream.readAllBytes()))
        return self._last

    def add(self, entry: dict | None) -> int:
        """Append an entry and return its version."""
        version = self.last()[0] + 1
        temp_path = self._path(unique_name("draft"))
        with closing(self._file_system.create(temp_path)) as stream:
            stream.write(json.dumps(entry).encode())
        if not self._file_system.rename(temp_path, self._path(version)):
            raise OSError(
                f"another writer has added entry {version} to {self._folder.toString()}"
            )
        self._last = version, entry
        return version

    def _exists(self, version: int) -> bool:
        return self._file_system.exists(self._path(version))

    def _path(self, name: int | str):
        return self._folder.suffix(f"/{name}.json")
