"""A folder of stored tables that jobs can append to or replace.

Each table lives in <root>/<table>/ as numbered versions (v000001, ...), and
each version as numbered parts (p000001, ...), plain Parquet folders that one
write job filled. Spark's file committer writes _SUCCESS only when a job
commits, and readers take only parts that have it, so they see all rows of a
write or none.

* append adds a part to the newest version; stored files are never rewritten.
* replace writes the whole table as the first part of the next version.
  Readers switch to it once it has committed, and a failed replace leaves the
  old version current.

A store may name a read-only base folder of plain tables
(<base>/<table>.parquet). A table that was never replaced reads from there,
in place, together with the parts appended to it (version v000000).

One writer per table at a time is assumed. Old versions are left in place
for readers still holding them.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from apportion.model import BROADCAST_MAX_ROWS, SCHEMAS, STORED_TABLES, Dataset
from apportion.operators.ids import next_id_base
from apportion.sources.files import child_names, path_exists
from apportion.sources.tables import empty_table, table_path

_VERSION = re.compile(r"^v(\d{6,})$")
_PART = re.compile(r"^p(\d{6,})(?:-.+)?$")


def _is_named(part: str, write: str) -> bool:
    return part.rsplit("/", 1)[-1].partition("-")[2] == write


class TableStore:
    def __init__(
        self,
        spark: SparkSession,
        root: str,
        base: str | None = None,
        broadcast_max_rows: int = BROADCAST_MAX_ROWS,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base.rstrip("/") if base else None
        self.broadcast_max_rows = broadcast_max_rows

    def _table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _numbers(self, folder: str, pattern: re.Pattern) -> list[int]:
        return sorted(int(m.group(1)) for m in map(pattern.match, child_names(self.spark, folder)) if m)

    def _version_path(self, name: str, version: int) -> str:
        return f"{self._table_dir(name)}/v{version:06d}"

    def _part_paths(self, name: str, version: int) -> list[str]:
        """Folders of a version's writes, oldest first, committed or not."""
        folder = self._version_path(name, version)
        return [f"{folder}/{child}" for child in child_names(self.spark, folder) if _PART.match(child)]

    def _committed(self, part: str) -> bool:
        return path_exists(self.spark, f"{part}/_SUCCESS")

    def _parts(self, name: str, version: int) -> list[str]:
        """Folders of a version's committed writes, oldest first."""
        return [part for part in self._part_paths(name, version) if self._committed(part)]

    def _is_whole(self, name: str, version: int) -> bool:
        return version > 0 and any(map(self._committed, self._part_paths(name, version)))

    def versions(self, name: str) -> list[int]:
        """Committed versions that hold the whole table, oldest first."""
        return [v for v in self._numbers(self._table_dir(name), _VERSION) if self._is_whole(name, v)]

    def current_path(self, name: str) -> str | None:
        """Folder of the newest whole version; None if the table was never replaced."""
        version = self._current_version(name)
        return self._version_path(name, version) if version else None

    def _current_version(self, name: str) -> int:
        newest_first = reversed(self._numbers(self._table_dir(name), _VERSION))
        return next((v for v in newest_first if self._is_whole(name, v)), 0)

    def _reader(self, name: str):
        return self.spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else self.spark.read

    def _has_base(self, name: str, version: int) -> bool:
        return not version and self.base is not None and path_exists(self.spark, table_path(self.base, name))

    def read(self, name: str, before: str | None = None) -> DataFrame:
        """The table as last committed, with its declared schema; a table
        never written reads as empty. `before` names an append of the current
        version: the table is then read as it was when that append began."""
        version = self._current_version(name)
        found = []
        if self._has_base(name, version):
            found.append(self._reader(name).parquet(table_path(self.base, name)))
        parts = self._parts(name, version)
        named = [i for i, part in enumerate(parts) if before and _is_named(part, before)]
        parts = parts[: named[0]] if named else parts
        if parts:
            found.append(self._reader(name).parquet(*parts))
        if found:
            return reduce(DataFrame.unionByName, found)
        if name not in SCHEMAS:
            raise FileNotFoundError(f"{self._table_dir(name)} has no committed version")
        return empty_table(self.spark, name)

    def last_id(self, name: str) -> int:
        """The table's largest id, 0 if it has no rows.

        New rows get ids above all earlier ones, so the newest part that has
        rows holds the largest id; older ones are not read.
        """
        version = self._current_version(name)
        for part in reversed(self._part_paths(name, version)):
            if self._committed(part) and (largest := next_id_base(self._reader(name).parquet(part))):
                return largest
        return next_id_base(self._reader(name).parquet(table_path(self.base, name))) if self._has_base(name, version) else 0

    def state(self, name: str) -> str:
        """A name for the table's current content; every committed write changes it."""
        version = self._current_version(name)
        return f"v{version}p{len(self._parts(name, version))}"

    def dataset(self) -> Dataset:
        tables = {name: self.read(name) for name in STORED_TABLES}
        return Dataset(
            centers=tables["cost_centers"],
            cohorts=tables["program_cohorts"],
            entries=tables["cost_entries"],
            rules=tables["allocation_rules"],
            ledger=tables["allocations"],
            broadcast_max_rows=self.broadcast_max_rows,
        )

    def _conform(self, name: str, rows: DataFrame) -> DataFrame:
        if name not in SCHEMAS:
            return rows
        schema = SCHEMAS[name]
        return rows.select([rows[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])

    def written(self, name: str, write: str) -> DataFrame | None:
        """The rows of the append of that name, in whatever version; None if it
        has not committed."""
        for version in {0, *self._numbers(self._table_dir(name), _VERSION)}:
            for part in self._part_paths(name, version):
                if _is_named(part, write) and self._committed(part):
                    return self._reader(name).parquet(part)
        return None

    def appended(self, name: str, write: str) -> bool:
        """Whether an append of that name has committed, in any version."""
        return self.written(name, write) is not None

    def append(self, name: str, rows: DataFrame, write: str | None = None) -> None:
        """Add rows as a new part of the newest version. `write` names the
        append, so that a job that may run again can ask for it (appended)."""
        folder = self._version_path(name, self._current_version(name))
        part = max(self._numbers(folder, _PART), default=0) + 1
        self._conform(name, rows).write.parquet(f"{folder}/p{part:06d}" + (f"-{write}" if write else ""))

    def replace(self, name: str, rows: DataFrame) -> int:
        """Write rows as the table's next version; returns its number."""
        version = max(self._numbers(self._table_dir(name), _VERSION), default=0) + 1
        self._conform(name, rows).write.parquet(f"{self._version_path(name, version)}/p000001")
        return version
