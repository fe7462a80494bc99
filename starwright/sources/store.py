"""Versioned table store with atomic multi-table commits.

A job writes plain Parquet to new directories and then creates one small manifest that lists the
directories of every table. Readers use the latest manifest, so they never see partial output
from a failed job, and no file is ever overwritten::

    <location>/_revisions/00000002.json
    <location>/<table>/00000001-5f2c9a1e/part-....parquet
    <location>/<table>/00000002-b7d04c33/part-....parquet

Each location supports only one writer at a time.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from starwright.concurrency import run_in_parallel
from starwright.sources import filesystem
from starwright.sources.tables import create_literal_df, table_location

# Name suffix for directories that are partitioned by a column.
_PARTITIONED_SUFFIX = "-partitioned"


class _ManifestEntry(NamedTuple):
    """A table's entry in a manifest. Paths that start with ``./`` are relative to the store location."""

    schema: dict[str, Any] | None
    folders: list[str]


@dataclass(frozen=True)
class TableStore:
    """A snapshot of the tables at a location as of one revision, unaffected by later commits.

    ``progress`` holds metadata that jobs commit with their data, such as source offsets.
    """

    spark: SparkSession
    location: str
    number: int
    listings: dict[str, _ManifestEntry]
    progress: dict[str, Any]

    @staticmethod
    def open(spark: SparkSession, location: str) -> TableStore:
        """Open the latest revision. If there is none, start from any plain ``<name>.parquet`` tables."""
        location = location.rstrip("/")
        revision_number = _find_latest_revision(spark, location)
        if revision_number == 0:
            return TableStore(spark, location, 0, {}, {})
        manifest = json.loads(
            filesystem.read_text(spark, _manifest_path(location, revision_number))
        )
        entries = {
            name: _ManifestEntry(**entry) for name, entry in manifest["tables"].items()
        }
        return TableStore(
            spark, location, revision_number, entries, manifest["progress"]
        )

    def folders(self, name: str) -> list[str]:
        """Return the table's data directories, or an empty list if the table doesn't exist."""
        return [self._absolute(folder) for folder in self._listing(name).folders]

    def file_folders(self, name: str) -> list[str]:
        """Like :meth:`folders`, but expand partitioned directories into their partition subdirectories."""
        leaf_dirs = []
        for folder in self.folders(name):
            if folder.endswith(_PARTITIONED_SUFFIX):
                leaf_dirs += [
                    f"{folder}/{partition}"
                    for partition in filesystem.list_subfolders(self.spark, folder)
                ]
            else:
                leaf_dirs.append(folder)
        return leaf_dirs

    def superseded_folders(self) -> list[str]:
        """Return the directories written by this or an earlier revision that this revision doesn't reference.

        They can be deleted once no reader of an earlier revision and no copy of the store needs them.
        """
        unreferenced = []
        for name in self.listings:
            referenced = set(self.folders(name))
            for dir_name in filesystem.list_subfolders(
                self.spark, f"{self.location}/{name}"
            ):
                folder, revision_prefix = (
                    f"{self.location}/{name}/{dir_name}",
                    dir_name.partition("-")[0],
                )
                if (
                    folder not in referenced
                    and revision_prefix.isdigit()
                    and int(revision_prefix) <= self.number
                ):
                    partitions = {
                        f"{folder}/{subdir}"
                        for subdir in filesystem.list_subfolders(self.spark, folder)
                    }
                    unreferenced += (
                        sorted(partitions - referenced)
                        if partitions & referenced
                        else [folder]
                    )
        return unreferenced

    def read(self, name: str, schema: str | StructType | None = None) -> DataFrame:
        """Read a table. If ``schema`` is given, a missing table is returned as an empty DataFrame."""
        entry = self._listing(name)
        if schema is None and entry.schema is not None:
            schema = StructType.fromJson(entry.schema)
        if schema is None:
            return self.spark.read.parquet(table_location(self.location, name))
        return self._scan(entry.folders, schema)

    def revise(self) -> Revision:
        """Begin the next revision."""
        return Revision(
            self.spark,
            self.location,
            self.number + 1,
            dict(self.listings),
            dict(self.progress),
        )

    def without(self, names: Sequence[str]) -> TableStore:
        """Return a snapshot with the named tables emptied and ``progress`` cleared."""
        entries = {**self.listings, **dict.fromkeys(names, _ManifestEntry(None, []))}
        return TableStore(self.spark, self.location, self.number, entries, {})

    def copy(self, location: str, plain_tables: Sequence[str] = ()) -> TableStore:
        """Return a shallow clone at ``location``, which is published when its next revision is committed.

        Data files are immutable, so both stores share them. Pass tables that no manifest lists in ``plain_tables``.
        """
        source_uri = filesystem.qualify_path(self.spark, self.location)
        if source_uri == filesystem.qualify_path(self.spark, location):
            return self
        entries = {}
        for name in (*plain_tables, *self.listings):
            schema, folders = self._listing(name)
            entries[name] = _ManifestEntry(
                schema, [_resolve_path(source_uri, folder) for folder in folders]
            )
        target = TableStore.open(self.spark, location)
        return TableStore(self.spark, target.location, target.number, entries, {})

    def _listing(self, name: str) -> _ManifestEntry:
        if name in self.listings:
            return self.listings[name]
        plain_path = table_location(".", name)
        return _ManifestEntry(
            None,
            (
                [plain_path]
                if filesystem.exists(self.spark, self._absolute(plain_path))
                else []
            ),
        )

    def _absolute(self, folder: str) -> str:
        return _resolve_path(self.location, folder)

    def _scan(self, folders: Sequence[str], schema: str | StructType) -> DataFrame:
        read_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        unpartitioned = [
            self._absolute(folder)
            for folder in folders
            if not folder.endswith(_PARTITIONED_SUFFIX)
        ]
        scans = (
            [self.spark.read.schema(read_schema).parquet(*unpartitioned)]
            if unpartitioned
            else []
        )
        if partitioned := [
            self._absolute(folder)
            for folder in folders
            if folder.endswith(_PARTITIONED_SUFFIX)
        ]:
            # This option allows partition discovery across multiple root paths.
            reader = self.spark.read.schema(read_schema).option(
                "ignoreInvalidPartitionPaths", True
            )
            scans.append(reader.parquet(*partitioned).selectExpr(*read_schema.names))
        if not scans:
            return create_literal_df(self.spark, [], read_schema)
        return scans[0].union(scans[1]) if len(scans) > 1 else scans[0]


class Revision(TableStore):
    """An uncommitted revision. It reads its own writes; other readers see them only after :meth:`commit`."""

    def append(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Append rows to a table, optionally partitioned by a column, and return a DataFrame over the new files."""
        folder = self._write_table(name, df, partition_by)
        self.listings[name] = _ManifestEntry(
            df.schema.jsonValue(), [*self._listing(name).folders, folder]
        )
        return self._scan([folder], df.schema)

    def replace(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> None:
        """Replace a table's contents with ``df``, optionally partitioned by a column."""
        folder = self._write_table(name, df, partition_by)
        self.listings[name] = _ManifestEntry(df.schema.jsonValue(), [folder])

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace several tables, writing them in parallel."""
        run_in_parallel(
            self.spark, [partial(self.replace, name, df) for name, df in tables.items()]
        )

    def merge(
        self,
        name: str,
        changes_df: DataFrame,
        partition_expr: Column,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Rewrite only the partitions affected by the changes, using ``combine(existing_df, changes_df)``.

        ``partition_expr`` must evaluate to a non-null, low-cardinality integer, such as a year.
        ``changes_df`` is evaluated twice, so checkpoint it if it is expensive to compute.
        """
        affected_partitions = {
            f"section={row[0]}"
            for row in changes_df.select(partition_expr).distinct().collect()
        }
        existing_dirs = self._listing(name).folders
        stale_dirs = [
            folder
            for folder in existing_dirs
            if folder.rpartition("/")[2] in affected_partitions
        ]
        folders = [folder for folder in existing_dirs if folder not in stale_dirs]
        if affected_partitions:
            merged_df = combine(
                self._scan(stale_dirs, changes_df.schema), changes_df
            ).withColumn("section", partition_expr)
            new_dir = self._write(
                name,
                merged_df.hint("rebalance", "section")
                .write.partitionBy("section")
                .parquet,
            )
            folders += [
                f"{new_dir}/{partition}" for partition in sorted(affected_partitions)
            ]
        self.listings[name] = _ManifestEntry(changes_df.schema.jsonValue(), folders)

    def attach(self, name: str, save: Callable[[str], None] | None) -> None:
        """Call ``save`` to write a non-Parquet artifact, such as a model, to a new directory. Pass None to detach."""
        self.listings[name] = _ManifestEntry(
            None, [self._write(name, save)] if save else []
        )

    def commit(self, **progress: Any) -> TableStore:
        """Atomically publish all writes along with ``progress``. Raise if another writer committed first."""
        progress = {**self.progress, **progress}
        tables = {
            name: entry._asdict() for name, entry in sorted(self.listings.items())
        }
        manifest = json.dumps({"progress": progress, "tables": tables})
        filesystem.create_text_file(
            self.spark, _manifest_path(self.location, self.number), manifest
        )
        return TableStore(
            self.spark, self.location, self.number, dict(self.listings), progress
        )

    def _write_table(self, name: str, df: DataFrame, partition_by: str | None) -> str:
        save = partial(df.write.parquet, partitionBy=partition_by)
        return self._write(name, save, _PARTITIONED_SUFFIX if partition_by else "")

    def _write(self, name: str, save: Callable[[str], None], suffix: str = "") -> str:
        folder = f"./{name}/{self.number:08d}-{uuid4().hex[:8]}{suffix}"
        save(self._absolute(folder))
        return folder


def _manifest_path(location: str, revision_number: int) -> str:
    return f"{location}/_revisions/{revision_number:08d}.json"


def _find_latest_revision(spark: SparkSession, location: str) -> int:
    """Return the latest revision number, or 0 if there is none.

    Revision numbers are contiguous, so an exponential search avoids listing the many manifests
    that a long-running stream accumulates.
    """

    def is_manifest_missing(revision_number: int) -> bool:
        return not filesystem.exists(spark, _manifest_path(location, revision_number))

    upper_bound = 1
    while not is_manifest_missing(upper_bound):
        upper_bound *= 2
    return bisect_left(range(1, upper_bound), True, key=is_manifest_missing)


def _resolve_path(location: str, folder: str) -> str:
    return location + folder[1:] if folder.startswith("./") else folder


def publish_tables(
    spark: SparkSession, location: str, tables: Mapping[str, DataFrame]
) -> TableStore:
    """Replace the given tables at ``location`` in a single atomic commit."""
    revision = TableStore.open(spark, location).revise()
    revision.replace_all(tables)
    return revision.commit()
