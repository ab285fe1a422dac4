"""A file-based warehouse with one folder of Parquet files per table.

Every write goes to a new subfolder and is committed by updating ``_catalog/<table>.json``, which
lists the table's current paths. A failed write therefore leaves the existing data unchanged, and
later runs can recover table state without a metastore.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from posixpath import basename, dirname
from string import Formatter
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql.functions import col, count, desc, rank

from scholarlake.sources import scratch, storage, views
from scholarlake.sources.tables import Field, Table

# A table's subfolders are named as partitions of this column and sort in write order.
_WRITE = "write"
_INITIAL_TABLE_STATE = {
    "loaded": False,
    "covers": None,
    "writes": 0,
    "paths": [],
    "databases": [],
}
_UPSERTS_PER_FOLD = 32


class TableNotReadyError(Exception):
    """Raised when a table has not been created."""


@dataclass
class StagedWrite:
    """A write that is not yet visible to readers. ``paths`` are relative to the table location."""

    table: Table
    folder: str
    paths: list[str] = field(default_factory=list)
    row_count: int = 0


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._published: list[StagedWrite] = []

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in shared scratch space that lasts until the application ends."""
        return cls(spark, scratch.create_scratch_folder(spark, "warehouse"))

    def location(self, table: Table, *path_parts: str) -> str:
        return "/".join([self.root, table.name, *path_parts])

    def exists(self, table: Table) -> bool:
        return storage.exists(self.spark, self._catalog_entry(table))

    def create(self, table: Table) -> bool:
        """Create the table if it does not exist, and return whether it was created.

        Raises FileExistsError if its folder contains files that this warehouse did not write.
        """
        if self.exists(table):
            return False
        names = storage.glob_names(self.spark, self.location(table, "*"))
        if not all(name.startswith(f"{_WRITE}=") for name in names):
            raise FileExistsError(
                f"{self.location(table)} has files but is no warehouse table"
            )
        storage.make_folder(self.spark, self.location(table))
        self._record(table, _INITIAL_TABLE_STATE)
        return True

    def describe(self, table: Table) -> dict:
        """Return the table's catalog entry: table and column metadata, plus load state."""
        if not self.exists(table):
            raise TableNotReadyError(f"{self.root} has no table {table.name}")
        return json.loads(storage.read_text(self.spark, self._catalog_entry(table)))

    def declared(self, name: str) -> Table:
        """Return the table definition stored by the most recent writer."""
        entry = self.describe(Table(name, "", ()))
        fields = tuple(Field(**column) for column in entry["fields"])
        return Table(
            name,
            entry["description"],
            fields,
            entry["partition_by"],
            tuple(entry["key"]),
        )

    def is_loaded(self, table: Table) -> bool:
        """Return whether a load has completed. Creating the table does not count as a load."""
        return self.exists(table) and self.describe(table)["loaded"]

    def mark_loaded(self, table: Table, covers: str | None = None) -> None:
        """Record that a load has completed, and which part of its source it ``covers``."""
        self._record(table, self.describe(table) | {"loaded": True, "covers": covers})

    def paths(self, table: Table) -> list[str]:
        """Return the table's current data folders and files, relative to its `location`."""
        return self.describe(table)["paths"]

    def files(self, table: Table) -> dict[str, int]:
        """Return the size in bytes of each data file in `paths`, keyed by relative path."""
        sizes = {}
        for path in self.paths(table):
            pattern = path if path.endswith(".parquet") else f"{path}/*.parquet"
            for file, size in storage.file_sizes(
                self.spark, self.location(table, pattern)
            ).items():
                sizes[f"{dirname(pattern)}/{basename(file)}"] = size
        return sizes

    def unused_folders(self, table: Table) -> list[str]:
        """List write folders the table no longer references. Deleting them is up to the caller."""
        folders = storage.glob_names(self.spark, self.location(table, f"{_WRITE}=*"))
        unused = set(folders) - _top_level_folders(self.paths(table))
        return [self.location(table, folder) for folder in sorted(unused)]

    def read(self, table: Table, paths: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given paths."""
        paths = self.paths(table) if paths is None else list(paths)
        reader = self.spark.read.schema(table.schema)
        if paths and (table.partition_by or table.key):
            reader = reader.option("basePath", self.location(table))
        df = reader.parquet(*(self.location(table, path) for path in paths))
        if table.key and len(paths) > 1:
            write_rank = rank().over(
                Window.partitionBy(*table.key).orderBy(desc(_WRITE))
            )
            df = df.withColumn(_WRITE, write_rank).where(col(_WRITE) == 1)
        return table.conform(df).select(table.columns)

    def partitions(self, table: Table) -> list[str]:
        """Return the values of the table's non-empty partitions as strings."""
        return sorted(set(map(partition_of, self.paths(table))))

    def read_partitions(self, table: Table, values: Iterable[object]) -> DataFrame:
        partition_values = set(map(str, values))
        paths = [
            path for path in self.paths(table) if partition_of(path) in partition_values
        ]
        return self.read(table, paths)

    def replace(self, table: Table, df: DataFrame, covers: str | None = None) -> int:
        """Overwrite the whole table and return the number of rows written."""
        return self._store(table, df, [], loaded=True, covers=covers)

    def append(self, table: Table, df: DataFrame, **state: object) -> int:
        """Atomically append rows and record any ``state``; return the number of rows written."""
        self.create(table)
        return self._store(table, df, self.paths(table), **state)

    def write_once(self, table: Table, df: DataFrame) -> bool:
        """Write only if the table is missing or empty. Return False if it already has rows."""
        if self.exists(table) and self.paths(table):
            return False
        self.append(table, df)
        return True

    def replace_partitions(
        self, table: Table, df: DataFrame, values: Iterable[object]
    ) -> int:
        """Overwrite the given partitions with ``df``, whose rows must belong to them."""
        self.create(table)
        replaced = set(map(str, values))
        retained_paths = [
            path for path in self.paths(table) if partition_of(path) not in replaced
        ]
        return self._store(table, df, retained_paths)

    def replace_files(self, table: Table, df: DataFrame, files: Collection[str]) -> int:
        """Replace a subset of the table's `files` with ``df``, leaving the others unchanged."""
        affected_folders = set(map(dirname, files))
        candidate_paths = {
            path for path in self.paths(table) if path not in affected_folders
        }
        candidate_paths |= {
            file for file in self.files(table) if dirname(file) in affected_folders
        }
        return self._store(table, df, sorted(candidate_paths - set(files)))

    def upsert(self, table: Table, df: DataFrame) -> None:
        """Upsert rows by ``table.key`` using merge-on-read, without rewriting other rows.

        Readers take each key from the latest write that contains it. Upserts are periodically
        compacted into one write, together with the base write once their total size reaches its own.
        """
        self.append(table, df)
        if len(paths := self.paths(table)) > _UPSERTS_PER_FOLD:
            sizes = self.files(table)
            base_size = sum(
                size for file, size in sizes.items() if file.startswith(paths[0])
            )
            retained_paths = paths[:1] if 2 * base_size > sum(sizes.values()) else []
            self._store(
                table, self.read(table, paths[len(retained_paths) :]), retained_paths
            )

    @contextmanager
    def draft(self, table: Table) -> Iterator[StagedWrite]:
        """Yield a staged write to `write` and `publish`; delete it on exit if it is unreferenced."""
        write_count = self.describe(table)["writes"] if self.exists(table) else 0
        staged = StagedWrite(table, f"{_WRITE}={write_count + 1:09d}-{uuid4().hex[:8]}")
        try:
            yield staged
        finally:
            if not self.exists(table) or staged.folder not in _top_level_folders(
                self.paths(table)
            ):
                self._remove(staged)

    def write(
        self, staged: StagedWrite, df: DataFrame, partition_by: str | None = None
    ) -> None:
        location = self.location(staged.table, staged.folder)
        observation = Observation()
        observed_df = df.observe(observation, count("*").alias("rows"))
        observed_df.write.parquet(location, mode="overwrite", partitionBy=partition_by)
        staged.row_count = observation.get["rows"]
        if partition_by:
            folders = storage.glob_names(self.spark, f"{location}/{partition_by}=*")
            staged.paths = [f"{staged.folder}/{folder}" for folder in folders]
        else:
            staged.paths = [staged.folder] if staged.row_count else []

    def publish(
        self, staged: StagedWrite, retained_paths: Sequence[str] = (), **state: object
    ) -> None:
        """Atomically commit the staged write and ``retained_paths`` as the table's contents.

        Folders written by this run are deleted once neither the current nor the previous commit
        references them.
        """
        self.create(staged.table)
        entry = self.describe(staged.table)
        paths = [*retained_paths, *staged.paths]
        self._record(
            staged.table,
            entry | state | {"paths": paths, "writes": entry["writes"] + 1},
        )
        for database in entry["databases"]:
            views.update(
                self.spark, database, staged.table, self._uri(staged.table), paths
            )
        referenced_folders = _top_level_folders([*entry["paths"], *paths])
        for previous in list(self._published):
            if (
                previous.table.name == staged.table.name
                and previous.folder not in referenced_folders
            ):
                self._remove(previous)
                self._published.remove(previous)
        self._published.append(staged)

    def register(self, table: Table, database: str) -> None:
        """Register the table as a view in Spark's catalog. Later writes keep the view up to date."""
        entry = self.describe(table)
        views.create(self.spark, database, table, self._uri(table), entry["paths"])
        self._record(
            table, entry | {"databases": sorted({*entry["databases"], database})}
        )

    def sql(self, query: str) -> DataFrame:
        """Run Spark SQL with ``{name}`` placeholders for tables; double other braces to escape them."""
        names = {name for _, name, _, _ in Formatter().parse(query) if name}
        return self.spark.sql(
            query, **{name: self.read(self.declared(name)) for name in names}
        )

    def _store(
        self,
        table: Table,
        df: DataFrame,
        retained_paths: Sequence[str],
        **state: object,
    ) -> int:
        self.create(table)
        with self.draft(table) as staged:
            self.write(staged, table.conform(df), table.partition_by)
            self.publish(staged, retained_paths, **state)
        return staged.row_count

    def _remove(self, staged: StagedWrite) -> None:
        file_system, path = storage.resolve_hadoop_path(
            self.spark, self.location(staged.table, staged.folder)
        )
        file_system.delete(path, True)

    def _uri(self, table: Table) -> str:
        return storage.qualify_path(self.spark, self.location(table))

    def _catalog_entry(self, table: Table) -> str:
        return f"{self.root}/_catalog/{table.name}.json"

    def _record(self, table: Table, state: dict) -> None:
        entry = json.dumps(state | asdict(table), indent=2)
        storage.replace_text(self.spark, self._catalog_entry(table), entry)


def partition_of(path: str) -> str:
    """Extract the partition value from a relative path of a partitioned table."""
    return path.split("/")[1].partition("=")[2]


def _top_level_folders(paths: Iterable[str]) -> set[str]:
    return {path.partition("/")[0] for path in paths}
