"""Versioned Parquet tables with atomic publishing and no in-place overwrites.

    <location>/<table>/<load id>/part-*.parquet
    <location>/<table>/<load id>/_notes.json
    <location>/_published/<load id>

Overwriting plain Parquet deletes the existing data first, so a failed job loses the table, and a
job cannot read the table it is replacing. Instead, a load writes new folders and then a single
commit marker. Until the marker exists, readers see the previous version of every table in the load.
An incremental load records the table's current `parts` in its metadata: the data folders from this
and earlier loads that make up the table.

A job deletes parts it wrote itself two loads after replacing them. Nothing else is deleted;
`superseded` lists the folders a retention job may remove. Each table supports one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from tallyhouse import files
from tallyhouse.runtime import run_in_parallel, write_parquet

_METADATA_FILE = "_notes.json"
# Appended parts are compacted into one when a table would exceed this many parts.
_MOST_PARTS = 32
# Number of subsequent loads a replaced part is retained for, to protect in-flight readers.
_RETAINED_LOADS = 2


class TableStore:
    """Named tables under one root location; dots in a table name map to subfolders."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = files.qualify_path(spark, str(location))
        self._own_parts: dict[str, set[str]] = defaultdict(set)
        self._replaced_parts: dict[str, list[set[str]]] = defaultdict(list)

    def begin(self, namespace: str | None = None) -> StagedLoad:
        """Start an atomic multi-table load; with a namespace, "a" resolves to "<namespace>.a"."""
        return StagedLoad(self, f"{namespace}." if namespace else "")

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a table's contents with `df` and return the stored data."""
        load = self.begin()
        stored_df = load.write(name, df)
        load.publish()
        return stored_df

    def read(self, name: str) -> DataFrame:
        """Read the latest published version of a table."""
        parts = self.parts(name)
        if not parts:
            raise LookupError(f"no table {name} has been published in {self.location}")
        return self.read_parts(name, parts)

    def read_parts(self, name: str, parts: Sequence[str]) -> DataFrame:
        """Read the given parts of a table."""
        return self.spark.read.parquet(
            *(f"{self.folder(name)}/{part}" for part in parts)
        )

    def current_load(self, name: str) -> str | None:
        """Return a table's latest published load ID, or None. IDs sort chronologically."""
        load_ids = reversed(files.list_folder(self.spark, self.folder(name)))
        return next(
            (
                load_id
                for load_id in load_ids
                if files.exists(self.spark, self.marker(load_id))
            ),
            None,
        )

    def current_folder(self, name: str) -> str | None:
        """Return the folder of a table's `current_load`, or None."""
        load_id = self.current_load(name)
        return load_id and f"{self.folder(name)}/{load_id}"

    def notes(self, name: str) -> dict:
        """Return the metadata of a table's current load, which always includes `parts`."""
        load_id = self.current_load(name)
        if load_id is None:
            return {"parts": []}
        path = f"{self.folder(name)}/{load_id}/{_METADATA_FILE}"
        metadata_json = (
            files.read_text(self.spark, path)
            if files.exists(self.spark, path)
            else "{}"
        )
        return {"parts": [load_id]} | json.loads(metadata_json)

    def parts(self, name: str) -> list[str]:
        """Return a table's current data folders, relative to the table folder."""
        return self.notes(name)["parts"]

    def superseded(self, name: str) -> list[str]:
        """Return the folders of older loads, complete or not, that a table no longer references."""
        current_id = self.current_load(name) or ""
        referenced_ids = {part.partition("/")[0] for part in self.parts(name)}
        unreferenced_ids = (
            set(files.list_folder(self.spark, self.folder(name))) - referenced_ids
        )
        return [
            f"{self.folder(name)}/{load_id}"
            for load_id in sorted(unreferenced_ids)
            if load_id < current_id
        ]

    def folder(self, name: str) -> str:
        """Return the folder that holds all loads of a table."""
        return f"{self.location}/{name.replace('.', '/')}"

    def marker(self, load_id: str) -> str:
        """Return the path of the commit marker that flags a load as published."""
        return f"{self.location}/_published/{load_id}"

    def conform(self, name: str, df: DataFrame) -> DataFrame:
        """Prepare `df` for writing. The base implementation returns it unchanged."""
        return df

    def save(
        self, name: str, df: DataFrame, folder: str, arranged: bool = False
    ) -> DataFrame:
        """Write a table's rows to a new folder and return the stored data."""
        write_parquet(df, folder)
        return self.spark.read.schema(df.schema).parquet(folder)

    def announce_published(self, names: Collection[str]) -> None:
        """Register new table locations. A no-op here, because reads resolve them directly."""

    def expire(self, name: str, new_parts: Collection[str]) -> None:
        """Track newly published parts and delete replaced parts that are past retention."""
        owned_parts = self._own_parts[name]
        pending_deletes = self._replaced_parts[name]
        owned_parts.update(new_parts)
        pending_deletes.append(owned_parts - set(self.parts(name)))
        owned_parts -= pending_deletes[-1]
        for part in (
            pending_deletes.pop(0) if len(pending_deletes) > _RETAINED_LOADS else ()
        ):
            files.remove_owned_folder(self.spark, f"{self.folder(name)}/{part}")


class StagedLoad:
    """Staged writes to one or more tables, invisible to readers until published."""

    def __init__(self, store: TableStore, prefix: str):
        self._store = store
        self._prefix = prefix
        self._id = (
            f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        )
        self._folders: dict[str, str] = {}
        self._notes: dict[str, dict] = defaultdict(dict)

    def folder(self, name: str) -> str:
        """Add a table to this load and return its output folder."""
        name = self._prefix + name
        return self._folders.setdefault(name, f"{self._store.folder(name)}/{self._id}")

    def note(self, name: str, **metadata: object) -> None:
        """Record metadata to publish with a table in this load."""
        self._notes[self._prefix + name] |= metadata

    def write(self, name: str, df: DataFrame, arranged: bool = False) -> DataFrame:
        """Write a table's new contents and return the stored data.

        Set `arranged` to skip the shuffle when `df` is already partitioned for the table's layout.
        """
        table = self._prefix + name
        df = self._store.conform(table, df)
        return self._store.save(table, df, self.folder(name), arranged)

    def write_all(
        self, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build and write independent tables in parallel, and return the stored data by name."""

        def build_and_write(name: str) -> DataFrame:
            return self.write(name, builders[name]())

        stored_dfs = run_in_parallel(
            self._store.spark, [partial(build_and_write, name) for name in builders]
        )
        return dict(zip(builders, stored_dfs, strict=True))

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table. Compaction never rewrites the first part (the last full load)."""
        table = self._prefix + name
        parts = self._store.parts(table)
        df = self._store.conform(table, df)
        if len(parts) >= _MOST_PARTS:
            parts, df = parts[:1], self._store.read_parts(table, parts[1:]).union(df)
        self.write(name, df)
        self.note(name, parts=[*parts, self._id])

    def write_parts(
        self,
        name: str,
        df: DataFrame,
        partition_column: str,
        partition_expr: Column,
        kept: Sequence[str],
    ) -> None:
        """Write `df` as `<partition_column>=<value>` parts, replacing all parts not in `kept`."""
        df = self._store.conform(self._prefix + name, df).withColumn(
            partition_column, partition_expr
        )
        write_parquet(
            df.hint("rebalance", partition_column), self.folder(name), partition_column
        )
        entries = files.list_folder(self._store.spark, self.folder(name))
        new_parts = [
            f"{self._id}/{entry}"
            for entry in entries
            if entry.startswith(f"{partition_column}=")
        ]
        self.note(name, parts=[*kept, *new_parts] or [self._id])

    def publish(self) -> None:
        """Commit the load, switching all written tables to their new contents."""
        store = self._store
        for name in self._folders:
            if (store.current_load(name) or "") > self._id:
                raise RuntimeError(f"a later load of {name} has been published already")
        for name, metadata in self._notes.items():
            files.create_file(
                store.spark,
                f"{self._folders[name]}/{_METADATA_FILE}",
                json.dumps(metadata),
            )
        files.create_file(store.spark, store.marker(self._id))
        store.announce_published(self._folders)
        for name, metadata in self._notes.items():
            store.expire(
                name,
                [
                    part
                    for part in metadata.get("parts", ())
                    if part.startswith(self._id)
                ],
            )

    def discard(self) -> None:
        """Delete this load's files unless it has been published."""
        if not files.exists(self._store.spark, self._store.marker(self._id)):
            for folder in self._folders.values():
                files.remove_owned_folder(self._store.spark, folder)
