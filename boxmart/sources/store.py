"""A Parquet table store with atomic multi-table commits.

Plain Parquet supports neither MERGE nor transactions. Jobs therefore write only to new directories, one per table and
partition, and then publish a small manifest listing each table's directories. A job that fails before publishing
leaves all tables unchanged. Merges use merge-on-read: they append rows plus tombstones for the superseded keys, readers
apply the tombstones, and ``compact`` consolidates both. A store has a single writer; a second writer's commit fails.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import chain
from posixpath import basename, dirname
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index

from boxmart.operators.joins import (
    bloom_semi_join,
    split_by_bloom_filter,
    union_by_name,
    hint_shuffle_hash,
)
from boxmart.schemas import STAGING_TABLES, Table
from boxmart.session import run_concurrently
from boxmart.sources import files
from boxmart.sources.folder import Folder, read_file_stream
from boxmart.sources.scratch import scratch_path


@dataclass(frozen=True)
class Replace:
    """Overwrite the table with ``rows``."""

    table: Table
    rows: DataFrame


@dataclass(frozen=True)
class Append:
    """Append ``rows``. The caller guarantees that their keys are new."""

    table: Table
    rows: DataFrame


@dataclass(frozen=True)
class Merge:
    """Delete the existing rows that match a row of ``stale`` on all of its columns, and insert ``rows``.

    ``stale`` defaults to the keys of ``rows``, making this an upsert. An explicit ``stale`` is evaluated twice, so it
    should be cheap. Its columns must determine the partition, since only the stale keys' partitions are searched.
    Set ``search=False`` to skip that lookup when all stale keys are known to exist.
    """

    table: Table
    rows: DataFrame
    stale: DataFrame | None = None
    search: bool = True


@dataclass(frozen=True)
class _Compact:
    """Rewrite the given partitions (all if ``parts`` is None) into one directory each."""

    table: Table
    parts: Collection[str] | None


Change = Replace | Append | Merge | _Compact

_EMPTY_TABLE_STATE = {"paths": [], "stale": {}, "version": 0}


def _table_metadata(table: Table) -> dict:
    return {"ddl": table.ddl, "key": list(table.key), "partition": table.partition}


def _parse_partition(path: str) -> str | None:
    """Return a directory's partition value, or None for a seed directory, which contains all partitions."""
    return (
        basename(path).removeprefix("part=")
        if basename(path).startswith("part=")
        else None
    )


def _parse_version(path: str) -> str:
    """Return the version that wrote a partition directory, zero-padded to sort lexicographically."""
    return basename(dirname(path)).removeprefix("commit=").partition("-")[0]


class Store:
    """The tables under ``root``, as of its latest commit or an earlier ``version``.

    Tables start empty. If ``seed`` is given, a new store's four staging tables are initialised from the unpartitioned
    tables in that directory; their files are read in place and never modified. ``marks`` are small metadata values
    committed with the data, such as the ID of the last micro-batch that a stream applied.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        seed: Folder | None = None,
        version: int | None = None,
    ):
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.version = self._latest_version() if version is None else version
        self.marks: dict[str, Any] = {}
        self._entries: dict[str, dict] = {}
        # Reuse full-table reads within a version so that their files are listed only once.
        self._reads: dict[tuple[str, str], DataFrame] = {}
        if self.version:
            manifest = json.loads(files.read_text(spark, self._manifest(self.version)))
            self._entries = {
                name: _EMPTY_TABLE_STATE | entry
                for name, entry in manifest["tables"].items()
            }
            self.marks = manifest["marks"]
        elif seed:
            seed = Folder(spark, files.qualify_path(spark, seed.path))
            self.marks["seed"] = seed.path
            for table in STAGING_TABLES:
                self._entries[table.name] = (
                    _EMPTY_TABLE_STATE
                    | _table_metadata(table)
                    | {"paths": [seed.location(table)]}
                )

    @classmethod
    def scratch(
        cls, spark: SparkSession, label: str, seed: Folder | None = None
    ) -> Store:
        """Create a temporary store in the shared checkpoint directory."""
        return cls(spark, scratch_path(spark, label), seed, version=0)

    @property
    def tables(self) -> dict[str, Table]:
        """All seeded or written tables, keyed by name, with the schema of their last write."""
        return {
            name: Table(
                name,
                entry["ddl"],
                tuple(entry["key"]),
                partitioned_by=entry.get("partition"),
            )
            for name, entry in self._entries.items()
        }

    def changed_in(self, table: Table) -> int:
        """Return the last version that changed the table's rows, or 0 if none has."""
        return self._entry(table)["version"]

    def read(
        self, table: Table, parts: Collection[str | Column] | None = None
    ) -> DataFrame:
        """Read a snapshot of the table or the given partitions. Later commits do not affect the result."""
        if parts is None:
            if (table.name, table.ddl) not in self._reads:
                self._reads[table.name, table.ddl] = self._current(table, None)
            return self._reads[table.name, table.ddl]
        return self._current(table, parts)

    def around(self, table: Table, keys: DataFrame) -> DataFrame:
        """Read the table, pruned to the partitions that ``keys`` belong to."""
        if len({_parse_partition(path) for path in self._entry(table)["paths"]}) <= 1:
            return self.read(table)
        parts = (
            keys.selectExpr(f"string({table.partition}) AS part").distinct().collect()
        )
        return self.read(table, [row.part for row in parts])

    def find(self, table: Table, keys: DataFrame) -> DataFrame:
        """Return the rows matching ``keys``, scanning only their partitions."""
        return bloom_semi_join(self.around(table, keys), keys)

    def commit(self, *changes: Change, marks: Mapping[str, Any] | None = None) -> None:
        """Write the changes, at most one per table, and publish them atomically. No-op commits are skipped."""
        table_names = [change.table.name for change in changes]
        if len(set(table_names)) < len(changes):
            raise ValueError("a commit takes one change per table")
        updated_entries = run_concurrently(
            self.spark, [partial(self._apply, change) for change in changes]
        )
        entries = self._entries | dict(zip(table_names, updated_entries))
        marks = self.marks | dict(marks or {})
        if self.version and (entries, marks) == (self._entries, self.marks):
            return
        manifest = json.dumps({"tables": entries, "marks": marks}, indent=1)
        files.write_text_atomically(
            self.spark, self._manifest(self.version + 1), manifest
        )
        self._entries, self.marks, self._reads = entries, marks, {}
        self.version += 1

    def compact(self) -> None:
        """Rewrite fragmented partitions in sort order, dropping superseded rows. Seed data is also partitioned."""
        compactions = []
        for table in self.tables.values():
            entry = self._entry(table)
            dir_counts = Counter(
                map(_parse_partition, chain(entry["paths"], *entry["stale"].values()))
            )
            if fragmented_parts := {
                part for part, count in dir_counts.items() if part is None or count > 1
            }:
                compactions.append(
                    _Compact(
                        table, None if None in fragmented_parts else fragmented_parts
                    )
                )
        self.commit(*compactions)

    def _entry(self, table: Table) -> dict:
        return self._entries.get(table.name, _EMPTY_TABLE_STATE)

    def _latest_version(self) -> int:
        names = files.list_directory(self.spark, f"{self.root}/_commits")
        return max(
            (
                int(name.removesuffix(".json"))
                for name in names
                if name.endswith(".json")
            ),
            default=0,
        )

    def _manifest(self, version: int) -> str:
        return f"{self.root}/_commits/{version:010d}.json"

    def _current(
        self, table: Table, parts: Collection[str | Column] | None
    ) -> DataFrame:
        """Read the rows not superseded by a later commit. Only Bloom filter matches are shuffled for the anti join."""
        entry = self._entry(table)
        if not entry["stale"]:
            return self._scan(table, entry["paths"], parts).drop("commit", "part")
        last_merge_version = max(map(_parse_version, chain(*entry["stale"].values())))
        recent_paths = [
            path
            for path in entry["paths"]
            if _parse_partition(path) and _parse_version(path) >= last_merge_version
        ]
        df = self._scan(
            table, [path for path in entry["paths"] if path not in recent_paths], parts
        )
        for columns, paths in entry["stale"].items():
            tombstone_table = _superseded(table, columns.split(","))
            tombstones = self._scan(tombstone_table, paths, parts)
            is_older = substring_index("held.commit", "-", 1) < substring_index(
                "stale.commit", "-", 1
            )
            key_conditions = [
                col(f"held.{column}") == col(f"stale.{column}")
                for column in tombstone_table.key
            ]
            candidate_df, unmatched_df = split_by_bloom_filter(
                df, tombstones.select(tombstone_table.key[0])
            )
            live_df = candidate_df.alias("held").join(
                hint_shuffle_hash(tombstones).alias("stale"),
                [*key_conditions, is_older],
                "left_anti",
            )
            df = unmatched_df.union(live_df)
        return df.unionByName(self._scan(table, recent_paths, parts)).drop(
            "commit", "part"
        )

    def _scan(
        self,
        table: Table,
        paths: list[str],
        parts: Collection[str | Column] | None = None,
    ) -> DataFrame:
        """Read the given directories, including the ``commit`` and ``part`` partition columns."""
        partition_paths = [path for path in paths if _parse_partition(path)]
        seed_paths = [path for path in paths if not _parse_partition(path)]
        reader = self.spark.read.schema(f"{table.ddl}, commit string, part string")
        scans = []
        if not paths:
            # An always-false filter lets the optimiser eliminate joins and unions with the empty table.
            return reader.parquet().filter("false")
        if partition_paths:
            scans.append(
                reader.option("basePath", f"{self.root}/{table.name}").parquet(
                    *partition_paths
                )
            )
        if seed_paths:
            seed_df = self.spark.read.schema(table.ddl).parquet(*seed_paths)
            scans.append(
                seed_df.selectExpr(
                    "*", "'' AS commit", f"string({table.partition}) AS part"
                )
            )
        return (
            union_by_name(scans)
            if parts is None
            else union_by_name(scans).filter(col("part").isin(*parts))
        )

    def _write(self, table: Table, df: DataFrame, in_ranges: bool = False) -> list[str]:
        """Write sorted files to a new directory per partition, and return the directory paths.

        With ``in_ranges``, rows are sorted globally so that the files' sort key ranges do not overlap.
        """
        commit_dir = (
            f"{self.root}/{table.name}/commit={self.version + 1:010d}-{uuid4().hex}"
        )
        df = table.conform(df).selectExpr("*", f"string({table.partition}) AS part")
        sort = df.orderBy if in_ranges else df.sortWithinPartitions
        sort("part", *table.sort_order).write.partitionBy("part").parquet(commit_dir)
        written_paths = sorted(
            f"{commit_dir}/{name}"
            for name in files.list_directory(self.spark, commit_dir)
            if _parse_partition(name)
        )
        if not written_paths:
            files.delete_directory(self.spark, commit_dir)
        return written_paths

    def _apply(self, change: Change) -> dict:
        """Write one change and return the table's updated manifest entry."""
        table = change.table
        old_entry = self._entry(change.table)
        if isinstance(change, _Compact):
            return old_entry | self._folded(table, change.parts)
        if isinstance(change, Replace):
            new_entry = old_entry | {
                "paths": self._write(table, change.rows),
                "stale": {},
            }
        else:
            added_paths = self._write(table, change.rows)
            new_entry = old_entry | {"paths": old_entry["paths"] + added_paths}
            if isinstance(change, Merge) and old_entry["paths"]:
                new_entry["stale"] = self._with_superseded(change, added_paths)
        return (
            new_entry
            | _table_metadata(table)
            | ({} if new_entry == old_entry else {"version": self.version + 1})
        )

    def _with_superseded(
        self, merge: Merge, added_paths: list[str]
    ) -> dict[str, list[str]]:
        """Write tombstones for the stale keys that exist, and return all tombstone paths grouped by key columns."""
        table, stale_keys = merge.table, merge.stale
        if stale_keys is None:
            stale_keys = self._scan(table, added_paths).select(*table.key)
            matched_df = bloom_semi_join(
                self.read(table, list(map(_parse_partition, added_paths))), stale_keys
            )
        else:
            matched_df = self.find(table, stale_keys) if merge.search else stale_keys
        written_paths = self._write(
            _superseded(table, stale_keys.columns),
            matched_df.select(*stale_keys.columns).distinct(),
        )
        existing_paths = self._entry(table)["stale"]
        columns = ",".join(stale_keys.columns)
        return (
            existing_paths | {columns: existing_paths.get(columns, []) + written_paths}
            if written_paths
            else existing_paths
        )

    def _folded(self, table: Table, parts: Collection[str] | None) -> dict:
        def exclude_compacted(paths: list[str]) -> list[str]:
            return [
                path
                for path in paths
                if parts is not None and _parse_partition(path) not in parts
            ]

        entry = self._entry(table)
        return {
            "paths": exclude_compacted(entry["paths"])
            + self._write(table, self.read(table, parts), in_ranges=True),
            "stale": {
                columns: exclude_compacted(paths)
                for columns, paths in entry["stale"].items()
                if exclude_compacted(paths)
            },
        }


def _superseded(table: Table, columns: list[str]) -> Table:
    """Define the tombstone table, which records the keys whose earlier rows in ``table`` are superseded."""
    ddl = ", ".join(f"{column} {table.types[column]}" for column in columns)
    return Table(
        f"{table.name}-superseded", ddl, tuple(columns), partitioned_by=table.partition
    )


@dataclass(frozen=True)
class StoreStreamSource:
    """A streaming source over a store's seed data and all rows written to the store.

    Compaction re-emits the rewritten rows unchanged. ``files_per_batch`` works as in ``Folder``.
    """

    store: Store
    files_per_batch: int | None = None

    def stream(self, table: Table) -> DataFrame:
        spark, root = self.store.spark, self.store.root
        if not self.store.version:
            raise FileNotFoundError(f"{root} holds no store")
        stream_df = read_file_stream(
            spark, root, table.name, table, self.files_per_batch
        )
        if seed_path := self.store.marks.get("seed"):
            return stream_df.union(
                Folder(spark, seed_path, self.files_per_batch).stream(table)
            )
        return stream_df
