"""A merge-on-read Parquet table that supports upserts without a full rewrite."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from ledgerloom.operators.merging import keep_last
from ledgerloom.operators.screening import semi_join_keys, anti_join_keys
from ledgerloom.session import empty_dataframe
from ledgerloom.storage.warehouse import Warehouse, table_writer

REMOVED = "_removed"
_DIVISION = "division"


class _VersionFolder(NamedTuple):
    version: int
    kind: str
    name: str


class KeyedTable:
    """A table with one row per key, stored as a snapshot followed by versioned change sets.

    An upsert writes only the changed rows. Each version is a directory that is committed once Spark writes its
    `_SUCCESS` marker, so an interrupted write leaves the previous version readable and rewriting the latest
    version is a no-op. Every `compact_every` change sets are compacted into a new snapshot to keep reads cheap.
    `month` is an optional expression that derives a month from the key to partition each version by.
    Concurrent writers are not supported.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        key: Sequence[str],
        schema: StructType,
        compact_every: int = 32,
        month: Column | None = None,
    ) -> None:
        self.warehouse = warehouse
        self.name = name
        self._key = list(key)
        self._schema = schema
        self._fold_every = compact_every
        self._division = (
            None if month is None else coalesce(month.cast("string"), lit("undated"))
        )

    @property
    def version(self) -> int:
        """The latest committed version, or -1 if there is none."""
        return max((folder.version for folder in self._folders()), default=-1)

    def create(self, df: DataFrame) -> None:
        """Write `df` as version 0 unless the table already exists."""
        if self.version < 0:
            self.replace(df, 0)

    def replace(self, df: DataFrame, version: int) -> bool:
        """Overwrite the table with `df`. If it is already at `version`, do nothing and return False."""
        if self._stands_at(version):
            return False
        self._write(df.select(self._schema.names), version, "snapshot")
        return True

    def upsert(self, changes: DataFrame, version: int | None = None) -> bool:
        """Upsert `changes`, which must have one row per key. Rows where `REMOVED` is true delete their key.

        `version` defaults to the next version. If the table is already at `version`, return False without
        reading or writing any data.
        """
        version = self.version + 1 if version is None else version
        if self._stands_at(version):
            return False
        delete_flag = (
            REMOVED if REMOVED in changes.columns else lit(False).alias(REMOVED)
        )
        self._write(
            changes.select(*self._schema.names, delete_flag), version, "changes"
        )
        if (
            sum(folder.kind == "changes" for folder in self._folders())
            >= self._fold_every
        ):
            self._write(self.read(), version, "snapshot")
        return True

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to version `before`.

        Unchanged rows are not shuffled, and unchanged month partitions are scanned once without merging.
        """
        folders = self._folders(before)
        snapshot = self._versions(
            [folder for folder in folders if folder.kind == "snapshot"]
        )
        change_sets = [folder for folder in folders if folder.kind == "changes"]
        if not change_sets:
            return snapshot.select(self._schema.names)
        changes = self._versions(change_sets)
        if len(change_sets) == len(folders):
            return self._latest(changes, change_sets)
        if self._division is None:
            unchanged = anti_join_keys(snapshot, changes, self._key)
        else:
            changed = col(_DIVISION).isin(self._divisions(change_sets))
            unchanged = snapshot.filter(~changed).union(
                anti_join_keys(snapshot.filter(changed), changes, self._key)
            )
        return unchanged.select(self._schema.names).union(
            self._latest(changes, change_sets)
        )

    def rows_for(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Like `read`, but return only the rows matching `keys`, pruning partitions that cannot contain them."""
        folders = self._folders(before)
        versions = self._versions(folders)
        if folders and self._division is not None:
            # Safe to collect: there is at most one row per calendar month.
            months = [
                month for (month,) in keys.select(self._division).distinct().collect()
            ]
            versions = versions.filter(col(_DIVISION).isin(months))
        return self._latest(semi_join_keys(versions, keys, self._key), folders)

    def _versions(self, folders: Sequence[_VersionFolder]) -> DataFrame:
        schema = StructType(
            [
                *self._schema,
                *StructType.fromDDL(f"{REMOVED} boolean, {_DIVISION} string"),
            ]
        )
        dfs = [
            self.warehouse.load(folder.name, schema).withColumn(
                "_set", lit(folder.version)
            )
            for folder in folders
        ]
        return (
            reduce(DataFrame.union, dfs)
            if dfs
            else empty_dataframe(self.warehouse.spark, schema)
        )

    def _divisions(self, folders: Sequence[_VersionFolder]) -> list[str]:
        """Return the month partition values in these versions, parsed from the partition directory names."""
        names = (
            name
            for folder in folders
            for name in self.warehouse.files.names(self.warehouse.path(folder.name))
        )
        return sorted(
            {
                unquote(name.partition("=")[2])
                for name in names
                if name.startswith(f"{_DIVISION}=")
            }
        )

    def _latest(
        self, versions: DataFrame, folders: Sequence[_VersionFolder]
    ) -> DataFrame:
        latest = (
            keep_last(versions, self._key, ["_set"]) if len(folders) > 1 else versions
        )
        return latest.filter(f"{REMOVED} IS NOT TRUE").select(self._schema.names)

    def _stands_at(self, version: int) -> bool:
        current = self.version
        if version < current:
            raise ValueError(
                f"{self.name} is at version {current}, not {version}; has its writer lost its progress?"
            )
        return version == current

    def _folders(self, before: int | None = None) -> list[_VersionFolder]:
        """List committed version directories, newest first, up to and including the latest snapshot."""
        folders = []
        for entry in reversed(
            self.warehouse.files.names(self.warehouse.path(self.name))
        ):
            version, kind, _ = entry.split(".")
            if (before is None or int(version) < before) and self.warehouse.has(
                f"{self.name}/{entry}/_SUCCESS"
            ):
                folders.append(
                    _VersionFolder(int(version), kind, f"{self.name}/{entry}")
                )
                if kind == "snapshot":
                    break
        return folders

    def _write(self, df: DataFrame, version: int, kind: str) -> None:
        writer = table_writer(df)
        if self._division is not None:
            writer = table_writer(df.withColumn(_DIVISION, self._division)).partitionBy(
                _DIVISION
            )
        # The random suffix prevents a retry from colliding with partial output from an interrupted write.
        path = self.warehouse.path(f"{self.name}/{version:012d}.{kind}.{uuid4().hex}")
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(path)
