"""Manage a job's output directory."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import datetime, timedelta, timezone
from typing import Any
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from ledgerloom.storage.csv_files import read_written_csv, write_csv
from ledgerloom.storage.files import Files
from ledgerloom.storage.scratch import scratch_folder

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def table_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer for Parquet tables. Zstandard compresses their hex ids and names much better than Snappy."""
    return df.write.option("compression", "zstd")


class Warehouse:
    """A store for named tables, CSV directories and JSON records under one root.

    Every output is written to `_staging` and moved into place once complete, so a failed write leaves
    the previous output intact. Replaced outputs are archived in `_superseded`; nothing is deleted.
    The new output is held in `_ready` while the previous one is archived. If the job stops before the final
    move, that move is completed the next time the warehouse is opened.
    Without a root, outputs go to a scratch directory that is deleted when the Spark application exits.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = root.rstrip("/") if root else scratch_folder(spark)
        self.files = Files(spark, self.root)
        for pending_name in self.files.names(self.path("_ready")):
            self._fill(unquote(pending_name))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def has(self, name: str) -> bool:
        return self.files.exists(self.path(name))

    def load(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a stored table. If a schema is given, columns follow its order, including partition columns."""
        if schema is None:
            return self.spark.read.parquet(self.path(name))
        df = self.spark.read.schema(schema).parquet(self.path(name))
        return df if df.columns == schema.names else df.select(schema.names)

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a Parquet table and read it back."""
        self.replace(name, table_writer(df).parquet)
        return self.load(name, df.schema)

    def save_csv(
        self, name: str, df: DataFrame, separator: str = ",", compressed: bool = False
    ) -> DataFrame:
        """Overwrite a directory of CSV files with headers and read it back."""
        self.replace(name, lambda path: write_csv(df, path, separator, compressed))
        return read_written_csv(self.spark, self.path(name), df.schema, separator)

    def save_partitioned(
        self, name: str, df: DataFrame, column: str, only: Iterable[Any] | None = None
    ) -> DataFrame:
        """Overwrite a table partitioned by month or fiscal year and read back the full table.

        If `only` is given, overwrite just those partitions, clearing any that have no rows in `df`; `df` should
        contain no other partitions. An interrupted call can be completed by retrying it.
        """
        # Rebalance for even file sizes: small partitions are coalesced and skewed ones are split across tasks.
        write = table_writer(df.hint("rebalance", column)).partitionBy(column).parquet
        if only is None or not self.has(name):
            self.replace(name, write)
        else:
            staging_path = self._stage(write)
            for value in only:
                partition_dir = (
                    f"{column}={_NULL_PARTITION if value is None else value}"
                )
                self.promote(
                    f"{staging_path}/{partition_dir}", f"{name}/{partition_dir}"
                )
        return self.load(name, df.schema)

    def quarantine(self, name: str, df: DataFrame) -> DataFrame:
        """Quarantine rows for manual repair, overwriting any quarantine table with the same name."""
        return self.save(f"quarantine/{name}", df)

    def save_record(self, name: str, record: dict[str, Any]) -> None:
        """Overwrite a small JSON record."""
        self.replace(name, lambda path: self.files.write_json(path, record))

    def load_record(self, name: str) -> dict[str, Any] | None:
        """Return a stored JSON record, or None if it does not exist."""
        return self.files.read_json(self.path(name)) if self.has(name) else None

    def replace(self, name: str, write: Callable[[str], None]) -> None:
        """Overwrite an output by calling `write` with a staging path and promoting the result."""
        self.promote(self._stage(write), name)

    def promote(self, staging_path: str, name: str) -> None:
        """Archive the current output and move the staged one into place. If nothing was staged, only archive."""
        self._retire(self._ready(name), name)
        if self.files.exists(staging_path):
            self.files.move(staging_path, self._ready(name))
        self._retire(self.path(name), name)
        self._fill(name)

    def expired(self, keep_days: int) -> list[str]:
        """List the directories of outputs archived more than `keep_days` days ago, which are no longer read."""
        cutoff = _format_timestamp(
            datetime.now(timezone.utc) - timedelta(days=keep_days)
        )
        archive_dir = self.path("_superseded")
        return [
            f"{archive_dir}/{timestamp}"
            for timestamp in self.files.names(archive_dir)
            if timestamp < cutoff
        ]

    def _ready(self, name: str) -> str:
        return self.path(f"_ready/{quote(name, safe='')}")

    def _retire(self, path: str, name: str) -> None:
        if self.files.exists(path):
            self.files.move(
                path,
                self.path(
                    f"_superseded/{_format_timestamp(datetime.now(timezone.utc))}/{name}"
                ),
            )

    def _fill(self, name: str) -> None:
        if not self.has(name) and self.files.exists(self._ready(name)):
            self.files.move(self._ready(name), self.path(name))

    def _stage(self, write: Callable[[str], None]) -> str:
        staging_path = self.path(f"_staging/{uuid4().hex}")
        write(staging_path)
        return staging_path


def _format_timestamp(timestamp: datetime) -> str:
    return timestamp.strftime("%Y%m%dT%H%M%S%f")
