"""Shared streaming utilities: a file source, two exactly-once sinks, and a job runner."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from ledgerloom.storage.keyed_table import KeyedTable
from ledgerloom.storage.scratch import scratch_folder
from ledgerloom.storage.warehouse import Warehouse


@dataclass(frozen=True)
class StreamJob:
    """The streaming queries that maintain one stored result, and a function that reads it."""

    writers: Sequence[DataStreamWriter]
    result: Callable[[], DataFrame]

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the stored result."""
        self._run(availableNow=True)
        return self.result()

    def keep_running(self, interval: str = "1 minute") -> None:
        """Poll for new files at each trigger interval until the queries are stopped or one of them fails."""
        self._run(processingTime=interval)

    def _run(self, **trigger: bool | str) -> None:
        with ExitStack() as cleanup:
            active_queries = []
            for writer in self.writers:
                active_queries.append(writer.trigger(**trigger).start())
                cleanup.callback(active_queries[-1].stop)
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]


def read_file_stream(
    spark: SparkSession, inbox: str, schema: StructType, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders, using an explicit schema."""
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    )
    # By default Spark ignores a file written a week before the newest one, however recently it arrived.
    return reader.option("maxFileAge", "36500d").parquet(inbox)


def upsert_writer(
    stream: DataFrame,
    table: KeyedTable,
    write_batch: Callable[[DataFrame, int], bool] | None = None,
    mode: str = "update",
) -> DataStreamWriter:
    """Upsert each micro-batch into a table, versioned by batch id so that a retry uses the same version.

    `write_batch` overrides the default upsert. Spark commits a batch's state only after all its rows are read, so
    `write_batch` must either consume the whole batch exactly once, or leave it unread and return False.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not (write_batch or table.upsert)(batch_df, batch_id + 1):
            batch_df.write.format("noop").mode("overwrite").save()

    return (
        _checkpointed_writer(stream, table.warehouse, table.name)
        .outputMode(mode)
        .foreachBatch(process_batch)
    )


def with_materialized_batch(
    spark: SparkSession, write_batch: Callable[[DataFrame, int], object]
) -> Callable[[DataFrame, int], bool]:
    """Materialize each micro-batch to Parquet so that `write_batch` can join it and read it repeatedly.

    This also restores adaptive query execution (AQE), which is disabled inside a stateful stream.
    """
    batch_path = f"{scratch_folder(spark)}/batch"

    def materialize_and_write(batch_df: DataFrame, version: int) -> bool:
        batch_df.write.mode("overwrite").parquet(batch_path)
        write_batch(spark.read.schema(batch_df.schema).parquet(batch_path), version)
        return True

    return materialize_and_write


def append_writer(
    stream: DataFrame, warehouse: Warehouse, name: str
) -> DataStreamWriter:
    """Append rows to a table using Spark's file sink, whose metadata log commits each batch's files exactly once."""
    return (
        _checkpointed_writer(stream, warehouse, name)
        .format("parquet")
        .option("path", warehouse.path(name))
    )


def require_unchanged(
    warehouse: Warehouse, name: str, *static_tables: DataFrame
) -> None:
    """Record digests of a result's static input tables on the first run; raise ValueError if they later change."""
    record_path = f"progress/{name}.json"
    digests = (
        table.selectExpr("string(sum(CAST(xxhash64(*) AS decimal(20, 0))))").first()[0]
        for table in static_tables
    )
    current = {"digests": list(digests)}
    recorded = warehouse.load_record(record_path)
    if recorded is None:
        warehouse.save_record(record_path, current)
    elif recorded != current:
        raise ValueError(
            f"the tables under {name} have changed since it was started; start it in a new output folder"
        )


def _checkpointed_writer(
    stream: DataFrame, warehouse: Warehouse, name: str
) -> DataStreamWriter:
    return stream.writeStream.option(
        "checkpointLocation", warehouse.path(f"progress/{name}")
    )
