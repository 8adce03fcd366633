"""Read source tables from the input directory."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from ledgerloom import schemas
from ledgerloom.settings import DEFAULTS, Settings
from ledgerloom.sources import exports, raw_files, supplied
from ledgerloom.storage.files import Files

# Schema and separator for each type of externally supplied CSV report.
SUPPLIED_REPORTS = {
    "history": (schemas.SPEND_LINE, ";"),
    "warning": (schemas.WARNING_REPORT, ","),
    "entities_unactive": (schemas.INACTIVE_LIST, ","),
    "rates": (schemas.LEGACY_RATES, ","),
}


class Inputs:
    """Lazily loaded source tables from one directory, each with its declared schema.

    Tables are read from `<name>.parquet`, falling back to raw files if it is missing: `<name>.json` for
    collections, feeds and CRM pages, and `<name>.csv` for the history and supplied reports. Each path may be
    a file or a directory. Assign a DataFrame to an attribute to override that table's source.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self.settings = settings
        self.files = Files(spark, data_dir)

    @cached_property
    def bills(self) -> DataFrame:
        return self._collection("bills", schemas.BILLS)

    @cached_property
    def billings(self) -> DataFrame:
        return self._collection("billings", schemas.BILLINGS)

    @cached_property
    def societies(self) -> DataFrame:
        return self._collection("societies", schemas.SOCIETIES)

    @cached_property
    def company_items(self) -> DataFrame:
        return self._collection("company_items", schemas.COMPANY_ITEMS)

    @cached_property
    def bill_export(self) -> DataFrame:
        return self._table(
            "bill_export", schemas.EXPORT_LINES, "json", raw_files.read_lines
        )

    @cached_property
    def society_export(self) -> DataFrame:
        return self._table(
            "society_export", schemas.EXPORT_LINES, "json", raw_files.read_lines
        )

    @cached_property
    def crm_pages(self) -> DataFrame:
        return self._table("crm_pages", schemas.CRM_PAGES, "json", raw_files.read_pages)

    @cached_property
    def consumption_history(self) -> DataFrame:
        if self.settings.history_path:
            return self.spark.read.parquet(self.settings.history_path)
        if not self._stands_in("consumption_history.csv", "consumption_history"):
            return self._parquet("consumption_history", schemas.CONSUMPTION_HISTORY)
        records = supplied.records_or_fail(
            self._parse_files("consumption_history.csv", *SUPPLIED_REPORTS["history"])
        )
        return records.withColumnRenamed("line_id", "row_ord")

    def is_supplied(self, report: str) -> bool:
        """Return whether a CSV report was supplied. A `csv_records` table, even if empty, covers all report types."""
        source = self._supplier
        names = (f"{report}.csv", "csv_records.parquet")
        return any(source.files.exists(f"{source.data_dir}/{name}") for name in names)

    def supplied_report(self, report: str) -> DataFrame:
        """Return the parsed records of a supplied CSV report, including rejected records."""
        source = self._supplier
        if source._stands_in(f"{report}.csv", "csv_records"):
            return source._parse_files(f"{report}.csv", *SUPPLIED_REPORTS[report])
        records = source._parquet("csv_records", schemas.CSV_RECORDS).filter(
            col("report") == report
        )
        return supplied.parse_records(records, *SUPPLIED_REPORTS[report])

    def fingerprint(self, tables: Iterable[str], settings: Iterable[str] = ()) -> str:
        """Hash the tables' file metadata and the given settings to detect changes without opening any files."""
        paths = [
            path
            for table in tables
            for path in self._places(table)
            if Files(self.spark, path).exists(path)
        ]
        listing = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(paths)
        )
        (files_hash,) = listing.selectExpr(
            "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()
        record = self.settings.to_record()
        return hashlib.sha256(
            json.dumps([files_hash, *(record[name] for name in settings)]).encode()
        ).hexdigest()

    @property
    def _supplier(self) -> Inputs:
        return (
            Inputs(self.spark, self.settings.supplied_dir)
            if self.settings.supplied_dir
            else self
        )

    def _places(self, table: str) -> list[str]:
        """Return all candidate source paths for a table."""
        if table == "consumption_history" and self.settings.history_path:
            return [self.settings.history_path]
        if table == "csv_records":
            names = [
                "csv_records.parquet",
                *(f"{report}.csv" for report in SUPPLIED_REPORTS),
            ]
            return [f"{self._supplier.data_dir}/{name}" for name in names]
        return [
            f"{self.data_dir}/{table}.{suffix}" for suffix in ("parquet", "json", "csv")
        ]

    def _parse_files(self, name: str, schema: StructType, separator: str) -> DataFrame:
        records = raw_files.read_records(
            self.spark, f"{self.data_dir}/{name}", separator
        )
        return supplied.parse_records(records, schema, separator)

    def _collection(self, name: str, schema: StructType) -> DataFrame:
        return self._table(
            name,
            schema,
            "json",
            lambda spark, path: exports.read_collection(spark, path, schema),
        )

    def _table(
        self,
        name: str,
        schema: StructType,
        suffix: str,
        read_raw: Callable[[SparkSession, str], DataFrame],
    ) -> DataFrame:
        if self._stands_in(f"{name}.{suffix}", name):
            return read_raw(self.spark, f"{self.data_dir}/{name}.{suffix}")
        return self._parquet(name, schema)

    def _parquet(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.data_dir}/{name}.parquet")

    def _stands_in(self, raw_name: str, table: str) -> bool:
        return not self.files.exists(
            f"{self.data_dir}/{table}.parquet"
        ) and self.files.exists(f"{self.data_dir}/{raw_name}")
