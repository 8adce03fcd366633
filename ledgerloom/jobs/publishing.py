"""Publish reports to named destinations. Every write fully overwrites its destination."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.folders import open_folders
from ledgerloom.insights.accounts import flagged_accounts
from ledgerloom.jobs.reports import store_inactive_entities
from ledgerloom.plans.books import Books
from ledgerloom.plans.overview import filter_by_status
from ledgerloom.plans.portfolio import ACTIVE
from ledgerloom.plans.publication import manifest, prepare_for_publication
from ledgerloom.session import run_concurrently
from ledgerloom.settings import DEFAULTS, Settings
from ledgerloom.sources.supplied import accepted_records, rejected_records
from ledgerloom.storage.csv_files import read_written_csv
from ledgerloom.storage.warehouse import Warehouse

# Use separate roots because `entities_unactive` and `Entities_Unactive` differ only in case.
REPORTS_ROOT = "published/reports"
ENTITY_LISTS_ROOT = "published/entity_lists"

OVERVIEW = "conso_updated"
_TARIFFS = "tarif_nego"

# Destinations that have exactly one row per row of their source report.
_SOURCE_REPORTS = {
    OVERVIEW: "account_overview",
    _TARIFFS: "tariff_report",
    "entities": "billing_entities",
    "Entities_Active": "billing_entities",
}


@dataclass(frozen=True)
class Publisher:
    """Publishes the reports of a `Books` instance to their destinations."""

    books: Books
    warehouse: Warehouse

    def report(self, destination: str, df: DataFrame) -> DataFrame:
        """Clean and publish a report, and return the published data."""
        return self._write(f"{REPORTS_ROOT}/{destination}", self._cleaned(df))

    def held(self, destination: str, df: DataFrame) -> DataFrame:
        """Read a published report, using the schema that `df` has after cleaning."""
        name = f"{REPORTS_ROOT}/{destination}"
        schema = self._cleaned(df).schema
        if self.books.settings.publish_format == "csv":
            return read_written_csv(
                self.books.spark, self.warehouse.path(name), schema
            ).fillna("")
        return self.warehouse.load(name, schema)

    def supplied_report(self, name: str) -> DataFrame:
        """Publish the valid records of an external file, and return them with their `line_id`."""
        cleaned_df = self._cleaned(self._accept(name), "line_id")
        self.report(name, cleaned_df.drop("line_id"))
        return cleaned_df

    def all_reports(self) -> DataFrame:
        """Publish the five reports and return their manifest. Reports with no supplied file are marked `absent`."""
        derive_warnings = self.books.settings.warning_source == "derived"
        overview_df, warning_df, inactive_df = run_concurrently(
            self.books.spark,
            lambda: self.books.account_overview,
            lambda: None if derive_warnings else self._if_supplied("warning"),
            lambda: self._if_supplied("entities_unactive"),
        )
        reports = {
            OVERVIEW: overview_df,
            _TARIFFS: self.books.tariff_report,
            "warning": flagged_accounts(self.books) if derive_warnings else warning_df,
            "entities": self.books.billing_entities,
            "entities_unactive": inactive_df,
        }
        available = {
            name: self._cleaned(df) for name, df in reports.items() if df is not None
        }
        absent = [name for name in reports if name not in available]
        return self.tables(REPORTS_ROOT, available, absent, self._row_counts())

    def entity_lists(self) -> DataFrame:
        """Publish the inactive list and the active list (all embedded entities), and return their manifest."""
        tables = {
            "Entities_Unactive": store_inactive_entities(self.books, self.warehouse),
            "Entities_Active": self.books.billing_entities.fillna(""),
        }
        return self.tables(ENTITY_LISTS_ROOT, tables, row_counts=self._row_counts())

    def tables(
        self,
        root: str,
        tables: Mapping[str, DataFrame],
        absent: Collection[str] = (),
        row_counts: Mapping[str, int] | None = None,
    ) -> DataFrame:
        """Publish tables concurrently under `root` without cleaning them, then save and return their manifest.

        Destinations in `absent` are not overwritten, and the manifest describes their existing data. Tables
        listed in `row_counts` are not recounted.
        """
        write_tasks = (
            partial(self._write, f"{root}/{name}", df) for name, df in tables.items()
        )
        published = dict(
            zip(tables, run_concurrently(self.books.spark, *write_tasks), strict=True)
        )
        published |= {name: self._earlier(f"{root}/{name}") for name in absent}
        return self.warehouse.save(
            f"{root}/manifest",
            manifest(self.books.spark, published, absent, row_counts or {}),
        )

    def _row_counts(self) -> dict[str, int]:
        """Return row counts for destinations whose source report is already stored and counted."""
        report_counts = self.books.row_counts
        return {
            name: report_counts[report]
            for name, report in _SOURCE_REPORTS.items()
            if report in report_counts
        }

    def _earlier(self, name: str) -> DataFrame | None:
        """Read a previous run's output in the format it was written in, or return None if there is none."""
        path = self.warehouse.path(name)
        if any(file.endswith(".csv") for file in self.warehouse.files.names(path)):
            return read_written_csv(self.books.spark, path)
        return self.warehouse.load(name) if self.warehouse.has(name) else None

    def _if_supplied(self, name: str) -> DataFrame | None:
        return (
            self._accept(name).drop("line_id") if self.books.is_supplied(name) else None
        )

    def _accept(self, name: str) -> DataFrame:
        """Return the valid records of an external file and quarantine the rejected ones."""
        parsed_df = self.books.parsed_once(name)
        self.warehouse.quarantine(name, rejected_records(parsed_df))
        return accepted_records(parsed_df)

    def _cleaned(self, df: DataFrame, *extra_numeric_columns: str) -> DataFrame:
        return prepare_for_publication(
            df, self.books.settings.numeric_columns + extra_numeric_columns
        )

    def _write(self, name: str, df: DataFrame) -> DataFrame:
        if self.books.settings.publish_format == "csv":
            return self.warehouse.save_csv(name, df).fillna("")
        return self.warehouse.save(name, df)


def publish_account_overview(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the account overview with numeric amounts and all other columns as strings."""
    books, warehouse = open_folders(spark, data_dir, out_dir, settings)
    return Publisher(books, warehouse).report(OVERVIEW, books.account_overview)


def publish_tariff_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the tariff report with numeric amounts and all other columns as strings."""
    books, warehouse = open_folders(spark, data_dir, out_dir, settings)
    return Publisher(books, warehouse).report(_TARIFFS, books.tariff_report)


def republish_active_overview(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the full overview, then overwrite it with active accounts only, leaving no stale rows.

    Set `overview_status` to filter on a different status.
    """
    books, warehouse = open_folders(
        spark, data_dir, out_dir, replace(settings, overview_status=None)
    )
    publisher = Publisher(books, warehouse)
    overview_df = publisher.report(OVERVIEW, books.account_overview)
    return publisher.report(
        OVERVIEW, filter_by_status(overview_df, settings.overview_status or ACTIVE)
    )


def publish_external_inactive_list(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Clean and publish the externally supplied list of inactive entities."""
    return Publisher(*open_folders(spark, data_dir, out_dir, settings)).supplied_report(
        "entities_unactive"
    )


def publish_warning_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Clean and publish the externally supplied warning report, with numeric amounts."""
    return Publisher(*open_folders(spark, data_dir, out_dir, settings)).supplied_report(
        "warning"
    )


def publish_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish whichever of the five reports are available, and return a manifest of the cells written."""
    return (
        Publisher(*open_folders(spark, data_dir, out_dir, settings))
        .all_reports()
        .drop("status")
    )


def publish_entity_lists(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the inactive and active entity lists, and return a manifest of the cells written."""
    return (
        Publisher(*open_folders(spark, data_dir, out_dir, settings))
        .entity_lists()
        .drop("status")
    )


def publish_master_data(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish companies, current CRM accounts and rates as typed tables for downstream tools to join."""
    books, warehouse = open_folders(spark, data_dir, out_dir, settings)
    tables = {
        "companies": books.company_base,
        "accounts": books.current_accounts,
        "rates": books.negotiated_rates,
    }
    return (
        Publisher(books, warehouse)
        .tables("published/master_data", tables)
        .drop("status")
    )
