"""Dependency graph of the core reports for one input directory."""

from __future__ import annotations

from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession

from ledgerloom import schemas
from ledgerloom.plans import (
    companies,
    consumption,
    entities,
    ledger,
    overview,
    portfolio,
    rates,
)
from ledgerloom.session import run_concurrently
from ledgerloom.settings import DEFAULTS, Settings
from ledgerloom.sources import exports
from ledgerloom.sources.inputs import Inputs
from ledgerloom.storage.scratch import materialize


class Books(Inputs):
    """Input tables and their derived reports, each planned lazily on first access.

    Once a report is materialized, reports planned afterwards read the stored table. `row_counts` holds the row
    counts of materialized reports, where known.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
    ) -> None:
        super().__init__(spark, data_dir, settings)
        self._stored = {"consumption_ledger"} if settings.ledger_path else set()
        self._parsed: dict[str, DataFrame] = {}
        self.row_counts: dict[str, int] = {}

    def use_stored(self, report: str, table: DataFrame) -> None:
        """Replace a report's plan with a stored table and invalidate its cached row count."""
        setattr(self, report, table)
        self._stored.add(report)
        self.row_counts.pop(report, None)

    def compute_once(self, *reports: str) -> None:
        """Materialize reports to scratch tables for reuse, skipping those already stored."""

        def compute(report: str) -> None:
            self.use_stored(report, materialize(getattr(self, report)))

        run_concurrently(
            self.spark,
            *(
                partial(compute, report)
                for report in reports
                if report not in self._stored
            ),
        )

    def parsed_once(self, report: str) -> DataFrame:
        """Return the records of `supplied_report`, materializing them to a scratch table on first use."""
        if report not in self._parsed:
            self._parsed[report] = materialize(self.supplied_report(report))
        return self._parsed[report]

    def take_over(self, other: Books) -> None:
        """Reuse the parsed reports and skew predicate of `other`, which may differ only in bills and companies."""
        self._parsed |= other._parsed
        self.crowded_entities = other.crowded_entities

    @cached_property
    def bill_feed(self) -> DataFrame:
        return exports.parse_lines(self.bill_export, schemas.BILLS)

    @cached_property
    def society_feed(self) -> DataFrame:
        return exports.parse_lines(self.society_export, schemas.SOCIETIES)

    @cached_property
    def entity_owners(self) -> DataFrame:
        return consumption.entity_owners(self.billings, self.societies)

    @cached_property
    def entity_displays(self) -> DataFrame:
        return consumption.entity_displays(self.billings, self.societies, self.settings)

    @cached_property
    def monthly_consumption(self) -> DataFrame:
        return consumption.monthly_consumption(
            self.bills, self.billings, self.societies, self.settings
        )

    @cached_property
    def conformed_consumption(self) -> DataFrame:
        if "monthly_consumption" in self._stored:
            return consumption.conformed_consumption(self.monthly_consumption)
        totals = consumption.entity_months(
            consumption.reportable_bills(self.bills, self.settings)
        )
        return consumption.conformed_months(totals, self.entity_displays)

    @cached_property
    def recomputed_ledger(self) -> DataFrame:
        return ledger.consumption_ledger(
            self.consumption_history,
            self.conformed_consumption,
            self.settings.ledger_key,
        )

    @cached_property
    def crowded_entities(self) -> Column:
        return ledger.crowded_entities(
            self.consumption_history, self.settings.ledger_key
        )

    @cached_property
    def clustered_ledger(self) -> DataFrame:
        history = self.consumption_history
        current = self.conformed_consumption
        return ledger.clustered_ledger(
            history, current, self.settings.ledger_key, self.crowded_entities
        )

    @cached_property
    def consumption_ledger(self) -> DataFrame:
        path = self.settings.ledger_path
        return self.spark.read.parquet(path) if path else self.recomputed_ledger

    @cached_property
    def company_base(self) -> DataFrame:
        return companies.company_base(self.societies, self.settings)

    @cached_property
    def crm_portfolio(self) -> DataFrame:
        return portfolio.crm_portfolio(self.crm_pages, self.settings)

    @cached_property
    def current_accounts(self) -> DataFrame:
        return portfolio.current_accounts(self.crm_pages, self.settings)

    @cached_property
    def negotiated_rates(self) -> DataFrame:
        return rates.negotiated_rates(self.societies, self.settings)

    @cached_property
    def billing_entities(self) -> DataFrame:
        return entities.billing_entities(self.societies, self.settings)

    @cached_property
    def inactive_entities(self) -> DataFrame:
        return entities.inactive_entities(self.billings, self.societies)

    @cached_property
    def company_attributes(self) -> DataFrame:
        self.compute_once("crm_portfolio")
        return overview.company_attributes(self.company_base, self.crm_portfolio)

    @cached_property
    def rated_accounts(self) -> DataFrame:
        self.compute_once("crm_portfolio")
        return rates.rated_accounts(self.negotiated_rates, self.crm_portfolio)

    @cached_property
    def tariff_report(self) -> DataFrame:
        self.compute_once("consumption_ledger", "rated_accounts")
        return rates.tariff_report(self.rated_accounts, self.consumption_ledger)

    @cached_property
    def account_overview(self) -> DataFrame:
        self.compute_once("consumption_ledger", "company_attributes")
        return overview.account_overview(
            self.consumption_ledger, self.company_attributes, self.settings
        )
