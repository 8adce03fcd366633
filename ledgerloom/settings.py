"""Business rules that can be configured per deployment without code changes."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from datetime import date
from typing import Any

# Merge key on which a current row replaces a history row.
LEDGER_KEY = (
    "raison",
    "year_month",
    "month",
    "year",
    "billingId",
    "range",
    "societyName",
    "companyId",
)
# Narrower merge key that avoids double-counting a renamed or moved company.
ENTITY_MONTH_KEY = ("raison", "billingId", "year_month")

# Maps each CRM status label to its option codes.
CRM_STATUS_CODES = {
    "ACTIF": ("746", "755", "763"),
    "INACTIF": ("747", "748", "751"),
    "TEST": ("749", "750"),
}

# Maps each portfolio column to its field key in a CRM organization.
CRM_FIELD_KEYS = {
    "societyName": "name",
    "societyId": "cf_society_id",
    "company_status": "cf_status",
    "company_golive": "cf_golive",
    "signature": "cf_signature",
    "fin_contrat": "cf_fin_contrat",
    "awarde": "cf_awarde",
    "account": "cf_account",
    "churn": "cf_churn",
}

# Settings that affect the contents of the ledger.
LEDGER_RULES = (
    "cutoff",
    "bill_types",
    "fiscal_years",
    "ledger_key",
    "history_path",
    "name_replacements",
)

_DATE_FIELDS = ("cutoff", "report_date")


@dataclass(frozen=True)
class Settings:
    """Configuration for spend calculation, labelling and report delivery.

    Attributes:
        cutoff: Bills on or after this UTC date are recomputed; earlier spend comes from the history.
            None includes every dated bill.
        bill_types: Bill types that count as spend.
        fiscal_years: First and last labelled fiscal year, each identified by its start year.
            Months outside this range are excluded from the ledger. None labels every year.
        ledger_key: Merge key on which current rows replace history rows.
        history_path: Path of a history snapshot to read instead of the one in the input directory.
        ledger_path: Path of a stored ledger for reports and analyses to read instead of recomputing it from bills.
        supplied_dir: Directory of externally supplied files, if different from the input directory.
        warning_source: Whether the `warning` report is the "supplied" file or is "derived" from the books.
        strict_ids: Fail on malformed company ids instead of quarantining them.
        match_null_ids: Use a null-safe join on company id between ledger rows and CRM rows.
        name_replacements: Literal replacements in company names. The default prevents spreadsheets
            from interpreting a name as a formula.
        excluded_names: Java regex for company names to exclude from the negotiated rates.
        crm_field_keys: CRM custom field keys, by portfolio column.
        crm_status_codes: CRM option codes, by status label.
        overview_status: Keep only accounts with this CRM status in the overview. None keeps all.
        numeric_columns: Columns that remain numeric when a report is published.
        publish_format: File format of published destinations, "parquet" or "csv".
        export_separator: Separator of the entity export, "," or ";".
        report_date: As-of date for calculating renewals, dormancy and completed fiscal years.
        plain_csv_rows: Row count above which a report is written to `csv/` as gzip files, without
            truncation. None disables compression.
    """

    cutoff: date | None = date(2024, 10, 1)
    bill_types: tuple[str, ...] = ("receipt", "credit", "unitary")
    fiscal_years: tuple[int, int] | None = (2021, 2024)
    ledger_key: tuple[str, ...] = LEDGER_KEY
    history_path: str | None = None
    ledger_path: str | None = None
    supplied_dir: str | None = None
    warning_source: str = "supplied"
    strict_ids: bool = False
    match_null_ids: bool = False
    name_replacements: Mapping[str, str] = field(
        default_factory=lambda: {"+Simple": "Plus Simple"}
    )
    excluded_names: str = "(?i)newrest"
    crm_field_keys: Mapping[str, str] = field(default_factory=CRM_FIELD_KEYS.copy)
    crm_status_codes: Mapping[str, tuple[str, ...]] = field(
        default_factory=CRM_STATUS_CODES.copy
    )
    overview_status: str | None = None
    numeric_columns: tuple[str, ...] = (
        "totalAmount",
        "sub_price",
        "2022-2023",
        "2023-2024",
        "2024-2025",
    )
    publish_format: str = "parquet"
    export_separator: str = ";"
    report_date: date = date(2026, 1, 1)
    plain_csv_rows: int | None = 100_000

    def __post_init__(self) -> None:
        if self.fiscal_years and self.fiscal_years[0] > self.fiscal_years[1]:
            raise ValueError(f"fiscal_years must run forwards, got {self.fiscal_years}")
        if not set(ENTITY_MONTH_KEY) <= set(self.ledger_key) <= set(LEDGER_KEY):
            raise ValueError(
                f"ledger_key must hold {ENTITY_MONTH_KEY} and lie within {LEDGER_KEY}"
            )
        if set(self.crm_field_keys) != set(CRM_FIELD_KEYS):
            raise ValueError(f"crm_field_keys must name exactly {list(CRM_FIELD_KEYS)}")
        if self.warning_source not in ("supplied", "derived"):
            raise ValueError(
                f"warning_source must be 'supplied' or 'derived', got {self.warning_source!r}"
            )
        if self.publish_format not in ("parquet", "csv"):
            raise ValueError(
                f"publish_format must be 'parquet' or 'csv', got {self.publish_format!r}"
            )
        if self.export_separator not in (",", ";"):
            raise ValueError(
                f"export_separator must be ',' or ';', got {self.export_separator!r}"
            )

    def to_record(self) -> dict[str, Any]:
        """Return the settings as a JSON-serializable dict."""
        record = asdict(self)
        return record | {
            name: record[name].isoformat() for name in _DATE_FIELDS if record[name]
        }

    @classmethod
    def from_record(cls, record: Mapping[str, Any]) -> Settings:
        """Build settings from parsed JSON, using defaults for missing fields."""
        values = {name: _list_to_tuple(value) for name, value in record.items()}
        dates = {
            name: date.fromisoformat(values[name])
            for name in _DATE_FIELDS
            if values.get(name)
        }
        return cls(**(values | dates))


def _list_to_tuple(value: Any) -> Any:
    if isinstance(value, Mapping):
        return {key: _list_to_tuple(item) for key, item in value.items()}
    return tuple(value) if isinstance(value, list) else value


DEFAULTS = Settings()
