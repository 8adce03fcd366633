"""Open a job's input and output folders using the settings persisted in the output folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

from ledgerloom.plans.books import Books
from ledgerloom.settings import DEFAULTS, Settings
from ledgerloom.storage.warehouse import Warehouse

NEXT_SETTINGS = "settings.json"

# Settings that are updated when a fiscal year is closed.
_PERSISTED_SETTINGS = ("cutoff", "fiscal_years", "history_path")


def open_folders(
    spark: SparkSession, data_dir: str, out_dir: str | None, settings: Settings
) -> tuple[Books, Warehouse]:
    """Return the `Books` and `Warehouse` for a job.

    If a fiscal year was closed in the output folder, the persisted cutoff, fiscal years and history path override
    those that `settings` leaves at their defaults. This prevents a later run from accidentally dropping the new year.
    """
    warehouse = Warehouse(spark, out_dir)
    persisted = warehouse.load_record(NEXT_SETTINGS) or {}
    override_keys = [
        name
        for name in _PERSISTED_SETTINGS
        if name in persisted and getattr(settings, name) == getattr(DEFAULTS, name)
    ]
    merged_settings = Settings.from_record(
        settings.to_record() | {name: persisted[name] for name in override_keys}
    )
    return Books(spark, data_dir, merged_settings), warehouse
