"""Jobs that backfill fiscal years from bills and close completed fiscal years."""

from __future__ import annotations

from dataclasses import replace
from datetime import MINYEAR

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, monotonically_increasing_id

from ledgerloom.folders import NEXT_SETTINGS, open_folders
from ledgerloom.functions.dates import (
    fiscal_year_name,
    fiscal_year_start,
    last_finished_fiscal_year,
)
from ledgerloom.jobs.reports import table_name
from ledgerloom.plans.books import Books
from ledgerloom.plans.ledger import deduplicate_ledger_lines
from ledgerloom.settings import DEFAULTS, Settings
from ledgerloom.storage.warehouse import Warehouse


def backfill_consumption(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    fiscal_year: int | None = None,
) -> DataFrame:
    """Rebuild monthly entity spend from the full bill history, partitioned by fiscal year.

    If `fiscal_year` is given, rebuild only the fiscal year starting in that year and leave other partitions unchanged.
    """
    year_range, partitions = (
        ((fiscal_year, fiscal_year), [fiscal_year_name(fiscal_year)])
        if fiscal_year
        else (None, None)
    )
    rebuilt = Books(
        spark, data_dir, replace(settings, cutoff=None, fiscal_years=year_range)
    ).conformed_consumption
    return Warehouse(spark, out_dir).save_partitioned(
        "tables/consumption_by_year", rebuilt, "range", partitions
    )


def close_fiscal_year(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    fiscal_year: int | None = None,
) -> DataFrame:
    """Snapshot a completed fiscal year into a new history table, advance the cutoff and write the resulting ledger.

    Defaults to the last fiscal year completed by the report date. The previous history table is left in place.
    The new settings are saved to `settings.json` and apply to later jobs on this output directory. Each year is
    snapshotted only once.
    """
    books, warehouse = open_folders(spark, data_dir, out_dir, settings)
    settings = books.settings
    year = fiscal_year or last_finished_fiscal_year(settings.report_date)
    new_cutoff = fiscal_year_start(year + 1)
    if settings.cutoff is None or settings.cutoff < new_cutoff:
        first_year = settings.fiscal_years[0] if settings.fiscal_years else MINYEAR
        history_table = f"history/through_{fiscal_year_name(year)}"
        if not warehouse.has(history_table):
            closing_books = Books(
                spark, data_dir, replace(settings, fiscal_years=(first_year, year))
            )
            warehouse.save(history_table, _ledger_to_history(closing_books))
        year_range = settings.fiscal_years and (
            first_year,
            max(settings.fiscal_years[1], year + 1),
        )
        settings = replace(
            settings,
            cutoff=new_cutoff,
            fiscal_years=year_range,
            history_path=warehouse.path(history_table),
        )
        warehouse.save_record(NEXT_SETTINGS, settings.to_record())
    return warehouse.save(
        table_name("consumption_ledger"),
        Books(spark, data_dir, settings).recomputed_ledger,
    )


def _ledger_to_history(books: Books) -> DataFrame:
    """Convert the ledger to history rows, numbering the recomputed rows after all existing ones."""
    max_row_ord = books.consumption_history.agg(F.max("row_ord")).first()[0] or 0
    lines = deduplicate_ledger_lines(
        books.consumption_history,
        books.conformed_consumption,
        books.settings.ledger_key,
    )
    new_row_ord = monotonically_increasing_id() + (max_row_ord + 1)
    return lines.withColumn("row_ord", coalesce("row_ord", new_row_ord)).drop(
        "is_current"
    )
