"""Jobs that load landed exports and archives into typed tables. Malformed records are quarantined, never dropped."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, count, expr, lit, map_keys

from ledgerloom.functions.amounts import total
from ledgerloom.functions.dates import shift_months, utc_month, within_days
from ledgerloom.functions.text import strip_wrappers
from ledgerloom.operators.controls import control_totals
from ledgerloom.plans.books import Books
from ledgerloom.plans.companies import profile_columns
from ledgerloom.schemas import COLLECTIONS
from ledgerloom.session import run_concurrently, clone_session
from ledgerloom.settings import DEFAULTS, Settings
from ledgerloom.sources import exports
from ledgerloom.sources.supplied import accepted_records, rejected_records
from ledgerloom.storage.files import Files
from ledgerloom.storage.scratch import materialize
from ledgerloom.storage.warehouse import Warehouse

Selection = Callable[[DataFrame], DataFrame]


def load_bill_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load exported bills from JSON lines into a typed table; return each line's load status and values."""
    feed = Books(spark, data_dir, settings).bill_feed
    parsed = _store(
        "exported_bills",
        feed,
        exports.loaded,
        exports.rejected,
        Warehouse(spark, out_dir),
    )
    return parsed.select(
        "line_id", "verdict", "_id", "billingId", "type", "createdAt", "price.amount"
    )


def load_society_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load exported companies from JSON lines into a nested table; return each line's load status and profile."""
    feed = Books(spark, data_dir, settings).society_feed
    parsed = _store(
        "exported_societies",
        feed,
        exports.loaded,
        exports.rejected,
        Warehouse(spark, out_dir),
    )
    return parsed.select(
        "line_id",
        "verdict",
        *profile_columns(settings),
        array_size("billings").alias("entity_count"),
        array_size("settings.flight.sabre").alias("airline_code_count"),
        array_size(map_keys("corporateCodes")).alias("corporate_code_count"),
    )


def load_history_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load archived spend files with differing schemas into one typed table; `line_id` preserves the file order."""
    records = Books(spark, data_dir, settings).supplied_report("history")
    parsed = _store(
        "archived_history",
        records,
        accepted_records,
        rejected_records,
        Warehouse(spark, out_dir),
    )
    return parsed.drop("header_line", "record_line")


def load_collection_dumps(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load the collections' Extended JSON dumps into typed tables, and return control totals for those tables.

    Each `<collection>.json` in the input directory becomes `<collection>.parquet`, so the output directory can serve
    as input to later runs. Lines that are not JSON objects are quarantined with their raw text. Each dump is parsed
    directly into its table, and only files containing such lines are read a second time.
    """
    files = Files(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    collection_names = [
        name for name in COLLECTIONS if files.exists(f"{data_dir}/{name}.json")
    ]
    if not collection_names:
        raise FileNotFoundError(f"{data_dir} holds no dump of {', '.join(COLLECTIONS)}")

    def load_dump(name: str) -> DataFrame:
        path = f"{data_dir}/{name}.json"
        corrupt_files_observation = Observation()
        parsed = exports.parse_dump(clone_session(spark), path, COLLECTIONS[name])
        observed = parsed.observe(
            corrupt_files_observation,
            expr("collect_set(if(verdict = 'loaded', NULL, file)) AS files"),
        )
        stored = warehouse.save(
            f"{name}.parquet", exports.loaded(observed).drop("file")
        )
        warehouse.quarantine(
            name,
            exports.unreadable_lines(
                spark, path, corrupt_files_observation.get["files"]
            ),
        )
        return control_totals(stored).select(lit(name).alias("collection"), "*")

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(load_dump, name) for name in collection_names)
        ),
    )


def _store(
    name: str,
    parsed: DataFrame,
    select_valid: Selection,
    select_invalid: Selection,
    warehouse: Warehouse,
) -> DataFrame:
    """Materialize the parsed rows once, write the valid ones to a table and quarantine the rest."""
    parsed = materialize(parsed)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.save(f"tables/{name}", select_valid(parsed)),
        lambda: warehouse.quarantine(name, select_invalid(parsed)),
    )
    return parsed


def clean_legacy_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flatten the stringified lists and dictionaries in legacy rate files to match the current rate report."""
    records = accepted_records(
        Books(spark, data_dir, settings).supplied_report("rates")
    )
    return records.withColumns(
        {
            "flights": strip_wrappers("flights", "[", "]"),
            "corporateCodes": strip_wrappers("corporateCodes", "{", "}"),
        }
    ).fillna("")


def store_bills_by_month(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    month: date | None = None,
) -> DataFrame:
    """Write all bills partitioned by UTC month, or overwrite only `month`; return the totals for each partition.

    The table is named `bills.parquet` so that it can serve as input to later runs, which can then prune the
    partitions before their cutoff.
    """
    bills = Books(spark, data_dir, settings).bills.withColumn(
        "year_month", utc_month("createdAt")
    )
    partitions = None
    if month:
        month_start = month.replace(day=1)
        bills = bills.filter(
            within_days("createdAt", month_start, shift_months(month_start, 1))
        )
        partitions = [month_start]
    stored = Warehouse(spark, out_dir).save_partitioned(
        "bills.parquet", bills, "year_month", partitions
    )
    return stored.groupBy("year_month").agg(
        count("*").alias("bill_count"),
        total("price.amount").alias("total_amount"),
        F.min("createdAt").alias("first_at"),
        F.max("createdAt").alias("last_at"),
    )
