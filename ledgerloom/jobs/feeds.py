"""Jobs that upsert feeds of new and corrected documents into stored tables.

The latest delivery of each document takes precedence, regardless of which run ingests it. Feeds can therefore be
cumulative or partial, arrive out of order and be replayed. A stored result is rebuilt when its source tables change.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trunc

from ledgerloom.folders import open_folders
from ledgerloom.functions.ids import object_id_month
from ledgerloom.jobs.full_run import Hook, PipelineRun, has_finished_run
from ledgerloom.jobs.merged_copy import MergedTable
from ledgerloom.jobs.publishing import OVERVIEW, Publisher
from ledgerloom.operators.merging import diff_tables
from ledgerloom.operators.ordered import validity_periods
from ledgerloom.operators.screening import semi_join_keys
from ledgerloom.plans.books import Books
from ledgerloom.plans.companies import live_companies, profile_columns
from ledgerloom.plans.consumption import conformed_months
from ledgerloom.plans.corrections import (
    filter_by_months,
    affected_months,
    replaced_bills,
    sums_before_and_after,
    select_side_sums,
)
from ledgerloom.plans.ledger import consumption_ledger
from ledgerloom.schemas import BILLS, SOCIETIES, text_struct
from ledgerloom.session import run_concurrently
from ledgerloom.settings import DEFAULTS, LEDGER_RULES, Settings
from ledgerloom.sources.exports import (
    DELIVERY_ORDER,
    filter_newer_versions,
    latest_versions,
    loaded,
    parse_lines,
    rejected,
)
from ledgerloom.storage.keyed_table import KeyedTable
from ledgerloom.storage.scratch import materialize
from ledgerloom.storage.warehouse import Warehouse

_LEDGER_INPUTS = ("bills", "billings", "societies", "consumption_history")
_LEDGER_BY_MONTH = "tables/ledger_by_month"
_LEDGER_STATE = "merged/ledger_corrections.json"
_MONTH_COLUMN = "ledger_month"


def upsert_bills(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert the bill feed into a stored copy of the bills; `origin` is `kept`, `updated` or `inserted`.

    The copy is partitioned by the month encoded in each bill's id. An upsert reads only the partitions of the
    incoming bills and writes only those bills.
    """
    merged = _merge_bills(Books(spark, data_dir, settings), Warehouse(spark, out_dir))
    return merged.read().select(
        "_id", "billingId", "type", "createdAt", "price.amount", "origin"
    )


def refresh_company_base(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Apply the company feed's inserts, updates and deletes to the stored company base.

    Deletes are soft: the company stays stored with its new status, so that an older record cannot restore it.
    """
    books = Books(spark, data_dir, settings)
    warehouse = Warehouse(spark, out_dir)
    company_base = MergedTable(
        warehouse, "company_base", books.company_base, "societyId"
    )
    _, latest_docs = run_concurrently(
        spark,
        lambda: company_base.follow(
            books.fingerprint(["societies"], ["name_replacements"])
        ),
        lambda: _get_latest_documents("society_feed", books, warehouse),
    )
    company_base.merge(latest_docs.select(*profile_columns(settings), *DELIVERY_ORDER))
    return live_companies(company_base.read()).drop("origin")


def refresh_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    notify: Hook | None = None,
) -> DataFrame:
    """Apply both feeds to every stored and published report, and return the published overview.

    If the output directory has no completed run, a full run executes first so that every destination exists. The
    feeds are upserted into stored copies of bills and companies, and a run over those copies replaces the reports
    one by one. An interrupted refresh resumes where it stopped. `notify` is called with the status of each run.
    """
    books, warehouse = open_folders(spark, data_dir, out_dir, settings)
    initial_run = (
        None
        if has_finished_run(warehouse)
        else PipelineRun(*open_folders(spark, data_dir, warehouse.root, settings))
    )
    if initial_run:
        initial_run.finish(notify)

    bills, societies = run_concurrently(
        spark,
        lambda: _merge_bills(books, warehouse),
        lambda: _merge_societies(books, warehouse),
    )
    books.bills, books.societies = bills.read().drop("origin"), societies.read().drop(
        "origin"
    )
    books.compute_once("societies")
    refresh_run = PipelineRun(
        books, warehouse, revision=f"+{bills.table.version}+{societies.table.version}"
    )
    if initial_run:
        refresh_run.build_on(initial_run)
    refresh_run.finish(notify)
    return Publisher(books, warehouse).held(OVERVIEW, books.account_overview)


def company_name_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write each company's name history with validity periods (SCD Type 2), since a rename splits ledger rows."""
    books = Books(spark, data_dir, settings)
    feed_rows = materialize(
        loaded(parse_lines(books.society_export, text_struct("_id", "name")))
    )
    observations = feed_rows.unionByName(
        books.societies.select("_id", "name"), allowMissingColumns=True
    )
    versions = validity_periods(observations, ["_id"], "name", "landed_at", "line_id")
    return Warehouse(spark, out_dir).save(
        "tables/company_names", versions.withColumnRenamed("_id", "societyId")
    )


def refresh_ledger(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Apply late and corrected bills to the stored ledger, rewriting only the affected month partitions.

    The ledger is partitioned by month and stored alongside the corrections applied so far. Pending months are
    checkpointed before corrections are written and are rebuilt from the inputs, so an interrupted refresh is safe
    to rerun.
    """
    books, warehouse = open_folders(spark, data_dir, out_dir, settings)
    latest_docs, fingerprint, _ = run_concurrently(
        spark,
        lambda: _get_latest_documents("bill_feed", books, warehouse),
        lambda: books.fingerprint(_LEDGER_INPUTS, LEDGER_RULES),
        lambda: books.compute_once("entity_displays"),
    )
    corrections_table = KeyedTable(
        warehouse, "merged/ledger_corrections", ["_id"], latest_docs.schema
    )
    state = warehouse.load_record(_LEDGER_STATE) or {}
    if state.get("fingerprint") != fingerprint:
        _store_ledger(books, warehouse, corrections_table.read())
        state = {"fingerprint": fingerprint, "due": []}

    changes = materialize(
        filter_newer_versions(latest_docs, corrections_table.rows_for(latest_docs))
    )
    pending_months = set(map(date.fromisoformat, state["due"]))
    if not changes.isEmpty():
        replaced_originals = replaced_bills(
            books.bills, changes.filter("former IS NULL")
        )
        pending_months |= affected_months(
            changes,
            changes.select("former.*"),
            replaced_originals,
            settings=books.settings,
        )
        warehouse.save_record(
            _LEDGER_STATE, state | {"due": sorted(map(str, pending_months))}
        )
        corrections_table.upsert(changes)
    if pending_months:
        _store_ledger(books, warehouse, corrections_table.read(), pending_months)
    warehouse.save_record(_LEDGER_STATE, state | {"due": []})
    return warehouse.load(_LEDGER_BY_MONTH, books.recomputed_ledger.schema)


def ledger_change_feed(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the ledger rows that the bill feed inserts, updates or deletes, with their old and new measures.

    Only entity months whose totals changed are merged and compared, which avoids diffing two full ledgers.
    """
    books = Books(spark, data_dir, settings)
    latest_docs, _ = run_concurrently(
        spark,
        lambda: materialize(latest_versions(loaded(books.bill_feed))),
        lambda: books.compute_once("entity_displays"),
    )
    sums = sums_before_and_after(
        books.bills, replaced_bills(books.bills, latest_docs), latest_docs, settings
    )
    changed = materialize(
        sums.filter("old_amount <> new_amount OR old_count <> new_count")
    )
    history = semi_join_keys(
        books.consumption_history, changed, ["billingId", "year_month"]
    )
    old, new = (
        _build_ledger(books, history, select_side_sums(side, changed))
        for side in ("old", "new")
    )
    return diff_tables(
        old, new, settings.ledger_key, ["totalAmount", "count"]
    ).selectExpr(
        *settings.ledger_key,
        "change",
        "old.totalAmount AS old_amount",
        "old.count AS old_count",
        "new.totalAmount AS new_amount",
        "new.count AS new_count",
    )


def _get_latest_documents(
    feed_name: str, books: Books, warehouse: Warehouse
) -> DataFrame:
    """Return the latest version of each document in a feed, and quarantine lines that fail to load."""
    parsed = materialize(getattr(books, feed_name))
    latest_docs, _ = run_concurrently(
        books.spark,
        lambda: materialize(latest_versions(loaded(parsed)).drop("deliveries")),
        lambda: warehouse.quarantine(feed_name, rejected(parsed)),
    )
    return latest_docs


def _merge_bills(books: Books, warehouse: Warehouse) -> MergedTable:
    target = MergedTable(
        warehouse, "bills", books.bills.select(BILLS.names), month=object_id_month()
    )
    return _upsert_feed(target, "bills", "bill_feed", books, warehouse)


def _merge_societies(books: Books, warehouse: Warehouse) -> MergedTable:
    target = MergedTable(
        warehouse, "societies", books.societies.select(SOCIETIES.names)
    )
    return _upsert_feed(target, "societies", "society_feed", books, warehouse)


def _upsert_feed(
    target: MergedTable,
    source_name: str,
    feed_name: str,
    books: Books,
    warehouse: Warehouse,
) -> MergedTable:
    _, latest_docs = run_concurrently(
        books.spark,
        lambda: target.follow(books.fingerprint([source_name])),
        lambda: _get_latest_documents(feed_name, books, warehouse),
    )
    target.merge(latest_docs)
    return target


def _store_ledger(
    books: Books,
    warehouse: Warehouse,
    corrections: DataFrame,
    months: Collection[date] | None = None,
) -> None:
    """Write the ledger built from the corrected bills. If `months` is given, overwrite only those partitions."""
    month = trunc("year_month", "month")
    history, bill_dfs = books.consumption_history, [
        books.bills,
        replaced_bills(books.bills, corrections),
        corrections,
    ]
    if months:
        history, bill_dfs = history.filter(month.isin(*months)), [
            filter_by_months(df, months) for df in bill_dfs
        ]
    ledger = _build_ledger(
        books,
        history,
        select_side_sums("new", sums_before_and_after(*bill_dfs, books.settings)),
    )
    warehouse.save_partitioned(
        _LEDGER_BY_MONTH,
        ledger.withColumn(_MONTH_COLUMN, month),
        _MONTH_COLUMN,
        only=months,
    )


def _build_ledger(books: Books, history: DataFrame, sums: DataFrame) -> DataFrame:
    return consumption_ledger(
        history,
        conformed_months(sums, books.entity_displays),
        books.settings.ledger_key,
    )
