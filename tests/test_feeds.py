"""Tests for applying feeds incrementally to one output directory. The malformed lines are synthetic."""

from pathlib import Path

import pytest

from ledgerloom import Warehouse
from ledgerloom.jobs import feeds
from ledgerloom.jobs.full_run import full_run
from tests.support import (
    multiset,
    bill,
    bill_document,
    billing,
    data_files,
    feed_line,
    history_line,
    oid,
    rows,
    society,
    society_document,
    stored_reports,
    write_table,
)


@pytest.fixture
def run(spark, inputs, out):
    """Return a function that overwrites only the given tables in a shared input directory and runs a job on it."""
    data_dir = Path(inputs())

    def run_job(job, **tables):
        for name, records in tables.items():
            write_table(data_dir / f"{name}.parquet", name, records)
        return job(spark, str(data_dir), str(out))

    return run_job


def test_upsert_bills_is_idempotent(spark, run, out):
    feed = [
        feed_line(1, bill_document(1, None, amount=7)),
        feed_line(2, bill_document(3)),
        feed_line(3, "no json"),
    ]
    merged_df = run(
        feeds.upsert_bills, bills=[bill(_id=oid(1)), bill(_id=oid(2))], bill_export=feed
    )
    assert rows(merged_df, "_id", "billingId", "origin") == multiset(
        (oid(1), None, "updated"), (oid(2), "B1", "kept"), (oid(3), "B1", "inserted")
    )
    files_before = data_files(out / "merged")
    assert rows(run(feeds.upsert_bills)) == rows(merged_df)
    assert data_files(out / "merged") == files_before
    assert rows(spark.read.parquet(f"{out}/quarantine/bill_feed"), "line") == multiset(
        ("no json",)
    )


def test_upsert_bills_picks_up_new_base_rows_and_ignores_stale_updates(run):
    first_feed = [
        feed_line(1, bill_document(1, amount=9), minute=5),
        feed_line(2, bill_document(3, amount=3)),
    ]
    run(feeds.upsert_bills, bills=[bill(_id=oid(1))], bill_export=first_feed)
    stale_feed = [feed_line(3, bill_document(1, amount=1), minute=4)]
    assert rows(
        run(feeds.upsert_bills, bill_export=stale_feed), "amount", "origin"
    ) == multiset((9, "updated"), (3, "inserted"))
    extended_bills = [bill(_id=oid(number)) for number in (1, 2, 3)]
    assert rows(
        run(feeds.upsert_bills, bills=extended_bills), "amount", "origin"
    ) == multiset((9, "updated"), (10, "kept"), (3, "updated"))


def test_removed_company_is_restored_only_by_newer_update(run):
    def refresh_names(**tables):
        return rows(run(feeds.refresh_company_base, **tables), "societyName")

    assert (
        refresh_names(society_export=[feed_line(2, society_document(1, status=1))])
        == multiset()
    )
    stale_feed = [feed_line(1, society_document(1, status=0, name="Stale"))]
    assert refresh_names(
        society_export=stale_feed, societies=[society(), society(2, "Added")]
    ) == multiset(("Added",))
    assert refresh_names(
        society_export=[feed_line(3, society_document(1, status=0, name="Back"))]
    ) == multiset(("Added",), ("Back",))


BILLS = [bill(when="2025-01-05", _id=oid(1)), bill(when="2025-02-05", amount=2)]
TO_MARCH, TO_APRIL = (
    feed_line(month, bill_document(1, when=f"2025-0{month}-05")) for month in (3, 4)
)


@pytest.fixture
def refresh(run):
    """Store a small ledger where a January bill overrides a history row, and return a function to refresh it."""

    def refresh_monthly_totals(**tables):
        return rows(run(feeds.refresh_ledger, **tables), "month", "totalAmount")

    assert refresh_monthly_totals(
        bills=BILLS, consumption_history=[history_line(1, "2025-01-01", 5)]
    ) == multiset((1, 10), (2, 2))
    return refresh_monthly_totals


def test_refresh_rewrites_only_affected_month_partitions(refresh, out):
    def list_partition_files(month):
        return data_files(out / f"tables/ledger_by_month/ledger_month=2025-0{month}-01")

    february_files = list_partition_files(2)
    assert refresh(bill_export=[TO_MARCH]) == multiset((1, 5), (2, 2), (3, 10))
    january_files = list_partition_files(1)
    assert refresh(bill_export=[TO_MARCH, TO_APRIL]) == multiset(
        (1, 5), (2, 2), (4, 10)
    )
    assert refresh(bill_export=[TO_MARCH]) == multiset((1, 5), (2, 2), (4, 10))
    assert (list_partition_files(1), list_partition_files(2)) == (
        january_files,
        february_files,
    )


def test_refresh_applies_rename_and_new_bills_and_preserves_corrections(refresh, run):
    refresh(bill_export=[TO_APRIL])
    changed_tables = {
        "societies": [society(name="New")],
        "bills": [*BILLS, bill(when="2025-03-05")],
        "bill_export": [],
    }
    assert rows(
        run(feeds.refresh_ledger, **changed_tables), "month", "societyName"
    ) == multiset((1, "Acme"), (2, "New"), (3, "New"), (4, "New"))


def test_interrupted_refresh_recovers_on_next_run_with_empty_feed(refresh, monkeypatch):
    original_promote = Warehouse.promote

    def interrupt_partition_swap(warehouse, staged, name):
        if "ledger_month=" not in name:
            return original_promote(warehouse, staged, name)
        original_promote(warehouse, f"{staged}-absent", name)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "promote", interrupt_partition_swap)
        refresh(bill_export=[TO_MARCH])
    assert refresh(bill_export=[]) == multiset((1, 5), (2, 2), (3, 10))


def test_refreshed_reports_match_full_run_on_updated_tables(
    spark, run, inputs, tmp_path, out
):
    static_tables = {
        "billings": [billing(), billing("B2", oid(2), status="unactive")],
        "consumption_history": [history_line(1, "2025-02-01", 5)],
    }
    other_bill = bill("B2")
    rename_update = feed_line(2, society_document(1, id=oid(1), name="New", status=0))
    closure_update = feed_line(3, society_document(2, id=oid(2), name="Gone", status=1))
    stale_update = feed_line(1, society_document(1, name="Stale", status=0))
    initial_tables = {
        "bills": [*BILLS, other_bill],
        "societies": [society(), society(2)],
        **static_tables,
    }
    run(
        feeds.refresh_reports,
        **initial_tables,
        bill_export=[TO_APRIL],
        society_export=[rename_update],
    )
    overview_df = run(
        feeds.refresh_reports,
        bill_export=[TO_MARCH],
        society_export=[stale_update, closure_update],
    )
    assert rows(
        overview_df, "month", "societyName", "totalAmount", "status"
    ) == multiset(
        ("2", "Acme", 5, "0"),
        ("2", "New", 2, "0"),
        ("4", "New", 10, "0"),
        ("11", "Gone", 10, ""),
    )

    updated_dir = inputs(
        bills=[bill(when="2025-04-05"), BILLS[1], other_bill],
        societies=[society(name="New"), society(2, "Gone", status=1)],
        **static_tables,
    )
    full_run(spark, updated_dir, str(tmp_path / "fresh"))
    assert stored_reports(spark, out) == stored_reports(spark, tmp_path / "fresh")
