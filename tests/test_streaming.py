"""Tests for streaming jobs with late, duplicate and out-of-order data, restarts and replayed micro-batches."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from itertools import count

import pytest
from pyspark.errors import SparkRuntimeException, StreamingQueryException

from ledgerloom import Books, Warehouse
from ledgerloom.storage.keyed_table import KeyedTable
from ledgerloom.streaming import bills, feeds, replay
from ledgerloom.streaming.runner import read_file_stream
from tests.support import (
    TABLES,
    multiset,
    bill,
    bill_document,
    billing,
    data_files,
    feed_line,
    history_line,
    oid,
    organization,
    page,
    rows,
    society,
    write_table,
)


@pytest.fixture
def deliver(spark, inputs, tmp_path, out):
    """Return a function that lands any records as one file, restarts the job and processes all available data."""
    file_counter = count()

    def run(job, table, records, **static_tables):
        if records:
            write_table(
                tmp_path / "inbox" / f"{next(file_counter)}.parquet", table, records
            )
        stream_df = read_file_stream(spark, str(tmp_path / "inbox"), TABLES[table])
        return job(
            stream_df, Books(spark, inputs(**static_tables)), Warehouse(spark, str(out))
        ).catch_up()

    return run


def remove_last_commit(out):
    """Delete each checkpoint's latest commit to simulate a crash just before the last batch was committed."""
    for commits_dir in out.glob("progress/**/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for path in [
            commits_dir / str(last_batch_id),
            *commits_dir.glob(f".{last_batch_id}.crc"),
        ]:
            path.unlink()


def test_late_bill_is_aggregated_into_its_event_month(deliver):
    deliver(
        bills.live_monthly_consumption,
        "bills",
        [bill(amount=1), bill(when="2025-09-01", amount=2)],
    )
    result_df = deliver(bills.live_monthly_consumption, "bills", [bill(amount=4)])
    assert rows(result_df, "month", "totalAmount", "count") == multiset(
        (11, 5, 2), (9, 2, 1)
    )


def test_running_totals_override_history_and_are_idempotent_on_replay(deliver, out):
    history = {
        "consumption_history": [
            history_line(1, amount=100),
            history_line(2, "2022-01-01", 7),
        ]
    }
    assert rows(
        deliver(bills.live_ledger, "bills", [bill(amount=1)], **history), "totalAmount"
    ) == multiset((1,), (7,))
    assert rows(
        deliver(bills.live_ledger, "bills", [bill(amount=2)], **history), "totalAmount"
    ) == multiset((3,), (7,))
    remove_last_commit(out)
    assert rows(
        deliver(bills.live_ledger, "bills", [], **history), "totalAmount"
    ) == multiset((3,), (7,))
    assert rows(
        deliver(bills.live_ledger, "bills", [bill(amount=5)], **history), "totalAmount"
    ) == multiset((8,), (7,))


def test_late_bill_updates_subsequent_rolling_weekly_totals(deliver):
    deliver(
        bills.live_daily_spend,
        "bills",
        [bill(when="2025-01-07"), bill(when="2025-01-08")],
    )
    result_df = deliver(
        bills.live_daily_spend, "bills", [bill(when="2025-01-01T23:59", amount=1)]
    )
    assert rows(result_df, "bill_date", "week_amount") == multiset(
        (date(2025, 1, 1), 1), (date(2025, 1, 7), 11), (date(2025, 1, 8), 20)
    )


def test_alerts_are_emitted_exactly_once(deliver, out):
    dimensions = {
        "billings": [
            billing(status="unactive"),
            billing("B2", status="unactive"),
            billing("B2", status=None),
        ]
    }
    deliver(
        bills.live_inactive_entity_alerts,
        "bills",
        [bill(_id=oid(1)), bill("B2")],
        **dimensions,
    )
    remove_last_commit(out)
    deliver(bills.live_inactive_entity_alerts, "bills", [], **dimensions)
    alerts_df = deliver(
        bills.live_inactive_entity_alerts, "bills", [bill(_id=oid(2))], **dimensions
    )
    assert rows(alerts_df, "_id") == multiset((oid(1),), (oid(2),))


def test_out_of_order_version_does_not_overwrite_newer_version(spark, deliver, out):
    # The malformed line is synthetic test data.
    deliver(
        feeds.live_bill_versions,
        "bill_export",
        [feed_line(1, bill_document(1, amount=None), 9), feed_line(2, "{cut")],
    )
    remove_last_commit(out)
    deliver(feeds.live_bill_versions, "bill_export", [])
    result_df = deliver(
        feeds.live_bill_versions, "bill_export", [feed_line(3, bill_document(1), 8)]
    )
    assert rows(result_df, "amount", "deliveries") == multiset((None, 2))
    assert rows(
        spark.read.parquet(f"{out}/quarantine/live_bill_versions"), "line"
    ) == multiset(("{cut",))


def test_corrections_reassign_and_cancel_aggregated_bills(deliver):
    def ingest_and_get_totals(*lines):
        return rows(
            deliver(feeds.live_corrected_spend, "bill_export", lines),
            "billingId",
            "bill_count",
            "total_amount",
        )

    assert ingest_and_get_totals(
        feed_line(1, bill_document(1)), feed_line(2, bill_document(2, None))
    ) == multiset(("B1", 1, 10), (None, 1, 10))
    assert ingest_and_get_totals(
        feed_line(3, bill_document(1, None, amount=3))
    ) == multiset((None, 2, 13))
    assert ingest_and_get_totals(
        feed_line(4, bill_document(2, kind="cancelled")), feed_line(0, bill_document(1))
    ) == multiset((None, 1, 3))


def test_new_bills_skip_state_lookup_and_write_one_file_per_month(deliver, out):
    def make_lines(start):
        return [
            feed_line(number, bill_document(number, f"B{number % 20}"))
            for number in range(start, start + 20)
        ]

    deliver(feeds.live_corrected_spend, "bill_export", make_lines(0))
    # Deliberately corrupt the files of already aggregated bills so the batch succeeds only if they are never read.
    for file in out.glob("live/corrected_spend_bills/*/*/part-*"):
        file.write_text("no parquet")
    result_df = deliver(
        feeds.live_corrected_spend,
        "bill_export",
        [*make_lines(20), feed_line(40, None)],
    )
    assert rows(result_df, "bill_count", "total_amount") == multiset(*[(2, 20)] * 20)
    assert [
        len(data_files(version_dir))
        for version_dir in out.glob("live/corrected_spend/*")
    ] == [1, 1]
    assert "Join" not in result_df._jdf.queryExecution().analyzed().toString()


def test_deduplicates_bills_within_and_across_batches(deliver):
    def ingest_and_get_totals(*lines):
        totals_df = deliver(feeds.live_corrected_spend, "bill_export", lines)
        return rows(totals_df, "billingId", "bill_count", "total_amount")

    first = bill_document(1, None, amount=None)
    second = bill_document(2)
    assert ingest_and_get_totals(feed_line(1, first)) == multiset((None, 1, 0))
    assert ingest_and_get_totals(
        feed_line(2, second), feed_line(2, second)
    ) == multiset((None, 1, 0), ("B1", 1, 10))
    assert ingest_and_get_totals(
        feed_line(1, first), feed_line(3, bill_document(2, None))
    ) == multiset((None, 2, 10))


def test_corrected_totals_recover_from_failure_between_table_upserts(
    deliver, monkeypatch
):
    deliver(
        feeds.live_corrected_spend,
        "bill_export",
        [feed_line(1, bill_document(1, amount=1))],
    )
    original_upsert = KeyedTable.upsert
    call_counter = count(1)

    def fail_on_second_upsert(table, changes, version):
        if next(call_counter) == 2:
            raise OSError("storage is down")
        original_upsert(table, changes, version)

    monkeypatch.setattr(KeyedTable, "upsert", fail_on_second_upsert)
    with pytest.raises(StreamingQueryException, match="storage is down"):
        deliver(
            feeds.live_corrected_spend,
            "bill_export",
            [feed_line(2, bill_document(1, amount=2))],
        )
    assert rows(
        deliver(feeds.live_corrected_spend, "bill_export", []),
        "bill_count",
        "total_amount",
    ) == multiset((1, 2))
    result_df = deliver(
        feeds.live_corrected_spend,
        "bill_export",
        [feed_line(3, bill_document(1, amount=4))],
    )
    assert rows(result_df, "bill_count", "total_amount") == multiset((1, 4))


def test_out_of_order_crm_page_does_not_overwrite_newer_page(spark, deliver, out):
    deliver(
        feeds.live_crm_accounts,
        "crm_pages",
        [page(1, [organization(name="New")], minute=9), page(2, None)],
    )
    result_df = deliver(
        feeds.live_crm_accounts,
        "crm_pages",
        [page(3, [organization(name="Old")], minute=1)],
    )
    assert rows(result_df, "societyName", "crm_rows") == multiset(("New", 2))
    assert rows(
        spark.read.parquet(f"{out}/quarantine/live_crm_accounts"), "page_id", "verdict"
    ) == multiset((2, "unreadable"))


def test_table_replay_is_idempotent(spark, inputs, out):
    input_dir = inputs(bills=[bill() for _ in range(30)])
    for _ in range(2):
        assert rows(
            replay.stream_daily_spend(spark, input_dir, str(out)), "bill_count"
        ) == multiset((30,))
    assert len(list(out.glob("progress/live/daily_spend/commits/[0-9]*"))) == 3


def test_incremental_replay_processes_new_rows_with_current_company_name(
    spark, inputs, out
):
    initial_bills = [bill() for _ in range(5)]
    replay.stream_monthly_consumption(spark, inputs(bills=initial_bills), str(out))
    updated_dir = inputs(
        bills=[*initial_bills, bill(when="2025-03-01")], societies=[society(name="New")]
    )
    assert rows(
        replay.stream_monthly_consumption(spark, updated_dir, str(out)),
        "societyName",
        "month",
        "count",
    ) == multiset(("New", 11, 5), ("New", 3, 1))
    with pytest.raises(
        SparkRuntimeException, match="has changed since it was delivered"
    ):
        replay.stream_monthly_consumption(
            spark, inputs(bills=[initial_bills[0] | {"type": "credit"}]), str(out)
        )


def test_live_ledger_rejects_restart_after_company_rename(deliver):
    deliver(bills.live_ledger, "bills", [bill()])
    with pytest.raises(ValueError, match="have changed"):
        deliver(bills.live_ledger, "bills", [bill()], societies=[society(name="New")])


def test_single_bill_batch_prunes_unaffected_month_partitions(
    spark, deliver, inputs, tmp_path, out
):
    other_bill = bill_document(2, when="2025-06-01") | {"_id": {"$oid": "0" * 24}}
    deliver(
        feeds.live_corrected_spend,
        "bill_export",
        [feed_line(1, bill_document(1)), feed_line(2, other_bill)],
    )
    # Deliberately corrupt the other bill's files so the batch succeeds only if they are never read.
    other_files = [
        file
        for month in ("1970-01-01", "2025-06-01")
        for file in out.glob(f"live/*/*/division={month}/part-*")
    ]
    assert len(other_files) == 2
    for file in other_files:
        file.write_text("no parquet")

    write_table(
        tmp_path / "inbox/last.parquet",
        "bill_export",
        [feed_line(3, bill_document(1, amount=4))],
    )
    stream_df = read_file_stream(spark, str(tmp_path / "inbox"), TABLES["bill_export"])
    feeds.live_corrected_spend(
        stream_df, Books(spark, inputs()), Warehouse(spark, str(out))
    ).catch_up()
    latest_version_dir = max(out.glob("live/corrected_spend/*"))
    assert rows(
        spark.read.parquet(str(latest_version_dir)), "bill_count", "total_amount"
    ) == multiset((1, 4))


def test_processes_file_with_old_modification_time(deliver, tmp_path):
    deliver(bills.live_late_bills, "bills", [bill()])
    write_table(tmp_path / "inbox/old.parquet", "bills", [bill()])
    os.utime(tmp_path / "inbox/old.parquet", (10**9, 10**9))
    assert rows(deliver(bills.live_late_bills, "bills", []), "bill_count") == multiset(
        (2,)
    )


def test_running_job_processes_new_files_until_stopped(spark, inputs, tmp_path, out):
    (tmp_path / "inbox").mkdir()
    stream_df = read_file_stream(spark, str(tmp_path / "inbox"), TABLES["bills"])
    job = bills.live_late_bills(
        stream_df, Books(spark, inputs()), Warehouse(spark, str(out))
    )
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(job.keep_running, "1 second")
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            write_table(tmp_path / "new.parquet", "bills", [bill()])
            (tmp_path / "new.parquet").rename(tmp_path / "inbox/new.parquet")
            while not any(
                progress["numInputRows"] for progress in query.recentProgress
            ):
                query.processAllAvailable()
        finally:
            query.stop()
        future.result()
    assert rows(job.result(), "bill_count") == multiset((1,))
