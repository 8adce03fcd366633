"""Tests for batch job outputs, including after reruns and failures."""

import csv
import json
from datetime import date

import pytest

from ledgerloom import Books, Settings
from ledgerloom.audits.landing import crm_page_validation
from ledgerloom.insights.spend import top_companies
from ledgerloom.jobs import fiscal_years, loading, publishing, reports
from ledgerloom.jobs.history import CONSOLIDATED, consolidate_history
from ledgerloom.jobs.id_checks import MalformedCompanyIds
from ledgerloom.plans.consumption import current_bills
from ledgerloom.schemas import SOCIETIES, SPEND_LINE
from tests.odd_inputs import EDGE_CASE_TABLES
from tests.support import (
    at,
    multiset,
    bill,
    billing,
    csv_records,
    data_files,
    history_line,
    oid,
    rows,
    society,
)


def read_csv_rows(directory, delimiter):
    records = []
    for path in sorted(directory.glob("part-*")):
        with path.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file, delimiter=delimiter)
    return records


def stored(spark, path, *columns):
    return rows(spark.read.parquet(str(path)), *columns)


def test_ledger_is_exported_as_semicolon_delimited_csv(spark, inputs, out):
    reports.consumption_ledger(
        spark, inputs(bills=[bill(), bill(when="2025-01-01")]), str(out)
    )
    reports.consumption_ledger(spark, inputs(bills=[bill(when="2024-12-24")]), str(out))
    (row,) = read_csv_rows(out / "csv/consumption_ledger", ";")
    assert (row["year_month"], row["totalAmount"], row["month_labels"]) == (
        "2024-12-01",
        "10.00",
        "03-décembre",
    )


def test_company_base_is_exported_newest_first(spark, inputs, out, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    companies = [
        society(number, createdAt=at(f"{2000 + number // 2}-01-01"))
        for number in range(20)
    ] + [society(99)]
    reports.company_base(spark, inputs(societies=companies), str(out))
    expected = [*sorted(range(20), key=lambda number: -(number // 2)), 99]
    assert [
        row["societyId"] for row in read_csv_rows(out / "csv/company_base", ",")
    ] == [oid(number) for number in expected]


@pytest.mark.parametrize(
    "job", [reports.monthly_consumption, reports.inactive_entities]
)
def test_malformed_company_ids_are_quarantined_or_raise_in_strict_mode(
    spark, inputs, out, job
):
    entities = [
        billing(company=company, status="unactive")
        for company in (oid(1), "xyz", None, oid(404))
    ]
    data_dir = inputs(bills=[bill(), bill()], billings=entities)
    assert job(spark, data_dir, str(out)).count() == 1
    assert stored(spark, out / "quarantine" / job.__name__, "companyId") == multiset(
        ("xyz",)
    )
    files_before = data_files(out)
    with pytest.raises(MalformedCompanyIds) as exc_info:
        job(spark, data_dir, str(out), Settings(strict_ids=True))
    assert exc_info.value.bad_rows == 1
    assert data_files(out) == files_before


def test_loaders_store_valid_rows_and_quarantine_invalid_rows(spark, inputs, out):
    data_dir = inputs(**EDGE_CASE_TABLES)
    for job in (
        loading.load_bill_export,
        loading.load_society_export,
        loading.load_history_csv,
        crm_page_validation,
    ):
        job(spark, data_dir, str(out))
    assert stored(spark, out / "tables/exported_bills", "line_id") == multiset(
        *((number,) for number in range(1, 8))
    )
    assert stored(spark, out / "quarantine/exported_bills", "verdict") == multiset(
        *[("no_id",), ("unreadable",)] * 2
    )
    assert (
        spark.read.parquet(f"{out}/tables/exported_societies")
        .drop("line_id", "landed_at")
        .schema
        == SOCIETIES
    )
    assert stored(spark, out / "quarantine/exported_societies", "line") == multiset(
        ("export interrupted",)
    )
    assert stored(spark, out / "tables/archived_history", "count") == multiset(
        (3,), (None,)
    )
    assert ("1;too few",) in stored(
        spark, out / "quarantine/archived_history", "record_line"
    )
    assert stored(spark, out / "quarantine/crm_pages", "page_id") == multiset(
        (4,), (5,), (6,), (7,), (9,), (10,)
    )


def test_csv_manifest_counts_rows_not_lines(spark, inputs, out):
    data_dir = inputs(**EDGE_CASE_TABLES)
    manifest_df = publishing.publish_entity_lists(
        spark, data_dir, str(out), Settings(publish_format="csv")
    )
    assert rows(manifest_df) == multiset(
        ("Entities_Unactive", 3, 5, 20), ("Entities_Active", 8, 9, 81)
    )
    assert (
        len(read_csv_rows(out / publishing.ENTITY_LISTS_ROOT / "Entities_Active", ","))
        == 8
    )


def test_publish_preserves_destination_of_missing_file_and_derives_warnings(
    spark, inputs, tmp_path, out
):
    data_dir = inputs(
        bills=[bill()],
        csv_records=csv_records("entities_unactive", "name", '"two\nlines"'),
    )
    publishing.publish_external_inactive_list(
        spark, data_dir, str(out), Settings(publish_format="csv")
    )
    files_before = data_files(out / publishing.REPORTS_ROOT / "entities_unactive")

    settings = Settings(
        supplied_dir=str(tmp_path / "nothing"), warning_source="derived"
    )
    assert ("entities_unactive", 1, 5, 10) in rows(
        publishing.publish_reports(spark, data_dir, str(out), settings)
    )
    assert (
        data_files(out / publishing.REPORTS_ROOT / "entities_unactive") == files_before
    )
    assert stored(
        spark,
        out / publishing.REPORTS_ROOT / "warning",
        "societyName",
        "2024-2025",
        "warnings",
    ) == multiset(("Acme", 10, "no_account_manager"))


def test_overview_without_active_accounts_is_published_empty(spark, inputs, out):
    publishing.republish_active_overview(spark, inputs(bills=[bill()]), str(out))
    published_df = spark.read.parquet(f"{out}/{publishing.REPORTS_ROOT}/conso_updated")
    assert (published_df.count(), len(published_df.columns)) == (0, 30)


def test_bills_by_month_supports_partition_overwrite_and_pruning(spark, inputs, out):
    loading.store_bills_by_month(
        spark,
        inputs(bills=[bill(when="2023-01-05"), bill(), bill(when=None)]),
        str(out),
    )
    files_before = data_files(out / "bills.parquet/year_month=2023-01-01")
    updated_dir = inputs(
        bills=[bill(amount=1), bill(amount=2), bill(when="2023-01-05", amount=99)]
    )
    totals_df = loading.store_bills_by_month(
        spark, updated_dir, str(out), month=date(2024, 11, 1)
    )
    assert rows(totals_df, "year_month", "total_amount") == multiset(
        (date(2023, 1, 1), 10), (date(2024, 11, 1), 3), (None, 10)
    )
    assert data_files(out / "bills.parquet/year_month=2023-01-01") == files_before

    # Corrupt a partition before the cutoff: the read succeeds only if that partition is pruned.
    (out / "bills.parquet/year_month=2023-01-01/part-spoilt.parquet").write_text(
        "no parquet"
    )
    assert current_bills(Books(spark, str(out)).bills).count() == 2


def test_backfill_rebuilds_only_requested_fiscal_year(spark, inputs, out):
    def make_inputs(amount):
        return inputs(
            bills=[
                bill(when="2019-09-30", amount=amount),
                bill(when="2019-10-01", amount=amount),
            ]
        )

    fiscal_years.backfill_consumption(spark, make_inputs(1), str(out))
    rebuilt_df = fiscal_years.backfill_consumption(
        spark, make_inputs(2), str(out), fiscal_year=2019
    )
    assert rows(rebuilt_df, "range", "totalAmount") == multiset(
        ("2018-2019", 1), ("2019-2020", 2)
    )


def test_closed_fiscal_year_is_frozen_and_later_runs_report_next_year(
    spark, inputs, out
):
    history = [history_line(1, "2022-01-01")]
    data_dir = inputs(
        bills=[bill(when=when) for when in ("2025-01-01", "2025-10-01", "2026-10-01")],
        consumption_history=history,
    )
    expected = multiset(("2021-2022", 5), ("2024-2025", 10), ("2025-2026", 10))
    assert (
        rows(
            fiscal_years.close_fiscal_year(spark, data_dir, str(out)),
            "range",
            "totalAmount",
        )
        == expected
    )

    next_settings = Settings.from_record(
        json.loads((out / fiscal_years.NEXT_SETTINGS).read_text())
    )
    assert next_settings == Settings(
        cutoff=date(2025, 10, 1),
        fiscal_years=(2021, 2025),
        history_path=next_settings.history_path,
    )
    for settings in (Settings(), next_settings):
        assert (
            rows(
                fiscal_years.close_fiscal_year(spark, data_dir, str(out), settings),
                "range",
                "totalAmount",
            )
            == expected
        )

    updated_dir = inputs(
        bills=[bill(when="2025-01-01", amount=99), bill(when="2025-10-01", amount=7)]
    )
    assert rows(
        Books(spark, updated_dir, next_settings).consumption_ledger, "totalAmount"
    ) == multiset((5,), (10,), (7,))
    next_year_df = fiscal_years.close_fiscal_year(
        spark, data_dir, str(out), next_settings, fiscal_year=2025
    )
    assert rows(next_year_df, "range", "totalAmount") == expected + multiset(
        ("2026-2027", 10)
    )


def test_consolidate_history_is_idempotent_and_feeds_ledger(spark, inputs, out):
    # The last record is intentionally malformed.
    records = ["Old;2021;3;1", "Old;2021;3;2", "Old;21;3;4", 'a"']
    archive = csv_records("history", "raison;year;month;totalAmount", *records)
    history = [history_line(1, "2022-01-15", 8, range="wrong")]
    data_dir = inputs(csv_records=archive, consumption_history=history)
    consolidated_df = consolidate_history(spark, data_dir, str(out))
    assert rows(
        consolidated_df, "year_month", "range", "totalAmount", "source"
    ) == multiset(
        (date(2021, 3, 1), "2020-2021", 2, "archive"),
        (date(2022, 1, 1), "2021-2022", 8, "history"),
    )
    assert stored(
        spark, out / "quarantine/history_without_month", "totalAmount"
    ) == multiset((4,))
    assert stored(
        spark, out / "quarantine/archived_history", "record_line"
    ) == multiset(('a"',))

    settings = Settings(history_path=f"{out}/{CONSOLIDATED}")
    expected = rows(consolidated_df, *SPEND_LINE.names)
    assert (
        rows(
            consolidate_history(spark, data_dir, str(out), settings), *SPEND_LINE.names
        )
        == expected
    )
    assert rows(Books(spark, data_dir, settings).consumption_ledger) == expected


def test_analyses_reuse_stored_ledger_while_ledger_job_recomputes_it(
    spark, inputs, out
):
    settings = Settings(ledger_path=f"{out}/tables/consumption_ledger")
    reports.consumption_ledger(
        spark, inputs(bills=[bill(amount=1)]), str(out), settings
    )
    updated_dir = inputs(bills=[bill(amount=2)])
    assert rows(
        top_companies(spark, updated_dir, settings), "total_amount"
    ) == multiset((1,))
    reports.consumption_ledger(spark, updated_dir, str(out), settings)
    assert rows(
        top_companies(spark, updated_dir, settings), "total_amount"
    ) == multiset((2,))
