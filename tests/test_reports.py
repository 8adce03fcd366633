"""Test the business rules of the core reports against hand-calculated examples."""

from dataclasses import replace
from datetime import date

import pytest

from ledgerloom import DEFAULTS, Books, Settings
from ledgerloom.extracts.companies import newest_companies
from ledgerloom.extracts.history import history_in_calendar_order
from ledgerloom.insights.accounts import (
    contract_renewals,
    derive_warning_report,
    dormant_accounts,
)
from ledgerloom.insights.spend import consumption_by_bill_type
from ledgerloom.plans import consumption, ledger
from ledgerloom.plans.companies import with_items
from ledgerloom.plans.publication import prepare_for_publication
from ledgerloom.settings import ENTITY_MONTH_KEY
from tests.odd_inputs import EDGE_CASE_TABLES
from tests.support import (
    at,
    multiset,
    bill,
    billing,
    history_line,
    collect_ordered,
    money,
    oid,
    organization,
    page,
    rows,
    society,
)


def test_credits_keep_stored_sign_and_null_amount_bills_are_counted(spark, inputs):
    bills = [
        bill(amount="100.10"),
        bill(amount="-30.20", kind="credit"),
        bill(amount=None),
        bill(kind="quote"),
    ]
    books = Books(spark, inputs(bills=[*bills, bill(when="2024-12-01", amount=None)]))
    assert rows(books.monthly_consumption, "month", "totalAmount", "count") == multiset(
        (11, money("69.90"), 3), (12, money(0), 1)
    )


def test_ledger_excludes_months_outside_fiscal_years(spark, inputs):
    data_dir = inputs(
        bills=[
            bill(when=ts) for ts in ("2024-09-30T23:59:59", "2024-10-01", "2025-10-01")
        ]
    )
    assert rows(Books(spark, data_dir).monthly_consumption, "range") == multiset(
        ("2024-2025",), (None,)
    )
    assert rows(
        Books(spark, data_dir).conformed_consumption, "range", "month_labels"
    ) == multiset(("2024-2025", "01-octobre"))
    unbounded = Books(spark, data_dir, replace(DEFAULTS, fiscal_years=None))
    assert rows(unbounded.conformed_consumption, "range") == multiset(
        ("2024-2025",), ("2025-2026",)
    )


def test_cutoff_and_bill_types_are_configurable(spark, inputs):
    data_dir = inputs(
        bills=[
            bill(when="2023-01-01", kind="quote"),
            bill(when="2022-12-31", kind="quote"),
            bill(),
        ]
    )
    books = Books(
        spark, data_dir, Settings(cutoff=date(2023, 1, 1), bill_types=("quote",))
    )
    assert rows(books.monthly_consumption, "year_month") == multiset(
        (date(2023, 1, 1),)
    )


def test_shared_billing_entity_uses_first_company_by_name(spark, inputs):
    billings = [billing(company=oid(1)), billing(company=oid(2).upper())]
    books = Books(
        spark,
        inputs(
            bills=[bill(amount=6)],
            billings=billings,
            societies=[society(1, "Beta"), society(2, "Alpha")],
        ),
    )
    assert rows(
        books.conformed_consumption, "societyName", "companyId", "totalAmount"
    ) == multiset(("Alpha", oid(2).upper(), money(12)))


def test_conformed_consumption_implementations_match(spark, inputs):
    books = Books(spark, inputs(**EDGE_CASE_TABLES))
    assert rows(books.conformed_consumption) == rows(
        consumption.conformed_consumption(books.monthly_consumption)
    )


@pytest.mark.parametrize(
    ("name_now", "key", "amounts"),
    [
        ("Acme", DEFAULTS.ledger_key, [30]),
        ("Renamed", DEFAULTS.ledger_key, [20, 30]),
        ("Renamed", ENTITY_MONTH_KEY, [30]),
    ],
)
def test_current_spend_is_upserted_into_history_by_ledger_key(
    spark, inputs, name_now, key, amounts
):
    history = [history_line(2, amount=20), history_line(1, amount=10)]
    data_dir = inputs(
        bills=[bill(amount=30)],
        societies=[society(name=name_now)],
        consumption_history=history,
    )
    merged_df = Books(spark, data_dir, Settings(ledger_key=key)).consumption_ledger
    assert rows(merged_df, "totalAmount") == multiset(
        *((money(amount),) for amount in amounts)
    )


def test_ledger_merge_is_idempotent_and_independent_of_partitioning(spark, samples):
    books = Books(spark, str(samples / "sf0.001"))
    expected = rows(books.consumption_ledger)
    current_df = books.conformed_consumption
    assert (
        rows(ledger.consumption_ledger(books.consumption_ledger, current_df))
        == expected
    )
    assert (
        rows(
            ledger.consumption_ledger(
                books.consumption_history.repartition(7), current_df.repartition(3)
            )
        )
        == expected
    )


def test_ledger_merge_aligns_history_by_name_and_preserves_extra_columns(spark, inputs):
    books = Books(
        spark,
        inputs(bills=[bill()], consumption_history=[history_line(1, "2022-01-01")]),
    )
    history_df = books.consumption_history.selectExpr(
        "'typed by hand' AS note", *reversed(books.consumption_history.columns)
    )
    merged_df = ledger.consumption_ledger(history_df, books.conformed_consumption)
    assert rows(merged_df, "year", "note") == multiset(
        (2022, "typed by hand"), (2024, None)
    )


def test_nested_values_are_flattened(spark, inputs):
    books = Books(spark, inputs(societies=EDGE_CASE_TABLES["societies"][:4]))
    assert ("Pro", money(10)) in rows(books.company_base, "pack_name", "pack_price")
    assert rows(books.negotiated_rates.drop("societyId")) == multiset(
        ("ACME", "01", "AF, LH", "ZZ: l1, AF: None", "True", ""),
        ("PLUS SIMPLE STRASSE PLUS SIMPLE", "", "", "", "False", ""),
        ("", "", "AF, AF", "", "", "F"),
    )


def test_excluded_names_are_configurable(spark, inputs):
    data_dir = inputs(societies=[society(1, "Acme"), society(2, "newrest")])
    assert rows(
        Books(spark, data_dir, Settings(excluded_names="^Ac")).negotiated_rates,
        "societyName",
    ) == multiset(("NEWREST",))


def test_rates_join_only_to_spend_with_current_company_name(spark, inputs):
    history = [
        history_line(1),
        history_line(2, "2024-01-01", societyName="acme"),
        history_line(3, societyName="Acme SA"),
    ]
    companies = [
        society(1, fullVoucher=True),
        society(2, "B", fullVoucher=False),
        society(3, "C"),
    ]
    data_dir = inputs(
        societies=companies,
        consumption_history=history,
        crm_pages=[page(1, [organization(oid(2), "b")])],
    )
    assert rows(
        Books(spark, data_dir).tariff_report,
        "societyName",
        "month",
        "full",
        "societyName_y",
        "company_status",
    ) == multiset(
        ("ACME", 11, "Plein Credit", None, "-"),
        ("ACME", 1, "Plein Credit", None, "-"),
        ("B", None, "False", "B", "ACTIF"),
        ("C", None, "-", None, "-"),
    )


def test_overview_keeps_three_name_columns_and_publication_drops_one(spark, inputs):
    data_dir = inputs(
        consumption_history=[history_line(1, societyName="Then")],
        crm_pages=[page(1, [organization(name="Crm")])],
    )
    overview = Books(spark, data_dir).account_overview
    assert rows(
        overview, "societyName", "societyName_y", "societyName_crm"
    ) == multiset(("Then", "Acme", "Crm"))
    published_df = prepare_for_publication(overview)
    assert "societyName_y" not in published_df.columns
    assert rows(published_df, "totalAmount", "sub_price", "count", "churn") == multiset(
        (money(5), None, "1", "")
    )


@pytest.mark.parametrize(
    ("match_null_ids", "names"), [(False, [None]), (True, ["x", "y"])]
)
def test_null_ids_match_only_when_enabled(spark, inputs, match_null_ids, names):
    pages = [page(1, [organization(None, "x"), organization(None, "y")])]
    data_dir = inputs(
        consumption_history=[history_line(1, companyId=None)], crm_pages=pages
    )
    overview = Books(
        spark, data_dir, Settings(match_null_ids=match_null_ids)
    ).account_overview
    assert rows(overview, "societyName_crm") == multiset(*((name,) for name in names))


def test_overview_can_be_filtered_by_status(spark, inputs):
    history = [history_line(1), history_line(2, companyId=oid(2))]
    data_dir = inputs(
        consumption_history=history, crm_pages=[page(1, [organization()])]
    )
    assert rows(
        Books(spark, data_dir, Settings(overview_status="ACTIF")).account_overview,
        "societyId",
    ) == multiset((oid(1),))


def test_names_are_normalized_only_for_embedded_billing_entities(spark, inputs):
    company = society(name="+Simple", status=1, billings=[{"status": "unactive"}])
    books = Books(
        spark, inputs(societies=[company], billings=[billing(status="unactive")])
    )
    assert rows(books.billing_entities, "societyName", "payment") == multiset(
        ("Plus Simple", "virement")
    )
    assert rows(books.inactive_entities, "name") == multiset(("+Simple",))


def test_with_items_adds_sorted_id_array(spark, inputs):
    items = [
        {"item_id": item_id, "society": {"_id": oid(1)}} for item_id in (10, 9, 100)
    ]
    books = Books(
        spark, inputs(societies=[society(1), society(2)], company_items=items)
    )
    assert dict(
        collect_ordered(
            with_items(books.societies, books.company_items), "_id", "items"
        )
    ) == {
        oid(1): [9, 10, 100],
        oid(2): [],
    }


def test_reports_have_expected_sort_order(spark, inputs, samples):
    months = collect_ordered(
        consumption_by_bill_type(spark, str(samples / "sf0.001")), "year", "month"
    )
    assert months == sorted(months)
    created_dates = {4: None, 3: "2020-01-01", 2: "2020-01-01", 1: "2019-01-01"}
    history = [
        history_line(1, "2024-02-01"),
        history_line(2, "2023-11-01"),
        history_line(3, "2024-01-01"),
    ]
    data_dir = inputs(
        societies=[society(n, createdAt=at(day)) for n, day in created_dates.items()],
        consumption_history=history,
    )
    assert collect_ordered(newest_companies(spark, data_dir), "societyId") == [
        (oid(n),) for n in (2, 3, 1, 4)
    ]
    assert collect_ordered(history_in_calendar_order(spark, data_dir), "row_ord") == [
        (2,),
        (3,),
        (1,),
    ]


def test_report_date_is_configurable(spark, inputs):
    data_dir = inputs(
        bills=[bill(when="2025-01-31T23:00")],
        crm_pages=[page(1, [organization(cf_fin_contrat="2025-10-30")])],
    )
    april = Settings(report_date=date(2025, 4, 30))
    may = Settings(report_date=date(2025, 5, 1))
    assert (
        rows(dormant_accounts(spark, data_dir, april))
        == rows(contract_renewals(spark, data_dir, april))
        == multiset()
    )
    assert rows(dormant_accounts(spark, data_dir, may), "idle_days") == multiset((90,))
    assert rows(contract_renewals(spark, data_dir, may), "days_left") == multiset(
        (182,)
    )


def test_warning_report_lists_all_applicable_reasons(spark, inputs):
    spend = {1: (100, 0), 2: (100, 50), 3: (100, 51)}
    history = [
        history_line(
            10 * n + year_offset,
            f"{2024 + year_offset}-01-01",
            amounts[year_offset],
            companyId=oid(n),
        )
        for n, amounts in spend.items()
        for year_offset in (0, 1)
    ]
    accounts = [organization(oid(1), cf_fin_contrat="2025-12-31"), organization(oid(3))]
    companies = [society(n, sub_price=money(9)) for n in spend]
    data_dir = inputs(
        societies=companies, consumption_history=history, crm_pages=[page(1, accounts)]
    )
    assert rows(
        derive_warning_report(spark, data_dir), "societyId", "2024-2025", "warnings"
    ) == multiset(
        (oid(1), money(0), "spend_stopped, unused_subscription, contract_ended"),
        (oid(2), money(50), "spend_dropped, no_account_manager"),
    )


@pytest.mark.parametrize(
    "wrong",
    [
        {"fiscal_years": (2025, 2024)},
        {"ledger_key": ("raison",)},
        {"crm_field_keys": {}},
        {"publish_format": "xls"},
    ],
)
def test_invalid_settings_raise_value_error(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        Settings(**wrong)
