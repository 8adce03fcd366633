"""Check audits and analyses against hand-calculated results, and reconcile totals across reports.

The synthetic inputs produce the following ledger, totalling 64.00:

    company  name      entity  month       amount  bills
    Acme     Acme      B1      2023-11          8      1    history line 2, which replaces line 1
    Acme     Acme      B1      2024-11         10      1    recomputed, replaces history line 3
    Acme     Acme      B1      2024-12         15      2    recomputed
    Acme     Acme Ltd  B1      2024-12         11      1    history line 4, under a former name
    Bolt     Bolt      B2      2024-11          8      2    one bill of 4, joined to a duplicated entity
    Core     Acme      B3      2023-12         12      1    history line 5
    none     Acme      B9      2022-01-15    null      1    history line 6
"""

from datetime import date

import pytest

from ledgerloom import Books
from ledgerloom.catalog import discover_jobs
from ledgerloom.insights.groups import find_groups
from tests.support import (
    at,
    multiset,
    bill,
    bill_document,
    billing,
    feed_line,
    history_line,
    money,
    oid,
    organization,
    page,
    rows,
    society,
    write_inputs,
)

JOBS = discover_jobs()
ACME, BOLT, CORE, DORMANT, STRANGER = map(oid, (1, 2, 3, 4, 9))
NOVEMBER = date(2024, 11, 1)
DECEMBER = date(2024, 12, 1)
LAST_YEAR, THIS_YEAR = "2023-2024", "2024-2025"


def company_settings(pack_price, airline_codes, **overrides):
    codes = [
        dict(zip(("vendor", "type", "value"), code, strict=True))
        for code in airline_codes
    ]
    subscription = {"name": "Pro", "price": {"amount": money(pack_price)}}
    return {"subscriptions": [subscription], "flight": {"sabre": codes}, **overrides}


def contract(signature_date, golive_date):
    return {
        "cf_awarde": "2023-10-01",
        "cf_signature": signature_date,
        "cf_golive": golive_date,
    }


ACME_CODES = [("AF", "FareCode", "F1"), ("AF", "Other", "O1"), ("LH", "FareCode", None)]
ACME_ACCOUNT = organization(**contract("2023-10-11", "2023-11-10"))
TABLES = {
    "societies": [
        society(
            salesName="Sam",
            sub_price=money(10),
            fullVoucher=True,
            corporateCodes=[("AF", "A1")],
            settings=company_settings(
                5, ACME_CODES, config={"ssoConnect": True}, hotel={"SAB": "H1"}
            ),
            billings=[
                {
                    "_id": "e1",
                    "raison": "Acme SA",
                    "mandatId": "M1",
                    "status": "active",
                },
                {"_id": "e9"},
            ],
        ),
        society(
            2,
            "Bolt",
            salesName="Sam",
            settings=company_settings(
                7, [("AF", "Other", "O2")], amex={"cardHolderName": "Lee"}
            ),
            billings=[
                {
                    "_id": "e2",
                    "raison": "Bolt SA",
                    "mandatId": "M1",
                    "status": "unactive",
                }
            ],
        ),
        society(3, None, status=1),
        society(4, "Dormant"),
    ],
    "billings": [
        billing(_id="e1"),
        billing("B2", BOLT, "Bolt SA", _id="e2"),
        billing("B2", BOLT, "Bolt SA", _id="e3"),
        billing("B3", CORE, "Core SA", _id="e4"),
        billing("B4", "xyz", _id="e5"),
        billing("B5", ACME.upper(), _id="e6"),
    ],
    "bills": [
        bill(_id=oid(101)),
        bill("B1", "2024-12-05", 20, _id=oid(102)),
        bill("B1", "2024-12-05", -5, "credit", _id=oid(103)),
        bill("B2", "2024-11-07", 4, _id=oid(104)),
        bill("B3", "2024-11-08", 3),
        bill("B4", "2024-11-09", 2),
        bill(None, "2024-11-10", 1),
        bill(None, "2024-12-10", None),
        bill(amount=100, kind="quote"),
        bill(when=None, amount=50),
        bill(when="2024-09-30", amount=40),
        bill(when="2025-10-01", amount=30),
    ],
    "consumption_history": [
        history_line(1, "2023-11-01", 6),
        history_line(2, "2023-11-01", 8),
        history_line(3, "2024-11-01", 9),
        history_line(4, "2024-12-01", 11, societyName="Acme Ltd"),
        history_line(
            5,
            "2023-12-01",
            12,
            billingId="B3",
            companyId=CORE,
            year=1,
            month_labels=None,
        ),
        history_line(
            6, "2022-01-15", None, billingId="B9", companyId=None, range="odd"
        ),
    ],
    "crm_pages": [
        page(
            1,
            [
                ACME_ACCOUNT,
                organization(
                    BOLT, status="747", **contract("2023-10-04", "2023-11-01")
                ),
            ],
        ),
        page(
            2, [ACME_ACCOUNT, organization(CORE), organization(STRANGER, manager="Kim")]
        ),
    ],
    "company_items": [
        {"item_id": item_id, "society": {"_id": ACME}}
        for item_id in (65_536, 10, 9, -1)
    ],
    "bill_export": [
        feed_line(1, bill_document(101, when="2025-01-05")),
        feed_line(2, bill_document(104, "B2", kind="cancelled")),
    ],
}

ENTITY_YEARS = [
    (LAST_YEAR, ACME, "B1", 8, 1, 1),
    (LAST_YEAR, CORE, "B3", 12, 1, 1),
    (THIS_YEAR, ACME, "B1", 36, 4, 1),
    (THIS_YEAR, BOLT, "B2", 8, 2, 1),
    ("odd", None, "B9", 0, 1, 1),
]

# Maps each job to the subset of columns to compare, followed by all expected rows.
EXPECTED = {
    "ledger_change_feed": (
        "billingId year_month change old_amount old_count new_amount new_count",
        ("B1", NOVEMBER, "update", 10, 1, 9, 1),
        ("B1", date(2025, 1, 1), "insert", None, None, 10, 1),
        ("B2", NOVEMBER, "delete", 8, 2, None, None),
    ),
    "spend_reconciliation": (
        "year_month outcome bill_count total_amount reported_amount",
        (NOVEMBER, "reported", 2, 14, 18),
        (DECEMBER, "reported", 2, 15, 15),
        (NOVEMBER, "no_name", 1, 3, 0),
        (NOVEMBER, "no_company", 1, 2, 0),
        (NOVEMBER, "no_entity", 1, 1, 0),
        (DECEMBER, "no_entity", 1, 0, 0),
        (NOVEMBER, "other_type", 1, 100, 0),
        (None, "undated", 1, 50, 0),
        (date(2024, 9, 1), "before_cutoff", 1, 40, 0),
        (date(2025, 10, 1), "no_fiscal_year", 1, 30, 0),
    ),
    "unattributed_spend": (
        "billingId outcome bill_count total_amount first_at last_at",
        ("B3", "no_name", 1, 3, at("2024-11-08"), at("2024-11-08")),
        ("B4", "no_company", 1, 2, at("2024-11-09"), at("2024-11-09")),
        (None, "no_entity", 2, 1, at("2024-11-10"), at("2024-12-10")),
    ),
    "history_validation": (
        "row_ord problem",
        *((5, problem) for problem in ("wrong_month", "wrong_label")),
        *(
            (6, problem)
            for problem in (
                "missing_key",
                "missing_measure",
                "not_month_start",
                "wrong_range",
            )
        ),
    ),
    "ledger_restatements": (
        "row_ord replaced_by old_amount new_amount difference",
        (1, "history", 6, 8, 2),
        (3, "current", 9, 10, 1),
    ),
    "ledger_double_counts": (
        "billingId year_month row_count name_count company_count total_amount excess_amount",
        ("B1", DECEMBER, 2, 2, 1, 26, 11),
    ),
    "overview_fanout_audit": (
        "societyId ledger_rows crm_rows joined_rows ledger_amount excess_amount",
        (ACME, 4, 2, 8, 44, 44),
    ),
    "tariff_missed_spend": (
        "societyId ledger_name rate_name row_count total_amount first_month last_month",
        (ACME, "Acme Ltd", "ACME", 1, 11, DECEMBER, DECEMBER),
    ),
    "company_id_validation": (
        "source company_id problem row_count",
        ("billings", "xyz", "malformed", 1),
        ("billings", ACME.upper(), "upper_case", 1),
        ("history", None, "missing", 1),
        ("crm", STRANGER, "unknown", 1),
    ),
    "entity_source_mismatches": (
        "societyId entity_id problem",
        (ACME, "e9", "only_embedded"),
        (BOLT, "e2", "status"),
        *(
            (*entity, "only_collection")
            for entity in ((BOLT, "e3"), (CORE, "e4"), ("xyz", "e5"), (ACME, "e6"))
        ),
    ),
    "crm_coverage": (
        "societyId status company_status finding",
        (ACME, 0, "ACTIF", "ok"),
        (BOLT, 0, "INACTIF", "live_but_inactive"),
        (CORE, 1, "ACTIF", "closed_but_active"),
        (DORMANT, 0, None, "no_account"),
        (STRANGER, None, "ACTIF", "no_company"),
    ),
    "fiscal_month_comparison": (
        "companyId amount prior_amount ytd_amount prior_ytd_amount ytd_growth",
        *((company, 0, 0, 0, 0, None) for company in (ACME, BOLT, CORE, CORE)),
        *(
            (ACME, 10, 8, 10, 8, 0.25),
            (ACME, 26, 0, 36, 8, 3.5),
            *[(ACME, 0, 0, 36, 8, 3.5)] * 9,
        ),
        *((BOLT, 8, 0, 8, 0, None), *[(BOLT, 0, 0, 8, 0, None)] * 10),
        *((CORE, 0, 12, 0, 12, -1), *[(CORE, 0, 0, 0, 12, -1)] * 9),
    ),
    "spend_subtotals": (
        "level range companyId billingId total_amount bill_count entity_count",
        ("total", None, None, None, 64, 9, 4),
        ("range", LAST_YEAR, None, None, 20, 2, 2),
        ("range", THIS_YEAR, None, None, 44, 6, 2),
        ("range", "odd", None, None, 0, 1, 1),
        *(
            ("company", year, company, None, *totals)
            for year, company, _, *totals in ENTITY_YEARS
        ),
        *(("entity", *row) for row in ENTITY_YEARS),
    ),
    "spend_by_payment_method": (
        "year_month payment total_amount bill_count entity_count",
        (date(2023, 11, 1), "mandat", 8, 1, 1),
        (NOVEMBER, "mandat", 10, 1, 1),
        (DECEMBER, "mandat", 26, 3, 1),
        (NOVEMBER, "carte logée", 8, 2, 1),
        (date(2023, 12, 1), "unknown", 12, 1, 1),
        (date(2022, 1, 15), "unknown", 0, 1, 1),
    ),
    "account_manager_summary": (
        "account company_status company_count prior_amount current_amount won_amount lost_amount grown_amount",
        ("Mo", "ACTIF", 2, 20, 36, 0, -12, 28),
        ("Mo", "INACTIF", 1, 0, 8, 8, 0, 0),
        ("Kim", "ACTIF", 1, 0, 0, 0, 0, 0),
    ),
    "golive_cohorts": (
        "cohort_month months_since cohort_size billed_companies total_amount retention",
        (date(2023, 11, 1), 0, 2, 1, 8, 0.5),
        (date(2023, 11, 1), 12, 2, 2, 18, 1),
        (date(2023, 11, 1), 13, 2, 1, 26, 0.5),
    ),
    "onboarding_delays": (
        "account stage company_count mean_days median_days max_days",
        ("Mo", "to_signature", 2, 6.5, 6.5, 10),
        ("Mo", "to_golive", 2, 29, 29, 30),
    ),
    "subscription_summary": (
        "salesName pack_name company_count sub_price_total pack_price_total sso_companies full_credit_companies",
        ("Sam", "Pro", 2, 10, 12, 1, 1),
        (None, None, 1, 0, 0, 0, 0),
    ),
    "negotiated_code_list": (
        "societyId kind place vendor code_type code",
        *(
            (ACME, "flight", position, *code)
            for position, code in enumerate(ACME_CODES, start=1)
        ),
        (ACME, "corporate", 1, "AF", None, "A1"),
        (ACME, "hotel", 1, None, None, "H1"),
        (BOLT, "flight", 1, "AF", "Other", "O2"),
    ),
    "airline_coverage": (
        "vendor company_count fare_code_companies total_amount",
        ("AF", 2, 1, 44),
        ("LH", 1, 0, 36),
    ),
    "group_spend": (
        "group_id range group_size bill_count total_amount",
        (ACME, LAST_YEAR, 2, 1, 40),
        (ACME, THIS_YEAR, 2, 4, 29),
        (ACME, "2025-2026", 2, 1, 30),
        (CORE, THIS_YEAR, 1, 1, 3),
    ),
    "entity_statements": (
        "_id line_no month_to_date year_to_date",
        (oid(101), 1, 10, 10),
        (oid(102), 2, 20, 30),
        (oid(103), 3, 15, 25),
        (oid(104), 1, 4, 4),
    ),
    "company_item_pages": (
        "societyId page item_count item_ids",
        (ACME, -1, 1, "-1"),
        (ACME, 0, 2, "9,10"),
        (ACME, 1, 1, "65536"),
    ),
}

# Reconciliation invariants: each expression is summed over its job's output, and the sums net to zero for any input.
IDENTITIES = [
    {
        "spend_reconciliation": "reported_amount",
        "conformed_consumption": "-totalAmount",
    },
    {
        "spend_reconciliation": "if(outcome = 'reported', total_amount, 0)",
        "entity_statements": "-amount",
    },
    {
        "spend_reconciliation": "if(outcome IN ('no_entity', 'no_company', 'no_name'), bill_count, 0)",
        "unattributed_spend": "-bill_count",
    },
    {
        "ledger_restatements": "1",
        "consumption_ledger": "1",
        "history_and_current_lines": "-1",
    },
    {
        "overview_fanout_audit": "nvl2(societyId, excess_amount, 0)",
        "consumption_ledger": "totalAmount",
        "account_overview": "-totalAmount",
    },
    {"spend_subtotals": "total_amount", "consumption_ledger": "-4 * totalAmount"},
    {"spend_by_payment_method": "total_amount", "consumption_ledger": "-totalAmount"},
    {"subscription_summary": "company_count", "company_base": "-1"},
    {"company_item_pages": "item_count", "company_items_lookup": "-item_count"},
]


@pytest.fixture(scope="module")
def example(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("example"), **TABLES)


@pytest.mark.parametrize("job", EXPECTED)
def test_job_output_matches_hand_calculated_results(spark, example, job):
    columns, *expected = EXPECTED[job]
    assert rows(JOBS[job](spark, example), *columns.split()) == multiset(*expected)


@pytest.mark.parametrize("terms", IDENTITIES, ids="+".join)
def test_totals_reconcile_across_reports(spark, samples, terms):
    input_dir = str(samples / "sf0.001")
    totals = [
        JOBS[job](spark, input_dir).selectExpr(f"sum({term})").first()[0]
        for job, term in terms.items()
    ]
    assert all(totals)
    assert sum(totals) == 0


def test_find_groups_merges_long_company_chains_over_multiple_iterations(spark, inputs):
    entities = [
        billing(f"B{edge}", oid(edge + offset))
        for edge in range(29)
        for offset in (0, 1)
        if edge != 19
    ]
    books = Books(
        spark,
        inputs(societies=[society(number) for number in range(31)], billings=entities),
    )
    groups_df = find_groups(books.billings, books.societies, edges_per_task=5)
    assert rows(groups_df, "group_id", "group_size") == multiset(
        *[(oid(0), 20)] * 20, *[(oid(20), 10)] * 10, (oid(30), 1)
    )
