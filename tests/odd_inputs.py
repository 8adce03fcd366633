"""A small input dataset in which nearly every row is an edge case. The malformed text is synthetic."""

from datetime import date

from tests.support import (
    at,
    bill,
    bill_document,
    billing,
    csv_records,
    feed_line,
    history_line,
    money,
    oid,
    organization,
    page,
    society,
    society_document,
)

_ADDRESS = {"label": ' 1 rue "A"; bât. B,\nBP\\7 '}


def _entity(id_number, raison="Acme SA", mandate=None, status="active"):
    entity_id = oid(id_number) if id_number else None
    return {
        "_id": entity_id,
        "raison": raison,
        "address": _ADDRESS,
        "mandatId": mandate,
        "status": status,
    }


def _code(vendor, code_type, value):
    return {"vendor": vendor, "type": code_type, "value": value}


SOCIETIES = [
    society(
        1,
        "Acme",
        sub_price=money("49.90"),
        fceCode="007",
        createdAt=at("2020-03-29T02:30:00.999999"),
        salesName="NA",
        fullVoucher=True,
        corporateCodes=[("ZZ", "l'1"), ("AF", None)],
        settings={
            "subscriptions": [
                None,
                {"price": {"amount": money(10)}},
                {"name": "Pro", "price": {"amount": money(99)}},
            ],
            "flight": {
                "sabre": [
                    _code("AF", "Tour", "T"),
                    None,
                    _code(None, "FareCode", None),
                    _code("L'H", "FareCode", "G"),
                ]
            },
            "config": {"ssoConnect": False},
            "hotel": {"SAB": "01"},
        },
        billings=[
            _entity(101, mandate="M1"),
            _entity(101, raison="Again"),
            None,
            _entity(0, mandate=""),
            _entity(999),
        ],
    ),
    society(
        2,
        "+Simple Straße +Simple",
        fullVoucher=False,
        corporateCodes=[],
        billings=[_entity(102, mandate="M1")],
    ),
    society(
        3,
        "x NewREST y",
        settings={"amex": {"cardHolderName": ""}, "subscriptions": []},
        billings=[_entity(103)],
    ),
    society(
        4,
        None,
        id=oid(1),
        billings=[],
        settings={"flight": {"sabre": [_code("AF", "FareCode", "F")] * 2}},
    ),
    society(5, "", id=None, billings=[_entity(105, mandate="B1")]),
    society(6, "Gone Ltd", status=1, createdAt=at("1969-12-31T23:59:59.9995")),
    society(7, " Łązör ゾルヴァ ", status=None),
    society(8, "Gone-LTD!"),
]

BILLINGS = [
    billing("B1", oid(1), _id=oid(101), address=_ADDRESS),
    billing("B1", oid(1)),
    billing("B2", oid(2).upper(), "Shared", _id=oid(102)),
    billing("B2", oid(5), "Shared"),
    billing("B2", oid(3), "Other", None, _id=oid(103)),
    billing("007", oid(2), "NA", "unactive"),
    billing("B4", oid(4), status="unactive"),
    billing("B5", oid(1), None),
    billing("B6", oid(1), ""),
    billing("B7", oid(6) + "\n", status="unactive"),
    billing("B7", None),
    billing("B8", oid(77)),
    billing("", oid(6)),
    billing("", oid(7)),
    billing(None, oid(1), status="unactive"),
]

BILLS = [
    *(
        bill(billing_id)
        for billing_id in (
            "B1",
            "B2",
            "007",
            "7",
            "B4",
            "B5",
            "B6",
            "B7",
            "B8",
            "",
            None,
            "b1",
        )
    ),
    *(
        bill("B1", f"{year}-{boundary}", 3)
        for year in (2024, 2025)
        for boundary in ("09-30T23:59:59.999", "10-01")
    ),
    *(
        bill("B1", "2025-01-10", -4, bill_type)
        for bill_type in ("credit", "unitary", "quote", "Receipt", "credit ", None)
    ),
    *(bill("007", "2023-02-01", 5 + i % 3) for i in range(23)),
    bill("007", None, "9999999999999999.99"),
    bill("B2", "2024-12-01", None),
    bill("B2", "2026-10-01"),
    bill("B2", "2024-01-01", 0) | {"price": None},
    bill("B1", "2024-12-31T23:00:00", 8, _id="67748580" + "0" * 16),
    bill("B1", "2025-03-01", 6, _id=oid(500)),
    bill("B1", "2025-04-01", 6, _id=oid(501)),
    bill(_id="not-an-id"),
]

HISTORY = [
    history_line(1),
    history_line(2, amount=6),
    history_line(3, societyName="Acme Old"),
    history_line(4, "2023-11-01", None),
    history_line(5, "2023-11-01", 9, societyName="ACME", count=None),
    history_line(6, "2023-12-15", year=None, month_labels="?"),
    history_line(7, companyId=None, societyName=None),
    history_line(8, companyId=None, societyName=None, totalAmount=None),
    history_line(9, year_month=None, range=None, raison=None, billingId=None),
    history_line(
        10,
        "2024-02-01",
        70,
        companyId=oid(2),
        societyName="plus simple strasse plus simple",
    ),
    history_line(11, "2022-02-01", -3, companyId=oid(1).upper(), range="2030-2031"),
    history_line(12, "2025-04-01", 2),
    history_line(13, "2025-10-01", 1),
    history_line(-1, year_month=date(2024, 11, 1)) | {"month": 13},
]

_DATES = {
    "cf_awarde": "2023-01-10",
    "cf_signature": "2023-01-05",
    "cf_golive": "2023-03-15 09:30:00",
}
_FIRST_PAGE = [
    organization(oid(1), cf_fin_contrat="2025-12-31", cf_churn=None, **_DATES),
    organization(
        oid(2),
        "straße",
        "751",
        None,
        cf_golive="à définir plus tard",
        cf_signature="2023-02-30",
    ),
    None,
    7,
    organization(None, "gone ltd", 749),
    organization("", "Acme!", "999"),
    organization(oid(6), None, "755") | {"cf_account": None},
    organization(oid(1).upper(), "ab", ""),
    {},
]

PAGES = [
    page(1, _FIRST_PAGE, minute=5),
    page(2, _FIRST_PAGE, minute=5),
    page(3, [organization(oid(1), "Older", "747")], minute=1),
    page(4, '{"success": true, "data": [{"name": "cut'),
    page(5, None),
    page(6, None),
    page(7, '{"data": null}'),
    page(8, []),
    page(9, '[{"data": []}]'),
    page(10, '{"data": [{"name": "Trailing"}]} junk'),
]

BILL_FEED = [
    feed_line(1, bill_document(500, "B2", "2025-02-01", 1.005), minute=9),
    feed_line(2, bill_document(500, "B1", "2025-05-01"), minute=3),
    feed_line(3, bill_document(501, kind="cancelled")),
    feed_line(4, bill_document(502, amount={"$numberDecimal": "-2.345"})),
    feed_line(5, bill_document(502, None, amount="12.50")),
    feed_line(
        6,
        bill_document(503)
        | {"createdAt": {"$date": {"$numberLong": "1735689600000"}}, "tags": [1]},
    ),
    feed_line(
        7,
        bill_document(504)
        | {"createdAt": "01/02/2025", "_id": {"$oid": oid(504).upper()}},
    ),
    feed_line(8, {"_id": oid(505), "paid": True}),
    feed_line(9, '{"_id": {"$oid": "abc'),
    feed_line(10, None),
    feed_line(11, "{}"),
]

SOCIETY_FEED = [
    feed_line(
        1,
        society_document(
            1, name="Acme 2", status=0, corporateCodes={"B": "1", "A": None}
        ),
        minute=1,
    ),
    feed_line(
        2,
        society_document(1, name="Acme", status=0, billings=[{}, None], sub_price=1.5),
        minute=1,
    ),
    feed_line(3, society_document(2, name="+Simple Straße +Simple"), minute=2),
    feed_line(
        4,
        society_document(
            6, status=0, fullVoucher="yes", settings={"flight": {"sabre": []}}
        ),
        minute=3,
    ),
    feed_line(
        5,
        society_document(
            9, status=0, settings={"subscriptions": [{}, {"name": "Pro"}]}
        ),
        minute=4,
    ),
    feed_line(6, society_document(9, status="0"), minute=0),
    feed_line(7, "export interrupted"),
]

CSV_RECORDS = [
    *csv_records(
        "history",
        "count;raison;year_month;totalAmount;raison;note",
        ' 3 ;" a;""b""\n\\";2021-02-01; 1e2 ;second;x',
        '3.0;"NA";2021-02-30;1,5;;',
        "1;too few",
        '1;stray"quote;;;;',
        None,
    ),
    *csv_records(
        "warning",
        "societyId,status_x,sub_price,2023-2024",
        "007,0,nan,12.345",
        "None,,1 €,-.5",
    ),
    *csv_records(
        "entities_unactive", "_id,name,raison,name", '1,,"a,b",second', '2,"open,x,y'
    ),
    *csv_records(
        "rates",
        "societyId,flights,corporateCodes",
        "01,\"['A', ['B']]\",{'A': 'l'1'}",
        "02,[],nan",
    ),
]

ITEMS = [
    *(
        {"item_id": item_id, "society": {"_id": oid(1)}}
        for item_id in (10, 9, -3, 2**40, 2**21)
    ),
    {"item_id": 1, "society": None},
    {"item_id": 2, "society": {"_id": None}},
    {"item_id": 3, "society": {"_id": oid(6)}},
]

EDGE_CASE_TABLES = {
    "bills": BILLS,
    "billings": BILLINGS,
    "societies": SOCIETIES,
    "company_items": ITEMS,
    "consumption_history": HISTORY,
    "crm_pages": PAGES,
    "bill_export": BILL_FEED,
    "society_export": SOCIETY_FEED,
    "csv_records": CSV_RECORDS,
}
