"""Explicit schemas for all inputs.

A *society* is a client company, a *billing* one of the legal entities invoiced for it, *raison* the
entity's legal name and *range* an October-September fiscal year. All fields are nullable.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)

# Status values for an active company and a deactivated billing entity ("unactive" is the source's spelling).
LIVE_COMPANY = 0
INACTIVE_ENTITY = "unactive"


def record(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def text_struct(*names: str) -> StructType:
    """Build a struct of string fields."""
    return record(**dict.fromkeys(names, TEXT))


_PRICE = record(amount=MONEY)
_ADDRESS = record(label=TEXT)

BILLS = record(
    _id=TEXT, billingId=TEXT, type=TEXT, createdAt=TimestampType(), price=_PRICE
)

BILLINGS = record(
    _id=TEXT, id=TEXT, raison=TEXT, companyId=TEXT, status=TEXT, address=_ADDRESS
)

SOCIETIES = record(
    _id=TEXT,
    id=TEXT,
    name=TEXT,
    status=IntegerType(),
    sub_price=MONEY,
    fceCode=TEXT,
    createdAt=TimestampType(),
    salesName=TEXT,
    fullVoucher=BooleanType(),
    corporateCodes=MapType(TEXT, TEXT),
    settings=record(
        subscriptions=ArrayType(record(name=TEXT, price=_PRICE)),
        flight=record(
            bluebizz=TEXT, sabre=ArrayType(text_struct("vendor", "type", "value"))
        ),
        config=record(ssoConnect=BooleanType()),
        hotel=record(SAB=TEXT),
        amex=record(cardHolderName=TEXT),
    ),
    billings=ArrayType(
        record(
            _id=TEXT,
            raison=TEXT,
            address=_ADDRESS,
            service=TEXT,
            mandatId=TEXT,
            status=TEXT,
        )
    ),
)

COMPANY_ITEMS = record(item_id=LongType(), society=record(_id=TEXT))

COLLECTIONS = {
    "bills": BILLS,
    "billings": BILLINGS,
    "societies": SOCIETIES,
    "company_items": COMPANY_ITEMS,
}

SPEND_LINE = record(
    raison=TEXT,
    year_month=DateType(),
    month=IntegerType(),
    year=IntegerType(),
    billingId=TEXT,
    range=TEXT,
    societyName=TEXT,
    companyId=TEXT,
    totalAmount=MONEY,
    count=LongType(),
    month_labels=TEXT,
)

CONSUMPTION_HISTORY = StructType([StructField("row_ord", LongType()), *SPEND_LINE])

CRM_PAGES = record(page_id=LongType(), fetched_at=TimestampType(), body=TEXT)

EXPORT_LINES = record(line_id=LongType(), landed_at=TimestampType(), line=TEXT)

CSV_RECORDS = record(
    line_id=LongType(), report=TEXT, header_line=TEXT, record_line=TEXT
)

WARNING_REPORT = text_struct(
    "societyName",
    "societyId",
    "account",
    "sub_price",
    "2022-2023",
    "2023-2024",
    "2024-2025",
)

INACTIVE_LIST = text_struct("_id", "name", "raison", "address", "status")

LEGACY_RATES = text_struct(
    "societyId", "societyName", "hotel", "flights", "corporateCodes"
)
