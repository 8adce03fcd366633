"""Test data builders and result comparison helpers. All ids, names and amounts are synthetic."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from itertools import count
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom import schemas
from ledgerloom.functions.dates import FISCAL_MONTH_LABELS

TABLES = {
    "bills": schemas.BILLS,
    "billings": schemas.BILLINGS,
    "societies": schemas.SOCIETIES,
    "company_items": schemas.COMPANY_ITEMS,
    "consumption_history": schemas.CONSUMPTION_HISTORY,
    "crm_pages": schemas.CRM_PAGES,
    "bill_export": schemas.EXPORT_LINES,
    "society_export": schemas.EXPORT_LINES,
    "csv_records": schemas.CSV_RECORDS,
}

Record = dict[str, Any]

_serial = count(1_000)


def oid(number: int) -> str:
    return f"abc{number:021d}"


def at(text: str | None) -> datetime | None:
    """Parse an ISO date or timestamp into a UTC datetime, assuming UTC if no offset is given."""
    if text is None:
        return None
    parsed = datetime.fromisoformat(text)
    return (
        parsed.astimezone(timezone.utc)
        if parsed.tzinfo
        else parsed.replace(tzinfo=timezone.utc)
    )


def money(value: object) -> Decimal | None:
    return None if value is None else Decimal(str(value))


def bill(
    billing_id="B1", when="2024-11-05", amount=10, kind="receipt", _id=None
) -> Record:
    bill_id = _id or oid(next(_serial))
    return {
        "_id": bill_id,
        "billingId": billing_id,
        "type": kind,
        "createdAt": at(when),
        "price": {"amount": money(amount)},
    }


def billing(
    billing_id="B1", company=oid(1), raison="Acme SA", status="active", **fields
) -> Record:
    return {
        "_id": oid(next(_serial)),
        "id": billing_id,
        "raison": raison,
        "companyId": company,
        "status": status,
        **fields,
    }


def society(number=1, name="Acme", status=0, **fields) -> Record:
    return {
        "_id": oid(number),
        "id": oid(number),
        "name": name,
        "status": status,
        **fields,
    }


def history_line(row_ord, month="2024-11-01", amount=5, **fields) -> Record:
    month_date = date.fromisoformat(month)
    fiscal_year = month_date.year - (month_date.month < 10)
    return {
        "row_ord": row_ord,
        "raison": "Acme SA",
        "year_month": month_date,
        "month": month_date.month,
        "year": month_date.year,
        "billingId": "B1",
        "range": f"{fiscal_year}-{fiscal_year + 1}",
        "societyName": "Acme",
        "companyId": oid(1),
        "totalAmount": money(amount),
        "count": 1,
        "month_labels": FISCAL_MONTH_LABELS[(month_date.month - 10) % 12],
        **fields,
    }


def organization(
    company=oid(1), name="Acme", status="763", manager="Mo", **fields
) -> Record:
    return {
        "name": name,
        "cf_society_id": company,
        "cf_status": status,
        "cf_account": {"name": manager},
        **fields,
    }


def landing_time(minute: int) -> datetime:
    return at("2026-01-01") + timedelta(minutes=minute)


def page(page_id: int, content: list | str | None, minute: int = 0) -> Record:
    """Build a CRM page from a list of organizations or a raw response body."""
    body = (
        json.dumps({"success": True, "data": content})
        if isinstance(content, list)
        else content
    )
    return {"page_id": page_id, "fetched_at": landing_time(minute), "body": body}


def feed_line(line_id: int, content: Record | str | None, minute: int = 0) -> Record:
    """Build an export line from a document or raw text."""
    line = json.dumps(content) if isinstance(content, dict) else content
    return {"line_id": line_id, "landed_at": landing_time(minute), "line": line}


def bill_document(
    number: int, billing_id="B1", when="2024-11-05", amount=10, kind="receipt"
) -> Record:
    created_at = {"$date": at(when).isoformat()}
    return {
        "_id": {"$oid": oid(number)},
        "billingId": billing_id,
        "type": kind,
        "createdAt": created_at,
        "price": {"amount": amount},
    }


def society_document(number: int, **fields) -> Record:
    return {"_id": {"$oid": oid(number)}, **fields}


def csv_records(report: str, header: str, *records: str | None) -> list[Record]:
    return [
        {
            "line_id": next(_serial),
            "report": report,
            "header_line": header,
            "record_line": line,
        }
        for line in records
    ]


def write_table(path: Path, table_name: str, records: Iterable[Record]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(records), to_arrow_schema(TABLES[table_name])), path
    )


def write_inputs(input_dir: Path, **tables: Iterable[Record]) -> str:
    """Write all input tables as Parquet and return the directory. Tables not given are written empty."""
    assert set(tables) <= set(TABLES)
    for table_name in TABLES:
        write_table(
            input_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(input_dir)


def make_df(spark: SparkSession, ddl: str, records: Iterable[tuple]) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    row_dicts = [dict(zip(schema.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


def collect_ordered(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(
        zip(
            *(table[name].to_pylist() for name in columns or table.column_names),
            strict=True,
        )
    )


def rows(result: DataFrame | pa.Table, *columns: str) -> Counter:
    """Collect a result as a multiset of tuples, rounding floats to nine decimal places."""
    return Counter(
        tuple(round(v, 9) if isinstance(v, float) else v for v in row)
        for row in collect_ordered(result, *columns)
    )


def multiset(*records: tuple) -> Counter:
    return Counter(records)


def evaluate(
    spark: SparkSession, kind: str, values: Iterable, expression: Column
) -> list:
    """Evaluate an expression on column `v` for each input value."""
    input_df = make_df(spark, f"v {kind}", [(value,) for value in values])
    return [
        value
        for (value,) in collect_ordered(input_df.select(expression.alias("result")))
    ]


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in TABLES:
            connection.sql(
                f"CREATE VIEW {table_name} AS SELECT * FROM read_parquet('{data_dir}/{table_name}.parquet')"
            )
        return connection.sql(statement).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    def get_column_types(table: pa.Table) -> list[tuple[str, str]]:
        return [
            (field.name, str(field.type).partition("[")[0]) for field in table.schema
        ]

    assert get_column_types(actual) == get_column_types(expected)
    assert rows(actual) == rows(expected)


def data_files(directory: Path) -> set[str]:
    """Return the part files under a directory. Spark never reuses file names, so equal sets mean no rewrites."""
    return {str(path.relative_to(directory)) for path in directory.rglob("part-*")}


def stored_reports(spark: SparkSession, out_dir: Path) -> dict[str, Counter]:
    """Return the rows of every stored and published table in an output directory, keyed by relative path."""
    table_dirs = [*out_dir.glob("tables/*"), *out_dir.glob("published/*/*")]
    return {
        str(path.relative_to(out_dir)): rows(spark.read.parquet(str(path)))
        for path in table_dirs
    }
