"""Tests for parsing JSON documents, CRM pages and CSV records. All malformed input is synthetic."""

import csv
import io
import json
import random
from dataclasses import replace
from datetime import date
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from ledgerloom import DEFAULTS, Books, schemas
from ledgerloom.audits.landing import export_field_profile
from ledgerloom.functions.delimited import split_record
from ledgerloom.jobs.full_run import full_run
from ledgerloom.sources import raw_files
from ledgerloom.sources.supplied import parse_records
from tests.support import (
    at,
    multiset,
    bill_document,
    csv_records,
    evaluate,
    feed_line,
    collect_ordered,
    money,
    oid,
    organization,
    page,
    rows,
    society_document,
)

ID_FIELD_JSON = f'"_id": {{"$oid": "{oid(1)}"}}'


def read_bill_lines(spark, inputs, lines, *columns):
    input_dir = inputs(
        bill_export=[feed_line(line_id, line) for line_id, line in enumerate(lines)]
    )
    return collect_ordered(
        Books(spark, input_dir).bill_feed.orderBy("line_id").select(*columns)
    )


def test_line_must_be_single_json_object_with_wrapped_oid(spark, inputs):
    expected_verdicts = {
        f" {{{ID_FIELD_JSON}}}\r": "loaded",
        f'{{"_id": 1, {ID_FIELD_JSON}, "a": {{"b": 1, "b": 2}}}}': "loaded",
        f"{{{ID_FIELD_JSON}}} trailing": "unreadable",
        f"{{{ID_FIELD_JSON}}}{{{ID_FIELD_JSON}}}": "unreadable",
        f"{{{ID_FIELD_JSON}}}, 1": "unreadable",
        f"{{{ID_FIELD_JSON}}}]": "unreadable",
        f"[{{{ID_FIELD_JSON}}}]": "unreadable",
        f"{{{ID_FIELD_JSON},}}": "unreadable",
        f'{{{ID_FIELD_JSON}, "a": NaN}}': "unreadable",
        f"{{{ID_FIELD_JSON}}}".replace('"', "'"): "unreadable",
        "": "unreadable",
        "null": "unreadable",
        f"{{{ID_FIELD_JSON}}}".replace("_id", "_ID"): "no_id",
        f'{{"_id": "{oid(1)}"}}': "no_id",
        f'{{"_id": {{"$oid": {"1" * 24}}}}}': "no_id",
        f'{{"_id": {{"$oid": "{oid(1)}\\n"}}}}': "no_id",
    }
    actual = read_bill_lines(spark, inputs, expected_verdicts, "verdict", "line")
    assert actual == [
        (verdict, None if verdict == "loaded" else line)
        for line, verdict in expected_verdicts.items()
    ]


def test_parses_amounts_only_from_numbers_and_decimal_wrappers(spark, inputs):
    amounts = {
        "12": "12",
        "2.675": "2.68",
        "-2.675": "-2.68",
        "1.5e2": "150",
        "9999999999999999.99": "9999999999999999.99",
        '{"$numberDecimal": "-1.005"}': "-1.01",
        '{"$numberDecimal": "1E+2"}': "100",
        '{"$numberDecimal": "NaN"}': None,
        '"12.5"': None,
        "true": None,
        "[1]": None,
        "null": None,
        "1e16": None,
        "1e999": None,
    }
    lines = [
        f'{{{ID_FIELD_JSON}, "price": {{"amount": {amount}}}}}' for amount in amounts
    ]
    assert read_bill_lines(spark, inputs, lines, "verdict", "price.amount") == [
        ("loaded", money(expected)) for expected in amounts.values()
    ]


def test_parses_timestamps_only_from_iso_instants_and_epoch_millis_wrappers(
    spark, inputs
):
    cases = [
        ("2025-12-30T10:02:52.470Z", "2025-12-30T10:02:52.470"),
        ("2025-12-30T10:02:52,5Z", "2025-12-30T10:02:52.500"),
        ("2025-12-30T10:02:52+01:00", "2025-12-30T09:02:52"),
        ("2025-12-30T10:02-0130", "2025-12-30T11:32:00"),
        ({"$numberLong": "-1"}, "1969-12-31T23:59:59.999"),
        ({"$numberLong": "9223372036854775807"}, None),
        ({"$numberLong": "soon"}, None),
        ("2025-12-30T10:02:52", None),
        ("2025-02-30T10:02:52Z", None),
        ("2025-12-30", None),
        (1767088972470, None),
    ]
    lines = [
        bill_document(1) | {"createdAt": {"$date": raw_value}} for raw_value, _ in cases
    ]
    assert read_bill_lines(spark, inputs, lines, "createdAt") == [
        (at(expected),) for _, expected in cases
    ]


def test_type_mismatch_nulls_only_the_affected_field(spark, inputs):
    document = society_document(
        1,
        name=12,
        status=2**31,
        fceCode="007",
        fullVoucher="true",
        corporateCodes={"ZZ": "1", "AF": None, "MM": 3},
        settings={
            "subscriptions": [5, {"name": "Pro", "price": 9}],
            "flight": [],
            "hotel": {"SAB": "H"},
        },
        billings=[{"_id": {"$oid": oid(7).upper()}, "address": "plain"}],
    )
    record = (
        Books(spark, inputs(society_export=[feed_line(1, document)]))
        .society_feed.toArrow()
        .to_pylist()[0]
    )
    assert [record[name] for name in ("name", "status", "fceCode", "fullVoucher")] == [
        None,
        None,
        "007",
        None,
    ]
    assert record["corporateCodes"] == [("ZZ", "1"), ("AF", None), ("MM", None)]
    assert record["settings"]["subscriptions"] == [None, {"name": "Pro", "price": None}]
    assert (record["settings"]["flight"], record["settings"]["hotel"]) == (
        None,
        {"SAB": "H"},
    )
    assert (record["billings"][0]["_id"], record["billings"][0]["address"]) == (
        oid(7),
        None,
    )


@pytest.mark.parametrize("escaped", [False, True])
def test_preserves_unicode_at_every_nesting_level(spark, inputs, escaped):
    text = "Élan ゾ 😀"
    nested = {
        "corporateCodes": {text: text},
        "billings": [{"_id": text, "address": {"label": text}}],
    }
    line = json.dumps(society_document(1, name=text, **nested), ensure_ascii=escaped)
    body = json.dumps(
        {"data": [organization(name=text, manager=text)]}, ensure_ascii=escaped
    )
    books = Books(
        spark, inputs(society_export=[feed_line(1, line)], crm_pages=[page(1, body)])
    )
    company_df = books.society_feed.selectExpr(
        "name", "corporateCodes", "billings[0]._id", "billings[0].address.label"
    )
    assert collect_ordered(company_df) == [(text, [(text, text)], text, text)]
    assert collect_ordered(books.crm_portfolio, "societyName", "account") == [
        (text, text)
    ]


def test_field_profile_counts_duplicate_json_keys_once(spark, inputs):
    lines = [
        feed_line(1, '{"a": 1, "a": 2.5, "": null, "é.y": [], "è.y": true}'),
        feed_line(2, "{}"),
        feed_line(3, "[]"),
    ]
    assert rows(
        export_field_profile(spark, inputs(bill_export=lines)),
        "field",
        "kind",
        "line_count",
        "share",
    ) == multiset(
        ("a", "number", 1, 0.5),
        ("", "null", 1, 0.5),
        ("é.y", "array", 1, 0.5),
        ("è.y", "boolean", 1, 0.5),
    )


def test_reads_all_crm_pages(spark, inputs):
    pages = [
        page(1, [organization()] * 500),
        page(2, [organization()] * 500),
        page(3, '{"data": null}'),
        page(4, ["{}"]),
    ]
    assert Books(spark, inputs(crm_pages=pages)).crm_portfolio.count() == 1000


def test_crm_field_keys_and_status_codes_are_configurable(spark, inputs):
    field_keys = {
        **DEFAULTS.crm_field_keys,
        "societyId": "9f.key",
        "company_status": "0a",
    }
    config = replace(
        DEFAULTS, crm_field_keys=field_keys, crm_status_codes={"ACTIF": ("1",)}
    )
    input_dir = inputs(
        crm_pages=[
            page(1, [{"9f.key": "x", "0a": 1, "cf_account": '{"name": "text"}'}])
        ]
    )
    assert rows(
        Books(spark, input_dir, config).crm_portfolio,
        "societyId",
        "company_status",
        "account",
    ) == multiset(("x", "ACTIF", None))


def csv_line(cells):
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=";").writerow(cells)
    return buffer.getvalue().removesuffix("\r\n")


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text(' ;,"\\\n\raé😀', max_size=6), min_size=1, max_size=5),
        min_size=40,
        max_size=60,
    )
)
def test_split_record_round_trips_csv_quoting(spark, records):
    assert (
        evaluate(spark, "string", map(csv_line, records), split_record("v", ";"))
        == records
    )


def test_split_record_returns_null_for_malformed_quoting_at_any_length(spark):
    long_cell = 'x"' * 200_000
    lines = [
        'a"b;c',
        '"a"b;c',
        '"a;c',
        ' "a";c',
        '"""',
        '"' + "x" * 200_000,
        '"' + long_cell.replace('"', '""') + '"',
    ]
    assert evaluate(spark, "string", lines, split_record("v", ";")) == [None] * 6 + [
        [long_cell]
    ]


def test_parses_null_markers_and_preserves_other_text(spark, inputs):
    cells = ["None", "nan", '"NA"', "", "007", " NA", "none"]
    parsed_df = Books(
        spark, inputs(csv_records=csv_records("rates", "hotel", *cells))
    ).supplied_report("rates")
    assert collect_ordered(parsed_df.orderBy("line_id"), "hotel") == [(None,)] * 4 + [
        ("007",),
        (" NA",),
        ("none",),
    ]


def test_reads_csv_files_with_different_schemas_in_file_order(spark, tmp_path):
    (tmp_path / "2020 a.csv").write_text(
        '\N{BYTE ORDER MARK}raison;count\n" a;""b""\nc";1\ntoo;many;cells\nshort\n',
        encoding="utf-8",
    )
    (tmp_path / "2021.csv").write_bytes(
        '\r\ncount;extra;raison\r\n2;x;é\\\r\n3;x;"a\r\n\r\nb\r"\r\n'.encode()
    )
    parsed_df = parse_records(
        raw_files.read_records(spark, str(tmp_path), ";"), schemas.SPEND_LINE, ";"
    )
    assert collect_ordered(
        parsed_df.orderBy("line_id"), "line_id", "accepted", "raison", "count"
    ) == [
        (2, True, ' a;"b"\nc', 1),
        (4, False, None, None),
        (5, False, None, None),
        (8, True, "é\\", 2),
        (9, True, "a\r\n\r\nb\r", 3),
    ]


@pytest.fixture
def small_blocks(configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


def test_preserves_line_order_across_input_partitions(spark, tmp_path, small_blocks):
    (tmp_path / "a.csv").write_text(
        "count\n" + "".join(f"{line_id}\n" for line_id in range(2, 2002))
    )
    parsed_df = parse_records(
        raw_files.read_records(spark, str(tmp_path), ";"), schemas.SPEND_LINE, ";"
    )
    assert rows(parsed_df, "line_id", "count") == multiset(
        *((line_id, line_id) for line_id in range(2, 2002))
    )
    assert len(rows(parsed_df.selectExpr("spark_partition_id()"))) > 8


def test_preserves_multiline_records_across_input_partitions(
    spark, tmp_path, small_blocks
):
    rng = random.Random(1)
    cells = ["".join(rng.choices('a;"\n\n\n', k=rng.randrange(6))) for _ in range(1200)]
    cells[600] = "long\n" * 500
    records = [csv_line(cells[start : start + 3]) for start in range(0, len(cells), 3)]
    (tmp_path / "a.csv").write_text("\n".join(["a;b;c", *records]))
    records_df = raw_files.read_records(spark, str(tmp_path), ";").orderBy("line_id")
    assert collect_ordered(records_df, "record_line") == [
        (record,) for record in records
    ]


def test_file_and_table_sources_reject_only_the_same_malformed_records(
    spark, inputs, tmp_path
):
    header, records = "raison;billingId;societyName", []
    for bad_cell, bad_index in product(['a"b', '"a"b', ' "a"', '"unclosed'], range(3)):
        records += [
            '"two\nlines";"";c',
            ";".join(bad_cell if i == bad_index else "x" for i in range(3)),
            "a;b;c",
        ]
    (tmp_path / "history.csv").write_text("\n".join([header, *records]))

    file_rows, table_rows = (
        collect_ordered(
            Books(spark, input_dir)
            .supplied_report("history")
            .orderBy("line_id")
            .drop("line_id")
        )
        for input_dir in (
            str(tmp_path),
            inputs(csv_records=csv_records("history", header, *records)),
        )
    )
    assert file_rows == table_rows
    assert [accepted for accepted, *_ in file_rows] == [True, False, True] * 12


def test_rejects_file_without_line_feeds(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b"raison;count\ra;1\rb;2\r")
    with pytest.raises(SparkRuntimeException, match="must end with a line feed"):
        raw_files.read_records(spark, str(tmp_path), ";")


@pytest.fixture
def raw_folder(tmp_path):
    files = {
        "bills.json": json.dumps(bill_document(1, amount=30)) + "\n\n",
        "billings.json": json.dumps(
            society_document(2, id="B1", raison="Acme SA", companyId=oid(1))
        ),
        "societies.json": json.dumps(
            society_document(1, name="Acme", status=0, billings=[{"raison": "Acme SA"}])
        ),
        "bill_export.json": "damaged\n" + json.dumps(bill_document(3)),
        "crm_pages.json": json.dumps({"data": [organization()]}, indent=2),
        "consumption_history.csv": "raison;year_month;totalAmount\nOld;2022-01-01;1\nOld;2022-01-01;2\n",
        "warning.csv": "societyName,sub_price\nAcme,9\n",
        "entities_unactive.csv": "_id,name,name\n",
    }
    (tmp_path / "raw").mkdir()
    for name, content in files.items():
        (tmp_path / "raw" / name).write_text(content)
    return tmp_path / "raw"


def test_full_run_succeeds_from_raw_files(spark, raw_folder, out):
    assert rows(full_run(spark, str(raw_folder), str(out)), "status") == multiset(
        *[("success",)] * 10
    )
    assert rows(
        spark.read.parquet(f"{out}/tables/account_overview"),
        "year_month",
        "totalAmount",
        "company_status",
    ) == multiset(
        (date(2022, 1, 1), money(2), None), (date(2024, 11, 1), money(30), "ACTIF")
    )


def test_raw_feed_uses_line_numbers_as_ids(spark, raw_folder):
    assert rows(
        Books(spark, str(raw_folder)).bill_feed, "line_id", "verdict"
    ) == multiset((1, "unreadable"), (2, "loaded"))


@pytest.mark.parametrize("name", ["bills.json", "consumption_history.csv"])
def test_corrupt_dump_raises_instead_of_dropping_records(spark, raw_folder, name):
    with (raw_folder / name).open("a") as dump:
        dump.write("cut off\n")
    with pytest.raises(SparkRuntimeException, match="cut off"):
        getattr(Books(spark, str(raw_folder)), name.partition(".")[0]).collect()
