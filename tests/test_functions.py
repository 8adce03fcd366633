"""Edge-case tests for column expressions."""

from datetime import date

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import BooleanType

from ledgerloom.functions import amounts, arrays, dates, ids, text
from ledgerloom.plans.entities import payment_method
from ledgerloom.plans.portfolio import decode_status
from tests.support import at, evaluate, money, oid


def assert_expression_cases(spark, data_type, expression, cases):
    values = [value for value, _ in cases]
    assert list(
        zip(values, evaluate(spark, data_type, values, expression), strict=True)
    ) == list(cases)


def test_to_amount_parses_decimals_and_returns_null_for_invalid_input(spark):
    valid_cases = {
        "12.5": "12.50",
        " 1e3 ": "1000",
        "+.5": "0.50",
        "7.": "7",
        "1.005": "1.01",
        "-1.005": "-1.01",
        "0.00499999999999999999999999999999999999999999": "0",
        "9999999999999999.99": "9999999999999999.99",
        "0e99": "0",
        "1e-999999999": "0",
    }
    invalid_values = [
        "1,5",
        "nan",
        "inf",
        "1d",
        "",
        ".",
        "1 €",
        "1\n",
        "١٢",
        "9999999999999999.995",
        "1e999999999",
        None,
    ]
    cases = [(raw, money(expected)) for raw, expected in valid_cases.items()] + [
        (raw, None) for raw in invalid_values
    ]
    assert_expression_cases(spark, "string", amounts.to_amount("v"), cases)


def test_cents_round_trip_is_lossless(spark):
    values = [
        money(value)
        for value in ("0.01", "-9999999999999999.99", "9999999999999999.99", None)
    ]
    assert (
        evaluate(
            spark,
            "decimal(18,2)",
            values,
            amounts.from_cents(amounts.to_cents(col("v"))),
        )
        == values
    )


def test_utc_month_uses_utc_boundaries(spark):
    cases = [
        (at("2024-11-01T00:30:00+01:00"), date(2024, 10, 1)),
        (at("2024-10-31T23:59:59.999999"), date(2024, 10, 1)),
        (at("2024-11-01"), date(2024, 11, 1)),
        (at("1969-12-31T23:59:59.5"), date(1969, 12, 1)),
        (None, None),
    ]
    assert_expression_cases(spark, "timestamp", dates.utc_month("v"), cases)


def test_timestamps_are_formatted_in_utc_and_truncated_to_milliseconds(spark):
    cases = [
        (at("2024-10-01T08:05:00"), "2024-10-01 08:05:00.000"),
        (at("2024-09-29T02:30:00.999999"), "2024-09-29 02:30:00.999"),
        (at("1969-12-31T23:59:59.0005"), "1969-12-31 23:59:59.000"),
        (None, None),
    ]
    assert_expression_cases(spark, "timestamp", dates.utc_text("v"), cases)


def test_fiscal_range_defaults_to_october_start_and_respects_bounds(spark):
    days = [
        date(2021, 9, 30),
        date(2021, 10, 1),
        date(2025, 9, 30),
        date(2025, 10, 1),
        None,
    ]
    assert evaluate(spark, "date", days, dates.fiscal_range("v", (2021, 2024))) == [
        None,
        "2021-2022",
        "2024-2025",
        None,
        None,
    ]
    assert evaluate(spark, "date", days[::3], dates.fiscal_range("v")) == [
        "2020-2021",
        "2025-2026",
    ]
    assert evaluate(
        spark, "date", days[:1], dates.fiscal_range("v", start_month=4)
    ) == ["2021-2022"]


def test_month_labels_follow_fiscal_order(spark):
    cases = [
        (10, "01-octobre"),
        (12, "03-décembre"),
        (1, "04-janvier"),
        (9, "12-septembre"),
        (0, None),
        (13, None),
    ]
    assert_expression_cases(spark, "int", dates.fiscal_month_label(col("v")), cases)


def test_parse_iso_date_returns_null_for_invalid_dates(spark):
    invalid_dates = [
        "2023-02-29",
        "2024-2-1",
        "0000-01-01",
        "2024-02-29\n",
        "29/02/2024",
        "2024",
        "",
    ]
    cases = [("2024-02-29", date(2024, 2, 29))] + [(raw, None) for raw in invalid_dates]
    assert_expression_cases(spark, "string", dates.parse_iso_date(col("v")), cases)


@pytest.mark.parametrize(
    ("today", "year"),
    [(date(2025, 9, 30), 2023), (date(2025, 10, 1), 2024), (date(2026, 1, 1), 2024)],
)
def test_last_finished_fiscal_year(today, year):
    assert dates.last_finished_fiscal_year(today) == year


def test_shift_months_clamps_to_month_end():
    assert dates.shift_months(date(2024, 8, 31), -6) == date(2024, 2, 29)
    assert dates.shift_months(date(2024, 12, 1), 1) == date(2025, 1, 1)


def test_object_id_requires_exactly_24_hex_digits(spark):
    malformed = [oid(1) + "\n", " " + oid(1), oid(1)[1:], "z" * 24, "٠" * 24, "", None]
    assert_expression_cases(
        spark,
        "string",
        ids.object_id("v"),
        [(oid(1).upper(), oid(1))] + [(raw, None) for raw in malformed],
    )


def test_stored_at_extracts_timestamp_from_id(spark):
    assert_expression_cases(
        spark,
        "string",
        ids.stored_at("v"),
        [("67748580ff", at("2025-01-01")), ("6774858", None), ("6774858z", None)],
    )


def test_replacements_are_literal_and_case_sensitive(spark):
    replaced = text.replace_literals(col("v"), {"+Simple": "Plus Simple"})
    assert_expression_cases(
        spark,
        "string",
        replaced,
        [("+Simple+Simple +simple", "Plus SimplePlus Simple +simple"), (None, None)],
    )


def test_decode_status_maps_known_codes_and_passes_through_others(spark):
    cases = [
        ("763", "ACTIF"),
        ("751", "INACTIF"),
        ("750", "TEST"),
        ("999", "999"),
        (" 763", " 763"),
        (None, None),
    ]
    assert_expression_cases(spark, "string", decode_status(col("v")), cases)


def test_booleans_are_capitalized(spark):
    assert_expression_cases(
        spark,
        "boolean",
        text.to_text(col("v"), BooleanType()),
        [(True, "True"), (False, "False"), (None, None)],
    )


def test_arrays_and_maps_are_formatted_as_delimited_strings(spark):
    assert_expression_cases(
        spark,
        "array<string>",
        text.list_to_text("v"),
        [(["A'F", None, "LH"], "AF, LH"), ([], ""), (None, None)],
    )
    entries = [("ZZ", "1"), ("AF", None)]
    assert_expression_cases(
        spark,
        "map<string,string>",
        text.map_to_text("v"),
        [(entries, "ZZ: 1, AF: None"), ([], ""), (None, None)],
    )


def test_only_outer_brackets_are_stripped(spark):
    cases = [
        ("[['A'], 'B']]", "[A], B]"),
        (" ['A']\n", " [A]\n"),
        ("[", ""),
        ("]", ""),
        ("][", "]["),
    ]
    assert_expression_cases(spark, "string", text.strip_wrappers("v", "[", "]"), cases)


def test_trigrams_use_code_points_of_normalized_name(spark):
    cases = [
        (" É-b!! ", ["é b"]),
        ("aaaa", ["aaa"]),
        ("ab", []),
        ("a𠀀b𠀁", ["a𠀀b", "𠀀b𠀁"]),
        (None, None),
    ]
    assert_expression_cases(
        spark, "string", text.trigrams(text.normalize_name("v")), cases
    )


def test_first_non_null_skips_nulls(spark):
    assert_expression_cases(
        spark,
        "array<int>",
        arrays.first_non_null("v"),
        [([None, 2, 3], 2), ([None], None), ([], None), (None, None)],
    )


def test_payment_method_prefers_card_over_mandate_and_treats_empty_string_as_present(
    spark,
):
    cases = [
        (["M", ""], "carte logée"),
        (["M", None], "mandat"),
        (["", None], "mandat"),
        ([None, None], "virement"),
    ]
    assert_expression_cases(
        spark, "array<string>", payment_method(col("v")[0], col("v")[1]), cases
    )
