"""Tests for loading collections from Extended JSON dumps. The malformed lines are synthetic."""

import json
import re
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector

from ledgerloom import Books
from ledgerloom.jobs.loading import load_collection_dumps
from ledgerloom.operators.controls import control_totals
from ledgerloom.schemas import COLLECTIONS
from tests.odd_inputs import EDGE_CASE_TABLES
from tests.support import at, multiset, make_df, rows
from tests.test_repeated_reads import rows_scanned


def canonical(value, field_name=""):
    """Convert a value to canonical Extended JSON. Values with the same encoding are equal to millisecond precision."""
    if field_name == "corporateCodes":
        return dict(value)
    if isinstance(value, dict):
        return {
            key: canonical(field_value, key)
            for key, field_value in value.items()
            if field_value is not None
        }
    if isinstance(value, list):
        return [canonical(element) for element in value]
    if isinstance(value, datetime):
        return {
            "$date": {
                "$numberLong": str(
                    (value - at("1970-01-01")) // timedelta(milliseconds=1)
                )
            }
        }
    if isinstance(value, Decimal):
        return (
            {"$numberDecimal": str(value)}
            if abs(value) >= 10**12
            else {"$numberDouble": repr(float(value))}
        )
    if type(value) is int:
        return {"$numberLong" if field_name == "item_id" else "$numberInt": str(value)}
    return (
        {"$oid": value}
        if field_name == "_id" and re.fullmatch("[0-9a-f]{24}", value)
        else value
    )


def dump_lines(table):
    return sorted(
        json.dumps(canonical(document), ensure_ascii=False)
        for document in table.to_pylist()
    )


@pytest.mark.parametrize("name", COLLECTIONS)
def test_collection_round_trips_through_dump(spark, samples, inputs, tmp_path, name):
    data_dirs = samples / "sf0.001", inputs(**EDGE_CASE_TABLES)
    lines = [
        line
        for data_dir in data_dirs
        for line in dump_lines(pq.read_table(f"{data_dir}/{name}.parquet"))
    ]
    (tmp_path / f"{name}.json").write_text("\n".join(lines), encoding="utf-8")
    assert dump_lines(getattr(Books(spark, str(tmp_path)), name).toArrow()) == sorted(
        lines
    )


def test_parses_plain_and_wrapped_numbers(spark, tmp_path):
    cases = {
        "7": (7, 7),
        "7.0": (7, 7),
        "7.5": (None, Decimal("7.5")),
        '{"$numberInt": "-7"}': (-7, -7),
        '{"$numberLong": "3000000000"}': (None, 3_000_000_000),
        '{"$numberDouble": "0.0"}': (0, 0),
        '{"$numberDouble": "1.25E-1"}': (None, Decimal("0.13")),
        '{"$numberDouble": "Infinity"}': (None, None),
        '"7"': (None, None),
    }
    (tmp_path / "societies.json").write_text(
        "\n".join(f'{{"status": {n}, "sub_price": {n}}}' for n in cases)
    )
    assert rows(
        Books(spark, str(tmp_path)).societies, "status", "sub_price"
    ) == multiset(*cases.values())


def test_load_writes_input_tables_and_quarantines_malformed_lines(spark, tmp_path, out):
    lines = [
        '{"item_id": {"$numberLong": "5"}, "society": {"_id": "é1"}}',
        '{"item_id": 6}',
        "",
        '{"item_id": 7',
    ]
    (tmp_path / "company_items.json").write_text("\n".join(lines), encoding="utf-8")
    assert rows(load_collection_dumps(spark, str(tmp_path), str(out))) == multiset(
        ("company_items", "item_id", 2, 2, 11),
        ("company_items", "society._id", 2, 1, 2),
    )
    assert rows(Books(spark, str(out)).company_items, "item_id") == multiset((5,), (6,))
    assert rows(
        spark.read.parquet(f"{out}/quarantine/company_items"), "line"
    ) == multiset((lines[-1],))


def test_load_rescans_only_files_with_malformed_lines(spark, tmp_path, out):
    dump_dir = tmp_path / "company_items.json"
    malformed = ["null", "[1]", "{} {}", '{"item_id"', '{"item_id"']
    dump_dir.mkdir()
    (dump_dir / "sound").write_text('{"item_id": 1}\n' * 500)
    (dump_dir / "cut é 1%").write_text(
        "\n".join(["{}", '{"item_id": null, "society": 3, "_": 1}', " ", *malformed])
    )
    assert (
        500
        < rows_scanned(
            spark, lambda: load_collection_dumps(spark, str(tmp_path), str(out))
        )
        < 600
    )
    stored_df = spark.read.parquet(f"{out}/company_items.parquet")
    assert stored_df.schema == COLLECTIONS["company_items"]
    assert rows(stored_df) == multiset(*[(1, None)] * 500, (None, None), (None, None))
    assert rows(
        spark.read.parquet(f"{out}/quarantine/company_items"), "line"
    ) == multiset(*zip(malformed))


@pytest.mark.parametrize("text", ["", "\n", "no json"])
def test_dump_without_documents_loads_as_empty_table(spark, tmp_path, out, text):
    (tmp_path / "company_items.json").write_text(text)
    assert rows(
        load_collection_dumps(spark, str(tmp_path), str(out)), "row_count", "total"
    ) == multiset((0, 0), (0, 0))
    quarantined_df = spark.read.parquet(f"{out}/quarantine/company_items")
    assert (quarantined_df.columns, quarantined_df.count()) == (
        ["file", "line"],
        len(text.strip().splitlines()),
    )


def test_session_can_apply_fitted_model_after_load(spark, tmp_path):
    (tmp_path / "company_items.json").write_text("{}")
    load_collection_dumps(spark, str(tmp_path))
    train_df = spark.range(4).selectExpr(
        "array(double(id)) AS x", "double(id > 1) AS label"
    )
    train_df = train_df.withColumn("features", array_to_vector("x"))
    assert (
        len(
            LogisticRegression(maxIter=1)
            .fit(train_df)
            .transform(train_df)
            .select("prediction")
            .collect()
        )
        == 4
    )


def test_load_raises_when_directory_has_no_dumps(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no dump"):
        load_collection_dumps(spark, str(tmp_path))


def test_control_totals_include_array_and_map_values(spark):
    flags = [{"on": True}, None, {"on": False}]
    codes = [("k", "ab"), ("l", None)]
    records = [(flags, codes, at("1970-01-01T00:00:02")), (None,) * 3]
    df = make_df(
        spark,
        "flags array<struct<on: boolean>>, codes map<string, string>, seen timestamp",
        records,
    )
    assert rows(control_totals(df)) == multiset(
        ("flags.on", 2, 2, 1), ("codes", 2, 1, 2), ("seen", 2, 1, 2000)
    )
    assert rows(
        control_totals(df.limit(0)), "row_count", "value_count", "total"
    ) == multiset(*[(0, 0, 0)] * 3)
