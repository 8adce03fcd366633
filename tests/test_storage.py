"""Tests for the storage layer, including atomic overwrites and upserts."""

from datetime import date
from itertools import count
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, expr

from ledgerloom import Warehouse
from ledgerloom.storage.keyed_table import REMOVED, KeyedTable
from ledgerloom.storage.scratch import materialize, shared_folder
from tests.support import multiset, data_files, make_df, rows

JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)


@pytest.fixture
def warehouse(spark, out):
    return Warehouse(spark, str(out))


def key_value_df(spark, *records):
    return make_df(spark, "k string, v int", records)


def with_injected_failure(df):
    return df.repartition(2).withColumn(
        "v", expr("if(v = 2, raise_error('disk on fire'), v)")
    )


def test_overwrite_with_fewer_rows_leaves_no_stale_rows(spark, warehouse, out):
    warehouse.save("t", key_value_df(spark, ("a", 1), ("b", 2), ("c", 3)))
    assert rows(warehouse.save("t", key_value_df(spark, ("z", 9)))) == multiset(
        ("z", 9)
    )
    (superseded_path,) = (out / "_superseded").glob("*/t")
    assert spark.read.parquet(str(superseded_path)).count() == 3


def test_failed_write_preserves_existing_table(spark, warehouse):
    warehouse.save("t", key_value_df(spark, ("a", 1)))
    with pytest.raises(SparkRuntimeException, match="disk on fire"):
        warehouse.save(
            "t", with_injected_failure(key_value_df(spark, ("x", 1), ("y", 2)))
        )
    assert rows(warehouse.load("t")) == multiset(("a", 1))


@pytest.mark.parametrize(("moves_made", "surviving"), [(1, "a"), (2, "b")])
def test_overwrite_is_atomic_when_interrupted_after_move(
    spark, warehouse, out, monkeypatch, moves_made, surviving
):
    warehouse.save("tables/t", key_value_df(spark, ("a", 1)))
    original_move = warehouse.files.move
    move_counter = count(1)

    def move_then_interrupt(source, target):
        original_move(source, target)
        if next(move_counter) == moves_made:
            raise InterruptedError

    monkeypatch.setattr(warehouse.files, "move", move_then_interrupt)
    with pytest.raises(InterruptedError):
        warehouse.save("tables/t", key_value_df(spark, ("b", 1)))
    reopened = Warehouse(spark, str(out))
    assert rows(reopened.load("tables/t"), "k") == multiset((surviving,))
    assert rows(
        reopened.save("tables/t", key_value_df(spark, ("c", 1))), "k"
    ) == multiset(("c",))


def test_superseded_outputs_expire_after_retention_period(warehouse, out):
    for number in range(2):
        warehouse.save_record("r.json", {"number": number})
    assert warehouse.expired(keep_days=1) == []
    assert (
        warehouse.expired(keep_days=0)
        == [str(path.parent) for path in out.glob("_superseded/*/r.json")]
        != []
    )


def test_partition_overwrite_replaces_or_clears_only_selected_partitions(
    spark, warehouse, out
):
    warehouse.save_partitioned(
        "t",
        make_df(spark, "m date, v int", [(JANUARY, 1), (FEBRUARY, 2), (None, 3)]),
        "m",
    )
    january_files = data_files(out / "t" / f"m={JANUARY}")
    saved_df = warehouse.save_partitioned(
        "t", make_df(spark, "m date, v int", [(None, 4)]), "m", only=[FEBRUARY, None]
    )
    assert rows(saved_df) == multiset((JANUARY, 1), (None, 4))
    assert data_files(out / "t" / f"m={JANUARY}") == january_files


@pytest.mark.parametrize("separator", [",", ";"])
@settings(max_examples=4, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(*[st.none() | st.text(" \t;,\"'\\\n\r#0éNA😀", max_size=6)] * 3),
        min_size=60,
        max_size=80,
    )
)
def test_csv_values_round_trip(spark, separator, records):
    saved_df = Warehouse(spark).save_csv(
        "t", make_df(spark, "a string, b string, c string", records), separator
    )
    assert rows(saved_df) == multiset(
        *(tuple(cell or None for cell in record) for record in records)
    )


def test_csv_output_has_header_and_minimal_quoting(spark, warehouse, out):
    warehouse.save_csv(
        "t",
        make_df(
            spark,
            "a string, b string, c string, d string",
            [('x;"y"', " 007\\", "", None)],
        ),
        ";",
    )
    assert [file.read_text() for file in (out / "t").glob("part-*")] == [
        'a;b;c;d\n"x;""y"""; 007\\;;\n'
    ]


@pytest.mark.parametrize("fold_every", [2, 32])
def test_upsert_inserts_updates_and_deletes(spark, warehouse, fold_every):
    table = KeyedTable(warehouse, "t", ["k"], key_value_df(spark).schema, fold_every)
    assert rows(table.read()) == multiset()
    table.create(key_value_df(spark, ("a", 1), ("b", 1), (None, 1)))
    table.upsert(key_value_df(spark, (None, 2), ("c", 2)))
    table.upsert(
        key_value_df(spark, ("a", 0), ("c", None)).withColumn(REMOVED, col("k") == "a")
    )
    table.upsert(key_value_df(spark, ("d", 4)))
    assert rows(table.read()) == multiset(("b", 1), (None, 2), ("c", None), ("d", 4))
    assert rows(table.read(before=2)) == multiset(
        ("a", 1), ("b", 1), (None, 2), ("c", 2)
    )


def test_writes_are_idempotent_per_version(spark, warehouse):
    table = KeyedTable(warehouse, "t", ["k"], key_value_df(spark).schema)
    for value in (1, 2):
        table.create(key_value_df(spark, ("a", value)))
        table.upsert(key_value_df(spark, ("b", value)), version=1)
    assert rows(table.read()) == multiset(("a", 1), ("b", 1))


def test_upsert_rejects_stale_version(spark, warehouse):
    table = KeyedTable(warehouse, "t", ["k"], key_value_df(spark).schema)
    table.upsert(key_value_df(spark, ("a", 1)), version=2)
    with pytest.raises(ValueError, match="lost its progress"):
        table.upsert(key_value_df(spark, ("a", 2)), version=1)


def test_failed_upsert_preserves_previous_version_and_can_be_retried(spark, warehouse):
    table = KeyedTable(warehouse, "t", ["k"], key_value_df(spark).schema)
    table.create(key_value_df(spark, ("a", 0)))
    changes_df = key_value_df(spark, ("a", 1), ("b", 2))
    with pytest.raises(SparkRuntimeException, match="disk on fire"):
        table.upsert(with_injected_failure(changes_df))
    assert rows(table.read()) == multiset(("a", 0))
    table.upsert(changes_df)
    assert rows(table.read()) == multiset(("a", 1), ("b", 2))


def test_materialize_writes_to_shared_folder(spark):
    assert all(
        shared_folder(spark) in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
