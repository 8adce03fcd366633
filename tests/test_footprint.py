"""Tests that compression and clustering keep stored reports small without losing rows."""

import gzip
from itertools import groupby

import pyarrow.parquet as pq
import pytest

from ledgerloom import Books, Settings
from ledgerloom.jobs import reports
from ledgerloom.jobs.recovery import full_run_restart
from ledgerloom.plans import ledger
from ledgerloom.settings import DEFAULTS, ENTITY_MONTH_KEY, LEDGER_KEY
from ledgerloom.storage.warehouse import Warehouse
from tests.support import bill, history_line, rows
from tests.test_scaling import LARGE_SCALE_CONF, largest_shuffle


def spend_lines(spark, row_count, entity_expr="id DIV 12"):
    """Generate history rows that cycle through the months of 2022."""
    return spark.range(row_count, numPartitions=4).selectExpr(
        "id AS row_ord",
        f"concat('Société ', {entity_expr}) AS raison",
        "make_date(2022, int(id % 12 + 1), 1) AS year_month",
        "int(id % 12 + 1) AS month",
        "2022 AS year",
        f"concat('B', {entity_expr}) AS billingId",
        "'2021-2022' AS range",
        "'Acme' AS societyName",
        f"left(sha1(string({entity_expr})), 24) AS companyId",
        "CAST(id AS decimal(18,2)) AS totalAmount",
        "1L AS count",
        "string(NULL) AS month_labels",
    )


def csv_lines(paths, opener):
    """Read CSV files and return their distinct headers and sorted records."""
    headers, records = set(), []
    for path in paths:
        with opener(path, "rt", encoding="utf-8") as file:
            headers.add(next(file))
            records += file
    return headers, sorted(records)


def test_large_report_is_gzipped_without_losing_rows(spark, inputs, tmp_path):
    row_count = DEFAULTS.plain_csv_rows + 1

    def export_report(dir_name, settings, pattern):
        books = Books(spark, inputs(), settings)
        books.consumption_history = spend_lines(spark, row_count)
        reports.store_report(
            "consumption_ledger", books, Warehouse(spark, str(tmp_path / dir_name))
        )
        return list((tmp_path / dir_name / "csv/consumption_ledger").glob(pattern))

    gzip_files = export_report("packed", DEFAULTS, "*.csv.gz")
    plain_files = export_report("plain", Settings(plain_csv_rows=None), "*.csv")
    headers, records = csv_lines(gzip_files, gzip.open)
    assert len(records) == row_count
    assert (headers, records) == csv_lines(plain_files, open)
    assert 4 * sum(path.stat().st_size for path in gzip_files) < sum(
        path.stat().st_size for path in plain_files
    )


def test_restart_exports_each_compressed_report_once(spark, inputs, out):
    data_dir = inputs(
        bills=[bill()], consumption_history=[history_line(1, "2022-02-01", 5)]
    )
    steps = {
        step.step: step
        for step in full_run_restart(
            spark, data_dir, str(out), Settings(plain_csv_rows=1)
        ).collect()
    }
    for report, attempt in {"consumption_ledger": 1, "account_overview": 2}.items():
        _, records = csv_lines((out / "csv" / report).glob("*.csv.gz"), gzip.open)
        assert (steps[report].attempt, steps[report].row_count, len(records)) == (
            attempt,
            2,
            2,
        )
    _, companies = csv_lines((out / "csv/company_base").glob("*.csv"), open)
    assert len(companies) == 1
    assert not (out / "_superseded").exists()


@pytest.mark.parametrize("report", ["conformed_consumption", "consumption_ledger"])
def test_stored_rows_are_clustered_by_entity(spark, inputs, out, configure, report):
    configure(LARGE_SCALE_CONF)
    books = Books(spark, inputs())
    books.consumption_history = spend_lines(spark, 600)
    books.use_stored(
        "monthly_consumption", books.consumption_history.drop("row_ord", "month_labels")
    )
    assert (
        reports.store_report(report, books, Warehouse(spark, str(out))).count() == 600
    )
    files = [
        pq.ParquetFile(path) for path in (out / "tables" / report).glob("*.parquet")
    ]
    entity_runs = [
        entity
        for file in files
        for entity, _ in groupby(file.read()["billingId"].to_pylist())
    ]
    assert len(entity_runs) == 50
    assert {
        file.metadata.row_group(0).column(0).compression
        for file in files
        if file.num_row_groups
    } == {"ZSTD"}


@pytest.mark.parametrize("key", [LEDGER_KEY, ENTITY_MONTH_KEY])
@pytest.mark.parametrize("crowd", ["0", "NULL"])
def test_skewed_entity_is_reduced_before_shuffle(spark, configure, key, crowd):
    configure(LARGE_SCALE_CONF)
    history_df = spend_lines(spark, 30_000, f"if(id < 600, id DIV 24, {crowd})")
    current_df = history_df.filter("row_ord IN (5, 100, 700)").drop("row_ord")
    clustered_df = ledger.clustered_ledger(history_df, current_df, key)
    assert rows(clustered_df) == rows(
        ledger.consumption_ledger(history_df, current_df, key)
    )
    assert largest_shuffle(clustered_df) < 700
