"""Tests for the scheduled full run: outputs, failure handling and restarts."""

import json

import pytest

from ledgerloom import Warehouse
from ledgerloom.cli import main
from ledgerloom.jobs.fiscal_years import close_fiscal_year
from ledgerloom.jobs.full_run import STEPS, full_run, full_run_strict
from ledgerloom.jobs.recovery import full_run_restart
from tests.odd_inputs import EDGE_CASE_TABLES
from tests.support import (
    multiset,
    bill,
    billing,
    data_files,
    collect_ordered,
    rows,
    stored_reports,
    write_table,
)


def read_statuses(out_dir):
    return [
        json.loads(path.read_text())
        for path in sorted(out_dir.glob("runs/*/status/*.json"))
    ]


def test_restarted_run_matches_uninterrupted_run(spark, inputs, tmp_path):
    data_dir = inputs(**EDGE_CASE_TABLES)
    baseline_dir = tmp_path / "unbroken"
    restarted_dir = tmp_path / "restarted"
    notifications = []
    full_run(spark, data_dir, str(baseline_dir), notify=notifications.append)
    assert [
        (notification["status"], notification["message"])
        for notification in notifications
    ] == [("success", "OK")]
    assert read_statuses(baseline_dir) == notifications
    assert (
        len(
            [
                path
                for path in baseline_dir.glob("published/*/*")
                if path.name != "manifest"
            ]
        )
        == 7
    )

    attempts = collect_ordered(
        full_run_restart(spark, data_dir, str(restarted_dir)), "attempt"
    )
    assert attempts == [(1,)] * 5 + [(2,)] * 5
    assert [status["status"] for status in read_statuses(restarted_dir)] == [
        "failure",
        "success",
    ]
    assert not (restarted_dir / "_superseded").exists()
    assert stored_reports(spark, restarted_dir) == stored_reports(spark, baseline_dir)


def test_strict_failure_leaves_downstream_outputs_unchanged(spark, inputs, out):
    data_dir = inputs(
        bills=[bill()],
        billings=[billing(), billing("unbilled", " padded ", status="unactive")],
    )
    full_run(spark, data_dir, str(out))
    files_before = {
        name: data_files(out / name)
        for name in ("published", "tables/account_overview", "tables/tariff_report")
    }

    notifications = []
    steps = collect_ordered(
        full_run_strict(spark, data_dir, str(out), notify=notifications.append),
        "status",
        "bad_rows",
    )
    assert notifications == read_statuses(out)[-1:]
    assert steps == [("success", None)] * 7 + [("failed", 1)] + [("skipped", None)] * 2
    assert [
        data_files(out / name) == files for name, files in files_before.items()
    ] == [True, True, False]
    assert read_statuses(out)[-1]["status"] == "failure"
    assert "MalformedCompanyIds" in read_statuses(out)[-1]["message"]


def test_default_run_preserves_closed_year_and_publishes_without_external_files(
    spark, inputs, tmp_path, out
):
    data_dir = inputs(
        bills=[bill(when="2025-01-01"), bill(when="2025-10-01", amount=7)]
    )
    close_fiscal_year(spark, data_dir, str(out))
    (tmp_path / data_dir / "csv_records.parquet").unlink()
    assert rows(full_run(spark, data_dir, str(out)), "status") == multiset(
        *[("success",)] * 10
    )

    reports_dir = out / "published/reports"
    assert rows(
        spark.read.parquet(str(reports_dir / "conso_updated")), "range", "totalAmount"
    ) == multiset(("2024-2025", 10), ("2025-2026", 7))
    absent_df = spark.read.parquet(str(reports_dir / "manifest")).filter(
        "status = 'absent'"
    )
    assert rows(absent_df, "name", "row_count") == multiset(
        ("warning", None), ("entities_unactive", None)
    )
    assert {path.name for path in reports_dir.iterdir()} == {
        "conso_updated",
        "tarif_nego",
        "entities",
        "manifest",
    }


def test_run_with_missing_inputs_sends_failure_notification(spark, tmp_path, out):
    notifications = []
    full_run(spark, str(tmp_path / "nothing"), str(out), notify=notifications.append)
    assert [notification["status"] for notification in notifications] == ["failure"]


def test_failed_run_resumes_only_if_inputs_are_unchanged(
    spark, inputs, tmp_path, out, monkeypatch
):
    original_save = Warehouse.save

    def fail_on_second_step(warehouse, name, table):
        if name.endswith(STEPS[1]):
            raise OSError("storage is down")
        return original_save(warehouse, name, table)

    monkeypatch.setattr(Warehouse, "save", fail_on_second_step)
    data_dir = inputs(bills=[bill()])
    full_run(spark, data_dir, str(out))
    full_run(spark, data_dir, str(out))
    write_table(tmp_path / data_dir / "bills.parquet", "bills", [bill(), bill()])
    full_run(spark, data_dir, str(out))
    first_steps = [
        (status["attempt"], status["steps"][0]) for status in read_statuses(out)
    ]
    assert [
        (attempt, step["attempt"], step["total_amount"])
        for attempt, step in first_steps
    ] == [
        (1, 1, "10.00"),
        (2, 1, "10.00"),
        (1, 1, "20.00"),
    ]


@pytest.mark.usefixtures("spark")
def test_cli_returns_nonzero_exit_code_on_failed_run(inputs, out, tmp_path):
    (tmp_path / "strict.json").write_text('{"strict_ids": true}')
    data_dir = inputs(bills=[bill()], billings=[billing(company="xyz")])
    assert (
        main(
            [
                "run",
                "full_run",
                "--data",
                data_dir,
                "--out",
                str(out),
                "--settings",
                str(tmp_path / "strict.json"),
            ]
        )
        == 1
    )


def test_cli_writes_result_and_passes_options(spark, inputs, out, capsys):
    data_dir = inputs(bills=[bill()])
    assert (
        main(
            [
                "run",
                "top_companies",
                "--data",
                data_dir,
                "--out",
                str(out),
                "--option",
                "places=1",
            ]
        )
        == 0
    )
    assert rows(
        spark.read.parquet(f"{out}/results/top_companies"), "place", "total_amount"
    ) == multiset((1, 10))
    assert main(["list"]) == 0
    assert "account_overview" in capsys.readouterr().out


@pytest.mark.usefixtures("spark")
def test_cli_watch_processes_stream_backlog(inputs, out, capsys):
    write_table(out / "inbox/bills/first.parquet", "bills", [bill(amount="12.34")])
    assert main(["watch", "daily_spend", "--data", inputs(), "--out", str(out)]) == 0
    assert "12.34" in capsys.readouterr().out
