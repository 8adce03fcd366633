"""The scheduled pipeline run: build, write and publish every report, and record the run status.

Each run has a numbered directory in `runs/`. A step is checkpointed there only after its outputs are
written, and every attempt ends with a status record. If the latest run is incomplete and its inputs and
settings are unchanged, the next attempt resumes it from the first step without a checkpoint.
"""

from __future__ import annotations

import logging
import traceback
from collections.abc import Callable
from dataclasses import replace
from datetime import datetime, timezone
from functools import cache
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import count

from ledgerloom.folders import open_folders
from ledgerloom.functions.amounts import sum_counts, total
from ledgerloom.jobs.id_checks import MalformedCompanyIds
from ledgerloom.jobs.publishing import Publisher
from ledgerloom.jobs.reports import store_monthly_consumption, store_report, table_name
from ledgerloom.plans.books import Books
from ledgerloom.settings import DEFAULTS, Settings
from ledgerloom.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

Record = dict[str, Any]
Hook = Callable[[Record], None]

STEPS = (
    "monthly_consumption",
    "conformed_consumption",
    "consumption_ledger",
    "company_base",
    "crm_portfolio",
    "tariff_report",
    "billing_entities",
    "publish_entity_lists",
    "account_overview",
    "publish_reports",
)

_INPUTS = (
    "bills",
    "billings",
    "societies",
    "consumption_history",
    "crm_pages",
    "csv_records",
)
_PUBLISHING_STEPS = {
    "publish_entity_lists": Publisher.entity_lists,
    "publish_reports": Publisher.all_reports,
}
# Steps that do not depend on bills or companies.
_REUSABLE_STEPS = ("crm_portfolio",)

_STATUS_SCHEMA = """
    steps array<struct<
        step_no: int, step: string, status: string, attempt: int,
        row_count: bigint, total_amount: decimal(28,2), bad_rows: bigint, message: string
    >>
"""


class PipelineRun:
    """A single attempt of the scheduled pipeline run.

    `revision` identifies the version of any tables that `books` reads from outside its input directory.
    """

    def __init__(self, books: Books, warehouse: Warehouse, revision: str = "") -> None:
        self._books = books
        self._warehouse = warehouse
        self._inputs = books.fingerprint(_INPUTS, books.settings.to_record())
        fingerprint = self._inputs + revision
        run_number = max(_run_numbers(warehouse), default=0)
        first_attempt = (
            warehouse.load_record(f"{_run_folder(run_number)}/starts/1.json") or {}
        )
        if first_attempt.get("fingerprint") != fingerprint or _is_finished(
            warehouse, run_number
        ):
            run_number += 1
        self._folder = _run_folder(run_number)
        self.attempt = (
            len(warehouse.files.names(warehouse.path(f"{self._folder}/starts"))) + 1
        )
        attempt_record = {
            "started_at": _now(),
            "fingerprint": fingerprint,
            "settings": books.settings.to_record(),
        }
        warehouse.save_record(
            f"{self._folder}/starts/{self.attempt}.json", attempt_record
        )

    def build_on(self, completed_run: PipelineRun) -> None:
        """Reuse results that do not depend on bills or companies from a completed run in the same output directory.

        Does nothing if the input files or settings have changed since that run started.
        """
        if completed_run._inputs != self._inputs:
            return
        self._books.take_over(completed_run._books)
        for step in _REUSABLE_STEPS:
            self._warehouse.save_record(
                self._step_name(step),
                self._warehouse.load_record(completed_run._step_name(step)),
            )

    def execute(self, notify: Hook | None = None) -> Record:
        """Run the steps in order, skipping the remaining ones after a failure.

        The status record is saved, passed to `notify` and returned.
        """
        status = {
            "status": "success",
            "message": "OK",
            "attempt": self.attempt,
            "steps": [],
        }
        for step_number, step in enumerate(STEPS, start=1):
            result: Record = {"status": "skipped"}
            if status["status"] == "success":
                try:
                    result = self._reuse(step) or self._perform(step)
                except Exception as error:
                    log.error("step %s failed: %s", step, error)
                    bad_rows = (
                        error.bad_rows
                        if isinstance(error, MalformedCompanyIds)
                        else None
                    )
                    result = {
                        "status": "failed",
                        "message": str(error),
                        "bad_rows": bad_rows,
                    }
                    status |= {"status": "failure", "message": traceback.format_exc()}
            status["steps"].append({"step_no": step_number, "step": step, **result})
        status["ended_at"] = _now()
        self._warehouse.save_record(self._status_name, status)
        if notify:
            notify(status)
        return status

    def finish(self, notify: Hook | None = None) -> None:
        """Call `execute` and raise if the run fails. Intended for callers that read the outputs afterwards."""
        status = self.execute(notify)
        if status["status"] != "success":
            raise RuntimeError(f"the run failed:\n{status['message']}")

    def steps(self) -> DataFrame:
        """Return one row per step from this attempt's status record."""
        status_df = self._books.spark.read.schema(_STATUS_SCHEMA).json(
            self._warehouse.path(self._status_name)
        )
        return status_df.selectExpr("inline(steps)")

    @property
    def _status_name(self) -> str:
        return f"{self._folder}/status/{self.attempt}.json"

    def _step_name(self, step: str) -> str:
        return f"{self._folder}/steps/{step}.json"

    def _reuse(self, step: str) -> Record | None:
        result = self._warehouse.load_record(self._step_name(step))
        if result and step not in _PUBLISHING_STEPS:
            self._books.use_stored(step, self._warehouse.load(table_name(step)))
        return result

    def _perform(self, step: str) -> Record:
        log.info("running step %s", step)
        if step in _PUBLISHING_STEPS:
            manifest = _PUBLISHING_STEPS[step](Publisher(self._books, self._warehouse))
            metrics = (
                manifest.filter("status = 'published'")
                .agg(sum_counts("row_count").alias("row_count"))
                .first()
            )
        elif step == "monthly_consumption":
            metrics = _compute_metrics(
                store_monthly_consumption(self._books, self._warehouse)
            )
        else:
            get_metrics = cache(_compute_metrics)
            stored = store_report(
                step, self._books, self._warehouse, lambda df: get_metrics(df).row_count
            )
            metrics = get_metrics(stored)
            self._books.row_counts[step] = metrics.row_count
        result = {"status": "success", "attempt": self.attempt, **metrics.asDict()}
        self._warehouse.save_record(self._step_name(step), result)
        return result


def _compute_metrics(stored: DataFrame) -> Row:
    # An `Observation` would avoid this single-column scan, but in Spark 4.1 using one prevents the session
    # from applying fitted models.
    amount_aggs = (
        [total("totalAmount").cast("string").alias("total_amount")]
        if "totalAmount" in stored.columns
        else []
    )
    return stored.agg(count("*").alias("row_count"), *amount_aggs).first()


def has_finished_run(warehouse: Warehouse) -> bool:
    """Return whether any run in this output directory completed all of its steps."""
    return any(
        _is_finished(warehouse, run_number) for run_number in _run_numbers(warehouse)
    )


def _is_finished(warehouse: Warehouse, run_number: int) -> bool:
    return warehouse.has(f"{_run_folder(run_number)}/steps/{STEPS[-1]}.json")


def _run_numbers(warehouse: Warehouse) -> list[int]:
    return [int(name) for name in warehouse.files.names(warehouse.path("runs"))]


def _run_folder(run_number: int) -> str:
    return f"runs/{run_number:06d}"


def _now() -> str:
    return datetime.now(timezone.utc).isoformat(timespec="seconds")


def full_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    notify: Hook | None = None,
) -> DataFrame:
    """Build, write and publish every report; return each step's status, row count and total amount.

    A report whose external input file is missing is left unchanged and marked `absent` in the manifest. `notify` is
    called with the status record on both success and failure, for example to send it by email.
    """
    run = PipelineRun(*open_folders(spark, data_dir, out_dir, settings))
    run.execute(notify)
    return run.steps().select("step_no", "step", "status", "row_count", "total_amount")


def full_run_strict(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    notify: Hook | None = None,
) -> DataFrame:
    """Run the pipeline, stopping at the first step that finds a malformed company id and reporting the error."""
    run = PipelineRun(
        *open_folders(spark, data_dir, out_dir, replace(settings, strict_ids=True))
    )
    run.execute(notify)
    return run.steps().select("step_no", "step", "status", "bad_rows", "message")
