"""Recovery drills: verify on real inputs and storage that a run handles interruptions and missing external files."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.folders import open_folders
from ledgerloom.jobs.full_run import Hook, PipelineRun
from ledgerloom.jobs.publishing import ENTITY_LISTS_ROOT, REPORTS_ROOT, Publisher
from ledgerloom.jobs.reports import table_name
from ledgerloom.settings import DEFAULTS, Settings
from ledgerloom.storage.scratch import scratch_folder
from ledgerloom.storage.warehouse import Warehouse


class _FaultInjectingWarehouse(Warehouse):
    """Injects a worst-case failure for one report: after its files are staged but before they are promoted."""

    def __init__(self, spark: SparkSession, root: str, report: str) -> None:
        super().__init__(spark, root)
        self._report = report

    def promote(self, staged: str, name: str) -> None:
        if name == table_name(self._report):
            raise InterruptedError(
                f"the recovery drill stopped the run during {self._report}"
            )
        super().promote(staged, name)


def full_run_restart(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    stop_during: str = "tariff_report",
) -> DataFrame:
    """Interrupt a full run during one report, restart it, and return which attempt produced each step's output."""
    books, warehouse = open_folders(spark, data_dir, out_dir, settings)
    PipelineRun(
        books, _FaultInjectingWarehouse(spark, warehouse.root, stop_during)
    ).execute()
    restarted_run = PipelineRun(
        *open_folders(spark, data_dir, warehouse.root, settings)
    )
    restarted_run.finish()
    return restarted_run.steps().select(
        "step_no", "step", "attempt", "row_count", "total_amount"
    )


def publish_supplied_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    notify: Hook | None = None,
) -> DataFrame:
    """Publish the warning file, run without external files, and return the manifest of all seven destinations.

    The two external reports are marked `absent`, and their destinations are left unchanged.
    """
    books, warehouse = open_folders(spark, data_dir, out_dir, settings)
    if books.is_supplied("warning"):
        Publisher(books, warehouse).supplied_report("warning")
    missing_files_settings = replace(settings, supplied_dir=scratch_folder(spark))
    PipelineRun(
        *open_folders(spark, data_dir, warehouse.root, missing_files_settings)
    ).finish(notify)
    return warehouse.load(f"{REPORTS_ROOT}/manifest").union(
        warehouse.load(f"{ENTITY_LISTS_ROOT}/manifest")
    )
