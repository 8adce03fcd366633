"""Test that jobs avoid redundant table scans. The malformed input records are synthetic."""

from collections import Counter
from pathlib import Path

from pyspark.sql.functions import expr

from ledgerloom import Books, Warehouse
from ledgerloom.jobs import feeds
from ledgerloom.jobs.full_run import PipelineRun
from ledgerloom.plans import ledger, portfolio
from ledgerloom.plans.publication import manifest
from ledgerloom.sources import supplied
from ledgerloom.storage.keyed_table import REMOVED, KeyedTable
from tests.support import (
    multiset,
    bill,
    bill_document,
    feed_line,
    make_df,
    oid,
    organization,
    page,
    rows,
    write_table,
)


def count_calls(monkeypatch, *targets):
    """Patch each (owner, name) target and return a Counter that tracks calls by function name."""
    calls = Counter()

    def spy_on(owner, name):
        original = getattr(owner, name)
        monkeypatch.setattr(
            owner,
            name,
            lambda *args, **kwargs: calls.update([name]) or original(*args, **kwargs),
        )

    for owner, name in targets:
        spy_on(owner, name)
    return calls


def rows_scanned(spark, action):
    """Run an action and return the number of rows it reads from files."""
    sc = spark.sparkContext
    job_group = f"scans-{id(action)}"
    sc.setJobGroup(job_group, "")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage).inputRecords() for stage in stages
    )


def test_initial_refresh_computes_feed_independent_results_once(
    spark, inputs, out, monkeypatch
):
    data_dir = inputs(
        bills=[bill(_id=oid(1)), bill(None), bill(when=None)],
        crm_pages=[
            page(1, [organization(), organization(), organization(None)]),
            page(2, None),
        ],
        bill_export=[feed_line(1, bill_document(1, amount=7)), feed_line(2, None)],
    )
    targets = (
        (portfolio, "crm_portfolio"),
        (supplied, "parse_records"),
        (ledger, "in_crowded_group"),
    )
    calls = count_calls(monkeypatch, *targets, (type(spark.range(0)), "count"))
    statuses = []
    overview = feeds.refresh_reports(spark, data_dir, str(out), notify=statuses.append)
    assert calls == {"crm_portfolio": 1, "parse_records": 2, "in_crowded_group": 1}
    assert rows(overview, "totalAmount", "account") == multiset((7, "Mo"), (7, "Mo"))
    step_metrics = {
        step["step"]: (step["row_count"], step.get("total_amount"))
        for step in statuses[-1]["steps"]
    }
    assert (step_metrics["crm_portfolio"], step_metrics["account_overview"]) == (
        (3, None),
        (2, "14.00"),
    )
    manifest_df = spark.read.parquet(f"{out}/published/*/manifest")
    row_counts = {
        folder.name: spark.read.parquet(str(folder)).count()
        for folder in out.glob("published/*/*")
    }
    assert rows(manifest_df, "name", "row_count") == multiset(
        *(entry for entry in row_counts.items() if entry[0] != "manifest")
    )


def test_manifest_scans_only_destinations_without_known_row_counts(spark, out):
    warehouse = Warehouse(spark, str(out))
    tables = {
        name: warehouse.save(name, spark.range(size))
        for name, size in {"a": 100, "b": 3, "c": 0}.items()
    }
    manifest_df = manifest(spark, tables | {"d": None}, ["d"], {"a": 100, "c": 0})
    assert rows_scanned(spark, manifest_df.collect) < 100
    assert rows(manifest_df, "name", "row_count", "cell_count") == multiset(
        ("a", 100, 101), ("b", 3, 4), ("c", 0, 1), ("d", None, None)
    )


def test_run_does_not_reuse_steps_when_input_files_change(spark, inputs, out):
    data_dir = inputs()
    warehouse = Warehouse(spark, str(out))
    previous_run = PipelineRun(Books(spark, data_dir), warehouse)
    warehouse.save_record("runs/000001/steps/crm_portfolio.json", {"status": "success"})
    write_table(
        Path(data_dir) / "crm_pages.parquet", "crm_pages", [page(1, [organization()])]
    )
    PipelineRun(Books(spark, data_dir), warehouse).build_on(previous_run)
    assert not (out / "runs/000002/steps").exists()


def test_unchanged_month_partitions_are_scanned_once(spark, out):
    schema = "k int, v string"
    initial_df = make_df(
        spark,
        schema,
        [(1, "a"), (1, "a"), (13, "b"), (13, "b"), (None, "c"), *[(2, None)] * 500],
    )
    month = expr("make_date(2025, k % 12, 1)")
    table = KeyedTable(
        Warehouse(spark, str(out)), "t", ["k"], initial_df.schema, month=month
    )
    table.create(initial_df)
    table.upsert(make_df(spark, schema, []))
    assert rows(table.read()) == rows(initial_df)
    changes = [(1, None, False), (3, "new", False), (None, None, True)]
    table.upsert(make_df(spark, f"{schema}, {REMOVED} boolean", changes))
    assert rows(table.read()) == multiset(
        (1, None), (13, "b"), (13, "b"), (3, "new"), *[(2, None)] * 500
    )
    assert 500 < rows_scanned(spark, lambda: table.read().collect()) < 600
