"""Test the physical plan properties required to scale to large inputs."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from ledgerloom import Books
from ledgerloom.audits.bills import find_copies
from ledgerloom.jobs import feeds
from ledgerloom.operators.joins import salted_left_join, lookup_join
from ledgerloom.operators.similarity import find_similar_texts
from tests.support import (
    bill,
    bill_document,
    feed_line,
    history_line,
    oid,
    organization,
    page,
    rows,
    society,
)

# Disable automatic broadcast joins and lower the AQE thresholds so a few thousand rows make a partition skewed.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(result, executed=False):
        if executed:
            result.toArrow()
        result.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return explain


@pytest.fixture
def skewed(spark, configure):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    configure(LARGE_SCALE_CONF)
    return spark.range(30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "sha1(string(id)) AS v"
    )


@pytest.fixture
def without_adaptive_splits(configure):
    configure(LARGE_SCALE_CONF | {"spark.sql.adaptive.skewJoin.enabled": "false"})


def largest_task_share(result):
    partition_sizes = rows(result.select(spark_partition_id().alias("task")))
    return max(partition_sizes.values()) / partition_sizes.total()


def test_ledger_scans_bills_once_with_pushdown_and_aggregates_before_shuffle(
    spark, samples, plan_of
):
    plan = plan_of(
        Books(spark, str(samples / "sf0.01")).consumption_ledger
    ).splitlines()
    (scan_idx,) = [i for i, line in enumerate(plan) if "/bills.parquet" in line]
    assert re.search(
        r"PushedFilters: .*In\(type.*GreaterThanOrEqual\(createdAt.*LessThan\(createdAt",
        plan[scan_idx],
    )
    assert (
        "ReadSchema: struct<billingId:string,type:string,createdAt:timestamp,price:"
        in plan[scan_idx]
    )
    first_wide_op = next(
        line
        for line in reversed(plan[:scan_idx])
        if re.search("Aggregate|Join|Exchange", line)
    )
    assert "partial_sum" in first_wide_op


def test_nested_company_fields_are_pruned(spark, samples, plan_of):
    read_schema = plan_of(Books(spark, str(samples / "sf0.01")).company_base).partition(
        "ReadSchema"
    )[2]
    assert "subscriptions" in read_schema
    assert not re.search("sabre|billings|corporateCodes|amex", read_schema)


@pytest.fixture
def written(monkeypatch):
    """Capture every DataFrame subsequently written to Parquet, with its full lineage."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def capture_and_write(writer, path):
        written_dfs.append(writer._df)
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    return written_dfs


def largest_shuffle(result):
    """Execute the DataFrame and return the maximum number of records written by a single shuffle."""
    result.toArrow()
    max_records = 0
    nodes = [result._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            max_records = max(
                max_records, node.metrics().apply("shuffleRecordsWritten").value()
            )
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        else:
            nodes += [node.children().apply(i) for i in range(node.children().size())]
    return max_records


@pytest.mark.parametrize(
    "report",
    [
        "bill_feed",
        "society_feed",
        "crm_portfolio",
        "current_accounts",
        "tariff_report",
        "account_overview",
    ],
)
def test_reports_run_in_jvm_and_parse_json_once(
    spark, samples, plan_of, written, report
):
    result = getattr(Books(spark, str(samples / "sf0.001")), report)
    plans = "".join(map(plan_of, [*written, result]))
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|SinglePartition", plans)
    assert plans.count("parseJson") == 1


@pytest.mark.parametrize(
    "job", [feeds.upsert_bills, feeds.refresh_ledger, feeds.ledger_change_feed]
)
def test_incremental_updates_do_not_shuffle_all_bills(
    spark, inputs, configure, written, job
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    feed = [feed_line(n, bill_document(n, amount=1)) for n in range(10)]
    result = job(
        spark, inputs(bills=[bill(_id=oid(n)) for n in range(5_000)], bill_export=feed)
    )
    assert 10 <= max(map(largest_shuffle, [*written, result])) < 50


def test_aqe_splits_skewed_join_between_aggregations_on_join_key(skewed, plan_of):
    joined_df = lookup_join(skewed, skewed.groupBy("k").count(), ["k"], "left")
    assert "skew=true" in plan_of(
        joined_df.groupBy("k").agg({"v": "max", "count": "max"}), executed=True
    )


def test_aqe_splits_skewed_key_in_consecutive_lookup_joins(spark, skewed, plan_of):
    lookup_df = spark.range(30_000).withColumnRenamed("id", "k")
    joined_df = lookup_join(
        lookup_join(skewed, lookup_df.selectExpr("k", "k AS a"), ["k"]),
        lookup_df.selectExpr("k", "k AS b"),
        ["k"],
    )
    assert plan_of(joined_df, executed=True).count("skew=true") == 2


@pytest.mark.parametrize("hot_side", ["left", "right"])
def test_left_join_salts_skewed_key_on_either_side(
    spark, skewed, without_adaptive_splits, hot_side
):
    keys_df = spark.range(30_000).toDF("k")
    join_inputs = (skewed, keys_df) if hot_side == "left" else (keys_df, skewed)
    assert (
        largest_task_share(salted_left_join(*join_inputs, ["k"], min_lane_rows=100))
        < 0.25
    )


def test_left_join_salts_key_skewed_only_in_output(spark, without_adaptive_splits):
    df = spark.range(30_000).selectExpr("if(id % 50 = 0, 0, id) AS k", "id")
    assert (
        largest_task_share(
            salted_left_join(df, df.withColumnRenamed("id", "other"), ["k"])
        )
        < 0.3
    )


def test_large_duplicate_group_is_split_and_yields_one_row_per_duplicate(
    skewed, plan_of
):
    bills_df = skewed.selectExpr(
        "v AS _id",
        "string(k) AS billingId",
        "'receipt' AS type",
        "timestamp_seconds(k) AS createdAt",
        "struct(k AS amount) AS price",
    )
    assert "skew=true" in plan_of(find_copies(bills_df), executed=True)
    assert find_copies(bills_df).count() == 9_999


def test_overview_and_tariff_report_distribute_skewed_company_across_partitions(
    spark, inputs, without_adaptive_splits
):
    books = Books(spark, inputs(societies=[society(n) for n in range(500)]))
    company_id_expr = (
        "format_string('abc%021d', if(id % 3 = 0, 0, id % 500)) AS companyId"
    )
    books.consumption_ledger = spark.range(900_000).selectExpr(
        company_id_expr, "'Acme' AS societyName", "id AS raison"
    )
    assert largest_task_share(books.account_overview) < 0.25
    assert largest_task_share(books.tariff_report) < 0.25


def test_duplicate_crm_rows_are_distributed_across_partitions_by_default(spark, inputs):
    history = [history_line(n, raison=f"Entity {n}") for n in range(250)]
    pages = [page(n, [organization()] * 500) for n in range(8)]
    books = Books(spark, inputs(consumption_history=history, crm_pages=pages))
    for report in (books.account_overview, books.tariff_report):
        partition_sizes = [
            count for _, count in report.groupBy(spark_partition_id()).count().collect()
        ]
        assert sum(partition_sizes) == 1_000_000
        assert max(partition_sizes) < 200_000


def test_similarity_join_prunes_pairs_sharing_only_common_prefix(spark):
    # A full cross join of these names would require 3.6 billion comparisons.
    names_df = spark.range(60_000).selectExpr(
        "concat('acme holding ', substr(sha1(string(id)), 1, 6)) AS text"
    )
    pairs_df = find_similar_texts(names_df, names_df, 0.7)
    assert (
        pairs_df.where("similarity = 1 AND left_text = right_text").count()
        == names_df.distinct().count()
    )
