"""Consistency checks across companies, billing entities and CRM accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    equal_null,
    explode,
    expr,
    isnotnull,
    isnull,
    when,
)

from ledgerloom.functions.arrays import matching_labels
from ledgerloom.functions.ids import object_id
from ledgerloom.functions.text import normalize_name
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.similarity import find_similar_texts
from ledgerloom.plans.books import Books
from ledgerloom.plans.portfolio import ACTIVE, INACTIVE
from ledgerloom.schemas import LIVE_COMPANY
from ledgerloom.settings import DEFAULTS, Settings
from ledgerloom.storage.scratch import materialize


def company_id_validation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the company ids, by source, that would abort a strict run or silently fail to join to a company."""
    books = Books(spark, data_dir, settings)
    referenced_ids = (
        books.billings.selectExpr("'billings' AS source", "companyId AS company_id")
        .union(books.consumption_history.selectExpr("'history'", "companyId"))
        .union(books.crm_portfolio.selectExpr("'crm'", "societyId"))
        .groupBy("source", "company_id")
        .agg(count("*").alias("row_count"))
        .withColumn("canonical", object_id("company_id"))
    )
    problem = (
        when(isnull("company_id"), "missing")
        .when(isnull("canonical"), "malformed")
        .when(isnull("known"), "unknown")
        .when(expr("company_id <> canonical"), "upper_case")
    )
    return (
        lookup_join(
            referenced_ids,
            books.societies.selectExpr("_id AS canonical", "true AS known"),
            ["canonical"],
            "left",
        )
        .select("source", "company_id", problem.alias("problem"), "row_count")
        .filter("problem IS NOT NULL")
    )


def entity_source_mismatches(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the billings collection with the copies embedded in companies, which feed different reports.

    If an entity is duplicated in a company's array, the first occurrence is used.
    """
    books = Books(spark, data_dir, settings)
    collection = books.billings.selectExpr(
        "lower(companyId) AS societyId",
        "_id AS entity_id",
        "struct(raison, address, status) AS stored",
    )
    embedded = (
        books.societies.selectExpr(
            "_id AS societyId", "posexplode(billings) AS (place, entity)"
        )
        .filter("entity._id IS NOT NULL")
        .groupBy("societyId", expr("entity._id AS entity_id"))
        .agg(
            expr(
                "min_by(struct(entity.raison, entity.address, entity.status), place) AS copy"
            )
        )
    )
    field_paths = {"raison": "raison", "address": "address.label", "status": "status"}
    is_matched = isnotnull("stored") & isnotnull("copy")
    problems = {
        "only_collection": isnull("copy"),
        "only_embedded": isnull("stored"),
        **{
            name: is_matched & ~equal_null(f"stored.{path}", f"copy.{path}")
            for name, path in field_paths.items()
        },
    }
    return collection.join(embedded, ["societyId", "entity_id"], "full").select(
        "societyId", "entity_id", explode(matching_labels(problems)).alias("problem")
    )


def crm_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile companies with the CRM, flagging accounts missing on either side and status mismatches."""
    books = Books(spark, data_dir, settings)
    companies = books.societies.selectExpr(
        "_id AS societyId", "status", f"status <=> {LIVE_COMPANY} AS live"
    )
    is_live = col("live")
    crm_status = col("company_status")
    finding = (
        when(is_live.isNull(), "no_company")
        .when(isnull("crm_rows"), "no_account")
        .when(is_live & (crm_status == INACTIVE), "live_but_inactive")
        .when(~is_live & (crm_status == ACTIVE), "closed_but_active")
        .otherwise("ok")
    )
    return companies.join(books.current_accounts, "societyId", "full").select(
        "societyId", "status", "company_status", finding.alias("finding")
    )


def crm_name_matching(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Suggest companies by fuzzy name match for CRM accounts whose company id is missing or invalid."""
    books = Books(spark, data_dir, settings)
    return suggest_companies(books.crm_portfolio, books.societies)


def suggest_companies(
    portfolio: DataFrame, societies: DataFrame, threshold: float = 0.7
) -> DataFrame:
    """Pair each unmatched CRM name with every company whose name has a trigram similarity of at least `threshold`."""
    companies = societies.select(
        expr("_id AS societyId"), "name", normalize_name("name").alias("right_text")
    )
    unmatched = lookup_join(
        portfolio, companies.select("societyId"), ["societyId"], "left_anti"
    )
    crm_names = materialize(
        unmatched.selectExpr("societyName AS crm_name")
        .distinct()
        .withColumn("left_text", normalize_name("crm_name"))
    )
    pairs = find_similar_texts(
        crm_names.selectExpr("left_text AS text"),
        companies.selectExpr("right_text AS text"),
        threshold,
    )
    return lookup_join(
        lookup_join(pairs, crm_names, ["left_text"]), companies, ["right_text"]
    ).select("crm_name", "societyId", "name", "similarity")
