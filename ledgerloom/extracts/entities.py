"""Extracts of billing entities and their links to companies."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.ids import object_id
from ledgerloom.operators.columns import deduplicate_columns
from ledgerloom.operators.joins import lookup_join
from ledgerloom.plans.books import Books
from ledgerloom.plans.entities import (
    deactivated_entities,
    embedded_entities,
    payment_method,
    with_company,
)
from ledgerloom.settings import DEFAULTS, Settings


def deactivated_billings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all deactivated entities, including those the published list omits because no company matches."""
    return deactivated_entities(Books(spark, data_dir, settings).billings).drop(
        "address"
    )


def entity_directory(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the embedded entities without payment details, with the legal name as the first column."""
    redacted_entities = Books(spark, data_dir, settings).billing_entities.drop(
        "mandatId", "mandat_status", "amex", "payment"
    )
    return redacted_entities.select("raison", *redacted_entities.drop("raison").columns)


def entity_company_ids(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each entity's raw company id and its canonical form, which is null for malformed ids."""
    billings = Books(spark, data_dir, settings).billings
    return billings.select(
        "_id", "companyId", object_id("companyId").alias("societyId")
    )


def entities_with_companies(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the entities that match a company, with the company's id and name."""
    books = Books(spark, data_dir, settings)
    return with_company(books.billings, books.societies).drop("address")


def entities_with_sales_contacts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join each entity to its live company's attributes, keeping the entity's column when names collide."""
    books = Books(spark, data_dir, settings)
    entities = books.billings.drop("address").withColumn(
        "societyId", object_id("companyId")
    )
    return deduplicate_columns(lookup_join(entities, books.company_base, ["societyId"]))


def embedded_entity_ids(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Explode each company's embedded entity array into one row per element."""
    entities = embedded_entities(Books(spark, data_dir, settings).societies)
    return entities.selectExpr(
        "_id AS societyId", "entity._id AS entity_id", "entity.raison", "entity.status"
    )


def entity_payment_methods(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each embedded entity's payment method, with the entity id that the published list omits."""
    entities = embedded_entities(Books(spark, data_dir, settings).societies)
    entities_with_payment = entities.withColumn(
        "payment", payment_method("entity.mandatId", "settings.amex.cardHolderName")
    )
    return entities_with_payment.selectExpr(
        "_id AS societyId", "entity._id AS entity_id", "payment"
    )
