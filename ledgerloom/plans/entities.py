"""Billing entities, which are stored both in their own collection and embedded in company documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, isnotnull, when

from ledgerloom.functions import ColumnOrName
from ledgerloom.functions.ids import is_object_id, object_id
from ledgerloom.operators.joins import lookup_join
from ledgerloom.plans.companies import display_name
from ledgerloom.schemas import INACTIVE_ENTITY
from ledgerloom.settings import DEFAULTS, Settings

# Payment methods in order of precedence: lodged card, direct debit, bank transfer.
PAYMENT_METHODS = ("carte logée", "mandat", "virement")


def with_company(billings: DataFrame, societies: DataFrame) -> DataFrame:
    """Add the company's `societyId` and `name`, dropping rows with a null, malformed or unmatched `companyId`."""
    keyed = billings.withColumn("societyId", object_id("companyId"))
    return lookup_join(
        keyed, societies.selectExpr("_id AS societyId", "name"), ["societyId"]
    )


def entity_companies(billings: DataFrame) -> DataFrame:
    """Return distinct pairs of `billingId` and canonical `societyId`, so a bill joins to each company only once."""
    return (
        billings.select(
            expr("id AS billingId"), object_id("companyId").alias("societyId")
        )
        .dropna()
        .distinct()
    )


def with_malformed_company_id(billings: DataFrame) -> DataFrame:
    """Filter to rows whose `companyId` is non-null but not a valid ObjectId."""
    return billings.filter(~is_object_id("companyId"))


def deactivated_entities(billings: DataFrame) -> DataFrame:
    """Filter to inactive entities, which should no longer be billed."""
    return billings.filter(col("status") == INACTIVE_ENTITY)


def payment_method(mandate: ColumnOrName, card: ColumnOrName) -> Column:
    """Derive the payment method. An empty string counts as a card or mandate, and mandate status is ignored."""
    lodged_card, direct_debit, transfer = PAYMENT_METHODS
    return (
        when(isnotnull(card), lodged_card)
        .when(isnotnull(mandate), direct_debit)
        .otherwise(transfer)
    )


def embedded_entities(societies: DataFrame) -> DataFrame:
    """Explode `billings` into an `entity` column. Companies with a null or empty array produce no rows."""
    return societies.withColumn("entity", explode("billings"))


def billing_entities(societies: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return all embedded entities, regardless of status, with address, mandate and payment method."""
    entities = embedded_entities(
        societies.withColumn("societyName", display_name(settings))
    ).selectExpr(
        "_id AS societyId",
        "societyName",
        "entity.raison",
        "entity.address.label AS address",
        "entity.service",
        "entity.mandatId",
        "entity.status AS mandat_status",
        "settings.amex.cardHolderName AS amex",
    )
    return entities.withColumn("payment", payment_method("mandatId", "amex"))


def inactive_entities(billings: DataFrame, societies: DataFrame) -> DataFrame:
    """Return the deactivated entities in the billings collection with their raw company name."""
    return with_company(deactivated_entities(billings), societies).selectExpr(
        "_id", "name", "raison", "address.label AS address", "status"
    )
