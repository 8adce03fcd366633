"""Parse raw CRM responses, each a JSON envelope with an array of organizations in `data`."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    isnotnull,
    isnull,
    posexplode,
    struct,
    when,
    zip_with,
)

from ledgerloom.functions import quoted
from ledgerloom.functions.documents import is_object, with_parsed_document
from ledgerloom.schemas import text_struct


def validate_pages(pages: DataFrame) -> DataFrame:
    """Add each page's `organizations` and its validation status, `verdict`.

    A page is `unreadable` unless it is one complete JSON object, and `no_data` if it has no `data` array.
    """
    org_objects = F.filter("document.data", is_object)
    status = (
        when(isnull("document"), "unreadable")
        .when(isnull("organizations"), "no_data")
        .otherwise("ok")
    )
    parsed = with_parsed_document(
        pages, "body", "struct<data: array<variant>>"
    ).withColumn("organizations", org_objects)
    return parsed.withColumn("verdict", status).drop("document")


def rejected_pages(validated_pages: DataFrame) -> DataFrame:
    """Return the pages that have no array of organizations, with their raw body and `verdict`."""
    return validated_pages.filter("verdict <> 'ok'").select(
        "page_id", "fetched_at", "verdict", "body"
    )


def organizations(pages: DataFrame, field_keys: Mapping[str, str]) -> DataFrame:
    """Return one row per organization with its page, `position` and CRM fields mapped to named string columns.

    `account` is the `name` field of the account manager object. Missing fields are null.
    """
    keys = {name: quoted(key) for name, key in field_keys.items()}
    schema = text_struct(*dict.fromkeys(field_keys.values()))
    # The parsed document identifies which elements and managers are objects; field values come from the raw JSON.
    envelope_schema = (
        f"struct<data: array<struct<{keys['account']}: struct<_: boolean>>>>"
    )

    def parse_element(element: Column, raw_json: Column) -> Column:
        return struct(
            element.alias("parsed"), from_json(raw_json, schema).alias("fields")
        )

    elements = zip_with(
        "document.data", from_json("body", "data array<string>")["data"], parse_element
    )
    values = {name: col(f"element.fields.{key}") for name, key in keys.items()}
    manager_name = from_json(values["account"], "name string")["name"]
    values["account"] = when(
        isnotnull(f"element.parsed.{keys['account']}"), manager_name
    )
    return (
        with_parsed_document(pages, "body", envelope_schema)
        .select(
            "page_id", "fetched_at", posexplode(elements).alias("position", "element")
        )
        .filter("element.parsed IS NOT NULL")
        .select(
            "page_id",
            "fetched_at",
            "position",
            *(value.alias(name) for name, value in values.items()),
        )
    )
