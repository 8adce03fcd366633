"""Parse JSON Lines exports of bills, companies or any other document collection."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    expr,
    format_string,
    inline,
    raise_error,
    struct,
    when,
)
from pyspark.sql.types import StructType

from ledgerloom.functions.documents import (
    decode,
    parse_schema_for,
    with_parsed_document,
    extract_object_id,
)
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.merging import keep_last
from ledgerloom.schemas import text_struct

DELIVERY_ORDER = ("landed_at", "line_id")


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse each `line`, adding a `verdict` status and, for `loaded` lines, the typed fields of `schema`.

    A line is `unreadable` unless it is one complete JSON object, and `no_id` if it has no valid `_id.$oid`.
    Only rejected lines retain their raw text.
    """
    fields = when(
        extract_object_id("document._id").isNotNull(),
        decode(col("document"), col("line"), schema),
    )
    return _parse_and_validate(lines, schema, fields)


def parse_dump(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Parse a full collection dump into the `parse_lines` format with a `file` column, skipping blank lines.

    Unlike a feed, a dump does not require ids and may use canonical Extended JSON number wrappers.
    """
    lines = (
        spark.read.text(path)
        .selectExpr("_metadata.file_path AS file", "value AS line")
        .filter("trim(line) <> ''")
    )
    return _parse_and_validate(
        lines, schema, decode(col("document"), col("line"), schema, canonical=True)
    )


def unreadable_lines(
    spark: SparkSession, path: str, files: Collection[str]
) -> DataFrame:
    """Return `file` and `line` for each dump line that is not a JSON object, scanning only `files`."""
    # Validation does not depend on the schema, so skip decoding the collection's fields.
    parsed = parse_dump(spark, path, text_struct("_")).filter(
        col("file").isin(list(files))
    )
    return parsed.filter("verdict <> 'loaded'").select("file", "line")


def _parse_and_validate(
    lines: DataFrame, schema: StructType, fields: Column
) -> DataFrame:
    decoded = struct(
        expr("if(document IS NULL, 'unreadable', 'no_id') AS fault"),
        fields.alias("fields"),
    )
    # A generator decodes each line once regardless of downstream filters and preserves the input's size estimate.
    # With a plain projection, Spark would greatly underestimate the size and might broadcast the whole feed.
    parsed = with_parsed_document(lines, "line", parse_schema_for(schema)).select(
        *lines.columns, inline(array(decoded))
    )
    return parsed.selectExpr(
        *(name for name in lines.columns if name != "line"),
        "if(fields IS NULL, fault, 'loaded') AS verdict",
        "if(fields IS NULL, line, NULL) AS line",
        "fields.*",
    )


def loaded(parsed: DataFrame) -> DataFrame:
    """Return the documents that passed validation."""
    return parsed.filter("verdict = 'loaded'").drop("verdict", "line")


def rejected(parsed: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with their raw text and `verdict`."""
    return parsed.filter("verdict <> 'loaded'").select(
        "line_id", "landed_at", "verdict", "line"
    )


def latest_versions(documents: DataFrame) -> DataFrame:
    """Deduplicate documents by `_id`, keeping the latest delivery and adding a `deliveries` count."""
    return keep_last(documents, ["_id"], DELIVERY_ORDER, count_as="deliveries")


def filter_newer_versions(
    versions: DataFrame, stored: DataFrame, key: str = "_id"
) -> DataFrame:
    """Return versions delivered after the stored row with the same key, attaching that row as the `former` struct.

    A version always counts as newer if there is no stored row or that row has no delivery metadata.
    """
    joined = lookup_join(
        versions, stored.select(key, struct("*").alias("former")), [key], "left"
    )
    return joined.filter(
        struct(*DELIVERY_ORDER) > struct(*(f"former.{name}" for name in DELIVERY_ORDER))
    )


def read_collection(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a full collection from JSON Lines files.

    Malformed lines are not quarantined. They fail the read so that totals never silently omit them.
    """
    parsed = parse_dump(spark, path, schema)
    parse_error = raise_error(
        format_string("%s holds a line that is %s: %.200s", "file", "verdict", "line")
    )
    return parsed.filter(
        when(col("verdict") == "loaded", True).otherwise(parse_error)
    ).select(schema.names)
