"""Typed parsing of JSON documents, including the `$oid`, `$date` and number wrappers of Extended JSON.

Documents are parsed into a VARIANT, which preserves the JSON type of every value. This distinguishes the
number `12.5` from the string `"12.5"`, and lets a field with a type mismatch become null while the rest loads.
Non-ASCII strings are reparsed with `from_json`, because Spark decodes VARIANT strings with the JVM's
default charset, which corrupts accented characters on machines without a UTF-8 locale.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    concat,
    explode_outer,
    from_json,
    isnotnull,
    length,
    lit,
    map_from_entries,
    map_keys,
    octet_length,
    regexp_extract,
    regexp_replace,
    schema_of_variant,
    struct,
    substring_index,
    timestamp_millis,
    transform,
    translate,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from ledgerloom.functions import ColumnOrName, quoted
from ledgerloom.functions.amounts import to_amount
from ledgerloom.functions.ids import object_id
from ledgerloom.functions.text import recode
from ledgerloom.schemas import text_struct

_ISO_INSTANT = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d([.,]\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
)
# Minimum and maximum epoch milliseconds for the years 1 to 9999.
_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)
# Wrappers that canonical Extended JSON uses to encode numbers as strings.
_NUMBER_WRAPPERS = ("$numberInt", "$numberLong", "$numberDouble", "$numberDecimal")


def with_parsed_document(df: DataFrame, json_col: str, schema: str) -> DataFrame:
    """Add a `document` column by parsing `json_col` as `schema`; null unless the input is exactly one JSON object.

    Fields that do not match the schema are null. Duplicate keys are valid JSON and the last value is kept;
    Spark supports this only through a session config, which this function enables.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser ignores trailing content after the first value. To detect it, wrap the input in an array
    # followed by a sentinel, which is the second element only if the input was a single complete value.
    sentinel = xxhash64(json_col)
    parsed = try_parse_json(
        concat(lit("["), json_col, lit(","), sentinel.cast("string"), lit("]"))
    )
    validated = F.filter(
        array(parsed), lambda pair: try_variant_get(pair, "$[1]", "bigint") == sentinel
    )
    # Use a generator so Spark does not repeat the parse in every filter on the document.
    document = explode_outer(
        transform(validated, lambda pair: try_variant_get(pair, "$[0]", schema))
    )
    return df.withColumn("document", document)


def is_object(value: ColumnOrName) -> Column:
    """Check whether a VARIANT is a JSON object."""
    return isnotnull(try_variant_get(value, "$", "struct<_: boolean>"))


def has_field(value: ColumnOrName, name: str) -> Column:
    """Check whether a VARIANT is an object containing the field `name`, even if its value is null."""
    return isnotnull(try_variant_get(value, f"$['{name}']", "variant"))


def value_kind(value: ColumnOrName) -> Column:
    """Return the JSON type of a VARIANT: null, boolean, number, string, array or object."""
    sql_type = substring_index(schema_of_variant(value), "<", 1)
    json_types = {
        "VOID": "null",
        "BOOLEAN": "boolean",
        "STRING": "string",
        "ARRAY": "array",
        "OBJECT": "object",
    }
    return recode(sql_type, json_types, otherwise=lit("number"))


def parse_schema_for(data_type: DataType) -> str:
    """Return the intermediate DDL schema to parse with before `decode` converts the value to `data_type`.

    Strings are read as binary, because any JSON value can be cast to string but only strings to binary. Other
    scalars and ids have several possible representations, so they remain VARIANT.
    """
    if isinstance(data_type, StructType):
        field_schemas = {
            field.name: (
                "variant" if field.name == "_id" else parse_schema_for(field.dataType)
            )
            for field in data_type
        }
        return (
            "struct<"
            + ", ".join(
                f"{quoted(name)}: {schema}" for name, schema in field_schemas.items()
            )
            + ">"
        )
    if isinstance(data_type, ArrayType):
        return f"array<{parse_schema_for(data_type.elementType)}>"
    if isinstance(data_type, MapType):
        return "map<string, binary>"
    return "binary" if isinstance(data_type, StringType) else "variant"


def decode(
    raw: Column, text: Column, data_type: DataType, canonical: bool = False
) -> Column:
    """Decode a value parsed with `parse_schema_for(data_type)`, using its source text. Type mismatches become null.

    `_id` fields may be wrapped ids or plain strings. Maps hold strings and preserve their stored order. Numbers must
    be unwrapped, except that amounts may use `$numberDecimal`; with `canonical`, any number may use any number wrapper.
    """
    if canonical and isinstance(data_type, IntegralType | DecimalType):
        return coalesce(_decode_scalar(raw, data_type), _decode_number(raw, data_type))
    if isinstance(data_type, StructType):
        value = _record(raw, text, data_type, canonical)
    elif isinstance(data_type, ArrayType):
        element_texts = from_json(text, "array<string>")
        value = zip_with(
            raw,
            element_texts,
            lambda element, element_text: decode(
                element, element_text, data_type.elementType, canonical
            ),
        )
    elif isinstance(data_type, MapType):
        value = _evaluate_once(
            from_json(text, "map<string, string>"),
            lambda text_map: _decode_string_map(raw, text_map),
        )
    elif isinstance(data_type, StringType):
        value = _preserve_non_ascii(raw.cast("string"), text)
    else:
        return _decode_scalar(raw, data_type)
    return when(raw.isNotNull(), value)


def extract_object_id(value: ColumnOrName) -> Column:
    """Extract the canonical id from an `{"$oid": ...}` wrapper, returning null for any other VARIANT."""
    return object_id(_extract_string(value, "$.$oid"))


def _preserve_non_ascii(parsed: Column, source_text: Column) -> Column:
    return when(length(parsed) == octet_length(parsed), parsed).when(
        parsed.isNotNull(), source_text
    )


def _evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    return transform(array(expr), func)[0]


def _record(raw: Column, text: Column, schema: StructType, canonical: bool) -> Column:
    def decode_field(field: StructField, field_texts: Column) -> Column:
        if field.name == "_id":
            return coalesce(
                extract_object_id(raw["_id"]),
                _preserve_non_ascii(_extract_string(raw["_id"]), field_texts["_id"]),
            )
        return decode(
            raw[field.name], field_texts[field.name], field.dataType, canonical
        )

    def build_struct(field_texts: Column) -> Column:
        return struct(
            *(decode_field(field, field_texts).alias(field.name) for field in schema)
        )

    field_texts = from_json(text, text_struct(*schema.names))
    # Array fields always need the source text. Otherwise, it is parsed only when a non-ASCII string requires it.
    has_array = any(isinstance(field.dataType, ArrayType) for field in schema)
    return (
        _evaluate_once(field_texts, build_struct)
        if has_array
        else build_struct(field_texts)
    )


def _decode_string_map(raw: Column, text_map: Column) -> Column:
    def decode_entry(key: Column) -> Column:
        is_type_mismatch = array_contains(map_keys(raw), key) & raw[key].isNull()
        return struct(key, when(~is_type_mismatch, text_map[key]))

    return map_from_entries(transform(array_distinct(map_keys(text_map)), decode_entry))


def _decode_scalar(raw: Column, data_type: DataType) -> Column:
    if isinstance(data_type, TimestampType):
        return _decode_timestamp(raw)
    source_type = schema_of_variant(raw)
    converted = raw.try_cast(data_type.simpleString())
    if isinstance(data_type, BooleanType):
        return when(source_type == "BOOLEAN", converted)
    if isinstance(data_type, IntegralType):
        return when(source_type == "BIGINT", converted)
    if isinstance(data_type, DecimalType):
        wrapped_amount = to_amount(try_variant_get(raw, "$.$numberDecimal", "string"))
        return when(is_object(raw), wrapped_amount).when(
            ~source_type.isin("STRING", "BOOLEAN"), converted
        )
    raise TypeError(f"documents hold no values of type {data_type.simpleString()}")


def _decode_number(raw: Column, data_type: DataType) -> Column:
    """Decode a wrapped number, or an integer with a decimal point as written by shells that only support doubles."""

    def parse_number(text: Column) -> Column:
        if isinstance(data_type, DecimalType):
            return to_amount(text)
        return regexp_extract(text, r"\A([+-]?[0-9]+)(?:\.0*)?\z", 1).try_cast(
            data_type.simpleString()
        )

    plain_number = when(value_kind(raw) == "number", raw.try_cast("string"))
    return _evaluate_once(
        coalesce(
            *(_extract_string(raw, f"$.{wrapper}") for wrapper in _NUMBER_WRAPPERS),
            plain_number,
        ),
        parse_number,
    )


def _extract_string(value: ColumnOrName, path: str = "$") -> Column:
    return try_variant_get(value, path, "binary").cast("string")


def _decode_timestamp(value: Column) -> Column:
    text = _extract_string(value, "$.$date")
    # ISO 8601 allows omitted seconds and decimal commas, but Spark parses neither.
    normalized = regexp_replace(
        translate(text, ",", "."), r"(T\d\d:\d\d)(?!:)", "$1:00"
    )
    parsed = coalesce(
        text.try_cast("timestamp_ltz"), normalized.try_cast("timestamp_ltz")
    )
    millis = try_variant_get(value, "$.$date.$numberLong", "string").try_cast("bigint")
    return when(text.rlike(_ISO_INSTANT), parsed).when(
        millis.between(*_MILLIS_RANGE), timestamp_millis(millis)
    )
