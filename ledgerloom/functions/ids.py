"""ObjectId helpers. An ObjectId has 24 hex digits; the first eight encode its creation time in Unix seconds."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    conv,
    lit,
    lower,
    rlike,
    substring,
    timestamp_seconds,
    when,
)

from ledgerloom.functions import ColumnOrName
from ledgerloom.functions.dates import utc_month


def is_object_id(text: ColumnOrName) -> Column:
    """Check whether a string is exactly 24 hex digits (case-insensitive). Null input returns null."""
    # `$` would also accept a trailing newline.
    return rlike(text, lit(r"\A[0-9a-fA-F]{24}\z"))


def object_id(text: ColumnOrName) -> Column:
    """Normalize an ObjectId to its canonical lowercase form, returning null if it is invalid."""
    return when(is_object_id(text), lower(text))


def stored_at(identifier: ColumnOrName) -> Column:
    """Extract a document's creation timestamp from its id, returning null if the id does not encode one."""
    hex_seconds = substring(identifier, 1, 8)
    return when(
        hex_seconds.rlike(r"\A[0-9a-fA-F]{8}\z"),
        timestamp_seconds(conv(hex_seconds, 16, 10).cast("bigint")),
    )


def object_id_month(identifier: ColumnOrName = "_id") -> Column:
    """Return a document's UTC creation month from its id. Unlike other fields, it is stable across versions."""
    return utc_month(stored_at(identifier))
