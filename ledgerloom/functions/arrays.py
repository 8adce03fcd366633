"""Column expressions for extracting values from arrays of structs."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, get, when

from ledgerloom.functions import ColumnOrName


def first_non_null(values: ColumnOrName) -> Column:
    """Return the first non-null array element, or null if there is none.

    For a nested field path such as `subscriptions.name`, this skips structs that lack the field.
    """
    return get(array_compact(values), 0)


def filter_by_field(records: ColumnOrName, field: str, value: str) -> Column:
    """Filter an array to the structs whose `field` equals `value`, preserving order."""
    return F.filter(records, lambda element: element[field] == value)


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in the order given."""
    return array_compact(
        array(*(when(condition, label) for label, condition in conditions.items()))
    )
