"""Format reports for publication and build the publication manifest."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import NumericType, StructField

from ledgerloom.functions import quoted
from ledgerloom.functions.amounts import to_amount
from ledgerloom.functions.text import to_text
from ledgerloom.operators.columns import drop_matching, deduplicate_columns
from ledgerloom.settings import DEFAULTS

MERGE_SUFFIX_PATTERN = "_[xy]$"


def prepare_for_publication(
    report: DataFrame, numeric_columns: Collection[str] = DEFAULTS.numeric_columns
) -> DataFrame:
    """Drop duplicate and merge-suffixed columns; cast `numeric_columns` to numbers, the rest to non-null strings."""

    def cast_column(field: StructField) -> Column:
        value = expr(quoted(field.name))
        if field.name not in numeric_columns:
            return to_text(value, field.dataType)
        return value if isinstance(field.dataType, NumericType) else to_amount(value)

    cleaned = drop_matching(deduplicate_columns(report), MERGE_SUFFIX_PATTERN)
    return cleaned.withColumns(
        {field.name: cast_column(field) for field in cleaned.schema}
    ).fillna("")


def manifest(
    spark: SparkSession,
    destinations: Mapping[str, DataFrame | None],
    absent: Collection[str],
    row_counts: Mapping[str, int],
) -> DataFrame:
    """Return each destination's `status` and row, column and cell counts. The cell count includes the header row.

    The status is `absent` for names in `absent`, otherwise `published`. Nonexistent destinations have null counts.
    Only destinations without an entry in `row_counts` are scanned.
    """

    def build_entry(name: str, df: DataFrame | None) -> DataFrame:
        if df is None or name in row_counts:
            count_df = spark.sql(
                "SELECT bigint(:known) AS count", {"known": row_counts.get(name)}
            )
        else:
            count_df = df.groupBy().count()
        return count_df.select(
            lit(name).alias("name"),
            lit("absent" if name in absent else "published").alias("status"),
            col("count").alias("row_count"),
            lit(None if df is None else len(df.columns))
            .cast("int")
            .alias("column_count"),
        )

    entries = reduce(
        DataFrame.unionByName,
        (build_entry(name, df) for name, df in destinations.items()),
    )
    return entries.selectExpr("*", "(row_count + 1) * column_count AS cell_count")
