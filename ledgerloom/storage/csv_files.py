"""CSV output dialect: UTF-8 with a header row, quotes escaped by doubling, and literal backslashes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "timeZone": "UTC",
}


def write_csv(
    df: DataFrame, path: str, separator: str = ",", compressed: bool = False
) -> None:
    """Write CSV files to a new directory, optionally gzip-compressed.

    Nulls and empty strings are both written as empty cells. Whitespace is preserved.
    """
    df.write.options(**_CSV_OPTIONS, compression="gzip" if compressed else "none").csv(
        path,
        sep=separator,
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_written_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    separator: str = ",",
) -> DataFrame:
    """Read `write_csv` output, as strings unless a schema is given. Only empty cells are null; `NA` is preserved."""
    return spark.read.options(**_CSV_OPTIONS).csv(
        path, schema=schema, sep=separator, multiLine=True, mode="FAILFAST"
    )
