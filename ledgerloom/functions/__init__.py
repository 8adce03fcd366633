"""Column expressions. All of them use only built-in Spark functions, so they run inside the JVM."""

from pyspark.sql import Column

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote a column name so Spark treats it literally, even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"
