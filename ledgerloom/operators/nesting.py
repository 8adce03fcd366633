"""Collect each group's ids into a single array or string, for consumers that need a nested result.

Ids are first collected and sorted in parallel, in pages of bounded size; the final step only concatenates the
pages. That still produces one value per key, so use the pages directly if a group may not fit in one row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    collect_list,
    expr,
    flatten,
    sort_array,
    struct,
)


def collect_id_pages(
    df: DataFrame, key: str, id_col: str, page_span: int = 65_536
) -> DataFrame:
    """Collect each key's integer ids (assumed unique) into sorted `ids` arrays, one per `page` of width `page_span`."""
    page = expr(f"({id_col} - pmod({id_col}, {page_span})) DIV {page_span}").alias(
        "page"
    )
    return df.groupBy(key, page).agg(sort_array(collect_list(id_col)).alias("ids"))


def pages_as_lists(pages: DataFrame, key: str) -> DataFrame:
    """Concatenate each key's pages into one ascending `ids` array."""
    return pages.groupBy(key).agg(flatten(_collect_in_page_order("ids")).alias("ids"))


def pages_as_texts(pages: DataFrame, key: str) -> DataFrame:
    """Return each key's ids as ascending, comma-separated `text`, with their `count`."""
    rendered = pages.withColumn(
        "text", expr("array_join(CAST(ids AS array<string>), ',')")
    )
    text = array_join(_collect_in_page_order("text"), ",")
    return rendered.groupBy(key).agg(
        F.sum(array_size("ids")).alias("count"), text.alias("text")
    )


def _collect_in_page_order(column: str) -> Column:
    return sort_array(collect_list(struct("page", column)))[column]
