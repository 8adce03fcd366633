"""Connected components of linked rows, labeled by their minimum id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from ledgerloom.operators.components import connected_components
from ledgerloom.operators.joins import lookup_join


def smallest_reachable(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add `component_id` to each node: the minimum `first_id` in its connected component.

    `nodes_df` has columns `node` and `first_id`; `edges_df` has `a` and `b`. Each node represents a group of
    exact duplicates, so a large group adds no more to the graph than a single row.
    """
    labels_df = connected_components(edges_df)
    min_ids_df = (
        lookup_join(labels_df, nodes_df.select("node", "first_id"), ["node"])
        .groupBy("component")
        .agg(F.min("first_id").alias("component_id"))
    )
    mapping_df = lookup_join(labels_df, min_ids_df, ["component"]).select(
        "node", "component_id"
    )
    return lookup_join(nodes_df, mapping_df, ["node"], "left").withColumn(
        "component_id", coalesce("component_id", "first_id")
    )
