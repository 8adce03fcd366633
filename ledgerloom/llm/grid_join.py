"""Near-duplicate embedding detection with an epsilon grid order join (Böhm, Braunmüller, Krebs and Kriegel, 2001).

For unit vectors, a cosine similarity threshold is equivalent to a Euclidean distance threshold, epsilon. Vectors
are sorted by their cell in an epsilon-wide grid over the leading principal axes. Intervals in this order have
small bounding boxes, and two intervals whose boxes are more than epsilon apart cannot contain a matching pair.
The algorithm starts with a self-join of each group and splits intervals recursively, pruning such pairs: first
in Spark, down to bounded-size blocks, then within the task for each block pair. Pruning never loses a match.

Exact duplicates are collapsed into one row with a count. Tasks emit link counts and a spanning forest instead of
all pairs. Pruning depends on the data and is less effective for vectors spread evenly over many dimensions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    exists,
    expr,
    floor,
    forall,
    lit,
    shiftleft,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from ledgerloom.llm.batches import expand_counts
from ledgerloom.llm.clusters import smallest_reachable
from ledgerloom.llm.ranges import KeyRanges
from ledgerloom.operators.components import union_components
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.ordered import running_sums
from ledgerloom.storage.scratch import materialize

# Limit PCA to this many dimensions to bound the covariance matrix size. Cosine similarity uses all dimensions.
_AXIS_COORDINATES = 1024
_FAN_OUT = 8
_LEAF_ROWS = 256
# Prevents rounding errors in the projection from pruning a pair right at the threshold.
_TOLERANCE = 1e-7
_GROUP_KEYS = ["label", "width"]


def link_embeddings(
    df: DataFrame, min_cosine: float = 0.98, n_axes: int = 12, block_rows: int = 4096
) -> DataFrame:
    """Return `n_links`, `component_id` and `kept` for each input row of `vec_id`, `embedding` and `label`.

    Rows are linked if they have the same label and vector length, and a double-precision cosine similarity of at
    least `min_cosine`. A row has no links if its label is null, or its vector is null, zero or contains a null or
    non-finite value. `component_id` is the smallest id in the row's connected component, and the row with that id
    is marked `kept`. Duplicate rows are all returned and link to each other. Rows with a null id can be linked,
    but are never marked `kept`.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must be between -1 and 1")
    epsilon = math.sqrt(2 - 2 * min_cosine) + _TOLERANCE
    hashed = df.select(
        expr("bigint(vec_id) AS vec_id"),
        "label",
        "embedding",
        _content_hash().alias("node"),
    )
    deduped = materialize(
        hashed.dropna(subset=["node"])
        .groupBy("node", "label", "embedding")
        .agg(count("*").alias("copies"), F.min("vec_id").alias("first_id"))
        .withColumn("width", size("embedding"))
    )
    blocks = _grid_order_blocks(deduped, epsilon, n_axes, block_rows)

    def join_block_pair(block_pair: pa.Table) -> pa.Table:
        return _join_blocks(block_pair, min_cosine, epsilon)

    matches = materialize(
        lookup_join(
            _candidate_block_pairs(blocks, epsilon),
            blocks.select("block", "members"),
            ["block"],
        )
        .groupBy("ours", "theirs")
        .applyInArrow(join_block_pair, "node string, links long, leader string")
    )
    nodes = smallest_reachable(
        deduped.select("node", "copies", "first_id"),
        matches.selectExpr("leader a", "node b"),
    )
    nodes = lookup_join(
        nodes,
        matches.groupBy("node").agg(F.sum("links").alias("links")),
        ["node"],
        "left",
    )
    component_id = coalesce("component_id", "vec_id")
    return lookup_join(hashed.select("vec_id", "node"), nodes, ["node"], "left").select(
        "vec_id",
        expr("coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links"),
        component_id.alias("component_id"),
        coalesce(col("vec_id") == component_id, lit(False)).alias("kept"),
    )


def _content_hash() -> Column:
    """Return a 128-bit hash of the label and embedding, or null if the row is not eligible for linking."""
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        col("label").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    hash_parts = (F.hex(xxhash64(lit(seed), "label", "embedding")) for seed in range(2))
    return when(is_valid, concat_ws("-", *hash_parts))


def _grid_order_blocks(
    deduped: DataFrame, epsilon: float, n_axes: int, block_rows: int
) -> DataFrame:
    """Sort each group's vectors in grid order and split them into blocks.

    Each row has the block's `members` and bounding box (`low`, `high`). `block` is a unique id that increases
    with the sort order.
    """
    n_rows, max_width = deduped.selectExpr(
        "count(*)", "coalesce(max(width), 1)"
    ).first()
    basis = _principal_axes(deduped, min(max_width, _AXIS_COORDINATES), n_axes)

    def project(embeddings: pa.Array) -> pa.Array:
        return _to_list_array(_normalize_rows(embeddings, len(basis)) @ basis)

    projected = materialize(
        deduped.withColumn(
            "point", arrow_udf(project, "array<double>")("embedding")
        ).withColumn(
            "cell", transform("point", lambda coordinate: floor(coordinate / epsilon))
        )
    )
    n_partitions = int(deduped.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_ranges = KeyRanges(
        projected,
        [*_GROUP_KEYS, "cell", "node"],
        min(n_partitions, n_rows // block_rows + 1),
    )
    row_number = F.row_number().over(
        Window.partitionBy("stretch").orderBy(*_GROUP_KEYS, "cell", "node")
    )
    bounds = [
        array(*(agg_func(col("point")[axis]) for axis in range(basis.shape[1]))).alias(
            name
        )
        for name, agg_func in (("low", F.min), ("high", F.max))
    ]
    return materialize(
        key_ranges.deal(projected, "stretch")
        .withColumn("place", row_number - 1)
        .groupBy("stretch", *_GROUP_KEYS, floor(col("place") / block_rows).alias("run"))
        .agg(
            (shiftleft(col("stretch").cast("long"), 32) + F.min("place")).alias(
                "block"
            ),
            *bounds,
            sort_array(
                collect_list(struct("place", "node", "copies", "point", "embedding"))
            ).alias("members"),
        )
    )


def _principal_axes(df: DataFrame, width: int, n_axes: int) -> np.ndarray:
    """Return the unit vectors' leading principal axes as orthonormal columns, using moments summed over all rows."""

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((width + 1, width + 1))
        for batch in batches:
            # Append a column of ones so that one product yields the count, sums and second moments.
            augmented = np.column_stack(
                [_normalize_rows(batch["embedding"], width), np.ones(len(batch))]
            )
            moments += augmented.T @ augmented
        yield pa.record_batch(
            {"entry": np.arange(moments.size), "value": moments.ravel()}
        )

    totals = (
        df.select("embedding")
        .mapInArrow(sum_moments, "entry long, value double")
        .groupBy("entry")
        .sum("value")
    )
    indices, values = (column.to_numpy() for column in totals.toArrow().columns)
    moments = np.bincount(indices, values, (width + 1) ** 2).reshape(width + 1, -1)
    scatter = moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1]) / max(
        moments[-1, -1], 1
    )
    return np.linalg.eigh(scatter).eigenvectors[:, ::-1][:, :n_axes]


def _candidate_block_pairs(blocks: DataFrame, epsilon: float) -> DataFrame:
    """Return the block pairs (`ours`, `theirs`) that may contain a match, with one row per `block` in each pair.

    Traverses a bounding box hierarchy top-down. Each interval covers `_FAN_OUT` intervals of the level below,
    and only pairs within `epsilon` of each other are expanded.
    """
    metadata = blocks.select(*_GROUP_KEYS, "block", "low", "high")
    metadata = materialize(
        running_sums(metadata, _GROUP_KEYS, ["block"], {"rank": lit(1)})
    )
    max_blocks, n_axes = metadata.selectExpr(
        "coalesce(max(rank), 1)", "coalesce(max(size(low)), 1)"
    ).first()
    bounds = [F.min(col("low")[i]) for i in range(n_axes)], [
        F.max(col("high")[i]) for i in range(n_axes)
    ]
    gaps = (
        f"greatest(low_a[{i}] - high_b[{i}], low_b[{i}] - high_a[{i}], 0)"
        for i in range(n_axes)
    )
    within_epsilon = expr(" + ".join(f"pow({gap}, 2)" for gap in gaps)) <= epsilon**2

    pairs = metadata.filter("rank = 1").selectExpr(*_GROUP_KEYS, "0L AS a", "0L AS b")
    n_levels = next(level for level in range(1, 64) if _FAN_OUT**level >= max_blocks)
    for level in reversed(range(n_levels)):
        boxes = metadata.groupBy(
            *_GROUP_KEYS, expr(f"(rank - 1) div {_FAN_OUT**level}")
        ).agg(F.min("block"), array(*bounds[0]), array(*bounds[1]))
        for side in "ab":
            children = expr(
                f"explode(sequence({side} * {_FAN_OUT}, ({side} + 1) * {_FAN_OUT} - 1))"
            )
            side_boxes = boxes.toDF(
                *_GROUP_KEYS, side, f"block_{side}", f"low_{side}", f"high_{side}"
            )
            pairs = lookup_join(
                pairs.withColumn(side, children), side_boxes, [*_GROUP_KEYS, side]
            )
        pairs = pairs.filter("a <= b").filter(within_epsilon)
        pairs = materialize(
            pairs.selectExpr(
                *_GROUP_KEYS, "a", "b", "block_a AS ours", "block_b AS theirs"
            )
        )
    return pairs.selectExpr(
        "ours", "theirs", "explode(array_distinct(array(ours, theirs))) AS block"
    )


def _join_blocks(block_pair: pa.Table, min_cosine: float, epsilon: float) -> pa.Table:
    """Join two blocks, or self-join one, and return each matched vector's link count and component root."""
    members = block_pair["members"].combine_chunks()
    nodes, copies, points, embeddings = map(
        members.flatten().field, ("node", "copies", "point", "embedding")
    )
    n_nodes, copies = len(nodes), copies.to_numpy()
    points = points.flatten().to_numpy().reshape(n_nodes, -1)
    vectors = _rescale_rows(
        embeddings.flatten().to_numpy().astype(float).reshape(n_nodes, -1)
    )
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))

    link_counts = np.zeros(n_nodes, np.int64)
    roots = np.arange(n_nodes)
    block_intervals = (0, len(members[0])), (n_nodes - len(members[-1]), n_nodes)
    for left, right in _candidate_leaf_pairs(points, *block_intervals, epsilon):
        is_match = (
            vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
            >= min_cosine
        )
        if left == right:
            is_match = np.triu(is_match, 1)
        if is_match.any():
            link_counts[left] += is_match @ copies[right]
            link_counts[right] += copies[left] @ is_match
            roots = union_components(
                roots, np.stack(np.nonzero(is_match)) + [[left.start], [right.start]]
            )
    return pa.table(
        {"node": nodes, "links": link_counts, "leader": nodes.take(roots)}
    ).filter(link_counts > 0)


def _candidate_leaf_pairs(
    points: np.ndarray, left: tuple[int, int], right: tuple[int, int], epsilon: float
) -> Iterator[tuple[slice, slice]]:
    """Split two intervals of `points` down to leaf size and yield pairs whose bounding boxes are within `epsilon`."""
    cells = np.floor(points / epsilon)
    # For each pair of adjacent points, find the first axis on which their cells differ.
    first_diff_axis = np.column_stack(
        [cells[1:] != cells[:-1], np.ones(len(points) - 1, bool)]
    ).argmax(axis=1)

    @cache
    def get_bounding_box(start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        return points[start:end].min(axis=0), points[start:end].max(axis=0)

    @cache
    def split_interval(start: int, end: int) -> tuple[tuple[int, int], tuple[int, int]]:
        # Split at the most significant cell boundary near the middle to minimize the bounding boxes.
        margin = (end - start) // 4
        split_index = (
            start
            + margin
            + 1
            + int(first_diff_axis[start + margin : end - margin - 1].argmin())
        )
        return (start, split_index), (split_index, end)

    stack = [(left, right)]
    while stack:
        shorter, longer = sorted(
            stack.pop(), key=lambda interval: interval[1] - interval[0]
        )
        (low, high), (other_low, other_high) = get_bounding_box(
            *shorter
        ), get_bounding_box(*longer)
        if (
            np.linalg.norm(
                np.maximum(np.maximum(low - other_high, other_low - high), 0)
            )
            > epsilon
        ):
            continue
        if longer[1] - longer[0] <= _LEAF_ROWS:
            yield slice(*shorter), slice(*longer)
        elif shorter == longer:
            first, second = split_interval(*longer)
            stack += [(first, first), (first, second), (second, second)]
        else:
            stack += [(shorter, half) for half in split_interval(*longer)]


def _rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two to avoid overflow and underflow when squaring. Preserves cosine similarity."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _normalize_rows(embeddings: pa.Array, width: int) -> np.ndarray:
    """L2-normalize each vector, then truncate or zero-pad it to `width` dimensions."""
    row_idx, col_idx = expand_counts(pc.list_value_length(embeddings).to_numpy())
    values = embeddings.flatten().to_numpy().astype(float)
    values /= np.maximum.reduceat(np.abs(values), np.flatnonzero(col_idx == 0))[row_idx]
    values /= np.sqrt(np.bincount(row_idx, values**2))[row_idx]
    normalized = np.zeros((len(embeddings), width))
    in_bounds = col_idx < width
    normalized[row_idx[in_bounds], col_idx[in_bounds]] = values[in_bounds]
    return normalized


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(matrix.ravel(), matrix.shape[1]).cast(
        pa.list_(pa.float64())
    )
