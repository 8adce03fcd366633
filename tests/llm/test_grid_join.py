"""Test the epsilon grid order join against a brute-force all-pairs comparison."""

import math

import duckdb
import numpy as np
import pytest

from ledgerloom.definitions import load_sql_definition
from ledgerloom.llm.grid_join import (
    _candidate_block_pairs,
    _candidate_leaf_pairs,
    link_embeddings,
)
from ledgerloom.llm.queries import embedding_groups
from tests.llm.support import (
    TABLES,
    reference_components,
    sample_rows,
    with_clashing_columns,
    write_corpus,
)
from tests.support import assert_same_table, multiset, make_df, rows


def linked(spark, records, **options):
    return rows(
        link_embeddings(
            with_clashing_columns(make_df(spark, TABLES["embeddings"], records)),
            **options,
        )
    )


def brute_force_groups(vectors, labels, min_cosine):
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (
        (unit_vectors @ unit_vectors.T >= min_cosine)
        & (labels[:, None] == labels)
        & ~np.eye(len(labels), dtype=bool)
    )
    components = reference_components(
        range(len(labels)), np.argwhere(adjacency).tolist()
    )
    return multiset(
        *(
            (i, adjacency[i].sum(), min(component), i == min(component))
            for i, component in components.items()
        )
    )


@pytest.mark.parametrize(
    ("width", "noise", "min_cosine", "block_rows"),
    [(3, 0.2, 0.998, 8), (32, 0.15, 0.98, 700)],
    ids=["deep", "wide"],
)
def test_grid_join_matches_brute_force(spark, width, noise, min_cosine, block_rows):
    rng = np.random.default_rng(width)
    centroids = rng.standard_normal((60, width))
    vectors = (
        centroids[rng.integers(60, size=2400)]
        + noise * rng.standard_normal((2400, width))
    ).astype("f4")
    vectors[::3] = vectors[0]
    labels = (rng.random(2400) < 0.2).astype(int)
    records = list(zip(range(2400), vectors.tolist(), labels.tolist(), strict=True))
    actual = linked(spark, records, min_cosine=min_cosine, block_rows=block_rows)
    assert actual == brute_force_groups(vectors, labels, min_cosine)


def test_links_only_valid_vectors_with_matching_label_and_dimension(spark):
    chain = [
        (10 - step, [math.cos(step / 6), math.sin(step / 6)], 1) for step in range(3)
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    unmatched = [(20 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    unmatched += [
        (40, [1.0, 0.0], None),
        (41, [1.0, 0.0], None),
        (42, [1.0, 0.0], 2),
        (43, [1.0, 0.0, 0.0], 1),
    ]
    scaled = [
        (50, [0.0, -1e-40], 1),
        (50, [0.0, -1e-40], 1),
        (51, [-0.0, -3e38], 1),
        (None, [0.0, -1.0], 1),
    ]
    assert linked(spark, [*chain, *unmatched, *scaled]) == multiset(
        *[(8, 1, 8, True), (9, 2, 8, False), (10, 1, 8, False)],
        *((vec_id, 0, vec_id, True) for vec_id, _, _ in unmatched),
        *[
            (50, 3, 50, True),
            (50, 3, 50, True),
            (51, 3, 50, False),
            (None, 3, 50, False),
        ],
    )


def test_prunes_distant_block_pairs(spark):
    bounding_boxes = [
        (1, 2, block, [float(block)], [block + 0.9]) for block in range(100)
    ]
    blocks = make_df(
        spark,
        "label int, width int, block long, low array<double>, high array<double>",
        bounding_boxes,
    )
    expected_pairs = {
        (left, right)
        for left in range(100)
        for right in (left, left + 1)
        if right < 100
    }
    assert (
        set(rows(_candidate_block_pairs(blocks, 0.5), "ours", "theirs"))
        == expected_pairs
    )


def test_prunes_distant_intervals_within_a_task():
    points = np.arange(16_384.0)[:, None]
    num_comparisons = sum(
        len(points[a]) * len(points[b])
        for a, b in _candidate_leaf_pairs(points, (0, 16_384), (0, 16_384), 1.5)
    )
    assert num_comparisons < len(points) ** 2 / 20


def test_sample_with_near_duplicates_matches_sql_definition(spark, samples, tmp_path):
    originals = sample_rows(samples / "sf0.1", "embeddings")
    rng = np.random.default_rng(0)
    # This noise level puts the near-duplicates on both sides of the similarity threshold.
    near_duplicates = [
        (-1 - i, (vector * rng.normal(1, 0.2, len(vector))).tolist(), label)
        for i, (_, vector, label) in enumerate(originals[:100] * 2)
    ]
    folder = write_corpus(tmp_path, embeddings=[*originals, *near_duplicates])
    with duckdb.connect() as connection:
        connection.sql(f"CREATE VIEW embeddings AS FROM '{folder}/embeddings.parquet'")
        expected = connection.sql(
            load_sql_definition("embedding_groups")
        ).to_arrow_table()
    assert not all(expected["kept"].to_pylist())
    assert_same_table(embedding_groups(spark, folder).toArrow(), expected)
