"""Test generic operators against brute-force results, including skewed keys and groups that span many partitions."""

import random
import statistics
from collections import defaultdict
from itertools import accumulate, groupby, product

import pytest
from pyspark.sql.functions import col, desc, lit

from ledgerloom.operators import screening
from ledgerloom.operators.columns import (
    drop_matching,
    deduplicate_columns,
    suffix_collisions,
)
from ledgerloom.operators.components import connected_components
from ledgerloom.operators.joins import salted_left_join, lookup_join
from ledgerloom.operators.medians import compute_median_bounds, compute_exact_medians
from ledgerloom.operators.merging import diff_tables, keep_last
from ledgerloom.operators.nesting import (
    collect_id_pages,
    pages_as_lists,
    pages_as_texts,
)
from ledgerloom.operators.ordered import running_sums, validity_periods
from ledgerloom.operators.similarity import find_similar_texts
from tests.support import multiset, make_df, collect_ordered, rows


@pytest.fixture
def many_tasks(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_column_name_operations(spark):
    df = make_df(spark, "a int, b_x int, c int, d int", [(1, 2, 3, 4)]).toDF(
        "a", "b.c_x", "a", "x_y_z"
    )
    assert rows(deduplicate_columns(df)) == multiset((1, 2, 4))
    assert drop_matching(df, "_[xy]$").columns == ["a", "a", "x_y_z"]
    left, right = suffix_collisions(
        make_df(spark, "k int, a int, b int", []),
        make_df(spark, "k int, a int", []),
        ["k"],
    )
    assert (left.columns, right.columns) == (["k", "a_x", "b"], ["k", "a_y"])


@pytest.mark.parametrize("match_nulls", [False, True])
def test_left_joins_match_nested_loop_reference(spark, match_nulls):
    choice = random.Random(1).choice
    left = [
        (choice([None, "a", "a", "b", "c"]), choice([None, 1]), i) for i in range(40)
    ]
    right = [
        (choice([None, "a", "a", "b", "d"]), choice([None, 1]), choice([None, 7]))
        for _ in range(45)
    ]

    def find_matches(row):
        return [
            other[2]
            for other in right
            if other[:2] == row[:2] and (match_nulls or None not in row[:2])
        ]

    expected = multiset(
        *((*row, value) for row in left for value in find_matches(row) or [None])
    )
    join_inputs = make_df(spark, "k string, j int, l int", left), make_df(
        spark, "k string, j int, r int", right
    )
    assert rows(salted_left_join(*join_inputs, ["k", "j"], match_nulls)) == expected
    assert (
        rows(salted_left_join(*join_inputs, ["k", "j"], match_nulls, min_lane_rows=1))
        == expected
    )
    assert rows(lookup_join(*join_inputs, ["k", "j"], "left", match_nulls)) == expected


@pytest.mark.parametrize("word_bits", [1, 20])
def test_semi_and_anti_joins_are_exact_regardless_of_filter_saturation(
    spark, monkeypatch, word_bits
):
    monkeypatch.setattr(screening, "_WORD_BITS", word_bits)
    matched = [(None,), *((key,) for key in range(0, 300, 3))]
    unmatched = [(key,) for key in range(1, 300, 3)]
    df = make_df(spark, "k int", matched * 2 + unmatched)
    keys_df = make_df(spark, "k int", [*matched, (999,), (0,)])
    assert rows(screening.semi_join_keys(df, keys_df, ["k"])) == multiset(*matched * 2)
    assert rows(screening.anti_join_keys(df, keys_df, ["k"])) == multiset(*unmatched)


def test_keep_last_returns_entire_row_and_groups_null_keys(spark):
    df = make_df(
        spark,
        "k string, t int, v int",
        [(None, 1, 5), (None, 2, None), ("a", None, 1), ("a", 0, 2), ("b", None, 3)],
    )
    assert rows(keep_last(df, ["k"], ["t"], count_as="n")) == multiset(
        (None, 2, None, 2), ("a", 0, 2, 2), ("b", None, 3, 1)
    )


def test_diff_tables_distinguishes_null_measure_from_missing_row(spark):
    old_df = make_df(
        spark, "k string, v int", [(None, None), ("same", None), ("gone", None)]
    )
    new_df = make_df(
        spark, "k string, v int", [(None, 1), ("same", None), ("come", None)]
    )
    assert rows(diff_tables(old_df, new_df, ["k"], ["v"]), "k", "change") == multiset(
        (None, "update"), ("gone", "delete"), ("come", "insert")
    )


def test_running_sums_span_partitions(spark, many_tasks):
    rng = random.Random(2)
    records = [
        (
            rng.choice(["hot"] * 6 + [None, "a", f"k{t}"]),
            t,
            rng.choice([None, -3, 5, 8]),
        )
        for t in range(600)
    ]
    expected = []
    for group in {row[0] for row in records}:
        group_rows = sorted(
            (row for row in records if row[0] == group), key=lambda row: -row[1]
        )
        sums = list(accumulate(row[2] or 0 for row in group_rows))
        expected += [
            (*row, i + 1, sums[i], len(group_rows)) for i, row in enumerate(group_rows)
        ]
    df = make_df(spark, "g string, t int, v int", records)
    result = running_sums(
        df, ["g"], [desc("t")], {"place": lit(1), "sum": col("v")}, {"size": lit(1)}
    )
    assert rows(result) == multiset(*expected)


@pytest.mark.parametrize("stickiness", [0.0, 0.99])
def test_validity_periods_span_partitions(spark, many_tasks, stickiness):
    rng, records, expected = random.Random(3), [], []
    for group, size in {"a": 1, "hot": 700, "z": 30}.items():
        group_rows, value = [], None
        for line in range(size):
            value = value if rng.random() < stickiness else rng.choice([None, "x", "y"])
            group_rows.append((group, value, line // 3 if line else None, line))
        starts = [next(run) for _, run in groupby(group_rows, key=lambda row: row[1])]
        ends = [start[2] for start in starts[1:]] + [None]
        expected += [
            (group, n + 1, s[1], s[2], ends[n], n + 1 == len(starts))
            for n, s in enumerate(starts)
        ]
        records += group_rows
    rng.shuffle(records)
    assert rows(
        validity_periods(
            make_df(spark, "g string, v string, t int, line int", records),
            ["g"],
            "v",
            "t",
            "line",
        )
    ) == multiset(*expected)


@pytest.mark.parametrize("bins", [16, 65_536])
def test_medians_are_exact(spark, bins):
    rng = random.Random(4)
    groups = {
        "spread": [rng.randrange(1, 10**18) for _ in range(500)],
        "huge and close": [10**18 - rng.randrange(1, 3000) for _ in range(301)],
        "equal": [7] * 10,
        "even": [1, 2, 3, 4],
        "single": [3],
        None: [5] * 9,
    }
    df = make_df(
        spark,
        "k string, value bigint",
        [(key, value) for key in groups for value in groups[key]],
    )
    expected = (
        (key, statistics.median_low(values)) for key, values in groups.items() if key
    )
    assert rows(
        compute_exact_medians(df, compute_median_bounds(df, "k"), "k", bins)
    ) == multiset(*expected)


@pytest.mark.parametrize("edges_per_task", [60, 500_000])
def test_connected_components_handles_long_chains_and_stars(spark, edges_per_task):
    rng = random.Random(5)
    nodes = [f"n{i}" for i in range(1000)]
    rng.shuffle(nodes)
    chain = nodes[:600]
    star = nodes[600:900]
    pairs = nodes[900:]
    edges = (
        list(zip(chain, chain[1:], strict=False))
        + [(star[0], leaf) for leaf in star] * 2
    )
    edges += list(zip(pairs[::2], pairs[1::2], strict=True)) + [
        ("alone", "alone"),
        ("odd", None),
    ]
    nodes_by_component = defaultdict(list)
    for node, component in collect_ordered(
        connected_components(
            make_df(spark, "a string, b string", edges), edges_per_task
        )
    ):
        nodes_by_component[component].append(node)
    expected = [chain, star, *zip(pairs[::2], pairs[1::2], strict=True)]
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )


@pytest.mark.parametrize("threshold", [0.4, 0.7, 1.0])
def test_similarity_join_matches_brute_force_jaccard(spark, threshold):
    rng = random.Random(6)

    def make_variant(text):
        mutated = "".join(letter if rng.random() > 0.03 else "z" for letter in text)
        return mutated[: max(1, len(mutated) - rng.randrange(1 + len(mutated) // 3))]

    def trigrams(text):
        return {text[start : start + 3] for start in range(len(text) - 2)}

    originals = [
        "".join(rng.choices("abcdefghé", k=size))
        for size in [2, 3, 4, 5, 9, 12, 20, 33, 45, 100, 130, 900] * 3
    ]
    left, right = (
        originals + [make_variant(text) for text in originals * 3] for _ in range(2)
    )
    scored = (
        (a, b, len(trigrams(a) & trigrams(b)) / max(len(trigrams(a) | trigrams(b)), 1))
        for a, b in product(set(left), set(right))
    )
    join_inputs = (
        make_df(spark, "text string", [(text,) for text in [*texts, None]])
        for texts in (left, right)
    )
    assert rows(find_similar_texts(*join_inputs, threshold)) == multiset(
        *((a, b, round(s, 9)) for a, b, s in scored if s >= threshold)
    )


def test_paged_id_lists_are_complete_and_sorted_with_bounded_page_size(spark):
    ids = random.Random(7).sample(range(-300, 300), 400)
    df = make_df(
        spark,
        "k string, i bigint",
        [("hot", item_id) for item_id in ids] + [("one", 1000)],
    )
    pages = collect_id_pages(df, "k", "i", page_span=16)
    assert dict(collect_ordered(pages_as_lists(pages, "k"))) == {
        "hot": sorted(ids),
        "one": [1000],
    }
    assert rows(pages_as_texts(pages, "k")) == multiset(
        ("hot", 400, ",".join(map(str, sorted(ids)))), ("one", 1, "1000")
    )
    assert max(len(page_ids) for (page_ids,) in collect_ordered(pages, "ids")) <= 16
