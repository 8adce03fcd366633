"""Exact trigram similarity join that uses prefix filtering to avoid a cross join.

Each text's trigrams are sorted by ascending frequency. If two texts meet the threshold, their rarest
shared trigrams must appear in a prefix of both lists, so candidates are joined on combinations of prefix
trigrams (Wang, Li and Feng, "Can we beat the prefix filtering?", 2012). Frequent words, such as a legal
form, rarely generate candidates. The filter has no false negatives, and each candidate pair is then
verified against its full trigram sets.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ledgerloom.functions.text import trigrams
from ledgerloom.operators.joins import lookup_join
from ledgerloom.storage.scratch import materialize

# (trigrams per signature, min and max trigram count of the left text). Wider signatures produce fewer
# false positives, but would generate too many combinations for long texts.
_SIGNATURE_WIDTHS = ((2, 1, 96), (1, 97, 2**31 - 1))
# Values of the `lane` join key for each side's (strong, weak) signatures. Only weak-weak pairs never match.
_LANES = {"left": ([0], [1]), "right": ([0, 1], [0])}


def find_similar_texts(
    left: DataFrame, right: DataFrame, threshold: float
) -> DataFrame:
    """Find the distinct pairs of left and right `text` values with a Jaccard similarity of at least `threshold`.

    Returns `left_text`, `right_text` and `similarity`. Texts are deduplicated before comparison.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must lie above 0 and not above 1, got {threshold}")
    exact_threshold = Fraction(str(threshold))
    texts = materialize(_ranked_trigrams(left, right))

    # Spark's size estimates ignore the fan-out into signatures, so force a sort-merge join to prevent a broadcast.
    left_sigs = _signatures(texts, "left", exact_threshold)
    right_sigs = _signatures(texts, "right", exact_threshold).hint("merge")
    pairs = (
        lookup_join(left_sigs, right_sigs, ["signature", "lane"])
        .filter(
            _meets_threshold(
                "least(left_reach, right_reach)",
                "left_size + right_size",
                exact_threshold,
            )
        )
        .select("left_id", "right_id")
        .distinct()
    )
    for side in ("left", "right"):
        aliased_cols = (
            f"{column} AS {side}_{column}" for column in ("id", "text", "grams")
        )
        pairs = lookup_join(
            pairs, texts.filter(f"on_{side}").selectExpr(*aliased_cols), [f"{side}_id"]
        )

    overlap = size(array_intersect("left_grams", "right_grams"))
    similarity = overlap / (size("left_grams") + size("right_grams") - overlap)
    return pairs.filter(similarity >= threshold).select(
        "left_text", "right_text", similarity.alias("similarity")
    )


def _meets_threshold(overlap: str, total_size: str, threshold: Fraction) -> Column:
    """Check whether a trigram overlap meets the Jaccard threshold. Integer arithmetic keeps the bound exact."""
    return expr(
        f"({overlap}) * {threshold.numerator + threshold.denominator} >= ({total_size}) * {threshold.numerator}"
    )


def _ranked_trigrams(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return each distinct text with its side flags and integer-encoded trigrams, sorted by ascending frequency."""
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = (
        left.selectExpr("text", "true AS on_left", "false AS on_right")
        .union(right.selectExpr("text", "false", "true"))
        .groupBy("text")
        .agg(F.max("on_left").alias("on_left"), F.max("on_right").alias("on_right"))
        # The data is small until exploded below; an explicit partition count stops AQE from coalescing it.
        .repartition(num_partitions, "text")
    )
    # Three 21-bit code points pack losslessly into one bigint.
    packed = "shiftleft(bigint(ascii(g)), 42) | shiftleft(bigint(ascii(substr(g, 2))), 21) | ascii(substr(g, 3))"
    occurrences = texts.withColumn("g", explode(trigrams("text"))).selectExpr(
        *texts.columns, f"{packed} AS gram"
    )
    ranked = sort_array(collect_list(struct("count", "gram")))
    return (
        lookup_join(occurrences, occurrences.groupBy("gram").count(), ["gram"])
        .groupBy(*texts.columns)
        .agg(
            xxhash64("text").alias("id"),
            count("*").alias("size"),
            ranked["gram"].alias("grams"),
        )
    )


def _signatures(texts: DataFrame, side: str, threshold: Fraction) -> DataFrame:
    """Generate a signature for each combination that could be the rarest trigrams a text shares with a match.

    `reach` is the resulting upper bound on the overlap. A signature is weak if that bound is too low for a match
    of equal size. The shorter text of a similar pair always matches on a strong signature, so the `lane` join key
    excludes weak-weak pairs. This prunes names that share a stem and little else.
    """
    combinations = []
    for width, min_size, max_size in _SIGNATURE_WIDTHS:
        if side == "right":
            min_size = int(min_size * threshold)
            max_size = int(max_size / threshold)
        texts_in_range = texts.filter(
            f"on_{side} AND size BETWEEN {min_size} AND {max_size}"
        )
        combinations.append(_prefix_combinations(texts_in_range, width, threshold))
    strong_lanes, weak_lanes = _LANES[side]
    lanes = when(
        _meets_threshold("reach", "2 * size", threshold), lit(strong_lanes)
    ).otherwise(lit(weak_lanes))
    aliased_cols = (
        col(column).alias(f"{side}_{column}") for column in ("id", "size", "reach")
    )
    return reduce(DataFrame.union, combinations).select(
        "signature", explode(lanes).alias("lane"), *aliased_cols
    )


def _prefix_combinations(
    texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Hash each combination of `width` prefix trigrams into a signature.

    A match lacks at most `spare` of a text's trigrams, so the n-th shared one is among the first `spare + n`.
    """
    max_missing = f"int(size * {threshold.denominator - threshold.numerator} DIV {threshold.denominator})"
    df = texts.selectExpr(
        "id",
        "size",
        "grams",
        f"{max_missing} AS spare",
        f"{width} AS signature",
        "0 AS place",
    )
    for n in range(1, width + 1):
        df = df.withColumn("place", expr(f"explode(sequence(place + 1, spare + {n}))"))
        # Out-of-range positions in very short texts yield null, which acts as padding common to all texts.
        df = df.withColumn(
            "signature", expr("xxhash64(signature, try_element_at(grams, place))")
        )
    return df.selectExpr("signature", "id", "size", f"{width} + size - place AS reach")
