"""Exact similarity joins: find all pairs of word sets that meet a Jaccard threshold.

Each set is encoded in a ``wording`` column as its distinct words, sorted and joined by spaces.
Callers pass deduplicated wordings, so duplicate descriptions add no cost.

Short sets can only be similar if one is the other plus one word, which an equi-join finds with no
false positives. Longer sets are compared only if they share one of their rarest words; this is
the prefix filter of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_remove,
    col,
    collect_list,
    concat_ws,
    explode,
    least,
    lit,
    row_number,
    sha2,
    sort_array,
    split,
    struct,
    unhex,
    when,
)

from stockwright.algorithms.lookups import shuffle_lookup_join
from stockwright.algorithms.tiles import tiled_join
from stockwright.storage.workspace import staged

JACCARD_THRESHOLD = Fraction(4, 5)


def _split_words(col_name: str) -> Column:
    return split(col_name, " ")


def _meets_threshold(overlap: Column, size_sum: Column, threshold: Fraction) -> Column:
    """Check the Jaccard threshold in integer arithmetic, given the overlap and summed set sizes."""
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


def _max_short_set_size(threshold: Fraction) -> int:
    """Return the largest set size where replacing one word drops similarity below ``threshold``."""
    return math.ceil((1 + threshold) / (1 - threshold)) - 1


def _tag_join_side(
    sets: DataFrame, side: str = "any", target_side: str = "any"
) -> DataFrame:
    """Tag each set with its size, its join side and the side it is matched against."""
    sized = sets.select("wording", F.size(_split_words("wording")).alias("size"))
    return sized.withColumns({"side": lit(side), "seeks": lit(target_side)})


def _find_short_pairs(sets: DataFrame, threshold: Fraction) -> DataFrame:
    size = col("size")
    subset_is_similar = _meets_threshold(size - 1, 2 * size - 1, threshold)
    longer = sets.filter(subset_is_similar & (size <= _max_short_set_size(threshold)))
    subsets = longer.withColumn("dropped", explode(_split_words("wording"))).select(
        col("wording").alias("longer"),
        col("side").alias("longer_side"),
        array_join(array_remove(_split_words("wording"), col("dropped")), " ").alias(
            "shorter"
        ),
        col("seeks").alias("side"),
        ((size - 1) / size).alias("similarity"),
    )
    existing_sets = sets.select(col("wording").alias("shorter"), "side")
    return shuffle_lookup_join(
        subsets, existing_sets, ["shorter", "side"], "semi"
    ).drop("side")


def _select_long_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Select sets large enough to match one above the short-set limit, and add a hash ``id``."""
    min_size = math.ceil(threshold * (_max_short_set_size(threshold) + 1))
    digest = unhex(sha2(concat_ws(" ", "side", "wording"), 256))
    return staged(
        sets.filter(col("size") >= min_size).withColumn("id", digest), "long-sets"
    )


def _explode_with_word_counts(long_sets: DataFrame) -> DataFrame:
    """Explode to one row per set and ``word``, with the ``count`` of sets containing that word."""
    words = long_sets.withColumn("word", explode(_split_words("wording"))).drop(
        "wording"
    )
    return shuffle_lookup_join(words, words.groupBy("word").count(), "word")


def _find_candidate_pairs(long_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the id pairs that pass the prefix and positional filters."""
    rarest_first = Window.partitionBy("id").orderBy("count", "word")
    max_overlap, size = col("reach"), col("size")
    # ``reach`` is the maximum overlap with another set if this is the first word they share.
    words = _explode_with_word_counts(long_sets)
    words = words.withColumn("reach", size - row_number().over(rarest_first) + 1)
    prefixes = words.filter(
        (col("count") > 1)
        & _meets_threshold(max_overlap, size + max_overlap, threshold)
    )
    prefixes = staged(prefixes, "rare-words")
    entry = struct("size", "id", "reach")
    probes = prefixes.select(
        concat_ws(" ", "word", "seeks").alias("key"), entry.alias("a")
    )
    index = prefixes.filter(_meets_threshold(max_overlap, 2 * size, threshold)).select(
        concat_ws(" ", "word", "side").alias("key"), entry.alias("b")
    )
    size_sum = col("a.size") + col("b.size")
    return (
        tiled_join(probes, index, "key")
        .filter(
            (col("a") > col("b")) & (col("a.size") > _max_short_set_size(threshold))
        )
        .filter(_meets_threshold(least("a.reach", "b.reach"), size_sum, threshold))
        .select("a.id", "b.id")
    )


def _find_long_pairs(long_sets: DataFrame, threshold: Fraction) -> DataFrame:
    candidates = (
        _find_candidate_pairs(long_sets, threshold)
        .toDF("longer_id", "shorter_id")
        .distinct()
    )
    longer = long_sets.select("id", "wording", "side").toDF(
        "longer_id", "longer", "longer_side"
    )
    shorter = long_sets.select("id", "wording").toDF("shorter_id", "shorter")
    overlap = F.size(array_intersect(_split_words("longer"), _split_words("shorter")))
    size_sum = F.size(_split_words("longer")) + F.size(_split_words("shorter"))
    similarity = overlap / (size_sum - overlap)
    return (
        shuffle_lookup_join(
            shuffle_lookup_join(candidates, longer, "longer_id"), shorter, "shorter_id"
        )
        .filter(
            (col("longer") != col("shorter"))
            & _meets_threshold(overlap, size_sum, threshold)
        )
        .select("longer", "longer_side", "shorter", similarity.alias("similarity"))
    )


def _find_unequal_pairs(sets: DataFrame, threshold: Fraction) -> DataFrame:
    long_pairs = _find_long_pairs(_select_long_sets(sets, threshold), threshold)
    return _find_short_pairs(sets, threshold).unionByName(long_pairs)


def similarity_self_join(
    sets: DataFrame, threshold: Fraction = JACCARD_THRESHOLD
) -> DataFrame:
    """Return each similar pair of distinct sets once, as ``left``, ``right`` and ``similarity``."""
    pairs = _find_unequal_pairs(_tag_join_side(sets), threshold)
    return pairs.select("longer", "shorter", "similarity").toDF(
        "left", "right", "similarity"
    )


def similarity_join(
    left: DataFrame, right: DataFrame, threshold: Fraction = JACCARD_THRESHOLD
) -> DataFrame:
    """Join each set in ``left`` to all equal or similar sets in ``right``, with ``similarity``."""
    combined = _tag_join_side(left, "left", "right").union(
        _tag_join_side(right, "right", "left")
    )
    left_is_longer = col("longer_side") == "left"
    fuzzy_matches = _find_unequal_pairs(combined, threshold).select(
        when(left_is_longer, col("longer")).otherwise(col("shorter")).alias("left"),
        when(left_is_longer, col("shorter")).otherwise(col("longer")).alias("right"),
        "similarity",
    )
    exact_matches = left.join(right.hint("merge"), "wording", "semi")
    return fuzzy_matches.union(exact_matches.select("wording", "wording", lit(1.0)))


def build_connectivity_edges(
    sets: DataFrame, threshold: Fraction = JACCARD_THRESHOLD
) -> DataFrame:
    """Build a sparse edge list with the same connected components as the full similarity graph.

    Texts generated from one template differ only in globally unique words, such as a serial number,
    so they are equally similar to each other and to any other text. Only two representatives per
    template group are compared. If they have a match, every member is linked to the first one.
    """
    sets = _tag_join_side(sets)
    long_sets = _select_long_sets(sets, threshold)
    template = sort_array(collect_list(when(col("count") > 1, col("word"))))
    templates = (
        _explode_with_word_counts(long_sets)
        .groupBy("id")
        .agg(template.alias("template"))
    )
    members = staged(long_sets.join(templates.hint("merge"), "id"), "families")
    template_groups = members.groupBy("size", "template").agg(
        F.min("wording").alias("first"), F.max("wording").alias("last")
    )
    members = shuffle_lookup_join(members, template_groups, ["size", "template"])
    representatives = members.filter("wording IN (first, last)").select(
        long_sets.columns
    )
    pairs = _find_long_pairs(representatives, threshold).select("longer", "shorter")
    matched = pairs.selectExpr("stack(2, longer, shorter) AS first").distinct()
    member_edges = shuffle_lookup_join(members, matched, "first", "semi").select(
        "wording", "first"
    )
    return (
        _find_short_pairs(sets, threshold)
        .select("longer", "shorter")
        .union(pairs)
        .union(member_edges)
    )
