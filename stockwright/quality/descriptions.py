"""Match materials and detect duplicates by description similarity.

Two descriptions are similar when their word sets have a Jaccard similarity of at least 0.8. Case,
word order and repeated words are ignored. All three results are exact, not approximate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count, greatest, least, lit, struct

from stockwright.algorithms.graphs import with_connected_components
from stockwright.algorithms.lookups import first_rows, shuffle_lookup_join
from stockwright.algorithms.similarity import (
    build_connectivity_edges,
    similarity_join,
    similarity_self_join,
)
from stockwright.algorithms.tiles import tiled_join, tiled_self_join
from stockwright.functions.numbers import sum_quantities
from stockwright.functions.text import distinct_words
from stockwright.operators.profiles import join_stock
from stockwright.operators.summaries import first_row_per_material
from stockwright.storage.workspace import checkpoint, staged


def _normalized_description() -> Column:
    return array_join(distinct_words(col("description")), " ").alias("wording")


def _material_descriptions(master: DataFrame) -> DataFrame:
    """Return the normalized description from each material's first master row, if non-empty."""
    materials = first_row_per_material(
        master.select("material", "row_seq", "description")
    )
    descriptions = staged(
        materials.select("material", _normalized_description()), "wordings"
    )
    return descriptions.filter(col("wording") != "")


def match_free_text(all_requisitions: DataFrame, master: DataFrame) -> DataFrame:
    """Propose the most similar material for each requisition with a description but no material.

    The plan drops these rows, so ``all_requisitions`` must be parsed but not yet filtered.
    """
    is_free_text = col("material").isNull() & col("description").isNotNull()
    requests = checkpoint(
        all_requisitions.filter(is_free_text).select(
            "row_seq", _normalized_description()
        )
    )
    catalog = (
        _material_descriptions(master)
        .groupBy("wording")
        .agg(F.min("material").alias("material"))
    )
    request_texts = requests.select("wording").filter(col("wording") != "").distinct()
    matches = shuffle_lookup_join(
        similarity_join(request_texts, catalog),
        catalog.toDF("right", "proposed_material"),
        "right",
    ).select(col("left").alias("wording"), "proposed_material", "similarity")
    best_matches = first_rows(
        matches, "wording", struct(-col("similarity"), "proposed_material")
    )
    return shuffle_lookup_join(requests, best_matches, "wording").drop("wording")


def similar_material_pairs(master: DataFrame) -> DataFrame:
    """Return material pairs with similar descriptions, lower code first, with their similarity.

    Distinct descriptions are compared first, then joined back to their materials. When many codes
    share a description, ``duplicate_groups`` reports the same finding in one row per code.
    """
    materials = _material_descriptions(master)
    description_pairs = checkpoint(
        similarity_self_join(materials.select("wording").distinct())
    )
    with_left_material = tiled_join(
        description_pairs, materials.toDF("one", "left"), "left"
    )
    fuzzy_pairs = tiled_join(
        with_left_material, materials.toDF("other", "right"), "right"
    ).select(
        least("one", "other").alias("material_a"),
        greatest("one", "other").alias("material_b"),
        "similarity",
    )
    exact_pairs = tiled_self_join(materials, "wording", "material")
    return fuzzy_pairs.union(exact_pairs.select("low", "high", lit(1.0)))


def duplicate_groups(master: DataFrame, stock: DataFrame) -> DataFrame:
    """Find connected components of materials with similar descriptions and sum their stock."""
    materials = _material_descriptions(master)
    edges = build_connectivity_edges(materials.select("wording").distinct())
    clustered = with_connected_components(materials, "wording", edges).drop("wording")
    clustered = checkpoint(join_stock(clustered, stock))
    groups = clustered.groupBy("component").agg(
        F.min("material").alias("group_id"),
        count("*").alias("group_size"),
        sum_quantities("stock_qty").alias("group_stock_qty"),
    )
    multi_material_groups = groups.filter(col("group_size") > 1)
    return shuffle_lookup_join(
        clustered, multi_material_groups, "component", "inner"
    ).select("material", "group_id", "group_size", "stock_qty", "group_stock_qty")
