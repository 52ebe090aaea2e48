"""Find materials that are requested together, as candidates for kits or joint contracts.

A basket is the set of materials on one requisition. Counts are exact, but avoid exploding very
large baskets into pairs. Two materials that share three baskets must co-occur in at least one that
is not among the two largest of either. Each material's two largest baskets are therefore deferred:
candidate pairs are generated from the remaining baskets, then checked against the deferred ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    row_number,
    struct,
    when,
)

from stockwright.algorithms.lookups import lookup_join
from stockwright.algorithms.tiles import tiled_self_join
from stockwright.storage.workspace import checkpoint, staged

MIN_BASKETS = 3

_PAIR_KEYS = ("material_a", "material_b")


def _defer_largest_baskets(sized_items: DataFrame) -> DataFrame:
    """Return each material's deferred baskets (``aside``) and their minimum sort key (``cut``)."""
    # Spark applies the limit within each task, so a hot key is never sorted in a single partition.
    largest_first = Window.partitionBy("material").orderBy(desc("place"))
    return (
        sized_items.withColumn("rank", row_number().over(largest_first))
        .filter(col("rank") < MIN_BASKETS)
        .groupBy("material")
        .agg(F.min("place").alias("cut"), collect_list("place.basket").alias("aside"))
    )


def _find_candidate_pairs(sized_items: DataFrame, materials: DataFrame) -> DataFrame:
    """Return pairs that co-occur below both cutoffs, with ``n_met`` and each material's columns."""
    with_cutoffs = lookup_join(
        sized_items, materials.select("material", "cut"), "material", "inner"
    )
    below_cutoff = with_cutoffs.filter(col("place") < col("cut"))
    candidate_items = checkpoint(below_cutoff.select("place.basket", "material"))
    pairs = tiled_self_join(candidate_items, "basket", "material").toDF(
        "basket", *_PAIR_KEYS
    )
    candidates = pairs.groupBy(*_PAIR_KEYS).agg(count("*").alias("n_met"))
    for side in "ab":
        names = [f"{name}_{side}" for name in materials.columns]
        candidates = lookup_join(candidates, materials.toDF(*names), f"material_{side}")
    return candidates


def _count_shared_baskets(candidates: DataFrame, basket_items: DataFrame) -> DataFrame:
    """Add the shared deferred baskets to each pair's count.

    Every shared basket not yet counted was deferred by the material with the lower cutoff.
    """

    def when_a_has_lower_cutoff(then: str, otherwise: str) -> Column:
        return when(col("cut_a") < col("cut_b"), col(then)).otherwise(col(otherwise))

    probes = candidates.select(
        "*",
        when_a_has_lower_cutoff("material_b", "material_a").alias("material"),
        explode(when_a_has_lower_cutoff("aside_a", "aside_b")).alias("basket"),
    )
    return (
        lookup_join(
            probes, basket_items.withColumn("found", lit(True)), ["basket", "material"]
        )
        .groupBy(*_PAIR_KEYS, "n_met", "n_a", "n_b")
        .agg((col("n_met") + count("found")).alias("n_both"))
    )


def find_co_requested_pairs(requisitions: DataFrame) -> DataFrame:
    """Return material pairs that share at least three requisitions, with their lift."""
    basket_items = requisitions.select(
        col("req_number").alias("basket"), "material"
    ).dropna()
    basket_items = checkpoint(basket_items.distinct())
    sizes = staged(basket_items.groupBy("basket").count(), "baskets")
    sized_items = lookup_join(
        basket_items, sizes.filter(col("count") > 1), "basket", "inner"
    )
    sized_items = checkpoint(
        sized_items.select("material", struct("count", "basket").alias("place"))
    )
    counts = basket_items.groupBy("material").agg(count("*").alias("n"))
    frequent = counts.filter(col("n") >= MIN_BASKETS)
    materials = checkpoint(
        frequent.join(_defer_largest_baskets(sized_items), "material")
    )
    lift = (
        col("n_both") * float(sizes.count()) / (col("n_a").cast("double") * col("n_b"))
    )
    return (
        _count_shared_baskets(
            _find_candidate_pairs(sized_items, materials), basket_items
        )
        .filter(col("n_both") >= MIN_BASKETS)
        .select(*_PAIR_KEYS, "n_both", "n_a", "n_b", lift.alias("lift"))
    )
