"""Select a reduced set of suppliers that still covers every material."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, log2, struct, when, xxhash64

from stockwright.algorithms.lookups import lookup_join
from stockwright.purchasing.line_checks import approved_vendor_numbers
from stockwright.sourcing.clusters import distinct_offers
from stockwright.storage.workspace import staged


def _with_offer_count(offers: DataFrame) -> DataFrame:
    """Add a ``range`` column with each supplier's row count in ``offers``."""
    offer_counts = offers.groupBy("vendor_number").agg(count("*").alias("range"))
    return lookup_join(offers, offer_counts, "vendor_number")


def _sole_sources(offers: DataFrame) -> DataFrame:
    """Return suppliers that are the only remaining source of at least one material."""
    sole_sourced = offers.groupBy("material").count().filter(col("count") == 1)
    return (
        lookup_join(offers, sole_sourced, "material", "semi")
        .select("vendor_number")
        .distinct()
    )


def _filter_preferred_suppliers(offers: DataFrame, iteration: int) -> DataFrame:
    """Drop suppliers that do not rank first for any material. Every material keeps a source.

    Suppliers are ranked by offer count, highest first, in power-of-two buckets. Ties are broken by
    a hash reseeded on each iteration, so a long chain of similar suppliers is pruned in parallel.
    """
    tiebreaker = xxhash64(lit(f"step {iteration}"), "vendor_number")
    rank_key = struct(floor(log2("range")), tiebreaker, "vendor_number")
    preferred = (
        _with_offer_count(offers).groupBy("material").agg(F.max(rank_key).alias("best"))
    )
    return lookup_join(
        offers,
        preferred.select("best.vendor_number").distinct(),
        "vendor_number",
        "semi",
    )


def minimal_cover(offers: DataFrame) -> DataFrame:
    """Return a minimal set cover: suppliers that together offer every material, none redundant.

    A supplier is selected only when it is the last remaining source of an uncovered material. That
    material's other suppliers have been permanently eliminated, so it cannot become redundant.
    """
    selected: list[DataFrame] = []
    while True:
        sole_suppliers = staged(_sole_sources(offers), "kept-suppliers")
        selected.append(sole_suppliers)
        covered = lookup_join(offers, sole_suppliers, "vendor_number", "semi").select(
            "material"
        )
        uncovered = lookup_join(offers, covered.distinct(), "material", "anti")
        offers = staged(uncovered, "open-offers")
        if offers.isEmpty():
            return reduce(DataFrame.union, selected)
        offers = staged(
            _filter_preferred_suppliers(offers, len(selected)), "open-offers"
        )


def consolidate_suppliers(supplier_items: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Assign each material to its supplier with the most offers, from a reduced approved set."""
    approved = lookup_join(
        distinct_offers(supplier_items),
        approved_vendor_numbers(suppliers),
        "vendor_number",
        "inner",
    )
    offers = staged(approved, "offers")
    selected = minimal_cover(offers).withColumn("kept", lit(True))
    top_supplier = F.min(when(col("kept"), struct(-col("range"), "vendor_number")))
    return (
        lookup_join(_with_offer_count(offers), selected, "vendor_number")
        .groupBy("material")
        .agg(
            count("*").alias("n_offers"),
            top_supplier["vendor_number"].alias("vendor_number"),
        )
    )
