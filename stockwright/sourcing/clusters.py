"""Split materials and suppliers into clusters that can be tendered independently."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from stockwright.algorithms.graphs import with_connected_components
from stockwright.algorithms.lookups import lookup_join
from stockwright.storage.workspace import checkpoint


def distinct_offers(supplier_items: DataFrame) -> DataFrame:
    """Return the distinct non-null pairs of ``material`` and ``vendor_number``."""
    return supplier_items.select("material", "vendor_number").dropna().distinct()


def find_clusters(supplier_items: DataFrame) -> DataFrame:
    """Assign each offered material to a cluster of materials connected by shared suppliers.

    Connected components are computed on the much smaller supplier-only graph. Each material links
    its suppliers to the one with the lowest vendor number, then inherits that supplier's component.
    """
    offers = distinct_offers(supplier_items)
    materials = checkpoint(
        offers.groupBy("material").agg(
            F.min("vendor_number").alias("anchor"), count("*").alias("n_own_suppliers")
        )
    )
    edges = lookup_join(offers, materials, "material").select("vendor_number", "anchor")
    suppliers = offers.select(col("vendor_number").alias("anchor")).distinct()
    members = materials.unionByName(suppliers, allowMissingColumns=True)
    members = checkpoint(with_connected_components(members, "anchor", edges))
    clusters = members.groupBy("component").agg(
        F.min("material").alias("cluster_id"),
        count("material").alias("n_materials"),
        count_if(col("material").isNull()).alias("n_suppliers"),
    )
    return lookup_join(members.dropna(subset="material"), clusters, "component").select(
        "material", "cluster_id", "n_materials", "n_suppliers", "n_own_suppliers"
    )
