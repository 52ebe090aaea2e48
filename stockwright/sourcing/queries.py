"""Sourcing analysis queries. Each takes a SparkSession and a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockwright.sources.inputs import InputFolder
from stockwright.sourcing.clusters import find_clusters
from stockwright.sourcing.consolidation import consolidate_suppliers


def sourcing_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each material to an independent cluster of materials and suppliers."""
    return find_clusters(InputFolder(spark, data_dir).supplier_items)


def supplier_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select one supplier per material from a reduced set of approved suppliers."""
    inputs = InputFolder(spark, data_dir)
    return consolidate_suppliers(inputs.supplier_items, inputs.suppliers)
