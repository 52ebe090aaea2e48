"""Unit of measure conversions. The daily plan compares units but does not convert them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from stockwright.algorithms.graphs import find_shortest_paths
from stockwright.algorithms.lookups import first_rows, lookup_join
from stockwright.functions.cells import parse_number_cell
from stockwright.operators.normalize import filter_has_material
from stockwright.operators.records import ITEM_KEY

_UOM_COLUMNS = ("uom_erp", "uom_target")


def filter_valid_conversions(conversions: DataFrame) -> DataFrame:
    """Parse ``factor`` as a number and keep rows with two different units and a positive factor."""
    parsed = conversions.withColumn("factor", parse_number_cell("factor"))
    return parsed.filter((col("from_uom") != col("to_uom")) & (col("factor") > 0))


def convert_to_target_unit(buys: DataFrame, conversions: DataFrame) -> DataFrame:
    """Convert quantity and price to the purchasing system's unit, preserving the line value.

    Conversions are bidirectional. A material-specific conversion takes precedence over a generic
    one, and ties go to the first row in input order.
    """
    bidirectional = filter_valid_conversions(conversions).selectExpr(
        "material",
        "row_seq",
        "stack(2, from_uom, to_uom, factor, to_uom, from_uom, 1 / factor)"
        " AS (uom_erp, uom_target, factor)",
    )
    factors = first_rows(bidirectional, ["material", *_UOM_COLUMNS])
    specific = filter_has_material(factors).select(
        "material", *_UOM_COLUMNS, col("factor").alias("own")
    )
    without_material = factors.filter(col("material").isNull())
    generic = without_material.select(*_UOM_COLUMNS, col("factor").alias("general"))
    same_uom = col("uom_erp").eqNullSafe(col("uom_target"))
    factor = coalesce(when(same_uom, 1.0), "own", "general")
    status = (
        when(same_uom, "same")
        .when(factor.isNotNull(), "converted")
        .otherwise("unresolved")
    )
    return lookup_join(
        lookup_join(buys, specific, ["material", *_UOM_COLUMNS]), generic, _UOM_COLUMNS
    ).select(
        *ITEM_KEY,
        "material",
        *_UOM_COLUMNS,
        status.alias("status"),
        factor.alias("factor"),
        (col("quantity") * factor).alias("target_qty"),
        (col("price") / factor).alias("target_price"),
    )


def conversion_chains(conversions: DataFrame) -> DataFrame:
    """Compute transitive conversion factors per material, e.g. pallet to case to box to piece."""
    edges = filter_has_material(
        filter_valid_conversions(conversions)
    ).withColumnsRenamed({"from_uom": "source", "to_uom": "target"})
    paths = find_shortest_paths(
        first_rows(edges, ["material", "source", "target"]), ["material"]
    )
    return paths.withColumnsRenamed({"source": "from_uom", "target": "to_uom"})
