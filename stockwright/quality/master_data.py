"""Check the material master against itself and against the codes that other tables use."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    explode,
    least,
    lit,
    struct,
    upper,
    when,
)

from stockwright.algorithms.lookups import lookup_join
from stockwright.functions.text import normalize_code
from stockwright.layouts import MATERIALS, CellType
from stockwright.operators.decisions import MRP_REORDER_POINT, has_type
from stockwright.operators.normalize import filter_has_material


def find_master_data_issues(master: DataFrame, requisitions: DataFrame) -> DataFrame:
    """Master records that multiply or distort decisions, with the requisitions each affects."""
    numbers = [
        field.name
        for field in MATERIALS.fields
        if field.cell is CellType.NUMBER_OR_ZERO
    ]
    parameters = struct(upper("material_type"), upper("mrp_type"), *numbers)
    safety = col("safety_stock")
    ceiling = col("max_stock")
    by_reorder_point = has_type(master, "mrp_type", MRP_REORDER_POINT)
    findings = {
        "repeated": count("*") > 1,
        "conflicting": F.min(parameters) != F.max(parameters),
        "negative_parameter": bool_or(least(*numbers) < 0),
        "safety_above_max": bool_or((ceiling > 0) & (ceiling < safety)),
        "vb_without_safety": bool_or(by_reorder_point & (safety <= 0)),
    }
    found = array(*[when(applies, name) for name, applies in findings.items()])
    requested = requisitions.groupBy("material").agg(count("*").alias("n_requisitions"))
    return (
        filter_has_material(master)
        .groupBy("material")
        .agg(found.alias("findings"), count("*").alias("n_master_rows"))
        .select("material", explode("findings").alias("finding"), "n_master_rows")
        .filter(col("finding").isNotNull())
        .join(requested, "material", "left")
        .fillna({"n_requisitions": 0})
    )


def find_unmatched_codes(
    sources: Mapping[str, DataFrame], master: DataFrame
) -> DataFrame:
    """The material codes of each source that have no master row, and the one each likely means.

    Codes match exactly in the plan, so a lower-cased, padded or zero-stripped one matches nothing.
    """
    codes = [
        rows.select(lit(name).alias("table_name"), "material")
        for name, rows in sources.items()
    ]
    counts = (
        filter_has_material(reduce(DataFrame.union, codes))
        .groupBy("table_name", "material")
        .agg(count("*").alias("n_rows"))
    )
    known = filter_has_material(master).select("material").distinct()
    # An outer join stays above the count, where an anti join would be pushed down to the raw rows.
    unmatched = counts.join(known.withColumn("known", lit(True)), "material", "left")
    folded = normalize_code(col("material"))
    likely = known.groupBy(folded.alias("folded")).agg(
        F.min("material").alias("likely_material")
    )
    return lookup_join(
        unmatched.filter(col("known").isNull()).withColumn("folded", folded),
        likely.filter(col("folded") != ""),
        "folded",
    ).select("table_name", "material", "n_rows", "likely_material")
