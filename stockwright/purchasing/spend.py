"""Spend aggregations over the buy list. Amounts are never summed across currencies.

Each report pre-aggregates the lines to the grain it needs before joining other tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    grouping_id,
    lit,
    row_number,
    trunc,
    when,
)

from stockwright.algorithms.graphs import find_roots, find_shortest_paths
from stockwright.algorithms.lookups import first_rows, lookup_join
from stockwright.functions.numbers import total
from stockwright.functions.text import is_blank
from stockwright.operators.summaries import first_row_per_material
from stockwright.purchasing.line_checks import deduplicate_commodities

_ROLLUP_LEVELS = ("currency", "plant", "buyer_group", "commodity_name")
_MARKET_KEY = ("commodity_name", "currency")


def _aggregate_spend(
    buys: DataFrame, *keys: str, **extra_measures: Column
) -> DataFrame:
    measures = {"n_lines": count("*"), "spend": total("line_value"), **extra_measures}
    return buys.groupBy(*keys).agg(
        *[measure.alias(name) for name, measure in measures.items()]
    )


def _sum(name: str) -> Column:
    return F.sum(name).alias(name)


def by_material_class(buys: DataFrame, material_classes: DataFrame) -> DataFrame:
    """Sum spend and count lines, materials and unsourced lines per class and criticality."""
    no_supplier_count = count_if(is_blank(col("vendor_number")))
    material_spend = _aggregate_spend(
        buys, "material", "currency", n_no_supplier=no_supplier_count
    )
    return (
        lookup_join(
            material_spend, first_row_per_material(material_classes), "material"
        )
        .groupBy("class_name", "criticality", "currency")
        .agg(
            _sum("n_lines"),
            count("*").alias("n_materials"),
            _sum("n_no_supplier"),
            _sum("spend"),
        )
    )


def bundle_into_orders(buys: DataFrame) -> DataFrame:
    """Consolidate buy lines into fewer, larger purchase orders.

    Lines are grouped by supplier, contract, plant, currency and need-by week.
    """
    order_key = ("vendor_number", "contract_name", "plant", "currency", "week_start")
    sourced = buys.filter(~is_blank(col("vendor_number")))
    with_week = sourced.withColumn("week_start", trunc("need_by_date", "week"))
    return (
        _aggregate_spend(
            with_week, *order_key, "material", deliver_by=F.min("need_by_date")
        )
        .groupBy(*order_key)
        .agg(
            F.min("deliver_by").alias("deliver_by"),
            _sum("n_lines"),
            count("*").alias("n_materials"),
            _sum("spend"),
        )
    )


def rollup_spend(buys: DataFrame) -> DataFrame:
    """Roll up total and spot-buy spend by currency, then plant, buyer group and commodity.

    ``depth`` distinguishes subtotal nulls from nulls in the data.
    """
    spot_spend = total(when(is_blank(col("contract_name")), col("line_value")))
    material_spend = _aggregate_spend(
        buys, *_ROLLUP_LEVELS, "material", spot_spend=spot_spend
    )
    grouping_sets = [
        [*_ROLLUP_LEVELS[: n + 1], "material"] for n in range(len(_ROLLUP_LEVELS))
    ]
    depth = len(_ROLLUP_LEVELS) - 1 - bit_count(grouping_id())
    return (
        material_spend.groupingSets(grouping_sets, *_ROLLUP_LEVELS, "material")
        .agg(depth.alias("depth"), _sum("n_lines"), _sum("spend"), _sum("spot_spend"))
        .groupBy("depth", *_ROLLUP_LEVELS)
        .agg(
            _sum("n_lines"),
            count("*").alias("n_materials"),
            _sum("spend"),
            _sum("spot_spend"),
        )
    )


def largest_suppliers(buys: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` suppliers by spend per commodity and currency, with their shares.

    ``concentration`` is the Herfindahl index over all suppliers of that commodity and currency.
    """
    eligible = buys.filter(~is_blank(col("vendor_number")) & (col("line_value") > 0))
    suppliers = eligible.groupBy(*_MARKET_KEY, "vendor_number").agg(
        F.sum("line_value").alias("spend")
    )
    spend = col("spend")
    market_spend = col("market_spend")
    market_totals = suppliers.groupBy(*_MARKET_KEY).agg(
        F.sum(spend).alias("market_spend"), F.sum(spend * spend).alias("squares")
    )
    # Spark pushes the rank limit into each task, so no single task sorts an entire large market.
    window = Window.partitionBy(*_MARKET_KEY).orderBy(
        F.round(spend, 6).desc(), "vendor_number"
    )
    ranked = suppliers.withColumn("place", row_number().over(window))
    top_suppliers = ranked.filter(col("place") <= top_n)
    return lookup_join(top_suppliers, market_totals, _MARKET_KEY).select(
        *_MARKET_KEY,
        "place",
        "vendor_number",
        "spend",
        (spend / market_spend).alias("share"),
        (col("squares") / market_spend / market_spend).alias("concentration"),
    )


def rollup_commodity_hierarchy(
    buys: DataFrame, commodity_groups: DataFrame
) -> DataFrame:
    """Return each commodity's own spend and its total including all descendants."""
    parent_edges = deduplicate_commodities(commodity_groups).select(
        col("commodity_name").alias("source"),
        col("parent_commodity").alias("target"),
        lit(1.0).alias("factor"),
    )
    ancestors = find_shortest_paths(parent_edges).select("source", "target")
    closure = ancestors.union(parent_edges.select("source", "source"))
    own_spend = _aggregate_spend(
        buys.filter(~is_blank(col("commodity_name"))), *_MARKET_KEY
    )
    category = coalesce("target", "source")
    return (
        lookup_join(
            own_spend.withColumnRenamed("commodity_name", "source"), closure, "source"
        )
        .withColumns({"commodity_name": category, "is_own": category == col("source")})
        .groupBy(*_MARKET_KEY)
        .agg(
            _sum("n_lines"),
            total(when(col("is_own"), col("spend"))).alias("own_spend"),
            F.sum("spend").alias("total_spend"),
        )
    )


def spend_by_ultimate_owner(buys: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Aggregate spend by the root of each supplier's ownership hierarchy, at any depth."""
    unique_suppliers = first_rows(
        suppliers.dropna(subset="vendor_number"), "vendor_number"
    )
    owners = find_roots(
        unique_suppliers.select("vendor_number", "parent_number").dropna()
    )
    supplier_spend = _aggregate_spend(
        buys.filter(~is_blank(col("vendor_number"))), "vendor_number", "currency"
    )
    return (
        lookup_join(
            supplier_spend, owners.toDF("vendor_number", "owner"), "vendor_number"
        )
        .groupBy(coalesce("owner", "vendor_number").alias("group_id"), "currency")
        .agg(count("*").alias("n_suppliers"), _sum("n_lines"), _sum("spend"))
    )
