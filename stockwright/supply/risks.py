"""Identify supply risks where the plan does not recommend a purchase."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, lit, when

from stockwright.algorithms.lookups import lookup_join
from stockwright.demand.history import DAYS_PER_MONTH, with_statistics
from stockwright.functions.numbers import zero_if_null
from stockwright.operators.decisions import NO, should_purchase, filter_purchases
from stockwright.operators.records import ITEM_KEY
from stockwright.operators.summaries import summarize_open_orders
from stockwright.plans.purchase_plan import consolidate
from stockwright.sources.inputs import PlanInputs


def find_items_relying_on_overdue_orders(
    inputs: PlanInputs, run_date: date
) -> DataFrame:
    """Return items whose decision is NO only because overdue order lines count as coverage.

    ``suggestion_if_lost`` is the quantity the plan would suggest if those lines never arrived.
    """
    is_overdue = coalesce(col("delivery_date") < run_date, lit(False))
    overdue_totals = summarize_open_orders(inputs.orders.filter(is_overdue))
    overdue_totals = overdue_totals.toDF("material", "overdue_qty", "last_due")
    purchases_without_overdue = filter_purchases(
        consolidate(replace(inputs, orders=inputs.orders.filter(~is_overdue)))
    )
    items = lookup_join(
        purchases_without_overdue.filter(col("requested_qty") > 0),
        overdue_totals,
        "material",
        "inner",
    )
    items = items.withColumn(
        "counted_on", col("available_coverage") + col("overdue_qty")
    )
    return items.filter(should_purchase(items, coverage="counted_on") == NO).select(
        *ITEM_KEY,
        "material",
        "requested_qty",
        "overdue_qty",
        "last_due",
        col("purchase_suggestion").alias("suggestion_if_lost"),
    )


def compute_days_of_supply(positions: DataFrame, demand_series: DataFrame) -> DataFrame:
    """Compute each material's days of supply from historical demand and compare with lead time.

    ``risk`` is ``order_now`` if stock plus open orders runs out within the lead time,
    ``awaiting_orders`` if only on-hand stock does, and ``covered`` otherwise. Materials with no
    historical demand get ``no_demand`` and null days of supply.
    """
    daily_demand = col("mean_demand") / DAYS_PER_MONTH
    stock_days, supply_days = [
        greatest(quantity_col, lit(0.0)) / daily_demand
        for quantity_col in ("stock_qty", "supply_qty")
    ]
    risk = (
        when(daily_demand.isNull(), "no_demand")
        .when(supply_days < col("lead_time"), "order_now")
        .when(stock_days < col("lead_time"), "awaiting_orders")
        .otherwise("covered")
    )
    return positions.join(with_statistics(demand_series), "material", "left").select(
        "material",
        zero_if_null(daily_demand).alias("daily_demand"),
        stock_days.alias("stock_days"),
        supply_days.alias("supply_days"),
        "lead_time",
        risk.alias("risk"),
    )
