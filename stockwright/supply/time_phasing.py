"""Time-phase demand and supply, which the daily plan only compares as totals."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, struct, when

from stockwright.algorithms.allocation import allocate
from stockwright.functions.numbers import Amount, zero_if_null, sum_quantities
from stockwright.operators.normalize import filter_has_material
from stockwright.operators.profiles import join_stock
from stockwright.operators.summaries import summarize_stock

# Pegging priority: on-hand stock first, then dated rows, then undated rows.
_ON_HAND, _DATED, _UNDATED = range(3)


def aggregate_daily_movements(
    reservations: DataFrame, orders: DataFrame, to_plan_date: Callable[[str], Column]
) -> DataFrame:
    """Sum ``receipts`` and ``issues`` by material and ``plan_date`` (from ``to_plan_date``)."""

    def select_movements(df: DataFrame, date_col: str, qty_col: str) -> DataFrame:
        return filter_has_material(df).select(
            "material", to_plan_date(date_col).alias("plan_date"), qty_col
        )

    receipts = select_movements(orders, "delivery_date", "open_qty")
    issues = select_movements(reservations, "requirement_date", "required_qty")
    movements = receipts.unionByName(issues, allowMissingColumns=True)
    return movements.groupBy("material", "plan_date").agg(
        sum_quantities("open_qty").alias("receipts"),
        sum_quantities("required_qty").alias("issues"),
    )


def project_stock(
    stock: DataFrame, reservations: DataFrame, orders: DataFrame, run_date: date
) -> DataFrame:
    """Project each material's closing stock per movement date and flag its first shortage.

    Undated movements default to the run date. Movements are aggregated by day before the running
    total, so window partition size is bounded by the number of dates, not of movements.
    """
    daily_movements = aggregate_daily_movements(
        reservations, orders, lambda date_col: coalesce(date_col, lit(run_date))
    )
    material_window = Window.partitionBy("material").orderBy("plan_date")
    running_window = material_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    net_change = Amount.of("receipts") - Amount.of("issues")
    projected_qty = (Amount.of("stock_qty") + net_change.total(running_window)).value
    is_shortage = col("projected_qty") < 0
    return (
        join_stock(daily_movements, stock)
        .withColumn("projected_qty", projected_qty)
        .withColumn(
            "first_shortage",
            is_shortage & (count_if(is_shortage).over(running_window) == 1),
        )
        .drop("stock_qty")
    )


def _pegging_sort_key(
    tier: Column | int, due_date: Column | None, row_seq: Column | None
) -> Column:
    return struct(
        lit(tier).alias("tier"),
        lit(due_date).cast("date").alias("day"),
        lit(row_seq).cast("bigint").alias("row_seq"),
    ).alias("place")


def _build_pegging_queue(df: DataFrame, date_col: str, qty_col: str) -> DataFrame:
    tier = when(col(date_col).isNull(), _UNDATED).otherwise(_DATED)
    sort_key = _pegging_sort_key(tier, col(date_col), col("row_seq"))
    return filter_has_material(df).select(
        "material", sort_key, col(qty_col).alias("quantity")
    )


def peg_reservations(
    stock: DataFrame, reservations: DataFrame, orders: DataFrame
) -> DataFrame:
    """Peg reservations to stock or order lines by requirement date, marking any shortfall."""
    on_hand = summarize_stock(stock).select(
        "material", _pegging_sort_key(_ON_HAND, None, None), "stock_qty"
    )
    supplies = _build_pegging_queue(orders, "delivery_date", "open_qty").union(on_hand)
    demands = _build_pegging_queue(reservations, "requirement_date", "required_qty")
    is_positive = col("quantity") > 0
    tier = col("supply.tier")
    source = (
        when(tier == _ON_HAND, "stock")
        .when(tier.isNotNull(), "order")
        .otherwise("short")
    )
    return allocate(
        demands.filter(is_positive), supplies.filter(is_positive), ["material"]
    ).select(
        col("demand.row_seq").alias("reservation_seq"),
        source.alias("source"),
        col("supply.row_seq").alias("order_seq"),
        "material",
        col("demand.day").alias("requirement_date"),
        col("quantity").alias("pegged_qty"),
    )


def reschedule_orders(
    orders: DataFrame, pegging: DataFrame, run_date: date
) -> DataFrame:
    """Return the need date and recommended rescheduling action for each open order line."""
    pegged_demand = (
        pegging.filter(col("order_seq").isNotNull())
        .groupBy("order_seq")
        .agg(
            sum_quantities("pegged_qty").alias("pegged"),
            F.min("requirement_date").alias("needed"),
        )
    )
    open_lines = filter_has_material(orders).filter(col("open_qty") > 0)
    due_date = col("delivery_date")
    need_date = when(col("needed") < run_date, run_date).otherwise(col("needed"))
    action = (
        when(col("pegged").isNull(), "unreserved")
        .when(need_date.isNull() | due_date.isNull(), "review")
        .when(due_date < run_date, "overdue")
        .when(due_date > need_date, "expedite")
        .when(due_date < need_date, "postpone")
        .otherwise("keep")
    )
    return (
        open_lines.withColumnRenamed("row_seq", "order_seq")
        .join(pegged_demand, "order_seq", "left")
        .select(
            "order_seq",
            "material",
            "po_number",
            "open_qty",
            "delivery_date",
            zero_if_null("pegged").alias("pegged_qty"),
            need_date.alias("need_date"),
            action.alias("action"),
        )
    )
