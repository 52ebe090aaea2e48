"""Plan replenishment orders and backtest reorder policies against historical demand.

Each order depends on earlier lots, so a material's days are processed sequentially. Movements are
aggregated by day first, so the date range bounds the array size regardless of the movement count.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    date_add,
    datediff,
    get,
    greatest,
    inline,
    least,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from stockwright.demand.history import (
    HISTORY_MONTHS,
    build_demand_series,
    month_start,
    propose_safety_stock,
)
from stockwright.functions.numbers import sum_quantities, round_up
from stockwright.operators.decisions import lot_size
from stockwright.operators.normalize import filter_has_material
from stockwright.operators.profiles import join_stock
from stockwright.operators.summaries import first_row_per_material
from stockwright.supply.time_phasing import aggregate_daily_movements

MAX_LEAD_DAYS = 999

# A safety stock shortfall within this tolerance does not trigger an order.
_TOLERANCE = 1e-6


def _get_planning_parameters(master: DataFrame) -> DataFrame:
    columns = (
        "material",
        "row_seq",
        "lead_time",
        "safety_stock",
        "min_lot_size",
        "rounding_value",
    )
    return first_row_per_material(master.select(*columns))


def _clamp_lead_days(min_days: int) -> Column:
    days = greatest(round_up(col("lead_time")), lit(min_days))
    return least(days, lit(MAX_LEAD_DAYS)).cast("int")


def _literal_struct(**fields: Column | float) -> Column:
    return struct(*[lit(value).alias(name) for name, value in fields.items()])


def _plan_orders(
    materials: DataFrame,
    opening_balance: Column,
    should_reorder: Callable[[Column], Column],
    target: Column,
) -> Column:
    """Scan a material's ``days``, ordering up to ``target`` whenever ``should_reorder(balance)``.

    Return an array of orders, each with its ``day``, shortfall ``gap`` and lot-sized ``quantity``.
    """

    def apply_movement(state: Column, movement: Column) -> Column:
        balance = state["balance"] + movement["receipts"] - movement["issues"]
        quantity = lot_size(materials, target - balance)
        order = _literal_struct(
            day=movement["day"], gap=target - balance, quantity=quantity
        )
        state_with_order = _literal_struct(
            balance=balance + quantity, orders=array_append(state["orders"], order)
        )
        state_without_order = _literal_struct(balance=balance, orders=state["orders"])
        return when(should_reorder(balance), state_with_order).otherwise(
            state_without_order
        )

    empty_orders = array().cast(
        "array<struct<day: int, gap: double, quantity: double>>"
    )
    return aggregate(
        "days",
        _literal_struct(balance=opening_balance, orders=empty_orders),
        apply_movement,
    )["orders"]


def schedule_orders(
    master: DataFrame,
    stock: DataFrame,
    reservations: DataFrame,
    orders: DataFrame,
    run_date: date,
) -> DataFrame:
    """Schedule lot-sized orders that maintain each material's safety stock from the run date on.

    Past and undated movements are assigned to the run date, and a lot's surplus carries forward.
    An order is ``late`` if its lead time puts its release date before the run date.
    """
    movements = aggregate_daily_movements(
        reservations, orders, lambda day: greatest(day, lit(run_date))
    )
    daily_movement = struct(
        datediff("plan_date", lit(run_date)).alias("day"), "receipts", "issues"
    )
    timelines = movements.groupBy("material").agg(
        sort_array(collect_list(daily_movement)).alias("days")
    )
    movement_days = coalesce("days", array())
    days_with_run_date = when(
        get(movement_days, 0)["day"] == 0, movement_days
    ).otherwise(
        array_prepend(movement_days, _literal_struct(day=0, receipts=0.0, issues=0.0))
    )
    materials = join_stock(_get_planning_parameters(master), stock).join(
        timelines, "material", "left"
    )
    materials = materials.withColumn("days", days_with_run_date)
    safety_stock = greatest("safety_stock", lit(0.0))
    planned_orders = _plan_orders(
        materials,
        col("stock_qty"),
        lambda balance: safety_stock - balance > _TOLERANCE,
        safety_stock,
    )
    release_day = col("day") - _clamp_lead_days(0)
    return materials.select("material", "lead_time", inline(planned_orders)).select(
        "material",
        date_add(lit(run_date), "day").alias("due_date"),
        col("gap").alias("shortfall_qty"),
        col("quantity").alias("planned_qty"),
        date_add(lit(run_date), release_day).alias("release_date"),
        (release_day < 0).alias("late"),
    )


def _build_policies(
    reservations: DataFrame, master: DataFrame, run_date: date
) -> DataFrame:
    """Return ``reorder_level`` and ``target`` per material and policy (current and proposed)."""

    def round_up_to_units(quantity: Column) -> Column:
        return round_up(F.round(greatest(quantity, lit(0.0)), 6))

    proposals = propose_safety_stock(
        build_demand_series(reservations, run_date), master
    )
    proposed_reorder_point = col("proposed_reorder_point")
    current_reorder_point = (
        proposed_reorder_point - col("proposed_safety") + col("current_safety")
    )
    policies = [
        _literal_struct(
            policy=lit(name), reorder_level=round_up_to_units(reorder_point)
        )
        for name, reorder_point in (
            ("current", current_reorder_point),
            ("proposed", proposed_reorder_point),
        )
    ]
    return (
        proposals.join(_get_planning_parameters(master), "material")
        .select("*", inline(array(*policies)))
        .withColumn(
            "target", round_up_to_units(col("reorder_level") + col("mean_demand"))
        )
    )


def _simulate_inventory(events: Column) -> Column:
    """Simulate stock over sorted ``events``, accumulating shortage, holding and demand totals."""

    def apply_event(state: Column, event: Column) -> Column:
        elapsed_days = event["day"] - state["day"]
        stock = state["stock"]
        on_hand = greatest(stock, lit(0.0))
        return _literal_struct(
            day=event["day"],
            stock=stock + event["receipts"] - event["issues"],
            short_days=state["short_days"] + when(stock < 0, elapsed_days).otherwise(0),
            held=state["held"] + on_hand * elapsed_days,
            met=state["met"] + least(on_hand, event["issues"]),
            demanded=state["demanded"] + event["issues"],
        )

    initial_state = _literal_struct(
        day=0, stock=col("target"), short_days=0, held=0.0, met=0.0, demanded=0.0
    )
    return aggregate(events, initial_state, apply_event)


def backtest_policies(
    reservations: DataFrame, master: DataFrame, run_date: date
) -> DataFrame:
    """Backtest the ``current`` and ``proposed`` safety stock policies over the past 24 months.

    Each material starts at its target stock level. Each day, due orders are received and
    reservations are issued. If stock plus open orders is then below the reorder level, a lot-sized
    order is placed to reach the target. ``fill_rate`` is the share of demand met on its due date.
    """
    start_date, end_date = (
        month_start(run_date, lit(month)) for month in (0, HISTORY_MONTHS)
    )
    n_days = datediff(end_date, start_date)
    quantity = col("required_qty")
    issue_event = _literal_struct(day=col("day"), issues=col("issues"), receipts=0.0)
    timelines = (
        filter_has_material(reservations)
        .groupBy("material", datediff("requirement_date", start_date).alias("day"))
        .agg(sum_quantities(when(quantity > 0, quantity)).alias("issues"))
        .filter(col("day").between(0, n_days - 1) & (col("issues") > 0))
        .groupBy("material")
        .agg(sort_array(collect_list(issue_event)).alias("days"))
    )
    scenarios = _build_policies(reservations, master, run_date).join(
        timelines, "material"
    )

    def to_receipt_event(order: Column) -> Column:
        day = least(order["day"] + _clamp_lead_days(1), n_days)
        return _literal_struct(day=day, issues=0.0, receipts=order["quantity"])

    target = col("target")
    orders = _plan_orders(
        scenarios, target, lambda position: position < col("reorder_level"), target
    )
    # Within a day, receipts sort before the issue. A sentinel event closes the final interval.
    end_sentinel = array(_literal_struct(day=n_days, issues=0.0, receipts=0.0))
    events = sort_array(
        concat("days", transform("orders", to_receipt_event), end_sentinel)
    )
    return (
        scenarios.withColumn("orders", orders)
        .withColumn("outcome", _simulate_inventory(events))
        .select(
            "material",
            "policy",
            "reorder_level",
            size("orders").cast("bigint").alias("n_orders"),
            "outcome.short_days",
            (col("outcome.met") / col("outcome.demanded")).alias("fill_rate"),
            (col("outcome.held") / n_days).alias("mean_stock"),
        )
    )
