"""Tests for the order schedule and policy backtest against day-by-day reference implementations."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, timedelta

import pytest

from stockwright.sql_statements import build_statement
from stockwright.supply import queries
from tests.comparison import run_sql
from tests.tables import values

RUN_DATE = date(2025, 6, 2)
HISTORY_DATES = [date(2023, 6, 1) + timedelta(day) for day in range(731)]


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def table(name: str, data_dir: str) -> list[dict]:
    return run_sql(build_statement(name), data_dir).to_pylist()


def round_to_lot_size(shortfall: float, master_row: dict) -> float:
    if shortfall < master_row["min_lot_size"]:
        return master_row["min_lot_size"]
    pack_size = master_row["rounding_value"]
    return math.ceil(shortfall / pack_size) * pack_size if pack_size > 1 else shortfall


def clamp_lead_time(master_row: dict, min_days: int) -> timedelta:
    return timedelta(min(max(math.ceil(master_row["lead_time"]), min_days), 999))


def test_order_schedule_matches_reference(spread, data_dir):
    stock_by_material = {
        row["material"]: row["stock_qty"] for row in table("stock_summary", data_dir)
    }
    projected_stock = table("projected_stock", data_dir)
    expected = []
    for master_row in table("first_master_rows", data_dir):
        material = master_row["material"]
        net_changes = Counter({RUN_DATE: stock_by_material.get(material, 0)})
        for row in (row for row in projected_stock if row["material"] == material):
            net_changes[max(row["plan_date"], RUN_DATE)] += (
                row["receipts"] - row["issues"]
            )
        shortfall = max(master_row["safety_stock"], 0)
        for day in sorted(net_changes):
            if (shortfall := shortfall - net_changes[day]) > 1e-6:
                release_date = day - clamp_lead_time(master_row, 0)
                expected.append(
                    (
                        material,
                        day,
                        shortfall,
                        round_to_lot_size(shortfall, master_row),
                        release_date,
                    )
                )
                shortfall -= round_to_lot_size(shortfall, master_row)
    actual = values(queries.planned_order_schedule(spread, data_dir))
    assert actual == [(*order, order[-1] < RUN_DATE) for order in sorted(expected)]


def reference_backtest(
    demand: list[float], reorder_point: float, target_stock: float, master_row: dict
) -> tuple:
    stock, scheduled_receipts, n_orders, fulfilled_qty, closing_balances = (
        target_stock,
        {},
        0,
        0,
        [],
    )
    for day, issues in zip(HISTORY_DATES, demand):
        stock += scheduled_receipts.pop(day, 0)
        fulfilled_qty, stock = (
            fulfilled_qty + min(max(stock, 0), issues),
            stock - issues,
        )
        if stock + sum(scheduled_receipts.values()) < reorder_point:
            scheduled_receipts[day + clamp_lead_time(master_row, 1)] = (
                round_to_lot_size(
                    target_stock - stock - sum(scheduled_receipts.values()), master_row
                )
            )
            n_orders += 1
        closing_balances.append(stock)
    avg_on_hand = sum(max(stock, 0) for stock in closing_balances) / len(
        closing_balances
    )
    return (
        reorder_point,
        n_orders,
        sum(stock < 0 for stock in closing_balances),
        fulfilled_qty / sum(demand),
        avg_on_hand,
    )


def test_reorder_policy_backtest_matches_reference(spread, data_dir):
    master_by_material = {
        row["material"]: row for row in table("first_master_rows", data_dir)
    }
    issues, expected = Counter(), {}
    for row in table("clean_reservations", data_dir):
        issues[row["material"], row["requirement_date"]] += max(
            row["required_qty"] or 0, 0
        )
    for row in table("safety_stock_proposal", data_dir):
        material, proposed_point = row["material"], row["proposed_reorder_point"]
        current_point = proposed_point - row["proposed_safety"] + row["current_safety"]
        demand = [issues[material, day] for day in HISTORY_DATES]
        for policy, raw_point in (
            ("current", current_point),
            ("proposed", proposed_point),
        ):
            reorder_point = float(math.ceil(round(max(raw_point, 0), 6)))
            target_stock = float(
                math.ceil(round(reorder_point + row["mean_demand"], 6))
            )
            metrics = reference_backtest(
                demand, reorder_point, target_stock, master_by_material[material]
            )
            expected[material, policy] = pytest.approx(metrics)
    actual = values(queries.reorder_policy_backtest(spread, data_dir))
    assert {row[:2]: row[2:] for row in actual} == expected
