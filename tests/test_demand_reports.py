"""Tests for the demand reports against hand-calculated results. The run date is 2 June 2025."""

from __future__ import annotations

import math
from datetime import date, timedelta

import pytest

from tests.tables import parse_rows

SINGLE_PEAK_DEMAND = parse_rows(
    """
    required_qty requirement_date
    24           2023-06-01
    -9           2023-06-02
    99           2023-05-31
    99           2025-06-01
    """,
    material="A",
)
STEADY_DEMAND = [
    {
        "material": "B",
        "required_qty": "1",
        "requirement_date": f"1/{month % 12 + 1}/{month // 12}",
    }
    for month in range(2023 * 12 + 5, 2025 * 12 + 5)
]


def test_moving_average_excludes_months_outside_history_window(report):
    actual = report(
        "monthly_demand",
        "month_start demand_qty moving_avg",
        reservations=SINGLE_PEAK_DEMAND,
    )
    assert [row[1:] for row in actual] == [(24, 24), (0, 12), (0, 8), *[(0, 0)] * 21]
    assert (actual[0][0], actual[-1][0]) == (date(2023, 6, 1), date(2025, 5, 1))


def test_safety_stock_scales_with_square_root_of_lead_time(report):
    material_master = parse_rows("material lead_time safety_stock \n A 120 7 \n B -5 -")
    peak_row, steady_row = report(
        "safety_stock_proposal",
        reservations=SINGLE_PEAK_DEMAND + STEADY_DEMAND,
        material_master=material_master,
    )
    safety_stock = 1.645 * math.sqrt(24) * 2
    assert peak_row[1:] == pytest.approx(
        (1, math.sqrt(24), 7, safety_stock, 4 + safety_stock)
    )
    assert steady_row == ("B", 1, 0, 0, 0, 0)


def test_abc_class_starts_exactly_at_cumulative_share_threshold(report):
    requisitions = parse_rows(
        "material requested_qty \n A 80 \n B 15 \n C 5",
        currency="EUR",
        valuation_price="1",
    )
    tables = {
        "requisitions": requisitions,
        "reservations": SINGLE_PEAK_DEMAND + STEADY_DEMAND,
    }
    actual = report("abc_xyz_classes", "material abc xyz", **tables)
    assert actual == [("A", "A", "Z"), ("B", "B", "X"), ("C", "C", None)]


def test_extreme_quantity_has_finite_variation_and_is_segmented(report):
    extreme_demand = parse_rows(
        "material required_qty requirement_date \n H 1e200 2024-01-01"
    )
    actual = report(
        "material_segments",
        "segment material variation",
        reservations=extreme_demand + STEADY_DEMAND,
    )
    assert actual == [(0, "B", 0), (1, "H", pytest.approx(math.sqrt(24)))]


def test_aging_bucket_bounds_are_inclusive(report):
    dates = [
        str(date(2025, 6, 2) - timedelta(age)) for age in (-1, 0, 7, 8, 30, 31, 90, 91)
    ]
    rows = [
        {"material": "M", "request_date": day, "delivery_date": day}
        for day in [*dates, None]
    ]
    actual = report("requisition_aging", requisitions=rows)
    assert actual == [(None, None, 9, 3, 2, 2, 1, 1, 6, date(2025, 3, 3))]


def test_material_is_frequent_at_half_percent_of_plant_rows(report):
    rows = [{"material": code} for code in ["A"] * 397 + ["B"] * 2 + ["C"]]
    actual = report("frequent_materials", requisitions=rows)
    assert actual == [(None, "A", 400, 397), (None, "B", 400, 2)]
