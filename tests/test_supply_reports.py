"""Tests for supply reports against hand-calculated results. The run date is 2 June 2025."""

from __future__ import annotations

from datetime import date

import pytest

from tests.tables import parse_rows

POSITION_TABLES = {
    "material_master": parse_rows("""
        material mrp_type reorder_point safety_stock max_stock rounding_value lead_time
        A        vb       10            2            20        6              30
        A        PD       99            99           99        -              -
        B        VB       10            -            4         -              -
        C        PD       10            1            -         -              -
    """),
    "warehouse_stock": parse_rows("material unrestricted_stock \n A 4 \n B 7"),
    "open_orders": parse_rows("material open_qty \n A 5 \n B 3"),
    "reservations": parse_rows(
        "material required_qty requirement_date \n A 180 2025-01-10"
    ),
    "requisitions": parse_rows("material requested_qty \n A 1 \n A 1 \n A -5"),
}
TIMELINE_TABLES = {
    "warehouse_stock": parse_rows("material unrestricted_stock \n M 3"),
    "reservations": parse_rows(
        "required_qty requirement_date \n 6 - \n 4 2025-06-20 \n 4 2025-05-01",
        material="M",
    ),
    "open_orders": parse_rows("""
        material open_qty delivery_date
        M        2        2025-06-10
        M        2        2025-06-15
        M        2        2025-06-20
        M        1        2025-07-01
        N        9        2025-01-01
    """),
}
DECISION_TABLES = {
    "material_master": parse_rows(
        "material mrp_type safety_stock min_lot_size \n M PD 10 4"
    ),
    "warehouse_stock": parse_rows(
        "plant unrestricted_stock \n P1 5 \n P1 3,5", material="M"
    ),
    "reservations": parse_rows(
        "plant required_qty withdrawal_qty \n P2 2 2", material="M"
    ),
    "requisitions": parse_rows(
        "requested_qty \n 1 \n 4 \n 6 \n 7",
        material="M",
        plant="P2",
        valuation_price="2",
    ),
}


def test_net_requirements_use_first_master_row_and_all_positive_requests(report):
    columns = "material available_coverage demand net_requirement purchase_suggestion"
    actual = report("material_net_requirements", columns, **POSITION_TABLES)
    assert actual == [("A", 11, 200, 189, 192), ("B", 10, 4, 0, 0), ("C", 0, 1, 1, 1)]


def test_no_alert_when_supply_equals_reorder_point(report):
    assert report("reorder_point_alerts", **POSITION_TABLES) == [("A", 10, 9, 11, 2)]


def test_only_open_orders_can_be_cancelled(report):
    assert report("excess_supply", **POSITION_TABLES) == [
        ("B", 7, 3, 4, 6, 3, None, True)
    ]


def test_days_of_supply_includes_every_material(report):
    assert report("days_of_supply", **POSITION_TABLES) == [
        ("A", 0.25, 16, 36, 30, "awaiting_orders"),
        ("B", 0, None, None, 0, "no_demand"),
        ("C", 0, None, None, 0, "no_demand"),
    ]


def test_undated_issues_default_to_run_date_and_only_first_shortage_is_flagged(report):
    actual = report(
        "projected_stock", "plan_date projected_qty first_shortage", **TIMELINE_TABLES
    )
    assert [balance for _, balance, _ in actual] == [9, -1, -7, -5, -3, -5, -4]
    assert [
        plan_date for plan_date, _, is_first_shortage in actual if is_first_shortage
    ] == [date(2025, 5, 1)]


def test_pegging_allocates_stock_first_and_covers_undated_reservations_last(report):
    actual = report(
        "reservation_pegging",
        "reservation_seq order_seq source pegged_qty",
        **TIMELINE_TABLES,
    )
    assert actual == [
        (1, None, "short", 4),
        (1, 3, "order", 1),
        (1, 4, "order", 1),
        (2, 1, "order", 1),
        (2, 2, "order", 2),
        (2, 3, "order", 1),
        (3, None, "stock", 3),
        (3, 1, "order", 1),
    ]


def test_reschedule_assigns_action_to_each_order_line(report):
    actual = report("order_reschedule", "order_seq action", **TIMELINE_TABLES)
    assert actual == list(
        enumerate(["expedite", "postpone", "keep", "review", "unreserved"], 1)
    )


def test_plant_without_stock_purchases_even_when_pooled_decision_is_no(report):
    actual = report(
        "plant_level_plan",
        "row_seq purchase_suggestion pooled_decision",
        **DECISION_TABLES,
    )
    assert actual == [(1, 11, "YES"), (2, 8, "YES"), (3, 6, "YES"), (4, 5, "NO")]


def test_counts_changed_decisions_per_rule_variant(report):
    assert report(
        "rule_variant_impact", "variant yes_to_no no_to_yes", **DECISION_TABLES
    ) == [
        ("demand_test", 0, 0),
        ("net_of_withdrawals", 1, 0),
        ("stock_comma", 2, 0),
        ("without_own_quantity", 0, 1),
    ]


def test_higher_safety_stock_increases_purchases(report):
    actual = report(
        "safety_stock_scenarios", "safety_percent n_to_buy spend", **DECISION_TABLES
    )
    assert actual == [(0, 0, 0), (50, 1, 2), (100, 3, 22), (150, 4, 36), (200, 4, 36)]


def test_lot_sizing_review_compares_ordered_quantities_to_lot_sizes(report):
    actual = report("lot_sizing_review", **DECISION_TABLES)
    assert actual == [(None, "exact", 1, 1, 0, 0, 1), (None, "min_lot", 2, 0, 1, 1, 0)]


def test_order_due_today_is_not_overdue(report):
    orders = parse_rows(
        "open_qty delivery_date \n 3 2025-06-01 \n 1 2025-06-02", material="M"
    )
    columns = "requested_qty overdue_qty suggestion_if_lost"
    assert report(
        "overdue_order_exposure", columns, **DECISION_TABLES, open_orders=orders
    ) == [(4, 3, 4)]


def test_transfers_match_largest_deficit_to_largest_surplus_and_break_ties_by_name(
    report,
):
    actual = report(
        "stock_transfer_proposals",
        "from_plant to_plant transfer_qty",
        warehouse_stock=parse_rows(
            "plant unrestricted_stock \n B 0.4 \n A 0.3 \n - 9", material="M"
        ),
        reservations=parse_rows(
            "plant required_qty \n B 0.1 \n C 0.2 \n D 0.3", material="M"
        ),
    )
    assert actual == [("A", "D", 0.3), ("B", "C", 0.2)]


EXTREME_VALUE_TABLES = {
    "warehouse_stock": parse_rows(
        "material unrestricted_stock \n BIG 2e22 \n SUM 0.3", plant="P1"
    ),
    "open_orders": parse_rows(
        "material open_qty delivery_date \n HUGE 2e22 - \n HUGE 5 -"
    ),
    "reservations": parse_rows(
        """
        material required_qty
        BIG      3e22
        HUGE     1e25
        HUGE     1e-13
        TINY     1e-13
        THIRD    0.3333333333333333
        SUM      0.1
        SUM      0.2
        """,
        plant="P2",
    ),
}


def test_pegging_handles_extreme_quantities(report):
    assert report(
        "reservation_pegging",
        "reservation_seq source pegged_qty",
        **EXTREME_VALUE_TABLES,
    ) == [
        (1, "short", 3e22 - 2e22),
        (1, "stock", 2e22),
        (2, "order", 5),
        (2, "order", 2e22),
        (2, "short", 1e25 - 2e22),
        (3, "short", 1e-13),
        (4, "short", 1e-13),
        (5, "short", 1 / 3),
        (6, "stock", 0.1),
        (7, "stock", 0.2),
    ]
    assert report("order_reschedule", "pegged_qty", **EXTREME_VALUE_TABLES) == [5, 2e22]
    assert report(
        "stock_transfer_proposals", "transfer_qty", **EXTREME_VALUE_TABLES
    ) == [0.3, 2e22]


def test_shortage_detection_handles_extreme_quantities(report):
    assert dict(
        report("projected_stock", "material projected_qty", **EXTREME_VALUE_TABLES)
    ) == {
        "BIG": 2e22 - 3e22,
        "HUGE": 2e22 - 1e25,
        "SUM": 0,
        "THIRD": -1 / 3,
        "TINY": -1e-13,
    }
    alerts = report(
        "stream_shortage_alerts", "row_seq reserved_so_far", **EXTREME_VALUE_TABLES
    )
    assert alerts == [(1, 3e22), (2, 1e25), (4, 1e-13), (5, 1 / 3)]


def test_planned_lot_surplus_covers_later_demand(report):
    assert (
        report(
            "planned_order_schedule",
            material_master=parse_rows("""
            material safety_stock min_lot_size rounding_value lead_time
            A        2            10           4              7,5
            B        3            -            -              -5
            C        -4           -            -              -
        """),
            warehouse_stock=parse_rows("material unrestricted_stock \n A 3"),
            open_orders=parse_rows("material open_qty delivery_date \n A 1 2025-06-10"),
            reservations=parse_rows("""
            material required_qty requirement_date
            A        2            2025-01-01
            A        1            -
            A        8            2025-06-05
            A        12           2025-06-10
            C        0.0000005    2025-07-01
        """),
        )
        == [
            ("A", date(2025, 6, 2), 2, 10, date(2025, 5, 25), True),
            ("A", date(2025, 6, 10), 11, 12, date(2025, 6, 2), False),
            ("B", date(2025, 6, 2), 3, 3, date(2025, 6, 2), False),
        ]
    )


def test_backtest_simulates_reorder_policy_daily(report):
    # Mean demand is 2 per month, so the current reorder level is 1 + 2 * 15 / 30 and the target is 4.
    # The first goods issue triggers an order for 24, which arrives on day 15. The order triggered
    # by the second issue arrives after the backtest window ends.
    current, proposed = report(
        "reorder_policy_backtest",
        material_master=parse_rows("material safety_stock lead_time \n M 1 15"),
        reservations=parse_rows(
            "required_qty requirement_date \n 24 2023-06-01 \n 24 2025-05-31 \n 9 2025-06-01",
            material="M",
        ),
    )
    assert current[1:] == (
        "current",
        2,
        2,
        16,
        pytest.approx(8 / 48),
        pytest.approx(4 * 715 / 731),
    )
    assert proposed[1:6] == ("proposed", 9, 2, 16, pytest.approx(22 / 48))
