"""Tests for the data quality reports, using synthetic errors and hand-calculated results."""

from __future__ import annotations

from tests.tables import parse_rows

MATERIAL_DESCRIPTIONS = [
    {"material": material, "description": text}
    for material, text in [
        ("A", "hex bolt m8 zinc"),
        ("B", "ZINC m8  bolt hex hex"),
        ("C", "hex bolt m8 zinc long"),
        ("D", "hex bolt m8 zinc long red"),
        ("E", "hex bolt m8"),
        ("E", "hex bolt m8 zinc"),
    ]
]


def test_profile_distinguishes_missing_from_invalid_values(report):
    stock_rows = [
        {"unrestricted_stock": cell} for cell in ["1.5", "3,5", " ", "NA", None]
    ]
    actual = report("cell_quality_profile", warehouse_stock=stock_rows)
    assert len(actual) == 18
    assert actual[-1] == ("warehouse_stock", "unrestricted_stock", 5, 2, 2, " ")


def test_quarantine_emits_one_row_per_failed_check(report):
    requisitions = parse_rows("""
        material requested_qty valuation_price total_value request_date delivery_date
        M        10            10              101         2025-01-02   2025-01-02
        M        10            10              102         2025-01-02   2025-01-01
        -        0             x               -           31/02/2025   -
        M        -             -               -           -            -
    """)
    assert report(
        "requisition_quarantine", "row_seq reason", requisitions=requisitions
    ) == [
        (2, "delivery_before_request"),
        (2, "value_mismatch"),
        (3, "bad_date"),
        (3, "bad_price"),
        (3, "no_material"),
        (3, "nonpositive_qty"),
        (4, "unreadable_qty"),
    ]


def test_master_rows_differing_only_in_formatting_do_not_conflict(report):
    master_rows = parse_rows("""
        material mrp_type safety_stock max_stock
        A        vb       2            2
        A        VB       2,0          2
        B        VB       -1           0
        B        PD       5            4
    """)
    assert report(
        "master_data_findings", "material finding", material_master=master_rows
    ) == [
        ("A", "repeated"),
        ("B", "conflicting"),
        ("B", "negative_parameter"),
        ("B", "repeated"),
        ("B", "safety_above_max"),
        ("B", "vb_without_safety"),
    ]


def test_unmatched_materials_suggests_lowest_code_with_same_normalized_form(report):
    assert report(
        "unmatched_materials",
        "material n_rows likely_material",
        material_master=parse_rows("material \n 7A \n 007A \n 0"),
        item_list=[{"material": code} for code in [" 7a", " 7a", "7A", "00", "NA"]],
    ) == [(" 7a", 2, "007A"), ("00", 1, None)]


def test_supplier_names_match_within_edit_distance_one(report):
    vendor_names = ["ACME S.A.", "Acmi", "Amce", "Ltd"]
    assert report(
        "supplier_name_match",
        "vendor_name vendor_number edits",
        supplier_list=parse_rows(
            "vendor_number vendor_name \n V1 Acma \n V2 Acme \n V3 Inc"
        ),
        requisitions=[{"material": "M", "vendor_name": name} for name in vendor_names],
    ) == [
        ("ACME S.A.", "V2", 0),
        ("Acmi", "V1", 1),
        ("Amce", None, None),
        ("Ltd", None, None),
    ]


def test_jaccard_similarity_threshold_is_inclusive(report):
    actual = report("similar_materials", material_master=MATERIAL_DESCRIPTIONS)
    assert actual == [
        ("A", "B", 1),
        ("A", "C", 0.8),
        ("B", "C", 0.8),
        ("C", "D", 5 / 6),
    ]


def test_duplicate_groups_include_transitive_matches(report):
    stock_rows = parse_rows("material unrestricted_stock \n B 2 \n D 3 \n E 9")
    tables = {"material_master": MATERIAL_DESCRIPTIONS, "warehouse_stock": stock_rows}
    actual = report(
        "duplicate_material_groups", "material group_id group_stock_qty", **tables
    )
    assert actual == [(material, "A", 5) for material in "ABCD"]


def test_free_text_match_breaks_ties_by_lowest_material_code(report):
    requisitions = [{"description": "bolt hex zinc m8"}, {"description": "bolt"}, {}]
    actual = report(
        "free_text_material_match",
        material_master=MATERIAL_DESCRIPTIONS,
        requisitions=requisitions,
    )
    assert actual == [(1, "A", 1), (2, None, None)]


def test_price_exactly_four_times_median_is_not_an_outlier(report):
    prices = {
        "M": ["2", "2.5", "8", "12", "40", "41", "0"],
        "FEW": ["1", "1", "1", "99"],
    }
    rows = [
        {"material": code, "valuation_price": p}
        for code in prices
        for p in prices[code]
    ]
    actual = report(
        "price_outliers", "valuation_price median_price n_peers", requisitions=rows
    )
    assert actual == [(2, 10, 6), (41, 10, 6)]


def test_duplicate_requisition_must_match_previous_row_within_a_week(report):
    requisitions = parse_rows(
        """
        req_number request_date requested_qty
        R1         2025-01-01   5
        R2         2025-01-08   5,0
        R2         2025-01-08   5
        R3         2025-01-16   5
        R4         2025-01-16   6
        """,
        material="M",
        plant="P",
    )
    columns = "row_seq previous_seq gap_days"
    actual = report("suspected_double_requisitions", columns, requisitions=requisitions)
    assert actual == [(2, 1, 7)]
