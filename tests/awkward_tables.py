"""Small synthetic tables that cover edge cases and data quality issues.

Values are sampled from short lists to produce duplicate keys, tied dates and boundary values.
Keys are skewed: one material, one requisition and one supplier each have a third of the rows.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

MATERIALS = [f"M{n}" for n in range(40)] + [
    "m1",
    " M2",
    "007",
    "7",
    " ",
    "000",
    "Ｍ",
    "😀",
    "é",
]
PLANTS = ["P1", "P2", "P3", "p1", "Ü"]
UNITS = ["EA", "ea", "BOX", "CS", "PAL", "KG", "G", "TO", "L"]
VENDORS = [f"V{n}" for n in range(40)] + ["M1"]
COMMODITIES = [f"C{n}" for n in range(12)]
VENDOR_NAMES = [
    "Acme Ltd",
    "ACME",
    "Acme S.A.",
    "Acne Inc",
    "Acmé",
    "Acmee",
    "cAme",
    "Ltd",
    ".",
    "B😀 sa",
]
VENDOR_NAMES += ["Bo\tCo  GmbH", "Bo Co", "B", "Bx", "Acme Ltd Inc", "Ltd Ltd"]
WORDS = 'bolt nut Aço steel zinc m8 m10 long hex a;b 1/2" red x y z'.split()
QUANTITIES = [
    "1",
    "2",
    "2,5",
    "2.5",
    " 4 ",
    "10",
    "1E+01",
    "0",
    "-0",
    "-3",
    "0,25",
    "+.5",
    "40.",
]
PRICES = [
    "1",
    "1,10",
    "1.2",
    "4.4",
    "9",
    "100",
    "0.2",
    "0",
    "-2",
    "0.0000005",
    "123456789012",
]
MISSING_VALUES = [None, None, "", "NA", "nan", "#N/A N/A"]
MALFORMED_VALUES = [
    " ",
    "1.234,56",
    "5-",
    "10d",
    "1_000",
    "inf",
    "1e999",
    "٣",
    "31/02/2025",
    "03/04/25",
]
MALFORMED_VALUES += [
    "45810",
    "1/2-2025",
    "2025-6-2",
    "01/06/2025 24:00",
    "1 ",
    "Infinity",
    "01.01.0000",
]
DATE_FORMATS = [
    "%Y-%m-%d",
    "%d/%m/%Y",
    "%-d.%-m.%Y",
    "\t%d-%m-%Y 14:30\n",
    "%Y-%m-%d 00:00:00",
]
RUN_DATE_OFFSETS = [
    -733,
    -732,
    -366,
    -365,
    -91,
    -90,
    -31,
    -30,
    -14,
    -8,
    -7,
    -1,
    0,
    1,
    5,
    18,
    19,
    60,
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate unordered rows for every table except the file deliveries."""
    rng = random.Random(seed)

    def one_of(options: Sequence[str]) -> Callable[[], str | None]:
        return lambda: rng.choice(MISSING_VALUES if rng.random() < 0.08 else options)

    def with_skew(options: Sequence[str]) -> Callable[[], str | None]:
        return one_of([*options, *options[:1] * (len(options) // 2)])

    def with_malformed(options: Sequence[str]) -> Callable[[], str | None]:
        return lambda: one_of(MALFORMED_VALUES if rng.random() < 0.06 else options)()

    def generate_load_time() -> datetime:
        days = rng.choice([*range(-28, 8, 7), -100, -200])
        micros = rng.choice([0, 0, 1, 1_999_999])
        return datetime(2025, 6, 2) + timedelta(days=days, microseconds=micros)

    def generate_description() -> str | None:
        sampled_words = rng.sample(
            WORDS[: (n_words := rng.randint(0, 13)) + 2], n_words
        )
        text = rng.choice([" ", "\t ", "\r\n", "\n"]).join(sampled_words) + rng.choice(
            ["", " ", " \\"]
        )
        return one_of([text, text.upper()])()

    def generate_rows(n_rows: int, **generators: Callable[[], object]) -> list[dict]:
        row_seqs = rng.sample(range(-(10**12), 10**12), n_rows)
        return [
            {
                "row_seq": n,
                **{name: generate() for name, generate in generators.items()},
            }
            for n in row_seqs
        ]

    dates = [date(2025, 6, 2) + timedelta(offset) for offset in RUN_DATE_OFFSETS]
    date_string = with_malformed(
        [day.strftime(fmt) for day in dates for fmt in DATE_FORMATS]
    )
    material = with_skew(MATERIALS)
    plant = with_skew(PLANTS)
    unit = with_skew(UNITS)
    quantity = with_malformed(QUANTITIES)
    commodity = one_of(COMMODITIES)
    buyer = one_of(["B1", "B2", "NA"])
    return {
        "requisitions": generate_rows(
            700,
            req_number=with_skew([f"R{n}" for n in range(60)]),
            req_item=one_of(["10", "20", "010"]),
            material=material,
            description=generate_description,
            requested_qty=quantity,
            uom_erp=unit,
            valuation_price=with_malformed(PRICES),
            total_value=quantity,
            delivery_date=date_string,
            request_date=date_string,
            plant=plant,
            doc_type=one_of(["ZMRP", "zmrp", "NB", " Z"]),
            mrp_planner=buyer,
            buyer_group=buyer,
            vendor_name=one_of(VENDOR_NAMES),
            currency=one_of(["USD", "EUR"]),
            loaded_at=generate_load_time,
        )
        + generate_rows(
            40,
            material=lambda: "M3",
            requested_qty=quantity,
            loaded_at=generate_load_time,
        ),
        "reservations": generate_rows(
            500,
            plant=plant,
            reservation_number=one_of(["1", " 2 ", " ", " nan\t", "NAN"]),
            requirement_date=date_string,
            material=with_skew(MATERIALS[:-12]),
            required_qty=quantity,
            withdrawal_qty=quantity,
            cost_center=buyer,
            loaded_at=generate_load_time,
        ),
        "warehouse_stock": generate_rows(
            150,
            plant=plant,
            material=material,
            unrestricted_stock=with_malformed([*QUANTITIES, "-0.25"]),
        ),
        "open_orders": generate_rows(
            120,
            material=material,
            order_value=quantity,
            open_qty=quantity,
            delivery_date=date_string,
        ),
        "material_master": generate_rows(
            90,
            material=one_of(MATERIALS),
            description=generate_description,
            material_type=one_of(["ROH", "ROH", "UNBW", "unbw", "UNBW "]),
            mrp_type=one_of(["VB", "vb", "PD", "pd", " VB", "ND"]),
            lead_time=with_malformed([*QUANTITIES, "1e300", "-1e300", "998.5"]),
            reorder_point=with_malformed(["40", "100", "2,5"]),
            safety_stock=with_malformed([*QUANTITIES, "60"]),
            min_lot_size=quantity,
            rounding_value=quantity,
            max_stock=quantity,
            material_group=buyer,
        ),
        "supplier_item_list": generate_rows(
            110,
            material=material,
            vendor_number=with_skew(VENDORS),
            vendor_name_platform=one_of(VENDOR_NAMES),
            contract_name=one_of(["K1", "K2", "NA"]),
            uom_target=one_of(UNITS[:3]),
            loaded_at=generate_load_time,
        ),
        "item_list": generate_rows(80, material=material, commodity_name=commodity),
        "supplier_list": generate_rows(
            70,
            vendor_number=one_of(VENDORS),
            vendor_name=one_of(VENDOR_NAMES[::2]),
            parent_number=one_of(VENDORS),
        ),
        "unit_conversion": generate_rows(
            200,
            material=with_skew(MATERIALS[:12]),
            from_uom=unit,
            to_uom=one_of(UNITS),
            factor=quantity,
        ),
        "material_class": generate_rows(
            60, material=material, class_name=buyer, criticality=buyer
        ),
        "commodity_groups": generate_rows(
            16, commodity_name=commodity, parent_commodity=commodity, buyer_group=buyer
        ),
        "exchange_rates": generate_rows(
            60,
            currency=one_of(["USD", "EUR", "eur"]),
            rate_date=date_string,
            units_per_usd=quantity,
        ),
    }
