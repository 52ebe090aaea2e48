"""Detect invalid rows, suspected duplicates and price outliers in requisitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, datediff, explode, struct, when

from stockwright.algorithms.lookups import lookup_join
from stockwright.algorithms.medians import compute_exact_medians
from stockwright.algorithms.ordering import GroupOrder
from stockwright.functions.cells import parse_text_cell
from stockwright.layouts import REQUISITIONS, CellType
from stockwright.operators.normalize import parse_cell, nullify_missing_markers
from stockwright.settings import DEFAULT_CELL_RULES, CellRules
from stockwright.storage.workspace import write_table

# A total may differ from quantity times price by the absolute plus the relative tolerance.
VALUE_TOLERANCE = 0.01
VALUE_TOLERANCE_SHARE = 0.01

_PEER_GROUP_KEY = ("material", "currency", "uom_erp")


def find_invalid_rows(
    raw: DataFrame, rules: CellRules = DEFAULT_CELL_RULES
) -> DataFrame:
    """Return one row per requisition row and failure ``reason``, preserving the raw values."""
    parsed_columns = {
        f"_{field.name}": parse_cell(field, rules)
        for field in REQUISITIONS.fields
        if field.cell is not CellType.TEXT
    }
    quantity, price, total_value = map(
        col, ("_requested_qty", "_valuation_price", "_total_value")
    )
    is_invalid = {
        name: col(f"_{name}").isNull()
        & parse_text_cell(name, rules.missing_markers).isNotNull()
        for name in ("valuation_price", "delivery_date", "request_date")
    }
    tolerance = VALUE_TOLERANCE + VALUE_TOLERANCE_SHARE * F.abs(total_value)
    checks = {
        "no_material": parse_text_cell("material", rules.missing_markers).isNull(),
        "unreadable_qty": quantity.isNull(),
        "nonpositive_qty": quantity <= 0,
        "bad_price": is_invalid["valuation_price"],
        "bad_date": is_invalid["delivery_date"] | is_invalid["request_date"],
        "delivery_before_request": col("_delivery_date") < col("_request_date"),
        "value_mismatch": F.abs(quantity * price - total_value) > tolerance,
    }
    reason = explode(
        array(*[when(condition, name) for name, condition in checks.items()])
    )
    checked = raw.withColumns(parsed_columns).withColumn("reason", reason)
    return checked.filter(col("reason").isNotNull()).drop(*parsed_columns)


def quarantine(
    raw: DataFrame, path: str, rules: CellRules = DEFAULT_CELL_RULES
) -> DataFrame:
    """Write invalid rows to a new table for correction in the ERP; return keys and reasons."""
    quarantined = write_table(find_invalid_rows(raw, rules), path)
    keys = ["req_number", "req_item"]
    return nullify_missing_markers(
        quarantined.select("row_seq", "reason", *keys), rules, keys
    )


def find_suspected_duplicates(
    requisitions: DataFrame, within_days: int = 7
) -> DataFrame:
    """Find items that repeat the material, plant and quantity of another recent requisition."""
    order = GroupOrder(
        ["material", "plant", "requested_qty"], ["request_date", "row_seq"]
    )
    candidates = requisitions.select(*order.keys, *order.order, "req_number").dropna()
    with_previous = order.max_before(
        order.sliced(candidates.filter(col("requested_qty") > 0)),
        previous=struct("request_date", "row_seq", "req_number"),
    )
    gap_days = datediff("request_date", "previous.request_date")
    is_different_requisition = col("req_number") != col("previous.req_number")
    return with_previous.filter(
        is_different_requisition & (gap_days <= within_days)
    ).select(
        "row_seq",
        "req_number",
        *order.keys,
        col("previous.row_seq").alias("previous_seq"),
        col("previous.req_number").alias("previous_req_number"),
        gap_days.alias("gap_days"),
    )


def find_price_outliers(
    requisitions: DataFrame, factor: float = 4.0, min_peers: int = 5
) -> DataFrame:
    """Find items priced more than ``factor`` times above or below their peer group's median.

    Peer groups are keyed by material, currency and unit of measure.
    """
    price = col("valuation_price")
    median = col("median_price")
    priced = requisitions.filter(price > 0).select(
        "row_seq", *_PEER_GROUP_KEY, "valuation_price"
    )
    medians = compute_exact_medians(priced, _PEER_GROUP_KEY, "valuation_price").select(
        *_PEER_GROUP_KEY,
        col("median").alias("median_price"),
        col("n_rows").alias("n_peers"),
    )
    return (
        lookup_join(
            priced,
            medians.filter(col("n_peers") >= min_peers),
            _PEER_GROUP_KEY,
            "inner",
        )
        .filter((price > median * factor) | (price < median / factor))
        .withColumn("ratio", price / median)
    )
