"""Compose the operators into the purchase plan. This module performs no writes.

Requisitions are joined once, to the material profiles, regardless of the number of input tables.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial, reduce
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, xxhash64

from stockwright.algorithms.lookups import compute_per_key
from stockwright.functions.optional import with_null_columns
from stockwright.layouts import LIST_ROLES, REQUISITIONS, CellType
from stockwright.operators import profiles
from stockwright.operators.decisions import (
    add_purchase_decisions,
    is_purchase,
    filter_purchases,
)
from stockwright.operators.justification import add_justification
from stockwright.operators.order_terms import add_order_terms
from stockwright.operators.summaries import MATERIAL
from stockwright.operators.validation import (
    drop_nonpositive,
    apply_validation_rules,
    is_nonpositive,
)
from stockwright.settings import RunSettings
from stockwright.sources.inputs import PlanInputs

# Decision inputs and results recorded in the plan for each item.
DECISION_COLUMNS = (
    "material",
    "requested_qty",
    "stock_qty",
    "reserved_qty",
    "open_qty",
    "reservation_number",
    "cost_center",
    "requirement_date",
    "po_delivery_date",
    "final_requirement_date",
    "available_coverage",
    "demand",
    "should_purchase",
    "theoretical_suggestion",
    "purchase_suggestion",
)


def erp_profiles(
    inputs: PlanInputs, materials: DataFrame, keys: Sequence[str] = MATERIAL
) -> DataFrame:
    """Join stock, reservations, open orders and planning parameters to ``materials``."""
    return (
        materials.transform(profiles.join_stock, inputs.stock, keys)
        .transform(profiles.join_reservations, inputs.reservations, keys)
        .transform(profiles.join_open_orders, inputs.orders, keys)
        .transform(profiles.join_material_master, inputs.master, keys)
    )


def full_profiles(
    inputs: PlanInputs, materials: DataFrame, keys: Sequence[str] = MATERIAL
) -> DataFrame:
    """Extend ``erp_profiles`` with supplier, contract, catalog item, target unit and commodity."""
    profiles_df = erp_profiles(inputs, materials, keys)
    for kind, list_df in inputs.lists.items():
        profiles_df = profiles.join_purchasing_list(profiles_df, list_df, kind, keys)
    return profiles_df


def build_plan_items(profiled_df: DataFrame, check_units: Column | bool) -> DataFrame:
    """Add purchase decisions, justifications and order terms to batch or streaming items.

    The items must already be joined with ``full_profiles``.
    """
    return add_order_terms(
        add_justification(add_purchase_decisions(profiled_df)), check_units
    )


def _join_profiles(
    inputs: PlanInputs, profile_fn: Callable[..., DataFrame]
) -> DataFrame:
    """Join each requisition to the material profile built by ``profile_fn``.

    Aggregations and joins sort by key, which is slow because material codes share long prefixes.
    To speed up comparisons, every table gets a hash of the code as its leading key.
    """
    material_tables = {
        name: df for name, df in inputs.tables.items() if "material" in df.columns
    }
    # Skip hashing if a list stores numeric codes: they match strings by value, but not by hash.
    if any(("material", "string") not in df.dtypes for df in material_tables.values()):
        return compute_per_key(
            inputs.requisitions, MATERIAL, partial(profile_fn, inputs)
        )
    join_keys = ("_digest", *MATERIAL)
    hash_columns = {"_digest": xxhash64(*MATERIAL)}
    hashed_inputs = replace(
        inputs,
        **{name: df.withColumns(hash_columns) for name, df in material_tables.items()},
    )
    profiled_df = compute_per_key(
        hashed_inputs.requisitions,
        join_keys,
        partial(profile_fn, hashed_inputs, keys=join_keys),
    )
    return profiled_df.drop("_digest")


def consolidate(inputs: PlanInputs) -> DataFrame:
    """Return one row per requisition item and master row, with its decision and lot size."""
    return add_purchase_decisions(_join_profiles(inputs, erp_profiles))


def enrich(inputs: PlanInputs) -> DataFrame:
    """Return the ``consolidate`` rows with justification, purchasing data and order terms."""
    return build_plan_items(_join_profiles(inputs, full_profiles), inputs.check_units)


def validate(inputs: PlanInputs, settings: RunSettings) -> DataFrame:
    """Build the final plan by applying the five pre-export rules to the ``enrich`` output."""
    return drop_nonpositive(apply_validation_rules(enrich(inputs), settings))


def buy_lines(inputs: PlanInputs, settings: RunSettings) -> DataFrame:
    """Return validated purchases with ``need_by_date``, ``quantity``, ``price``, ``line_value``.

    Orders use the requested quantity. The lot-sized suggestion is advisory only.
    """
    return filter_purchases(validate(inputs, settings)).withColumns(
        {
            "need_by_date": col("final_requirement_date"),
            "quantity": col("converted_qty"),
            "price": col("converted_price"),
            "line_value": col("converted_qty") * col("converted_price"),
        }
    )


def with_all_text_columns(plan_df: DataFrame) -> DataFrame:
    """Add missing requisition and purchasing list text columns as nulls, for reporting."""
    text_columns = [
        field.name for field in REQUISITIONS.fields if field.cell is CellType.TEXT
    ]
    return with_null_columns(plan_df, chain(text_columns, *LIST_ROLES.values()))


def stage_counts(inputs: PlanInputs, consolidated_df: DataFrame) -> DataFrame:
    """Return nine counts, as ``metric`` and ``n_rows``, for reconciling inputs and outputs."""
    row_count = count("*")
    material_count = count_distinct("material")
    is_valid = ~is_nonpositive("requested_qty")
    stages = [
        (inputs.requisitions, {"requisition_rows": row_count}),
        (inputs.reservations, {"reserved_materials": material_count}),
        (inputs.stock, {"stocked_materials": material_count}),
        (inputs.orders, {"ordered_materials": material_count}),
        (inputs.master, {"master_rows": row_count}),
        (
            consolidated_df,
            {
                "consolidated_rows": row_count,
                "yes_rows": count_if(is_purchase()),
                "validated_rows": count_if(is_valid),
                "exported_items": count_if(is_valid & is_purchase()),
            },
        ),
    ]
    metric_dfs = [
        df.agg(*[expr.alias(name) for name, expr in metrics.items()]).unpivot(
            [], None, "metric", "n_rows"
        )
        for df, metrics in stages
    ]
    return reduce(DataFrame.union, metric_dfs)
