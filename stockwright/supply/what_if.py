"""Sensitivity analysis for evaluating changes to the plan's rules and parameters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    struct,
    when,
)

from stockwright.algorithms.lookups import compute_per_key
from stockwright.functions.numbers import zero_if_null, total
from stockwright.operators.decisions import (
    NO,
    YES,
    add_purchase_decisions,
    is_purchase,
    lot_rule,
    should_purchase,
    filter_purchases,
    yes_or_no,
)
from stockwright.operators.profiles import join_reservations, join_stock
from stockwright.plans.purchase_plan import erp_profiles
from stockwright.sources.inputs import PlanInputs

SAFETY_STOCK_PERCENTS = (0, 50, 100, 150, 200)


def compare_rule_variants(
    inputs: PlanInputs, decimal_comma_stock: DataFrame
) -> DataFrame:
    """Count the purchase decisions per plant that change under each of four rule variants.

    The variants parse stock with a decimal comma, subtract withdrawals from reservations, exclude
    an item's own quantity from its coverage, or purchase whenever demand exceeds coverage. All are
    evaluated in a single pass over the requisitions.
    """
    remaining_qty = greatest(
        zero_if_null("required_qty") - zero_if_null("withdrawal_qty"), lit(0.0)
    )
    net_reservations = inputs.reservations.withColumn("required_qty", remaining_qty)

    def build_variant_profiles(materials: DataFrame) -> DataFrame:
        joined = join_reservations(
            join_stock(materials, decimal_comma_stock), net_reservations
        )
        rename_map = {"stock_qty": "comma_stock", "reserved_qty": "net_reserved"}
        variant_quantities = joined.select(
            *materials.columns, *rename_map
        ).withColumnsRenamed(rename_map)
        return erp_profiles(inputs, variant_quantities)

    ordered_qty = col("open_qty") + col("requested_qty")
    plan = compute_per_key(
        inputs.requisitions, "material", build_variant_profiles
    ).withColumns(
        {
            "comma_coverage": ordered_qty + col("comma_stock"),
            "other_coverage": col("open_qty") + col("stock_qty"),
        }
    )
    plan = add_purchase_decisions(plan)
    variants = {
        "stock_comma": should_purchase(
            plan, stock="comma_stock", coverage="comma_coverage"
        ),
        "net_of_withdrawals": should_purchase(plan, reserved="net_reserved"),
        "without_own_quantity": should_purchase(plan, coverage="other_coverage"),
        "demand_test": yes_or_no(col("demand") > col("available_coverage")),
    }
    flip_counts = [
        struct(
            count_if(is_purchase() & (col(name) == NO)).alias("yes_to_no"),
            count_if(~is_purchase() & (col(name) == YES)).alias("no_to_yes"),
        ).alias(name)
        for name in variants
    ]
    return (
        plan.withColumns(variants)
        .groupBy("plant")
        .agg(count("*").alias("n_rows"), *flip_counts)
        .unpivot(["plant", "n_rows"], list(variants), "variant", "flips")
        .select("variant", "plant", "n_rows", "flips.*")
    )


def compare_safety_levels(
    consolidated: DataFrame, percents: Sequence[int] = SAFETY_STOCK_PERCENTS
) -> DataFrame:
    """Return purchase counts and spend per currency with safety stock scaled to each percentage."""
    scaled = consolidated.withColumn(
        "safety_percent", explode(lit(list(percents)))
    ).withColumn("safety_stock", col("safety_stock") * (col("safety_percent") / 100))
    needs_purchase = (should_purchase(scaled) == YES) & (col("requested_qty") > 0)
    line_spend = when(needs_purchase, col("requested_qty") * col("valuation_price"))
    return (
        scaled.groupBy("safety_percent", "currency", "material")
        .agg(
            count_if(needs_purchase).alias("n_to_buy"), F.sum(line_spend).alias("spend")
        )
        .groupBy("safety_percent", "currency")
        .agg(
            F.sum("n_to_buy").alias("n_to_buy"),
            count_if(col("n_to_buy") > 0).alias("n_materials"),
            total("spend").alias("spend"),
        )
    )


def compare_lot_sizes(consolidated: DataFrame) -> DataFrame:
    """Count purchase lines whose quantity is below, equal to or above the lot-sized suggestion."""
    ordered_qty = col("requested_qty")
    suggested_qty = col("purchase_suggestion")
    rule = lot_rule(consolidated, col("theoretical_suggestion")).alias("lot_rule")
    return (
        filter_purchases(consolidated)
        .filter(ordered_qty > 0)
        .groupBy("material_group", rule)
        .agg(
            count("*").alias("n_lines"),
            count_if(ordered_qty < suggested_qty).alias("n_under"),
            count_if(ordered_qty == suggested_qty).alias("n_equal"),
            count_if(ordered_qty > suggested_qty).alias("n_over"),
            count_if(ordered_qty < col("min_lot_size")).alias("n_below_min_lot"),
        )
    )
