"""Plan supply per plant, in contrast to the daily plan, which pools stock across plants."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from stockwright.algorithms.allocation import allocate
from stockwright.algorithms.lookups import compute_per_key
from stockwright.functions.numbers import Amount, zero_if_null, sum_quantities
from stockwright.operators.decisions import add_purchase_decisions
from stockwright.operators.normalize import filter_has_material
from stockwright.operators.records import ITEM_KEY
from stockwright.plans.purchase_plan import erp_profiles
from stockwright.sources.inputs import PlanInputs

_MATERIAL_PLANT_KEYS = ("material", "plant")


def build_plant_positions(stock: DataFrame, reservations: DataFrame) -> DataFrame:
    """Aggregate ``stock_qty`` and ``reserved_qty`` by material and plant in a single shuffle."""
    combined = stock.select(*_MATERIAL_PLANT_KEYS, "unrestricted_stock").unionByName(
        reservations.select(*_MATERIAL_PLANT_KEYS, "required_qty"),
        allowMissingColumns=True,
    )
    return (
        filter_has_material(combined)
        .groupBy(*_MATERIAL_PLANT_KEYS)
        .agg(
            sum_quantities("unrestricted_stock").alias("stock_qty"),
            sum_quantities("required_qty").alias("reserved_qty"),
        )
    )


def decide_by_plant(inputs: PlanInputs) -> DataFrame:
    """Compute each item's purchase decision on both plant-level and pooled stock and reservations.

    Open orders and master rows have no plant, so they apply in full to every plant.
    """
    quantity_cols = ["stock_qty", "reserved_qty"]
    join_key = struct(*_MATERIAL_PLANT_KEYS).alias("place")
    positions = build_plant_positions(inputs.stock, inputs.reservations)
    plant_quantities = positions.select(join_key, struct(*quantity_cols).alias("own"))

    def join_plant_and_pooled_quantities(keys_df: DataFrame) -> DataFrame:
        with_plant_quantities = keys_df.join(plant_quantities, "place", "left")
        return erp_profiles(
            inputs, with_plant_quantities.select("*", "place.material")
        ).drop("material")

    items = compute_per_key(
        inputs.requisitions.select("*", join_key),
        "place",
        join_plant_and_pooled_quantities,
    )
    pooled = add_purchase_decisions(items).withColumnRenamed(
        "should_purchase", "pooled_decision"
    )
    return add_purchase_decisions(
        pooled.withColumns(
            {name: zero_if_null(f"own.{name}") for name in quantity_cols}
        )
    ).select(
        *ITEM_KEY,
        *_MATERIAL_PLANT_KEYS,
        *quantity_cols,
        "available_coverage",
        "demand",
        "should_purchase",
        "purchase_suggestion",
        "pooled_decision",
    )


def propose_transfers(positions: DataFrame) -> DataFrame:
    """Propose transfers that cover each material's largest deficits from its largest surpluses."""
    balance = (Amount.of("stock_qty") - Amount.of("reserved_qty")).value
    sort_key = struct((-F.abs(balance)).alias("rank"), "plant")
    plant_balances = positions.filter(col("plant").isNotNull()).withColumns(
        {"place": sort_key, "quantity": F.abs(balance)}
    )
    transfers = allocate(
        plant_balances.filter(balance < 0),
        plant_balances.filter(balance > 0),
        ["material"],
    )
    return transfers.filter(col("supply").isNotNull()).select(
        "material",
        col("supply.plant").alias("from_plant"),
        col("demand.plant").alias("to_plant"),
        col("quantity").alias("transfer_qty"),
    )
