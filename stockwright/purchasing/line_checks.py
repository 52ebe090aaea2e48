"""Check the supplier, contract, buyer group and lead time of each purchase item."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    ceil,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    greatest,
    least,
    lit,
    max_by,
    struct,
    when,
)

from stockwright.algorithms.lookups import first_rows, last_rows, lookup_join
from stockwright.functions.numbers import zero_if_null
from stockwright.functions.optional import column_or, existing_columns
from stockwright.functions.text import is_blank
from stockwright.operators.normalize import filter_has_material
from stockwright.operators.records import ITEM_KEY
from stockwright.operators.summaries import first_row_per_material
from stockwright.settings import RunSettings

MAX_LEAD_DAYS = 999


def approved_vendor_numbers(suppliers_df: DataFrame) -> DataFrame:
    """Return the distinct non-null ``vendor_number`` values of approved suppliers."""
    return suppliers_df.select("vendor_number").dropna().distinct()


def find_items_without_approved_supplier(
    purchases_df: DataFrame, supplier_items_df: DataFrame, suppliers_df: DataFrame
) -> DataFrame:
    """Return items whose supplier is missing or unapproved, with the first approved alternative."""
    approved_df = approved_vendor_numbers(suppliers_df)
    offers_df = lookup_join(
        supplier_items_df, approved_df, "vendor_number", "semi"
    ).select("material", "row_seq", col("vendor_number").alias("approved_vendor"))
    reason = when(is_blank(col("vendor_number")), "no_supplier").otherwise("unapproved")
    unapproved_df = lookup_join(purchases_df, approved_df, "vendor_number", "anti")
    return lookup_join(
        unapproved_df, first_row_per_material(offers_df).drop("row_seq"), "material"
    ).select(
        *ITEM_KEY,
        "material",
        "vendor_number",
        reason.alias("reason"),
        "approved_vendor",
    )


def spot_buys_with_contracts(
    purchases_df: DataFrame, supplier_items_df: DataFrame
) -> DataFrame:
    """Return spot buys whose material has a contract on a later list row, with the latest offer.

    Ties on ``loaded_at``, such as rows from the same delivered file, go to the lowest ``row_seq``.
    """
    offers_df = filter_has_material(supplier_items_df).filter(
        col("contract_name").isNotNull()
    )
    recency_key = struct(
        *existing_columns(offers_df, ["loaded_at"]), bitwise_not("row_seq")
    )
    offer = struct(
        col("contract_name").alias("offered_contract"),
        col("vendor_number").alias("offered_vendor"),
    )
    contracts_df = (
        last_rows(offers_df, ["material", "contract_name"], recency_key)
        .groupBy("material")
        .agg(max_by(offer, recency_key).alias("offer"), count("*").alias("n_contracts"))
    )
    spot_buys_df = purchases_df.filter(is_blank(col("contract_name")))
    return lookup_join(spot_buys_df, contracts_df, "material", "inner").select(
        *ITEM_KEY,
        "material",
        "vendor_number",
        "currency",
        "line_value",
        "offer.*",
        "n_contracts",
    )


def deduplicate_commodities(commodity_groups_df: DataFrame) -> DataFrame:
    """Keep the first row for each non-null ``commodity_name``."""
    return first_rows(
        commodity_groups_df.dropna(subset="commodity_name"), "commodity_name"
    )


def route_to_buyers(
    purchases_df: DataFrame, commodity_groups_df: DataFrame
) -> DataFrame:
    """Route each item to its commodity's buyer group, falling back to the requisition's group."""
    commodity_buyers_df = deduplicate_commodities(commodity_groups_df).select(
        "commodity_name", col("buyer_group").alias("owner")
    )
    routed_group = coalesce("owner", "buyer_group")
    routing_basis = (
        when(col("owner").isNotNull(), "commodity")
        .when(col("buyer_group").isNotNull(), "requisition")
        .otherwise("none")
    )
    return lookup_join(purchases_df, commodity_buyers_df, "commodity_name").select(
        *ITEM_KEY,
        "commodity_name",
        "buyer_group",
        routed_group.alias("routed_group"),
        routing_basis.alias("basis"),
        (~routed_group.eqNullSafe(col("buyer_group"))).alias("rerouted"),
    )


def check_lead_times(purchases_df: DataFrame, settings: RunSettings) -> DataFrame:
    """Compute each item's order deadline and its delay in days if ordered on the run date."""
    min_lead_days = when(
        is_blank(col("contract_name")), settings.spot_lead_time_days
    ).otherwise(0)
    item_lead_days = ceil(
        least(zero_if_null(column_or(purchases_df, "lead_time")), lit(MAX_LEAD_DAYS))
    )
    lead_days = greatest(item_lead_days, min_lead_days).cast("int")
    earliest_delivery = date_add(lit(settings.run_date), lead_days)
    delay_days = datediff(earliest_delivery, "need_by_date")
    return purchases_df.select(
        *ITEM_KEY,
        "material",
        "need_by_date",
        lead_days.alias("lead_days"),
        earliest_delivery.alias("earliest_delivery"),
        date_sub("need_by_date", lead_days).alias("order_by_date"),
        when(delay_days < 0, 0).otherwise(delay_days).alias("days_late"),
    )
