"""Purchasing workload metrics: backlog aging, material counts and notice periods."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    percentile_approx,
    substring,
    when,
)

from stockwright.algorithms.lookups import lookup_join
from stockwright.operators.justification import is_mrp_generated

# 16,384 registers per sketch, for a standard error of 0.8%.
_SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def summarize_backlog_by_age(requisitions: DataFrame, run_date: date) -> DataFrame:
    """Count open items by age bucket, and overdue items, per planner and buyer group."""
    age = datediff(lit(run_date), "request_date")
    return requisitions.groupBy("mrp_planner", "buyer_group").agg(
        count("*").alias("n_items"),
        count_if(age <= 7).alias("n_to_7"),
        count_if(age.between(8, 30)).alias("n_8_to_30"),
        count_if(age.between(31, 90)).alias("n_31_to_90"),
        count_if(age > 90).alias("n_over_90"),
        count_if(age.isNull()).alias("n_undated"),
        count_if(col("delivery_date") < run_date).alias("n_overdue"),
        F.min("request_date").alias("oldest_request"),
    )


def build_monthly_material_sketches(requisitions: DataFrame) -> DataFrame:
    """Compute a row count and an HLL sketch of materials per buyer group and month (``period``)."""
    period = substring(col("request_date").cast("string"), 1, 7).alias("period")
    sketch = hll_sketch_agg("material", _SKETCH_BITS)
    return (
        requisitions.groupBy("buyer_group", period)
        .agg(count("request_date").alias("n_rows"), sketch.alias("sketch"))
        .filter(col("n_rows") > 0)
    )


def estimate_distinct_materials(sketches: DataFrame, *keys: str) -> DataFrame:
    """Merge any subset of monthly sketches by ``keys`` to estimate ``approx_materials``."""
    merged = sketches.groupBy(*keys).agg(
        F.sum("n_rows").alias("n_rows"), hll_union_agg("sketch").alias("sketch")
    )
    # The estimate of an unmerged sketch depends on input order. A self-union makes it depend only
    # on the set of materials.
    estimate = hll_sketch_estimate(hll_union("sketch", "sketch"))
    return merged.select(*keys, "n_rows", estimate.alias("approx_materials"))


def compute_notice_quantiles(
    requisitions: DataFrame, spot_lead_time_days: int
) -> DataFrame:
    """Estimate quantiles of the days from request to delivery date, per plant and origin.

    ``n_short`` counts the items with less notice than the spot lead time.
    """
    origin = when(is_mrp_generated(requisitions), "planned").otherwise("manual")
    notice = col("notice")
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    return (
        requisitions.withColumn("notice", datediff("delivery_date", "request_date"))
        .groupBy("plant", origin.alias("origin"))
        .agg(
            count(notice).alias("n_rows"),
            count_if(notice < spot_lead_time_days).alias("n_short"),
            percentile_approx(
                notice, list(quantiles.values()), _QUANTILE_ACCURACY
            ).alias("days"),
        )
        .filter(col("n_rows") > 0)
        .withColumns({name: get("days", index) for index, name in enumerate(quantiles)})
        .drop("days")
    )


def find_frequent_materials(
    requisitions: DataFrame, support_denominator: int = 200
) -> DataFrame:
    """Return materials on at least ``1 / support_denominator`` of a plant's items.

    These are candidates for blanket orders. Partial aggregation already keeps the shuffle small,
    so exact counts are used.
    """
    counts = requisitions.groupBy("plant", "material").agg(
        count("*").alias("approx_rows")
    )
    plant_totals = requisitions.groupBy("plant").agg(count("*").alias("plant_rows"))
    return (
        lookup_join(counts, plant_totals, "plant")
        .filter(col("approx_rows") * support_denominator >= col("plant_rows"))
        .select("plant", "material", "plant_rows", "approx_rows")
    )
