"""Streaming jobs for requisition items."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    lit,
    pmod,
    sha2,
    struct,
    to_json,
    trunc,
    unhex,
    when,
    xxhash64,
)

from stockwright.algorithms.lookups import lookup_join
from stockwright.functions.numbers import total
from stockwright.layouts import REQUISITIONS, CellType
from stockwright.operators.profiles import join_purchasing_list
from stockwright.operators.records import ITEM_KEY
from stockwright.operators.validation import drop_nonpositive, apply_validation_rules
from stockwright.plans.purchase_plan import build_plan_items, full_profiles
from stockwright.settings import RunSettings
from stockwright.sources.inputs import PlanInputs
from stockwright.storage.workspace import staged
from stockwright.streaming.feeds import StreamJob, build_append_job, build_upsert_job

LATE_AFTER_DAYS = 7

# Number of salt buckets that a row's duplicates are spread over in the first deduplication pass.
_DEDUP_SALT_BUCKETS = 256


def decide_on_arrival(
    inputs: PlanInputs, settings: RunSettings, location: str
) -> StreamJob:
    """Compute, enrich and validate purchase decisions for the ``inputs.requisitions`` stream.

    The static inputs are aggregated into material profiles once at startup, not once per batch.
    """
    static_materials = [
        df.select("material") for df in inputs.tables.values() if not df.isStreaming
    ]
    materials = reduce(DataFrame.union, static_materials).dropna().distinct()
    profiles = staged(full_profiles(inputs, materials), "profiles")
    enriched = lookup_join(inputs.requisitions, profiles, "material")
    # Materials missing from every static table have no profile, so apply the same defaults here.
    enriched = enriched.fillna(0, ["stock_qty", "reserved_qty", "open_qty"])
    for list_type, list_df in inputs.lists.items():
        if list_df is None:
            enriched = join_purchasing_list(enriched, None, list_type)
    validated = drop_nonpositive(
        apply_validation_rules(build_plan_items(enriched, inputs.check_units), settings)
    )
    decisions = validated.select(
        *ITEM_KEY,
        "material",
        "should_purchase",
        "purchase_suggestion",
        "converted_qty",
        "final_requirement_date",
        "vendor_number",
        "uom_review",
        "no_supplier",
        "justification",
    )
    return build_append_job(decisions, location)


def drop_re_exports(requisitions: DataFrame, location: str) -> StreamJob:
    """Deduplicate and store requisition rows, regardless of how far apart duplicates arrive.

    The state store holds a 32-byte digest instead of each full row. A salted first pass avoids
    skew, so the duplicates of a frequently re-exported row are not all shuffled to one task.
    """
    # Adding 0 normalizes -0 to 0. The two are equal but would serialize differently.
    normalized_numbers = {
        f.name: col(f.name) + 0.0
        for f in REQUISITIONS.fields
        if f.cell is CellType.NUMBER
    }
    requisitions = requisitions.withColumns(normalized_numbers)
    digest = unhex(sha2(to_json(struct(*REQUISITIONS.names)), 256))
    salt = pmod(xxhash64("row_seq"), lit(_DEDUP_SALT_BUCKETS))
    salted = requisitions.select(
        *REQUISITIONS.names, digest.alias("digest"), salt.alias("salt")
    )
    deduplicated = salted.dropDuplicates(["digest", "salt"]).dropDuplicates(["digest"])
    return build_append_job(deduplicated.drop("digest", "salt"), location)


def weekly_totals(requisitions: DataFrame, location: str) -> StreamJob:
    """Maintain item counts and value per week, plant and currency. Late rows update their week."""
    quantity = col("requested_qty")
    price = col("valuation_price")
    delay_days = datediff(col("loaded_at").cast("date"), "request_date")
    keys = ["week_start", "plant", "currency"]
    weekly_aggregates = (
        requisitions.withColumn("week_start", trunc("request_date", "week"))
        .groupBy(*keys)
        .agg(
            count("request_date").alias("n_items"),
            total(when((quantity > 0) & (price > 0), quantity * price)).alias(
                "requested_value"
            ),
            count_if(delay_days > LATE_AFTER_DAYS).alias("n_late"),
        )
    )
    return build_upsert_job(
        weekly_aggregates.filter(col("n_items") > 0), keys, location
    )
