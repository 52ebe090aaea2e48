"""Score requisition items for anomalies relative to their material, for audit review.

Each of five features contributes a surprisal in nats: about 0 for a typical value and about 7 for a
one-in-a-thousand value. The score is their sum, so several mild deviations rank alongside a single
extreme one, and each contribution is explainable.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    get,
    greatest,
    lit,
    log,
    log1p,
    signum,
    struct,
    when,
)

from stockwright.algorithms.lookups import compute_per_key, lookup_join
from stockwright.algorithms.medians import approx_log_quartiles
from stockwright.functions.text import normalize_company_name
from stockwright.operators.summaries import first_row_per_material
from stockwright.storage.workspace import staged

ANOMALY_FEATURES = ("quantity", "price", "notice", "plant", "supplier")

# Minimum peer group size needed to estimate a baseline.
MIN_PEERS = 5

# Scale floor for each log feature, so zero-variance peer groups don't inflate tiny deviations.
_MIN_SCALE = {"quantity": 0.4, "price": 0.15, "notice": 0.3}

# Assumes half of all items have a notice period between 0.5x and 2x their lead time.
_NOTICE_FALLBACK_SCALE = 0.7

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


def _signed_log(value: Column) -> Column:
    """Apply a sign-preserving log1p transform, defined for zero and negative values."""
    return signum(value) * log1p(F.abs(value))


def _build_features(requisitions: DataFrame) -> DataFrame:
    """Build each item's peer group key (``context``) and three log-scaled features."""
    supplier = normalize_company_name(col("vendor_name")).alias("supplier")
    return requisitions.select(
        "row_seq",
        "req_number",
        "req_item",
        struct("material", "currency", "plant", supplier).alias("context"),
        _signed_log(col("requested_qty")).alias("quantity"),
        log("valuation_price").alias("price"),
        _signed_log(datediff("delivery_date", "request_date")).alias("notice"),
    )


def _baseline_quartiles(feature: str) -> Column:
    has_enough_peers = count(feature) >= MIN_PEERS
    return when(has_enough_peers, approx_log_quartiles(col(feature))).alias(
        f"usual_{feature}"
    )


def _numeric_anomaly_score(feature: str) -> Column:
    """Return surprisal under Student's t (4 degrees of freedom); heavy tails suit business data."""
    q1, median, q3 = [get(f"usual_{feature}", index) for index in range(3)]
    scale = greatest((q3 - q1) / _NORMAL_IQR, lit(_MIN_SCALE[feature]))
    return 2.5 * log1p(((col(feature) - median) / scale) ** 2 / 4)


def _rarity_scores(items: DataFrame, feature: str) -> DataFrame:
    """Score each value by the log ratio of the material's highest value count to its own count."""
    counts = items.filter(col(feature).isNotNull()).groupBy("material", feature).count()
    max_counts = counts.groupBy("material").agg(F.max("count").alias("commonest"))
    surprisal = log(col("commonest") / col("count")).alias(f"{feature}_surprise")
    non_modal = lookup_join(counts, max_counts, "material").filter(
        col("count") < col("commonest")
    )
    return non_modal.select("material", feature, surprisal)


def _compute_baselines(
    items: DataFrame, master: DataFrame, contexts: DataFrame
) -> DataFrame:
    """Compute baselines per context. With too few peers, notice falls back to the lead time."""
    lead_times = first_row_per_material(
        master.select("material", "row_seq", "lead_time")
    )
    log_lead = _signed_log(col("lead_time"))
    fallback = when(
        log_lead > 0,
        array(
            log_lead - _NOTICE_FALLBACK_SCALE,
            log_lead,
            log_lead + _NOTICE_FALLBACK_SCALE,
        ),
    )
    materials = (
        items.groupBy("material")
        .agg(_baseline_quartiles("quantity"), _baseline_quartiles("notice"))
        .join(lead_times, "material", "left")
        .withColumn("usual_notice", coalesce("usual_notice", fallback))
        .drop("row_seq", "lead_time")
    )
    baselines = lookup_join(contexts.select("*", "context.*"), materials, "material")
    lookups = {
        "currency": items.groupBy("material", "currency").agg(
            _baseline_quartiles("price")
        ),
        "plant": _rarity_scores(items, "plant"),
        "supplier": _rarity_scores(items, "supplier"),
    }
    for column, table in lookups.items():
        baselines = lookup_join(baselines, table, ["material", column])
    return baselines


def score_requisitions(requisitions: DataFrame, master: DataFrame) -> DataFrame:
    """Return each item's anomaly ``score``, ``main_reason`` and per-feature surprisal.

    Items are compared within the same material. Prices are compared only within the same currency.
    """
    features = staged(_build_features(requisitions), "item-features")
    get_baselines = partial(
        _compute_baselines, features.select("*", "context.*"), master
    )
    score_cols = {feature: f"{feature}_surprise" for feature in ANOMALY_FEATURES}
    numeric_scores = {
        score_cols[feature]: _numeric_anomaly_score(feature) for feature in _MIN_SCALE
    }
    scored = compute_per_key(features, "context", get_baselines).withColumns(
        numeric_scores
    )
    max_score = greatest(*score_cols.values())
    reasons = [
        when((col(name) == max_score) & (max_score > 0), feature)
        for feature, name in score_cols.items()
    ]
    return scored.fillna(0, list(score_cols.values())).select(
        "row_seq",
        "req_number",
        "req_item",
        "material",
        sum(map(col, score_cols.values())).alias("score"),
        coalesce(*reasons).alias("main_reason"),
        *score_cols.values(),
    )
