"""Estimate unit prices so that items with a missing or invalid price can still be valued.

Log price is modelled as a price level per currency and quarter plus a premium per material. Both
are fitted alternately as medians, which makes them robust to outliers such as 10x errors. A material
priced in one currency can therefore be estimated in any other. Unseen materials fall back to the
premium of materials whose description starts with the same word.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    lit,
    log,
    lower,
    signum,
    substring_index,
    trunc,
    when,
)

from stockwright.algorithms.lookups import lookup_join
from stockwright.algorithms.medians import approx_log_median
from stockwright.functions.text import strip
from stockwright.storage.workspace import staged

# Log prices are clamped to this magnitude so that exp() returns a finite, positive double.
_LOG_LIMIT = 700.0


@dataclass(frozen=True)
class PriceModel:
    """Lookup tables of log price levels and premiums, each with a coarser fallback."""

    quarter_levels: DataFrame
    currency_levels: DataFrame
    overall_level: float | None
    material_premiums: DataFrame
    kind_premiums: DataFrame


def build_price_examples(requisitions: DataFrame) -> DataFrame:
    """Select the model inputs and assign ``split``, holding out about one in five priced rows."""
    has_price = col("valuation_price") > 0
    split = when(has_price & (col("row_seq") % 5 == 0), "test").when(has_price, "train")
    return requisitions.select(
        "row_seq",
        "material",
        "currency",
        split.otherwise("unpriced").alias("split"),
        "valuation_price",
        trunc("request_date", "quarter").alias("quarter"),
        lower(substring_index(strip(col("description")), " ", 1)).alias("kind"),
    )


def train_price_model(examples: DataFrame) -> PriceModel:
    """Fit currency levels, then material premiums, then refit the levels by quarter."""
    log_price = log("valuation_price")
    currency_levels = examples.groupBy("currency").agg(
        approx_log_median(log_price).alias("currency_level")
    )
    currency_levels = staged(currency_levels, "price-levels")
    materials = (
        lookup_join(examples, currency_levels, "currency")
        .groupBy("material")
        .agg(
            approx_log_median(log_price - col("currency_level")).alias("premium"),
            F.min("kind").alias("kind"),
        )
    )
    materials = staged(materials, "price-premiums")
    premiums = materials.drop("kind")
    by_quarter = lookup_join(examples, premiums, "material").groupBy(
        "currency", "quarter"
    )
    kind_premiums = materials.groupBy("kind").agg(
        approx_log_median(col("premium")).alias("kind_premium")
    )
    return PriceModel(
        quarter_levels=staged(
            by_quarter.agg(
                approx_log_median(log_price - col("premium")).alias("level")
            ),
            "price-levels",
        ),
        currency_levels=currency_levels,
        overall_level=currency_levels.agg(
            approx_log_median(col("currency_level"))
        ).first()[0],
        material_premiums=premiums,
        kind_premiums=kind_premiums,
    )


def estimate_prices(examples: DataFrame, model: PriceModel) -> DataFrame:
    """Add ``estimated_price`` in each row's currency; null only if there was no training data."""
    joined = lookup_join(examples, model.quarter_levels, ["currency", "quarter"])
    joined = lookup_join(joined, model.currency_levels, "currency")
    joined = lookup_join(joined, model.kind_premiums, "kind")
    joined = lookup_join(joined, model.material_premiums, "material")
    level = coalesce("level", "currency_level", lit(model.overall_level))
    log_price = level + coalesce("premium", "kind_premium", lit(0.0))
    clamped = when(F.abs(log_price) > _LOG_LIMIT, signum(log_price) * _LOG_LIMIT)
    estimate = exp(clamped.otherwise(log_price))
    return joined.select(*examples.columns, estimate.alias("estimated_price"))
