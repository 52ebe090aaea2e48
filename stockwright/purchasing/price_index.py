"""Compute a monthly chained price index per commodity from matched articles."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    product,
    sequence,
    try_divide,
    zeroifnull,
)

from stockwright.algorithms.lookups import lookup_join
from stockwright.algorithms.medians import compute_exact_medians
from stockwright.demand.history import HISTORY_MONTHS, month_index, month_start
from stockwright.functions.optional import with_null_columns
from stockwright.layouts import ITEM_LIST
from stockwright.operators.profiles import join_purchasing_list
from stockwright.storage.workspace import staged

_ARTICLE_KEY = ("material", "currency", "uom_erp")
_INDEX_KEY = ("commodity_name", "month")


def _price_ratios(requisitions_df: DataFrame, run_date: date) -> DataFrame:
    """Compute the month-over-month price ``ratio`` for each article and month with a price.

    The ratio is null if the article has no price in the previous month.
    """
    month = col("month")
    priced_items_df = (
        requisitions_df.filter(
            col("currency").isNotNull() & (col("valuation_price") > 0)
        )
        .withColumn("month", month_index(run_date, "request_date"))
        .filter(month.between(0, HISTORY_MONTHS - 1))
    )
    previous_month_window = (
        Window.partitionBy(*_ARTICLE_KEY).orderBy(month).rangeBetween(-1, -1)
    )
    ratio = try_divide("median", F.max("median").over(previous_month_window))
    median_prices_df = compute_exact_medians(
        priced_items_df, [*_ARTICLE_KEY, "month"], "valuation_price"
    )
    return median_prices_df.select("material", month, ratio.alias("ratio"))


def chained_price_index(
    requisitions_df: DataFrame, item_list_df: DataFrame | None, run_date: date
) -> DataFrame:
    """Compute a base-100 ``price_index`` per commodity for the 24 months before the run date.

    An article is a combination of material, currency and unit, priced at its monthly median. A
    month's ``link`` is the median price ratio of articles priced in both that month and the
    previous one, or 1 if there are none. This keeps changes in article mix from being counted as
    inflation.
    """
    ratios_df = join_purchasing_list(
        _price_ratios(requisitions_df, run_date), item_list_df, ITEM_LIST
    )
    ratios_df = staged(
        with_null_columns(ratios_df, ["commodity_name"]).drop("material"), "ratios"
    )
    months = explode(sequence(lit(0), lit(HISTORY_MONTHS - 1)))
    calendar_df = (
        ratios_df.select("commodity_name").distinct().withColumn("month", months)
    )
    median_ratios_df = compute_exact_medians(
        ratios_df.filter(col("ratio").isNotNull()), _INDEX_KEY, "ratio"
    )
    link_ratio = coalesce("median", lit(1.0))
    cumulative_window = Window.partitionBy("commodity_name").orderBy("month")
    return lookup_join(calendar_df, median_ratios_df, _INDEX_KEY).select(
        "commodity_name",
        month_start(run_date, col("month")).alias("month_start"),
        zeroifnull("n_rows").alias("n_matched"),
        link_ratio.alias("link"),
        (100 * product(link_ratio).over(cumulative_window)).alias("price_index"),
    )
