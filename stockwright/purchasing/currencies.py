"""Convert planned spend to US dollars using the latest exchange rate as of a given date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, last, lit, when

from stockwright.algorithms.lookups import last_rows, lookup_join
from stockwright.functions.cells import parse_date_cell, parse_number_cell
from stockwright.functions.numbers import total
from stockwright.functions.optional import column_or
from stockwright.storage.workspace import staged

USD = "USD"

_RATE_KEY = ("currency", "day")


def daily_rates(exchange_rates_df: DataFrame) -> DataFrame:
    """Return one positive ``rate``, in units per USD, for each ``currency`` and ``day``.

    Deduplication keeps the last valid row, so corrections override earlier rates.
    """
    rate_date = parse_date_cell("rate_date").alias("day")
    rate = parse_number_cell("units_per_usd").alias("rate")
    valid_rates_df = (
        exchange_rates_df.select("row_seq", "currency", rate_date, rate)
        .dropna()
        .filter("rate > 0")
    )
    return last_rows(valid_rates_df, _RATE_KEY, "row_seq").drop("row_seq")


def join_rate_as_of(
    df: DataFrame, rates_df: DataFrame, date_col: str, output_col: str
) -> DataFrame:
    """Add the latest rate on or before each row's ``date_col`` as ``output_col`` (1 for USD).

    Rates are forward-filled over distinct dates only, so each currency's window partition has at
    most one row per day.
    """
    lookup_keys_df = df.select("currency", col(date_col).alias("day")).dropna()
    grouped_by_day = rates_df.unionByName(
        lookup_keys_df, allowMissingColumns=True
    ).groupBy(*_RATE_KEY)
    currency_window = Window.partitionBy("currency").orderBy("day")
    filled_rates_df = grouped_by_day.agg(F.max("rate").alias("rate")).select(
        "currency",
        col("day").alias(date_col),
        last("rate", True).over(currency_window).alias(output_col),
    )
    rate = when(col("currency") == USD, 1.0).otherwise(col(output_col))
    return lookup_join(df, filled_rates_df, ["currency", date_col]).withColumn(
        output_col, rate
    )


def usd_spend(
    purchases_df: DataFrame, rates_df: DataFrame, run_date: date
) -> DataFrame:
    """Aggregate USD spend by commodity and supplier at the request date and run date rates.

    Lines missing a value or either rate are counted but excluded from both sums.
    """
    group_keys = ["commodity_name", "vendor_number"]
    request_date = (
        column_or(purchases_df, "request_date").cast("date").alias("requested")
    )
    daily_spend_df = purchases_df.groupBy(*group_keys, "currency", request_date).agg(
        count("*").alias("lines"),
        count("line_value").alias("with_value"),
        F.sum("line_value").alias("value"),
        lit(run_date).alias("run"),
    )
    daily_spend_df = join_rate_as_of(
        staged(daily_spend_df, "spend"), rates_df, "requested", "then"
    )
    daily_spend_df = join_rate_as_of(daily_spend_df, rates_df, "run", "now")
    has_rates = col("then").isNotNull() & col("now").isNotNull()
    return daily_spend_df.groupBy(*group_keys).agg(
        F.sum("lines").alias("n_lines"),
        count_distinct("currency").alias("n_currencies"),
        F.sum(col("lines") - col("with_value") * has_rates.cast("int")).alias(
            "n_unvalued"
        ),
        total(when(has_rates, col("value") / col("then"))).alias("usd_at_request"),
        total(when(has_rates, col("value") / col("now"))).alias("usd_at_run"),
    )
