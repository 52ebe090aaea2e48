"""Monthly demand history per material, ABC/XYZ classification and safety stock proposals."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    col,
    collect_list,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    map_from_entries,
    posexplode,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    year,
)

from stockwright.algorithms.lookups import lookup_join
from stockwright.algorithms.ordering import GroupOrder
from stockwright.functions.numbers import zero_if_null, sum_quantities
from stockwright.operators.normalize import filter_has_material
from stockwright.operators.summaries import first_row_per_material

HISTORY_MONTHS = 24
DAYS_PER_MONTH = 30

# The standard normal quantile for a service level of 95%.
SERVICE_FACTOR = 1.645


def month_start(run_date: date, index: Column) -> Column:
    """Return the first day of the month at zero-based ``index`` in the history window."""
    return add_months(lit(run_date.replace(day=1)), index - HISTORY_MONTHS)


def month_index(run_date: date, column: str) -> Column:
    """Return the zero-based month index of a date column in the history window."""
    return (
        (year(column) - run_date.year) * 12
        + F.month(column)
        - run_date.month
        + HISTORY_MONTHS
    )


def series_sum(series: Column) -> Column:
    """Sum an array of quantities."""
    return aggregate(series, lit(0.0), lambda acc, quantity: acc + quantity)


def build_demand_series(reservations: DataFrame, run_date: date) -> DataFrame:
    """Build a ``series`` array per material with its demand in each full month before the run date.

    Only positive reservations are included. Months without any are filled with 0.
    """
    quantity = col("required_qty")
    valid_qty = when(
        col("index").between(0, HISTORY_MONTHS - 1) & (quantity > 0), quantity
    )
    # A row filter would be pushed down below the cell parsers and parse each date repeatedly.
    monthly_totals = (
        filter_has_material(reservations)
        .withColumn("index", month_index(run_date, "requirement_date"))
        .groupBy("material", "index")
        .agg(sum_quantities(valid_qty).alias("quantity"))
        .filter(col("quantity") > 0)
    )
    quantities = map_from_entries(collect_list(struct("index", "quantity")))
    months_sql = ", ".join(
        f"coalesce(quantities[{month}], 0)" for month in range(HISTORY_MONTHS)
    )
    by_material = monthly_totals.groupBy("material").agg(quantities.alias("quantities"))
    return by_material.selectExpr("material", f"array({months_sql}) AS series")


def with_statistics(series: DataFrame) -> DataFrame:
    """Add ``mean_demand``, ``sd_demand`` (sample standard deviation) and ``variation`` (CV)."""
    mean = col("mean_demand")
    # Scaling by a power of two near the mean is lossless and keeps the squares within double range.
    scale = F.pow(2, floor(zero_if_null(log2(mean))))
    deviations = transform("series", lambda quantity: (quantity - mean) / scale)
    squares = transform(deviations, lambda deviation: deviation * deviation)
    return (
        series.withColumn("mean_demand", series_sum(col("series")) / HISTORY_MONTHS)
        .withColumn(
            "sd_demand", scale * sqrt(series_sum(squares) / (HISTORY_MONTHS - 1))
        )
        .withColumn("variation", try_divide("sd_demand", mean))
    )


def explode_by_month(series: DataFrame, run_date: date, window: int = 3) -> DataFrame:
    """Return one row per material and month, with a trailing ``window``-month moving average."""
    index = col("index")
    moving_sum = sum(
        zero_if_null(get("series", index - lag)) for lag in reversed(range(window))
    )
    return series.select("*", posexplode("series").alias("index", "demand_qty")).select(
        "material",
        month_start(run_date, index).alias("month_start"),
        "demand_qty",
        (moving_sum / least(index + 1, lit(window))).alias("moving_avg"),
    )


def propose_safety_stock(series: DataFrame, master: DataFrame) -> DataFrame:
    """A safety stock and reorder point that cover demand during the lead time 95% of the time."""
    parameters = master.select("material", "row_seq", "lead_time", "safety_stock")
    lead_months = greatest("lead_time", lit(0.0)) / DAYS_PER_MONTH
    safety_stock = SERVICE_FACTOR * col("sd_demand") * sqrt(lead_months)
    return (
        with_statistics(series)
        .join(first_row_per_material(parameters), "material")
        .select(
            "material",
            "mean_demand",
            "sd_demand",
            col("safety_stock").alias("current_safety"),
            safety_stock.alias("proposed_safety"),
            (col("mean_demand") * lead_months + safety_stock).alias(
                "proposed_reorder_point"
            ),
        )
    )


def classify_abc_xyz(requisitions: DataFrame, series: DataFrame) -> DataFrame:
    """Classify materials by share of requested value (ABC) and demand variability (XYZ).

    Per currency, A covers the first 80% of cumulative value and B the next 15%. The coefficient of
    variation is at most 0.5 for X and at most 1 for Y.
    """
    quantity = col("requested_qty")
    price = col("valuation_price")
    value = col("requested_value")
    values = (
        requisitions.filter(col("currency").isNotNull() & (quantity > 0) & (price > 0))
        .groupBy("currency", "material")
        .agg(F.sum(quantity * price).alias("requested_value"))
    )
    ranking = GroupOrder(["currency"], ["rank", "material"])
    values = ranking.sliced(values.withColumn("rank", -F.round(value, 6)))
    totals = values.groupBy("currency").agg(F.sum(value).alias("total"))
    ranked = lookup_join(ranking.total_before(values, ahead=value), totals, "currency")
    share = try_divide("ahead", "total")
    variation = col("variation")
    abc = when(share < 0.8, "A").when(share < 0.95, "B").otherwise("C")
    xyz = when(variation <= 0.5, "X").when(variation <= 1, "Y").when(variation > 1, "Z")
    return ranked.join(with_statistics(series), "material", "left").select(
        "currency",
        "material",
        "requested_value",
        share.alias("share_before"),
        abc.alias("abc"),
        "variation",
        xyz.alias("xyz"),
    )
