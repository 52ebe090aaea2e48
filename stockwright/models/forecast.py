"""Forecast monthly demand as a per-material level multiplied by a pooled seasonal factor.

Demand for most materials is too intermittent to estimate individual seasonality from two years of
history, but the pattern is clear when materials are pooled.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    count,
    get,
    inline,
    lit,
    posexplode,
    rint,
    size,
    struct,
)

from stockwright.demand.history import HISTORY_MONTHS, month_start, series_sum

HORIZON = 3
TRAINING_MONTHS = HISTORY_MONTHS - HORIZON

# A material is regular if it had demand in at least this many of the training months.
MIN_ACTIVE_MONTHS = 12

# Pseudo-observations of an average month, which shrink each seasonal factor towards 1.
_PRIOR_OBSERVATIONS = 100


def _seasonal_factors(series: DataFrame, n_months: int) -> list[float]:
    """Estimate 12 monthly seasonal factors from the first ``n_months`` of regular materials."""
    history = series.select(F.slice("series", 1, n_months).alias("known"))
    regular = history.filter(size(array_remove("known", 0.0)) >= MIN_ACTIVE_MONTHS)
    observations = regular.withColumn(
        "mean", series_sum(col("known")) / n_months
    ).select("mean", posexplode("known").alias("index", "quantity"))
    scaled_sum = F.sum(rint(1000 * col("quantity") / col("mean")))
    factor = (scaled_sum / 1000 + _PRIOR_OBSERVATIONS) / (
        count("*") + _PRIOR_OBSERVATIONS
    )
    factors = dict(observations.groupBy(col("index") % 12).agg(factor).collect())
    return [factors.get(month, 1.0) for month in range(12)]


def _forecast_columns(series: DataFrame, n_months: int, split: str) -> list[Column]:
    """Fit on the first ``n_months`` only and return forecasts for the next ``HORIZON`` months."""
    factors = _seasonal_factors(series, n_months)
    exposure = sum(factors[index % 12] for index in range(n_months))
    level = series_sum(F.slice("series", 1, n_months)) / exposure
    return [
        struct(
            lit(index).alias("index"),
            lit(split).alias("split"),
            get("series", index).alias("actual_qty"),
            (level * factors[index % 12]).alias("forecast_qty"),
        )
        for index in range(n_months, n_months + HORIZON)
    ]


def forecast_demand(series: DataFrame, run_date: date) -> tuple[DataFrame, DataFrame]:
    """Forecast three months ahead and backtest on the latest three months.

    ``series`` is read several times, so it should be checkpointed.

    Returns:
        A tuple of forecasts and backtest results. Forecasts have six rows per material, with
        ``split`` set to ``test`` or ``future``. Backtest results give the sum of squared ``error``
        by ``method``, including last-month and zero baselines. Errors cover regular materials only
        and are scaled by each material's mean.
    """
    test_forecasts = _forecast_columns(series, TRAINING_MONTHS, "test")
    future_forecasts = _forecast_columns(series, HISTORY_MONTHS, "future")
    training = F.slice("series", 1, TRAINING_MONTHS)
    monthly = series.select(
        "material",
        (series_sum(training) / TRAINING_MONTHS).alias("mean"),
        get("series", TRAINING_MONTHS - 1).alias("last"),
        (size(array_remove(training, 0.0)) >= MIN_ACTIVE_MONTHS).alias("regular"),
        array(*test_forecasts, *future_forecasts).alias("months"),
    ).select("*", inline("months"))
    forecasts = monthly.select(
        "material",
        month_start(run_date, col("index")).alias("month_start"),
        "split",
        "actual_qty",
        "forecast_qty",
    )
    methods = {
        "forecast": col("forecast_qty"),
        "last_month": col("last"),
        "zero": lit(0.0),
    }
    errors = [
        F.sum(((prediction - col("actual_qty")) / col("mean")) ** 2).alias(method)
        for method, prediction in methods.items()
    ]
    test_rows = monthly.filter(col("regular") & (col("split") == "test"))
    backtest = test_rows.agg(count("*").alias("n_months"), *errors)
    return forecasts, backtest.unpivot("n_months", list(methods), "method", "error")
