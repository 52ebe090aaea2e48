"""Model training and scoring queries. Each takes a SparkSession and an input data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string

from stockwright.demand.history import build_demand_series
from stockwright.models import anomalies, commodities, forecast, prices, segments
from stockwright.settings import REPORT_SETTINGS, RunSettings
from stockwright.sinks.run_log import INFO, RunLog
from stockwright.sources.inputs import InputFolder
from stockwright.storage.workspace import checkpoint, new_work_dir, staged


def _training_rows(df: DataFrame) -> DataFrame:
    return df.filter(col("split") == "train")


def commodity_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each material's commodity from its description, alongside the catalog label."""
    inputs = InputFolder(spark, data_dir)
    labeled_df = checkpoint(commodities.label_materials(inputs.master, inputs.items))
    model = commodities.train_commodity_model(_training_rows(labeled_df))
    return commodities.predict_commodities(labeled_df, model)


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = REPORT_SETTINGS,
    location: str | None = None,
) -> DataFrame:
    """Forecast each material's demand for the next three months and log the backtest errors."""
    location = location or new_work_dir(spark, "forecast")
    reservations_df = InputFolder(spark, data_dir, settings.cells).reservations
    series_df = checkpoint(build_demand_series(reservations_df, settings.run_date))
    forecasts_df, errors_df = forecast.forecast_demand(series_df, settings.run_date)
    message = format_string("Summed squared relative error: %s", F.round("error", 1))
    with RunLog(spark, location, settings.run_date) as log:
        log.add_rows(
            errors_df, INFO, "back_test", col("method"), message, col("n_months")
        )
    return forecasts_df


def price_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the unit price of every requisition item."""
    examples_df = staged(
        prices.build_price_examples(InputFolder(spark, data_dir).requisitions), "prices"
    )
    model = prices.train_price_model(_training_rows(examples_df))
    return prices.estimate_prices(examples_df, model).drop("quarter", "kind")


def material_segments(
    spark: SparkSession, data_dir: str, settings: RunSettings = REPORT_SETTINGS
) -> DataFrame:
    """Cluster materials into six segments by demand behavior."""
    reservations_df = InputFolder(spark, data_dir, settings.cells).reservations
    features_df = segments.demand_features(
        build_demand_series(reservations_df, settings.run_date)
    )
    return segments.segment_materials(features_df)


def requisition_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each item for anomalies in quantity, price, notice period, plant and supplier."""
    inputs = InputFolder(spark, data_dir)
    return anomalies.score_requisitions(inputs.requisitions, inputs.master)
