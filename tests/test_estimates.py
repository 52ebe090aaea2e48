"""Test approximate aggregates against exact results, and models against held-out data."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import (
    array,
    count,
    count_distinct,
    date_format,
    desc,
    explode,
    expr,
    lit,
)

from stockwright import InputFolder
from stockwright.demand import queries as demand
from stockwright.demand import workload
from stockwright.demand.history import build_demand_series
from stockwright.models import forecast, queries, segments
from stockwright.settings import REPORT_SETTINGS
from stockwright.sinks.run_log import read_run_log
from tests.comparison import assert_tables_equal
from tests.tables import make_df, collect_in_source_order, values

RUN_DATE = REPORT_SETTINGS.run_date


@pytest.fixture(scope="module")
def folder(spark, medium_dir):
    return InputFolder(spark, medium_dir)


def test_approx_distinct_materials_is_close_to_exact_count(spark, folder):
    dated_df = folder.requisitions.dropna(subset="request_date")
    period = explode(array(date_format("request_date", "yyyy-MM"), lit("all")))
    exact = dated_df.withColumn("period", period).groupBy("buyer_group", "period")
    exact = values(exact.agg(count("*"), count_distinct("material")))
    estimated = values(demand.approx_distinct_materials(spark, folder.path))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    exact_counts = [row[3] for row in exact]
    assert [row[3] for row in estimated] == pytest.approx(exact_counts, rel=0.03, abs=1)


def test_merged_monthly_sketches_estimate_distinct_count_for_date_range(folder):
    sketches = workload.build_monthly_material_sketches(folder.requisitions)
    estimate = workload.estimate_distinct_materials(
        sketches.where("period LIKE '2024-%'")
    ).first()
    exact = values(folder.requisitions.where("year(request_date) = 2024"), "material")
    assert estimate.n_rows == len(exact)
    assert estimate.approx_materials == pytest.approx(len(set(exact)), rel=0.03)


def test_high_cardinality_estimate_ignores_duplicates_and_row_order(spark):
    columns = [
        "string(id) AS material",
        "'B' AS buyer_group",
        "date'2025-01-01' AS request_date",
    ]
    base = spark.range(50_000, numPartitions=1).selectExpr(*columns)
    estimates = [
        workload.estimate_distinct_materials(
            workload.build_monthly_material_sketches(df)
        ).first()[-1]
        for df in (
            base,
            base.sortWithinPartitions("material"),
            base.union(base).repartition(5),
        )
    ]
    assert len(set(estimates)) == 1
    assert estimates[0] == pytest.approx(50_000, rel=0.03)


def test_notice_quantiles_are_within_rank_error(spark, folder):
    rows = values(
        folder.requisitions, "plant", "doc_type", "delivery_date", "request_date"
    )
    for group in demand.approx_notice_quantiles(spark, folder.path).collect():
        notices = np.array(
            [
                (delivery_date - request_date).days
                for plant, doc_type, delivery_date, request_date in rows
                if delivery_date and request_date and plant == group.plant
                if (doc_type or "").startswith("Z") == (group.origin == "planned")
            ]
        )
        assert (group.n_rows, group.n_short) == (len(notices), (notices < 19).sum())
        for quantile, days in [(0.1, group.p10), (0.5, group.p50), (0.9, group.p90)]:
            assert days in notices
            assert (
                (notices < days).mean() - 0.01
                <= quantile
                <= (notices <= days).mean() + 0.01
            )


def test_commodity_classifier_is_accurate_on_test_split(spark, folder):
    result_pdf = queries.commodity_classifier(spark, folder.path).toPandas()
    train = result_pdf[result_pdf.split == "train"]
    test = result_pdf[result_pdf.split == "test"]
    is_correct = test.predicted_commodity == test.known_commodity
    assert is_correct.mean() > 0.85
    assert set(result_pdf.predicted_commodity) <= set(train.known_commodity)
    assert result_pdf.confidence.between(0, 1).all()


def test_commodity_classifier_handles_class_imbalance(spark, folder_of):
    labels = ["bolt"] * 90 + ["paint"] * 10
    folder = folder_of(
        material_master=[
            {"material": str(n), "description": f"{label} red large plain"}
            for n, label in enumerate(labels)
        ],
        item_list=[
            {"material": str(n), "commodity_name": label}
            for n, label in enumerate(labels)
        ],
    )
    result = queries.commodity_classifier(spark, folder.path)
    assert result.where("predicted_commodity <> known_commodity").isEmpty()


def test_commodity_predictions_use_only_training_labels(spark, folder_of):
    descriptions = {"A1": "hex bolt", "A2": "red BOLT", "A3": "red paint"}
    descriptions |= {"T0": "Paint", "U1": " ", "U2": None}
    master = [
        {"material": code, "description": text} for code, text in descriptions.items()
    ]

    def predictions(**labels):
        items = [
            {"material": code, "commodity_name": label}
            for code, label in labels.items()
        ]
        folder = folder_of(material_master=master, item_list=items)
        result = queries.commodity_classifier(spark, folder.path)
        return values(result, "material", "predicted_commodity", "confidence")

    baseline = predictions(A1="Bolts", A2="Bolts", A3="Coatings", T0="Coatings")
    assert [row[1] for row in baseline] == [
        "Bolts",
        "Bolts",
        "Coatings",
        "Coatings",
        "Bolts",
    ]
    assert predictions(A1="Bolts", A2="Bolts", A3="Coatings", T0="Other") == baseline
    assert {row[1:] for row in predictions(T0="Coatings")} == {(None, None)}


def test_forecast_outperforms_both_baselines(folder):
    series = build_demand_series(folder.reservations, RUN_DATE)
    forecasts, errors = forecast.forecast_demand(series, RUN_DATE)
    history = np.array([monthly_qty for _, monthly_qty in values(series)])
    predicted_qty = np.array([row[-1] for row in values(forecasts)]).reshape(-1, 6)
    regular = (history[:, :21] > 0).sum(axis=1) >= 12

    def sum_squared_errors(pred):
        relative = (pred - history[:, 21:])[regular] / history[regular, :21].mean(
            axis=1
        )[:, None]
        return (relative**2).sum()

    preds_by_method = {
        "forecast": predicted_qty[:, :3],
        "last_month": history[:, [20]],
        "zero": 0,
    }
    expected = {
        method: sum_squared_errors(pred) for method, pred in preds_by_method.items()
    }
    assert regular.sum() >= 40 and (predicted_qty >= 0).all()
    assert dict(values(errors, "method", "error")) == pytest.approx(expected)
    assert expected["forecast"] < 0.75 * min(expected["last_month"], expected["zero"])


def test_forecast_covers_six_months_and_logs_backtest(spark, folder_of, tmp_path):
    reservations = [
        {"material": "M", "required_qty": "48", "requirement_date": "15/04/2025"}
    ]
    folder = folder_of(reservations=reservations)
    result = queries.demand_forecast(spark, folder.path, location=str(tmp_path))
    assert [(day.month, *rest) for _, day, *rest in values(result)] == [
        (3, "test", 0, 0),
        (4, "test", 48, 0),
        (5, "test", 0, 0),
        *[(month, "future", None, 2) for month in (6, 7, 8)],
    ]
    backtest_events = read_run_log(spark, str(tmp_path)).where("event = 'back_test'")
    assert values(backtest_events, "subject") == ["forecast", "last_month", "zero"]


def test_backtest_does_not_leak_held_out_months(folder):
    series = build_demand_series(folder.reservations, RUN_DATE)
    scaled_holdout_expr = expr("transform(series, (q, i) -> if(i < 21, q, 9 * q))")
    scaled_series = series.withColumn("series", scaled_holdout_expr)
    backtest_forecasts = [
        forecast.forecast_demand(df, RUN_DATE)[0]
        .where("split = 'test'")
        .drop("actual_qty")
        for df in (series, scaled_series)
    ]
    assert_tables_equal(*backtest_forecasts)


def test_price_estimates_outperform_median_baseline(spark, folder):
    result_pdf = (
        queries.price_estimates(spark, folder.path)
        .fillna({"currency": "none"})
        .toPandas()
    )
    train = result_pdf[result_pdf.split == "train"]
    test = result_pdf[result_pdf.split == "test"]
    baseline = test.currency.map(train.groupby("currency").valuation_price.median())
    predicted_prices = test.estimated_price, baseline
    errors = [
        np.log(pred / test.valuation_price).abs().median() for pred in predicted_prices
    ]
    assert len(result_pdf) == folder.requisitions.count()
    assert (result_pdf.estimated_price > 0).all() and np.isfinite(
        result_pdf.estimated_price
    ).all()
    assert errors[0] < 0.05 * errors[1]


def test_price_estimates_use_only_training_prices(spark, folder_of):
    def get_estimates(*prices):
        rows = [
            {"material": "M", "currency": "USD", "valuation_price": price}
            for price in prices
        ]
        folder = folder_of(requisitions=[*rows, {"material": "unseen"}])
        return collect_in_source_order(
            queries.price_estimates(spark, folder.path), "estimated_price"
        )

    assert get_estimates("8", "8", "8", "8000", "1") == pytest.approx([8] * 6, rel=0.01)
    assert get_estimates("8", "9", "7", "0", "1") == get_estimates(
        "8", "9", "7", "0", "500"
    )
    assert get_estimates("0", "x", "", "-1", "5") == [None] * 6


def test_segments_are_compact_and_deterministic(spark, folder):
    result = queries.material_segments(spark, folder.path)
    pdf = result.toPandas()
    features = pdf[list(segments.FEATURES)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    inertia = (
        ((scaled - scaled.groupby(pdf.segment).transform("mean")) ** 2).to_numpy().sum()
    )
    assert sorted(set(pdf.segment)) == list(range(6))
    assert inertia < 0.15 * (scaled**2).to_numpy().sum()
    assert_tables_equal(
        segments.segment_materials(result.drop("segment").repartition(7)), result
    )


def test_segmentation_isolates_outlier_cluster_and_logs_non_convergence(spark, caplog):
    columns = [
        f"if(id < 60, 90, hash(id, '{name}') / 2e9) {name}"
        for name in segments.FEATURES
    ]
    features = spark.range(20_000).selectExpr("id", *columns)
    result = segments.segment_materials(features, max_passes=1)
    assert values(result.where("segment = 5"), "id") == list(range(60))
    assert "not settled after 1 passes" in caplog.text


def test_segment_features(spark):
    series = [4.0, 0.0, 0.0] * 8
    (row,) = values(
        segments.demand_features(make_df(spark, "material series", [("M", series)]))
    )
    assert row[1:] == pytest.approx(
        (np.log(33), 1 / 3, np.std(series, ddof=1) / np.mean(series))
    )


@pytest.mark.parametrize("distinct", [1, 3, 6])
def test_few_distinct_feature_vectors_each_get_a_segment(spark, distinct):
    rows = [(n, [1.0 + min(n, distinct - 1)] + [0.0] * 23) for n in range(200)]
    features = segments.demand_features(make_df(spark, "material series", rows))
    result = segments.segment_materials(features)
    assert len(set(values(result, "segment"))) == distinct
    assert len(set(values(result, "segment", "log_demand"))) == distinct


def test_injected_anomalies_get_highest_scores(spark, folder_of):
    normal = [
        {
            "material": "M",
            "requested_qty": str(8 + n % 5),
            "valuation_price": str(20 + n % 3),
            "request_date": "01/03/2025",
            "delivery_date": f"{20 + n % 7}/03/2025",
            "plant": f"P{n % 2}",
            "vendor_name": ["Acme Ltd", "ACME", None][n % 3],
        }
        for n in range(200)
    ]
    anomalies = {
        "quantity": {"requested_qty": "900"},
        "price": {"valuation_price": "210"},
        "notice": {"delivery_date": "01/01/2025"},
        "plant": {"plant": "P9"},
        "supplier": {"vendor_name": "Other"},
    }
    injected = [
        {**normal[0], **fields, "req_number": reason}
        for reason, fields in anomalies.items()
    ]
    folder = folder_of(
        requisitions=[
            *normal,
            *injected,
            {"material": "lone", "requested_qty": "-1e300"},
        ],
        material_master=[{"material": "M", "lead_time": "14"}],
    )
    scored_df = queries.requisition_anomaly_scores(spark, folder.path)
    scores = scored_df.orderBy(desc("score")).collect()
    assert len(scores) == 206 and all(row.score >= 0 for row in scores)
    assert {(row.req_number, row.main_reason) for row in scores[:5]} == {
        (a, a) for a in anomalies
    }
