"""Tests that models score the expected rows, beat their baselines on held-out data, and have no data leakage."""

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, rand, when

from gridtide.defaults import TEST_START_TIME
from gridtide.definitions import load_sql_definition
from gridtide.feeds import ALL_METRICS
from gridtide.functions.times import timestamp_ntz_literal
from gridtide.models.co2 import co2_gap_model
from gridtide.models.demand import demand_forecast
from gridtide.models.risk import carbon_risk_forecast
from gridtide.models.shapes import demand_shape_clusters
from gridtide.sources.inputs import read_table, table_path
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.samples import write_tables


def assert_losses_reported(warehouse, name: str, model_losses, baseline_losses) -> None:
    report_df = warehouse.spark.read.parquet(warehouse.path(name)).drop("metric")
    assert_rows_equal(
        report_df,
        [
            (
                len(model_losses),
                float(model_losses.mean()),
                float(baseline_losses.mean()),
            )
        ],
    )


def test_demand_forecast_beats_seasonal_naive_baseline(spark, sample_dir, warehouse):
    forecast_df = demand_forecast(spark, sample_dir, warehouse.root)
    assert_matches_sql(
        forecast_df.drop("predicted_demand"),
        load_sql_definition("demand_examples"),
        sample_dir,
    )
    pdf = forecast_df.toPandas()
    model_losses, baseline_losses = (
        abs(pdf[name] - pdf.actual_demand)
        for name in ("predicted_demand", "naive_demand")
    )
    assert model_losses.sum() < 0.5 * baseline_losses.sum()
    assert_losses_reported(warehouse, "demand_errors", model_losses, baseline_losses)


def test_co2_estimates_beat_regional_mean_baseline(spark, sample_dir, warehouse):
    estimates_df = co2_gap_model(spark, sample_dir, warehouse.root)
    assert_matches_sql(
        estimates_df.drop("estimated_co2"),
        load_sql_definition("co2_examples"),
        sample_dir,
    )
    pdf = estimates_df.toPandas()
    assert pdf.estimated_co2.between(0, np.inf, inclusive="left").all()
    train_means = pdf[pdf.split == "train"].groupby("region").co2emission.mean()
    test_pdf = pdf[pdf.split == "test"]
    model_losses, baseline_losses = (
        abs(pred - test_pdf.co2emission)
        for pred in (test_pdf.estimated_co2, test_pdf.region.map(train_means))
    )
    assert model_losses.sum() < 0.25 * baseline_losses.sum()
    assert_losses_reported(warehouse, "co2_errors", model_losses, baseline_losses)


def test_risk_forecast_beats_base_rate_baseline(spark, sample_dir, warehouse):
    forecast_df = carbon_risk_forecast(spark, sample_dir, warehouse.root)
    assert_matches_sql(
        forecast_df.drop("probability"),
        load_sql_definition("risk_examples"),
        sample_dir,
    )
    full_pdf = carbon_risk_forecast(
        spark, sample_dir, test_from=datetime(2000, 1, 1)
    ).toPandas()
    base_rate = full_pdf[full_pdf.time < TEST_START_TIME].is_risk.mean()
    test_pdf = forecast_df.toPandas()
    model_losses = (test_pdf.probability - test_pdf.is_risk) ** 2
    baseline_losses = (base_rate - test_pdf.is_risk) ** 2
    assert model_losses.sum() < 0.4 * baseline_losses.sum()
    assert_losses_reported(warehouse, "risk_errors", model_losses, baseline_losses)


@pytest.mark.parametrize(
    ("query", "examples", "upper"),
    [
        (demand_forecast, "demand_examples", 1e9),
        (carbon_risk_forecast, "risk_examples", 1),
    ],
)
def test_forecasts_stay_in_range_on_edge_case_data(
    spark, awkward_dir, query, examples, upper
):
    forecast_df = query(spark, awkward_dir)
    assert (
        assert_matches_sql(
            forecast_df.drop(forecast_df.columns[-1]),
            load_sql_definition(examples),
            awkward_dir,
        )
        > 0
    )
    assert all(0 <= row[-1] <= upper for row in forecast_df.collect())


@pytest.mark.parametrize(
    ("query", "hidden", "lead"),
    [
        (demand_forecast, ALL_METRICS, timedelta(hours=24)),
        (carbon_risk_forecast, ALL_METRICS, timedelta(hours=2)),
        (co2_gap_model, ["co2emission"], timedelta(days=365)),
    ],
)
def test_predictions_have_no_data_leakage(
    spark, sample_dir, tmp_path, query, hidden, lead
):
    is_held_out = col("time") >= timestamp_ntz_literal(TEST_START_TIME)
    perturbed_cols = {
        name: col(name) * when(is_held_out, 0.5 + rand(len(name))).otherwise(1)
        for name in hidden
    }
    series_df = read_table(spark, sample_dir, "grid_series")
    series_df.withColumns(perturbed_cols).write.parquet(
        table_path(str(tmp_path), "grid_series")
    )

    def get_predictions(data_dir: str):
        df = query(spark, data_dir).where(
            col("time") < timestamp_ntz_literal(TEST_START_TIME + lead)
        )
        return df.select("region", "time", df.columns[-1])

    expected_df = get_predictions(sample_dir)
    assert not expected_df.isEmpty()
    assert_rows_equal(get_predictions(str(tmp_path)), expected_df)


def test_co2_regression_ignores_outliers_and_handles_constant_regions(spark, tmp_path):
    def make_row(region: str, step: int, demand: float, co2: float | None) -> dict:
        common_fields = {
            "wind": 10,
            "solar": 0,
            "interconnection": 0,
            "time": TEST_START_TIME - timedelta(minutes=15 * step),
        }
        return {
            "region": region,
            "actual_demand": demand,
            "co2emission": co2,
            **common_fields,
        }

    rows = [
        make_row("LINE", step, 10 + step, 5 + 2 * step if step % 50 else 9000)
        for step in range(1, 151)
    ]
    rows += [make_row("FROZEN", step, 70.1, 33.3) for step in range(1, 97)]
    rows += [make_row("SHORT", step, 70, 30) for step in range(1, 96)]
    rows += [make_row(region, 0, 110, None) for region in ("LINE", "FROZEN", "SHORT")]
    gaps_df = co2_gap_model(spark, write_tables(tmp_path, grid_series=rows)).where(
        "split = 'gap'"
    )
    assert_rows_equal(
        gaps_df.select("region", "estimated_co2"), [("LINE", 205), ("FROZEN", 33.3)]
    )


def test_demand_shapes_converge_to_four_clusters(spark, sample_dir, warehouse):
    clustered_df = demand_shape_clusters(spark, sample_dir, warehouse.root)
    assert_matches_sql(
        clustered_df.drop("cluster", "distance"),
        load_sql_definition("daily_shapes"),
        sample_dir,
    )
    pdf = clustered_df.toPandas()
    shapes = np.stack(pdf["shape"])
    labels = pdf.cluster.to_numpy()
    centroids = np.stack(
        [shapes[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(shapes[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(shapes)), labels]
    assert pdf.distance.to_numpy() == pytest.approx(assigned_distances)
    assert (assigned_distances <= distances.min(axis=1) + 0.001).all()
    assert (assigned_distances**2).sum() < 0.6 * (
        (shapes - shapes.mean(axis=0)) ** 2
    ).sum()
    expected = zip(
        range(4), centroids.tolist(), np.bincount(labels).tolist(), strict=True
    )
    assert_rows_equal(
        spark.read.parquet(warehouse.path("demand_shape_centres")), expected
    )


def test_demand_shape_clustering_is_scale_invariant(spark, tmp_path):
    rows = [
        {
            "region": f"R{scale}",
            "time": TEST_START_TIME + timedelta(hours=hour),
            "actual_demand": scale * (1.0 + hour),
        }
        for scale in (1, 2, 1024)
        for hour in range(24 + 23)
    ]
    clustered_df = demand_shape_clusters(
        spark, write_tables(tmp_path, grid_series=rows)
    )
    assert_rows_equal(clustered_df.select("cluster", "distance"), [(0, 0)] * 3)
