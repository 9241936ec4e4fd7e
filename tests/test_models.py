"""Model tests using held-out days or simulated stations with known ground truth."""

import math
import random
from datetime import UTC, datetime

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, when

from docklake.models import anomalies, demand, forecast, usage
from docklake.plans import estimation
from docklake.plans.defaults import TRAINING_CUTOFF
from docklake.plans.sql import build_duckdb_sql
from docklake.schemas import STATION_KEY
from docklake.sources.dataset import Dataset
from docklake.sources.versioned import VersionedTable
from tests.builders import (
    at,
    info_row,
    info_table,
    registry_table,
    status_row,
    status_table,
    values,
)
from tests.comparison import assert_same_rows, run_duckdb


@pytest.fixture(scope="module")
def fortnight(datasets):
    return str(datasets / "sf0.01")


def test_forecast_beats_persistence_baseline_on_held_out_days(spark, fortnight):
    scored_df = estimation.availability_forecast(spark, fortnight)
    assert_same_rows(
        scored_df.drop("predicted"),
        run_duckdb(fortnight, build_duckdb_sql("held_out_hours")),
    )
    pdf = scored_df.toPandas()
    assert np.isfinite(pdf.predicted).all() and (pdf.predicted >= 0).all()
    assert (pdf.predicted - pdf.actual).abs().mean() < 0.6 * (
        pdf.bikes_before - pdf.actual
    ).abs().mean()


def test_stockout_risk_beats_base_rate_on_held_out_days_and_is_calibrated(
    spark, fortnight
):
    pdf = estimation.stockout_risk(spark, fortnight).toPandas()
    base_rate = pdf.was_empty.mean()
    assert pdf.risk.between(0, 1).all()
    assert ((pdf.risk - pdf.was_empty) ** 2).mean() < 0.75 * base_rate * (1 - base_rate)
    assert pdf.risk.mean() == pytest.approx(base_rate, rel=0.2)


def test_forecast_predicts_every_hour_with_dirty_rows_and_no_training_data(
    spark, messy
):
    scored_df = estimation.availability_forecast(spark, messy)
    assert_same_rows(
        scored_df.drop("predicted"),
        run_duckdb(messy, build_duckdb_sql("held_out_hours")),
    )
    assert np.isfinite(values(scored_df, "predicted")).all()


def test_forecast_does_not_leak_future_data(spark, sample, tmp_path):
    data = Dataset(spark, sample)
    change_ts = datetime(2026, 10, 31, tzinfo=UTC)
    bikes = col("num_bikes_available")
    altered_df = data.status.withColumn(
        "num_bikes_available",
        when((col("snapshot_ts") >= change_ts) & bikes.between(0, 254), 200).otherwise(
            bikes
        ),
    )
    results = [
        forecast.StockForecast(spark, str(tmp_path / name))
        .backtest(status, data.registry, TRAINING_CUTOFF)
        .where(col("hour_ts") < change_ts.replace(hour=3))
        .select(*STATION_KEY, "hour_ts", "predicted")
        for name, status in [("true", data.status), ("altered", altered_df)]
    ]
    assert not results[0].where(col("hour_ts") >= change_ts).isEmpty()
    assert_same_rows(*results)

    features_df = forecast.build_forecast_inputs(
        data.status.where(col("snapshot_ts") < change_ts), data.registry
    )
    live_df = (
        forecast.StockForecast(spark, str(tmp_path / "true"))
        .score(features_df)
        .select(results[0].columns)
    )
    assert_same_rows(
        *[
            df.where(col("hour_ts") == change_ts.replace(hour=2))
            for df in (live_df, results[0])
        ]
    )


def test_refit_replaces_saved_model_and_failed_fit_keeps_previous_model(
    spark, tmp_path, monkeypatch
):
    def make_examples(slope):
        status = status_table(
            spark,
            [status_row(at(hours=hour), 100 + slope * hour) for hour in range(48)],
        )
        return forecast.build_examples(status, registry_table(spark, town="UTC"))

    def predict_mean_change():
        return (
            model.score(make_examples(0))
            .agg(avg(col("predicted") - col("bikes_before")))
            .first()[0]
        )

    model = forecast.StockForecast(spark, str(tmp_path))
    for slope in (2, -2):
        model.fit(make_examples(slope))
        assert predict_mean_change() * slope > 0
    monkeypatch.setattr(model, "_estimator", None)
    with pytest.raises(TypeError):
        model.fit(make_examples(2))
    assert predict_mean_change() < 0


def sinusoidal_bike_count(hour, peak_hour, amplitude=10):
    return round(amplitude * (1 + math.cos((hour - peak_hour) * math.pi / 12)))


def test_usage_types_follow_local_daily_profile_regardless_of_scale_or_time_zone(spark):
    offsets = {"west": 0, "east": 9, "zoneless": 0}
    rows = [
        status_row(
            at(hours=hour - offset),
            sinusoidal_bike_count(hour, peak, amplitude),
            f"{peak}/{amplitude}",
            system,
        )
        for system, offset in offsets.items()
        for peak in (3, 9, 15, 21)
        for amplitude in (0, 20, 90)
        for hour in range(24)
    ]
    rows += [
        status_row(at(hours=hour), 5, "one hour short", "west") for hour in range(23)
    ]
    registry = registry_table(spark, west="UTC", east="Asia/Tokyo", zoneless=None)
    clustered_df = usage.with_usage_type(
        usage.daily_profiles(status_table(spark, rows), registry)
    )
    assert set(values(clustered_df, *STATION_KEY, "peak_bikes", "usage_type")) == {
        (system, f"{peak}/{amplitude}", 2 * amplitude, peak // 6)
        for system in ("west", "east")
        for peak in (3, 9, 15, 21)
        for amplitude in (20, 90)
    }


@pytest.mark.parametrize("peaks", [[3], [3, 3, 3], [3, 15, 15], [3, 9, 21]])
def test_each_distinct_profile_gets_own_cluster_when_fewer_than_k(spark, peaks):
    rows = [
        status_row(at(hours=h), sinusoidal_bike_count(h, peak), str(i))
        for i, peak in enumerate(peaks)
        for h in range(24)
    ]
    clustered_df = usage.with_usage_type(
        usage.daily_profiles(
            status_table(spark, rows), registry_table(spark, town="UTC")
        )
    )
    assert values(clustered_df, "usage_type", order="station_id") == [
        sorted(set(peaks)).index(peak) for peak in peaks
    ]


def test_saved_usage_centroids_explain_most_variance(spark, fortnight, tmp_path):
    clustered_df = estimation.station_usage_types(
        spark, fortnight, output=str(tmp_path)
    )
    expected = run_duckdb(fortnight, build_duckdb_sql("daily_profiles"))
    assert_same_rows(clustered_df.drop("usage_type"), expected.drop_columns("profile"))
    pdf = clustered_df.toPandas().merge(expected.to_pandas(), on=STATION_KEY)
    centroids_df = VersionedTable(
        spark, str(tmp_path), usage.MEAN_PROFILE_SCHEMA
    ).read()
    profiles = np.stack(pdf.profile)
    centroids = np.array(values(centroids_df, "profile", order="usage_type"))
    assert centroids.shape == (4, 24)
    assert ((profiles - centroids[pdf.usage_type]) ** 2).sum() < 0.2 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


def test_classifies_injected_anomalies_and_ignores_normal_weekends(spark):
    rng = random.Random(5)
    injected_anomalies = {
        2: ("empty", lambda hour: 0),
        8: ("frozen", lambda hour: 20),
        10: ("higher", lambda hour: sinusoidal_bike_count(hour, 6) + 22),
        15: ("lower", lambda hour: sinusoidal_bike_count(hour, 6)),
        23: ("reshaped", lambda hour: sinusoidal_bike_count(hour, 18) + 10),
    }
    rows = []
    for station in ("steady", "eventful"):
        for day in range(28):
            for hour in range(24):
                bikes = (
                    sinusoidal_bike_count(hour, 6 if day % 7 < 5 else 15)
                    + 10
                    + rng.randint(-2, 2)
                )
                if station == "eventful" and day in injected_anomalies:
                    bikes = injected_anomalies[day][1](hour)
                ts = at(days=day, hours=hour - 9)
                rows += [
                    status_row(ts, bikes, station),
                    status_row(ts, rng.choice([None, -1, 999]), station),
                ]
    flagged_df = anomalies.detect_anomalous_days(
        status_table(spark, rows), registry_table(spark, town="Asia/Tokyo")
    )
    assert values(flagged_df, "station_id", "local_date", "pattern") == [
        ("eventful", at(days=day).date(), pattern)
        for day, (pattern, _) in injected_anomalies.items()
    ]


def test_unmet_demand_estimate_approximates_simulated_ground_truth(spark):
    rng = random.Random(6)
    capacity, rows, unmet_demand = 30, [], {}
    # Each station is rebalanced at midnight, then sees only rentals or only returns.
    for station, direction, headroom in [
        ("drains", -1, 15),
        ("fills", 1, 15),
        ("idle", 0, 15),
        ("shut", -1, 0),
    ]:
        unmet_demand[station] = 0
        for poll in range(28 * 48):
            if poll % 48 == 0:
                bikes = headroom if direction < 0 else capacity - headroom
            fields = {
                "num_docks_available": capacity - bikes,
                "is_renting": station != "shut",
            }
            rows += [status_row(at(30 * poll), bikes, station, **fields)] * rng.choice(
                [1, 2]
            )
            unconstrained_bikes = bikes + direction * rng.choice([0, 1, 2])
            bikes = min(max(unconstrained_bikes, 0), capacity)
            unmet_demand[station] += abs(unconstrained_bikes - bikes)
    # These two stations show uncensored demand all day; the others are censored once empty or full.
    for station, start, direction in [("deep", 200, -1), ("roomy", 20, 1)]:
        rows += [
            status_row(at(30 * poll), start + direction * 3 * (poll % 48), station)
            for poll in range(28 * 48)
        ]

    stations = [
        info_row(station, capacity=capacity)
        for station in [*unmet_demand, "deep", "roomy"]
    ]
    result = demand.estimate_unmet_demand(
        status_table(spark, rows), info_table(spark, stations), registry_table(spark)
    )
    estimates = {row.station_id: row for row in result.collect()}
    assert {station: row.advice for station, row in estimates.items()} == {
        "drains": "add_bikes",
        "fills": "add_docks",
        **dict.fromkeys(["idle", "deep", "roomy"], "none"),
    }
    assert estimates["drains"].lost_rentals == pytest.approx(
        unmet_demand["drains"], rel=0.3
    )
    assert estimates["fills"].lost_returns == pytest.approx(
        unmet_demand["fills"], rel=0.3
    )
    assert estimates["drains"].lost_returns == estimates["fills"].lost_rentals == 0
