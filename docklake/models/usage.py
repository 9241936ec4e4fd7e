"""Cluster stations with similar daily profiles into usage types, such as residential or workplace."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    col,
    collect_list,
    count,
    lit,
    size,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.types import ArrayType

from docklake.operators.enrichment import with_local_time_parts
from docklake.operators.registry import get_system_timezones
from docklake.operators.series import build_daily_readings, explode_series
from docklake.schemas import DOUBLE, INT, LONG, STATION_KEY, table_schema
from docklake.session import run_concurrently
from docklake.sources.scratch import materialize

MEAN_PROFILE_SCHEMA = table_schema(
    usage_type=INT, stations=LONG, profile=ArrayType(DOUBLE)
)

_HOURS_PER_DAY = 24


def daily_profiles(status: DataFrame, registry: DataFrame) -> DataFrame:
    """Return each station's ``profile``: its mean stock in each of the 24 local hours, normalized by ``peak_bikes``.

    Stations are excluded if they have no valid time zone, have an hour with no readings, or are always empty.
    """
    daily_readings = build_daily_readings(status).join(
        get_system_timezones(registry), "system_key"
    )
    return (
        with_local_time_parts(explode_series(daily_readings, "bikes"))
        .groupBy(*STATION_KEY, "local_hour")
        .agg(avg("bikes").alias("mean"))
        .groupBy(STATION_KEY)
        .agg(
            sort_array(collect_list(struct("local_hour", "mean")))["mean"].alias(
                "means"
            )
        )
        .withColumn("peak_bikes", array_max("means"))
        .filter((size("means") == _HOURS_PER_DAY) & (col("peak_bikes") > 0))
        .select(
            *STATION_KEY,
            "peak_bikes",
            transform("means", lambda mean: mean / col("peak_bikes")).alias("profile"),
        )
    )


def with_usage_type(
    profiles: DataFrame, num_clusters: int = 4, num_starts: int = 3
) -> DataFrame:
    """Add a ``usage_type`` by k-means, keeping the best of ``num_starts`` fits to avoid a poor local optimum.

    Clusters are numbered in order of their peak stock hour, so labels stay comparable between fits.
    """
    profiles = materialize(profiles)
    if profiles.isEmpty():
        return profiles.withColumn("usage_type", lit(0))
    features_df = profiles.withColumn("features", array_to_vector(col("profile")))
    # The default solver fails when there are fewer distinct profiles than clusters.
    fit_tasks = [
        partial(KMeans(k=num_clusters, seed=seed, solver="row").fit, features_df)
        for seed in range(num_starts)
    ]
    best_model = min(
        run_concurrently(profiles.sparkSession, *fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    peak_hours = np.argmax(best_model.clusterCenters(), axis=1)
    labels = np.argsort(np.argsort(peak_hours, kind="stable")).tolist()
    return best_model.transform(features_df).select(
        *profiles.columns, lit(labels)[col("prediction")].alias("usage_type")
    )


def compute_mean_profiles(clustered_profiles: DataFrame) -> DataFrame:
    """Return the station count and mean profile of each usage type."""
    profile = array(*[avg(col("profile")[hour]) for hour in range(_HOURS_PER_DAY)])
    return clustered_profiles.groupBy("usage_type").agg(
        count("*").alias("stations"), profile.alias("profile")
    )
