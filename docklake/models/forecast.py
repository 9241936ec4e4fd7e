"""Forecast a station's stock and stockout risk a few hours ahead.

Both models have two stages. *Hourly profiles* give each station's averages by local hour for weekdays and
weekends; they scale with the number of stations and are stored as a table. A small regression, shared by all
stations, then combines the profiles with the last observed stock. A station without a profile is forecast from
its stock alone.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from datetime import datetime

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    lit,
    log1p,
    map_from_entries,
    pmod,
    sequence,
    struct,
    timestamp_seconds,
    try_element_at,
    unix_date,
    when,
    xxhash64,
)

from docklake.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    timestamp_literal,
    periods_since_epoch,
    add_seconds,
    utc_hour,
)
from docklake.operators.enrichment import (
    is_weekend,
    with_local_time_parts,
    with_zone_or_utc,
)
from docklake.operators.series import (
    build_daily_readings,
    get_hourly_stock,
    filter_valid_stock,
)
from docklake.schemas import STATION_KEY, STATION_DAY_KEY
from docklake.sources.editions import EditionStore
from docklake.sources.scratch import materialize, working_folder

HORIZON_HOURS = 3

# Prior weight, in equivalent examples, used to shrink a fine-grained mean toward a coarser one.
_PRIOR_WEIGHT = 0.5


def build_examples(status: DataFrame, registry: DataFrame) -> DataFrame:
    """Pair each station's ``actual`` stock in a UTC hour with ``bikes_before``, its stock three hours earlier.

    Each day includes the last hours of the previous day, so the hours are paired without another shuffle.
    Rows are repartitioned by station before days are exploded into hours, so each station's profile is
    aggregated within one task.
    """
    daily_readings = build_daily_readings(status, margin_minutes=HORIZON_HOURS * 60)
    slot = (
        periods_since_epoch("hour_ts", SECONDS_PER_HOUR) - unix_date("date") * 24
    ).alias("slot")
    stocks = array(
        *[
            expr(f"max(bikes) FILTER (WHERE slot = {hour})")
            for hour in range(-HORIZON_HOURS, 24)
        ]
    )
    hour = col("hour")
    pairs = (
        get_hourly_stock(daily_readings)
        .select(*STATION_DAY_KEY, slot, "bikes")
        .groupBy(STATION_DAY_KEY)
        .agg(stocks.alias("stocks"))
        .transform(with_zone_or_utc, registry)
        .repartition(*STATION_KEY)
        .sortWithinPartitions(STATION_DAY_KEY)
        .withColumn("hour", explode(sequence(lit(0), lit(23))))
        .withColumns(
            {
                "bikes_before": col("stocks")[hour],
                "actual": col("stocks")[hour + HORIZON_HOURS],
            }
        )
        .dropna(subset=["bikes_before", "actual"])
        .withColumn(
            "hour_ts",
            timestamp_seconds(
                unix_date("date").cast("long") * SECONDS_PER_DAY
                + hour * SECONDS_PER_HOUR
            ),
        )
    )
    return with_local_time_parts(pairs, "hour_ts").select(
        *STATION_KEY, "hour_ts", "local_hour", is_weekend(), "bikes_before", "actual"
    )


def build_forecast_inputs(status: DataFrame, registry: DataFrame) -> DataFrame:
    """Build live forecast inputs from each station's latest reading, with a target hour three hours later."""
    latest_reading = F.max(struct("snapshot_ts", "num_bikes_available"))
    stations = (
        filter_valid_stock(status)
        .groupBy(STATION_KEY)
        .agg(
            utc_hour(
                add_seconds(
                    latest_reading["snapshot_ts"], HORIZON_HOURS * SECONDS_PER_HOUR
                )
            ),
            latest_reading["num_bikes_available"].alias("bikes_before"),
        )
    )
    return with_local_time_parts(
        with_zone_or_utc(stations, registry), "hour_ts"
    ).select(*STATION_KEY, "hour_ts", "local_hour", is_weekend(), "bikes_before")


def _measure_columns() -> dict[str, Column]:
    actual = col("actual")
    return {
        "seen": lit(1),
        "before": col("bikes_before"),
        "after": actual,
        "empty": (actual == 0).cast("int"),
    }


def _compute_hourly_profiles(training: DataFrame) -> DataFrame:
    """Sum each measure by station and local hour, over all days and over weekends only."""
    sums = []
    for name, value in _measure_columns().items():
        weekend_value = when(col("weekend"), value).otherwise(0)
        sums += [
            F.sum(value).alias(f"all_{name}"),
            F.sum(weekend_value).alias(f"weekend_{name}"),
        ]
    return training.groupBy(*STATION_KEY, "local_hour").agg(*sums)


def _collect_station_profiles(profiles: DataFrame) -> DataFrame:
    """Collect profiles into one ``by_hour`` map per station, so joined examples stay partitioned by station."""
    sums = struct(
        *[name for name in profiles.columns if name not in (*STATION_KEY, "local_hour")]
    )
    hourly_entries = collect_list(struct("local_hour", sums))
    return profiles.groupBy(STATION_KEY).agg(
        map_from_entries(hourly_entries).alias("by_hour")
    )


def _with_baseline_features(
    df: DataFrame, profiles: DataFrame, learnt_from: bool
) -> DataFrame:
    """Add the smoothed means ``usual_before``, ``usual_after`` and ``usual_empty`` for each row's hour and day type.

    Set ``learnt_from`` when the profiles were computed from these rows, to use leave-one-out means. Otherwise
    target leakage would make the regression overweight the profiles and generalize poorly to unseen days.
    """
    hour_sums, slot_sums = {}, {}
    for name, value in _measure_columns().items():
        overall, weekend = (
            coalesce(f"{prefix}_{name}", lit(0)) for prefix in ("all", "weekend")
        )
        row_contribution = value if learnt_from else 0
        hour_sums[name] = overall - row_contribution
        slot_sums[name] = (
            when(col("weekend"), weekend).otherwise(overall - weekend)
            - row_contribution
        )

    def compute_smoothed_mean(name: str, estimate: Column) -> Column:
        for sums in (hour_sums, slot_sums):
            estimate = (sums[name] + _PRIOR_WEIGHT * estimate) / (
                sums["seen"] + _PRIOR_WEIGHT
            )
        return estimate

    current_stock = col("bikes_before")
    priors = {
        "before": current_stock,
        "after": current_stock,
        "empty": (current_stock == 0).cast("int"),
    }
    return (
        df.join(profiles, STATION_KEY, "left")
        .withColumn("habit", try_element_at("by_hour", col("local_hour")))
        .select(*df.columns, "habit.*")
        .select(
            *df.columns,
            *[
                compute_smoothed_mean(name, prior).alias(f"usual_{name}")
                for name, prior in priors.items()
            ],
        )
    )


class _PersistedModel(ABC):
    """A model persisted in ``folder``: :meth:`fit` publishes a new version and :meth:`score` loads the latest."""

    neutral_labels: list[float]

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.editions = EditionStore(spark, folder)

    def fit(self, training: DataFrame) -> None:
        """Fit on :func:`build_examples` output and publish the profiles and regression atomically.

        If fitting fails, the previous model stays in use.
        """
        # Two all-zero feature vectors act as a weak prior and keep the fit well-defined on a very short history.
        zero_features = array_repeat(lit(0.0), len(self._features()))
        prior = self.spark.range(1, numPartitions=1).select(
            zero_features, explode(lit(self.neutral_labels))
        )
        with self.editions.draft() as staging_path, working_folder(
            self.spark, "training"
        ) as temp_path:
            _compute_hourly_profiles(training).write.parquet(
                f"{staging_path}/habits", compression="zstd"
            )
            baseline_df = self._with_habits(
                self._regression_examples(training), staging_path, learnt_from=True
            )
            features_df = baseline_df.select(
                array(*self._features()).alias("features"), self._label().alias("label")
            )
            regression_df = (
                materialize(features_df, temp_path)
                .union(prior)
                .withColumn("features", array_to_vector("features"))
            )
            self._estimator().fit(regression_df).save(f"{staging_path}/regression")

    def score(self, df: DataFrame) -> DataFrame:
        """Add predictions to :func:`build_forecast_inputs` or :func:`build_examples` output, ignoring ``actual``."""
        version_path = self.editions.newest()
        features = array_to_vector(array(*self._features()))
        features_df = self._with_habits(df, version_path, learnt_from=False).withColumn(
            "features", features
        )
        return self._predict(features_df, f"{version_path}/regression", df.columns)

    def backtest(
        self, status: DataFrame, registry: DataFrame, cutoff: datetime
    ) -> DataFrame:
        """Fit on the examples that end before ``cutoff`` and score those that start at or after it."""
        examples = materialize(build_examples(status, registry))
        self.fit(examples.filter(col("hour_ts") < timestamp_literal(cutoff)))
        return self.score(
            examples.filter(
                col("hour_ts")
                >= add_seconds(
                    timestamp_literal(cutoff), HORIZON_HOURS * SECONDS_PER_HOUR
                )
            )
        )

    def _with_habits(
        self, df: DataFrame, version_path: str, learnt_from: bool
    ) -> DataFrame:
        profiles = _collect_station_profiles(
            self.spark.read.parquet(f"{version_path}/habits")
        )
        return _with_baseline_features(df, profiles.hint("merge"), learnt_from)

    def _regression_examples(self, training: DataFrame) -> DataFrame:
        return training

    @abstractmethod
    def _features(self) -> list[Column]: ...

    @abstractmethod
    def _label(self) -> Column: ...

    @abstractmethod
    def _estimator(self) -> Estimator: ...

    @abstractmethod
    def _predict(
        self, features_df: DataFrame, model_path: str, passthrough_columns: list[str]
    ) -> DataFrame: ...


class StockForecast(_PersistedModel):
    """Predicts the stock as ``predicted``, from the mean change at this hour plus a mean-reversion term."""

    neutral_labels = [-1.0, 1.0]

    def _features(self) -> list[Column]:
        return [
            col("usual_after") - col("usual_before"),
            col("usual_before") - col("bikes_before"),
        ]

    def _label(self) -> Column:
        return (col("actual") - col("bikes_before")).cast("double")

    def _estimator(self) -> Estimator:
        return LinearRegression(solver="normal", regParam=1e-6)

    def _predict(
        self, features_df: DataFrame, model_path: str, passthrough_columns: list[str]
    ) -> DataFrame:
        predicted_changes = LinearRegressionModel.load(model_path).transform(
            features_df
        )
        stock = greatest(col("bikes_before") + col("prediction"), lit(0.0))
        return predicted_changes.select(*passthrough_columns, stock.alias("predicted"))


class StockoutRisk(_PersistedModel):
    """Predicts the probability that the station is empty as ``risk``.

    Profiles are computed from all examples. The classifier makes many passes over the data, so it is fitted on a
    deterministic sample of about ``max_examples`` examples, or on all of them if there are fewer.
    """

    neutral_labels = [0.0, 1.0]

    def __init__(
        self, spark: SparkSession, folder: str, max_examples: int = 50_000_000
    ):
        super().__init__(spark, folder)
        self.max_examples = max_examples

    def _regression_examples(self, training: DataFrame) -> DataFrame:
        hash_bucket = pmod(
            xxhash64(*STATION_KEY, "hour_ts"), lit(max(training.count(), 1))
        )
        return training.filter(hash_bucket < self.max_examples)

    def _features(self) -> list[Column]:
        current_stock = col("bikes_before")
        projected_stock = greatest(
            current_stock + col("usual_after") - col("usual_before"), lit(0.0)
        )
        log_stocks = [
            log1p(stock) for stock in (current_stock, projected_stock, "usual_after")
        ]
        return [(current_stock == 0).cast("double"), col("usual_empty"), *log_stocks]

    def _label(self) -> Column:
        return (col("actual") == 0).cast("double")

    def _estimator(self) -> Estimator:
        return LogisticRegression(regParam=1e-4, maxIter=30, tol=1e-4)

    def _predict(
        self, features_df: DataFrame, model_path: str, passthrough_columns: list[str]
    ) -> DataFrame:
        predictions = LogisticRegressionModel.load(model_path).transform(features_df)
        return predictions.select(
            *passthrough_columns, vector_to_array(col("probability"))[1].alias("risk")
        )
