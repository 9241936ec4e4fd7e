import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from docklake.jobs import derived
from docklake.operators import estimates
from docklake.schemas import RUN_KEY, STATUS_GRAIN
from docklake.sources.dataset import Dataset
from tests.builders import values
from tests.comparison import assert_same_rows


@pytest.fixture(params=["messy", "sf0.01"])
def status(request, spark, messy, datasets):
    return Dataset(
        spark, messy if request.param == "messy" else str(datasets / request.param)
    ).status


def test_stored_sketches_approximate_exact_distinct_counts(status, tmp_path):
    rows = values(status.filter("station_id IS NOT NULL"), "snapshot_ts", *STATUS_GRAIN)
    keys_by_period = defaultdict(list)
    for ts, *key in rows:
        day = ts.date()
        for period in [
            ("day", day),
            ("week", day - timedelta(days=day.weekday())),
            ("all", rows[0][0].date()),
        ]:
            keys_by_period[period].append(tuple(key))

    derived.write_daily_sketches(status, str(tmp_path))
    sketches_df = derived.write_daily_sketches(status, str(tmp_path))
    assert sketches_df.agg(F.max(length("observations"))).first()[0] < 70_000
    estimate_rows = estimates.estimate_distinct_counts(sketches_df).collect()
    assert len(estimate_rows) == len(keys_by_period)
    for row in estimate_rows:
        period_keys = keys_by_period[row.period, row.period_start]
        assert row.row_count == len(period_keys)
        assert row.stations == pytest.approx(
            len({key[:2] for key in period_keys}), rel=0.02
        )
        assert row.observations == pytest.approx(len(set(period_keys)), rel=0.02)


def test_lag_percentiles_are_observed_values_within_rank_tolerance(status):
    lags_by_system_day = defaultdict(list)
    for system, ts, last_reported in values(status, *RUN_KEY, "last_reported"):
        if last_reported is not None and 0 < last_reported < 10**11:
            lags_by_system_day[system, ts.date()].append(
                math.floor(ts.timestamp()) - last_reported
            )
    estimate_rows = estimates.estimate_report_lag(status).collect()
    assert len(estimate_rows) == len(lags_by_system_day)
    for row in estimate_rows:
        lags = sorted(lags_by_system_day[row.system_key, row.date])
        assert (row.row_count, row.max_lag) == (len(lags), lags[-1])
        tolerance = 0.002 * len(lags) + 1
        for quantile, lag in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            assert lag in lags
            assert (
                bisect_left(lags, lag) + 1 - tolerance
                <= quantile * len(lags)
                <= bisect_right(lags, lag) + tolerance
            )


def test_sample_contains_complete_snapshots_stratified_by_system_and_day(
    status, tmp_path
):
    sample_df, snapshots_df = derived.extract_sample(status, str(tmp_path))
    snapshot_sizes = Counter(values(status, *RUN_KEY))
    stratum_sizes = Counter((system, ts.date()) for system, ts in snapshot_sizes)
    sample_sizes = Counter(values(snapshots_df, "system_key", "date"))
    assert sample_sizes == {
        stratum: math.ceil(count / 10) for stratum, count in stratum_sizes.items()
    }
    for system, ts, day, row_count, weight in values(
        snapshots_df, *snapshots_df.columns
    ):
        assert (row_count, weight) == (
            snapshot_sizes[system, ts],
            stratum_sizes[system, day] / sample_sizes[system, day],
        )
    assert_same_rows(sample_df, status.join(snapshots_df, RUN_KEY, "left_semi"))


def test_sample_is_deterministic_per_seed_and_unbiased_by_time_of_day(spark, datasets):
    status_df = Dataset(spark, str(datasets / "sf0.01")).status
    sampled_keys = values(estimates.sample_snapshots(status_df), *RUN_KEY)
    assert sampled_keys == values(
        estimates.sample_snapshots(status_df.union(status_df).repartition(5)), *RUN_KEY
    )
    assert sampled_keys != values(
        estimates.sample_snapshots(status_df, seed=1), *RUN_KEY
    )
    bucket_counts = Counter(ts.hour // 6 for _, ts in sampled_keys)
    assert [
        bucket_counts[bucket] / len(sampled_keys) for bucket in range(4)
    ] == pytest.approx([0.25] * 4, abs=0.05)
