"""Tests for physical plan properties that query results on small tables cannot verify."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, when, xxhash64

from docklake import plans
from docklake.operators import admission, integrity, joins
from docklake.plans.defaults import CHECK_TIME
from docklake.schemas import STATUS
from docklake.sources.dataset import Dataset
from docklake.sources.lake import Lake
from tests.builders import values
from tests.comparison import assert_same_rows

QUERIES = plans.catalog()
PARSING_QUERY_NAMES = [
    name
    for name, query in QUERIES.items()
    if query.__module__ == plans.feeds.__name__ and name != "select_systems"
]


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_body_parses(plan):
    """Count full-body JSON parses in a plan, excluding those inside lambdas, which parse rare non-string IDs."""
    return len(re.findall(r"parseJson(?!.{0,20}lambda)", plan))


def get_partition_sizes(df):
    return values(
        df.select(spark_partition_id().alias("task")).groupBy("task").count(), "count"
    )


@pytest.fixture(autouse=True)
def whole_plans(settings):
    settings(
        {
            "spark.sql.maxMetadataStringLength": "10000",
            "spark.sql.debug.maxToStringFields": "1000",
        }
    )


@pytest.mark.parametrize("name", PARSING_QUERY_NAMES)
def test_each_body_is_parsed_once_in_jvm(spark, sample, name):
    plan = get_executed_plan(QUERIES[name](spark, sample))
    assert count_body_parses(plan) == 1
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)


def test_ingest_validates_documents_without_shuffle(spark, sample):
    plan = get_executed_plan(admission.examine(Dataset(spark, sample).payloads))
    assert (count_body_parses(plan), plan.count("Exchange")) == (1, 0)


def test_preview_does_not_read_bodies(spark, sample):
    assert "body" not in get_executed_plan(QUERIES["select_systems"](spark, sample))


def test_all_checks_share_one_scan_of_four_columns(spark, sample):
    plan = get_executed_plan(
        integrity.report(Dataset(spark, sample).status, CHECK_TIME)
    )
    (columns,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert columns.count(":") == 4


def test_net_flow_uses_one_shuffle_after_partial_aggregate_and_no_window(spark, sample):
    plan = get_executed_plan(QUERIES["station_net_flow"](spark, sample))
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("partial_collect_set")
    assert "Window" not in plan
    assert "LessThanOrEqual(num_bikes_available,254)" in plan


def test_sql_filters_on_views_prune_partitions(spark, sample, tmp_path):
    lake = Lake(spark, str(tmp_path))
    lake.append(STATUS, Dataset(spark, sample).status)
    plan = get_executed_plan(
        lake.sql(
            "SELECT * FROM raw_station_status WHERE system = '007' AND date = DATE '2026-11-01'"
        )
    )
    assert re.search(
        r"PartitionFilters: \[.*system#\d+.* = 007.*date#\d+ = 2026-11-01", plan
    )


@pytest.fixture
def skewed(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000).alias("key")
    return spark.range(120_000, numPartitions=8).select(
        key, xxhash64("id").alias("value")
    )


def test_small_lookup_is_broadcast(skewed):
    assert "BroadcastHashJoin" in get_executed_plan(
        skewed.join(joins.lookup_side(skewed.groupBy("key").count()), "key", "left")
    )


@pytest.mark.parametrize("prepared", [joins.lookup_side, joins.splittable])
def test_skew_join_splits_hot_key_when_lookup_is_too_large_to_broadcast(
    skewed, settings, prepared
):
    settings(
        {
            joins.BROADCAST_LIMIT_SETTING: "1000",
            "spark.sql.autoBroadcastJoinThreshold": "1000",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        }
    )
    joined = skewed.join(prepared(skewed.groupBy("key").count()), "key", "left").agg(
        count("count"), F.max("value")
    )
    assert joined.collect()[0][0] == 120_000
    assert "SortMergeJoin(skew=true)" in get_executed_plan(joined)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_and_distributes_hot_key_duplicates(
    spark, skewed, settings, monkeypatch, how
):
    settings(
        {
            joins.BROADCAST_LIMIT_SETTING: "1000",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 5_000)
    keys_df = skewed.select("key")
    lookup_df = spark.range(0, 900).select(col("id").alias("key"), "id")
    joined = joins.salted_join(keys_df, lookup_df, ["key"], how)
    assert_same_rows(joined, keys_df.join(lookup_df, "key", how))
    assert max(get_partition_sizes(joined)) < 20_000


def test_bucket_join_distributes_skewed_bucket_across_tasks(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    members = spark.range(20 * joins.ROWS_PER_SHARD).select(
        col("id").alias("member"), (col("id") < 0).alias("key")
    )
    probes = spark.range(2).select(
        col("id").alias("probe"), (col("id") < 0).alias("key")
    )
    pairs = joins.bucket_join(probes, members, ["key"], col("member"))
    sizes = get_partition_sizes(pairs)
    assert sum(sizes) == 2 * members.count()
    assert max(sizes) < sum(sizes) / 3
