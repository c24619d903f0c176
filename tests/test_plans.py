"""Tests for physical plan properties that determine whether queries scale on a large cluster."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, when, xxhash64

from tests.awkward_tables import generate_edge_case_tables
from tests.support import assert_matches_sql, get_final_plan, settings, write_tables
from vanebook.catalog import QUERIES
from vanebook.operators.joins import join_aggregate
from vanebook.operators.latest import (
    joined_to_maximum,
    latest_per_key,
    latest_with_ties,
)
from vanebook.operators.ordered import OrderedRows, previous, running_sum
from vanebook.plain_sql import load_plain_sql
from vanebook.sources.tables import Tables

# Makes a few hundred thousand rows behave like a table too large to broadcast or to sort in one task.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.shuffle.partitions": "32",
}
N_ROWS = 300_000


@pytest.fixture
def sample(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture
def half_one_key(spark):
    key = when(col("id") % 2 == 0, -1).otherwise(col("id")).alias("key")
    with settings(spark, LARGE_TABLE_CONF):
        yield spark.range(N_ROWS, numPartitions=16).select(
            key, lit(0).alias("time"), xxhash64("id").alias("value")
        )


def max_partition_rows(df: DataFrame) -> int:
    partition_stats = df.groupBy(spark_partition_id()).agg(
        count("*").alias("n"), F.max("value")
    )
    return max(stats.n for stats in partition_stats.collect())


def test_join_aggregate_splits_skewed_key(half_one_key):
    joined = join_aggregate(half_one_key, half_one_key.groupBy("key").count(), ["key"])
    assert max_partition_rows(joined) < N_ROWS / 10


def test_latest_with_ties_splits_heavily_tied_key(half_one_key):
    tied = half_one_key.withColumn("time", col("key") % 2)
    assert max_partition_rows(latest_with_ties(tied, ["key"], "time")) < N_ROWS / 10


def test_unskewed_keys_use_one_scan_and_drop_older_rows_before_one_shuffle(
    spark, sample
):
    plan = get_final_plan(QUERIES["latest_plans"](spark, sample))
    assert plan.count("FileScan") == plan.count("Exchange hashpartitioning") == 1
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*rank.*Partial", plan
    )


def test_latest_with_ties_matches_join_for_mixed_skewed_and_unskewed_keys(half_one_key):
    df = half_one_key.withColumns(
        {"key": col("key") % 1_000, "time": col("value") % 2 == 0}
    )
    actual, expected = (
        get_latest(df, ["key"], "time")
        for get_latest in (latest_with_ties, joined_to_maximum)
    )
    assert "Union" in get_final_plan(actual.limit(1)) and sorted(
        actual.collect()
    ) == sorted(expected.collect())


def test_chained_sliced_windows_scan_source_only_twice(spark, half_one_key):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    ordered = OrderedRows.of(
        half_one_key.mapInArrow(count_rows, half_one_key.schema), ["key"], ["value"]
    )
    result = (
        ordered.add(place=running_sum(lit(1))).add(before=previous(col("place"))).rows()
    )
    assert result.where("place - before = 1").count() == N_ROWS / 2 - 1
    assert rows_read.value == 2 * N_ROWS


def test_latest_per_key_applies_partial_limit_before_shuffle(half_one_key):
    plan = get_final_plan(latest_per_key(half_one_key, ["key"], ["value"]))
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


def test_logged_attempts_are_limited_before_shuffle(spark, sample):
    assert re.search(
        r"WindowGroupLimit.*, 6, Partial",
        get_final_plan(QUERIES["sync_run_summary"](spark, sample)),
    )


@pytest.mark.parametrize(
    ("name", "n_tables"), [("last_records", 1), ("misshapen_responses", 2)]
)
def test_response_body_is_parsed_once(spark, sample, name, n_tables):
    assert (
        get_final_plan(QUERIES[name](spark, sample)).count("parseJson(concat(")
        == n_tables
    )


def test_partitioned_inputs_give_same_results_and_are_pruned(spark, tmp_path):
    flat_dir = write_tables(tmp_path / "flat", **generate_edge_case_tables(8))
    tables = Tables(spark, flat_dir)
    partitioned_dir = str(tmp_path / "landed")
    readings = tables["station_readings"].withColumn(
        "day", col("observed_at").cast("date")
    )
    readings.write.partitionBy("day").parquet(
        f"{partitioned_dir}/station_readings.parquet"
    )
    tables["bulk_responses"].write.partitionBy("run_date").parquet(
        f"{partitioned_dir}/bulk_responses.parquet"
    )
    for name in ("reading_history", "station_state"):
        tables[name].write.parquet(f"{partitioned_dir}/{name}.parquet")

    for name in (
        "daily_load",
        "readings_of_days",
        "state_after_bulk",
        "incremental_upsert",
        "stream_history_merge",
    ):
        assert_matches_sql(
            QUERIES[name](spark, partitioned_dir), load_plain_sql(name), flat_dir
        )
    assert re.search(
        r"PartitionFilters: \[[^]]*day",
        get_final_plan(QUERIES["readings_of_days"](spark, partitioned_dir)),
    )
