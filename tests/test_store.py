"""Tests for warehouse tables and the shared scratch folder."""

from datetime import date
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr, raise_error, when

from tests.support import (
    fail_first_attempt,
    create_df,
    collect_sorted_rows,
    get_shuffle_stats,
    table,
    write_tables,
    written_frames,
)
from vanebook.operators.merge import merge, upsert
from vanebook.sources.files import Folder, create_scratch_folder, get_shared_folder
from vanebook.sources.store import Warehouse, partition_by_day, partition_by_hash
from vanebook.sources.tables import Tables

MONDAY, TUESDAY, WEDNESDAY = (date(2024, 1, day) for day in (1, 2, 3))


def days(spark, *rows):
    return create_df(spark, "seen DATE, n INT", rows)


@pytest.fixture
def stored(spark, warehouse):
    return warehouse.table("t", partition_by_day("seen")).create_if_absent(
        days(spark, (MONDAY, 1), (TUESDAY, 2))
    )


@pytest.mark.parametrize(
    ("day_number", "n_shuffled"), [("id DIV 10", []), ("id % 20", [200])]
)
def test_create_repartitions_only_if_input_is_not_clustered_by_day(
    spark, warehouse, day_number, n_shuffled
):
    df = spark.range(200, numPartitions=4).withColumn(
        "seen", expr(f"date_from_unix_date({day_number})")
    )
    with written_frames() as written:
        stored = warehouse.table("t", partition_by_day("seen")).create_if_absent(df)
    assert [n_rows for _, n_rows in get_shuffle_stats(*written)] == n_shuffled
    assert len(stored.read().inputFiles()) == 20
    assert collect_sorted_rows(stored.read()) == collect_sorted_rows(df)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


@pytest.mark.parametrize(
    "rows", [[], [(MONDAY, 1), (None, 2), (TUESDAY, None), (MONDAY, 1), (None, 2)]]
)
def test_create_accepts_empty_input_nulls_and_duplicates(spark, warehouse, rows):
    stored = warehouse.table("t", partition_by_day("seen")).create_if_absent(
        days(spark, *rows).coalesce(1)
    )
    assert collect_sorted_rows(stored.read()) == collect_sorted_rows(rows)


def test_merge_rewrites_only_affected_partitions(spark, stored):
    original_paths = stored.paths()
    assert stored.merge(days(spark, (TUESDAY, 2), (WEDNESDAY, 3)), ["seen"]) == [
        "2024-01-02",
        "2024-01-03",
    ]
    assert collect_sorted_rows(stored.read()) == [
        (MONDAY, 1),
        (TUESDAY, 2),
        (WEDNESDAY, 3),
    ]
    assert stored.paths()["2024-01-01"] == original_paths["2024-01-01"]
    assert all(
        "day=2024-01-03" in file for file in stored.read([WEDNESDAY]).inputFiles()
    )


@pytest.mark.parametrize("n_changes", [0, 3, 300])
def test_merge_handles_small_and_large_change_sets(spark, warehouse, n_changes):
    existing = dict.fromkeys(range(0, 400, 2), "old")
    changes = dict.fromkeys(range(n_changes))

    def to_df(values: dict):
        return create_df(
            spark,
            "value STRING, key INT",
            [(value, key) for key, value in values.items()],
        )

    stored = warehouse.table("t", partition_by_hash("key", 2)).create_if_absent(
        to_df(existing)
    )
    stored.merge(to_df(changes), ["key"])
    assert collect_sorted_rows(stored.read()) == collect_sorted_rows(
        to_df(existing | changes)
    )


def test_merge_skips_join_for_new_partitions(spark, stored):
    new_rows = [(WEDNESDAY, n) for n in range(100)]
    with written_frames() as written:
        stored.merge(days(spark, (TUESDAY, 3), *new_rows), ["seen", "n"])
    assert [n_rows for _, n_rows in get_shuffle_stats(*written)] == [1, 1]
    assert collect_sorted_rows(stored.read()) == [
        (MONDAY, 1),
        (TUESDAY, 2),
        (TUESDAY, 3),
        *new_rows,
    ]


@pytest.mark.parametrize("combine", [merge, partial(upsert, order=["n"])])
def test_null_and_duplicate_keys_merge_consistently_into_existing_and_new_partitions(
    spark, warehouse, combine
):
    schema = "seen DATE, key INT, n INT"
    keys = ["seen", "key"]
    rows = [(None, 1), (1, 2), (1, 2), (1, 3), (2, None)]
    existing = create_df(
        spark,
        f"{schema}, note STRING",
        [(MONDAY, key, 0, "old") for key in (None, 1, 1, 2, 3)],
    )
    changes = create_df(
        spark, schema, [(day, *row) for day in (MONDAY, TUESDAY) for row in rows]
    )
    stored = warehouse.table("t", partition_by_day("seen")).create_if_absent(existing)
    stored.merge(changes, keys, combine)
    assert collect_sorted_rows(stored.read()) == collect_sorted_rows(
        combine(existing, changes, keys)
    )


def test_replacing_partition_with_empty_input_clears_it(spark, stored):
    stored.replace_partitions(days(spark), [MONDAY])
    assert collect_sorted_rows(stored.read()) == [(TUESDAY, 2)]
    assert stored.read([MONDAY]).dtypes == [("seen", "date"), ("n", "int")]


def test_reader_keeps_snapshot_after_table_is_replaced(stored):
    snapshot = stored.read()
    stored.replace(snapshot.withColumn("n", col("n") * 10))
    assert collect_sorted_rows(snapshot) == [(MONDAY, 1), (TUESDAY, 2)]
    assert collect_sorted_rows(stored.read()) == [(MONDAY, 10), (TUESDAY, 20)]


def test_failed_write_leaves_table_unchanged_and_writable(spark, stored):
    failing_df = stored.read().withColumn(
        "n", when(col("n") == 2, raise_error("lost")).otherwise(0)
    )
    with pytest.raises(PySparkException):
        stored.replace(failing_df)
    assert collect_sorted_rows(stored.read()) == [(MONDAY, 1), (TUESDAY, 2)]
    stored.append(days(spark, (MONDAY, 5)))
    assert collect_sorted_rows(stored.read([MONDAY])) == [(MONDAY, 1), (MONDAY, 5)]


def test_append_is_idempotent_per_batch_id(spark, stored):
    for batch_id in (0, 0, 1, 1):
        stored.append(days(spark, (WEDNESDAY, batch_id)), batch_id)
    assert collect_sorted_rows(stored.read([WEDNESDAY])) == [
        (WEDNESDAY, 0),
        (WEDNESDAY, 1),
    ]
    with pytest.raises(ValueError, match="progress lost"):
        stored.append(days(spark), batch=0)


def test_write_from_stale_snapshot_fails_after_concurrent_commit(
    spark, stored, warehouse
):
    stale_snapshot = stored.read()
    warehouse.table("t").append(days(spark, (WEDNESDAY, 3)))
    with pytest.raises(FileExistsError):
        stored.replace(stale_snapshot)
    assert stored.read().count() == 3


def test_task_retry_does_not_write_duplicates(spark, stored):
    stored.append(
        fail_first_attempt(days(spark, *((WEDNESDAY, n) for n in range(100))))
    )
    assert collect_sorted_rows(stored.read([WEDNESDAY])) == [
        (WEDNESDAY, n) for n in range(100)
    ]


def test_table_keeps_original_partitioning(spark, warehouse):
    df = spark.range(50)
    warehouse.table("t", partition_by_hash("id", 2)).replace(df)
    assert warehouse.table("t", partition_by_hash("id", 16)).partitions_of(df) == [
        "0",
        "1",
    ]


def test_reading_missing_table_raises(warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.table("absent").read()


def test_second_writer_cannot_publish_same_version(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.publish_text("1.json", "second")
    assert folder.read_text("1.json") == "first"


def test_stored_table_overrides_input_table_with_same_name(spark, tmp_path):
    folder = write_tables(tmp_path, status_codes=[(1, "from the file")])
    Warehouse(spark, folder).save(
        "status_codes", table(spark, "status_codes", [(1, "stored")])
    )
    assert collect_sorted_rows(Tables(spark, folder)["status_codes"]) == [(1, "stored")]


def test_scratch_folders_are_unique_and_under_shared_folder(spark):
    first = create_scratch_folder(spark, "test")
    second = create_scratch_folder(spark, "test")
    assert first != second
    assert Path(first).parent == Path(get_shared_folder(spark))


def test_temporary_scratch_cleanup_preserves_sibling_files(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("mine", "")
    with folder.brief_scratch("work") as path:
        Folder(spark, path).publish_text("draft", "")
    assert folder.names() == ["mine"]


def test_cluster_requires_configured_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
