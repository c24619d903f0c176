from collections import Counter

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_input_columns_preserved,
    collect_multiset,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from vanebook.llm.prefix_sums import prefix_sums
from vanebook.llm.sharding import assign_shards, write_shards


def expected_stored_size(text):
    return len((text or "").encode()) + 1


@pytest.mark.parametrize(
    "rows",
    [
        [
            (number * 7 % 300, generate_text(number, number % 50))
            for number in range(300)
        ],
        EDGE_CASE_ROWS,
        [(1, "same")] * 200,
    ],
    ids=["plain", "odd", "all repeated"],
)
def test_shards_are_contiguous_and_balanced_with_consecutive_slots(spark, rows):
    sharded_rows = sorted(
        assign_shards(create_documents_df(spark, rows), 5).collect(),
        key=lambda row: (row.shard, row.slot),
    )
    assert Counter((row.doc_id, row.text) for row in sharded_rows) == Counter(rows)
    sort_keys = [(row.doc_id is not None, row.doc_id or 0) for row in sharded_rows]
    assert sort_keys == sorted(sort_keys)
    sizes = [expected_stored_size(text) for _, text in rows]
    for shard in range(5):
        rows_in_shard = [row for row in sharded_rows if row.shard == shard]
        assert [row.slot for row in rows_in_shard] == list(range(len(rows_in_shard)))
        assert abs(
            sum(expected_stored_size(row.text) for row in rows_in_shard)
            - sum(sizes) / 5
        ) < max(sizes)


def test_assigns_shard_by_row_byte_midpoint(spark):
    rows = [(1, "é"), (2, "abcd"), (3, None), (4, "ab")]
    assert collect_multiset(
        assign_shards(create_documents_df(spark, rows), 2), "doc_id", "shard", "slot"
    ) == Counter([(1, 0, 0), (2, 0, 1), (3, 1, 0), (4, 1, 1)])


def test_write_shards_preserves_rows_and_input_columns(spark, tmp_path):
    sharded_df = assign_shards(
        with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS[:-1])), 3
    )
    assert_input_columns_preserved(sharded_df)
    write_shards(sharded_df, str(tmp_path / "shards"))
    columns = ("doc_id", "text", "shard", "slot")
    assert collect_multiset(
        spark.read.parquet(str(tmp_path / "shards")), *columns
    ) == collect_multiset(sharded_df, *columns)


def test_prefix_sums_balances_partitions_when_all_keys_are_equal(spark):
    summed_df, total = prefix_sums(spark.range(16_000), [lit(0)], lit(2))
    rows = summed_df.withColumn("task", spark_partition_id()).collect()
    assert sorted(row.size_before for row in rows) == list(range(0, total, 2))
    rows_per_partition = Counter(row.task for row in rows)
    assert len(rows_per_partition) == 8 and max(rows_per_partition.values()) < 3_000
