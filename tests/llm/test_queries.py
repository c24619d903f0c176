import re
from collections import Counter

import duckdb
import pytest

from tests.llm.corpora import collect_multiset
from vanebook.llm import queries
from vanebook.plain_sql import load_plain_sql

TABLES = ("documents", "pages", "benchmark")
SCAN_ONLY_QUERIES = ["personal_data_spans", "document_licenses", "document_sketches"]
SHUFFLE_FREE_QUERIES = [*SCAN_ONLY_QUERIES, "predicted_languages", "benchmark_leaks"]
JVM_ONLY_QUERIES = [*SCAN_ONLY_QUERIES, "shard_manifest"]
OTHER_QUERIES = [
    "deduplicated_passages",
    "similar_documents",
    "archived_pages",
    "packed_sequences",
]


@pytest.fixture(scope="module")
def empty_folder(spark, data_root, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for table in TABLES:
        spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet").limit(
            0
        ).write.parquet(f"{folder}/{table}.parquet")
    return str(folder)


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.shard_manifest, "shard_slots"),
        (queries.deduplicated_passages, "deduplicated_passages"),
        (queries.similar_documents, "similar_documents"),
        (queries.archived_pages, "archived_pages"),
    ],
)
def test_queries_match_plain_sql(spark, data_root, query, statement):
    connection = duckdb.connect()
    for table in TABLES:
        connection.read_parquet(f"{data_root}/sf0.01/{table}.parquet").create_view(
            table
        )
    expected = connection.sql(load_plain_sql(statement))
    assert collect_multiset(
        query(spark, f"{data_root}/sf0.01"), *expected.columns
    ) == Counter(expected.fetchall())


@pytest.mark.parametrize(
    "name", sorted({*SHUFFLE_FREE_QUERIES, *JVM_ONLY_QUERIES, *OTHER_QUERIES})
)
def test_empty_input_returns_no_rows_and_physical_plan_meets_constraints(
    spark, empty_folder, name
):
    result = getattr(queries, name)(spark, empty_folder)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert result.collect() == []
    assert name not in SHUFFLE_FREE_QUERIES or "Exchange" not in plan
    assert name not in JVM_ONLY_QUERIES or not re.search(
        "Python|Arrow|Pandas|RDD", plan
    )
