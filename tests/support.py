"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from vanebook.sources.files import Folder
from vanebook.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}
_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}
# Two sums that differ only in their last bit may differ by 1e-6 after rounding to six decimal places.
_FLOAT_TOLERANCE = 1.001e-6

at = datetime.fromisoformat


def table(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, SCHEMAS[name], rows)


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def append_input_file(folder: Path, name: str, rows: Iterable[tuple]) -> None:
    """Append the rows to an input table as a new Parquet file."""
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(SCHEMAS[name], rows),
        table_dir / f"{len(list(table_dir.iterdir())):04d}.parquet",
    )


def write_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write all input tables, leaving unspecified tables empty."""
    for name in SCHEMAS:
        append_input_file(folder, name, tables.get(name, []))
    return str(folder)


def collect_sorted_rows(result: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return the rows as sorted tuples, with nulls first."""
    rows = result.collect() if isinstance(result, DataFrame) else result
    return sorted(map(tuple, rows), key=lambda row: [_sort_key(value) for value in row])


def count_rows_on_disk(folder: str) -> int:
    """Count the rows in all Parquet part files under the folder, including superseded rows."""
    return sum(
        pq.read_metadata(file).num_rows for file in Path(folder).rglob("part-*.parquet")
    )


def connect_duckdb(folder: str | Path):
    """Return a DuckDB connection with a view for each input table in the folder."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(folder) / f"{name}.parquet"
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def assert_matches_sql(df: DataFrame, sql: str, folder: str | Path) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the SQL query run in DuckDB."""
    connection = connect_duckdb(folder)
    columns = [
        (name, dtype)
        for name, dtype, *_ in connection.execute(f"DESCRIBE {sql}").fetchall()
    ]
    assert df.dtypes == [
        (name, _SPARK_TYPES.get(dtype, dtype.lower())) for name, dtype in columns
    ]
    assert_same_rows(df, connection.execute(sql).fetchall())


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for got, wanted in zip(actual, expected, strict=False):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(expected)


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def get_shuffle_stats(df: DataFrame) -> list[tuple[set[str], int]]:
    """Execute the DataFrame and return the column names and row count of each shuffle."""

    def iter_shuffle_stats(node) -> Iterator[tuple[set[str], int]]:
        if node.nodeName() == "AdaptiveSparkPlan":
            node = node.executedPlan()
        if node.nodeName().endswith("QueryStage"):
            node = node.plan()
        if node.nodeName() == "Exchange":
            yield set(node.schema().fieldNames()), node.metrics().apply(
                "shuffleRecordsWritten"
            ).value()
        for child_index in range(node.children().size()):
            yield from iter_shuffle_stats(node.children().apply(child_index))

    df.collect()
    return list(iter_shuffle_stats(df._jdf.queryExecution().executedPlan()))


@contextmanager
def written_frames() -> Iterator[list[DataFrame]]:
    """Capture the DataFrames written as Parquet inside the ``with`` block."""
    original_write = DataFrameWriter.parquet
    captured_dfs = []

    def capture_and_write(writer: DataFrameWriter, path: str) -> None:
        captured_dfs.append(writer._df)
        original_write(writer, path)

    with patch.object(DataFrameWriter, "parquet", capture_and_write):
        yield captured_dfs


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stopped_before_publishing(name: str, after: int = 0) -> Iterator[None]:
    """Inject a failure between writing and committing a change to table ``name``, and assert that the block raises.

    The first ``after`` commits to that table succeed.
    """
    original_publish = Folder.publish_text
    commit_counter = count()

    def publish_or_fail(folder: Folder, file: str, text: str) -> None:
        if Path(folder.path).name == name and next(commit_counter) >= after:
            raise RuntimeError("stopped by the test")
        original_publish(folder, file, text)

    with patch.object(Folder, "publish_text", publish_or_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, forcing a retry by failing each task's first attempt after it yields all its batches."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    return df.mapInArrow(yield_then_fail_once, df.schema)


def _to_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def _sort_key(value) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, value)
    return (1, value)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, abs_tol=_FLOAT_TOLERANCE) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
