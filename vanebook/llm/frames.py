"""Shared DataFrame and column helpers for the corpus operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    sha2,
    transform,
    unhex,
)

from vanebook.session import overridden, ship_library
from vanebook.sources.files import Folder, create_scratch_folder, get_shared_folder

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_SIZE = "8m"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def staged(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to the shared folder as Parquet and read them back, so executor loss cannot change the result.

    Unlike a checkpoint, the copy is compressed and supports column pruning. Upstream shuffle files are freed immediately.
    """
    return _materialize_to_parquet(
        rows, create_scratch_folder(rows.sparkSession, label)
    )


@contextmanager
def staged_briefly(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Yield a ``staged`` copy that is deleted on exit, for data too large to retain."""
    with Folder(rows.sparkSession, get_shared_folder(rows.sparkSession)).brief_scratch(
        label
    ) as folder:
        yield _materialize_to_parquet(rows, folder)


def _materialize_to_parquet(rows: DataFrame, folder: str) -> DataFrame:
    spark, path = rows.sparkSession, f"{folder}/rows"
    with overridden(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def prepare_python_tasks(spark: SparkSession) -> None:
    """Ship the library to the executors and cap the Arrow batch size, unless the session already sets a limit."""
    ship_library(spark)
    spark.conf.set(
        _ARROW_BATCH_SETTING, spark.conf.get(_ARROW_BATCH_SETTING, _ARROW_BATCH_SIZE)
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``rows``."""
    existing_names = {name.lower() for name in rows.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def with_struct_fields(rows: DataFrame, struct_expr: Column) -> DataFrame:
    """Add the fields of ``struct_expr`` as top-level columns, overwriting any columns with the same names."""
    temp_col = unique_column_name(rows, "result")
    rows = rows.withColumn(temp_col, struct_expr)
    return rows.withColumns(
        {field: col(temp_col)[field] for field in rows.schema[temp_col].dataType.names}
    ).drop(temp_col)


def unpack_row(rows: DataFrame, **columns: Column) -> DataFrame:
    """Restore the original columns from the ``row`` struct, adding or overwriting those given in ``columns``."""
    fields = rows.schema["row"].dataType.names
    original_columns = {
        name.lower() if name.lower() in columns else name: col("row")[name]
        for name in fields
    }
    return rows.select(
        *(column.alias(name) for name, column in (original_columns | columns).items())
    )


def null_to_empty(column: str) -> Column:
    return coalesce(col(column), lit(""))


def text_digest() -> Column:
    """Return the 32-byte SHA-256 digest of the ``text`` column, treating null as an empty string."""
    return unhex(sha2(null_to_empty("text"), 256))


def split_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` once. Spark would otherwise recompute it for every use in a lambda."""
    return transform(array(expr), lambda value: func(value))[0]
