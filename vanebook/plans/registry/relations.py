"""Parent-child joins, foreign key checks and nesting for objects and their periods."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    expr,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from vanebook.operators.constraints import orphans
from vanebook.operators.merge import union_by_name
from vanebook.operators.ordered import with_running_values, running_sum

PAGE_SIZE = 1_000


def union_periods(statuses: DataFrame, plans: DataFrame) -> DataFrame:
    """Union statuses and plans into one table keyed by ``child_table`` and ``child_id``."""
    children = [
        ("object_statuses", statuses, "status_id"),
        ("object_plans", plans, "plan_id"),
    ]
    return union_by_name(
        df.withColumnRenamed(key, "child_id").select(
            lit(table).alias("child_table"), "*"
        )
        for table, df, key in children
    )


def attach_parent(
    statuses: DataFrame, plans: DataFrame, objects: DataFrame
) -> DataFrame:
    """Add ``object_number`` to every status and plan. It is null if the object is not registered."""
    joined = union_periods(statuses, plans).join(objects, "object_id", "left")
    return joined.select(
        "child_table",
        "child_id",
        "object_id",
        "object_number",
        "status_code",
        "valid_from",
        "valid_to",
    )


def check_foreign_keys(
    statuses: DataFrame, plans: DataFrame, objects: DataFrame
) -> DataFrame:
    """Return the statuses and plans whose ``object_id`` is missing from ``objects``."""
    return orphans(
        union_periods(statuses, plans).select("child_table", "child_id", "object_id"),
        objects,
        ["object_id"],
    )


def nest_children(
    objects: DataFrame,
    statuses: DataFrame,
    plans: DataFrame,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Nest each object's ``statuses`` and ``plans`` as arrays of structs sorted by start time.

    Long arrays are paginated to bound the row size. Arrays may be empty but are never null,
    and an object without periods still gets one page.
    """
    numbered = with_running_values(
        union_periods(statuses, plans),
        keys=["object_id", "child_table"],
        order=["valid_from", "child_id"],
        place=running_sum(lit(1)),
    )

    def collect_records(table: str, key: str, *extra_columns: str) -> Column:
        record = struct(
            col("child_id").alias(key),
            "object_id",
            *extra_columns,
            "valid_from",
            "valid_to",
        ).alias("record")
        return sort_array(
            collect_list(when(col("child_table") == table, struct("place", record)))
        )["record"]

    # Add each object's first page with a union, because Spark could not split the skewed side of an outer join.
    entries = union_by_name(
        [numbered, objects.select("object_id", lit(1).alias("place"))]
    )
    page_no = expr(f"CAST((place - 1) DIV {page_size} + 1 AS INT)")
    pages = entries.groupBy("object_id", page_no.alias("page_no")).agg(
        collect_records("object_statuses", "status_id", "status_code").alias(
            "statuses"
        ),
        collect_records("object_plans", "plan_id").alias("plans"),
    )
    return pages.join(objects, "object_id").select(
        "object_id", "page_no", "object_number", "statuses", "plans"
    )


def flatten_pages(nested: DataFrame) -> DataFrame:
    """Flatten the output of :func:`nest_children`, replacing each array with its size and comma-separated IDs."""

    def concat_ids(field: str) -> Column:
        return array_join(col(field).cast("array<string>"), ",")

    return nested.select(
        "object_id",
        "page_no",
        "object_number",
        size("statuses").alias("n_statuses"),
        size("plans").alias("n_plans"),
        concat_ids("statuses.status_id").alias("status_ids"),
        concat_ids("plans.plan_id").alias("plan_ids"),
    )
