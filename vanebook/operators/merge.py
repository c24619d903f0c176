"""Merges a source into a target by key, with SQL ``MERGE`` semantics. Rows are never deleted."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when

from vanebook.operators.latest import latest_per_key

KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_target_and_source(
    target: DataFrame, source: DataFrame, keys: Sequence[str], how: str = "full"
) -> DataFrame:
    """Join on ``keys``, nesting non-key columns in ``target`` and ``source`` structs. A missing side is null."""

    def pack_values(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            *keys,
            struct(*(column for column in df.columns if column not in keys)).alias(
                name
            ),
        )

    return pack_values(target, "target").join(
        pack_values(source, "source"), list(keys), how
    )


def merge(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update: Sequence[str] | None = None,
    action: str | None = None,
) -> DataFrame:
    """Merge ``source``, which must have at most one row per key, into ``target``.

    Matched rows have their ``update`` columns (by default, all shared non-key columns) overwritten, even with nulls.
    Unmatched source rows are inserted with nulls for missing columns; a key containing a null never matches.
    ``action`` names an optional column recording whether each row was kept, updated or inserted.
    """
    value_columns = [name for name in target.columns if name not in keys]
    shared_columns = [name for name in value_columns if name in source.columns]
    update = shared_columns if update is None else update
    if not keys:
        raise ValueError("a merge needs at least one key column")
    if invalid_columns := [name for name in update if name not in shared_columns]:
        raise ValueError(
            f"only non-key columns of both tables can be updated, not {invalid_columns}"
        )

    old, new = col("target"), col("source")

    def merge_column(name: str) -> Column:
        if name not in shared_columns:
            return old[name]
        return when(
            new.isNotNull() if name in update else old.isNull(), new[name]
        ).otherwise(old[name])

    columns = [
        col(name) if name in keys else merge_column(name).alias(name)
        for name in target.columns
    ]
    if action:
        columns.append(
            when(new.isNull(), KEPT)
            .when(old.isNull(), INSERTED)
            .otherwise(UPDATED)
            .alias(action)
        )
    return join_target_and_source(
        target, source.select(*keys, *shared_columns), keys
    ).select(columns)


def upsert(
    target: DataFrame,
    writes: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    update: Sequence[str] | None = None,
    action: str | None = None,
) -> DataFrame:
    """Upsert ``writes`` into ``target``, using the latest write per key according to ``order``."""
    return merge(target, latest_per_key(writes, keys, order), keys, update, action)
