"""Join patterns with no direct equivalent in the Spark API."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, struct

from vanebook.operators.ordered import with_running_values, following, previous

# Limits a broadcast of join keys to tens of megabytes.
MAX_BROADCAST_KEYS = 1_000_000


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``df`` to the keys in ``keys_df`` with a broadcast semi join, reducing the shuffle in a later join.

    Returns ``df`` unchanged if ``keys_df`` is too large to broadcast. ``keys_df`` is counted and then read, so it
    should be cheap to compute or materialized.
    """
    if keys_df.count() > MAX_BROADCAST_KEYS:
        return df
    return df.join(broadcast(keys_df.select(*keys)), list(keys), "left_semi").select(
        df.columns
    )


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate with one row per key.

    Adaptive query execution broadcasts the aggregate if it is small, and otherwise splits skewed keys
    across tasks. Skew join handling only applies when both sides come directly from a shuffle, so the
    aggregate is deliberately rebalanced even though it is already partitioned by the join key.
    """
    return df.join(agg_df.hint("rebalance"), list(keys), how)


def anti_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose key is absent from ``other_df``, which may contain duplicate keys."""
    return df.join(other_df.select(*keys).distinct(), list(keys), "left_anti")


def as_of_join(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time: str,
    row_id: Sequence[str],
    event_id: str,
    name: str,
    forward: bool = False,
) -> DataFrame:
    """Add a struct column ``name`` holding the latest event for each row's key at or before its ``time``.

    With ``forward``, match the first event strictly after it instead. ``event_id`` breaks ties between
    events, and the ``row_id`` columns uniquely identify rows. The inputs are unioned and sorted, which
    avoids generating row-event pairs.
    """
    event_columns = [column for column in events.columns if column not in keys]
    tagged_events = events.select(
        *keys,
        time,
        lit(False).alias("_is_row"),
        col(event_id).alias("_event"),
        struct(*event_columns).alias(name),
    )
    combined = df.withColumn("_is_row", lit(True)).unionByName(
        tagged_events, allowMissingColumns=True
    )
    nearest_event = (following if forward else previous)(col(name))
    matched = with_running_values(
        combined, keys, [time, "_is_row", "_event", *row_id], **{name: nearest_event}
    )
    return matched.where("_is_row").select(*df.columns, name)
