"""Data quality checks, repair and transition analysis for the status history."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    inline,
    least,
    lit,
    nullif,
    posexplode,
    sort_array,
    struct,
    when,
)

from vanebook.functions.times import (
    SECONDS_PER_DAY,
    truncate_to_day,
    interval_literal,
    max_timestamp,
    seconds_between,
)
from vanebook.operators.joins import as_of_join
from vanebook.operators.ordered import (
    OrderedRows,
    with_running_values,
    following,
    max_before,
    previous,
    running_sum,
)

OBJECT_KEY = ["object_id"]
HISTORY_ORDER = ["valid_from", "status_id"]


def status_history_audit(statuses: DataFrame, codes: DataFrame) -> DataFrame:
    """Find data quality issues that make the reports ambiguous, returning one row per status and issue."""
    start = col("valid_from")
    end = col("valid_to")
    max_prior_end = col("reach")
    history = with_running_values(
        statuses,
        OBJECT_KEY,
        HISTORY_ORDER,
        previous_start=previous(start),
        next_start=following(start),
        reach=max_before(coalesce(end, max_timestamp())),
    )
    checks = {
        "unknown_code": col("is_known").isNull(),
        "reversed": end < start,
        "tied_start": col("previous_start") == start,
        "left_open": end.isNull() & col("next_start").isNotNull(),
        "overlap": max_prior_end > start,
        "gap": max_prior_end < start,
    }
    issue = explode(
        array(*(when(condition, name) for name, condition in checks.items()))
    ).alias("issue")
    known_codes = codes.select("status_code", lit(True).alias("is_known"))
    return (
        history.join(known_codes, "status_code", "left")
        .select("status_id", issue, "object_id")
        .dropna(subset="issue")
    )


def repair_timeline(statuses: DataFrame) -> DataFrame:
    """Repair the history so that each object has at most one status at any time.

    Drop empty and reversed periods, deduplicate equal starts by keeping the highest ``status_id``, and
    cap each period's end at the next start. Then merge adjacent periods with the same code, recording
    the number of merged rows in ``n_rows``.
    """
    start = col("valid_from")
    end = col("valid_to")
    is_continuation = (col("before.status_code") == col("status_code")) & (
        col("before.valid_to") == start
    )
    group_start = when(~is_continuation.eqNullSafe(True), start)
    periods = (
        OrderedRows.of(
            statuses.where(end.isNull() | (end > start)), OBJECT_KEY, HISTORY_ORDER
        )
        .add(next_start=following(start))
        .where(~col("next_start").eqNullSafe(start))
        .derive(valid_to=least(end, "next_start"))
        .add(before=previous(struct("status_code", "valid_to")))
        .add(opened=previous(group_start))
        .rows()
    )
    merged = periods.groupBy(
        "object_id", coalesce(group_start, "opened").alias("valid_from"), "status_code"
    ).agg(
        nullif(F.max(coalesce(end, max_timestamp())), max_timestamp()).alias(
            "valid_to"
        ),
        count("*").alias("n_rows"),
    )
    return merged.select("object_id", "valid_from", "valid_to", "status_code", "n_rows")


def compute_status_transitions(statuses: DataFrame) -> DataFrame:
    """Compute the count, distinct objects, share and mean days to transition for each pair of status codes."""
    history = with_running_values(
        statuses,
        OBJECT_KEY,
        HISTORY_ORDER,
        next=following(struct("status_code", "valid_from")),
    )
    transitions = (
        history.where(col("next").isNotNull())
        .groupBy(
            col("status_code").alias("from_code"),
            col("next.status_code").alias("to_code"),
        )
        .agg(
            count("*").alias("n_transitions"),
            count_distinct("object_id").alias("n_objects"),
            F.sum(seconds_between(col("valid_from"), col("next.valid_from"))).alias(
                "seconds"
            ),
        )
    )
    n_transitions = col("n_transitions")
    return transitions.withColumns(
        {
            "from_share": n_transitions
            / F.sum(n_transitions).over(Window.partitionBy("from_code")),
            "mean_days": col("seconds").cast("double")
            / n_transitions
            / SECONDS_PER_DAY,
        }
    ).drop("seconds")


def find_flapping_objects(
    statuses: DataFrame,
    objects: DataFrame,
    window: timedelta = timedelta(days=30),
    top: int = 100,
) -> DataFrame:
    """Return the ``top`` objects by peak number of status starts in a sliding ``window``, with each peak's start time.

    A status starting at ``t`` falls in every window that begins between ``t - window`` and ``t``. Emitting
    +1 at ``t - window`` and -1 at ``t`` turns the sliding count into a running sum.
    """

    def make_event(timestamp: Column, delta: int) -> Column:
        return struct(timestamp.alias("time"), lit(delta).alias("step"))

    start = col("valid_from")
    events = statuses.select(
        "object_id",
        "status_id",
        inline(
            array(
                make_event(start - interval_literal(window), 1), make_event(start, -1)
            )
        ),
    )
    running_counts = with_running_values(
        events,
        OBJECT_KEY,
        ["time", "step", "status_id"],
        others=running_sum(col("step")),
    )
    peaks = (
        running_counts.where(col("step") < 0)
        .groupBy("object_id")
        .agg(
            F.min(struct((-col("others")).alias("fewer"), "time")).alias("peak"),
            count("*").alias("n_statuses"),
        )
        .join(objects, "object_id")
        .select(
            "object_number",
            (1 - col("peak.fewer")).alias("peak_changes"),
            col("peak.time").alias("peak_from"),
            "n_statuses",
        )
    )
    sortable_row = struct(
        -col("peak_changes"), "object_number", struct(*peaks.columns).alias("row")
    )
    top_objects = peaks.orderBy(desc("peak_changes"), "object_number").limit(top)
    ranked = top_objects.agg(
        sort_array(collect_list(sortable_row)).alias("leaders")
    ).select(posexplode("leaders.row"))
    return ranked.select((col("pos") + 1).alias("rank_no"), "col.*")


def get_status_at_plan_start(
    plans: DataFrame, statuses: DataFrame, codes: DataFrame
) -> DataFrame:
    """Return every plan with its object's latest status as of the plan start."""
    matched = as_of_join(
        plans, statuses, OBJECT_KEY, "valid_from", ["plan_id"], "status_id", "status"
    )
    is_still_valid = col("status.valid_to").isNull() | (
        truncate_to_day("status.valid_to") >= truncate_to_day("valid_from")
    )
    return (
        matched.withColumns(
            {
                "status_code": col("status.status_code"),
                "still_valid": when(col("status").isNotNull(), is_still_valid),
            }
        )
        .join(codes, "status_code", "left")
        .select(
            "plan_id",
            "object_id",
            "status.status_id",
            "status_code",
            "status_text",
            "still_valid",
        )
    )
