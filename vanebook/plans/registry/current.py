"""Operational registry reports on the state of each object as of a given date.

These reports do not assume a clean history. Periods may overlap, tie, be future-dated or have unknown codes.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    count,
    datediff,
    explode,
    lit,
    struct,
    when,
)

from vanebook.functions.times import (
    truncate_to_day,
    max_timestamp,
    is_active_on,
    date_or_today,
    is_unexpired,
    is_in_date_range,
)
from vanebook.operators.joins import anti_join
from vanebook.operators.latest import latest_with_ties

INACTIVE_CODE = 2


def inactive_objects(
    statuses: DataFrame,
    objects: DataFrame,
    as_of: date | None = None,
    code: int = INACTIVE_CODE,
) -> DataFrame:
    """Return all unexpired inactive periods, including future ones, with their object numbers."""
    periods = statuses.where((col("status_code") == code) & is_unexpired(as_of))
    return periods.join(objects, "object_id").select(
        "object_number",
        col("valid_from").alias("inactive_from"),
        col("valid_to").alias("inactive_to"),
    )


def get_latest_status(
    statuses: DataFrame, objects: DataFrame, codes: DataFrame
) -> DataFrame:
    """Return each object's most recently started status, including ties.

    The latest rows are selected before the code lookup, so an unknown code does not fall back to an older status.
    """
    latest = latest_with_ties(statuses, ["object_id"], "valid_from")
    decoded = latest.join(objects, "object_id").join(codes, "status_code")
    return decoded.select(
        "object_number", "status_text", col("valid_from").alias("status_from")
    )


def get_current_previous_status(
    statuses: DataFrame, objects: DataFrame, codes: DataFrame
) -> DataFrame:
    """Return every object with its current and previous status text. See :func:`aggregate_current_and_previous`."""
    return objects.join(
        aggregate_current_and_previous(statuses.join(codes, "status_code")),
        "object_id",
        "left",
    ).select(
        "object_number",
        col("current.status_text").alias("current_status"),
        col("previous.status_text").alias("previous_status"),
    )


def aggregate_current_and_previous(decoded_statuses: DataFrame) -> DataFrame:
    """Return each object's last-started open status (``current``) and last-ended closed status (``previous``).

    Ties are broken by the highest ``status_id``. Both structs are computed in a single aggregation and can be
    merged with other results using ``max``.
    """
    return decoded_statuses.groupBy("object_id").agg(
        _newest(col("valid_to").isNull(), "valid_from", "status_text").alias("current"),
        _newest(col("valid_to").isNotNull(), "valid_to", "status_text").alias(
            "previous"
        ),
    )


def objects_without_plan(
    objects: DataFrame, plans: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Find objects with no unexpired plan. A plan that has not started yet counts as unexpired."""
    return anti_join(objects, plans.where(is_unexpired(as_of)), ["object_id"]).select(
        "object_number"
    )


def build_object_overview(
    objects: DataFrame,
    statuses: DataFrame,
    codes: DataFrame,
    plans: DataFrame,
    as_of: date | None = None,
) -> DataFrame:
    """Build a status and plan summary with one row per object, scanning each table once."""
    is_current = col("valid_to").isNull() & col("status_text").isNotNull()
    status_summary = (
        statuses.join(codes, "status_code", "left")
        .groupBy("object_id")
        .agg(
            count("*").alias("n_statuses"),
            F.max("valid_from").alias("latest_from"),
            _newest(is_current, "valid_from", "status_text")["status_text"].alias(
                "current_status"
            ),
            bool_or((col("status_code") == INACTIVE_CODE) & is_unexpired(as_of)).alias(
                "is_inactive"
            ),
        )
    )
    plan_summary = plans.groupBy("object_id").agg(
        count("*").alias("n_plans"), bool_or(is_unexpired(as_of)).alias("has_plan")
    )
    return (
        objects.join(status_summary, "object_id", "left")
        .join(plan_summary, "object_id", "left")
        .fillna(
            {"n_statuses": 0, "n_plans": 0, "is_inactive": False, "has_plan": False}
        )
        .select(
            "object_number",
            "n_statuses",
            "n_plans",
            "latest_from",
            "current_status",
            "is_inactive",
            "has_plan",
        )
    )


def build_status_snapshots(
    objects: DataFrame,
    statuses: DataFrame,
    codes: DataFrame,
    snapshot_dates: Sequence[date],
) -> DataFrame:
    """Return one row per object and snapshot date, with the most recently started status in effect, if any."""
    snapshot_dates = sorted(set(snapshot_dates))
    active_dates = array_compact(
        array(*(when(is_active_on(day), lit(day)) for day in snapshot_dates))
    )
    effective_statuses = (
        statuses.withColumn("snapshot_date", explode(active_dates))
        .groupBy("object_id", "snapshot_date")
        .agg(F.max(struct("valid_from", "status_id", "status_code")).alias("status"))
        .select("object_id", "snapshot_date", "status.status_id", "status.status_code")
    )
    return (
        objects.withColumn("snapshot_date", explode(lit(snapshot_dates)))
        .join(effective_statuses, ["object_id", "snapshot_date"], "left")
        .join(codes, "status_code", "left")
        .select(
            "snapshot_date", "object_number", "status_id", "status_code", "status_text"
        )
    )


def detect_report_changes(
    objects: DataFrame,
    statuses: DataFrame,
    plans: DataFrame,
    from_date: date,
    to_date: date,
) -> DataFrame:
    """Find objects that entered or left the inactive list or the no-plan list between two dates.

    This is a point-in-time comparison, so a period only counts once it has started.
    """

    def get_list_changes(
        list_name: str, periods: DataFrame, listed_when_active: bool
    ) -> DataFrame:
        flags = (
            periods.where(is_active_on(from_date) | is_active_on(to_date))
            .groupBy("object_id")
            .agg(
                bool_or(is_active_on(from_date)).alias("before"),
                bool_or(is_active_on(to_date)).alias("after"),
            )
        )
        change_kind = when(col("after") == listed_when_active, "entered").otherwise(
            "left"
        )
        changed = flags.where(col("before") != col("after"))
        return changed.select(
            lit(list_name).alias("list_name"),
            "object_id",
            change_kind.alias("change_kind"),
        )

    inactive_changes = get_list_changes(
        "inactive", statuses.where(col("status_code") == INACTIVE_CODE), True
    )
    all_changes = inactive_changes.union(get_list_changes("without_plan", plans, False))
    return all_changes.join(objects, "object_id").select(
        "list_name", "object_number", "change_kind"
    )


def find_plans_expiring_soon(
    plans: DataFrame,
    objects: DataFrame,
    statuses: DataFrame,
    as_of: date | None = None,
    horizon_days: int = 30,
) -> DataFrame:
    """Find objects whose last plan expires within ``horizon_days``, leaving them without a plan."""
    as_of = date_or_today(as_of)
    expiry_key = struct(
        coalesce("valid_to", max_timestamp()).alias("valid_to"), "plan_id"
    )
    expiring = (
        plans.where(is_unexpired(as_of))
        .groupBy("object_id")
        .agg(F.max(expiry_key).alias("last"))
        .where(
            is_in_date_range(
                col("last.valid_to"), as_of, as_of + timedelta(days=horizon_days)
            )
        )
    )
    inactive = statuses.where(
        (col("status_code") == INACTIVE_CODE) & is_unexpired(as_of)
    )
    inactive = (
        inactive.select("object_id").distinct().withColumn("is_inactive", lit(True))
    )
    last_day = truncate_to_day("last.valid_to")
    return (
        expiring.join(objects, "object_id")
        .join(inactive, "object_id", "left")
        .select(
            "object_number",
            "last.plan_id",
            last_day.alias("last_day"),
            datediff(last_day, lit(as_of)).alias("days_left"),
            col("is_inactive").isNotNull().alias("is_inactive"),
        )
    )


def _newest(condition: Column, time_col: str, value_col: str) -> Column:
    return F.max(when(condition, struct(time_col, "status_id", value_col)))
