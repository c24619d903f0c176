"""Station state: unconditional upserts, staleness checks and version history."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    datediff,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from vanebook.functions.times import (
    truncate_to_day,
    timestamp_ntz_literal,
    date_or_today,
)
from vanebook.operators.latest import latest_per_key
from vanebook.operators.merge import union_by_name, upsert
from vanebook.operators.ordered import with_running_values, previous
from vanebook.plans.feed.responses import (
    ARRIVAL_ORDER,
    ROSTER,
    extract_bulk_records,
    explode_items,
    validate,
)
from vanebook.sources.files import materialize

STATION_KEY = ["station_id"]


def apply_bulk(state: DataFrame, bulk: DataFrame) -> DataFrame:
    """Upsert the records from valid bulk responses into the state in arrival order."""
    return upsert(
        state,
        extract_bulk_records(bulk).select(*state.columns, *ARRIVAL_ORDER),
        STATION_KEY,
        ARRIVAL_ORDER,
    )


def find_stale_stations(
    roster: DataFrame, bulk: DataFrame, state: DataFrame, run_date: date | None = None
) -> DataFrame:
    """Find the run's roster stations whose state after the bulk load is not from the run date or the day before."""
    run_date = date_or_today(run_date)
    is_current_run = col("run_date") == run_date
    last_updated = col("last_updated")
    roster_stations = (
        explode_items(validate(roster.where(is_current_run), ROSTER))
        .select(STATION_KEY)
        .distinct()
    )
    updated_state = apply_bulk(
        state.drop("data"), bulk.where(is_current_run)
    ).withColumn("is_loaded", lit(True))
    problem = (
        when(col("is_loaded").isNull(), "never_loaded")
        .when(last_updated.isNull(), "undated")
        .when(
            last_updated < timestamp_ntz_literal(run_date - timedelta(days=1)), "stale"
        )
        .when(
            last_updated >= timestamp_ntz_literal(run_date + timedelta(days=1)),
            "future",
        )
    )
    age_days = datediff(lit(run_date), truncate_to_day(last_updated))
    joined = roster_stations.join(updated_state, STATION_KEY, "left")
    classified = joined.select(
        "station_id", problem.alias("problem"), last_updated, age_days.alias("age_days")
    )
    return classified.dropna(subset="problem")


def find_stale_overwrites(records: DataFrame, state: DataFrame) -> DataFrame:
    """Find records that overwrite ``last_updated`` with an earlier or null timestamp, or ``data`` with null."""

    def replace_data_with_flag(df: DataFrame) -> DataFrame:
        return df.withColumn("has_data", col("data").isNotNull()).drop("data")

    # Stored rows have null arrival columns and nulls sort first, so each precedes its station's first incoming record.
    writes = materialize(
        union_by_name([replace_data_with_flag(records), replace_data_with_flag(state)])
    )
    lagged = with_running_values(
        writes,
        STATION_KEY,
        ARRIVAL_ORDER,
        old=previous(struct("last_updated", "has_data")),
    )
    old_updated = col("old.last_updated")
    new_updated = col("last_updated")
    return lagged.select(
        "response_id",
        "item_index",
        "run_date",
        "station_id",
        old_updated.alias("old_updated"),
        new_updated.alias("new_updated"),
        (
            old_updated.isNotNull()
            & (new_updated.isNull() | (new_updated < old_updated))
        ).alias("time_lost"),
        (col("old.has_data").eqNullSafe(True) & ~col("has_data")).alias("data_lost"),
    ).where(col("time_lost") | col("data_lost"))


def build_version_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of end-of-run station states, each valid until the next run that changed it."""
    latest_per_run = latest_per_key(
        records, ["station_id", "run_date"], ["response_id", "item_index"]
    )
    run_window = Window.partitionBy("station_id").orderBy("run_date")
    state = struct("data", "last_updated")
    versions = latest_per_run.withColumn(
        "is_new", ~lag(state).over(run_window).eqNullSafe(state)
    ).where("is_new")
    return versions.select(
        "station_id",
        row_number().over(run_window).alias("version_no"),
        "data",
        "last_updated",
        col("run_date").alias("from_run"),
        lead("run_date").over(run_window).alias("to_run"),
    )
