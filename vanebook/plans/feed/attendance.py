"""Expected versus delivered stations per run, and the completeness reports derived from them.

Duplicates are aggregated into counts first. That leaves at most one row per station and run, so a
per-station window is bounded by the number of run dates, however many records the station sends.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_position,
    col,
    count,
    count_if,
    explode_outer,
    get,
    inline,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from vanebook.plans.feed.responses import BULK, ROSTER, is_from_endpoint, is_valid
from vanebook.sources.files import materialize

RUN_AND_STATION = ["run_date", "station_id"]


def count_station_occurrences(validated_df: DataFrame) -> DataFrame:
    """Count occurrences in the roster (``n_listed``) and the bulk feed (``n_delivered``) per run and station.

    Responses without items are counted under a null ``station_id``: empty ones in the same two columns,
    and invalid ones in ``n_unsound``.
    """
    exploded_df = validated_df.withColumn(
        "station_id", explode_outer("items.station_id")
    )
    return exploded_df.groupBy(*RUN_AND_STATION).agg(
        count_if(is_valid() & is_from_endpoint(ROSTER)).alias("n_listed"),
        count_if(is_valid() & is_from_endpoint(BULK)).alias("n_delivered"),
        count_if(~is_valid()).alias("n_unsound"),
    )


class RunCalendar:
    """Sorted run dates. There is at most one per calendar day, so they fit in an array literal."""

    def __init__(self, dates: Sequence[date]):
        self.count = len(dates)
        self.last = max(dates, default=None)
        self._dates = lit(sorted(dates)).cast("array<date>")

    def include(self, date_col: str) -> Column:
        return array_contains(self._dates, col(date_col))

    def number_of(self, date_col: str) -> Column:
        return array_position(self._dates, col(date_col)).cast("int")

    def date_of(self, run_no: Column) -> Column:
        return get(self._dates, run_no - 1)


class StationPresence:
    """The materialized result of :func:`count_station_occurrences` and the dates with valid responses per endpoint."""

    def __init__(self, validated_df: DataFrame):
        self.counts = materialize(count_station_occurrences(validated_df))
        run_totals = (
            self.counts.groupBy("run_date")
            .agg(F.sum("n_listed"), F.sum("n_delivered"))
            .collect()
        )
        self.rosters = RunCalendar([day for day, n_listed, _ in run_totals if n_listed])
        self.bulk_runs = RunCalendar(
            [day for day, _, n_delivered in run_totals if n_delivered]
        )
        self.runs = RunCalendar(
            [
                day
                for day, n_listed, n_delivered in run_totals
                if n_listed and n_delivered
            ]
        )

    def listed(self) -> DataFrame:
        """Return the stations on each date's roster."""
        return self.counts.where(col("station_id").isNotNull() & (col("n_listed") > 0))

    def expected(self) -> DataFrame:
        """Return the roster of each run that also has a valid bulk response, with a ``was_missing`` flag."""
        expected_df = self.listed().where(self.runs.include("run_date"))
        return expected_df.select(
            *RUN_AND_STATION, (col("n_delivered") == 0).alias("was_missing")
        )

    def missing(self) -> DataFrame:
        """Return the stations that are on a run's roster but not in its bulk records."""
        return self.expected().where("was_missing").select(RUN_AND_STATION)


def station_outages(presence: StationPresence) -> DataFrame:
    """Find streaks of consecutive runs in which a station was missing. Days without a run do not break a streak."""
    runs = presence.runs
    missing_df = presence.missing().withColumn("run_no", runs.number_of("run_date"))
    streak_id = col("run_no") - row_number().over(
        Window.partitionBy("station_id").orderBy("run_no")
    )
    streaks = missing_df.withColumn("streak", streak_id).groupBy("station_id", "streak")
    return streaks.agg(
        F.min("run_date").alias("first_run"),
        F.max("run_date").alias("last_run"),
        count("*").alias("n_runs"),
        (F.max("run_no") == runs.count).alias("ongoing"),
    ).drop("streak")


def roster_changes(presence: StationPresence) -> DataFrame:
    """Compare each roster with the previous one and label changes as ``added``, ``removed`` or ``returned``."""
    rosters = presence.rosters
    run_no = col("run_no")
    prev_run_no = col("before")
    next_run_no = col("after")
    station_window = Window.partitionBy("station_id").orderBy(run_no)
    listed_df = presence.listed().withColumn("run_no", rosters.number_of("run_date"))
    adjacent_runs = {
        "before": lag(run_no, 1, 0).over(station_window),
        "after": lead(run_no).over(station_window),
    }
    listed_df = listed_df.withColumns(adjacent_runs)

    def build_change(condition: Column, changed_at: Column, kind: Column) -> Column:
        return when(
            condition, struct(changed_at.alias("changed_at"), kind.alias("change_kind"))
        )

    addition = build_change(
        prev_run_no < run_no - 1,
        run_no,
        when(prev_run_no == 0, "added").otherwise("returned"),
    )
    removal = build_change(
        (run_no < rosters.count) & ~next_run_no.eqNullSafe(run_no + 1),
        run_no + 1,
        lit("removed"),
    )
    return listed_df.select(
        "station_id", inline(array_compact(array(addition, removal)))
    ).select(
        rosters.date_of(col("changed_at")).alias("run_date"),
        "station_id",
        rosters.date_of(col("changed_at") - 1).alias("previous_run"),
        "change_kind",
    )


def summarise_runs(presence: StationPresence, outcomes_df: DataFrame) -> DataFrame:
    """Summarise bulk feed completeness and the outcomes of single-station recovery requests per run."""
    has_station_id = col("station_id").isNotNull()
    has_bulk_response = presence.bulk_runs.include("run_date")
    is_listed = has_station_id & (col("n_listed") > 0)
    is_delivered = has_station_id & (col("n_delivered") > 0)
    feed_stats_df = presence.counts.groupBy("run_date").agg(
        F.sum("n_unsound").alias("n_unsound"),
        count_if(is_listed).alias("n_listed"),
        F.sum(when(has_station_id, col("n_delivered")).otherwise(0)).alias("n_records"),
        count_if(is_delivered).alias("n_delivered"),
        count_if(is_delivered & ~is_listed).alias("n_unlisted"),
        count_if(has_bulk_response & is_listed & ~is_delivered).alias("n_missing"),
    )
    recovery_stats_df = outcomes_df.groupBy("run_date").agg(
        count_if("recovered").alias("n_recovered"),
        count_if(col("station_id") != col("requested_id")).alias("n_misdirected"),
    )
    return feed_stats_df.join(recovery_stats_df, "run_date", "left").fillna(0)
