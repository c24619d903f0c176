"""Track the stations that a run could not recover, and retry them in later runs until one succeeds."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, when

from vanebook.operators.merge import union_by_name
from vanebook.plans.feed.attendance import RUN_AND_STATION, StationPresence
from vanebook.plans.feed.responses import validate_lists, clear_valid_bodies
from vanebook.plans.feed.sync import StationSync, bulk_writes, recovered_writes
from vanebook.sources.files import materialize
from vanebook.sources.store import partition_by_day

CASES_TABLE = "station_cases"
_SCHEMA = (
    "station_id BIGINT, opened_run DATE, outcome STRING, closed_run DATE, n_asked INT, "
    "answered_id BIGINT, data STRING, last_updated TIMESTAMP_NTZ"
)


@dataclass(frozen=True)
class MissingStationTracker:
    """A sync wrapper that tracks a case for every unrecovered station.

    A case opens when a listed station is missing from the bulk feed and its recovery request fails. It closes on the
    first later run that has it in the ``bulk`` feed or whose ``retry`` succeeds, even if it is no longer listed.
    """

    sync: StationSync

    def run(
        self, roster_df: DataFrame, bulk_df: DataFrame, run_date: date | None = None
    ) -> DataFrame:
        """Sync the given run (default: all runs), skipping any at or before the checkpoint, and return all cases.

        The cases are committed last, together with the checkpoint, so rerunning an interrupted run completes it.
        """
        cases_table = self.sync.warehouse.table(
            CASES_TABLE, partition_by_day("opened_run")
        ).declare(_SCHEMA)
        run_filter = col("run_date") == run_date if run_date else lit(True)
        if checkpoint := cases_table.last_batch():
            run_filter &= col("run_date") > date.fromordinal(checkpoint)
        validated_df = materialize(
            clear_valid_bodies(
                validate_lists(roster_df.where(run_filter), bulk_df.where(run_filter))
            )
        )
        presence = StationPresence(validated_df)
        if not presence.bulk_runs.count:
            return cases_table.read()

        self.sync.commit(bulk_writes(validated_df))
        open_cases_df = cases_table.read().where("outcome = 'open'")
        outcomes_df = self._check_until_settled(presence, open_cases_df)
        self.sync.commit(
            union_by_name([bulk_writes(validated_df), recovered_writes(outcomes_df)])
        )

        updated_cases_df = materialize(_build_cases(outcomes_df, open_cases_df))
        affected_partitions = cases_table.partitions_of(updated_cases_df)
        merged_df = (
            cases_table.read(affected_partitions)
            .where("outcome <> 'open'")
            .unionByName(updated_cases_df)
        )
        cases_table.replace_partitions(
            merged_df, affected_partitions, batch=presence.bulk_runs.last.toordinal()
        )
        return cases_table.read()

    def _check_until_settled(
        self, presence: StationPresence, open_cases_df: DataFrame
    ) -> DataFrame:
        """Return all request outcomes; ``recovered`` is null where the bulk feed made the request unnecessary.

        Missing stations are requested whether or not they have a case, so all runs are handled in one batch. Only
        the failures are then carried over from each run to the next.
        """
        runs = presence.bulk_runs
        requester = self.sync.requester
        missing_df = presence.missing()
        delivered_df = presence.counts.where("n_delivered > 0")
        carryover_df = open_cases_df.select(
            runs.date_of(lit(1)).alias("run_date"), "station_id"
        )
        pending_df = materialize(missing_df.union(carryover_df).distinct())
        outcome_dfs = []
        while not outcome_dfs or not pending_df.isEmpty():
            fetched_df = materialize(
                requester.fetch(
                    pending_df.join(delivered_df, RUN_AND_STATION, "left_anti")
                )
            )
            skipped_df = pending_df.join(
                delivered_df, RUN_AND_STATION, "left_semi"
            ).withColumnRenamed("station_id", "requested_id")
            outcome_dfs += [fetched_df, skipped_df]
            failed_df = fetched_df.where("NOT recovered").select(
                runs.date_of(runs.number_of("run_date") + 1), "requested_id"
            )
            pending_df = materialize(
                failed_df.toDF(*RUN_AND_STATION)
                .dropna()
                .join(missing_df, RUN_AND_STATION, "left_anti")
            )
        return union_by_name(outcome_dfs)


def _build_cases(outcomes_df: DataFrame, open_cases_df: DataFrame) -> DataFrame:
    """Build a case from each failure streak and its closing event. Expects at most one outcome per station and run."""
    prior_failures_df = open_cases_df.selectExpr(
        "station_id AS requested_id",
        "opened_run AS run_date",
        "false AS recovered",
        "n_asked + 1 AS requests",
    )
    recovered = col("recovered")
    events_df = union_by_name(
        [
            outcomes_df.withColumn("requests", recovered.isNotNull().cast("int")),
            prior_failures_df,
        ]
    )
    closes_case = ~recovered.eqNullSafe(False)
    preceding_window = (
        Window.partitionBy("requested_id")
        .orderBy("run_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    streaks = events_df.withColumn(
        "streak", count_if(closes_case).over(preceding_window)
    ).groupBy("requested_id", "streak")
    cases_df = streaks.agg(
        F.min(when(~closes_case, col("run_date"))).alias("opened_run"),
        F.max(
            when(
                closes_case,
                struct("run_date", "recovered", "station_id", "data", "last_updated"),
            )
        ).alias("last"),
        F.sum("requests").alias("requests"),
    )
    return cases_df.dropna(subset="opened_run").selectExpr(
        "requested_id AS station_id",
        "opened_run",
        "CASE WHEN last IS NULL THEN 'open' WHEN last.recovered THEN 'retry' ELSE 'bulk' END AS outcome",
        "last.run_date AS closed_run",
        "CAST(requests - 1 AS INT) AS n_asked",
        "last.station_id AS answered_id",
        "last.data",
        "last.last_updated",
    )
