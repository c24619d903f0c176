"""Entry points that run the feed's jobs and reports against a folder of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from vanebook.operators.latest import latest_per_key
from vanebook.operators.merge import union_by_name, upsert
from vanebook.plans.examples import RUN_DATE, STATION_URL
from vanebook.plans.feed import attendance, health, payloads, recovery, states
from vanebook.plans.feed.attendance import StationPresence
from vanebook.plans.feed.follow_up import MissingStationTracker
from vanebook.plans.feed.ingest import ingest
from vanebook.plans.feed.recovery import (
    ResponseProvider,
    LoggedResponseProvider,
    Requester,
)
from vanebook.plans.feed.responses import (
    BULK,
    ROSTER,
    STATION,
    extract_bulk_records,
    explode_items,
    validate,
    validate_lists,
)
from vanebook.sources.store import Warehouse
from vanebook.sources.tables import Tables

ENDPOINTS = (ROSTER, BULK, STATION)


def roster_source(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Ingest the roster responses into a typed table of expected stations per run."""
    return ingest(
        Tables(spark, folder).spread(ROSTER.table), ROSTER, Warehouse(spark, warehouse)
    )


def bulk_source(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Ingest the bulk responses into a typed table of station records, preserving arrival order."""
    return ingest(
        Tables(spark, folder).spread(BULK.table), BULK, Warehouse(spark, warehouse)
    )


def response_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the HTTP status, JSON syntax, structure, keys and types of every logged response."""
    tables = Tables(spark, folder)
    return union_by_name(
        validate(tables.spread(endpoint.table), endpoint).select(
            "endpoint", "response_id", "verdict", "n_items"
        )
        for endpoint in ENDPOINTS
    )


def misshapen_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the roster and bulk responses that are valid JSON but not arrays."""
    validated_df = _load_list_responses(Tables(spark, folder))
    return validated_df.where(col("verdict") == "wrong_shape").select(
        "endpoint", "response_id", "run_date", "body"
    )


def single_station_records(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the three record fields from every valid single-station response."""
    return explode_items(
        validate(Tables(spark, folder).spread(STATION.table), STATION)
    ).drop("item_index")


def listed_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deduplicated roster for each run."""
    roster_df = explode_items(
        validate(Tables(spark, folder).spread(ROSTER.table), ROSTER)
    )
    return roster_df.select("run_date", "station_id").distinct()


def last_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest bulk record for each run and station, by arrival order."""
    records_df = extract_bulk_records(Tables(spark, folder).spread(BULK.table))
    return latest_per_key(
        records_df, ["run_date", "station_id"], ["response_id", "item_index"]
    )


def missing_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the roster stations missing from the bulk feed in each run."""
    return StationPresence(_load_list_responses(Tables(spark, folder))).missing()


def recovery_requests(
    spark: SparkSession, folder: str, station_url: str = STATION_URL
) -> DataFrame:
    """Build the request URL for every missing station."""
    return recovery.build_station_requests(missing_stations(spark, folder), station_url)


def keyed_fetch(
    spark: SparkSession,
    folder: str,
    warehouse: str | None = None,
    station_url: str = STATION_URL,
    answers: ResponseProvider | None = None,
    max_parallel: int = Requester.max_parallel,
) -> DataFrame:
    """Fetch every missing station with retries, and store the outcomes.

    Responses are replayed from the folder's log, unless ``answers`` sends the requests, ``max_parallel`` at a time.
    """
    answers = answers or LoggedResponseProvider(Tables(spark, folder)[STATION.table])
    requester = Requester(station_url, answers, max_parallel=max_parallel)
    return recovery.store_fetches(
        requester.fetch(missing_stations(spark, folder)), Warehouse(spark, warehouse)
    )


def sync_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise bulk feed completeness and single-station recovery per run."""
    tables = Tables(spark, folder)
    presence = StationPresence(_load_list_responses(tables))
    outcomes_df = Requester(
        STATION_URL, LoggedResponseProvider(tables[STATION.table])
    ).fetch(presence.missing())
    return attendance.summarise_runs(presence, outcomes_df)


def station_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the streaks of consecutive runs in which a station was missing from the bulk feed."""
    return attendance.station_outages(
        StationPresence(_load_list_responses(Tables(spark, folder)))
    )


def roster_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stations added to or removed from the roster between consecutive runs."""
    return attendance.roster_changes(
        StationPresence(validate(Tables(spark, folder).spread(ROSTER.table), ROSTER))
    )


def station_version_history(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Build each station's version history and save it as the ``station_versions`` table."""
    versions_df = states.build_version_history(
        extract_bulk_records(Tables(spark, folder).spread(BULK.table))
    )
    return Warehouse(spark, warehouse).save("station_versions", versions_df)


def payload_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the fields and types in the untyped payloads, including when each was first and last seen."""
    return payloads.profile_fields(
        extract_bulk_records(Tables(spark, folder).spread(BULK.table))
    )


def endpoint_health(spark: SparkSession, folder: str) -> DataFrame:
    """Report failure counts and latency per endpoint and run."""
    tables = Tables(spark, folder)
    return health.compute_endpoint_health(
        {endpoint.name: tables[endpoint.table] for endpoint in ENDPOINTS}
    )


def _load_list_responses(tables: Tables) -> DataFrame:
    return validate_lists(tables.spread(ROSTER.table), tables.spread(BULK.table))
