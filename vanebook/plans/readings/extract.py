"""Fetch readings by date from the single-station endpoint and load the responses into the history."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_add, date_sub, explode, lit, sequence, when

from vanebook.functions.text import fill_template
from vanebook.functions.times import truncate_to_day, is_on_dates
from vanebook.operators.latest import latest_per_key
from vanebook.operators.merge import union_by_name
from vanebook.plans.feed.payloads import MEASURE_PARSERS, with_measures
from vanebook.plans.feed.recovery import Requester
from vanebook.plans.feed.responses import STATION
from vanebook.plans.readings.deliveries import READING_KEY
from vanebook.plans.readings.history import days_to_load, history_table, marked_history
from vanebook.sources.files import materialize
from vanebook.sources.store import StoredTable, Warehouse, partition_by_day

REJECTS_TABLE = "extract_rejects"

_REQUEST_KEY = ["requested_id", "requested_day"]


def extract_days(
    stations: DataFrame,
    requester: Requester,
    warehouse: Warehouse,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Fetch every station for each day (default: yesterday) and upsert the measures into the stored history.

    The requester's URL template must contain ``{station_id}`` and ``{date}``. Returns the history, with the request
    ``url`` on rows written by this load. Existing remarks are preserved. Rejected responses overwrite those days'
    ``extract_rejects`` partitions, with a reason of ``unanswered``, ``undated``, ``other_day``, ``undecodable`` or
    ``superseded`` (by the response for a higher requested ID).
    """
    first_day, last_day = days_to_load(first_day, last_day)
    if "{date}" not in requester.station_url:
        raise ValueError("the station URL must hold {date}")
    requests = _build_requests(stations, requester.station_url, first_day, last_day)
    # The URL is derived from the station and day, so rebuild it on output instead of carrying it through every shuffle.
    responses = materialize(
        _with_reject_reason(requester.outcomes(requester.ask(requests, STATION))).drop(
            "url"
        )
    )
    url = _build_url(requester.station_url, *_REQUEST_KEY)

    valid = responses.where("reason IS NULL").withColumnRenamed(
        "last_updated", "observed_at"
    )
    readings = materialize(
        latest_per_key(valid, READING_KEY, ["requested_id"]).select(
            *READING_KEY, *MEASURE_PARSERS, *_REQUEST_KEY
        )
    )
    unmatched = responses.join(readings, _REQUEST_KEY, "left_anti").fillna(
        {"reason": "superseded"}
    )
    rejects = unmatched.select(url, *responses.columns).drop(*MEASURE_PARSERS)
    days = [
        first_day + timedelta(days=offset)
        for offset in range((last_day - first_day).days + 1)
    ]
    warehouse.table(
        REJECTS_TABLE, partition_by_day("requested_day")
    ).replace_partitions(rejects, days)

    return (
        _merge_readings(readings, history_table(warehouse))
        .select("*", url)
        .drop(*_REQUEST_KEY)
    )


def _merge_readings(readings: DataFrame, history: StoredTable) -> DataFrame:
    """Upsert the readings and return the history with the request key on each upserted row.

    New day partitions contain only these readings, so they need no join to look up the request keys.
    """
    existing_days = set(history.paths())
    written_days = set(history.merge(readings, READING_KEY))
    new_days = written_days - existing_days
    is_new_day = is_on_dates("observed_at", new_days)
    request_keys = readings.where(~is_new_day).select(*READING_KEY, *_REQUEST_KEY)
    return union_by_name(
        [
            marked_history(
                history, written_days - new_days, request_keys, without=new_days
            ),
            readings.where(is_new_day),
        ]
    )


def _build_url(template: str, station_col: str, date_col: str) -> Column:
    return fill_template(
        template, station_id=col(station_col), date=col(date_col)
    ).alias("url")


def _build_requests(
    stations: DataFrame, template: str, first_day: date, last_day: date
) -> DataFrame:
    """Build one request per station and day. ``run_date`` is the following day, when the data is complete."""
    station_days = stations.select(
        "station_id", explode(sequence(lit(first_day), lit(last_day))).alias("day")
    )
    url = _build_url(template, "station_id", "day")
    return station_days.select(
        date_add("day", 1).alias("run_date"),
        col("station_id").alias("requested_id"),
        url,
    )


def _with_reject_reason(outcomes: DataFrame) -> DataFrame:
    reason = (
        when(~col("recovered"), "unanswered")
        .when(col("last_updated").isNull(), "undated")
        .when(truncate_to_day("last_updated") != col("requested_day"), "other_day")
        .when(~col("is_object"), "undecodable")
    )
    with_requested_day = outcomes.withColumn(
        "requested_day", date_sub("run_date", 1)
    ).drop("run_date")
    return (
        with_measures(with_requested_day)
        .withColumn("reason", reason)
        .drop("recovered", "is_object")
    )
