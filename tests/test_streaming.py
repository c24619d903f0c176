"""Tests that streaming jobs match their batch results regardless of file order or interruptions."""

import json
from datetime import timedelta

import pytest

from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    at,
    connect_duckdb,
    append_input_file,
    count_rows_on_disk,
    stopped_before_publishing,
    write_tables,
)
from vanebook.plain_sql import load_plain_sql
from vanebook.streaming import feed, queries, readings, registry

STREAMED_TABLES = [
    "roster_responses",
    "bulk_responses",
    "object_statuses",
    "station_readings",
]

INTERRUPTION_CASES = [
    ("incremental_upsert", feed.LIVE_STATE),
    ("stream_roster_reconciliation", feed.MISMATCHES),
    ("stream_current_previous_status", registry.LIVE_STATUSES_TABLE),
    ("stream_history_merge", readings.LIVE_HISTORY),
    ("stream_hourly_readings", readings.HOURLY_FIGURES),
    ("stream_hourly_readings", readings.COUNTED_DELIVERIES),
    ("stream_station_silences", readings.GAPS_TABLE),
]

QUARANTINE_CASES = {
    "incremental_upsert": (
        feed.QUARANTINE,
        f"FROM ({load_plain_sql('response_validation')}) WHERE endpoint = 'bulk' AND verdict <> 'sound'",
    ),
    "stream_history_merge": (
        readings.QUARANTINE,
        "FROM station_readings WHERE station_id IS NULL OR observed_at IS NULL",
    ),
}


@pytest.mark.parametrize(("name", "stop_at"), INTERRUPTION_CASES)
def test_recovers_from_mid_batch_failure_with_out_of_order_and_late_files(
    spark, tmp_path, warehouse, name, stop_at
):
    tables = generate_edge_case_tables(5)
    job = getattr(queries, name)
    folder = write_tables(
        tmp_path,
        **tables | {source: tables[source][0::3] for source in STREAMED_TABLES},
    )
    for source in STREAMED_TABLES:
        append_input_file(tmp_path, source, tables[source][1::3])

    # Table creation and the first batch commit; the second batch fails partway through.
    with stopped_before_publishing(stop_at, after=2):
        job(spark, folder, warehouse.root, files_per_batch=1)
    assert not warehouse.table(stop_at).read().isEmpty()

    # The last file has a single row, to exercise merging a small change set into a much larger table.
    for source in STREAMED_TABLES:
        *rows, last_row = sorted(tables[source][2::3], key=lambda row: None not in row)
        append_input_file(tmp_path, source, rows)
        append_input_file(tmp_path, source, [last_row])
    assert_matches_sql(
        job(spark, folder, warehouse.root, files_per_batch=1),
        load_plain_sql(name),
        folder,
    )
    assert warehouse.table(stop_at).last_batch() >= 2
    if name in QUARANTINE_CASES:
        quarantine, rejected_sql = QUARANTINE_CASES[name]
        assert warehouse.table(quarantine).read().count() == len(
            connect_duckdb(folder).execute(rejected_sql).fetchall()
        )


@pytest.mark.parametrize(
    ("name", "stored"),
    [
        INTERRUPTION_CASES[0],
        INTERRUPTION_CASES[2],
        INTERRUPTION_CASES[3],
        INTERRUPTION_CASES[6],
    ],
)
def test_small_batch_writes_only_changed_rows(spark, tmp_path, warehouse, name, stored):
    folder = write_tables(
        tmp_path,
        registry_objects=[(key, key) for key in range(5_000)],
        status_codes=[(1, "active")],
    )
    row_counts = []
    for batch_id, keys in enumerate([range(5_000), range(0, 4_000, 100)]):
        time, first_id = at("2024-01-15") + timedelta(hours=batch_id), 10_000 * batch_id
        body = json.dumps(
            [
                {"station_id": key, "data": str(batch_id), "last_updated": None}
                for key in keys
            ]
        )
        append_input_file(
            tmp_path, "bulk_responses", [(batch_id, time.date(), 200, 1, body)]
        )
        append_input_file(
            tmp_path,
            "object_statuses",
            [(first_id + key, key, 1, time, None) for key in keys],
        )
        append_input_file(
            tmp_path,
            "station_readings",
            [(first_id + key, key, time, time, *[None] * 5) for key in keys],
        )
        result = getattr(queries, name)(spark, folder, warehouse.root)
        row_counts.append(count_rows_on_disk(warehouse.path(stored)))
    assert row_counts == [5_000, 5_040]
    assert_matches_sql(result, load_plain_sql(name), folder)
