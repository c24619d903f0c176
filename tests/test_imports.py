"""Tests for what the import jobs write and how they recover from failures. The invalid records are synthetic."""

import pytest

from tests.support import (
    at,
    append_input_file,
    collect_sorted_rows,
    count_rows_on_disk,
    stopped_before_publishing,
    write_tables,
)
from vanebook.plans.imports import queries
from vanebook.plans.imports.status_changes import MERGED_HISTORY_TABLE
from vanebook.plans.registry.queries import current_previous_status
from vanebook.sources.tables import get_column_names

JANUARY, JUNE = at("2024-01-01"), at("2024-06-01")


def make_import_record(import_id: int, model: str | None, **fields: str) -> tuple:
    values = {"import_id": import_id, "model": model, "received_at": JUNE, **fields}
    return tuple(values.get(name) for name in get_column_names("registry_imports"))


EXPECTED_VERDICTS = {
    make_import_record(
        1, "status", object_id="20", status_code=" 02", valid_from="2024-06-01"
    ): "accepted",  # Parent object is imported later
    make_import_record(2, "object", record_id="020", object_number="+200"): "accepted",
    make_import_record(
        3, "object", record_id="20", object_number="300"
    ): "duplicate_key",
    make_import_record(
        4, "object", record_id="30", object_number="200"
    ): "duplicate_number",
    make_import_record(
        5, "object", object_number="300", valid_from="stray"
    ): "accepted",
    make_import_record(
        6, "plan", object_id="30", valid_from="2024-06-01"
    ): "unknown_object",
    make_import_record(
        7,
        "plan",
        object_id="10",
        valid_from="2024-06-01",
        valid_to="2024-01-01T00:00:00",
    ): "accepted",
    make_import_record(
        8, "plan", object_id="10", valid_from="2024-06-01", valid_to="soon"
    ): "bad_type",
    make_import_record(9, "code", record_id="x", status_text="  "): "missing_field",
    make_import_record(10, "code", status_text=" kept as is "): "accepted",
    make_import_record(11, None, object_number="400"): "bad_model",
}


@pytest.fixture
def folder(tmp_path):
    return write_tables(
        tmp_path,
        registry_imports=EXPECTED_VERDICTS,
        registry_objects=[(10, 100)],
        status_codes=[(1, "active")],
        object_statuses=[(5, 10, 1, JANUARY, None)],
    )


def test_status_change_merge_is_idempotent_after_failure_and_rerun(
    spark, tmp_path, warehouse
):
    change = make_import_record(
        1, "status", object_id="10", status_code="2", valid_from="2024-06-01"
    )
    folder = write_tables(
        tmp_path,
        registry_objects=[(10, 100)],
        object_statuses=[(1, 10, 1, JANUARY, None)],
        registry_imports=[change],
    )
    with stopped_before_publishing(MERGED_HISTORY_TABLE):
        queries.status_change_merge(spark, folder, warehouse.root)
    for _ in range(2):
        merged_df = queries.status_change_merge(spark, folder, warehouse.root)
        assert collect_sorted_rows(merged_df) == [
            ("imported", 1, 10, 2, JUNE, None),
            ("stored", 1, 10, 1, JANUARY, JUNE),
        ]


def test_incremental_merge_writes_only_inserted_and_closed_rows(
    spark, tmp_path, warehouse
):
    statuses = [(key, key, 1, JANUARY, None) for key in range(5_000)]
    folder = write_tables(
        tmp_path,
        registry_objects=[(key, key) for key in range(5_000)],
        object_statuses=statuses,
    )
    changes = [
        make_import_record(
            key, "status", object_id=str(key), status_code="2", valid_from="2024-06-01"
        )
        for key in range(40)
    ]
    append_input_file(tmp_path, "registry_imports", changes)
    for _ in range(2):
        assert (
            queries.status_change_merge(spark, folder, warehouse.root).count() == 5_040
        )
    assert count_rows_on_disk(warehouse.path(MERGED_HISTORY_TABLE)) == 5_000 + 2 * 40
