"""Tests for discovering, running and writing stored SQL reports. The invalid reports are synthetic."""

import json
from datetime import date
from pathlib import Path

import pytest

from tests.support import collect_sorted_rows, count_rows_on_disk, write_tables
from vanebook.plans.reports.folder import (
    EARLIER_OUTPUT,
    RUN_RECORDS,
    ReportError,
    ReportFolder,
    union_by_position,
)
from vanebook.sources.tables import Tables


@pytest.fixture
def reports(spark, tmp_path):
    registry = Tables(
        spark, write_tables(tmp_path, registry_objects=[(1, 2**63 - 1), (2, -7)])
    ).registry()
    folder = tmp_path / "my reports"
    folder.mkdir()

    def create_report_folder(files: dict[str, str | bytes]) -> ReportFolder:
        for name, content in files.items():
            (folder / name).write_bytes(
                content if isinstance(content, bytes) else content.encode()
            )
        return ReportFolder(spark, str(folder), registry, date(2024, 6, 15))

    return create_report_folder


def test_lists_only_sql_files_sorted_by_name(reports, tmp_path):
    (tmp_path / "my reports" / "folder.sql").mkdir()
    assert reports(
        {"b.sql": "", "a.v2.sql": "", "notes.txt": "", "c.sql.bak": ""}
    ).names() == ["a.v2", "b"]


def test_report_supports_bom_comments_semicolon_and_order_by(reports):
    sql = """\N{BYTE ORDER MARK}-- it's the first line; really
        WITH numbers AS (SELECT object_number AS n FROM registry_objects)
        SELECT n, 'ž; {x}' AS `a;b`, :as_of AS day, 2.5D AS half FROM numbers ORDER BY n; /* done; */ -- the end"""
    result = reports({"r.sql": sql}).run("r")
    assert result.columns == ["n", "a;b", "day", "half"]
    assert list(map(tuple, result.collect())) == [
        (n, "ž; {x}", "2024-06-15", "2") for n in ("-7", str(2**63 - 1))
    ]


def test_unknown_report_error_lists_available_reports(reports):
    with pytest.raises(ReportError, match="unknown report 'b'; the folder has a"):
        reports({"a.sql": "SELECT 1"}).run("b")


@pytest.mark.parametrize(
    "text",
    [
        "",
        "SELEC 1",
        "SELECT absent FROM registry_objects",
        "SELECT raise_error('x') FROM registry_objects",
        b"\xff",
    ],
)
def test_invalid_report_error_includes_report_name(reports, text):
    with pytest.raises(ReportError, match="report 'broken' failed"):
        reports({"broken.sql": text}).run("broken")


def test_report_cannot_execute_commands(spark, reports):
    spark.range(1).createOrReplaceTempView("precious")
    with pytest.raises(ReportError):
        reports({"drop.sql": "DROP VIEW precious"}).run("drop")
    assert spark.catalog.tableExists("precious")


def test_double_quotes_delimit_identifiers_and_current_date_is_as_of_date(reports):
    sql = """SELECT "object_id" AS "a ""b"" `c`", CURRENT_DATE AS d, current_date ( ) AS e,
                     '"x" CURRENT_DATE' AS "current_date" -- "unclosed
              FROM "registry_objects" WHERE "object_number" < 0"""
    result = reports({"r.sql": sql}).run("r")
    assert result.columns == ['a "b" `c`', "d", "e", "current_date"]
    assert collect_sorted_rows(result) == [
        ("2", "2024-06-15", "2024-06-15", '"x" CURRENT_DATE')
    ]


def test_run_all_distinguishes_failed_from_empty_and_continues(
    spark, reports, warehouse
):
    files = {
        "a.sql": "SELEC",
        "b.sql": "SELECT * FROM object_plans",
        "c.sql": "SELECT 1 AS n, 2 AS N, count(*) FROM registry_objects",
    }
    failed, empty, non_empty = outcomes = reports(files).run_all(warehouse)
    assert failed.error and not Path(warehouse.path("a")).exists()
    assert not empty.error and spark.read.parquet(warehouse.path("b")).isEmpty()
    assert (non_empty.rows.columns, collect_sorted_rows(non_empty.rows)) == (
        ["n", "N_2", "count(1)"],
        [("1", "2", "2")],
    )
    (record_path,) = Path(warehouse.path(RUN_RECORDS)).glob("*.json")
    states = {
        name: entry["state"]
        for name, entry in json.loads(record_path.read_text())["reports"].items()
    }
    assert states == {"a": "failed", "b": "written", "c": "written"}
    with pytest.raises(ReportError, match="report 'a' failed"):
        union_by_position(outcomes)


def test_rerun_replaces_output_on_disk_and_archives_previous_output(
    spark, reports, warehouse
):
    reports({"a.sql": "SELECT object_id FROM registry_objects"}).run_all(warehouse)
    reports({"a.sql": "SELECT max(object_id) AS top FROM registry_objects"}).run_all(
        warehouse
    )
    assert [
        row.asDict() for row in spark.read.parquet(warehouse.path("a")).collect()
    ] == [{"top": "2"}]
    assert [
        count_rows_on_disk(warehouse.path(name)) for name in ("a", EARLIER_OUTPUT)
    ] == [1, 2]


def test_report_supports_lithuanian_table_and_column_names(reports):
    sql = """SELECT min(obj_numeris) FROM Objektai LEFT JOIN planai USING (obj_id)
              WHERE coalesce(pln_galioja_iki < CURRENT_DATE, true)"""
    assert collect_sorted_rows(reports({"r.sql": sql}).run("r")) == [("-7",)]
