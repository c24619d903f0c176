"""Tests for the command-line interface."""

from datetime import date

import pytest

from tests.support import at, collect_sorted_rows, write_tables
from vanebook.catalog import COMMANDS
from vanebook.cli import build_parser, main
from vanebook.functions.times import date_or_today


@pytest.fixture
def folder(spark, tmp_path):
    readings = [
        (day, 1, at(f"2024-01-0{day}"), at("2024-01-09"), 1.0, 1, 1.0, 1.0, None)
        for day in (1, 2, 3)
    ]
    plans = [(1, 1, at("2024-01-01"), at("2024-01-31"))]
    objects = [(1, 101), (2, 102)]
    return write_tables(
        tmp_path,
        registry_objects=objects,
        object_plans=plans,
        station_readings=readings,
    )


def test_every_command_has_help(capsys):
    parser = build_parser()
    for command in COMMANDS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([command, "--help"])
        assert "--out" in capsys.readouterr().out


def test_dates_default_to_today_and_jobs_require_warehouse():
    parser = build_parser()
    assert parser.parse_args(
        ["inactive_objects", "--folder", "f"]
    ).as_of == date_or_today(None)
    assert parser.parse_args(
        ["daily_load", "--folder", "f", "--warehouse", "w"]
    ).run_date == date_or_today(None)
    with pytest.raises(SystemExit, match="2"):
        parser.parse_args(["daily_load", "--folder", "f"])


def test_result_is_written_to_parquet_or_printed(spark, folder, tmp_path, capsys):
    output_path = str(tmp_path / "out")
    assert (
        main(
            [
                "objects_without_plan",
                "--folder",
                folder,
                "--as-of",
                "2024-01-31",
                "--out",
                output_path,
            ]
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(output_path)) == [(102,)]
    assert (
        main(["stored_report", "--folder", folder, "--name", "objects_without_plan"])
        == 0
    )
    assert "101" in capsys.readouterr().out


def test_user_error_prints_message_and_returns_nonzero_exit_code(folder, capsys):
    assert main(["stored_report", "--folder", folder, "--name", "nonesuch"]) == 1
    assert "unknown report 'nonesuch'" in capsys.readouterr().err
