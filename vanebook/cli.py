"""Command-line interface: ``python -m vanebook <command> --folder <input tables> [options]``.

Each query and job is exposed as a subcommand, with options generated from its parameters.
"""

import argparse
import inspect
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from types import NoneType, UnionType
from typing import get_args, get_origin

from pyspark.errors import AnalysisException

from vanebook.catalog import COMMANDS
from vanebook.functions.times import date_or_today
from vanebook.plans.feed.pages import FeedUnavailable
from vanebook.plans.feed.recovery import LiveResponseProvider
from vanebook.plans.reports.folder import ReportError
from vanebook.session import build_session
from vanebook.sources.names import NAMINGS

_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    int: int,
    str: str,
}
_DEFAULT_TO_TODAY = {"as_of", "run_date"}
_CHOICES = {"naming": list(NAMINGS)}
_HELP = {
    "folder": "folder with the input tables",
    "warehouse": "folder in which the job keeps its tables",
    "as_of": "the day to report on (default: today in UTC)",
    "run_date": "the day of the run (default: today in UTC)",
    "first_day": "first day of the range",
    "last_day": "last day of the range, included (default: the first day)",
    "loaded_at": "when the history was last loaded",
    "score_from": "train on what came before this day, and score the rest",
    "reports": "folder with the .sql files",
    "name": "the report's file name without .sql",
    "keys": "columns that identify a row",
    "update": "columns that a match overwrites",
    "roster_url": "URL of the list of expected stations, with {page} if it has several pages",
    "bulk_url": "URL of the stations' records, with {page} if it has several pages",
    "max_parallel": "most requests to one endpoint at a time",
    "station_url": "URL of the one-station endpoint, with {station_id} in place of the id",
    "every": "keep looking for new files at this interval, such as '5 minutes'",
    "roster_pages": "pages to expect at least; more are fetched until the list ends",
    "bulk_pages": "pages to expect at least; more are fetched until the list ends",
    "only_run": "the day of the one run to do (default: all that are not done yet)",
    "known_at": "the moment up to which writes to the registry count",
    "jdbc_url": "JDBC URL of the database",
    "table": "the database's current-state table",
    "naming": "language of the database's table and column names",
    "properties_file": "file of name=value lines with the connection's properties",
}


def main(
    argv: Sequence[str] | None = None, commands: Mapping[str, Callable] = COMMANDS
) -> int:
    options = vars(build_parser(commands).parse_args(argv))
    command, master, output_path, num_rows = (
        options.pop(name) for name in ("command", "master", "out", "show")
    )
    if "last_day" in options:
        options["last_day"] = options["last_day"] or options["first_day"]
    try:
        result_df = commands[command](build_session(master), **options)
    except (
        AnalysisException,
        FeedUnavailable,
        ReportError,
        ValueError,
        FileNotFoundError,
    ) as error:
        print(f"{command}: {error}", file=sys.stderr)
        return 1
    if output_path:
        result_df.write.parquet(output_path)
    elif num_rows:
        result_df.show(num_rows, truncate=60)
    return 0


def build_parser(
    commands: Mapping[str, Callable] = COMMANDS,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "vanebook", description="Jobs for the object registry and the station feed."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, function in commands.items():
        description = inspect.getdoc(function).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            if parameter.name == "answers":
                live_kwargs = {
                    "action": "store_const",
                    "const": LiveResponseProvider(),
                    "help": "send the requests over HTTP",
                }
                subparser.add_argument("--live", dest="answers", **live_kwargs)
            else:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    **_build_option_kwargs(parameter),
                )
        subparser.add_argument(
            "--out", help="write the whole result to this new folder as Parquet"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            help="rows to print when there is no --out (default: 20)",
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit names one"
        )
    return parser


def _build_option_kwargs(parameter: inspect.Parameter) -> dict:
    name = parameter.name
    param_type = parameter.annotation
    default = parameter.default
    kwargs = {"help": _HELP.get(name), "choices": _CHOICES.get(name)}
    if get_origin(param_type) is Sequence:
        kwargs["nargs"] = "+"
    if get_origin(param_type) in (Sequence, UnionType):
        (param_type,) = set(get_args(param_type)) - {NoneType}
    kwargs["type"] = _PARSERS[param_type]

    # Ignore the queries' default dates (only examples) and default warehouse (temporary).
    if name in _DEFAULT_TO_TODAY:
        return kwargs | {"default": date_or_today(None)}
    if name == "last_day" or (param_type is date and default is None):
        return kwargs
    if (
        default is parameter.empty
        or param_type in (date, datetime)
        or name == "warehouse"
    ):
        return kwargs | {"required": True}
    if default is None:
        return kwargs
    return kwargs | {
        "default": default,
        "help": f"{kwargs['help'] or ''} (default: %(default)s)",
    }
