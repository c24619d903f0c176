"""Run reports from a folder. Each report is a UTF-8 ``.sql`` file with one Spark SQL query, named by its file stem.

Reports reference registry tables by their English or Lithuanian names. As in standard SQL, double quotes delimit
identifiers. ``CURRENT_DATE`` and the ``:as_of`` parameter both resolve to the report's as-of date.
"""

import json
import re
import uuid
from collections.abc import Iterable
from datetime import UTC, date, datetime
from functools import partial
from pathlib import Path
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from vanebook.functions.times import date_or_today
from vanebook.operators.display import format_for_display
from vanebook.operators.merge import union_by_name
from vanebook.session import run_concurrently
from vanebook.sources.files import Folder, materialize
from vanebook.sources.names import NAMINGS
from vanebook.sources.store import Warehouse
from vanebook.sources.tables import Registry

STANDARD_REPORTS = f"file:{Path(__file__).parent / 'standard'}"
ADHOC_REPORTS = f"file:{Path(__file__).parent / 'adhoc'}"

RUN_RECORDS = "_report_runs"
EARLIER_OUTPUT = "_earlier_reports"

_SUFFIX = ".sql"
_TOKEN_PATTERN = re.compile(
    r"""'(?:[^'\\]|\\.)*' | `[^`]*` | --[^\n]* | /\*.*?\*/
    | "(?P<name>(?:[^"]|"")*)" | (?P<today>(?<![\w.])current_date\b(?:\s*\(\s*\))?) | (?P<end>;)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)


class ReportError(Exception):
    """Raised when a report is unknown or cannot be run."""


class ReportResult(NamedTuple):
    """The result of one report in a batch: its written ``rows`` (possibly empty), or its ``error`` on failure."""

    name: str
    rows: DataFrame | None = None
    error: str | None = None


class ReportFolder:
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        registry: Registry,
        as_of: date | None = None,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._registry = registry
        self._as_of = date_or_today(as_of)
        if not self._folder.exists():
            raise ReportError(f"there is no report folder at {path}")

    def names(self) -> list[str]:
        """Return the report names, sorted by file name."""
        files = [
            name
            for name in self._folder.names()
            if name.endswith(_SUFFIX) and not name.startswith(".")
        ]
        return [
            name.removesuffix(_SUFFIX) for name in files if self._folder.is_file(name)
        ]

    def rows(self, name: str) -> DataFrame:
        """Run a report and return its materialized, unformatted result. An empty result is not an error."""
        if name not in self.names():
            raise ReportError(
                f"unknown report {name!r}; the folder has {', '.join(self.names()) or 'none'}"
            )
        try:
            query = _to_registry_template(
                self._folder.read_text(name + _SUFFIX), self._as_of
            )
            return materialize(
                self._spark.sql(query, args={"as_of": self._as_of}, **self._registry)
            )
        except (PySparkException, Py4JJavaError, UnicodeDecodeError) as error:
            raise ReportError(f"report {name!r} failed: {error}") from error

    def run(self, name: str) -> DataFrame:
        """Run a report and format its dates and numbers as strings."""
        return format_for_display(self.rows(name))

    def run_all(self, warehouse: Warehouse) -> list[ReportResult]:
        """Write each report as plain Parquet to a folder named after it, replacing the previous output.

        Previous output is archived under ``_earlier_reports``, never deleted. A failed report keeps its existing
        output and does not stop the others. A run log in ``_report_runs`` records each report's state and any error.
        """
        folder = Folder(self._spark, warehouse.root)
        run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"

        def write_report(name: str) -> ReportResult:
            try:
                if warehouse.table(name).exists():
                    raise ReportError(f"report {name!r} has the name of a stored table")
                df, staging_dir = self.run(name), f"_draft-{uuid.uuid4().hex}"
                df = df.toDF(*_deduplicate_column_names(df.columns))
                df.write.parquet(warehouse.path(staging_dir))
                if folder.exists(name):
                    folder.move(name, f"{EARLIER_OUTPUT}/{name}/until-{run_id}")
                folder.move(staging_dir, name)
                return ReportResult(
                    name,
                    rows=self._spark.read.schema(df.schema).parquet(
                        warehouse.path(name)
                    ),
                )
            except (ReportError, PySparkException, Py4JJavaError) as error:
                return ReportResult(name, error=str(error))

        results = run_concurrently(
            self._spark, *(partial(write_report, name) for name in self.names())
        )
        states = {
            name: {"state": "failed" if error else "written", "error": error}
            for name, _, error in results
        }
        run_log = json.dumps(
            {"as_of": self._as_of.isoformat(), "reports": states}, indent=2
        )
        folder.publish_text(f"{RUN_RECORDS}/{run_id}.json", run_log)
        return results

    def by_column_name(self) -> DataFrame:
        """Union the unformatted results of all reports by column name, filling missing columns with nulls."""
        if not (names := self.names()):
            raise ReportError("the folder has no reports")
        results = run_concurrently(
            self._spark, *(partial(self.rows, name) for name in names)
        )
        return union_by_name(
            df.select(lit(name).alias("report_name"), "*")
            for name, df in zip(names, results)
        )


def union_by_position(results: list[ReportResult]) -> DataFrame:
    """Union a batch of report results by column position. Raise :class:`ReportError` if any report failed."""
    if errors := [result.error for result in results if result.error]:
        raise ReportError("\n".join(errors))
    if not results:
        raise ReportError("the folder has no reports")

    def to_positional_columns(run_order: int, result: ReportResult) -> DataFrame:
        df = result.rows.toDF(
            *(f"col_{i}" for i in range(1, len(result.rows.columns) + 1))
        )
        string_columns = [col(name).cast("string") for name in df.columns]
        return df.select(
            lit(result.name).alias("report_name"),
            lit(run_order).alias("run_order"),
            *string_columns,
        )

    return union_by_name(
        to_positional_columns(run_order, result)
        for run_order, result in enumerate(results, 1)
    )


def _to_registry_template(report_sql: str, as_of: date) -> str:
    """Convert report SQL to a template with a ``{table}`` placeholder for each registry table.

    Table names are CTEs scoped to this query, so reports on different registries can share a session. Spark
    executes commands such as ``DROP`` eagerly, so the SQL is wrapped in a subquery, where only a query will parse.
    """

    def translate_token(token: re.Match) -> str:
        if token.lastgroup == "name":
            return "`" + token["name"].replace('""', '"').replace("`", "``") + "`"
        return {"today": f"DATE '{as_of}'", "end": " "}.get(token.lastgroup, token[0])

    query = (
        _TOKEN_PATTERN.sub(translate_token, report_sql)
        .replace("{", "{{")
        .replace("}", "}}")
    )
    ctes = ", ".join(
        f"{names.table} ({', '.join(names.columns)}) AS (SELECT * FROM {{{source_table}}})"
        for naming in NAMINGS.values()
        for source_table, names in naming.items()
    )
    return f"WITH {ctes} SELECT * FROM ({query}\n)"


def _deduplicate_column_names(columns: Iterable[str]) -> list[str]:
    """Add a numeric suffix to repeated column names, since Parquet rejects duplicates."""
    unique_names: dict[str, str] = {}
    for column in columns:
        name, suffix = column, 1
        while name.lower() in unique_names:
            suffix += 1
            name = f"{column}_{suffix}"
        unique_names[name.lower()] = name
    return list(unique_names.values())
