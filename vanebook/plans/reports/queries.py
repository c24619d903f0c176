"""Entry points for SQL reports and display formatting. Each reads its input tables from a folder."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from vanebook.operators import display
from vanebook.plans.examples import AS_OF, KNOWN_AT
from vanebook.plans.reports.folder import (
    ADHOC_REPORTS,
    STANDARD_REPORTS,
    ReportFolder,
    union_by_position,
)
from vanebook.sources.store import Warehouse
from vanebook.sources.tables import Tables


def stored_report(
    spark: SparkSession,
    folder: str,
    name: str = "latest_status",
    reports: str = STANDARD_REPORTS,
    as_of: date = AS_OF,
) -> DataFrame:
    """Run the named report from a folder of SQL files and format it for display."""
    return ReportFolder(spark, reports, Tables(spark, folder).registry(), as_of).run(
        name
    )


def report_batch(
    spark: SparkSession,
    folder: str,
    warehouse: str | None = None,
    reports: str = STANDARD_REPORTS,
    as_of: date = AS_OF,
) -> DataFrame:
    """Run every report in a folder, write each formatted result to its own folder and return their union."""
    report_folder = ReportFolder(
        spark, reports, Tables(spark, folder).registry(), as_of
    )
    return union_by_position(report_folder.run_all(Warehouse(spark, warehouse)))


def adhoc_sql_report(
    spark: SparkSession,
    folder: str,
    warehouse: str | None = None,
    reports: str = ADHOC_REPORTS,
    as_of: date = AS_OF,
) -> DataFrame:
    """Run and write all ad hoc reports in a folder, in the same way as the standard batch."""
    return report_batch(spark, folder, warehouse, reports, as_of)


def format_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Select the imports' identifier and date-like columns, formatting date-only columns without a time part."""
    columns = [
        "import_id",
        "model",
        "record_id",
        "valid_from",
        "valid_to",
        "sent_at",
        "received_at",
    ]
    return display.format_dates(
        Tables(spark, folder)["registry_imports"].select(columns)
    )


def format_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Format the numeric columns of the station readings as integer strings."""
    readings = Tables(spark, folder)["station_readings"]
    return display.format_numbers(readings.drop("observed_at", "received_at", "remark"))
