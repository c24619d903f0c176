"""Input tables and their schemas. All timestamps are timezone-naive."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from vanebook.sources.files import Folder
from vanebook.sources.layers import read_revised
from vanebook.sources.store import StoredTable, create_empty_df

_RESPONSE_FIELDS = "http_status INT, elapsed_ms INT, body STRING"
_MEASURE_FIELDS = "temperature DOUBLE, humidity INT, wind_speed DOUBLE, precipitation DOUBLE, remark STRING"
_PERIOD_FIELDS = "valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ"

SCHEMAS = {
    "registry_objects": "object_id BIGINT, object_number BIGINT",
    "status_codes": "status_code BIGINT, status_text STRING",
    "object_statuses": f"status_id BIGINT, object_id BIGINT, status_code BIGINT, {_PERIOD_FIELDS}",
    "object_plans": f"plan_id BIGINT, object_id BIGINT, {_PERIOD_FIELDS}",
    "registry_imports": (
        "import_id BIGINT, model STRING, record_id STRING, object_id STRING, object_number STRING, "
        "status_code STRING, status_text STRING, valid_from STRING, valid_to STRING, sent_at STRING, "
        "received_at TIMESTAMP_NTZ"
    ),
    "roster_responses": f"response_id BIGINT, run_date DATE, {_RESPONSE_FIELDS}",
    "bulk_responses": f"response_id BIGINT, run_date DATE, {_RESPONSE_FIELDS}",
    "station_responses": f"response_id BIGINT, run_date DATE, station_id BIGINT, {_RESPONSE_FIELDS}",
    "station_state": "station_id BIGINT, data STRING, last_updated TIMESTAMP_NTZ",
    "reading_history": f"station_id BIGINT, observed_at TIMESTAMP_NTZ, {_MEASURE_FIELDS}",
    "station_readings": (
        f"delivery_id BIGINT, station_id BIGINT, observed_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ, {_MEASURE_FIELDS}"
    ),
}

# Change logs for the registry tables. Each revision holds the full row after a write.
REVISION_TABLES = {
    "registry_objects": "object_revisions",
    "object_statuses": "status_revisions",
    "object_plans": "plan_revisions",
}
SCHEMAS |= {
    log: f"revision_id BIGINT, {SCHEMAS[name]}, changed_at TIMESTAMP_NTZ"
    for name, log in REVISION_TABLES.items()
}

# Primary key of each registry table.
REGISTRY_KEYS = {
    "registry_objects": "object_id",
    "object_statuses": "status_id",
    "status_codes": "status_code",
    "object_plans": "plan_id",
}

# Registry DataFrames by table name.
Registry = Mapping[str, DataFrame]


def get_column_names(table: str) -> list[str]:
    return [field.split()[0] for field in SCHEMAS[table].split(",")]


class Tables:
    """Reader for input tables stored in a folder as ``<name>.parquet``, either one file or a folder of files.

    Large tables should be partitioned: responses by ``run_date=...``, and readings by observation ``day=...``.
    A ``StoredTable`` of the same name in the folder takes precedence, so a warehouse can be queried too.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def __getitem__(self, name: str) -> DataFrame:
        return self._scan(name).selectExpr(*get_column_names(name))

    def for_days(self, name: str, start_date: date, end_date: date) -> DataFrame:
        """Read the table, pruning any ``day=...`` partitions outside the inclusive date range.

        Individual rows are not filtered. Spark cannot push TIMESTAMP_NTZ predicates down to Parquet, so only
        partition pruning reduces the scan.
        """
        df, day = self._scan(name), col("day")
        if "day" in df.columns:
            df = df.where(day.isNull() | day.between(start_date, end_date))
        return df.selectExpr(*get_column_names(name))

    def read(self, *names: str) -> list[DataFrame]:
        return [self[name] for name in names]

    def initial(self, name: str) -> DataFrame:
        """Return the seed data for a job's stored table, or an empty DataFrame if the input table is missing."""
        if (
            Folder(self.spark, self.folder).exists(f"{name}.parquet")
            or self._stored(name).exists()
        ):
            return self[name]
        return create_empty_df(self.spark, StructType.fromDDL(SCHEMAS[name]))

    def spread(self, name: str) -> DataFrame:
        """Read the table with enough parallelism for CPU-heavy work, such as parsing every response.

        It is repartitioned only if the scan yields fewer partitions than there are cores.
        """
        df = self[name]
        parallelism = self.spark.sparkContext.defaultParallelism
        return (
            df.repartition(parallelism)
            if df.rdd.getNumPartitions() < parallelism
            else df
        )

    def registry(self) -> Registry:
        return {name: self[name] for name in REGISTRY_KEYS}

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream that picks up new files as they arrive."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # Copied files keep their old modification times, so raise the age limit to avoid skipping them.
        reader = reader.option("maxFileAge", "36500d")
        # The streaming file source rejects a path to a single file, but accepts a glob that matches it.
        relative_path = f"{name}.parquet"
        pattern = (
            f"{{{relative_path}}}"
            if Folder(self.spark, self.folder).is_file(relative_path)
            else relative_path
        )
        return reader.parquet(f"{self.folder}/{pattern}").selectExpr(
            *get_column_names(name)
        )

    def _scan(self, name: str) -> DataFrame:
        table = self._stored(name)
        if table.exists():
            return (
                read_revised(table, REGISTRY_KEYS[name])
                if name in REGISTRY_KEYS
                else table.read()
            )
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def _stored(self, name: str) -> StoredTable:
        return StoredTable(self.spark, f"{self.folder}/{name}")
