"""Versioned Parquet tables with atomic commits and snapshot reads.

Spark writes every change to a new folder. A small JSON manifest, published last, lists the folders
that make up the new version, so an interrupted write is never visible. Nothing is ever overwritten
or deleted. A table must have a single writer at a time: a concurrent write is usually rejected, but local
file systems and object stores offer no atomic operation to guarantee it.
"""

import json
import re
import uuid
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, lit, spark_partition_id
from pyspark.sql.types import StructType

from vanebook.operators.joins import MAX_BROADCAST_KEYS
from vanebook.operators.merge import merge, union_by_name
from vanebook.session import overridden
from vanebook.sources.files import Folder, create_scratch_folder

_VERSIONS_FOLDER = "_versions"
_UNPARTITIONED = ""
# Up to this many partitions, one file per task and partition is cheaper than another shuffle.
_MAX_PARTITIONS_PER_TASK = 8
# One open writer per partition lets a task skip the sort. Spark falls back to sorting at this limit.
_UNSORTED_WRITE_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": str(_MAX_PARTITIONS_PER_TASK + 1)
}
# With at least this many stored rows per changed row, scanning them twice is cheaper than shuffling them once.
_SPARSE_CHANGE_RATIO = 5

# Maps each partition value to its data folders.
PartitionFolders = dict[str, list[str]]


class PartitionSpec(NamedTuple):
    """A table's partition column name and the SQL expression that computes its value."""

    name: str
    expression: str


def partition_by_day(column: str) -> PartitionSpec:
    return PartitionSpec("day", f"CAST({column} AS DATE)")


def partition_by_hash(column: str, num_buckets: int) -> PartitionSpec:
    return PartitionSpec("bucket", f"pmod(xxhash64({column}), {num_buckets})")


def partition_by_value(expression: str) -> PartitionSpec:
    """Partition by a non-null, low-cardinality expression that yields a number or a simple string."""
    return PartitionSpec("part", expression)


class _Version(NamedTuple):
    number: int = 0
    batch: int | None = None
    layout: PartitionSpec | None = None
    schema: dict | None = None
    folders: PartitionFolders = {}


class StoredTable:
    """A versioned table at ``path``. ``layout`` only applies on creation; an existing table keeps its partition spec.

    Partitions are identified by their value as a string, such as ``"2024-01-15"``. A write may pass an increasing
    ``batch`` ID. It is skipped if that ID matches the last committed batch, which makes retries idempotent.
    """

    def __init__(
        self, spark: SparkSession, path: str, layout: PartitionSpec | None = None
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._seen = _Version(layout=layout)

    def version(self) -> int:
        """Return the current version number, which equals the number of commits."""
        return self._newest().number

    def exists(self) -> bool:
        return self.version() > 0

    def last_batch(self) -> int | None:
        return self._newest().batch

    def paths(self) -> PartitionFolders:
        """Return the Parquet folder paths of the current version, by partition."""
        folders = self._newest().folders
        return {
            partition: [f"{self.folder.path}/{name}" for name in names]
            for partition, names in folders.items()
        }

    def read(self, partitions: Collection[object] | None = None) -> DataFrame:
        """Read a snapshot of the table, or of the given partitions. Later writes do not affect the result."""
        partition_paths = self.paths()
        selected = (
            partition_paths if partitions is None else sorted(set(map(str, partitions)))
        )
        return self._scan(
            [
                path
                for partition in selected
                for path in partition_paths.get(partition, [])
            ]
        )

    def read_layers(self) -> tuple[DataFrame, DataFrame]:
        """Return the base rows (each partition's first folder) and the delta rows appended since."""
        path_lists = self.paths().values()
        return self._scan([paths[0] for paths in path_lists]), self._scan(
            [path for paths in path_lists for path in paths[1:]]
        )

    def changes_since(self, version: int | None) -> tuple[int, list[str]]:
        """Return the current version and the partitions changed since ``version``, or all partitions if it is None."""
        current = self._newest()
        old_folders = self._version(version).folders if version else {}
        return current.number, sorted(
            name
            for name in current.folders | old_folders
            if current.folders.get(name) != old_folders.get(name)
        )

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in ``df``: at most one per day or bucket."""
        return sorted(self._count_by_partition(df))

    def create_if_absent(self, df: DataFrame) -> Self:
        """Create the table from ``df`` if it does not exist.

        Input already clustered by partition, such as a time-ordered export, is written without a shuffle.
        """
        if self.exists():
            return self
        if self._seen.layout and _is_clustered(df, self._seen.layout):
            with overridden(self.spark, _UNSORTED_WRITE_SETTINGS):
                self.replace(df, regroup=False)
        else:
            self.replace(df)
        return self

    def declare(self, schema: str) -> Self:
        """Create an empty table from a DDL schema if the table does not exist."""
        if not self.exists():
            self._publish(
                self._seen._replace(
                    number=1, schema=StructType.fromDDL(schema).jsonValue()
                )
            )
        return self

    def replace(
        self, df: DataFrame, batch: int | None = None, regroup: bool = True
    ) -> None:
        """Overwrite the table with ``df``. With ``regroup=False``, each task writes one file per partition it holds."""
        self._commit(df, batch, lambda stored, written: written, regroup)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Collection[object] = (),
        batch: int | None = None,
    ) -> None:
        """Overwrite the partitions present in ``df``, and clear any listed ``partitions`` that it has no rows for."""
        self._commit(
            df,
            batch,
            _replace_partitions(partitions),
            regroup=not 0 < len(partitions) <= _MAX_PARTITIONS_PER_TASK,
        )

    def append(self, df: DataFrame, batch: int | None = None) -> None:
        """Append ``df`` to the table. Columns missing from either side are filled with nulls."""
        self._commit(
            union_by_name([self.read([]), df]) if self.exists() else df,
            batch,
            _append_partitions,
        )

    def append_new(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append one row for each key that is not stored yet. A row's key must determine its partition."""
        new_df = df.dropDuplicates(list(keys))
        if self.exists():
            new_df = new_df.join(
                self.read(self.partitions_of(df)), list(keys), "left_anti"
            ).select(df.columns)
        self.append(new_df)

    def compact(
        self, compact_fn: Callable[[DataFrame], DataFrame], max_folders: int
    ) -> None:
        """In each partition with more than ``max_folders`` folders, rewrite the latest as one using ``compact_fn``.

        To limit write amplification, an older folder is included only once the newer ones together reach its size,
        or when needed to stay within ``max_folders``.
        """
        fragmented = {
            name: folders
            for name, folders in self._newest().folders.items()
            if len(folders) > max_folders
        }
        retained, paths_to_compact = {}, []
        for partition, folders in fragmented.items():
            sizes, n_retained = [self.folder.size(folder) for folder in folders], 0
            while n_retained < max_folders - 1 and sizes[n_retained] > sum(
                sizes[n_retained + 1 :]
            ):
                n_retained += 1
            retained[partition] = folders[:n_retained]
            paths_to_compact += [
                f"{self.folder.path}/{folder}" for folder in folders[n_retained:]
            ]
        if paths_to_compact:
            self._commit(
                compact_fn(self._scan(paths_to_compact)),
                None,
                lambda stored, written: _append_partitions(stored | retained, written),
            )

    def merge(
        self,
        changes_df: DataFrame,
        keys: Sequence[str],
        merge_fn: Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame] = merge,
        batch: int | None = None,
    ) -> list[str]:
        """Rewrite the affected partitions as ``merge_fn(target_df, changes_df, keys)`` and return their values.

        A row's key must determine its partition, and ``merge_fn`` must preserve rows whose key has no changes. For
        sparse changes, those rows are copied without a shuffle. Otherwise only changes to existing partitions are
        joined, since a new partition has no rows to match. ``changes_df`` is evaluated more than once.
        """
        counts = self._count_by_partition(changes_df)
        affected_partitions = sorted(counts)
        n_changes = sum(counts.values())
        if not affected_partitions:
            return affected_partitions
        new_partitions = sorted(counts.keys() - self.paths().keys())
        target_df = self.read(affected_partitions)
        if (
            n_changes <= MAX_BROADCAST_KEYS
            and n_changes * _SPARSE_CHANGE_RATIO <= target_df.count()
        ):
            changed_keys_df = broadcast(changes_df.select(*keys))
            merged_df = merge_fn(
                target_df.join(changed_keys_df, list(keys), "left_semi"),
                changes_df,
                keys,
            )
            result_df = target_df.join(
                changed_keys_df, list(keys), "left_anti"
            ).unionByName(merged_df.select(target_df.columns))
            self._commit(
                result_df.select(target_df.columns),
                batch,
                _replace_partitions(affected_partitions),
                regroup=False,
            )
        elif 0 < len(new_partitions) < len(affected_partitions):
            in_new_partition = expr(self._seen.layout.expression).isin(new_partitions)
            updated_df = merge_fn(target_df, changes_df.where(~in_new_partition), keys)
            inserted_df = merge_fn(
                create_empty_df(self.spark, target_df.schema),
                changes_df.where(in_new_partition),
                keys,
            )
            self.replace_partitions(
                updated_df.unionByName(inserted_df).select(target_df.columns),
                affected_partitions,
                batch,
            )
        else:
            self.replace_partitions(
                merge_fn(target_df, changes_df, keys).select(target_df.columns),
                affected_partitions,
                batch,
            )
        return affected_partitions

    def superseded_paths(self, keep_versions: int = 1) -> list[str]:
        """Return the folders not referenced by the last ``keep_versions`` versions, including failed writes."""
        latest = self._newest().number
        retained_versions = map(
            self._version, range(latest, max(latest - max(keep_versions, 1), 0), -1)
        )
        referenced = {
            name
            for version in retained_versions
            for names in version.folders.values()
            for name in names
        }
        referenced_writes = {name.partition("/")[0] for name in referenced}
        candidates = []
        # Skip folders for later versions, whose writes may still be in progress.
        for write_folder in (
            name for name in self.folder.names() if 0 < _parse_version(name) <= latest
        ):
            if write_folder in referenced_writes:
                candidates += [
                    f"{write_folder}/{name}"
                    for name in self.folder.names(write_folder)
                    if "=" in name
                ]
            else:
                candidates.append(write_folder)
        return [
            f"{self.folder.path}/{name}"
            for name in candidates
            if name not in referenced
        ]

    def _scan(self, paths: list[str]) -> DataFrame:
        if not self._seen.number:
            raise FileNotFoundError(f"no table is stored at {self.folder.path}")
        schema = StructType.fromJson(self._seen.schema)
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(self.spark, schema)
        )

    def _count_by_partition(self, df: DataFrame) -> dict[str, int]:
        layout = self._newest().layout
        partition_value = expr(layout.expression) if layout else lit(_UNPARTITIONED)
        return dict(
            df.groupBy(partition_value.alias("value"))
            .count()
            .selectExpr("CAST(value AS STRING)", "count")
            .collect()
        )

    def _commit(
        self,
        df: DataFrame,
        batch: int | None,
        update_folders: Callable[
            [PartitionFolders, PartitionFolders], PartitionFolders
        ],
        regroup: bool = True,
    ) -> None:
        base = self._seen if self._seen.number else self._newest()
        if batch is not None and base.batch is not None:
            if batch == base.batch:
                return
            if batch < base.batch:
                raise ValueError(
                    f"{self.folder.path} is at batch {base.batch}, not {batch}: was its progress lost?"
                )
        next_version = base.number + 1
        written = self._write(
            df, f"v{next_version:06d}-{uuid.uuid4().hex[:8]}", base.layout, regroup
        )
        batch = base.batch if batch is None else batch
        self._publish(
            _Version(
                next_version,
                batch,
                base.layout,
                df.schema.jsonValue(),
                update_folders(base.folders, written),
            )
        )

    def _write(
        self,
        df: DataFrame,
        write_folder: str,
        layout: PartitionSpec | None,
        regroup: bool,
    ) -> PartitionFolders:
        path = f"{self.folder.path}/{write_folder}"
        if layout is None:
            df.write.parquet(path)
            return {_UNPARTITIONED: [write_folder]}
        df = df.withColumn(layout.name, expr(layout.expression))
        # Unlike a repartition, a rebalance splits a skewed partition across multiple tasks.
        (df.hint("rebalance", layout.name) if regroup else df).write.partitionBy(
            layout.name
        ).parquet(path)
        entries = [
            name
            for name in self.folder.names(write_folder)
            if name.startswith(f"{layout.name}=")
        ]
        return {name.partition("=")[2]: [f"{write_folder}/{name}"] for name in entries}

    def _publish(self, version: _Version) -> None:
        self.folder.publish_text(
            _get_version_path(version.number), json.dumps(version._asdict())
        )
        self._seen = version

    def _newest(self) -> _Version:
        """Return the latest version. Version numbers are contiguous, so exponential search avoids a folder listing."""
        number, stride = self._seen.number, 1
        while stride:
            if self.folder.exists(_get_version_path(number + stride)):
                number, stride = number + stride, stride * 2
            else:
                stride //= 2
        if number != self._seen.number:
            self._seen = self._version(number)
        return self._seen

    def _version(self, number: int) -> _Version:
        version = _Version(
            **json.loads(self.folder.read_text(_get_version_path(number)))
        )
        return version._replace(
            layout=version.layout and PartitionSpec(*version.layout)
        )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty and can prune from joins and unions."""
    return (
        spark.range(0)
        .select([lit(None).cast(field.dataType).alias(field.name) for field in schema])
        .limit(0)
    )


def _is_clustered(df: DataFrame, layout: PartitionSpec) -> bool:
    """Return whether every task's rows span at most ``_MAX_PARTITIONS_PER_TASK`` table partitions."""
    task_partitions_df = df.select(
        spark_partition_id().alias("task"), expr(layout.expression).alias("partition")
    ).distinct()
    return (
        task_partitions_df.groupBy("task")
        .count()
        .where(col("count") > _MAX_PARTITIONS_PER_TASK)
        .isEmpty()
    )


def _replace_partitions(
    partitions: Collection[object],
) -> Callable[[PartitionFolders, PartitionFolders], PartitionFolders]:
    cleared = set(map(str, partitions))
    return (
        lambda stored, written: {
            name: paths for name, paths in stored.items() if name not in cleared
        }
        | written
    )


def _append_partitions(
    stored: PartitionFolders, written: PartitionFolders
) -> PartitionFolders:
    return stored | {
        partition: stored.get(partition, []) + names
        for partition, names in written.items()
    }


def _get_version_path(number: int) -> str:
    return f"{_VERSIONS_FOLDER}/{number:012d}.json"


def _parse_version(folder_name: str) -> int:
    """Parse the version number from a data folder name, or return 0 if the name does not match."""
    match = re.fullmatch(r"v([0-9]+)-[0-9a-f]{8}", folder_name)
    return int(match[1]) if match else 0


class Warehouse:
    """The root folder for the tables that jobs write.

    ``root`` defaults to a temporary folder on the cluster's shared storage, scoped to the Spark application.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            str(root).rstrip("/") if root else create_scratch_folder(spark, "warehouse")
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str, layout: PartitionSpec | None = None) -> StoredTable:
        return StoredTable(self.spark, self.path(name), layout)

    def tables(self) -> dict[str, StoredTable]:
        candidates = {
            name: self.table(name) for name in Folder(self.spark, self.root).names()
        }
        return {name: table for name, table in candidates.items() if table.exists()}

    def save(
        self, name: str, df: DataFrame, layout: PartitionSpec | None = None
    ) -> DataFrame:
        """Overwrite table ``name`` with ``df`` and return the data read back from storage."""
        table = self.table(name, layout)
        table.replace(df)
        return table.read()
