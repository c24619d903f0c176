"""Small-file I/O and scratch folders on the file system Spark is configured to use."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


class Folder:
    """A folder on a local disk, HDFS or an object store, accessed with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def address(self) -> str:
        """Return the fully qualified URI, for readers that do not know the session's default file system."""
        return self._fs.makeQualified(self._hadoop_path(self.path)).toUri().toString()

    def exists(self, name: str = ".") -> bool:
        return self._fs.exists(self._child(name))

    def names(self, subfolder: str = ".") -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        path = self._child(subfolder)
        if not self._fs.exists(path):
            return []
        return sorted(entry.getPath().getName() for entry in self._fs.listStatus(path))

    def is_file(self, name: str) -> bool:
        return self.exists(name) and self._fs.getFileStatus(self._child(name)).isFile()

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a subfolder."""
        return self._fs.getContentSummary(self._child(name)).getLength()

    def move(self, name: str, new_name: str) -> None:
        """Move a file or subfolder. The destination must not exist."""
        self._fs.mkdirs(self._child(new_name).getParent())
        if self.exists(new_name) or not self._fs.rename(
            self._child(name), self._child(new_name)
        ):
            raise FileExistsError(f"{self.path}/{name} could not become {new_name}")

    def read_text(self, name: str) -> str:
        """Read a UTF-8 file, stripping any byte order mark."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8-sig")
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        self.publish(name, text.encode("utf-8"))

    def publish(self, name: str, content: bytes) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        target_path = self._child(name)
        staging_path = self._hadoop_path(
            target_path.getParent(), f"_draft-{uuid.uuid4().hex}"
        )
        stream = self._fs.create(staging_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(
            staging_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name} was created by another writer")

    def new_scratch(self, label: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        name = f"vanebook-{label}-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._child(name))
        self._fs.deleteOnExit(self._child(name))
        return f"{self.path}/{name}"

    @contextmanager
    def brief_scratch(self, label: str) -> Iterator[str]:
        """Create a uniquely named subfolder that is deleted when the block exits."""
        path = self.new_scratch(label)
        try:
            yield path
        finally:
            self._fs.delete(self._hadoop_path(path), True)

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = Folder(spark, tempfile.gettempdir()).new_scratch("shared")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty subfolder of the shared folder that is deleted when the application exits."""
    return Folder(spark, get_shared_folder(spark)).new_scratch(label)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder, truncating its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()
