"""File operations used by tables, for any Hadoop-compatible file system."""

import itertools
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from hardwood.session import materialize_as_table, get_shared_dir


class Folder:
    """A directory on HDFS, an object store or the local disk. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path.rstrip("/")
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def _entry(self, name: str):
        return self._location.suffix(f"/{name}")

    def subfolder(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self.path}/{name}")

    def is_file(self) -> bool:
        """Return whether the path is a regular file."""
        return self._files.isFile(self._location)

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def create(self) -> None:
        """Create the directory if the path does not exist."""
        if not self.exists():
            self._files.mkdirs(self._location)

    def qualified(self) -> str:
        """Return the fully qualified URI, for tools with a different default file system."""
        return self._files.makeQualified(self._location).toUri().toString()

    def contains(self, name: str) -> bool:
        """Return whether an entry with this exact name exists, without listing the directory."""
        return self._files.exists(self._entry(name))

    def usage(self, name: str) -> tuple[int, int]:
        """Return the file count and total size in bytes under an entry."""
        summary = self._files.getContentSummary(self._entry(name))
        return summary.getFileCount(), summary.getLength()

    def has(self, pattern: str) -> bool:
        """Return whether any entry matches a glob pattern."""
        return bool(self._files.globStatus(self._entry(pattern)))

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        statuses = self._files.globStatus(self._entry(pattern)) or []
        return sorted(status.getPath().getName() for status in statuses)

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str = "") -> None:
        """Atomically create a small text file."""
        temp_path = self._entry(f"_{name}.draft")
        stream = self._files.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._entry(name)):
            raise OSError(f"Could not create {self.path}/{name}")


class ScratchFolder(Folder):
    """A uniquely named directory created by this run. Only scratch directories can be removed."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/{uuid.uuid4().hex}")
        self._files.mkdirs(self._location)

    def hand_over(self, name: str, destination: Folder) -> None:
        """Atomically move an entry to ``destination``, which must not exist."""
        if destination.exists() or not self._files.rename(
            self._entry(name), destination._location
        ):
            raise OSError(f"Could not create {destination.path}")

    def remove(self) -> None:
        self._files.delete(self._location, True)


def partition_dir_name(spark: SparkSession, column: str, value: object) -> str:
    """Return the directory name that Spark uses for a partition value."""
    catalog_utils = getattr(
        spark._jvm, "org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils"
    )
    return catalog_utils.getPartitionPathString(
        column, None if value is None else str(value)
    )


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes DataFrames as Parquet tables in the shared directory.

    The tables are deleted on exit. Unlike checkpoints, they support column pruning and give Spark
    accurate sizes. A checkpoint inherits its plan's size estimate, and these compound in a loop.
    """
    scratch_dir = ScratchFolder(spark, get_shared_dir(spark))
    counter = itertools.count()
    try:
        yield lambda df: materialize_as_table(df, f"{scratch_dir.path}/{next(counter)}")
    finally:
        scratch_dir.remove()
