"""Partitioned Parquet datasets with partition-level reads and rewrites."""

import datetime as dt
import json
import logging
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, lit, split, when

from hardwood.operators.reshape import conform_schema, create_empty_df
from hardwood.schemas import Schema
from hardwood.session import JOB_SETTINGS, default_settings, materialize_as_table
from hardwood.sources.storage import Folder, ScratchFolder

PLACEHOLDER = "_placeholder"

# Spark writes empty strings and nulls to the same partition, so empty strings use a sentinel.
EMPTY_TEXT_FOLDER = "__EMPTY__"

# Compaction threshold: the number of files a partition may have beyond what its size requires.
MAX_SPARE_FILES = 64
_FULL_FILE_BYTES = 8 * 2**20

_log = logging.getLogger(__name__)


def _is_pending_publish(staging_dir: Folder) -> bool:
    return staging_dir.has("_ready") and not staging_dir.has("_published")


class PartitionedFiles:
    """A single-writer Parquet dataset, partitioned by ``partition_by`` and sorted by ``key``.

    Appends are safe for concurrent readers. A rewrite fully stages its partitions before
    publishing them, so the next write can complete an interrupted one without data loss.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        key: Sequence[str],
        partition_by: Sequence[str],
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = list(key)
        self.partition_by = list(partition_by)
        self.root = Folder(spark, self.path)
        self._declared = schema

    def exists(self) -> bool:
        """Return whether any rows have ever been written."""
        return self.root.has(f"{self.partition_by[0]}=*")

    def schema(self) -> Schema:
        return self._declared

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the dataset. Filters on the partition columns use partition pruning.

        Pass ``partitions`` such as ``day=2026-03-08`` to list and read only those directories.
        """
        if partitions is None:
            paths = [self.path] if self.exists() else []
        else:
            paths = [
                f"{self.path}/{name}" for name in partitions if self.root.contains(name)
            ]
        schema = self.schema()
        if not paths:
            return create_empty_df(self.spark, schema)
        parallelism = self.spark.sparkContext.defaultParallelism
        listing_settings = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism
        }
        with default_settings(self.spark, listing_settings):
            reader = self.spark.read.schema(schema.plus(f"{PLACEHOLDER} boolean").ddl)
            df = reader.option("basePath", self.path).parquet(*paths)
        df = df.filter(f"{PLACEHOLDER} IS NULL")
        return conform_schema(self._rename_folders(df, EMPTY_TEXT_FOLDER, ""), schema)

    def append(self, rows: DataFrame) -> None:
        """Append rows without checking for existing keys."""
        self.recover()
        self._write(conform_schema(rows, self.schema()), "append")

    def crowded(self, partitions: Iterable[str]) -> list[str]:
        """Return the given partitions that have too many small files."""
        usage = {
            name: self.root.usage(name)
            for name in partitions
            if self.root.contains(name)
        }
        excess = {
            name: count - size // _FULL_FILE_BYTES
            for name, (count, size) in usage.items()
        }
        return [name for name, count in excess.items() if count > MAX_SPARE_FILES]

    def untidy(self, idle_since: dt.datetime) -> list[str]:
        """Return the partitions that need compaction.

        A partition qualifies if it has too many small files, or if it has files to merge and has
        not been modified after ``idle_since``.
        """
        if not self.exists():
            return []
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        depth = len(self.partition_by)
        partition_dir = array_join(F.slice(split("path", "/"), -depth - 1, depth), "/")
        excess = F.count("*") - F.sum("length") / _FULL_FILE_BYTES
        is_idle = F.max("modificationTime") <= lit(idle_since)
        needs_compaction = (excess > when(is_idle, 1).otherwise(MAX_SPARE_FILES)).alias(
            "due"
        )
        partitions = (
            reader.load(self.path)
            .groupBy(partition_dir)
            .agg(needs_compaction)
            .filter("due")
        )
        return [name for name, _ in partitions.collect()]

    def compact(
        self, partitions: Sequence[str], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Compact the given partitions, keeping only the rows returned by ``transform``."""

        def stage_rows(staging_dir: Folder) -> bool:
            materialize_as_table(
                transform(self.read(partitions)), f"{staging_dir.path}/kept"
            )
            return True

        self.recover()
        if partitions:
            self._rewrite(stage_rows, self.schema())

    def recover(self) -> None:
        """Publish any rewrite that was fully staged before its writer was interrupted."""
        if not self.root.has("_staged/*/_ready"):
            return
        staging_root = self.root.subfolder("_staged")
        for staging_dir in map(staging_root.subfolder, staging_root.names()):
            if _is_pending_publish(staging_dir):
                _log.warning("Finishing the write that stopped at %s", staging_dir.path)
                self._publish(staging_dir)

    def _rewrite(self, stage_rows: Callable[[Folder], bool], schema: Schema) -> None:
        staging_dir = ScratchFolder(self.spark, f"{self.path}/_staged")
        try:
            if stage_rows(staging_dir):
                staging_dir.create_text("_ready", json.dumps(schema.types))
                self._publish(staging_dir)
        finally:
            if not _is_pending_publish(staging_dir):
                staging_dir.remove()

    def _publish(self, staging_dir: Folder) -> None:
        schema = Schema(json.loads(staging_dir.read_text("_ready")))
        reader = self.spark.read.schema(schema.plus(f"{PLACEHOLDER} boolean").ddl)
        paths = (
            f"{staging_dir.path}/{name}"
            for name in staging_dir.names("{incoming,kept}")
        )
        self._write(reader.parquet(*paths), "overwrite")
        self._record(schema)
        staging_dir.create_text("_published")

    def _write(self, rows: DataFrame, mode: str) -> None:
        # Rebalancing writes one file for a small partition and splits a large one across tasks.
        sorted_df = (
            self._rename_folders(rows, "", EMPTY_TEXT_FOLDER)
            .hint("rebalance", *self.partition_by)
            .sortWithinPartitions(*self.partition_by, *self.key)
        )
        with default_settings(rows.sparkSession, JOB_SETTINGS):
            writer = sorted_df.write.mode(mode).option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.partitionBy(*self.partition_by).parquet(self.path)
        _log.info("Wrote %s (%s)", self.path, mode)

    def _record(self, schema: Schema) -> None:
        """Hook to persist the schema after a write. A no-op here, since the schema is fixed."""

    def _rename_folders(self, rows: DataFrame, old: str, new: str) -> DataFrame:
        return rows.replace(old, new, subset=self.partition_by)
