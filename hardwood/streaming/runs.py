"""Output tables, checkpoints and triggers for streaming jobs."""

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    dense_rank,
    desc_nulls_last,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hardwood.operators.ranking import first_per_group
from hardwood.schemas import Schema
from hardwood.session import JOB_SETTINGS, default_settings, new_scratch_path
from hardwood.sources.partitioned import PartitionedFiles
from hardwood.sources.topics import EARLIEST, LATEST, Topic

_STREAM_SETTINGS = {
    **JOB_SETTINGS,
    # Shuffled messages are small relative to their parsing cost. This gives about 70,000 per task.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # State has a row for every game ever seen, so it is kept on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Partition a table by day if micro-batches only append to it, and by game if they also read it.
BY_DAY = ("day",)
BY_GAME = ("game_bucket",)
BY_GAME_AND_DAY = ("game_bucket", "day")

# Games are hashed into this many buckets, so a batch's file count does not grow with its games.
# Existing tables depend on this value: changing it would send lookups to the wrong partition.
GAME_BUCKETS = 64

_METADATA_SCHEMA = Schema.of(
    "batch_id bigint, withdrawn boolean, game_bucket bigint, day date"
)
_IDLE_AFTER = dt.timedelta(hours=1)


@dataclass(frozen=True)
class LiveTable:
    """A merge-on-read table that a stream updates by appending, so batches never disrupt readers.

    Reads return the row with the highest ``version`` per key, unless that row is a tombstone
    (``withdrawn``).
    """

    name: str
    schema: Schema
    key: Sequence[str]
    partition_by: Sequence[str] = BY_DAY
    version: Sequence[str] = ("batch_id",)

    def current(self, stored_df: DataFrame) -> DataFrame:
        order_by = [*map(desc_nulls_last, self.version), asc_nulls_first("withdrawn")]
        latest_df = first_per_group(stored_df, self.key, order_by)
        return latest_df.filter("withdrawn IS NOT TRUE").select(self.schema.names)

    def without_old_versions(self, stored_df: DataFrame) -> DataFrame:
        """Keep the latest two versions per key and partition; a retry needs the previous one."""
        window = Window.partitionBy(*self.key, *self.partition_by)
        version_rank = dense_rank().over(
            window.orderBy(*map(desc_nulls_last, self.version))
        )
        return (
            stored_df.withColumn("_age", version_rank)
            .filter("_age <= 2")
            .drop("_age")
            .distinct()
        )


def _game_bucket() -> Column:
    return pmod(xxhash64("game_id"), GAME_BUCKETS)


def get_game_partition_dirs(df: DataFrame) -> list[str]:
    """Return the partition directories for the games in ``df``. They may hold other games too."""
    buckets = df.select(_game_bucket()).distinct().collect()
    return [f"game_bucket={bucket}" for (bucket,) in buckets]


@dataclass(frozen=True)
class StreamRun:
    """Paths and trigger settings for streaming jobs. Reusing the paths resumes a stopped run.

    With an ``interval`` such as ``"5 seconds"``, jobs run until they are stopped. Without one
    they process the available data and then terminate.

    Tables detect a retried batch by its batch id, so new checkpoints also need a new output path.
    Every ``compact_every`` batches, a table's writer compacts its small files.
    """

    spark: SparkSession
    output: str
    checkpoints: str
    interval: str | None = None
    compact_every: int = 720

    def table(self, live_table: LiveTable) -> PartitionedFiles:
        metadata_schema = _METADATA_SCHEMA.only(
            "batch_id", "withdrawn", *live_table.partition_by
        )
        schema = Schema({**live_table.schema.types, **metadata_schema.types})
        path = f"{self.output}/{live_table.name}"
        table = PartitionedFiles(
            self.spark, path, schema, live_table.key, live_table.partition_by
        )
        if live_table.partition_by != BY_DAY and table.root.has("game_key=*"):
            raise ValueError(
                f"{path} has a folder for each game, a layout that is no longer read. "
                "Replay the topic with a new output and new checkpoints."
            )
        return table

    def read(self, live_table: LiveTable, game_id: str | None = None) -> DataFrame:
        """Return a table's current rows, optionally filtered to one game."""
        if game_id is None:
            return live_table.current(self.table(live_table).read())
        game_df = self.spark.range(1, numPartitions=1).select(
            lit(game_id).alias("game_id")
        )
        partition_dirs = (
            None
            if live_table.partition_by == BY_DAY
            else get_game_partition_dirs(game_df)
        )
        return live_table.current(
            self.table(live_table)
            .read(partition_dirs)
            .filter(col("game_id") == game_id)
        )

    def write(self, live_table: LiveTable, df: DataFrame, batch_id: int) -> None:
        """Upsert ``df`` by appending a new version of each key. The write is idempotent."""
        if "game_bucket" in live_table.partition_by:
            df = df.withColumn("game_bucket", _game_bucket())
        self.table(live_table).append(
            df.withColumn("batch_id", lit(batch_id).cast("bigint"))
        )
        if (batch_id + 1) % self.compact_every == 0:
            self.compact(live_table)

    def compact(
        self, live_table: LiveTable, idle_after: dt.timedelta = _IDLE_AFTER
    ) -> None:
        """Compact partitions that are idle or have too many files, dropping old versions.

        Unlike a batch write, this replaces files, so a reader that has listed them must restart.
        """
        table = self.table(live_table)
        partition_dirs = table.untidy(dt.datetime.now(dt.timezone.utc) - idle_after)
        table.compact(partition_dirs, live_table.without_old_versions)

    def subscribe(self, topic: Topic, start: str = EARLIEST) -> DataFrame:
        """Stream a topic from its earliest or latest offset. Restarts resume from the checkpoint."""
        if start not in (EARLIEST, LATEST):
            raise ValueError(
                f"Expected to start at {EARLIEST} or {LATEST}, got {start}"
            )
        return topic.subscribe(self.spark, start, self.checkpoints)

    def start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        """Start a streaming query with its own checkpoint location."""
        trigger_options = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        # The state partition count is fixed on the first run. Match it to the available cores
        # only in local mode, since a cluster may scale up later.
        sc = self.spark.sparkContext
        settings = dict(_STREAM_SETTINGS)
        if sc.master.startswith("local"):
            settings["spark.sql.shuffle.partitions"] = sc.defaultParallelism
        with default_settings(self.spark, settings):
            return writer.trigger(**trigger_options).start(
                checkpointLocation=f"{self.checkpoints}/{name}"
            )

    def for_each_batch(
        self,
        name: str,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Call ``process_batch`` on each batch's new or updated rows. Calls may be retried."""
        return self.start(
            name, stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
        )

    def upsert(self, live_table: LiveTable, stream_df: DataFrame) -> StreamingQuery:
        """Keep a table in sync with a streaming aggregate."""
        return self.for_each_batch(
            live_table.name, stream_df, partial(self.write, live_table)
        )


def create_scratch_run(spark: SparkSession) -> StreamRun:
    """Create a fresh run in the session's shared scratch directory that stops once caught up."""
    root = new_scratch_path(spark, "live")
    return StreamRun(spark, f"{root}/tables", f"{root}/checkpoints")


def await_queries(*queries: StreamingQuery) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()
