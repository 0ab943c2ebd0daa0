"""Kafka and file-based message topics. Both use the :data:`hardwood.schemas.MESSAGES` schema."""

import hashlib
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hardwood.operators.skew import repartition_small_scan
from hardwood.schemas import MESSAGES, Schema
from hardwood.sources.storage import Folder, ScratchFolder

EARLIEST, LATEST = "earliest", "latest"

_KAFKA_SCHEME = "kafka://"
_MAX_KAFKA_PARTITIONS = 256
_OFFSETS_PER_MILLISECOND = 2**15
# 2020-01-01 UTC. With this epoch, the arrival sequence number fits in a bigint until 2054.
_KAFKA_EPOCH_MILLIS = 1_577_836_800_000


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: Schema,
    files_per_batch: int | None = None,
    nested: bool = False,
) -> DataFrame:
    """Stream rows from a Parquet file, or from files arriving in a directory, oldest file first.

    With ``nested``, subdirectories are searched recursively and partition discovery is disabled.
    """
    static_df = spark.read.schema(schema.ddl).parquet(path, recursiveFileLookup=nested)
    return repartition_small_scan(
        _watch_files(spark, path, schema, files_per_batch, nested), sized_like=static_df
    )


def _watch_files(
    spark: SparkSession,
    path: str,
    schema: Schema,
    files_per_batch: int | None,
    nested: bool,
) -> DataFrame:
    if Folder(spark, path).is_file():
        # The file source requires a directory or a glob, so turn a single file's path into a glob.
        parent, separator, name = path.rpartition("/")
        path = f"{parent}{separator}{{{name}}}"
    reader = spark.readStream.schema(schema.ddl).option("recursiveFileLookup", nested)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files. Each micro-batch reads at most ``batch_size`` files."""

    path: str
    batch_size: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Stream from the earliest message. The topic need not exist yet.

        A row group is not splittable and may take minutes to parse, so each micro-batch is
        rebalanced by size: many short tasks for a backlog, one task for a few messages. Rows are
        partitioned by ``seq`` because round-robin makes each task sort its entire input first.
        """
        Folder(spark, self.path).create()
        messages = _watch_files(
            spark, self.path, MESSAGES, self.batch_size, nested=True
        )
        return messages.hint("rebalance", "seq")

    def subscribe(
        self, spark: SparkSession, start: str, checkpoint_path: str
    ) -> DataFrame:
        """Stream from the initial position saved in ``checkpoint_path``, or else from ``start``."""
        messages = self.read(spark)
        checkpoint_dir = Folder(spark, checkpoint_path)
        marker = f"backlog-{path_to_identifier(self.path)}"
        if not checkpoint_dir.contains(marker):
            last_seq = (
                self.stored(spark).agg(F.max("seq")).first()[0]
                if start == LATEST
                else None
            )
            checkpoint_dir.create_text(
                marker, "" if last_seq is None else str(last_seq)
            )
        last_seq = checkpoint_dir.read_text(marker)
        return messages.filter(col("seq") > int(last_seq)) if last_seq else messages

    def stored(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far as a batch DataFrame."""
        Folder(spark, self.path).create()
        return spark.read.schema(MESSAGES.ddl).parquet(
            self.path, recursiveFileLookup=True
        )

    def publish(self, messages: DataFrame, batch_name: str) -> None:
        """Atomically publish a batch of messages. A no-op if ``batch_name`` already exists."""
        topic_dir = Folder(messages.sparkSession, self.path)
        if topic_dir.contains(batch_name):
            return
        staging_dir = ScratchFolder(messages.sparkSession, f"{topic_dir.path}/_drafts")
        try:
            messages.select(MESSAGES.names).write.parquet(
                f"{staging_dir.path}/messages"
            )
            # Publish a single part file without its directory, which saves every reader a listing.
            part_files = staging_dir.names("messages/part-*")
            staged_path = (
                f"messages/{part_files[0]}" if len(part_files) == 1 else "messages"
            )
            staging_dir.hand_over(staged_path, topic_dir.subfolder(batch_name))
        finally:
            staging_dir.remove()


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Spark's Kafka connector must be on the classpath.

    Each micro-batch reads at most ``batch_size`` messages, and ``options`` are passed to the
    connector. The topic must use broker timestamps (``LogAppendTime``) and at most 256 partitions.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)
    batch_size: int | None = None

    def read(self, spark: SparkSession, start: str = EARLIEST) -> DataFrame:
        reader = spark.readStream.format("kafka").options(**self.reading_options(start))
        return from_kafka_records(reader.load())

    def subscribe(
        self, spark: SparkSession, start: str, checkpoint_path: str
    ) -> DataFrame:
        """Stream from ``start``. The connector checkpoints its own initial offsets."""
        return self.read(spark, start)

    def reading_options(self, start: str) -> dict[str, str]:
        rate_limit = (
            {"maxOffsetsPerTrigger": str(self.batch_size)} if self.batch_size else {}
        )
        return {
            "subscribe": self.name,
            "startingOffsets": start,
            **rate_limit,
            **self._connection(),
        }

    def publish(self, messages: DataFrame, batch_name: str) -> None:
        """Publish messages with at-least-once delivery, the Kafka sink's strongest guarantee."""
        writer = to_kafka_records(messages).write.format("kafka")
        writer.options(topic=self.name, **self._connection()).save()

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


Topic = FolderTopic | KafkaTopic


def path_to_identifier(path: str) -> str:
    """Return a short hash of ``path`` for use in file names."""
    return hashlib.sha256(path.rstrip("/").encode()).hexdigest()[:12]


def open_topic(location: str) -> Topic:
    """Return a Kafka topic for ``kafka://host:port/name``, or a file-based topic for a path."""
    if not location.startswith(_KAFKA_SCHEME):
        return FolderTopic(location)
    servers, _, name = location.removeprefix(_KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"Expected {_KAFKA_SCHEME}host:port/topic, got {location}")
    return KafkaTopic(servers, name)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. ``seq`` is unique per topic and ordered by arrival time.

    Offsets are not comparable across partitions, so they only refine the timestamp. Order within a
    partition is preserved; across partitions, each 32,768 of offset difference shifts it by 1 ms.
    """
    time_expr = (
        f"(unix_millis(timestamp) - {_KAFKA_EPOCH_MILLIS}) * {_OFFSETS_PER_MILLISECOND}"
    )
    error_expr = (
        f"raise_error('The topic has more than {_MAX_KAFKA_PARTITIONS} partitions.')"
    )
    partition_expr = f"if(partition < {_MAX_KAFKA_PARTITIONS}, partition, {error_expr})"
    return records.selectExpr(
        f"({time_expr} + offset) * {_MAX_KAFKA_PARTITIONS} + {partition_expr} AS seq",
        "string(key) AS message_key",
        "string(value) AS payload",
        "timestamp AS arrived_at",
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    return messages.selectExpr("message_key AS key", "payload AS value")
