"""Table reads and writes scoped to the games in a single micro-batch."""

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros

from hardwood.functions.dates import MICROS_PER_SECOND, utc_date
from hardwood.operators.key_set import KeySet
from hardwood.operators.reshape import create_empty_df
from hardwood.streaming.runs import LiveTable, StreamRun, get_game_partition_dirs


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch of a stream. ``rows`` must have ``game_id`` and should be cheap to re-read."""

    run: StreamRun
    number: int
    rows: DataFrame

    @cached_property
    def _games(self) -> KeySet:
        return KeySet(self.rows.select("game_id"))

    @cached_property
    def _folders(self) -> list[str]:
        return get_game_partition_dirs(self.rows)

    @cached_property
    def first_arrival(self) -> int:
        """The earliest ``arrived_at``, in microseconds since the Unix epoch."""
        return self.rows.agg(F.min(unix_micros("arrived_at"))).first()[0] or 0

    def stored(
        self, live_table: LiveTable, since_micros: int | None = None, own: bool = False
    ) -> DataFrame:
        """Read the current rows written by earlier batches for this batch's games.

        If ``since_micros`` is given, only rows that arrived at or after that time are returned.

        This batch's own writes are excluded by default, so a retry produces the same result. Set
        ``own`` to include them, which lets a retry skip expensive work that is already done.
        """
        table = self.run.table(live_table)
        if not table.root.exists():
            return create_empty_df(self.run.spark, live_table.schema)
        table.recover()
        partition_dirs = self._folders
        if "day" in live_table.partition_by:
            start_time = (
                dt.datetime.min
                if since_micros is None
                else _micros_to_datetime(since_micros)
            )
            partition_dirs = [
                f"{bucket_dir}/{day_dir}"
                for bucket_dir in partition_dirs
                for day_dir in table.root.names(f"{bucket_dir}/day=*")
                if day_dir >= f"day={start_time.date()}"
            ]
        table.compact(table.crowded(partition_dirs), live_table.without_old_versions)
        versions = self._games.select(table.read(partition_dirs))
        current_df = live_table.current(
            versions.filter(col("batch_id") < self.number + own)
        )
        return (
            current_df
            if since_micros is None
            else current_df.filter(f"arrived_at >= timestamp_micros({since_micros})")
        )

    def append(self, live_table: LiveTable, df: DataFrame) -> None:
        """Append each row of ``df`` as the current version of its key."""
        self.run.write(live_table, df, self.number)

    def update(self, live_table: LiveTable, df: DataFrame) -> None:
        """Replace the rows for this batch's games with ``df`` by appending only the changes."""
        columns = live_table.schema.names
        if self.run.table(live_table).root.exists():
            signed_df = df.select(*columns, lit(1).alias("sign")).union(
                self.stored(live_table).select(*columns, lit(-1))
            )
            changes = (
                signed_df.groupBy(columns)
                .agg(F.sum("sign").alias("sign"))
                .filter("sign != 0")
            )
            df = changes.withColumn("withdrawn", col("sign") < 0)
        self.append(live_table, df)

    def log(self, live_table: LiveTable, lookback_seconds: int) -> DataFrame:
        """Append the batch to a log table and return it with recent log rows for the same games.

        The lookback starts ``lookback_seconds`` before the batch's earliest arrival.
        """
        is_first_write = not self.run.table(live_table).root.exists()
        # A write may trigger compaction, so list the log's files only after writing.
        self.append(live_table, self.rows.withColumn("day", utc_date("arrived_at")))
        if is_first_write:
            return self.rows
        since_micros = self.first_arrival - lookback_seconds * MICROS_PER_SECOND
        return self.rows.unionByName(self.stored(live_table, since_micros))


def _micros_to_datetime(micros: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros)
