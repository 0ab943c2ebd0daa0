"""The landing zone: downloads and feed logs, read with their declared schemas."""

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hardwood import schemas
from hardwood.functions.dates import end_of_day
from hardwood.operators.skew import repartition_small_scan
from hardwood.sources.document_files import read_game_files, read_snapshot_files
from hardwood.sources.storage import Folder

TABLES = {
    "game_actions": schemas.FLAT_ACTIONS,
    "game_documents": schemas.GAME_DOCUMENTS,
    "schedule_documents": schemas.LEAGUE_DOCUMENTS,
    "game_log_documents": schemas.LEAGUE_DOCUMENTS,
    "player_documents": schemas.LEAGUE_DOCUMENTS,
    "team_documents": schemas.LEAGUE_DOCUMENTS,
    "matchup_documents": schemas.MATCHUP_DOCUMENTS,
    "live_messages": schemas.MESSAGES,
    "narrations": schemas.NARRATIONS,
}

# Tables that may land as individual JSON files instead, mapped to (subdirectory, reader).
_FILE_LAYOUTS = {
    "game_documents": ("pbp", read_game_files),
    "schedule_documents": ("schedules", read_snapshot_files),
    "game_log_documents": ("game_logs", read_snapshot_files),
    "player_documents": ("players", read_snapshot_files),
    "team_documents": ("teams", read_snapshot_files),
}


@dataclass(frozen=True)
class Landing:
    """A landing zone that stores each of :data:`TABLES` as a ``<name>.parquet`` file or directory.

    If a document table is missing, reads fall back to a subdirectory of individual JSON files.
    """

    spark: SparkSession
    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        if table in _FILE_LAYOUTS:
            root, (subfolder, read_files) = (
                Folder(self.spark, self.root),
                _FILE_LAYOUTS[table],
            )
            if root.has(subfolder) and not root.has(f"{table}.parquet"):
                return read_files(self.spark, f"{root.path}/{subfolder}")
        return self.spark.read.schema(TABLES[table].ddl).parquet(self.path(table))

    def actions(self) -> DataFrame:
        """Read the flat, typed plays loaded so far, which may contain duplicates and gaps."""
        return self.read("game_actions")

    def documents(
        self,
        table: str,
        seasons: Sequence[str] | None = None,
        as_of: dt.date | None = None,
    ) -> DataFrame:
        """Read a table of downloaded documents, repartitioned for parsing if needed.

        ``seasons`` filters by season, and ``as_of`` keeps only documents ingested by the end of
        that UTC day.
        """
        documents = self.read(table)
        if seasons is not None:
            documents = documents.filter(col("season").isin(list(seasons)))
        if as_of is not None:
            documents = documents.filter(col("ingested_at") < end_of_day(as_of))
        return repartition_small_scan(documents)
