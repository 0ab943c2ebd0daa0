"""Lake table definitions: paths, schemas, partitioning and upsert keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hardwood import schemas
from hardwood.schemas import Schema
from hardwood.session import new_scratch_path
from hardwood.sources.partitioned import PartitionedFiles
from hardwood.sources.table import Table

# Origin of a game's rows. The ``source`` column is only stored for rows from the live feed.
BATCH, LIVE = "batch", "live"

_DAY_PARTITION_COLUMNS = ("year", "month", "day")


class Lake:
    """The bronze, silver, gold and quarantine tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _table(self, name: str, schema: Schema, **options) -> Table:
        return Table(self.spark, f"{self.root}/{name}", schema, **options)

    @property
    def game_archive(self) -> Table:
        """Raw game documents: the latest download per game and UTC day."""
        schema = schemas.GAME_DOCUMENTS.plus("year int, month int, day int")
        return self._table(
            "bronze/games",
            schema,
            key=("game_id", *_DAY_PARTITION_COLUMNS),
            partition_by=_DAY_PARTITION_COLUMNS,
        )

    @property
    def snapshot_archive(self) -> Table:
        """Raw player and team documents: the latest download per league, season and UTC day."""
        return self._table(
            "bronze/snapshots",
            schemas.LEAGUE_DOCUMENTS.plus("entity string, ingested_date date"),
            key=("league_id", "season", "entity", "ingested_date"),
            partition_by=("entity", "ingested_date"),
        )

    @property
    def actions(self) -> Table:
        """Typed actions, partitioned by local event date."""
        return self._table(
            "silver/actions",
            schemas.STORED_ACTIONS,
            key=("game_id",),
            partition_by=_DAY_PARTITION_COLUMNS,
            lasting=("source",),
        )

    @property
    def players(self) -> Table:
        return self._by_season("silver/players", schemas.PLAYERS)

    @property
    def teams(self) -> Table:
        return self._by_season("silver/teams", schemas.TEAMS)

    @property
    def schedule_history(self) -> Table:
        return self._by_season("silver/schedule_history", schemas.SCHEDULE_HISTORY)

    @property
    def applied_documents(self) -> PartitionedFiles:
        """Log of the downloads already applied by the streaming load."""
        return PartitionedFiles(
            self.spark,
            f"{self.root}/silver/applied_documents",
            Schema.of("game_id string, loaded_at timestamp, season string"),
            key=("game_id",),
            partition_by=("season",),
        )

    @property
    def feed_days(self) -> Table:
        """Index of the message archive dates that contain plays for each live game."""
        schema = Schema.of("game_id string, day date")
        return self._table(
            "silver/feed_days", schema, key=("day",), partition_by=("day",)
        )

    @property
    def box_scores(self) -> Table:
        """Player box scores. Columns added by a load are merged into the schema."""
        return self._table(
            "gold/box_scores",
            schemas.BOX_SCORES,
            key=("game_id",),
            partition_by=("season", "game_date"),
            merge_schema=True,
        )

    @property
    def rejected_actions(self) -> Table:
        """Actions that failed validation, keyed by game and download."""
        return self._table(
            "quarantine/actions",
            schemas.STORED_ACTIONS.plus("reason string"),
            key=("game_id", "loaded_at", "season"),
            partition_by=("season",),
            lasting=("source",),
        )

    @property
    def rejected_players(self) -> Table:
        return self._rejects_by_day("quarantine/players", schemas.PLAYERS)

    @property
    def rejected_teams(self) -> Table:
        return self._rejects_by_day("quarantine/teams", schemas.TEAMS)

    @property
    def failed_downloads(self) -> Table:
        """Invalid downloads, with their raw content and failure reason."""
        schema = Schema.of(
            """source string, subject string, ingested_at timestamp, reason string,
            recovered_at timestamp, raw_content string"""
        )
        key = ("source", "subject", "ingested_at")
        return self._table(
            "quarantine/downloads", schema, key=key, partition_by=("source",)
        )

    def _by_season(self, name: str, schema: Schema) -> Table:
        return self._table(name, schema, key=("season",), partition_by=("season",))

    def _rejects_by_day(self, name: str, schema: Schema) -> Table:
        load_key = ("season", "ingested_date")
        return self._table(
            name, schema.plus("reason string"), key=load_key, partition_by=load_key
        )


def with_source(df: DataFrame) -> DataFrame:
    """Default a missing or null ``source`` to ``BATCH`` in stored actions or box scores."""
    if "source" in df.columns:
        return df.fillna({"source": BATCH})
    return df.withColumn("source", lit(BATCH))


def filter_games_by_source(source: str, table: Table, games: DataFrame) -> DataFrame:
    """Return the IDs of ``games`` that have rows from ``source``, reading only their partitions."""
    existing = with_source(table.matching(games.select("game_id")))
    return existing.filter(col("source") == source).select("game_id").distinct()


def create_scratch_lake(spark: SparkSession) -> Lake:
    """Create an empty lake in the session's shared directory."""
    return Lake(spark, new_scratch_path(spark, "lake"))
