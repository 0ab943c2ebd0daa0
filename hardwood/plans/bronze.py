"""Bronze layer: archive raw downloads and quarantine invalid ones."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit

from hardwood.functions.dates import date_parts, utc_date
from hardwood.operators.audits import failed_downloads
from hardwood.operators.documents import PLAY_BY_PLAY, RESULT_SET
from hardwood.operators.ranking import first_per_group
from hardwood.operators.reshape import union_batches
from hardwood.sources.lake import Lake
from hardwood.sources.landing import Landing
from hardwood.sources.table import Table

AUDITED_SOURCES = {
    "game_documents": PLAY_BY_PLAY,
    "game_log_documents": RESULT_SET,
    "player_documents": RESULT_SET,
    "team_documents": RESULT_SET,
}


def _archive_latest_per_day(archive: Table, documents: DataFrame) -> None:
    # Deduplicate against archived rows so a late-arriving download cannot overwrite a newer one.
    if archive.exists():
        documents = documents.unionByName(
            archive.matching(documents.select(archive.key))
        )
    archive.replace(first_per_group(documents, archive.key, [desc("ingested_at")]))


def archive_games(lake: Lake, documents: DataFrame) -> None:
    """Archive all game documents, valid or not, by UTC ingestion date.

    A later download overwrites one from the same day; a download on another day adds a version.
    """
    dated_documents = documents.withColumns(date_parts(utc_date("ingested_at")))
    _archive_latest_per_day(lake.game_archive, dated_documents)


def archive_snapshots(lake: Lake, **documents_by_entity: DataFrame) -> None:
    """Archive ``players=`` and ``teams=`` documents, one per league, season and UTC day."""
    entity_batches = [
        documents.withColumn("entity", lit(entity))
        for entity, documents in documents_by_entity.items()
    ]
    dated_documents = union_batches(*entity_batches).withColumn(
        "ingested_date", utc_date("ingested_at")
    )
    _archive_latest_per_day(lake.snapshot_archive, dated_documents)


def quarantine_downloads(landing: Landing, lake: Lake) -> None:
    """Write each invalid download and its failure reason to the quarantine table."""
    sources = {
        name: (landing.documents(name), doc_type)
        for name, doc_type in AUDITED_SOURCES.items()
    }
    lake.failed_downloads.replace(failed_downloads(sources))
