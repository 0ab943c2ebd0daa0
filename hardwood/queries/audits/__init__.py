"""Data quality checks on the downloads and the tables derived from them."""

from pyspark.sql import DataFrame, SparkSession

from hardwood.operators import audits
from hardwood.operators.actions import get_latest_actions
from hardwood.plans import bronze
from hardwood.plans.schema_check import check_layers
from hardwood.queries import PAST_SEASONS, TODAY
from hardwood.queries.lake import game_catalog, game_results
from hardwood.schemas import STORED_ACTIONS
from hardwood.sources.lake import create_scratch_lake
from hardwood.sources.landing import Landing


def schema_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each layer's schema violations before invalid rows are quarantined."""
    return check_layers(Landing(spark, data_dir), PAST_SEASONS, TODAY)


def failed_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantined downloads with their failure reason and recovery time."""
    lake = create_scratch_lake(spark)
    bronze.quarantine_downloads(Landing(spark, data_dir), lake)
    return lake.failed_downloads.read().drop("raw_content")


def action_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift: list raw action keys per season and whether silver declares them."""
    return audits.profile_action_fields(
        Landing(spark, data_dir).documents("game_documents")
    )


def document_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff successive downloads of each game to show how long reloading remains worthwhile."""
    return audits.diff_document_revisions(
        Landing(spark, data_dir).documents("game_documents")
    )


def season_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each stored game's season from its date and flag mismatched season labels."""
    return audits.audit_season_labels(Landing(spark, data_dir).actions())


def missing_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find played games with no stored actions, and whether each needs a download or only a load."""
    landing = Landing(spark, data_dir)
    catalog = game_catalog(spark, data_dir)
    return audits.find_missing_games(
        catalog, landing.actions(), landing.documents("game_documents")
    )


def score_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile points from the stored actions against the final scores in the game logs."""
    actions = Landing(spark, data_dir).actions()
    return audits.reconcile_scores(actions, game_results(spark, data_dir))
