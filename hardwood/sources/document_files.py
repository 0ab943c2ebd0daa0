"""Readers for downloads landed as individual JSON files, with metadata encoded in their paths.

Each file is read in full, unmodified and without validation. Files that are missing, unreadable
or do not match the expected path pattern are skipped. ``ingested_at`` is midnight UTC on the date
in the path.
"""

import logging
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, desc, lit, regexp_extract, translate

from hardwood.operators.ranking import first_per_group
from hardwood.operators.reshape import create_empty_df, union_batches
from hardwood.operators.skew import lookup_join
from hardwood.schemas import GAME_DOCUMENTS, Schema
from hardwood.session import materialize
from hardwood.sources.storage import Folder

UNKNOWN = "N/A"

# In both patterns, group 1 is the ingestion date and group 2 is the game ID or season.
_GAME_PATH_PATTERN = r"/(\d{4}/\d\d/\d\d)/([^/]+)_raw\.json\z"
_SNAPSHOT_PATH_PATTERN = r"/ingested_at=(\d{4}-\d\d-\d\d)/([^/]+)\.json\z"

_log = logging.getLogger(__name__)


def _open_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True,
        pathGlobFilter="*.json",
        ignoreMissingFiles=True,
        ignoreCorruptFiles=True,
    )
    return reader.load([re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths])


def _read_files(spark: SparkSession, folder: str, path_pattern: str) -> DataFrame:
    """Return one row per file. Files are only opened if ``raw_content`` is selected."""
    if Folder(spark, folder).has("*"):
        files = _open_files(spark, [folder])
    else:
        files = create_empty_df(spark, Schema.of("path string, content binary"))
    ingested_date = translate(regexp_extract("path", path_pattern, 1), "/", "-")
    return files.select(
        "path",
        regexp_extract("path", path_pattern, 2).alias("name"),
        col("content").cast("string").alias("raw_content"),
        concat(ingested_date, lit(" 00:00:00Z"))
        .try_cast("timestamp")
        .alias("ingested_at"),
    ).filter("name != '' AND ingested_at IS NOT NULL")


def read_game_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``YYYY/MM/DD/<game_id>_raw.json`` files as game documents with an unknown season."""
    return _read_files(spark, folder, _GAME_PATH_PATTERN).selectExpr(
        "name AS game_id", f"'{UNKNOWN}' AS season", "raw_content", "ingested_at"
    )


def read_snapshot_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``ingested_at=YYYY-MM-DD/<season>.json`` files as documents for a single league."""
    return _read_files(spark, folder, _SNAPSHOT_PATH_PATTERN).selectExpr(
        f"'{UNKNOWN}' AS league_id", "name AS season", "raw_content", "ingested_at"
    )


def scan_game_documents(worklist: DataFrame, folder: str) -> DataFrame:
    """Read the latest file for each ``game_id`` in ``worklist`` and attach its ``season``.

    Files are selected by path, so only those needed are opened. Games without a file are skipped.
    If a file is unreadable, log a warning and fall back to the game's next most recent file.
    """
    spark = worklist.sparkSession
    listing = _read_files(spark, folder, _GAME_PATH_PATTERN)
    listing = listing.selectExpr("path", "name AS game_id", "ingested_at")
    candidates = lookup_join(listing, worklist.select("game_id", "season"), ["game_id"])
    batches = [create_empty_df(spark, GAME_DOCUMENTS)]
    while True:
        latest = materialize(
            first_per_group(candidates, ["game_id"], [desc("ingested_at")])
        )
        # Safe to collect: the driver already holds these paths from listing the directory.
        paths = [path for (path,) in latest.select("path").collect()]
        if not paths:
            return union_batches(*batches)
        contents = _open_files(spark, paths).selectExpr(
            "path", "string(content) AS raw_content"
        )
        files = latest.join(materialize(contents), "path", "left")
        batches.append(
            files.filter("raw_content IS NOT NULL").select(GAME_DOCUMENTS.names)
        )
        unreadable = files.filter("raw_content IS NULL")
        skipped_paths = [path for (path,) in unreadable.select("path").collect()]
        if not skipped_paths:
            return union_batches(*batches)
        for path in skipped_paths:
            _log.warning("Skipped %s, which cannot be read", path)
        failures = unreadable.selectExpr("game_id", "ingested_at AS failed_at")
        fallbacks = lookup_join(candidates, failures, ["game_id"]).filter(
            "ingested_at < failed_at"
        )
        candidates = fallbacks.drop("failed_at")
