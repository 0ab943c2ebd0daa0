"""Data quality audits for raw documents and the tables built from them."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    expr,
    from_json,
    isnull,
    lit,
    sha2,
    struct,
    when,
)

from hardwood.functions.dates import (
    GAME_SEASON_START_MONTH,
    ROSTER_SEASON_START_MONTH,
    season_label,
    utc_date,
)
from hardwood.functions.json_text import is_well_formed, prefix_strings
from hardwood.functions.plays import points
from hardwood.functions.text import strip
from hardwood.operators.actions import deduplicate_actions, build_silver_actions
from hardwood.operators.box_scores import get_game_metadata
from hardwood.operators.documents import (
    PLAY_BY_PLAY,
    DocumentKind,
    parse_valid_documents,
    with_records,
    deduplicate_documents,
)
from hardwood.operators.games import unpivot_results_by_team
from hardwood.operators.reshape import union_batches
from hardwood.operators.sequences import Sequences, previous_non_null
from hardwood.operators.skew import lookup_join
from hardwood.schemas import ACTIONS, FLAT_ACTIONS
from hardwood.session import materialize

# A reloaded action counts as changed if any of these fields differs.
REVISED_FIELDS = ("personid", "teamid", "actiontype", "shotresult", "period", "clock")


def failed_downloads(
    sources: Mapping[str, tuple[DataFrame, DocumentKind]],
) -> DataFrame:
    """Return invalid downloads from the named sources, with their raw content and ``reason``.

    ``recovered_at`` is the time of the next valid download with the same subject key, if any.
    """
    reason = (
        when(expr("coalesce(raw_content, '') = ''"), "blank")
        .when(is_well_formed("raw_content"), "no_records")
        .otherwise("malformed")
    )
    failure = when(isnull("records"), struct(reason.alias("reason"), "raw_content"))
    outcomes = [
        with_records(documents, kind).select(
            lit(source).alias("source"),
            concat_ws("/", *kind.subject).alias("subject"),
            "ingested_at",
            failure.alias("failure"),
        )
        for source, (documents, kind) in sources.items()
    ]
    downloads = materialize(union_batches(*outcomes).distinct())
    newest_first = Sequences.measure(
        downloads, ["source", "subject"], [desc("ingested_at")]
    )
    succeeded_at = expr("if(failure IS NULL, ingested_at, NULL)")
    return (
        newest_first.scan(downloads, recovered_at=previous_non_null(succeeded_at))
        .filter("failure IS NOT NULL")
        .select("source", "subject", "ingested_at", "recovered_at", "failure.*")
    )


def build_document_inventory(documents: DataFrame) -> DataFrame:
    """List the ingestion date, checksum and action count of each game document, valid or not."""
    return with_records(documents, PLAY_BY_PLAY).select(
        "game_id",
        "season",
        utc_date("ingested_at").alias("ingested_date"),
        sha2("raw_content", 256).alias("content_sha256"),
        expr("bigint(coalesce(array_size(records), 0)) AS actions"),
    )


def profile_action_fields(documents: DataFrame) -> DataFrame:
    """Profile raw action keys per season, counting occurrences, nulls and string values.

    Keys are compared exactly, including case. ``declared`` flags those in the silver schema.
    """
    # No JSON number, boolean, array or object starts with this letter, so it identifies strings.
    string_prefix = "s"
    last_entry_per_key = """if(
        size(array_distinct(map_keys(action))) = size(action),
        map_entries(action),
        filter(map_entries(action), (entry, index) ->
            NOT array_contains(slice(map_keys(action), index + 2, size(action)), entry.key)))"""
    document_stats = (
        deduplicate_documents(
            parse_valid_documents(documents, PLAY_BY_PLAY), PLAY_BY_PLAY
        )
        .selectExpr("game_id", "ingested_at", "season", "explode(records) AS action")
        .withColumn(
            "action",
            from_json(prefix_strings("action", string_prefix), "map<string,string>"),
        )
        .selectExpr("* EXCEPT (action)", f"inline({last_entry_per_key})")
        .groupBy("game_id", "ingested_at", "season", "key")
        .agg(
            expr("count(*) AS actions"),
            expr("count_if(value IS NULL) AS null_values"),
            expr(f"count_if(startswith(value, '{string_prefix}')) AS text_values"),
        )
    )
    return (
        document_stats.groupBy("season", expr("substring(key, 2) AS field"))
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("actions", "null_values", "text_values")
            ),
            count("*").alias("documents"),
            F.min("ingested_at").alias("first_seen"),
        )
        .withColumn("declared", expr(f"lower(field) IN {tuple(FLAT_ACTIONS.names)}"))
    )


def diff_document_revisions(documents: DataFrame) -> DataFrame:
    """Count actions added, removed and changed between a game's consecutive valid documents."""
    is_valid = " AND ".join(f"{name} IS NOT NULL" for name in ACTIONS.required)
    content = f"to_json(struct(actionnumber, {', '.join(REVISED_FIELDS)}))"
    valid_documents = deduplicate_documents(
        parse_valid_documents(documents, PLAY_BY_PLAY), PLAY_BY_PLAY
    )
    # collect_list is safe here: each list covers one document, which already fit in a single row.
    versions = materialize(
        build_silver_actions(valid_documents)
        .groupBy(
            "game_id",
            "loaded_at",
            expr(f"if({is_valid}, actionnumber, NULL) AS number"),
        )
        .agg(expr(f"max_by(if({is_valid}, {content}, NULL), action_pos) AS content"))
        .groupBy("game_id", "loaded_at")
        .agg(
            collect_list("number").alias("numbers"),
            collect_list("content").alias("contents"),
        )
    )
    games = Sequences.measure(versions, ["game_id"], ["loaded_at"])
    return (
        games.scan(
            versions, old=previous_non_null(struct("loaded_at", "numbers", "contents"))
        )
        .filter("old IS NOT NULL")
        .selectExpr(
            "*",
            "bigint(size(array_intersect(numbers, old.numbers))) AS in_both",
            "bigint(size(array_intersect(contents, old.contents))) AS unchanged",
        )
        .selectExpr(
            "game_id",
            "loaded_at AS ingested_at",
            "old.loaded_at AS previous_at",
            "size(numbers) - in_both AS added",
            "size(old.numbers) - in_both AS removed",
            "in_both - unchanged AS changed",
            "unchanged",
        )
    )


def audit_season_labels(actions: DataFrame) -> DataFrame:
    """Derive each game's season from its date and flag mismatches with the stored season."""
    return (
        get_game_metadata(actions)
        .withColumn("july_season", season_label("game_date", GAME_SEASON_START_MONTH))
        .withColumn(
            "october_season", season_label("game_date", ROSTER_SEASON_START_MONTH)
        )
        .selectExpr(
            "*",
            "if(game_date IS NULL, NULL, NOT season <=> july_season) AS mislabelled",
        )
    )


def find_missing_games(
    catalog: DataFrame, actions: DataFrame, documents: DataFrame
) -> DataFrame:
    """Return catalog games that have no stored actions, with their download count and status."""
    stored_games = (
        actions.select("game_id").distinct().select(strip("game_id").alias("game_id"))
    )
    download_stats = (
        with_records(documents, PLAY_BY_PLAY)
        .groupBy("game_id")
        .agg(
            expr("count(DISTINCT ingested_at) AS downloads"),
            expr("bool_or(records IS NOT NULL) AS usable"),
        )
    )
    status = "CASE usable WHEN true THEN 'ready' WHEN false THEN 'unusable' ELSE 'not_fetched' END"
    return (
        catalog.join(stored_games, "game_id", "left_anti")
        .join(download_stats, "game_id", "left")
        .selectExpr(
            *catalog.columns,
            "coalesce(downloads, 0) AS downloads",
            f"{status} AS status",
        )
    )


def reconcile_scores(actions: DataFrame, results: DataFrame) -> DataFrame:
    """Compare each team's logged score with the total points from its stored actions.

    ``action_pts`` is deduplicated while ``stored_pts`` includes duplicates, which distinguishes
    a duplicate load from incorrect source data.
    """
    team_points = (
        actions.groupBy("game_id", "actionnumber", "teamid", points().alias("points"))
        .count()
        .filter("points > 0")
        .groupBy("game_id", col("teamid").alias("team_id"))
        .agg(
            expr("sum(points) AS action_pts"), expr("sum(points * count) AS stored_pts")
        )
    )
    return (
        unpivot_results_by_team(
            results.join(actions.select("game_id").distinct(), "game_id", "left_semi")
        )
        .selectExpr("game_id", "team_id", "pts AS logged_pts")
        .join(team_points, ["game_id", "team_id"], "left")
        .fillna(0, ["action_pts", "stored_pts"])
        .withColumn("difference", expr("action_pts - logged_pts"))
    )


def reconcile_feed(live_actions: DataFrame, stored_actions: DataFrame) -> DataFrame:
    """Count matching, differing and unmatched actions for each game in both live and batch data."""
    content = expr("(personid, teamid, lower(actiontype), lower(shotresult))")
    live_df = materialize(
        live_actions.select("game_id", "actionnumber", content.alias("live"))
    )
    # Few stored games appear in the live feed, so filter out the rest before comparing.
    live_games = live_df.select("game_id").distinct()
    stored_df = deduplicate_actions(
        lookup_join(stored_actions, live_games, ["game_id"], "left_semi"),
        content.alias("stored"),
    )
    return (
        live_df.join(stored_df, ["game_id", "actionnumber"], "full")
        .groupBy("game_id")
        .agg(
            expr("count_if(live = stored) AS agreeing"),
            expr("count_if(live != stored) AS differing"),
            expr("count_if(stored IS NULL) AS live_only"),
            expr("count_if(live IS NULL) AS stored_only"),
        )
        .filter("agreeing + differing + stored_only > 0")
    )
