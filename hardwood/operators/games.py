"""Game schedules, catalog, results and team names."""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    count,
    date_diff,
    explode,
    expr,
    from_json,
    lead,
    lit,
    max_by,
    regexp_replace,
    row_number,
    when,
)

from hardwood.functions.dates import parse_timestamp
from hardwood.functions.json_text import with_pushdown_barrier
from hardwood.functions.numbers import integer_sql, whole_number_sql
from hardwood.functions.text import first_non_empty, strip
from hardwood.operators.documents import (
    MATCHUP,
    RESULT_SET,
    SCHEDULE,
    parse_latest_valid_documents,
    unpack_result_set,
    parse_valid_documents,
    deduplicate_documents,
)
from hardwood.operators.ranking import first_per_group
from hardwood.operators.skew import lookup_join
from hardwood.session import materialize

GAME_STATUS_FINAL = 3
RELOAD_DAYS = 3

# Default team names and tricodes for matchup documents that omit them.
NAMELESS_HOME = "Local"
NAMELESS_AWAY = "Visitante"
CODELESS_HOME, CODELESS_AWAY = "HOME", "AWAY"

_SCHEDULE_DATE_PATTERN = r"\A(\d\d)/(\d\d)/(\d{4}) (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"
_LOG_DATE_PATTERN = r"\A\d{4}-\d\d-\d\d\z"

_SCHEDULE_GAME_DDL = """gameId string, gameStatus string, gameDateTimeUTC string, seriesText string,
    homeTeam string, awayTeam string"""
_SCHEDULE_TEAM_DDL = "teamId string, teamTricode string"


def explode_schedule_entries(schedules: DataFrame) -> DataFrame:
    """Explode parsed schedules into one row per entry, with all raw values as strings in ``fields``.

    An entry that is not a JSON object keeps its date, but its other game columns are null.
    """
    raw_date = col("listed.gameDate")
    iso_date = regexp_replace(raw_date, _SCHEDULE_DATE_PATTERN, "$3-$1-$2")
    teams = {
        side: from_json(f"game.{side}Team", _SCHEDULE_TEAM_DDL)
        for side in ("home", "away")
    }
    return (
        schedules.select(
            "league_id", "season", "ingested_at", explode("records").alias("listed")
        )
        .withColumn(
            "game_date",
            when(raw_date.rlike(_SCHEDULE_DATE_PATTERN), iso_date.try_cast("date")),
        )
        .withColumn("entry", explode("listed.games"))
        .withColumn(
            "game", with_pushdown_barrier(from_json("entry", _SCHEDULE_GAME_DDL))
        )
        .withColumns({**teams, "tipoff": col("game.gameDateTimeUTC")})
        .withColumn("tipoff_at", parse_timestamp("tipoff"))
        .selectExpr(
            "league_id",
            "season",
            "game.gameId AS game_id",
            "game_date",
            f"{integer_sql('game.gameStatus')} AS game_status",
            "tipoff_at",
            "game.seriesText AS series_text",
            f"{integer_sql('home.teamId')} AS home_team_id",
            "home.teamTricode AS home_tricode",
            f"{integer_sql('away.teamId')} AS away_team_id",
            "away.teamTricode AS away_tricode",
            "ingested_at",
            "from_json(entry, 'map<string, string>') AS fields",
        )
    )


def get_current_schedule(documents: DataFrame) -> DataFrame:
    """Return the games in each league's latest valid schedule, with all fields and ingestion time."""
    return explode_schedule_entries(parse_latest_valid_documents(documents, SCHEDULE))


def flatten_schedule(documents: DataFrame) -> DataFrame:
    """Return one row per entry in each league's latest valid schedule, keeping nulls and duplicates."""
    return get_current_schedule(documents).select(
        "league_id",
        "season",
        "game_id",
        "game_date",
        "game_status",
        "home_team_id",
        "away_team_id",
    )


def schedule_history(documents: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per entry version and run of consecutive downloads.

    ``valid_to`` is the time of the first download without that version, or null if it is current.
    Window partition size is bounded by the number of downloads for a league and season.
    """
    schedules = materialize(
        deduplicate_documents(parse_valid_documents(documents, SCHEDULE), SCHEDULE)
    )
    download_keys = [*SCHEDULE.subject, "ingested_at"]
    download_window = Window.partitionBy(*SCHEDULE.subject).orderBy("ingested_at")
    downloads = schedules.select(download_keys).withColumns(
        {
            "number": row_number().over(download_window),
            "next_at": lead("ingested_at").over(download_window),
        }
    )
    entries = explode_schedule_entries(schedules).drop("fields").distinct()
    version_columns = entries.drop("ingested_at").columns
    occurrence_number = row_number().over(
        Window.partitionBy(version_columns).orderBy("number")
    )
    return (
        lookup_join(entries, downloads, download_keys)
        .withColumn("stretch", col("number") - occurrence_number)
        .groupBy(*version_columns, "stretch")
        .agg(
            F.min("ingested_at").alias("ingested_at"),
            max_by("next_at", "number").alias("valid_to"),
            count("*").alias("documents"),
        )
        .drop("stretch")
    )


def get_recent_final_games(
    schedule: DataFrame, as_of: dt.date, days: int = RELOAD_DAYS
) -> DataFrame:
    """Return the IDs of final games dated 1 to ``days`` days before ``as_of``."""
    is_recent = date_diff(lit(as_of), "game_date").between(1, days)
    final_games = schedule.filter(is_recent & (col("game_status") == GAME_STATUS_FINAL))
    return final_games.select("game_id").dropna().distinct()


def _extract_game_log_rows(documents: DataFrame, *columns: str) -> DataFrame:
    game_logs = unpack_result_set(
        parse_latest_valid_documents(documents, RESULT_SET),
        ["game_id", "game_date", *columns],
    )
    raw_date = col("game_date")
    game_date = when(raw_date.rlike(_LOG_DATE_PATTERN), raw_date.try_cast("date"))
    return game_logs.filter("game_id IS NOT NULL").withColumn("game_date", game_date)


def build_game_catalog(documents: DataFrame) -> DataFrame:
    """Deduplicate the latest game logs to one row per game, keeping the earliest date."""
    game_logs = _extract_game_log_rows(documents).select(
        "game_id", "game_date", "season"
    )
    return first_per_group(
        game_logs, ["game_id"], [asc_nulls_last("game_date"), "season"]
    )


def extract_game_results(documents: DataFrame) -> DataFrame:
    """Return the final result of each game with consistent home and away logs, excluding ties."""
    team_logs = (
        _extract_game_log_rows(documents, "team_id", "pts", "matchup")
        .selectExpr(
            "game_id",
            "struct(game_date, season, league_id) AS filed",
            f"{whole_number_sql('team_id')} AS team_id",
            f"{whole_number_sql('pts')} AS pts",
            """CASE WHEN contains(matchup, ' vs. ') THEN 'home'
                    WHEN contains(matchup, ' @ ') THEN 'away' END AS side""",
        )
        .dropna(subset=["filed.game_date", "team_id", "pts", "side"])
    )

    def unique_value_or_null(side: str, column: str) -> Column:
        value = f"if(side = '{side}', {column}, NULL)"
        return expr(
            f"if(min({value}) = max({value}), min({value}), NULL) AS {side}_{column}"
        )

    aggregates = [
        unique_value_or_null(side, column)
        for column in ("team_id", "pts")
        for side in ("home", "away")
    ]
    return (
        team_logs.groupBy("game_id")
        .agg(F.min("filed").alias("filed"), *aggregates)
        .filter("home_team_id != away_team_id AND home_pts != away_pts")
        .selectExpr(
            "game_id",
            "filed.league_id",
            "filed.season",
            "filed.game_date",
            "* EXCEPT (game_id, filed)",
        )
    )


def unpivot_results_by_team(results: DataFrame) -> DataFrame:
    """Unpivot each game result into two rows, one per ``team_id``."""
    return results.selectExpr(
        "game_id",
        "league_id",
        "season",
        "game_date",
        """stack(2,
            home_team_id, away_team_id, true, home_pts, away_pts,
            away_team_id, home_team_id, false, away_pts, home_pts
        ) AS (team_id, opponent_id, at_home, pts, pts_allowed)""",
    )


def extract_team_names(documents: DataFrame) -> DataFrame:
    """Return team names and tricodes from each game's earliest valid document, so names stay stable."""
    return extract_team_names_with_timestamp(documents).drop("named_at")


def extract_team_names_with_timestamp(documents: DataFrame) -> DataFrame:
    """Return the rows of :func:`extract_team_names` with their ingestion time as ``named_at``."""

    def full_name(team: str, fallback: str) -> Column:
        name = concat_ws(" ", f"records.{team}.teamCity", f"records.{team}.teamName")
        return first_non_empty(strip(name), lit(fallback))

    earliest_matchups = first_per_group(
        parse_valid_documents(documents, MATCHUP), ["game_id"], ["ingested_at"]
    )
    return earliest_matchups.select(
        "game_id",
        full_name("homeTeam", NAMELESS_HOME).alias("home_full"),
        full_name("awayTeam", NAMELESS_AWAY).alias("away_full"),
        coalesce("records.homeTeam.teamTricode", lit(CODELESS_HOME)).alias("home_tri"),
        coalesce("records.awayTeam.teamTricode", lit(CODELESS_AWAY)).alias("away_tri"),
        col("ingested_at").alias("named_at"),
    )
