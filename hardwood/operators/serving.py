"""Dashboard views over the gold table."""

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    expr,
    least,
    lit,
    lower,
    posexplode,
    row_number,
)

from hardwood.functions.text import fill_template, to_display_string, strip
from hardwood.operators.ranking import (
    first_per_group,
    add_global_row_number,
    top_per_group,
)
from hardwood.operators.sequences import Sequences, running_count
from hardwood.operators.skew import lookup_join
from hardwood.session import materialize

ALL_GAMES = "ALL"
MAX_COMPARED = 4
HEADSHOT_URL = "https://cdn.example/headshots/{}.png"

# Single-game stat values that map to the maximum of each radar chart axis.
ELITE_POINTS = 40
ELITE_REBOUNDS = 15
ELITE_ASSISTS = 12
ELITE_STEALS_AND_BLOCKS = 6

RADAR_AXES = ["r_pts", "r_reb", "r_ast", "r_def", "r_eff"]
_DISPLAY_STAT_COLUMNS = ["pts", "reb", "ast", "pct_fg", "game_date"]


def _leaderboard_order() -> list[Column]:
    tiebreakers = ("game_id", "player_id", "player_name", "team")
    return [desc("pts"), *(asc_nulls_last(column) for column in tiebreakers)]


def format_display_ids(gold: DataFrame) -> DataFrame:
    """Format IDs for the dashboard: trim ``game_id`` and cast ``player_id`` to string."""
    return gold.withColumns(
        {"game_id": strip("game_id"), "player_id": col("player_id").cast("string")}
    )


def _name_matches(term: str) -> Column:
    # Java's "$" would also match before a trailing newline in a name.
    token_pattern = r"\\.|\[(?:\\.|[^\]\\])*\]|(\$)"
    pattern = re.sub(token_pattern, lambda match: r"\z" if match[1] else match[0], term)
    return lower("player_name").rlike(pattern)


def _selection_filter(
    day: dt.date | None, game_id: str | None, search: str | None
) -> Column:
    predicate = lit(True)
    if day is not None:
        predicate &= col("game_date") == day
    if game_id not in (None, ALL_GAMES):
        predicate &= strip("game_id") == game_id
    if term := (search or "").strip().lower():
        predicate &= _name_matches(term)
    return predicate


def filter_box_scores(
    gold: DataFrame,
    season: str,
    day: dt.date | None = None,
    game_id: str | None = None,
    search: str | None = None,
) -> DataFrame:
    """Filter box scores by season and, optionally, by day and display-formatted game ID.

    ``search`` is a case-insensitive regex on the player name. A blank search matches all rows.
    """
    return gold.filter(
        (col("season") == season) & _selection_filter(day, game_id, search)
    )


def build_leaderboard(
    gold: DataFrame,
    season: str,
    day: dt.date | None = None,
    game_id: str | None = None,
    search: str | None = None,
) -> DataFrame:
    """Build the main view: the rows from :func:`filter_box_scores`, ranked by points.

    The opponent column is included unless a single game is selected.
    """
    filtered = filter_box_scores(gold, season, day, game_id, search)
    opponent_columns = ["opponent"] if game_id in (None, ALL_GAMES) else []
    display_columns = [
        "game_id",
        "player_id",
        "player_name",
        "team",
        *opponent_columns,
        *_DISPLAY_STAT_COLUMNS,
    ]
    return format_display_ids(
        add_global_row_number(filtered.select(display_columns), _leaderboard_order())
    )


def summarize_selection(
    gold: DataFrame,
    season: str,
    day: dt.date | None = None,
    game_id: str | None = None,
    search: str | None = None,
) -> DataFrame:
    """Return the leaderboard summary: the season's latest game date and the selected row count."""
    return filter_box_scores(gold, season).agg(
        F.max("game_date").alias("latest_date"),
        count_if(_selection_filter(day, game_id, search)).alias("records"),
    )


def build_season_overview(gold: DataFrame) -> DataFrame:
    """Build the season picker: each season, newest first, with its counts and latest game date."""
    grouping_sets = [["season", "game_id"], ["season", "game_date"]]
    counts = (
        format_display_ids(gold)
        .groupingSets(grouping_sets, "season", "game_id", "game_date")
        .agg(count("*").alias("records"), expr("grouping(game_id) = 0 AS of_game"))
    )
    seasons = counts.groupBy("season").agg(
        expr("sum(records) FILTER (WHERE of_game) AS records"),
        expr("count_if(of_game) AS games"),
        expr("max(game_date) AS latest_date"),
        expr("coalesce(max_by(records, game_date), 0) AS latest_day_records"),
    )
    # Only one row per season remains, so an unpartitioned window is safe.
    position = (
        row_number().over(Window.orderBy(desc_nulls_last("season"))).cast("bigint")
    )
    return seasons.select("season", position.alias("position"), *seasons.columns[1:])


def _build_game_entries(gold: DataFrame, keys: list[str]) -> DataFrame:
    box_scores = format_display_ids(gold.filter("team != ''"))
    games = first_per_group(
        box_scores, keys, ["team", "opponent", asc_nulls_last("game_date")]
    )
    label = """least(team, opponent) || ' vs ' || greatest(team, opponent)
        || ' (' || date_format(game_date, 'dd/MM') || ')' AS label"""
    return games.selectExpr(*keys, "game_date", "team", label)


def build_game_list(gold: DataFrame) -> DataFrame:
    """Build the game picker: one entry per game, newest first, labelled ``AAA vs BBB (dd/MM)``."""
    entries = _build_game_entries(gold, ["game_id"])
    order = [desc_nulls_last("game_date"), desc("team"), "game_id"]
    return add_global_row_number(entries, order).select(
        "game_id", "position", "game_date", "label"
    )


def build_latest_day_leaderboards(gold: DataFrame) -> DataFrame:
    """Build a leaderboard for each game played on its season's latest game date."""
    display_columns = ["season", "player_name", "team", *_DISPLAY_STAT_COLUMNS]
    box_scores = gold.dropna(subset=["season", "game_date"])
    box_scores = materialize(
        box_scores.select("game_id", "player_id", *display_columns)
    )
    latest_days = box_scores.groupBy("season").agg(
        F.max("game_date").alias("game_date")
    )
    latest_rows = box_scores.join(latest_days, ["season", "game_date"]).withColumn(
        "shown_id", strip("game_id")
    )
    game_sequences = Sequences.measure(latest_rows, ["shown_id"], _leaderboard_order())
    ranked = game_sequences.scan(latest_rows, position=running_count())
    return format_display_ids(ranked).select("game_id", "position", *display_columns)


def radar_scores(game_count: Column | int = 1) -> dict[str, Column]:
    """Return the five radar scores, normalized to [0, 1], for stats over ``game_count`` games."""

    def normalize(total_sql: str, axis_max: int) -> Column:
        return least(expr(total_sql) / game_count / axis_max, lit(1.0))

    return {
        "r_pts": normalize("pts", ELITE_POINTS),
        "r_reb": normalize("reb", ELITE_REBOUNDS),
        "r_ast": normalize("ast", ELITE_ASSISTS),
        "r_def": normalize("stl + blk", ELITE_STEALS_AND_BLOCKS),
        "r_eff": col("pct_fg"),
    }


def add_radar_profile(gold: DataFrame, headshot_url: str = HEADSHOT_URL) -> DataFrame:
    """Add the comparison card's radar scores and display columns to each box score."""
    return gold.withColumns(
        {
            "def_actions": expr("stl + blk"),
            **radar_scores(),
            # format_number rounds half to even; format_string does not.
            "fg_text": expr("format_number(pct_fg * 100, 1) || '%'"),
            "caption": concat(
                to_display_string("team"), lit(" vs "), to_display_string("opponent")
            ),
            "headshot_url": fill_template(headshot_url, col("player_id")),
        }
    )


def compare_players(gold: DataFrame, selection: Sequence[int]) -> DataFrame:
    """Return comparison cards for up to four leaderboard positions, in selection order (``pick``).

    Positions that do not exist are omitted.
    """
    positions = list(selection[:MAX_COMPARED])
    # Only rows up to the largest selected position need to be ranked.
    top_rows = gold.orderBy(*_leaderboard_order()).limit(max([0, *positions]))
    ranked = top_rows.withColumn(
        "position", row_number().over(Window.orderBy(*_leaderboard_order()))
    )
    picks = posexplode(lit(positions).cast("array<bigint>")).alias("index", "picked")
    cards = format_display_ids(
        add_radar_profile(ranked.select("*", picks).filter("position = picked"))
    )
    return cards.selectExpr(
        "index + 1 AS pick",
        *("game_id", "player_id", "player_name", "caption", "pts", "reb", "ast"),
        *RADAR_AXES,
        "fg_text",
    ).orderBy("pick")


def precompute_selections(gold: DataFrame) -> DataFrame:
    """Precompute a cacheable page for each season and for each day and game within it.

    Each selection has a label, a summary and one row for each of its top four box scores.
    """
    box_scores = gold.filter("season IS NOT NULL").withColumn(
        "shown_id", strip("game_id")
    )
    selections_sql = """stack(3, true, NULL, NULL, game_date IS NOT NULL, game_date, NULL,
        shown_id IS NOT NULL, NULL, shown_id) AS (can_be_chosen, chosen_day, chosen_game)"""
    selection_rows = box_scores.selectExpr("*", selections_sql).filter("can_be_chosen")
    selection_keys = ["season", "chosen_day", "chosen_game"]
    counts = selection_rows.groupBy(selection_keys).agg(
        count("*").alias("records"), count_distinct("shown_id").alias("games")
    )
    seasons = box_scores.groupBy("season").agg(F.max("game_date").alias("latest_date"))
    labels = _build_game_entries(box_scores, ["season", "game_id"])
    labels = labels.selectExpr("season", "game_id AS chosen_game", "label")

    pages = top_per_group(
        selection_rows, selection_keys, _leaderboard_order(), MAX_COMPARED, "pick"
    )
    pages = lookup_join(lookup_join(pages, counts, selection_keys), seasons, ["season"])
    pages = lookup_join(pages, labels, ["season", "chosen_game"], "left")
    return format_display_ids(add_radar_profile(pages)).selectExpr(
        *selection_keys,
        "if(chosen_game IS NULL, 'All games', label) AS label",
        *("records", "games", "latest_date", "pick"),
        *(
            "game_id",
            "player_id",
            "player_name",
            "caption",
            "pts",
            *RADAR_AXES,
            "fg_text",
        ),
    )
