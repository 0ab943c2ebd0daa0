"""A dry run of the loads that reports every schema violation at once."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame

from hardwood import schemas
from hardwood.operators.actions import get_latest_actions
from hardwood.operators.box_scores import build_gold_box_scores
from hardwood.operators.dimensions import build_silver_players, build_silver_teams
from hardwood.operators.reshape import union_batches
from hardwood.operators.validation import fail_on_violations, find_violations
from hardwood.sources.landing import Landing


def check_layers(
    landing: Landing, seasons: Sequence[str], run_date: dt.date, strict: bool = False
) -> DataFrame:
    """Report each layer's schema violations before invalid rows are quarantined. Writes nothing.

    ``seasons`` selects the player and team snapshots. With ``strict``, any violation raises a
    single error that lists all violations.
    """
    actions = get_latest_actions(landing.documents("game_documents"))
    players = build_silver_players(
        landing.documents("player_documents", seasons), run_date
    )
    teams = build_silver_teams(landing.documents("team_documents", seasons))
    report = union_batches(
        find_violations(actions, schemas.STORED_ACTIONS, "actions"),
        find_violations(players, schemas.PLAYERS, "players"),
        find_violations(teams, schemas.TEAMS, "teams"),
        find_violations(
            build_gold_box_scores(landing.actions()), schemas.BOX_SCORES, "box_scores"
        ),
        find_violations(landing.actions(), schemas.ACTIONS, "stored_actions"),
    )
    if strict:
        fail_on_violations(report)
    return report
