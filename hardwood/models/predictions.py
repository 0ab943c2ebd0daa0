"""Predictive models trained on earlier games and applied to later ones.

Spark ML fits a few coefficients, which are then applied as a plain column expression. Without
training data, each model falls back to a baseline prediction and still scores all rows.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    exp,
    expr,
    greatest,
    least,
    lit,
    max_by,
)

from hardwood.analytics.game_flow import build_game_sequences, compute_score_margins
from hardwood.analytics.players import FORM_GAMES, build_career_sequences
from hardwood.analytics.summaries import filter_valid_distance_shots
from hardwood.functions.clock import (
    PERIOD_SECONDS,
    REGULAR_PERIODS,
    period_length,
    parse_clock_seconds,
)
from hardwood.functions.plays import (
    THREE_POINTER,
    is_made,
    null_safe_equals,
    action_type_contains,
)
from hardwood.operators.actions import deduplicate_actions
from hardwood.operators.box_scores import get_game_metadata
from hardwood.operators.sequences import running_count, running_sum, trailing_values
from hardwood.operators.skew import lookup_join
from hardwood.session import materialize

# Prior strength: a shooter's own history gets 50% weight after about this many shots.
SHOOTER_PRIOR_SHOTS = 200

# Prior strength: a career average gets 50% weight after this many games.
CAREER_PRIOR_GAMES = 2

_REGULARIZATION = 1e-4
_MAX_LOG_ODDS = 12.0


def _linear_predictor(model, features: Sequence[str]) -> Column:
    terms = (
        f"{float(weight)!r}D * ({name})"
        for weight, name in zip(model.coefficients, features)
    )
    return expr(" + ".join([f"{model.intercept!r}D", *terms]))


def _assemble_features(features: Sequence[str]) -> Column:
    return array_to_vector(expr(f"CAST(array({', '.join(features)}) AS array<double>)"))


def _fit_log_odds(counts: DataFrame, features: Sequence[str], **options) -> Column:
    """Fit a logistic regression on counts per ``label`` and features, and return the log-odds."""
    train_df = materialize(
        counts.select("label", "count", _assemble_features(features).alias("features"))
    )
    if train_df.select("label").distinct().count() < 2:
        return lit(0.0)
    regression = LogisticRegression(
        weightCol="count", regParam=_REGULARIZATION, **options
    )
    return _linear_predictor(regression.fit(train_df), features)


def _sigmoid(log_odds: Column) -> Column:
    clipped = greatest(least(log_odds, lit(_MAX_LOG_ODDS)), lit(-_MAX_LOG_ODDS))
    return 1 / (1 + exp(-clipped))


def predict_shot_probabilities(
    actions: DataFrame, train_seasons: Sequence[str], season: str
) -> DataFrame:
    """Return each shot in ``season`` with its outcome and predicted make probability.

    The model is trained on ``train_seasons`` and adds a shooter effect to a distance baseline.
    """
    shots = deduplicate_actions(
        filter_valid_distance_shots(actions).filter(
            is_made() | null_safe_equals("shotresult", "missed")
        ),
        "season",
        "personid",
        expr("floor(shotdistance) AS feet"),
        action_type_contains(THREE_POINTER).cast("int").alias("is_three"),
        is_made().cast("int").alias("made"),
    )
    train_df = shots.filter(col("season").isin(list(train_seasons)))
    counts = train_df.groupBy("feet", "is_three", col("made").alias("label")).count()
    base_log_odds = _fit_log_odds(counts, ["feet", "log1p(feet)", "is_three"])

    # Estimate each shooter's effect with one Newton step. The variance per shot is about 0.25.
    base_probability = _sigmoid(base_log_odds)
    hessian = F.sum(base_probability * (1 - base_probability)) + SHOOTER_PRIOR_SHOTS / 4
    shooter_effect = F.sum(col("made") - base_probability) / hessian
    shooters = train_df.groupBy("personid").agg(shooter_effect.alias("touch"))
    season_shots = shots.filter(col("season") == season)
    return lookup_join(season_shots, shooters, ["personid"], "left").select(
        "game_id",
        "actionnumber",
        "made",
        _sigmoid(base_log_odds + expr("nvl(touch, 0)")).alias("p_made"),
    )


def predict_win_probabilities(
    actions: DataFrame, train_seasons: Sequence[str], season: str
) -> DataFrame:
    """Predict the win probability of ``team_a`` after each scoring play in ``season``.

    Games that end tied are excluded. The margin gains weight as time runs out. Coefficients are
    non-negative, so for the same time remaining a larger margin never lowers the probability.
    """
    games = build_game_sequences(actions)
    period = col("period")
    duration = period_length(col("period"))
    clock_seconds = least(
        coalesce(parse_clock_seconds("clock"), duration / 2), duration
    )
    periods_left = expr(
        f"{REGULAR_PERIODS} - least(greatest(period, 1), {REGULAR_PERIODS})"
    )
    scores = games.totals(
        compute_score_margins(games, actions, "period", "clock"),
        final=max_by("margin", "score_no"),
    )
    scores = materialize(
        games.attach(scores.filter("final != 0"), get_game_metadata(actions)).select(
            *("game_id", "actionnumber", "season", "margin"),
            expr("int(final > 0) AS a_won"),
            # Bin time into ten-second intervals so that training examples can be pre-aggregated.
            (ceil((clock_seconds + periods_left * PERIOD_SECONDS) / 10) * 10).alias(
                "time_left"
            ),
        )
    )
    train_df = scores.filter(col("season").isin(list(train_seasons)))
    features = ["margin", "margin / sqrt(time_left + 10)"]
    log_odds = _fit_log_odds(
        train_df.groupBy("margin", "time_left", col("a_won").alias("label")).count(),
        features,
        fitIntercept=False,
        lowerBoundsOnCoefficients=Matrices.dense(
            1, len(features), [0.0] * len(features)
        ),
    )
    return scores.filter(col("season") == season).select(
        "game_id",
        "actionnumber",
        "margin",
        "a_won",
        _sigmoid(log_odds).alias("p_a_wins"),
    )


def forecast_points(box_scores: DataFrame, cutoff: dt.date) -> DataFrame:
    """Forecast points per player and game on or after ``cutoff``, excluding debuts.

    The model is a linear regression on the player's career and recent averages before each game,
    trained on games before ``cutoff``.
    """
    careers, games = build_career_sequences(box_scores, "pts")
    points = col("pts")
    examples = (
        careers.scan(
            games,
            game_no=running_count(),
            career_pts=running_sum(points),
            recent=trailing_values(points, FORM_GAMES, with_current=False),
        )
        .filter("game_no > 1")
        .withColumn(
            "form", expr("aggregate(recent, 0L, (a, b) -> a + b) / size(recent)")
        )
    )
    denominator = f"(game_no - 1 + {CAREER_PRIOR_GAMES})"
    features = [f"(career_pts - pts) / {denominator}", f"1 / {denominator}", "form"]
    train_df = examples.filter(col("game_date") < cutoff)
    train_df = materialize(
        train_df.select(
            points.alias("label"), _assemble_features(features).alias("features")
        )
    )
    forecast = col("form")
    if not train_df.isEmpty():
        regression = LinearRegression(solver="normal", regParam=_REGULARIZATION)
        forecast = _linear_predictor(regression.fit(train_df), features)
    return examples.filter(col("game_date") >= cutoff).select(
        "player_id",
        "game_id",
        "pts",
        greatest(forecast, lit(0.0)).alias("predicted_pts"),
    )
