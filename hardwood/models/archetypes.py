"""Player archetypes from k-means clustering on each player's action type shares.

A single k-means run can converge to a poor local optimum, and restarts over all players are
expensive. Shares lie between 0 and 1, so Spark first aggregates the players into a fixed grid.
Restarts on that summary select the initial centroids, and a few passes over all players refine them.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, expr, floor, lit

from hardwood.functions.plays import REBOUND, THREE_POINTER, TWO_POINTER, is_player
from hardwood.operators.actions import deduplicate_actions
from hardwood.session import materialize

ARCHETYPES = 4
MIN_ACTIONS = 20

_ASSIST = "assist"
_SHARES = {
    "share_2pt": TWO_POINTER,
    "share_3pt": THREE_POINTER,
    "share_reb": REBOUND,
    "share_ast": _ASSIST,
}

# Four shares that sum to 1 occupy fewer than 100,000 cells of this grid.
_GRID_STEPS = 50
_RESTARTS = 20
_MAX_PASSES = 100

# Clustering has converged when at most this fraction of players would be reassigned.
_CONVERGENCE_TOLERANCE = 0.01


def compute_style_shares(
    actions: DataFrame, min_actions: int = MIN_ACTIONS
) -> DataFrame:
    """Return 2PT, 3PT, rebound and assist shares for players with at least ``min_actions``."""
    is_shot_or_rebound = f"lower(actiontype) IN {(TWO_POINTER, THREE_POINTER, REBOUND)}"
    plays = deduplicate_actions(
        actions.filter(f"{is_shot_or_rebound} OR assistpersonid != 0"),
        expr(f"if({is_shot_or_rebound}, personid, NULL) AS personid"),
        expr("lower(actiontype) AS own_kind"),
        "assistpersonid",
    )
    unpivot_sql = f"stack(2, personid, own_kind, assistpersonid, '{_ASSIST}') AS (player_id, kind)"
    share_aggs = (
        expr(f"avg(int(kind = '{action_type}')) AS {name}")
        for name, action_type in _SHARES.items()
    )
    return (
        plays.selectExpr(unpivot_sql)
        .filter(is_player("player_id"))
        .groupBy("player_id")
        .agg(count("*").alias("actions"), *share_aggs)
        .filter(col("actions") >= min_actions)
        .drop("actions")
    )


def cluster_styles(players: DataFrame, num_clusters: int = ARCHETYPES) -> DataFrame:
    """Add a 0-based ``archetype`` cluster label to each row of :func:`compute_style_shares`."""
    players = materialize(players)
    mean_aggs = [avg(name) for name in _SHARES]
    cell_key = array(*(floor(col(name) * _GRID_STEPS) for name in _SHARES))
    cells = players.groupBy(cell_key).agg(count("*"), *mean_aggs).collect()
    grid = np.array([size_and_mean for _, *size_and_mean in sorted(cells)])
    if not len(grid):
        return players.withColumn("archetype", lit(0))

    centroids = _seed_centres(grid[:, 1:], grid[:, 0], num_clusters)
    prev_centroids = None
    for _ in range(_MAX_PASSES):
        if len(centroids) < num_clusters and (
            outlier := _find_farthest_player(players, centroids)
        ):
            centroids = [*centroids, outlier]
            prev_centroids = None
            continue
        is_reassigned = (
            f"{_nearest_centre_sql(centroids)} != {_nearest_centre_sql(prev_centroids)}"
            if prev_centroids
            else "true"
        )
        clusters = players.groupBy(expr(_nearest_centre_sql(centroids))).agg(
            expr("count(*) AS size"),
            expr(f"count_if({is_reassigned}) AS moved"),
            *mean_aggs,
        )
        clusters = sorted(clusters.collect())
        if sum(cluster.moved for cluster in clusters) <= _CONVERGENCE_TOLERANCE * sum(
            cluster.size for cluster in clusters
        ):
            return players.withColumn(
                "archetype", expr(_nearest_centre_sql(prev_centroids))
            )
        centroids, prev_centroids = [cluster[3:] for cluster in clusters], centroids
    raise ArithmeticError(f"The archetypes did not settle within {_MAX_PASSES} passes")


def _squared_distances_sql(centroids: list) -> str:
    """Build SQL for the array of squared distances from a player to each centroid."""
    distance_exprs = (
        " + ".join(
            f"pow({name} - {value!r}D, 2)" for name, value in zip(_SHARES, centroid)
        )
        for centroid in centroids
    )
    return f"array({', '.join(distance_exprs)})"


def _nearest_centre_sql(centroids: list) -> str:
    distances_sql = _squared_distances_sql(centroids)
    return f"int(array_position({distances_sql}, array_min({distances_sql})) - 1)"


def _find_farthest_player(players: DataFrame, centroids: list) -> tuple | None:
    """Return the point farthest from its nearest centroid, or None if all coincide with one."""
    min_squared_distance = expr(f"array_min({_squared_distances_sql(centroids)})")
    return (
        players.filter(min_squared_distance > 1e-24)
        .orderBy(min_squared_distance.desc())
        .select(*_SHARES)
        .first()
    )


def _seed_centres(points: np.ndarray, weights: np.ndarray, num_clusters: int) -> list:
    """Return the lowest-cost centroids from several runs of weighted k-means++."""
    rng = np.random.default_rng(0)
    runs = (
        _k_means(points, weights, min(num_clusters, len(points)), rng)
        for _ in range(_RESTARTS)
    )
    return sorted(min(runs)[1])


def _k_means(
    points: np.ndarray, weights: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> tuple[float, list]:
    def compute_squared_distances(centroids: list) -> np.ndarray:
        return ((points[:, None, :] - np.array(centroids)) ** 2).sum(axis=2)

    centroids = []
    while len(centroids) < num_clusters:
        sampling_weights = (
            weights * compute_squared_distances(centroids).min(axis=1)
            if centroids
            else weights
        )
        centroids.append(
            rng.choice(points, p=sampling_weights / sampling_weights.sum()).tolist()
        )
    for _ in range(_MAX_PASSES):
        assignments = compute_squared_distances(centroids).argmin(axis=1)
        cluster_masks = (assignments == cluster for cluster in np.unique(assignments))
        new_centroids = [
            np.average(points[mask], axis=0, weights=weights[mask]).tolist()
            for mask in cluster_masks
        ]
        if new_centroids == centroids:
            break
        centroids = new_centroids
    return float(weights @ compute_squared_distances(centroids).min(axis=1)), centroids
