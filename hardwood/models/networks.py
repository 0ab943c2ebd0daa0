"""Graph analytics on player assist and teammate networks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, isnotnull

from hardwood.functions.plays import is_assist, is_player
from hardwood.models.fixed_point import solve_fixed_point
from hardwood.operators.actions import deduplicate_actions
from hardwood.operators.skew import lookup_join
from hardwood.session import materialize
from hardwood.sources.storage import scratch_tables

DAMPING = 0.85

# With a base of 1, the largest residual bounds every relative error. Rescaling can double it.
_RANK_TOLERANCE = 2e-4


def compute_playmaker_rank(actions: DataFrame, damping: float = DAMPING) -> DataFrame:
    """Compute PageRank over assists from all seasons, with edges from scorer to passer.

    Scores are normalized to a mean of 1. Redistributing the rank of dangling nodes (players who
    were never assisted) would scale all scores equally, so normalization replaces that step.
    """
    assist_edges = materialize(
        deduplicate_actions(actions.filter(is_assist()), "personid", "assistpersonid")
        .groupBy(col("personid").alias("source"), col("assistpersonid").alias("target"))
        .agg(count("*").alias("passes"))
    )
    players = (
        assist_edges.selectExpr("stack(2, source, 0L, target, passes) AS (id, assists)")
        .groupBy("id")
        .agg(F.sum("assists").alias("assists"))
    )
    assists_received = assist_edges.groupBy("source").agg(
        F.sum("passes").alias("received")
    )
    ranks = solve_fixed_point(
        players.selectExpr("id", "1D AS base", f"{_RANK_TOLERANCE}D AS tolerance"),
        lookup_join(assist_edges, assists_received, ["source"]).selectExpr(
            "source", "target", f"{damping!r}D * passes / received AS weight"
        ),
    )
    mean_rank = ranks.agg(avg("value")).first()[0] or 1.0
    return players.join(ranks, "id").selectExpr(
        "id AS player_id", "assists", f"value / {mean_rank!r}D AS score"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges (``a``, ``b``) with a representative ``component`` node.

    Each iteration merges every node into its smallest neighbour, which contracts dense graphs
    quickly. Every third iteration orders by a reseeded hash instead, so even long chains shrink
    by a constant fraction (randomised contraction; Bögeholz, Brand and Todor, 2020).
    """
    with scratch_tables(edges.sparkSession) as checkpoint:
        mappings, edges = [], checkpoint(edges.distinct())
        while not mappings or not edges.isEmpty():
            mappings.append(checkpoint(_merge_into_neighbours(edges, len(mappings))))
            edges = checkpoint(_contract_edges(edges, mappings[-1]))

        labels = mappings.pop()
        for mapping in reversed(mappings):
            final_labels = labels.toDF("component", "final")
            labels = lookup_join(
                mapping, final_labels, ["component"], "left"
            ).selectExpr("node", "coalesce(final, component) AS component")
        return materialize(labels)


def _merge_into_neighbours(edges: DataFrame, iteration: int) -> DataFrame:
    priority = (
        f"xxhash64({iteration}, neighbour)" if iteration % 3 == 2 else "neighbour"
    )
    return (
        edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)")
        .groupBy("node")
        .agg(expr(f"min_by(neighbour, {priority}) AS component"))
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Map edge endpoints to their components, dropping self-loops and duplicate edges."""
    for endpoint in ("a", "b"):
        edges = lookup_join(
            edges, mapping.toDF(endpoint, f"new_{endpoint}"), [endpoint]
        )
    edges = edges.selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
    return edges.filter("a != b").distinct()


def find_teammate_components(actions: DataFrame) -> DataFrame:
    """Find connected components of the teammate graph, each labelled by its minimum player id."""
    roster_keys = ["game_id", "teamid"]
    rosters = actions.filter(isnotnull("teamid") & is_player("personid"))
    rosters = rosters.select(*roster_keys, col("personid").alias("a")).distinct()
    # Linking each player to one hub per roster gives the same connectivity as linking all pairs.
    hubs = rosters.groupBy(roster_keys).agg(F.min("a").alias("b"))
    components = connected_components(
        lookup_join(rosters, hubs, roster_keys).select("a", "b")
    )
    component_stats = components.groupBy("component").agg(
        F.min("node").alias("circle_id"), count("*").alias("circle_size")
    )
    return lookup_join(components, component_stats, ["component"]).selectExpr(
        "node AS player_id", "circle_id", "circle_size"
    )
