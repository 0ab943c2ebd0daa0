"""Exact k-nearest-neighbour search matching each player season to other players' seasons.

The feature space is partitioned into cells of about a thousand points. Searching a point's own cell
gives an upper bound on its neighbour distances; it is then replicated only to cells in that radius.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, dense_rank

from hardwood.operators.ranking import top_per_group
from hardwood.operators.serving import RADAR_AXES, radar_scores
from hardwood.operators.skew import lookup_join
from hardwood.session import materialize, register_pickle_by_value

NEIGHBOURS = 5
CELL_POINTS = 1024

# Splits are fitted on a sample of bounded size. They affect performance, never the result.
_SAMPLE_PER_CELL = 16
_MAX_DEPTH = 16

_BLOCK_DISTANCES = 2**20
_ROUNDING_TOLERANCE = 1e-12

_PLAYER_SEASON_KEY = ["season", "player_id"]
_MATCH_SCHEMA = """season string, player_id bigint, other_season string, other_player_id bigint,
    distance double"""


@dataclass(frozen=True)
class Cells:
    """A complete binary tree of splitting hyperplanes, stored in heap order. Leaves are cells."""

    normals: np.ndarray
    offsets: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, depth: int) -> "Cells":
        """Recursively split the sample at the median of its first principal component."""
        normals = np.zeros((2**depth, sample.shape[1]))
        offsets = np.full(2**depth, np.inf)
        points_by_node = {1: sample}
        for node in range(1, 2**depth):
            points = points_by_node.pop(node)
            if len(points) > 1:
                normals[node] = np.linalg.eigh(np.cov(points.T))[1][:, -1]
                offsets[node] = np.median(points @ normals[node])
            right_mask = points @ normals[node] > offsets[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                points[~right_mask],
                points[right_mask],
            )
        return cls(normals, offsets)

    def visit(self, pdf: pd.DataFrame, radii: np.ndarray) -> pd.DataFrame:
        """Replicate each row to every ``cell`` within its radius. Radius 0 gives its own cell."""
        points = pdf[RADAR_AXES].to_numpy()
        row_indices = np.arange(len(pdf))
        nodes = np.ones(len(pdf), dtype=np.int64)
        for _ in range(len(self.offsets).bit_length() - 1):
            projections = (points[row_indices] * self.normals[nodes]).sum(axis=1)
            left_mask = projections - radii[row_indices] <= self.offsets[nodes]
            right_mask = projections + radii[row_indices] > self.offsets[nodes]
            row_indices = np.concatenate(
                [row_indices[left_mask], row_indices[right_mask]]
            )
            nodes = np.concatenate([2 * nodes[left_mask], 2 * nodes[right_mask] + 1])
        return pdf.iloc[row_indices].assign(reach=radii[row_indices], cell=nodes)


def _find_k_nearest(
    queries: pd.DataFrame, candidates: pd.DataFrame, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of the ``k`` nearest candidates for each query.

    Candidates with the same ``player_id`` as the query get an infinite distance.
    """
    k = min(k, len(candidates))
    block_size = max(1, _BLOCK_DISTANCES // len(candidates))
    indices, distances = [], []
    for start in range(0, len(queries), block_size):
        query_block = queries.iloc[start : start + block_size]
        diffs = (
            query_block[[axis]].to_numpy() - candidates[axis].to_numpy()
            for axis in RADAR_AXES
        )
        squared_distances = sum(diff * diff for diff in diffs)
        squared_distances[
            query_block[["player_id"]].to_numpy() == candidates["player_id"].to_numpy()
        ] = np.inf
        indices.append(np.argpartition(squared_distances, k - 1, axis=1)[:, :k])
        distances.append(
            np.sqrt(np.take_along_axis(squared_distances, indices[-1], axis=1))
        )
    return np.concatenate(indices), np.concatenate(distances)


def _find_candidate_matches(points: DataFrame, k: int, cell_points: int) -> DataFrame:
    """Return a superset of each point's ``k`` nearest neighbours among other players."""
    num_points = points.count()
    depth = min(_MAX_DEPTH, math.ceil(math.log2(max(num_points / cell_points, 1))))
    sample_size = _SAMPLE_PER_CELL * 2**depth
    sample = (
        points.sample(sample_size / max(num_points, sample_size), seed=0)
        .select(RADAR_AXES)
        .limit(2 * sample_size)
    )
    register_pickle_by_value(__name__)
    cells = Cells.fit(sample.toArrow().to_pandas().to_numpy(), depth)

    def assign_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (cells.visit(batch, np.zeros(len(batch))) for batch in batches)

    def replicate_to_nearby_cells(cell_pdf: pd.DataFrame) -> pd.DataFrame:
        radii = _find_k_nearest(cell_pdf, cell_pdf, k)[1].max(axis=1)
        return cells.visit(cell_pdf, radii + _ROUNDING_TOLERANCE)

    def search_cell(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or candidates.empty:
            return pd.DataFrame()
        indices, distances = _find_k_nearest(queries, candidates, k)
        query_idx, neighbour_idx = np.nonzero(distances < queries[["reach"]].to_numpy())
        neighbours = candidates.iloc[indices[query_idx, neighbour_idx]]
        return queries.iloc[query_idx][_PLAYER_SEASON_KEY].assign(
            other_season=neighbours["season"].to_numpy(),
            other_player_id=neighbours["player_id"].to_numpy(),
            distance=distances[query_idx, neighbour_idx],
        )

    cell_schema = f"{points.schema.toDDL()}, reach double, cell bigint"
    queries = (
        points.mapInPandas(assign_cells, cell_schema)
        .groupBy("cell")
        .applyInPandas(replicate_to_nearby_cells, cell_schema)
    )
    candidates = points.mapInPandas(assign_cells, cell_schema)
    return (
        queries.groupBy("cell")
        .cogroup(candidates.groupBy("cell"))
        .applyInPandas(search_cell, _MATCH_SCHEMA)
    )


def find_nearest_seasons(
    points: DataFrame, k: int = NEIGHBOURS, cell_points: int = CELL_POINTS
) -> DataFrame:
    """Return each player season's ``k`` nearest neighbours among other players, ranked by distance.

    No split can separate identical points, and large groups of them are common (players who barely
    played). Only a few representatives of each group enter the search. The remaining duplicates
    are matched to those representatives at distance 0.
    """
    points = materialize(points.select(*_PLAYER_SEASON_KEY, *RADAR_AXES))
    player_rank = dense_rank().over(
        Window.partitionBy(*RADAR_AXES).orderBy("player_id")
    )
    first_players = points.withColumn("player_no", player_rank).where(
        f"player_no <= {k + 1}"
    )
    representatives = materialize(first_players.drop("player_no"))
    exact_neighbours = top_per_group(
        representatives, RADAR_AXES, _PLAYER_SEASON_KEY, k, "twin_no"
    ).selectExpr(
        *RADAR_AXES,
        "season AS other_season",
        "player_id AS other_player_id",
        "0D AS distance",
    )
    duplicate_matches = lookup_join(
        points.join(representatives, _PLAYER_SEASON_KEY, "left_anti"),
        exact_neighbours,
        RADAR_AXES,
    )
    matches = _find_candidate_matches(representatives, k, cell_points).unionByName(
        duplicate_matches.drop(*RADAR_AXES)
    )
    sort_cols = ["distance", "other_player_id", "other_season"]
    return top_per_group(
        matches, _PLAYER_SEASON_KEY, sort_cols, k, "neighbour_no"
    ).select(
        *_PLAYER_SEASON_KEY,
        "neighbour_no",
        "other_season",
        "other_player_id",
        "distance",
    )


def find_similar_players(totals: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """Return each player season's nearest neighbours by the radar chart's per-game metrics."""
    profiles = totals.where("season IS NOT NULL").withColumns(
        radar_scores(col("games"))
    )
    return find_nearest_seasons(profiles, k)
