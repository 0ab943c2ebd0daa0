"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a direction, and a vector passes it if their cosine similarity reaches a threshold.
Similar vectors tend to pass the same filters. The directions of a product code are all
concatenations of one codeword from each of a few small codebooks. There can be billions, but the
ones a vector passes can be enumerated in time proportional to the number of matches.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

# Each code uses its own Gaussian projection to this many dimensions. The collision probability of
# two vectors then depends only on their angle, not on their dimension or distribution.
_DIMENSIONS = 96
_FILTERS_PER_VECTOR = 4
_COLLISIONS_PER_FILTER = 0.002
_MAX_CODEBOOK_SIZE = 512
_TRIAL_PAIRS = 1000


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero vectors in double precision, avoiding overflow."""
    vectors = vectors / np.abs(vectors).max(axis=-1, keepdims=True).astype(np.float64)
    return vectors / np.sqrt((vectors * vectors).sum(axis=-1, keepdims=True))


@dataclass(frozen=True)
class CapFilters:
    """``codes`` independent product codes, each with ``books`` codebooks of ``words`` codewords."""

    codes: int
    books: int
    words: int
    height: float
    seed: int

    @classmethod
    def design(
        cls, num_vectors: int, min_cosine: float, recall: float, seed: int
    ) -> "CapFilters":
        """Build filters selective enough that most of ``num_vectors`` unrelated vectors share none.

        Uses enough codes for a pair at exactly ``min_cosine`` to share a filter with probability
        ``recall``, as estimated on random pairs. More similar pairs have higher recall.
        """
        cap_fraction = _COLLISIONS_PER_FILTER / max(num_vectors, 100)
        num_filters = _FILTERS_PER_VECTOR / cap_fraction
        num_codebooks = next(
            n for n in (2, 3, 4, 6, 8) if num_filters <= _MAX_CODEBOOK_SIZE**n
        )
        single_code = cls(
            1,
            num_codebooks,
            math.ceil(num_filters ** (1 / num_codebooks)),
            _cap_height(cap_fraction),
            seed,
        )

        anchors, noise = np.random.default_rng(seed).standard_normal(
            (2, _TRIAL_PAIRS, _DIMENSIONS)
        )
        neighbors = min_cosine * anchors + math.sqrt(1 - min_cosine**2) * noise
        matches = [
            set(zip(*single_code.list_decode(normalize_rows(vectors), 0)))
            for vectors in (anchors, neighbors)
        ]
        num_collisions = len({row for row, _ in matches[0] & matches[1]})
        miss_rate = 1 - (num_collisions + 1) / (_TRIAL_PAIRS + 2)
        return replace(
            single_code, codes=math.ceil(math.log(1 - recall) / math.log(miss_rate))
        )

    def codebooks(self, code_index: int) -> np.ndarray:
        """Generate a code's codebooks. Concatenating one codeword from each gives a unit vector."""
        shape = (self.books, self.words, _DIMENSIONS // self.books)
        codewords = np.random.default_rng([self.seed, code_index, 1]).standard_normal(
            shape
        )
        return np.float32(normalize_rows(codewords) / math.sqrt(self.books))

    def project(self, vectors: np.ndarray, code_index: int) -> np.ndarray:
        """Apply a code's Gaussian random projection and normalize the result."""
        rng = np.random.default_rng([self.seed, code_index, 2])
        return normalize_rows(
            vectors @ rng.standard_normal((vectors.shape[1], _DIMENSIONS))
        )

    def list_decode(
        self, projected: np.ndarray, code_index: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and filter ID for every filter that each projected vector passes.

        A partial codeword sequence is pruned once the best codewords of the remaining codebooks
        cannot bring it to the threshold. A vector that passes no filter is assigned its nearest.
        """
        subvectors = (
            np.float32(projected)
            .reshape(len(projected), self.books, -1)
            .transpose(1, 0, 2)
        )
        scores = subvectors @ self.codebooks(code_index).transpose(0, 2, 1)
        max_scores = scores.max(axis=2, keepdims=True)
        slack = np.maximum(max_scores.sum(axis=0)[:, 0] - self.height, 0)
        rows = np.arange(len(projected))
        filter_ids = np.zeros(len(projected), np.int64)
        for score_gaps in max_scores - scores:
            candidate_ids, codeword_ids = np.divmod(
                np.flatnonzero(score_gaps[rows] <= slack[:, None]), self.words
            )
            rows = rows[candidate_ids]
            filter_ids = filter_ids[candidate_ids] * self.words + codeword_ids
            slack = slack[candidate_ids] - score_gaps[rows, codeword_ids]
        return rows, filter_ids


def _cap_height(cap_fraction: float) -> float:
    """Return the cosine threshold of a cap that covers ``cap_fraction`` of the sphere."""
    angles = np.linspace(0, np.pi, 20_001)
    cumulative_area = np.cumsum(np.sin(angles) ** (_DIMENSIONS - 2))
    return math.cos(
        angles[np.searchsorted(cumulative_area, cap_fraction * cumulative_area[-1])]
    )
