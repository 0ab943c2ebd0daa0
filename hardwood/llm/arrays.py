"""Small NumPy and Arrow helpers for the code that runs inside tasks."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where stretches of these lengths begin when laid end to end, and where the last ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices ``start .. start + length - 1`` of all stretches, one after another."""
    edges = lengths_to_offsets(lengths)
    return np.repeat(starts - edges[:-1], lengths) + np.arange(edges[-1])


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of all lists in one array, and the bounds of each list in it."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def to_padded_matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    """One row per list, filled up with zeros."""
    values, edges = flatten_lists(lists)
    matrix = np.zeros((len(lists), width), values.dtype)
    matrix[np.arange(width) < np.diff(edges)[:, None]] = values
    return matrix


def iter_group_slices(*keys: np.ndarray) -> Iterator[slice]:
    """The longest stretches over which none of the keys changes."""
    changes = np.flatnonzero(np.any([key[1:] != key[:-1] for key in keys], axis=0)) + 1
    edges = [0, *changes.tolist(), len(keys[0])]
    return (slice(start, end) for start, end in pairwise(edges) if start < end)


def iter_batch_slices(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Stretches whose sizes add up to less than ``budget``, not counting each one's last item."""
    return iter_group_slices(lengths_to_offsets(sizes)[:-1] // budget)
