"""NumPy helpers for ragged arrays, stored as consecutive segments of one flat array.

*Bounds* are the segment offsets: segment ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

import numpy as np


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 finaliser."""
    hashes = values.astype(np.uint64)
    hashes += 0x9E3779B97F4A7C15
    hashes ^= hashes >> 30
    hashes *= 0xBF58476D1CE4E5B9
    hashes ^= hashes >> 27
    hashes *= 0x94D049BB133111EB
    hashes ^= hashes >> 31
    return hashes


def sizes_to_bounds(sizes) -> np.ndarray:
    """Convert segment sizes to bounds, i.e. their prefix sums with a leading zero."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=bounds[1:])
    return bounds


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def reduce_segments(
    ufunc: np.ufunc, values: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Reduce each segment with a ufunc such as ``np.add``. Empty segments reduce to 0."""
    reduced = np.zeros((len(bounds) - 1, *values.shape[1:]), values.dtype)
    non_empty = np.flatnonzero(np.diff(bounds))
    reduced[non_empty] = ufunc.reduceat(values, bounds[non_empty], axis=0)
    return reduced


def run_bounds(first: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """Return the bounds of the maximal runs over which every column is constant."""
    is_boundary = np.ones(len(first) + 1, bool)
    is_boundary[1:-1] = first[1:] != first[:-1]
    for column in others:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def find_true_runs(
    mask: np.ndarray, *group_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the maximal runs of true values with constant group keys."""
    bounds = run_bounds(mask, *group_keys)
    is_true_run = mask[bounds[:-1]]
    return bounds[:-1][is_true_run], bounds[1:][is_true_run]


def label_components(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node in ``range(num_nodes)`` with the smallest node in its connected component."""
    root = np.arange(num_nodes)
    while (unmerged := root[left] != root[right]).any():
        left = root[left[unmerged]]
        right = root[right[unmerged]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
    return root
