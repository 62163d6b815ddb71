"""Suffix array and permuted longest common prefix (PLCP) array construction for one shard.

Implements SA-IS (Nong, Zhang and Chan, 2009). A suffix is *S-type* if it is smaller than the next
suffix and *L-type* if it is larger. An S-type suffix preceded by an L-type suffix is *leftmost
S-type* (LMS). Once the LMS suffixes are sorted, two scans induce the order of all other suffixes.
"""

import numpy as np

from regsnap.llm.arrays import sizes_to_bounds, concat_ranges

_EMPTY = -1

# A scan batches all slots up to the next empty one, or runs sequentially if there are too few.
_MIN_BATCH_SIZE = 48
_MAX_BATCH_SIZE = 2**16

_COMPARISON_BATCH_SIZE = 2**16


def _scan_sequential(
    order: memoryview, prev_buckets: memoryview, heads: memoryview, start: int
) -> int:
    for slot in range(start, min(start + 2 * _MIN_BATCH_SIZE, len(order))):
        suffix = order[slot]
        if (bucket := prev_buckets[suffix]) >= 0:
            order[heads[bucket]] = suffix - 1
            heads[bucket] += 1
    return 2 * _MIN_BATCH_SIZE


def _scan_batch(
    order: np.ndarray, prev_buckets: np.ndarray, heads: np.ndarray, suffixes: np.ndarray
) -> int:
    buckets = prev_buckets.take(suffixes)
    inducing = (buckets >= 0).nonzero()[0]
    inducing = inducing.take(buckets.take(inducing).argsort(kind="stable"))
    buckets = buckets.take(inducing)
    indices = np.arange(len(buckets))
    run_starts = indices.copy()
    run_starts[1:] *= buckets[1:] != buckets[:-1]
    slots = heads.take(buckets) + indices - np.maximum.accumulate(run_starts)
    order[slots] = suffixes.take(inducing) - 1
    np.add.at(heads, buckets, 1)
    return len(suffixes)


def _scan(order: np.ndarray, prev_buckets: np.ndarray, heads: np.ndarray) -> None:
    """Run one induction pass, placing each suffix's predecessor at the head of its bucket.

    Args:
        order: The suffix array, updated in place. Unfilled slots hold ``_EMPTY`` and slots to skip
            hold suffix 0.
        prev_buckets: The bucket of each suffix's predecessor; negative if it is not induced.
        heads: The next slot to fill in each bucket.
    """
    views = memoryview(order), memoryview(prev_buckets), memoryview(heads)
    pos, window_size = 0, _MAX_BATCH_SIZE
    while pos < len(order):
        window = order[pos : pos + window_size]
        min_index = int(window.argmin())
        batch = window[:min_index] if window[min_index] == _EMPTY else window
        if len(batch) < _MIN_BATCH_SIZE:
            n_scanned = _scan_sequential(*views, pos)
        else:
            n_scanned = _scan_batch(order, prev_buckets, heads, batch)
        pos = pos + n_scanned
        window_size = min(8 * n_scanned, _MAX_BATCH_SIZE)


class _SuffixSortLevel:
    """One SA-IS recursion level: a string and its suffix types, with an implicit end sentinel."""

    def __init__(self, symbols: np.ndarray) -> None:
        self.symbols = symbols
        self._sizes = np.bincount(symbols)
        run_ends = np.flatnonzero(symbols[:-1] != symbols[1:])
        is_s_run = np.append(symbols[run_ends] < symbols[run_ends + 1], False)
        is_s_type = np.repeat(
            is_s_run, np.diff(run_ends, prepend=-1, append=len(symbols) - 1)
        )
        self.is_leftmost = np.append(False, is_s_type[1:] & ~is_s_type[:-1])

        s_type_counts = np.bincount(symbols[is_s_type], minlength=len(self._sizes))
        type_counts = np.column_stack(
            [self._sizes - s_type_counts, s_type_counts]
        ).ravel()
        self._smaller_slots = np.repeat(
            np.tile([False, True], len(self._sizes)), type_counts
        )
        # The S-type scan runs backwards, so its buckets are indexed from the end.
        self._larger_before = np.roll(np.where(is_s_type, _EMPTY, symbols), 1)
        self._smaller_before = np.roll(
            np.where(is_s_type, len(self._sizes) - 1 - symbols, _EMPTY), 1
        )
        self._larger_before[0] = _EMPTY

    def induce(self, lms_positions: np.ndarray) -> np.ndarray:
        """Induce the order of all suffixes, which is exact if the given LMS suffixes are sorted."""
        bounds = sizes_to_bounds(self._sizes)
        lms_counts = np.bincount(
            self.symbols[lms_positions], minlength=len(self._sizes)
        )
        order = self._smaller_slots.astype(np.int32) + _EMPTY
        order[concat_ranges(bounds[1:] - lms_counts, lms_counts)] = lms_positions
        order[bounds[self.symbols[-1]]] = len(order) - 1
        bounds[self.symbols[-1]] += 1
        _scan(order, self._larger_before, bounds)
        order = np.where(self._smaller_slots, _EMPTY, order)[::-1].copy()
        _scan(order, self._smaller_before, sizes_to_bounds(self._sizes[::-1]))
        return order[::-1]


def _rank_substrings(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the dense ranks of already sorted substrings."""
    is_new = np.append(False, lengths[1:] != lengths[:-1])
    unresolved = np.flatnonzero(~is_new)[1:]
    offset = 0
    while len(unresolved):
        differs = (
            symbols[starts[unresolved] + offset]
            != symbols[starts[unresolved - 1] + offset]
        )
        is_new[unresolved[differs]] = True
        offset += 1
        unresolved = unresolved[~differs & (lengths[unresolved] > offset)]
    return np.cumsum(is_new)


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of a string of small non-negative integers."""
    if not len(symbols):
        return np.zeros(0, np.int32)
    # NumPy uses radix sort for 16-bit keys.
    level = _SuffixSortLevel(
        symbols.astype(np.int16 if int(symbols.max()) < 2**15 else np.int32)
    )
    lms_positions = np.flatnonzero(level.is_leftmost)
    initial_order = level.induce(
        lms_positions[np.argsort(level.symbols[lms_positions], kind="stable")]
    )
    if len(lms_positions) < 2:
        return initial_order

    sorted_lms = initial_order[level.is_leftmost[initial_order]]
    lms_indices = np.cumsum(level.is_leftmost, dtype=np.int32)[sorted_lms] - 1
    # The last LMS substring ends at the sentinel and is unique, so it gets a length of 0.
    lengths = np.append(np.diff(lms_positions) + 1, 0)
    ranks = _rank_substrings(level.symbols, sorted_lms, lengths[lms_indices])
    if ranks[-1] + 1 < len(ranks):
        reduced = np.empty_like(ranks)
        reduced[lms_indices] = ranks
        sorted_lms = lms_positions[build_suffix_array(reduced)]
    return level.induce(sorted_lms)


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return a zero-padded little-endian uint64 for each byte offset, including the end offset."""
    padded = np.append(data, np.zeros(8, np.uint8))
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def _match_lengths(data: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the common prefix length in bytes for each pair of positions.

    The comparison window grows as fewer pairs remain.
    """
    windows = uint64_windows(data)
    limits = len(data) - np.maximum(left, right)
    lengths = np.zeros(len(left), np.int64)
    active_pairs = np.arange(len(left))
    while len(active_pairs):
        offsets = lengths[active_pairs, None] + 8 * np.arange(
            _COMPARISON_BATCH_SIZE // len(active_pairs) + 1
        )
        offsets = np.minimum(offsets, limits[active_pairs, None])
        diff_bits = (
            windows[left[active_pairs, None] + offsets]
            ^ windows[right[active_pairs, None] + offsets]
        )
        equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - 1)) // 8
        equal_bytes[:, 1:] *= np.logical_and.accumulate(diff_bits[:, :-1] == 0, axis=1)
        lengths[active_pairs] += equal_bytes.sum(axis=1, dtype=np.int64)
        all_equal = equal_bytes[:, -1] == 8
        active_pairs = active_pairs[
            all_equal & (lengths[active_pairs] < limits[active_pairs])
        ]
    return np.minimum(lengths, limits)


def build_plcp_array(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return each suffix's common prefix length with its suffix array predecessor, in text order.

    Where the predecessor simply advances by one, the length shrinks by one, so only irreducible
    positions are compared (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    prev_suffix = np.empty_like(suffix_array)
    prev_suffix[suffix_array] = np.append(len(data), suffix_array)[:-1]
    is_reducible = np.zeros(len(data), bool)
    is_reducible[1:] = (prev_suffix[1:] == prev_suffix[:-1] + 1) & (
        data[:-1] == data[prev_suffix[1:] - 1]
    )
    irreducible = np.flatnonzero(~is_reducible)
    match_ends = np.zeros(len(data), np.int32)
    match_ends[irreducible] = irreducible + _match_lengths(
        data, irreducible, prev_suffix[irreducible]
    )
    return np.maximum.accumulate(match_ends) - np.arange(len(data), dtype=np.int32)
