"""Detect benchmark contamination in documents using sliding-window SimHash.

For each distinct item length, windows with that many words are fingerprinted. Multi-index hashing
retrieves all items of that length within a Hamming radius, and each candidate is verified by exact
weighted Jaccard similarity over shingles. The benchmark is broadcast, so document text is never
shuffled. A text shorter than an item is treated as a single window.

A window is fingerprinted only if enough of its weight comes from shingles in the benchmark. That
fraction is an upper bound on its similarity to any item, so this prefilter never drops a match.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regsnap.llm.arrays import sizes_to_bounds, segment_ids, concat_ranges
from regsnap.llm.batches import Columns, map_texts
from regsnap.llm.words import TokenizedTexts, letters_and_digits, split_words
from regsnap.operators.lookup import Lookup
from regsnap.operators.reshape import union_all
from regsnap.sources.scratch import checkpoint

# Approximate text size of each broadcast benchmark chunk. Each chunk costs one document scan.
BENCHMARK_CHUNK_BYTES = 16 * 2**20

_SIMHASH_BITS = 64
_WINDOW_BATCH_SIZE = 4096
_SHARE_STEPS = 1024

_LEAK_FIELDS = (
    "item_id: long, start: long, end: long, distance: int, similarity: double"
)


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching a document window to a benchmark item.

    Attributes:
        shingle_words: Words per shingle. A shorter item is a single shingle and must match exactly.
        min_similarity: Minimum weighted Jaccard similarity between the two shingle multisets.
        miss_rate: False negative rate of the SimHash filter for a window at exactly
            ``min_similarity``, assuming uniform shingle weights.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    miss_rate: float = 1e-4

    def radius(self) -> int:
        """Return the maximum Hamming distance allowed between window and item fingerprints."""
        cosine = 2 * self.min_similarity / (1 + self.min_similarity)
        n, p = _SIMHASH_BITS, math.acos(cosine) / math.pi
        probs = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n, 0, -1))
        return n - sum(tail_prob <= self.miss_rate for tail_prob in accumulate(probs))


def compute_simhashes(
    hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray, size: np.ndarray | int
) -> np.ndarray:
    """Compute each shingle window's weighted SimHash. Window starts and ends must be ascending."""
    strides = np.minimum(np.diff(starts, append=(starts + size)[-1]), size)
    covered = concat_ranges(starts, strides)
    offsets = sizes_to_bounds(strides)[:-1]
    bits = np.unpackbits(hashes[covered].view(np.uint8)).reshape(-1, _SIMHASH_BITS)
    signed_weights = (2 * bits.view(np.int8) - 1) * weights[covered, None]
    prefix_sums = np.cumulative_sum(
        signed_weights, axis=0, dtype=np.int32, include_initial=True
    )
    return np.packbits(prefix_sums[offsets + size] > prefix_sums[offsets]).view(
        np.uint64
    )


class HammingIndex:
    """Multi-index hash that finds all stored fingerprints within a Hamming radius.

    Fingerprints are split into ``radius // 2 + 1`` blocks. By the pigeonhole principle, two
    fingerprints within the radius differ by at most one bit in some block, so each is indexed by
    every block value and all of its single-bit variants.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        blocks = np.array_split(
            1 << np.arange(_SIMHASH_BITS, dtype=np.uint64), radius // 2 + 1
        )
        self._masks = [bits.sum() for bits in blocks]
        self._tables = []
        for bits, mask in zip(blocks, self._masks, strict=True):
            variants = (fingerprints & mask)[:, None] ^ np.append(bits, np.uint64(0))
            order = np.argsort(variants, axis=None)
            self._tables.append((variants.ravel()[order], order // variants.shape[1]))

    def within(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query indices, fingerprint indices and distances for pairs within the radius."""
        pairs = []
        for mask, (values, entries) in zip(self._masks, self._tables, strict=True):
            starts = np.searchsorted(values, queries & mask)
            counts = np.searchsorted(values, queries & mask, "right") - starts
            query = segment_ids(sizes_to_bounds(counts))
            entry = entries[concat_ranges(starts, counts)]
            in_radius = (
                np.bitwise_count(queries[query] ^ self._fingerprints[entry])
                <= self._radius
            )
            pairs.append(query[in_radius] * len(self._fingerprints) + entry[in_radius])
        query, entry = np.divmod(
            np.unique(np.concatenate(pairs)), len(self._fingerprints)
        )
        return (
            query,
            entry,
            np.bitwise_count(queries[query] ^ self._fingerprints[entry]),
        )


def _weighted_shingle_counts(
    hashes: np.ndarray, weights: np.ndarray, start: int, size: int
) -> Counter:
    counts = Counter()
    window = slice(start, start + size)
    for shingle, weight in zip(
        hashes[window].tolist(), weights[window].tolist(), strict=True
    ):
        counts[shingle] += weight
    return counts


@dataclass(frozen=True)
class _ShingleWeights:
    """IDF weights for shingles of one width, computed over the whole benchmark.

    Shingles found in many items get lower weights, so shared templates contribute little. Only
    ``shared`` shingles are stored. The last entry of ``values`` is the default for all others.
    """

    shared: np.ndarray
    values: np.ndarray

    def of(self, hashes: np.ndarray) -> np.ndarray:
        start, end = (
            np.searchsorted(self.shared, hashes, side) for side in ("left", "right")
        )
        return self.values[np.where(start < end, start, -1)]


class _ItemIndex:
    """Fingerprint index for items with the same shingle width, grouped by item length."""

    def __init__(
        self, items: pa.Table, width: int, weights: _ShingleWeights, radius: int
    ) -> None:
        self._ids = items["item_id"].to_pylist()
        self._width = width
        sizes = pc.list_value_length(items["hashes"]).to_numpy()
        self._hashes = pc.list_flatten(items["hashes"]).to_numpy().view(np.uint64)
        self._bounds, self._weights = sizes_to_bounds(sizes), weights.of(self._hashes)
        # Order: this chunk's shingles, shared shingles from other chunks, then the default weight.
        local_hashes = pd.unique(self._hashes)
        vocabulary = pd.unique(np.concatenate([local_hashes, weights.shared]))
        self._listed = pd.Index(vocabulary)
        self._own = len(local_hashes)
        self._weight_of = np.append(weights.of(vocabulary), weights.values[-1])
        totals = np.diff(sizes_to_bounds(self._weights)[self._bounds])
        fingerprints = items["fingerprint"].to_numpy().view(np.uint64)
        self._by_size = {}
        for size in np.unique(sizes).tolist():
            rows = np.flatnonzero(sizes == size)
            self._by_size[size] = (
                rows,
                totals[rows].min(),
                HammingIndex(fingerprints[rows], radius),
            )

    def _candidates(
        self,
        hashes: np.ndarray,
        weights: np.ndarray,
        is_known: np.ndarray,
        bounds: np.ndarray,
        min_similarity: float,
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield (window start, window size, item index, distance) for pairs within the radius."""
        # Prefix sums of known weight minus required weight, scaled to integers to stay exact.
        threshold = math.floor(_SHARE_STEPS * min_similarity)
        surplus = sizes_to_bounds(weights * (_SHARE_STEPS * is_known - threshold))
        text_ids = segment_ids(bounds)
        lengths = np.diff(bounds)
        eligible = np.flatnonzero((lengths > 0) & (np.diff(surplus[bounds]) >= 0))
        totals = np.diff(sizes_to_bounds(weights)[bounds])[eligible]
        for size, (items, min_weight, index) in self._by_size.items():
            starts = np.flatnonzero(surplus[size:] >= surplus[:-size])
            starts = starts[text_ids[starts] == text_ids[starts + size - 1]]
            # A shorter text can match only if it has at least min_similarity of an item's weight.
            short = eligible[
                (lengths[eligible] < size)
                & (_SHARE_STEPS * totals >= threshold * min_weight)
            ]
            starts = np.sort(np.concatenate([starts, bounds[short]]))
            for offset in range(0, len(starts), _WINDOW_BATCH_SIZE):
                windows = starts[offset : offset + _WINDOW_BATCH_SIZE]
                sizes = np.minimum(lengths[text_ids[windows]], size)
                window, entry, distances = index.within(
                    compute_simhashes(hashes, weights, windows, sizes)
                )
                yield from zip(
                    windows[window], sizes[window], items[entry], distances, strict=True
                )

    def leaks(
        self, words: TokenizedTexts, min_similarity: float
    ) -> Iterator[tuple[int, dict]]:
        """Yield (text index, leak) for every window that matches an item."""
        hashes, bounds = words.shingles(self._width)
        entries = self._listed.get_indexer(hashes)
        weights = self._weight_of[entries]
        is_known = (entries >= 0) & (entries < self._own)
        candidates = self._candidates(hashes, weights, is_known, bounds, min_similarity)
        for start, size, item_idx, distance in candidates:
            item_start, item_end = self._bounds[item_idx : item_idx + 2]
            window_counts = _weighted_shingle_counts(hashes, weights, start, size)
            item_counts = _weighted_shingle_counts(
                self._hashes, self._weights, item_start, item_end - item_start
            )
            intersection = (window_counts & item_counts).total()
            similarity = intersection / (
                window_counts.total() + item_counts.total() - intersection
            )
            if similarity >= min_similarity:
                text_idx = np.searchsorted(bounds, start, "right") - 1
                first_word = words.bounds[text_idx] + start - bounds[text_idx]
                leak = {
                    "item_id": self._ids[item_idx],
                    "start": words.offsets[first_word],
                }
                leak["end"] = words.end_offsets(first_word + size + self._width - 2)
                yield text_idx, leak | {"distance": distance, "similarity": similarity}


class BenchmarkIndex:
    """Search index over one chunk of a benchmark."""

    def __init__(
        self,
        items: pa.Table,
        weights: Mapping[int, _ShingleWeights],
        config: MatchConfig,
    ) -> None:
        self._min_similarity = config.min_similarity
        self._groups = []
        for width in np.unique(items["width"].to_numpy()).tolist():
            group_items = items.filter(pc.equal(items["width"], width))
            self._groups.append(
                _ItemIndex(group_items, width, weights[width], config.radius())
            )

    def search(self, texts: Sequence[str]) -> Columns:
        """Return each text's ``leaks``: the most similar window per item, the earliest on ties."""
        words = split_words(texts, letters_and_digits)
        best_leaks: list[dict] = [{} for _ in texts]
        for index in self._groups:
            for text_idx, leak in index.leaks(words, self._min_similarity):
                current_best = best_leaks[text_idx].setdefault(leak["item_id"], leak)
                if leak["similarity"] > current_best["similarity"]:
                    best_leaks[text_idx][leak["item_id"]] = leak
        return {"leaks": [list(leaks.values()) for leaks in best_leaks]}


def _shingle_items(
    items: DataFrame,
    shingle_words: int,
    weights: Mapping[int, _ShingleWeights] | None = None,
) -> DataFrame:
    """Compute each item's shingle ``width`` and ``hashes``, dropping items with no words.

    ``fingerprint`` is 0 unless weights are provided.
    """

    def compute_shingles(texts: Sequence[str]) -> Columns:
        words = split_words(texts, letters_and_digits)
        widths = np.minimum(words.counts(), shingle_words)
        sizes = (words.counts() - widths + 1) * (widths > 0)
        bounds = sizes_to_bounds(sizes)
        hashes = np.zeros(bounds[-1], np.uint64)
        fingerprints = np.zeros(len(texts), np.uint64)
        for width in np.unique(widths[widths > 0]).tolist():
            rows = np.flatnonzero(widths == width)
            width_hashes, starts = words.shingles(width)
            windows = starts[rows], sizes[rows]
            hashes[concat_ranges(bounds[rows], sizes[rows])] = width_hashes[
                concat_ranges(*windows)
            ]
            if weights:
                fingerprints[rows] = compute_simhashes(
                    width_hashes, weights[width].of(width_hashes), *windows
                )
        hash_lists = pa.ListArray.from_arrays(bounds, hashes.view(np.int64))
        return {
            "width": widths,
            "hashes": hash_lists,
            "fingerprint": fingerprints.view(np.int64),
        }

    shingles = map_texts(
        "text", compute_shingles, "width long, hashes array<long>, fingerprint long"
    )
    shingled = items.select("item_id", shingles.alias("shingles")).select(
        "item_id", "shingles.*"
    )
    return shingled.where(F.col("width") > 0)


def _weights(items: DataFrame, shingle_words: int) -> dict[int, _ShingleWeights]:
    """Compute IDF weights for each shingle width in a single aggregation."""
    # Append a null sentinel to every item, so the null count is the number of items per width.
    shingle_hash = F.explode(
        F.array_append(F.array_distinct("hashes"), F.lit(None).cast("long"))
    )
    shingles = _shingle_items(items, shingle_words).select(
        "width", shingle_hash.alias("hash")
    )
    counts = shingles.groupBy("width", "hash").count()
    counts = counts.where((F.col("count") > 1) | F.isnull("hash")).toArrow()
    weights = {}
    for total in counts.filter(pc.is_null(counts["hash"])).to_pylist():
        shared = counts.filter(pc.equal(counts["width"], total["width"])).drop_null()
        hashes = shared["hash"].to_numpy().view(np.uint64)
        order = np.argsort(hashes)
        inv_freq = total["count"] / np.append(shared["count"].to_numpy()[order], 1)
        weights[total["width"]] = _ShingleWeights(
            hashes[order], (1 + np.log2(inv_freq)).astype(np.int8)
        )
    return weights


def _build_indexes(
    benchmark: DataFrame, config: MatchConfig, chunk_bytes: int
) -> Iterator[BenchmarkIndex]:
    items = (
        benchmark.select(F.col("item_id").cast("long"), "text")
        .dropna(subset="text")
        .distinct()
    )
    total_bytes = items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1
    num_chunks = math.ceil(total_bytes / chunk_bytes)
    weights = _weights(items, config.shingle_words)
    for chunk_idx in range(num_chunks):
        chunk_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), num_chunks) == chunk_idx
        )
        fingerprinted = _shingle_items(
            chunk_items, config.shingle_words, weights
        ).toArrow()
        yield BenchmarkIndex(fingerprinted, weights, config)


def _search_column(index: BenchmarkIndex) -> Column:
    return map_texts(
        "text", index.search, f"leaks array<struct<{_LEAK_FIELDS}>>"
    ).alias("found")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    chunk_bytes: int = BENCHMARK_CHUNK_BYTES,
) -> DataFrame:
    """Return one row per document and benchmark item found anywhere in its text.

    Matching ignores case, punctuation and whitespace. Texts and items that are null or have no
    words never match. A text with fewer words than an item is compared with it as a whole. Each
    document row is searched independently, even if its id is null or duplicated. Duplicate items
    count once, distinct items with the same text are all reported, and other columns are ignored.

    Args:
        docs: DataFrame with ``doc_id`` and ``text``.
        benchmark: DataFrame with ``item_id`` and ``text``.
        config: Shingle size and match thresholds.
        chunk_bytes: Approximate benchmark bytes searched per scan. Does not affect the result.

    Returns:
        ``doc_id``, ``item_id``, the window's ``start`` (inclusive) and ``end`` (exclusive) code
        point offsets, the Hamming ``distance`` and the ``similarity``.
    """
    return union_all(
        docs.select("doc_id", _search_column(index)).select(
            "doc_id", F.inline("found.leaks")
        )
        for index in _build_indexes(benchmark, config, chunk_bytes)
    )


def summarize_contamination(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, ``n_items`` matched and best match.

    Ties are broken by the smallest ``item_id``. Leaks are joined on ``doc_id``, so rows with the
    same id get the same leaks and rows with a null id get none.
    """
    best_match = F.min(
        F.struct(-F.col("similarity"), "item_id", "start", "end", "similarity")
    )
    summary = leaks.groupBy("doc_id").agg(
        F.count_distinct("item_id").alias("n_items"), best_match.alias("closest")
    )
    return (
        Lookup(summary, "doc_id")
        .join(docs.select("doc_id"), "left")
        .select(
            "doc_id",
            F.isnotnull("closest").alias("contaminated"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            *[f"closest.{name}" for name in ("item_id", "start", "end", "similarity")],
        )
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    chunk_bytes: int = BENCHMARK_CHUNK_BYTES,
) -> DataFrame:
    """Drop rows whose own text has a :func:`find_leaks` match and return the rest unchanged."""
    for chunk_idx, index in enumerate(_build_indexes(benchmark, config, chunk_bytes)):
        # Checkpoint between chunks so that a task holds only one index at a time.
        docs = checkpoint(docs) if chunk_idx else docs
        searched = docs.select(F.struct("*").alias("document"), _search_column(index))
        docs = searched.where(F.size("found.leaks") == 0).select("document.*")
    return docs
