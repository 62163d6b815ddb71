"""Partition text into shards so that all occurrences of a byte window are co-located.

Each window has an *anchor* (minimizer), a substring determined only by the window's content.
Documents are grouped into blocks, and each block reports its distinct anchors. An anchor found in
only one document cannot be part of a duplicate, so its windows are dropped. Other windows are
sharded by the page where their anchor first occurs, which keeps a duplicated passage in one
contiguous segment.

An anchor shared by very many documents is *salted* across several shards. Salted shards have odd
ids, and the windows they retain must still be compared across shards.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regsnap.llm.arrays import (
    sizes_to_bounds,
    splitmix64,
    segment_ids,
    run_bounds,
    find_true_runs,
)
from regsnap.llm.batches import Columns, arrow_schema, map_groups
from regsnap.llm.suffix_array import uint64_windows

PIECE_SCHEMA = "doc_id long, version long, start long, bytes binary"

_PAGE_BYTES = 2048
_WINDOW_BATCH_SIZE = 2**15
_POSITION_BITS = 32
_PROBE_BYTES = 7

# Anchors are shuffled as packed records, many per row. A hash collision only costs a comparison.
_REPORT_DTYPE = np.dtype([("anchor", "<u4"), ("page", "<u2"), ("documents", "<u2")])
_ROUTE_DTYPE = np.dtype([("anchor", "<u4"), ("home", "<u4"), ("doublings", "u1")])
_PACKED_RECORDS_SCHEMA = "block long, bucket long, records binary"


@dataclass(frozen=True)
class ShardingConfig:
    """Size limits that bound per-task memory. They do not affect results.

    Attributes:
        block_anchors: Target number of anchors per document block and per hash bucket.
        shard_bytes: Bytes of text to suffix-sort at once.
        shard_documents: Document count above which an anchor is salted across shards.
    """

    block_anchors: int = 600_000
    shard_bytes: int = 2**21
    shard_documents: int = 256


def optimal_anchor_length(length: int) -> int:
    """Return the long-anchor length that minimizes anchor density for the given window length."""
    return min(length, (length + 1 + _PROBE_BYTES) // 2)


def concat_bytes(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate a binary column, returning the byte array and the bounds of each value."""
    values = column.to_pylist()
    return np.frombuffer(b"".join(values), np.uint8), sizes_to_bounds(
        [len(value) for value in values]
    )


def window_start_mask(bounds: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of positions where a full window fits before the end of the piece."""
    sizes = np.diff(bounds)
    window_counts = np.maximum(sizes - length + 1, 0)
    run_lengths = np.column_stack([window_counts, sizes - window_counts]).ravel()
    return np.repeat(np.tile([True, False], len(sizes)), run_lengths)


def slice_pieces(
    pieces: pa.Table,
    data: np.ndarray,
    bounds: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> dict:
    """Slice ranges of the concatenated bytes into new pieces with document-relative offsets."""
    rows = np.searchsorted(bounds, starts, "right") - 1
    buffer = data.tobytes()
    return {
        "doc_id": pieces["doc_id"].to_numpy()[rows],
        "version": pieces["version"].to_numpy()[rows],
        "start": pieces["start"].to_numpy()[rows] + starts - bounds[rows],
        "bytes": [
            buffer[a:b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)
        ],
    }


def _doc_ids_at(
    pieces: pa.Table, bounds: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    return pieces["doc_id"].to_numpy()[np.searchsorted(bounds, positions, "right") - 1]


def _pack_records(
    blocks: np.ndarray, buckets: np.ndarray, records: np.ndarray
) -> Columns:
    """Pack each run of records with the same block and bucket into one binary row."""
    bounds = run_bounds(blocks, buckets)
    buffers = [
        None,
        pa.py_buffer(bounds * records.itemsize),
        pa.py_buffer(records.tobytes()),
    ]
    packed = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)
    return {
        "block": blocks[bounds[:-1]],
        "bucket": buckets[bounds[:-1]],
        "records": packed,
    }


def _unpack_records(
    packed: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the unpacked records, their block ids and their anchor keys (bucket and hash)."""
    data, bounds = concat_bytes(packed["records"])
    records = data.view(dtype)
    rows = segment_ids(bounds // dtype.itemsize)
    keys = packed["bucket"].to_numpy()[rows] << 32 | records["anchor"]
    return records, packed["block"].to_numpy()[rows], keys


@dataclass(frozen=True)
class _AnchorMatcher:
    """Selects window anchors, matches them in hash buckets and assigns the windows to shards."""

    length: int
    anchor_bytes: int
    buckets: int
    shard_documents: int

    def _codes(self, words: np.ndarray, positions: np.ndarray) -> np.ndarray:
        last_offset = max(self.anchor_bytes - 8, 0)
        unused_bits = 8 * max(8 - self.anchor_bytes, 0)
        hashes = np.zeros(len(positions), np.uint64)
        for offset in [*range(0, last_offset, 8), last_offset]:
            hashes = splitmix64(hashes ^ words[positions + offset] << unused_bits)
        return ((hashes >> 32) % self.buckets << 32 | hashes & 0xFFFFFFFF).astype(
            np.int64
        )

    def _choose(self, words: np.ndarray, num_windows: int) -> np.ndarray:
        """Return the anchor start position for each of the first ``num_windows`` windows.

        Uses the mod-minimizer (Groot Koerkamp and Pibiri, 2024): the offset of the short substring
        with the smallest hash, leftmost on ties, modulo the number of valid anchor offsets. More
        adjacent windows share a long anchor this way than when minimizing the anchor's own hash.
        """
        probe_bytes = min(_PROBE_BYTES, self.anchor_bytes)
        num_probes = self.length - probe_bytes + 1
        num_offsets = self.length - self.anchor_bytes + 1
        multiplier = (0x9E3779B97F4A7C15 << 8 * (8 - probe_bytes)) % 2**64
        min_hashes = (
            words[: num_windows + num_probes - 1] * multiplier
            >> _POSITION_BITS
            << _POSITION_BITS
        )
        positions = np.arange(len(min_hashes), dtype=np.uint32)
        min_hashes |= positions
        covered = 1
        while covered < num_probes:
            step = min(covered, num_probes - covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        min_positions = min_hashes.astype(np.uint32)
        return (
            min_positions
            - (min_positions - positions[:num_windows]) // num_offsets * num_offsets
        )

    def _runs(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return bounds and keys for runs of windows sharing an anchor (-1 if no window fits)."""
        words = uint64_windows(data)
        is_window_start = window_start_mask(bounds, self.length)
        num_windows = len(data) - self.length + 1
        starts, keys = [], []
        for offset in range(0, num_windows, _WINDOW_BATCH_SIZE):
            end = min(offset + _WINDOW_BATCH_SIZE, num_windows)
            anchor_starts = self._choose(words[offset:], end - offset)
            run_starts = run_bounds(anchor_starts, is_window_start[offset:end])[:-1]
            batch_keys = np.where(
                is_window_start[offset + run_starts],
                self._codes(words[offset:], anchor_starts[run_starts]),
                -1,
            )
            key_changes = run_bounds(batch_keys)[:-1]
            starts.append(offset + run_starts[key_changes])
            keys.append(batch_keys[key_changes])
        return np.concatenate([*starts, [num_windows]]), np.concatenate(keys)

    def report(self, pieces: pa.Table) -> Columns:
        """Return each distinct anchor in a block with its first page and document count."""
        pieces = pieces.sort_by(
            [(name, "ascending") for name in ("doc_id", "version", "start")]
        )
        data, bounds = concat_bytes(pieces["bytes"])
        runs, keys = self._runs(data, bounds)
        order = np.argsort(keys, kind="stable")[np.count_nonzero(keys < 0) :]
        doc_ids = _doc_ids_at(pieces, bounds, runs[:-1])[order]
        keys = keys[order]
        group_bounds = run_bounds(keys)
        doc_counts = np.diff(np.searchsorted(run_bounds(keys, doc_ids), group_bounds))
        keys = keys[group_bounds[:-1]]
        records = np.empty(len(keys), _REPORT_DTYPE)
        records["anchor"] = keys
        records["page"] = runs[order[group_bounds[:-1]]] // _PAGE_BYTES
        records["documents"] = np.minimum(doc_counts, np.iinfo(np.uint16).max)
        return _pack_records(
            np.full(len(keys), pieces["block"][0].as_py()), keys >> 32, records
        )

    def route(self, reports: pa.Table) -> Iterator[Columns]:
        """Yield each block's shard routes for anchors that occur in more than one document."""
        reports = reports.sort_by([("block", "ascending"), ("bucket", "ascending")])
        records, blocks, keys = _unpack_records(reports, _REPORT_DTYPE)
        order = np.argsort(keys, kind="stable")
        group_bounds = run_bounds(keys[order])
        group_ids = np.empty(len(keys), np.intp)
        group_ids[order] = segment_ids(group_bounds)
        doc_counts = np.bincount(group_ids, records["documents"])
        shared = np.flatnonzero(doc_counts[group_ids] > 1)
        shared_groups = group_ids[shared]
        blocks = blocks[shared]
        first_indices = np.searchsorted(shared, order[group_bounds[shared_groups]])
        first_pages = (
            blocks[first_indices] << 16 | records["page"][shared[first_indices]]
        )
        routes = np.empty(len(shared), _ROUTE_DTYPE)
        routes["anchor"], routes["home"] = records["anchor"][shared], splitmix64(
            first_pages
        )
        # Power-of-two salt counts keep adjacent anchors co-located despite small count differences.
        num_salts = np.maximum(doc_counts[shared_groups] / self.shard_documents, 1)
        routes["doublings"] = np.ceil(np.log2(num_salts))
        yield _pack_records(blocks, keys[shared] >> 32, routes)

    def deal(self, pieces: pa.Table, routes: pa.Table) -> Columns:
        """Split a block into segments of consecutive windows routed to the same shard."""
        data, bounds = concat_bytes(pieces["bytes"])
        runs, keys = self._runs(data, bounds)
        records, _, route_keys = _unpack_records(routes, _ROUTE_DTYPE)
        route_indices = pd.Index(route_keys).get_indexer(keys)
        shared = np.flatnonzero(route_indices >= 0)
        route = records[route_indices[shared]]
        num_salts = 1 << route["doublings"].astype(np.uint64)
        salt = splitmix64(_doc_ids_at(pieces, bounds, runs[shared])) % num_salts
        shards = np.full(len(keys), -1)
        shards[shared] = splitmix64(
            splitmix64(route["home"]) + num_salts + salt
        ) >> 2 << 1 | (num_salts > 1)
        starts, ends = find_true_runs(shards >= 0, shards)
        segments = slice_pieces(
            pieces, data, bounds, runs[starts], runs[ends] + self.length - 1
        )
        return segments | {"shard": shards[starts]}


def find_shared_segments(
    pieces: DataFrame,
    total_bytes: int,
    length: int,
    anchor_bytes: int,
    sharding: ShardingConfig,
) -> DataFrame:
    """Return segments whose windows may occur in multiple documents, each with its ``shard``.

    Args:
        pieces: Rows matching ``PIECE_SCHEMA``, each at least one window long.
        total_bytes: Total size of the pieces in bytes.
        length: Window length in bytes. Must be at least 2.
        anchor_bytes: Anchor length in bytes. Longer anchors are more selective, but more numerous.
        sharding: Size limits that bound per-task memory.
    """
    num_blocks = math.ceil(
        2 * total_bytes / (length - anchor_bytes + 2) / sharding.block_anchors
    )
    matcher = _AnchorMatcher(length, anchor_bytes, num_blocks, sharding.shard_documents)
    packed_schema = arrow_schema(_PACKED_RECORDS_SCHEMA)
    segment_schema = arrow_schema(f"{PIECE_SCHEMA}, shard long")

    def report_anchors(block: pa.Table) -> pa.Table:
        return pa.table(matcher.report(block), packed_schema)

    def assign_shards(block: pa.Table, routes: pa.Table) -> pa.Table:
        return pa.table(matcher.deal(block, routes), segment_schema)

    blocks = pieces.withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), num_blocks)
    ).groupBy("block")
    routes = map_groups(
        blocks.applyInArrow(report_anchors, _PACKED_RECORDS_SCHEMA),
        "bucket",
        matcher.route,
        _PACKED_RECORDS_SCHEMA,
    )
    return blocks.cogroup(routes.groupBy("block")).applyInArrow(
        assign_shards, f"{PIECE_SCHEMA}, shard long"
    )
