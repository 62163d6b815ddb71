"""Exact substring deduplication across documents using sharded suffix arrays.

All occurrences of a byte window are routed to the same shard. Suffixes that start with the same
window are adjacent in that shard's suffix array, and every occurrence outside the earliest document
is a duplicate.

Very frequent passages are salted across several shards, each of which keeps its own earliest
occurrence. These are deduplicated in further passes, each leaving about 1% of the occurrences.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regsnap.llm.arrays import find_true_runs
from regsnap.llm.batches import Columns, map_groups
from regsnap.llm.groups import merge_spans
from regsnap.llm.substring_shards import (
    PIECE_SCHEMA,
    ShardingConfig,
    slice_pieces,
    concat_bytes,
    find_shared_segments,
    optimal_anchor_length,
    window_start_mask,
)
from regsnap.llm.suffix_array import build_plcp_array, build_suffix_array
from regsnap.sources.scratch import checkpoint

MIN_REPEAT_BYTES = 50

# ``version`` is a hash of the text that distinguishes rows with the same id.
_DOCUMENT_KEY = ["doc_id", "version"]


def _repeated_window_mask(
    data: np.ndarray, ranks: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of positions whose window also occurs at a position with a smaller rank."""
    suffix_array = build_suffix_array(data)
    is_group_start = build_plcp_array(data, suffix_array)[suffix_array] < length
    suffix_doc_ranks = ranks[suffix_array]
    min_ranks = np.minimum.reduceat(suffix_doc_ranks, np.flatnonzero(is_group_start))
    is_duplicate = np.empty(len(data), bool)
    is_duplicate[suffix_array] = (
        suffix_doc_ranks > min_ranks[np.cumsum(is_group_start, dtype=np.int32) - 1]
    )
    return is_duplicate


def _resolve_segments(stretches: pa.Table, length: int) -> Iterator[Columns]:
    """Yield spans to remove (``end`` is set) and pieces for the next pass (``bytes`` is set)."""
    data, bounds = concat_bytes(stretches["bytes"])
    sizes = np.diff(bounds)
    is_window_start = window_start_mask(bounds, length)
    _, ranks = np.unique(stretches["doc_id"].to_numpy(), return_inverse=True)
    # Rank windows that cross a segment boundary last, so they never count as an earlier occurrence.
    ranks = np.where(
        is_window_start, np.repeat(ranks.astype(np.int32), sizes), len(sizes)
    )
    is_duplicate = _repeated_window_mask(data, ranks, length)

    def extract_pieces(window_mask: np.ndarray) -> dict:
        starts, ends = find_true_runs(is_window_start & window_mask)
        return slice_pieces(stretches, data, bounds, starts, ends + length - 1)

    duplicates = extract_pieces(is_duplicate)
    ends = duplicates["start"] + np.fromiter(map(len, duplicates["bytes"]), np.int64)
    yield duplicates | {"end": ends, "bytes": pa.nulls(len(ends))}
    is_salted = np.repeat(stretches["shard"].to_numpy() % 2 == 1, sizes)
    unresolved = extract_pieces(is_salted & ~is_duplicate)
    yield unresolved | {"end": pa.nulls(len(unresolved["start"]))}


def _find_repeated_spans(
    documents: DataFrame, length: int, sharding: ShardingConfig
) -> DataFrame:
    """Return the merged byte ``spans`` covered by duplicate windows in each affected document."""
    pieces = documents.filter(
        F.isnotnull("doc_id") & (F.octet_length("bytes") >= length)
    )
    pieces = pieces.withColumn("start", F.lit(0).cast("long"))
    spans = [
        pieces.select(*_DOCUMENT_KEY, "start", F.col("start").alias("end")).filter(
            F.lit(False)
        )
    ]
    anchor_bytes = optimal_anchor_length(length)
    resolve = partial(_resolve_segments, length=length)
    while total_bytes := pieces.agg(F.sum(F.octet_length("bytes"))).first()[0]:
        segments = find_shared_segments(
            pieces, total_bytes, length, anchor_bytes, sharding
        )
        schema = f"{PIECE_SCHEMA}, end long"
        results = checkpoint(
            map_groups(segments, "shard", resolve, schema, sharding.shard_bytes)
        )
        spans.append(results.select(*_DOCUMENT_KEY, "start", "end").dropna())
        pieces = results.drop("end").dropna()
        anchor_bytes = length
    return merge_spans(reduce(DataFrame.union, spans), _DOCUMENT_KEY)


def _remove_byte_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def remove_spans(text: bytes, text_spans: list[dict]) -> bytes:
        starts = [0, *[span["end"] for span in text_spans]]
        ends = [*[span["start"] for span in text_spans], len(text)]
        return b"".join(
            text[start:end] for start, end in zip(starts, ends, strict=True)
        )

    rows = zip(texts, spans.to_pylist(), strict=True)
    return pa.array(
        (remove_spans(text.as_py(), text_spans) for text, text_spans in rows),
        pa.binary(),
    )


def remove_repeated_substrings(
    docs: DataFrame,
    length: int = MIN_REPEAT_BYTES,
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Remove every substring of ``length`` bytes that also occurs under a smaller ``doc_id``.

    Text is processed as UTF-8 bytes, and null is treated as empty. Matches are exact, may overlap
    and never cross document boundaries. They are found in the original input, not in the text left
    after removal, and repeats within a single document are kept. Rows with a null id are unchanged
    and do not affect other rows. Rows with the same id are not deduplicated against each other, and
    each gets the result for its own text.

    Args:
        docs: Rows with an integer ``doc_id`` and a ``text`` of any length. Other columns are
            ignored.
        length: Minimum duplicate length in bytes. Must be at least 2.
        sharding: Size limits that bound per-task memory.

    Returns:
        One row per input row, with ``doc_id``, ``n_bytes``, ``removed`` (maximal byte spans from
        ``start`` inclusive to ``end`` exclusive) and ``kept`` (the remaining bytes). A span
        boundary may fall inside a multi-byte character.
    """
    if length < 2 or sharding.shard_documents < 4:
        raise ValueError("length must be at least 2, and shard_documents at least 4")
    documents = docs.select(
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("version"),
        F.coalesce("text", F.lit("")).cast("binary").alias("bytes"),
    )
    spans = F.coalesce("spans", F.array())
    return documents.join(
        _find_repeated_spans(documents, length, sharding), _DOCUMENT_KEY, "left"
    ).select(
        "doc_id",
        F.octet_length("bytes").cast("long").alias("n_bytes"),
        spans.alias("removed"),
        F.arrow_udf(_remove_byte_spans, "binary")("bytes", spans).alias("kept"),
    )
