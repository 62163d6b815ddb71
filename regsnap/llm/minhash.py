"""Near-duplicate detection using an inverted index over MinHash signatures.

Each document is indexed by every (coordinate, value) pair of its signature. Two documents form a
candidate pair if they collide in enough posting lists, and are connected by an edge if the exact
Jaccard similarity of their shingle sets meets the threshold.

- *Prefix merging.* A document that needs ``t`` collisions must have one outside its ``t - 1``
  longest posting lists. Only the remaining lists (its prefix) are merged; collisions in the long
  lists are counted by comparing signatures.
- *Skip merging.* Each document is first compared with the pivot (most central document) of each of
  its lists. The lists are then merged, skipping pairs that are already connected. A cluster of
  near-duplicates costs one comparison per member, and all cross-cluster pairs are still considered.

Posting lists are partitioned into tiles, which limits a task to a few hundred documents at a time
regardless of list length. Tiles of long documents are split further by byte size before the text
is joined in.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regsnap.llm.arrays import sizes_to_bounds, splitmix64, reduce_segments, run_bounds
from regsnap.llm.batches import Columns, map_groups, map_texts, to_matrix
from regsnap.llm.components import connected_components
from regsnap.llm.groups import with_group_totals
from regsnap.llm.words import between_spaces, split_words
from regsnap.operators.lookup import Lookup
from regsnap.sources.scratch import checkpoint

TEXTS_PER_TILE = 256

# Text size limit for each side of a verification tile. May be exceeded by at most one document.
TILE_BYTES = 8 * 2**20


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings that determine whether two texts are near-duplicates.

    Text is split on ASCII whitespace, and only ASCII letters are lowercased. Each text is
    represented by its set of distinct shingles. A text with fewer than ``shingle_words`` words
    produces a single shingle containing all of them.

    Attributes:
        shingle_words: Words per shingle.
        threshold: Minimum Jaccard similarity of two shingle sets, compared exactly.
        coordinates: Length of the MinHash signature.
        miss_rate: Probability that a pair exactly at the threshold has too few collisions (a false
            negative). It drops sharply for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    coordinates: int = 64
    miss_rate: float = 1e-4

    def least_collisions(self) -> int:
        """Return the highest collision count that can be required within ``miss_rate``."""
        n, p = self.coordinates, self.threshold
        pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1))
        return max(1, sum(cdf <= self.miss_rate for cdf in accumulate(pmf)))

    def sketch(self, texts: Sequence[str]) -> Columns:
        """Compute ``n_shingles`` and the MinHash ``signature`` for each text."""
        hashes, bounds = split_words(texts, between_spaces).shingles(self.shingle_words)
        multipliers = splitmix64(np.arange(self.coordinates)) | 1
        min_hashes = np.column_stack(
            [reduce_segments(np.minimum, hashes * m, bounds) for m in multipliers]
        )
        sorted_hashes = (
            np.sort(hashes[start:end]) for start, end in pairwise(bounds.tolist())
        )
        return {
            "n_shingles": [len(run_bounds(shingles)) - 1 for shingles in sorted_hashes],
            "signature": list(min_hashes.view(np.int64)),
        }

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the unhashed shingle set of a text that contains at least one word."""
        words = text.lower().split()
        width = min(self.shingle_words, len(words))
        return set(zip(*[words[offset:] for offset in range(width)], strict=False))


def _text_digest(text: str) -> Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    sketch = map_texts(
        "text", similarity.sketch, "n_shingles long, signature array<long>"
    )
    columns = {
        "digest": _text_digest("text"),
        "n_bytes": F.octet_length("text"),
        "sketch": sketch,
    }
    return checkpoint(
        docs.withColumns(columns).select("doc_id", "digest", "n_bytes", "sketch.*")
    )


def _with_canonical_ids(sketches: DataFrame) -> DataFrame:
    """Map each id that has words to its text ``digest`` and the smallest id with that digest."""
    non_empty = sketches.filter(F.isnotnull("doc_id") & (F.col("n_shingles") > 0))
    digests = non_empty.groupBy("doc_id").agg(F.min("digest").alias("digest"))
    return checkpoint(
        with_group_totals(digests, ["digest"], ["doc_id"], original=("min", "doc_id"))
    )


def _apply_prefix_filter(
    canonical_sketches: DataFrame, min_collisions: int
) -> DataFrame:
    """Keep documents with enough shared posting lists to match, and compute their ``prefix``."""
    postings = canonical_sketches.select(
        "doc_id", F.posexplode("signature").alias("coordinate", "value")
    )
    postings = postings.withColumn("list", F.xxhash64("coordinate", "value")).drop(
        "value"
    )
    list_sizes = (
        postings.groupBy("list").count().withColumn("group_size", F.col("count"))
    )
    entry = F.struct("group_size", "list", "coordinate")
    return (
        Lookup(
            list_sizes.filter(F.col("count") > 1),
            "list",
            rows_per_key="count",
            broadcast=False,
        )
        .join(postings)
        .groupBy("doc_id")
        .agg(
            F.collect_list(entry).alias("lists"),
            F.sum("group_size").alias("centrality"),
        )
        .withColumn("spare", F.size("lists") - min_collisions)
        .filter(F.col("spare") >= 0)
        .withColumn("prefix", F.slice(F.sort_array("lists"), 1, F.col("spare") + 1))
        .select("doc_id", "centrality", "prefix")
    )


def _with_list_pivots(candidates: DataFrame) -> DataFrame:
    """Return entries of prefix lists with two or more documents, each with its pivot (``head``)."""
    entries = candidates.select("doc_id", "component", "centrality", F.inline("prefix"))
    rank = F.struct("centrality", "doc_id", "component")
    entries = entries.drop("group_size")
    return with_group_totals(
        entries, ["list"], ["doc_id"], min_size=2, head=("max", rank)
    )


def _split_group(size: str, tile_texts: int) -> tuple[Column, Column]:
    """Hash-partition a group, returning each document's partition id and all partition ids."""
    num_parts = F.ceil(F.col(size) / tile_texts)
    return F.pmod(F.xxhash64("doc_id"), num_parts), F.sequence(
        F.lit(0).cast("long"), num_parts - 1
    )


def _build_pivot_tiles(postings: DataFrame, tile_texts: int) -> DataFrame:
    """Build tiles that compare each pivot with the other documents in its posting lists."""
    non_pivots = (
        postings.filter(F.col("doc_id") != F.col("head.doc_id"))
        .groupBy("doc_id", F.col("head.doc_id").alias("head"))
        .agg(F.max("group_size").alias("followers"))
    )
    part_id, _ = _split_group("followers", tile_texts)
    members = non_pivots.select(
        F.xxhash64("head", part_id).alias("tile"),
        "head",
        F.explode(F.array("doc_id", "head")),
    )
    return members.distinct().select(
        "tile",
        F.lit(None).cast("array<int>").alias("coordinates"),
        F.col("col").alias("doc_id"),
        F.col("col").alias("component"),
        (F.col("col") == F.col("head")).alias("probes"),
        F.lit(False).alias("stray"),
    )


def _build_unmatched_tiles(postings: DataFrame, tile_texts: int) -> DataFrame:
    """Build tiles that compare documents not connected to a list's pivot with the rest of the list.

    Posting lists with the same pivot overlap heavily, so they are tiled together. ``coordinates``
    records which of those lists each document belongs to.
    """
    pivot_id = F.col("head.doc_id")
    is_unmatched = F.col("component") != F.col("head.component")
    members = postings.groupBy(
        pivot_id.alias("head"), "doc_id", "component", is_unmatched.alias("stray")
    )
    members = checkpoint(members.agg(F.collect_list("coordinate").alias("coordinates")))
    unmatched_count = ("sum", F.col("stray").cast("long"))
    mixed_groups = with_group_totals(
        members, ["head"], ["doc_id"], strays=unmatched_count
    ).filter("strays > 0")
    (row, rows), (column, columns) = _split_group("strays", tile_texts), _split_group(
        "group_size", tile_texts
    )

    def assign_tile(row: Column, column: Column, is_probe: bool) -> Column:
        tile_id = F.xxhash64("head", row, column)
        return F.struct(tile_id.alias("tile"), F.lit(is_probe).alias("probes"))

    build_tiles = F.transform(rows, lambda r: assign_tile(r, column, False))
    probe_tiles = F.transform(columns, lambda c: assign_tile(row, c, True))
    assignments = F.when(F.col("stray"), F.concat(build_tiles, probe_tiles)).otherwise(
        build_tiles
    )
    return mixed_groups.select(
        "coordinates", "doc_id", "component", "stray", F.inline(assignments)
    )


def _count_collisions(tiles: pa.Table, min_collisions: int) -> Iterator[Columns]:
    """Yield the documents in each tile's candidate pairs, with ``partners`` set on the probe side.

    Both sides of a tile are partitioned by byte size, and each partition pair becomes a new tile.
    """
    doc_ids, components, is_probe, is_unmatched, tile_ids = (
        tiles[name].to_numpy()
        for name in ("doc_id", "component", "probes", "stray", "tile")
    )
    coordinates = tiles["coordinates"].to_pylist()
    sizes = tiles["n_bytes"].to_numpy()
    signatures = to_matrix(tiles["signature"])
    prefixes = tiles["prefix"].combine_chunks()
    in_prefix = np.zeros(signatures.shape, bool)
    in_prefix[
        pc.list_parent_indices(prefixes).to_numpy(), prefixes.flatten().to_numpy()
    ] = True
    part_ids = np.zeros(len(tiles), np.int64)
    partners_by_key: dict[int, list[int]] = {}
    for start, end in pairwise(run_bounds(tile_ids)):
        build_rows = start + np.flatnonzero(~is_probe[start:end])
        probe_rows = start + np.flatnonzero(is_probe[start:end])
        for side in (build_rows, probe_rows):
            part_ids[side] = sizes_to_bounds(sizes[side])[:-1] // TILE_BYTES
        for probe in probe_rows:
            is_unconnected = components[build_rows] != components[probe]
            others = build_rows[
                is_unconnected
                & (~is_unmatched[build_rows] | (doc_ids[build_rows] > doc_ids[probe]))
            ]
            collisions = signatures[others] == signatures[probe]
            is_candidate = collisions.sum(axis=1) >= min_collisions
            if coordinates[probe]:
                # Process a pair that shares several prefix lists only in the first of them.
                prefix_collisions = collisions & in_prefix[others] & in_prefix[probe]
                is_candidate &= np.isin(
                    prefix_collisions.argmax(axis=1), coordinates[probe]
                )
            partners = others[is_candidate]
            for first, last in pairwise(run_bounds(part_ids[partners])):
                offset = int(part_ids[probe] << 20 | part_ids[partners[first]]) * len(
                    tiles
                )
                partners_by_key |= dict.fromkeys(
                    (offset + partners[first:last]).tolist(), []
                )
                partners_by_key[offset + probe] = doc_ids[partners[first:last]].tolist()
    part_pairs, rows = np.divmod(np.fromiter(partners_by_key, np.int64), len(tiles))
    yield {
        "tile": tile_ids[rows] ^ part_pairs,
        "doc_id": doc_ids[rows],
        "component": components[rows],
        "partners": list(partners_by_key.values()),
    }


def _confirm_tile(
    members: list[dict], similarity: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield candidate pairs that meet the exact Jaccard threshold, unless already connected."""
    shingle_ids: dict[tuple, int] = {}
    shingle_sets = {}
    for doc_id, text in {
        member["doc_id"]: member["text"] for member in members
    }.items():
        shingles = similarity.shingles(text)
        shingle_sets[doc_id] = np.array(
            [shingle_ids.setdefault(s, len(shingle_ids)) for s in shingles]
        )
    components = {member["doc_id"]: member["component"] for member in members}
    num, denom = Fraction(str(similarity.threshold)).as_integer_ratio()
    for member in filter(lambda member: member["partners"], members):
        left = member["doc_id"]
        in_left = np.zeros(len(shingle_ids), bool)
        in_left[shingle_sets[left]] = True
        connected = {components[left]}
        for right in member["partners"]:
            if components[right] not in connected:
                overlap = int(np.count_nonzero(in_left[shingle_sets[right]]))
                if denom * overlap >= num * (
                    len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
                ):
                    connected.add(components[right])
                    yield left, right
        merged_id = components[left]
        components = {
            node: merged_id if old_id in connected else old_id
            for node, old_id in components.items()
        }


def _find_verified_edges(
    tiles: DataFrame, signatures: Lookup, texts: Lookup, similarity: SimilarityConfig
) -> DataFrame:
    """Return verified edges. Text is shuffled only to tiles where its document is a candidate."""

    def find_candidates(table: pa.Table) -> Iterator[Columns]:
        return _count_collisions(table, similarity.least_collisions())

    def verify_candidates(table: pa.Table) -> Iterator[Columns]:
        bounds = pairwise(run_bounds(table["tile"].to_numpy()).tolist())
        members = (table[start:end].to_pylist() for start, end in bounds)
        edges = [edge for tile in members for edge in _confirm_tile(tile, similarity)]
        yield {
            "left": [left for left, _ in edges],
            "right": [right for _, right in edges],
        }

    schema = "tile long, doc_id long, component long, partners array<long>"
    candidates = checkpoint(
        map_groups(signatures.join(checkpoint(tiles)), "tile", find_candidates, schema)
    )
    return checkpoint(
        map_groups(
            texts.join(candidates), "tile", verify_candidates, "left long, right long"
        )
    )


def _find_components(
    docs: DataFrame,
    canonical_sketches: DataFrame,
    similarity: SimilarityConfig,
    tile_texts: int,
) -> DataFrame:
    """Return ``node`` and ``component`` for each canonical document that has a near-duplicate."""
    candidates = checkpoint(
        _apply_prefix_filter(canonical_sketches, similarity.least_collisions())
    )
    prefixes = candidates.select("doc_id", F.col("prefix.coordinate").alias("prefix"))
    # A large cluster's pivot appears in many tiles; the lookups spread this hot key across tasks.
    signatures = Lookup(
        prefixes.join(canonical_sketches, "doc_id"), "doc_id", broadcast=False
    )
    candidate_docs = Lookup(
        signatures.entries.select("doc_id", "digest"), "doc_id"
    ).join(docs)
    candidate_docs = candidate_docs.filter(_text_digest("text") == F.col("digest"))
    texts = Lookup(
        candidate_docs.select("doc_id", F.col("text").cast("binary")),
        "doc_id",
        broadcast=False,
    )

    singletons = candidates.withColumn("component", F.col("doc_id"))
    pivot_edges = _find_verified_edges(
        _build_pivot_tiles(_with_list_pivots(singletons), tile_texts),
        signatures,
        texts,
        similarity,
    )
    clusters = connected_components(pivot_edges).withColumnRenamed("node", "doc_id")
    labelled = candidates.join(clusters, "doc_id", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "doc_id"))
    cross_edges = _find_verified_edges(
        _build_unmatched_tiles(_with_list_pivots(labelled), tile_texts),
        signatures,
        texts,
        similarity,
    )
    return connected_components(pivot_edges.union(cross_edges))


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_texts: int = TEXTS_PER_TILE,
) -> DataFrame:
    """Label each document with the smallest ``doc_id`` in its near-duplicate connected component.

    Null texts and texts without words match nothing. Rows with a null id match nothing, get a null
    component and are kept. Rows with the same id share a component; if their texts differ, the one
    with the smallest SHA-256 among those containing words represents them all.

    Args:
        docs: Rows with an integer ``doc_id`` and a ``text`` of any length. Other columns are
            ignored.
        similarity: Near-duplicate matching settings.
        tile_texts: Target number of documents on each side of a tile. Does not affect the result.

    Returns:
        One row per input row, with ``doc_id``, ``n_shingles`` (distinct shingle count),
        ``component_id`` and ``kept`` (whether deduplication retains the document).
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = _compute_sketches(docs, similarity)
    members = _with_canonical_ids(sketches)
    canonical_ids = members.filter(F.col("doc_id") == F.col("original"))
    canonical_sketches = sketches.join(canonical_ids, ["doc_id", "digest"], "left_semi")
    canonical_sketches = checkpoint(
        canonical_sketches.dropDuplicates(["doc_id", "digest"])
    )
    components = _find_components(docs, canonical_sketches, similarity, tile_texts)
    labelled = Lookup(
        components.withColumnRenamed("node", "original"), "original"
    ).join(members.select("doc_id", "original"), "left")
    component = F.coalesce("component", "original", "doc_id")
    return sketches.join(labelled, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that :func:`group_near_duplicates` keeps, unchanged, one per non-null id."""
    groups = group_near_duplicates(docs, similarity).filter(F.isnotnull("doc_id"))
    id_summary = groups.groupBy("doc_id").agg(
        F.max("kept").alias("kept"), F.count("*").alias("rows")
    )
    duplicates = Lookup(
        id_summary.filter(~F.col("kept") | (F.col("rows") > 1)), "doc_id"
    )
    packed = docs.select(F.col("doc_id").cast("long"), F.struct("*").alias("document"))
    repeated_id_rows = Lookup(duplicates.entries.filter("kept"), "doc_id").keep(packed)
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(_text_digest("document.text"))
    )
    deduplicated = (
        repeated_id_rows.withColumn("turn", row_number)
        .filter(F.col("turn") == 1)
        .drop("turn")
    )
    return duplicates.exclude(packed).union(deduplicated).select("document.*")
