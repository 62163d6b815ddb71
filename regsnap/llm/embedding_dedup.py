"""Cluster near-duplicate embeddings using random hyperplane LSH and sorted neighbourhood search.

Each pass sorts all vectors by a key of random hyperplane sign bits. Similar vectors tend to share a
long key prefix and sort close together, so each is compared with a bounded window of preceding
rows. Verified pairs from all passes are merged into connected components.

The sort carries a 256-bit *sketch* of additional signs instead of the embedding, regardless of its
dimension. An embedding is fetched for exact cosine verification only if its window contains a close
sketch that earlier passes have not connected it to, so later passes shuffle very few embeddings.

In a dense region, more vectors share a prefix than fit in a window, which can separate similar
pairs. Vectors are therefore counted per prefix, and each *dense bucket* (the ``crowd`` column) is
compared exhaustively in tiles. A pair that shares a prefix in any pass is thus always examined.

A window cannot cover a dense cluster either, so the edges within each component are then counted
exactly, also in tiles. A component's *core* is the set of vectors within half the threshold angle
of its centroid. These are all mutually similar and need no pairwise comparison. Sorting by key and
id distributes even the largest cluster evenly across tasks.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regsnap.llm.arrays import segment_ids, run_bounds, label_components
from regsnap.llm.batches import Columns, map_groups, to_matrix
from regsnap.llm.components import connected_components
from regsnap.llm.groups import with_group_totals
from regsnap.operators.lookup import Lookup
from regsnap.sources.scratch import checkpoint

VECTORS_PER_TILE = 512

_KEY_BITS = 64
_SKETCH_KEYS = 4

# The initial passes connect most of each cluster. The remaining passes are sorted in batches, and
# each pass writes a copy of the sketches to executor disk.
_INITIAL_PASSES = 2
_PASSES_PER_SORT = 16

# Length, in windows, of the blocks of sorted rows in which candidates are verified.
_WINDOWS_PER_BLOCK = 4

# Hyperplanes split unevenly. Buckets this many times smaller than a window rarely overflow by chance.
_PREFIXES_PER_WINDOW = 8

# Vectors in a dense bucket are shuffled once per tile, so those tiles are wider by this factor.
_DENSE_BUCKET_TILE_FACTOR = 4

# Tolerance for floating-point error in cosine similarity.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SearchConfig:
    """Similarity threshold and recall settings for the near-duplicate search.

    Attributes:
        min_cosine: Minimum cosine similarity for an edge between two vectors.
        window: Number of preceding vectors each vector is compared with per pass.
        miss_rate: False negative rate for an isolated pair at exactly ``min_cosine``. Together
            with the vector count, it determines the number of passes.
        seed: Random seed for the hyperplanes.
    """

    min_cosine: float = 0.98
    window: int = 64
    miss_rate: float = 1e-4
    seed: int = 0

    def prefix_bits(self, vectors: int) -> int:
        """Return the prefix length that splits uniform data into buckets well under a window."""
        return round(math.log2(max(2, _PREFIXES_PER_WINDOW * vectors / self.window)))

    def passes(self, vectors: int) -> int:
        """Return the passes needed to meet ``miss_rate``. A pair must share a prefix in one."""
        collision_prob = (1 - math.acos(self.min_cosine) / math.pi) ** self.prefix_bits(
            vectors
        )
        return math.ceil(
            math.log(self.miss_rate) / math.log1p(-min(collision_prob, 0.5))
        )

    def radius(self) -> int:
        """Return the Hamming radius for sketches. The cutoff adds ``miss_rate / 100`` in misses."""
        n = _SKETCH_KEYS * _KEY_BITS
        p = math.acos(self.min_cosine) / math.pi
        probs = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n, 0, -1))
        return n - sum(
            tail_prob <= self.miss_rate / 100 for tail_prob in accumulate(probs)
        )


def _to_scaled_doubles(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to doubles, scaling each by a power of two so squaring cannot overflow."""
    values = to_matrix(vectors).astype(np.float64)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _group_by_length(vectors: pa.Array) -> Iterator[np.ndarray]:
    """Yield the row indices for each distinct vector length."""
    lengths = pc.list_value_length(vectors).to_numpy()
    return (np.flatnonzero(lengths == length) for length in np.unique(lengths))


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )


def _hash_vectors(vectors: pa.Array) -> pa.Array:
    values = (vector.values.to_numpy().tobytes() for vector in vectors)
    return pa.array([hashlib.sha256(value).digest() for value in values], pa.binary())


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    """Return one valid vector per id, with its blocking key (``space``) and content ``digest``."""
    vector = F.col("embedding")
    is_finite = F.forall(
        vector, lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    valid = vectors.dropna().filter(
        is_finite & F.exists(vector, lambda value: value != 0)
    )
    keyed = valid.select(
        "vec_id",
        F.concat_ws(":", F.size(vector), F.col("label").cast("string")).alias("space"),
        F.arrow_udf(_hash_vectors, "binary")
        .asNondeterministic()(vector)
        .alias("digest"),
        "embedding",
    )
    first = F.min(F.struct("space", "digest", "embedding")).alias("first")
    return keyed.groupBy("vec_id").agg(first).select("vec_id", "first.*")


def _projection_keys(count: int, seed: int) -> Column:
    """Compute ``count`` integer LSH keys per vector from the sign bits of random projections."""

    def project(vectors: pa.Array) -> pa.Array:
        keys = np.zeros((len(vectors), count), np.int64)
        for rows in _group_by_length(vectors):
            values = _to_scaled_doubles(vectors.take(rows))
            for key_idx in range(count):
                rng = np.random.default_rng([seed, key_idx])
                planes = rng.standard_normal((values.shape[1], _KEY_BITS))
                keys[rows, key_idx] = np.packbits(values @ planes > 0).view(">i8")
        return pa.array(list(keys), pa.list_(pa.int64()))

    return F.arrow_udf(project, "array<long>").asNondeterministic()("embedding")


def _candidate_block_masks(
    rows: pa.Table, blocks: np.ndarray, search: SearchConfig
) -> np.ndarray:
    """Return masks of the sorted rows to verify in their own block and in the next block.

    A candidate pair is within one window, has close sketches and is not yet connected. It is
    verified in the block of its later row.
    """
    sketches = to_matrix(rows["sketch"]).T.astype(np.uint64, "C")
    radius = search.radius()
    runs = segment_ids(run_bounds(rows["pass"].to_numpy(), rows["space"].to_numpy()))
    components = rows["component"].to_numpy()
    masks = np.zeros((2, len(rows)), bool)
    for lag in range(1, min(search.window + 1, len(rows))):
        distances = np.bitwise_count(sketches[:, lag:] ^ sketches[:, :-lag]).sum(
            0, np.int16
        )
        is_eligible = (runs[lag:] == runs[:-lag]) & (
            components[lag:] != components[:-lag]
        )
        earlier = np.flatnonzero(is_eligible & (distances <= radius))
        masks[0, earlier + lag] = True
        masks[blocks[earlier + lag] - blocks[earlier], earlier] = True
    return masks


def _find_partition_candidates(
    batches: Iterator[pa.RecordBatch], search: SearchConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the candidates in a sorted partition, each with its verification ``block``.

    The first and last windows each share a block with the adjacent partition's boundary window.
    """

    def assign_blocks(
        rows: pa.Table, blocks: np.ndarray | int, partition_offset: int = 0
    ) -> pa.RecordBatch:
        partition_ids = rows["slice"].to_numpy().astype(np.int64) + partition_offset
        ids = rows["vec_id"].to_numpy()
        return pa.record_batch({"block": partition_ids << 32 | blocks, "vec_id": ids})

    tail, n_seen = None, 0
    for batch in batches:
        new_rows = pa.Table.from_batches([batch])
        yield assign_blocks(new_rows.slice(0, max(0, search.window - n_seen)), 0)
        rows = new_rows if tail is None else pa.concat_tables([tail, new_rows])
        tail = rows.slice(max(0, len(rows) - search.window))
        n_seen = n_seen + len(new_rows)
        blocks = 1 + np.arange(n_seen - len(rows), n_seen) // (
            _WINDOWS_PER_BLOCK * search.window
        )
        block_offsets, indices = np.nonzero(
            _candidate_block_masks(rows, blocks, search)
        )
        yield assign_blocks(rows.take(indices), blocks[indices] + block_offsets)
    if tail is not None:
        yield assign_blocks(tail, 0, partition_offset=1)


def _candidates(sketches: DataFrame, passes: range, search: SearchConfig) -> DataFrame:
    """Return the ``block`` and ``vec_id`` of each candidate generated by the given passes."""
    sort_cols = ["pass", "space", "key", "vec_id"]
    keys = F.slice("keys", _SKETCH_KEYS + 1 + passes.start, len(passes))
    return (
        sketches.withColumn("sketch", F.slice("keys", 1, _SKETCH_KEYS))
        .select(
            "vec_id",
            "space",
            "component",
            "sketch",
            F.posexplode(keys).alias("pass", "key"),
        )
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("slice", F.spark_partition_id())
        .mapInArrow(
            partial(_find_partition_candidates, search=search),
            "block long, vec_id long",
        )
        .distinct()
    )


def _verified_links(
    candidates: DataFrame, distinct: DataFrame, min_cosine: float
) -> DataFrame:
    """Return enough edges to connect all similar candidates within each block."""

    def verify_blocks(table: pa.Table) -> Iterator[Columns]:
        table = table.sort_by([("block", "ascending"), ("space", "ascending")])
        spaces = table["space"].combine_chunks().dictionary_encode().indices.to_numpy()
        ids = table["vec_id"].to_numpy()
        roots = ids.copy()
        for start, end in pairwise(
            run_bounds(table["block"].to_numpy(), spaces).tolist()
        ):
            values = _to_scaled_doubles(table["embedding"][start:end])
            edges = np.nonzero(
                np.triu(_cosine_similarities(values, values) >= min_cosine, 1)
            )
            roots[start:end] = ids[start + label_components(end - start, *edges)]
        yield {"left": ids[roots != ids], "right": roots[roots != ids]}

    block_lookup = Lookup(
        candidates.withColumn("vectors", F.lit(1)), "vec_id", rows_per_key="vectors"
    )
    candidate_vectors = block_lookup.join(
        distinct.select("vec_id", "space", "embedding")
    )
    return map_groups(
        candidate_vectors, "block", verify_blocks, "left long, right long"
    )


def _dense_bucket_sizes(members: DataFrame) -> DataFrame:
    """Return each bucket's ``group_size``, ``largest`` component and the rest's ``rim_size``."""
    component_counts = members.groupBy("space", "crowd", "component").count()
    return component_counts.groupBy("space", "crowd").agg(
        F.sum("count").alias("group_size"),
        (F.sum("count") - F.max("count")).alias("rim_size"),
        F.max_by("component", "count").alias("largest"),
    )


def _find_dense_buckets(
    sketches: DataFrame, prefix_bits: int, window: int, tile_vectors: int
) -> DataFrame | None:
    """Return the members of dense buckets that span multiple components, or None if none do.

    A dense region overflows in every pass, so the buckets of a space are merged into one covering
    all their pairs when that shuffles fewer vectors. A bucket's ``core`` is its largest component.
    """
    keys = F.posexplode(F.slice("keys", _SKETCH_KEYS + 1, F.size("keys"))).alias(
        "pass", "key"
    )
    prefix = F.xxhash64(
        "space", "pass", F.shiftrightunsigned("key", _KEY_BITS - prefix_bits)
    )
    vector_cols = ["vec_id", "space", "component"]
    bucket_cols = ["space", "crowd"]
    bucketed = sketches.select(*vector_cols, keys).select(
        *vector_cols, prefix.alias("crowd")
    )
    is_dense = (F.col("group_size") > window + 1) & (F.col("rim_size") > 0)
    dense_lookup = Lookup(_dense_bucket_sizes(bucketed).filter(is_dense), *bucket_cols)
    if not dense_lookup.count:
        return None

    unmerged = checkpoint(dense_lookup.join(bucketed))
    merged = checkpoint(
        unmerged.select(*vector_cols, F.xxhash64("space").alias("crowd")).distinct()
    )
    shuffle_cost = F.sum(F.col("group_size") * F.ceil(F.col("rim_size") / tile_vectors))
    sizes = checkpoint(_dense_bucket_sizes(merged))
    costs = sizes.groupBy("space").agg(shuffle_cost.alias("pooled"))
    costs = costs.join(
        dense_lookup.entries.groupBy("space").agg(shuffle_cost.alias("apart")), "space"
    )
    to_merge = sizes.join(
        costs.filter(F.col("pooled") < F.col("apart")), "space", "left_semi"
    )
    merge_lookup = Lookup(to_merge.drop("crowd"), "space")
    members = merge_lookup.exclude(unmerged).unionByName(merge_lookup.join(merged))
    return members.withColumn("core", F.col("component") == F.col("largest")).drop(
        "space"
    )


def _find_dense_bucket_edges(
    buckets: DataFrame, distinct: DataFrame, min_cosine: float, tile_vectors: int
) -> DataFrame:
    """Return enough edges between components to connect all similar vectors in each bucket."""

    def compare_tiles(table: pa.Table) -> Iterator[Columns]:
        table = table.sort_by([("tile", "ascending"), ("space", "ascending")])
        spaces = table["space"].combine_chunks().dictionary_encode().indices.to_numpy()
        own, other, components = (
            table[name].to_numpy() for name in ("own", "other", "component")
        )
        for start, end in pairwise(
            run_bounds(table["tile"].to_numpy(), spaces).tolist()
        ):
            values = _to_scaled_doubles(table["embedding"][start:end])
            component_ids, local_ids = np.unique(
                components[start:end], return_inverse=True
            )
            sides = own[start:end] - other[start:end]
            roots = np.arange(len(component_ids))
            columns = np.flatnonzero(sides >= 0)
            for rows in np.array_split(
                np.flatnonzero(sides <= 0), _DENSE_BUCKET_TILE_FACTOR
            ):
                row, column = np.nonzero(
                    _cosine_similarities(values[rows], values[columns]) >= min_cosine
                )
                edges = roots[local_ids[rows]][row], roots[local_ids[columns]][column]
                roots = label_components(len(component_ids), *edges)[roots]
            is_merged = component_ids[roots] != component_ids
            yield {
                "left": component_ids[is_merged],
                "right": component_ids[roots[is_merged]],
            }

    members = buckets.join(distinct.select("vec_id", "space", "embedding"), "vec_id")
    tiles = _assign_tiles(members, "crowd", tile_vectors, "space", "component")
    return map_groups(tiles, "tile", compare_tiles, "left long, right long")


def _find_components(
    distinct: DataFrame, search: SearchConfig, tile_vectors: int
) -> DataFrame:
    """Return the ``component`` of each ``vec_id`` matched in a sorted pass or a dense bucket."""

    def label_sketches(components: DataFrame) -> DataFrame:
        joined = sketches.join(components, "vec_id", "left")
        return joined.withColumn("component", F.coalesce("component", "vec_id"))

    def merge_components(components: DataFrame, edges: DataFrame) -> DataFrame:
        return connected_components(edges.union(components)).withColumnRenamed(
            "node", "vec_id"
        )

    # Size the search for the largest space, since only vectors in the same space share a window.
    max_space_size = (
        distinct.groupBy("space").count().agg(F.max("count")).first()[0] or 0
    )
    passes = search.passes(max_space_size)
    keys = _projection_keys(_SKETCH_KEYS + passes, search.seed).alias("keys")
    sketches = checkpoint(
        distinct.select("vec_id", F.hash("space").alias("space"), keys)
    )
    components = sketches.select("vec_id", F.col("vec_id").alias("component")).filter(
        F.lit(False)
    )
    for start, end in pairwise(
        [0, *range(_INITIAL_PASSES, passes, _PASSES_PER_SORT), passes]
    ):
        candidates = _candidates(label_sketches(components), range(start, end), search)
        components = merge_components(
            components, _verified_links(candidates, distinct, search.min_cosine)
        )

    tile_size = _DENSE_BUCKET_TILE_FACTOR * tile_vectors
    buckets = _find_dense_buckets(
        label_sketches(components),
        search.prefix_bits(max_space_size),
        search.window,
        tile_size,
    )
    if buckets is None:
        return components
    return merge_components(
        components,
        _find_dense_bucket_edges(buckets, distinct, search.min_cosine, tile_size),
    )


def _with_core_flag(members: DataFrame, min_cosine: float) -> DataFrame:
    """Flag members within half the threshold angle of their component's centroid as ``core``."""

    def is_core(vectors: pa.Array, centroids: pa.Array) -> pa.Array:
        mask = np.zeros(len(vectors), bool)
        for rows in _group_by_length(vectors):
            left = _to_scaled_doubles(vectors.take(rows))
            right = _to_scaled_doubles(centroids.take(rows))
            norm_products = np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1)
            mask[rows] = np.vecdot(left, right) > half_angle_cosine * norm_products
        return pa.array(mask)

    half_angle_cosine = math.sqrt((1 + min_cosine) / 2) + _ROUNDING_TOLERANCE
    values = members.select(
        "component", F.posexplode("embedding").alias("axis", "value")
    )
    sums = values.groupBy("component", "axis").agg(F.sum("value").alias("value"))
    centroid = F.sort_array(F.collect_list(F.struct("axis", "value")))["value"].alias(
        "centre"
    )
    with_centroids = Lookup(sums.groupBy("component").agg(centroid), "component").join(
        members
    )
    core = F.arrow_udf(is_core, "boolean")("embedding", "centre")
    return checkpoint(with_centroids.withColumn("core", core).drop("centre"))


def _assign_tiles(
    members: DataFrame, group_col: str, tile_vectors: int, *extra_cols: str
) -> DataFrame:
    """Replicate each member to the tiles pairing its ``own`` chunk with each ``other`` in its group.

    Core chunks are numbered last and are never paired with each other.
    """
    non_core_chunks = F.ceil(F.col("rim_size") / tile_vectors)
    core_chunks = F.ceil((F.col("group_size") - F.col("rim_size")) / tile_vectors)
    is_core = F.col("core")
    id_hash = F.xxhash64("vec_id")
    own_chunk = F.when(
        is_core, non_core_chunks + F.pmod(id_hash, core_chunks)
    ).otherwise(F.pmod(id_hash, non_core_chunks))
    last_chunk = non_core_chunks + F.when(is_core, 0).otherwise(core_chunks) - 1
    replicated = (
        members.filter(F.col("rim_size") > 0)
        .withColumn("own", own_chunk)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), last_chunk)))
    )
    tile = F.xxhash64(group_col, F.least("own", "other"), F.greatest("own", "other"))
    return replicated.select(
        tile.alias("tile"), "own", "other", *extra_cols, "embedding"
    )


def _count_neighbours(
    members: DataFrame, min_cosine: float, tile_vectors: int
) -> DataFrame:
    """Count each member's ``neighbours`` within its component, including their exact duplicates."""

    def count_tile_neighbours(table: pa.Table) -> Iterator[Columns]:
        own, other, copies = (
            table[name].to_numpy() for name in ("own", "other", "copies")
        )
        neighbours = np.zeros(len(table), np.int64)
        for start, end in pairwise(run_bounds(table["tile"].to_numpy()).tolist()):
            values = _to_scaled_doubles(table["embedding"][start:end])
            pair_mask = other[start:end, None] == own[start:end]
            adjacency = np.triu(
                pair_mask & (_cosine_similarities(values, values) >= min_cosine), 1
            )
            neighbours[start:end] = (adjacency | adjacency.T) @ copies[start:end]
        yield {"vec_id": table["vec_id"], "n": neighbours}

    core = F.col("core").cast("long")
    aggregations = {
        "rim_size": ("sum", 1 - core),
        "core_copies": ("sum", core * F.col("copies")),
    }
    members = _with_core_flag(members, min_cosine)
    members = checkpoint(
        with_group_totals(members, ["component"], ["vec_id"], **aggregations)
    )
    tiles = _assign_tiles(members, "component", tile_vectors, "vec_id", "copies")
    counts = map_groups(tiles, "tile", count_tile_neighbours, "vec_id long, n long")
    neighbours = F.zeroifnull("n") + core * (F.col("core_copies") - F.col("copies"))
    counted = members.join(
        counts.groupBy("vec_id").agg(F.sum("n").alias("n")), "vec_id", "left"
    )
    return counted.select("vec_id", "component", neighbours.alias("neighbours"))


def group_similar_vectors(
    vectors: DataFrame,
    search: SearchConfig = SearchConfig(),
    tile_vectors: int = VECTORS_PER_TILE,
) -> DataFrame:
    """Label each vector with the smallest ``vec_id`` in its component of the similarity graph.

    Cosine similarity is computed in double precision, and pairs below the threshold never get an
    edge. Vectors are compared only if they have the same label and dimension. A vector has no edges
    if it is null, empty or all zeros, contains a null or non-finite value, or has a null label.
    Rows with a null id have no component and are kept. Rows with the same id are treated as one
    vector and get the same result.

    Exact duplicates and tight clusters are counted without pairwise comparison. Each non-core
    vector is compared with all others in its component using tiled matrix multiplication. Regions
    too dense for the sliding window are handled the same way, at quadratic cost.

    Args:
        vectors: DataFrame with ``vec_id``, ``embedding`` and ``label``. Other columns are ignored.
        search: Similarity threshold and recall settings.
        tile_vectors: Number of vectors per tile side. Does not affect the result.

    Returns:
        One row per input row, with ``vec_id``, the number of edges to other vectors (``n_links``),
        ``component_id``, and a ``kept`` flag marking the component's representative.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), "embedding", "label")
    prepared = checkpoint(_prepare_vectors(vectors))
    digests = prepared.drop("embedding")
    min_id = ("min", "vec_id")
    duplicate_map = checkpoint(
        with_group_totals(
            digests, ["space", "digest"], ["vec_id"], original=min_id
        ).select("vec_id", "original", F.col("group_size").alias("copies"))
    )
    originals = duplicate_map.filter(F.col("vec_id") == F.col("original"))
    distinct = checkpoint(prepared.join(originals, "vec_id").drop("digest", "original"))

    components = _find_components(distinct, search, tile_vectors)
    members = checkpoint(distinct.drop("space").join(components, "vec_id"))
    counts = _count_neighbours(members, search.min_cosine, tile_vectors)

    counts_lookup = Lookup(counts.withColumnRenamed("vec_id", "original"), "original")
    labelled = counts_lookup.join(duplicate_map, "left")
    component = F.coalesce("component", "original", "vec_id")
    n_links = F.coalesce("neighbours", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1
    return vectors.join(labelled, "vec_id", "left").select(
        "vec_id",
        n_links.alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )
