import math
from collections import Counter

import numpy as np

from regsnap.llm import embedding_dedup, jobs
from regsnap.llm.embedding_dedup import SearchConfig, group_similar_vectors
from regsnap.sql_definitions import sql_definition
from tests.comparison import assert_matches_sql
from tests.llm.corpora import reference_connected_components, with_conflicting_columns
from tests.made_up import make_df, count_values
from tests.sessions import new_isolated_session


def make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "vec_id long, embedding array<double>, label int", rows)
    )


def test_pairs_chains_and_clusters_larger_than_window_match_brute_force(cluster):
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(400, 32))
    near_duplicates = base_vectors[0] + rng.normal(scale=0.13, size=(250, 32))
    chain = base_vectors[1] + np.cumsum(rng.normal(scale=0.14, size=(30, 32)), axis=0)
    pairs = base_vectors[2:102] + rng.normal(scale=0.2, size=(100, 32))
    vectors = rng.permutation(
        np.vstack(
            [base_vectors, near_duplicates, chain, pairs, near_duplicates[[0] * 40]]
        )
    )
    labels = (rng.random(len(vectors)) < 0.1).astype(int)

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    components = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (n, adjacency[n].sum() - 1, component_id, n == component_id)
        for n, component_id in components.items()
    ]

    embeddings_df = make_embeddings_df(
        cluster,
        list(zip(range(len(vectors)), vectors.tolist(), labels.tolist(), strict=True)),
    )
    assert count_values(
        group_similar_vectors(embeddings_df, SearchConfig(window=16), tile_vectors=50)
    ) == Counter(expected)


def test_finds_all_isolated_pairs_in_dense_label(spark):
    rng = np.random.default_rng(2)
    dense_cluster = 1 + rng.normal(scale=0.2, size=(3_000, 64))
    vectors = np.vstack([dense_cluster, rng.normal(size=(3_000, 64))])
    labels = [0] * 3_000 + [1] * 3_000
    unit_vectors = dense_cluster / np.linalg.norm(dense_cluster, axis=1, keepdims=True)
    pairs = np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= 0.98, 1))
    degrees = Counter(pairs.ravel().tolist())
    components = reference_connected_components(range(len(vectors)), pairs.tolist())
    expected = [
        (n, degrees[n], component_id, n == component_id)
        for n, component_id in components.items()
    ]

    embeddings_df = make_embeddings_df(
        spark, list(zip(range(len(vectors)), vectors.tolist(), labels, strict=True))
    )
    result_df = group_similar_vectors(
        embeddings_df, SearchConfig(window=8), tile_vectors=200
    )
    assert len(pairs) > 100 and count_values(result_df) == Counter(expected)


def test_vectors_are_not_shuffled_once_per_pass(spark, monkeypatch):
    rng = np.random.default_rng(1)
    base_vectors = rng.normal(size=(2_000, 48))
    near_duplicates = base_vectors[0] + rng.normal(scale=0.05, size=(1_000, 48))
    pairs = base_vectors[1:101] + rng.normal(scale=0.1, size=(100, 48))
    vectors = np.vstack([base_vectors, near_duplicates, pairs]).tolist()
    candidate_counts = []
    original_verified_links = embedding_dedup._verified_links

    def spy_verified_links(candidates, *args):
        candidate_counts.append(candidates.count())
        return original_verified_links(candidates, *args)

    monkeypatch.setattr(embedding_dedup, "_verified_links", spy_verified_links)
    session = new_isolated_session(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "300"}
    )
    result_df = group_similar_vectors(
        make_embeddings_df(session, [(n, v, 0) for n, v in enumerate(vectors)])
    )
    expected = [*range(2_000), *[0] * 1_000, *range(1, 101)]
    assert count_values(result_df, "vec_id", "component_id") == Counter(
        enumerate(expected)
    )
    assert sum(candidate_counts) < 1.5 * len(vectors)


def test_radius_covers_sketch_distances_at_cosine_threshold():
    distances = np.random.default_rng(0).binomial(
        256, math.acos(0.98) / math.pi, 100_000
    )
    assert distances.max() <= SearchConfig().radius() < 64
    assert SearchConfig(min_cosine=1.0).radius() == 0


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(10 + n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (1, [1.0, 0.0], 1),
        (1, [1.0, 0.0], 1),
        (2, [1e300, 1e290], 1),
        (None, [1.0, 0.0], 1),
    ]
    rows += [
        (3, [1.0, 0.0], None),
        (4, [1.0, 0.0], None),
        (5, [1.0, 0.0], 2),
        (6, [-1.0, 0.0], 1),
    ]
    rows += [(7, [1.0, 0.0, 0.0, 0.0], 1), (8, [49.0, 9.0, 3.0, 3.0], 1)]
    expected = [(n, 0, n, True) for n in (3, 4, 5, 6, *range(10, 22), None)]
    expected += [(1, 1, 1, True)] * 2 + [
        (2, 1, 1, False),
        (7, 1, 7, True),
        (8, 1, 7, False),
    ]
    assert count_values(
        group_similar_vectors(make_embeddings_df(spark, rows))
    ) == Counter(expected)


def test_empty_input(spark):
    assert group_similar_vectors(make_embeddings_df(spark, [])).collect() == []


def test_pass_count_grows_with_vector_count():
    assert (
        SearchConfig().passes(0)
        <= SearchConfig().passes(10**6)
        < SearchConfig().passes(10**10)
        < 100
    )


def test_job_matches_sql_definition(spark, sample_dir):
    job = jobs.embedding_groups
    assert_matches_sql(job(spark, sample_dir), sql_definition(job), sample_dir)
