import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from regsnap.llm import jobs, minhash
from regsnap.llm.minhash import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from regsnap.sql_definitions import sql_definition
from tests.comparison import assert_matches_sql
from tests.llm.corpora import (
    reference_connected_components,
    replace_words,
    random_text,
    make_documents_df,
)
from tests.made_up import count_values

TEXT = random_text("text", 60)
EDGE_CASE_ROWS = [
    *[
        (1, None),
        (2, None),
        (3, ""),
        (4, " \t"),
        (None, TEXT),
        (5, TEXT),
        (5, TEXT),
        (6, TEXT),
    ],
    *[(7, "Two words"), (8, "two\nWORDS "), (9, "two\xa0words"), (10, "É"), (11, "é")],
]


def brute_force_near_dedup(documents: list[tuple[int, str]]) -> Counter:
    words_by_doc = {doc_id: text.split() for doc_id, text in documents}
    shingles = {
        n: {tuple(words[i : i + 5]) for i in range(len(words) - 4)}
        for n, words in words_by_doc.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
    ]
    return Counter(
        (n, len(shingles[n]), component_id, n == component_id)
        for n, component_id in reference_connected_components(shingles, edges).items()
    )


@pytest.mark.parametrize("tile_texts", [16, 256])
def test_clusters_chains_and_near_misses_match_brute_force(cluster, tile_texts):
    near_duplicates = [
        replace_words(random_text("hot", 150), n % 5, n) for n in range(200)
    ]
    chain = [random_text("chain", 100)]
    for step in range(30):
        chain.append(replace_words(chain[-1], 2, step))
    pairs = [
        replace_words(random_text(n // 2, 90), n % 2 * (1 + n % 3), n)
        for n in range(120)
    ]
    templated = [
        f"{random_text('template', 40)} {random_text(-n, 3 + n % 6)}"
        for n in range(1, 60)
    ]
    corpus = near_duplicates + chain + pairs + templated
    documents = list(
        zip(random.Random(0).sample(range(999), len(corpus)), corpus, strict=True)
    )
    result_df = group_near_duplicates(
        make_documents_df(cluster, documents), tile_texts=tile_texts
    )
    assert count_values(result_df) == brute_force_near_dedup(documents)


def test_long_near_duplicates_are_verified_in_size_limited_tiles(spark, monkeypatch):
    documents = [
        (n, replace_words(random_text("long", 150), n % 6, n)) for n in range(80)
    ]
    max_tile_size = 2 * (4_000 + max(len(text) for _, text in documents))
    original_confirm_tile = minhash._confirm_tile

    def confirm_tile_with_size_check(members, similarity):
        if sum(len(member["text"]) for member in members) > max_tile_size:
            raise MemoryError("too much text in one tile")
        return original_confirm_tile(members, similarity)

    monkeypatch.setattr(minhash, "TILE_BYTES", 4_000)
    monkeypatch.setattr(minhash, "_confirm_tile", confirm_tile_with_size_check)
    assert count_values(
        group_near_duplicates(make_documents_df(spark, documents))
    ) == brute_force_near_dedup(documents)


def test_applies_exact_threshold_to_full_text(spark):
    words = random_text("edge", 104).split()
    long_text = random_text("long", 50_000)
    rows = [(1, " ".join(words)), (2, " ".join(words[:84])), (3, " ".join(words[21:]))]
    rows += [
        (4, long_text),
        (5, replace_words(long_text, 500, 1)),
        (6, f"{long_text} {random_text('tail', 20_000)}"),
    ]
    components = dict(
        group_near_duplicates(make_documents_df(spark, rows))
        .select("doc_id", "component_id")
        .collect()
    )
    assert components == {1: 1, 2: 1, 3: 3, 4: 4, 5: 4, 6: 6}


def test_signature_collision_rate_matches_jaccard_similarity():
    tokenized_docs = [random_text(n, 104).split() for n in range(300)]
    signatures = [
        np.array(
            SimilarityConfig().sketch(
                [" ".join(words[:n_words]) for words in tokenized_docs]
            )["signature"]
        )
        for n_words in (104, 84)
    ]
    collisions = np.equal(*signatures).sum(axis=1)
    assert collisions.mean() == pytest.approx(0.8 * 64, abs=0.6)
    assert (
        collisions.std() < 3.6
        and collisions.min() >= SimilarityConfig().least_collisions()
    )


def test_edge_case_rows(spark):
    expected = [(n, 0, n, True) for n in (1, 2, 3, 4)] + [
        (n, 1, n, True) for n in (7, 9, 10, 11)
    ]
    expected += [
        (None, 56, None, True),
        *[(5, 56, 5, True)] * 2,
        (6, 56, 5, False),
        (8, 1, 7, False),
    ]
    assert count_values(
        group_near_duplicates(make_documents_df(spark, EDGE_CASE_ROWS))
    ) == Counter(expected)


def test_keeps_one_unchanged_row_per_group(spark):
    expected_rows = {row for row in EDGE_CASE_ROWS if row[0] not in (6, 8)}
    assert count_values(
        drop_near_duplicates(make_documents_df(spark, EDGE_CASE_ROWS))
    ) == count_values(make_documents_df(spark, list(expected_rows)))


def test_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_job_matches_sql_definition(spark, sample_dir):
    job = jobs.near_copy_documents
    assert_matches_sql(job(spark, sample_dir), sql_definition(job), sample_dir)


@pytest.mark.usefixtures("losing_shuffles")
def test_recomputes_same_result_after_shuffle_loss(cluster):
    documents = [
        (n, replace_words(random_text(n % 3, 100), n % 4, n)) for n in range(60)
    ]
    assert count_values(
        group_near_duplicates(make_documents_df(cluster, documents))
    ) == brute_force_near_dedup(documents)
