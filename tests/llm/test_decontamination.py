import math
from collections import Counter

import numpy as np
import pytest

from regsnap.llm import jobs
from regsnap.llm.decontamination import (
    HammingIndex,
    MatchConfig,
    summarize_contamination,
    decontaminate,
    find_leaks,
    compute_simhashes,
)
from tests.comparison import fetch_rows
from tests.llm.corpora import (
    replace_words,
    random_text,
    make_documents_df,
    with_conflicting_columns,
)
from tests.made_up import make_df, count_values

BENCHMARK_ITEM = random_text("item", 20)


def make_benchmark_df(spark, items):
    return with_conflicting_columns(make_df(spark, "item_id long, text string", items))


def shingles(words: list[str]) -> Counter:
    return Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))


def brute_force_matches(documents, items) -> dict[tuple[int, int], float]:
    """Return the best item-sized window similarity for each (doc_id, item_id) scoring at least 0.8."""
    item_shingles = {item_id: shingles(text.split()) for item_id, text in items}
    item_freq = Counter(shingle for bag in item_shingles.values() for shingle in bag)

    def idf_weight(bag: Counter) -> int:
        return sum(
            n * int(1 + math.log2(len(item_shingles) / max(item_freq[s], 1)))
            for s, n in bag.items()
        )

    best_scores = {}
    for doc_id, text in documents:
        for item_id, bag in item_shingles.items():
            words, size = text.split(), bag.total() + 4
            windows = (
                shingles(words[i : i + size]) for i in range(len(words) - size + 1)
            )
            scores = [
                idf_weight(window & bag) / idf_weight(window | bag)
                for window in windows
            ]
            best_scores[doc_id, item_id] = max(scores, default=0)
    return {pair: score for pair, score in best_scores.items() if score >= 0.8}


@pytest.mark.parametrize("radius", [0, 3, 17, MatchConfig().radius()])
def test_hamming_index_returns_all_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 50, np.uint64)
    noise = np.packbits(rng.random((2000, 64)) < radius / 64).view(np.uint64)
    queries = rng.choice(fingerprints, 2000) ^ noise
    query_indices, entry_indices, _ = HammingIndex(fingerprints, radius).within(queries)
    expected = np.argwhere(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    assert np.column_stack([query_indices, entry_indices]).tolist() == expected.tolist()


def test_overlapping_window_simhashes_match_individual_simhashes():
    rng = np.random.default_rng(0)
    hashes = rng.integers(0, 2**64, 90, np.uint64)
    weights = rng.integers(1, 9, 90, np.int8)
    starts = np.array([0, 1, 5, 40, 80])
    expected = [
        compute_simhashes(hashes[i:], weights[i:], np.array([0]), 10)[0] for i in starts
    ]
    assert compute_simhashes(hashes, weights, starts, 10).tolist() == expected


def test_edited_item_leaks_match_brute_force(spark):
    items = [
        (n, f"which of these is right {random_text(n, 20 + 15 * n)}") for n in range(6)
    ]
    edited_items = [replace_words(items[n % 6][1], n // 6 % 3, n) for n in range(36)]
    documents = [
        (n, f"{random_text(-n, 5)} {text} {random_text(-n, 3)}")
        for n, text in enumerate(edited_items, 1)
    ]
    leaks = find_leaks(
        make_documents_df(spark, documents), make_benchmark_df(spark, items)
    ).collect()
    expected = brute_force_matches(documents, items)
    assert {(leak.doc_id, leak.item_id): leak.similarity for leak in leaks} == expected
    assert 12 < len(expected) < 36


def test_document_shorter_than_item_is_compared_in_full(spark):
    words = random_text("long item", 38).split()
    documents = [(n, " ".join(words[:n])) for n in range(39)]
    docs_df = make_documents_df(spark, documents)
    benchmark_df = make_benchmark_df(spark, [(1, " ".join(words)), (2, BENCHMARK_ITEM)])
    expected = {(n, 0, len(text), (n - 4) / 34): 1 for n, text in documents[32:]}
    assert (
        count_values(
            find_leaks(docs_df, benchmark_df), "doc_id", "start", "end", "similarity"
        )
        == expected
    )
    assert set(count_values(decontaminate(docs_df, benchmark_df), "doc_id")) == set(
        range(32)
    )


def test_radius_covers_windows_at_similarity_threshold():
    hashes = np.random.default_rng(0).integers(0, 2**64, 200_000, np.uint64)
    weights = np.ones(len(hashes), np.int8)
    starts = np.arange(0, len(hashes), 50)
    item_hashes, window_hashes = (
        compute_simhashes(hashes, weights, starts + shift, 45) for shift in (0, 5)
    )
    assert (
        np.mean(np.bitwise_count(item_hashes ^ window_hashes) > MatchConfig().radius())
        < 1e-3
    )
    assert MatchConfig(min_similarity=1.0).radius() == 0


def test_edge_case_rows(spark):
    items = [
        (1, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (2, BENCHMARK_ITEM),
        (3, None),
        (4, "?"),
        (5, "Tiny item"),
        (None, "zz yy"),
    ]
    noisy_text = (
        f"😀 {random_text(1, 100_000)}\n{BENCHMARK_ITEM.upper().replace(' ', '!! ')}"
    )
    clean_rows = [
        (2, None),
        (3, ""),
        (4, BENCHMARK_ITEM[:40]),
        (None, "tiny"),
        (6, "item tiny"),
    ]
    docs_df = make_documents_df(
        spark,
        [
            *clean_rows,
            (1, noisy_text),
            (None, BENCHMARK_ITEM),
            (7, "zz yy"),
            *[(5, "a tiny item")] * 2,
        ],
    )
    report_df = summarize_contamination(
        docs_df, find_leaks(docs_df, make_benchmark_df(spark, items))
    )
    assert count_values(report_df.filter("contaminated"), "doc_id", "item_id") == {
        (1, 1): 1,
        (5, 5): 2,
        (7, None): 1,
    }
    row = report_df.filter("doc_id = 1").first()
    assert (row.n_items, row.start, row.end) == (
        2,
        noisy_text.index("\n") + 1,
        len(noisy_text),
    )
    clean_df = decontaminate(docs_df, make_benchmark_df(spark, items))
    assert count_values(clean_df) == count_values(make_documents_df(spark, clean_rows))


def test_partitioned_benchmark_finds_all_leaks(spark):
    items = [(n, random_text(n, 20)) for n in range(6)]
    docs_df = make_documents_df(spark, [*items, (9, BENCHMARK_ITEM)])
    benchmark_args = (make_benchmark_df(spark, items), MatchConfig(), 300)
    assert count_values(find_leaks(docs_df, *benchmark_args), "doc_id", "item_id") == {
        (n, n): 1 for n in range(6)
    }
    assert count_values(decontaminate(docs_df, *benchmark_args), "doc_id") == {9: 1}


def test_edited_item_similarity_is_independent_of_benchmark_partitioning(spark):
    items = [
        (n, f"{random_text(('template', n % 2), 15)} {random_text(n, 60)}")
        for n in range(8)
    ]
    documents = [(n, replace_words(items[n % 8][1], 1 + n % 3, n)) for n in range(32)]
    expected = brute_force_matches(documents, items)
    for partition_bytes in (1_200, 10**6):
        leaks_df = find_leaks(
            make_documents_df(spark, documents),
            make_benchmark_df(spark, items),
            MatchConfig(),
            partition_bytes,
        )
        assert {
            (row.doc_id, row.item_id): row.similarity for row in leaks_df.collect()
        } == expected
    assert 8 < len(expected) < 32


def test_empty_inputs(spark):
    assert (
        decontaminate(
            make_documents_df(spark, [(1, BENCHMARK_ITEM)]),
            make_benchmark_df(spark, []),
        ).count()
        == 1
    )
    assert (
        find_leaks(
            make_documents_df(spark, []),
            make_benchmark_df(spark, [(1, BENCHMARK_ITEM)]),
        ).collect()
        == []
    )


def test_job_flags_documents_containing_benchmark_items(spark, sample_dir):
    query = "SELECT doc_id FROM documents d SEMI JOIN benchmark b ON contains(d.text, b.text)"
    expected = {doc_id for (doc_id,) in fetch_rows(query, sample_dir)}
    actual = count_values(
        jobs.benchmark_contamination(spark, sample_dir).filter("contaminated"), "doc_id"
    )
    assert expected and set(actual) == expected
