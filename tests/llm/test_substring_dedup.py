import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from regsnap.llm import jobs
from regsnap.llm.substring_dedup import remove_repeated_substrings
from regsnap.llm.substring_shards import (
    PIECE_SCHEMA,
    ShardingConfig,
    find_shared_segments,
)
from regsnap.llm.suffix_array import build_plcp_array, build_suffix_array
from tests.comparison import fetch_rows
from tests.llm.corpora import replace_words, random_text, make_documents_df
from tests.made_up import make_df, count_values

TINY_SHARDING = ShardingConfig(block_anchors=300, shard_bytes=2000, shard_documents=8)


def brute_force_substring_dedup(
    documents, length: int = 50
) -> dict[int, tuple[list, bytes]]:
    """Return the removed spans and remaining bytes for each document."""
    seen, results = set(), {}
    for doc_id, text in sorted(documents):
        data = text.encode()
        windows = [data[i : i + length] for i in range(len(data) - length + 1)]
        duplicate_mask = bytearray(len(data))
        for i, window in enumerate(windows):
            if window in seen:
                duplicate_mask[i : i + length] = b"x" * length
        seen.update(windows)
        kept_bytes = bytes(
            byte
            for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )
        results[doc_id] = [
            run.span() for run in re.finditer(b"x+", duplicate_mask)
        ], kept_bytes
    return results


def outcome(df) -> dict[int, tuple[list, bytes]]:
    return {
        row.doc_id: (list(map(tuple, row.removed)), bytes(row.kept))
        for row in df.collect()
    }


def assert_sorted_like_python(text: bytes) -> None:
    data = np.frombuffer(text, np.uint8)
    expected = sorted(range(len(text)), key=lambda n: text[n:])
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == expected
    adjacent_pairs = zip([len(text), *expected], expected, strict=False)
    expected_lcp = [
        len(commonprefix([text[prev_start:], text[start:]]))
        for prev_start, start in adjacent_pairs
    ]
    assert build_plcp_array(data, suffix_array)[suffix_array].tolist() == expected_lcp


@settings(deadline=None)
@given(st.lists(st.sampled_from(b"\x00ab\xff")), st.integers(1, 12))
def test_suffix_array_on_short_and_periodic_strings(symbols, repeats):
    assert_sorted_like_python(bytes(symbols) * repeats)


def test_suffix_array_on_text_requiring_batched_scan():
    assert_sorted_like_python(
        " ".join(random_text(n % 40, 20, "abc") for n in range(90)).encode()
    )


@pytest.mark.parametrize("sharding", [TINY_SHARDING, ShardingConfig()])
def test_duplicates_and_frequent_passages_match_brute_force(cluster, sharding):
    shared_passage_texts = [
        f"{random_text(n, 6, 'aé')} {random_text('hot', 15)} {random_text(-n, 6, 'aé')}"
        for n in range(1, 150)
    ]
    near_duplicates = [
        replace_words(random_text("family", 80), n % 3, n) for n in range(60)
    ]
    periodic = ["a" * n for n in (49, 50, 51, 900)] + ["ab" * n for n in (20, 400, 30)]
    corpus = (
        shared_passage_texts
        + near_duplicates
        + periodic
        + [random_text(n, 20) * 2 for n in range(200, 230)]
    )
    documents = list(
        zip(random.Random(0).sample(range(999), len(corpus)), corpus, strict=True)
    )
    result_df = remove_repeated_substrings(
        make_documents_df(cluster, documents), sharding=sharding
    )
    assert outcome(result_df) == brute_force_substring_dedup(documents)


def test_short_windows_match_brute_force(spark):
    documents = [(n, random_text(n, 10, "abcde")) for n in range(40)]
    result_df = remove_repeated_substrings(
        make_documents_df(spark, documents), length=5, sharding=TINY_SHARDING
    )
    assert outcome(result_df) == brute_force_substring_dedup(documents, 5)


def test_sharding_splits_frequent_passage_and_skips_unique_text(spark):
    rows = [
        (n, 0, 0, f"{random_text(n, 50)} {random_text('hot', 20)}".encode())
        for n in range(300)
    ]
    total_bytes = sum(len(row[3]) for row in rows)
    segments = find_shared_segments(
        make_df(spark, PIECE_SCHEMA, rows), total_bytes, 50, 25, TINY_SHARDING
    ).collect()
    assert max(Counter(row.shard for row in segments).values()) < 40
    assert sum(len(row.bytes) for row in segments) < total_bytes / 2


def test_edge_case_rows(spark):
    text = random_text("text", 20)
    long_text = random_text("long", 300_000)
    unchanged = [
        (None, text),
        (1, text),
        (1, text),
        (2, ""),
        (3, "short"),
        (4, long_text),
    ]
    unchanged += [(6, "x" * 30), (7, "x" * 30), (8, "x" * 60)]
    rows = [*unchanged, (3, f"<{text}>"), (5, f"{long_text}!"), (9, None)]
    result_df = remove_repeated_substrings(make_documents_df(spark, rows)).selectExpr(
        "doc_id", "string(kept)"
    )
    assert count_values(result_df) == Counter(
        [*unchanged, (3, "<>"), (5, "!"), (9, "")]
    )


def test_empty_input(spark):
    assert remove_repeated_substrings(make_documents_df(spark, [])).collect() == []


def test_job_matches_brute_force(spark, sample_dir):
    documents = dict(fetch_rows("SELECT doc_id, text FROM documents", sample_dir))
    expected = Counter()
    for doc_id, (spans, kept_bytes) in brute_force_substring_dedup(
        documents.items()
    ).items():
        size = len(documents[doc_id].encode())
        expected[
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        ] = 1
    assert count_values(jobs.repeated_substrings(spark, sample_dir)) == expected


@pytest.mark.usefixtures("losing_shuffles")
def test_recomputes_same_result_after_shuffle_loss(cluster):
    documents = [(n, replace_words(random_text(n % 3, 60), 2, n)) for n in range(60)]
    result_df = remove_repeated_substrings(
        make_documents_df(cluster, documents), sharding=TINY_SHARDING
    )
    assert outcome(result_df) == brute_force_substring_dedup(documents)
