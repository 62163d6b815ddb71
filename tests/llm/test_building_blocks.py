"""Tests for tokenisation, group operations, connected components and training utilities."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from regsnap.llm.batches import map_groups
from regsnap.llm.components import connected_components
from regsnap.llm.groups import merge_spans, with_group_totals
from regsnap.llm.training import collect_balanced_sample, minimise
from regsnap.llm.words import between_spaces, letters_and_digits, split_words
from tests.llm.corpora import reference_connected_components, random_text
from tests.made_up import make_df, count_values


def split_and_hash_words(texts, tokeniser) -> list[list[tuple[int, str]]]:
    words = split_words(texts, tokeniser)
    vocabulary = words.vocabulary()
    tokens = [
        (offset, vocabulary[word_id])
        for offset, word_id in zip(words.offsets, words.ids, strict=True)
    ]
    return [
        tokens[start:end]
        for start, end in zip(words.bounds, words.bounds[1:], strict=False)
    ]


@given(st.lists(st.text("aB É\t\n\x0b\x00\xa0\x1c😀"), max_size=5))
def test_whitespace_tokenisation_matches_regex(texts):
    expected = [
        [
            (match.start(), match[0].replace("B", "b"))
            for match in re.finditer("[^ \t-\r]+", text)
        ]
        for text in texts
    ]
    assert split_and_hash_words(texts, between_spaces) == expected


def test_alphanumeric_tokenisation_handles_any_script():
    actual = split_and_hash_words(["Été, ПРИВЕТ!! 42x 漢字"], letters_and_digits)
    assert actual == [[(0, "été"), (5, "привет"), (14, "42x"), (18, "漢"), (19, "字")]]


def test_shingles_are_independent_of_other_texts_in_batch():
    single_shingles, _ = split_words(["a b c d"], between_spaces).shingles(3)
    batch_shingles, bounds = split_words(
        ["d", "", "a b c d", "c b a"], between_spaces
    ).shingles(3)
    assert bounds.tolist() == [0, 1, 1, 3, 4]
    assert (
        batch_shingles[1:3].tolist() == single_shingles.tolist()
        and len(set(batch_shingles)) == 4
    )


def test_group_totals_spread_skewed_key_across_partitions(cluster):
    df = cluster.range(300).select("id", F.least(F.col("id"), F.lit(2)).alias("key"))
    result = with_group_totals(df, ["key"], ["id"], min_size=2, first=("min", "id"))
    assert count_values(result, "key", "group_size", "first") == {(2, 298, 2): 298}
    assert len(count_values(result.select(F.spark_partition_id()))) > 1


def test_merges_overlapping_and_adjacent_spans(spark):
    spans = make_df(
        spark,
        "key int, start int, end int",
        [(1, 5, 6), (1, 0, 9), (1, 9, 10), (1, 11, 12)],
    )
    assert list(map(tuple, merge_spans(spans, ["key"]).first().spans)) == [
        (0, 10),
        (11, 12),
    ]


def test_map_groups_passes_complete_groups_in_bounded_batches(spark):
    def count_group_sizes(table: pa.Table):
        counts = Counter(table["key"].to_pylist())
        yield {
            "key": list(counts),
            "n": list(counts.values()),
            "of": [len(table)] * len(counts),
        }

    df = spark.range(30_000).select((F.col("id") % 100).alias("key"))
    actual = map_groups(
        df, "key", count_group_sizes, "key long, n long, of long", 4000
    ).collect()
    assert sorted((row.key, row.n) for row in actual) == [
        (key, 300) for key in range(100)
    ]
    assert max(row.of for row in actual) <= 900


def test_sharded_connected_components_match_brute_force(cluster):
    rng = random.Random(1)
    chain_edges = [(n, n + 1) for n in range(-5, 60)]
    star_edges = [(999, n) for n in range(100, 160)]
    edges = (
        chain_edges
        + star_edges
        + [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    )
    actual = connected_components(
        make_df(cluster, "left long, right long", edges * 2), 60
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        reference_connected_components(sum(edges, ()), edges).items()
    )


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    rows = [(random_text(n, 5), "rare" if n < 20 else "common") for n in range(1000)]
    examples = make_df(
        spark, "text string, label string", [*rows, (None, "rare"), ("x", None)]
    )
    texts, labels = collect_balanced_sample(examples, max_rows=80, max_bytes=10**6)
    assert Counter(labels) == {"rare": 20, "common": 60}
    capped_texts, _ = collect_balanced_sample(
        examples.repartition(5), max_rows=80, max_bytes=1000
    )
    assert (
        capped_texts == texts[: len(capped_texts)]
        and 900 < sum(map(len, capped_texts)) <= 1000
    )


def test_optimiser_converges_to_ridge_solution():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(30, 5))
    targets = rng.normal(size=30)

    def loss_and_gradient(weights):
        residuals = features @ weights - targets
        return residuals @ residuals / 2, features.T @ residuals

    expected = np.linalg.solve(
        features.T @ features + 2 * np.eye(5), features.T @ targets
    )
    assert np.allclose(
        minimise(loss_and_gradient, 5, penalty=2, steps=50), expected, atol=1e-5
    )
