import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from regsnap.llm import jobs
from regsnap.llm.mixing import mix_sources, plan_mix
from tests.comparison import fetch_rows
from tests.llm.corpora import CONFLICTING_COLUMNS, with_conflicting_columns
from tests.made_up import make_df, count_values

DOCUMENT_STATS_SCHEMA = "doc_id long, source string, words long, merit double"


def collect_mix_plan(spark, rows, **options) -> list:
    docs_df = with_conflicting_columns(make_df(spark, DOCUMENT_STATS_SCHEMA, rows))
    return plan_mix(docs_df, F.col("words"), F.col("merit"), **options).collect()


def targets_by_source(plan) -> dict:
    return {row.document.source: row.target for row in plan}


def reference_targets(sizes: dict) -> dict:
    """Compute target sizes by iteratively capping sources and redistributing the excess."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sources)}
    capped = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        shares = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if shares[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def test_full_epochs_plus_sample_meet_targets_regardless_of_partitioning(
    spark, cluster
):
    rng = random.Random(0)
    sources = ["hot"] * 9 + ["B", "a", "é", "￿", "😀", None, "", "hot2"]
    rows = [(n, rng.choice(sources), rng.randrange(50), 1.0) for n in range(2000)]
    sizes = Counter()
    sampled_sizes = Counter()
    copies = defaultdict(set)
    plan = collect_mix_plan(cluster, rows)
    for row in plan:
        sizes[row.document.source] += row.size
        sampled_sizes[row.document.source] += row.size * row.copies
        copies[row.document.source].add(row.copies)
    assert targets_by_source(plan) == pytest.approx(reference_targets(sizes))
    assert dict(sampled_sizes) == pytest.approx(targets_by_source(plan), abs=25)
    assert all(max(counts) <= min(min(counts) + 1, 2) for counts in copies.values())
    reordered_plan = collect_mix_plan(spark, rows[::-1])
    assert {(r.document.doc_id, r.copies) for r in reordered_plan} == {
        (r.document.doc_id, r.copies) for r in plan
    }


def test_sampling_is_weighted_by_quality(spark):
    rows = [(n, "web", 1, 4.0 if n % 2 else 1.0) for n in range(20_000)]
    sampled_counts = Counter(
        row.document.merit
        for row in collect_mix_plan(spark, rows, share=0.05)
        if row.copies
    )
    assert sampled_counts.total() == 1000
    assert sampled_counts[4.0] / sampled_counts[1.0] == pytest.approx(3.9, abs=0.8)


def test_explicit_weights_exclude_unlisted_sources(spark):
    rows = [
        (n, source, 100, 1.0) for n, source in enumerate(["web", "books", "spam", None])
    ]
    plan = collect_mix_plan(
        spark, rows, weights={"web": 1, "books": 9, None: 1}, share=1, max_epochs=3
    )
    assert targets_by_source(plan) == pytest.approx(
        {"web": 50, "books": 300, "spam": 0, None: 50}
    )


def test_invalid_quality_scores_and_null_sizes(spark):
    invalid_scores = [None, float("nan"), float("inf"), -1.0, 0.0]
    rows = [(n, "a", 10, score) for n, score in enumerate(invalid_scores)] + [
        (9, "b", None, 1.0)
    ]
    plan = collect_mix_plan(spark, rows, share=0.6)
    assert {row.document.doc_id for row in plan if row.copies} == {0, 1, 2}
    assert targets_by_source(plan) == {"a": 30, "b": 0}


def test_edge_case_rows(spark):
    rows = (
        [(1, "x y", None)] * 2
        + [(None, "x\ty", None)] * 2
        + [(2, None, "a"), (3, "", "a")]
    )
    docs_df = with_conflicting_columns(
        make_df(spark, "doc_id long, text string, source string", rows)
    )
    mixed_df = mix_sources(docs_df)
    assert count_values(mixed_df, "source", "epoch") == {(None, 1): 4, (None, 2): 2}
    assert set(mixed_df.columns) == {"doc_id", "text", "source", *CONFLICTING_COLUMNS}
    assert mix_sources(docs_df.limit(0)).collect() == []


def test_long_text_is_not_truncated(spark):
    docs_df = make_df(
        spark, "doc_id long, text string, source string", [(1, "word " * 10**6, "a")]
    )
    assert count_values(mix_sources(docs_df, share=2).selectExpr("length(text)")) == {
        5 * 10**6: 2
    }


def test_job_reports_sizes_and_targets(spark, sample_dir):
    documents = fetch_rows("SELECT doc_id, source, text FROM documents", sample_dir)
    sizes = Counter()
    for _, source, text in documents:
        sizes[source] += len(text.encode().split())
    results = jobs.source_mix(spark, sample_dir).collect()
    assert len(results) == len(documents)
    assert {row.source: row.source_size for row in results} == sizes
    assert {row.source: row.target for row in results} == pytest.approx(
        reference_targets(sizes)
    )
    assert sum(row.taken for row in results) == pytest.approx(
        1.5 * sizes.total(), rel=0.01
    )
