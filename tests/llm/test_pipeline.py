import pytest

import corpus_pipeline
from regsnap.llm.jobs import read_corpus_table
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    replace_words,
    random_text,
    with_conflicting_columns,
)
from tests.made_up import make_df, count_values

BENCHMARK_ITEM = random_text("item", 20)
BOILERPLATE = "\n".join(random_text(("notice", n), 5) for n in range(3))
CONTENTS = {
    1: f"{random_text(1, 60)}\n{BOILERPLATE}",
    2: f"{random_text(2, 60)}\n{BOILERPLATE}",
    3: BOILERPLATE,
    4: random_text(4, 200),
    5: replace_words(random_text(4, 200), 1, 5),
    6: f"{random_text(6, 30)} {BENCHMARK_ITEM}",
    7: "1234 ?!",
    8: None,
    9: "",
    10: random_text(10, 100_000),
    None: random_text("no id", 30),
}
ROWS = [(n, text, "en", "web", len(text or "")) for n, text in CONTENTS.items()]
ROWS += [(11, random_text(11, 30), None, None, None)] * 2

# Document IDs that each stage drops when run on the full input.
DROPPED_IDS_BY_STAGE = {
    "language_id": [7, 8, 9],
    "line_dedup": [3],
    "minhash_near_dedup": [5, 11],
    "decontamination": [6],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    docs_df = with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, ROWS))
    docs_df.selectExpr("*", "'extra' AS removed_lines").write.parquet(
        f"{path}/documents.parquet"
    )
    make_df(spark, "item_id long, text string", [(1, BENCHMARK_ITEM)]).write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_filter_stage_drops_only_expected_rows(spark, folder, name, stage):
    docs_df = read_corpus_table(spark, folder, "documents")
    filtered_df = stage(spark, docs_df, folder)
    assert filtered_df.dtypes == docs_df.dtypes
    before = count_values(docs_df)
    after = count_values(filtered_df)
    changed_rows = {row[:5] for row in after - before}
    deduplicated_row = 2, random_text(2, 60), "en", "web", len(random_text(2, 60))
    assert changed_rows == ({deduplicated_row} if name == "line_dedup" else set())
    assert (
        sorted(row[0] for row in (before - after).elements() if row[0] != 2)
        == DROPPED_IDS_BY_STAGE[name]
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, folder, name, stage):
    assert stage(spark, make_df(spark, DOCUMENT_SCHEMA, []), folder).collect() == []


def test_pipeline_applies_all_stages(spark, folder):
    mixed_df = corpus_pipeline.run(spark, folder)
    assert count_values(mixed_df.filter("epoch = 1"), "doc_id") == dict.fromkeys(
        [1, 2, 4, 10, 11, None], 1
    )
    assert mixed_df.filter("doc_id = 2").first().text == random_text(2, 60)
    assert set(count_values(mixed_df, "epoch")) == {1, 2}


def test_failed_run_resumes_after_last_completed_stage(
    spark, folder, tmp_path, monkeypatch
):
    started_stages = []
    work_dir = str(tmp_path / "work")

    def make_drop_stage(doc_id):
        def stage(spark, docs_df, sf_dir):
            started_stages.append(doc_id)
            should_fail = started_stages == [1, 2]
            return docs_df.filter(
                "isnull(raise_error('stopped'))"
                if should_fail
                else f"doc_id != {doc_id}"
            )

        return f"without_{doc_id}", stage

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_drop_stage(1), make_drop_stage(2), make_drop_stage(3)],
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, folder, work_dir)
    corpus_pipeline.main([folder, work_dir])
    assert set(
        count_values(corpus_pipeline.run(spark, folder, work_dir), "doc_id")
    ) == set(range(4, 12))
    assert started_stages == [1, 2, 2, 3]

    make_df(spark, DOCUMENT_SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    with pytest.raises(ValueError, match="was made from"):
        corpus_pipeline.run(spark, str(tmp_path), work_dir)
