import random
from itertools import combinations

import pytest

from regsnap.llm import jobs
from regsnap.llm.line_dedup import remove_repeated_lines
from tests.comparison import assert_job_matches_sql
from tests.llm.corpora import CONFLICTING_COLUMNS, random_text, make_documents_df
from tests.made_up import count_values


def brute_force_line_dedup(
    documents: list[tuple[int, str]],
    run_lines: int,
    run_words: int = 4,
    run_chars: int = 40,
) -> dict[int, str]:
    seen, deduplicated = set(), {}
    for doc_id, text in sorted(documents):
        lines, removed = text.split("\n"), set()
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
        for start, end in combinations(range(len(nonblank_indices) + 1), 2):
            run_indices = nonblank_indices[start:end]
            run = tuple(lines[i].strip() for i in run_indices)
            n_words = len(" ".join(run).split())
            n_chars = len("".join(run))
            is_short = (
                len(run) < run_lines and n_words < run_words and n_chars < run_chars
            )
            if is_short or len(run) > run_lines:
                continue
            if run in seen:
                removed.update(range(run_indices[0], run_indices[-1] + 1))
            seen.add(run)
        deduplicated[doc_id] = "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        )
    return deduplicated


@pytest.mark.parametrize(("run_lines", "gram_lines"), [(3, 2), (1, 1), (6, 2)])
def test_winnowing_finds_every_repeated_run(cluster, run_lines, gram_lines):
    rng = random.Random(run_lines)
    lines = ["one", " one\r", "two", "three", "four", "", " "]
    documents = [
        (n, "\n".join(rng.choices(lines, k=rng.randrange(40)))) for n in range(80)
    ]
    result_df = remove_repeated_lines(
        make_documents_df(cluster, documents), run_lines, gram_lines
    )
    assert dict(result_df.select("doc_id", "text").collect()) == brute_force_line_dedup(
        documents, run_lines
    )


@pytest.mark.parametrize("settings", [(3, 1, 4, 40), (5, 2, 7, 30), (6, 2, 999, 999)])
def test_runs_with_mixed_line_lengths_match_brute_force(cluster, settings):
    rng = random.Random(0)
    lines = ["", *(random_text(n, n_words) for n, n_words in enumerate([1, 2, 3, 9]))]
    documents = [
        (n, "\n".join(rng.choices([*lines, str(n)], k=rng.randrange(30))))
        for n in range(80)
    ]
    result_df = remove_repeated_lines(make_documents_df(cluster, documents), *settings)
    expected = brute_force_line_dedup(documents, settings[0], *settings[2:])
    assert dict(result_df.select("doc_id", "text").collect()) == expected


def test_removes_one_and_two_line_duplicates_unless_short(spark):
    notice = "Sign up for more"
    line_pair = "Share it\nRead on"
    paragraph = random_text(1, 80)
    cjk_line = "字" * 40
    first_doc = "\n".join(
        [notice, "a", line_pair, "b", paragraph, "c", cjk_line, "d", "Yes."]
    )
    cases = {
        first_doc: first_doc,
        f"e\n{notice}\nf": "e\nf",
        f"{line_pair}\ng": "g",
        paragraph: "",
        f"h\n{cjk_line}": "h",
        f"{paragraph}\nc\ni": "i",
        "Yes.": "Yes.",
    }
    result_df = remove_repeated_lines(make_documents_df(spark, list(enumerate(cases))))
    assert dict(result_df.select("doc_id", "text").collect()) == dict(
        enumerate(cases.values())
    )


def test_edge_case_rows(spark):
    run = "a\nb\nc"
    long_text = "\n".join(map(str, range(200_000)))
    unchanged = [
        (1, run),
        (1, run),
        (2, None),
        (3, ""),
        (None, run),
        (4, "x\ny\nz"),
        (5, long_text),
    ]
    result_df = remove_repeated_lines(
        make_documents_df(
            spark, [*unchanged, (4, f"d\n{run}"), (6, f"{long_text}\nend")]
        )
    )
    assert count_values(result_df, "doc_id", "text") == count_values(
        make_documents_df(spark, [*unchanged, (4, "d"), (6, "end")]), "doc_id", "text"
    )
    assert count_values(result_df, *CONFLICTING_COLUMNS) == {
        ("extra",) * len(CONFLICTING_COLUMNS): 9
    }
    assert list(map(tuple, result_df.filter("doc_id = 6").first().removed_lines)) == [
        (0, 200_000)
    ]


def test_empty_input(spark):
    assert remove_repeated_lines(make_documents_df(spark, [])).collect() == []


def test_job_matches_sql_definition(spark, sample_dir):
    assert_job_matches_sql(spark, jobs.documents_without_repeated_lines, sample_dir)
