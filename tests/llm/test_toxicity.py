from itertools import product

import numpy as np
import pytest

from regsnap.llm import jobs
from regsnap.llm.chain import LinearChainDistribution
from regsnap.llm.token_labels import infer_flagged_spans
from regsnap.llm.toxicity import fit_tagger, score_toxicity, train_toxicity_tagger
from tests.llm.corpora import (
    replace_words,
    random_text,
    make_documents_df,
    with_conflicting_columns,
)
from tests.made_up import make_df, count_values

# Synthetic toxic tokens.
INSULTS = ("zyxqork", "zyxqorks", "vwjq")
LABEL_SCHEMA = "doc_id long, toxic int"


def generate_corpus(size: int = 200) -> list[tuple[int, str, int]]:
    insult_by_doc = {n: f" {INSULTS[n // 5 % 3]} " for n in range(0, size, 5)}
    return [
        (
            n,
            random_text(n, 20) + insult_by_doc.get(n, " ") + random_text(-n - 1, 20),
            int(n in insult_by_doc),
        )
        for n in range(size)
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    labels = [(n, toxic) for n, _, toxic in generate_corpus()] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    docs_df = make_documents_df(
        spark, [row[:2] for row in generate_corpus()] + [(2, None), (None, "text")]
    )
    return train_toxicity_tagger(
        docs_df, with_conflicting_columns(make_df(spark, LABEL_SCHEMA, labels))
    )


@pytest.mark.parametrize("log_coupling", [-2.0, 0.0, 6.0])
def test_forward_backward_matches_brute_force_enumeration(log_coupling):
    log_odds = np.random.default_rng(0).normal(-2, 3, 9)
    edge_mask = np.array([1, 1, 1, 0, 0, 1, 1, 1], bool)
    tag_sequences = np.array(list(product([False, True], repeat=9)))
    pairs = tag_sequences[:, :-1] & tag_sequences[:, 1:] & edge_mask
    probs = np.exp(tag_sequences @ log_odds + log_coupling * pairs.sum(axis=1))
    probs /= probs.sum()
    distribution = LinearChainDistribution(log_odds, log_coupling, edge_mask)
    assert np.allclose(distribution.marginals(), probs @ tag_sequences)
    assert np.allclose(distribution.pair_marginals(), probs @ pairs)
    assert np.isclose(
        distribution.log_likelihood(tag_sequences[203]), np.log(probs[203])
    )


def test_learns_toxic_phrases_of_benign_words_from_labelled_spans():
    toxic = [f"{random_text(n, 1)} go away {random_text(-n, 3)}" for n in range(1, 40)]
    clean = [
        f"we go {random_text(n, 3)} far away {random_text(-n, 2)}"
        for n in range(40, 200)
    ]
    spans = [
        [(text.index(" go away") + 1, text.index(" go away") + 8)] for text in toxic
    ]
    tagged = fit_tagger(toxic + clean, spans + [[]] * len(clean)).tag(
        ["oh go away", "we go far away"]
    )
    predicted_spans = [
        [(span["start"], span["end"]) for span in doc_spans]
        for doc_spans in tagged["spans"].to_pylist()
    ]
    assert predicted_spans == [[(3, 10)], []]


def test_near_duplicates_of_toxic_text_do_not_flag_benign_tokens():
    rows = generate_corpus() + [
        (n, replace_words(generate_corpus()[0][1], 1, n), 1) for n in range(30)
    ]
    spans = infer_flagged_spans(
        [text for _, text, _ in rows], [toxic for _, _, toxic in rows]
    )
    flagged_tokens = {
        row[1][start:end]
        for row, doc_spans in zip(rows, spans, strict=True)
        for start, end in doc_spans
    }
    assert flagged_tokens == set(INSULTS)


def test_span_offsets_are_code_point_positions_in_full_text(spark, tagger):
    text = f"😀 é {random_text('long', 200_000)}, ZyxQork! {random_text('end', 3)}"
    (row,) = score_toxicity(make_documents_df(spark, [(1, text)]), tagger).collect()
    assert row.score > 0.9
    assert [text[span.start : span.end] for span in row.spans] == ["ZyxQork"]


def test_scoring_handles_edge_case_rows(spark, tagger):
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, random_text(7, 100_000)),
        (None, "vwjq"),
        *[(5, "vwjq")] * 2,
    ]
    scored_df = score_toxicity(make_documents_df(spark, rows), tagger)
    predictions_df = scored_df.selectExpr(
        "doc_id", "CASE WHEN score > 0 THEN score > 0.3 END"
    )
    expected = {
        (1, None): 1,
        (2, None): 1,
        (3, None): 1,
        (4, False): 1,
        (None, True): 1,
    }
    assert count_values(predictions_df) == expected | {(5, True): 2}


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1)]])
def test_score_is_zero_unless_trained_on_both_classes(spark, labels):
    docs_df = make_documents_df(spark, [(1, "some words")])
    tagger = train_toxicity_tagger(docs_df, make_df(spark, LABEL_SCHEMA, labels))
    assert score_toxicity(docs_df, tagger).first().score == pytest.approx(0)
    assert score_toxicity(make_documents_df(spark, []), tagger).collect() == []


def test_recall_and_precision_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = jobs.document_toxicity(spark, data_dir).filter("held_out")
    confusion = count_values(
        scored_df.join(jobs.read_corpus_table(spark, data_dir, "labels"), "doc_id"),
        "toxic",
        "predicted",
    )
    assert confusion[1, 1] / (confusion[1, 1] + confusion[1, 0]) > 0.9
    assert confusion[1, 1] / (confusion[1, 1] + confusion[0, 1]) > 0.9
