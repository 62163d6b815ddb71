import os
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from regsnap.llm import jobs
from regsnap.llm.token_counts import WordPieceAutomaton, count_tokens, read_vocabulary
from tests.comparison import fetch_rows
from tests.llm.corpora import make_documents_df
from tests.made_up import count_values

VOCABULARY = ["a", "abcdx", "##a", "##b", "##c", "##cdy", "##dz", ","]


def greedy_token_count(word: str, vocabulary: set[str]) -> int:
    n_tokens = 0
    while word:
        prefix = "##" if n_tokens else ""
        match_length = max(
            (n for n in range(1, len(word) + 1) if prefix + word[:n] in vocabulary),
            default=0,
        )
        if not match_length:
            return 0
        word, n_tokens = word[match_length:], n_tokens + 1
    return n_tokens


def build_word_piece_tokenizer(vocabulary: list[str]) -> Tokenizer:
    token_to_id = {
        token: token_id for token_id, token in enumerate([*vocabulary, "[UNK]"])
    }
    tokenizer = Tokenizer(models.WordPiece(token_to_id, max_input_chars_per_word=10**6))
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    return tokenizer


@given(
    st.sets(st.from_regex("(##)?[ab]{1,4}", fullmatch=True)), st.text("ab", min_size=1)
)
def test_automaton_count_matches_greedy_tokenization(vocabulary, word):
    assert WordPieceAutomaton(vocabulary).count(word) == greedy_token_count(
        word, vocabulary
    )


def test_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "a" * 300_000),
        (None, "abcdz,abcd"),
        *[(4, "a\xa0漢a")] * 2,
    ]
    assert count_values(count_tokens(make_documents_df(spark, rows), VOCABULARY)) == {
        (1, 0, 0, 0): 1,
        (2, 0, 0, 0): 1,
        (3, 1, 300_000, 0): 1,
        (None, 3, 6, 1): 1,
        (4, 3, 3, 1): 2,
    }


def test_empty_input(spark):
    assert count_tokens(make_documents_df(spark, []), VOCABULARY).collect() == []


def test_reads_vocabulary_from_text_and_tokenizer_files(tmp_path):
    (tmp_path / "vocab.txt").write_text("\n".join(VOCABULARY))
    build_word_piece_tokenizer(VOCABULARY).save(str(tmp_path / "pieces.json"))
    Tokenizer(models.BPE()).save(str(tmp_path / "merges.json"))
    assert read_vocabulary(tmp_path / "vocab.txt") == VOCABULARY
    assert read_vocabulary(tmp_path / "pieces.json") == [*VOCABULARY, "[UNK]"]
    with pytest.raises(ValueError, match="continuing pieces"):
        read_vocabulary(tmp_path / "merges.json")


def test_job_token_counts_match_word_piece_tokenizer(spark, sample_dir):
    vocabulary = read_vocabulary(
        Path(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY_FILE)
    )
    doc_ids, texts = zip(
        *fetch_rows("SELECT doc_id, text FROM documents", sample_dir), strict=True
    )
    encodings = build_word_piece_tokenizer(vocabulary).encode_batch(texts)
    results = (
        jobs.document_token_counts(spark, sample_dir)
        .select("doc_id", "n_tokens")
        .collect()
    )
    assert dict(results) == dict(zip(doc_ids, map(len, encodings), strict=True))
