"""Inference of token-level labels from document-level labels.

A *cue* is a word that is far more frequent in flagged documents than in clean ones. A rare word can
also qualify through its stem, which pools the evidence across the forms of an insult. The cues in a
flagged document are the tokens that explain its flag.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd

from regsnap.llm.arrays import splitmix64, segment_ids, reduce_segments, run_bounds
from regsnap.llm.batches import chunk_ranges
from regsnap.llm.words import TokenizedTexts, letters_and_digits, split_words

Span = tuple[int, int]

_STEM_LENGTHS = (4, 5, 6, 7)

# Minimum ratio of a cue's frequency in flagged text to its frequency in clean text.
_MIN_CONTRAST = 20

# Number of false positive cues tolerated by the significance test.
_EXPECTED_FALSE_CUES = 2

# Minimum frequency, relative to a typical form of the stem, for a word to qualify through its stem.
_MIN_WORD_FORM_SHARE = 1 / 4

# Texts that match on any of this many MinHash values are treated as near-duplicates.
_DEDUP_HASHES = 4
_DEDUP_SHINGLE_WORDS = 5

_CHUNK_CHARS = 2**20


def tokenize_in_chunks(texts: Sequence[str]) -> Iterator[tuple[int, TokenizedTexts]]:
    """Tokenize texts in chunks, yielding the index of each chunk's first text and its tokens."""
    for start, end in chunk_ranges(
        np.array([len(text) for text in texts]), _CHUNK_CHARS
    ):
        yield start, split_words(texts[start:end], letters_and_digits)


def _non_duplicate_mask(chunks: list[tuple[int, TokenizedTexts]]) -> np.ndarray:
    """Return a mask of the texts that are not near-duplicates of an earlier text.

    Near-duplicates would inflate the counts of rare words.
    """
    chunk_signatures = []
    for _, words in chunks:
        hashes, bounds = words.shingles(_DEDUP_SHINGLE_WORDS)
        minhashes = [
            reduce_segments(np.minimum, splitmix64(hashes + n), bounds)
            for n in range(_DEDUP_HASHES)
        ]
        chunk_signatures.append(np.column_stack(minhashes))
    signatures = np.concatenate(chunk_signatures)
    first_indices = [np.unique(column, return_index=True)[1] for column in signatures.T]
    return (
        np.bincount(np.concatenate(first_indices), minlength=len(signatures))
        == _DEDUP_HASHES
    )


def _word_occurrences(
    chunk_start: int, words: TokenizedTexts, text_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word and stem hashes and text index of each distinct word per selected text."""
    text_ids = chunk_start + segment_ids(words.bounds)
    pairs = np.sort((words.ids << 32 | text_ids)[text_mask[text_ids]])
    pairs = pairs[run_bounds(pairs)[:-1]]
    hashes = np.column_stack([words.hashes(), *words.prefix_hashes(_STEM_LENGTHS)])
    return hashes[pairs >> 32], pairs.astype(np.int32)


def _test_association(
    n_flagged: np.ndarray, n_clean: np.ndarray, base_rate: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the terms that are enriched, and significantly enriched, in flagged texts.

    ``base_rate`` is the fraction of all words that belong to flagged texts.
    """
    totals = np.maximum(n_flagged + n_clean, 1)
    log_likelihood_ratio = n_flagged * np.log(
        np.maximum(n_flagged, 1) / (totals * base_rate)
    )
    log_likelihood_ratio += n_clean * np.log(
        np.maximum(n_clean, 1) / (totals * (1 - base_rate))
    )
    n_comparisons = np.cumsum(np.bincount(totals)[::-1])[::-1][totals]
    is_enriched = n_flagged * (1 - base_rate) > _MIN_CONTRAST * n_clean * base_rate
    return is_enriched, is_enriched & (
        log_likelihood_ratio > np.log(n_comparisons / _EXPECTED_FALSE_CUES)
    )


def _cue_occurrence_mask(
    occurrences: np.ndarray,
    text_ids: np.ndarray,
    clean_counts: np.ndarray,
    base_rate: float,
) -> np.ndarray:
    """Return a mask of the cue occurrences. Each occurrence holds a word id and its stem ids."""
    n_terms = len(clean_counts)
    width = occurrences.shape[1]
    flagged_counts = np.bincount(occurrences.ravel(), minlength=n_terms)
    is_enriched, is_significant = _test_association(
        flagged_counts, clean_counts, base_rate
    )
    example_text_ids = np.zeros(n_terms, np.int32)
    in_multiple_texts = np.zeros(n_terms, bool)
    example_text_ids[occurrences] = text_ids[:, None]
    in_multiple_texts[
        occurrences[example_text_ids[occurrences] != text_ids[:, None]]
    ] = True

    word_counts = flagged_counts[occurrences[:, 0]]
    summed_counts = np.bincount(occurrences.ravel(), word_counts.repeat(width), n_terms)
    mean_counts = summed_counts[occurrences] / flagged_counts[occurrences]
    is_common_form = word_counts[:, None] >= _MIN_WORD_FORM_SHARE * mean_counts
    return is_enriched[occurrences[:, 0]] & (
        (is_significant & in_multiple_texts)[occurrences] & is_common_form
    ).any(axis=1)


def _find_cues(
    chunks: list[tuple[int, TokenizedTexts]], flags: np.ndarray
) -> np.ndarray:
    """Find cue hashes iteratively, repeating on the flagged texts that no cue explains yet."""
    is_original = _non_duplicate_mask(chunks)
    word_counts = np.concatenate([words.counts() for _, words in chunks])
    unexplained = is_original & flags
    clean = is_original & ~flags
    chunk_occurrences = (
        _word_occurrences(chunk_start, words, unexplained)
        for chunk_start, words in chunks
    )
    occurrences, text_ids = map(np.concatenate, zip(*chunk_occurrences, strict=True))
    candidates = pd.Index(pd.unique(occurrences.ravel()))
    occurrences = (
        candidates.get_indexer(occurrences.ravel())
        .astype(np.int32)
        .reshape(occurrences.shape)
    )

    clean_counts = np.zeros(len(candidates), np.int64)
    for chunk_start, words in chunks:
        term_ids = candidates.get_indexer(
            _word_occurrences(chunk_start, words, clean)[0].ravel()
        )
        clean_counts += np.bincount(term_ids[term_ids >= 0], minlength=len(candidates))

    accepted = np.zeros(len(candidates), bool)
    while word_counts[unexplained].sum() and word_counts[clean].sum():
        base_rate = (
            word_counts[unexplained].sum() / word_counts[unexplained | clean].sum()
        )
        is_cue = _cue_occurrence_mask(occurrences, text_ids, clean_counts, base_rate)
        if not is_cue.any():
            break
        accepted[occurrences[is_cue, 0]] = True
        unexplained[text_ids[is_cue]] = False
        occurrences = occurrences[unexplained[text_ids]]
        text_ids = text_ids[unexplained[text_ids]]
    return candidates.to_numpy()[accepted]


def infer_flagged_spans(
    texts: Sequence[str], flags: Sequence[bool]
) -> list[list[Span]]:
    """Return the character spans of the tokens that explain each text's flag.

    Unflagged texts and flagged texts without a cue have no spans.
    """
    spans: list[list[Span]] = [[] for _ in texts]
    if not texts:
        return spans
    chunks = list(tokenize_in_chunks(texts))
    is_flagged = np.array(flags, bool)
    cues = _find_cues(chunks, is_flagged)
    for chunk_start, words in chunks:
        text_ids = chunk_start + segment_ids(words.bounds)
        matches = np.flatnonzero(
            np.isin(words.hashes(), cues)[words.ids] & is_flagged[text_ids]
        )
        cue_spans = np.column_stack(
            [text_ids[matches], words.offsets[matches], words.end_offsets(matches)]
        )
        for text_id, start, end in cue_spans.tolist():
            spans[text_id].append((start, end))
    return spans
