"""Toxic span tagging with a linear-chain conditional random field (CRF).

A token's features are its word, the word's prefixes and its two neighbours. Forward-backward
marginals give each token's probability of being toxic and determine the toxic spans. The document
score is a logistic regression over the highest marginals, so the training labels decide whether a
single isolated word is enough to flag a document.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regsnap.llm.arrays import (
    sizes_to_bounds,
    splitmix64,
    segment_ids,
    reduce_segments,
    run_bounds,
    find_true_runs,
)
from regsnap.llm.batches import Columns, map_texts, to_struct_lists
from regsnap.llm.chain import LinearChainDistribution
from regsnap.llm.token_labels import Span, infer_flagged_spans, tokenize_in_chunks
from regsnap.llm.training import sample_per_label, collect_balanced_sample, minimise
from regsnap.llm.words import TokenizedTexts, letters_and_digits, split_words
from regsnap.operators.lookup import Lookup
from regsnap.sources.scratch import checkpoint

MAX_SAMPLE_ROWS = 6_000
MAX_SAMPLE_BYTES = 12 * 2**20

_FEATURE_BITS = 21
_PREFIX_LENGTHS = (4, 5, 6, 7)

# Training splits texts into segments of this many tokens. It keeps every segment in which a token
# shares a prefix with a toxic token, and downsamples the rest by the stride.
_SEGMENT_TOKENS = 8
_CLEAN_SEGMENT_STRIDE = 4

# A neighbour feature must occur next to this many toxic tokens. Rarer ones would overfit.
_MIN_CONTEXT_SUPPORT = 5

_L2_PENALTY = 0.05
_MAX_ITERATIONS = 40

# The score uses a fixed number of marginals so that document length alone does not raise it.
_TOP_K_TOKENS = 3

_PREDICTION_SCHEMA = (
    "score double, spans array<struct<start: long, end: long, probability: double>>"
)


def _feature_indices(words: TokenizedTexts) -> np.ndarray:
    """Return the left-context, right-context, word and prefix features of each vocabulary entry."""
    hashes = words.hashes()
    feature_hashes = [
        splitmix64(hashes + 1),
        splitmix64(hashes + 2),
        hashes,
        *words.prefix_hashes(_PREFIX_LENGTHS),
    ]
    return (np.column_stack(feature_hashes) % (2**_FEATURE_BITS - 1) + 1).astype(
        np.int32
    )


def _joined(words: TokenizedTexts) -> np.ndarray:
    """Return a mask of the adjacent token pairs that belong to the same text."""
    return np.diff(segment_ids(words.bounds)) == 0


def _gather_token_values(
    values: np.ndarray, words: TokenizedTexts, edge_mask: np.ndarray
) -> np.ndarray:
    """Gather vocabulary values per token, taking the first two columns from its neighbours."""
    gathered = values[words.ids]
    gathered[1:, 0], gathered[:1, 0] = gathered[:-1, 0] * edge_mask, 0
    gathered[:-1, 1], gathered[-1:, 1] = gathered[1:, 1] * edge_mask, 0
    return gathered


def _logistic(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _top_marginal_features(marginals: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return an intercept term and the top-k marginals, in descending order, for each text."""
    remaining = marginals.copy()
    text_ids = segment_ids(bounds)
    columns = [np.ones(len(bounds) - 1)]
    for _ in range(_TOP_K_TOKENS):
        columns.append(reduce_segments(np.maximum, remaining, bounds))
        max_indices = np.flatnonzero(remaining == columns[-1][text_ids])
        remaining[max_indices[run_bounds(text_ids[max_indices])[:-1]]] = 0
    return np.column_stack(columns)


@dataclass(frozen=True)
class _ConditionalRandomField:
    """CRF parameters: hashed feature weights, a bias and the toxic-to-toxic transition weight."""

    weights: np.ndarray
    bias: float
    log_coupling: float

    def marginals(self, words: TokenizedTexts) -> np.ndarray:
        edge_mask = _joined(words)
        vocab_weights = self.weights[_feature_indices(words)]
        vocab_weights = np.column_stack(
            [vocab_weights[:, :2], vocab_weights[:, 2:].sum(axis=1)]
        )
        left, right, current = _gather_token_values(vocab_weights, words, edge_mask).T
        log_odds = current.astype(float) + left + right + self.bias
        return LinearChainDistribution(
            log_odds, self.log_coupling, edge_mask
        ).marginals()


@dataclass(frozen=True)
class SpanTagger:
    """A fitted CRF and the logistic regression weights that score a text from its top marginals."""

    field: _ConditionalRandomField
    evidence_weights: np.ndarray

    def tag(self, texts: Sequence[str]) -> Columns:
        """Return each text's ``score`` and its ``spans`` of tokens with a marginal above 0.5."""
        words = split_words(texts, letters_and_digits)
        marginals = self.field.marginals(words)
        is_toxic = marginals > 0.5
        starts, ends = find_true_runs(is_toxic, segment_ids(words.bounds))
        spans = to_struct_lists(
            np.searchsorted(starts, words.bounds),
            start=words.offsets[starts],
            end=words.end_offsets(ends - 1),
            probability=reduce_segments(
                np.maximum, marginals[is_toxic], sizes_to_bounds(ends - starts)
            ),
        )
        scores = _logistic(
            _top_marginal_features(marginals, words.bounds) @ self.evidence_weights
        )
        return {"score": scores * (words.counts() > 0), "spans": spans}


def _spans_to_tags(
    words: TokenizedTexts, spans: Sequence[Sequence[Span]]
) -> np.ndarray:
    """Return a mask of the tokens that overlap a span in their text."""
    tags = np.zeros(len(words.ids), bool)
    ends = words.end_offsets(np.arange(len(tags)))
    for first, last, text_spans in zip(
        words.bounds, words.bounds[1:], spans, strict=False
    ):
        for start, end in text_spans:
            low = np.searchsorted(ends[first:last], start, "right")
            tags[
                first + low : first + np.searchsorted(words.offsets[first:last], end)
            ] = True
    return tags


def _training_segments(
    texts: Sequence[str], spans: Sequence[Sequence[Span]]
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the features, tags and segment-start mask of the training tokens in each chunk."""
    phrases = [
        text[a:b]
        for text, text_spans in zip(texts, spans, strict=True)
        for a, b in text_spans
    ]
    (toxic_prefixes,) = split_words(phrases, letters_and_digits).prefix_hashes(
        _PREFIX_LENGTHS[:1]
    )
    for chunk_start, words in tokenize_in_chunks(texts):
        tags = _spans_to_tags(words, spans[chunk_start:])
        bounds = run_bounds(
            segment_ids(words.bounds), np.arange(len(tags)) // _SEGMENT_TOKENS
        )
        has_toxic_prefix = np.isin(
            words.prefix_hashes(_PREFIX_LENGTHS[:1])[0], toxic_prefixes
        )[words.ids]
        is_selected = reduce_segments(np.logical_or, tags | has_toxic_prefix, bounds)
        is_selected |= (
            splitmix64(np.arange(len(is_selected))) % _CLEAN_SEGMENT_STRIDE == 0
        )
        token_segments = segment_ids(bounds)
        positions = np.flatnonzero(is_selected[token_segments])
        features = _gather_token_values(_feature_indices(words), words, _joined(words))
        yield features[positions], tags[positions], positions == bounds[
            token_segments[positions]
        ]


def _fit_crf(
    texts: Sequence[str], spans: Sequence[Sequence[Span]]
) -> _ConditionalRandomField | None:
    feature_weights = np.zeros(2**_FEATURE_BITS, np.float32)
    segments = list(_training_segments(texts, spans))
    if not any(tags.any() for _, tags, _ in segments):
        return None
    features, tags, is_segment_start = map(np.concatenate, zip(*segments, strict=True))
    support = np.bincount(features[tags, :2].ravel(), minlength=len(feature_weights))
    features[:, :2] *= support[features[:, :2]] >= _MIN_CONTEXT_SUPPORT
    is_used = np.zeros(len(feature_weights), bool)
    is_used[features] = True
    columns = sizes_to_bounds(is_used)[features.T]
    edge_mask = ~is_segment_start[1:]
    n_toxic_pairs = np.count_nonzero(tags[:-1] & tags[1:] & edge_mask)
    prior = np.log(tags.sum() / (len(tags) - tags.sum() + 1))

    def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = sum(weights[column] for column in columns) + prior + weights[-2]
        distribution = LinearChainDistribution(log_odds, weights[-1], edge_mask)
        residuals = distribution.marginals() - tags
        gradient = sum(
            np.bincount(column, residuals, len(weights)) for column in columns
        )
        gradient[-2:] = (
            residuals.sum(),
            distribution.pair_marginals().sum() - n_toxic_pairs,
        )
        # Feature 0 represents a missing or rare neighbour, so its weight stays at zero.
        gradient[: int(is_used[0])] = 0
        return -distribution.log_likelihood(tags), gradient

    weights = minimise(
        loss, np.count_nonzero(is_used) + 2, _L2_PENALTY, _MAX_ITERATIONS
    )
    feature_weights[is_used] = weights[:-2]
    return _ConditionalRandomField(feature_weights, prior + weights[-2], weights[-1])


def fit_tagger(texts: Sequence[str], spans: Sequence[Sequence[Span]]) -> SpanTagger:
    """Fit a tagger by maximum likelihood to texts labelled with toxic character spans.

    If the training data has no toxic tokens, the tagger scores every text 0.
    """
    if (crf := _fit_crf(texts, spans)) is None:
        untrained = _ConditionalRandomField(
            np.zeros(2**_FEATURE_BITS, np.float32), -np.inf, 0.0
        )
        return SpanTagger(untrained, np.append(-np.inf, np.zeros(_TOP_K_TOKENS)))
    chunks = [
        _top_marginal_features(crf.marginals(words), words.bounds)
        for _, words in tokenize_in_chunks(texts)
    ]
    features = np.concatenate(chunks)
    is_toxic = np.array([len(text_spans) > 0 for text_spans in spans])

    def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = features @ weights
        log_loss = np.logaddexp(0, np.where(is_toxic, -log_odds, log_odds)).sum()
        return log_loss, (_logistic(log_odds) - is_toxic) @ features

    return SpanTagger(
        crf, minimise(loss, features.shape[1], _L2_PENALTY, _MAX_ITERATIONS)
    )


def train_toxicity_tagger(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = MAX_SAMPLE_ROWS,
    sample_bytes: int = MAX_SAMPLE_BYTES,
) -> SpanTagger:
    """Train a tagger on a bounded sample of documents, using only document-level labels.

    Token labels come from :func:`infer_flagged_spans`. Toxic documents with no inferred span are
    excluded, because their tokens cannot be assumed to be non-toxic.

    Args:
        docs: Rows with ``doc_id`` and ``text``.
        labels: Rows with ``doc_id`` and ``toxic``, 0 or 1. Nulls are ignored, and conflicting
            labels resolve to 1.
        sample_rows: Maximum number of documents in the training sample.
        sample_bytes: Maximum total size of the sampled texts, in UTF-8 bytes.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        (F.max("toxic").cast("int") > 0).alias("label")
    )
    matched_labels = doc_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sample_lookup = Lookup(
        sample_per_label(checkpoint(matched_labels), "doc_id", sample_rows), "doc_id"
    )
    examples = checkpoint(sample_lookup.join(docs.select("doc_id", "text")))
    texts, flags = collect_balanced_sample(examples, sample_rows, sample_bytes)
    spans = infer_flagged_spans(texts, flags)
    train_indices = [i for i, flag in enumerate(flags) if spans[i] or not flag]
    return fit_tagger(
        [texts[i] for i in train_indices], [spans[i] for i in train_indices]
    )


def score_toxicity(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Score and tag the full ``text`` of each document, in one scan and without a shuffle.

    Null texts and texts with no words score 0. Rows are scored independently, even with null or
    duplicate ids. Other columns are ignored.

    Returns:
        One row per input row, with ``doc_id``, ``score`` from 0 to 1, and ``spans``. Each span has
        ``start`` and exclusive ``end`` code point offsets and its highest token ``probability``.
    """
    tagged = docs.select(
        "doc_id", map_texts("text", tagger.tag, _PREDICTION_SCHEMA).alias("tagged")
    )
    return tagged.select("doc_id", "tagged.*")
