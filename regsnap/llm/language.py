"""Identify languages in two stages: first the family, then the language within it.

Each stage is a vote among one-vs-one linear support vector machines (SVMs) over hashed character
n-grams. A classifier within a family is trained only on its two languages, so it learns the
spellings that distinguish these closely related languages.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regsnap.llm.arrays import (
    sizes_to_bounds,
    splitmix64,
    segment_ids,
    concat_ranges,
    reduce_segments,
    run_bounds,
)
from regsnap.llm.batches import Columns, map_texts
from regsnap.llm.training import collect_balanced_sample, minimise
from regsnap.llm.words import TokenizedTexts, letters_and_digits, split_words

UNDETERMINED = "und"

# Groups of related languages, by ISO 639-1 code.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "tt", "uz"),
}

MAX_SAMPLE_ROWS = 4_000
MAX_SAMPLE_BYTES = 2 * 2**20
MIN_SCORE = 0.5

# Broadcast size limit. With many languages, each classifier uses fewer hashed features to fit.
MAX_MODEL_BYTES = 2**27

_FEATURE_BITS = 18
_MAX_NGRAM_LENGTH = 4

# Train on snippets of about this many words, because short texts are the hardest to classify.
_SNIPPET_WORDS = 6
_L2_PENALTY = 1.0
_MAX_ITERATIONS = 40

# Log-odds per unit of margin: a text on the margin scores 0.98.
_STEEPNESS = 4.0


@dataclass(frozen=True)
class _Grams:
    """Sparse matrix of hashed character n-grams, with one unit-norm row per vocabulary word."""

    features: np.ndarray
    bounds: np.ndarray
    bits: int

    @staticmethod
    def of(words: TokenizedTexts, bits: int) -> "_Grams":
        starts = sizes_to_bounds(words.lengths() + 1)
        padded = np.zeros(starts[-1] + _MAX_NGRAM_LENGTH, np.uint64)
        padded[concat_ranges(starts[:-1] + 1, words.lengths())] = words.letters
        features = np.empty((starts[-1], _MAX_NGRAM_LENGTH), np.int32)
        hashes = np.zeros(starts[-1], np.uint64)
        in_word = np.ones(starts[-1], bool)
        for offset in range(_MAX_NGRAM_LENGTH):
            chars = padded[offset : offset + len(hashes)] * in_word
            hashes = splitmix64(hashes + chars)
            features[:, offset] = hashes >> (64 - bits)
            in_word = (chars > 0) | (offset == 0)
        return _Grams(features.ravel(), starts * _MAX_NGRAM_LENGTH, bits)

    def select(self, word_ids: np.ndarray) -> "_Grams":
        sizes = np.diff(self.bounds)[word_ids]
        features = self.features[concat_ranges(self.bounds[word_ids], sizes)]
        return _Grams(features, sizes_to_bounds(sizes), self.bits)

    def times(self, weights: np.ndarray) -> np.ndarray:
        sums = reduce_segments(np.add, weights.take(self.features), self.bounds)
        return sums / np.sqrt(np.diff(self.bounds))

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        sizes = np.diff(self.bounds)
        ngram_values = np.repeat(values / np.sqrt(sizes), sizes)
        return np.bincount(self.features, ngram_values, 2**self.bits)


@dataclass(frozen=True)
class _Passages:
    """Passage feature vectors: the sum of the words' n-gram vectors divided by sqrt(word count)."""

    grams: _Grams
    ids: np.ndarray
    bounds: np.ndarray

    def select(self, mask: np.ndarray) -> "_Passages":
        sizes = np.diff(self.bounds)[mask]
        ids = self.ids[concat_ranges(self.bounds[:-1][mask], sizes)]
        vocab_mask = np.bincount(ids) > 0
        ngrams = self.grams.select(np.flatnonzero(vocab_mask))
        return _Passages(
            ngrams, sizes_to_bounds(vocab_mask)[ids], sizes_to_bounds(sizes)
        )

    def margins(self, weights: np.ndarray) -> np.ndarray:
        sums = reduce_segments(np.add, self.grams.times(weights)[self.ids], self.bounds)
        return sums / np.sqrt(np.diff(self.bounds))

    def separate(self, labels: np.ndarray) -> np.ndarray:
        """Fit a linear SVM with squared hinge loss to +1/-1 labels and return its weights."""
        sizes = np.diff(self.bounds)

        def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
            slack = np.maximum(0, 1 - labels * self.margins(weights))
            word_grads = np.repeat(-2 * labels * slack / np.sqrt(sizes), sizes)
            return np.square(slack).sum(), self.grams.transposed_times(
                np.bincount(self.ids, word_grads)
            )

        return minimise(
            loss_and_gradient, 2**self.grams.bits, _L2_PENALTY, _MAX_ITERATIONS
        ).astype(np.float32)


@dataclass(frozen=True)
class _Tournament:
    """One-vs-one classifier with an SVM for each pair of classes, which are indexed from 0."""

    classes: int
    machines: dict[tuple[int, int], np.ndarray]

    @staticmethod
    def fit(passages: _Passages, class_masks: Sequence[np.ndarray]) -> "_Tournament":
        classifiers = {}
        for first, second in combinations(range(len(class_masks)), 2):
            pair_mask = class_masks[first] | class_masks[second]
            labels = np.where(class_masks[first][pair_mask], 1.0, -1.0)
            classifiers[first, second] = passages.select(pair_mask).separate(labels)
        return _Tournament(len(class_masks), classifiers)

    def play(self, passages: _Passages) -> tuple[np.ndarray, np.ndarray]:
        """Return the class with the most votes for each passage, and its confidence.

        Confidence is derived from the class's smallest pairwise margin and breaks ties.
        """
        votes = np.zeros((self.classes, len(passages.bounds) - 1))
        min_margins = np.full_like(votes, np.inf)
        for (first, second), weights in self.machines.items():
            margins = passages.margins(weights)
            for class_id, margin in ((first, margins), (second, -margins)):
                votes[class_id] += margin > 0
                min_margins[class_id] = np.minimum(min_margins[class_id], margin)
        confidence = (1 + np.tanh(_STEEPNESS * min_margins / 2)) / 2
        predictions = np.argmax(2 * votes + confidence, axis=0)
        return predictions, confidence[predictions, np.arange(len(predictions))]


@dataclass(frozen=True)
class LanguageModel:
    """Trained languages by family, with one classifier across families and one within each."""

    families: list[list[str]]
    between: _Tournament
    within: list[_Tournament]
    feature_bits: int

    def predict(self, texts: Sequence[str]) -> Columns:
        """Return each text's ``lang_pred`` and ``score``, the product of the stage confidences."""
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        valid_rows = np.flatnonzero([_has_letter(text) for text in texts])
        if self.families and len(valid_rows):
            words = split_words([texts[row] for row in valid_rows], letters_and_digits)
            passages = _Passages(
                _Grams.of(words, self.feature_bits), words.ids, words.bounds
            )
            family_ids, family_confidence = self.between.play(passages)
            for family_id in np.unique(family_ids):
                mask = family_ids == family_id
                lang_ids, lang_confidence = self.within[family_id].play(
                    passages.select(mask)
                )
                languages[valid_rows[mask]] = np.array(
                    self.families[family_id], object
                )[lang_ids]
                scores[valid_rows[mask]] = family_confidence[mask] * lang_confidence
        return {"lang_pred": languages, "score": scores}


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def train_language_model(
    docs: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    sample_rows: int = MAX_SAMPLE_ROWS,
    sample_bytes: int = MAX_SAMPLE_BYTES,
) -> LanguageModel:
    """Train a classifier on a bounded sample with roughly equal document counts per language.

    Args:
        docs: Rows with ``text`` and ``lang``. Rows with no label or no letters are ignored.
        families: Groups of related languages. An unlisted language forms its own family.
        sample_rows: Maximum number of training documents.
        sample_bytes: Maximum size of the training text; allow a few hundred kilobytes per language.
    """
    examples = docs.select("text", F.col("lang").cast("string").alias("label"))
    texts, labels = collect_balanced_sample(examples, sample_rows, sample_bytes)
    words = split_words(
        [text if _has_letter(text) else "" for text in texts], letters_and_digits
    )
    text_ids = segment_ids(words.bounds)
    is_boundary = splitmix64(np.arange(len(words.ids))) % _SNIPPET_WORDS == 0
    bounds = run_bounds(text_ids, np.cumsum(is_boundary))
    snippet_labels = np.array(labels, str)[text_ids[bounds[:-1]]]

    family_by_code = {
        code: tuple(codes) for codes in families.values() for code in codes
    }
    codes_by_family: dict[tuple, list[str]] = {}
    for code in np.unique(snippet_labels).tolist():
        codes_by_family.setdefault(family_by_code.get(code, (code,)), []).append(code)
    groups = list(codes_by_family.values())
    num_classifiers = sum(math.comb(len(classes), 2) for classes in [groups, *groups])
    bits = min(
        _FEATURE_BITS, int(math.log2(MAX_MODEL_BYTES / 4 / max(num_classifiers, 1)))
    )
    snippets = _Passages(_Grams.of(words, bits), words.ids, bounds)
    return LanguageModel(
        groups,
        _Tournament.fit(snippets, [np.isin(snippet_labels, codes) for codes in groups]),
        [
            _Tournament.fit(snippets, [snippet_labels == code for code in codes])
            for codes in groups
        ],
        bits,
    )


def _prediction_column(model: LanguageModel) -> Column:
    return map_texts("text", model.predict, "lang_pred string, score double")


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Classify each row's full ``text``; return ``doc_id``, ``lang_pred`` and a 0-1 ``score``.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has
    no trained languages. Exact ties resolve to the first code in alphabetical order. Rows are
    classified independently, even with null or duplicate ids, and other columns are ignored.
    """
    predictions = docs.select("doc_id", _prediction_column(model).alias("language"))
    return predictions.select("doc_id", "language.*")


def keep_languages(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Filter to rows predicted to be in ``languages`` with a score of at least ``min_score``.

    Rows are classified as in :func:`identify_languages` and returned unchanged. ``languages``
    defaults to every language the model was trained on.
    """
    allowed = sum(model.families, []) if languages is None else languages
    predictions = docs.select(
        F.struct("*").alias("document"), _prediction_column(model).alias("language")
    )
    is_match = F.col("language.lang_pred").isin(*allowed) & (
        F.col("language.score") >= min_score
    )
    return predictions.filter(is_match).select("document.*")
