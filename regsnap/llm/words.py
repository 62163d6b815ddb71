"""Batch word tokenization, dictionary-encoded so expensive work runs once per distinct word."""

import string
import unicodedata
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from regsnap.llm.arrays import (
    sizes_to_bounds,
    splitmix64,
    concat_ranges,
    reduce_segments,
)

# Character roles: a separator, part of a word, or a standalone word.
GAP, PART, ALONE = 0, 1, 2

# Maps a character to its role and its single-character normalized form.
CharNormalizer = Callable[[str], tuple[int, str]]

# Unicode blocks of CJK ideographs, which are written without spaces.
_IDEOGRAPH_RANGES = (
    (0x3400, 0x4DBF),
    (0x4E00, 0x9FFF),
    (0xF900, 0xFAFF),
    (0x20000, 0x2FA1F),
)


def _is_ideograph(character: str) -> bool:
    return any(first <= ord(character) <= last for first, last in _IDEOGRAPH_RANGES)


def between_spaces(character: str) -> tuple[int, str]:
    """Treat only ASCII whitespace as a separator, and lowercase only ASCII letters."""
    role = GAP if character in string.whitespace else PART
    return role, character.lower() if character.isascii() else character


def letters_and_digits(character: str) -> tuple[int, str]:
    """Treat Unicode letters, marks and digits as word characters, and lowercase them."""
    if unicodedata.category(character)[0] not in "LMN":
        return GAP, character
    return ALONE if _is_ideograph(character) else PART, character.lower()[0]


def punctuation_apart(character: str) -> tuple[int, str]:
    """Treat each punctuation mark or ideograph as a separate word, and preserve case."""
    if character.isspace():
        return GAP, character
    is_punctuation = (
        character in string.punctuation or unicodedata.category(character)[0] == "P"
    )
    return ALONE if is_punctuation or _is_ideograph(character) else PART, character


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts, with words encoded as ids in the batch's own vocabulary.

    Attributes:
        ids: The vocabulary id of each word.
        offsets: The start offset of each word in its text, in code points.
        bounds: The bounds of each text in ``ids`` and ``offsets``.
        letters: The concatenated code points of the vocabulary entries.
        letter_bounds: The bounds of each vocabulary entry in ``letters``.
    """

    ids: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray
    letters: np.ndarray
    letter_bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def lengths(self) -> np.ndarray:
        """Return the length of each vocabulary entry, in code points."""
        return np.diff(self.letter_bounds)

    def end_offsets(self, positions: np.ndarray) -> np.ndarray:
        """Return the exclusive end offsets of the words at the given positions."""
        word_ids = self.ids[positions]
        return (
            self.offsets[positions]
            + self.letter_bounds[word_ids + 1]
            - self.letter_bounds[word_ids]
        )

    def vocabulary(self) -> list[str]:
        """Return the distinct words."""
        decoded = self.letters.tobytes().decode("utf-32-le")
        bounds = self.letter_bounds.tolist()
        return [
            decoded[start:end] for start, end in zip(bounds, bounds[1:], strict=False)
        ]

    def _letter_hashes(self) -> np.ndarray:
        return splitmix64(concat_ranges(0, self.lengths()) << 21 | self.letters)

    def hashes(self) -> np.ndarray:
        """Return a hash of each vocabulary entry that is stable across tasks."""
        return splitmix64(
            reduce_segments(np.add, self._letter_hashes(), self.letter_bounds)
        )

    def prefix_hashes(self, lengths: Sequence[int]) -> list[np.ndarray]:
        """Hash up to the first ``n`` characters of each vocabulary entry, for each length ``n``."""
        sums = np.cumulative_sum(self._letter_hashes(), include_initial=True)
        starts = self.letter_bounds[:-1]
        ends = self.letter_bounds[1:]
        return [
            splitmix64(sums[np.minimum(starts + n, ends)] - sums[starts] + n)
            for n in lengths
        ]

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles and the bounds of each text among them.

        A text with fewer than ``width`` words has one shingle, and a text with no words has none.
        """
        counts = self.counts()
        padded_bounds = sizes_to_bounds(counts + width - 1)
        padded = np.zeros(padded_bounds[-1] + width, np.uint64)
        padded[concat_ranges(padded_bounds[:-1], counts)] = self.hashes()[self.ids]
        combined = np.zeros(padded_bounds[-1], np.uint64)
        for offset, factor in enumerate(splitmix64(np.arange(width)) | 1):
            combined += padded[offset : offset + len(combined)] * factor
        sizes = np.maximum(counts - width + 1, counts > 0)
        return splitmix64(
            combined[concat_ranges(padded_bounds[:-1], sizes)]
        ), sizes_to_bounds(sizes)


def _normalize_code_points(
    code_points: np.ndarray, normalizer: CharNormalizer
) -> tuple[np.ndarray, np.ndarray]:
    """Return roles and normalized code points, calling ``normalizer`` once per distinct value."""
    code_points = code_points.astype(np.intp)
    occurrences = np.bincount(code_points)
    roles = np.zeros(len(occurrences), np.uint8)
    normalized = np.zeros(len(occurrences), np.uint32)
    for code_point in np.flatnonzero(occurrences).tolist():
        role, replacement = normalizer(chr(code_point))
        roles[code_point], normalized[code_point] = role, ord(replacement)
    return roles.take(code_points), normalized.take(code_points)


def split_words(texts: Sequence[str], normalizer: CharNormalizer) -> TokenizedTexts:
    """Tokenize a batch of texts into words."""
    joined = " ".join(["", *texts, ""])
    roles, code_points = _normalize_code_points(
        np.frombuffer(joined.encode("utf-32-le"), np.uint32), normalizer
    )
    in_word, is_part = roles != GAP, roles == PART
    is_boundary = ~(is_part[1:] & is_part[:-1])
    starts = np.flatnonzero(in_word[1:] & is_boundary)
    ends = np.flatnonzero(in_word[:-1] & is_boundary)

    buffers = [
        None,
        pa.py_buffer(4 * sizes_to_bounds(ends - starts)),
        pa.py_buffer(code_points[in_word]),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    _, entry_offsets, entries = encoded.dictionary.buffers()
    letter_bounds = (
        np.frombuffer(entry_offsets, np.int64, len(encoded.dictionary) + 1) // 4
    )

    text_starts = sizes_to_bounds([len(text) + 1 for text in texts])
    bounds = np.searchsorted(starts, text_starts)
    return TokenizedTexts(
        ids=encoded.indices.to_numpy().astype(np.intp),
        offsets=starts - np.repeat(text_starts[:-1], np.diff(bounds)),
        bounds=bounds,
        letters=np.frombuffer(entries, np.uint32, letter_bounds[-1]),
        letter_bounds=letter_bounds,
    )
