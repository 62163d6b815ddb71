"""WordPiece token counting with a longest-match automaton, without materializing the tokens.

Implements LinMaxMatch (Song et al., 2021). When the vocabulary trie has no matching transition,
greedy matching emits some pieces and restarts on the remainder. The piece count and the failure
link are precomputed for every node, so each character is read once.
"""

import json
from collections import deque
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame

from regsnap.llm.arrays import reduce_segments
from regsnap.llm.batches import Columns, map_texts
from regsnap.llm.words import punctuation_apart, split_words

# Marks the pieces that continue a word.
CONTINUATION_PREFIX = "##"

# The automaton is broadcast, so cap it at about twice the largest published vocabularies.
MAX_NODES = 1_500_000

_SENTENCEPIECE_WORD_PREFIX = "\N{LOWER ONE EIGHTH BLOCK}"
_START, _RESUME, _DEAD_END = 0, 1, -1


def _read_sentencepiece_vocabulary(path: Path) -> list[str]:
    model = sentencepiece.SentencePieceProcessor(model_file=str(path))
    pieces = set()
    for piece_id in range(model.vocab_size()):
        if (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        ):
            continue
        piece = model.id_to_piece(piece_id)
        text = piece.removeprefix(_SENTENCEPIECE_WORD_PREFIX)
        if text == piece:
            pieces.add(CONTINUATION_PREFIX + text)
        # SentencePiece can emit a standalone word prefix, so any single character may start a word.
        if (text != piece or len(text) == 1) and not text.startswith(
            CONTINUATION_PREFIX
        ):
            pieces.add(text)
    return sorted(pieces - {""})


def read_vocabulary(path: str | Path) -> list[str]:
    """Read word pieces from a SentencePiece ``.model``, a WordPiece ``.json`` or a text file."""
    path = Path(path)
    if path.suffix == ".model":
        return _read_sentencepiece_vocabulary(path)
    if path.suffix != ".json":
        return path.read_text("utf-8").split()
    model = json.loads(path.read_text("utf-8"))["model"]
    if model.get("continuing_subword_prefix") != CONTINUATION_PREFIX:
        raise ValueError(
            f"{path} does not mark continuing pieces with {CONTINUATION_PREFIX}"
        )
    return list(model["vocab"])


class WordPieceAutomaton:
    """A trie of word pieces with a failure link and a failure pop count for each node."""

    def __init__(self, vocabulary: Iterable[str]) -> None:
        self._children: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in vocabulary}
        self._failure = [_DEAD_END] * len(self._children)
        self._popped = [0] * len(self._children)
        queue = deque([_START, _RESUME])
        while queue:
            parent = queue.popleft()
            for character, node in self._children[parent].items():
                link = (
                    (_RESUME, 1)
                    if node in terminal_nodes
                    else self._fail_over(parent, character)
                )
                self._failure[node], self._popped[node] = link
                queue.append(node)

    def _insert(self, piece: str) -> int:
        node = _RESUME if piece.startswith(CONTINUATION_PREFIX) else _START
        for character in piece.removeprefix(CONTINUATION_PREFIX):
            node = self._children[node].setdefault(character, len(self._children))
            if node == len(self._children):
                self._children.append({})
        if len(self._children) > MAX_NODES:
            raise ValueError("the vocabulary is too large to broadcast")
        return node

    def _fail_over(self, node: int, character: str) -> tuple[int, int]:
        """Follow failure links until the character matches, and return the node and pop count."""
        n_popped = 0
        while True:
            n_popped += self._popped[node]
            node = self._failure[node]
            if node == _DEAD_END:
                return node, 0
            if character in self._children[node]:
                return self._children[node][character], n_popped

    def count(self, word: str) -> int:
        """Count a word's pieces under greedy longest matching, or return 0 if matching fails."""
        children = self._children
        failure_links = self._failure
        pop_counts = self._popped
        node, n_pieces = _START, 0
        for character in word:
            while character not in children[node]:
                n_pieces = n_pieces + pop_counts[node]
                node = failure_links[node]
                if node == _DEAD_END:
                    return 0
            node = children[node][character]
        while node > _RESUME:
            n_pieces = n_pieces + pop_counts[node]
            node = failure_links[node]
        return n_pieces if node == _RESUME else 0


def count_tokens(docs: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    """Count the WordPiece tokens in each document, in one scan and without a shuffle.

    Text is split on whitespace, and each punctuation mark or ideograph is a separate word. A word
    that cannot be tokenized counts as one unknown token. Words and texts may have any length. Null
    and empty texts count 0. Rows are counted independently, even with null or duplicate ids.

    Args:
        docs: Rows with ``doc_id`` and ``text``. Other columns are ignored.
        vocabulary: The word pieces, with continuation pieces prefixed by ``##``.

    Returns:
        One row per input row, with ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown``.
        ``n_tokens`` includes the unknown tokens.
    """
    automaton = WordPieceAutomaton(vocabulary)

    def count_batch(texts: list[str]) -> Columns:
        words = split_words(texts, punctuation_apart)
        piece_counts = np.fromiter(map(automaton.count, words.vocabulary()), np.int64)[
            words.ids
        ]
        n_tokens = reduce_segments(np.add, np.maximum(piece_counts, 1), words.bounds)
        n_unknown = n_tokens - reduce_segments(np.add, piece_counts, words.bounds)
        return {"n_words": words.counts(), "n_tokens": n_tokens, "n_unknown": n_unknown}

    counts = map_texts(
        "text", count_batch, "n_words long, n_tokens long, n_unknown long"
    )
    return docs.select("doc_id", counts.alias("counts")).select("doc_id", "counts.*")
