"""Deduplicate runs of lines across a corpus using winnowing.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) keeps the minimum hash in each window of line
n-grams. The window at a line is the shortest run starting there that is long enough to remove,
which may be a single line. Two occurrences of such a run therefore share a fingerprint. Only
positions with a shared fingerprint are extended into runs. Matches are grouped rather than compared
pairwise, so the cost per occurrence is the same even for a run found in a third of all documents.
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regsnap.llm.groups import merge_spans, with_group_totals
from regsnap.sources.scratch import checkpoint

# A repeat that meets any of these thresholds is treated as a duplicate rather than a coincidence.
# The character threshold covers writing systems without spaces.
MIN_RUN_LINES = 3
MIN_RUN_WORDS = 4
MIN_RUN_CHARS = 40

NGRAM_LINES = 1

# The version is a hash of the text, which distinguishes rows that share an id.
_DOCUMENT_KEY = ["doc_id", "version"]


@dataclass(frozen=True)
class _RunThresholds:
    """Minimum run lengths. A run must meet at least one to be removed."""

    lines: int
    words: int
    chars: int

    def reached_by(self, run: Column) -> Column:
        def sum_field(field: str) -> Column:
            return F.aggregate(run[field], F.lit(0), lambda acc, x: acc + x)

        has_enough_text = (sum_field("words") >= self.words) | (
            sum_field("chars") >= self.chars
        )
        return (F.size(run) >= self.lines) | has_enough_text


def _split_lines(text: Column | str) -> Column:
    return F.split(text, "\n")


def _hash_lines(docs: DataFrame, thresholds: _RunThresholds) -> DataFrame:
    """Compute the line number, hash and lengths of each non-blank line per document.

    Word and character counts are capped at their thresholds, since higher counts have no effect.
    """

    def build_line_struct(line: Column, line_number: Column) -> Column:
        word_count = F.size(F.split(line, r"\s+", thresholds.words)).alias("words")
        char_count = F.length(F.substring(line, 1, thresholds.chars)).alias("chars")
        line_struct = F.struct(
            line_number.alias("no"),
            F.xxhash64(line).alias("hash"),
            word_count,
            char_count,
        )
        return F.when(line != "", line_struct)

    trimmed = F.transform(
        _split_lines("text"), lambda line: F.btrim(line, F.lit(string.whitespace))
    )
    lines = F.array_compact(F.transform(trimmed, build_line_struct))
    return docs.filter(F.isnotnull("doc_id")).select(
        *_DOCUMENT_KEY, lines.alias("lines")
    )


def _winnow(
    hashed_docs: DataFrame, thresholds: _RunThresholds, gram_lines: int
) -> DataFrame:
    """Select each window's minimum n-gram hash as its ``fingerprint``.

    ``around`` holds the context lines that a run could extend over, and the n-gram starts at
    ``offset`` within them. A window shorter than ``gram_lines`` is treated as a single n-gram.
    """
    lines = F.col("lines")

    def build_window(start: Column) -> Column:
        sizes = range(1, thresholds.lines + 1)
        size = F.coalesce(
            *[F.when(thresholds.reached_by(F.slice(lines, start, n)), n) for n in sizes]
        )
        return F.struct(start.alias("start"), size.alias("size"))

    def select_min_ngram(window: Column) -> Column:
        width = F.least(window["size"], F.lit(gram_lines))

        def hash_ngram(position: Column) -> Column:
            fingerprint = F.xxhash64(F.slice(lines, position, width)["hash"])
            return F.struct(
                fingerprint.alias("fingerprint"), position.alias("position")
            )

        positions = F.sequence(
            window["start"], window["start"] + window["size"] - width
        )
        return F.array_min(F.transform(positions, hash_ngram))

    def add_context(ngram: Column) -> Column:
        position = ngram["position"]
        start = F.greatest(position - thresholds.lines + 1, F.lit(1))
        context = F.slice(lines, start, position + thresholds.lines - start)
        return ngram.withField("around", context).withField(
            "offset", position - start + 1
        )

    # Add the context before exploding; otherwise every row would copy all of the document's lines.
    windows = F.transform(F.sequence(F.lit(1), F.size(lines)), build_window)
    ngrams = F.transform(
        F.filter(windows, lambda window: F.isnotnull(window["size"])), select_min_ngram
    )
    # Drop consecutive duplicates: windows that select the same n-gram are almost always adjacent.
    lagged = F.concat(F.array(F.lit(None)), F.col("grams"))
    deduped = F.zip_with(
        "grams", lagged, lambda ngram, prev: F.when(~ngram.eqNullSafe(prev), ngram)
    )
    with_ngrams = hashed_docs.filter(F.size(lines) > 0).withColumn("grams", ngrams)
    return with_ngrams.select(
        *_DOCUMENT_KEY, F.inline(F.transform(F.array_compact(deduped), add_context))
    )


def _extend_matches(matches: DataFrame, thresholds: _RunThresholds) -> DataFrame:
    """Extend each matched n-gram in both directions into every ``run`` that meets a threshold.

    A run that still qualifies with either its first or last line dropped is covered by shorter runs.
    """
    context, offset = F.col("around"), F.col("offset")

    def build_runs(start: Column) -> Column:
        max_size = F.least(F.lit(thresholds.lines), F.size(context) - start + 1)
        sizes = F.sequence(offset - start + 1, max_size)
        return F.transform(sizes, lambda size: F.slice(context, start, size))

    def is_needed(run: Column) -> Column:
        prefix_ok, suffix_ok = (
            thresholds.reached_by(F.slice(run, start, F.size(run) - 1))
            for start in (1, 2)
        )
        # Two-line runs are still needed to cover any blank lines between their two lines.
        return thresholds.reached_by(run) & (
            (F.size(run) <= 2) | ~(prefix_ok & suffix_ok)
        )

    runs = F.filter(
        F.flatten(F.transform(F.sequence(F.lit(1), offset), build_runs)), is_needed
    )
    run = F.col("run")
    return matches.select(*_DOCUMENT_KEY, F.explode(runs).alias("run")).select(
        *_DOCUMENT_KEY,
        run["hash"].alias("run"),
        run[0]["no"].alias("start"),
        (F.element_at(run, -1)["no"] + 1).alias("end"),
    )


def _find_repeated_runs(
    docs: DataFrame, thresholds: _RunThresholds, gram_lines: int
) -> DataFrame:
    """Return the line ``spans`` of runs with an earlier occurrence, per affected document."""
    fingerprints = _winnow(
        checkpoint(_hash_lines(docs, thresholds)), thresholds, gram_lines
    )
    matches = with_group_totals(
        fingerprints, ["fingerprint"], ["doc_id", "position"], min_size=2
    )
    location = F.struct(*_DOCUMENT_KEY, "start")
    runs = with_group_totals(
        checkpoint(_extend_matches(matches, thresholds)),
        ["run"],
        ["doc_id", "start"],
        min_size=2,
        earliest=("min", location),
    )
    return merge_spans(runs.filter(location > F.col("earliest")), _DOCUMENT_KEY)


def _remove_line_spans(text: Column, spans: Column) -> Column:
    """Remove the lines covered by ``spans`` from the text."""

    def build_removal_mask(span: Column, index: Column) -> Column:
        gap = span.start - F.coalesce(F.get(spans, index - 1).end, F.lit(0))
        keep, remove = F.lit(False), F.lit(True)
        return F.concat(
            F.array_repeat(keep, gap), F.array_repeat(remove, span.end - span.start)
        )

    def null_if_removed(line: Column, is_removed: Column) -> Column:
        return F.when(is_removed, None).otherwise(line)

    masked_lines = F.zip_with(
        _split_lines(text),
        F.flatten(F.transform(spans, build_removal_mask)),
        null_if_removed,
    )
    return F.array_join(masked_lines, "\n")


def remove_repeated_lines(
    docs: DataFrame,
    run_lines: int = MIN_RUN_LINES,
    gram_lines: int = NGRAM_LINES,
    run_words: int = MIN_RUN_WORDS,
    run_chars: int = MIN_RUN_CHARS,
) -> DataFrame:
    """Remove runs of lines that also occur in a lower ``doc_id`` or start earlier in the same text.

    A run is one or more consecutive lines that meet ``run_lines``, ``run_words`` or ``run_chars``.
    Every duplicate run is found, so a repeated notice or paragraph is removed while a lone "Yes."
    is kept.

    Lines are split on line feeds, trimmed and compared by hash. Blank lines do not count toward a
    run and are removed only when inside one. Runs are detected on the original input, not on the
    text left after removal.

    Null or empty texts and rows with a null id are unchanged. Duplicate rows are not deduplicated
    against each other and get the same result. Different texts with the same id are ordered by hash.

    Args:
        docs: Rows with ``doc_id`` and ``text``, which may have any length.
        run_lines: Number of lines that qualifies as a run, however short the lines are.
        gram_lines: Maximum lines per fingerprint. Lower values produce fewer fingerprints but more
            false-positive candidates; the result is unaffected.
        run_words: Number of words, split on ASCII whitespace, that qualifies a run of fewer lines.
        run_chars: Number of characters that qualifies a run of fewer lines.

    Returns:
        Every row with its deduplicated ``text`` and ``removed_lines``: spans of zero-based line
        numbers from ``start`` (inclusive) to ``end`` (exclusive). An existing ``removed_lines``
        column is overwritten, and all other columns pass through.
    """
    if not 1 <= gram_lines <= run_lines:
        raise ValueError("gram_lines must be from 1 to run_lines")
    if min(run_words, run_chars) < 1:
        raise ValueError("run_words and run_chars must be at least 1")
    keyed_docs = docs.select(
        "doc_id",
        F.xxhash64("text").alias("version"),
        "text",
        F.struct(*[docs[f"`{name}`"] for name in docs.columns if name != "text"]).alias(
            "rest"
        ),
    )
    duplicate_runs = _find_repeated_runs(
        keyed_docs, _RunThresholds(run_lines, run_words, run_chars), gram_lines
    )
    spans = F.coalesce("spans", F.array())
    columns = {name: F.col("rest")[name] for name in docs.columns}
    columns |= {
        "text": _remove_line_spans(F.col("text"), spans),
        "removed_lines": spans,
    }
    joined = keyed_docs.join(duplicate_runs, _DOCUMENT_KEY, "left")
    return joined.select(*[column.alias(name) for name, column in columns.items()])
