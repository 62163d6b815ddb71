"""Mix data sources to target weights using Efraimidis-Spirakis sampling.

Each source is allocated a word budget and repeated for as many full epochs as fit in it. The
remainder is filled by weighted sampling without replacement: documents get exponential keys scaled
by quality, and are selected in key order until their cumulative size reaches the budget.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regsnap.llm.groups import get_shuffle_partitions
from regsnap.operators.ordering import with_row_numbers
from regsnap.sources.scratch import checkpoint

# A mapping of source to weight, or a sequence cycled over sources in code point order, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]

DEFAULT_WEIGHTS = (3, 1, 2)
DEFAULT_BUDGET_RATIO = 1.5
MAX_EPOCHS = 2

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[!#$%&*|~^<>{}]+"

# Quality scores are clamped to this range to keep sampling keys finite.
_LEAST_QUALITY, _MOST_QUALITY = 1e-12, 1e12


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD_PATTERN)), F.lit(0)).cast("long")


def prose_quality(text: Column | str) -> Column:
    """Score text by symbol density: 1 for plain prose, 0.5 at one run of symbols per 100 bytes."""
    density = F.try_divide(
        F.regexp_count(text, F.lit(_SYMBOL_PATTERN)), F.octet_length(text)
    )
    return 1 / (1 + 100 * F.coalesce(density, F.lit(0)))


def _sampling_key(quality: Column, seed: int) -> Column:
    """Return log(exponential variate / quality). Hashing keeps it deterministic across retries."""
    uniform = (
        F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 12) + 0.5
    ) / 2**52
    filled_quality = F.coalesce(
        F.nanvl(quality.cast("double"), F.lit(None)), F.lit(1.0)
    )
    clamped_quality = F.least(
        F.greatest(filled_quality, F.lit(_LEAST_QUALITY)), F.lit(_MOST_QUALITY)
    )
    return F.log(-F.log(uniform) / clamped_quality)


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    """Add a ``weight`` column to the sources."""
    name = F.col("source.name")
    if isinstance(weights, Mapping):
        by_name = {
            source: float(weight)
            for source, weight in weights.items()
            if source is not None
        }
        weight_map = F.map_from_arrays(
            F.lit([*by_name]).cast("array<string>"), F.lit([*by_name.values()])
        )
        weight = F.when(name.isNull(), weights.get(None)).otherwise(
            F.try_element_at(weight_map, name)
        )
        return sources.withColumn("weight", F.coalesce(weight, F.lit(0.0)))
    numbered = with_row_numbers(sources, [name.asc_nulls_last()], "place", start=0)
    weight_cycle = F.lit([float(weight) for weight in weights])
    return numbered.withColumn("weight", weight_cycle[F.col("place") % len(weights)])


def _allocate_budget(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Allocate the budget by weight, redistributing excess until no source is over its cap."""
    sources = checkpoint(sources)
    capacity = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    budget_per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (capacity <= weight * budget_per_weight)
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, capacity)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_budget_per_weight = (
            (share * total_size - (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else budget_per_weight
        )
        if next_budget_per_weight <= budget_per_weight:
            target = F.least(capacity, weight * budget_per_weight)
            return sources.select("source", "source_size", target.alias("target"))
        budget_per_weight = next_budget_per_weight


def plan_mix(
    docs: DataFrame,
    size: Column,
    quality: Column,
    weights: Weights = DEFAULT_WEIGHTS,
    share: float = DEFAULT_BUDGET_RATIO,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Documents are never truncated, so a source misses its target by at most half a document. To
    avoid sorting a whole source in one task, sampling keys are bucketed into narrow ranges (cells),
    and only the per-cell totals are combined.

    Null is treated as a regular source. Sources missing from a weight mapping get weight 0.
    Duplicate rows and rows with a null id are counted individually; ties on the sampling key are
    broken by ascending size. A source with no words has a target of 0.

    Args:
        docs: Rows with ``doc_id`` and ``source``. The input is scanned twice.
        size: Word or token count of each row. Null is treated as 0.
        quality: Sampling weight of each row. Null is treated as 1; values <= 0 are sampled last.
        weights: Each source's relative share of the budget. Must be non-negative.
        share: Total budget as a multiple of the total input size.
        max_epochs: Maximum number of copies of a document.
        seed: Sampling seed. The same seed produces the same mix on any cluster.

    Returns:
        One row per input row, with ``document`` (a struct of all input columns, regardless of
        name), ``size``, the source's ``source_size`` and ``target``, and ``copies``.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(weight_values) < 0:
        raise ValueError("weights must be given and must not be negative")
    keyed = docs.select(
        F.struct("*").alias("document"),
        F.struct(F.col("source").cast("string").alias("name")).alias("source"),
        F.coalesce(size.cast("long"), F.lit(0)).alias("size"),
        _sampling_key(quality, seed).alias("key"),
    )
    # Key density is at most 1/e for any quality, so no cell is larger than a balanced partition.
    keyed = keyed.withColumn(
        "cell", F.floor(F.col("key") * get_shuffle_partitions(docs))
    )
    cells = checkpoint(
        keyed.groupBy("source", "cell").agg(F.sum("size").alias("cell_size"))
    )
    sources = cells.groupBy("source").agg(F.sum("cell_size").alias("source_size"))
    cumulative_cell_size = F.sum("cell_size").over(
        Window.partitionBy("source").orderBy("cell")
    )
    cells = cells.withColumn(
        "before_cell", cumulative_cell_size - F.col("cell_size")
    ).join(
        _allocate_budget(_with_weights(sources, weights), share, max_epochs), "source"
    )

    cell_window = Window.partitionBy("source", "cell").orderBy(
        "key", "size", "document.doc_id"
    )
    running_size = F.sum("size").over(
        cell_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    midpoint = F.col("before_cell") + running_size - F.col("size") / 2
    full_epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    remainder = F.col("target") - full_epochs * F.col("source_size")
    copies = full_epochs + (midpoint < remainder).cast("long")
    return keyed.join(cells, ["source", "cell"]).select(
        "document", "size", "source_size", "target", copies.alias("copies")
    )


def mix_sources(
    docs: DataFrame, weights: Weights = DEFAULT_WEIGHTS, **options
) -> DataFrame:
    """Build the mixed dataset, with one row per sampled document and 1-based ``epoch``.

    Uses the word count of ``text`` as the size and favours plain prose. An existing ``epoch``
    column is replaced. See :func:`plan_mix` for options and edge cases.
    """
    size = word_count("text")
    quality = prose_quality("text")
    plan = plan_mix(docs.drop("epoch"), size, quality, weights, **options)
    epochs = F.sequence(F.lit(1), F.col("copies").cast("int"))
    return plan.filter(F.col("copies") > 0).select(
        "document.*", F.explode(epochs).alias("epoch")
    )
