"""Bounded training data sampling from a corpus of any size, and L-BFGS weight fitting."""

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regsnap.operators.lookup import Lookup
from regsnap.sources.scratch import checkpoint

# Texts above this fraction of the byte budget are excluded so they cannot dominate the sample.
_LARGEST_PART = 1 / 4

_LBFGS_HISTORY_SIZE = 6


def sample_per_label(df: DataFrame, hash_column: str, rows_per_label: int) -> DataFrame:
    """Sample about ``rows_per_label`` rows for each non-null ``label`` by hashing a column.

    Adds an approximate rank column, ``turn``: about ``n`` rows per label have a value below ``n``.
    """
    df = df.filter(F.isnotnull("label"))
    class_sizes = Lookup(
        df.groupBy("label").agg(F.count("*").alias("class_size")), "label"
    )
    rank = (
        F.shiftrightunsigned(F.xxhash64(hash_column), 11) / 2**53 * F.col("class_size")
    )
    return (
        class_sizes.join(df)
        .filter(rank < rows_per_label)
        .select(*df.columns, rank.alias("turn"))
    )


def collect_balanced_sample(
    examples: DataFrame, max_rows: int, max_bytes: int
) -> tuple[list[str], list]:
    """Collect a deduplicated, roughly class-balanced sample of full texts and their labels.

    Sampling is based on a hash of the text, so it does not depend on partitioning or row order.

    Args:
        examples: Rows with ``text`` and ``label``. Rows missing either are ignored.
        max_rows: Maximum number of texts to return.
        max_bytes: Maximum total size of the returned texts, in UTF-8 bytes.
    """
    candidates = sample_per_label(examples.select("text", "label"), "text", max_rows)
    size = F.octet_length("text").alias("size")
    candidates = checkpoint(
        candidates.filter(size.between(1, max_bytes * _LARGEST_PART)).distinct()
    )
    ranked = (
        candidates.select("turn", size).orderBy("turn").limit(max_rows + 1).toArrow()
    )
    n_within_budget = np.count_nonzero(
        np.cumsum(ranked["size"].to_numpy()[:max_rows]) <= max_bytes
    )
    cutoff = float(np.append(ranked["turn"].to_numpy(), np.inf)[n_within_budget])
    sample = sorted(
        candidates.filter(F.col("turn") < cutoff)
        .select("turn", "text", "label")
        .collect()
    )
    return [row.text for row in sample], [row.label for row in sample]


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a single-threaded dot product, so rounding does not depend on the number of cores."""
    return float(np.einsum("i,i", left, right))


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Compute the L-BFGS search direction using the two-loop recursion."""
    if not history:
        return -gradient / np.sqrt(_dot(gradient, gradient))
    direction, alphas = -gradient, []
    for step, gradient_diff, curvature in reversed(history):
        alphas.append(_dot(step, direction) / curvature)
        direction -= alphas[-1] * gradient_diff
    _, gradient_diff, curvature = history[-1]
    direction *= curvature / _dot(gradient_diff, gradient_diff)
    for step, gradient_diff, curvature in history:
        direction += (alphas.pop() - _dot(gradient_diff, direction) / curvature) * step
    return direction


def minimise(
    loss: Callable[[np.ndarray], tuple[float, np.ndarray]],
    n_weights: int,
    penalty: float,
    steps: int,
) -> np.ndarray:
    """Minimise an L2-regularised convex loss with L-BFGS and return the weights.

    ``loss`` returns its value and gradient for a vector of ``n_weights`` weights. The
    regularisation term is ``penalty / 2`` times the sum of the squared weights.
    """

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        value, gradient = loss(weights)
        return (
            value + penalty / 2 * _dot(weights, weights),
            gradient + penalty * weights,
        )

    weights, history = np.zeros(n_weights), deque(maxlen=_LBFGS_HISTORY_SIZE)
    value, gradient = objective(weights)
    for _ in range(steps):
        if np.abs(gradient).max(initial=0) < 1e-6:
            break
        step = _lbfgs_direction(gradient, history)
        while (trial := objective(weights + step))[0] > value + 1e-4 * _dot(
            gradient, step
        ):
            step /= 2
        gradient_diff = trial[1] - gradient
        if (curvature := _dot(step, gradient_diff)) <= 0:
            break
        history.append((step, gradient_diff, curvature))
        weights, (value, gradient) = weights + step, trial
    return weights
