"""Test corpora. All words, insults and pages in them are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.made_up import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "_salt block bytes cell component copies digest document epoch found group_size key language "
    "lines original position rest size spans start tile turn version"
).split()


def random_text(
    seed: object, num_words: int, alphabet: str = "abcdefghiklmnoprstu"
) -> str:
    """Generate ``num_words`` random words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def replace_words(text: str, num_edits: int, seed: object) -> str:
    """Replace ``num_edits`` words of the text with random words."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = random_text((seed, index), 1)
    return " ".join(words)


def make_documents_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from (id, text) rows, adding the conflicting columns."""
    return with_conflicting_columns(
        make_df(spark, "doc_id long, text string", rows).repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component by merging sets."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return {node: min(members) for node, members in components.items()}
