"""Helpers for processing rows with NumPy inside Spark tasks, in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from regsnap.llm.arrays import sizes_to_bounds, run_bounds

Columns = Mapping[str, Any]

# Intermediate arrays use tens of bytes of memory per byte of text in a chunk.
_CHUNK_BYTES = 2**20


def arrow_schema(schema: str) -> pa.Schema:
    """The Arrow form of a schema such as ``"doc_id long, text string"``."""
    return to_arrow_schema(StructType.fromDDL(schema))


def chunk_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into consecutive ranges that exceed the limit by at most their last item."""
    return pairwise(run_bounds(sizes_to_bounds(sizes)[:-1] // limit).tolist())


def map_texts(
    text: Column | str, func: Callable[[list[str]], Columns], schema: str
) -> Column:
    """Apply ``func`` to chunks of whole texts and return a struct column. Null counts as empty."""
    output_schema = arrow_schema(schema)

    def process_batch(texts: pa.Array) -> pa.Array:
        sizes = pc.binary_length(texts).fill_null(0).to_numpy()
        results = [pa.array([], pa.struct(output_schema))]
        for start, end in chunk_ranges(sizes, _CHUNK_BYTES):
            columns = func(texts[start:end].fill_null("").to_pylist())
            results.append(
                pa.record_batch(dict(columns), output_schema).to_struct_array()
            )
        return pa.concat_arrays(results)

    # Mark the UDF nondeterministic so the optimiser doesn't inline it into every filter on its result.
    return F.arrow_udf(process_batch, StructType.fromDDL(schema)).asNondeterministic()(
        text
    )


def _rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, chunk_bytes: int
) -> Iterator[pa.Table]:
    """Rebatch key-sorted input, splitting at the first key boundary after ``chunk_bytes``."""
    buffer, buffered_bytes, last_key = [], 0, None
    for batch in batches:
        step = max(1, len(batch) * chunk_bytes // (8 * batch.nbytes + 1))
        for start in range(0, len(batch), step):
            sub_batch = batch.slice(start, step)
            keys = sub_batch[key].to_numpy()
            if buffered_bytes >= chunk_bytes and keys[-1] != last_key:
                split_index = np.count_nonzero(keys == last_key)
                yield pa.Table.from_batches([*buffer, sub_batch[:split_index]])
                buffer = []
                buffered_bytes = 0
                sub_batch = sub_batch[split_index:]
            buffer.append(sub_batch)
            buffered_bytes = buffered_bytes + sub_batch.nbytes
            last_key = keys[-1]
    if buffer:
        yield pa.Table.from_batches(buffer)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.Table], Iterable[Columns]],
    schema: str,
    chunk_bytes: int = _CHUNK_BYTES,
) -> DataFrame:
    """Repartition by an integer key and apply ``func`` to key-sorted tables of complete groups.

    Unlike ``applyInArrow``, one call processes many small groups. The caller must bound group size.
    """
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_key(batches, key, chunk_bytes):
            for columns in func(table):
                yield from pa.table(dict(columns), output_schema).to_batches()

    return (
        df.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(process_partition, schema)
    )


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return np.asarray(pc.list_flatten(lists)).reshape(len(lists), -1)


def to_struct_lists(bounds: np.ndarray, **fields: np.ndarray) -> pa.ListArray:
    """Build a list-of-structs array from segment bounds and one flat array per field."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(bounds, structs)
