"""Compact the small files that continuous ingestion leaves in a snapshot table.

Small files are rewritten to new batches in atomic appends, so readers see every row exactly once.
Each output file is its own shard, and later runs skip the full-sized ones.

Each task reads a group of whole files totalling about the target size and writes a single file.
Only undated rows are shuffled, because their files can contain multiple months.
"""

import heapq
from collections.abc import Collection, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from regsnap.operators.lookup import Lookup
from regsnap.operators.reshape import union_all
from regsnap.sources.files import literal_path
from regsnap.sources.scratch import checkpoint
from regsnap.sources.tables import SHARD, parent_partitions, unique_shard_name
from regsnap.sources.warehouse import MONTH_FOLDER, UNDATED_PARTITION, SnapshotTable

TARGET_FILE_BYTES = 128 * 2**20

# Approximate limit on output files per append, since each adds a union branch to the query plan.
_FILES_PER_APPEND = 256


def _build_month_key() -> Column:
    """Build a key that is unique for each combination of year and month, including nulls."""
    return F.format_string("%d_%d", "annee", "mois").alias("month")


def list_data_files(table: SnapshotTable) -> DataFrame:
    """Return one row per non-empty ``file`` and ``month``, with its ``partition`` and ``bytes``."""
    table.recover()
    return (
        table.read()
        .select(
            *[
                "annee",
                "mois",
                _build_month_key(),
                MONTH_FOLDER,
                table.partition_of_row().alias("partition"),
            ],
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_size").alias("bytes"),
        )
        .distinct()
    )


def _plan_compaction(files: DataFrame, target_bytes: int) -> DataFrame:
    """Add each month's ``share`` of the file size and a ``merged`` flag for files to compact.

    If a month has several small files, every partition with a small file under that month's folder
    name is rewritten.
    """
    month_window, folder_window, partition_window, file_window = map(
        Window.partitionBy, ("month", MONTH_FOLDER, "partition", "file")
    )
    is_small = F.col("bytes") < target_bytes / 2
    is_fragmented = F.max("small_files").over(folder_window) > 1
    return (
        files.withColumn("small_files", F.count_if(is_small).over(month_window))
        .withColumn("share", F.col("bytes") / F.count("*").over(file_window))
        .withColumn(
            "merged", is_fragmented & F.bool_or(is_small).over(partition_window)
        )
    )


def _find_covering_partitions(
    selected: Collection[str], excluded: Collection[str]
) -> set[str]:
    """Return the highest-level partitions that cover ``selected`` and nothing in ``excluded``."""
    excluded_ancestors = {
        ancestor for name in excluded for ancestor in parent_partitions(name)
    }
    return {
        next(
            candidate
            for candidate in [*parent_partitions(name), name]
            if candidate not in excluded_ancestors
        )
        for name in selected
    }


def _batch_by_partition(files: Iterable[Row], batch_bytes: int) -> Iterator[list[Row]]:
    """Split files into batches of whole partitions. The input must be grouped by partition."""
    batch, current_bytes = [], 0
    for _, partition_files in groupby(files, itemgetter("partition")):
        for file in partition_files:
            batch.append(file)
            current_bytes += file.bytes
        if current_bytes >= batch_bytes:
            yield batch
            batch, current_bytes = [], 0
    if batch:
        yield batch


def _bin_pack_files(files: Sequence[Row], target_bytes: int) -> list[list[Row]]:
    """Pack files into balanced bins near the target size: fewer bins than files, at least one."""
    num_bins = min(
        round(sum(file.bytes for file in files) / target_bytes), len(files) - 1
    )
    bins = [(0, index, []) for index in range(max(num_bins, 1))]
    for file in sorted(files, key=itemgetter("bytes"), reverse=True):
        bin_bytes, index, bin_files = bins[0]
        bin_files.append(file)
        heapq.heapreplace(bins, (bin_bytes + file.bytes, index, bin_files))
    return [bin_files for _, _, bin_files in bins]


def _coalesce_files(
    table: SnapshotTable, files: Sequence[Row], columns: StructType
) -> DataFrame:
    paths = [
        f"{table.path}/{file.partition}/{file.file.rpartition('/')[2]}"
        for file in files
    ]
    df = table.spark.read.schema(columns).parquet(*map(literal_path, paths))
    return df.coalesce(1).withColumn(
        SHARD, unique_shard_name(F.lit(files[0][MONTH_FOLDER]))
    )


def _repartition_by_month(
    source_df: DataFrame, files: DataFrame, target_bytes: int
) -> DataFrame:
    """Repartition rows from files that may contain multiple months into single-month shards."""
    # Always reduce the file count, so that the compaction loop terminates.
    num_shards = F.least(F.round(F.sum("share") / target_bytes), F.count("*") - 1)
    shard_counts_df = files.groupBy("month").agg(
        F.greatest(num_shards, F.lit(1)).alias("files")
    )
    # Salting by row position spreads even duplicate rows evenly and is stable across task retries.
    salt = F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("place")
    salted_df = Lookup(shard_counts_df, "month").join(
        source_df.select("*", _build_month_key(), salt)
    )
    shard_key = F.concat_ws("-", "month", F.pmod("place", F.col("files").cast("long")))
    return salted_df.withColumn(SHARD, unique_shard_name(shard_key)).repartition(SHARD)


def _read_bin_packed_files(
    table: SnapshotTable, files: Iterable[Row], target_bytes: int
) -> DataFrame:
    """Read dated files with one task per output shard. The input must be grouped by month."""
    # A union of only single-partition inputs would run as one task, so add a zero-partition input.
    empty_df = table.spark.createDataFrame(
        table.spark.sparkContext.emptyRDD(), table.schema()
    )
    file_schema = empty_df.drop(*table.partition_by).schema
    shard_dfs = [
        _coalesce_files(table, bin_files, file_schema)
        for _, month_files in groupby(files, itemgetter(MONTH_FOLDER))
        for bin_files in _bin_pack_files(list(month_files), target_bytes)
    ]
    return union_all([empty_df.select(*file_schema.names, SHARD), *shard_dfs])


def _run_compaction_pass(table: SnapshotTable, target_bytes: int) -> bool:
    plan_df = checkpoint(_plan_compaction(list_data_files(table), target_bytes))
    # Safe to collect: one row per file, like the file index that Spark holds for a scan.
    all_files = (
        plan_df.select(MONTH_FOLDER, "partition", "file", "bytes", "merged")
        .distinct()
        .collect()
    )
    selected_files = sorted(file for file in all_files if file.merged)
    if not selected_files:
        return False
    dated_files = [
        file for file in selected_files if file[MONTH_FOLDER] != UNDATED_PARTITION
    ]
    undated_partitions = {
        file.partition
        for file in selected_files
        if file[MONTH_FOLDER] == UNDATED_PARTITION
    }
    remaining_partitions = {file.partition for file in all_files}
    is_undated = F.col(MONTH_FOLDER) == UNDATED_PARTITION
    for batch in list(
        _batch_by_partition(dated_files, _FILES_PER_APPEND * target_bytes)
    ) or [[]]:
        batch_partitions = undated_partitions | {file.partition for file in batch}
        remaining_partitions -= batch_partitions
        replaced_partitions = _find_covering_partitions(
            batch_partitions, remaining_partitions
        )
        compacted_df = _read_bin_packed_files(table, batch, target_bytes)
        if undated_partitions:
            undated_df = table.read(replaced_partitions).filter(is_undated)
            undated_files_df = plan_df.filter(is_undated)
            repartitioned_df = _repartition_by_month(
                undated_df, undated_files_df.filter("merged"), target_bytes
            )
            compacted_df = compacted_df.unionByName(
                repartitioned_df.select(compacted_df.columns)
            )
            undated_partitions = set()
        table.append(compacted_df, replacing=replaced_partitions)
    return True


def compact(table: SnapshotTable, target_bytes: int = TARGET_FILE_BYTES) -> None:
    """Compact files until each month has at most one file smaller than half the target size.

    The data is unchanged, and each compacted file holds a single month. Small files shrink when
    merged, so a second pass may be needed. Nothing is written if there is nothing to compact.
    """
    while table.exists() and _run_compaction_pass(table, target_bytes):
        pass
