"""Key-based upserts of a batch into a partitioned table.

If the table's last partition column is ``shard``, each batch is written to new shards. A merge then
rewrites only the shards that contain replaced rows, regardless of the parent partition's size.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regsnap.functions.keys import row_digest
from regsnap.operators.incremental import sync_columns
from regsnap.operators.lookup import Lookup
from regsnap.sources.scratch import checkpoint
from regsnap.sources.tables import SHARD, Table, IdempotencyKey, unique_shard_name

INSERTED = "inserted"
UPDATED = "updated"

ROWS_PER_SHARD = 50_000_000

ROWS_PER_TASK_SETTING = "spark.regsnap.merge.rowsPerTask"

_DEFAULT_ROWS_PER_TASK = 500_000

# A key is hot if its row count exceeds this fraction of the target rows per task.
_HOT_KEY_FRACTION = 0.1


class DuplicatePolicy(Enum):
    """How to handle duplicate keys within a batch."""

    ERROR = "error"
    KEEP_ALL = "keep_all"
    KEEP_LATEST = "keep_latest"


class DuplicateKeyError(ValueError):
    """Raised when a batch contains duplicate keys under :attr:`DuplicatePolicy.ERROR`."""


@dataclass(frozen=True)
class MergeRules:
    """The merge keys and the rules for resolving conflicts between rows with the same key.

    Attributes:
        keys: Non-null columns that identify a row and determine its partition, excluding the shard.
        recency: Ordering columns; the highest values mark a key's latest row. Nulls sort lowest.
        stamps: Audit columns, such as a load timestamp, that are ignored when comparing rows.
        duplicates: How to handle duplicate keys within a batch.
        only_newer: Whether to replace an existing row only with a newer one, rather than with any
            row that differs.
    """

    keys: Sequence[str]
    recency: Sequence[str] = ()
    stamps: Sequence[str] = ()
    duplicates: DuplicatePolicy = DuplicatePolicy.KEEP_LATEST
    only_newer: bool = False

    def version(self, df: DataFrame) -> list[Column]:
        """Return columns that totally order a key's rows: recency, then a content hash for ties."""
        content_columns = sorted(
            set(df.columns) - {*self.keys, *self.recency, *self.stamps, SHARD}
        )
        content_hash = row_digest([df.schema[name] for name in content_columns])
        return [*map(F.col, self.recency), content_hash.alias("_content")]


def keep_latest(
    df: DataFrame, rules: MergeRules, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Return the latest row per key. Each task shuffles only one row per key, even for hot keys.

    ``partition_by`` names columns determined by the keys that the input is already partitioned by.
    """
    versioned = df.select("*", rules.version(df)[-1])
    order_by = [F.desc_nulls_last(name) for name in (*rules.recency, "_content")]
    rank = F.row_number().over(
        Window.partitionBy(*partition_by, *rules.keys).orderBy(*order_by)
    )
    return (
        versioned.withColumn("_rank", rank)
        .filter(F.col("_rank") == 1)
        .drop("_rank", "_content")
    )


def keep_latest_in_slices(
    df: DataFrame, rules: MergeRules, partition_by: Sequence[str] = ()
) -> DataFrame:
    """:func:`keep_latest` in tasks that sort about ``spark.regsnap.merge.rowsPerTask`` rows each.

    A pass over the keys sizes the shuffle and finds the hot keys, which alone are settled before
    it. The same shuffle brings the rows together ``within`` columns that the keys determine.
    """
    spark = df.sparkSession
    rows_per_task = int(
        spark.conf.get(ROWS_PER_TASK_SETTING, str(_DEFAULT_ROWS_PER_TASK))
    )
    hashed = df.withColumn("_hash", F.xxhash64(*rules.keys))
    key_counts = hashed.groupBy("_hash").count()
    is_hot = F.col("count") > rows_per_task * _HOT_KEY_FRACTION
    shuffle_row_count = F.zeroifnull(F.sum(F.when(is_hot, 1).otherwise(F.col("count"))))
    num_rows, num_hot_keys = key_counts.agg(
        shuffle_row_count, F.count_if(is_hot)
    ).first()
    if num_hot_keys:
        hot_keys = Lookup(key_counts.filter(is_hot).select("_hash"), "_hash")
        deduplicated = keep_latest(hot_keys.keep(hashed).drop("_hash"), rules)
        df = hot_keys.exclude(hashed).drop("_hash").unionByName(deduplicated)
    num_tasks = num_rows // rows_per_task + 1
    # Add tasks to use idle cores, unless that would make the partitions too small.
    num_tasks = max(
        num_tasks,
        min(spark.sparkContext.defaultParallelism, 16 * num_rows // rows_per_task),
    )
    repartition = df.repartitionByRange if partition_by else df.repartition
    return keep_latest(
        repartition(num_tasks, *partition_by, *rules.keys), rules, partition_by
    )


def _apply_duplicate_policy(
    batch: DataFrame, rules: MergeRules, clustered_for: Table | None = None
) -> DataFrame:
    if rules.duplicates is DuplicatePolicy.KEEP_LATEST:
        partition_columns = clustered_for.partition_by if clustered_for else ()
        cluster_columns = [
            name for name in partition_columns if name not in (SHARD, *rules.keys)
        ]
        return keep_latest_in_slices(batch, rules, cluster_columns)
    if rules.duplicates is DuplicatePolicy.ERROR:
        duplicate = (
            batch.groupBy(*rules.keys).count().filter(F.col("count") > 1).first()
        )
        if duplicate:
            raise DuplicateKeyError(f"the batch repeats a key: {duplicate.asDict()}")
    return clustered_for.clustered(batch) if clustered_for else batch


def _detect_changes(
    batch: DataFrame, table: Table, existing: DataFrame, rules: MergeRules
) -> DataFrame:
    """Add ``merge_action`` to the batch, and a ``_changes`` flag for rows that modify the table.

    ``_holders`` lists the partitions that currently contain the row's key.
    """
    keys = list(rules.keys)
    version = F.struct(*rules.version(batch))
    existing_versions = existing.select(
        *keys, version.alias("_stored"), table.partition_of_row().alias("_in")
    )
    existing_by_key = existing_versions.groupBy(keys).agg(
        F.max("_stored").alias("_stored"),
        F.count("*").alias("_copies"),
        F.collect_set("_in").alias("_holders"),
    )
    if rules.duplicates is DuplicatePolicy.KEEP_ALL:
        should_replace = F.lit(True)
    elif rules.only_newer:
        should_replace = version > F.col("_stored")
    else:
        should_replace = (version != F.col("_stored")) | (F.col("_copies") > 1)
    is_new = F.col("_copies").isNull()
    return batch.join(existing_by_key, keys, "left").select(
        *batch.columns,
        "_holders",
        F.when(is_new, INSERTED).otherwise(UPDATED).alias("merge_action"),
        (is_new | should_replace).alias("_changes"),
    )


def _assign_new_shards(
    table: Table,
    df: DataFrame,
    keys: Sequence[str],
    partition_counts: Mapping[str, int],
) -> DataFrame:
    """Assign rows to new shards, sized from the per-partition counts, if the table is sharded."""
    if SHARD not in table.partition_by:
        return df
    num_shards = max(partition_counts.values(), default=0) // ROWS_PER_SHARD + 1
    return df.withColumn(
        SHARD, unique_shard_name(F.pmod(F.xxhash64(*keys), F.lit(num_shards)))
    )


def _apply_changes(
    table: Table, existing: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> None:
    """Write the changed rows and delete the existing rows they replace, in a single write."""
    row_partitions = F.array_append(
        F.coalesce("_holders", F.array()), table.partition_of_row()
    )
    affected_partitions = [
        name
        for (name,) in changes.select(F.explode(row_partitions)).distinct().collect()
    ]
    if affected_partitions:
        unchanged = existing.filter(table.lies_in(affected_partitions)).join(
            changes, list(keys), "left_anti"
        )
        merged = unchanged.unionByName(changes.drop("merge_action", "_holders")).select(
            existing.columns
        )
        table.rewrite_partitions(table.clustered(merged), affected_partitions)


def merge(table: Table, batch: DataFrame, rules: MergeRules) -> DataFrame:
    """Upsert the batch: replace existing rows with matching keys and insert the rest.

    The table is created if it does not exist. Only partitions present in the batch are read, and
    only those in which a value changes are rewritten, so repeating a merge writes nothing (unless
    all duplicates are kept, in which case it writes the same rows again).

    Returns:
        The batch's keys with their ``merge_action``: ``updated`` if the key already existed,
        whether or not a value changed, else ``inserted``. Read the result before the next write.
    """
    if not table.exists():
        table.replace(_apply_duplicate_policy(batch, rules, clustered_for=table))
        return table.read().select(*rules.keys, F.lit(INSERTED).alias("merge_action"))

    partition_counts = table.rows_per_partition(batch)
    prepared = _assign_new_shards(
        table, _apply_duplicate_policy(batch, rules), rules.keys, partition_counts
    )
    sync_columns(table, prepared.schema)
    existing = table.read(partition_counts)
    compared = checkpoint(_detect_changes(prepared, table, existing, rules))
    _apply_changes(
        table, existing, compared.filter("_changes").drop("_changes"), rules.keys
    )
    return compared.select(*rules.keys, "merge_action")


def with_merge_actions(
    table: Table, batch: DataFrame, key: str, partitions: Collection[str] | None = None
) -> DataFrame:
    """Add the ``merge_action`` that each row would get. The batch must have one row per key.

    If the batch's ``partitions`` are not given, it is evaluated an extra time to find them.
    """
    if partitions is None:
        partitions = table.rows_per_partition(batch)
    existing_keys = table.read(partitions).select(key).distinct()
    joined = batch.join(
        existing_keys.withColumn("merge_action", F.lit(UPDATED)), key, "left"
    )
    return joined.fillna({"merge_action": INSERTED})


def overwrite_keys(
    table: Table,
    batch: DataFrame,
    key: str,
    idempotency_key: IdempotencyKey | None = None,
) -> None:
    """Apply the actions from :func:`with_merge_actions` in a single write.

    Unlike :func:`merge`, this overwrites every existing row of a key, so duplicates are preserved.
    Unchanged rows are joined only to the batch's keys, which can often be broadcast even when the
    full batch is too large.
    """
    df = batch.drop("merge_action")
    action = F.col("merge_action")
    partition_counts = table.rows_per_partition(df)
    inserts = _assign_new_shards(
        table, df.filter(action == INSERTED), [key], partition_counts
    )
    sync_columns(table, inserts.schema)
    existing = table.read(partition_counts)
    partition_columns = [name for name in table.partition_by if name != key]
    updates = Lookup(df.filter(action == UPDATED).drop(*partition_columns), key)
    update_keys = updates.for_filtering().facing(existing)
    locations = checkpoint(update_keys.keep(existing.select(key, *partition_columns)))
    affected_partitions = table.rows_per_partition(
        locations.unionByName(inserts.select(locations.columns))
    )
    unchanged = update_keys.regrouped(
        update_keys.exclude(existing.filter(table.lies_in(affected_partitions))),
        *table.partition_by,
    )
    upserts = updates.join(locations).unionByName(inserts)
    table.rewrite_partitions(
        unchanged.unionByName(table.clustered(upserts)),
        affected_partitions,
        idempotency_key,
    )
