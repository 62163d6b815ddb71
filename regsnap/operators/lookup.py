"""Skew-tolerant joins between a large table and a lookup table with one entry per key."""

from copy import copy
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from regsnap.sources.scratch import checkpoint

BROADCAST_BYTES_SETTING = "spark.regsnap.lookup.broadcastBytes"
ROWS_PER_SALT_SETTING = "spark.regsnap.lookup.rowsPerSalt"

_DEFAULT_BROADCAST_BYTES = 64 * 2**20
_DEFAULT_ROWS_PER_SALT = 1_000_000

# Any key outside the 100,000 most frequent accounts for less than 1/100,000 of the rows.
_MAX_SALTED_KEYS = 100_000

# Broadcast hash table overhead per entry and per column, excluding variable-length data.
_ENTRY_BYTES = 48
_COLUMN_BYTES = 16


def _estimate_entry_size(schema: StructType) -> Column:
    size = F.lit(_ENTRY_BYTES + _COLUMN_BYTES * len(schema)).cast("long")
    for field in schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size += F.coalesce(F.octet_length(field.name), F.lit(0))
        elif isinstance(field.dataType, ArrayType | MapType | StructType):
            size += F.coalesce(F.octet_length(F.to_json(field.name)), F.lit(0))
    return size


class Lookup:
    """A lookup table, usually with one entry per key, checkpointed and sized before joining.

    Entries that fit ``spark.regsnap.lookup.broadcastBytes`` are broadcast, so the large table is
    not shuffled. Larger lookups use a shuffle join in which the large table's hot keys are salted.
    Both strategies return the same rows. Null keys never match.

    Detecting hot keys scans the large table's key columns once per join. The scan is skipped if
    ``rows_per_key`` names a column of the entries that already holds those row counts. For entries
    that grow with the large table, disable ``broadcast`` to get the same query plan at every
    size.
    """

    def __init__(
        self,
        entries: DataFrame,
        *keys: str,
        rows_per_key: str | None = None,
        broadcast: bool = True,
    ) -> None:
        self.keys = list(keys)
        self.entries = checkpointed = checkpoint(entries)
        self._known_hot_keys = None
        if rows_per_key:
            self.entries = checkpointed.drop(rows_per_key)
            self._known_hot_keys = cache(
                lambda: self._hot_keys(checkpointed, F.col(rows_per_key))
            )
        entry_size = (
            _estimate_entry_size(self.entries.schema) if broadcast else F.lit(0)
        )
        self.count, total_bytes = self.entries.agg(
            F.count("*"), F.sum(entry_size)
        ).first()
        conf = entries.sparkSession.conf
        broadcast_threshold = int(
            conf.get(BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES))
        )
        self._fits_broadcast = broadcast and (total_bytes or 0) <= broadcast_threshold
        self._rows_per_salt = int(
            conf.get(ROWS_PER_SALT_SETTING, str(_DEFAULT_ROWS_PER_SALT))
        )

    def facing(self, rows: DataFrame) -> "Lookup":
        """Return a copy that caches the hot keys of ``rows`` for joins with subsets of them."""
        lookup = copy(self)
        lookup._known_hot_keys = self._known_hot_keys or cache(
            lambda: self._hot_keys(rows)
        )
        return lookup

    def for_filtering(self) -> "Lookup":
        """Return a lookup for semi and anti joins: this one if broadcast, else a keys-only one."""
        return (
            self
            if self._fits_broadcast
            else Lookup(self.entries.select(self.keys), *self.keys)
        )

    def join(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join the lookup's non-key columns to the rows; ``how`` is ``inner`` or ``left``."""
        return self._join(rows, self.entries, how)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Return the rows that have a matching entry (left semi join)."""
        return self._join(rows, self.entries.select(self.keys), "left_semi")

    def exclude(self, rows: DataFrame) -> DataFrame:
        """Return the rows that have no matching entry (left anti join)."""
        return (
            self._join(rows, self.entries.select(self.keys), "left_anti")
            if self.count
            else rows
        )

    def flag(self, rows: DataFrame, flag_column: str) -> DataFrame:
        """Add a boolean column indicating whether each row has a matching entry."""
        flagged = self._join(
            rows, self.entries.select(*self.keys, F.lit(1).alias(flag_column)), "left"
        )
        return flagged.withColumn(flag_column, F.col(flag_column).isNotNull())

    def regrouped(self, joined: DataFrame, *columns: str) -> DataFrame:
        """Rebalance the joined rows by the given columns if the join required a shuffle.

        Without this, every task of a partitioned write would leave a small file in every partition.
        """
        return joined if self._fits_broadcast else joined.hint("rebalance", *columns)

    def _join(self, rows: DataFrame, entries: DataFrame, how: str) -> DataFrame:
        if self._fits_broadcast:
            joined = rows.join(F.broadcast(entries), self.keys, how)
        else:
            joined = self._salted_join(rows, entries, how)
        return joined.select(
            *rows.columns, *[c for c in entries.columns if c not in self.keys]
        )

    def _key_hash(self) -> Column:
        return F.xxhash64(*[F.col(key).cast("string") for key in self.keys]).alias(
            "_key_hash"
        )

    def _hot_keys(self, rows: DataFrame, count: Column | None = None) -> DataFrame:
        """Return the hash of each hot key and the number of salt buckets it needs (``_salts``)."""
        if count is None:
            key_counts = rows.groupBy(self._key_hash()).count()
        else:
            key_counts = rows.select(self._key_hash(), count.alias("count"))
        hot_keys = key_counts.filter(F.col("count") > self._rows_per_salt).groupBy(
            "_key_hash"
        )
        num_salts = (
            F.ceil(F.max("count") / self._rows_per_salt).cast("int").alias("_salts")
        )
        return checkpoint(
            hot_keys.agg(num_salts).orderBy(F.desc("_salts")).limit(_MAX_SALTED_KEYS)
        )

    def _salted_join(self, rows: DataFrame, entries: DataFrame, how: str) -> DataFrame:
        hot_keys = (
            self._known_hot_keys() if self._known_hot_keys else self._hot_keys(rows)
        )

        def add_salt(df: DataFrame, salt: Column) -> DataFrame:
            hashed = df.select("*", self._key_hash())
            return hashed.join(F.broadcast(hot_keys), "_key_hash", "left").withColumn(
                "_salt", salt
            )

        # Salt by input partition ID: unlike a hash, it spreads out identical rows, and unlike a
        # random value, it stays the same when a task is retried.
        num_salts = F.coalesce("_salts", F.lit(1))
        salted_rows = add_salt(rows, F.spark_partition_id() % num_salts)
        replicated_entries = add_salt(
            entries, F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted_rows.join(replicated_entries, [*self.keys, "_salt"], how)
