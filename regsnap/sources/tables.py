"""Plain Parquet tables with writes that can be safely interrupted and retried.

Data is first written to the table's staging directory, so a failed write changes nothing and its
rows never appear in a view over the table directory. A journal entry then records the commit plan:
new directories are moved into place, and existing ones are overwritten by Spark. The write is
considered committed as soon as any of these directories changes; if it is interrupted after that,
the next write completes it. A table supports only one writer at a time.

Each task writes its own rows without repartitioning. Snapshots are delivered month by month, so this
yields large files without a shuffle; only rows scattered by a shuffle need :meth:`Table.clustered`.

A partition is identified by its relative path, such as ``batch=3/yyyymm=202607``. Partition values
must be numbers, dates, simple strings or nulls.
"""

import re
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from regsnap.functions.dates import utc_now
from regsnap.functions.predicates import any_of
from regsnap.schemas import INT, HIGH_CARDINALITY_COLUMNS
from regsnap.session import (
    max_partitions_per_task,
    run_concurrently,
    enable_concurrent_writers,
)
from regsnap.sources.files import HadoopFileSystem, literal_path
from regsnap.sources.frames import records_to_df
from regsnap.sources.journal import Journal, TableState
from regsnap.sources.strays import isolate_overflow_partitions

BATCH = "batch"
SHARD = "shard"

TASKS_PER_SHARD = 32

_PARTITION_NAME = re.compile(r"\w+=[\w-]+(/\w+=[\w-]+)*", re.ASCII)

# Spark's placeholder for a null value in a partition path.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

# The table directory itself, expressed as a partition path.
_ROOT_PARTITION = ""

# Per-partition commit actions. An append moves the entire source directory, not a subdirectory.
_ADD = "add"
_APPEND = "append"
_OVERWRITE = "overwrite"
_EMPTY = "empty"

# A task buffers a row group and several pages per open file, so keep both sizes small.
_FILE_OPTIONS = {
    "parquet.block.size": str(32 * 2**20),
    "parquet.page.size": str(256 * 2**10),
    "parquet.compression.codec.zstd.level": "1",
    **{
        f"parquet.enable.dictionary#{name}": "false"
        for name in HIGH_CARDINALITY_COLUMNS
    },
}

# Statistics are not worth computing for files that are only read once, in a full scan.
_NO_STATISTICS_OPTIONS = {
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
}


class IdempotencyKey(NamedTuple):
    """Identifies a write by its writer and sequence number so that retries can be detected."""

    writer: str
    sequence: int


class _CommitPlan(NamedTuple):
    """Plan for committing the ``source`` directory, given relative to the root, to a table.

    ``steps`` maps each partition to its commit action, and ``stamps`` to its pre-commit fingerprint.
    ``changes`` holds the table state updates. If ``keep_at`` is set, the whole table is first moved
    to that path as a backup.
    """

    source: str
    steps: Mapping[str, str]
    stamps: Mapping[str, str | None]
    changes: Mapping[str, Any]
    keep_at: str | None

    def folders(self, *actions: str) -> list[str]:
        return [name for name, action in self.steps.items() if action in actions]


def task_shard_label() -> Column:
    """Return a shard label shared by adjacent tasks, for use as the last partition column.

    Sharding adds no shuffle and no extra files, and lets an update rewrite a few gigabytes around
    the affected rows instead of a whole month.
    """
    return (F.spark_partition_id() / TASKS_PER_SHARD).cast("int").cast("string")


def unique_shard_name(label: Column) -> Column:
    """Prefix the label with a UUID so the shard name cannot collide with an earlier write."""
    return F.concat(F.lit(f"s{uuid4().hex}-"), label.cast("string"))


def _normalize_partitions(partitions: Collection[str]) -> list[str]:
    """Validate, deduplicate and sort partition paths, dropping any nested under another."""
    for name in partitions:
        if not _PARTITION_NAME.fullmatch(name):
            raise ValueError(
                f"{name!r} is not a partition of numbers, dates or plain labels"
            )
    unique_names = set(partitions)
    return sorted(
        name
        for name in unique_names
        if unique_names.isdisjoint(parent_partitions(name))
    )


def parent_partitions(partition: str) -> list[str]:
    """Return the ancestors of a partition, outermost first."""
    return [
        partition[:end] for end, character in enumerate(partition) if character == "/"
    ]


def _partition_path_expr(partition_cols: Sequence[str]) -> Column:
    values = {
        name: F.coalesce(F.col(name).cast("string"), F.lit(_NULL_PARTITION_VALUE))
        for name in partition_cols
    }
    return F.concat_ws(
        "/", *[F.concat(F.lit(f"{name}="), value) for name, value in values.items()]
    )


def _partition_depth(partition: str) -> int:
    return partition.count("=")


def _top_level_partitions(partitions: Iterable[str]) -> set[str]:
    return {name.partition("/")[0] for name in partitions}


class Table:
    """A Parquet table at ``<root>/<name>`` that supports full and per-partition overwrites.

    If the last partition column is ``shard`` and the input lacks it, it is derived from the task.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str,
        partition_by: Sequence[str] = (),
        compression: str = "zstd",
    ) -> None:
        if not name.isidentifier():
            raise ValueError(f"{name!r} is not a table name")
        self.spark = spark
        self.name = name
        self.path = f"{root}/{name}"
        self.partition_by = tuple(partition_by)
        self._compression = compression
        self._root = root
        self._staging = f"_staging/{name}"
        self._files = HadoopFileSystem(spark, root)
        self._journal = Journal(self._files, f"{root}/_journal/{name}")

    def exists(self) -> bool:
        """Return whether at least one write has been committed."""
        return self._state().schema is not None

    def schema(self) -> StructType:
        """Return the stored schema, including column tags."""
        schema_json = self._state().schema
        if schema_json is None:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        return StructType.fromJson(schema_json)

    def last_ticket(self, writer: str) -> IdempotencyKey | None:
        """Return the idempotency key of the writer's last commit, if any."""
        last_commit = self._state().receipts.get(writer)
        return IdempotencyKey(writer, last_commit[0]) if last_commit else None

    def has_taken(self, idempotency_key: IdempotencyKey) -> bool:
        """Return whether the key's writer has committed this sequence number or a later one."""
        last_key = self.last_ticket(idempotency_key.writer)
        return last_key is not None and last_key >= idempotency_key

    def partition_of_row(self) -> Column:
        """Return an expression for each row's leaf partition path."""
        return _partition_path_expr(self.partition_by)

    def lies_in(self, partitions: Collection[str]) -> Column:
        """Return a partition-pruning predicate matching the given partitions, at any depth."""
        names = sorted(partitions)
        depths = set(map(_partition_depth, partitions))
        return any_of(
            _partition_path_expr(self.partition_by[:depth]).isin(names)
            for depth in depths
        )

    def partitions(self) -> list[str]:
        """List the fully written top-level partitions from their directories, without a scan."""
        state, directories = self._state(), [self.path]
        excluded = self._changed(state.reloading)
        if state.publication:
            plan = _CommitPlan(**state.publication)
            directories.append(f"{self._root}/{plan.source}")
            excluded += plan.folders(_EMPTY)
        listed = {
            name
            for directory in directories
            for name in self._inside(directory, _ROOT_PARTITION)
            if len(self.partition_by) == 1 or self._inside(directory, name)
        }
        return sorted(listed - set(excluded))

    def labels(self, partition_col: str) -> set[str]:
        """Return a partition column's values from directory names, including empty partitions."""
        partitions = [_ROOT_PARTITION]
        for _ in range(self.partition_by.index(partition_col) + 1):
            partitions = [
                name
                for parent in partitions
                for name in self._inside(self.path, parent)
            ]
        return {name.rpartition("=")[2] for name in partitions}

    def unfinished(self) -> list[str]:
        """Return the partitions to reload after an interrupted :meth:`load_partitions`."""
        return list(self._state().reloading)

    def rows_per_partition(self, rows: DataFrame) -> dict[str, int]:
        """Count rows per partition, using only the partition columns present in ``rows``.

        The result has one entry per directory, so it is smaller than Spark's file index for a scan.
        """
        partition_cols = self._levels_of(rows)
        counts_df = rows.groupBy(*partition_cols).count()
        return dict(
            counts_df.select(_partition_path_expr(partition_cols), "count").collect()
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table or the given partitions, never returning partially written data."""
        state = self._state()
        excluded = self._changed(state.reloading)
        staged_df = None
        if state.publication:
            plan = _CommitPlan(**state.publication)
            excluded += plan.folders(_OVERWRITE, _EMPTY)
            if not plan.folders(_APPEND):
                staged_df = self._scan(f"{self._root}/{plan.source}")
        if _ROOT_PARTITION in excluded:
            df = staged_df
        else:
            df = self._scan(
                self.path,
                None if partitions is None else _top_level_partitions(partitions),
            )
            df = df.filter(~self.lies_in(excluded)) if excluded else df
            df = df if staged_df is None else df.unionByName(staged_df)
        return df if partitions is None else df.filter(self.lies_in(partitions))

    def rows(self) -> DataFrame:
        """Read all rows, dropping the internal shard column."""
        return self.read().drop(SHARD)

    def clustered(self, rows: DataFrame) -> DataFrame:
        """Rebalance by the partition columns to avoid small files; Spark splits large partitions."""
        partition_cols = self._levels_of(rows)
        return rows.hint("rebalance", *partition_cols) if partition_cols else rows

    def strays_apart(
        self, rows: DataFrame, max_partitions: int | None = None
    ) -> DataFrame:
        """Shuffle only the rows of partitions beyond what their task can write without sorting.

        This costs a pass over the partition columns, unless the caller provides ``max_partitions``,
        an upper bound on the partition count. Input that is already sharded is returned unchanged.
        """
        partition_cols = self._levels_of(rows)
        if not partition_cols or SHARD in partition_cols:
            return rows
        if max_partitions is None:
            max_partitions = len(self.rows_per_partition(rows))
        return isolate_overflow_partitions(
            rows, _partition_path_expr(partition_cols), max_partitions
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the whole table, keeping the old data until the new data is fully staged."""
        self.recover()
        schema = self._stage(rows)
        self._commit(self._steps([_ROOT_PARTITION]), schema, reloading={})

    def start_with(self, rows: DataFrame) -> None:
        """Create the table from ``rows`` if it does not exist."""
        if not self.exists():
            self.replace(self.strays_apart(rows))

    def add_columns(self, fields: Sequence[StructField]) -> None:
        """Add columns without rewriting data files; they read as null for existing rows."""
        self.recover()
        self._journal.record(schema=StructType([*self.schema(), *fields]).jsonValue())

    def load_partitions(self, rows: DataFrame, partitions: Collection[str]) -> None:
        """Write whole partitions from rows that can be recomputed if the write is interrupted.

        Such rows need no staged copy, so existing partitions are overwritten in place.
        """
        self.recover()
        names = _normalize_partitions(partitions)
        pending = self._state().reloading
        if len(names) > max_partitions_per_task(rows.sparkSession):
            rows = self.strays_apart(rows)
        if not any(
            (fingerprints := self._stamps(names)).values()
        ) and pending.keys().isdisjoint(names):
            self._stage(rows)
            return self._commit(self._steps(names), self.schema())
        leaf_fingerprints = self._stamps(self._innermost(names))
        self._journal.record(reloading=fingerprints | pending)
        self._overwrite(self.path, self._sharded(rows), self.partition_by, "dynamic")
        stale_leaves = leaf_fingerprints.keys() - self._changed(leaf_fingerprints)
        for name in names:
            leaves = set(self._innermost([name]))
            self._leave_empty(
                [name] if leaves and leaves <= stale_leaves else leaves & stale_leaves
            )
        self._journal.record(
            reloading={
                n: fingerprint for n, fingerprint in pending.items() if n not in names
            }
        )

    def rewrite_partitions(
        self,
        rows: DataFrame,
        partitions: Collection[str],
        idempotency_key: IdempotencyKey | None = None,
    ) -> None:
        """Atomically replace partitions with rows derived from their current contents.

        Call :meth:`recover` before reading the rows to rewrite.
        """
        state = self._state()
        names = _normalize_partitions(partitions)
        if state.publication or set(
            self._changed(state.reloading)
        ) & _top_level_partitions(names):
            raise RuntimeError(
                f"finish the stopped write to {self.path} before rewriting it"
            )
        only_existing_leaves = list(self._innermost(names)) == names
        schema = self._stage(
            rows, **(_NO_STATISTICS_OPTIONS if only_existing_leaves else {})
        )
        self._commit(self._steps(names), schema, idempotency_key)

    def recover(self) -> None:
        """Complete an interrupted commit. This operation is idempotent."""
        if pending_commit := self._state().publication:
            self._publish(_CommitPlan(**pending_commit))
        elif self._journal.state().publication:
            self._journal.record(publication=None)

    def _state(self) -> TableState:
        """Return the journal state, applying a pending commit once it has changed any partition."""
        state = self._journal.state()
        if state.publication and self._changed(state.publication["stamps"]):
            return replace(state, **state.publication["changes"])
        return replace(state, publication=None)

    def _stamps(self, partitions: Iterable[str]) -> dict[str, str | None]:
        return {name: self._files.stamp(f"{self.path}/{name}") for name in partitions}

    def _changed(self, fingerprints: Mapping[str, str | None]) -> list[str]:
        return [
            name
            for name, current in self._stamps(fingerprints).items()
            if current != fingerprints[name]
        ]

    def _inside(self, base_path: str, partition: str) -> list[str]:
        """List the direct children of a partition in the table directory or a staging directory."""
        prefix = f"{self.partition_by[_partition_depth(partition)]}="
        names = self._files.children(f"{base_path}/{partition}")
        return [
            f"{partition}/{name}".lstrip("/")
            for name in names
            if name.startswith(prefix)
        ]

    def _innermost(self, partitions: Iterable[str]) -> Iterator[str]:
        for name in partitions:
            if _partition_depth(name) < len(self.partition_by):
                yield from self._innermost(self._inside(self.path, name))
            elif self._files.exists(f"{self.path}/{name}"):
                yield name

    def _levels_of(self, rows: DataFrame) -> list[str]:
        return [name for name in self.partition_by if name in rows.columns]

    def _sharded(self, rows: DataFrame) -> DataFrame:
        needs_shard = SHARD in self.partition_by and SHARD not in rows.columns
        return rows.withColumn(SHARD, task_shard_label()) if needs_shard else rows

    def _overwrite(
        self,
        path: str,
        rows: DataFrame,
        partition_cols: Sequence[str],
        mode: str = "static",
        **options,
    ) -> None:
        """Overwrite a whole directory or, in ``dynamic`` mode, only the partitions in ``rows``."""
        if partition_cols:
            enable_concurrent_writers(rows.sparkSession)
        writer = rows.write.partitionBy(*partition_cols).options(
            **_FILE_OPTIONS, **options
        )
        writer = writer.options(
            compression=self._compression, partitionOverwriteMode=mode
        )
        writer.mode("overwrite").parquet(path)

    def _stage(self, rows: DataFrame, **options: str) -> StructType:
        """Write rows to staging, first recording ownership of the table and staging directories."""
        staging_path = f"{self._root}/{self._staging}"
        rows = self._sharded(rows)
        if self._journal.is_empty():
            if self._files.exists(self.path) or self._files.exists(staging_path):
                raise FileExistsError(
                    f"{self.path} exists but was not written as this table"
                )
            self._journal.record()
        self._overwrite(staging_path, rows, self._levels_of(rows), **options)
        return rows.schema

    def _steps(self, partitions: Iterable[str]) -> Iterator[tuple[str, str]]:
        """Yield the ``(partition, action)`` pairs that replace the partitions with staged data."""
        staging_path = f"{self._root}/{self._staging}"
        for name in partitions:
            in_table, in_staging = (
                self._files.exists(f"{path}/{name}")
                for path in (self.path, staging_path)
            )
            if (
                in_table
                and in_staging
                and 0 < _partition_depth(name) < len(self.partition_by)
            ):
                children = {
                    *self._inside(self.path, name),
                    *self._inside(staging_path, name),
                }
                yield from self._steps(sorted(children))
            elif in_table or in_staging:
                yield name, (
                    _OVERWRITE
                    if in_table and in_staging
                    else _ADD if in_staging else _EMPTY
                )

    def _commit(
        self,
        steps: Iterable[tuple],
        schema: StructType,
        idempotency_key: IdempotencyKey | None = None,
        **changes,
    ) -> None:
        """Commit the staged data and clean up the staging directory."""
        state = self._state()
        if idempotency_key:
            changes["receipts"] = state.receipts | {
                idempotency_key.writer: [idempotency_key.sequence, state.batches]
            }
        changes["schema"] = schema.jsonValue()
        self._begin(self._staging, dict(steps), changes)
        self._files.remove(f"{self._root}/{self._staging}")

    def _begin(
        self, source: str, steps: dict, changes: dict, backup_path: str | None = None
    ) -> None:
        plan = _CommitPlan(source, steps, self._stamps(steps), changes, backup_path)
        self._journal.record(publication=plan._asdict())
        self._publish(plan)

    def _publish(self, plan: _CommitPlan) -> None:
        source_path = f"{self._root}/{plan.source}"
        schema = StructType.fromJson(plan.changes["schema"])
        if plan.keep_at and not self._files.exists(f"{self._root}/{plan.keep_at}"):
            self._files.move(self.path, f"{self._root}/{plan.keep_at}")
        if to_overwrite := plan.folders(_OVERWRITE):
            df = self._scan(source_path, schema=schema).filter(
                self.lies_in(to_overwrite)
            )
            mode = "static" if _ROOT_PARTITION in to_overwrite else "dynamic"
            self._overwrite(self.path, df, self.partition_by, mode)
        for name in plan.folders(_ADD):
            self._files.move(f"{source_path}/{name}", f"{self.path}/{name}")
        for name in plan.folders(_APPEND):
            self._files.move(source_path, f"{self.path}/{name}")
        self._leave_empty(plan.folders(_EMPTY))
        self._journal.record(**plan.changes, publication=None)

    def _leave_empty(self, partitions: Collection[str]) -> None:
        """Truncate partitions that have no rows left, which a dynamic overwrite would skip."""

        def truncate_partition(name: str) -> None:
            path_cols = self.partition_by[: _partition_depth(name)]
            nested_cols = self.partition_by[_partition_depth(name) :]
            self._overwrite(
                f"{self.path}/{name}", empty_df.drop(*path_cols), nested_cols
            )

        if partitions:
            empty_df = records_to_df(self.spark, [], self.schema())
            run_concurrently(
                self.spark, *[partial(truncate_partition, name) for name in partitions]
            )

    def _scan(
        self,
        base_path: str,
        subdirs: Collection[str] | None = None,
        schema: StructType | None = None,
    ) -> DataFrame:
        """Read the data under ``base_path``, limiting file listing to ``subdirs`` if given."""
        schema = schema or self.schema()
        if subdirs is None:
            paths = [base_path] if self._files.exists(base_path) else []
        else:
            paths = [
                f"{base_path}/{name}"
                for name in self._files.children(base_path)
                if name in subdirs
            ]
        if not paths:
            return records_to_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(*map(literal_path, paths)).select(schema.names)


class RecoverableTable(Table):
    """A table that keeps replaced versions for a retention period to allow rollback."""

    KEEP_FOR = timedelta(days=7)

    _KEPT_AREA = "_replaced"

    def kept_versions(self) -> list[Table]:
        """Return the retained previous versions, oldest first."""
        return [self._kept(name) for name in self._state().kept]

    def replace(self, rows: DataFrame) -> None:
        self.expire_versions()
        if self.exists():
            self._swap_in(self._staging, self._stage(rows), self._state().kept)
        else:
            super().replace(rows)

    def roll_back(self) -> None:
        """Restore the most recently replaced version as stored, retaining the current one."""
        self.expire_versions()
        retained = dict(self._state().kept)
        if not retained:
            raise FileNotFoundError(f"no replaced version of {self.path} is kept")
        version = self._kept(retained.popitem()[0])
        version.recover()
        source = f"{self._KEPT_AREA}/{version.name}"
        pending_reloads = version._state().reloading
        self._swap_in(source, version.schema(), retained, pending_reloads)

    def expire_versions(self, now: datetime | None = None) -> None:
        """Truncate the versions whose retention period has expired."""
        self.recover()
        retained = self._state().kept
        cutoff = (now or utc_now()) - self.KEEP_FOR
        expired = [
            name
            for name, replaced_at in retained.items()
            if datetime.fromisoformat(replaced_at) < cutoff
        ]
        for version in map(self._kept, expired):
            version.replace(records_to_df(self.spark, [], version.schema()))
        if expired:
            self._journal.record(
                kept={name: retained[name] for name in retained if name not in expired}
            )

    def _kept(self, name: str) -> Table:
        return Table(
            self.spark, f"{self._root}/{self._KEPT_AREA}", name, self.partition_by
        )

    def _swap_in(
        self, source: str, schema: StructType, retained: dict, pending_reloads=()
    ) -> None:
        state = self._state()
        backup = self._kept(f"{self.name}_{uuid4().hex}")
        backup._journal.record(schema=state.schema, reloading=state.reloading)
        retained = retained | {backup.name: utc_now().isoformat()}
        changes = {
            "schema": schema.jsonValue(),
            "kept": retained,
            "reloading": dict(pending_reloads),
        }
        self._begin(
            source, {_ROOT_PARTITION: _ADD}, changes, f"{self._KEPT_AREA}/{backup.name}"
        )


class AppendTable(Table):
    """A table that is appended to in numbered batches, each committed atomically.

    It is created by its first append and reads as empty until then.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str,
        columns: StructType,
        partition_by: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, root, name, (BATCH, *partition_by))
        self._columns = columns

    def schema(self) -> StructType:
        return StructType([*self._columns, StructField(BATCH, INT)])

    def batches(self) -> int:
        """Return the number of committed appends, which is also the next batch ID."""
        return self._state().batches

    def rows(self, batch_id: int | None = None) -> DataFrame:
        """Read all batches or a single one, dropping the internal batch and shard columns."""
        return self.read(None if batch_id is None else [f"{BATCH}={batch_id}"]).drop(
            BATCH, SHARD
        )

    def batch_of(self, idempotency_key: IdempotencyKey) -> int | None:
        """Return the batch ID committed under the key, if that was its writer's last append."""
        sequence, batch_id = self._state().receipts.get(
            idempotency_key.writer, (None, None)
        )
        return batch_id if sequence == idempotency_key.sequence else None

    def append(
        self,
        rows: DataFrame,
        idempotency_key: IdempotencyKey | None = None,
        replacing: Collection[str] = (),
    ) -> int:
        """Conform rows to the table schema, append them as the next batch and return its ID.

        Args:
            rows: The rows to append.
            idempotency_key: Retrying a committed append with the same key is a no-op.
            replacing: Partitions the rows came from, which are truncated in the same commit.
        """
        self.recover()
        if idempotency_key and (batch_id := self.batch_of(idempotency_key)) is not None:
            return batch_id
        batch_id = self.batches()
        steps = [
            (f"{BATCH}={batch_id}", _APPEND),
            *[(name, _EMPTY) for name in _normalize_partitions(replacing)],
        ]
        self._stage(self._sharded(rows).to(self._columns))
        self._commit(steps, self.schema(), idempotency_key, batches=batch_id + 1)
        return batch_id

    def start_with(self, rows: DataFrame) -> None:
        if not self.exists():
            self.append(self.strays_apart(rows))

    def replace(self, rows: DataFrame) -> None:
        raise TypeError(
            f"{self.path} can be appended to or rewritten, but not replaced"
        )
