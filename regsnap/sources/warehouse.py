"""The tables that the jobs maintain under a single root directory."""

from collections.abc import Collection
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from regsnap import schemas
from regsnap.functions.numbers import floor_div
from regsnap.functions.predicates import has_plausible_month
from regsnap.sources.scratch import new_scratch_path
from regsnap.sources.tables import (
    SHARD,
    AppendTable,
    RecoverableTable,
    Table,
    IdempotencyKey,
)

RAW_TABLE = "raw_etablissements"
FACT_TABLE = "establishment_fact"

# Tables in which jobs store full raw rows. They are sharded because erasure requests apply to them.
RAW_EXTRACTS = (
    "failing_rows",
    "held_rows",
    "late_rows",
    "published_rows",
    "quarantined_rows",
    "staging_rejects",
)

MONTH_LABEL = "partition_annee_mois"
MONTH_FOLDER = "yyyymm"

UNDATED_PARTITION = 0


def month_folder() -> Column:
    """Return the ``yyyymm`` partition value of a raw row.

    Implausible months share one partition so that bad data cannot inflate the partition count.
    """
    return F.when(
        has_plausible_month(), F.col("annee") * 100 + F.col("mois")
    ).otherwise(UNDATED_PARTITION)


class SnapshotTable(AppendTable):
    """A table of rows with ``annee`` and ``mois``, partitioned by batch, month and shard."""

    def __init__(
        self, spark: SparkSession, root: str, name: str, columns: StructType
    ) -> None:
        partition_fields = [
            StructField(MONTH_FOLDER, schemas.INT),
            StructField(SHARD, schemas.TEXT),
        ]
        storage_schema = StructType([*columns, *partition_fields])
        super().__init__(spark, root, name, storage_schema, [MONTH_FOLDER, SHARD])

    def append(
        self,
        rows: DataFrame,
        idempotency_key: IdempotencyKey | None = None,
        replacing: Collection[str] = (),
    ) -> int:
        return super().append(
            rows.withColumn(MONTH_FOLDER, month_folder()), idempotency_key, replacing
        )

    def clustered(self, df: DataFrame) -> DataFrame:
        return df.withColumn(MONTH_FOLDER, month_folder()).hint(
            "rebalance", MONTH_FOLDER
        )

    def strays_apart(
        self, rows: DataFrame, max_partitions: int | None = None
    ) -> DataFrame:
        return super().strays_apart(
            rows.withColumn(MONTH_FOLDER, month_folder()), max_partitions
        )

    def dated_months(self) -> set[int]:
        """Return the plausible months with a partition in any batch, without reading data files."""
        return set(map(int, self.labels(MONTH_FOLDER))) - {UNDATED_PARTITION}

    def rows(self, batch_id: int | None = None) -> DataFrame:
        return super().rows(batch_id).drop(MONTH_FOLDER)

    def rows_by_month(self) -> DataFrame:
        """Return the same rows as :meth:`rows`, optimized for filtering by month.

        Year and month are derived from the partition value where possible, so that any filter on
        them benefits from partition pruning.
        """
        stored_df = super().rows()
        month_col = F.col(MONTH_FOLDER)
        dated_df = stored_df.filter(month_col != UNDATED_PARTITION).withColumns(
            {"annee": floor_div(month_col, 100).cast("int"), "mois": month_col % 100}
        )
        return dated_df.unionByName(
            stored_df.filter(month_col == UNDATED_PARTITION)
        ).drop(MONTH_FOLDER)


class Warehouse:
    """Catalog of table names and partition layouts. Tables are created on first write.

    If ``root`` is omitted, tables are stored in a new directory on the cluster's shared storage.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_scratch_path(spark)

    def table(self, name: str, *partition_by: str) -> Table:
        """Return a table that supports full and per-partition overwrites."""
        return Table(
            self.spark,
            self.root,
            name,
            [SHARD] if name in RAW_EXTRACTS else partition_by,
        )

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and read it back."""
        table = self.table(name)
        table.replace(df)
        return table.rows()

    def log(self, name: str, columns: StructType, *partition_by: str) -> AppendTable:
        """Return an append table with the given schema."""
        return AppendTable(self.spark, self.root, name, columns, partition_by)

    def snapshots(self, name: str, columns: StructType) -> SnapshotTable:
        """Return an append table for snapshot rows."""
        return SnapshotTable(self.spark, self.root, name, columns)

    def stream_checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location of a streaming query."""
        return f"{self.root}/_streams/{stream_name}"

    @cached_property
    def raw(self) -> SnapshotTable:
        """All ingested rows, as delivered."""
        return self.snapshots(RAW_TABLE, schemas.RAW)

    @cached_property
    def rejected_rows(self) -> AppendTable:
        """Delivered rows that could not be cast to the raw schema."""
        return self.log("rejected_rows", schemas.REJECTED_ROWS)

    @cached_property
    def removed_rows(self) -> AppendTable:
        """Rows removed from the raw table when their loads were rolled back."""
        return self.log("removed_rows", schemas.REMOVED_ROWS)

    @cached_property
    def distinct_rows(self) -> SnapshotTable:
        """Raw rows deduplicated on content by a streaming job."""
        return self.snapshots("distinct_rows", schemas.DISTINCT_ROWS)

    @cached_property
    def screened_rows(self) -> SnapshotTable:
        """Streamed raw rows, with those of erased units redacted on ingestion."""
        return self.snapshots("screened_rows", schemas.SCREENED_RAW)

    @cached_property
    def load_history(self) -> AppendTable:
        """The outcome of each file processed by the ingestion streams."""
        return self.log("load_history", schemas.LOAD_HISTORY)

    @cached_property
    def dropped_rows(self) -> Table:
        """Raw rows rejected by staging, with their rejection reasons."""
        return self.table("staging_rejects")

    @cached_property
    def fact(self) -> RecoverableTable:
        """The monthly establishment fact table."""
        return RecoverableTable(self.spark, self.root, FACT_TABLE, [MONTH_LABEL, SHARD])

    @cached_property
    def corrections(self) -> Table:
        """The fact rows applied by the last merge of deliveries, each with its merge action."""
        return self.table("corrections")

    @cached_property
    def cycle_start(self) -> Table:
        """Per-month state of the fact table and deliveries when the last monthly cycle started."""
        return self.table("cycle_start")

    @cached_property
    def current_fact(self) -> Table:
        """The fact table that corrections merge into: the latest row per key, with its lineage."""
        return self.table("current_fact", MONTH_LABEL, SHARD)

    @cached_property
    def mart(self) -> Table:
        """Active establishments per commune, company category and month."""
        return self.table("commune_mart")

    @cached_property
    def commune_counts(self) -> Table:
        """The mart's counts per commune code and month, maintained by a streaming job."""
        return self.table("commune_counts", "annee")

    @cached_property
    def build_log(self) -> AppendTable:
        """Row and test counts of each layer in each build."""
        return self.log("build_log", schemas.BUILD_LOG)

    @cached_property
    def test_history(self) -> AppendTable:
        """The result of every test in every run."""
        return self.log("test_history", schemas.TEST_HISTORY)

    @cached_property
    def audit_log(self) -> AppendTable:
        """One entry per processed erasure request."""
        return self.log("audit_log", schemas.AUDIT_LOG)

    @cached_property
    def served_requests(self) -> AppendTable:
        """The audit entries with their request IDs, written before any data is erased."""
        return self.log("served_requests", schemas.PROCESSED_REQUESTS)

    @cached_property
    def volume_checks(self) -> AppendTable:
        """The daily volume checks."""
        return self.log("monitoring_volume", schemas.MONITORING_VOLUME)

    @cached_property
    def run_date(self) -> Table:
        """The reference date for the persistent view of recent checks; null means today."""
        return self.table("run_date")

    @cached_property
    def daily_volume(self) -> Table:
        """Daily load volume, maintained by a streaming job."""
        return self.table("daily_volume", "load_year")
