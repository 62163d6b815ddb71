"""Read Parquet files that have different schemas and may be corrupt.

Spark reads a set of files with one schema and fails if a column has a different physical type in
any file. Files are therefore grouped by footer schema, and each group is read separately.
"""

from collections import defaultdict
from collections.abc import Sequence
from functools import partial
from itertools import batched, chain

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regsnap.functions.text import quoted
from regsnap.session import run_concurrently
from regsnap.sources.files import HadoopFileSystem, literal_path
from regsnap.sources.frames import records_to_df

SPARK_ERRORS = (PySparkException, Py4JJavaError)

_FOOTERS_PER_THREAD = 16

_LISTING_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
_LOG_SCHEMA = "path string, batchId long"

# Spark error classes caused by a bad schema or a single bad file. Any other error aborts the load.
_SCHEMA_ERROR_CLASSES = ("COLUMN_ALREADY_EXISTS", "PARQUET_TYPE_")
_FILE_ERROR_CLASSES = (
    *_SCHEMA_ERROR_CLASSES,
    "UNABLE_TO_INFER_SCHEMA",
    "PATH_NOT_FOUND",
)


def watch_folder(
    spark: SparkSession, landing_dir: str, files_per_batch: int
) -> DataFrame:
    """Stream the ``file_path`` of each new file under the directory without reading its content."""
    reader = spark.readStream.format("binaryFile").schema(_LISTING_SCHEMA)
    reader = reader.options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    )
    return reader.load(literal_path(str(landing_dir))).select(
        F.col("path").alias("file_path")
    )


def _decode_uri(uri: Column) -> Column:
    decoded = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    return F.when(uri.contains("%"), decoded).otherwise(uri)


def source_file_path() -> Column:
    """Return a row's source file path in the same format as :func:`watch_folder`."""
    return _decode_uri(F.col("_metadata.file_path"))


def find_zero_byte_files(
    batch_df: DataFrame, checkpoint_dir: str, batch_id: int
) -> DataFrame:
    """Return the ``file_path`` of each zero-byte file in a :func:`watch_folder` micro-batch.

    These files produce no rows in the stream, but are listed in the checkpoint's source log.
    """
    spark = batch_df.sparkSession
    log_glob = f"{{{batch_id},{batch_id}.compact}}"
    log_df = spark.read.json(
        f"{literal_path(checkpoint_dir)}/sources/0/{log_glob}", _LOG_SCHEMA
    )
    path = F.regexp_replace(_decode_uri(F.col("path")), r"^(\w+):///", "$1:/").alias(
        "file_path"
    )
    candidates = (
        log_df.filter(F.col("batchId") == batch_id)
        .select(path)
        .subtract(batch_df)
        .collect()
    )
    empty_files = [
        row.asDict()
        for row in candidates
        if HadoopFileSystem(spark, row.file_path).is_empty(row.file_path)
    ]
    return records_to_df(spark, empty_files, batch_df.schema)


def group_by_schema(spark: SparkSession, paths: Sequence[str]) -> list[list[str]]:
    """Group a batch of paths by footer schema, reading the footers concurrently.

    Footers are read with Spark's file systems and credentials. A file with an unreadable footer
    gets its own group, so that Spark can still attempt to read it.
    """
    hadoop = spark._jvm.org.apache.hadoop
    parquet = spark._jvm.org.apache.parquet
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    hadoop_path = hadoop.fs.Path
    read_footer = parquet.hadoop.ParquetFileReader.readFooter
    schema_only = parquet.format.converter.ParquetMetadataConverter.SKIP_ROW_GROUPS

    def get_schema_key(path: str) -> str:
        try:
            footer = read_footer(hadoop_conf, hadoop_path(path), schema_only)
        except SPARK_ERRORS:
            return path
        return footer.getFileMetaData().getSchema().getFields().toString()

    def read_schemas(batch: Sequence[str]) -> list[tuple[str, str]]:
        return [(path, get_schema_key(path)) for path in batch]

    steps = [
        partial(read_schemas, batch)
        for batch in batched(sorted(paths), _FOOTERS_PER_THREAD)
    ]
    paths_by_schema = defaultdict(list)
    for path, schema_key in chain.from_iterable(run_concurrently(spark, *steps)):
        paths_by_schema[schema_key].append(path)
    return list(paths_by_schema.values())


def read_schema_group(
    spark: SparkSession, paths: Sequence[str], **options: bool
) -> DataFrame | None:
    """Read files that share a schema, or return None if they cannot be opened."""
    try:
        schema = (
            spark.read.options(ignoreCorruptFiles=True)
            .parquet(literal_path(paths[0]))
            .schema
        )
    except SPARK_ERRORS as error:
        tolerated_errors = (
            _FILE_ERROR_CLASSES if len(paths) == 1 else _SCHEMA_ERROR_CLASSES
        )
        if any(error_class in str(error) for error_class in tolerated_errors):
            return None
        raise
    return (
        spark.read.schema(schema).options(**options).parquet(*map(literal_path, paths))
    )


def find_corrupt_files(spark: SparkSession, paths: Sequence[str]) -> set[str]:
    """Return the files in a schema group with fewer readable rows than their footer reports."""
    df = read_schema_group(spark, paths, ignoreCorruptFiles=True)
    if df is None:
        return set()
    by_file = df.groupBy(source_file_path().alias("file_path"))
    # A plain count reads no data pages; the checksum forces Spark to decode every column.
    checksum = F.max(F.xxhash64(F.to_json(F.struct(*map(quoted, df.columns)))))
    decoded_counts = {
        path: count for path, count, _ in by_file.agg(F.count("*"), checksum).collect()
    }
    return {
        path
        for path, count in by_file.count().collect()
        if decoded_counts.get(path, 0) < count
    }
