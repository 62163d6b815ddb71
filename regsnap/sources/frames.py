"""Build small DataFrames from in-memory records without starting Python workers."""

from collections.abc import Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def records_to_df(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Convert records to a single-partition DataFrame. Missing fields become null."""
    arrow_table = pa.Table.from_pylist(list(records), to_arrow_schema(schema))
    return spark.createDataFrame(arrow_table, schema).coalesce(1)
