"""Helper for counting how often a job reads its input."""

from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a DataFrame with the same rows and an accumulator incremented on each row read."""
    read_counter = df.sparkSession.sparkContext.accumulator(0)

    def record_read() -> bool:
        read_counter.add(1)
        return True

    return df.filter(F.udf(record_read, "boolean").asNondeterministic()()), read_counter
