"""Lineage jobs that run on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from regsnap.plans.lineage import trace
from regsnap.sources.dataset import read_table


def pii_lineage_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace PII from the raw tables and flag downstream columns that are missing the PII tag."""
    return trace.trace_pii_lineage(
        read_table(spark, data_dir, "model_columns"),
        read_table(spark, data_dir, "column_lineage"),
    )


def quality_failure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every model downstream of a test that is currently failing."""
    return trace.trace_failure_impact(
        read_table(spark, data_dir, "test_results"),
        read_table(spark, data_dir, "model_columns"),
        read_table(spark, data_dir, "column_lineage"),
    )
