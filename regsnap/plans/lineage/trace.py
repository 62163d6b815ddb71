"""Column lineage traversal. Edges whose source or target is not in the catalog are ignored."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regsnap.functions.predicates import null_as_false
from regsnap.operators.graph import find_downstream_nodes
from regsnap.operators.lookup import Lookup
from regsnap.plans.quality.history import find_failing_models


def _map_lineage_edges(
    lineage: DataFrame, catalog: DataFrame, node_column: str
) -> DataFrame:
    """Map the source and target of each lineage edge to the catalog's ``node_column``."""
    node_lookup = Lookup(
        catalog.select("column_id", F.col(node_column).alias("end")), "column_id"
    )
    edges = lineage.select("source_column_id", "target_column_id").toDF(
        "column_id", "other"
    )
    edges_with_source = (
        node_lookup.join(edges).select("other", "end").toDF("column_id", "source")
    )
    return node_lookup.join(edges_with_source).select(
        "source", F.col("end").alias("target")
    )


def trace_pii_lineage(catalog: DataFrame, lineage: DataFrame) -> DataFrame:
    """Return every column that raw-layer PII flows into, flagging those missing the PII tag."""
    columns = catalog.withColumnRenamed("column_id", "node")
    pii_origins = columns.filter((F.col("layer") == "raw") & F.col("pii"))
    edges = _map_lineage_edges(lineage, catalog, "column_id")
    return (
        find_downstream_nodes(edges, pii_origins, count_origins=True)
        .join(columns, "node")
        .select(
            F.col("node").alias("column_id"),
            "model_name",
            "column_name",
            "hops",
            "origin_count",
            (~null_as_false(F.col("pii"))).alias("tag_missing"),
        )
    )


def trace_failure_impact(
    test_results: DataFrame, catalog: DataFrame, lineage: DataFrame
) -> DataFrame:
    """Return failing models and their downstream models, each with its nearest failing model."""
    failing_models = find_failing_models(test_results).intersect(
        catalog.select("model_name").distinct()
    )
    impacted_models = find_downstream_nodes(
        _map_lineage_edges(lineage, catalog, "model_name"), failing_models.toDF("node")
    )
    return impacted_models.toDF("model_name", "hops", "nearest_failing")
