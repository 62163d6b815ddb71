"""Segment communes by their mix of economic activities using k-means clustering."""

from itertools import count

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from regsnap.operators.lookup import Lookup
from regsnap.operators.ordering import repartition_deterministically, with_row_numbers
from regsnap.operators.reshape import alias_columns
from regsnap.sources.scratch import checkpoint

NUM_SEGMENTS = 4

# Activity shares are too noisy for communes with fewer establishments than this.
MIN_ESTABLISHMENTS = 5

# K-means always converges, so no iteration limit is needed.
_UNLIMITED = 2**31 - 1

_DISTANCE_DECIMALS = 12


def _count_by_division(active_df: DataFrame) -> DataFrame:
    """Count distinct establishments per commune and activity ``division`` across all months."""
    division = F.substring("code_naf_etab", 1, 2).alias("division")
    distinct_df = (
        active_df.select("code_commune", "siret", division).dropna().distinct()
    )
    return distinct_df.groupBy("code_commune", "division").count()


def _build_activity_profiles(
    counts_df: DataFrame, division_lookup: Lookup
) -> DataFrame:
    """Return the total count (``triples``) and division ``shares`` of each large enough commune."""
    communes_df = (
        division_lookup.join(counts_df)
        .groupBy("code_commune")
        .agg(
            F.sum("count").alias("triples"),
            F.sort_array(F.collect_list(F.struct("axis", "count"))).alias("counts"),
        )
    )
    shares = F.transform(
        "counts",
        lambda entry: F.struct(
            entry.axis, (entry["count"] / F.col("triples")).alias("share")
        ),
    )
    eligible_df = communes_df.filter(F.col("triples") >= MIN_ESTABLISHMENTS)
    return eligible_df.select("code_commune", "triples", shares.alias("shares"))


def _build_sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector by parsing JSON, Spark's only way to do so without a Python UDF."""
    fields = {
        "type": F.lit(0),
        "size": F.lit(size),
        "indices": indices,
        "values": values,
    }
    vector_json = F.to_json(F.struct(F.struct(*alias_columns(fields)).alias("vector")))
    return F.from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]


def _fit_kmeans(features_df: DataFrame, num_segments: int) -> KMeansModel:
    """Fit k-means to convergence, retrying with a new seed until no cluster is empty."""
    estimator = KMeans(k=num_segments, maxIter=_UNLIMITED, tol=1e-9)
    models = (estimator.setSeed(seed).fit(features_df) for seed in count(1))
    return next(
        m
        for m in models
        if sum(size > 0 for size in m.summary.clusterSizes) == num_segments
    )


def _add_centroid_distances(clustered_df: DataFrame) -> DataFrame:
    """Add each commune's Euclidean distance from the centroid of its ``segment``."""
    size_lookup = Lookup(clustered_df.groupBy("segment").count(), "segment")
    shares_df = (
        size_lookup.join(clustered_df).select("*", F.inline("shares")).drop("shares")
    )
    mean_share = (F.sum("share") / F.first("count")).alias("mean")
    centroid_lookup = Lookup(
        shares_df.groupBy("segment", "axis").agg(mean_share), "segment", "axis"
    )
    sum_of_squares = F.sum(F.col("mean") ** 2)
    squared_norms_df = centroid_lookup.entries.groupBy("segment").agg(
        sum_of_squares.alias("all"), F.count("*").alias("axes")
    )
    # Divisions missing from a commune's sparse profile contribute their squared centroid values.
    missing_contribution = F.when(
        F.count("*") < F.col("axes"), F.col("all") - sum_of_squares
    ).otherwise(0)
    squared_distance = F.sum((F.col("share") - F.col("mean")) ** 2) + F.greatest(
        missing_contribution, F.lit(0)
    )
    return (
        Lookup(squared_norms_df, "segment")
        .join(centroid_lookup.join(shares_df))
        .groupBy("code_commune", "triples", "segment", "all", "axes")
        .agg(F.round(F.sqrt(squared_distance), _DISTANCE_DECIMALS).alias("distance"))
        .drop("all", "axes")
    )


def cluster_communes_by_activity(
    active_df: DataFrame, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Return each commune's ``segment`` and its ``distance`` from that segment's centroid.

    Profiles are sparse vectors, so any number of divisions is supported.
    """
    counts_df = checkpoint(_count_by_division(active_df))
    division_index_df = with_row_numbers(
        counts_df.select("division").distinct(), ["division"], "axis", start=0
    )
    division_lookup = Lookup(division_index_df, "division")
    profiles_df = repartition_deterministically(
        _build_activity_profiles(counts_df, division_lookup), ["code_commune"]
    )
    num_segments = min(num_segments, profiles_df.select("shares").distinct().count())
    if num_segments < 2:
        return profiles_df.drop("shares").withColumns(
            {"segment": F.lit(0), "distance": F.lit(0.0)}
        )

    features = _build_sparse_vector(
        division_lookup.count, F.col("shares.axis"), F.col("shares.share")
    )
    features_df = checkpoint(profiles_df.withColumn("features", features))
    clustered_df = (
        _fit_kmeans(features_df, num_segments)
        .transform(features_df)
        .withColumnRenamed("prediction", "segment")
    )
    return _add_centroid_distances(checkpoint(clustered_df.drop("features")))
