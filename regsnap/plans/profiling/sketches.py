"""Approximate profiling with fixed-size sketches, which shuffle kilobytes instead of all values."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regsnap.functions.keys import month_label
from regsnap.operators.reshape import aggregate_column_metrics, pad_column_names
from regsnap.plans.models.mart import rename_month_columns
from regsnap.schemas import SOURCE_COLUMNS

# 2**14 HyperLogLog registers give a 0.8% standard error and near-exact counts for small sets.
_HLL_LG_CONFIG_K = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000
_QUANTILES = {"p25_days": 0.25, "p50_days": 0.5, "p90_days": 0.9}

# A frequent-items sketch with n counters overcounts by less than 3 / n of the row count.
_COUNTERS_PER_FREQUENT_VALUE = 30

_NUM_MERGE_GROUPS = 1_024


def _hash_column(column: str) -> Column:
    """Hash values to 64 bits, preserving nulls. Sketches would otherwise skip empty strings."""
    return F.expr(f"IF({column} IS NULL, NULL, xxhash64({column}))")


def _build_hll_sketch(column: str) -> Column:
    return F.hll_sketch_agg(_hash_column(column), _HLL_LG_CONFIG_K)


def _estimate_distinct_count(sketch: Column) -> Column:
    """Estimate the distinct count. The self-union makes the result independent of input order."""
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def estimate_distinct_per_commune(df: DataFrame) -> DataFrame:
    """Estimate distinct establishments and legal units per commune, by month and for ``all``."""
    monthly_df = df.groupBy("code_commune", "annee", "mois").agg(
        F.count("*").alias("rows"),
        _build_hll_sketch("siret").alias("sirets"),
        _build_hll_sketch("siren").alias("sirens"),
    )
    exploded_df = monthly_df.withColumn(
        "snapshot", F.explode(F.array(month_label(), F.lit("all")))
    )
    return exploded_df.groupBy("code_commune", "snapshot").agg(
        F.sum("rows").alias("row_count"),
        _estimate_distinct_count(F.hll_union_agg("sirets")).alias("establishments"),
        _estimate_distinct_count(F.hll_union_agg("sirens")).alias("legal_units"),
    )


def estimate_age_quantiles(active_df: DataFrame, run_date: date) -> DataFrame:
    """Estimate the 25th, 50th and 90th percentiles of age in days, per category and month."""
    age_days = F.datediff(F.lit(run_date), "date_creation_etab")
    ages_df = (
        rename_month_columns(active_df)
        .withColumn("age", age_days)
        .filter(F.isnotnull("age"))
    )
    quantiles_df = ages_df.groupBy("categorie_entreprise", "annee", "mois").agg(
        F.count("*").alias("row_count"),
        F.percentile_approx("age", list(_QUANTILES.values()), _QUANTILE_ACCURACY).alias(
            "ages"
        ),
    )
    quantile_columns = {
        name: F.col("ages")[index] for index, name in enumerate(_QUANTILES)
    }
    return quantiles_df.withColumns(quantile_columns).drop("ages")


def _assign_merge_group() -> Column:
    """Assign partitions to groups for a two-stage merge, so no task receives every sketch."""
    return (F.spark_partition_id() % _NUM_MERGE_GROUPS).alias("merge_group")


def estimate_column_cardinality(
    df: DataFrame, columns: Sequence[str] = SOURCE_COLUMNS
) -> DataFrame:
    """Return each column's non-null count, length range and estimated distinct count."""
    # Project lengths and hashes first: projections use codegen, but sketch aggregates do not.
    projected_df = df.select(
        _assign_merge_group(),
        *[
            F.expr(f"length(CAST({name} AS STRING)) AS {name}_length")
            for name in columns
        ],
        *[_hash_column(name).alias(f"{name}_hash") for name in columns],
    )

    def build_metrics(name: str) -> dict[str, Column]:
        return {
            "filled": F.count(f"{name}_length"),
            "shortest": F.min(f"{name}_length"),
            "longest": F.max(f"{name}_length"),
            "sketch": F.hll_sketch_agg(f"{name}_hash", _HLL_LG_CONFIG_K),
        }

    partial_aggs_df = aggregate_column_metrics(
        projected_df, columns, build_metrics, by=["merge_group"]
    )
    grouped_by_column = pad_column_names(partial_aggs_df, columns).groupBy(
        "column_name"
    )
    return grouped_by_column.agg(
        F.zeroifnull(F.sum("filled")).alias("filled_rows"),
        F.min("shortest").alias("min_length"),
        F.max("longest").alias("max_length"),
        _estimate_distinct_count(F.hll_union_agg("sketch", True)).alias(
            "distinct_values"
        ),
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str] = SOURCE_COLUMNS, inverse_support: int = 100
) -> DataFrame:
    """Find each column's values with a frequency of at least ``1 / inverse_support``, in one pass.

    There are no false negatives. Counts are never underestimated, and are overestimated by at most
    a tenth of the threshold, so values just below the threshold may also be returned.
    """

    def build_metrics(name: str) -> dict[str, Column]:
        num_counters = _COUNTERS_PER_FREQUENT_VALUE * inverse_support
        sketch = F.expr(
            f"approx_top_k_accumulate(CAST({name} AS STRING), {num_counters})"
        )
        return {"rows": F.count("*"), "sketch": sketch}

    projected_df = df.select(_assign_merge_group(), *columns)
    partial_aggs_df = aggregate_column_metrics(
        projected_df, columns, build_metrics, by=["merge_group"]
    )
    merged_df = partial_aggs_df.groupBy("column_name").agg(
        F.sum("rows").alias("rows"),
        F.expr("approx_top_k_combine(sketch)").alias("sketch"),
    )
    return (
        merged_df.select(
            "*",
            F.inline(F.expr(f"approx_top_k_estimate(sketch, {2 * inverse_support})")),
        )
        .filter(
            F.isnotnull("item") & (F.col("count") * inverse_support >= F.col("rows"))
        )
        .selectExpr("column_name", "item AS frequent_value", "count AS estimated_rows")
    )
