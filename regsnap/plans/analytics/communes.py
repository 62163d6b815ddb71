"""Reports on active establishments by geographic area and legal unit.

The input is the active rows of the staging or fact table. Every report aggregates before shuffling
and counts distinct values by grouping on them, to avoid skew from a large commune or legal unit.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regsnap.functions.keys import month_index, split_month_index
from regsnap.operators.reshape import alias_columns
from regsnap.plans.models.mart import rename_month_columns, filter_mart_eligible
from regsnap.sources.scratch import checkpoint
from regsnap.vocabulary import IS_EMPLOYER, NO_CATEGORY

_MONTH_COLUMNS = ("annee", "mois")
_GEO_COLUMNS = ("code_region", "code_departement", "code_commune")

# Geographic levels, indexed by the number of geographic columns they group by.
_GEO_LEVELS = ("all", "region", "departement", "commune")


def get_dominant_activity(active_df: DataFrame) -> DataFrame:
    """Return the most frequent activity code per commune and month; ties go to the lowest code."""
    group_keys = ["code_commune", *_MONTH_COLUMNS]
    code_counts_df = (
        rename_month_columns(active_df).groupBy(*group_keys, "code_naf_etab").count()
    )
    has_code = F.isnotnull("code_naf_etab")
    top_activity = F.min(F.when(has_code, F.struct(-F.col("count"), "code_naf_etab")))
    return code_counts_df.groupBy(group_keys).agg(
        F.sum("count").alias("nb_etablissements"),
        top_activity["code_naf_etab"].alias("naf_dominant"),
        F.max(F.when(has_code, F.col("count")).otherwise(0)).alias("dominant_rows"),
        F.count("code_naf_etab").alias("distinct_codes"),
    )


def get_top_communes(active_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the largest communes per month and company category, with their share of the rows."""
    group_keys = [*_MONTH_COLUMNS, "categorie_entreprise"]
    commune_counts_df = (
        rename_month_columns(filter_mart_eligible(active_df))
        .filter(F.isnotnull("code_commune"))
        .fillna({"categorie_entreprise": NO_CATEGORY})
        .groupBy(*group_keys, "code_commune")
        .agg(F.count("*").alias("nb_etablissements"))
    )
    rank_window = Window.partitionBy(group_keys).orderBy(
        F.desc("nb_etablissements"), "code_commune"
    )
    ranked_df = commune_counts_df.withColumn("place", F.row_number().over(rank_window))
    totals_df = commune_counts_df.groupBy(group_keys).agg(
        F.sum("nb_etablissements").alias("total")
    )
    return (
        ranked_df.filter(F.col("place") <= top_n)
        .join(totals_df, group_keys)
        .select(
            *group_keys,
            "place",
            "code_commune",
            "nb_etablissements",
            (F.col("nb_etablissements") / F.col("total")).alias("row_share"),
        )
    )


def build_geography_rollup(active_df: DataFrame) -> DataFrame:
    """Count distinct establishments, employers and legal units per month at four geographic levels.

    Within each area, an identifier is attributed to a single commune, preferably one where it is an
    employer. This makes the commune counts additive and avoids duplicating rows for each level.
    """
    id_columns = ("siret", "siren")
    is_employer = F.col("employs")
    grouping_sets = [
        [*_MONTH_COLUMNS, *_GEO_COLUMNS, id_column] for id_column in id_columns
    ]
    entities_df = (
        rename_month_columns(active_df)
        .groupingSets(grouping_sets, *_MONTH_COLUMNS, *_GEO_COLUMNS, *id_columns)
        .agg(F.bool_or(F.col("est_employeur") == IS_EMPLOYER).alias("employs"))
    )
    metric_conditions = {
        "establishments": F.isnotnull("siret"),
        "employers": F.isnotnull("siret") & is_employer,
        "legal_units": F.isnotnull("siren"),
    }
    level_structs = []
    for depth, level in enumerate(_GEO_LEVELS):
        area_window = Window.partitionBy(
            *_MONTH_COLUMNS, *id_columns, *_GEO_COLUMNS[:depth]
        ).orderBy(is_employer.desc())
        is_attributed = (
            F.row_number().over(area_window) == 1
            if depth < len(_GEO_COLUMNS)
            else F.lit(True)
        )
        entities_df = entities_df.withColumn(f"credited_{depth}", is_attributed)
        geo_codes = {
            name: F.when(F.lit(i < depth), F.col(name))
            for i, name in enumerate(_GEO_COLUMNS)
        }
        counts = {
            name: F.count_if(F.col(f"credited_{depth}") & condition)
            for name, condition in metric_conditions.items()
        }
        level_structs.append(
            F.struct(
                F.lit(level).alias("geo_level"), *alias_columns(geo_codes | counts)
            )
        )
    return (
        entities_df.groupBy(*_MONTH_COLUMNS, *_GEO_COLUMNS)
        .agg(F.array(*level_structs).alias("levels"))
        .select(*_MONTH_COLUMNS, F.inline("levels"))
        .groupBy(*_MONTH_COLUMNS, "geo_level", *_GEO_COLUMNS)
        .agg(*[F.sum(name).alias(name) for name in metric_conditions])
    )


def legal_units(active_df: DataFrame) -> DataFrame:
    """Count establishments, communes, employers and head offices per legal unit and month."""
    group_keys = ["siren", *_MONTH_COLUMNS]
    with_siren_df = rename_month_columns(active_df).filter(F.isnotnull("siren"))
    grouping_sets = [[*group_keys, "siret"], [*group_keys, "code_commune"]]
    grouped_df = with_siren_df.groupingSets(
        grouping_sets, *group_keys, "siret", "code_commune"
    ).agg(
        F.bool_or(F.col("est_employeur") == IS_EMPLOYER).alias("employs"),
        F.bool_or("est_siege").alias("heads"),
    )
    head_office_siret = F.when(F.col("heads"), F.col("siret"))
    return grouped_df.groupBy(group_keys).agg(
        F.count("siret").alias("establishments"),
        F.count("code_commune").alias("communes"),
        F.count(F.when(F.col("employs"), F.col("siret"))).alias("employers"),
        F.count(head_office_siret).alias("head_offices"),
        F.when(F.count(head_office_siret) == 1, F.min(head_office_siret)).alias(
            "head_office_siret"
        ),
    )


def compute_monthly_flows(active_df: DataFrame) -> DataFrame:
    """Compute month-over-month entries and exits of active establishments per commune.

    Each row is exploded into its own month (lag 0) and the next one (lag 1), which compares the
    months without a self-join. Only delivered months that follow a delivered month are reported,
    so a missing snapshot is not mistaken for every establishment exiting.
    """
    exploded_df = rename_month_columns(active_df).select(
        "code_commune", "siret", "annee", "mois", F.explode(F.lit([0, 1])).alias("lag")
    )
    presence_df = exploded_df.groupBy(
        "code_commune", "siret", (month_index() + F.col("lag")).alias("month")
    ).agg((F.min("lag") == 0).alias("now"), (F.max("lag") == 1).alias("before"))
    in_current = F.col("now")
    in_previous = F.col("before")
    flows_df = checkpoint(
        presence_df.groupBy("code_commune", "month").agg(
            F.count_if(in_previous).alias("previous_stock"),
            F.count_if(in_current & ~in_previous).alias("entries"),
            F.count_if(in_previous & ~in_current).alias("exits"),
            F.count_if(in_current).alias("stock"),
        )
    )
    both_delivered = (F.max("stock") > 0) & (F.max("previous_stock") > 0)
    comparable_months_df = (
        flows_df.groupBy("month").agg(both_delivered.alias("both")).filter("both")
    )
    report_df = flows_df.filter(F.isnotnull("code_commune")).join(
        comparable_months_df, "month", "left_semi"
    )
    month_columns = split_month_index(F.col("month"))
    return report_df.select(
        "code_commune", *month_columns, "previous_stock", "entries", "exits", "stock"
    )
