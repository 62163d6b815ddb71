"""Predict the probability that an active establishment is closed six months later.

A logistic regression is trained on every pair of months, six apart, up to the scoring month. All
features are categorical, so the examples are first counted per combination of features and label.
The optimiser then iterates over these weighted combinations instead of individual establishments.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regsnap.functions.dates import epoch_micros_to_date, parse_date
from regsnap.functions.keys import month_index
from regsnap.functions.numbers import sum_where
from regsnap.functions.text import clean_text
from regsnap.operators.ordering import repartition_deterministically
from regsnap.operators.reshape import alias_columns
from regsnap.plans.analytics.timelines import STATE_COLUMN, get_monthly_states
from regsnap.vocabulary import ACTIVE, CLOSED

HORIZON_MONTHS = 6

_NUM_HASHED_FEATURES = 2**14

# L2 penalty before dividing by the example count. Equivalent to a prior standard deviation of 0.5
# on each coefficient, given that overlapping month pairs count the same closure up to six times.
_REGULARIZATION_STRENGTH = HORIZON_MONTHS / 0.5**2

_RISK_DECIMALS = 6


def _build_feature_columns() -> dict[str, Column]:
    """Return the categorical feature expressions for an establishment in a month, keyed by name."""
    creation_date = F.coalesce(
        parse_date("date_creation_etab_parsed"),
        epoch_micros_to_date("date_creation_etab"),
    )
    age_months = month_index() - (
        F.year(creation_date) * 12 + F.month(creation_date) - 1
    )
    features = {
        # Age buckets double in width: under 1 year, 1 to 3, 3 to 7, 7 to 15 and so on.
        "age_band": F.when(age_months >= 0, F.floor(F.log2(age_months / 12 + 1))),
        "division": F.substring(clean_text("activite_principale_etab"), 1, 2),
        "legal_form": clean_text("categorie_juridique"),
        "headcount": clean_text("tranche_effectif"),
        "employer": clean_text("caractere_employeur"),
        "category": clean_text("categorie_entreprise"),
        "head_office": clean_text("etablissement_siege"),
        "unit_state": clean_text("etat_admin_ul"),
    }
    return {name: F.lower(column.cast("string")) for name, column in features.items()}


def _build_labelled_examples(raw_df: DataFrame) -> DataFrame:
    """Return the features and the ``closed`` label for each active establishment and month."""
    siret_window = Window.partitionBy("siret").orderBy("month")
    horizon_window = siret_window.rangeBetween(HORIZON_MONTHS, HORIZON_MONTHS)
    return (
        get_monthly_states(
            raw_df, [STATE_COLUMN, *alias_columns(_build_feature_columns())]
        )
        .withColumn("closed", F.max(F.col(STATE_COLUMN) == CLOSED).over(horizon_window))
        .filter(F.col(STATE_COLUMN) == ACTIVE)
    )


def _fit_risk_model(training_df: DataFrame, num_examples: int) -> PipelineModel:
    hasher = FeatureHasher(
        inputCols=list(_build_feature_columns()),
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    regression = LogisticRegression(
        weightCol="count",
        regParam=_REGULARIZATION_STRENGTH / num_examples,
        standardization=False,
        tol=1e-4,
    )
    return Pipeline(stages=[hasher, regression]).fit(training_df)


def predict_closure_risk(raw_df: DataFrame, year: int, month: int) -> DataFrame:
    """Predict ``risk`` for each establishment active in the month, without training on later data.

    ``closed`` is the observed outcome, for model evaluation; it is null if unknown.
    """
    scoring_month = year * 12 + month - 1
    history_df = _build_labelled_examples(
        raw_df.filter(month_index() <= scoring_month)
    ).filter(F.isnotnull("closed"))
    label = F.col("closed").cast("double").alias("label")
    training_df = repartition_deterministically(
        history_df.groupBy(*_build_feature_columns(), label).count(),
        [*_build_feature_columns(), "label"],
    )
    num_examples, num_closures = training_df.agg(
        sum_where(F.lit(True), "count"), sum_where(F.col("label") == 1, "count")
    ).first()

    month_pair_df = raw_df.filter(
        month_index().isin(scoring_month, scoring_month + HORIZON_MONTHS)
    )
    scoring_df = _build_labelled_examples(month_pair_df).filter(
        F.col("month") == scoring_month
    )
    if 0 < num_closures < num_examples:
        scoring_df = _fit_risk_model(training_df, num_examples).transform(scoring_df)
        risk = vector_to_array("probability")[1]
    else:
        # With fewer than two classes to train on, fall back to the Laplace-smoothed base rate.
        risk = F.lit((num_closures + 1) / (num_examples + 2))
    return scoring_df.select(
        "siret", F.round(risk, _RISK_DECIMALS).alias("risk"), "closed"
    )
