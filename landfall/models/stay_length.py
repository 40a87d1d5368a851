"""Predict length of stay from features known at entry.

The model is a ridge regression on ln(1 + days), so each feature, such as visa class or origin, has
a multiplicative effect on the prediction. Null and unseen feature values have no effect.
"""

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    explode,
    expm1,
    greatest,
    lit,
    log1p,
)

from landfall.domain.arrivals import age_band
from landfall.functions.casts import cast_string
from landfall.functions.text import match_form
from landfall.workspace import checkpoint

RIDGE_PENALTY = 0.01

# Add a one-week stay as a pseudo-observation, so a model can be fitted even with no history.
PRIOR_STAY_DAYS = 7


def _feature_columns() -> dict[str, Column]:
    return {
        "visa_class": match_form(col("visatype")),
        "visa_purpose": col("i94visa"),
        "origin": col("i94res"),
        "port": match_form(col("i94port")),
        "mode": col("i94mode"),
        "destination": match_form(col("i94addr")),
        "age_band": age_band(),
    }


def _feature_tokens() -> Column:
    """Encode the feature columns as an array of tokens like 'origin=101', using '' for nulls."""
    tokens = [
        concat(lit(f"{name}="), cast_string(col(name))) for name in _feature_columns()
    ]
    return array(*[coalesce(token, lit("")) for token in tokens]).alias("traits")


def fit_stay_model(history: DataFrame, model_dir: str) -> None:
    """Fit and save a model on the completed stays in the output of ``with_travel_dates``.

    Rows with identical features are first aggregated into one weighted row. This gives the same
    least squares fit, and later passes scale with distinct combinations instead of arrivals. Every
    feature value gets a coefficient. Spark solves for up to 4,096 coefficients in one pass, and
    uses L-BFGS above that.
    """
    prior = history.sparkSession.range(1, numPartitions=1).select(
        lit(["prior"]), lit(math.log1p(PRIOR_STAY_DAYS)), lit(1)
    )
    training = checkpoint(
        history.where(col("stay_days").isNotNull())
        .withColumns(_feature_columns())
        .groupBy(*_feature_columns())
        .agg(avg(log1p("stay_days")).alias("label"), count("*").alias("weight"))
        .select(_feature_tokens(), "label", "weight")
        .union(prior)
    )
    encoder = CountVectorizerModel.from_vocabulary(
        _collect_feature_vocabulary(training), "traits", "features"
    )
    regression = LinearRegression(
        weightCol="weight", regParam=RIDGE_PENALTY, solver="auto"
    )
    Pipeline(stages=[encoder, regression]).fit(training).save(model_dir)


def _collect_feature_vocabulary(training: DataFrame) -> list[str]:
    tokens = training.select(explode("traits").alias("trait")).where(col("trait") != "")
    return sorted(row.trait for row in tokens.distinct().collect())


def predict_stays(arrivals: DataFrame, model_dir: str) -> DataFrame:
    """Score arrivals with a saved model, adding a non-negative ``predicted_days`` column."""
    model = PipelineModel.load(model_dir)
    scored = model.transform(
        arrivals.withColumns(_feature_columns()).select("*", _feature_tokens())
    )
    predicted_days = greatest(expm1("prediction"), lit(0.0))
    return scored.select(*arrivals.columns, predicted_days.alias("predicted_days"))
