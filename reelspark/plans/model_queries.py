"""Film success model: feature scaling, fitting the saved bundle, scoring films."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.operators import scoring
from reelspark.schema import SUCCESS_FEATURES
from reelspark.session import work_path
from reelspark.sources import catalog


def _films(spark: SparkSession, root: str) -> DataFrame:
    return catalog.films(spark, root, *SUCCESS_FEATURES, "success")


def scale_features(spark: SparkSession, root: str) -> DataFrame:
    """Each film's four success features standardised with the films' mean and sample deviation."""
    films = _films(spark, root)
    return scoring.scale_features(films, scoring.fit_scaler(films))


def train_bundle(spark: SparkSession, root: str, path: str | None = None) -> str:
    """Fit the bundle on the films and save it; returns where it was saved."""
    path = path or work_path(spark, "success_bundle")
    scoring.fit_bundle(_films(spark, root), path=path)
    return path


def fit_success_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit, save and reload the bundle; the fitted probability of success per training film."""
    model = scoring.load_bundle(train_bundle(spark, root))
    films = _films(spark, root)
    train = films.where(scoring.complete() & F.col("success").isNotNull())
    scored = scoring.predict(train, model, keep=("id", "success"))
    return scored.select("id", "success", F.col("y_proba")[1].alias("p_success"))


def predict_success(spark: SparkSession, root: str, bundle_path: str | None = None) -> DataFrame:
    """Score every film with the saved bundle (loaded once): predicted class and class probabilities."""
    model = scoring.load_bundle(bundle_path or train_bundle(spark, root))
    return scoring.predict(_films(spark, root), model)


class ModelTooWeak(ValueError):
    """The success model ranks films worse than required."""


def validate_success_model(spark: SparkSession, root: str, min_area: float | None = None) -> DataFrame:
    """Every labelled film scored by a model that was fitted on other films only.

    The area under the ROC curve and the number of films are written as a one-row
    report beside the scores; an area below ``min_area`` is an error.
    """
    out = work_path(spark, "validate_success_model")
    _films(spark, root).write.parquet(f"{out}/films")
    scoring.cross_validate(spark.read.parquet(f"{out}/films")).write.parquet(f"{out}/scores")
    scores = spark.read.parquet(f"{out}/scores")
    area = scoring.roc_area(scores)
    scores.agg(F.count("*").alias("films"), F.lit(area).cast("double").alias("roc_area")).write.parquet(f"{out}/report")
    if min_area is not None and (area is None or area < min_area):
        raise ModelTooWeak(f"area under the ROC curve is {area}, below {min_area}")
    return scores


SCALE_FEATURES_SQL = """
WITH f AS (SELECT DISTINCT id, CAST(popularity AS DOUBLE) AS p, CAST(vote_average AS DOUBLE) AS v,
                  CAST(runtime AS DOUBLE) AS r, CAST(budget AS DOUBLE) AS b FROM films),
c AS (SELECT * FROM f WHERE p IS NOT NULL AND v IS NOT NULL AND r IS NOT NULL AND b IS NOT NULL),
s AS (SELECT avg(p) AS mp, stddev_samp(p) AS sp, avg(v) AS mv, stddev_samp(v) AS sv,
             avg(r) AS mr, stddev_samp(r) AS sr, avg(b) AS mb, stddev_samp(b) AS sb FROM c)
SELECT id,
  CASE WHEN f.id IN (SELECT id FROM c) THEN CASE WHEN sp = 0 THEN 0 ELSE (p - mp) / sp END END AS popularity_z,
  CASE WHEN f.id IN (SELECT id FROM c) THEN CASE WHEN sv = 0 THEN 0 ELSE (v - mv) / sv END END AS vote_average_z,
  CASE WHEN f.id IN (SELECT id FROM c) THEN CASE WHEN sr = 0 THEN 0 ELSE (r - mr) / sr END END AS runtime_z,
  CASE WHEN f.id IN (SELECT id FROM c) THEN CASE WHEN sb = 0 THEN 0 ELSE (b - mb) / sb END END AS budget_z
FROM f, s
"""
