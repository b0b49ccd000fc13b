"""Film success scoring with one saved MLlib bundle: a standard scaler and a classifier.

The bundle is a ``PipelineModel`` (assemble -> standardise -> logistic
regression), saved and loaded as one unit.  Scoring is a narrow map: no
shuffle, and the model is loaded once per job and broadcast by Spark with
the task closure.  Rows with a missing (NULL or NaN) feature get NULL scores.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelspark.operators.ordering import in_range_parts
from reelspark.schema import SUCCESS_FEATURES


def as_features(df: DataFrame, features=SUCCESS_FEATURES) -> DataFrame:
    """The feature columns cast to double."""
    return df.withColumns({c: F.col(c).cast("double") for c in features})


def complete(features=SUCCESS_FEATURES) -> Column:
    """True when every feature is present (not NULL, not NaN)."""
    cond = F.lit(True)
    for c in features:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return cond


def _assembler(features) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol="_raw", handleInvalid="keep")


def fit_scaler(train: DataFrame, features=SUCCESS_FEATURES) -> PipelineModel:
    """Fit mean and sample standard deviation of each feature on complete rows."""
    scaler = StandardScaler(inputCol="_raw", outputCol="_scaled", withMean=True, withStd=True)
    return Pipeline(stages=[_assembler(features), scaler]).fit(as_features(train, features).where(complete(features)))


def scale_features(df: DataFrame, scaler: PipelineModel, features=SUCCESS_FEATURES,
                   keep: tuple[str, ...] = ("id",)) -> DataFrame:
    """Standardised features ``<name>_z``; 0 for a constant feature, all NULL when any feature is missing."""
    scored = scaler.transform(as_features(df, features))
    z = vector_to_array("_scaled")
    ok = complete(features)
    return scored.select(*keep, *[F.when(ok, z[i]).alias(f"{c}_z") for i, c in enumerate(features)])


def fit_bundle(train: DataFrame, features=SUCCESS_FEATURES, label: str = "success",
               path: str | None = None, max_iter: int = 100) -> PipelineModel:
    """Fit scaler and classifier together on complete, labelled rows; save to ``path`` when given."""
    rows = as_features(train, features).where(complete(features) & F.col(label).isNotNull())
    rows = rows.withColumn("_label", F.col(label).cast("double"))
    stages = [_assembler(features),
              StandardScaler(inputCol="_raw", outputCol="_scaled", withMean=True, withStd=True),
              LogisticRegression(featuresCol="_scaled", labelCol="_label", maxIter=max_iter,
                                 predictionCol="_pred", probabilityCol="_proba", rawPredictionCol="_rawpred")]
    model = Pipeline(stages=stages).fit(rows)
    if path:
        model.write().overwrite().save(path)
    return model


def load_bundle(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def predict(df: DataFrame, model: PipelineModel, features=SUCCESS_FEATURES,
            keep: tuple[str, ...] = ("id",)) -> DataFrame:
    """Add the predicted class ``y_pred`` and class probabilities ``y_proba`` (NULL for incomplete rows)."""
    scored = model.transform(as_features(df, features))
    ok = complete(features)
    return scored.select(*keep, F.when(ok, F.col("_pred").cast("int")).alias("y_pred"),
                         F.when(ok, vector_to_array("_proba")).alias("y_proba"))


def cross_validate(rows: DataFrame, folds: int = 5, key: str = "id", features=SUCCESS_FEATURES,
                   label: str = "success") -> DataFrame:
    """Probability of success of every complete, labelled row by a model fitted without its fold.

    A row's fold is its key modulo ``folds``.  Returns the key, ``fold``, the label
    and ``p_success``.  A fold whose other folds have no rows gets no rows.  Pass
    rows that are stored, since each fold reads them.
    """
    ready = rows.where(complete(features) & F.col(label).isNotNull()).withColumn("fold", F.pmod(F.col(key), F.lit(folds)).cast("int"))
    out = ready.select(key, "fold", label, F.lit(None).cast("double").alias("p_success")).limit(0)
    for fold in range(folds):
        others = ready.where(F.col("fold") != fold)
        if others.isEmpty():
            continue
        model = fit_bundle(others, features, label)
        scored = predict(ready.where(F.col("fold") == fold), model, features, (key, "fold", label))
        out = out.unionByName(scored.select(key, "fold", label, F.col("y_proba")[1].alias("p_success")))
    return out


def roc_area(scored: DataFrame, score: str = "p_success", label: str = "success") -> float | None:
    """Area under the ROC curve: how often a true row scores above a false one, ties counting half.

    Rows are first counted per score.  Scores are then sorted across partitions, and
    each adds the false rows below it, from its own part and from the parts before.
    None when either class is absent.
    """
    counts = scored.groupBy(F.col(score).alias("score")).agg(
        F.count_if(F.col(label)).alias("true"), F.count_if(~F.col(label)).alias("false"))
    placed = in_range_parts(counts, ["score"])
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per part
    carried = placed.groupBy("part").agg(F.sum("false").alias("all")).select(
        "part", F.coalesce(F.sum("all").over(earlier), F.lit(0)).alias("carried"))
    lower = F.coalesce(F.sum("false").over(Window.partitionBy("part").orderBy("score").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    won = placed.withColumn("lower", lower).join(carried, "part").agg(
        F.sum(F.col("true") * (F.col("carried") + F.col("lower") + F.col("false") / 2)).alias("won"),
        F.sum("true").alias("true"), F.sum("false").alias("false")).first()
    return won.won / (won.true * won.false) if won.true and won.false else None
