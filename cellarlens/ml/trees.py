"""Tree-ensemble models.

Boosted trees are grown by ``cellarlens.ml.boost``, with one model for each class (one-vs-rest) whose probabilities are
normalised to sum to one.  Forests are grown by ``cellarlens.ml.forest``, and by MLlib only on more rows than a task
can hold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarlens.ml import boost, forest
from cellarlens.ml.features import assembler, feature_columns

CLASSES = ["High", "Low", "Medium"]  # alphabetical: codes 0, 1, 2
MAX_BINS = 256
Model = PipelineModel | forest.GrownForest | boost.BoostedTrees


def _pipeline(features: Sequence[str], model) -> PipelineModel:
    return PipelineModel(stages=[assembler(features), model])


def fit_regressor(train: DataFrame, features: Sequence[str], label: str,
                  kind: str = "gbt", seed: int = 42, **params) -> Model:
    """Boosted trees (``kind='gbt'``) or a random forest (``'forest'``)."""
    data = feature_columns(train, features)
    if kind == "gbt":
        return boost.fit_boosted(data.withColumn("_label", F.col(label).cast("double")), features, ["_label"], seed=seed, **params)
    if data.count() <= forest.MOST_ROWS:
        return forest.fit_forest(data, features, label, seed=seed, **params)
    data = assembler(features).transform(data).withColumn(
        "_label", F.col(label).cast("double")).select("features", "_label").cache()
    est = RandomForestRegressor(featuresCol="features", labelCol="_label", seed=seed,
                                maxBins=MAX_BINS, **params)
    model = est.fit(data)
    data.unpersist()
    return _pipeline(features, model)


def predict(model: Model, df: DataFrame, features: Sequence[str],
            output: str = "prediction") -> DataFrame:
    """Add the model's prediction; feature copies are dropped again."""
    scored = model.transform(feature_columns(df, features))
    drop = [f"_f_{c}" for c in features] + ["features"]
    out = scored.withColumnRenamed("prediction", output) if output != "prediction" else scored
    return out.drop(*drop)


def fit_one_vs_rest(train: DataFrame, features: Sequence[str], label: str,
                    classes: Sequence[str] = CLASSES, seed: int = 42,
                    **params) -> boost.BoostedTrees:
    """One boosted binary classifier per class, fitted together."""
    data = feature_columns(train, features).withColumns({
        f"_is_{i}": F.when(F.col(label) == c, 1.0).otherwise(-1.0) for i, c in enumerate(classes)})
    return boost.fit_boosted(data, features, [f"_is_{i}" for i in range(len(classes))], classify=True, seed=seed, **params)


def fit_forest_classifier(train: DataFrame, features: Sequence[str], label: str,
                          classes: Sequence[str] = CLASSES, seed: int = 42,
                          **params) -> PipelineModel | forest.GrownForest:
    """A multi-class random forest with class codes in ``classes`` order."""
    code = None
    for i, c in enumerate(classes):
        code = (F.when(F.col(label) == c, float(i)) if code is None
                else code.when(F.col(label) == c, float(i)))
    data = feature_columns(train, features).withColumn("_label", code)
    if data.count() <= forest.MOST_ROWS:
        return forest.fit_forest(data, features, "_label", len(classes), seed, **params)
    data = assembler(features).transform(data) \
        .select("features", "_label").cache()
    est = RandomForestClassifier(featuresCol="features", labelCol="_label", seed=seed,
                                 maxBins=MAX_BINS, probabilityCol="_prob",
                                 rawPredictionCol="_raw", predictionCol="_pred", **params)
    model = est.fit(data)
    data.unpersist()
    return _pipeline(features, model)


def class_probabilities(model: Model, df: DataFrame, features: Sequence[str],
                        classes: Sequence[str] = CLASSES) -> DataFrame:
    """Add ``prob_<class>`` (summing to 1), ``predicted`` (highest
    probability, ties to the first class in alphabetical order) and
    ``confidence``."""
    scored = model.transform(feature_columns(df, features))
    shares = vector_to_array("_prob")
    for i, c in enumerate(classes):
        scored = scored.withColumn(f"prob_{c}", shares[i])
    pcols = [F.col(f"prob_{c}") for c in classes]
    best = F.greatest(*pcols)
    pick = None
    for c in classes:
        cond = F.col(f"prob_{c}") == best
        pick = F.when(cond, F.lit(c)) if pick is None else pick.when(cond, F.lit(c))
    scored = scored.withColumn("predicted", pick).withColumn("confidence", best)
    internal = [c for c in scored.columns if c.startswith("_") or c == "features"]
    return scored.drop(*internal)
