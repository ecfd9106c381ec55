"""Boosted trees: MLlib's predictions in fewer steps, in any number of parts."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from cellarlens.ml import boost, bundle as B, trees as TR
from cellarlens.ml.features import assembler, feature_columns


def _rows(spark, n=400):
    """Made-up rows; the label depends on both features."""
    rng = np.random.default_rng(3)
    a, b = rng.integers(0, 90, n), rng.integers(0, 50, n)
    y = a * 0.7 + 3 * np.sqrt(b) * (a > 40) + rng.normal(size=n)
    return spark.createDataFrame(pd.DataFrame({"a": a.astype(float), "b": b.astype(float), "y": y, "tier": np.array(["Low", "Medium", "High"])[a // 30]}))


@pytest.mark.parametrize("rows_per_task", [1000, 100])
def test_predictions_are_those_of_mllib(spark, monkeypatch, tmp_path, rows_per_task):
    monkeypatch.setattr(boost, "ROWS_PER_TASK", rows_per_task)
    df, settings = _rows(spark), {"maxIter": 7, "maxDepth": 3, "stepSize": 0.1}
    model = TR.fit_regressor(df, ["a", "b"], "y", "gbt", **settings)
    B.save_model(model, str(tmp_path), "model")
    got = TR.predict(B.load_model(str(tmp_path), "model"), df, ["a", "b"], "p").orderBy("a", "b", "y").toPandas()
    data = assembler(["a", "b"]).transform(feature_columns(df, ["a", "b"])).coalesce(1)
    known = GBTRegressor(labelCol="y", maxBins=256, **settings).fit(data)
    assert np.allclose(got.p, known.transform(data).orderBy("a", "b", "y").toPandas().prediction)
    assert np.allclose(model.importances(), known.featureImportances.toArray())


def test_the_models_of_all_classes_grow_in_the_same_steps(spark):
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup
    df = _rows(spark)
    before = set(jobs(None))
    model = TR.fit_one_vs_rest(df, ["a", "b"], "tier", maxIter=6, maxDepth=3)
    assert len(set(jobs(None)) - before) <= 6 * 3 + 6
    scored = TR.class_probabilities(model, df, ["a", "b"])
    assert scored.where(F.col("predicted") != F.col("tier")).count() == 0
    assert scored.where(F.abs(F.col("prob_High") + F.col("prob_Low") + F.col("prob_Medium") - 1) > 1e-9).count() == 0


def test_random_rows_and_features_are_drawn_alike_in_any_order(spark):
    df, settings = _rows(spark), {"maxIter": 6, "maxDepth": 3, "subsamplingRate": 0.5, "featureSubsetStrategy": "0.5"}
    one, other = (TR.fit_regressor(d, ["a", "b"], "y", "gbt", **settings) for d in (df, df.repartition(5).orderBy(F.desc("y"))))
    for t, u in zip(one.trees[0], other.trees[0]):
        assert all(np.array_equal(t[c], u[c]) for c in t) and 130 < t["cover"][0] < 270


def test_cut_points_fill_the_bins_evenly():
    assert list(boost.cut_points(np.array([3.0, 1.0, 1.0, np.nan, 2.0]))) == [1.5, 2.5]
    bins = np.searchsorted(boost.cut_points(np.arange(10_000.0)), np.arange(10_000.0))
    assert bins.max() == boost.BINS - 1 and set(np.bincount(bins)) <= {38, 39, 40}
    # More than half of the values are equal, and fill one bin.
    skewed = np.concatenate([np.zeros(6000), np.arange(1.0, 5000)])
    assert 100 < len(boost.cut_points(skewed)) < boost.BINS


def test_rows_of_one_block_need_no_job_for_each_level(spark):
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup
    df, before = _rows(spark), set(jobs(None))
    model = TR.fit_regressor(df, ["a", "b"], "y", "gbt", maxIter=40, maxDepth=3)
    assert len(model.trees[0]) == 40 and len(set(jobs(None)) - before) <= 6
