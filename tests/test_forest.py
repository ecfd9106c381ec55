"""Fully grown forests: splits against brute force, pure leaves, classes, and stored models."""

import numpy as np
from pyspark.sql import functions as F

from cellarlens.ml import bundle as B
from cellarlens.ml import trees as TR
from cellarlens.ml.forest import grow_tree, leaf_values


def _squares(y, w):
    return (w * (y - (w * y).sum() / w.sum()) ** 2).sum()


def test_every_split_is_the_best_one_and_leaves_are_pure():
    rng = np.random.default_rng(3)
    x, w = rng.integers(0, 12, (150, 3)).astype(float), rng.integers(1, 4, 150).astype(float)
    x, first = np.unique(x, axis=0, return_index=True)
    w, y = w[first], rng.normal(size=len(first))
    tree = grow_tree(x, y[:, None], w, 3, rng)
    assert np.allclose(leaf_values(x, tree)[:, 0], y) and (tree["left"] < 0).sum() == len(x)

    def check(node, rows):
        assert tree["cover"][node] == w[rows].sum()
        if tree["left"][node] < 0:
            return
        goes = x[rows, tree["feature"][node]] <= tree["threshold"][node]
        best = min(_squares(y[rows][m], w[rows][m]) + _squares(y[rows][~m], w[rows][~m])
                   for f in range(3) for v in np.unique(x[rows, f])[:-1] for m in [x[rows, f] <= v])
        assert abs(_squares(y[rows][goes], w[rows][goes]) + _squares(y[rows][~goes], w[rows][~goes]) - best) < 1e-9
        check(tree["left"][node], rows[goes])
        check(tree["right"][node], rows[~goes])

    check(0, np.arange(len(x)))


def test_values_that_are_not_finite_end_in_leaves():
    x = np.array([[-np.inf], [np.inf], [0.0], [np.inf], [1e308], [1.7e308]])
    tree = grow_tree(x, np.arange(6.0)[:, None], np.ones(6), 1, np.random.default_rng(0))
    assert leaf_values(x, tree)[:, 0].tolist() == [0, 2, 2, 2, 4, 5]


def test_a_forest_tells_more_values_apart_than_a_histogram_has_bins(spark):
    # Made-up rows whose target has nothing to do with that of the next value.
    df = spark.range(1200).select(F.col("id").alias("a"), F.pmod(F.xxhash64("id"), F.lit(2)).alias("y"))
    settings = {"numTrees": 40, "maxDepth": 30, "featureSubsetStrategy": "all"}
    model = TR.fit_regressor(df, ["a"], "y", "forest", **settings)
    scored = TR.predict(model, df, ["a"], "p").collect()
    got = {r.a: r.p for r in scored}
    assert len(got) == 1200 and sum((r.p > 0.5) == (r.y == 1) for r in scored) > 1080
    again = TR.fit_regressor(df.repartition(5).orderBy(F.desc("a")), ["a"], "y", "forest", **settings)
    assert {r.a: r.p for r in TR.predict(again, df.repartition(3), ["a"], "p").collect()} == got


def test_a_stored_forest_of_classes_scores_copies_and_missing_values(spark, tmp_path):
    df = spark.range(300).select(F.when(F.col("id") % 3 > 0, F.col("id") % 3).alias("a"), F.lit(7).alias("b"),
                                 F.element_at(F.array(*map(F.lit, TR.CLASSES)), (F.col("id") % 3 + 1).cast("int")).alias("tier"))
    model = TR.fit_forest_classifier(df, ["a", "b"], "tier", numTrees=5, featureSubsetStrategy="sqrt")
    B.save_model(model, str(tmp_path), "model")
    rows = TR.class_probabilities(B.load_model(str(tmp_path), "model"), df, ["a", "b"]).collect()
    assert len(rows) == 300 and all(r.predicted == r.tier and r.confidence == 1.0 for r in rows)


def test_a_task_grows_several_trees_on_the_rows_it_is_sent(spark):
    df = spark.range(200).select(F.col("id").alias("a"), (F.col("id") % 9).alias("y"))
    model = TR.fit_regressor(df, ["a"], "y", "forest", numTrees=60)
    assert model.trees.count() == 60 and len(model.trees.inputFiles()) <= 2 * spark.sparkContext.defaultParallelism
