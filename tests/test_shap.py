import itertools
import math

import numpy as np
from pyspark.sql import functions as F

from cellarlens.ml import shap as SH
from cellarlens.ml.shap import expected_value, predict_raw, tree_shap


def _tiny_tree():
    # depth-2 tree on features 0 and 2 (feature 1 unused), made-up covers
    return {
        "left": np.array([1, 3, 5, -1, -1, -1, -1]),
        "right": np.array([2, 4, 6, -1, -1, -1, -1]),
        "feature": np.array([0, 2, 2, -1, -1, -1, -1]),
        "threshold": np.array([0.5, 1.5, 0.0, 0, 0, 0, 0], dtype=float),
        "cover": np.array([10, 6, 4, 2, 4, 1, 3], dtype=float),
        "value": np.array([[0], [0], [0], [1.0], [3.0], [-2.0], [5.0]], dtype=float),
    }


def _cond_expectation(tree, x, known):
    def walk(node):
        if tree["left"][node] < 0:
            return tree["value"][node][0]
        f = tree["feature"][node]
        l, r = tree["left"][node], tree["right"][node]
        if f in known:
            return walk(l if x[f] <= tree["threshold"][node] else r)
        c = tree["cover"][node]
        return (tree["cover"][l] * walk(l) + tree["cover"][r] * walk(r)) / c
    return walk(0)


import pytest


@pytest.mark.parametrize("repeat_feature", [False, True])
def test_matches_brute_force_shapley(repeat_feature):
    tree = _tiny_tree()
    if repeat_feature:  # the same feature split twice on one path
        tree["feature"][1] = 0
        tree["threshold"][1] = 0.1
    xs = np.array([[0.0, 9.0, 1.0], [1.0, -3.0, -1.0], [0.2, 0.0, 2.0], [0.9, 1.0, 0.0]])
    phi = np.zeros((len(xs), 3, 1))
    tree_shap(xs, tree, phi)
    feats = [0, 1, 2]
    for r, x in enumerate(xs):
        for i in feats:
            others = [j for j in feats if j != i]
            total = 0.0
            for size in range(len(others) + 1):
                for s in itertools.combinations(others, size):
                    w = math.factorial(size) * math.factorial(len(feats) - size - 1) / math.factorial(len(feats))
                    total += w * (_cond_expectation(tree, x, set(s) | {i})
                                  - _cond_expectation(tree, x, set(s)))
            assert abs(total - phi[r, i, 0]) < 1e-12
        assert abs(expected_value(tree)[0] + phi[r, :, 0].sum()
                   - predict_raw(x[None, :], [tree])[0, 0]) < 1e-12


def _random_tree(rng, depth, features):
    """A full tree with made-up splits, covers and leaf values."""
    n = 2 ** (depth + 1) - 1
    inner = np.arange(n) < 2 ** depth - 1
    cover = np.zeros(n)
    cover[~inner] = rng.integers(1, 9, (~inner).sum())
    for i in reversed(np.flatnonzero(inner)):
        cover[i] = cover[2 * i + 1] + cover[2 * i + 2]
    return {"left": np.where(inner, 2 * np.arange(n) + 1, -1), "right": np.where(inner, 2 * np.arange(n) + 2, -1),
            "feature": np.where(inner, rng.integers(0, features, n), -1), "threshold": rng.normal(size=n),
            "cover": cover, "value": rng.normal(size=(n, 1))}


@pytest.mark.parametrize("at_once", [0, 3, 1000])
def test_deep_trees_match_brute_force_however_they_are_cut(monkeypatch, at_once):
    monkeypatch.setattr(SH, "SPLITS_AT_ONCE", at_once)
    rng = np.random.default_rng(5)
    tree, xs = _random_tree(rng, 6, 4), rng.normal(size=(6, 4))
    phi = np.zeros((6, 4, 1))
    tree_shap(xs, tree, phi)
    for r, x in enumerate(xs):
        for i in range(4):
            others = [j for j in range(4) if j != i]
            total = sum(math.factorial(k) * math.factorial(3 - k) / 24
                        * (_cond_expectation(tree, x, {*s, i}) - _cond_expectation(tree, x, set(s)))
                        for k in range(4) for s in itertools.combinations(others, k))
            assert abs(total - phi[r, i, 0]) < 1e-12


def test_rows_of_one_small_file_are_explained_by_several_tasks(spark):
    rows = spark.range(2500).coalesce(1).selectExpr("id AS VendorNumber", "id AS Brand", "id % 3 AS a", "0 AS b", "id % 2 AS c")
    got = SH.explain(rows, ["a", "b", "c"], [_tiny_tree()], "made up", [""])
    assert got.rdd.getNumPartitions() == 3 and got.count() == 7500


def test_many_rows_are_explained_together(spark):
    rows = spark.range(24_000).selectExpr("id AS VendorNumber", "id AS Brand", "id % 3 AS a", "0 AS b", "id % 2 AS c")
    got = SH.explain(rows, ["a", "b", "c"], [_tiny_tree()], "made up", [""])
    per_row = got.groupBy("VendorNumber").agg(F.sum("contribution").alias("total"), F.first("base").alias("base"), F.count("*").alias("n"),
                                              F.max_by("value", F.col("feature") == "a").alias("a")).toPandas()
    x = np.stack([per_row.VendorNumber % 3, 0 * per_row.VendorNumber, per_row.VendorNumber % 2], axis=1).astype(float)
    assert len(per_row) == 24_000 and (per_row.n == 3).all() and (per_row.a == x[:, 0]).all()
    assert np.allclose(per_row.total + per_row.base, predict_raw(x, [_tiny_tree()])[:, 0])
    # Enough rows to need more parts than there are tasks at once, if few were explained together.
    assert SH._dealt(spark.range(60_000)).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
