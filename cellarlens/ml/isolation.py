"""Isolation forest on Spark (Liu, Ting and Zhou, 2008).

MLlib has no isolation forest.  The fit runs as Spark jobs:

* each tree's training sample (``psi`` rows) is drawn without copying the
  table per tree: every row hashes (seed, tree, row) for all trees at once
  and is kept for the few trees where its hash falls under an oversampling
  rate; per tree the ``psi`` smallest hashes win, so the sample is a seeded
  uniform draw independent of partitioning;
* trees grow in ``groupBy("tree").applyInPandas`` — one small pandas group
  of ``psi`` rows per tree;
* the node table (at most trees x (2 psi - 1) rows) is broadcast and rows
  are scored with ``mapInPandas``, vectorised over Arrow batches.

Path length h(x) adds c(leaf size) at the leaf, with
c(n) = 2 (ln(n - 1) + gamma) - 2 (n - 1) / n, c(2) = 1, c(1) = c(0) = 0, and
the score is s(x) = 2 ** (-mean h(x) / c(psi)), higher meaning more unusual.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

EULER_GAMMA = 0.5772156649015329
NODE_SCHEMA = ("tree int, node int, feature int, threshold double, "
               "left int, right int, size long")


def c_factor(n: float) -> float:
    """Average path length of an unsuccessful search in a BST of n points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1.0) + EULER_GAMMA) - 2.0 * (n - 1.0) / n


def _uniform(seed: int, tree, key) -> F.Column:
    h = F.xxhash64(F.lit(seed), tree, key)
    return h.bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)).cast("double") / F.lit(float(2 ** 63))


def tree_samples(df: DataFrame, features: Sequence[str], key_cols: Sequence[str],
                 n_trees: int, psi: int, n: int, seed: int) -> DataFrame:
    """(tree, features...) rows: for each tree a seeded sample of ``psi`` rows."""
    if n <= 0:
        return df.select(F.lit(0).alias("tree"), *features).limit(0)
    rate = min(1.0, (psi + 9.0 * math.sqrt(psi) + 40.0) / n)
    keyed = df.select(*features, F.xxhash64(*[F.col(c) for c in key_cols]).alias("_key"))
    picked = keyed.withColumn("tree", F.explode(F.filter(
        F.sequence(F.lit(0), F.lit(n_trees - 1)),
        lambda t: _uniform(seed, t, F.col("_key")) < F.lit(rate))))
    picked = picked.withColumn("_u", _uniform(seed, F.col("tree"), F.col("_key")))
    # Each tree's candidates are about psi rows, so this window is small.
    w = Window.partitionBy("tree").orderBy("_u", "_key")
    return (picked.withColumn("_r", F.row_number().over(w))
            .where(F.col("_r") <= psi).select("tree", *features))


def _grow(features: Sequence[str], max_depth: int, seed: int):
    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree"].iloc[0])
        rng = np.random.RandomState((seed * 1_000_003 + tree) % (2 ** 32))
        x = pdf[list(features)].to_numpy(dtype=float)
        nodes = []  # (node, feature, threshold, left, right, size)

        def build(idx: np.ndarray, depth: int) -> int:
            node_id = len(nodes)
            nodes.append(None)
            size = len(idx)
            feat, thr = -1, 0.0
            if depth < max_depth and size > 1:
                sub = x[idx]
                lo, hi = sub.min(axis=0), sub.max(axis=0)
                usable = np.flatnonzero(hi > lo)
                if len(usable):
                    feat = int(usable[rng.randint(len(usable))])
                    thr = float(rng.uniform(lo[feat], hi[feat]))
            if feat < 0:
                nodes[node_id] = (node_id, -1, 0.0, -1, -1, size)
                return node_id
            go_left = x[idx, feat] <= thr
            left = build(idx[go_left], depth + 1)
            right = build(idx[~go_left], depth + 1)
            nodes[node_id] = (node_id, feat, thr, left, right, size)
            return node_id

        build(np.arange(len(x)), 0)
        out = pd.DataFrame(nodes, columns=["node", "feature", "threshold", "left", "right", "size"])
        out.insert(0, "tree", tree)
        return out.astype({"tree": "int32", "node": "int32", "feature": "int32",
                           "left": "int32", "right": "int32", "size": "int64"})
    return grow


def fit_forest(df: DataFrame, features: Sequence[str], key_cols: Sequence[str],
               n_trees: int = 100, max_samples: int = 256, seed: int = 42) -> tuple[DataFrame, int]:
    """Grow the forest; returns (node table, psi)."""
    n = df.count()
    psi = int(min(max_samples, n))
    max_depth = int(math.ceil(math.log2(max(psi, 2))))
    samples = tree_samples(df, features, key_cols, n_trees, psi, n, seed)
    nodes = samples.groupBy("tree").applyInPandas(_grow(features, max_depth, seed), NODE_SCHEMA)
    return nodes, psi


def _path_lengths(x: np.ndarray, tree: dict) -> np.ndarray:
    feat, thr, left, right, size = (tree["feature"], tree["threshold"], tree["left"],
                                    tree["right"], tree["size"])
    node = np.zeros(len(x), dtype=np.int64)
    depth = np.zeros(len(x), dtype=float)
    active = feat[node] >= 0
    while active.any():
        idx = np.flatnonzero(active)
        f = feat[node[idx]]
        go_left = x[idx, f] <= thr[node[idx]]
        node[idx] = np.where(go_left, left[node[idx]], right[node[idx]])
        depth[idx] += 1.0
        active = feat[node] >= 0
    leaf_size = size[node]
    return depth + np.array([c_factor(s) for s in range(int(leaf_size.max()) + 1)])[leaf_size]


def score(df: DataFrame, features: Sequence[str], nodes: DataFrame, psi: int,
          output: str = "_iso_s") -> DataFrame:
    """Add the isolation score s(x) in (0, 1] as column ``output``."""
    spark = df.sparkSession
    # At most n_trees x (2 psi - 1) rows: bounded by the forest's parameters.
    table = nodes.orderBy("tree", "node").toPandas()
    trees = []
    for _, g in table.groupby("tree", sort=True):
        trees.append({k: g[k].to_numpy() for k in ("feature", "threshold", "left", "right")}
                     | {"size": g["size"].to_numpy(dtype=np.int64)})
    shared = spark.sparkContext.broadcast(trees)
    norm = c_factor(psi)
    schema = T.StructType(list(df.schema.fields) + [T.StructField(output, T.DoubleType())])
    cols = list(features)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        forest = shared.value
        for pdf in batches:
            x = pdf[cols].to_numpy(dtype=float)
            total = np.zeros(len(x))
            for t in forest:
                total += _path_lengths(x, t)
            mean = total / max(len(forest), 1)
            pdf[output] = np.power(2.0, -mean / norm) if norm > 0 else 1.0
            yield pdf

    return df.mapInPandas(run, schema)
