"""Random forests of fully grown trees.

MLlib finds the splits of a node from a histogram of every feature, however few rows the node has, which makes the
many small nodes of a fully grown tree expensive.  Here Spark draws every tree's rows and deals the trees to tasks,
and a task splits all nodes of a level together, on sorted values.  The forest stays a table with a row per tree;
scoring brings rows and trees together by a shuffle, as a forest grown on many rows is larger than those rows.
Rows travel as packed blocks, because each of them goes to many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarlens.sources.tables import stored

#: A task holds the rows of one tree, at most about two thirds of this many.
MOST_ROWS = 1_000_000
#: Rows that are scored together.
ROWS_AT_ONCE = 50_000
#: Trees that one task scores rows on.
TREES_AT_ONCE = 10
NODES = ("tree int, left array<int>, right array<int>, feature array<int>, threshold array<double>, "
         "cover array<double>, value array<double>")


def grow_tree(x: np.ndarray, y: np.ndarray, weight: np.ndarray, per_split: int, rng: np.random.Generator,
              max_depth: int | None = None) -> dict[str, np.ndarray]:
    """Split ``x`` (n x f) until every leaf has equal ``y`` (n x outputs) or equal rows.

    Each split lowers the weighted variance of ``y`` most, among ``per_split`` random features of its node; for
    classes coded as 0 and 1, one output each, that is the Gini impurity.  If none of them can split the node, the
    others are tried.  A row goes left if its value is at most the threshold.
    """
    n, width = x.shape
    left, right, feature, threshold, cover, value = [], [], [], [], [], []
    columns = np.ascontiguousarray(x.T)
    order = [np.argsort(values, kind="stable") for values in columns]
    node, first, count, depth = np.zeros(n, dtype=np.int64), 0, 1, 0
    while count:
        rows = order[0]
        at = node[rows] - first
        w = np.bincount(at, weight[rows], count)
        mean = np.stack([np.bincount(at, weight[rows] * y[rows, k], count) / w for k in range(y.shape[1])], axis=1)
        starts = np.searchsorted(at, np.arange(count))
        mixed = (np.maximum.reduceat(y[rows], starts) > np.minimum.reduceat(y[rows], starts)).any(axis=1)
        centred = np.zeros_like(y)
        centred[rows] = (y[rows] - mean[at]) * weight[rows, None]
        eligible = rng.random((count, width)).argsort(axis=1).argsort(axis=1) < per_split
        rank, gain, weight_before = np.zeros(count, dtype=np.int64), np.full(count, -1.0), np.cumsum(w) - w
        best, cut = np.full(count, -1), np.zeros(count)
        for f in range(width if max_depth is None or depth < max_depth else 0):
            o = order[f]
            v = columns[f][o]
            ends = np.flatnonzero((at[1:] == at[:-1]) & (v[1:] > v[:-1]))
            if not len(ends):
                continue
            k = at[ends]
            before = np.cumsum(weight[o])[ends] - weight_before[k]
            # The deviations of a node add up to 0, so sums over all nodes are sums within the node.
            sums = np.cumsum(centred[o], axis=0)[ends]
            gains = (sums ** 2).sum(axis=1) * (1 / before + 1 / (w[k] - before))
            heads = np.flatnonzero(np.concatenate([[True], k[1:] != k[:-1]]))
            nodes, top = k[heads], np.maximum.reduceat(gains, heads)
            hits = np.flatnonzero(gains == np.repeat(top, np.diff(np.append(heads, len(k)))))
            hits = hits[np.concatenate([[True], k[hits][1:] != k[hits][:-1]])]
            ranks = 1 + eligible[nodes, f]
            better = mixed[nodes] & ((ranks > rank[nodes]) | ((ranks == rank[nodes]) & (top > gain[nodes])))
            nodes, low, high = nodes[better], v[ends[hits[better]]], v[ends[hits[better]] + 1]
            with np.errstate(invalid="ignore", over="ignore"):
                middle = low / 2 + high / 2
            rank[nodes], gain[nodes], best[nodes] = ranks[better], top[better], f
            cut[nodes] = np.where((middle >= low) & (middle < high), middle, low)
        split = best >= 0
        child = first + count + 2 * (np.cumsum(split) - 1)
        for column, values in ((left, np.where(split, child, -1)), (right, np.where(split, child + 1, -1)),
                               (feature, best), (threshold, cut), (cover, w), (value, mean)):
            column.append(values)
        keep = split[at]
        rows, at = rows[keep], at[keep]
        node[order[0][~keep]] = -1
        right_side = columns[best[at], rows] > cut[at]
        node[rows] = child[at] + right_side
        goes_right, alive = np.zeros(n, dtype=bool), np.zeros(n, dtype=bool)
        goes_right[rows], alive[rows] = right_side, True
        # Each node's rows become those of its left and its right child, in the same order of values.
        places = np.repeat(np.arange(2 * int(split.sum())) % 2 == 1, np.bincount(node[rows] - first - count, minlength=2 * int(split.sum())))
        for f in range(width):
            o = order[f][alive[order[f]]]
            side = goes_right[o]
            order[f] = np.empty_like(o)
            order[f][places], order[f][~places] = o[side], o[~side]
        first, count, depth = first + count, 2 * int(split.sum()), depth + 1
    return {"left": np.concatenate(left), "right": np.concatenate(right), "feature": np.concatenate(feature),
            "threshold": np.concatenate(threshold), "cover": np.concatenate(cover), "value": np.concatenate(value)}


def leaf_values(x: np.ndarray, tree: dict[str, np.ndarray]) -> np.ndarray:
    """``value`` of the leaf that each row of ``x`` reaches."""
    node = np.zeros(len(x), dtype=np.int64)
    going = np.arange(len(x))
    while len(going := going[tree["left"][node[going]] >= 0]):
        at = node[going]
        goes_left = x[going, tree["feature"][at]] <= tree["threshold"][at]
        node[going] = np.where(goes_left, tree["left"][at], tree["right"][at])
    return tree["value"][node]


def _matrix(pdf: pd.DataFrame, columns: Sequence[str]) -> np.ndarray:
    """The columns as numbers; what isn't a number counts as larger than all others."""
    x = pdf[list(columns)].to_numpy(dtype=float)
    return np.where(np.isnan(x), np.inf, x)


def _tree(row) -> dict[str, np.ndarray]:
    tree = {c: np.asarray(row[c]) for c in ("left", "right", "feature", "threshold", "cover", "value")}
    return tree | {"value": tree["value"].reshape(len(tree["left"]), -1)}


@dataclass(frozen=True)
class GrownForest:
    """A forest as a table of ``trees``; scores the columns ``_f_<feature>``."""

    trees: DataFrame
    features: list[str]
    outputs: int  # 1 for a number, or the number of classes

    def local_trees(self) -> list[dict[str, np.ndarray]]:
        """All trees on the driver; only for forests that were grown on a bounded number of rows."""
        return [_tree(row) for row in self.trees.orderBy("tree").toLocalIterator()]

    def save(self, folder: str) -> None:
        self.trees.write.mode("overwrite").parquet(f"{folder}/trees")
        about = self.trees.sparkSession.createDataFrame([(self.features, self.outputs)], "features array<string>, outputs int")
        about.write.mode("overwrite").parquet(f"{folder}/about")

    @staticmethod
    def load(spark: SparkSession, folder: str) -> GrownForest:
        about = spark.read.parquet(f"{folder}/about").first()
        return GrownForest(spark.read.parquet(f"{folder}/trees"), list(about["features"]), about["outputs"])

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the trees' mean as ``prediction``, or the classes' mean shares as the vector ``_prob``."""
        columns, outputs = [f"_f_{c}" for c in self.features], self.outputs
        keys = {"_id": F.xxhash64(*columns), "_id2": F.xxhash64(F.lit(1), *columns)}
        df = df.withColumns(keys)
        rows = df.select("_id", "_id2", *columns).dropDuplicates(["_id", "_id2"])
        parts = max(1, -(-df.count() // ROWS_AT_ONCE))
        trees, last = self.trees.agg(F.count("*"), F.max("tree")).first()
        groups = last // TREES_AT_ONCE + 1
        values = [f"_v{k}" for k in range(outputs)]

        def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            frames = list(batches)
            if frames:
                pdf = pd.concat(frames)
                yield pd.DataFrame({"_part": [TaskContext.get().partitionId()], "ids": [pdf[["_id", "_id2"]].to_numpy().tobytes()],
                                    "x": [_matrix(pdf, columns).tobytes()]})

        def score(packed: pd.DataFrame, some: pd.DataFrame) -> pd.DataFrame:
            if not len(packed) or not len(some):
                return pd.DataFrame({c: [] for c in ["_id", "_id2", *values]})
            ids, x = np.frombuffer(packed["ids"].iloc[0], dtype=np.int64).reshape(-1, 2), np.frombuffer(packed["x"].iloc[0])
            found = sum(leaf_values(x.reshape(len(ids), -1), _tree(tree)) for _, tree in some.sort_values("tree").iterrows())
            return pd.DataFrame({"_id": ids[:, 0], "_id2": ids[:, 1], **{c: found[:, k] for k, c in enumerate(values)}})

        def dealt(table: DataFrame):
            return table.repartition(groups * parts, "_group", "_part").groupBy("_group", "_part")

        pairs = rows.repartition(parts, "_id").mapInPandas(pack, "_part int, ids binary, x binary").withColumn(
            "_group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
        forest = self.trees.withColumn("_group", F.floor(F.col("tree") / TREES_AT_ONCE).cast("int")).withColumn(
            "_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
        scored = dealt(pairs).cogroup(dealt(forest)).applyInPandas(
            score, "_id long, _id2 long, " + ", ".join(f"{c} double" for c in values))
        # Sorted, as the rounding of a sum depends on the order in which the trees' values arrive.
        means = scored.groupBy("_id", "_id2").agg(*[
            F.aggregate(F.array_sort(F.collect_list(c)), F.lit(0.0), lambda a, b: a + b, lambda a: a / trees).alias(c) for c in values])
        out = df.join(means, ["_id", "_id2"], "left")
        result = F.col("_v0") if outputs == 1 else array_to_vector(F.array(*values))
        return out.withColumn("prediction" if outputs == 1 else "_prob", result).drop("_id", "_id2", *values)


def fit_forest(data: DataFrame, features: Sequence[str], label: str, classes: int = 0, seed: int = 42, numTrees: int = 200,
               maxDepth: int = 30, featureSubsetStrategy: str = "all") -> GrownForest:
    """Grow ``numTrees`` trees on the columns ``_f_<feature>`` of ``data``, each on its own draw of as many rows.

    ``label`` is a number, or the code of one of ``classes`` classes.  The other settings are MLlib's; its largest
    depth, 30, stands for no limit.
    """
    columns = [f"_f_{c}" for c in features]
    per_split = len(columns) if featureSubsetStrategy == "all" else math.ceil(math.sqrt(len(columns)))
    rows = data.select(*columns, F.col(label).cast("double").alias("_y"))
    # Equal rows are numbered, so that each is drawn by itself, whatever the order of the rows.
    rows = rows.repartition(2 * rows.sparkSession.sparkContext.defaultParallelism, *rows.columns)
    rows = rows.groupBy(*rows.columns).count().withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "count"))).drop("count")
    # How often a tree draws a row follows the Poisson distribution with mean 1, as for draws with replacement.
    limits = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
    chances = F.transform(F.sequence(F.lit(0), F.lit(numTrees - 1)), lambda tree: F.pmod(
        F.xxhash64(F.lit(seed), tree, *columns, "_y", "_copy"), F.lit(1 << 52)) / float(1 << 52))
    # A task grows several trees, so that the rows are sent once for each task and not for each tree.
    groups = min(numTrees, 2 * rows.sparkSession.sparkContext.defaultParallelism)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        xs, ys, draws = [], [], []
        for batch in batches:
            pdf = batch.select([*columns, "_y"]).to_pandas()
            xs.append(_matrix(pdf, columns))
            ys.append(pdf["_y"].to_numpy())
            chance = batch.column("_chances").flatten().to_numpy().reshape(-1, numTrees)
            draws.append(np.searchsorted(limits, chance, side="right").astype(np.uint8))
        if xs:
            x, y, drawn = np.concatenate(xs).tobytes(), np.concatenate(ys).tobytes(), np.concatenate(draws)
            for group in range(groups):
                yield pa.RecordBatch.from_pydict({"group": pa.array([group], pa.int32()), "x": [x], "y": [y],
                                                  "drawn": [drawn[:, group::groups].tobytes()]})

    def grow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames = list(batches)
        for group, packed in pd.concat(frames).groupby("group") if frames else []:
            numbers = range(group, numTrees, groups)
            x = np.concatenate([np.frombuffer(b).reshape(-1, len(columns)) for b in packed["x"]])
            y = np.concatenate([np.frombuffer(b) for b in packed["y"]])
            drawn = np.concatenate([np.frombuffer(b, dtype=np.uint8).reshape(-1, len(numbers)) for b in packed["drawn"]])
            order = np.lexsort([y, *x.T[::-1]])
            x, y, drawn = x[order], y[order, None], drawn[order]
            new = np.concatenate([[True], (x[1:] != x[:-1]).any(axis=1) | (y[1:] != y[:-1]).any(axis=1)])
            y = (y == np.arange(classes)).astype(float) if classes else y
            for number, weight in zip(numbers, drawn.T):
                # Equal rows are put in an order of their own, as it decides how sums are rounded.
                some = np.lexsort([weight, np.cumsum(new)])
                some = some[weight[some] > 0]
                tree = grow_tree(x[some], y[some], weight[some].astype(float), per_split, np.random.default_rng([seed, number]),
                                 maxDepth if maxDepth < 30 else None)
                yield pd.DataFrame([{"tree": number, **{c: values.reshape(-1) for c, values in tree.items()}}])

    packed = rows.withColumn("_chances", chances).mapInArrow(pack, "group int, x binary, y binary, drawn binary")
    trees = packed.repartitionById(groups, "group").mapInPandas(grow, NODES)
    return GrownForest(stored(trees, "forest"), list(features), classes or 1)
