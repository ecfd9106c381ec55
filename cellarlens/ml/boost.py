"""Gradient-boosted trees on blocks of binned rows.

Boosting takes hundreds of trees, one after the other and each level by level, so the cost of a step decides how long a
fit takes.  The rows stay in memory as a few large blocks.  In each step a task counts its block's rows by node and
bin, a feature's counts are added up and searched for its best splits by one task, and only these reach the driver.
Rows that fit one block need no counts from elsewhere, so their trees grow where the block is, in a single Spark job.
The models of several labels, such as one for each class, grow in the same steps.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark import StorageLevel, TaskContext
from pyspark.ml.functions import array_to_vector
from pyspark.rdd import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarlens.ml.forest import leaf_values

#: Rows of a block, which one task handles in each step.
ROWS_PER_TASK = 100_000
#: A feature's values are told apart by this many bins at most, cut at quantiles of about ``CUT_ROWS`` rows.
BINS, CUT_ROWS = 256, 65_536
#: The scores in the blocks are brought up to date after this many trees.
TREES_AT_ONCE = 5
NODES = ("label int, tree int, left array<int>, right array<int>, feature array<int>, threshold array<double>, "
         "cover array<double>, value array<double>, gain array<double>")


def cut_points(values: np.ndarray) -> np.ndarray:
    """Thresholds midway between neighbouring values: all of them, or those that fill ``BINS`` bins most evenly."""
    distinct, counts = np.unique(values[np.isfinite(values)], return_counts=True)
    middle = distinct[:-1] / 2 + distinct[1:] / 2
    if len(distinct) <= BINS:
        return middle
    below = np.cumsum(counts)[:-1]
    wanted = counts.sum() * np.arange(1, BINS) / BINS
    after = np.searchsorted(below, wanted).clip(1, len(below) - 1)
    return middle[np.unique(after - (wanted - below[after - 1] < below[after] - wanted))]


def _blocks(data: DataFrame, features: Sequence[str], labels: Sequence[str], parts: int) -> RDD:
    """(features x rows, labels x rows) of each partition; the order of ``data`` doesn't matter."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames = list(batches)
        if frames:
            rows = pd.concat(frames)
            yield pd.DataFrame({"x": [rows[features].to_numpy(dtype=float).T.tobytes()],
                                "y": [rows[labels].to_numpy(dtype=float).T.tobytes()]})

    features, labels = list(features), list(labels)
    data = data.select(*features, *labels)
    dealt = data.repartition(parts, *data.columns).sortWithinPartitions(*data.columns)
    return dealt.mapInPandas(pack, "x binary, y binary").rdd.map(
        lambda row: (np.frombuffer(row.x).reshape(len(features), -1), np.frombuffer(row.y).reshape(len(labels), -1)))


def _some_values(block: tuple, share: float, seed: int) -> list[tuple[int, np.ndarray]]:
    x = block[0]
    rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
    return list(enumerate(x[:, rng.random(x.shape[1]) < share] if share < 1 else x))


def _binned(block: tuple, cuts: dict[int, np.ndarray]) -> tuple:
    x, y = block
    return np.stack([np.searchsorted(cuts[f], x[f]).astype(np.uint8) for f in range(len(x))]), y, np.zeros_like(y)


def _node_of(x: np.ndarray, tree: dict[str, np.ndarray], depth: int) -> np.ndarray:
    """Node that each row of binned ``x`` reaches; a leaf leads to itself."""
    node, rows = np.zeros(x.shape[1], dtype=np.int64), np.arange(x.shape[1])
    for _ in range(depth):
        node = tree["left"][node] + (x[tree["feature"][node], rows] > tree["cut"][node])
    return node


def _scored(block: tuple, rounds: list[list[dict]], depth: int) -> tuple:
    """The block with the values of more trees added to its scores."""
    x, y, score = block
    score = score.copy()
    for trees in rounds:
        for k, tree in enumerate(trees):
            score[k] += tree["value"][_node_of(x, tree, depth)]
    return x, y, score


def _to_explain(block: tuple, number: int, part: int, classify: bool, share: float, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows that tree ``number`` is grown on, and what is left to explain of their labels."""
    x, y, score = block
    if share < 1:
        drawn = np.random.default_rng([seed, number, part]).random(x.shape[1]) < share
        x, y, score = x[:, drawn], y[:, drawn], score[:, drawn]
    if number:
        # The negative gradients of the squared error, and of the log loss for labels of 1 and -1.
        y = 4 * y / (1 + np.exp(np.minimum(2 * y * score, 700))) if classify else 2 * (y - score)
    return x, y


def _counts(x: np.ndarray, y: np.ndarray, growing: list[dict], starts: list[int], level: int) -> list[tuple[int, np.ndarray]]:
    """For each feature, the number of rows and the sum of ``y``, by open node and bin."""
    found = [[] for _ in x]
    for k, (tree, start) in enumerate(zip(growing, starts)):
        node = _node_of(x, tree, level) - start
        still = node >= 0
        at, rest, size = node[still] * BINS, y[k][still], (len(tree["left"]) - start) * BINS
        for f, values in enumerate(x if still.all() else x[:, still]):
            cell = at + values
            found[f].append(np.stack([np.bincount(cell, minlength=size), np.bincount(cell, rest, size)], axis=1))
    return [(f, np.concatenate(counts).reshape(-1, BINS, 2)) for f, counts in enumerate(found)]


def _best_cuts(item: tuple[int, np.ndarray]) -> tuple[int, np.ndarray]:
    """For each node: gain and bin of the feature's best split, rows and sum to its left, and rows and sum in all."""
    feature, counts = item
    left = counts.cumsum(axis=1)
    total, left = left[:, -1], left[:, :-1]
    right = total[:, None] - left
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = left[..., 1] ** 2 / left[..., 0] + right[..., 1] ** 2 / right[..., 0] - (total[:, 1] ** 2 / total[:, 0])[:, None]
    gain = np.where((left[..., 0] > 0) & (right[..., 0] > 0), gain, 0.0)
    best, node = gain.argmax(axis=1), np.arange(len(gain))
    return feature, np.column_stack([gain[node, best], best, left[node, best], total])


def _add_level(tree: dict[str, np.ndarray], start: int, splits: np.ndarray, feature: np.ndarray, step: float) -> dict[str, np.ndarray]:
    """The tree with the children of its nodes from ``start`` on, where their best split gains something."""
    gain, cut, rows, total, all_rows, all_total = splits.T
    # What rounding leaves of a sum is no gain.
    split = np.flatnonzero(gain > 1e-12 * all_total ** 2 / np.maximum(all_rows, 1))
    tree = {name: values.copy() for name, values in tree.items()}
    if start == 0:
        tree["cover"], tree["value"] = all_rows, step * all_total / all_rows
    nodes, n = start + split, len(tree["left"])
    tree["left"][nodes] = n + 2 * np.arange(len(split))
    tree["feature"][nodes], tree["cut"][nodes], tree["gain"][nodes] = feature[split], cut[split], gain[split]
    cover = np.column_stack([rows, all_rows - rows])[split].reshape(-1)
    sums = np.column_stack([total, all_total - total])[split].reshape(-1)
    new = {"left": n + np.arange(len(cover)), "feature": np.zeros(len(cover), dtype=np.int64), "cut": np.full(len(cover), BINS),
           "gain": np.zeros(len(cover)), "cover": cover, "value": step * sums / cover}
    return {name: np.concatenate([values, new[name]]) for name, values in tree.items()}


def _with_thresholds(tree: dict[str, np.ndarray], cuts: dict[int, np.ndarray]) -> dict[str, np.ndarray]:
    inner = tree["left"] != np.arange(len(tree["left"]))
    threshold = [float(cuts[f][c]) if i else 0.0 for f, c, i in zip(tree["feature"], tree["cut"], inner)]
    return {"left": np.where(inner, tree["left"], -1), "right": np.where(inner, tree["left"] + 1, -1),
            "feature": np.where(inner, tree["feature"], -1), "threshold": np.array(threshold),
            "cover": tree["cover"], "value": tree["value"][:, None], "gain": tree["gain"]}


@dataclass(frozen=True)
class BoostedTrees:
    """The trees of each label, whose values add up to its score; scores the columns ``_f_<feature>``.

    The number and depth of the trees are set, so they are small enough for every task to hold.
    """

    trees: list[list[dict[str, np.ndarray]]]
    features: list[str]
    classify: bool

    def importances(self) -> np.ndarray:
        """Share of each feature in the gains of all splits, averaged over the labels."""
        shares = []
        for trees in self.trees:
            gains = sum(np.bincount(t["feature"] + 1, t["gain"], len(self.features) + 1)[1:] for t in trees)
            shares.append(gains / gains.sum() if gains.sum() > 0 else gains)
        return np.mean(shares, axis=0)

    def save(self, folder: str) -> None:
        spark = SparkSession.active()
        rows = [(k, i, *[tree[c].reshape(-1).tolist() for c in ("left", "right", "feature", "threshold", "cover", "value", "gain")])
                for k, trees in enumerate(self.trees) for i, tree in enumerate(trees)]
        spark.createDataFrame(rows, NODES).coalesce(1).write.mode("overwrite").parquet(f"{folder}/boosted")
        about = spark.createDataFrame([(self.features, self.classify)], "features array<string>, classify boolean")
        about.write.mode("overwrite").parquet(f"{folder}/about")

    @staticmethod
    def load(spark: SparkSession, folder: str) -> BoostedTrees:
        about = spark.read.parquet(f"{folder}/about").first()
        trees = {}
        for row in spark.read.parquet(f"{folder}/boosted").orderBy("label", "tree").collect():
            tree = {c: np.array(row[c]) for c in ("left", "right", "feature", "threshold", "cover", "value", "gain")}
            trees.setdefault(row["label"], []).append(tree | {"value": tree["value"][:, None]})
        return BoostedTrees(list(trees.values()), list(about["features"]), about["classify"])

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the score as ``prediction``, or the classes' probabilities, made to add up to 1, as the vector ``_prob``."""
        shared, classify = df.sparkSession.sparkContext.broadcast(self.trees), self.classify
        names = [f"_v{k}" for k in range(len(self.trees))]

        @F.pandas_udf(", ".join(f"{name} double" for name in names))
        def score(rows: pd.DataFrame) -> pd.DataFrame:
            x = rows.to_numpy(dtype=float)
            out = np.column_stack([sum(leaf_values(x, tree)[:, 0] for tree in trees) for trees in shared.value])
            if classify:
                out = 1 / (1 + np.exp(np.minimum(-2 * out, 700)))
                out = out / out.sum(axis=1, keepdims=True)
            return pd.DataFrame(out, columns=names)

        scored = df.withColumn("_scores", score(F.struct(*[f"_f_{c}" for c in self.features])))
        if classify:
            return scored.withColumn("_prob", array_to_vector(F.array(*[f"_scores.{name}" for name in names]))).drop("_scores")
        return scored.withColumn("prediction", F.col("_scores._v0")).drop("_scores")


@dataclass(frozen=True)
class _Settings:
    """How to boost; ``per_split`` is the number of features that a split may use."""

    labels: int
    per_split: int
    classify: bool
    seed: int
    trees: int
    depth: int
    step: float
    share: float


class _OneBlock:
    """Searches the splits of a single block, in the task that holds it."""

    def __init__(self, block: tuple, how: _Settings):
        self.block, self.how = block, how

    def splits(self, number: int, level: int, growing: list[dict], starts: list[int]) -> list[tuple[int, np.ndarray]]:
        if level == 0:
            self.open = _to_explain(self.block, number, 0, self.how.classify, self.how.share, self.how.seed)
        return [_best_cuts(item) for item in _counts(*self.open, growing, starts, level)]

    def add(self, trees: list[dict]) -> None:
        self.block = _scored(self.block, [trees], self.how.depth)


class _ManyBlocks:
    """Searches the splits of blocks that lie on several machines, by a Spark job for each level of a tree."""

    def __init__(self, blocks: RDD, parts: int, how: _Settings):
        self.blocks, self.parts, self.how = blocks, parts, how
        self.rounds, self.outdated = [], []

    def splits(self, number: int, level: int, growing: list[dict], starts: list[int]) -> list[tuple[int, np.ndarray]]:
        rounds, how = self.rounds, self.how

        def count(block: tuple) -> list[tuple[int, np.ndarray]]:
            part = TaskContext.get().partitionId()
            rows = _to_explain(_scored(block, rounds, how.depth), number, part, how.classify, how.share, how.seed)
            return _counts(*rows, growing, starts, level)

        found = self.blocks.flatMap(count).reduceByKey(np.add, self.parts).map(_best_cuts).collect()
        while self.outdated:
            self.outdated.pop().unpersist()
        return found

    def add(self, trees: list[dict]) -> None:
        self.rounds = [*self.rounds, trees]
        if len(self.rounds) == TREES_AT_ONCE:
            shared, depth = self.blocks.context.broadcast(self.rounds), self.how.depth
            self.outdated.append(self.blocks)
            self.blocks = self.blocks.map(lambda block: _scored(block, shared.value, depth)).persist(StorageLevel.MEMORY_AND_DISK)
            self.rounds = []

    def close(self) -> None:
        for rdd in [*self.outdated, self.blocks]:
            rdd.unpersist()


def _boost(rows: _OneBlock | _ManyBlocks, cuts: dict[int, np.ndarray], how: _Settings) -> list[list[dict[str, np.ndarray]]]:
    """The trees of each label."""
    rng, ensembles = np.random.default_rng(how.seed), [[] for _ in range(how.labels)]
    for number in range(how.trees):
        growing = [{"left": np.zeros(1, dtype=np.int64), "feature": np.zeros(1, dtype=np.int64), "cut": np.full(1, BINS),
                    "gain": np.zeros(1), "cover": np.zeros(1), "value": np.zeros(1)} for _ in ensembles]
        starts = [0] * len(growing)
        for level in range(how.depth):
            found = np.stack([splits for _, splits in sorted(rows.splits(number, level, growing, starts), key=lambda item: item[0])])
            eligible = rng.random(found.shape[1::-1]).argsort(axis=1).argsort(axis=1) < how.per_split
            feature = np.where(eligible.T, found[:, :, 0], -1.0).argmax(axis=0)
            best = found[feature, np.arange(len(feature))]
            ends = np.cumsum([len(tree["left"]) - start for tree, start in zip(growing, starts)])[:-1]
            sizes = [len(tree["left"]) for tree in growing]
            growing = [_add_level(tree, start, splits, used, how.step if number else 1.0) for tree, start, splits, used in
                       zip(growing, starts, np.split(best, ends), np.split(feature, ends))]
            starts = sizes
            if all(len(tree["left"]) == start for tree, start in zip(growing, starts)):
                break
        for trees, tree in zip(ensembles, growing):
            trees.append(_with_thresholds(tree, cuts))
        rows.add([{name: tree[name] for name in ("left", "feature", "cut", "value")} for tree in growing])
    return ensembles


def fit_boosted(data: DataFrame, features: Sequence[str], labels: Sequence[str], classify: bool = False, seed: int = 42,
                maxIter: int = 100, maxDepth: int = 5, stepSize: float = 0.1, subsamplingRate: float = 1.0,
                featureSubsetStrategy: str = "all") -> BoostedTrees:
    """Boost ``maxIter`` trees for each of ``labels`` on the columns ``_f_<feature>`` of ``data``.

    ``labels`` are numbers, or 1 and -1 to ``classify``.  The settings mean what they mean for MLlib's boosted trees:
    the first tree counts in full, and ``featureSubsetStrategy`` is "all" or the share of features that a split may use.
    """
    n, width = data.count(), len(features)
    parts = max(1, -(-n // ROWS_PER_TASK))
    per_split = width if featureSubsetStrategy == "all" else math.ceil(float(featureSubsetStrategy) * width)
    how = _Settings(len(labels), per_split, classify, seed, maxIter, maxDepth, stepSize, subsamplingRate)
    raw = _blocks(data, [f"_f_{c}" for c in features], labels, parts)
    some_values = partial(_some_values, share=CUT_ROWS / max(n, 1), seed=seed)
    if parts == 1:
        def boost(block: tuple) -> list[list[dict[str, np.ndarray]]]:
            cuts = {f: cut_points(values) for f, values in some_values(block)}
            return _boost(_OneBlock(_binned(block, cuts), how), cuts, how)

        return BoostedTrees(raw.map(boost).first(), list(features), classify)
    raw.persist(StorageLevel.MEMORY_AND_DISK)
    cuts = dict(raw.flatMap(some_values).reduceByKey(lambda a, b: np.concatenate([a, b]), min(parts, width)).mapValues(cut_points).collect())
    blocks = _ManyBlocks(raw.map(partial(_binned, cuts=cuts)).persist(StorageLevel.MEMORY_AND_DISK), min(parts, width), how)
    blocks.outdated.append(raw)
    ensembles = _boost(blocks, cuts, how)
    blocks.close()
    return BoostedTrees(ensembles, list(features), classify)
