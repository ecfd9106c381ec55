"""Exact tree Shapley values (path-dependent TreeSHAP, Lundberg et al.).

The recursion over a tree visits the same nodes for every row — only the
per-row answers at the splits differ — so it runs once per tree with NumPy
arrays over all rows of a task.  Deep in a tree most rows give the same
answers, so small subtrees are explained once for all rows that agree.  The
trees are broadcast to ``mapInPandas`` tasks that each explain their own rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def expected_value(tree: dict) -> np.ndarray:
    """Cover-weighted mean leaf value: the tree's contribution to the base."""
    leaves = tree["left"] < 0
    w = tree["cover"][leaves] / tree["cover"][0]
    return (tree["value"][leaves] * w[:, None]).sum(axis=0)


#: Subtrees with at most this many splits are explained once per kind of row.
SPLITS_AT_ONCE = 16


def _row_kinds(answers: Sequence[np.ndarray], n: int) -> tuple[np.ndarray, np.ndarray]:
    """(kind of each of ``n`` rows, one row of each kind); rows of a kind have equal ``answers``."""
    code = np.zeros(n, dtype=np.int64)
    for i, answer in enumerate(answers):
        if i and i % 32 == 0:  # keep the codes within 64 bits
            code = np.unique(code, return_inverse=True)[1]
        code = 2 * code + answer
    kind = np.unique(code, return_inverse=True)[1]
    example = np.zeros(kind.max(initial=-1) + 1, dtype=np.int64)
    example[kind] = np.arange(n)
    return kind, example


def _splits_below(tree: dict) -> np.ndarray:
    """Number of splits in the subtree of each node."""
    left, right = tree["left"], tree["right"]
    count = np.zeros(len(left), dtype=np.int64)
    order, stack = [], [0]
    while stack:
        node = stack.pop()
        if left[node] >= 0:
            order.append(node)
            stack += [left[node], right[node]]
    for node in reversed(order):
        count[node] = 1 + count[left[node]] + count[right[node]]
    return count


def tree_shap(x: np.ndarray, tree: dict, phi: np.ndarray) -> None:
    """Add one tree's Shapley values for rows ``x`` (n x f) to ``phi``
    (n x f x outputs).

    For a row, each feature on the path to a leaf either leads there (``one`` is 1) or not (0); where the feature is
    unknown, the share ``zero`` of the training rows goes that way.  The feature's Shapley value is the integral over
    t in (0, 1) of (one - zero) times the product of t * one + (1 - t) * zero over the path's other features.  This
    is a polynomial in t, so that a few Gauss-Legendre points give it exactly, and leaves that share a feature's last
    split can be summed before it is applied.
    """
    left, right, feat, thr, cover, value = (tree[k] for k in
                                            ("left", "right", "feature", "threshold",
                                             "cover", "value"))
    splits = _splits_below(tree)
    points, weights = np.polynomial.legendre.leggauss(max(1, (len(np.unique(feat[left >= 0])) + 1) // 2))
    t, weights = (points + 1) / 2, weights / 2

    def terms(zero, one):
        """Each row's factor t * one + (1 - t) * zero, and (one - zero) over that factor, at every point."""
        factors = np.stack([(1 - t) * zero, t + (1 - t) * zero])
        shares = np.array([[-zero], [1 - zero]]) / np.where(factors > 0, factors, 1.0)
        one = one.astype(np.int64)
        return factors[one], (shares * weights)[one]

    def subtree(root, path):
        inner, stack = [], [root]
        while stack:
            node = stack.pop()
            if left[node] >= 0:
                inner.append(node)
                stack += [left[node], right[node]]
        goes_left = {node: x[:, feat[node]] <= thr[node] for node in inner}
        kind, example = _row_kinds([one for _, one in path.values()] + list(goes_left.values()), len(x))
        goes_left = {node: answer[example] for node, answer in goes_left.items()}
        out = np.zeros((len(example), phi.shape[1], phi.shape[2]))

        def add(f, share, total):
            out[:, f] += np.matmul(share[:, None, :], total)[:, 0]

        def visit(node, known, product):
            """Sum of value x product over the leaves below ``node``, at every point."""
            if left[node] < 0:
                return product[:, :, None] * value[node]
            f, total = feat[node], 0.0
            zero, one, factor, share = known.get(f, (1.0, np.ones(len(example), dtype=bool), 1.0, 0.0))
            others = product / np.where(factor > 0, factor, 1.0) if f in known else product
            for child, goes in ((left[node], goes_left[node]), (right[node], ~goes_left[node])):
                z, o = zero * cover[child] / cover[node], one & goes
                new_factor, new_share = terms(z, o)
                below = visit(child, known | {f: (z, o, new_factor, new_share)}, others * new_factor)
                add(f, new_share - share, below)
                total = total + below
            return total

        known = {f: (zero, one[example], *terms(zero, one[example])) for f, (zero, one) in path.items()}
        product = np.ones((len(example), len(t)))
        for _, _, factor, _ in known.values():
            product = product * factor
        total = visit(root, known, product)
        for f, (_, _, _, share) in known.items():
            add(f, share, total)
        phi[...] += out[kind]

    stack = [(0, {})]
    while stack:
        node, path = stack.pop()
        if splits[node] <= SPLITS_AT_ONCE:
            subtree(node, path)
            continue
        f = feat[node]
        zero, one = path.get(f, (1.0, np.ones(len(x), dtype=bool)))
        goes = x[:, f] <= thr[node]
        for child, answer in ((left[node], goes), (right[node], ~goes)):
            stack.append((child, path | {f: (zero * cover[child] / cover[node], one & answer)}))


def predict_raw(x: np.ndarray, trees: Sequence[dict]) -> np.ndarray:
    """Sum of the trees' (weighted) leaf values for each row."""
    out = 0.0
    for t in trees:
        node = np.zeros(len(x), dtype=np.int64)
        while True:
            inner = t["left"][node] >= 0
            if not inner.any():
                break
            idx = np.flatnonzero(inner)
            go = x[idx, t["feature"][node[idx]]] <= t["threshold"][node[idx]]
            node[idx] = np.where(go, t["left"][node[idx]], t["right"][node[idx]])
        out = out + t["value"][node]
    return out


#: Most rows that one task explains; fewer where tasks would be idle, but not under ``LEAST_ROWS``.
#: The more rows are explained together, the more of them agree.
MOST_ROWS, LEAST_ROWS = 50_000, 1_000
#: A task gives its results for this many rows at a time, as each row has one for every feature and output.
ROWS_OUT = 5_000


def _dealt(df: DataFrame) -> DataFrame:
    """``df`` in as many partitions as the work on its rows needs: a small file can hold hours of it."""
    n = df.count()
    tasks = min(df.sparkSession.sparkContext.defaultParallelism, -(-n // LEAST_ROWS))
    return df.repartition(max(1, tasks, -(-n // MOST_ROWS)))


SHAP_SCHEMA = T.StructType([
    T.StructField("VendorNumber", T.LongType()), T.StructField("Brand", T.LongType()),
    T.StructField("model", T.StringType()), T.StructField("class", T.StringType()),
    T.StructField("feature", T.StringType()), T.StructField("value", T.DoubleType()),
    T.StructField("contribution", T.DoubleType()), T.StructField("base", T.DoubleType()),
])


def explain(df: DataFrame, features: Sequence[str], trees: list[dict], model: str,
            outputs: Sequence[str], scale: float = 1.0) -> DataFrame:
    """Long-format Shapley values of every row of ``df``.

    ``outputs`` names the model outputs ('' for a single regression output,
    class names otherwise); ``scale`` divides values (forest averaging).
    """
    spark = df.sparkSession
    shared = spark.sparkContext.broadcast(trees)
    base = sum(expected_value(t) for t in trees) / scale
    feats = list(features)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames = list(batches)
        if not frames:
            return
        rows = pd.concat(frames)
        x_all = rows[feats].to_numpy(dtype=float)
        phi_all = np.zeros((len(x_all), len(feats), len(outputs)))
        for t in shared.value:
            tree_shap(x_all, t, phi_all)
        phi_all /= scale
        for start in range(0, len(x_all), ROWS_OUT):
            pdf, x, phi = (part[start:start + ROWS_OUT] for part in (rows, x_all, phi_all))
            n, f, k = phi.shape
            yield pd.DataFrame({
                "VendorNumber": np.repeat(pdf["VendorNumber"].to_numpy(), f * k),
                "Brand": np.repeat(pdf["Brand"].to_numpy(), f * k),
                "model": model,
                "class": np.tile(np.asarray(outputs, dtype=object), n * f),
                "feature": np.tile(np.repeat(np.asarray(feats, dtype=object), k), n),
                "value": np.repeat(x.reshape(-1), k),
                "contribution": phi.reshape(-1),
                "base": np.tile(base, n * f),
            })

    return _dealt(df.select("VendorNumber", "Brand", *feats)).mapInPandas(run, SHAP_SCHEMA)
