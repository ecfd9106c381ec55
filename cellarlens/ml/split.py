"""Seeded train / test splits that do not depend on partitioning.

Rows are ordered by a seeded 64-bit hash of their identity columns (ties by
all columns) and the first ``ceil(test_fraction * n)`` positions
form the test set.  The stratified variant gives each class its share by
largest remainders and takes the first positions within each class.
Positions come from the distributed ordering helper, so no class is
gathered into one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellarlens.functions.ranking import attach_row, ordered_positions


def _order(df: DataFrame, keys: Sequence[str], seed: int):
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    others = [c for c in df.columns if c not in keys]
    return [h.asc()] + [F.col(k).asc_nulls_first() for k in [*keys, *others]]


def split_plain(df: DataFrame, keys: Sequence[str], seed: int = 42,
                test_fraction: float = 0.2, name: str = "split_plain") -> DataFrame:
    placed = ordered_positions(df, _order(df, keys, seed), name="_pos_plain")
    n = df.agg(F.count(F.lit(1)).alias("_n_all"))
    quota = F.ceil(F.lit(test_fraction) * F.col("_n_all") - F.lit(1e-9))
    out = attach_row(placed, n).withColumn(
        name, F.when(F.col("_pos_plain") <= quota, "test").otherwise("train"))
    return out.drop("_pos_plain", "_n_all")


def class_quotas(df: DataFrame, label: str, test_fraction: float = 0.2) -> DataFrame:
    """Test rows per class: floor(f * size) plus one for the classes with the
    largest remainders until the total is ceil(f * n).  One row per class."""
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("_size"))
    exact = F.lit(test_fraction) * F.col("_size")
    sizes = (sizes.withColumn("_floor", F.floor(exact + F.lit(1e-9)).cast("long"))
             .withColumn("_rem", exact - F.col("_floor")))
    # One row per class, so an unpartitioned window is small here.
    w_all = Window.partitionBy()
    order = Window.orderBy(F.col("_rem").desc(), F.col(label).asc_nulls_first())
    total = F.ceil(F.lit(test_fraction) * F.sum("_size").over(w_all) - F.lit(1e-9))
    sizes = (sizes.withColumn("_extra", total - F.sum("_floor").over(w_all))
             .withColumn("_r", F.row_number().over(order)))
    return sizes.select(label, (F.col("_floor") + F.when(F.col("_r") <= F.col("_extra"), 1)
                                .otherwise(0)).alias("_quota"))


def split_stratified(df: DataFrame, keys: Sequence[str], label: str, seed: int = 42,
                     test_fraction: float = 0.2, name: str = "split_strat") -> DataFrame:
    placed = ordered_positions(df, _order(df, keys, seed), by=[label], name="_pos_strat")
    quotas = class_quotas(df, label, test_fraction)
    out = placed.join(F.broadcast(quotas), placed[label].eqNullSafe(quotas[label]), "left") \
        .drop(quotas[label])
    out = out.withColumn(name, F.when(F.col("_pos_strat") <= F.col("_quota"), "test")
                         .otherwise("train"))
    return out.drop("_pos_strat", "_quota")


def with_folds(df: DataFrame, keys: Sequence[str], label: str | None = None, seed: int = 42,
               folds: int = 5, name: str = "fold") -> DataFrame:
    """Deal the rows to ``folds`` folds (0, 1, ...) for cross-validation.

    The folds' sizes differ by at most one; with a ``label``, so do the counts of each of
    its values.  Which rows share a fold depends on the rows and the seed only.
    """
    placed = ordered_positions(df, _order(df, keys, seed), by=[label] if label else [], name="_pos")
    return placed.withColumn(name, F.pmod(F.col("_pos"), F.lit(folds)).cast("int")).drop("_pos")


def test_count(n: int, test_fraction: float = 0.2) -> int:
    return math.ceil(test_fraction * n - 1e-9)
