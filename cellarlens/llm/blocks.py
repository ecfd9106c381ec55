"""Comparing the members of groups of any size with each other, a bounded number at a time."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def block_pairs(members: DataFrame, group: Sequence[str], id_column: str, size: int) -> DataFrame:
    """Deal each group to blocks of about ``size`` members, and each block to its meetings with all blocks.

    Adds ``block``, ``low`` and ``high``.  The rows of one group, ``low`` and ``high`` are the members of
    these two blocks; any two members meet in exactly one such set of rows.
    """
    counts = members.groupBy(*group).agg(F.ceil(F.count("*") / size).cast("int").alias("_blocks"))
    # Most groups are one block.  The others are few, at most one for each ``size`` members.
    large = F.broadcast(counts.where("_blocks > 1"))
    return (members.dropna(subset=list(group)).join(large, list(group), "left")
            .withColumn("_blocks", F.coalesce("_blocks", F.lit(1)))
            .withColumn("block", F.pmod(F.xxhash64(id_column), F.col("_blocks")).cast("int"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
            .withColumn("low", F.least("block", "_other")).withColumn("high", F.greatest("block", "_other"))
            .drop("_blocks", "_other"))


def spanning_forest(linked: np.ndarray) -> list[tuple[int, int]]:
    """Edges that keep the connections of a boolean matrix of links between rows and columns."""
    rows, columns = linked.shape
    new_rows, new_columns = np.ones(rows, bool), np.ones(columns, bool)
    edges = []
    for root in np.flatnonzero(linked.any(1)).tolist():
        if not new_rows[root]:
            continue
        new_rows[root] = False
        ahead = [(root, True)]
        while ahead:
            at, is_row = ahead.pop()
            found = np.flatnonzero((linked[at] & new_columns) if is_row else (linked[:, at] & new_rows)).tolist()
            (new_columns if is_row else new_rows)[found] = False
            edges += [(at, x) if is_row else (x, at) for x in found]
            ahead += [(x, not is_row) for x in found]
    return edges
