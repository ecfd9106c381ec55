"""Profiling of raw feeds and of the summary populations.

Every statistic is a distributed aggregate: one pass of partial aggregates
per table (counts, moments, co-moments, sketches), exact quantiles through
:mod:`cellarlens.functions.ranking`, and histograms as ``groupBy`` counts
right-joined to their small bin grid so empty bins appear.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellarlens.functions.columns import clip_between, quoted
from cellarlens.functions.ranking import (
    exact_quantiles, quantiles_long, to_long)
from cellarlens.sources.tables import stored


def _stack(df: DataFrame, rows: list[list], names: list[str]) -> DataFrame:
    """Turn one wide row into several long rows with the given expressions."""
    structs = [F.struct(*[e.alias(n) for e, n in zip(r, names)]) for r in rows]
    return df.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")


def distinct_counts(tables: dict[str, DataFrame],
                    columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Row count and exact distinct non-null count per (table, column)."""
    parts = []
    for table in dict.fromkeys(t for t, _ in columns):
        cols = [c for t, c in columns if t == table]
        df = tables[table]
        wide = df.agg(F.count(F.lit(1)).alias("_rows"),
                      *[F.count_distinct(F.col(c)).alias(f"_d_{c}") for c in cols])
        parts.append(_stack(wide, [[F.lit(table), F.lit(c), F.col("_rows"),
                                    F.col(f"_d_{c}")] for c in cols],
                            ["table_name", "column_name", "row_count", "distinct_count"]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("all_distinct", F.col("distinct_count") == F.col("row_count"))


def approx_distinct_counts(tables: dict[str, DataFrame],
                           columns: Sequence[tuple[str, str]],
                           rsd: float = 0.01) -> DataFrame:
    """Exact row count and HyperLogLog++ distinct estimate per column.

    ``rsd`` is the sketch's relative standard deviation; 0.01 keeps the
    estimate within 5% of the truth with overwhelming probability while the
    sketch stays a few kilobytes per task.
    """
    parts = []
    for table in dict.fromkeys(t for t, _ in columns):
        cols = [c for t, c in columns if t == table]
        wide = tables[table].agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.approx_count_distinct(F.col(c), rsd).alias(f"_d_{c}") for c in cols])
        parts.append(_stack(wide, [[F.lit(table), F.lit(c), F.col("_rows"),
                                    F.col(f"_d_{c}")] for c in cols],
                            ["table_name", "column_name", "row_count", "approx_distinct"]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_quantiles(tables: dict[str, DataFrame],
                     columns: Sequence[tuple[str, str]],
                     probs: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna percentile estimates of raw line columns.

    Each returned value is an actual value whose rank is within
    ``1 / accuracy`` of the requested one; the sketch is merged across
    tasks, so no task sees more than its own lines.
    """
    parts = []
    for table in dict.fromkeys(t for t, _ in columns):
        cols = [c for t, c in columns if t == table]
        wide = tables[table].agg(*[
            F.percentile_approx(F.col(c).cast("double"), list(probs), accuracy)
            .alias(f"_q_{c}") for c in cols])
        rows = [[F.lit(table), F.lit(c), F.lit(float(p)),
                 F.col(f"_q_{c}")[i]] for c in cols for i, p in enumerate(probs)]
        parts.append(_stack(wide, rows, ["table_name", "column_name", "p", "value"]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Null count and row count per (table, column) — one pass per table."""
    parts = []
    for table, df in tables.items():
        cols = df.columns
        wide = df.agg(F.count(F.lit(1)).alias("_rows"),
                      *[F.count_if(F.col(c).isNull()).alias(f"_n{i}")
                        for i, c in enumerate(cols)])
        parts.append(_stack(wide, [[F.lit(table), F.lit(c), F.col(f"_n{i}"),
                                    F.col("_rows")] for i, c in enumerate(cols)],
                            ["table_name", "column_name", "null_count", "row_count"]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_census(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and column: position, SQL type and table row count."""
    spark = next(iter(tables.values())).sparkSession
    parts = []
    for table, df in tables.items():
        meta = spark.createDataFrame(
            [(table, f.name, i + 1, f.dataType.simpleString())
             for i, f in enumerate(df.schema.fields)],
            "table_name string, column_name string, ordinal int, data_type string")
        count = df.agg(F.count(F.lit(1)).alias("row_count"))
        parts.append(meta.crossJoin(F.broadcast(count)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_contents(tables: dict[str, DataFrame], total_type: str = "decimal(38,2)") -> DataFrame:
    """What arrived in each column: type, rows, nulls, characters of text and sum of numbers.

    Comparing it with the sender's figures shows lost, cut or shifted values.  Sums of type ``decimal(38,2)`` suit
    amounts of money, ``double`` suits numbers of any size.  One pass per table.
    """
    parts = []
    for table, df in tables.items():
        sums, rows = [F.count(F.lit(1)).alias("_rows")], []
        for i, f in enumerate(df.schema.fields):
            length, total = F.lit(None).cast("long"), F.lit(None).cast(total_type)
            value = F.col(quoted(f.name))
            sums.append(F.count_if(value.isNull()).alias(f"_null{i}"))
            if isinstance(f.dataType, T.StringType):
                sums.append(F.sum(F.length(value).cast("long")).alias(f"_sum{i}"))
                length = F.coalesce(f"_sum{i}", F.lit(0)).cast("long")
            elif isinstance(f.dataType, T.NumericType):
                inexact = total_type == "double" and not isinstance(f.dataType, T.IntegralType)
                sums.append(F.sum(value.cast("double" if inexact else "decimal(28,2)")).alias(f"_sum{i}"))
                total = F.coalesce(f"_sum{i}", F.lit(0)).cast(total_type)
            rows.append([F.lit(table), F.lit(f.name), F.lit(f.dataType.simpleString()), F.col("_rows"),
                         F.col(f"_null{i}"), length, total])
        parts.append(_stack(df.agg(*sums), rows, ["table_name", "column_name", "data_type", "row_count",
                                                  "null_count", "text_length", "number_sum"]))
    return reduce(DataFrame.unionByName, parts)


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, quartiles and max per numeric column."""
    long_df = to_long(df, columns)
    moments = long_df.groupBy("column_name").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.max("value").alias("max"))
    q = quantiles_long(long_df, [0.25, 0.5, 0.75])
    qw = q.groupBy("column_name").agg(
        *[F.max(F.when(F.col("p") == p, F.col("value"))).alias(n)
          for p, n in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"))])
    spark = df.sparkSession
    names = spark.createDataFrame([(c, i) for i, c in enumerate(columns)],
                                  "column_name string, _o int")
    out = (F.broadcast(names).join(moments, "column_name", "left")
           .join(qw, "column_name", "left"))
    return out.select("column_name",
                      F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
                      "mean", "std", "min", "p25", "p50", "p75", "max", "_o") \
        .orderBy("_o").drop("_o")


def quantile_table(df: DataFrame, columns: Sequence[str],
                   probs: Sequence[float]) -> DataFrame:
    """Exact linear quantiles, one row per column and p (NULL if no values)."""
    spark = df.sparkSession
    q = exact_quantiles(df, columns, probs)
    grid = spark.createDataFrame(
        [(c, float(p), i, j) for i, c in enumerate(columns) for j, p in enumerate(probs)],
        "column_name string, p double, _i int, _j int")
    return (F.broadcast(grid).join(q, ["column_name", "p"], "left")
            .orderBy("_i", "_j").select("column_name", "p", "value"))


def value_counts(df: DataFrame, columns: Sequence[str], k: int = 10) -> DataFrame:
    """The k most frequent non-null values of each column with their share of
    all rows; ties by value ascending."""
    total = df.agg(F.count(F.lit(1)).alias("_rows"))
    parts = []
    for c in columns:
        counts = (df.where(F.col(c).isNotNull()).groupBy(F.col(c).alias("value"))
                  .agg(F.count(F.lit(1)).alias("count")))
        order = [F.col("count").desc(), F.col("value").asc()]
        top = counts.orderBy(*order).limit(k).withColumn(
            "rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
        parts.append(top.select(F.lit(c).alias("column_name"), "rank",
                                F.col("value").cast("string").alias("value"), "count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.crossJoin(F.broadcast(total))
    return out.select("column_name", "rank", "value", "count",
                      (F.col("count") / F.col("_rows")).alias("share"))


def _co_moments(columns: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per batch and pair of columns, over the rows that have both: count, ranges, means and centred products."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = np.triu_indices(columns)
        for batch in batches:
            if not batch.num_rows:
                continue
            x = np.column_stack([c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns])
            there = ~np.isnan(x)
            held = there.astype(float)
            # Near zero, squares and products lose nothing when they are centred on each pair's own rows.
            centre = np.where(there, x, 0).sum(0) / np.maximum(held.sum(0), 1)
            x0 = np.where(there, x - centre, 0)
            n = held.T @ held
            sums, squares, products = x0.T @ held, (x0 ** 2).T @ held, x0.T @ x0
            means = sums / np.maximum(n, 1)
            low = np.array([np.where(there & there[:, [j]], x, np.inf).min(0) for j in range(columns)]).T
            high = np.array([np.where(there & there[:, [j]], x, -np.inf).max(0) for j in range(columns)]).T
            spread = squares - n * means ** 2
            pair, back = (first, second), (second, first)
            yield pa.record_batch({
                "i": pa.array(first, pa.int32()), "j": pa.array(second, pa.int32()), "n": n[pair],
                "low_a": low[pair], "high_a": high[pair], "low_b": low[back], "high_b": high[back],
                "mean_a": centre[first] + means[pair], "mean_b": centre[second] + means[back],
                "saa": spread[pair], "sbb": spread[back], "sab": (products - n * means * means.T)[pair]})
    return count


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pairwise-complete Pearson r for every ordered pair of columns.

    Tasks reduce each batch of rows to the co-moments of all pairs, and these
    are merged, so what is shuffled doesn't depend on the width of a row's
    pairs.  NaN is treated as missing, like NULL.  r is NULL with fewer than
    two complete rows or a constant column.
    """
    numbers = df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(columns)])
    names = ["n", "low_a", "high_a", "low_b", "high_b", "mean_a", "mean_b", "saa", "sbb", "sab"]
    parts = stored(numbers.mapInArrow(_co_moments(len(columns)), "i int, j int, " + ", ".join(f"{n} double" for n in names))
                   .where("n > 0"), "co-moments")
    centres = parts.groupBy("i", "j").agg(*[(F.sum(F.col("n") * F.col(m)) / F.sum("n")).alias(f"all_{m}") for m in ("mean_a", "mean_b")])
    # One row for each pair of columns.
    apart = parts.join(F.broadcast(centres), ["i", "j"])
    a, b = F.col("mean_a") - F.col("all_mean_a"), F.col("mean_b") - F.col("all_mean_b")
    mom = apart.groupBy("i", "j").agg(
        F.sum("n").alias("n"), F.sum(F.col("sab") + F.col("n") * a * b).alias("sxy"),
        F.when(F.min("low_a") < F.max("high_a"), F.sum(F.col("saa") + F.col("n") * a * a)).alias("sxx"),
        F.when(F.min("low_b") < F.max("high_b"), F.sum(F.col("sbb") + F.col("n") * b * b)).alias("syy"))
    valid = (F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0)
    r = F.when(valid & (F.col("i") == F.col("j")), F.lit(1.0)).when(
        valid, F.least(F.lit(1.0), F.greatest(F.lit(-1.0),
                                              F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")))))
    mom = mom.select("i", "j", r.alias("r"))
    both = mom.unionByName(mom.where(F.col("i") != F.col("j"))
                           .select(F.col("j").alias("i"), F.col("i").alias("j"), "r"))
    spark = df.sparkSession
    grid = spark.createDataFrame([(i, j, a, b) for i, a in enumerate(columns) for j, b in enumerate(columns)],
                                 "i int, j int, col_a string, col_b string")
    return grid.join(both, ["i", "j"], "left").orderBy("i", "j").select("col_a", "col_b", "r")


def equal_width_histogram(long_df: DataFrame, bins: int,
                          by: Sequence[str] = ("column_name",),
                          lo: str | None = None, hi: str | None = None) -> DataFrame:
    """Equal-width bin counts per group of a long (by..., value) table.

    Edges run from ``lo`` to ``hi`` (columns on ``long_df``) or from the
    group's minimum to maximum.  A value's bin is floor(bins * (x - lo) /
    (hi - lo)) capped at bins - 1; everything is in bin 0 when lo = hi.
    Every bin of every group with values appears, empty ones with count 0.
    """
    by = list(by)
    vals = long_df.where(F.col("value").isNotNull())
    if lo is None:
        edges = vals.groupBy(*by).agg(F.min("value").alias("_lo"),
                                      F.max("value").alias("_hi"))
        vals = vals.join(F.broadcast(edges), by)
    else:
        vals = vals.withColumnRenamed(lo, "_lo").withColumnRenamed(hi, "_hi")
        edges = vals.select(*by, "_lo", "_hi").distinct()
    span = F.col("_hi") - F.col("_lo")
    b = F.when(span > 0, F.least(
        F.floor(F.lit(float(bins)) * (F.col("value") - F.col("_lo")) / span),
        F.lit(bins - 1))).otherwise(F.lit(0)).cast("int")
    counts = vals.groupBy(*by, b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = edges.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    w = span / F.lit(float(bins))
    grid = grid.select(*by, "bin",
                       (F.col("_lo") + F.col("bin") * w).alias("lo"),
                       (F.col("_lo") + (F.col("bin") + 1) * w).alias("hi"))
    out = grid.join(counts, [*by, "bin"], "left")
    return out.select(*by, "bin", "lo", "hi",
                      F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))


def histogram(df: DataFrame, columns: Sequence[str], bins: int = 30) -> DataFrame:
    """Equal-width histograms of each column between its min and max."""
    return (equal_width_histogram(to_long(df, columns), bins)
            .orderBy("column_name", "bin"))


def clipped_histogram(df: DataFrame, columns: Sequence[str], bins: int = 60,
                      lo_q: float = 0.01, hi_q: float = 0.99) -> DataFrame:
    """Histograms after clipping each column at its lo_q and hi_q quantiles;
    bins run from the lower to the upper clip."""
    long_df = to_long(df, columns)
    q = quantiles_long(long_df, [lo_q, hi_q])
    bounds = q.groupBy("column_name").agg(
        F.max(F.when(F.col("p") == lo_q, F.col("value"))).alias("_a"),
        F.max(F.when(F.col("p") == hi_q, F.col("value"))).alias("_b"))
    clipped = (long_df.join(F.broadcast(bounds), "column_name")
               .withColumn("value", clip_between("value", "_a", "_b")))
    return (equal_width_histogram(clipped, bins, lo="_a", hi="_b")
            .orderBy("column_name", "bin"))


def density_curve(df: DataFrame, column: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on an evenly spaced grid (Scott bandwidth).

    h = s * n^(-1/5) with s the sample standard deviation; the grid spans
    min - 3h to max + 3h.  Each value meets the small broadcast grid and the
    kernel sums are partial aggregates, so no task holds all values.
    """
    vals = df.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    st = vals.agg(F.count(F.lit(1)).alias("_n"), F.stddev_samp("v").alias("_s"),
                  F.min("v").alias("_min"), F.max("v").alias("_max"))
    st = st.where((F.col("_n") >= 2) & (F.col("_s") > 0)).withColumn(
        "_h", F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
    st = st.withColumn("_g0", F.col("_min") - 3 * F.col("_h")).withColumn(
        "_g1", F.col("_max") + 3 * F.col("_h"))
    grid = st.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    step = (F.col("_g1") - F.col("_g0")) / F.lit(float(points - 1))
    grid = grid.withColumn("x", F.when(F.col("point") == points - 1, F.col("_g1"))
                           .otherwise(F.col("_g0") + F.col("point") * step))
    # The grid has `points` rows whatever the data size.
    pairs = vals.crossJoin(F.broadcast(grid.select("point", "x", "_h", "_n")))
    z = (F.col("x") - F.col("v")) / F.col("_h")
    dens = pairs.groupBy("point", "x", "_h", "_n").agg(
        F.sum(F.exp(F.lit(-0.5) * z * z)).alias("_k"))
    norm = F.col("_n") * F.col("_h") * F.lit(math.sqrt(2 * math.pi))
    return dens.select(F.col("point").cast("int").alias("point"), "x",
                       (F.col("_k") / norm).alias("density")).orderBy("point")


def box_stats(df: DataFrame, columns: Sequence[str], by: str) -> DataFrame:
    """Box-plot statistics per group and column: quartiles, whiskers at the
    last values within 1.5 IQR, outlier count, mean and sample std."""
    long_df = to_long(df, columns, [by]).where(F.col("value").isNotNull())
    keys = [by, "column_name"]
    q = quantiles_long(long_df, [0.25, 0.5, 0.75], keys)
    qw = q.groupBy(*keys).agg(
        *[F.max(F.when(F.col("p") == p, F.col("value"))).alias(n)
          for p, n in ((0.25, "q1"), (0.5, "median"), (0.75, "q3"))])
    qw = qw.withColumn("iqr", F.col("q3") - F.col("q1"))
    fenced = long_df.join(qw, keys, "inner")
    lo_f = F.col("q1") - 1.5 * F.col("iqr")
    hi_f = F.col("q3") + 1.5 * F.col("iqr")
    out = fenced.groupBy(*keys, "q1", "median", "q3", "iqr").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(F.col("value") >= lo_f, F.col("value"))).alias("lower_whisker"),
        F.max(F.when(F.col("value") <= hi_f, F.col("value"))).alias("upper_whisker"),
        F.count_if((F.col("value") < lo_f) | (F.col("value") > hi_f)).alias("outliers"),
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"))
    return out.select(by, "column_name", F.col("n").cast("long").alias("n"),
                      "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker",
                      F.col("outliers").cast("long").alias("outliers"), "mean", "std") \
        .orderBy(by, "column_name")


def group_medians(df: DataFrame, by: str, columns: dict[str, str]) -> DataFrame:
    """Row count and exact median of each column per group."""
    counts = df.groupBy(by).agg(F.count(F.lit(1)).alias("rows"))
    q = exact_quantiles(df, list(dict.fromkeys(columns.values())), [0.5], by=[by])
    med = q.groupBy(by).agg(*[
        F.max(F.when(F.col("column_name") == src, F.col("value"))).alias(name)
        for name, src in columns.items()])
    return counts.join(med, by, "left")
