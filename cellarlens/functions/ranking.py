"""Exact global ranks, positions and quantiles without single-task windows.

A window with no PARTITION BY moves every row into one task, and Spark's
exact ``percentile`` aggregate keeps every distinct value of a group in one
buffer.  Both break once a table outgrows a single executor.  The helpers
here compute the same exact answers in a distributed way:

1. collapse the input to one row per distinct value with its count (map-side
   partial aggregation, so a value holding a third of all rows costs nothing
   extra);
2. range-partition those rows by value, so each range bucket holds a
   contiguous slice of the order, and number the bucket with
   ``spark_partition_id``;
3. take running counts inside each bucket with a window partitioned by the
   bucket, and add the bucket's offset, the running total of the (few)
   bucket sizes.

Every value then knows how many values lie below it, and percentile ranks
join the ranks back to the rows.  Exact quantiles need no order of all values:
they count the values in ever narrower ranges around the wanted ranks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellarlens.config import default_partitions
from cellarlens.sources.tables import stored

#: Splitters of a range when quantiles are narrowed down.
_SPLITS = 128


def _bucketed(df: DataFrame, order: Sequence[Column], by: Sequence[str],
              weight: str | None, partitions: int | None) -> DataFrame:
    """Add ``_before`` (weight of rows earlier in the order within the same
    group) using range buckets and bucket offsets."""
    spark = df.sparkSession
    n_parts = partitions or default_partitions(spark)
    by_cols = [F.col(b) for b in by]
    # Stored, so that the buckets' rows and sizes come from the same cut: a second range shuffle would
    # sample other boundaries.
    ranged = stored(df.repartitionByRange(n_parts, *by_cols, *order)
                    .withColumn("_bucket", F.spark_partition_id()), "ranged")
    w_val = F.col(weight) if weight else F.lit(1).cast("long")
    in_bucket = Window.partitionBy(*by_cols, F.col("_bucket")).orderBy(*order)
    ranged = ranged.withColumn(
        "_local_before",
        F.coalesce(F.sum(w_val).over(
            in_bucket.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).cast("long"))
    sizes = ranged.groupBy(*by_cols, "_bucket").agg(
        F.sum(w_val).cast("long").alias("_bucket_size"))
    # At most (groups x partitions) rows.
    per_group = Window.partitionBy(*by_cols).orderBy("_bucket")
    sizes = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_bucket_size").over(
            per_group.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).cast("long"))
    sizes = sizes.withColumn(
        "_n", F.sum("_bucket_size").over(Window.partitionBy(*by_cols))
        .cast("long")).drop("_bucket_size")
    if not by:
        # One row per range bucket: bounded by the partition count.
        sizes = F.broadcast(sizes)
    out = ranged.join(sizes, on=[*by, "_bucket"], how="inner")
    return (out.withColumn("_before", F.col("_offset") + F.col("_local_before"))
            .drop("_offset", "_local_before", "_bucket"))


def value_ranks(df: DataFrame, value: str, by: Sequence[str] = (),
                partitions: int | None = None) -> DataFrame:
    """One row per group and distinct non-null value.

    Columns: ``by...``, ``value``, ``_cnt`` (rows holding the value),
    ``_below`` (non-null values strictly smaller in the group) and ``_n``
    (non-null values in the group).  The value occupies the 0-based ranks
    ``_below .. _below + _cnt - 1``.
    """
    by = list(by)
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(*by, value).agg(F.count(F.lit(1)).alias("_cnt")))
    ranked = _bucketed(counts, [F.col(value).asc()], by, "_cnt", partitions)
    return ranked.withColumnRenamed("_before", "_below")


def ordered_positions(df: DataFrame, order: Sequence[Column],
                      by: Sequence[str] = (), name: str = "position",
                      partitions: int | None = None) -> DataFrame:
    """Add a 1-based position in the given order (per group of ``by``).

    Equivalent to ``row_number() OVER (PARTITION BY by ORDER BY order)`` but
    without gathering a group into one task.  Rows equal in every order key
    get distinct consecutive positions in an unspecified order.
    """
    out = _bucketed(df, list(order), list(by), None, partitions)
    return (out.withColumn(name, (F.col("_before") + F.lit(1)).cast("long"))
            .drop("_before", "_n"))


def to_long(df: DataFrame, columns: Sequence[str], by: Sequence[str] = (),
            name: str = "column_name", value: str = "value") -> DataFrame:
    """Stack numeric columns into (by..., column_name, value double) rows.

    NaN is treated as missing, like NULL.
    """
    def num(c):
        x = F.col(c).cast("double")
        return F.when(~F.isnan(x), x)
    pairs = [F.struct(F.lit(c).alias(name), num(c).alias(value)) for c in columns]
    return (df.select(*by, F.explode(F.array(*pairs)).alias("_kv"))
            .select(*by, f"_kv.{name}", f"_kv.{value}"))


def _same(left: str, right: str, by: Sequence[str]) -> Column:
    """Equal groups, null being a group of its own."""
    return reduce(Column.__and__, [F.col(f"{left}.{b}").eqNullSafe(F.col(f"{right}.{b}")) for b in by], F.lit(True))


def _counted(values: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per cell: rows, the values before it in its group, its range and evenly spaced splitters."""
    splitters = F.percentile_approx("_x", [i / _SPLITS for i in range(_SPLITS + 1)], 8 * _SPLITS)
    cells = values.groupBy(*by, "_cell").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_x").alias("_from"), F.max("_x").alias("_to"), splitters.alias("_grid"))
    # A group has a few cells for each wanted rank.
    ordered = Window.partitionBy(*by).orderBy("_cell")
    return cells.withColumn("_before", F.sum("_rows").over(ordered) - F.col("_rows"))


def quantiles_long(long_df: DataFrame, probs: Sequence[float],
                   by: Sequence[str] = ("column_name",),
                   value: str = "value", gathered: int = 4096) -> DataFrame:
    """Exact linear quantiles of ``value`` per group.

    The p-quantile of sorted non-null values v0..v(n-1) lies at position
    p * (n - 1); between two order statistics it is interpolated linearly.
    Returns one row per group that has a non-null value and per p:
    ``by...``, ``p``, ``value``.

    Each round reads the values once and counts them between splitters around
    the wanted ranks, which narrows a range by about ``_SPLITS / 3``.  A range
    is sorted once it holds ``gathered`` values at most, or has shrunk to one
    value, however frequent.  Only counts and such ranges are shuffled.
    """
    by = list(by)
    values = long_df.where(F.col(value).isNotNull()).select(*by, F.col(value).cast("double").alias("_x"))
    cells = _counted(values.withColumn("_cell", F.lit(0)), by)
    at = F.col("_p") * (F.col("_rows") - 1)
    ranks = F.array(F.floor(at), F.least(F.floor(at) + 1, F.col("_rows") - 1))
    wanted = (cells.withColumn("_p", F.explode(F.array(*[F.lit(float(p)) for p in probs])))
              .withColumn("_part", at - F.floor(at)).select("*", F.posexplode(ranks).alias("_side", "_rank")))
    narrow = (F.col("_rows") <= gathered) | (F.col("_from") == F.col("_to"))
    found = []
    while True:
        wanted = stored(wanted, "quantile-ranges")
        found.append(wanted.where(narrow).drop("_grid", "_cell"))
        wide = wanted.where(~narrow)
        if wide.isEmpty():
            break
        near = F.floor((F.col("_rank") - F.col("_before")) / F.col("_rows") * _SPLITS).cast("int")
        around = F.array(F.get("_grid", F.greatest(near - 1, F.lit(0))), F.get("_grid", F.least(near + 2, F.lit(_SPLITS))))
        cuts = wide.groupBy(*by).agg(F.array_distinct(F.flatten(F.collect_list(around))).alias("_cuts"))
        # Even cells lie between two cuts, odd ones hold the values equal to a cut.
        cell = (F.size(F.filter("_cuts", lambda c: c < F.col("_x"))) + F.size(F.filter("_cuts", lambda c: c <= F.col("_x"))))
        cells = _counted(values.alias("v").join(cuts.alias("c"), _same("v", "c", by)).select("v.*", cell.alias("_cell")), by)
        inside = (F.col("c._before") <= F.col("w._rank")) & (F.col("w._rank") < F.col("c._before") + F.col("c._rows"))
        wanted = (wide.select(*by, "_p", "_part", "_side", "_rank").alias("w").join(cells.alias("c"), _same("w", "c", by) & inside)
                  .select("w.*", *[f"c.{c}" for c in cells.columns if c not in by]))
    found = reduce(DataFrame.unionByName, found)
    ranges = found.where("_from < _to").select(*by, "_from", "_to").distinct()
    sorted_values = (values.alias("v").join(ranges.alias("r"), _same("v", "r", by) & F.col("_x").between(F.col("_from"), F.col("_to")))
                     .groupBy(*[F.col(f"r.{b}").alias(b) for b in by], "_from", "_to").agg(F.sort_array(F.collect_list("_x")).alias("_sorted")))
    same_range = (F.col("f._from") == F.col("s._from")) & (F.col("f._to") == F.col("s._to"))
    reached = F.coalesce(F.get("_sorted", (F.col("_rank") - F.col("_before")).cast("int")), F.col("f._from"))
    return (found.alias("f").join(sorted_values.alias("s"), _same("f", "s", by) & same_range, "left")
            .select("f.*", reached.alias("_value")).groupBy(*by, F.col("_p").alias("p"))
            .agg(F.max(F.when(F.col("_side") == 0, F.col("_value"))).alias("_lo"),
                 F.max(F.when(F.col("_side") == 1, F.col("_value"))).alias("_hi"), F.max("_part").alias("_part"))
            .select(*by, "p", (F.col("_lo") + (F.col("_hi") - F.col("_lo")) * F.col("_part")).alias(value)))


def exact_quantiles(df: DataFrame, columns: Sequence[str],
                    probs: Sequence[float], by: Sequence[str] = (),
                    gathered: int = 4096) -> DataFrame:
    """Exact linear quantiles of several columns: (by..., column_name, p, value)."""
    return quantiles_long(to_long(df, columns, by), probs, [*by, "column_name"], gathered=gathered)


def quantile_row(df: DataFrame, wanted: dict[str, tuple[str, float]]) -> DataFrame:
    """One row holding named exact quantiles, e.g. ``{"cap": ("x", 0.99)}``.

    Columns with no non-null value give NULL.  The row is meant to be
    attached to every row with ``crossJoin(broadcast(...))``.
    """
    columns = sorted({c for c, _ in wanted.values()})
    probs = sorted({p for _, p in wanted.values()})
    q = exact_quantiles(df, columns, probs)
    aggs = [F.max(F.when((F.col("column_name") == c) & (F.col("p") == F.lit(p)),
                         F.col("value"))).alias(alias)
            for alias, (c, p) in wanted.items()]
    return q.agg(*aggs)


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Make the columns of a one-row DataFrame available on every row."""
    return df.crossJoin(F.broadcast(one_row))


def percentile_ranks(df: DataFrame, columns: dict[str, str],
                     partitions: int | None = None) -> DataFrame:
    """Add average-rank percentiles ``{new_name: source_column}``.

    pct-rank(x) = (mean of the 1-based ranks x's ties occupy among the
    column's non-null values) / (number of non-null values), in (0, 1].
    Also adds ``_avg_rank_<name>`` and ``_n_<name>`` with the exact rank
    (a multiple of 0.5) and the count, so callers can compare exactly.
    NULL values get NULL.
    """
    sources = list(dict.fromkeys(columns.values()))
    long_df = to_long(df, sources)
    ranks = value_ranks(long_df, "value", ["column_name"], partitions)
    ranks = ranks.withColumn(
        "_avg_rank",
        F.col("_below").cast("double")
        + (F.col("_cnt").cast("double") + F.lit(1.0)) / F.lit(2.0))
    out = df
    for new, src in columns.items():
        r = ranks.where(F.col("column_name") == src).select(
            F.col("value").alias(f"_rv_{new}"),
            F.col("_avg_rank").alias(f"_avg_rank_{new}"),
            F.col("_n").alias(f"_n_{new}"))
        out = out.join(r, F.col(src).cast("double") == F.col(f"_rv_{new}"),
                       "left").drop(f"_rv_{new}")
        out = out.withColumn(new, F.col(f"_avg_rank_{new}")
                             / F.col(f"_n_{new}").cast("double"))
    return out
