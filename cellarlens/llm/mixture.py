"""Mixing sources to target weights by Pareto order sampling.

A source that should give ``r`` times its words gives every document ``floor(r)`` whole copies for
certain; the rest is a random sample that prefers long documents.  Pareto sampling ranks documents by their
random odds divided by their inclusion odds and takes the lowest ranks until the sample has its fixed size,
here a number of words.  A factor common to all inclusion odds of a source doesn't change the order, so they
are only needed relative to each other.  Only DataFrame operations run on the executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellarlens.functions.ranking import ordered_positions
from cellarlens.sources.tables import stored

#: A word is a run of anything but space and \t \n \v \f \r.
WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
#: Ranks are first summed in this many slices for each source; only one slice is then looked at by row.
_SLICES = 4096
#: One source may hold most rows, so the rows of each meet its targets in this many parts.
_PARTS = 64


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Words that the mix takes from each source.

    ``sizes`` has one row per ``source`` with its ``source_size``.  Sources in code-point order, null last,
    weigh ``weights``, repeating.  Together they get ``share`` times all words; no source gets more than
    ``most`` times its own, and what it can't take goes to the others by weight.
    """
    placed = ordered_positions(sizes, [F.col("source").asc_nulls_last()], name="_place")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("_place") - 1, len(weights)) + 1).cast("int"))
    placed = stored(placed.select("source", "source_size", weight.alias("weight"),
                                  (F.col("source_size") * F.lit(float(most))).alias("ceiling")), "mix-sources")
    total = placed.agg(F.sum("source_size")).first()[0] or 0
    # Words for each unit of weight; it rises until no further source reaches its ceiling.
    level = 0.0
    while True:
        full = F.col("ceiling") <= F.col("weight") * level
        taken, free = placed.agg(F.sum(F.when(full, F.col("ceiling"))), F.sum(F.when(~full, F.col("weight")))).first()
        higher = (share * total - (taken or 0.0)) / free if free else level
        if higher <= level * (1 + 1e-12):
            break
        level = higher
    return placed.select("source", "source_size",
                         F.least("ceiling", F.col("weight") * F.lit(level)).alias("target"))


def pareto_rank(chance: Column, odds: Column) -> Column:
    """Random odds divided by inclusion odds: of all documents, the lowest ranks form the sample.

    A quotient q is given as q / (1 + q), which keeps the order and lies between 0 and 1.
    """
    return chance / (chance + odds * (1 - chance))


def length_odds(size: Column) -> Column:
    """Inclusion odds that grow by one whenever the number of words doubles."""
    return F.log2(size + 2)


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0,
                seed: int = 17, odds: Callable[[Column], Column] = length_odds) -> DataFrame:
    """Choose how often each document enters the mix.

    Adds to every row of ``documents`` (``doc_id``, ``text``, ``source``): ``size`` (words of the text, 0 for
    null), ``source_size``, ``target`` (words wanted of the source) and ``copies`` (whole copies to take, at
    most ``most`` rounded up).  A source's taken words differ from its target by less than half of one
    document.  ``odds`` gives a document's inclusion odds, above 0, by its size; only their ratios within a source
    count.  Chance comes from a hash of the id, the text and ``seed``, so reruns agree; rows equal in
    both are taken together or not at all, one after the other in no fixed order.  Columns of the added
    names are replaced.
    """
    documents = documents.drop("size", "source_size", "target", "copies")
    sized = documents.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))
    code = F.xxhash64("doc_id", "text", F.lit(seed))
    # 52 bits of the hash as a number strictly between 0 and 1.
    chance = (F.shiftrightunsigned(code, 12).cast("double") + 0.5) / float(1 << 52)
    rank = pareto_rank(chance, odds(F.col("size")))
    light = stored(sized.select("doc_id", "source", "size", code.alias("_code"), rank.alias("_rank")), "mix-sizes")
    targets = stored(source_targets(light.groupBy("source").agg(F.sum("size").alias("source_size")),
                                    weights, share, most), "mix-targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = (targets.withColumn("_whole", F.floor(rate + 1e-12))
               .withColumn("_rest", F.greatest(F.col("target") - F.col("_whole") * F.col("source_size"), F.lit(0.0))))
    same_source = F.col("d.source").eqNullSafe(F.col("t.source"))
    same_part = same_source & (F.pmod("d._code", F.lit(_PARTS)) == F.col("t._split"))
    split = F.explode(F.sequence(F.lit(0), F.lit(_PARTS - 1))).alias("_split")
    slice_of = F.floor(F.col("_rank") * _SLICES).cast("int")

    # The slice in which a source's sample ends, and the words it still lacks there.
    slices = light.groupBy("source", slice_of.alias("_slice")).agg(F.sum("size").alias("_words"))
    so_far = Window.partitionBy("source").orderBy("_slice")
    slices = slices.withColumn("_before", F.sum("_words").over(so_far) - F.col("_words"))
    last = (slices.alias("d").join(targets.alias("t"), same_source)
            .where("_before < _rest and _rest <= _before + _words")
            .groupBy("t.source").agg(F.min(F.struct("_slice", "_before")).alias("_end")))
    ends = (targets.alias("d").join(last.alias("t"), same_source, "left")
            .select("d.*", F.col("_end._slice").alias("_last"), F.col("_end._before").alias("_before")))

    # In that slice alone, documents are taken in the order of their Pareto ranks.
    inside = (light.alias("d").join(ends.select("*", split).alias("t"), same_part).where(slice_of == F.col("_last"))
              .select("d.*", "_before", "_rest"))
    by_rank = Window.partitionBy("source").orderBy("_rank", "_code", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    cut = (inside.withColumn("_reached", F.col("_before") + F.sum("size").over(by_rank) - F.col("size") / 2)
           .where("_reached <= _rest").groupBy("source").agg(F.max(F.struct("_rank", "_code", "doc_id")).alias("_cut")))
    ends = (ends.alias("d").join(cut.alias("t"), same_source, "left")
            .select("d.source", "source_size", "target", "_whole", "_last", "_cut"))

    extra = (F.when(F.col("_last").isNull(), False)
             .when(F.col("_slice") != F.col("_last"), F.col("_slice") < F.col("_last"))
             .otherwise(F.coalesce(F.struct("_rank", "_code", "doc_id") <= F.col("_cut"), F.lit(False))))
    return (sized.withColumn("_code", code).withColumn("_rank", rank).withColumn("_slice", slice_of).alias("d")
            .join(ends.select("*", split).alias("t"), same_part, "left")
            .withColumn("copies", (F.col("_whole") + extra.cast("int")).cast("int"))
            .select("d.*", "source_size", "target", "copies").drop("_code", "_rank", "_slice"))
