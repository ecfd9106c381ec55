"""Archived k-means segmentation jobs: sweep, segments and centre profiles."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarlens.functions.ranking import exact_quantiles
from cellarlens.ml import bundle as B
from cellarlens.ml import kmeans as K
from cellarlens.ml.features import CLUSTER8, with_unit_costs
from cellarlens.operators import labels as L
from cellarlens.plans import common

KS = list(range(2, 9))
SEEDS = list(range(10))
SAMPLE = 3000
SEED = 42
Z = [f"z_{c}" for c in CLUSTER8]


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    def build() -> DataFrame:
        rows = with_unit_costs(common.modelling(spark, data_dir))
        scaled, _ = L.standardize(rows, CLUSTER8)
        return scaled
    return common.keyed(spark, data_dir, "cluster_features", build)


def _sweep(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    feats = _features(spark, data_dir)

    def write(folder: str) -> None:
        data = K.in_few_parts(K.assemble(feats.select(Z), Z))
        found = K.best_of(data, Z, KS, SEEDS)
        rows = [(k, inertia, K.silhouette(K.assign(centres, data, Z, "_c"), Z, "_c", SAMPLE, SEED))
                for k, (centres, inertia) in found.items()]
        best = max(s for _, _, s in rows)
        chosen = min(k for k, _, s in rows if s == best)
        table = spark.createDataFrame(
            [(k, i, s, k == chosen) for k, i, s in rows],
            "k int, inertia double, silhouette double, chosen boolean")
        B.save_table(table, folder, "sweep")
        B.save_table(spark.createDataFrame([(k, centre.tolist()) for k, (centres, _) in found.items() for centre in centres],
                                           "k int, centre array<double>"), folder, "centres")

    folder = B.published(spark, "kmeans", B.fingerprint(feats), [CLUSTER8, KS, SEEDS, SAMPLE, SEED], write)
    return B.load_table(spark, folder, "sweep"), folder


def kmeans_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sweep(spark, data_dir)[0].orderBy("k")


def segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every modelling row with its segment, numbered by centre margin."""
    sweep, folder = _sweep(spark, data_dir)
    k = sweep.where("chosen").first()["k"]
    centres = np.array([row["centre"] for row in B.load_table(spark, folder, "centres").where(F.col("k") == k).collect()])
    # The features' scaling keeps their order, so this is the order of the centres' margins.
    ordered = K.by_coordinate(centres, CLUSTER8.index("ProfitMargin"))
    return K.assign(ordered, _features(spark, data_dir), Z).drop(*Z)


def kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    seg = common.materialize(segments(spark, data_dir))
    sizes = seg.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    med = exact_quantiles(seg, CLUSTER8, [0.5], by=["cluster"])
    wide = med.groupBy("cluster").agg(*[
        F.max(F.when(F.col("column_name") == c, F.col("value"))).alias(f"median_{c}")
        for c in CLUSTER8])
    return sizes.join(wide, "cluster", "left").select(
        F.col("cluster").cast("int"), F.col("size").cast("long"),
        *[f"median_{c}" for c in CLUSTER8]).orderBy("cluster")


SCALED = ["ProfitMargin", "StockTurnover", "TotalSalesDollars", "TotalPurchaseDollars",
          "SalestoPurchaseRatio", "PriceMarkup"]


def centroid_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    seg = segments(spark, data_dir)
    means = seg.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in CLUSTER8])
    stacked = means.select("cluster", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("mean")) for c in CLUSTER8]))
        .alias("_f")).select("cluster", "_f.*")
    span = stacked.groupBy("feature").agg(F.min("mean").alias("_lo"), F.max("mean").alias("_hi"))
    out = stacked.join(F.broadcast(span), "feature")
    scaled = F.when(~F.col("feature").isin(*SCALED), F.lit(None).cast("double")).when(
        F.col("_hi") > F.col("_lo"), (F.col("mean") - F.col("_lo")) / (F.col("_hi") - F.col("_lo"))
    ).otherwise(F.lit(0.0))
    return out.select(F.col("cluster").cast("int"), "feature", "mean",
                      scaled.alias("scaled")).orderBy("cluster", "feature")
