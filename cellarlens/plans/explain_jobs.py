"""Archived model explanations: per-record Shapley values and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellarlens.ml import bundle as B
from cellarlens.ml import shap as SH
from cellarlens.ml import trees as TR
from cellarlens.ml.features import WIDE15, feature_columns, with_unit_costs
from cellarlens.plans import common, model_jobs

SEED = 42
PRESET = {"maxIter": 300, "maxDepth": 6, "stepSize": 0.05, "subsamplingRate": 0.8}


def _explained_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = with_unit_costs(common.modelling(spark, data_dir))
    feats = feature_columns(rows, WIDE15)
    return feats.select("VendorNumber", "Brand",
                        *[F.col(f"_f_{c}").alias(c) for c in WIDE15])


def _margin_model_folder(spark: SparkSession, data_dir: str) -> str:
    rows = with_unit_costs(model_jobs.labelled_split(spark, data_dir))
    train = rows.where(F.col("split_plain") == "train")
    return B.trained_model(
        spark, "archived_margin", rows, [WIDE15, SEED, PRESET],
        lambda: TR.fit_regressor(train, WIDE15, "ProfitMargin", "gbt", SEED, **PRESET))


def shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    def build() -> DataFrame:
        rows = _explained_rows(spark, data_dir)
        m_folder = _margin_model_folder(spark, data_dir)
        margin_trees = B.load_model(m_folder, "model").trees[0]
        _, f_folder = model_jobs.forest_tier_bundle(spark, data_dir)
        forest_trees = B.load_model(f_folder, "model").local_trees()
        margin = SH.explain(rows, WIDE15, margin_trees, "boosted_margin", [""])
        tier = SH.explain(rows, WIDE15, forest_trees, "forest_tier", TR.CLASSES,
                          scale=float(len(forest_trees)))
        return margin.unionByName(tier)
    return common.keyed(spark, data_dir, "shap_values", build)


def shap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    sv = shap_values(spark, data_dir)
    mean_abs = sv.groupBy("model", "class", "feature").agg(
        F.avg(F.abs("contribution")).alias("mean_abs"))
    # At most (models x classes x features) rows per window partition.
    w = Window.partitionBy("model", "class").orderBy(F.col("mean_abs").desc(), "feature")
    return (mean_abs.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= 8)
            .select("model", "class", "rank", "feature", "mean_abs")
            .orderBy("model", "class", "rank"))


def shap_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    sv = shap_values(spark, data_dir)
    top = shap_summary(spark, data_dir).where(F.col("rank") == 1).select("model", "class", "feature")
    return sv.join(F.broadcast(top), ["model", "class", "feature"], "left_semi").select(
        "VendorNumber", "Brand", "model", "class", "feature", "value", "contribution")
