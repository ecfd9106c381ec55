"""Model jobs: splits, margin and tier models, evaluation and batch scoring.

Training jobs store a bundle under the shared folder keyed by the training
rows' fingerprint, the features and the model's parameters; evaluation and
scoring jobs load that bundle and train only when it is missing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarlens.functions.columns import bin_le, floor_at, price_markup, safe_div
from cellarlens.functions.ranking import attach_row
from cellarlens.ml import bundle as B
from cellarlens.ml import metrics as M
from cellarlens.ml import split as SP
from cellarlens.ml import trees as TR
from cellarlens.ml.boost import BoostedTrees
from cellarlens.ml.features import CORE9, IDENTITY, WIDE14, WIDE15, PROFIT13, with_unit_costs
from cellarlens.operators import labels as L
from cellarlens.plans import common

SEED = 42
BOOST_PRESET = {"maxIter": 100, "maxDepth": 4, "stepSize": 0.1}
PROFIT_PRESET = {"maxIter": 400, "maxDepth": 6, "stepSize": 0.04, "subsamplingRate": 0.8,
                 "featureSubsetStrategy": "0.8"}
MARGIN_FOREST_PRESET = {"numTrees": 200, "maxDepth": 30, "featureSubsetStrategy": "all"}
TIER_FOREST_PRESET = {"numTrees": 200, "maxDepth": 30, "featureSubsetStrategy": "sqrt"}
#: The tier forest is grown on about this many rows at most.  Its trees have no depth limit that
#: matters, so this bounds the size of the forest, which every executor holds to explain it.
FOREST_ROWS = 10_000


def labelled_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tiered modelling rows with split_plain and split_strat, materialised."""
    def build() -> DataFrame:
        tiers = common.tiers(spark, data_dir)
        out = common.materialize(SP.split_plain(tiers, IDENTITY, SEED))
        return SP.split_stratified(out, IDENTITY, "PerformanceCategory", SEED)
    return common.keyed(spark, data_dir, "labelled_split", build)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_split(spark, data_dir).select(
        "VendorNumber", "Brand", "PerformanceCategory", "split_plain", "split_strat")


# ----------------------------------------------------------------- margin model

@dataclass
class MarginBundle:
    folder: str
    model: BoostedTrees
    features: list[str]
    thresholds: DataFrame   # turnover_cap, e1, e2, e3
    test_set: DataFrame


def margin_bundle(spark: SparkSession, data_dir: str) -> MarginBundle:
    rows = labelled_split(spark, data_dir)
    _, thr = common.modelling_parts(spark, data_dir)

    def write(folder: str) -> None:
        train = rows.where(F.col("split_plain") == "train")
        model = TR.fit_regressor(train, CORE9, "ProfitMargin", "gbt", SEED, **BOOST_PRESET)
        B.save_model(model, folder, "model")
        B.save_list(spark, CORE9, folder, "feature_order")
        B.save_table(thr, folder, "quartile_edges")
        B.save_table(rows.where(F.col("split_plain") == "test"), folder, "test_set")

    folder = B.published(spark, "margin", B.fingerprint(rows), [CORE9, SEED, BOOST_PRESET], write)
    return MarginBundle(folder, B.load_model(folder, "model"),
                        B.load_list(spark, folder, "feature_order"),
                        B.load_table(spark, folder, "quartile_edges"),
                        B.load_table(spark, folder, "test_set"))


def _regression_report(rows: DataFrame, scored: DataFrame, target: str,
                       name: str) -> DataFrame:
    train_mean = rows.where(F.col("split_plain") == "train").agg(
        F.count(F.lit(1)).alias("n_train"), F.avg(target).alias("_mean"))
    m = M.regression_metrics(scored)
    base = attach_row(scored, train_mean).agg(
        F.avg(F.abs(F.col("actual") - F.col("_mean"))).alias("baseline_mae"))
    return (m.crossJoin(train_mean).crossJoin(base)
            .select(F.lit(name).alias("model"), F.col("n_train").cast("long"),
                    F.col("n").cast("long").alias("n_test"), "mae", "rmse", "r2",
                    "baseline_mae"))


def margin_test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    b = margin_bundle(spark, data_dir)
    scored = TR.predict(b.model, b.test_set, b.features, "predicted")
    return scored.withColumn("actual", F.col("ProfitMargin"))


def margin_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = labelled_split(spark, data_dir)
    return _regression_report(rows, margin_test_predictions(spark, data_dir),
                              "ProfitMargin", "boosted_margin")


def margin_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    s = margin_test_predictions(spark, data_dir)
    return s.select("VendorNumber", "Brand", "Description", "actual", "predicted",
                    (F.col("actual") - F.col("predicted")).alias("residual"))


def candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate records: the modelling rows' identity and raw inputs."""
    return common.modelling(spark, data_dir).select(
        "VendorNumber", "Brand", "Description", "PurchasePrice", "ActualPrice", "Volume",
        "TotalPurchaseQuantity", "TotalSalesQuantity", "TotalPurchaseDollars",
        "TotalSalesDollars")


def derive_candidate_features(cands: DataFrame, edges: DataFrame) -> DataFrame:
    """PriceMarkup and OrderSize of candidates against stored quartile edges."""
    out = attach_row(cands, edges.select("e1", "e2", "e3"))
    out = out.withColumn("PriceMarkup", price_markup()).withColumn(
        "OrderSize", bin_le(["e1", "e2", "e3"], "TotalPurchaseQuantity"))
    return out.drop("e1", "e2", "e3")


def margin_band(c: str) -> F.Column:
    return (F.when(F.col(c) >= 35, "High").when(F.col(c) >= 15, "Medium")
            .when(F.col(c).isNotNull(), "Low"))


def margin_batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    b = margin_bundle(spark, data_dir)
    cands = derive_candidate_features(candidates(spark, data_dir), b.thresholds)
    scored = TR.predict(b.model, cands, b.features, "predicted_margin")
    return scored.select("VendorNumber", "Brand", "Description", "PriceMarkup",
                         "OrderSize", "predicted_margin",
                         margin_band("predicted_margin").alias("band"))


# ------------------------------------------------------------------- tier model

@dataclass
class TierBundle:
    folder: str
    model: BoostedTrees
    features: list[str]
    classes: list[str]
    test_set: DataFrame


def tier_bundle(spark: SparkSession, data_dir: str) -> TierBundle:
    rows = labelled_split(spark, data_dir)

    def write(folder: str) -> None:
        train = rows.where(F.col("split_strat") == "train")
        model = TR.fit_one_vs_rest(train, CORE9, "PerformanceCategory", TR.CLASSES,
                                   SEED, **BOOST_PRESET)
        B.save_model(model, folder, "model")
        B.save_list(spark, CORE9, folder, "feature_order")
        B.save_list(spark, TR.CLASSES, folder, "class_names")
        B.save_table(rows.where(F.col("split_strat") == "test"), folder, "test_set")

    folder = B.published(spark, "tier", B.fingerprint(rows), [CORE9, SEED, BOOST_PRESET], write)
    return TierBundle(folder, B.load_model(folder, "model"),
                      B.load_list(spark, folder, "feature_order"),
                      B.load_list(spark, folder, "class_names"),
                      B.load_table(spark, folder, "test_set"))


def tier_test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    b = tier_bundle(spark, data_dir)
    scored = TR.class_probabilities(b.model, b.test_set, b.features, b.classes)
    return scored.withColumn("actual", F.col("PerformanceCategory"))


def tier_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    rep = M.classification_report(tier_test_predictions(spark, data_dir))
    return rep.select(F.lit("boosted_tier").alias("model"), "*")


def tier_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.confusion_matrix(tier_test_predictions(spark, data_dir))


def tier_batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    b = tier_bundle(spark, data_dir)
    cands = common.modelling(spark, data_dir).select(
        "VendorNumber", "Brand", "Description", *CORE9)
    scored = TR.class_probabilities(b.model, cands, b.features, b.classes)
    return scored.select("VendorNumber", "Brand", "Description", "predicted",
                         *[f"prob_{c}" for c in b.classes], "confidence")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importances of the margin and tier models, ranked per model."""
    mb = margin_bundle(spark, data_dir)
    tb = tier_bundle(spark, data_dir)
    rows = []
    for name, model, feats in (("margin", mb.model, mb.features),
                               ("tier", tb.model, tb.features)):
        imp = model.importances()
        ranked = sorted(zip(feats, imp), key=lambda t: (-t[1], t[0]))
        rows += [(name, f, float(v), i + 1) for i, (f, v) in enumerate(ranked)]
    return spark.createDataFrame(rows, "model string, feature string, importance double, rank int")


# --------------------------------------------------------------- archived models

def _wide_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_unit_costs(labelled_split(spark, data_dir))


def bounded_rows(train: DataFrame, most: int = FOREST_ROWS) -> DataFrame:
    """All of ``train``, or about ``most`` of its rows chosen by a hash if there are more."""
    n = train.count()
    return train if n <= most else train.where(F.pmod(F.xxhash64(*train.columns), F.lit(n)) < most)


def forest_margin_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _wide_rows(spark, data_dir)
    train = rows.where(F.col("split_plain") == "train")
    folder = B.trained_model(
        spark, "forest_margin", rows, [WIDE14, SEED, MARGIN_FOREST_PRESET],
        lambda: TR.fit_regressor(train, WIDE14, "ProfitMargin", "forest", SEED, **MARGIN_FOREST_PRESET))
    model = B.load_model(folder, "model")
    test = rows.where(F.col("split_plain") == "test")
    return TR.predict(model, test, WIDE14, "predicted").withColumn(
        "actual", F.col("ProfitMargin"))


def forest_margin_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _wide_rows(spark, data_dir)
    return _regression_report(rows, forest_margin_predictions(spark, data_dir),
                              "ProfitMargin", "forest_margin")


def model_comparison_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["VendorNumber", "Brand", "actual", "predicted"]
    both = (margin_test_predictions(spark, data_dir).select(F.lit("boosted").alias("model"), *cols)
            .unionByName(forest_margin_predictions(spark, data_dir)
                         .select(F.lit("forest").alias("model"), *cols)))
    return M.regression_metrics(both, by=["model"]).select(
        "model", F.col("n").cast("long"), "mae", "rmse", "r2").orderBy("model")


def forest_tier_bundle(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    """(rows with min-max tiers and their split, folder of the forest trained on them)."""
    def build() -> DataFrame:
        tiers = with_unit_costs(L.performance_tiers_minmax(common.modelling(spark, data_dir)))
        return SP.split_stratified(tiers, IDENTITY, "PerformanceCategory", SEED)
    rows = common.keyed(spark, data_dir, "minmax_split", build)
    train = rows.where(F.col("split_strat") == "train")
    return rows, B.trained_model(
        spark, "forest_tier", rows, [WIDE15, SEED, TIER_FOREST_PRESET, FOREST_ROWS],
        lambda: TR.fit_forest_classifier(bounded_rows(train), WIDE15, "PerformanceCategory",
                                         TR.CLASSES, SEED, **TIER_FOREST_PRESET))


def forest_tier_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, folder = forest_tier_bundle(spark, data_dir)
    model = B.load_model(folder, "model")
    scored = TR.class_probabilities(model, rows.where(F.col("split_strat") == "test"),
                                    WIDE15, TR.CLASSES)
    rep = M.classification_report(scored.withColumn("actual", F.col("PerformanceCategory")))
    return rep.select(F.lit("forest_tier").alias("model"), "*")


def gross_profit_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees on log(1 + max(profit, 0)), scored back in dollars."""
    rows = _wide_rows(spark, data_dir).withColumn(
        "_clipped", floor_at(F.col("GrossProfit"), 0.0)).withColumn(
        "_log_target", F.log1p(F.col("_clipped")))
    train = rows.where(F.col("split_plain") == "train")
    folder = B.trained_model(
        spark, "gross_profit", rows, [PROFIT13, SEED, PROFIT_PRESET],
        lambda: TR.fit_regressor(train, PROFIT13, "_log_target", "gbt", SEED, **PROFIT_PRESET))
    model = B.load_model(folder, "model")
    test = TR.predict(model, rows.where(F.col("split_plain") == "test"), PROFIT13, "_log_pred")
    scored = test.withColumn("predicted", F.expm1("_log_pred")).withColumn(
        "actual", F.col("_clipped"))
    return _regression_report(rows.withColumn("_target_dollars", F.col("_clipped")), scored,
                              "_target_dollars", "boosted_gross_profit")
