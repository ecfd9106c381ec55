"""Risk jobs: rule thresholds, the isolation forest, the dashboard table,
agreement and watch lists, and batch risk scoring."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarlens.functions.columns import floor_at, safe_div
from cellarlens.functions.ranking import attach_row, quantile_row, to_long
from cellarlens.ml import bundle as B
from cellarlens.ml import isolation as ISO
from cellarlens.ml.features import with_unit_costs
from cellarlens.operators import labels as L
from cellarlens.operators import profile as P
from cellarlens.plans import common

SEED = 42
N_TREES = 100
MAX_SAMPLES = 256
CONTAMINATION = 0.1
KEY = ["VendorNumber", "VendorName", "Brand", "Description", "PurchasePrice",
       "Volume", "ActualPrice"]
Z = [f"z_{c}" for c in L.RISK_FEATURES]
#: The earlier, wider preset: features, trees and expected share of anomalies.
WIDE_RISK_FEATURES = [*L.RISK_FEATURES, "TotalSalesDollars", "TotalPurchaseDollars", "FreightPerUnit", "TaxPerUnit", "PriceMarkup"]
WIDE_TREES = 200
WIDE_CONTAMINATION = 0.07


@dataclass
class RiskBundle:
    folder: str
    thresholds: DataFrame   # pm, st
    scaler: DataFrame       # mean_<c>, std_<c>
    forest: DataFrame       # node table
    params: DataFrame       # psi, score_threshold


def risk_bundle(spark: SparkSession, data_dir: str) -> RiskBundle:
    m = common.modelling(spark, data_dir)

    def write(folder: str) -> None:
        thr = L.rule_thresholds(m)
        scaled, scaler = L.standardize(m, L.RISK_FEATURES)
        scaled = common.materialize(scaled)
        nodes, psi = ISO.fit_forest(scaled, Z, KEY, N_TREES, MAX_SAMPLES, SEED)
        B.save_table(nodes, folder, "forest")
        nodes = B.load_table(spark, folder, "forest")
        scored = ISO.score(scaled, Z, nodes, psi)
        cut = quantile_row(scored, {"score_threshold": ("_iso_s", 1.0 - CONTAMINATION)})
        params = cut.select(F.lit(psi).alias("psi"), "score_threshold")
        B.save_table(thr, folder, "risk_thresholds")
        B.save_table(scaler, folder, "scaler")
        B.save_table(params, folder, "forest_params")

    folder = B.published(spark, "risk", B.fingerprint(m),
                         [L.RISK_FEATURES, N_TREES, MAX_SAMPLES, CONTAMINATION, SEED], write)
    return RiskBundle(folder, B.load_table(spark, folder, "risk_thresholds"),
                      B.load_table(spark, folder, "scaler"),
                      B.load_table(spark, folder, "forest"),
                      B.load_table(spark, folder, "forest_params"))


def anomaly_scores(b: RiskBundle, df: DataFrame, features=L.RISK_FEATURES) -> DataFrame:
    """Add AnomalyScore (s - stored threshold) and RiskFlag_IsoForest."""
    scaled, _ = L.standardize(df, features, params=b.scaler)
    psi = int(b.params.first()["psi"])
    scored = ISO.score(scaled, Z, b.forest, psi)
    scored = attach_row(scored, b.params.select("score_threshold"))
    scored = scored.withColumn("AnomalyScore", F.col("_iso_s") - F.col("score_threshold"))
    scored = scored.withColumn("RiskFlag_IsoForest",
                               F.when(F.col("AnomalyScore") > 0, 1).otherwise(0).cast("int"))
    return scored.drop("_iso_s", "score_threshold", *Z)


def dashboard_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tiers, rule flag, forest flag and anomaly score on every modelling row."""
    def build() -> DataFrame:
        b = risk_bundle(spark, data_dir)
        tiers = common.tiers(spark, data_dir)
        flagged = L.rule_risk_flags(tiers, b.thresholds)
        scored = anomaly_scores(b, flagged)
        last = ["RiskFlag_IsoForest", "AnomalyScore"]
        return scored.select(*[c for c in scored.columns if c not in last], *last)
    return common.keyed(spark, data_dir, "dashboard_dataset", build)


def risk_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    b = risk_bundle(spark, data_dir)
    d = dashboard_dataset(spark, data_dir)
    counts = d.agg(F.count(F.lit(1)).alias("rows"),
                   F.sum("RiskFlag_Rule").cast("long").alias("rule_flagged"),
                   F.sum("RiskFlag_IsoForest").cast("long").alias("forest_flagged"))
    out = counts.crossJoin(b.thresholds.select("pm", "st"))
    return out.select("rows", "rule_flagged", "pm", "st", "forest_flagged",
                      (F.col("forest_flagged") / F.col("rows")).alias("forest_rate"))


def risk_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    d = dashboard_dataset(spark, data_dir)
    r, f = F.col("RiskFlag_Rule") == 1, F.col("RiskFlag_IsoForest") == 1
    out = d.agg(F.count(F.lit(1)).alias("rows"), F.count_if(r).alias("rule"),
                F.count_if(f).alias("forest"), F.count_if(r & f).alias("both"),
                F.count_if(r & ~f).alias("rule_only"), F.count_if(~r & f).alias("forest_only"),
                F.min(F.when(f, F.col("AnomalyScore"))).alias("min_flagged_score"))
    rate = lambda c: F.try_divide(F.col(c).cast("double"), F.col("rows").cast("double"))
    return out.select("rows", "rule", "forest", "both", "rule_only", "forest_only",
                      rate("rule").alias("rule_rate"), rate("forest").alias("forest_rate"),
                      rate("both").alias("both_rate"), "min_flagged_score")


def risk_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    d = dashboard_dataset(spark, data_dir)
    seg = (F.when((F.col("RiskFlag_Rule") == 1) & (F.col("RiskFlag_IsoForest") == 1), "both")
           .when((F.col("RiskFlag_Rule") == 0) & (F.col("RiskFlag_IsoForest") == 1), "forest_only")
           .when((F.col("RiskFlag_Rule") == 1) & (F.col("RiskFlag_IsoForest") == 0), "rule_only"))
    out = d.withColumn("segment", seg).where(F.col("segment").isNotNull())
    order = F.when(F.col("segment") == "both", 0).when(F.col("segment") == "forest_only", 1).otherwise(2)
    return out.select("segment", "VendorName", "Description", "ProfitMargin", "StockTurnover",
                      "GrossProfit", "TotalSalesDollars", "AnomalyScore", "RiskFlag_Rule",
                      "RiskFlag_IsoForest").orderBy(order, F.col("AnomalyScore").desc())


def anomaly_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    d = dashboard_dataset(spark, data_dir)
    long_df = d.select(F.col("RiskFlag_IsoForest").alias("flag"),
                       F.col("AnomalyScore").alias("value"))
    hist = P.equal_width_histogram(long_df, 60, by=["flag"])
    thr = d.agg(F.min(F.when(F.col("RiskFlag_IsoForest") == 1, F.col("AnomalyScore")))
                .alias("threshold"))
    return attach_row(hist, thr).select(F.col("flag").cast("int"), "bin", "lo", "hi",
                                        "count", "threshold").orderBy("flag", "bin")


def risk_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modelling identity with uncapped turnover, as a form would enter it."""
    return common.modelling(spark, data_dir).select(
        "VendorNumber", "Brand", "Description", "ProfitMargin", "GrossProfit",
        "TotalSalesDollars", "TotalPurchaseDollars",
        safe_div("TotalSalesQuantity", "TotalPurchaseQuantity").alias("StockTurnover"))


def score_risk(b: RiskBundle, cands: DataFrame) -> DataFrame:
    """Rule flag, forest flag, anomaly score and verdict for candidate rows."""
    out = cands.withColumn("ratio", safe_div("TotalSalesDollars",
                                             floor_at(F.col("TotalPurchaseDollars"), 0.01)))
    out = attach_row(out, b.thresholds.select(F.col("pm").alias("_pm"), F.col("st").alias("_st")))
    out = out.withColumn("rule_flag", F.coalesce(
        (F.col("ProfitMargin") < F.col("_pm")) & (F.col("StockTurnover") < F.col("_st")),
        F.lit(False))).drop("_pm", "_st")
    renamed = out.withColumnRenamed("SalestoPurchaseRatio", "_spr") if "SalestoPurchaseRatio" in out.columns else out
    renamed = renamed.withColumn("SalestoPurchaseRatio", F.col("ratio"))
    scored = anomaly_scores(b, renamed)
    scored = scored.drop("SalestoPurchaseRatio")
    if "_spr" in scored.columns:
        scored = scored.withColumnRenamed("_spr", "SalestoPurchaseRatio")
    scored = scored.withColumn("forest_flag", F.col("RiskFlag_IsoForest") == 1) \
        .withColumnRenamed("AnomalyScore", "anomaly_score").drop("RiskFlag_IsoForest")
    n_flags = F.col("rule_flag").cast("int") + F.col("forest_flag").cast("int")
    verdict = F.when(n_flags == 2, "both").when(n_flags == 1, "one").otherwise("neither")
    return scored.withColumn("verdict", verdict)


def risk_batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    b = risk_bundle(spark, data_dir)
    scored = score_risk(b, risk_candidates(spark, data_dir))
    return scored.select("VendorNumber", "Brand", "Description", "ratio", "rule_flag",
                         "forest_flag", "anomaly_score", "verdict")


def anomaly_flags(rows: DataFrame, features: list[str], trees: int, share: float, flag: str) -> DataFrame:
    """Add ``flag``: 1 where an isolation forest on ``features`` scores above its 1 - ``share`` quantile, else 0."""
    scaled = common.materialize(L.standardize(rows, features)[0])
    columns = [f"z_{c}" for c in features]
    nodes, psi = ISO.fit_forest(scaled, columns, KEY, trees, MAX_SAMPLES, SEED)
    scored = common.materialize(ISO.score(scaled, columns, nodes, psi))
    cut = quantile_row(scored, {"_cut": ("_iso_s", 1.0 - share)})
    flagged = F.when(F.col("_iso_s") > F.col("_cut"), 1).otherwise(0).cast("int")
    return attach_row(scored, cut).withColumn(flag, flagged).drop("_iso_s", "_cut", *columns)


def compare_flags(flagged: DataFrame) -> DataFrame:
    """Rows, and those that the rule flags, for each pair of ``archived_flag`` and ``current_flag``, empty ones included."""
    pairs = flagged.sparkSession.createDataFrame([(a, b) for a in (0, 1) for b in (0, 1)], "archived_flag int, current_flag int")
    counts = flagged.groupBy("archived_flag", "current_flag").agg(
        F.count("*").alias("row_count"), F.sum("RiskFlag_Rule").alias("rule_flagged"))
    return (pairs.join(counts, pairs.columns, "left").na.fill(0, ["row_count", "rule_flagged"])
            .orderBy("archived_flag", "current_flag"))


def risk_preset_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which records change their anomaly flag between the earlier risk preset and the current one."""
    rows = L.rule_risk_flags(with_unit_costs(common.modelling(spark, data_dir)))
    current = anomaly_flags(rows, L.RISK_FEATURES, N_TREES, CONTAMINATION, "current_flag")
    return compare_flags(anomaly_flags(current, WIDE_RISK_FEATURES, WIDE_TREES, WIDE_CONTAMINATION, "archived_flag"))
