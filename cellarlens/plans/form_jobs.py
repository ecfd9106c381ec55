"""What-if candidates as the dashboard forms build them, and bundle checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarlens.config import fresh_dir
from cellarlens.functions.columns import bin_le, floor_at, price_markup, safe_div
from cellarlens.functions.ranking import exact_quantiles
from cellarlens.ml import bundle as B
from cellarlens.ml import trees as TR
from cellarlens.plans import common, model_jobs, risk_jobs

MEDIAN_INPUTS = ["PurchasePrice", "ActualPrice", "Volume", "TotalPurchaseQuantity",
                 "TotalSalesQuantity", "TotalPurchaseDollars", "TotalSalesDollars",
                 "ProfitMargin", "StockTurnover", "GrossProfit"]
WHOLE_UNITS = ["Volume", "TotalPurchaseQuantity", "TotalSalesQuantity"]


def form_default_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """One stand-in record from the modelling medians, with derived features."""
    m = common.modelling(spark, data_dir)
    q = exact_quantiles(m, MEDIAN_INPUTS, [0.25, 0.5, 0.75])
    wide = q.agg(
        *[F.max(F.when((F.col("column_name") == c) & (F.col("p") == 0.5), F.col("value"))).alias(c)
          for c in MEDIAN_INPUTS],
        *[F.max(F.when((F.col("column_name") == "TotalPurchaseQuantity") & (F.col("p") == p),
                       F.col("value"))).alias(e)
          for p, e in ((0.25, "e1"), (0.5, "e2"), (0.75, "e3"))])
    for c in WHOLE_UNITS:
        wide = wide.withColumn(c, F.col(c).cast("long"))
    wide = (wide.withColumn("PriceMarkup", price_markup())
            .withColumn("OrderSize", bin_le(["e1", "e2", "e3"], "TotalPurchaseQuantity"))
            .withColumn("ratio", safe_div("TotalSalesDollars",
                                          floor_at(F.col("TotalPurchaseDollars"), 0.01))))
    return wide.select("PurchasePrice", "ActualPrice", "Volume", "TotalPurchaseQuantity",
                       "TotalSalesQuantity", "TotalPurchaseDollars", "TotalSalesDollars",
                       "ProfitMargin", "StockTurnover", "GrossProfit", "PriceMarkup",
                       "OrderSize", "ratio")


def form_default_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the default candidate with the stored margin, tier and risk models."""
    cand = common.materialize(form_default_candidate(spark, data_dir))
    mb = model_jobs.margin_bundle(spark, data_dir)
    margin = TR.predict(mb.model, cand, mb.features, "_pred").select(
        F.lit("margin").alias("model"), model_jobs.margin_band("_pred").alias("prediction"),
        F.col("_pred").alias("score"))
    tb = model_jobs.tier_bundle(spark, data_dir)
    tier = TR.class_probabilities(tb.model, cand, tb.features, tb.classes).select(
        F.lit("tier").alias("model"), F.col("predicted").alias("prediction"),
        F.col("confidence").alias("score"))
    rb = risk_jobs.risk_bundle(spark, data_dir)
    risk_in = cand.select("ProfitMargin", "StockTurnover", "GrossProfit",
                          "TotalSalesDollars", "TotalPurchaseDollars")
    risk = risk_jobs.score_risk(rb, risk_in).select(
        F.lit("risk").alias("model"), F.col("verdict").alias("prediction"),
        F.col("anomaly_score").alias("score"))
    return margin.unionByName(tier).unionByName(risk)


def model_bundle_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every bundle item to a fresh folder, reload it in a new session
    and compare it with the original: tables by content fingerprint, models
    by the fingerprint of their predictions on every modelling row."""
    mb = model_jobs.margin_bundle(spark, data_dir)
    tb = model_jobs.tier_bundle(spark, data_dir)
    rb = risk_jobs.risk_bundle(spark, data_dir)
    _, thr = common.modelling_parts(spark, data_dir)
    folder = fresh_dir(spark, "bundle_roundtrip")
    tables = {
        "class_names": spark.createDataFrame([(i, c) for i, c in enumerate(tb.classes)],
                                             "position int, value string"),
        "feature_order": spark.createDataFrame([(i, c) for i, c in enumerate(mb.features)],
                                               "position int, value string"),
        "quartile_edges": thr.select("e1", "e2", "e3"),
        "turnover_cap": thr.select("turnover_cap"),
        "scaler": rb.scaler,
        "forest": rb.forest,
        "risk_thresholds": rb.thresholds.crossJoin(rb.params),
        "test_sets": mb.test_set.select(F.lit("margin").alias("model"), *mb.test_set.columns)
        .unionByName(tb.test_set.select(F.lit("tier").alias("model"), *tb.test_set.columns)),
    }
    B.save_model(mb.model, folder, "margin_model")
    B.save_model(tb.model, folder, "tier_model")
    for name, df in tables.items():
        B.save_table(df, folder, name)

    rows = common.modelling(spark, data_dir)
    rows_path = f"{folder}/_scoring_rows"
    rows.write.mode("overwrite").parquet(rows_path)
    tier_cols = [f"prob_{c}" for c in tb.classes] + ["predicted"]

    def margin_preds(session, model):
        r = session.read.parquet(rows_path)
        return B.fingerprint(TR.predict(model, r, mb.features, "p").select("p"))

    def tier_preds(session, model):
        r = session.read.parquet(rows_path)
        return B.fingerprint(TR.class_probabilities(model, r, tb.features, tb.classes)
                             .select(*tier_cols))

    fresh = spark.newSession()
    results = [
        ("margin_model", margin_preds(spark, mb.model)
         == margin_preds(fresh, B.load_model(folder, "margin_model"))),
        ("tier_model", tier_preds(spark, tb.model)
         == tier_preds(fresh, B.load_model(folder, "tier_model"))),
    ]
    for name, df in tables.items():
        results.append((name, B.fingerprint(df)
                        == B.fingerprint(B.load_table(fresh, folder, name))))
    return spark.createDataFrame(results, "item string, reloaded_equal boolean")
