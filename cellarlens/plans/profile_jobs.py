"""Profiling jobs over the raw feeds and the summary populations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarlens.operators import labels as L
from cellarlens.operators import profile as P
from cellarlens.plans import common
from cellarlens.schemas import SUMMARY_NUMERIC

KEY_COLUMNS = [("purchases", "PONumber"), ("purchases", "Brand"),
               ("purchases", "VendorNumber"), ("purchase_prices", "Brand"),
               ("store_sales", "Brand"), ("store_sales", "VendorNo"),
               ("store_sales", "InventoryId"), ("vendor_invoice", "PONumber"),
               ("vendor_invoice", "VendorNumber")]
LINE_KEY_COLUMNS = [("store_sales", "InventoryId"), ("store_sales", "Brand"),
                    ("store_sales", "VendorNo"), ("purchases", "InventoryId"),
                    ("purchases", "Brand"), ("purchases", "PONumber")]
LINE_AMOUNT_COLUMNS = [("store_sales", "SalesQuantity"), ("store_sales", "SalesDollars"),
                       ("store_sales", "SalesPrice"), ("purchases", "Quantity"),
                       ("purchases", "Dollars")]
LINE_PROBS = [0.01, 0.25, 0.5, 0.75, 0.99]
DASHBOARD_COLUMNS = ["PurchasePrice", "ActualPrice", "Volume", "TotalSalesDollars",
                     "TotalPurchaseDollars", "GrossProfit", "ProfitMargin",
                     "StockTurnover", "SalestoPurchaseRatio", "TotalFreightCost"]
FORM_INPUTS = ["PurchasePrice", "ActualPrice", "Volume", "TotalPurchaseQuantity",
               "TotalSalesQuantity", "TotalPurchaseDollars", "TotalSalesDollars"]
KPI_COLUMNS = ["ProfitMargin", "StockTurnover", "GrossProfit", "SalestoPurchaseRatio"]


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.distinct_counts(common.raw(spark, data_dir).all(), KEY_COLUMNS)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.approx_distinct_counts(common.raw(spark, data_dir).all(), LINE_KEY_COLUMNS)


def approx_line_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.approx_quantiles(common.raw(spark, data_dir).all(), LINE_AMOUNT_COLUMNS,
                              LINE_PROBS)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.null_profile(common.raw(spark, data_dir).all())


def table_census(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.table_census(common.raw(spark, data_dir).all())


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.describe_numeric(common.summary(spark, data_dir), SUMMARY_NUMERIC)


def summary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.quantile_table(common.modelling(spark, data_dir), FORM_INPUTS,
                            [0.25, 0.5, 0.75, 0.99])


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.value_counts(common.profitable(spark, data_dir),
                          ["VendorName", "Description"])


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.correlation_matrix(common.profitable(spark, data_dir), SUMMARY_NUMERIC)


def dashboard_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.correlation_matrix(common.modelling(spark, data_dir), DASHBOARD_COLUMNS)


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.histogram(common.summary(spark, data_dir), SUMMARY_NUMERIC, 30)


def kpi_display_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.clipped_histogram(common.modelling(spark, data_dir), KPI_COLUMNS, 60)


def density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.density_curve(common.profitable(spark, data_dir), "ProfitMargin", 200)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    tiers = common.tiers(spark, data_dir)
    return P.box_stats(tiers, ["ProfitMargin", "StockTurnover"], "PerformanceCategory")


def tier_group_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    tiers = common.tiers(spark, data_dir)
    out = P.group_medians(tiers, "PerformanceCategory",
                          {"median_margin": "ProfitMargin",
                           "median_turnover": "StockTurnover"})
    order = F.when(F.col("PerformanceCategory") == "Low", 0).when(
        F.col("PerformanceCategory") == "Medium", 1).otherwise(2)
    return out.select("PerformanceCategory", F.col("rows").cast("long"),
                      "median_margin", "median_turnover").orderBy(order)


def portfolio_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    m = common.modelling(spark, data_dir)
    flagged = L.rule_risk_flags(m)
    med = P.quantile_table(m, ["ProfitMargin"], [0.5]).select(
        F.col("value").alias("median_margin"))
    head = flagged.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("VendorNumber").alias("vendors"),
        F.count_distinct("Brand").alias("brands"),
        F.sum("GrossProfit").alias("total_gross_profit"),
        (F.lit(100.0) * F.avg("RiskFlag_Rule")).alias("risky_pct"))
    out = head.crossJoin(F.broadcast(med))
    return out.select("records", "vendors", "brands", "median_margin",
                      "total_gross_profit", "risky_pct")
